"""Queries that run each operator on a directory of input tables with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from dagloom.functions.arrays import evaluate_once
from dagloom.llm import bpe
from dagloom.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)
from dagloom.llm.decontamination import find_contamination
from dagloom.llm.language_id import identify_language, fit_prototypes
from dagloom.llm.line_dedup import drop_boilerplate
from dagloom.llm.lm_scoring import cross_entropy_difference
from dagloom.llm.near_dedup import cluster_near_duplicates
from dagloom.llm.quality import score_quality
from dagloom.llm.tables import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from dagloom.llm.token_counts import count_tokens
from dagloom.llm.token_records import read_records, write_records
from dagloom.operators.skew import prepare_lookup, skew_join
from dagloom.scratch import new_scratch_path

CONTEXT_TOKENS = 1024
END_ID = 2


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss spans."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    template = ChatTemplate()
    formatted = col("formatted")
    loss_text = extract_loss_text(formatted, col("loss_spans"), template)
    parsed = struct(template.parse(formatted).alias("turns"), loss_text.alias("loss"))
    chats = format_conversations(turns, template).select(
        "conv_id", "formatted", evaluate_once(parsed).alias("read")
    )
    transcript = transform(
        "read.turns",
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    return chats.select(
        "conv_id",
        size("read.turns").cast("long").alias("n_turns"),
        sha2(array_join(transcript, ""), 256).alias("turns_sha256"),
        length("read.loss").cast("long").alias("loss_chars"),
        sha2("read.loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary records, then read back each record's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    records_dir = output_dir or new_scratch_path(spark, "token-records")
    write_records(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), records_dir, END_ID
    )
    records = read_records(spark, records_dir, packed=True)
    return records.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labeled good and non-toxic, relative to the whole corpus."""
    good_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    target_ids = prepare_lookup(
        good_labels.selectExpr("doc_id", "true AS in_target").distinct()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        skew_join(docs, target_ids, "doc_id", "left"), col("in_target")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``kept`` flag, base counts and probability of being good."""
    scored_df = score_quality(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on an 80% split and flagging the held-out 20%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    predictions = identify_language(docs, fit_prototypes(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from every document, using ``source`` as the site key."""
    cleaned = drop_boilerplate(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text"),
        "source",
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped_lines", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), packed=True
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )

"""Corpus pipeline from raw documents to token ids: filter, strip boilerplate, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and all but the
last preserve the input columns. See each stage's underlying operator for how it handles nulls, duplicate
rows, very long texts and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from dagloom.llm import bpe
from dagloom.llm.decontamination import drop_contaminated
from dagloom.llm.documents import pack_row_struct
from dagloom.llm.line_dedup import drop_boilerplate
from dagloom.llm.near_dedup import drop_near_duplicates
from dagloom.llm.quality import drop_low_quality
from dagloom.llm.tables import BYTE_TOKENIZER, read_table, resolve_tokenizer_path
from dagloom.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and update ``n_chars``.

    Documents containing only boilerplate are dropped. Those with a null text or source are left unchanged.
    """
    cleaned_df = drop_boilerplate(
        pack_row_struct(docs, col("source"), col("text")), "source"
    )
    is_unchanged = col("n_dropped_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows, exact duplicates and near duplicates, keeping one row per group: the lowest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``(doc_id, n_tokens, ids, decoded_sha256)``. A null text produces no ids.

    The hash is computed over the decoded text, so consumers can verify the ids against the source text.
    """
    return bpe.round_trip(docs, resolve_tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the final stage.

    Each stage writes Parquet to a new subdirectory of ``output_dir`` named after the stage, then frees its
    intermediate tables. The next stage reads that output. ``output_dir`` defaults to a path in the shared
    checkpoint directory.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{base_dir}/{name}")
    return docs

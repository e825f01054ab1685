"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

One model is trained on the target documents and the other on all documents. Both use the same order,
smoothing and vocabulary. The models are not pruned, so they grow with the corpus and stay distributed.
Each *chunk* of documents sends its distinct n-gram counts to the *shards* that own those n-grams, each shard
aggregates them and returns the totals, and each chunk scores its own documents. Even the most frequent
n-gram is therefore shuffled only once per chunk, and no task holds more than one chunk or shard.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from dagloom.llm.documents import select_texts
from dagloom.llm.in_task.arrays import (
    compress_int64,
    decompress_int64,
    distinct,
    encode_varints,
    decode_varints,
)
from dagloom.llm.in_task.ngrams import (
    BOUNDARY,
    FIRST_WORD,
    ChunkNgrams,
    pack_counts,
    unpack_counts,
)
from dagloom.llm.in_task.words import hash_words
from dagloom.llm.tasks import map_slices
from dagloom.operators.skew import get_shuffle_parallelism, repartition_by_keys
from dagloom.scratch import ScratchTable, save

ORDER = 2
HIGHER_ORDER_WEIGHT = 0.5
CHUNK_BYTES = 4 << 20
SHARD_NGRAMS = 1_000_000

_TRAILING_PUNCTUATION = ".,;:"


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    order: int = ORDER,
    weight: float = HIGHER_ORDER_WEIGHT,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, target_loss, background_loss, score)`` for every row, in bits per token.

    ``score`` is the target loss minus the background loss; lower means more similar to the rows where
    ``in_target`` is true. Scoring is leave-one-out: a document's own n-grams are excluded from both models, so
    being in the target set gives it no advantage. Tokens are lowercase words plus an end-of-document token.
    The vocabulary covers all documents, so a word missing from the target set is weighted by its frequency
    elsewhere. Words and n-grams are identified by 64-bit hashes.

    Null text is treated as empty and scored on its end token alone; text is never truncated. A null
    ``in_target`` is treated as false, and a model with no training documents is uniform. Null and duplicate ids
    are passed through, duplicate rows are each counted and returned, other columns are ignored, and empty
    input gives an empty result.
    """
    if order < 1 or not 0 <= weight < 1:
        raise ValueError("order must be positive, and weight at least 0 and below 1")
    texts = select_texts(docs, coalesce(in_target, lit(False)).alias("in_target"))
    chunks = _build_chunks(texts)
    n_symbols = FIRST_WORD + _count_distinct_words(chunks.rows)
    totals = {name: count or 0 for name, count in chunks.totals.items()}
    n_shards = max(
        get_shuffle_parallelism(docs.sparkSession),
        math.ceil(order * totals["tokens"] / SHARD_NGRAMS),
    )
    ngrams_of = functools.partial(
        ChunkNgrams, order=order, n_symbols=n_symbols, n_shards=n_shards
    )

    def score_chunk(chunk: pa.Table, shard_totals: pa.Table) -> pa.Table:
        ngrams, in_target = _load_chunk(chunk.to_batches()[0], ngrams_of)
        counts = decode_varints(
            shard_totals.sort_by("shard")["counts"].combine_chunks()
        )[0].reshape(-1, 2)
        own_counts = ngrams.own_counts()
        in_corpus = np.ones_like(in_target)
        target_loss = ngrams.losses(
            counts[:, 0],
            own_counts,
            in_target,
            (totals["target_rows"], totals["target_tokens"]),
            weight,
        )
        background_loss = ngrams.losses(
            counts[:, 1],
            own_counts,
            in_corpus,
            (totals["rows"], totals["tokens"]),
            weight,
        )
        return pa.table(
            {
                "doc_id": chunk["doc_ids"][0].values,
                "n_tokens": np.bincount(ngrams.documents),
                "target_loss": target_loss,
                "background_loss": background_loss,
                "score": target_loss - background_loss,
            }
        )

    requests = repartition_by_keys(_questions(chunks.rows, ngrams_of), "shard")
    responses = requests.groupBy("shard").applyInArrow(
        _aggregate_shard_counts, "asker long, shard long, counts binary"
    )
    cogrouped = (
        repartition_by_keys(chunks.rows, "chunk")
        .groupBy("chunk")
        .cogroup(repartition_by_keys(responses, "asker").groupBy("asker"))
    )
    return cogrouped.applyInArrow(
        score_chunk,
        "doc_id long, n_tokens long, target_loss double, background_loss double, score double",
    )


def _build_chunks(texts: DataFrame) -> ScratchTable:
    """Save one row per chunk, holding its distinct word hashes and its documents dictionary-encoded against them.

    Words are sorted by descending frequency, so the most common get the shortest ids. Ties are sorted by hash, so
    that delta encoding saves space. Chunk ids are assigned once, when the table is saved.
    """

    def tokenize(batch: pa.RecordBatch) -> dict:
        hashes, offsets = hash_words(batch["text"], _TRAILING_PUNCTUATION)
        words, word_indices = distinct(hashes.view(np.int64))
        frequency_order = np.lexsort((words, -np.bincount(word_indices)))
        tokens = np.insert(
            FIRST_WORD + np.argsort(frequency_order)[word_indices],
            offsets[1:],
            BOUNDARY,
        )
        in_target = batch["in_target"].to_numpy(zero_copy_only=False)
        return {
            "doc_ids": [batch["doc_id"]],
            "in_target": [in_target],
            "words": [compress_int64(np.diff(words[frequency_order], prepend=0))],
            "tokens": [compress_int64(tokens)],
            "sizes": [
                [
                    len(batch),
                    len(tokens),
                    in_target.sum(),
                    (np.diff(offsets) + 1)[in_target].sum(),
                ]
            ],
        }

    schema = "doc_ids array<long>, in_target array<boolean>, words binary, tokens binary, sizes array<long>"
    chunks = map_slices(texts, tokenize, schema, CHUNK_BYTES).withColumn(
        "chunk", monotonically_increasing_id()
    )
    metric_names = ("rows", "tokens", "target_rows", "target_tokens")
    return save(
        chunks, **{name: f"sum(sizes[{i}])" for i, name in enumerate(metric_names)}
    )


def _decode_word_hashes(chunk: pa.RecordBatch) -> np.ndarray:
    return np.cumsum(decompress_int64(chunk["words"][0].as_py()))


def _count_distinct_words(chunks: DataFrame) -> int:
    def explode_words(chunk: pa.RecordBatch) -> dict:
        return {"word": _decode_word_hashes(chunk)}

    return (
        map_slices(
            chunks.select("words"),
            explode_words,
            "word long",
            slice_bytes=0,
            sized_by="words",
        )
        .distinct()
        .count()
    )


def _load_chunk(
    chunk: pa.RecordBatch, ngrams_of: Callable[..., ChunkNgrams]
) -> tuple[ChunkNgrams, np.ndarray]:
    tokens = decompress_int64(chunk["tokens"][0].as_py())
    return ngrams_of(tokens, _decode_word_hashes(chunk)), chunk["in_target"][
        0
    ].values.to_numpy(zero_copy_only=False)


def _questions(chunks: DataFrame, ngrams_of: Callable[..., ChunkNgrams]) -> DataFrame:
    """Return one count request per chunk and shard: the n-gram keys with their target and background counts."""

    def build_requests(chunk: pa.RecordBatch) -> dict:
        ngrams, in_target = _load_chunk(chunk, ngrams_of)
        shard_starts = np.flatnonzero(np.diff(ngrams.shards, prepend=-1))
        offsets = np.append(shard_starts, len(ngrams.keys))
        return {
            "asker": pa.repeat(chunk["chunk"][0], len(shard_starts)),
            "shard": ngrams.shards[shard_starts],
            **pack_counts(
                ngrams.keys,
                ngrams.counts(in_target),
                ngrams.counts(np.ones_like(in_target)),
                offsets,
            ),
        }

    schema = "asker long, shard long, keys binary, counts binary"
    return map_slices(
        chunks.drop("doc_ids", "sizes"),
        build_requests,
        schema,
        slice_bytes=0,
        sized_by="tokens",
    )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Replace the per-chunk n-gram counts in one shard with their totals across all chunks."""
    keys, *counts, offsets = unpack_counts(questions)
    key_indices = distinct(keys.view(np.int64))[1]
    sums = np.column_stack(
        [np.bincount(key_indices, column)[key_indices] for column in counts]
    )
    return questions.select(["asker", "shard"]).append_column(
        "counts", encode_varints(sums.ravel(), 2 * offsets)
    )

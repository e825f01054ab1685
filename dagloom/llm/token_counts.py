"""Exact token counts using a two-tier cache of pre-token lengths, without shuffling pre-tokens.

The first tier is a fixed-size broadcast hash table holding the lengths of frequent pre-tokens. The
second is a per-worker cache in front of the tokenizer. Cache contents affect performance, not results.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from dagloom.llm.documents import select_texts
from dagloom.llm.in_task.arrays import sizes_to_offsets
from dagloom.llm.in_task.pieces import PieceCounter
from dagloom.llm.in_task.pretokens import CachingEncoder
from dagloom.llm.in_task.slots import KEY_BYTES, DirectMappedCache
from dagloom.llm.tasks import WorkerSingleton, map_slices, slice_batches

# Each slot takes 25 bytes, so the table takes 13 MB.
TABLE_SLOTS = 1 << 19
SAMPLED_DOCUMENTS = 10_000
_SAMPLE_TASKS = 8


def count_tokens(
    docs: DataFrame, tokenizer_file: str, length_cache: DirectMappedCache | None = None
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row, matching the tokenizer library's count for the full text.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a ``sentencepiece`` BPE ``.model`` file.
    No special tokens are added and nothing is truncated. A ``length_cache`` from ``build_length_cache``
    can be reused for any corpus with the same tokenizer; if omitted, it is built from ``docs``.

    Null text is treated as empty and has no tokens. Null and duplicate ids are passed through, duplicate
    rows are counted separately, other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    length_cache = length_cache or build_length_cache(docs, tokenizer_file)
    worker_cache = WorkerSingleton(
        spark,
        lambda arrays: DirectMappedCache(*arrays),
        (length_cache.keys, length_cache.values),
    )
    encoder = _broadcast_encoder(spark, tokenizer_file)

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        pretokens, indices, doc_offsets = encoder.get().split(batch["text"])
        is_cached, cached_lengths = worker_cache.get().lookup(pretokens)
        lengths = cached_lengths[:, 0].astype(np.int64)
        lengths[~is_cached] = encoder.get().lengths(pretokens.filter(~is_cached))
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": np.diff(sizes_to_offsets(lengths[indices])[doc_offsets]),
        }

    return map_slices(
        select_texts(docs),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )


def build_length_cache(
    docs: DataFrame,
    tokenizer_file: str,
    sample_size: int = SAMPLED_DOCUMENTS,
    slots: int = TABLE_SLOTS,
) -> DirectMappedCache:
    """Build the first-tier cache from pre-tokens that recur in a random sample of about ``sample_size`` documents.

    A fixed number of tasks each emit at most ``slots`` pre-tokens, regardless of corpus size.
    """
    encoder = _broadcast_encoder(docs.sparkSession, tokenizer_file)

    def count_pretokens(batch: pa.RecordBatch) -> pa.Table:
        pretokens, indices, _ = encoder.get().split(batch["text"])
        counts = pa.table({"pretoken": pretokens, "uses": np.bincount(indices)})
        return counts.filter(pc.less(pc.binary_length(pretokens), KEY_BYTES))

    def find_frequent_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_counts := [count_pretokens(batch) for batch in slice_batches(batches)]:
            recurring = _aggregate_usage_counts(pa.concat_tables(batch_counts)).filter(
                pc.field("uses") > 1
            )[:slots]
            for batch in recurring.to_batches():
                yield batch.append_column(
                    "length", pa.array(encoder.get().lengths(batch["pretoken"]))
                )

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = (
        select_texts(docs)
        .select("text")
        .sample(fraction, seed=0)
        .repartition(_SAMPLE_TASKS)
    )
    frequent = _aggregate_usage_counts(
        sample.mapInArrow(
            find_frequent_pretokens, "pretoken string, uses long, length long"
        ).toArrow()
    )
    frequent = frequent.filter(pc.field("length") < 256)
    cache = DirectMappedCache.empty(slots, 1, np.uint8)
    cache.store(
        frequent["pretoken"].combine_chunks(), frequent["length"].to_numpy()[:, None]
    )
    return cache


def _broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> WorkerSingleton:
    path = Path(tokenizer_file)
    if path.suffix == ".model":
        return WorkerSingleton(spark, PieceCounter, path.read_bytes())
    return WorkerSingleton(spark, CachingEncoder, path.read_text("utf-8"))


def _aggregate_usage_counts(counts: pa.Table) -> pa.Table:
    """Sum ``uses`` grouped by all other columns, and sort by the total in descending order."""
    grouped = counts.group_by(
        [name for name in counts.column_names if name != "uses"], use_threads=False
    )
    return (
        grouped.aggregate([("uses", "sum")])
        .rename_columns({"uses_sum": "uses"})
        .sort_by([("uses", "descending")])
    )

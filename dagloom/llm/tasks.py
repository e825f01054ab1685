"""Run Python functions in Spark tasks on bounded-size slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
# Every row counts as at least this many bytes, which also caps the number of rows per slice.
_MIN_ROW_BYTES = 1 << 10
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


class WorkerSingleton:
    """An object that each Python worker builds once from broadcast ``data`` and caches across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], data: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return a DataFrame with the given ``schema``.

    A slice holds about ``slice_bytes`` of the ``sized_by`` column, which contains either texts or their sizes.
    A row larger than the limit gets its own slice.
    """
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, slice_bytes, sized_by):
            yield pa.RecordBatch.from_pydict(func(batch_slice), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured, since each task holds several off-heap."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    sized_by: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into contiguous slices of at most ``slice_bytes``; an oversized row gets its own slice."""
    for batch in batches:
        column = batch[sized_by]
        sizes = column if pa.types.is_integer(column.type) else pc.binary_length(column)
        cumulative_bytes = np.cumsum(
            np.maximum(sizes.to_numpy(), _MIN_ROW_BYTES), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            byte_limit = slice_bytes + (cumulative_bytes[start - 1] if start else 0)
            end = max(
                start + 1,
                int(np.searchsorted(cumulative_bytes, byte_limit, side="right")),
            )
            yield batch[start:end]
            start = end

"""Intermediate tables stored in the cluster's shared checkpoint directory.

Iterative operators write each iteration to Parquet under ``spark.checkpoint.dir`` and read it back.
This truncates the query plan, tolerates executor loss, and gives the optimizer accurate size statistics.
A checkpointed plan only has size estimates, which are squared by every self-join.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
import weakref
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from dagloom.sources.filesystem import FileSystem

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)
_row_counts: weakref.WeakKeyDictionary[DataFrame, int] = weakref.WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_local_temp_dir()


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="dagloom-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/dagloom/{label}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class ScratchTable:
    """The materialized result of one iteration, with its row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    totals: Mapping[str, Any]
    aggregates: Mapping[str, str]
    folder: str

    def advance(self, df: DataFrame) -> ScratchTable:
        """Save ``df`` as the next iteration with the same aggregates, then delete this table."""
        next_table = save(df, **self.aggregates)
        self.discard()
        return next_table

    def discard(self) -> None:
        """Delete the files that ``save`` wrote for this table."""
        FileSystem(self.rows.sparkSession, self.folder).remove(self.folder)


def save(df: DataFrame, **aggregates: str) -> ScratchTable:
    """Write ``df`` to a scratch table, computing its row count and the named SQL ``aggregates`` in the same job."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "scratch")
    if (folders := _scope_folders.get()) is not None:
        folders.append(folder)
    observation = Observation()
    metric_exprs = [
        expr(f"{sql} AS {name}")
        for name, sql in {"row_count": "count(1)", **aggregates}.items()
    ]
    writer = df.observe(observation, *metric_exprs).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        folder
    )
    saved_df = spark.read.schema(df.schema).parquet(folder)
    metrics = observation.get
    _row_counts[saved_df] = metrics["row_count"]
    return ScratchTable(saved_df, metrics["row_count"], metrics, aggregates, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a scan of the result. An already materialized DataFrame is returned unchanged."""
    return df if df in _row_counts else save(df).rows


def count_rows(df: DataFrame) -> int:
    """Return the row count, without running a Spark job if this module materialized ``df``."""
    return _row_counts[df] if df in _row_counts else df.count()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside the ``with`` block on exit.

    DataFrames built inside the block must be consumed before it exits.
    """
    folders: list[str] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        if folders:
            filesystem = FileSystem(spark, folders[0])
            for folder in folders:
                filesystem.remove(folder)

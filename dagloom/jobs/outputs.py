"""Shared helpers for writing job outputs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dagloom.scratch import new_scratch_path, scratch_scope
from dagloom.sources.versioned import VersionedFolder

log = logging.getLogger("dagloom")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new shared scratch path if none is given."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, "output")


@dataclass(frozen=True)
class RunOutput:
    """Output directory for all tables written by a single job run."""

    folder: str

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Write and log a single-row metrics table."""
        log.info("%s: %s", name, self.write(name, metrics_df).first().asDict())


@contextmanager
def new_release(spark: SparkSession, output_dir: str | None) -> Iterator[RunOutput]:
    """Atomically publish everything written inside the block, then free its intermediate tables."""
    with scratch_scope(spark), VersionedFolder(
        spark, resolve_output_dir(spark, output_dir)
    ).new_version() as version_dir:
        yield RunOutput(version_dir)
    log.info("published %s", version_dir)

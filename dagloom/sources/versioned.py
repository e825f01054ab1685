"""Versioned outputs with atomic commits.

Data is never overwritten in place. Each write goes to a new directory and becomes visible once its
commit marker is created under ``_committed``, so a failed job leaves the previous output readable
and a rerun replaces it without creating duplicates. A single writer per location is assumed.

This module never deletes data. ``VersionedFolder.obsolete`` lists what a retention policy may remove.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from dagloom.operators.skew import skew_join
from dagloom.sources.filesystem import FileSystem

# A full version is a complete snapshot. A patch is a delta on top of the preceding versions.
FULL, PATCH = "full", "patch"
_COMMIT_MARKER_DIR = "_committed"

# An ``UpsertTable`` bucket is compacted once it has more patches than this.
MAX_PATCHES = 8
_BUCKET_COLUMN = "_bucket"
_COMPACTED = "compacted"


class VersionedFolder:
    """A directory that stores each version of an output in a ``<number>-<token>[.<label>].<kind>`` subdirectory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location.rstrip("/")
        self._files = FileSystem(spark, location)

    def live(self) -> list[str]:
        """Return the directories of the current output: the latest full version and all later patches."""
        names = self._committed()
        last_full_index = max(
            (index for index, name in enumerate(names) if name.endswith(FULL)),
            default=0,
        )
        return [f"{self._location}/{name}" for name in names[last_full_index:]]

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        if not (folders := self.live()):
            raise FileNotFoundError(
                f"Nothing has been published under {self._location}"
            )
        return folders[-1]

    def obsolete(self) -> list[str]:
        """Return the directories of superseded versions and uncommitted writes."""
        names = [
            name
            for name in self._files.names(self._location)
            if name.endswith((FULL, PATCH))
        ]
        return sorted({f"{self._location}/{name}" for name in names} - set(self.live()))

    def number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((int(name.split("-")[0]) for name in self._committed()), default=0)

    def has(self, label: str) -> bool:
        """Return whether a version with this ``label`` has been committed."""
        return any(f".{label}." in name for name in self._committed())

    @contextmanager
    def new_version(self, label: str | None = None, kind: str = FULL) -> Iterator[str]:
        """Yield a new version directory and commit it, as a full snapshot by default, if the block succeeds."""
        name = self._next_name(label, kind)
        yield f"{self._location}/{name}"
        self._commit(name)

    def add_patch(
        self, df: DataFrame, label: str | None = None, split_by: Sequence[str] = ()
    ) -> None:
        """Commit ``df`` as a Parquet patch, unless it is empty or this ``label`` is already committed."""
        if label and self.has(label):
            return
        name = self._next_name(label, PATCH)
        observation = Observation()
        writer = df.observe(observation, expr("count(1) AS count")).write
        writer.partitionBy(*split_by).parquet(f"{self._location}/{name}")
        if observation.get["count"]:
            self._commit(name)

    def _next_name(self, label: str | None, kind: str) -> str:
        return ".".join(
            filter(
                None, (f"{self.number() + 1:010d}-{uuid.uuid4().hex[:12]}", label, kind)
            )
        )

    def _commit(self, name: str) -> None:
        self._files.touch(f"{self._location}/{_COMMIT_MARKER_DIR}/{name}")

    def _committed(self) -> list[str]:
        return self._files.names(f"{self._location}/{_COMMIT_MARKER_DIR}")


class AppendOnlyTable:
    """An append-only Parquet table."""

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self.versions = VersionedFolder(spark, location)
        self._spark = spark
        self._schema = schema

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return _read_parquet(self._spark, self.versions.live(), self._schema)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, unless a batch with the same ``label`` has already been committed."""
        self.versions.add_patch(df, label)


class UpsertTable:
    """A Parquet table that supports upserts by key, at a cost that scales with batch size rather than table size.

    Rows are hash-partitioned by key into ``buckets``, by default one per core of the session that creates the
    table. An upsert writes only the changed rows, a lookup reads only the buckets containing its keys, and a
    bucket with too many patches is compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        buckets: int | None = None,
    ) -> None:
        self.versions = VersionedFolder(spark, location)
        self._files = FileSystem(spark, location)
        self._spark = spark
        self._schema = schema
        self._key = list(key)
        self._first_buckets = buckets or spark.sparkContext.defaultParallelism

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions.live())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching ``keys``, which should be cheap to scan."""
        bucket_dirs = self._layers()
        if keys is None or not bucket_dirs:
            return self._merged(bucket_dirs.values())
        bucket_ids = keys.select(collect_set(self._bucket())).first()[0]
        return self._merged(
            (bucket_dirs[bucket] for bucket in bucket_ids if bucket in bucket_dirs),
            keys,
        )

    def replace_all(self, df: DataFrame, label: str | None = None) -> None:
        """Commit ``df`` as a full snapshot that replaces the table's contents."""
        with self.versions.new_version(
            ".".join(filter(None, (label, f"{self._buckets()}buckets")))
        ) as folder:
            self._bucketed(df).write.partitionBy(_BUCKET_COLUMN).parquet(folder)

    def upsert(self, df: DataFrame, clear: DataFrame | None = None) -> None:
        """Replace all stored rows whose key appears in ``df`` or ``clear`` with the rows of ``df``."""
        if not self.exists():
            self.replace_all(df)
            return
        patch_df = df.selectExpr("*", "false AS _removal")
        if clear is not None:
            patch_df = patch_df.unionByName(
                clear.selectExpr(*self._key, "true AS _removal"),
                allowMissingColumns=True,
            )
        self.versions.add_patch(self._bucketed(patch_df), split_by=[_BUCKET_COLUMN])
        self._compact()

    def _compact(self) -> None:
        """Compact buckets with too many patches.

        The whole table is rewritten only if there are too many versions to list or every bucket needs compaction.
        """
        bucket_dirs = self._layers()
        to_compact = [
            bucket
            for bucket, folders in bucket_dirs.items()
            if sum(map(_is_delta_folder, folders)) > MAX_PATCHES
        ]
        if len(self.versions.live()) > 1 + MAX_PATCHES * self._buckets() or 0 < len(
            to_compact
        ) == len(bucket_dirs):
            self.replace_all(self._merged(bucket_dirs.values()))
        elif to_compact:
            with self.versions.new_version(_COMPACTED, PATCH) as folder:
                self._bucketed(
                    self._merged(map(bucket_dirs.get, to_compact))
                ).write.partitionBy(_BUCKET_COLUMN).parquet(folder)
                # A bucket that is now empty still needs a directory to supersede its earlier versions.
                for bucket in to_compact:
                    self._files.make_folder(f"{folder}/{_BUCKET_COLUMN}={bucket}")

    def _layers(self) -> dict[int, list[str]]:
        """Return the current base and delta directories of each bucket."""
        bucket_dirs: dict[int, list[str]] = {}
        for version in self.versions.live():
            for name in self._files.names(version):
                if name.startswith(f"{_BUCKET_COLUMN}="):
                    bucket = int(name.partition("=")[2])
                    folder = f"{version}/{name}"
                    bucket_dirs[bucket] = (
                        [*bucket_dirs.get(bucket, []), folder]
                        if _is_delta_folder(folder)
                        else [folder]
                    )
        return bucket_dirs

    def _merged(
        self, bucket_dirs: Iterable[list[str]], keys: DataFrame | None = None
    ) -> DataFrame:
        folders = [folder for dirs in bucket_dirs for folder in dirs]
        base_df = _read_parquet(
            self._spark,
            [folder for folder in folders if not _is_delta_folder(folder)],
            self._schema,
        )
        base_df = self._having(keys, base_df)
        if not any(map(_is_delta_folder, folders)):
            return base_df
        patches_df = _read_parquet(
            self._spark,
            list(filter(_is_delta_folder, folders)),
            f"{self._schema}, _removal boolean",
        )
        version_expr = "bigint(substring_index(substring_index(_metadata.file_path, '/', -3), '-', 1))"
        patches_df = self._having(
            keys, patches_df.selectExpr("*", f"{version_expr} AS _patch")
        )
        latest_patch_df = patches_df.groupBy(*self._key).agg(
            expr("max(_patch) AS _patch")
        )
        upserted_df = skew_join(
            patches_df.filter("NOT _removal"),
            latest_patch_df,
            [*self._key, "_patch"],
            "left_semi",
        )
        unchanged_df = skew_join(base_df, latest_patch_df, self._key, "left_anti")
        return unchanged_df.select(*base_df.columns).union(
            upserted_df.select(*base_df.columns)
        )

    def _having(self, keys: DataFrame | None, df: DataFrame) -> DataFrame:
        if keys is None:
            return df
        return skew_join(
            df, keys.select(*self._key).distinct(), self._key, "left_semi"
        ).select(*df.columns)

    def _buckets(self) -> int:
        """Return the bucket count, which is stored in each full version's name so it persists across sessions."""
        live_dirs = self.versions.live()
        return (
            int(re.search(rf"(\d+)buckets\.{FULL}$", live_dirs[0])[1])
            if live_dirs
            else self._first_buckets
        )

    def _bucket(self) -> Column:
        fields = StructType.fromDDL(self._schema)
        return pmod(
            xxhash64(*(col(name).cast(fields[name].dataType) for name in self._key)),
            self._buckets(),
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket to avoid small files. Stateful streams run without AQE, so they cannot rebalance."""
        df = df.withColumn(_BUCKET_COLUMN, self._bucket())
        is_adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        return (
            df.hint("rebalance", _BUCKET_COLUMN)
            if is_adaptive
            else df.repartition(_BUCKET_COLUMN)
        )


def _is_delta_folder(bucket_folder: str) -> bool:
    """Return whether the directory holds a delta rather than a full snapshot of the bucket."""
    version = bucket_folder.rpartition("/")[0]
    return version.endswith(PATCH) and not version.endswith(f".{_COMPACTED}.{PATCH}")


def _read_parquet(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    if not folders:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)

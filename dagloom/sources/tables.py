"""Read the data platform's input tables with explicit schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dagloom.sources.filesystem import FileSystem

SCHEMAS = {
    "scripts": "path string, source string",
    "script_exports": (
        "export_id bigint, path string, modified_at timestamp, exported_at timestamp, "
        "is_deleted boolean, content string"
    ),
    "catalog_tables": (
        "table_catalog string, table_schema string, table_name string, "
        "table_type string, table_owner string, storage_path string"
    ),
    "naming_rules": "priority bigint, path_fragment string, table_prefix string",
    "workflow_tasks": (
        "task_id bigint, workflow_id bigint, scheduler string, task_key string, script_path string, duration_s int"
    ),
    "task_links": "src bigint, dst bigint, listed_at timestamp",
    "task_params": "task_id bigint, ord int, name string, value string",
    "node_attrs": "node bigint, x double, y double, category string",
}

# Spark's minimum file split size. A table with fewer bytes per core than this leaves cores idle.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Tables:
    """The input tables under ``folder``, each stored as a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read one of the tables defined in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._location(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest file first, including files in subdirectories."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "recursiveFileLookup", "true"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single file as a glob pattern, which also works for a directory.
        return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", self._location(name)))

    @property
    def scripts(self) -> DataFrame:
        """The source code of every notebook."""
        return self._read_text_table("scripts")

    @property
    def script_paths(self) -> DataFrame:
        """The path of every notebook, without its source code."""
        return self.read("scripts").select("path")

    @property
    def exports(self) -> DataFrame:
        """The change feed of base64-encoded notebook revisions and deletions."""
        return self._read_text_table("script_exports")

    @property
    def catalog(self) -> DataFrame:
        """The tables and views registered in the catalog."""
        return self.read("catalog_tables")

    @property
    def rules(self) -> DataFrame:
        """The priority-ordered rules that map a script's path to its target table name."""
        return self.read("naming_rules")

    @property
    def tasks(self) -> DataFrame:
        """The tasks of all workflows."""
        return self.read("workflow_tasks")

    @property
    def links(self) -> DataFrame:
        """The declared task dependencies, including duplicates from repeated crawls."""
        return self.read("task_links")

    @property
    def params(self) -> DataFrame:
        """The runtime parameters that schedulers pass to tasks."""
        return self.read("task_params")

    @property
    def attrs(self) -> DataFrame:
        """Manually assigned task positions and categories."""
        return self.read("node_attrs")

    def _location(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def _read_text_table(self, name: str) -> DataFrame:
        return read_text_table(self.spark, self._location(name), SCHEMAS[name])


def read_text_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a table, repartitioning a small one across all cores since parsing text costs far more than reading it."""
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.schema(schema).parquet(location)
    if FileSystem(spark, location).size(location) < num_cores * MIN_SPLIT_BYTES:
        return df.repartition(num_cores)
    return df

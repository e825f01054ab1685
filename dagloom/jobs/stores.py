"""Tables that are updated incrementally from the export feed.

Each step compares a batch with the stored state and writes only newer records. Writes are therefore
idempotent: replayed, partially applied and out-of-order batches are safe without tracking batch IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dagloom.operators import exports
from dagloom.operators.lineage import dependency_table, scan_corpus
from dagloom.scratch import materialize, save
from dagloom.sources.versioned import UpsertTable, AppendOnlyTable

QUARANTINE_SCHEMA = "export_id bigint, path string, modified_at timestamp, exported_at timestamp, error string"
REVISION_SCHEMA = "path string, export_id bigint, modified_at timestamp, exported_at timestamp, is_deleted boolean"
DEPENDENCY_SCHEMA = "path string, src string, dst string"


class Quarantine(AppendOnlyTable):
    """Dead-letter table that records each undecodable export once, along with its error."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, f"{base_dir}/quarantine", QUARANTINE_SCHEMA)

    def screen(self, decoded_df: DataFrame) -> DataFrame:
        """Quarantine undecodable rows and return the valid ones, evaluating ``decoded_df`` only once."""
        decoded_df = materialize(decoded_df)
        self.append(
            exports.get_undecodable_exports(decoded_df).join(
                self.read(), "export_id", "left_anti"
            )
        )
        return exports.filter_usable_revisions(decoded_df)

    def newest_usable(self, batch_df: DataFrame) -> DataFrame:
        """Decode a batch of raw exports, quarantine failures, and return the latest valid revision per path."""
        return self.screen(exports.drop_superseded(exports.decode_deliveries(batch_df)))


class ScriptStore:
    """Current source of every script. Deleted paths keep a tombstone so late-arriving revisions cannot restore them."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.quarantine = Quarantine(spark, base_dir)
        schema = f"{REVISION_SCHEMA}, source string, initial boolean"
        self.scripts = UpsertTable(spark, f"{base_dir}/scripts", schema, ["path"])

    def start_from(self, scripts_df: DataFrame) -> None:
        """Bootstrap the table if it does not exist. Rows are flagged ``initial``, and any export supersedes them."""
        if not self.scripts.exists():
            self.scripts.replace_all(
                scripts_df.selectExpr(
                    "path", "source", "false AS is_deleted", "true AS initial"
                )
            )

    def apply(self, batch_df: DataFrame) -> None:
        """Apply the inserts, updates and deletes in a batch of raw exports."""
        revisions_df = self.quarantine.newest_usable(batch_df)
        stored_df = self.scripts.read(revisions_df)
        self.scripts.upsert(
            exports.filter_newer_revisions(
                revisions_df, stored_df, keep=["initial"]
            ).fillna({"initial": False})
        )


class DependencyStore:
    """Dependency table for the current scripts, along with the last revision processed for each path."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        catalog_df: DataFrame,
        rules_df: DataFrame,
    ) -> None:
        self.quarantine = Quarantine(spark, base_dir)
        self.dependencies = UpsertTable(
            spark, f"{base_dir}/dependencies", DEPENDENCY_SCHEMA, ["path"]
        )
        self.revisions = UpsertTable(
            spark, f"{base_dir}/revisions", REVISION_SCHEMA, ["path"]
        )
        self._catalog = catalog_df
        self._rules = rules_df

    def start_from(self, scripts_df: DataFrame) -> None:
        """Bootstrap the dependency table by scanning ``scripts_df``, unless the table already exists."""
        if not self.dependencies.exists():
            self.dependencies.replace_all(self._dependencies_of(scripts_df))

    def apply(self, batch_df: DataFrame) -> None:
        """Rescan only the scripts changed by a batch of raw exports and replace their dependency rows."""
        revisions_df = self.quarantine.newest_usable(batch_df)
        changes = save(
            exports.filter_newer_revisions(
                revisions_df, self.revisions.read(revisions_df)
            )
        )
        if changes.count:
            self.dependencies.upsert(
                self._dependencies_of(exports.get_current_scripts(changes.rows)),
                clear=changes.rows,
            )
            # Commit revisions last: if the job fails before this line, a retry reapplies the same changes.
            self.revisions.upsert(changes.rows.drop("source"))

    def _dependencies_of(self, scripts_df: DataFrame) -> DataFrame:
        return dependency_table(scan_corpus(scripts_df, self._rules), self._catalog)

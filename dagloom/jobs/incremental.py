"""Jobs that update stored results incrementally instead of recomputing them."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from dagloom.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND
from dagloom.jobs.outputs import resolve_output_dir
from dagloom.jobs.stores import DependencyStore, ScriptStore
from dagloom.operators.graph.edges import graph_edges
from dagloom.operators.graph.reduction import edge_states, compute_state_changes
from dagloom.scratch import materialize, save, scratch_scope
from dagloom.sources.tables import Tables
from dagloom.sources.versioned import UpsertTable, AppendOnlyTable

EDGE_STATE_SCHEMA = "src bigint, dst bigint, state string"
CHANGE_SCHEMA = (
    "src bigint, dst bigint, old_state string, new_state string, graph_version bigint"
)
FILE_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"


def merge_script_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export feed into the script store and label each path as inserted, updated or untouched."""
    tables = Tables(spark, data_dir)
    store = ScriptStore(spark, resolve_output_dir(spark, output_dir))
    with scratch_scope(spark):
        store.start_from(tables.scripts)
        store.apply(tables.exports)
    action = (
        when(~col("initial"), "inserted")
        .when(col("export_id").isNull(), "untouched")
        .otherwise("updated")
    )
    return (
        store.scripts.read()
        .filter("NOT is_deleted")
        .select("path", "source", "export_id", action.alias("action"))
    )


def refresh_dependencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally refresh the dependency table, scanning only the scripts changed by exports.

    Exports from files not consumed by a successful run, including late-arriving ones, are processed in
    ``exported_at`` order in ``batches`` equal time ranges. Replaying applied batches after a restart is a no-op.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    tables = Tables(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    store = DependencyStore(spark, folder, tables.catalog, tables.rules)
    store.start_from(tables.scripts)
    with scratch_scope(spark), _consume_new_files(
        tables.read("script_exports"), folder
    ) as pending_df:
        for batch_df in _iter_arrival_batches(pending_df, batches):
            with scratch_scope(spark):
                store.apply(batch_df)
    return store.dependencies.read()


def refresh_reduced_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new task links into the stored reduced graph and return the edges whose state changed.

    The first run initializes the graph as of one day before the latest ``listed_at``. Every run then merges the
    links from files not consumed by a successful run, including late-arriving ones. Changes are appended to the
    ``changes`` write-ahead log, tagged with the ``graph_version`` they apply to, before the graph is updated.
    This keeps them available to the scheduler after an interruption or a later run.
    """
    links_df = Tables(spark, data_dir).links
    folder = resolve_output_dir(spark, output_dir)
    graph_table = UpsertTable(
        spark, f"{folder}/edge_states", EDGE_STATE_SCHEMA, ["src", "dst"]
    )
    if not graph_table.exists():
        _, max_micros = _get_time_range_micros(links_df, "listed_at")
        cutoff = (max_micros or 0) - SECONDS_PER_DAY * MICROS_PER_SECOND
        with scratch_scope(spark):
            graph_table.replace_all(
                edge_states(
                    graph_edges(
                        links_df.filter(f"listed_at <= timestamp_micros({cutoff})")
                    )
                )
            )
    version = graph_table.versions.number()
    with _consume_new_files(links_df, folder) as pending_df:
        changes_df = compute_state_changes(graph_table.read(), graph_edges(pending_df))
        saved_changes = save(
            changes_df, checksum="bit_xor(xxhash64(src, dst, new_state))"
        )
        if saved_changes.count:
            changelog_df = saved_changes.rows.withColumn(
                "graph_version", lit(version).cast("bigint")
            )
            batch_id = f"{version}_{saved_changes.totals['checksum']}"
            AppendOnlyTable(spark, f"{folder}/changes", CHANGE_SCHEMA).append(
                changelog_df, batch_id
            )
            graph_table.upsert(
                saved_changes.rows.selectExpr("src", "dst", "new_state AS state")
            )
    return saved_changes.rows


@contextmanager
def _consume_new_files(feed: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Yield the rows from new files in ``feed``, and mark the files as consumed if the block succeeds."""
    consumed_table = AppendOnlyTable(
        feed.sparkSession, f"{folder}/consumed_files", FILE_SCHEMA
    )
    consumed_df = consumed_table.read()
    new_files_df = materialize(
        feed.select(*(f"_metadata.{name}" for name in consumed_df.columns))
        .distinct()
        .subtract(consumed_df)
    )
    # Collects one path per file, no more than the file listing any scan of the feed holds. Other files are pruned.
    yield feed.filter(
        col("_metadata.file_path").isin(
            [row.file_path for row in new_files_df.collect()]
        )
    )
    consumed_table.append(new_files_df)


def _get_time_range_micros(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    """Return the min and max of a timestamp column as epoch microseconds, avoiding time zone conversion."""
    return tuple(
        df.selectExpr(
            f"unix_micros(min({column}))", f"unix_micros(max({column}))"
        ).first()
    )


def _iter_arrival_batches(exports_df: DataFrame, batches: int) -> Iterator[DataFrame]:
    min_micros, max_micros = _get_time_range_micros(exports_df, "exported_at")
    if min_micros is not None:
        boundaries = [
            min_micros + (max_micros + 1 - min_micros) * i // batches
            for i in range(batches + 1)
        ]
        for start, end in itertools.pairwise(boundaries):
            yield exports_df.filter(
                f"exported_at >= timestamp_micros({start}) AND exported_at < timestamp_micros({end})"
            )

"""Tests for batch and streaming job outputs, failure recovery, idempotency and incremental processing."""

from __future__ import annotations

import itertools
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from dagloom.cli import discover_commands, main
from dagloom.jobs import incremental, schedules, workspace
from dagloom.jobs.stores import DependencyStore, Quarantine, ScriptStore
from dagloom.operators import script_lists
from dagloom.operators.graph.reduction import edge_states, transitive_reduction
from dagloom.sources.filesystem import FileSystem
from dagloom.sources.tables import Tables
from dagloom.sources.versioned import UpsertTable, AppendOnlyTable
from dagloom.streaming import exports as export_streams
from tests.model.platform import PlatformModel
from tests.odd_platform import EXPORTS, LINKS, SCRIPTS, TABLES
from tests.support import (
    append_file,
    assert_same_rows,
    make_export_row,
    create_dataframe,
    read_published_table,
    run_concurrently,
    write_tables,
)

UNDECODABLE_EXPORTS = [(4, "base64"), (9, "utf8"), (10, "missing")]
STREAMING_JOBS = [name for name in discover_commands() if name.startswith("stream_")]
FEED_JOBS = [*STREAMING_JOBS, "merge_script_exports", "refresh_dependencies"]
RESTARTABLE_JOBS = [
    *FEED_JOBS,
    "optimize_workspace",
    "simplify_task_lists",
    "optimize_listed_workflows",
]
JOBS_WITHOUT_QUARANTINE = {
    "stream_export_health",
    "stream_graph_edges",
    "stream_connection_counts",
}


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **TABLES)


@pytest.fixture(scope="module")
def model(folder):
    return PlatformModel(folder)


def inject_commit_failures(monkeypatch) -> Counter:
    """Make the first commit of each output fail after its data files have been written."""
    attempts = Counter()
    original_touch = FileSystem.touch

    def flaky_touch(fs, marker):
        marker_dir = marker.rpartition("/")[0]
        attempts[marker_dir] += 1
        if attempts[marker_dir] == 1:
            raise Stopped
        original_touch(fs, marker)

    monkeypatch.setattr(FileSystem, "touch", flaky_touch)
    return attempts


@pytest.fixture(scope="module")
def restarted(spark, folder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("restarted")

    def run_with_retries(name):
        for failure_count in range(8):
            try:
                return (
                    failure_count,
                    discover_commands()[name](
                        spark, folder, f"{output_dir}/{name}"
                    ).toArrow(),
                )
            except (Stopped, StreamingQueryException) as error:
                assert "Stopped" in repr(error) + str(error)
        raise AssertionError("The job never finished")

    with pytest.MonkeyPatch.context() as monkeypatch:
        inject_commit_failures(monkeypatch)
        return run_concurrently(
            {
                name: lambda name=name: run_with_retries(name)
                for name in RESTARTABLE_JOBS
            }
        )


@pytest.mark.parametrize("name", RESTARTABLE_JOBS)
def test_failed_job_resumes_without_data_loss_or_duplicates(restarted, model, name):
    failure_count, result = restarted[name].result()
    assert failure_count > 0
    assert_same_rows(result, getattr(model, name)())


@pytest.fixture(scope="module")
def fed_in_pieces(spark, tmp_path_factory):
    """Run each job on the first third of its input, then on the full input, then replay its last batch.

    The inputs are partitioned directories, and each increment is appended as a new partition.
    """
    output_dir = tmp_path_factory.mktemp("pieces")
    initial_tables = TABLES | {"script_exports": EXPORTS[:5], "task_links": LINKS[:9]}
    input_dir = write_tables(
        tmp_path_factory.mktemp("growing"),
        partitioned=["script_exports", "task_links"],
        **initial_tables,
    )

    def run_all_jobs():
        def run_job(name):
            options = {"files_per_batch": 1} if name in STREAMING_JOBS else {}
            return discover_commands()[name](
                spark, input_dir, f"{output_dir}/{name}", **options
            ).toArrow()

        return {
            name: future.result()
            for name, future in run_concurrently(
                {n: lambda n=n: run_job(n) for n in FEED_JOBS}
            ).items()
        }

    run_all_jobs()
    for name, rows, boundaries in (
        ("script_exports", EXPORTS, [5, 12, None]),
        ("task_links", LINKS, [9, 21, None]),
    ):
        for start, end in itertools.pairwise(boundaries):
            append_file(input_dir, name, rows[start:end], partitioned=True)
    incremental_results = run_all_jobs()
    # Delete the checkpoint commit file to simulate a crash after the last micro-batch was written.
    for commit_file in output_dir.glob("*/progress/commits/*2*"):
        commit_file.unlink()
    return output_dir, incremental_results, run_all_jobs()


@pytest.mark.parametrize("name", FEED_JOBS)
def test_results_are_independent_of_batch_boundaries_and_replays(
    spark, fed_in_pieces, model, name
):
    output_dir, *runs = fed_in_pieces
    for results in runs:
        assert_same_rows(results[name], getattr(model, name)())
    if name not in JOBS_WITHOUT_QUARANTINE:
        assert_same_rows(
            Quarantine(spark, f"{output_dir}/{name}")
            .read()
            .select("export_id", "error"),
            UNDECODABLE_EXPORTS,
        )


def test_failed_merge_leaves_previous_version_readable(
    spark, folder, tmp_path, monkeypatch
):
    tables = Tables(spark, folder)
    store = ScriptStore(spark, str(tmp_path))
    store.start_from(tables.scripts)
    inject_commit_failures(monkeypatch)
    for _ in ("quarantine", "scripts"):
        with pytest.raises(Stopped):
            store.apply(tables.exports)
        assert_same_rows(store.scripts.read().select("path", "source"), SCRIPTS)


def test_repeated_merge_commits_no_new_version(spark, folder, tmp_path):
    def merge_and_list_commit_markers():
        incremental.merge_script_exports(spark, folder, str(tmp_path))
        return set(tmp_path.glob("*/_committed/*"))

    assert merge_and_list_commit_markers() == merge_and_list_commit_markers()


def test_batch_rewrites_only_changed_scripts(spark, folder, tmp_path):
    tables = Tables(spark, folder)
    store = DependencyStore(spark, str(tmp_path), tables.catalog, tables.rules)
    store.start_from(tables.scripts)
    store.apply(tables.exports.filter("export_id IN (1, 3, 9)"))
    patch_df = spark.read.parquet(store.dependencies.versions.current())
    assert_same_rows(
        patch_df.select("path").distinct(), [("/etl/core/b",), ("/etl/core/x",)]
    )


def test_late_file_is_applied_without_rereading_processed_files(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        tmp_path,
        **TABLES
        | {"script_exports": [make_export_row(1, "/etl/core/a", 10, "FROM old.t")]},
    )
    incremental.refresh_dependencies(spark, input_dir, f"{tmp_path}/out", batches=1)
    append_file(
        input_dir,
        "script_exports",
        [make_export_row(2, "/etl/core/b", 9, "FROM old.t")],
    )
    applied_ids = []
    original_apply = DependencyStore.apply

    def spy_apply(store, batch_df):
        applied_ids.extend(row.export_id for row in batch_df.collect())
        original_apply(store, batch_df)

    monkeypatch.setattr(DependencyStore, "apply", spy_apply)
    refreshed_df = incremental.refresh_dependencies(
        spark, input_dir, f"{tmp_path}/out", batches=1
    )
    assert_same_rows(refreshed_df, PlatformModel(input_dir).refresh_dependencies())
    assert applied_ids == [2]


def test_batch_without_changes_skips_reduction(spark, model, tmp_path, monkeypatch):
    input_dir = write_tables(tmp_path, **TABLES)
    append_file(input_dir, "script_exports", EXPORTS[:3])
    monkeypatch.setattr(
        export_streams,
        "transitive_reduction",
        reduction_spy := Mock(wraps=transitive_reduction),
    )
    reduced_df = export_streams.stream_minimal_dependencies(
        spark, input_dir, files_per_batch=1
    )
    assert reduction_spy.call_count == 1
    assert_same_rows(reduced_df, model.stream_minimal_dependencies())


def test_rejected_workflows_are_excluded_from_reduction(
    spark, folder, model, monkeypatch
):
    reduced_workflow_ids = set()

    def spy_edge_states(edges):
        reduced_workflow_ids.update(edge.src.workflow_id for edge in edges.collect())
        return edge_states(edges)

    monkeypatch.setattr(script_lists, "edge_states", spy_edge_states)
    schedules.optimize_listed_workflows(spark, folder)
    accepted_by_workflow = {
        row[0]: row[-1] for row in model.validate_listed_workflows() if row[-3]
    }
    assert (
        reduced_workflow_ids
        == {
            workflow_id
            for workflow_id, accepted in accepted_by_workflow.items()
            if accepted
        }
        != accepted_by_workflow.keys()
    )


def test_reduced_graph_refresh_is_idempotent(spark, folder, model, tmp_path):
    assert_same_rows(
        incremental.refresh_reduced_graph(spark, folder, str(tmp_path)),
        model.refresh_reduced_graph(),
    )
    assert incremental.refresh_reduced_graph(spark, folder, str(tmp_path)).isEmpty()
    change_log = AppendOnlyTable(
        spark, f"{tmp_path}/changes", incremental.CHANGE_SCHEMA
    )
    assert_same_rows(
        change_log.read().drop("graph_version"), model.refresh_reduced_graph()
    )
    assert change_log.versions.number() == 1 and not change_log.versions.obsolete()
    state_table = UpsertTable(
        spark, f"{tmp_path}/edge_states", incremental.EDGE_STATE_SCHEMA, ["src", "dst"]
    )
    assert_same_rows(
        state_table.read(),
        [(*edge, state) for edge, state in model.task_graph.states().items()],
    )


def test_workspace_job_reports_all_data_quality_issues(spark, folder, model, tmp_path):
    workspace.optimize_workspace(spark, folder, str(tmp_path))
    graph = model.table_graph(model.exported_scripts())
    variants = {"original": graph, "reduced": graph.reduced()}
    expected = {
        "variable_errors": [("/etl/core/z", "a", "circular")],
        "untargeted_scripts": [("/etl/misc/new",)],
        "cyclic_edges": [
            ("lake.core.e", "lake.core.z"),
            ("lake.core.z", "lake.core.e"),
        ],
        "dependencies": model.dependencies(model.exported_scripts()),
        "graph/nodes": [
            (node, variant) for variant in variants for node in graph.nodes
        ],
        "graph/edges": [
            (*edge, variant) for variant in variants for edge in variants[variant].edges
        ],
        "counts": [(6, 6, 5, 2)],
    }
    for table, rows in expected.items():
        assert_same_rows(read_published_table(spark, tmp_path, table), rows)
    assert_same_rows(
        read_published_table(spark, tmp_path, "quarantine").select(
            "export_id", "error"
        ),
        UNDECODABLE_EXPORTS,
    )


def test_invalid_links_are_quarantined_with_reason(spark, folder, tmp_path):
    schedules.simplify_task_lists(spark, folder, str(tmp_path))
    links_by_reason = {
        "null_end": [(None, 1), (1, None), (None, None)],
        "self_link": [(14, 14)],
        "unknown_task": [(5, 99), (99, 4)],
    }
    expected = [
        (*link, 1, reason)
        for reason, links in links_by_reason.items()
        for link in links
    ]
    assert_same_rows(read_published_table(spark, tmp_path, "quarantine"), expected)
    assert_same_rows(
        read_published_table(spark, tmp_path, "cyclic_edges"), [(7, 8), (8, 7)]
    )


def test_scripts_blocked_by_cycle_are_reported(spark, folder, tmp_path):
    workspace.script_run_order(spark, folder, str(tmp_path))
    blocked_paths = ["/etl/core/x", "/etl/core/y", "/etl/core/z", "/etl/misc/no_rule"]
    assert_same_rows(
        read_published_table(spark, tmp_path, "blocked_scripts").select("path"),
        zip(blocked_paths),
    )


def test_proposed_task_lists_include_every_script_task(spark, folder, model, tmp_path):
    schedules.derive_task_links(spark, folder, str(tmp_path))
    dependencies = [(dst, src) for src, dst, *_ in model.derive_task_links()]
    root_task_ids = {
        task_id for task_id, task in model.tasks.items() if task.script_path
    } - dict(dependencies).keys()
    proposed_df = read_published_table(spark, tmp_path, "proposed_task_lists").select(
        "task_id", "depends_on"
    )
    assert_same_rows(
        proposed_df, dependencies + [(task_id, None) for task_id in root_task_ids]
    )


def test_rerun_replaces_only_listed_workflows(spark, folder, tmp_path):
    def optimize_and_count_edges(scripts_by_workflow):
        rows = [
            (workflow_id, f"/etl/core/{name}")
            for workflow_id, names in scripts_by_workflow.items()
            for name in names
        ]
        listed_df = create_dataframe(spark, rows, "workflow_id bigint, path string")
        edges_df = schedules.optimize_listed_workflows(
            spark, folder, str(tmp_path), listed_df
        )
        return edges_df.groupBy("workflow_id").count()

    rejections_table = UpsertTable(
        spark, f"{tmp_path}/refused", schedules.REJECTIONS_SCHEMA, ["workflow_id"]
    )
    assert_same_rows(
        optimize_and_count_edges({1: "x", 2: "y", 3: "xyde"}), [(1, 2), (2, 2)]
    )
    assert_same_rows(
        rejections_table.read(), [(3, ["missing_scripts", "bad_variables", "cyclic"])]
    )
    assert_same_rows(optimize_and_count_edges({2: "e", 3: "xz"}), [(1, 2), (3, 4)])
    assert_same_rows(rejections_table.read(), [(2, ["missing_scripts"])])


def test_cli_passes_options_and_saves_result(
    spark, folder, model, tmp_path, monkeypatch
):
    monkeypatch.setattr("dagloom.cli.build_session", lambda: spark)
    main(
        [
            "most_depended_objects",
            folder,
            "--count",
            "3",
            "--save-as",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), model.most_depended_objects()[:3]
    )
    with pytest.raises(SystemExit, match="cyclic"):
        main(["execution_waves", folder, "--strict"])

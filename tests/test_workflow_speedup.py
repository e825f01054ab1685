"""Test which workflows the speedup report covers and how edge-case tasks and links affect their durations."""

from __future__ import annotations

from dagloom.operators import task_links, workflows
from dagloom.operators.graph.waves import longest_arrivals
from dagloom.operators.lineage import script_inputs
from dagloom.operators.references import scan_scripts
from dagloom.operators.skew import product_join
from dagloom.sources.tables import SCHEMAS
from tests.support import assert_same_rows, create_dataframe


def run_workflow_speedup(
    spark, tasks, links, derived_links=(), script_paths=("/a", "/b")
):
    return workflows.workflow_speedup(
        create_dataframe(
            spark,
            tasks,
            "task_id bigint, workflow_id bigint, script_path string, duration_s int",
        ),
        create_dataframe(spark, links, "src bigint, dst bigint"),
        create_dataframe(
            spark, derived_links, "src bigint, dst bigint, workflow_id bigint"
        ),
        create_dataframe(spark, [(path,) for path in script_paths], "path string"),
    )


def test_longest_path_search_skips_workflows_without_scripts(spark, monkeypatch):
    searched_workflow_ids = set()

    def spy_longest_arrivals(edges, weight):
        searched_workflow_ids.update(row.home for row in edges.collect())
        return longest_arrivals(edges, weight)

    monkeypatch.setattr(workflows, "longest_arrivals", spy_longest_arrivals)
    included_tasks = [(1, 10, "/a", 5), (2, 10, "/b", 7), (3, 10, None, 1)]
    excluded_tasks = [
        (4, 20, None, 1),
        (5, 20, None, 1),
        (6, 30, "/removed", 1),
        (7, 30, None, 1),
    ]
    report_df = run_workflow_speedup(
        spark, included_tasks + excluded_tasks, [(1, 2), (2, 3), (4, 5), (5, 1), (6, 7)]
    )
    assert_same_rows(report_df, [(10, 2, 1, 13, 13, 8, 5)])
    assert searched_workflow_ids == {10}


def test_handles_null_keys_and_invalid_links(spark):
    tasks = [
        (1, 10, "/a", 5),
        (2, 10, "/b", None),
        (3, 10, "/removed", -4),
        (None, 10, None, 2),
        (4, None, "/a", 9),
    ]
    cyclic_tasks = [(5, 20, "/a", 1), (6, 20, None, 1)]
    links = [
        (1, 3),
        (1, 3),
        (1, 1),
        (None, 2),
        (2, None),
        (4, 1),
        (99, 1),
        (5, 6),
        (6, 5),
    ]
    report_df = run_workflow_speedup(
        spark, tasks + cyclic_tasks, links, [(1, 2, 10)], ["/a", "/b", None]
    )
    assert_same_rows(
        report_df, [(10, 1, 2, 7, 5, 5, 0), (20, 2, 2, 2, None, None, None)]
    )


def test_counts_every_row_of_a_duplicate_task_id(spark):
    shared_id_tasks = [
        (1, 10, "/a", 5),
        (2, 10, None, 1),
        (2, 20, None, 1),
        (3, 20, None, 100),
    ]
    duplicate_tasks = [
        (4, 30, "/a", 2),
        (4, 30, "/a", 2),
        (4, None, None, 50),
        (5, 30, "/b", 3),
    ]
    report_df = run_workflow_speedup(
        spark, shared_id_tasks + duplicate_tasks, [(3, 2), (2, 1), (4, 5)], [(4, 5, 30)]
    )
    assert_same_rows(report_df, [(10, 1, 1, 6, 106, 106, 0), (30, 2, 3, 7, 5, 53, -48)])


def test_report_is_empty_when_no_workflow_runs_a_known_script(spark):
    assert run_workflow_speedup(spark, [], []).isEmpty()
    assert run_workflow_speedup(
        spark, [(1, 10, None, 1), (2, 10, "/removed", 1)], [(1, 2)]
    ).isEmpty()


def run_derive_task_links(spark, tasks, scripts):
    return task_links.derive_task_links(
        create_dataframe(
            spark, tasks, "task_id bigint, workflow_id bigint, script_path string"
        ),
        create_dataframe(spark, [], SCHEMAS["task_links"]),
        scan_scripts(
            create_dataframe(
                spark, scripts, "path string, target string, source string"
            )
        ),
        create_dataframe(spark, [], SCHEMAS["catalog_tables"]),
    ).select("src", "dst", "workflow_id")


def test_link_derivation_prunes_path_column_and_does_not_recompute_joins(
    spark, monkeypatch, capsys
):
    input_columns = []

    def spy_script_inputs(scanned, catalog):
        input_columns.extend(scanned.columns)
        return script_inputs(scanned, catalog)

    def spy_product_join(left, right, on):
        left.explain()
        right.explain()
        return product_join(left, right, on)

    monkeypatch.setattr(task_links, "script_inputs", spy_script_inputs)
    monkeypatch.setattr(task_links, "product_join", spy_product_join)
    scripts = [("/a", "delta.a", ""), ("/b", "delta.b", "FROM delta.a")]
    assert_same_rows(
        run_derive_task_links(spark, [(1, 10, "/a"), (2, 10, "/b")], scripts),
        [(1, 2, 10)],
    )
    assert "refs" in input_columns and "path" not in input_columns
    join_input_plans = capsys.readouterr().out
    assert "FileScan" in join_input_plans and "Join" not in join_input_plans


def test_derives_links_for_shared_duplicate_and_null_keys(spark):
    duplicate_path_scripts = [
        ("/b", "delta.b", "FROM delta.a"),
        ("/b", None, "FROM delta.c"),
    ]
    scripts = [
        ("/a", "delta.a", ""),
        *duplicate_path_scripts,
        ("/c", "delta.c", None),
        (None, "delta.a", "FROM delta.b"),
    ]
    shared_script_tasks = [
        (1, 10, "/a"),
        (2, 10, "/a"),
        (None, 10, "/a"),
        (3, 10, "/b"),
        (4, 10, "/c"),
    ]
    duplicate_tasks = [
        (5, 20, "/a"),
        (5, 20, "/a"),
        (6, 20, "/b"),
        (7, 20, None),
        (8, 20, "/removed"),
    ]
    links_df = run_derive_task_links(
        spark,
        [*shared_script_tasks, *duplicate_tasks, (9, None, "/a"), (10, None, "/b")],
        scripts,
    )
    assert_same_rows(
        links_df,
        [(1, 3, 10), (2, 3, 10), (None, 3, 10), (4, 3, 10), (5, 6, 20), (5, 6, 20)],
    )

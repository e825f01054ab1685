"""Test the physical plan properties that determine how the operators scale."""

from __future__ import annotations

import time

import pytest
from pyspark.sql.functions import spark_partition_id

from dagloom.operators import exports, lineage, parameters, skew, task_links, upstreams
from dagloom.operators.graph import blocks, paths, routes
from dagloom.operators.graph.edges import graph_edges
from dagloom.operators.references import scan_scripts, extract_ordinary_and_clean_tokens
from dagloom.operators.skew import product_join, with_running_total, skew_join
from dagloom.plans import task_graph
from dagloom.plans.lineage import assign_targets
from dagloom.plans.workflows import validate_listed_workflows
from dagloom.sources.tables import SCHEMAS, Tables
from tests.support import (
    append_file,
    assert_same_rows,
    create_dataframe,
    get_sample_tables_dir,
    write_tables,
)


@pytest.fixture
def tables(spark):
    return Tables(spark, get_sample_tables_dir("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def cluster_like(spark):
    """Return a session configured to plan a few megabytes of data like large tables on a cluster."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }.items():
        session.conf.set(key, value)
    return session


def test_scripts_are_scanned_once_without_shuffle_or_python_udfs(tables, plan_of):
    plan = plan_of(
        upstreams.get_distinct_tokens(
            lineage.scan_corpus(tables.read("scripts"), tables.rules)
        )
    )
    assert plan.count("FileScan") == 1
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_dependency_table_uses_single_equi_join(tables, plan_of):
    plan = plan_of(
        lineage.dependency_table(
            lineage.scan_corpus(tables.read("scripts"), tables.rules), tables.catalog
        )
    )
    assert (plan.count("FileScan"), plan.count("Join ")) == (2, 1)
    assert "NestedLoop" not in plan


def test_scans_prune_unused_columns(spark, tables, plan_of):
    assert "ReadSchema: struct<path:string>" in plan_of(
        assign_targets(spark, tables.folder)
    )
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan_of(
        graph_edges(tables.links)
    )


def test_latest_revisions_use_partial_aggregation_before_shuffle(tables, plan_of):
    plan = plan_of(
        exports.get_latest_revisions(
            exports.decode_deliveries(tables.read("script_exports"))
        )
    )
    assert "partial_max_by" in plan and "Window" not in plan


def test_skew_join_splits_hot_key_when_joining_an_aggregate(cluster_like, plan_of):
    ids_df = cluster_like.range(0, 150_000, 1, 8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS text"
    )
    joined_df = skew_join(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    ).selectExpr("count(count)", "max(text)")
    assert joined_df.collect()[0][0] == 150_000
    assert "skew=true" in plan_of(joined_df)


def test_edge_endpoints_are_joined_without_shuffling_key_hash(
    cluster_like, tmp_path, plan_of
):
    edges = [(1, 2), (1, 2), (2, 3), (4, 1), (1, 1), (None, 2), (2, None)]
    attrs = [
        (1, 0.5, None, "a"),
        (2, 1.0, 2.0, None),
        (2, 3.0, 4.0, "b"),
        (None, 9.0, 9.0, "c"),
    ]
    folder = write_tables(
        tmp_path, task_links=[(*edge, None) for edge in edges], node_attrs=attrs
    )
    endpoints_df = task_graph.edge_endpoints(cluster_like, folder)
    node1_attrs = attrs[0][1:]
    node2_rows = [attrs[1][1:], attrs[2][1:]]
    null_attrs = (None, None, None)
    expected = [(1, 2, *node1_attrs, *row) for row in node2_rows] + [
        (2, 3, *row, *null_attrs) for row in node2_rows
    ]
    assert_same_rows(endpoints_df, [*expected, (4, 1, *null_attrs, *node1_attrs)])
    assert "_key_hash" not in plan_of(endpoints_df)


def test_edge_endpoints_handle_skew_on_both_src_and_dst(
    cluster_like, tmp_path, plan_of
):
    append_file(tmp_path, "node_attrs", [(0, 1.0, 2.0, "hub")])
    for start_node in range(1, 9):
        edges = [
            edge
            for node in range(start_node, 20_001, 8)
            for edge in ((0, node), (node, 0))
        ]
        append_file(tmp_path, "task_links", [(*edge, None) for edge in edges])
    endpoints_df = task_graph.edge_endpoints(cluster_like, str(tmp_path))
    assert len(endpoints_df.collect()) == 40_000
    assert plan_of(endpoints_df).count("Join(skew=true)") == 2


def get_largest_partition_share(df) -> float:
    return (
        df.groupBy(spark_partition_id())
        .count()
        .selectExpr("max(count) / sum(count)")
        .first()[0]
    )


@pytest.fixture
def products(monkeypatch):
    """Capture every DataFrame that ``product_join`` returns to the path and task link operators."""
    joined_dfs = []

    def spy_product_join(*args):
        joined_dfs.append(product_join(*args))
        return joined_dfs[-1]

    for module in (routes, task_links):
        monkeypatch.setattr(module, "product_join", spy_product_join)
    return joined_dfs


def test_reachable_pairs_through_hub_are_spread_across_partitions(
    cluster_like, products
):
    hub_edges_df = cluster_like.range(1, 2_001).selectExpr(
        "stack(2, -id, 0L, 0L, id) AS (src, dst)"
    )
    paths.reachability(hub_edges_df)
    assert products[-1].count() == 2_000 * 2_000
    assert get_largest_partition_share(products[-1]) <= 0.25


def test_links_between_heavily_reused_scripts_are_spread_across_partitions(
    cluster_like, products
):
    tasks_df = cluster_like.range(2_000).selectExpr(
        "id AS task_id", "1L AS workflow_id", "string(id % 2) AS script_path"
    )
    scripts = [("0", "delta.first", ""), ("1", "delta.second", "FROM delta.first")]
    scanned_df = scan_scripts(
        create_dataframe(
            cluster_like, scripts, "path string, target string, source string"
        )
    )
    links_df, catalog_df = (
        create_dataframe(cluster_like, [], SCHEMAS[name])
        for name in ("task_links", "catalog_tables")
    )
    task_links.derive_task_links(tasks_df, links_df, scanned_df, catalog_df)
    assert products[-1].count() == 1_000 * 1_000
    assert get_largest_partition_share(products[-1]) <= 0.25


def test_product_join_matches_plain_inner_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_CELL_ROWS", 5)
    left_df = spark.range(90).selectExpr(
        "if(id < 60, 0, nullif(id % 7, 6)) AS key", "id % 40 AS one"
    )
    right_df = spark.range(40).selectExpr(
        "int(if(id < 25, id % 2, nullif(id % 9, 8))) AS key", "id AS other"
    )
    assert_same_rows(
        product_join(left_df, right_df, "key"), left_df.join(right_df, "key")
    )


def test_ordinary_and_clean_tokens_share_one_scan(tables, plan_of):
    assert (
        plan_of(extract_ordinary_and_clean_tokens(tables.read("scripts"))).count(
            "FileScan"
        )
        == 1
    )


def test_workflow_validation_stays_within_spark_job_limit(spark, tables):
    spark.sparkContext.setJobGroup("validation", "counted")
    validate_listed_workflows(spark, tables.folder).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("validation")) < 34


@pytest.mark.parametrize(
    "operator", [parameters.assignments, parameters.resolve_variables]
)
def test_runtime_scales_linearly_with_script_length(spark, operator):
    def measure_runtime(num_variables: int) -> float:
        placeholders = "".join(f"{{v{i}}}" for i in range(num_variables))
        source = f'dbutils.widgets.text("all", "{placeholders}")' + "".join(
            f"\nv{i} = 1" for i in range(num_variables)
        )
        result_df = operator(
            create_dataframe(spark, [("/long", source)], SCHEMAS["scripts"])
        ).filter("value = '1'")
        start = time.perf_counter()
        assert result_df.count() == num_variables
        return time.perf_counter() - start

    short_runtime, long_runtime = (
        min(measure_runtime(size) for _ in range(2)) for size in (10_000, 40_000)
    )
    assert long_runtime < 8 * short_runtime


def test_skew_join_matches_int_and_bigint_keys(spark):
    bigint_df = spark.range(5)
    int_df = spark.range(3, 9).selectExpr("int(id) AS id")
    assert_same_rows(skew_join(bigint_df, int_df, "id"), [(3,), (4,)])


def test_running_total_spreads_skewed_group_across_partitions(cluster_like):
    skewed_df = cluster_like.range(3_000).selectExpr("id >= 100 AS hot", "id")
    rows = (
        with_running_total(skewed_df, "number", ["hot"], ["id"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[1:3] for row in rows],
        [(n, n if n < 100 else n - 100) for n in range(3_000)],
    )
    assert len({row.task for row in rows if row.hot}) > 4


def test_block_size_is_capped_when_all_edges_share_one_workflow(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_EDGES", 700)
    star_edges_df = spark.range(1, 30_001).selectExpr(
        "0L AS src", "id AS dst", "'one workflow' AS home"
    )
    block_sizes_df = (
        blocks.GraphLevel(star_edges_df, 30_000)
        .annotate(lambda block: {}, {})
        .groupBy("block")
        .count()
    )
    assert tuple(block_sizes_df.selectExpr("max(count)", "sum(count)").first()) == (
        700,
        30_000,
    )

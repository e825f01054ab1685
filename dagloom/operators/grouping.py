"""Suggest how to partition scripts into workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dagloom.operators.graph.components import label_groups
from dagloom.operators.graph.edges import graph_edges
from dagloom.operators.graph.partition import partition_graph
from dagloom.operators.lineage import script_inputs
from dagloom.operators.skew import skew_join
from dagloom.scratch import materialize

MAX_WORKFLOW_SCRIPTS = 50


def suggest_workflow_groups(
    scanned: DataFrame, catalog: DataFrame, max_size: int = MAX_WORKFLOW_SCRIPTS
) -> DataFrame:
    """Partition scripts into groups of at most ``max_size``, with few cross-group dependencies.

    Returns ``(path, target, group_id, group_size, inner_inputs, outer_inputs)``. A group is identified
    by its first path. Of the script's input tables that have a producer, ``inner_inputs`` counts those
    produced entirely within its group and ``outer_inputs`` counts the rest. If a table has several
    producers, they and its consumers are all linked to the first, avoiding a producer-consumer cross join.
    """
    scanned = materialize(scanned.select("path", "target", "refs"))
    producers = scanned.filter("target IS NOT NULL").selectExpr(
        "target AS object", "path"
    )
    first_producers = producers.groupBy("object").agg(expr("min(path) AS src"))

    def link_to_first_producer(table_usages: DataFrame) -> DataFrame:
        return skew_join(table_usages, first_producers, "object").selectExpr(
            "src", "path AS dst"
        )

    reads = materialize(script_inputs(scanned, catalog).select("object", "path"))
    partitions = partition_graph(
        scanned.selectExpr("path AS node"),
        graph_edges(link_to_first_producer(reads.union(producers))),
        max_size,
    )
    groups = materialize(
        label_groups(materialize(partitions)).withColumnRenamed("node", "path")
    )
    unique_group_id = expr(
        "if(min(group_id) = max(group_id), min(group_id), NULL) AS built_in"
    )
    table_groups = producers.join(groups, "path").groupBy("object").agg(unique_group_id)
    input_counts = (
        skew_join(reads.join(groups, "path"), table_groups, "object")
        .groupBy("path")
        .agg(
            expr("count_if(built_in <=> group_id) AS inner_inputs"),
            expr("count_if(NOT (built_in <=> group_id)) AS outer_inputs"),
        )
    )
    script_groups = scanned.select("path", "target").join(groups, "path")
    return script_groups.join(input_counts, "path", "left").fillna(
        0, ["inner_inputs", "outer_inputs"]
    )

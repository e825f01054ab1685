"""Undirected distances from a few pivots in each connected component to all of its nodes.

A component that fits in a block is never split and takes a single pass. Larger components are partitioned. Each
block propagates its known distances locally, and boundary nodes then take the minimum across blocks. This needs
one pass per block boundary that a shortest path crosses, and the result is exact for any partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, StructType

from dagloom.operators.graph.blocks import GraphLevel, pack_parts_into_blocks
from dagloom.operators.graph.in_task.merging import (
    final_hops,
    offer_hops,
    share_hops,
    shared_ends,
)
from dagloom.operators.skew import prepare_lookup, skew_join, repartition_by_keys
from dagloom.scratch import materialize, count_rows, save

# Approximate maximum number of candidate distance rows for boundary nodes compared in one call.
_RELAXATION_BATCH_SIZE = 50_000


def compute_pivot_distances(edges: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return ``(node, part, hops)`` for every endpoint, with an array of distances to its component's pivots.

    ``edges`` has the connected component in ``part``. ``pivots`` has ``(node, part, slot)``, with slots numbered
    from 0 within each component.
    """
    edges = materialize(edges)
    small_components = save(
        pack_parts_into_blocks(edges), edges="coalesce(sum(size), 0)"
    )
    blocks = skew_join(edges, small_components.rows, "part").select(
        "block", "src", "dst", "part"
    )
    seeds = pivots.join(small_components.rows, "part").selectExpr(
        "block AS holder", "node", "slot", "0 AS cost"
    )
    distances = _compute_block_distances(blocks, seeds)
    if small_components.totals["edges"] == count_rows(edges):
        return distances
    remaining_edges = materialize(
        skew_join(edges, small_components.rows, "part", "left_anti")
    )
    return distances.union(
        _propagate_across_blocks(
            remaining_edges, pivots.join(small_components.rows, "part", "left_anti")
        )
    )


def _propagate_across_blocks(edges: DataFrame, pivots: DataFrame) -> DataFrame:
    """Exchange one packed row per boundary node between blocks, recomputing only blocks that received updates."""
    flag_fields = {"src_shared": BooleanType(), "dst_shared": BooleanType()}
    blocks = (
        GraphLevel.first(edges, count_rows(edges))
        .annotate(shared_ends, flag_fields)
        .drop("home")
    )
    blocks = save(blocks, shared="count_if(src_shared) + count_if(dst_shared)")
    endpoints = blocks.rows.selectExpr(
        "block AS holder", "explode(array(src, dst)) AS node"
    )
    seeds = endpoints.join(
        prepare_lookup(pivots.selectExpr("node", "slot", "0 AS cost")), "node"
    )
    seeds = materialize(seeds.distinct())
    message_template = endpoints.selectExpr(
        "node", "binary(NULL) AS packed", "tinyint(NULL) AS width", "holder"
    )
    state_template = message_template.selectExpr(
        "*", "boolean(NULL) AS fresh", "boolean(NULL) AS is_copy"
    )
    n_batches = 1 + blocks.totals["shared"] // _RELAXATION_BATCH_SIZE

    def merge_messages(messages: DataFrame) -> DataFrame:
        batches = repartition_by_keys(
            messages.selectExpr("*", f"pmod(xxhash64(node), {n_batches}) AS batch"),
            "batch",
        )
        return batches.groupBy("batch").applyInArrow(share_hops, state_template.schema)

    block_edges = blocks.rows.drop("part")
    messages = _apply_per_block(block_edges, seeds, offer_hops, message_template.schema)
    state = save(merge_messages(messages), due="collect_set(if(fresh, holder, NULL))")
    while active_blocks := list(state.totals["due"]):
        is_active = col("holder").isin(active_blocks)
        active_seeds = seeds.unionByName(state.rows, allowMissingColumns=True).filter(
            is_active
        )
        messages = _apply_per_block(
            block_edges.filter(col("block").isin(active_blocks)),
            active_seeds,
            offer_hops,
            message_template.schema,
        )
        state = state.advance(
            merge_messages(
                messages.union(
                    state.rows.filter(~is_active).select(message_template.columns)
                )
            )
        )
    return _compute_block_distances(
        blocks.rows, seeds.unionByName(state.rows, allowMissingColumns=True)
    )


def _compute_block_distances(blocks: DataFrame, seeds: DataFrame) -> DataFrame:
    schema = blocks.selectExpr(
        "src AS node", "part", "CAST(NULL AS array<int>) AS hops"
    ).schema
    return _apply_per_block(blocks, seeds, final_hops, schema)


def _apply_per_block(
    blocks: DataFrame,
    seeds: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    seeds_by_block = repartition_by_keys(seeds, "holder").groupBy("holder")
    return (
        repartition_by_keys(blocks, "block")
        .groupBy("block")
        .cogroup(seeds_by_block)
        .applyInArrow(func, schema)
    )

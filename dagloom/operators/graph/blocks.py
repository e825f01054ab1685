"""Resolve most of a graph query locally, within bounded blocks of neighbouring edges.

Dependencies are mostly local: they stay within a workflow, a project folder or an id range.
After sorting by such a locality key (``home``) and splitting into blocks, most edges depend only on
their own block and are resolved in one shuffle. Only edges on cross-block paths remain, forming a
smaller graph that is processed in the same way (Lattanzi, Moseley, Suri and Vassilvitskii, 2011).

Locality affects only performance. Any partitioning gives the exact result, no block exceeds
``MAX_BLOCK_EDGES`` however large a workflow or hub is, and a graph that stops shrinking falls back
to joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import BooleanType, DataType, LongType, StructField, StructType

from dagloom.operators.graph.coarsening import ids_are_local, with_locality_key
from dagloom.operators.graph.edges import edge_endpoints, node_degrees
from dagloom.operators.skew import with_running_total, skew_join, union_all
from dagloom.scratch import materialize, count_rows, save

# A block of this size takes about 200 MB in the worst case.
MAX_BLOCK_EDGES = 50_000
# Another level is worthwhile if the previous one left at most this fraction of its edges.
MAX_REMAINING_SHARE = 0.6
# Target range for the number of edges per task. Each task processes its blocks sequentially.
_MIN_TASK_EDGES = 5_000
_MAX_TASK_EDGES = 2_000_000

BlockFunction = Callable[[pa.Table], dict]
GraphFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class GraphLevel:
    """The ``count`` edges of a full or residual graph. They are read twice and should be cheap to scan."""

    edges: DataFrame
    count: int
    is_last: bool = False

    @staticmethod
    def first(edges: DataFrame, count: int) -> GraphLevel:
        """Create the level for a full graph, deriving ``home`` if it is missing and the ids lack locality."""
        if (
            count > MAX_BLOCK_EDGES
            and "home" not in edges.columns
            and not ids_are_local(edges, count)
        ):
            edges = with_locality_key(edges)
        return GraphLevel(edges, count)

    def next(self, remaining: DataFrame, count: int) -> GraphLevel | None:
        """Return the level for the ``remaining`` edges, or ``None`` if they should fall back to joins."""
        fits_one_block = count <= MAX_BLOCK_EDGES
        if count <= MAX_REMAINING_SHARE * self.count or (
            fits_one_block and not self.is_last
        ):
            return GraphLevel(remaining, count, is_last=fits_one_block)
        return None

    def annotate(
        self, block_fn: BlockFunction, added_columns: Mapping[str, DataType]
    ) -> DataFrame:
        """Return the edges with the columns that ``block_fn`` computes for each block, plus the ``block`` id."""
        input_columns = {field.name: field.dataType for field in self.edges.schema}
        names = list(input_columns)
        return self.transform(
            lambda block: {name: block[name] for name in names} | block_fn(block),
            input_columns | added_columns,
        )

    def transform(
        self, block_fn: BlockFunction, columns: Mapping[str, DataType]
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return its ``columns``, plus a ``block`` id increasing with ``home``."""
        max_edges = MAX_BLOCK_EDGES

        def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            buffered = []
            for batch in batches:
                table = pa.Table.from_batches([*buffered, batch])
                while len(table) > max_edges:
                    yield table[:max_edges]
                    table = table[max_edges:]
                buffered = table.to_batches()
            if buffered:
                yield pa.Table.from_batches(buffered)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block in enumerate(
                split_into_blocks(batches), start=TaskContext.get().partitionId() << 32
            ):
                result = pa.table(block_fn(block))
                yield from result.append_column(
                    "block", pa.repeat(block_id, len(result))
                ).to_batches()

        schema = StructType(
            [
                StructField(*column)
                for column in {**columns, "block": LongType()}.items()
            ]
        )
        return self._arranged().mapInArrow(process_partition, schema.toNullable())

    def _arranged(self) -> DataFrame:
        """Range-partition and sort the edges by ``home``, if present, and then by their lower-degree endpoint.

        This distributes a hub's edges across the blocks of its neighbours.
        """
        if self.is_last:
            return self.edges.repartition(1)
        keyed_edges = edge_endpoints(
            self.edges, node_degrees(self.edges), "inner"
        ).selectExpr(
            *self.edges.columns,
            *(
                f"{endpoint}_{direction}_degree"
                for endpoint in ("src", "dst")
                for direction in ("in", "out")
            ),
            "if(src_degree < dst_degree OR src_degree = dst_degree AND hash(src) < hash(dst), src, dst) AS anchor",
        )
        sort_keys = [name for name in ("home", "anchor") if name in keyed_edges.columns]
        # This stage is compute-heavy for its data size, so partitions must not be coalesced by size.
        parallelism = self.edges.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(parallelism, 2 + self.count // _MIN_TASK_EDGES),
            self.count // _MAX_TASK_EDGES,
        )
        return (
            keyed_edges.repartitionByRange(num_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("anchor")
        )


def pack_parts_into_blocks(edges: DataFrame) -> DataFrame:
    """Return ``(part, size, block)`` for each ``part`` small enough to stay whole, packing similar sizes together.

    Each block covers an offset range of half the limit, and its last part overflows that by less than half.
    """
    half_limit = (MAX_BLOCK_EDGES + 1) // 2
    part_sizes = (
        edges.groupBy("part")
        .agg(expr("count(1) AS size"))
        .filter(col("size") <= half_limit)
    )
    part_offsets = with_running_total(
        part_sizes, "offset", [], ["size", "part"], col("size")
    )
    return part_offsets.selectExpr("part", "size", f"offset DIV {half_limit} AS block")


def resolve_edges(
    edges: DataFrame,
    block_fn: BlockFunction,
    result_columns: Mapping[str, DataType],
    join_fallback: GraphFunction,
) -> DataFrame:
    """Return ``edges`` with the ``result_columns`` added.

    ``block_fn`` computes those columns for a block, and flags the edges that are still unresolved (``open``)
    and the edges required to resolve them (``needed``). ``join_fallback`` maps a whole graph to ``src``,
    ``dst`` and the result columns, covering at least the queried (``asked``) edges that have a result.
    """
    edges = materialize(edges)
    level = GraphLevel.first(edges.selectExpr("*", "true AS asked"), count_rows(edges))
    resolved_dfs = []
    while level:
        annotated = level.annotate(
            block_fn, {**result_columns, "open": BooleanType(), "needed": BooleanType()}
        )
        annotated = save(
            annotated, open="count_if(asked AND open)", needed="count_if(needed)"
        )
        resolved_dfs.append(annotated.rows.filter("asked AND NOT open"))
        if not annotated.totals["open"]:
            break
        remaining = (
            annotated.rows.filter("needed")
            .withColumn("asked", expr("asked AND open"))
            .select(level.edges.columns)
        )
        level = level.next(remaining, annotated.totals["needed"])
    else:
        resolved_dfs.append(
            materialize(
                remaining.filter("asked").join(
                    join_fallback(remaining), ["src", "dst"], "left"
                )
            )
        )
    return union_all(df.select(*edges.columns, *result_columns) for df in resolved_dfs)


def propagate(
    level: GraphLevel, block_fn: BlockFunction, total: str, join_fallback: GraphFunction
) -> DataFrame:
    """Propagate values along edges, returning partial ``(node, value)`` rows to combine with SQL aggregate ``total``.

    ``block_fn`` computes each edge's ``value`` from its ``weight`` and any initial value (``head_start``)
    that other blocks propagate to its ``src``. The edges ``needed`` by other blocks form a smaller,
    self-contained subgraph. It is solved first, using ``join_fallback`` if necessary, and provides the
    initial values from which each block computes its remaining edges.
    """
    columns = level.edges.columns
    value_type = level.edges.schema["weight"].dataType
    blocks = save(
        level.annotate(block_fn, {"value": value_type, "needed": BooleanType()}),
        needed="count_if(needed)",
    )
    if not blocks.totals["needed"]:
        return blocks.rows.selectExpr("dst AS node", "value")

    subgraph = blocks.rows.filter("needed").select(*columns)
    next_level = level.next(subgraph, blocks.totals["needed"])
    subgraph_values = (
        propagate(next_level, block_fn, total, join_fallback)
        if next_level
        else join_fallback(subgraph).toDF("node", "value")
    )
    subgraph_values = materialize(
        subgraph_values.groupBy("node").agg(expr(f"{total}(value) AS value"))
    )

    def finalize_block(block: pa.Table) -> pa.Table:
        return pa.table({"node": block["dst"], "value": block_fn(block)["value"]})

    local_edges = skew_join(
        blocks.rows.filter("NOT needed"),
        subgraph_values.toDF("src", "head_start"),
        "src",
        "left",
    )
    local_edges = local_edges.selectExpr(
        "block", "src", "dst", "weight", "coalesce(head_start, 0) AS head_start"
    )
    return subgraph_values.union(
        local_edges.groupBy("block").applyInArrow(
            finalize_block, subgraph_values.schema
        )
    )

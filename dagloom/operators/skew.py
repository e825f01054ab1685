"""Skew-resistant joins and running totals."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from dagloom.scratch import materialize, count_rows, save

# Assumes narrow rows (a few numbers and short strings), giving a hash table of some tens of megabytes.
MAX_BROADCAST_ROWS = 200_000
# A join key that produces at most this many output rows is not worth splitting.
MIN_CELL_ROWS = 10_000
_BUCKETS_PER_PARTITION = 8


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    isolate: bool = True,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation by the join key before or after
    the join silently disables this. Adding a hash of the key as an extra join key forces dedicated
    shuffles. In outer, semi and anti joins the skewed side must be ``left``.

    The hash is shuffled with every row and does not compress. If no adjacent step groups or joins
    by the same key, the join already has its own shuffles, and ``isolate=False`` avoids that overhead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not isolate:
        return left.join(right, keys, how)
    hash_inputs = keys
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        # Cast to a common type, since equal values of different types can hash differently.
        hash_inputs = [
            f"CAST({key} AS {dtype})"
            for key, dtype in left.select(keys).union(right.select(keys)).dtypes
        ]
    key_hash = f"hash({', '.join(hash_inputs)}) AS _key_hash"
    joined = left.selectExpr("*", key_hash).join(
        right.selectExpr("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def product_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner equi-join two DataFrames, balancing tasks by output row count. Both sides are read twice.

    AQE detects skew from input bytes, so it misses a key with a few thousand rows on each side. Such keys
    are salted over a two-dimensional grid: each left row is hashed to one grid row and replicated across
    all columns, and each right row is hashed to one column and replicated across all grid rows, so every
    pair matches in exactly one cell.
    """
    keys = [on] if isinstance(on, str) else list(on)
    tagged_keys = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        expr("greatest(count_if(_is_left), 1D) AS _left"),
        expr("greatest(count_if(NOT _is_left), 1D) AS _right"),
    )
    hot_keys = save(
        key_counts.filter(f"_left * _right > {MIN_CELL_ROWS}"),
        pairs="sum(_left * _right)",
    )
    if not hot_keys.count:
        return skew_join(left, right, keys)

    rows_per_cell = max(
        MIN_CELL_ROWS,
        hot_keys.totals["pairs"]
        / (_BUCKETS_PER_PARTITION * get_shuffle_parallelism(left.sparkSession)),
    )
    num_cells = ceil(expr("_left * _right") / rows_per_cell)
    grid_height = least(ceil(sqrt(num_cells * expr("_left / _right"))), num_cells)
    # Safe to broadcast: each of these keys spans more than one cell, so there are fewer keys than cells.
    grids = hot_keys.rows.filter(num_cells > 1).select(
        *keys,
        grid_height.alias("_rows"),
        ceil(num_cells / grid_height).alias("_columns"),
    )

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        with_grid = df.join(broadcast(grids), keys, "left").fillna(
            1, ["_rows", "_columns"]
        )
        salt = pmod(xxhash64(*df.columns), f"{salt_axis}s").alias(salt_axis)
        replicas = expr(f"explode(sequence(0, {replica_axis}s - 1)) AS {replica_axis}")
        return repartition_by_keys(
            with_grid.select(*df.columns, salt, replicas), *keys, "_row", "_column"
        )

    joined = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), [*keys, "_row", "_column"]
    )
    return joined.drop("_row", "_column")


def prepare_lookup(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize a narrow lookup table and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Without a hint Spark may broadcast the other side, whose size it misestimates after an ``explode``.
    """
    lookup = materialize(df)
    return lookup.hint(
        "broadcast"
        if count_rows(lookup) <= (max_rows or MAX_BROADCAST_ROWS)
        else "merge"
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, so AQE cannot coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_parallelism(df.sparkSession), *keys)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before coalescing, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order: Sequence[str],
    amount: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows of the same group.

    Without ``amount`` this numbers each group's rows from 0. A plain window would sort a whole group in
    one task, so the rows are instead range-partitioned, summed within each partition, and offset by the
    totals of the preceding partitions. ``order`` should be unique within a group; ``group_cols`` may be empty.
    """
    partitioned = df.withColumn(
        "_amount", lit(1) if amount is None else amount
    ).repartitionByRange(*group_cols, *order)
    with_range_id = materialize(partitioned.withColumn("_range", spark_partition_id()))

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.sum("_amount").over(window)

    # Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    offsets = (
        with_range_id.groupBy(*group_cols, "_range")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *group_cols, "_range", sum_preceding(group_cols, ["_range"]).alias("_shift")
        )
        .filter("_shift IS NOT NULL")
    )
    total = coalesce("_shift", lit(0)) + coalesce(
        sum_preceding([*group_cols, "_range"], order), lit(0)
    )
    return with_range_id.join(
        broadcast(offsets), [*group_cols, "_range"], "left"
    ).select(*df.columns, total.alias(output_col))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)

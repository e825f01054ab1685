"""Helpers for building array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    array_repeat,
    call_function,
    coalesce,
    explode,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

# Up to this size, a linear scan is faster than a binary search.
_SHORT_ARRAY_MAX_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, like a let binding.

    Spark otherwise re-evaluates an expression for every element when it is used inside a lambda.
    """
    return transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    The optimizer inlines a regular column's expression into the filters and lambdas that reference it,
    but never inlines the output of a generator.
    """
    return explode(F.array(value))


def iterate_while(
    initial_state: Column,
    condition: Callable[[Column], Column],
    step: Callable[[Column], Column],
    max_iterations: Column,
) -> Column:
    """Repeatedly apply ``step`` to ``initial_state`` while ``condition`` holds.

    ``condition`` must become false within ``max_iterations`` steps. ``aggregate`` cannot exit early and copies
    its state on every iteration, so iterations run in batches of doubling size. Once the loop has finished,
    each remaining batch is skipped with a single check.
    """

    def run_iteration(state: Column, _: Column) -> Column:
        return when(condition(state), step(state)).otherwise(state)

    def run_batch(state: Column, exponent: Column) -> Column:
        iterations = array_repeat(lit(0), call_function("shiftleft", lit(1), exponent))
        return when(
            condition(state), aggregate(iterations, state, run_iteration)
        ).otherwise(state)

    return aggregate(
        sequence(lit(0), log2(max_iterations + 1).cast("int")), initial_state, run_batch
    )


def deduplicate_by_name(entries: Column) -> Column:
    """Keep the first struct for each ``name``, preserving order."""

    def keep_first(all_entries: Column) -> Column:
        names = array_distinct(all_entries["name"])
        return with_index_lookup(
            all_entries["name"],
            lambda index_of: transform(names, lambda name: all_entries[index_of(name)]),
        )

    return let(entries, keep_first)


def with_index_lookup(
    values: Column, body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that returns a value's first zero-based index in ``values``, or -1 if absent.

    Large arrays are sorted once and binary searched, so looking up every element is not quadratic.
    """

    def bind_lookup(array: Column) -> Column:
        def index_of(index: Column, value: Column) -> Column:
            search_result = coalesce(
                get(index["at"], binary_search(index["value"], value)), lit(-1)
            )
            return when(
                index.isNull(), (array_position(array, value) - 1).cast("int")
            ).otherwise(search_result)

        sorted_pairs = sort_array(
            transform(
                array, lambda value, i: struct(value.alias("value"), i.alias("at"))
            )
        )
        sorted_index = let(
            sorted_pairs,
            lambda pairs: struct(
                pairs["value"].alias("value"), pairs["at"].alias("at")
            ),
        )
        return let(
            when(size(array) > _SHORT_ARRAY_MAX_SIZE, sorted_index),
            lambda index: body(lambda value: index_of(index, value)),
        )

    return let(values, bind_lookup)


def binary_search(values: Column, value: Column) -> Column:
    """Return the first zero-based index of ``value`` in the ascending array ``values``, or -1 if absent.

    Both arguments are evaluated at every step, so they must be column references or lambda variables.
    """

    def advance(lower_bound: Column, bit: Column) -> Column:
        candidate = lower_bound + call_function("shiftleft", lit(1), bit)
        return when(get(values, candidate - 1) < value, candidate).otherwise(
            lower_bound
        )

    bits = sequence(log2(size(values) + 1).cast("int"), lit(0))
    return aggregate(
        bits, lit(0), advance, lambda i: when(get(values, i) == value, i).otherwise(-1)
    )

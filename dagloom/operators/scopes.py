"""Join-based variable resolution for scopes with too many parameters to fit in one row.

A script's variable count is bounded by its source size, so ``dagloom.functions.variables`` resolves
them within the row. Parameters loaded from a table have no such bound. These operators give the same
results with one row per parameter, at the cost of one pass per nesting level. ``scope`` is the name
of the column that partitions variable lookups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
)

from dagloom.functions import references
from dagloom.functions.variables import braced, is_placeholder, split_segments
from dagloom.operators.parameters import placeholder_refs
from dagloom.operators.skew import with_running_total, skew_join, union_all
from dagloom.scratch import materialize, save


def needed_variables(
    declarations: DataFrame, assignments: DataFrame, scope: str = "path"
) -> DataFrame:
    """Return one ``(scope, ord, kind, name, value)`` row per required variable. Both inputs have this schema.

    The last declaration of a name takes precedence but keeps the position of the first. ``assignments``
    has one row per name; those referenced by placeholders, at any depth, are ordered after the declarations.
    """
    declarations = materialize(declarations)
    key_columns = [scope, "name"]
    latest_declarations = declarations.groupBy(*key_columns).agg(
        expr("min(ord) AS place"), expr("max_by(struct(kind, value), ord) AS last")
    )
    latest_declarations = materialize(
        latest_declarations.selectExpr(
            *key_columns, "last.kind", "last.value", "false AS assigned", "place"
        )
    )
    candidates = assignments.selectExpr(
        *key_columns, "kind", "value", "true AS assigned", "ord AS place"
    )
    unreferenced = candidates.join(latest_declarations, key_columns, "left_anti")

    required_dfs = [latest_declarations]
    frontier = declarations
    while True:
        referenced_names = (
            placeholder_refs(frontier, scope)
            .selectExpr(scope, "ref AS name", "true AS wanted")
            .distinct()
        )
        flagged = save(
            unreferenced.join(referenced_names, key_columns, "left"),
            wanted="count(wanted)",
        )
        if not flagged.totals["wanted"]:
            break
        frontier, unreferenced = (
            flagged.rows.filter(condition).drop("wanted")
            for condition in ("wanted", "wanted IS NULL")
        )
        required_dfs.append(frontier)
    numbered = with_running_total(
        union_all(required_dfs), "number", [scope], ["assigned", "place"]
    )
    return numbered.selectExpr(scope, "int(number) AS ord", "kind", "name", "value")


def resolve_variables(params: DataFrame, scope: str = "path") -> DataFrame:
    """Resolve nested placeholders and return ``(scope, ord, name, value, status)``. Names must be unique per scope."""
    key_columns = [scope, "ord", "name"]
    state = save(
        params.selectExpr(
            *key_columns,
            "value AS template",
            "string(NULL) AS value",
            "false AS unknown",
        ),
        waiting="count_if(value IS NULL)",
    )
    previous_pending_count = None
    while state.totals["waiting"] not in (0, previous_pending_count):
        previous_pending_count = state.totals["waiting"]
        segment_columns = posexplode(split_segments(col("template"))).alias(
            "pos", "piece"
        )
        segments = state.rows.filter("value IS NULL").select(
            *key_columns, segment_columns
        )
        placeholder_values = state.rows.select(
            scope, braced(col("name")).alias("piece"), "value", "unknown"
        )
        substituted = skew_join(
            segments, placeholder_values, [scope, "piece"], "left"
        ).select(
            *key_columns,
            expr("struct(pos, if(unknown IS NULL, piece, value) AS text) AS part"),
            coalesce("unknown", is_placeholder(col("piece"))).alias("unknown"),
        )
        collected_segments = substituted.groupBy(*key_columns).agg(
            expr("sort_array(collect_list(part)).text AS texts"),
            expr("max(unknown) AS any_unknown"),
        )
        state = state.advance(
            state.rows.join(collected_segments, key_columns, "left").selectExpr(
                *key_columns,
                "template",
                "coalesce(value, aggregate(coalesce(texts, array()), '', (done, text) -> concat(done, text))) AS value",
                "coalesce(any_unknown, unknown) AS unknown",
            )
        )
    status_expr = "CASE WHEN value IS NULL THEN 'circular' WHEN unknown THEN 'unresolved' ELSE 'ok' END AS status"
    return state.rows.selectExpr(*key_columns, "value", status_expr)


def expand_braces(
    refs: DataFrame, variables: DataFrame, scope: str = "path"
) -> DataFrame:
    """Substitute the scope's variables, in ``ord`` order, into the ``{name}`` placeholders of each ``token``."""
    return _expand_placeholders(
        refs, variables, scope, braced(col("name")), references.replace_braces
    )


def expand_sql_vars(
    refs: DataFrame, variables: DataFrame, scope: str = "path"
) -> DataFrame:
    """Substitute the scope's variables, in ``ord`` order, into the ``${var.name}`` placeholders of each ``token``."""
    return _expand_placeholders(
        refs,
        variables,
        scope,
        braced(expr("concat('var.', name)")),
        references.replace_sql_variable,
    )


def _expand_placeholders(
    refs: DataFrame,
    variables: DataFrame,
    scope: str,
    placeholder: Column,
    replace: Callable[..., Column],
) -> DataFrame:
    """Expand tokens iteratively. Each pass substitutes the next variable whose braced ``placeholder`` is in the token."""
    variable_lookup = variables.filter("value IS NOT NULL").select(
        scope,
        placeholder.alias("span"),
        struct("ord", "name", "value").alias("variable"),
    )
    key_columns = [scope, "raw"]
    refs = materialize(refs)
    tokens = refs.selectExpr(scope, "token AS raw").distinct()
    state = save(
        tokens.selectExpr("*", "raw AS text", "-1 AS applied", "true AS open"),
        open="count_if(open)",
    )
    while state.totals["open"]:
        spans = state.rows.filter("open").select(
            *key_columns,
            "applied",
            explode(_extract_braced_spans(col("text"))).alias("span"),
        )
        pending_by_token = (
            skew_join(spans, variable_lookup, [scope, "span"])
            .filter("variable.ord > applied")
            .groupBy(*key_columns)
        )
        replaced = replace(col("text"), col("next.name"), col("next.value"))
        state = state.advance(
            state.rows.join(
                pending_by_token.agg(expr("min(variable) AS next")), key_columns, "left"
            ).select(
                *key_columns,
                coalesce(replaced, "text").alias("text"),
                col("next.ord").alias("applied"),
                coalesce(replaced.contains("{"), lit(False)).alias("open"),
            )
        )
    expanded_tokens = state.rows.selectExpr(scope, "raw AS token", "text")
    return (
        skew_join(refs, expanded_tokens, [scope, "token"])
        .withColumn("token", col("text"))
        .select(*refs.columns)
    )


def _extract_braced_spans(text: Column) -> Column:
    """Return every substring from a ``{`` to any later ``}``, since variable names may contain braces."""
    longest_spans = regexp_extract_all(text, lit(r"(?s)(?=(\{.*\}))"), 1)
    return flatten(
        transform(
            longest_spans,
            lambda span: transform(
                sequence(lit(1), regexp_count(span, lit(r"\}"))),
                lambda count: concat(
                    call_function("substring_index", span, lit("}"), count), lit("}")
                ),
            ),
        )
    )

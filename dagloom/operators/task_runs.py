"""Resolve each task's variables and upstream objects after its parameters override the script's defaults.

Each script is parsed once, regardless of how many tasks run it. Scripts are joined to tasks last, so the
duplicated script data is never shuffled, and tasks without parameters reuse the script's default results.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from dagloom.functions import references, variables
from dagloom.functions.arrays import deduplicate_by_name, let, evaluate_once
from dagloom.operators import scopes
from dagloom.operators.references import scan_scripts
from dagloom.operators.skew import skew_join, repartition_by_keys
from dagloom.operators.upstreams import filter_known_objects
from dagloom.scratch import materialize, save

# Tasks with more parameters than this are resolved with joins instead of within a single row.
MAX_PARAMS_PER_ROW = 500


def task_variables(
    tasks: DataFrame,
    params: DataFrame,
    scripts: DataFrame,
    max_params_per_row: int = MAX_PARAMS_PER_ROW,
) -> DataFrame:
    """Return each task's resolved variables as ``(task_id, ord, name, value, status)``.

    A task's non-null parameters are treated as declarations appended after those of its script.
    """
    parsed_scripts = _with_parsed_parameters(scripts).select(
        "*", evaluate_once(variables.script_variables("source")).alias("defaults")
    )
    runs = _TaskRuns(tasks, params, parsed_scripts.drop("source"), max_params_per_row)
    resolved_vars = when(isnull("overrides"), col("defaults")).otherwise(
        _resolve_variables_with_overrides()
    )
    exploded = runs.ordinary.select(
        "task_id", posexplode(resolved_vars).alias("ord", "variable")
    )
    result = exploded.select("task_id", "ord", "variable.*")
    return (
        result
        if runs.oversized is None
        else result.unionByName(runs.oversized_variables())
    )


def task_upstreams(
    tasks: DataFrame,
    params: DataFrame,
    scripts: DataFrame,
    catalog: DataFrame,
    max_params_per_row: int = MAX_PARAMS_PER_ROW,
) -> DataFrame:
    """Return ``(task_id, object, by_default)`` for each object that a task reads.

    ``by_default`` indicates whether the script also reads the object with its default variable values.
    """
    parsed_scripts = scan_scripts(_with_parsed_parameters(scripts)).selectExpr(
        "path",
        "declared",
        "assigned",
        "array_distinct(refs.raw_token) AS raw_tokens",
        "array_distinct(refs.token) AS defaults",
    )
    runs = _TaskRuns(
        tasks.filter("script_path IS NOT NULL"),
        params,
        parsed_scripts,
        max_params_per_row,
    )

    def expand_tokens(resolved_vars: Column) -> Column:
        return array_distinct(
            transform(
                "raw_tokens",
                lambda token: references.substitute_variables(token, resolved_vars),
            )
        )

    tokens = when(isnull("overrides"), col("defaults")).otherwise(
        let(_resolve_variables_with_overrides(), expand_tokens)
    )
    objects = runs.ordinary.select(
        "task_id", explode(tokens).alias("object"), "defaults"
    )
    if runs.oversized is not None:
        resolved_vars = runs.oversized_variables()
        raw_tokens = runs.oversized.selectExpr(
            "task_id", "explode(raw_tokens) AS token", "defaults"
        )
        expanded_tokens = scopes.expand_sql_vars(
            scopes.expand_braces(raw_tokens, resolved_vars, "task_id"),
            resolved_vars,
            "task_id",
        )
        objects = objects.union(expanded_tokens.distinct())
    flagged_objects = objects.selectExpr(
        "task_id", "object", "array_contains(defaults, object) AS by_default"
    )
    return filter_known_objects(flagged_objects, catalog)


def _with_parsed_parameters(scripts: DataFrame) -> DataFrame:
    source = col("source")
    return scripts.select(
        "path",
        "source",
        variables.extract_declarations(source).alias("declared"),
        variables.extract_assignments(source).alias("assigned"),
    )


@functools.cache
def _resolve_variables_with_overrides() -> Column:
    declarations = expr("concat(coalesce(declared, array()), overrides)")
    return variables.resolve_parameters(
        variables.select_required_parameters(
            declarations, expr("coalesce(assigned, array())")
        )
    )


class _TaskRuns:
    """Tasks joined to their parsed scripts, split by whether their parameters fit in a single row.

    ``ordinary`` holds the tasks within the limit, with their parameters in ``overrides`` (null if they have none).
    ``oversized`` holds the remaining tasks, or is ``None`` if there are none.
    """

    def __init__(
        self,
        tasks: DataFrame,
        params: DataFrame,
        parsed_scripts: DataFrame,
        max_params_per_row: int,
    ) -> None:
        tasks = tasks.selectExpr("task_id", "script_path AS path")
        self._params = params = params.filter("value IS NOT NULL").withColumn(
            "kind", lit("task")
        )
        self.oversized = None
        oversized_ids = save(
            params.groupBy("task_id").count().filter(col("count") > max_params_per_row)
        )
        if oversized_ids.count:
            parsed_scripts = materialize(parsed_scripts)
            self.oversized = materialize(
                skew_join(
                    tasks.join(oversized_ids.rows, "task_id"),
                    parsed_scripts,
                    "path",
                    "left",
                )
            )
            tasks, params = (
                skew_join(df, oversized_ids.rows, "task_id", "left_anti")
                for df in (tasks, params)
            )

        overrides_sql = "sort_array(collect_list(struct(ord, struct(kind, name, value) AS param))).param AS overrides"
        tasks_with_overrides = tasks.join(
            params.groupBy("task_id").agg(expr(overrides_sql)), "task_id", "left"
        )
        resolvable_tasks = tasks_with_overrides.filter(
            "path IS NOT NULL OR overrides IS NOT NULL"
        )
        # Most tasks run no script. Salt the join key so that their null paths do not all land in one partition.
        salted_tasks = repartition_by_keys(resolvable_tasks, "task_id").selectExpr(
            "*", "if(path IS NULL, task_id, 0) AS salt"
        )
        # The optimizer would rewrite a plain literal salt as a filter and drop it from the partitioning keys.
        self.ordinary = skew_join(
            salted_tasks,
            parsed_scripts.withColumn("salt", evaluate_once(lit(0))),
            ["path", "salt"],
            "left",
        )

    def oversized_variables(self) -> DataFrame:
        """Resolve the variables of the oversized tasks, returning one row per task and variable."""

        def explode_entries(entries: Column) -> DataFrame:
            exploded = self.oversized.select(
                "task_id", posexplode(entries).alias("ord", "entry")
            )
            return exploded.select("task_id", "ord", "entry.*")

        overrides = skew_join(self._params, self.oversized, "task_id", "left_semi")
        # A parameter's ord is a 32-bit int, so this offset sorts it after every declaration in the script.
        declarations = explode_entries(col("declared")).unionByName(
            overrides.withColumn("ord", col("ord") + 2**32)
        )
        assignments = explode_entries(
            transform(deduplicate_by_name(col("assigned")), variables.unquoted)
        )
        return scopes.resolve_variables(
            scopes.needed_variables(declarations, assignments, "task_id"), "task_id"
        )

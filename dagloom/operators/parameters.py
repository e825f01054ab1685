"""Extract parameters and variables from a corpus of ``(path, source)`` scripts, one row per entry.

Each operator makes a single pass over the source with no shuffle. ``ord`` is the zero-based position within a script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, posexplode, transform

from dagloom.functions import variables
from dagloom.functions.arrays import deduplicate_by_name


def widget_params(scripts: DataFrame) -> DataFrame:
    """Return ``(path, ord, kind, name, value)`` for every text widget, in source order."""
    return _explode_with_position(
        scripts, variables.extract_widget_declarations(col("source"))
    )


def conf_params(scripts: DataFrame) -> DataFrame:
    """Return ``(path, ord, kind, name, value)`` for every session variable that is set, in source order."""
    return _explode_with_position(
        scripts, variables.extract_conf_declarations(col("source"))
    )


def declared_params(scripts: DataFrame) -> DataFrame:
    """Return all widgets followed by all session variables, including duplicates."""
    return _explode_with_position(
        scripts, variables.extract_declarations(col("source"))
    )


def assignments(scripts: DataFrame) -> DataFrame:
    """Return the first value assigned to each name, with quotes stripped. Values are not evaluated."""
    first_assignments = deduplicate_by_name(
        variables.extract_assignments(col("source"))
    )
    return _explode_with_position(
        scripts, transform(first_assignments, variables.unquoted)
    )


def placeholder_refs(params: DataFrame, scope: str = "path") -> DataFrame:
    """Return the edges of the variable dependency graph, one ``(scope, name, ref)`` row per placeholder in a value."""
    return params.select(
        scope, "name", explode(variables.placeholders(col("value"))).alias("ref")
    )


def needed_variables(scripts: DataFrame) -> DataFrame:
    """Return the effective declaration of each name, followed by the assignments that declarations depend on."""
    source = col("source")
    return _explode_with_position(
        scripts,
        variables.select_required_parameters(
            variables.extract_declarations(source),
            variables.extract_assignments(source),
        ),
    )


def resolve_variables(scripts: DataFrame) -> DataFrame:
    """Return ``(path, ord, name, value, status)`` for the required variables, with nested placeholders resolved."""
    return _explode_with_position(scripts, variables.script_variables("source"))


def resolve_script_variables(scripts: DataFrame) -> DataFrame:
    """Replace ``source`` with the script's resolved ``variables``, an ``array<struct<name, value>>``."""
    resolved = variables.script_variables("source")
    name_value_pairs = transform(
        resolved, lambda variable: variable.dropFields("status")
    )
    return scripts.withColumn("variables", name_value_pairs).drop("source")


def variable_errors(resolved: DataFrame) -> DataFrame:
    """Return ``(path, name, status)`` for the variables that are ``circular`` or ``unresolved``."""
    return resolved.filter("status <> 'ok'").select("path", "name", "status")


def _explode_with_position(scripts: DataFrame, entries: Column) -> DataFrame:
    return scripts.select("path", posexplode(entries).alias("ord", "entry")).select(
        "path", "ord", "entry.*"
    )

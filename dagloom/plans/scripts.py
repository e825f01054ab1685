"""Queries on script source code: export payloads, parameters, variables and candidate references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dagloom.operators import audits, exports, parameters, references
from dagloom.sources.tables import Tables


def decode_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each export payload, returning its source text or the decoding error."""
    decoded_df = exports.decode_exports(Tables(spark, data_dir).exports)
    return decoded_df.select("export_id", "path", "is_deleted", "source", "error")


def widget_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name and default value of every text widget that a script declares."""
    return parameters.widget_params(Tables(spark, data_dir).scripts)


def conf_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the session variables that each script sets for its SQL cells."""
    return parameters.conf_params(Tables(spark, data_dir).scripts)


def declared_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each script's declared parameters, ordered so that later ones override earlier ones."""
    return parameters.declared_params(Tables(spark, data_dir).scripts)


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first value assigned to each variable in each script."""
    return parameters.assignments(Tables(spark, data_dir).scripts)


def placeholder_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the placeholder names referenced by each declared parameter."""
    return parameters.placeholder_refs(declared_params(spark, data_dir))


def needed_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each script's declared parameters and the assignments they depend on, before substitution."""
    return parameters.needed_variables(Tables(spark, data_dir).scripts)


def resolve_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each script's variables, returning their expanded values and resolution status."""
    return parameters.resolve_variables(Tables(spark, data_dir).scripts)


def variable_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular and unresolved variables, which can cause dependencies to be missed."""
    return parameters.variable_errors(resolve_variables(spark, data_dir))


def split_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each script into the blocks that are scanned for references."""
    return references.split_blocks(Tables(spark, data_dir).scripts)


def from_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the token after every FROM."""
    return references.from_refs(split_blocks(spark, data_dir))


def join_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the token after every JOIN."""
    return references.join_refs(split_blocks(spark, data_dir))


def table_call_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table name passed as a string literal to every ``spark.table`` call."""
    return references.table_call_refs(split_blocks(spark, data_dir))


def block_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each block's distinct FROM, JOIN and ``spark.table`` candidate references."""
    return references.block_refs(split_blocks(spark, data_dir))


def clean_block_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidate references with stricter matching: whole keywords, no imports, no trailing punctuation."""
    return references.block_refs(split_blocks(spark, data_dir), clean=True)


def expand_braces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substitute each script's variables into the brace placeholders of its candidate references."""
    return references.explode_refs(
        references.scan_scripts(Tables(spark, data_dir).scripts, sql_style=False)
    )


def expand_sql_vars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substitute variables into both the brace and SQL-style placeholders of candidate references."""
    return references.explode_refs(
        references.scan_scripts(Tables(spark, data_dir).scripts)
    )


def unexpanded_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references that still contain a placeholder after substitution, leaving gaps in the lineage."""
    return audits.unexpanded_refs(
        references.scan_scripts(Tables(spark, data_dir).scripts)
    )

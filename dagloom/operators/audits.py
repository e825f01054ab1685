"""Lineage audits that detect missed reads and false-positive reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    replace,
    rtrim,
)

from dagloom.functions import patterns
from dagloom.functions.arrays import evaluate_once
from dagloom.functions.references import (
    strip_comment_lines,
    without_trailing_punctuation,
)
from dagloom.operators.catalog import catalog_names, with_object_name
from dagloom.operators.references import explode_refs, scan_scripts
from dagloom.operators.skew import skew_join
from dagloom.operators.upstreams import get_distinct_tokens, filter_known_objects


def unexpanded_refs(scanned: DataFrame) -> DataFrame:
    """Return ``(path, token, ref_count, first_block_no)`` for tokens that still contain a placeholder."""
    return (
        explode_refs(scanned)
        .filter(col("token").rlike(patterns.PLACEHOLDER))
        .groupBy("path", "token")
        .agg(expr("count(1) AS ref_count"), expr("min(block_no) AS first_block_no"))
    )


def near_miss_refs(scanned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(path, token, object, matched_on)`` for tokens that match a catalog table only after normalization.

    Case, backticks and trailing punctuation are ignored. ``matched_on`` is ``full`` for the fully
    qualified name and ``short`` if the catalog level was omitted.
    """
    table_names = catalog_names(catalog)
    name_variants = (
        table_names.selectExpr(
            "object",
            "stack(2, lower(object), true, concat(lower(table_schema), '.', lower(table_name)), false)"
            " AS (spelling, whole)",
        )
        .groupBy("spelling", "object")
        .agg(expr("if(max(whole), 'full', 'short') AS matched_on"))
    )
    unmatched_tokens = skew_join(
        get_distinct_tokens(scanned), table_names, "object", "left_anti"
    ).select(
        "path",
        col("object").alias("token"),
        lower(without_trailing_punctuation(replace("object", lit("`")))).alias(
            "spelling"
        ),
    )
    return skew_join(unmatched_tokens, name_variants, "spelling").select(
        "path", "token", "object", "matched_on"
    )


def comment_only_reads(scripts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(path, object)`` for reads that are no longer found once comment lines are stripped."""
    with_stripped = scripts.select(
        "path",
        "source",
        evaluate_once(strip_comment_lines(col("source"))).alias("stripped"),
    )
    commented_scripts = with_stripped.filter("stripped <> source")
    original_refs = scan_scripts(commented_scripts).selectExpr(
        "path", "refs.token AS written", "stripped AS source"
    )
    comment_only_refs = scan_scripts(original_refs).selectExpr(
        "path", "explode(array_except(written, refs.token)) AS object"
    )
    return filter_known_objects(comment_only_refs, catalog)


def path_source_tables(scanned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(path, object, location, stored_table)``, mapping each direct file read to its catalog table, if any.

    Each location is matched to a table's storage path by longest folder prefix.
    """
    location = rtrim(regexp_extract("object", patterns.FILE_READ, 1), lit("/"))
    file_reads = (
        get_distinct_tokens(scanned)
        .filter(col("object").rlike(patterns.FILE_READ))
        .select("path", "object", location.alias("location"))
    )
    path_prefixes = expr(
        "transform(sequence(1, size(split(location, '/'))), depth -> substring_index(location, '/', depth))"
    )
    table_locations = (
        with_object_name(catalog)
        .groupBy(rtrim("storage_path", lit("/")).alias("folder"))
        .agg(expr("min(object) AS stored_table"))
        .filter("folder <> ''")
    )
    return (
        skew_join(
            file_reads.withColumn("folder", explode(path_prefixes)),
            table_locations,
            "folder",
            "left",
        )
        .groupBy("path", "object", "location")
        .agg(
            expr(
                "max_by(stored_table, if(stored_table IS NULL, 0, length(folder))) AS stored_table"
            )
        )
    )

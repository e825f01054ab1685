"""Identify which of a script's candidate references are catalog tables or file sources.

All operators take the result of ``scan_scripts`` and preserve its passthrough columns. Tokens are
deduplicated within each script's row, so the catalog join is the only shuffle they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    transform,
)

from dagloom.functions.patterns import PATH_MARKERS
from dagloom.functions.references import is_path_source
from dagloom.operators.catalog import catalog_names, catalog_objects
from dagloom.operators.references import get_passthrough_columns
from dagloom.operators.skew import skew_join


def get_distinct_tokens(scanned: DataFrame) -> DataFrame:
    """Return each script's distinct expanded tokens in the ``object`` column."""
    return scanned.selectExpr(
        *get_passthrough_columns(scanned),
        "explode(array_distinct(refs.token)) AS object",
    )


def known_tables(scanned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(object, object_kind)`` for tokens that exactly match a catalog name, deduplicated per script.

    This filters out temporary views, common table expressions and imports.
    """
    matched_tokens = skew_join(
        get_distinct_tokens(scanned), catalog_names(catalog), "object", "left_semi"
    )
    return matched_tokens.selectExpr(
        *get_passthrough_columns(scanned), "object", "'table' AS object_kind"
    )


def path_sources(
    scanned: DataFrame, markers: Sequence[str] = PATH_MARKERS
) -> DataFrame:
    """Return ``(object, object_kind)`` for references that read files, without validating or deduplicating them."""
    tokens = scanned.selectExpr(
        *get_passthrough_columns(scanned),
        "explode(refs.token) AS object",
        "'path' AS object_kind",
    )
    return tokens.filter(is_path_source(col("object"), markers))


def extract_all_reads(
    scanned: DataFrame, catalog: DataFrame, markers: Sequence[str] = PATH_MARKERS
) -> DataFrame:
    """Return the union of ``known_tables`` and ``path_sources`` in a single pass over the scripts.

    Tables also include their catalog ``entry``, and file sources their ``block_no`` and ``kind``.
    """

    def build_candidate(
        token: Column, object_kind: str, block_no: Column, kind: Column
    ) -> Column:
        return struct(
            token.alias("object"),
            lit(object_kind).alias("object_kind"),
            lit(block_no).alias("block_no"),
            lit(kind).alias("kind"),
        )

    table_candidates = transform(
        array_distinct("refs.token"),
        lambda token: build_candidate(token, "table", None, None),
    )
    file_candidates = transform(
        F.filter("refs", lambda ref: is_path_source(ref["token"], markers)),
        lambda ref: build_candidate(ref["token"], "path", ref["block_no"], ref["kind"]),
    )
    candidates = scanned.select(
        *get_passthrough_columns(scanned),
        inline(concat(table_candidates, file_candidates)),
    )
    return skew_join(candidates, catalog_objects(catalog), "object", "left").filter(
        "object_kind = 'path' OR entry IS NOT NULL"
    )


def upstream_objects(
    scanned: DataFrame, catalog: DataFrame, markers: Sequence[str] = PATH_MARKERS
) -> DataFrame:
    """Return ``(path, pos, object, object_kind)``, ranking tables in catalog order, then file sources in text order."""
    window = Window.partitionBy("path").orderBy(
        desc("object_kind"),
        expr("if(object_kind = 'table', entry, NULL)"),
        "block_no",
        "kind",
        "object",
    )
    reads = extract_all_reads(scanned, catalog, markers)
    return reads.select(
        "path", row_number().over(window).alias("pos"), "object", "object_kind"
    )


def extract_distinct_reads(scanned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per script and ``object`` read, whether it is a table, a file source or both."""
    return filter_known_objects(get_distinct_tokens(scanned), catalog)


def filter_known_objects(tokens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows of ``tokens`` whose ``object`` is a catalog name or a file source."""
    catalog_lookup = (
        catalog_names(catalog)
        .select("object")
        .distinct()
        .withColumn("listed", lit(True))
    )
    joined = skew_join(tokens, catalog_lookup, "object", "left")
    return joined.filter(col("listed") | is_path_source(col("object"))).select(
        *tokens.columns
    )

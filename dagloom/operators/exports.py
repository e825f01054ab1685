"""Decode the notebook export feed and determine the current revision of each notebook."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    is_valid_utf8,
    octet_length,
    regexp_replace,
    try_validate_utf8,
    unbase64,
    unix_micros,
    when,
)

from dagloom.functions.arrays import evaluate_once
from dagloom.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND, utc_hour

# Base64 may be line-wrapped. With whitespace removed, it must be complete, properly padded groups of four.
_BASE64_WHITESPACE = r"[ \t\r\n]+"
_BASE64 = r"\A[A-Za-z0-9+/]*+={0,2}\z"

LATE_AFTER_SECONDS = SECONDS_PER_HOUR


def decode_deliveries(exports: DataFrame) -> DataFrame:
    """Decode ``content`` into ``source`` and ``error`` columns, without deduplicating deliveries.

    For an undecodable payload, ``error`` is ``missing``, ``base64`` or ``utf8`` and ``source``
    is null. Both are null for deletions.
    """
    passthrough_cols = [name for name in exports.columns if name != "content"]
    payload = col("payload")
    is_valid_base64 = (octet_length(payload) % 4 == 0) & payload.rlike(_BASE64)
    error = (
        when(col("is_deleted"), None)
        .when(col("missing"), "missing")
        .when(col("text").isNull(), "base64")
        .when(~is_valid_utf8("text"), "utf8")
    )
    stripped_content = when(
        ~col("is_deleted"), regexp_replace("content", _BASE64_WHITESPACE, "")
    )
    text = when(is_valid_base64, unbase64(payload).cast("string"))
    return (
        exports.select(
            *passthrough_cols, evaluate_once(stripped_content).alias("payload")
        )
        .select(
            *passthrough_cols,
            payload.isNull().alias("missing"),
            evaluate_once(text).alias("text"),
        )
        .select(
            *passthrough_cols,
            try_validate_utf8("text").alias("source"),
            error.alias("error"),
        )
    )


def decode_exports(exports: DataFrame) -> DataFrame:
    """Apply ``decode_deliveries`` and deduplicate by ``export_id``."""
    return decode_deliveries(exports).dropDuplicates(["export_id"])


def get_undecodable_exports(decoded: DataFrame) -> DataFrame:
    """Return the distinct exports to quarantine, with their decoding error."""
    undecodable = decoded.filter("error IS NOT NULL")
    return undecodable.select(
        "export_id", "path", "modified_at", "exported_at", "error"
    ).distinct()


def drop_superseded(decoded: DataFrame, per: Sequence[str] = ("path",)) -> DataFrame:
    """Keep the latest usable export for each path, plus one row for each undecodable export.

    The latest export has the greatest ``modified_at``, with ties broken by the greatest ``export_id``.
    Deletions count as usable. Map-side aggregation keeps frequently edited paths from skewing the shuffle.
    """
    latest = expr("max_by(struct(*), struct(modified_at, export_id)) AS newest")
    return (
        decoded.groupBy(*per, expr("if(error IS NULL, NULL, export_id)"))
        .agg(latest)
        .select("newest.*")
    )


def filter_usable_revisions(decoded: DataFrame) -> DataFrame:
    """Keep the exports that decoded successfully or record a deletion."""
    return decoded.filter("error IS NULL").drop("error")


def get_latest_revisions(
    decoded: DataFrame, per: Sequence[str] = ("path",)
) -> DataFrame:
    """Return the latest usable export for each group of the ``per`` columns (by default, each path)."""
    return filter_usable_revisions(
        drop_superseded(decoded.filter("error IS NULL"), per)
    )


def get_current_scripts(revisions: DataFrame) -> DataFrame:
    """Return ``(path, source)`` for the revisions that are not deletions."""
    return revisions.filter("NOT is_deleted").select("path", "source")


def filter_newer_revisions(
    revisions: DataFrame, stored: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``revisions`` that are new or supersede their path's ``stored`` row, with its ``keep`` columns."""
    stored_versions = stored.selectExpr(
        "path", "struct(modified_at, export_id) AS held", *keep
    )
    is_newer = "held.export_id IS NULL OR struct(modified_at, export_id) > held"
    newer_revisions = revisions.join(stored_versions, "path", "left").filter(is_newer)
    return newer_revisions.select(*revisions.columns, *keep)


def classify_exports(decoded: DataFrame) -> DataFrame:
    """Return ``(export_id, hour_start, is_deleted, is_damaged, is_late)`` for each row."""
    delay_micros = unix_micros("exported_at") - unix_micros("modified_at")
    return decoded.select(
        "export_id",
        utc_hour("modified_at").alias("hour_start"),
        "is_deleted",
        col("error").isNotNull().alias("is_damaged"),
        (delay_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias("is_late"),
    )


def aggregate_hourly_health(classified: DataFrame) -> DataFrame:
    """Count total, deleted, undecodable and late exports per hour from the output of ``classify_exports``."""
    return classified.groupBy("hour_start").agg(
        expr("count(1) AS export_count"),
        expr("count_if(is_deleted) AS deleted_count"),
        expr("count_if(is_damaged) AS error_count"),
        expr("count_if(is_late) AS late_count"),
    )

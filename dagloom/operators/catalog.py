"""Build the qualified names that scripts use to reference catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_object_name(catalog: DataFrame) -> DataFrame:
    """Add ``object``, the qualified ``catalog.schema.table`` name, skipping null parts."""
    return catalog.selectExpr(
        "*", "concat_ws('.', table_catalog, table_schema, table_name) AS object"
    )


def catalog_names(catalog: DataFrame) -> DataFrame:
    """Return ``(table_catalog, table_schema, table_name, object)`` for every catalog entry."""
    return with_object_name(
        catalog.select("table_catalog", "table_schema", "table_name")
    )


def catalog_objects(catalog: DataFrame) -> DataFrame:
    """Return ``(object, entry)`` per distinct name. ``entry`` is a sort key of catalog, schema and table."""
    first_entry = expr("min(struct(table_catalog, table_schema, table_name)) AS entry")
    return catalog_names(catalog).groupBy("object").agg(first_entry)

"""Helpers for the document schema shared by all operators: an integer ``doc_id`` and a ``text`` column.

Both columns are nullable and may contain duplicates. Results are therefore joined back to their rows
using a digest of the text as the join key, never ``doc_id`` alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, substring, unhex


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def select_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``(doc_id, text, *extra_cols)`` with null text as empty. Drops other columns to avoid name collisions."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def text_digest() -> Column:
    """Return the SHA-256 digest of a document's text, truncated to 128 bits."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def pack_row_struct(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``(row, *extra_cols)``, nesting all input columns in a struct to avoid collisions with temporary ones."""
    return docs_df.select(struct("*").alias("row"), *extra_cols)

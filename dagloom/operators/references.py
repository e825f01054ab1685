"""Split scripts into blocks and extract the tokens that may reference an input table or file."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)

from dagloom.functions import references
from dagloom.functions.arrays import evaluate_once
from dagloom.functions.variables import script_variables


def split_blocks(scripts: DataFrame) -> DataFrame:
    """Split each script on cell markers and SQL comment lines into ``(path, block_no, text)`` rows."""
    return scripts.select(
        "path", posexplode(references.blocks(col("source"))).alias("block_no", "text")
    )


def from_refs(blocks: DataFrame, clean: bool = False) -> DataFrame:
    """Return ``(path, block_no, kind, token)`` for the token after every ``FROM``."""
    return _extract_token_rows(blocks, "from", clean)


def join_refs(blocks: DataFrame, clean: bool = False) -> DataFrame:
    """Return ``(path, block_no, kind, token)`` for the token after every ``JOIN``."""
    return _extract_token_rows(blocks, "join", clean)


def table_call_refs(blocks: DataFrame) -> DataFrame:
    """Return ``(path, block_no, kind, token)`` for the string passed to every ``spark.table`` call."""
    return _extract_token_rows(blocks, "table_call", clean=False)


def block_refs(blocks: DataFrame, clean: bool = False) -> DataFrame:
    """Return the ``FROM``, ``JOIN`` and ``spark.table`` references, deduplicated per block and kind.

    ``clean`` matches whole keywords only, skips import lines and trims trailing punctuation.
    """
    return blocks.select(
        "path",
        inline(
            references.extract_block_references(col("text"), col("block_no"), clean)
        ),
    )


def scan_scripts(
    scripts: DataFrame, clean: bool = False, sql_style: bool = True
) -> DataFrame:
    """Replace ``source`` with the parsed columns needed for lineage.

    * ``variables``: ``array<struct<name, value, status>>``, resolved;
    * ``refs``: ``array<struct<block_no, kind, raw_token, token>>``, with variables substituted.

    Both are null for a null source. Other columns are passed through, both here and by downstream
    operators. This is the only pass over the source text and needs no shuffle. The output is small
    enough to be materialized once and reused for several outputs.
    """
    with_variables = scripts.select(
        "*", evaluate_once(script_variables("source")).alias("variables")
    )
    return with_variables.select(
        "*", evaluate_once(_build_expanded_refs_column(clean, sql_style)).alias("refs")
    ).drop("source")


def extract_ordinary_and_clean_tokens(scripts: DataFrame) -> DataFrame:
    """Replace ``source`` with one row per distinct expanded token (``object``) and matching mode (``clean``).

    Scripts are read and their variables resolved only once for both default and ``clean`` matching.
    """

    def build_token_structs(clean: bool) -> Column:
        distinct_tokens = array_distinct(
            _build_expanded_refs_column(clean, True)["token"]
        )
        return transform(
            distinct_tokens,
            lambda token: struct(token.alias("object"), lit(clean).alias("clean")),
        )

    with_variables = scripts.select(
        "*", evaluate_once(script_variables("source")).alias("variables")
    )
    return with_variables.select(
        "*", inline(concat(build_token_structs(False), build_token_structs(True)))
    ).drop("source", "variables")


def get_passthrough_columns(scanned: DataFrame) -> list[str]:
    """Return the script metadata columns: everything except ``variables`` and ``refs``."""
    return [name for name in scanned.columns if name not in ("variables", "refs")]


def explode_refs(scanned: DataFrame) -> DataFrame:
    """Return one row per reference: the passthrough columns, ``block_no``, ``kind``, ``raw_token`` and ``token``."""
    return scanned.selectExpr(*get_passthrough_columns(scanned), "inline(refs)")


def explode_variables(scanned: DataFrame) -> DataFrame:
    """Return one row per variable: the passthrough columns, ``name``, ``value`` and ``status``."""
    return scanned.selectExpr(*get_passthrough_columns(scanned), "inline(variables)")


@functools.cache
def _build_expanded_refs_column(clean: bool, sql_style: bool) -> Column:
    return references.expand_references(
        references.extract_script_references(col("source"), clean),
        col("variables"),
        sql_style,
    )


def _extract_token_rows(blocks: DataFrame, kind: str, clean: bool) -> DataFrame:
    token = explode(references.extract_tokens(col("text"), kind, clean))
    return blocks.select(
        "path", "block_no", lit(kind).alias("kind"), token.alias("token")
    )

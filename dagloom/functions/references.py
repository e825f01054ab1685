"""Extract candidate table references from a script and substitute variables into them."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    concat,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    struct,
    transform,
    when,
)

from dagloom.functions import patterns
from dagloom.functions.arrays import let
from dagloom.functions.variables import braced


def blocks(source: Column) -> Column:
    """Split a script into the blocks that are searched for references, including empty blocks."""
    normalized_source = replace(
        source, lit(patterns.CELL_MARKER), lit(patterns.SQL_COMMENT_START)
    )
    return split(normalized_source, patterns.SQL_COMMENT_START, -1)


def extract_tokens(text: Column, kind: str, clean: bool = False) -> Column:
    """Extract a block's tokens of the given ``kind`` (``from``, ``join`` or ``table_call``), including duplicates.

    With ``clean``, match only whole keywords, skip import lines and trim trailing punctuation.
    """
    if clean and kind in patterns.STRICT_READ_PATTERNS:
        matches = regexp_extract_all(text, lit(patterns.STRICT_READ_PATTERNS[kind]), 1)
        return array_remove(transform(matches, without_trailing_punctuation), "")
    return regexp_extract_all(text, lit(patterns.READ_PATTERNS[kind]), 1)


def extract_block_references(
    text: Column, block_no: Column, clean: bool = False
) -> Column:
    """Extract a block's distinct references of all kinds as an array of ``struct<block_no, kind, token>``."""

    def extract_by_kind(kind: str) -> Column:
        return transform(
            array_distinct(extract_tokens(text, kind, clean)),
            lambda token: struct(
                block_no.alias("block_no"),
                lit(kind).alias("kind"),
                token.alias("token"),
            ),
        )

    return concat(*map(extract_by_kind, patterns.READ_PATTERNS))


def extract_script_references(source: Column, clean: bool = False) -> Column:
    """Apply ``extract_block_references`` to every block of a script and flatten the results."""
    return flatten(
        transform(
            blocks(source),
            lambda text, block_no: extract_block_references(text, block_no, clean),
        )
    )


def replace_braces(text: Column, name: Column, value: Column) -> Column:
    """Replace ``{name}`` with ``value``. For names starting with ``var.``, also remove a leading ``$``."""
    placeholder = braced(name)
    dollar_replaced = replace(text, concat(lit("$"), placeholder), value)
    return replace(
        when(name.startswith("var."), dollar_replaced).otherwise(text),
        placeholder,
        value,
    )


def replace_sql_variable(text: Column, name: Column, value: Column) -> Column:
    """Replace ``${var.name}`` with ``value``."""
    return replace(text, concat(lit("${var."), name, lit("}")), value)


def substitute_variables(
    token: Column, variables: Column, sql_style: bool = True
) -> Column:
    """Substitute variables into a token, skipping circular variables and leaving unknown placeholders unchanged.

    Variables are applied sequentially, so later substitutions also affect text inserted by earlier ones.
    Brace placeholders are replaced first; ``sql_style`` adds a second pass for ``${var.name}``.
    """

    def substitute_all(
        initial_text: Column, replace_fn: Callable[..., Column]
    ) -> Column:
        def substitute(text: Column, variable: Column) -> Column:
            name, value = variable["name"], variable["value"]
            return when(
                text.contains(name) & value.isNotNull(), replace_fn(text, name, value)
            ).otherwise(text)

        return let(
            initial_text,
            lambda text: when(
                text.contains("{"), aggregate(variables, text, substitute)
            ).otherwise(text),
        )

    braces_replaced = substitute_all(token, replace_braces)
    return (
        substitute_all(braces_replaced, replace_sql_variable)
        if sql_style
        else braces_replaced
    )


def expand_references(
    references: Column, variables: Column, sql_style: bool = True
) -> Column:
    """Return references as ``struct<block_no, kind, raw_token, token>``, with variables substituted in ``token``."""
    return transform(
        references,
        lambda reference: struct(
            reference["block_no"].alias("block_no"),
            reference["kind"].alias("kind"),
            reference["token"].alias("raw_token"),
            substitute_variables(reference["token"], variables, sql_style).alias(
                "token"
            ),
        ),
    )


def is_path_source(
    token: Column, markers: Sequence[str] = patterns.PATH_MARKERS
) -> Column:
    """Check whether a token contains any of the ``markers`` that indicate a direct file read."""
    return functools.reduce(
        operator.or_, (token.contains(marker) for marker in markers), lit(False)
    )


def without_trailing_punctuation(token: Column) -> Column:
    """Strip trailing closing parentheses, commas and quotes captured from the surrounding code."""
    return rtrim(token, lit(patterns.TRAILING_PUNCTUATION))


def strip_comment_lines(source: Column) -> Column:
    """Blank out a script's comment lines, preserving their line feeds."""
    return regexp_replace(source, patterns.COMMENT_LINE, "")

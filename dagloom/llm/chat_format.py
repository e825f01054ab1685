"""Rendering conversations as training text that provably reads back as the same turns.

Every turn is rendered, parsed again and compared with its source. Where they differ, its content is
escaped one step further and the check is repeated. Ordinary text, backslashes included, stays as it is.
Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from dagloom.functions.arrays import let, evaluate_once
from dagloom.llm.documents import text_or_empty

_BACKSLASHES = r"\\*+"
# What may stand between the characters of a control string for it to be escaped, step by step: first
# nothing is escaped, then bare control strings, then also those that already look escaped.
_ESCAPE_STEPS = (None, "", _BACKSLASHES)


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar ``(opening role after_role text closing newline)*``, with its escaping and its parser.

    No role may hold any of the three control strings, and no text ``opening`` or ``closing``. Such a
    string is escaped by one more backslash after its first character, as in ``<\\/turn>``.
    """

    opening: str = "### "
    after_role: str = ":\n"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._role_controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def ending(self) -> str:
        """What follows the text of every turn."""
        return f"{self.closing}\n"

    def render(self, role: Column, text: Column, gap: str | None) -> Column:
        """``struct<head, body>``: all that precedes a turn's text, and that text, at one step of escaping."""
        head = concat(
            lit(self.opening),
            _escape_content(role, self._role_controls, gap),
            lit(self.after_role),
        )
        return struct(
            head.alias("head"),
            _escape_content(text, self._text_controls, gap).alias("body"),
        )

    def parse(self, formatted: Column) -> Column:
        """``array<struct<role, text>>``: the unescaped turns. Whatever breaks the grammar comes out as null."""

        def turns(parts: Column) -> Column:
            complete = F.slice(parts, 1, size(parts) - 1)
            return when(
                element_at(parts, -1) == "", transform(complete, self._parse_turn)
            )

        return let(split(formatted, _build_literal_pattern(self.ending)), turns)

    def unescape(self, body: Column) -> Column:
        """The source of a text as it stands in the formatted conversation."""
        return _unescape_content(body, self._text_controls)

    @property
    def _text_controls(self) -> tuple[str, ...]:
        return self.opening, self.closing

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return self.opening, self.after_role, self.closing

    def _parse_turn(self, part: Column) -> Column:
        def fields(inside: Column) -> Column:
            pair = split(inside, _build_literal_pattern(self.after_role), 2)
            is_turn = part.startswith(self.opening) & inside.contains(self.after_role)
            is_clean = ~inside.contains(self.opening) & ~inside.contains(self.closing)
            role = _unescape_content(pair[0], self._role_controls)
            text = self.unescape(pair[1])
            return when(
                is_turn & is_clean, struct(role.alias("role"), text.alias("text"))
            )

        return let(substr(part, lit(len(self.opening) + 1)), fields)


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """``(conv_id, turn, role, text, head, body)``: each turn in the least escaped form that reads back as itself.

    A turn is ``head``, ``body`` and the template's ending. Nothing is shuffled, so this suits conversations
    of any length. A null role or text counts as empty. A template that cannot carry a turn fails the job.
    """
    role, text = col("role"), col("text")

    def if_faithful(rendered: Column) -> Column:
        read_back = template.parse(
            concat(rendered["head"], rendered["body"], lit(template.ending))
        )
        return when(read_back == array(struct(role, text)), rendered)

    attempts = [
        let(template.render(role, text, gap), if_faithful) for gap in _ESCAPE_STEPS
    ]
    settled = coalesce(
        *attempts, raise_error(lit("a turn does not survive the chat template"))
    )
    source = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    return source.select("*", inline(array(settled)))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` from rows of ``(conv_id, turn, role, text)``.

    ``loss_spans`` holds the ``start``, counted from 0, and the ``length`` in UTF-8 bytes of the text of
    each turn of the ``trained_roles``. Each conversation becomes one value, so it must fit in one; the
    whole of it is parsed and compared with its source once more.

    Turns are ordered by ``turn``, nulls last, and ties by role and text; repeated rows are repeated turns.
    A null role or text counts as empty, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and an empty table gives an empty result.
    """
    rendered = concat("head", "body", lit(template.ending))
    in_order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "body"
    )
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    narrow = (
        format_turns(turns, template)
        .withColumn("source", xxhash64("role", "text"))
        .drop("text")
    )
    placed = narrow.withColumn(
        "offset", zeroifnull(F.sum(octet_length(rendered)).over(earlier))
    )
    span = struct(
        (col("offset") + octet_length("head")).alias("start"),
        octet_length("body").alias("length"),
    )
    gathered = placed.groupBy("conv_id").agg(
        sort_array(
            collect_list(struct("offset", "source", rendered.alias("rendered")))
        ).alias("turns"),
        sort_array(collect_list(when(col("role").isin(*trained_roles), span))).alias(
            "loss_spans"
        ),
    )

    def checked(formatted: Column) -> Column:
        read_back = transform(
            template.parse(formatted), lambda turn: xxhash64(turn["role"], turn["text"])
        )
        failure = raise_error(lit("a conversation does not survive the chat template"))
        return when(read_back == col("turns.source"), formatted).otherwise(failure)

    formatted = evaluate_once(let(array_join("turns.rendered", ""), checked))
    return gathered.select("conv_id", formatted.alias("formatted"), "loss_spans")


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All that the loss mask covers, unescaped and with nothing in between."""

    def cut(data: Column) -> Column:
        def content(span: Column) -> Column:
            return template.unescape(
                substring(data, span["start"] + 1, span["length"]).cast("string")
            )

        return array_join(transform(loss_spans, content), "")

    return let(formatted.cast("binary"), cut)


def _build_literal_pattern(literal: str, gap: str = "") -> str:
    """A regular expression for the characters of ``literal``, each preceded by ``gap``."""
    return "".join(f"{gap}\\x{{{ord(character):x}}}" for character in literal)


def _escape_content(
    content: Column, controls: Sequence[str], gap: str | None
) -> Column:
    if gap is None:
        return content
    starts = "|".join(
        f"{_build_literal_pattern(control[0])}(?={_build_literal_pattern(control[1:], gap)})"
        for control in controls
    )
    return regexp_replace(content, starts, r"$0\\")


def _unescape_content(content: Column, controls: Sequence[str]) -> Column:
    starts = "|".join(
        rf"{_build_literal_pattern(control[0])}(?=\\{_build_literal_pattern(control[1:], _BACKSLASHES)})"
        for control in controls
    )
    return regexp_replace(content, rf"({starts})\\", "$1")

"""Finding benchmark items in a corpus, also where their numbers, names or units have been changed.

Texts become *templates*: lower-case tokens, with a typed placeholder for each number, name and unit.
Windows of the corpus's templates are hash-joined with those of the benchmark. Only the few documents with
a hit are read again, to check that their values fill the item's slots consistently. Only built-in
functions are used, and the corpus is not shuffled unless the benchmark is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dagloom.functions.arrays import let, evaluate_once
from dagloom.llm.documents import pack_row_struct, text_digest, select_texts
from dagloom.operators.skew import prepare_lookup, skew_join
from dagloom.scratch import materialize, save

WINDOW_TOKENS = 8
MIN_MATCHED_TOKENS = 13
MIN_ITEM_TOKENS = 5
# Hashes alone; this many make a hash table of about 100 MB.
MAX_BROADCAST_HASHES = 2_000_000

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# English number words. "One" is left out, because it is a pronoun as often.
NUMBER_WORDS = """
    zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# English units of length, mass, volume, time, money and a few others, with their usual abbreviations.
UNIT_WORDS = """
    mm cm km meter meters metre metres centimeter centimeters centimetre centimetres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph
    mg kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds tons tonne tonnes
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    percent degree degrees celsius fahrenheit watt watts volt volts calorie calories
""".split()

# A word, or a number with its separators. Punctuation and currency signs are no tokens.
_TOKEN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+"
_CAPITALISED = r"^\p{Lu}\p{Ll}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_matched: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """``(doc_id, contaminated, item_id, matched_tokens, changed_slots)`` for every row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. A document is contaminated if windows of ``window`` tokens
    match ``min_matched`` tokens of one item, or all of a shorter item. Changed values count only where
    they are consistent: equal values of the item stay equal, and different names stay different. A window
    that is mostly slots, or of an item shorter than a window and without a number, finds a copy only value
    for value. Once any window has found a copy, all others of the item are compared with it by template.
    The item with the most matched tokens is reported, on a tie that with fewer changes and then the smallest id.

    Null and empty texts are clean, and items of under ``MIN_ITEM_TOKENS`` tokens match nothing. Texts of any
    length are searched whole. Null and repeated ids are passed on, and repeated rows are each returned.
    Other columns are ignored. No documents give no rows, and an empty benchmark leaves all clean.
    """
    leaks = prepare_lookup(
        _find_contaminated_texts(docs, benchmark, window, min_matched)
    )
    return skew_join(
        select_texts(docs, text_digest()).drop("text"), leaks, "digest", "left"
    ).selectExpr(
        "doc_id",
        "matched_tokens IS NOT NULL AS contaminated",
        "item_id",
        "coalesce(matched_tokens, 0) AS matched_tokens",
        "coalesce(changed_slots, 0) AS changed_slots",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_matched: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """The rows that ``find_contamination`` finds clean, with all their columns, whatever those are called."""
    leaks = prepare_lookup(
        _find_contaminated_texts(docs, benchmark, window, min_matched).select("digest")
    )
    return skew_join(
        pack_row_struct(docs, text_digest()), leaks, "digest", "left_anti"
    ).select("row.*")


def canonicalize(text: Column) -> Column:
    """``struct<template, values>``: a text's tokens with placeholders, and as they stand but in lower case.

    Every capitalised word is a name, wherever it stands, so that a passage reads the same in any context.
    """

    def placeholder(token: Column, value: Column) -> Column:
        return (
            when(token < "A", NUMBER)
            .when(
                value.isin(NUMBER_WORDS + UNIT_WORDS),
                when(value.isin(UNIT_WORDS), UNIT).otherwise(NUMBER),
            )
            .when((token != value) & token.rlike(_CAPITALISED), NAME)
            .otherwise(value)
        )

    def both(tokens: Column) -> Column:
        return let(
            transform(tokens, lambda token: lower(token)),
            lambda values: struct(
                zip_with(tokens, values, placeholder).alias("template"),
                values.alias("values"),
            ),
        )

    return let(regexp_extract_all(text, lit(_TOKEN), 0), both)


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, window: int, min_matched: int
) -> DataFrame:
    """``(digest, matched_tokens, changed_slots, item_id)`` once per contaminated text."""
    if window < MIN_ITEM_TOKENS:
        raise ValueError(f"a window needs {MIN_ITEM_TOKENS} tokens or more")
    items = save(
        _build_item_windows(benchmark, window), narrowest="min(size(template))"
    )
    widths = sorted({window, items.totals["narrowest"] or window})
    suspects = _find_candidate_texts(
        select_texts(docs, text_digest()), items.rows, widths
    )

    def describe(at: Column, width: int) -> Column:
        template, values = (
            F.slice(name, at + 1, width) for name in ("template", "values")
        )
        keys = array_distinct(array(xxhash64(template), xxhash64(values)))
        return struct(at.alias("at"), keys.alias("keys"))

    windows = suspects.select("digest", inline(array(canonicalize(col("text")))))
    windows = windows.select(
        "digest", inline(_map_windows(col("template"), widths, describe))
    )
    item_windows = prepare_lookup(items.rows)
    anchors = skew_join(
        windows.select("digest", "at", explode("keys").alias("key")),
        item_windows,
        "key",
    )
    copy = expr("struct(form, item_tokens, at - start AS shift)")
    copies = anchors.groupBy("digest").agg(collect_set(copy).alias("copies"))
    return _select_best_matches(
        _match_windows(
            skew_join(suspects, copies.hint("merge"), "digest"), item_windows
        ),
        min_matched,
    )


def _match_windows(texts: DataFrame, items: DataFrame) -> DataFrame:
    """The windows of an item that have the template or the values of their place in one of a text's ``copies``.

    Windows that are mostly slots are so compared at one place each, not with every table of numbers.
    """

    def passage(copy: Column) -> Column:
        first = greatest(copy["shift"], lit(0)) + 1
        parts = (
            F.slice(name, first, copy["item_tokens"]).alias(f"passage_{name}")
            for name in ("template", "values")
        )
        return struct(copy["form"].alias("form"), copy["shift"].alias("shift"), *parts)

    tokens = texts.select("digest", "copies", inline(array(canonicalize(col("text")))))
    pairs = skew_join(
        tokens.select("digest", inline(transform("copies", passage))), items, "form"
    )
    # A text may begin in the middle of an item, whose earlier windows then have no place in it.
    first = expr("greatest(start + least(shift, 0), 0) + 1")
    template, found = (
        F.slice(name, first, size("values"))
        for name in ("passage_template", "passage_values")
    )
    anchors = (col("key") == xxhash64(template)) | (col("key") == xxhash64(found))
    is_alike = anchors | (template == col("template")) | (found == col("values"))
    return pairs.filter(expr("start + shift >= 0") & is_alike).withColumns(
        {"found": found, "anchors": anchors}
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``(item_id, form, item_tokens, start, template, values, key)`` for every window of every item.

    A copy in one case shows no names, so each item has such a *form* besides the one it is written in.
    """
    spellings = benchmark.selectExpr(
        "item_id", "explode(array(text, lower(text), upper(text))) AS text"
    )
    forms = spellings.select("item_id", inline(array(canonicalize(col("text")))))
    forms = forms.groupBy("template", "values").agg(expr("min(item_id) AS item_id"))
    width = when(size("values") < window, MIN_ITEM_TOKENS).otherwise(window)
    # A few words without a number share their template with everyday sentences.
    has_pattern = (size("values") >= window) | array_contains("template", NUMBER)

    def describe(at: Column, width: Column) -> Column:
        template, values = (
            F.slice(name, at + 1, width) for name in ("template", "values")
        )
        is_specific = has_pattern & (2 * size(F.filter(template, _is_slot)) <= width)
        key = xxhash64(when(is_specific, template).otherwise(values))
        return struct(
            at.alias("start"),
            template.alias("template"),
            values.alias("values"),
            key.alias("key"),
        )

    return forms.select(
        "item_id",
        xxhash64("template", "values").alias("form"),
        size("values").alias("item_tokens"),
        _map_windows(col("template"), [width], describe).alias("windows"),
    ).select("item_id", "form", "item_tokens", inline("windows"))


def _find_candidate_texts(
    texts: DataFrame, items: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """``(digest, text)`` once for each text that shares the template of some window with the benchmark."""

    def hashes(template: Column) -> Column:
        return _map_windows(
            template,
            widths,
            lambda at, width: xxhash64(F.slice(template, at + 1, width)),
        )

    wanted = prepare_lookup(
        items.select(xxhash64("template").alias("hash")).distinct(),
        MAX_BROADCAST_HASHES,
    )
    hashed = texts.select(
        "digest",
        evaluate_once(let(canonicalize(col("text"))["template"], hashes)).alias(
            "hashes"
        ),
    )
    hits = hashed.select("digest", explode("hashes").alias("hash")).join(
        wanted, "hash", "left_semi"
    )
    found = skew_join(
        texts.select("digest", "text"),
        prepare_lookup(hits.select("digest").distinct()),
        "digest",
    )
    return materialize(found.distinct())


def _select_best_matches(matches: DataFrame, min_matched: int) -> DataFrame:
    """Windows that lie at the same distance from an item's start belong to one copy, whose slots must agree.

    Such a copy has at most as many tokens as the item. If its slots disagree, only the windows that match by
    their key count, and if theirs do too, only the verbatim ones.
    """

    def token(kind: Column, at: Column) -> Column:
        was = col("values")[at].alias("was")
        now = col("found")[at].alias("now")
        return struct(
            (col("start") + at).alias("place"),
            struct(kind.alias("kind"), was, now).alias("slot"),
        )

    copy = ["digest", "item_id", "form", "item_tokens", "shift"]
    tokens = matches.selectExpr("*", "found = values AS verbatim")
    tokens = tokens.select(
        *copy, "anchors", "verbatim", inline(transform("template", token))
    )
    slot = when(_is_slot(col("slot.kind")), col("slot"))
    copies = tokens.groupBy(copy).agg(
        expr(
            "collect_set(struct(place, slot.was <> slot.now AS changed, anchors, verbatim)) AS tokens"
        ),
        collect_set(slot).alias("slots"),
        collect_set(when(col("anchors"), slot)).alias("anchor_slots"),
    )
    agreeing = (
        when(_is_slot_mapping_consistent(col("slots")), col("tokens"))
        .when(
            _is_slot_mapping_consistent(col("anchor_slots")),
            expr("filter(tokens, token -> token.anchors)"),
        )
        .otherwise(expr("filter(tokens, token -> token.verbatim)"))
    )
    counted = copies.select(*copy, inline(agreeing))
    places = counted.groupBy(*copy[:-1], "place").agg(expr("every(changed) AS changed"))
    totals = places.groupBy(copy[:-1]).agg(
        expr("count(1) AS matched"), expr("count_if(changed) AS changes")
    )
    enough = totals.filter(col("matched") >= least("item_tokens", lit(min_matched)))
    best = enough.groupBy("digest").agg(
        expr("min(struct(-matched AS rank, changes, item_id)) AS best")
    )
    return best.selectExpr(
        "digest",
        "-best.rank AS matched_tokens",
        "best.changes AS changed_slots",
        "best.item_id",
    )


def _is_slot_mapping_consistent(slots: Column) -> Column:
    """Whether distinct ``struct<kind, was, now>`` give each old value one new value, and each new name one old name."""

    def all_differ(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    return all_differ(slots["was"]) & all_differ(
        F.filter(slots, lambda slot: slot["kind"] == NAME)["now"]
    )


def _map_windows(
    tokens: Column, widths: Sequence[int | Column], describe: Callable[..., Column]
) -> Column:
    """What ``describe`` makes of the start and the width of every window."""

    def of_width(width: int | Column) -> Column:
        starts = when(
            size(tokens) >= width, sequence(lit(0), size(tokens) - width)
        ).otherwise(array())
        return transform(starts, lambda at: describe(at, width))

    return concat(*map(of_width, widths))


def _is_slot(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)

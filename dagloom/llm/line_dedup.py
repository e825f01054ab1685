"""Remove per-site boilerplate: lines that appear on too large a fraction of a site's pages.

Only line hashes and lengths are shuffled. A site averaging ``n`` lines per page has at most ``n / max_ratio``
boilerplate lines regardless of its page count, so the full list can be joined to each page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    btrim,
    col,
    expr,
    inline,
    length,
    lit,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from dagloom.functions.arrays import let, evaluate_once, binary_search
from dagloom.llm.documents import pack_row_struct
from dagloom.operators.skew import prepare_lookup, skew_join
from dagloom.scratch import materialize, save

MAX_RATIO = 0.005
MIN_PAGES = 5
# Lines on more than this fraction of a site's pages form its template ("frame"), even if the pages hold little else.
FRAME_RATIO = 0.5
MAX_BROADCAST_BYTES = 32 << 20


def find_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``(host, line_hash, n_pages, host_pages)`` for lines on more than ``max_ratio`` of a host's pages.

    A line must also appear on at least ``min_pages`` pages, or small sites would lose all their content. Pages of
    a host with identical text count once, so a frequently copied article is not mistaken for boilerplate. All
    near-duplicates containing a line also count once; these are pages with more characters in repeated lines than
    in other lines. The site's template lines are excluded from that comparison and are counted on every page.
    """

    def build_line_struct(line: Column) -> Column:
        return struct(
            _hash_line(line).alias("line_hash"),
            length(_trim_line(line)).alias("n_chars"),
        )

    lines = array_distinct(
        transform(F.filter(_split_lines(col("text")), _is_non_blank), build_line_struct)
    )
    hashed_df = pages.select(
        _host_column(host), xxhash64("text").alias("page"), lines.alias("lines")
    )
    distinct_df = materialize(hashed_df.filter("host IS NOT NULL").distinct())
    # Append a null sentinel line to every page, so that its count is the host's page count.
    exploded_df = distinct_df.select(
        "host", expr("explode(array_append(lines.line_hash, NULL)) AS line_hash")
    )
    counts_df = exploded_df.groupBy("host", "line_hash").agg(
        expr("count(1) AS n_pages")
    )
    counts_df = materialize(counts_df.filter(col("n_pages") >= min_pages))
    host_totals_df = counts_df.filter("line_hash IS NULL").selectExpr(
        "host", "n_pages AS host_pages"
    )
    candidates_df = skew_join(
        counts_df.filter("line_hash IS NOT NULL"), host_totals_df, "host"
    )
    is_repeated = (col("n_pages") >= min_pages) & (
        col("n_pages") / col("host_pages") > max_ratio
    )
    return _discount_near_duplicates(
        distinct_df, candidates_df.filter(is_repeated)
    ).filter(is_repeated)


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove the lines found by ``find_boilerplate_lines`` from ``text``, adding ``n_lines`` and ``n_dropped_lines``.

    ``host`` is a column or an expression such as ``parse_url(url, 'HOST')``. Lines are split on line feeds and
    trimmed before comparison. Blank lines and lines exactly at ``max_ratio`` are kept.

    All rows are returned, including duplicates, regardless of text length. A null text stays null, has no lines
    and does not count as a page. Rows with a null host belong to no site and keep their text. Other columns are
    passed through, but existing columns named like the two counts are replaced. Empty input produces an empty result.
    """
    boilerplate_df = find_boilerplate_lines(pages, host, max_ratio, min_pages)
    by_host = boilerplate_df.groupBy("host").agg(
        expr("sort_array(collect_list(line_hash)) AS boilerplate")
    )
    by_host = save(
        by_host, n_bytes="sum(64 + octet_length(host) + 8L * size(boilerplate))"
    )
    can_broadcast = (by_host.totals["n_bytes"] or 0) <= MAX_BROADCAST_BYTES
    joined_df = skew_join(
        pack_row_struct(pages, _host_column(host)),
        by_host.rows.hint("broadcast" if can_broadcast else "merge"),
        "host",
        "left",
    )

    def should_keep(line: Column) -> Column:
        boilerplate_hashes = col("boilerplate")
        return boilerplate_hashes.isNull() | let(
            _hash_line(line),
            lambda line_hash: binary_search(boilerplate_hashes, line_hash) < 0,
        )

    def clean_row(lines: Column) -> Column:
        return let(
            F.filter(lines, should_keep),
            lambda content_lines: col("row")
            .withField("text", array_join(content_lines, "\n"))
            .withField("n_lines", zeroifnull(array_size(lines)).cast("long"))
            .withField(
                "n_dropped_lines",
                zeroifnull(array_size(lines) - array_size(content_lines)).cast("long"),
            ),
        )

    return joined_df.select(
        evaluate_once(let(_split_lines(col("row.text")), clean_row)).alias("row")
    ).select("row.*")


def _discount_near_duplicates(pages: DataFrame, repeated: DataFrame) -> DataFrame:
    """Recompute ``n_pages`` for ``repeated`` lines, counting near-duplicate pages once except for template lines."""
    repeated = prepare_lookup(
        repeated.withColumn(
            "is_frame", col("n_pages") / col("host_pages") > FRAME_RATIO
        )
    )
    page_sizes_df = pages.select(
        "*",
        evaluate_once(expr("aggregate(lines.n_chars, 0L, (sum, n) -> sum + n)")).alias(
            "page_chars"
        ),
    )
    matched_df = skew_join(
        page_sizes_df.select("host", "page", "page_chars", inline("lines")),
        repeated,
        ["host", "line_hash"],
    )
    classified_df = matched_df.groupBy("host", "host_pages", "page", "page_chars").agg(
        expr("sum(if(is_frame, 0, n_chars)) > page_chars - sum(n_chars) AS is_copy"),
        expr("collect_list(struct(line_hash, is_frame)) AS lines"),
    )
    exploded_df = classified_df.select("host", "host_pages", "is_copy", inline("lines"))
    counts_df = exploded_df.groupBy("host", "line_hash", "host_pages").agg(
        expr(
            "count_if(is_frame OR NOT is_copy) + int(any(is_copy AND NOT is_frame)) AS n_pages"
        )
    )
    return counts_df.select("host", "line_hash", "n_pages", "host_pages")


def _host_column(host: Column | str) -> Column:
    return (col(host) if isinstance(host, str) else host).cast("string").alias("host")


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _is_non_blank(line: Column) -> Column:
    return _trim_line(line) != ""


def _hash_line(line: Column) -> Column:
    return xxhash64(_trim_line(line))

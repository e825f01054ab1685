"""Tests for per-site boilerplate removal. The pages and URLs here are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit

from dagloom.llm import line_dedup, queries
from dagloom.llm.line_dedup import drop_boilerplate
from dagloom.llm.queries_sql import TEXTS_WITHOUT_BOILERPLATE
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    prose,
    run_duckdb_query,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_same_rows, get_sample_tables_dir

PAGES_SCHEMA = "url string, text string"


@pytest.mark.parametrize(
    "broadcast_bytes",
    [line_dedup.MAX_BROADCAST_BYTES, 0],
    ids=["broadcast", "shuffled"],
)
def test_drops_only_lines_repeated_within_same_site(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cleaned_text_by_page = {
        ("http://a.test/1", "Menu\none\n\nHalf\nMenu"): "one\n\nHalf",
        ("http://a.test/2", "  Menu\r\ntwo\n\nHalf"): "two\n\nHalf",
        ("http://a.test/3", "Menu"): "",
    }
    unchanged_pages = [
        ("http://a.test/4", "\nthrice\nthrice\nthrice"),
        ("http://a.test/5", None),
        ("http://b.test/1", "Menu\nelsewhere"),
        ("http://b.test/2", "other"),
        *[("http://b.test/copy", "a much copied\narticle")] * 9,
        ("http://c.test/", "the only page"),
        *((None, f"Menu\n{i}") for i in range(3)),
    ]
    pages_df = create_docs_df(
        spark, [*cleaned_text_by_page, *unchanged_pages], PAGES_SCHEMA
    ).withColumn("n_lines", lit("replaced"))
    cleaned_df = drop_boilerplate(
        pages_df, expr("parse_url(url, 'HOST')"), max_ratio=0.5, min_pages=2
    )
    expected = [
        *((url, text) for (url, _), text in cleaned_text_by_page.items()),
        *unchanged_pages,
    ]
    assert_same_rows(
        cleaned_df.drop("n_lines", "n_dropped_lines"), with_extra_columns(expected)
    )
    counts_df = cleaned_df.filter("n_dropped_lines > 0 OR text IS NULL").select(
        "n_lines", "n_dropped_lines"
    )
    assert_same_rows(counts_df, [(5, 2), (4, 1), (1, 1), (0, 0)])


def test_handles_long_pages_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"entry {i}" for i in range(20_000))
    pages_df = create_docs_df(
        spark,
        [("site", f"{boilerplate}\nown {page}") for page in range(5)],
        PAGES_SCHEMA,
    )
    expected = [(f"own {page}", 20_000) for page in range(5)]
    assert_same_rows(
        drop_boilerplate(pages_df, "url").select("text", "n_dropped_lines"), expected
    )


def test_drops_rare_footer_and_keeps_near_duplicate_bodies(spark, tmp_path):
    bodies = {doc_id: prose(doc_id, 24) for doc_id in range(680)}
    bodies |= {doc_id: f"{prose(1000)}\nComment {doc_id}" for doc_id in range(680, 980)}
    bodies |= {
        doc_id: f"{prose(1001)}\nComment {doc_id}" for doc_id in range(980, 1000)
    }
    footers = dict.fromkeys(range(0, 1000, 100), "\nAll rights reserved.")
    documents = [
        (doc_id, f"Home\n{text}{footers.get(doc_id, '')}", None, "site", None)
        for doc_id, text in bodies.items()
    ]
    data_dir = write_corpus(tmp_path, documents=documents)
    cleaned_df = queries.texts_without_boilerplate(spark, data_dir)
    assert_same_rows(cleaned_df.select("doc_id", "text"), list(bodies.items()))
    assert_same_rows(cleaned_df, run_duckdb_query(TEXTS_WITHOUT_BOILERPLATE, data_dir))


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["sample", "odd", "empty"]
)
def test_query_matches_reference_sql(spark, tmp_path, rows):
    documents = [
        (doc_id, text and f"Home\n{text}", None, site, None)
        for doc_id, text in rows or []
        for site in ("a", None)
    ]
    data_dir = (
        get_sample_tables_dir("sf0.01")
        if rows is None
        else write_corpus(tmp_path, documents=documents)
    )
    expected = run_duckdb_query(TEXTS_WITHOUT_BOILERPLATE, data_dir)
    assert any(expected["n_dropped_lines"].to_pylist()) or rows == []
    assert_same_rows(queries.texts_without_boilerplate(spark, data_dir), expected)

"""Test quality signals against brute force and SQL, the label model against known accuracies, and predictions against labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from dagloom.llm import queries
from dagloom.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    drop_low_quality,
    score_quality,
)
from dagloom.llm.queries_sql import QUALITY_BASE_COUNTS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    prose,
    generate_sample_rows,
    run_duckdb_query,
    with_extra_columns,
    generate_words,
)
from tests.support import assert_same_rows, get_sample_tables_dir

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_counts(doc_id, text):
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        "#",
        "é<",
        "🙂",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(300)]
    texts += [
        "a a a",
        "a a a a",
        "a b c " * 20_000,
        " ".join(generate_words(1, 49)),
        " ".join(generate_words(1, 50)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    assert_same_rows(
        score_quality(create_docs_df(spark, rows)).select(BASE_COLUMNS),
        [compute_base_counts(*row) for row in rows],
    )


def test_empty_table_returns_no_rows(spark):
    assert score_quality(create_docs_df(spark, [])).isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.75, 0.65, 0.5)
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = LabelModel.fit(pattern_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_drops_low_quality_documents_but_not_on_a_single_bad_vote(spark):
    # Deliberately corrupted prose.
    corrupted_texts = [
        separator.join(generate_words(seed, 90))
        for seed, separator in enumerate(["### ", " | ", "!! ", "_4711 "] * 3)
    ]
    footer = "\nAll rights reserved." * 8
    good_rows = [
        *enumerate([*map(prose, range(60)), prose(60) + footer]),
        (0, prose(0)),
        (None, prose(61)),
    ]
    docs_df = create_docs_df(
        spark,
        [*good_rows, *enumerate([*corrupted_texts, None, "too short"], start=100)],
    )
    assert BAD in score_quality(docs_df).filter("doc_id = 60").first().votes
    assert_same_rows(drop_low_quality(docs_df), with_extra_columns(good_rows))


def test_sample_results_match_sql_and_held_out_labels(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    verdicts_df = queries.quality_verdicts(spark, tables_dir)
    assert_same_rows(
        verdicts_df.select(BASE_COLUMNS),
        run_duckdb_query(QUALITY_BASE_COUNTS, tables_dir),
    )
    labels = dict(generate_sample_rows("labels", "doc_id", "quality"))
    rows = verdicts_df.collect()
    assert not any(row.kept for row in rows if row.base_failed)
    is_correct = [
        row.kept == bool(labels[row.doc_id])
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert len(is_correct) > 300 and sum(is_correct) / len(is_correct) >= 0.995

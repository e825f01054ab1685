"""Tests for detecting benchmark items with substituted numbers, names and units. The questions here are synthetic."""

from __future__ import annotations

import re

import pytest

from dagloom.llm import decontamination, queries
from dagloom.llm.decontamination import drop_contaminated, find_contamination
from dagloom.llm.tables import SCHEMAS
from dagloom.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    prose,
    generate_sample_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_dataframe, get_sample_tables_dir

RACE_TEMPLATE = "{} runs {} {} each morning and {} runs {} {}. How many more {} does {} run than {} after {} laps?"
QUESTION = RACE_TEMPLATE.format(
    "Anna", 12, "miles", "Ben", 7, "miles", "miles", "Anna", "Ben", 12
)
SUM_QUESTION = "Compute 1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9 + 10 + 11 + 12 + 13"
BENCHMARK_ITEMS = [
    (5, QUESTION),
    (1, QUESTION),
    (2, SUM_QUESTION),
    (3, "What is the capital of Ruritania?"),
    (4, "Too short"),
    (6, None),
]
CONTAMINATED_TEXTS = {
    QUESTION: 1,
    f"{prose(1, 30_000)} and {QUESTION}": 1,
    QUESTION.upper(): 1,
    QUESTION.lower().replace(" ", " ,\n "): 1,
    RACE_TEMPLATE.format(
        "Zoë", "3.5", "km", "Omar", "two", "km", "km", "Zoë", "Omar", "3.5"
    ): 1,
    QUESTION.replace(". How", ", as all can see. How"): 1,
    QUESTION.replace("than Ben", "than Carl"): 1,
    SUM_QUESTION: 2,
    "She asked: what is the capital of Ruritania, then?": 3,
}
CLEAN_TEXTS = [
    RACE_TEMPLATE.format("Zoë", 3, "km", "Omar", 2, "feet", "hours", "Ida", "Lev", 9),
    RACE_TEMPLATE.format("Zoë", 3, "km", "Zoë", 2, "km", "km", "Zoë", "Zoë", 3),
    "Anna runs 12 miles each morning and Ben runs a shop.",
    "Compute 2 + 4 + 6 + 8 + 10 + 12 + 14 + 16 + 18 + 20 + 22 + 24 + 26",
    "Paris is the capital of France.",
    "Too short",
]


@pytest.mark.parametrize("shuffled", [False, True], ids=["broadcast", "shuffled"])
def test_detects_consistent_substitutions_without_false_positives(
    spark, monkeypatch, shuffled
):
    if shuffled:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 1)
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    rows = list(enumerate([*CONTAMINATED_TEXTS, *CLEAN_TEXTS]))
    actual = sorted(
        find_contamination(
            create_docs_df(spark, rows),
            create_dataframe(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"]),
        ).collect()
    )
    assert [row[:3] for row in actual] == [
        (doc_id, text in CONTAMINATED_TEXTS, CONTAMINATED_TEXTS.get(text))
        for doc_id, text in rows
    ]
    assert (actual[0].matched_tokens, actual[0].changed_slots) == (23, 0)
    assert (actual[4].matched_tokens, actual[4].changed_slots) == (23, 10)


def test_detects_short_items_with_many_substituted_slots(spark):
    drive_template = "{} drives {} miles in {} hours. How fast does {} drive?"
    walk_template = "Each day the children of the village walk {} miles to their school and back: {}, {}, {}, {}, {}."
    items = [
        (1, drive_template.format("Tom", 60, 2, "Tom")),
        (2, "What is the square root of 81?"),
        (3, walk_template.format(1, 2, 3, 4, 5, 1)),
    ]
    expected_by_text = {
        drive_template.format("Tom", 90, 3, "Tom"): (1, 12, 2),
        f"{prose(1)} {drive_template.format('Ida', 90, 3, 'Ida')} {prose(2)}": (
            1,
            12,
            4,
        ),
        drive_template.format("Ida", 90, 3, "Lev"): (None, 0, 0),
        "Tom walks 90 miles in 3 hours. How fast does Tom drive?": (None, 0, 0),
        "What is the square root of 49?": (2, 7, 1),
        "What is the square root of evil?": (None, 0, 0),
        walk_template.format(6, 7, 8, 9, 10, 11): (3, 19, 5),
        walk_template.format(6, 7, 8, 9, 10, 6).removeprefix("Each day "): (3, 18, 6),
    }
    docs_df = create_docs_df(spark, list(enumerate(expected_by_text)))
    actual = sorted(
        find_contamination(
            docs_df, create_dataframe(spark, items, SCHEMAS["benchmark"])
        ).collect()
    )
    assert [row[2:] for row in actual] == list(expected_by_text.values())


def test_edge_case_rows_are_flagged_by_text_regardless_of_id(spark):
    contaminated_rows = [(4, QUESTION), (4, QUESTION), (None, QUESTION)]
    docs_df = create_docs_df(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    items_df = create_dataframe(spark, [(None, QUESTION)], SCHEMAS["benchmark"])
    assert_same_rows(
        drop_contaminated(docs_df, items_df), with_extra_columns(EDGE_CASE_ROWS)
    )
    expected = [
        (doc_id, text == QUESTION, None)
        for doc_id, text in [*EDGE_CASE_ROWS, *contaminated_rows]
    ]
    assert_same_rows(
        find_contamination(docs_df, items_df).select(
            "doc_id", "contaminated", "item_id"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "rows, items",
    [([], BENCHMARK_ITEMS), ([(1, QUESTION)], [])],
    ids=["no documents", "no items"],
)
def test_handles_empty_tables(spark, rows, items):
    result_df = find_contamination(
        create_docs_df(spark, rows),
        create_dataframe(spark, items, SCHEMAS["benchmark"]),
    )
    assert_same_rows(result_df, [(doc_id, False, None, 0, 0) for doc_id, _ in rows])


def test_sample_results_match_brute_force_search(spark):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"\w+", text.upper()), ""])

    items = [normalize(text) for text, in generate_sample_rows("benchmark", "text")]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in generate_sample_rows("documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = queries.benchmark_contamination(spark, get_sample_tables_dir("sf0.01"))
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)

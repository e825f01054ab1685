"""Test that each pipeline stage applies its filtering and retains clean documents. All test data is synthetic."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from dagloom.llm.tables import BYTE_TOKENIZER, SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    library_ids,
    prose,
    generate_words,
    write_corpus,
)
from tests.support import assert_same_rows

HEADER = "Welcome to the site of all things."
QUESTION_TEMPLATE = "{0} buys {1} melons at the market and gives {2} to a friend. How many melons does {0} have left?"


def documents(texts_by_id: dict) -> list[tuple]:
    return [
        (id_, text, "en", "site", text and len(text))
        for id_, text in texts_by_id.items()
    ]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = {id_: prose(id_, 200) for id_ in range(30)}
    with_header = {id_: f"{HEADER}\n{clean[id_]}" for id_ in range(10)}
    duplicates = {100: clean[0], 101: clean[20], 102: f"{clean[21]}\nOne more line."}
    contaminated = {200: f"{prose(200)}\n{QUESTION_TEMPLATE.format('Maya', 31, 4)}"}
    # Deliberately corrupted prose, and texts too short to score.
    low_quality = {
        300: "%%% ".join(generate_words(300, 90)),
        301: "Too short.",
        302: None,
    }
    benchmark = [(1, QUESTION_TEMPLATE.format("Tom", 9, 2))]
    tables_dir = write_corpus(
        tmp_path,
        documents=documents(
            clean | with_header | duplicates | contaminated | low_quality
        ),
        benchmark=benchmark,
    )

    encoded_df = corpus_pipeline.run(spark, tables_dir, f"{tmp_path}/out")
    expected_by_stage = [
        clean | with_header | duplicates | contaminated,
        clean | duplicates | contaminated,
        clean | contaminated,
        clean,
    ]
    for (name, _), texts in zip(corpus_pipeline.STAGES, expected_by_stage):
        assert_same_rows(spark.read.parquet(f"{tmp_path}/out/{name}"), documents(texts))
    token_ids = {id_: library_ids(BYTE_TOKENIZER, text) for id_, text in clean.items()}
    expected = [
        (
            id_,
            len(token_ids[id_]),
            token_ids[id_],
            hashlib.sha256(clean[id_].encode()).hexdigest(),
        )
        for id_ in clean
    ]
    assert_same_rows(encoded_df, expected)


@pytest.mark.parametrize(
    "stage, n_kept", list(zip(dict(corpus_pipeline.STAGES), [4, 14, 11, 14, 14]))
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, stage, n_kept
):
    rows = [
        (id_, text, None, None if id_ is None else "site", None)
        for id_, text in EDGE_CASE_ROWS
    ]
    docs_df = create_docs_df(spark, rows, SCHEMAS["documents"]).selectExpr(
        "*", "'mine' AS n_dropped_lines"
    )
    tables_dir = write_corpus(
        tmp_path, benchmark=[(1, QUESTION_TEMPLATE), (None, None)]
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, tables_dir)
    assert len(result_df.toArrow()) == n_kept
    assert stage == "bpe_encoding" or result_df.dtypes == docs_df.dtypes


def test_drops_boilerplate_only_document(spark):
    texts = {id_: f"{HEADER}\nown {id_}" for id_ in range(5)} | {5: f"{HEADER}\n"}
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, create_docs_df(spark, documents(texts), SCHEMAS["documents"]), ""
    )
    assert_same_rows(
        stripped_df.select("doc_id", "text", "n_chars"),
        [(id_, f"own {id_}", 5) for id_ in range(5)],
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()

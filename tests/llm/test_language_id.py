"""Test trigram profiles against a reference implementation and language predictions against held-out labels."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from dagloom.llm import language_id, queries
from dagloom.llm.in_task.arrays import mix64, random_bits
from dagloom.llm.language_id import identify_language, fit_prototypes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    prose,
    generate_sample_rows,
    write_corpus,
)
from tests.support import assert_same_rows, get_sample_tables_dir

EXAMPLES_SCHEMA = "lang string, text string"
DIMENSIONS = 256


def compute_trigram_profile(text: str) -> np.ndarray:
    """Compute a reference profile by binding (multiplying) each trigram's hypervectors and bundling (summing) them."""

    def encode_char(char: str) -> np.ndarray:
        bits = random_bits(mix64(np.array([ord(char)], np.uint64)), 0, DIMENSIONS // 64)
        return 1 - 2 * np.unpackbits(bits.view(np.uint8)).astype(int)

    runs = itertools.groupby(f" {text.lower()} ", str.isalpha)
    vectors = [
        encode_char(char) for is_word, run in runs for char in (run if is_word else " ")
    ]
    return sum(
        np.roll(a, 128) * np.roll(b, 64) * c
        for a, b, c in zip(vectors, vectors[1:], vectors[2:])
    )


def test_prototypes_and_scores_match_reference(spark):
    training_rows = [
        ("aa", "The cat, the HAT."),
        ("aa", "x"),
        ("aa", "x"),
        ("aa", prose(0, 900)),
        ("bb", "Größe über 日本語"),
    ]
    ignored_rows = [(None, "no language"), ("cc", None), ("cc", "12 !")]
    prototypes = fit_prototypes(
        create_docs_df(spark, training_rows + ignored_rows, EXAMPLES_SCHEMA), DIMENSIONS
    )
    assert prototypes.languages == ("aa", "bb")
    for language, vector in zip(prototypes.languages, prototypes.vectors):
        assert (
            vector
            == sum(
                compute_trigram_profile(text)
                for lang, text in training_rows
                if lang == language
            )
        ).all()

    query_profile = compute_trigram_profile("über große")
    nearest_prototype = prototypes.vectors[1]
    cosine = (
        query_profile
        @ nearest_prototype
        / np.linalg.norm(query_profile)
        / np.linalg.norm(nearest_prototype)
    )
    predictions_df = identify_language(
        create_docs_df(spark, [(1, "über große")]), prototypes
    )
    assert predictions_df.first() == (1, "bb", pytest.approx(cosine))


def generate_ideographs(start: int, count: int) -> str:
    """Generate a synthetic string of distinct CJK ideographs, so that no trigram repeats."""
    return "".join(chr(0x4E00 + offset) for offset in range(start, start + count))


@pytest.mark.parametrize(
    "texts",
    [
        [""],
        ["", "12 !", "", ""],
        ["a", "", " x  y ", "\0", "İǅß ΑΣ Σ 𝒜𐐀", "a", "b" * 700],
        [
            prose(0, 300),
            generate_ideographs(0, 5_000),
            "?",
            prose(0, 300),
            generate_ideographs(4_000, 300),
        ],
    ],
)
def test_batched_profiles_match_per_text_reference(texts):
    profiles = language_id._compute_profiles(
        pa.array(texts), np.arange(len(texts)), DIMENSIONS
    )
    assert profiles.shape == (len(texts), DIMENSIONS)
    assert all(
        (row == compute_trigram_profile(text)).all()
        for row, text in zip(profiles, texts)
    )


def test_matrix_product_includes_only_common_trigrams(monkeypatch):
    multiplied_vectors = []
    monkeypatch.setattr(
        language_id,
        "_add_by_product",
        lambda sums, vectors, *args: multiplied_vectors.extend(vectors),
    )
    texts = [f"the {generate_ideographs(50 * i, 50)}" for i in range(40)]
    language_id._compute_profiles(pa.array(texts), np.arange(len(texts)), DIMENSIONS)
    assert len(multiplied_vectors) == len([" th", "the", "he "])


def test_matrix_product_excludes_trigrams_repeated_in_only_one_text(monkeypatch):
    multiplied_vectors = []
    monkeypatch.setattr(
        language_id,
        "_add_by_product",
        lambda sums, vectors, *args: multiplied_vectors.extend(vectors),
    )
    texts = [f"the {generate_ideographs(50 * i, 50) * 20}" for i in range(40)]
    language_id._compute_profiles(pa.array(texts), np.arange(len(texts)), DIMENSIONS)
    assert len(multiplied_vectors) == len([" th", "the", "he "])


def test_counts_every_occurrence_of_rare_trigrams():
    texts = [
        f"the {generate_ideographs(300 * i, 300) * repeats}"
        for i, repeats in enumerate([0, 1, 4, 5, 9])
    ]
    texts += ["", "ab" * 400, "12 !"]
    profiles = language_id._compute_profiles(
        pa.array(texts), np.arange(len(texts)), DIMENSIONS
    )
    assert all(
        (row == compute_trigram_profile(text)).all()
        for row, text in zip(profiles, texts, strict=True)
    )


def test_handles_edge_case_rows_ties_and_empty_tables(spark):
    tied_prototypes = fit_prototypes(
        create_docs_df(spark, [("b", prose(5)), ("a", prose(5))], EXAMPLES_SCHEMA)
    )
    predictions = identify_language(
        create_docs_df(spark, EDGE_CASE_ROWS), tied_prototypes
    ).collect()
    expected = [
        (doc_id, "a" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)
    assert identify_language(create_docs_df(spark, []), tied_prototypes).isEmpty()

    empty_prototypes = fit_prototypes(create_docs_df(spark, [], EXAMPLES_SCHEMA))
    assert_same_rows(
        identify_language(create_docs_df(spark, [(1, "words")]), empty_prototypes),
        [(1, "und", 0.0)],
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    docs = generate_sample_rows("documents", "doc_id", "text", "lang")
    held_out_labels = {
        doc_id: lang
        for doc_id, _, lang in docs
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    predictions = queries.language_predictions(
        spark, get_sample_tables_dir("sf0.01")
    ).collect()
    assert {row.doc_id for row in predictions if row.held_out} == held_out_labels.keys()
    assert sum(
        row.lang_pred == held_out_labels.get(row.doc_id) for row in predictions
    ) >= 0.97 * len(held_out_labels)

    relabelled_docs = [
        (doc_id, text, "wrong" if doc_id in held_out_labels else lang, None, None)
        for doc_id, text, lang in reversed(docs)
    ]
    assert_same_rows(
        queries.language_predictions(
            spark, write_corpus(tmp_path, documents=relabelled_docs)
        ),
        predictions,
    )

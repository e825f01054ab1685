"""Test losses against leave-one-out reference models and scores against held-out labels."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from dagloom.llm import lm_scoring, queries
from dagloom.llm.in_task.arrays import (
    sizes_to_offsets,
    compress_int64,
    decompress_int64,
    encode_varints,
    decode_varints,
)
from dagloom.llm.in_task.ngrams import pack_counts, unpack_counts
from dagloom.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    prose,
    generate_sample_rows,
    write_corpus,
)

END_TOKEN = "<end>"


def compute_cross_entropy(
    eval_tokens: list[str], training_docs: list[list[str]], order: int, n_symbols: int
) -> float:
    def extract_ngrams(tokens: list[str]) -> list[tuple]:
        padded = [END_TOKEN] * (order - 1) + tokens
        return [tuple(padded[i : i + order]) for i in range(len(tokens))]

    ngram_counts = Counter(
        ngram[-size:]
        for tokens in training_docs
        for ngram in extract_ngrams(tokens)
        for size in range(1, order + 1)
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count

    def compute_surprisal(ngram: tuple) -> float:
        probability = 1 / n_symbols
        for size in range(1, order + 1):
            if context_count := context_counts[ngram[-size:-1]]:
                weight = 0.99 if size == 1 else 0.5
                probability = (
                    weight * ngram_counts[ngram[-size:]] / context_count
                    + (1 - weight) * probability
                )
        return -math.log2(probability)

    return sum(map(compute_surprisal, extract_ngrams(eval_tokens))) / len(eval_tokens)


def compute_expected_scores(rows, target_ids, order: int) -> list[tuple]:
    tokenized_texts = [
        [word.rstrip(".,;:") for word in (text or "").lower().split()]
        for _, text in rows
    ]
    in_target = [doc_id in target_ids for doc_id, _ in rows]
    n_symbols = len({word for words in tokenized_texts for word in words}) + 1
    docs = [[*words, END_TOKEN] for words in tokenized_texts]
    scores = []
    for i, tokens in enumerate(docs):
        training_indices = [j for j in range(len(docs)) if j != i]
        target_loss = compute_cross_entropy(
            tokens,
            [docs[j] for j in training_indices if in_target[j]],
            order,
            n_symbols,
        )
        background_loss = compute_cross_entropy(
            tokens, [docs[j] for j in training_indices], order, n_symbols
        )
        scores.append(
            (
                rows[i][0],
                len(tokens),
                target_loss,
                background_loss,
                target_loss - background_loss,
            )
        )
    return scores


@pytest.mark.parametrize(
    "order, target_ids",
    [(2, {0, 4, 9, 20, 21}), (3, {4, 20, 21, 22}), (1, {20}), (2, set()), (5, {9, 20})],
)
def test_losses_match_brute_force_across_chunks_and_shards(
    spark, monkeypatch, order, target_ids
):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 3_000)
    monkeypatch.setattr(lm_scoring, "SHARD_NGRAMS", 400)
    rows = [*EDGE_CASE_ROWS, *((doc_id, prose(doc_id)) for doc_id in range(20, 26))]
    in_target = col("doc_id").isin(list(target_ids))
    scored_rows = cross_entropy_difference(
        create_docs_df(spark, rows), in_target, order
    ).collect()
    actual, expected = (
        sorted(scores, key=lambda row: (str(row[0]), row[1]))
        for scores in (scored_rows, compute_expected_scores(rows, target_ids, order))
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_common_word_missing_from_target_scores_worse_than_rare_word(spark):
    # All text here is synthetic.
    target_rows = [(doc_id, prose(doc_id)) for doc_id in range(5)]
    common_word_rows = [(doc_id, f"{prose(doc_id)} grobnik") for doc_id in range(5, 25)]
    docs_df = create_docs_df(
        spark,
        [
            *target_rows,
            *common_word_rows,
            (100, "the grobnik of it"),
            (101, "the flemmet of it"),
        ],
    )
    scores = dict(
        cross_entropy_difference(docs_df, col("doc_id") < 5)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[100] > scores[101] + 1


def test_null_and_blank_texts_are_scored_on_end_token(spark):
    scored_df = cross_entropy_difference(
        create_docs_df(spark, [(1, None), (2, " ")]), lit(True)
    )
    assert sorted(scored_df.collect()) == [(1, 1, 0, 0, 0), (2, 1, 0, 0, 0)]


def test_empty_table_returns_no_rows(spark):
    assert cross_entropy_difference(create_docs_df(spark, []), lit(True)).isEmpty()


@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varint_encoding_round_trips(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    offsets = sizes_to_offsets(list(map(len, rows)))
    decoded = decode_varints(encode_varints(values, offsets))
    assert [array.tolist() for array in decoded] == [values.tolist(), offsets.tolist()]


@given(
    st.lists(
        st.lists(
            st.tuples(
                st.integers(0, 2**64 - 1), st.integers(0, 2**40), st.integers(1, 2**40)
            )
        )
    )
)
def test_key_and_count_packing_round_trips(rows):
    entries = [entry for row in rows for entry in sorted(row)]
    offsets = sizes_to_offsets(list(map(len, rows)))
    columns = [
        np.array([entry[i] for entry in entries], dtype)
        for i, dtype in enumerate(("u8", "i8", "i8"))
    ]
    unpacked = unpack_counts(pa.table(pack_counts(*columns, offsets)))
    assert [array.tolist() for array in unpacked] == [
        array.tolist() for array in (*columns, offsets)
    ]


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_int64_compression_round_trips(values):
    assert (
        decompress_int64(compress_int64(np.array(values, np.int64))).tolist() == values
    )


def test_shuffle_payload_is_under_seven_bytes_per_ngram(spark, monkeypatch):
    captured_dfs = []
    original_fn = lm_scoring._questions
    monkeypatch.setattr(
        lm_scoring,
        "_questions",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    words = [
        f"w{word_id}"
        for word_id in np.random.default_rng(0).integers(5_000, size=200_000)
    ]
    cross_entropy_difference(create_docs_df(spark, [(1, " ".join(words))]), lit(False))
    n_ngrams = len(set(words)) + len(set(zip(words, words[1:])))
    assert (
        captured_dfs[0].selectExpr("sum(length(keys) + length(counts))").first()[0]
        < 7 * n_ngrams
    )


def test_held_out_low_quality_text_scores_worse_than_high_quality_text(spark, tmp_path):
    labels = generate_sample_rows("labels", "doc_id", "quality", "toxic", scale="sf0.1")
    documents = [
        (*row, None, None, None)
        for row in generate_sample_rows("documents", "doc_id", "text", scale="sf0.1")
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=documents,
        labels=[label for label in labels if label[0] % 4],
    )
    scores = dict(
        queries.cross_entropy_scores(spark, data_dir)
        .select("doc_id", "score")
        .collect()
    )
    high_quality_scores, low_quality_scores = (
        np.array(
            [
                scores[doc_id]
                for doc_id, quality, _ in labels
                if doc_id % 4 == 0 and quality == label_value
            ]
        )
        for label_value in (1, 0)
    )
    assert (high_quality_scores[:, None] < low_quality_scores).mean() > 0.85


def test_held_out_toxic_text_scores_worse_than_clean_text(spark, tmp_path):
    labels = generate_sample_rows("labels", "doc_id", "quality", "toxic", scale="sf0.1")
    documents = [
        (*row, None, None, None)
        for row in generate_sample_rows("documents", "doc_id", "text", scale="sf0.1")
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=documents,
        labels=[label for label in labels if label[0] % 4],
    )
    scores = dict(
        queries.cross_entropy_scores(spark, data_dir)
        .select("doc_id", "score")
        .collect()
    )
    clean_scores, toxic_scores = (
        np.array(
            [
                scores[doc_id]
                for doc_id, quality, toxic in labels
                if doc_id % 4 == 0 and quality and toxic == label_value
            ]
        )
        for label_value in (0, 1)
    )
    assert (clean_scores[:, None] < toxic_scores).mean() > 0.65

"""Test MinHash signatures against exact similarity and duplicate clusters against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dagloom.llm import near_dedup, queries
from dagloom.llm.in_task.arrays import random_bits
from dagloom.llm.in_task.shingles import Shingles
from dagloom.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from dagloom.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    prose,
    generate_sample_rows,
    with_extra_columns,
    generate_words,
)
from tests.support import assert_same_rows, get_sample_tables_dir


def count_shingles(text: str, size: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def probability_jaccard(a: Counter, b: Counter) -> float:
    count_pairs = Counter((a[shingle], b[shingle]) for shingle in a.keys() | b.keys())
    return sum(
        frequency
        / sum(
            other_frequency * max(p / x, q / y)
            for (p, q), other_frequency in count_pairs.items()
        )
        for (x, y), frequency in count_pairs.items()
        if x and y
    )


def find_duplicates_brute_force(rows) -> list[tuple]:
    """Cluster documents by exact similarity, comparing each pair that shares over half of the first one's shingles."""
    shingles_by_doc = {doc_id: count_shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    cluster_by_doc = {doc_id: doc_id for doc_id in shingles_by_doc}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(doc_ids, 2)
    }:
        low_id, high_id = sorted((cluster_by_doc[a], cluster_by_doc[b]))
        overlap = sum(
            shingles_by_doc[a][shingle]
            for shingle in shingles_by_doc[a].keys() & shingles_by_doc[b].keys()
        )
        if (
            low_id != high_id
            and 2 * overlap > shingles_by_doc[a].total()
            and probability_jaccard(shingles_by_doc[a], shingles_by_doc[b])
            >= 0.8 - 1e-12
        ):
            cluster_by_doc = {
                doc_id: low_id if cluster_id == high_id else cluster_id
                for doc_id, cluster_id in cluster_by_doc.items()
            }
    cluster_sizes = Counter(cluster_by_doc.values())
    return [
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in cluster_by_doc.items()
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_positions = rng.sample(range(len(words)), n_edits)
    return [
        f"w{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abc"), min_size=1, max_size=30).map(" ".join),
        min_size=2,
        max_size=2,
    )
)
def test_verification_uses_probability_jaccard(texts):
    shingles = Shingles.of(pa.array(texts), 2)
    expected = probability_jaccard(*(count_shingles(text, 2) for text in texts))
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert shingles.connect(np.arange(2), expected).tolist() == [0, 0]
    assert shingles.connect(np.arange(2), expected + 1e-6).tolist() == [0, 1]


def test_register_match_rate_approximates_weighted_similarity():
    texts = ["a b c d e f", "a a a a a a a a b c d e f", "a b c x y z"]
    signatures = Shingles.of(pa.array(texts), 1).signatures(8_192)
    for a, b in itertools.combinations(range(3), 2):
        expected = probability_jaccard(
            count_shingles(texts[a], 1), count_shingles(texts[b], 1)
        )
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.02
        )


def test_early_stopping_does_not_change_signatures():
    text = f"{prose(1, 60)} {'again and again ' * 9}"
    n_registers = 16
    shingles = Shingles.of(pa.array([text]), 5)
    bits = random_bits(shingles.hashes, 0, 500)
    arrival_times = (
        np.cumsum(-np.log(((bits >> np.uint64(24)) + 0.5) / 2**40), axis=1)
        / shingles.shares[:, None]
    )
    target_registers = (bits % 2**24) * n_registers // 2**24
    earliest_indices = [
        np.where(target_registers == register, arrival_times, np.inf)
        .min(axis=1)
        .argmin()
        for register in range(n_registers)
    ]
    batch_signatures = Shingles.of(
        pa.array(["", "few words", text, prose(2)]), 5
    ).signatures(n_registers)
    assert batch_signatures[2].tolist() == shingles.hashes[earliest_indices].tolist()


@pytest.mark.parametrize(
    "block_texts, broadcast_rows",
    [(256, 200_000), (4, 1)],
    ids=["default", "tiny blocks"],
)
def test_large_clusters_and_chains_match_brute_force(
    spark, monkeypatch, block_texts, broadcast_rows
):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block_texts)
    monkeypatch.setattr(near_dedup, "SHARD_TEXT_BYTES", 4_000 * block_texts)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    edit_chain = [generate_words(1, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [
        apply_random_edits(generate_words(2, 150), rng.randrange(7), rng)
        for _ in range(120)
    ]
    edited_variants = [apply_random_edits(variant, 2, rng) for variant in variants[:40]]
    shared_prefix_docs = [
        generate_words(3, 80) + generate_words(seed, rng.randrange(5, 40))
        for seed in range(10, 50)
    ]
    texts = [
        " ".join(words)
        for words in edit_chain + variants + edited_variants + shared_prefix_docs
    ]
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    assert_same_rows(
        cluster_near_duplicates(create_docs_df(spark, rows)),
        find_duplicates_brute_force(rows),
    )


def test_similarity_threshold_is_inclusive(spark):
    def generate_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    rows = [
        (1, generate_text("a", 104)),
        (2, generate_text("A", 84)),
        (3, generate_text("b", 104)),
        (4, generate_text("b", 83)),
    ]
    clusters_df = cluster_near_duplicates(create_docs_df(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert_same_rows(clusters_df, [(1, 1), (2, 1), (3, 3), (4, 4)])


def test_handles_edge_case_rows(spark):
    docs_df = create_docs_df(spark, EDGE_CASE_ROWS)
    singleton_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (2, 3, 4, 4, 5, 6, 7, 8, None)
    ]
    empty_text_rows = [(0, 0, 3, True), (1, 0, 3, False), (None, 0, 3, False)]
    duplicate_rows = [(9, 9, 2, True)] * 2
    assert_same_rows(
        cluster_near_duplicates(docs_df),
        singleton_rows + empty_text_rows + duplicate_rows,
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        with_extra_columns(set(EDGE_CASE_ROWS) - {(1, ""), (None, None)}),
    )


def test_empty_table_returns_no_rows(spark):
    assert cluster_near_duplicates(create_docs_df(spark, [])).isEmpty()


def test_sample_results_match_brute_force(spark):
    expected = find_duplicates_brute_force(
        generate_sample_rows("documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicates(spark, get_sample_tables_dir("sf0.01")), expected
    )

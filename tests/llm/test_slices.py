"""Test record batch slicing and the handling of slices that contain no words. These tests do not require Spark."""

from __future__ import annotations

import pyarrow as pa
import pytest

from dagloom.llm.in_task.shingles import Shingles
from dagloom.llm.in_task.words import hash_words
from dagloom.llm.tasks import slice_batches


def test_slicing_preserves_rows_and_only_single_row_slices_exceed_limit():
    texts = ["a" * size for size in (3_000, 3_000, 9_000, 50_000, *[0] * 12)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], slice_bytes=10_000
        )
    ]
    assert list(map(len, slices)) == [2, 1, 1, 9, 3] and sum(slices, []) == texts


@pytest.mark.parametrize("texts", [[""], ["", " \n"]])
def test_handles_slice_without_words(texts):
    hashes, offsets = hash_words(pa.array(texts))
    assert len(hashes) == 0 and offsets.tolist() == [0] * (len(texts) + 1)
    assert not Shingles.of(pa.array(texts), 5).signatures(8).any()


def test_word_hashes_are_consistent_in_sliced_array():
    texts = pa.array(["skipped words", " One  two. ", "TWO one"])
    hashes, offsets = hash_words(texts[1:], trailing=".")
    assert (
        offsets.tolist() == [0, 2, 4] and hashes[:2].tolist() == hashes[:1:-1].tolist()
    )

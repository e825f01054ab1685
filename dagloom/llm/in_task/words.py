"""Split batches of texts into words and compute their 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dagloom.llm.in_task.arrays import sizes_to_offsets


def hash_words(texts: pa.Array, trailing: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in text order, and per-text offsets into those hashes.

    Words are split on whitespace, lowercased and stripped of any ``trailing`` characters before hashing.
    """
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    normalized = pc.utf8_rtrim(
        pc.utf8_lower(words.dictionary), characters=trailing
    ).cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalized.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    indices = words.indices.to_numpy()
    # Leading or trailing whitespace produces empty strings when splitting.
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[indices]
    return (
        hashes[indices[is_word]],
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )

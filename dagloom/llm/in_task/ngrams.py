"""Extract n-grams from a chunk of documents and compute per-document losses from n-gram counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from dagloom.llm.in_task.arrays import (
    column_to_bytes,
    bytes_to_column,
    distinct,
    delta_encode,
    mix64,
    encode_sparse,
    delta_decode,
    decode_sparse,
)

# The boundary token ends a document and pads its start. It uses a fixed hash instead of a word hash.
BOUNDARY, FIRST_WORD = 0, 1
_BOUNDARY_HASH = np.ones(1, np.uint64)
# Nearly all deltas between consecutive keys of a full chunk fit in this many bytes.
_DELTA_BYTES = 6


class ChunkNgrams:
    """The n-grams up to ``order`` ending at each token. ``tokens`` index into ``words``, offset by ``FIRST_WORD``.

    An n-gram's key is a 64-bit hash of its word hashes, so keys are consistent across chunks.
    ``keys`` holds the sorted distinct keys, and ``shards`` the shard that counts each. Shards are range-partitioned.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        words: np.ndarray,
        order: int,
        n_symbols: int,
        n_shards: int,
    ) -> None:
        self._n_symbols = n_symbols
        self._is_first = np.roll(tokens, 1) == BOUNDARY
        self.documents = np.cumsum(self._is_first) - 1
        hashes = np.concatenate([_BOUNDARY_HASH, words.view(np.uint64)])[tokens]
        ngram_hashes, padding = [hashes], _BOUNDARY_HASH
        for _ in range(1, order):
            ngram_hashes.append(
                mix64(np.where(self._is_first, padding, np.roll(ngram_hashes[-1], 1)))
                + hashes
            )
            padding = mix64(padding) + _BOUNDARY_HASH
        self.keys, key_indices = np.unique(
            mix64(np.concatenate(ngram_hashes)), return_inverse=True
        )
        self.shards = ((self.keys >> np.uint64(32)).astype(np.int64) * n_shards) >> 32
        self._which = key_indices.reshape(order, -1)

    def counts(self, is_counted: np.ndarray) -> np.ndarray:
        """Count the occurrences of each key in the documents selected by ``is_counted``."""
        return np.bincount(
            self._which[:, is_counted[self.documents]].ravel(), minlength=len(self.keys)
        )

    def own_counts(self) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token, with one row per order."""
        pair_indices = (
            distinct(key_indices * (self.documents[-1] + 1) + self.documents)[1]
            for key_indices in self._which
        )
        return np.array(
            [np.bincount(indices)[indices] for indices in pair_indices], np.int32
        )

    def losses(
        self,
        counts: np.ndarray,
        own_counts: np.ndarray,
        is_counted: np.ndarray,
        totals: tuple[int, int],
        weight: float,
    ) -> np.ndarray:
        """Return each document's mean bits per token under a leave-one-out model of the counted documents.

        ``counts`` holds the corpus-wide key counts, and ``totals`` the document and token counts. Each order
        whose context was observed gets ``weight`` when interpolated with the order below. Unigrams are smoothed
        by giving weight 0.01 to the uniform distribution over the ``n_symbols`` of the whole corpus.
        """
        lengths = np.bincount(self.documents)
        other_counts = counts[self._which] - own_counts * is_counted[self.documents]
        n_other_documents = (totals[0] - is_counted)[self.documents]
        context_counts = (totals[1] - lengths * is_counted)[self.documents]
        probability = np.full(len(context_counts), 1 / self._n_symbols)
        order_weight = 0.99
        for ngram_counts in other_counts:
            probability += (
                order_weight
                * (context_counts > 0)
                * (ngram_counts / np.maximum(context_counts, 1) - probability)
            )
            context_counts = np.where(
                self._is_first, n_other_documents, np.roll(ngram_counts, 1)
            )
            order_weight = weight
        return np.bincount(self.documents, -np.log2(probability)) / lengths


def pack_counts(
    keys: np.ndarray,
    target_counts: np.ndarray,
    total_counts: np.ndarray,
    offsets: np.ndarray,
) -> dict:
    """Pack rows of sorted keys, each occurring at least once, into the binary columns ``keys`` and ``counts``.

    The encoding is lossless. ``keys`` stores the low bytes of the key deltas. ``counts`` sparsely encodes values
    that are usually zero: the high bytes of each delta, the target count, and the total count minus one.
    """
    deltas = delta_encode(keys, offsets).astype("<u8")
    low = deltas.view(np.uint8).reshape(-1, 8)[:, :_DELTA_BYTES]
    high = deltas >> np.uint64(8 * _DELTA_BYTES)
    sparse_values = np.column_stack(
        [high.astype(np.int64), target_counts, total_counts - 1]
    )
    return {
        "keys": bytes_to_column(low.ravel(), _DELTA_BYTES * offsets, pa.binary()),
        "counts": encode_sparse(sparse_values.ravel(), 3 * offsets),
    }


def unpack_counts(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Decode the output of ``pack_counts`` into keys, target counts, total counts and row offsets."""
    low, byte_offsets = column_to_bytes(table["keys"].combine_chunks())
    offsets = byte_offsets // _DELTA_BYTES
    high, target_counts, repeats = (
        decode_sparse(table["counts"].combine_chunks(), 3 * offsets).reshape(-1, 3).T
    )
    deltas = (high.astype(np.uint64) << np.uint64(8 * _DELTA_BYTES)).astype("<u8")
    deltas.view(np.uint8).reshape(-1, 8)[:, :_DELTA_BYTES] = low.reshape(
        -1, _DELTA_BYTES
    )
    return delta_decode(deltas, offsets), target_counts, repeats + 1, offsets

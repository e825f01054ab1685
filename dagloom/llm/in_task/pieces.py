"""Exact token counting for SentencePiece BPE models that encodes each distinct pre-token only once.

These models prepend a space to the text and then apply merges across all of it. If no piece contains a space
after another character, a text can be split at a space between two words, because the model restores that space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from dagloom.llm.in_task.arrays import column_to_bytes
from dagloom.llm.in_task.pretokens import CACHE_SLOTS, split_texts
from dagloom.llm.in_task.slots import DirectMappedCache

_SPACE_MARKER = "▁"


class PieceCounter:
    """Token counter for a serialized SentencePiece ``model``, with a bounded cache of counts per pre-token."""

    def __init__(self, model: bytes, cache_slots: int = CACHE_SLOTS) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._cache = DirectMappedCache.empty(cache_slots, 1, np.uint8)
        # Bytes required on both sides of a split point. Models that are unsafe to split for receive whole texts.
        self._borders = np.zeros(256, bool)
        self._borders[ord("!") : ord("~") + 1] = _splits_on_whitespace(self._model)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, the index of each occurrence, and per-text offsets into those indices."""
        data, offsets = column_to_bytes(texts)
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        spaces = np.flatnonzero((data == ord(" ")) & is_interior[:-1] & is_interior[1:])
        spaces = spaces[
            self._borders[data[spaces - 1]] & self._borders[data[spaces + 1]]
        ]
        is_boundary = np.zeros(len(data) - len(spaces) + 1, bool)
        is_boundary[spaces - np.arange(len(spaces))] = True
        return split_texts(
            np.delete(data, spaces),
            offsets - np.searchsorted(spaces, offsets),
            is_boundary,
        )

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        is_cached, rows = self._cache.lookup(pretokens)
        lengths = rows[:, 0].astype(np.int64)
        misses = pretokens.filter(~is_cached)
        lengths[~is_cached] = [
            len(self._model.encode(pretoken)) for pretoken in misses.to_pylist()
        ]
        self._cache.store(misses, lengths[~is_cached, None])
        return lengths


def _splits_on_whitespace(model: SentencePieceProcessor) -> bool:
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    adds_prefix_space = model.encode("a b") == model.encode("a") + model.encode("b")
    return adds_prefix_space and not any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
    )

"""Decode byte-level BPE token ids and merge the encodings of separately tokenized text segments."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from dagloom.llm.in_task.arrays import (
    column_to_bytes,
    bytes_to_column,
    flatten_list_column,
)

# Bytes that a byte-level vocabulary maps to the same code point. The rest are mapped in order from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Splitting a text only affects pre-token boundaries within four characters of the split point.
_CONTEXT_BYTES = 16


class ByteVocabulary:
    """Mapping from token id to bytes for the byte-level tokenizer serialized in ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
        )
        tokens = {
            id_: token.translate(byte_decoder).encode("latin-1")
            for token, id_ in config["model"]["vocab"].items()
        }
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        tokens |= added_tokens
        # The last entry is an empty placeholder for all unknown ids.
        self._tokens = [tokens.get(id_, b"") for id_ in range(max(tokens) + 2)]
        self._column = pa.array(self._tokens, pa.binary())
        self._margin = _CONTEXT_BYTES + max(map(len, added_tokens.values()), default=0)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids, list_offsets = flatten_list_column(id_lists)
        unknown_id = len(self._tokens) - 1
        data, byte_offsets = column_to_bytes(
            self._column.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        texts = bytes_to_column(data, byte_offsets[list_offsets], pa.binary())
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def concatenate(
        self, segments: Sequence[np.ndarray], encode: Callable[[str], list[int]]
    ) -> np.ndarray:
        """Return a text's token ids by recursively merging the ids of its consecutive segments in pairs."""
        if len(segments) == 1:
            return segments[0]
        mid = len(segments) // 2
        return self._join(
            self.concatenate(segments[:mid], encode),
            self.concatenate(segments[mid:], encode),
            encode,
        )

    def _join(
        self, left: np.ndarray, right: np.ndarray, encode: Callable[[str], list[int]]
    ) -> np.ndarray:
        """Merge two encodings by re-encoding a window around the boundary, doubling it until both ends are unchanged.

        A sequence of ids is the correct encoding of its text if every adjacent pair is. Once the window matches
        each side over more tokens than a split can affect, the ids outside the window are therefore correct too.
        """
        margin, radius = self._margin, 2 * self._margin
        while True:
            start = max(len(left) - radius, 0)
            end = min(radius, len(right))
            while self._continues_character(left[start]):
                start -= 1
            while end < len(right) and self._continues_character(right[end]):
                end += 1
            old_ids = [*left[start:].tolist(), *right[:end].tolist()]
            new_ids = encode(b"".join(self._tokens[id_] for id_ in old_ids).decode())
            left_matches = start == 0 or new_ids[:margin] == old_ids[:margin]
            right_matches = end == len(right) or new_ids[-margin:] == old_ids[-margin:]
            if left_matches and right_matches:
                return np.concatenate(
                    [left[:start], np.array(new_ids, np.int32), right[end:]]
                )
            radius *= 2

    def _continues_character(self, id_: int) -> bool:
        return self._tokens[id_][0] & 0xC0 == 0x80

"""Exact batch tokenization that encodes each distinct pre-token only once.

A BPE tokenizer first splits a text into pre-tokens and never merges across them. This module splits texts
only where two adjacent bytes guarantee such a boundary, regardless of Unicode version. The tokenizer itself
splits the few segments that still contain several pre-tokens, so the ids always match its own output.
"""

from __future__ import annotations

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dagloom.llm.in_task.arrays import (
    sizes_to_offsets,
    column_to_bytes,
    bytes_to_column,
    build_list_column,
)
from dagloom.llm.in_task.slots import DirectMappedCache

# The cache uses 84 MB with two-byte token ids.
CACHE_SLOTS = 1 << 21
_MAX_CACHED_IDS = 8
_ENCODE_BATCH_SIZE = 256

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Normalizers and split pattern of tokenizers that operate on lowercase words and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class CachingEncoder:
    """Encoder for the tokenizer serialized in ``tokenizer_json``, with a bounded cache of ids per pre-token."""

    def __init__(self, tokenizer_json: str, cache_slots: int = CACHE_SLOTS) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._cut_between, self._cut_before = _build_boundary_tables(
            json.loads(tokenizer_json)
        )
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Each cache row stores the token count followed by the ids.
        max_id = max(self._tokenizer.get_vocab().values())
        self._cache = DirectMappedCache.empty(
            cache_slots, 1 + _MAX_CACHED_IDS, np.min_scalar_type(max_id)
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, the index of each occurrence, and per-text offsets into those indices."""
        data, text_offsets = column_to_bytes(texts)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._cut_before.take(byte_pairs)
        # Trailing whitespace never precedes a word, regardless of how the next text starts.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= self._cut_between.take(byte_pairs)
        return split_texts(data, text_offsets, is_boundary)

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        return (
            pc.binary_length(self.packed_ids(pretokens)).to_numpy().astype(np.int64)
            // 4
        )

    def packed_ids(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed as 32-bit integers into a binary value."""
        is_cached, rows = self._cache.lookup(pretokens)
        sizes = rows[:, 0] * is_cached
        cached_ids = _pack_ids(
            rows[:, 1:][np.arange(_MAX_CACHED_IDS) < sizes[:, None]], sizes
        )
        miss_indices = np.flatnonzero(~is_cached)
        indices = np.arange(len(pretokens))
        indices[miss_indices] = len(pretokens) + np.arange(len(miss_indices))
        return pa.concat_arrays(
            [cached_ids, self._encode_and_cache(pretokens.take(miss_indices))]
        ).take(indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pretokens, indices, text_offsets = self.split(texts)
        data, byte_offsets = column_to_bytes(self.packed_ids(pretokens).take(indices))
        return build_list_column(data.view(np.int32), byte_offsets[text_offsets] // 4)

    def encode_text(self, text: str) -> list[int]:
        """Encode a single text directly with the tokenizer, bypassing the cache."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_and_cache(self, pretokens: pa.Array) -> pa.Array:
        texts = pretokens.to_numpy(zero_copy_only=False)
        ids = []
        sizes = np.zeros(len(pretokens), np.int64)
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE].tolist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        ids = np.array(ids, np.int32)
        is_cacheable = sizes <= _MAX_CACHED_IDS
        rows = np.zeros((is_cacheable.sum(), _MAX_CACHED_IDS), np.int32)
        rows[np.arange(_MAX_CACHED_IDS) < sizes[is_cacheable, None]] = ids[
            np.repeat(is_cacheable, sizes)
        ]
        self._cache.store(
            pretokens.filter(is_cacheable), np.column_stack([sizes[is_cacheable], rows])
        )
        return _pack_ids(ids, sizes)


def split_texts(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split bytes at text ``offsets`` and ``is_boundary``; return distinct segments, indices and per-text offsets."""
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pretokens = bytes_to_column(data, boundaries, pa.string()).dictionary_encode()
    return (
        pretokens.dictionary,
        pretokens.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _pack_ids(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return bytes_to_column(
        ids.astype(np.int32).view(np.uint8), 4 * sizes_to_offsets(sizes), pa.binary()
    )


def _build_boundary_tables(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build two byte-pair lookup tables: whether a pre-token must start between the bytes, and before them."""
    split_between, split_before = np.zeros((2, 256, 256), bool)
    if _splits_on_word_boundaries(config):
        alphanumeric, punctuation, whitespace = (
            list(chars.encode())
            for chars in (
                string.ascii_letters + string.digits,
                string.punctuation,
                " \t\n\r",
            )
        )
        non_whitespace = [
            byte
            for byte in range(ord("!"), 256)
            if byte not in _MULTIBYTE_SPACE_LEAD_BYTES
        ]
        split_between[np.ix_(alphanumeric, punctuation)] = True
        split_between[np.ix_(alphanumeric + punctuation, whitespace)] = True
        # The last whitespace character before a word is its own pre-token, except that a space attaches to the word.
        split_before[np.ix_(whitespace, non_whitespace)] = True
        split_between[np.ix_(whitespace[1:], non_whitespace)] = True
        for token in config["added_tokens"]:
            content = list(token["content"].encode())
            split_between[content[:-1], content[1:]] = False
            # Whitespace before an added token acts as trailing whitespace, and one byte cannot identify the token.
            split_before[whitespace, content[0]] = split_between[
                whitespace, content[0]
            ] = False
    return split_between.ravel(), split_before.ravel()


def _splits_on_word_boundaries(config: dict) -> bool:
    """Return whether the split rules are known to be safe for this tokenizer. If not, it receives whole texts."""
    if any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or token["normalized"]
        or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    ):
        return False
    if is_byte_level(config):
        return config["pre_tokenizer"]["use_regex"]
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    }
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    return normalizer.get("normalizers") == _WORD_NORMALIZERS and pre_tokenizer.get(
        "pretokenizers"
    ) == [word_split, byte_level]


def is_byte_level(config: dict) -> bool:
    """Return whether concatenating a text's tokens reproduces its bytes exactly."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    strips_whitespace = any(
        token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
    )
    return not (
        config["normalizer"]
        or strips_whitespace
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    )

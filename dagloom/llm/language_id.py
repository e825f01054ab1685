"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar vector. A trigram's vector *binds* its letter vectors, each rotated
by its position, and a text's profile *bundles* its trigram vectors by summing them. A language's prototype
is the sum of its texts' profiles, and each text is assigned the language with the highest cosine similarity.
The model has a fixed size and all sums are over integers, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dagloom.llm.documents import text_or_empty, select_texts
from dagloom.llm.in_task.arrays import (
    sizes_to_offsets,
    build_list_column,
    mix64,
    random_bits,
)
from dagloom.llm.tasks import map_slices
from dagloom.scratch import save

UNDETERMINED = "und"
DIMENSIONS = 2048
# The prototypes are broadcast; this many parameters take 32 MB.
MAX_MODEL_PARAMETERS = 1 << 22

_SEPARATOR = ord(" ")
_BIND_BATCH_SIZE = 4096
# Convert bits to floats in batches that fit in the CPU cache, measured in dimensions or in whole vectors.
_DIMENSION_BATCH_SIZE = 128
_MULTIPLY_BATCH_SIZE = 128
# A sum of this many bits fits in uint8, which NumPy adds fastest.
_ADD_BATCH_SIZE = 255
# Adding a vector to one profile costs about as much as applying it to this many profiles in a matrix product.
_MATMUL_SPEEDUP = 8
# Adding a vector this many times costs about as much as multiplying it by a count.
_MAX_ADDED_REPEATS = 4
# Keep prediction slices small, because every text in a slice is multiplied by every common trigram in it.
_PREDICT_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class Prototypes:
    """Language prototypes: the sorted ``languages``, with one row of ``vectors`` for each."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def fit_prototypes(examples: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Fit one prototype per ``lang`` by summing the profiles of each row's full ``text``.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    if dimensions % 64 or dimensions < 3 * 64:
        raise ValueError("dimensions must be a multiple of 64, and 192 or more")

    def sum_by_language(batch: pa.RecordBatch) -> dict:
        languages = batch["lang"].dictionary_encode()
        sums = _compute_profiles(
            batch["text"], languages.indices.to_numpy(), dimensions
        ).astype(np.int64)
        return {
            "lang": languages.dictionary,
            "sums": build_list_column(
                sums.ravel(), sizes_to_offsets([dimensions] * len(sums))
            ),
        }

    labelled_df = examples.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    partial_sums_df = map_slices(
        labelled_df, sum_by_language, "lang string, sums array<long>"
    )
    weights = partial_sums_df.selectExpr(
        "lang", "posexplode(sums) AS (dimension, value)"
    ).filter("value <> 0")
    weights = save(
        weights.groupBy("lang", "dimension").agg(expr("sum(value) AS value"))
    )
    if weights.count > MAX_MODEL_PARAMETERS:
        raise ValueError(
            f"too many languages for prototypes of {dimensions} dimensions"
        )
    model = weights.rows.toArrow()
    languages, language_indices = np.unique(
        model["lang"].to_numpy(), return_inverse=True
    )
    vectors = np.zeros((len(languages), dimensions))
    vectors[language_indices, model["dimension"].to_numpy()] = model["value"].to_numpy()
    return Prototypes(tuple(languages), vectors)


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, predicted only from its full text.

    ``score`` is the cosine similarity to the nearest prototype, from 0 to 1; ties go to the first language.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Null and duplicate ids are passed through, duplicate rows are preserved, other columns are ignored, and
    empty input produces an empty result.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(
        _l2_normalize(prototypes.vectors)
    )

    def predict(batch: pa.RecordBatch) -> dict:
        profiles = _compute_profiles(
            batch["text"], np.arange(len(batch)), prototypes_bc.value.shape[1]
        )
        # The last column is a sentinel for "und", selected only if the text has no letters or there are no languages.
        cosines = np.column_stack(
            [
                _l2_normalize(profiles) @ prototypes_bc.value.T,
                np.where(profiles.any(axis=1), -2, 2),
            ]
        )
        best_indices = cosines.argmax(axis=1)
        scores = cosines[:, :-1].max(axis=1, initial=0).clip(max=1).round(12)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels[best_indices],
            "score": scores,
        }

    return map_slices(
        select_texts(docs),
        predict,
        "doc_id long, lang_pred string, score double",
        _PREDICT_SLICE_BYTES,
    )


def _compute_profiles(
    texts: pa.Array, groups: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return one row per group with the sum of the trigram vectors of its texts."""
    trigrams, indices, group_ids, counts = _count_trigrams(texts, groups)
    negative_counts = np.zeros((groups.max() + 1, dimensions))
    for start in range(0, len(trigrams), _BIND_BATCH_SIZE):
        vectors = _bind_trigrams(trigrams[start : start + _BIND_BATCH_SIZE], dimensions)
        batch = slice(*np.searchsorted(indices, [start, start + len(vectors)]))
        _bundle(
            negative_counts,
            vectors,
            indices[batch] - start,
            group_ids[batch],
            counts[batch],
        )
    return (
        np.bincount(group_ids, counts, len(negative_counts))[:, None]
        - 2 * negative_counts
    )


def _bundle(
    sums: np.ndarray,
    vectors: np.ndarray,
    indices: np.ndarray,
    group_ids: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Add the bits of ``vectors[indices]``, weighted by ``counts``, to ``sums[group_ids]`` in place.

    A dense matrix product costs the same whether or not a row contains a trigram, so it is only used for trigrams
    shared by many rows. The rest are added only to the rows that contain them, regardless of their counts.
    """
    is_common = (
        np.bincount(indices[counts > 0], minlength=len(vectors))
        > 1 + len(sums) / _MATMUL_SPEEDUP
    )
    common = is_common[indices]
    rare = ~is_common[indices]
    columns = np.cumsum(is_common) - 1
    low_count = rare & (counts <= _MAX_ADDED_REPEATS)
    high_count = rare & (counts > _MAX_ADDED_REPEATS)
    _add_by_product(
        sums,
        vectors[is_common],
        columns[indices[common]],
        group_ids[common],
        counts[common],
    )
    _bundle_by_addition(
        sums,
        vectors,
        indices[low_count].repeat(counts[low_count]),
        group_ids[low_count].repeat(counts[low_count]),
    )
    _bundle_by_multiplication(
        sums, vectors, indices[high_count], group_ids[high_count], counts[high_count]
    )


def _add_by_product(
    sums: np.ndarray,
    vectors: np.ndarray,
    indices: np.ndarray,
    group_ids: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Bundle by multiplying a dense matrix of ``counts`` by ``vectors``."""
    count_matrix = np.zeros((len(sums), len(vectors)), _select_exact_dtype(counts))
    count_matrix[group_ids, indices] = counts
    for start in range(0, sums.shape[1], _DIMENSION_BATCH_SIZE):
        end = start + _DIMENSION_BATCH_SIZE
        bits = np.unpackbits(vectors[:, start // 8 : end // 8], axis=1)
        sums[:, start:end] += count_matrix @ bits.astype(count_matrix.dtype)


def _bundle_by_addition(
    sums: np.ndarray, vectors: np.ndarray, indices: np.ndarray, group_ids: np.ndarray
) -> None:
    """Bundle by adding each of ``vectors[indices]`` to its group's row of ``sums``."""
    for group_id, batch in _iter_group_batches(group_ids, _ADD_BATCH_SIZE):
        bits = np.unpackbits(vectors.take(indices[batch], axis=0), axis=1)
        sums[group_id] += bits.sum(axis=0, dtype=np.uint8)


def _bundle_by_multiplication(
    sums: np.ndarray,
    vectors: np.ndarray,
    indices: np.ndarray,
    group_ids: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Bundle by computing each group's sum of ``vectors``, weighted by its ``counts``."""
    weights = counts.astype(_select_exact_dtype(counts))
    for group_id, batch in _iter_group_batches(group_ids, _MULTIPLY_BATCH_SIZE):
        bits = np.unpackbits(vectors.take(indices[batch], axis=0), axis=1)
        sums[group_id] += weights[batch] @ bits.astype(weights.dtype)


def _iter_group_batches(
    group_ids: np.ndarray, batch_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each group id with its positions in ``group_ids``, in batches of at most ``batch_size``."""
    order = np.argsort(group_ids)
    offsets = sizes_to_offsets(np.bincount(group_ids)).tolist()
    for group_id, (start, end) in enumerate(pairwise(offsets)):
        for batch_start in range(start, end, batch_size):
            yield group_id, order[batch_start : min(batch_start + batch_size, end)]


def _select_exact_dtype(counts: np.ndarray) -> type:
    """Choose float32, which is twice as fast, if the sums stay exact (below 2 ** 24), and float64 otherwise."""
    return np.float32 if counts.sum() < 1 << 24 else np.float64


def _count_trigrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct trigrams as rows of three code points, plus trigram index, group and count arrays in that order."""
    alphabet, encoded, lengths = _encode_letters(texts)
    # Encode each (trigram, group) occurrence as a single integer key. Narrower integer types sort faster.
    size = len(alphabet)
    n_groups = int(groups.max()) + 1
    key_dtype = np.int32 if size**3 * n_groups < 1 << 31 else np.int64
    keys = (
        (encoded[:-2].astype(key_dtype) * size + encoded[1:-1]) * size + encoded[2:]
    ) * n_groups
    keys += groups.astype(key_dtype).repeat(lengths)[2:]
    keys, counts = np.unique(keys, return_counts=True)
    trigram_ids, group_counts = np.unique(keys // n_groups, return_counts=True)
    first, second, third = np.unravel_index(trigram_ids, (size, size, size))
    # Ignore trigrams with two consecutive separators, which span the end of one text and the start of the next.
    counts[((second == 0) & ((first == 0) | (third == 0))).repeat(group_counts)] = 0
    trigrams = alphabet[np.column_stack([first, second, third])]
    return (
        trigrams,
        np.arange(len(trigrams)).repeat(group_counts),
        keys % n_groups,
        counts,
    )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet, the concatenated texts as indices into it, and the encoded length of each text.

    Each run of non-letters collapses to one separator (index 0), and every text starts and ends with a separator.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = sizes_to_offsets(list(map(len, padded)))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letters = [
        code_point
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist()
        if chr(code_point).isalpha()
    ]
    lookup_table = np.zeros(code_points.max() + 1, np.min_scalar_type(len(letters)))
    lookup_table[letters] = np.arange(1, len(letters) + 1)
    encoded = lookup_table.take(code_points)
    is_dropped = encoded == 0
    is_dropped[1:] &= encoded[:-1] == 0
    is_dropped[offsets[:-1]] = False
    offsets -= np.searchsorted(np.flatnonzero(is_dropped), offsets)
    return (
        np.array([_SEPARATOR, *letters], np.uint32),
        encoded[~is_dropped],
        np.diff(offsets),
    )


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return one bit-packed vector per trigram. A set bit represents -1, so multiplying signs is an XOR."""
    letters, letter_indices = np.unique(trigrams, return_inverse=True)
    letter_vectors = random_bits(mix64(letters.astype(np.uint64)), 0, dimensions // 64)
    first, second, third = letter_indices.reshape(-1, 3).T
    bits = np.roll(letter_vectors, 2, axis=1).take(first, axis=0)
    bits ^= np.roll(letter_vectors, 1, axis=1).take(second, axis=0)
    bits ^= letter_vectors.take(third, axis=0)
    return bits.view(np.uint8)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)

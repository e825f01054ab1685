"""Distributed byte-level BPE encoding using tree concatenation, and the matching decoder.

Long texts are recursively bisected, ignoring word boundaries, and the leaves are encoded in separate tasks.
Their token IDs are then merged pairwise, re-encoding an expanding window around each boundary until it
matches both sides. The result is identical to running the tokenizer on the unsplit text.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, explode, expr, length

from dagloom.llm.documents import text_digest, select_texts
from dagloom.llm.in_task.arrays import (
    as_uint32_bytes,
    sizes_to_offsets,
    build_list_column,
    flatten_list_column,
)
from dagloom.llm.in_task.joining import ByteVocabulary
from dagloom.llm.in_task.pretokens import CachingEncoder, is_byte_level
from dagloom.llm.tasks import WorkerSingleton, map_slices

LEAF_CHARS = 16_384
_LEAF_KEY = "doc_id long, digest binary, leaf int"


def encode(
    docs_df: DataFrame, tokenizer_path: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Encode each document with a byte-level ``tokenizers`` JSON file and return ``(doc_id, ids)``.

    No special tokens are added and nothing is truncated. Texts of at most ``leaf_chars`` characters form a
    single leaf and are not shuffled. Raises ``ValueError`` if the tokenizer modifies its input.

    Null text is treated as empty and yields no tokens. Null and duplicate ``doc_id`` values pass through,
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    spec = _load_byte_level_spec(tokenizer_path)
    return _encode_documents(
        docs_df, spec, leaf_chars, lambda ids, _: {"ids": ids}, "ids array<int>"
    )


def round_trip(
    docs_df: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = LEAF_CHARS,
    packed: bool = False,
) -> DataFrame:
    """Encode and then decode each document within the same Python worker, returning ``(doc_id, ids, text)``.

    If ``packed`` is true, ``ids`` is a single binary value of little-endian unsigned 32-bit integers.
    """

    def build_output(ids: pa.Array, vocabulary: WorkerSingleton) -> dict:
        return {
            "ids": as_uint32_bytes(ids) if packed else ids,
            "text": vocabulary.get().decode(ids),
        }

    output_schema = f"ids {'binary' if packed else 'array<int>'}, text string"
    return _encode_documents(
        docs_df,
        _load_byte_level_spec(tokenizer_path),
        leaf_chars,
        build_output,
        output_schema,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``, including special tokens.

    Null and unknown token IDs are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes
    U+FFFD. All rows and other columns are preserved; an existing ``text`` column is overwritten.
    """
    vocabulary = WorkerSingleton(
        encoded_df.sparkSession, ByteVocabulary, _load_byte_level_spec(tokenizer_path)
    )
    decode_udf = arrow_udf(lambda id_lists: vocabulary.get().decode(id_lists), "string")
    return encoded_df.withColumn("text", decode_udf("ids"))


def _encode_documents(
    docs_df: DataFrame,
    spec: str,
    leaf_chars: int,
    build_output: Callable[[pa.Array, WorkerSingleton], dict],
    output_schema: str,
) -> DataFrame:
    """Encode each document and return ``doc_id`` plus the columns from ``build_output(ids, vocabulary)``."""
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    encoder = WorkerSingleton(docs_df.sparkSession, CachingEncoder, spec)
    vocabulary = WorkerSingleton(docs_df.sparkSession, ByteVocabulary, spec)

    def encode_short_texts(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            **build_output(encoder.get().encode(batch["text"]), vocabulary),
        }

    def encode_leaves(batch: pa.RecordBatch) -> dict:
        return dict(
            zip(batch.column_names, batch.columns),
            ids=encoder.get().encode(batch["text"]),
        )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        ids, offsets = flatten_list_column(
            leaves.sort_by("leaf")["ids"].combine_chunks()
        )
        merged_ids = vocabulary.get().concatenate(
            np.split(ids, offsets[1:-1]), encoder.get().encode_text
        )
        result = build_output(
            build_list_column(merged_ids, sizes_to_offsets([len(merged_ids)])),
            vocabulary,
        )
        return pa.table(
            {"copies": leaves["copies"][:1], "doc_id": leaves["doc_id"][:1], **result}
        )

    texts_df = select_texts(docs_df)
    is_long = length("text") > leaf_chars
    leaves_df = _split_into_leaves(texts_df.filter(is_long), leaf_chars)
    leaves_by_doc = map_slices(
        leaves_df, encode_leaves, f"{_LEAF_KEY}, copies int, ids array<int>"
    ).groupBy("doc_id", "digest")
    merged_df = leaves_by_doc.applyInArrow(
        merge_leaves, f"copies int, doc_id long, {output_schema}"
    )
    long_docs_df = merged_df.withColumn(
        "doc_id", explode(array_repeat("doc_id", "copies"))
    ).drop("copies")
    return map_slices(
        texts_df.filter(~is_long), encode_short_texts, f"doc_id long, {output_schema}"
    ).union(long_docs_df)


def _split_into_leaves(texts_df: DataFrame, leaf_chars: int) -> DataFrame:
    """Split texts into leaves. The shuffle spreads each text's leaves across tasks and collapses duplicate rows."""

    def split_batch(batch: pa.RecordBatch) -> dict:
        leaves_per_text = [
            _bisect_text(text, leaf_chars) for text in batch["text"].to_pylist()
        ]
        row_indices = np.repeat(
            np.arange(len(leaves_per_text)), list(map(len, leaves_per_text))
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "digest": batch["digest"].take(row_indices),
            "leaf": [
                leaf_index
                for leaves in leaves_per_text
                for leaf_index in range(len(leaves))
            ],
            "text": [leaf for leaves in leaves_per_text for leaf in leaves],
        }

    leaves_df = map_slices(
        texts_df.select("*", text_digest()), split_batch, f"{_LEAF_KEY}, text string"
    )
    return leaves_df.groupBy(leaves_df.columns).agg(expr("int(count(1)) AS copies"))


def _bisect_text(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _bisect_text(text[:middle], leaf_chars) + _bisect_text(
        text[middle:], leaf_chars
    )


def _load_byte_level_spec(tokenizer_path: str) -> str:
    spec = Path(tokenizer_path).read_text("utf-8")
    if not is_byte_level(json.loads(spec)):
        raise ValueError(
            f"{tokenizer_path} is not a byte-level tokenizer that keeps its input as it is"
        )
    return spec

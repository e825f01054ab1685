"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A dataset is a folder. ``records/`` holds one file per ``doc_id`` range, with each document framed as::

    uint64 size | uint32 masked CRC-32 of the size | payload | uint32 masked CRC-32 of the payload

The payload is ``uint8 bytes per id | bool has doc_id | int64 doc_id | ids``. All numbers are little-endian.
``index/`` is a Parquet table of record locations. It is written last and is the source of truth for the
dataset's contents: each task attempt writes its own file, and only the attempt that Spark commits is
indexed, so a lost executor can leave an orphaned file but never an incorrect record.
"""

from __future__ import annotations

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    lit,
    xxhash64,
    zeroifnull,
)

from dagloom.llm.documents import select_texts
from dagloom.llm.in_task.arrays import (
    as_uint32_bytes,
    sizes_to_offsets,
    build_list_column,
    flatten_list_column,
)
from dagloom.llm.in_task.pretokens import CachingEncoder
from dagloom.llm.tasks import (
    WorkerSingleton,
    map_slices,
    slice_batches,
    configure_arrow_batch_size,
)
from dagloom.scratch import materialize
from dagloom.sources.filesystem import FileSystem

INDEX_SCHEMA = "doc_id long, record long, start long, n_tokens long, file string, offset long, n_bytes long"
READ_TASK_BYTES = 32 << 20

_SIZE_BYTES, _CHECKSUM_BYTES = 8, 4
_PAYLOAD_HEADER_FORMAT = "<B?q"
# Added to the rotated checksum so that zeroed bytes or data with embedded checksums do not validate by accident.
_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None
) -> None:
    """Tokenize each full text with a ``tokenizers`` JSON file and write a new dataset sorted by ``doc_id``.

    The only special token added is ``end_id``, if given, after each document. ``folder`` must be empty or
    not exist, and must be accessible through Arrow's file systems on every executor.

    Null text is treated as empty. Null ids sort last, ties are broken by a hash of the text, and
    duplicate rows are all written. Other columns are ignored, and empty input gives an empty dataset.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = filesystem.arrow_uri(f"{folder}/records")
    encoder = WorkerSingleton(
        spark, CachingEncoder, Path(tokenizer_file).read_text("utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        file_name = f"part-{shard:06}-{uuid.uuid4().hex}.rec"
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        arrow_fs.create_dir(base_path)
        record_count = token_count = 0
        with arrow_fs.open_output_stream(
            f"{base_path}/{file_name}", compression=None
        ) as stream:
            for batch in slice_batches(itertools.chain([first_batch], batches)):
                ids, doc_offsets = flatten_list_column(
                    encoder.get().encode(batch["text"])
                )
                if end_id is not None:
                    ids, doc_offsets = np.insert(
                        ids, doc_offsets[1:], end_id
                    ), doc_offsets + np.arange(len(doc_offsets))
                records = list(
                    map(
                        _serialize_record,
                        batch["doc_id"].to_pylist(),
                        np.split(ids, doc_offsets[1:-1]),
                    )
                )
                byte_offsets = stream.tell() + sizes_to_offsets(list(map(len, records)))
                stream.write(b"".join(records))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "record": record_count + np.arange(len(batch)),
                        "start": token_count + doc_offsets[:-1],
                        "n_tokens": np.diff(doc_offsets),
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": byte_offsets[:-1],
                        "n_bytes": np.diff(byte_offsets),
                        "shard": pa.repeat(shard, len(batch)),
                    }
                )
                record_count, token_count = (
                    record_count + len(batch),
                    token_count + doc_offsets[-1],
                )

    configure_arrow_batch_size(spark)
    sort_keys = [asc_nulls_last("doc_id"), col("tie")]
    partitioned = (
        select_texts(docs)
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_keys)
    )
    index_entries = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, f"{INDEX_SCHEMA}, shard long"
    )
    _add_shard_offsets(materialize(index_entries)).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, one row per record. ``record`` and ``start`` count the preceding records and token ids."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    spark: SparkSession,
    folder: str,
    index: DataFrame | None = None,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``(doc_id, record, start, ids)`` in write order, or shuffled deterministically by ``shuffle_seed``.

    Only the index is sorted; each task then fetches its records by offset. Pass a subset of ``read_index``
    as ``index`` to read only those records. ``packed`` returns the ids as a single binary value of
    little-endian unsigned 32-bit integers. A corrupt record fails the read with ``CorruptRecordError``.
    """
    index = read_index(spark, folder) if index is None else index
    uri = FileSystem(spark, folder).arrow_uri(f"{folder}/records")

    def fetch_records(batch: pa.RecordBatch) -> dict:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        file_names, offsets, sizes = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("file", "offset", "n_bytes")
        )
        # Coalesce contiguous records in a file into a single read request.
        run_starts = (
            np.flatnonzero(
                (file_names[1:] != file_names[:-1])
                | (offsets[1:] != (offsets + sizes)[:-1])
            )
            + 1
        )
        records = []
        for run in np.split(np.arange(len(batch)), run_starts):
            with arrow_fs.open_input_file(f"{base_path}/{file_names[run[0]]}") as file:
                data = memoryview(file.read_at(sizes[run].sum(), offsets[run[0]]))
            for i, (start, end) in zip(
                run, itertools.pairwise(sizes_to_offsets(sizes[run]).tolist())
            ):
                if not _has_valid_checksums(data[start:end]):
                    raise CorruptRecordError(
                        f"the record at byte {offsets[i]} of {file_names[i]} is damaged"
                    )
                records.append(_deserialize_record(data[start:end]))
        doc_ids, ids = zip(*records)
        id_lists = build_list_column(
            np.concatenate(ids).astype(np.int32), sizes_to_offsets(list(map(len, ids)))
        )
        id_column = as_uint32_bytes(id_lists) if packed else id_lists
        return {
            "doc_id": doc_ids,
            "record": batch["record"],
            "start": batch["start"],
            "ids": id_column,
        }

    # The index is tiny compared to the records, so derive the partition count from the total record size.
    total_bytes = index.agg(F.sum("n_bytes")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // READ_TASK_BYTES
    )
    sort_key = (
        col("record") if shuffle_seed is None else xxhash64(lit(shuffle_seed), "record")
    )
    sorted_index = index.repartitionByRange(
        num_partitions, sort_key
    ).sortWithinPartitions(sort_key)
    schema = f"doc_id long, record long, start long, ids {'binary' if packed else 'array<int>'}"
    return map_slices(sorted_index, fetch_records, schema, sized_by="n_bytes")


def _add_shard_offsets(entries: DataFrame) -> DataFrame:
    """Convert per-shard record and token positions to global ones by adding the totals of preceding shards."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = entries.groupBy("shard").agg(
        expr("count(1) AS records"), expr("sum(n_tokens) AS tokens")
    )
    # There is only one row per task, so the unpartitioned window is cheap.
    shard_offsets = totals.withColumns(
        {
            name: zeroifnull(F.sum(name).over(preceding_shards))
            for name in ("records", "tokens")
        }
    )
    return entries.join(broadcast(shard_offsets), "shard").selectExpr(
        "doc_id",
        "record + records AS record",
        "start + tokens AS start",
        "n_tokens",
        "file",
        "offset",
        "n_bytes",
    )


def _serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = (
        struct.pack(_PAYLOAD_HEADER_FORMAT, width, doc_id is not None, doc_id or 0)
        + ids.astype(f"<u{width}").tobytes()
    )
    return _build_header(payload) + payload + _masked_checksum(payload)


def _deserialize_record(record: memoryview) -> tuple[int | None, np.ndarray]:
    payload = _extract_payload(record)
    width, has_id, doc_id = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload[struct.calcsize(_PAYLOAD_HEADER_FORMAT) :], f"<u{width}"
    )


def _has_valid_checksums(record: memoryview) -> bool:
    payload = _extract_payload(record)
    header = record[: _SIZE_BYTES + _CHECKSUM_BYTES]
    footer = record[-_CHECKSUM_BYTES:]
    return header == _build_header(payload) and footer == _masked_checksum(payload)


def _build_header(payload: bytes | memoryview) -> bytes:
    size = len(payload).to_bytes(_SIZE_BYTES, "little")
    return size + _masked_checksum(size)


def _extract_payload(record: memoryview) -> memoryview:
    return record[_SIZE_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]


def _masked_checksum(data: bytes | memoryview) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )

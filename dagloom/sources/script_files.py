"""Load scripts with arbitrary file names from files, directories and glob patterns.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, cannot read names containing a
colon, and keep the whole listing on the driver. This module therefore lists and reads files on the executors,
using PyArrow file systems. A workspace also allows paths that a file system cannot represent, such as a notebook
and a folder with the same name. A directory tree that stores such paths encodes them with ``escape_workspace_path``.
"""

from __future__ import annotations

import fnmatch
import re
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_replace,
    split,
    substr,
    try_validate_utf8,
    url_decode,
    when,
)

from dagloom.operators.skew import repartition_by_keys, union_all
from dagloom.scratch import save
from dagloom.sources.filesystem import FileSystem

# Pickle this module by value so that executors can list and read files without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# After listing this many subdirectories, a task returns the rest to be repartitioned for the next pass.
FOLDERS_PER_PASS = 200
_BATCH_BYTES = 8 << 20
_LISTING_SCHEMA = "store string, location string, pattern array<string>"

# Each segment of an escaped path is percent-encoded and given a prefix that identifies it as a directory,
# the script itself, or a leading chunk of a segment that is too long for one file name.
_FOLDER_MARK = "d-"
_SCRIPT_MARK = "s-"
_CONTINUED_MARK = "c-"
_MAX_SEGMENT_LENGTH = 200
_MAX_NAME_BYTES = 255


def read_scripts(
    spark: SparkSession,
    locations: str | Sequence[str],
    root: str | None = None,
    escaped: bool = False,
    drop_extension: bool = False,
) -> DataFrame:
    """Read the full text of each distinct file in ``locations`` as ``(path, source, status)``.

    Directories are searched recursively. A location that does not exist is treated as a glob pattern supporting
    ``*``, ``?``, ``[...]`` and ``{a,b}``. ``path`` is the file's decoded location without the scheme or the
    ``root`` prefix; ``drop_extension`` strips the file extension added on export. See ``read_listed_scripts``
    for the ``status`` values.
    """
    locations = [locations] if isinstance(locations, str) else list(locations)
    if escaped and root is None:
        raise ValueError("An escaped tree needs its root")
    path = col("location")
    if root is not None:
        prefix = _split_location(spark, root)[1].rstrip("/")
        path = when(
            path.startswith(f"{prefix}/"), substr(path, lit(len(prefix) + 1))
        ).otherwise(path)
    if escaped:
        encoded_path = regexp_replace(path, f"/{_FOLDER_MARK}([^/]*)", "$1%2F")
        path = url_decode(
            regexp_replace(encoded_path, f"/({_SCRIPT_MARK}|{_CONTINUED_MARK})", "")
        )
    if drop_extension:
        path = regexp_replace(path, r"(?<=[^/])\.[^./]*\z", "")
    return _read_files(_list_files(spark, locations).withColumn("path", path))


def read_listed_scripts(listed: DataFrame, root: str) -> DataFrame:
    """Read each distinct ``path`` in ``listed`` as a literal path under ``root``, returning ``(path, source, status)``.

    ``status`` is ``ok``, ``missing`` or ``utf8`` (invalid UTF-8). The last two have a null ``source`` and do not
    fail the job. A path that points outside ``root`` is reported as missing.
    """
    store, folder = _split_location(listed.sparkSession, root)
    location = concat(lit(folder.rstrip("/")), regexp_replace("path", r"\A/?", "/"))
    paths = listed.select("path").distinct()
    return _read_files(
        paths.withColumns(
            {
                "store": lit(store),
                "location": when(is_valid_file_path(col("path")), location),
            }
        )
    )


def is_valid_file_path(path: Column) -> Column:
    """Check that every segment of ``path``, ignoring a leading slash, is a valid file or directory name."""

    def is_valid_name(segment: Column) -> Column:
        return (
            ~segment.isin("", ".", "..")
            & ~segment.contains("\0")
            & (octet_length(segment) <= _MAX_NAME_BYTES)
        )

    return forall(split(regexp_replace(path, r"\A/", ""), "/"), is_valid_name)


def escape_workspace_path(path: str) -> str:
    """Encode a script's workspace path as a file path relative to the root of an escaped directory tree."""
    segments = path.split("/")
    escaped_segments = []
    for depth, segment in enumerate(segments, start=1):
        encoded = quote(segment, safe="").replace(".", "%2E")
        while len(encoded) > _MAX_SEGMENT_LENGTH:
            escaped_segments.append(_CONTINUED_MARK + encoded[:_MAX_SEGMENT_LENGTH])
            encoded = encoded[_MAX_SEGMENT_LENGTH:]
        escaped_segments.append(
            (_SCRIPT_MARK if depth == len(segments) else _FOLDER_MARK) + encoded
        )
    return "/".join(escaped_segments)


class _StoreConnections:
    """Per-task file system cache. A *store* is a URI's scheme and authority, and a *location* is its decoded path."""

    def __init__(self) -> None:
        self._open: dict[str, tuple[fs.FileSystem, str]] = {}

    def entries(self, store: str, location: str) -> list[fs.FileInfo]:
        filesystem, path = self._resolve(store, location)
        return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))

    def kind(self, store: str, location: str) -> fs.FileType:
        filesystem, path = self._resolve(store, location)
        return filesystem.get_file_info(path).type

    def content(self, store: str, location: str | None) -> bytes | None:
        if location is None or self.kind(store, location) != fs.FileType.File:
            return None
        filesystem, path = self._resolve(store, location)
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def _resolve(self, store: str, location: str) -> tuple[fs.FileSystem, str]:
        if store not in self._open:
            self._open[store] = fs.FileSystem.from_uri(f"{store}/")
        filesystem, base_path = self._open[store]
        return filesystem, base_path.rstrip("/") + (location or "/")


def _split_location(spark: SparkSession, location: str) -> tuple[str, str]:
    uri = FileSystem(spark, location).arrow_uri(location)
    store, path = re.fullmatch(r"([^:]+:(?://[^/]*)?)(.*)", uri).groups()
    return store, unquote(path)


def _list_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return one ``(store, location)`` row per file, and per missing location that is not a glob pattern.

    An entry with a non-null ``pattern`` is a directory still to be listed. The pattern holds the remaining glob
    segments, and an empty pattern matches everything.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stores = _StoreConnections()
        for batch in batches:
            pending, files = deque(zip(*batch.to_pydict().values())), []
            for _ in range(len(batch) + FOLDERS_PER_PASS):
                for entry in (
                    _expand_listing_entry(stores, *pending.popleft()) if pending else ()
                ):
                    (files if entry[2] is None else pending).append(entry)
            rows = [
                dict(zip(batch.schema.names, entry)) for entry in (*files, *pending)
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    pending_df = spark.createDataFrame(
        [(*_split_location(spark, location), []) for location in locations],
        _LISTING_SCHEMA,
    )
    file_dfs = []
    while True:
        listing = save(
            pending_df.mapInArrow(list_partition, _LISTING_SCHEMA),
            folders="count(pattern)",
        )
        file_dfs.append(listing.rows.filter("pattern IS NULL"))
        if not listing.totals["folders"]:
            return union_all(file_dfs).select("store", "location").distinct()
        pending_df = repartition_by_keys(
            listing.rows.filter("pattern IS NOT NULL"), "location"
        )


def _expand_listing_entry(
    stores: _StoreConnections, store: str, location: str, pattern: list[str]
) -> Iterator[tuple]:
    """Expand a listing entry by one level, yielding ``(store, location, pattern)`` tuples."""
    if (
        not pattern
        and (file_type := stores.kind(store, location)) != fs.FileType.Directory
    ):
        if file_type == fs.FileType.NotFound and (
            glob_match := re.search(r"/[^/]*[*?\[{]", location)
        ):
            for expanded in _expand_glob_braces(location[glob_match.start() + 1 :]):
                yield store, location[: glob_match.start()], expanded.split("/")
        else:
            yield store, location, None
        return
    for entry in stores.entries(store, location):
        if (
            not pattern
            or entry.base_name == pattern[0]
            or fnmatch.fnmatchcase(entry.base_name, pattern[0])
        ):
            child = f"{location.rstrip('/')}/{entry.base_name}"
            if entry.type == fs.FileType.Directory:
                yield store, child, pattern[1:]
            elif len(pattern) <= 1:
                yield store, child, None


def _expand_glob_braces(pattern: str) -> list[str]:
    if not (brace_match := re.search(r"\{([^{}]*)\}", pattern)):
        return [pattern]
    choices = (
        pattern[: brace_match.start()] + choice + pattern[brace_match.end() :]
        for choice in brace_match[1].split(",")
    )
    return [expanded for choice in choices for expanded in _expand_glob_braces(choice)]


def _read_files(files_df: DataFrame) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stores = _StoreConnections()
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, entry in enumerate(
                zip(batch["store"].to_pylist(), batch["location"].to_pylist()), start=1
            ):
                contents.append(stores.content(*entry))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or num_read == len(batch):
                    paths = batch["path"][num_read - len(contents) : num_read]
                    yield pa.record_batch(
                        {"path": paths, "content": pa.array(contents, pa.binary())}
                    )
                    contents, buffered_bytes = [], 0

    text = col("content").cast("string")
    status = (
        when(text.isNull(), "missing").when(is_valid_utf8(text), "ok").otherwise("utf8")
    )
    content_df = repartition_by_keys(files_df, "path").mapInArrow(
        read_partition, "path string, content binary"
    )
    return content_df.select(
        "path", try_validate_utf8(text).alias("source"), status.alias("status")
    )

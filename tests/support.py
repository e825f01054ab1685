"""Helpers shared by the tests."""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dagloom.sources.tables import SCHEMAS
from dagloom.sources.versioned import VersionedFolder

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def get_sample_tables_dir(scale_factor: str) -> str:
    """Return the sample tables directory for a scale factor such as ``sf0.001``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def create_arrow_table(rows, schema: str) -> pa.Table:
    rows, fields = list(rows), enumerate(field.split() for field in schema.split(","))
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
            for i, (name, dtype) in fields
        }
    )


def create_dataframe(spark, rows, schema: str):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(data_dir: Path, partitioned: Collection[str] = (), **tables) -> str:
    """Write each input table as a directory with one Parquet file. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_file(data_dir, name, tables.get(name, []), name in partitioned)
    return str(data_dir)


def append_file(
    data_dir: Path | str, table_name: str, rows, partitioned: bool = False
) -> None:
    """Append a file to a table, optionally in a new partition, with a later modification time than existing files."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    index = len(list(table_dir.glob("*")))
    file_path = (
        table_dir / f"day={index}" if partitioned else table_dir
    ) / f"part-{index}.parquet"
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, SCHEMAS[table_name]), file_path)
    os.utime(file_path, (at(index).timestamp(),) * 2)


def at(hours: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_export_row(
    export_id: int,
    path: str,
    modified: float,
    source: str | None,
    arrived: float | None = None,
):
    """Build an export feed row. A ``source`` of None marks a deletion."""
    content = None if source is None else base64.b64encode(source.encode()).decode()
    return (
        export_id,
        path,
        at(modified),
        at(modified if arrived is None else arrived),
        source is None,
        content,
    )


def read_published_table(spark, output_dir, table_name: str):
    """Read a table from the currently published version of a job's output."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, str(output_dir)).current()}/{table_name}"
    )


def run_concurrently(
    jobs: Mapping[object, Callable[[], object]],
) -> dict[object, Future]:
    """Run independent Spark jobs in a thread pool, since small jobs spend most of their time on query planning."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over views of the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, an Arrow table or an iterable of rows to a multiset of nested tuples."""
    rows = rows.toArrow() if hasattr(rows, "toArrow") else rows
    return Counter(
        map(_to_hashable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows {unexpected[:3]}; {len(missing)} missing rows {missing[:3]}"


def _to_hashable(value):
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )

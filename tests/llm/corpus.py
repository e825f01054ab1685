"""Small test corpora and helpers. All text defined here is synthetic."""

from __future__ import annotations

import functools
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from dagloom.llm.tables import SCHEMAS, resolve_tokenizer_path
from tests.support import create_arrow_table, create_dataframe, get_sample_tables_dir

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row digest key host ids n_tokens n_bytes kept votes n_words node bucket class_id item_id template "
    "values hash tie leaf start score lang_pred boilerplate _key_hash"
).split()

_SYLLABLES = "an ber co dal en fi gor ha il jun ka lo mer nu op pri qua res sti tor ul ven wi xo yel zu".split()
_FUNCTION_WORDS = "the of and to in is a it".split()


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(seed: int, count: int = 120) -> str:
    """Generate ``count`` words of synthetic text, with one sentence of up to twelve words per line."""
    words = generate_words(seed, count)
    return "\n".join(
        f"{' '.join(words[start : start + 12]).capitalize()}."
        for start in range(0, count, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "12 345,6 !?",
    "it's  we'll !'s   two\n\nlines \n<|endoftext|>  <|endoftext|>a<|endof",
    "naïve cafe\u0301 ΟΔΟΣ İı ß 日本語のテキスト 🙂🙂 \u00a0 \u2003x\x0b\x0c\x00\x1c\u0085.",
    "a" * 40_001,
    prose(0, 30_000),
]
# Every edge-case text, followed by a duplicate row, a duplicate ID, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (len(EDGE_CASE_TEXTS) - 1, EDGE_CASE_TEXTS[-1]),
    (4, prose(1)),
    (None, prose(2)),
    (None, None),
]


def create_docs_df(spark, rows, schema: str = DOCS_SCHEMA):
    """Create a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    extra_columns = [f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_dataframe(spark, rows, schema)
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )


def with_extra_columns(rows) -> list[tuple]:
    """Append the extra column values that ``create_docs_df`` adds to each row."""
    return [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]


@functools.cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def library_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def generate_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    table = pq.read_table(f"{get_sample_tables_dir(scale)}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def write_corpus(data_dir, **rows_by_table) -> str:
    """Write all input tables as Parquet files. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(query).to_arrow_table()

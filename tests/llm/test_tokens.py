"""Test token counts, token IDs and token records against the reference tokenizer library."""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from dagloom.llm import bpe, queries
from dagloom.llm.in_task.joining import ByteVocabulary
from dagloom.llm.in_task.pieces import PieceCounter
from dagloom.llm.in_task.pretokens import CachingEncoder
from dagloom.llm.in_task.slots import KEY_BYTES, DirectMappedCache
from dagloom.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from dagloom.llm.token_counts import count_tokens, build_length_cache
from dagloom.llm.token_records import read_index, read_records, write_records
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    create_docs_df,
    library_ids,
    prose,
    generate_sample_rows,
    tokenizer,
)
from tests.support import assert_same_rows, create_dataframe, get_sample_tables_dir

PIECE_TOKENIZER = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\u00a0\u0085\u2003\u3000'.!|<>=aZ7sé\u0301\u0338Σ日🙂",
    *(
        "  ",
        "'ll",
        "'re",
        "the",
        "ing",
        "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@functools.cache
def built(kind: type, name: str):
    return kind(Path(resolve_tokenizer_path(name)).read_text("utf-8"))


def pack_uint32(token_ids) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=5))
@example(texts=["\n\n", "0", "The end.\n\n", "", "Next"])
def test_pretokenization_preserves_token_ids(name, texts):
    column = pa.array(["skipped", *texts])[1:]
    assert built(CachingEncoder, name).encode(column).to_pylist() == [
        library_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_all_fragment_triples_match_library_ids(name):
    texts = list(map("".join, itertools.product(FRAGMENTS, repeat=3)))
    encoded = built(CachingEncoder, name).encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, token_ids in zip(texts, encoded)
        if token_ids != library_ids(name, text)
    ] == []


def test_unsupported_pretokenizer_falls_back_to_unsplit_text():
    config = json.loads(tokenizer(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert CachingEncoder(json.dumps(config)).split(pa.array(["one, two"]))[
        0
    ].to_pylist() == ["one, two"]


@pytest.fixture(scope="module")
def piece_model():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def piece_counter(piece_model):
    return PieceCounter(piece_model.serialized_model_proto(), cache_slots=50)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text() | st.text("▁ a<s>"), min_size=1, max_size=5
    )
)
def test_pretokenization_preserves_piece_counts(piece_model, piece_counter, texts):
    pretokens, indices, offsets = piece_counter.split(pa.array(texts))
    lengths = piece_counter.lengths(pretokens)[indices]
    counts = [lengths[start:end].sum() for start, end in itertools.pairwise(offsets)]
    assert counts == [len(piece_model.encode(text)) for text in texts]


def test_token_counts_match_sentencepiece_model(spark, piece_model):
    rows = [*EDGE_CASE_ROWS, *generate_sample_rows("documents", "doc_id", "text")]
    expected = [
        (id_, len((text or "").encode()), len(piece_model.encode(text or "")))
        for id_, text in rows
    ]
    assert_same_rows(
        count_tokens(
            create_docs_df(spark, rows), resolve_tokenizer_path(PIECE_TOKENIZER)
        ),
        expected,
    )


def test_full_cache_preserves_token_ids():
    encoder = CachingEncoder(tokenizer(BYTE_TOKENIZER).to_str(), cache_slots=50)
    for text in map(prose, range(5)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            library_ids(BYTE_TOKENIZER, text)
        ]


@settings(deadline=None, max_examples=200)
@given(
    parts=st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY.filter(bool), st.integers(1, 40)),
        min_size=1,
        max_size=4,
    ),
    data=st.data(),
)
def test_concatenating_arbitrary_chunks_matches_full_text_encoding(parts, data):
    text = "".join(part * repeats for part, repeats in parts)
    split_points = sorted(
        {0, len(text), *data.draw(st.lists(st.integers(0, len(text)), max_size=6))}
    )
    encode = functools.partial(library_ids, BYTE_TOKENIZER)
    encoded_chunks = [
        np.array(encode(text[start:end]), np.int32)
        for start, end in itertools.pairwise(split_points)
    ]
    assert built(ByteVocabulary, BYTE_TOKENIZER).concatenate(
        encoded_chunks, encode
    ).tolist() == encode(text)


def test_concatenating_prose_reencodes_only_a_small_window():
    text, windows = prose(3, 4_000), []

    def encode_spy(window: str) -> list[int]:
        windows.append(window)
        return library_ids(BYTE_TOKENIZER, window)

    encoded_chunks = [
        np.array(library_ids(BYTE_TOKENIZER, chunk), np.int32)
        for chunk in (text[:9_999], text[9_999:])
    ]
    built(ByteVocabulary, BYTE_TOKENIZER).concatenate(encoded_chunks, encode_spy)
    assert 0 < sum(map(len, windows)) < len(text) / 10


def test_cache_hit_requires_exact_key_match():
    long_key = "x" * KEY_BYTES
    cache = DirectMappedCache.empty(1, 1, np.uint8)
    cache.store(pa.array([long_key, "a", "b"]), np.array([[9], [1], [2]]))
    is_hit, values = cache.lookup(
        pa.array(["a", "b", "a\x00", long_key, long_key[:-1]])
    )
    assert is_hit.tolist() == [True, False, False, False, False] and values[0] == [1]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_counts_match_with_and_without_length_cache(spark, rows):
    docs_df = create_docs_df(spark, rows)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    expected = [
        (id_, len((text or "").encode()), len(library_ids(BYTE_TOKENIZER, text)))
        for id_, text in rows
    ]
    assert_same_rows(count_tokens(docs_df, tokenizer_path), expected)
    assert_same_rows(
        count_tokens(
            docs_df,
            tokenizer_path,
            build_length_cache(docs_df, tokenizer_path, slots=3),
        ),
        expected,
    )


def test_token_counting_avoids_shuffle_and_caches_frequent_pretokens(spark):
    docs_df = create_dataframe(spark, enumerate(map(prose, range(20))), DOCS_SCHEMA)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    cache = build_length_cache(docs_df, tokenizer_path)
    assert cache.lookup(pa.array([" the", " unseen"]))[0].tolist() == [True, False]
    assert (
        "Exchange"
        not in count_tokens(docs_df, tokenizer_path, cache)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "rows, leaf_chars",
    [
        (EDGE_CASE_ROWS, bpe.LEAF_CHARS),
        (EDGE_CASE_ROWS, 200),
        (EDGE_CASE_ROWS[:8], 1),
        ([], 9),
    ],
)
def test_encoding_matches_library_and_round_trips(spark, rows, leaf_chars):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    expected = [
        (id_, library_ids(BYTE_TOKENIZER, text), text or "") for id_, text in rows
    ]
    assert_same_rows(
        bpe.decode(
            bpe.encode(create_docs_df(spark, rows), tokenizer_path, leaf_chars),
            tokenizer_path,
        ),
        expected,
    )
    assert_same_rows(
        bpe.round_trip(create_docs_df(spark, rows), tokenizer_path, leaf_chars),
        expected,
    )


def test_decoding_invalid_ids_matches_library(spark):
    invalid_ids = library_ids(BYTE_TOKENIZER, "a🙂b")[:2] + [99_999, 65]
    ids_df = spark.createDataFrame(
        [(invalid_ids,), (None,), ([None, 64],)], "ids array<int>"
    )
    expected = [tokenizer(BYTE_TOKENIZER).decode(invalid_ids), "", "a"]
    assert_same_rows(
        bpe.decode(ids_df, resolve_tokenizer_path(BYTE_TOKENIZER)).select("text"),
        zip(expected),
    )


def test_bpe_encode_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(create_docs_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_records_are_read_in_doc_id_order(spark, tmp_path, rows):
    write_records(
        create_docs_df(spark, rows),
        resolve_tokenizer_path(WORD_TOKENIZER),
        str(tmp_path),
        end_id=70_000,
    )
    records = read_records(spark, str(tmp_path)).collect()
    expected = [
        (id_, [*library_ids(WORD_TOKENIZER, text), 70_000]) for id_, text in rows
    ]
    assert_same_rows([(record.doc_id, record.ids) for record in records], expected)
    doc_ids = [id_ for id_, _ in rows]
    assert [record.doc_id for record in records] == sorted(
        doc_ids, key=lambda id_: (id_ is None, id_ or 0)
    )
    assert [record.record for record in records] == list(range(len(rows)))
    token_counts = (len(record.ids) for record in records)
    assert [record.start for record in records] == [
        *itertools.accumulate(token_counts, initial=0)
    ][:-1]


@pytest.fixture
def dataset(spark, tmp_path):
    """Write 40 documents across multiple record files and return the dataset directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = create_docs_df(
        session, [(id_, prose(id_, 20 + id_)) for id_ in range(40)]
    )
    write_records(docs_df, resolve_tokenizer_path(WORD_TOKENIZER), str(tmp_path))
    return tmp_path


def test_record_files_can_be_scanned_without_index(spark, dataset):
    def compute_masked_crc(data: bytes) -> int:
        crc = zlib.crc32(data)
        return ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32

    files = sorted((dataset / "records").iterdir())
    index_entries = []
    token_offset = 0
    for file in files:
        data, offset = file.read_bytes(), 0
        while offset < len(data):
            size, size_checksum, token_width, _, doc_id = struct.unpack_from(
                "<QIB?q", data, offset
            )
            assert size_checksum == compute_masked_crc(data[offset : offset + 8])
            assert struct.unpack_from("<I", data, offset + 12 + size) == (
                compute_masked_crc(data[offset + 12 : offset + 12 + size]),
            )
            n_tokens = (size - 10) // token_width
            index_entries.append(
                (
                    doc_id,
                    len(index_entries),
                    token_offset,
                    n_tokens,
                    file.name,
                    offset,
                    size + 16,
                )
            )
            offset = offset + size + 16
            token_offset = token_offset + n_tokens
    assert len(files) > 1 and [entry[0] for entry in index_entries] == list(range(40))
    assert_same_rows(read_index(spark, str(dataset)), index_entries)


def test_read_supports_shuffling_and_subsets_and_ignores_orphan_files(spark, dataset):
    # Simulate a partial file left by an executor that was lost mid-write.
    (dataset / "records" / "part-000000-lost.rec").write_bytes(b"cut sho")
    ordered, shuffled = (
        read_records(spark, str(dataset), shuffle_seed=seed).collect()
        for seed in (None, 7)
    )
    assert shuffled != ordered == sorted(shuffled)
    assert read_records(spark, str(dataset), shuffle_seed=7).collect() == shuffled
    filtered_index_df = read_index(spark, str(dataset)).filter("doc_id IN (3, 30)")
    assert read_records(spark, str(dataset), filtered_index_df).collect() == [
        ordered[3],
        ordered[30],
    ]


@pytest.mark.parametrize(
    "place", [0, 9, 40, None], ids=["size", "size checksum", "payload", "cut short"]
)
def test_read_fails_on_corrupt_record(spark, dataset, place):
    # Corrupt the file by truncating it or flipping a bit at byte offset `place`.
    file = min((dataset / "records").iterdir())
    data = bytearray(file.read_bytes())
    if place is None:
        del data[-3:]
    else:
        data[place] ^= 1
    file.write_bytes(data)
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_records(spark, str(dataset)).collect()


def test_write_fails_if_dataset_exists(spark, dataset):
    with pytest.raises(FileExistsError):
        write_records(
            create_docs_df(spark, []),
            resolve_tokenizer_path(WORD_TOKENIZER),
            str(dataset),
        )


def test_queries_match_library_on_sample_data(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    docs = sorted(generate_sample_rows("documents", "doc_id", "text"))
    encoded = [
        (id_, text.encode(), library_ids(BYTE_TOKENIZER, text)) for id_, text in docs
    ]
    expected_counts = [
        (id_, len(data), len(ids), len(ids) > 1024) for id_, data, ids in encoded
    ]
    assert_same_rows(queries.token_counts(spark, tables_dir), expected_counts)
    expected_digests = [
        (
            id_,
            len(ids),
            hashlib.sha256(pack_uint32(ids)).hexdigest(),
            hashlib.sha256(data).hexdigest(),
        )
        for id_, data, ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, tables_dir), expected_digests)

    ids_with_eos = {id_: [*library_ids(WORD_TOKENIZER, text), 2] for id_, text in docs}
    token_offsets = itertools.accumulate(map(len, ids_with_eos.values()), initial=0)
    expected_records = [
        (id_, start, len(ids), zlib.crc32(pack_uint32(ids)))
        for (id_, ids), start in zip(ids_with_eos.items(), token_offsets)
    ]
    assert_same_rows(queries.token_records(spark, tables_dir), expected_records)

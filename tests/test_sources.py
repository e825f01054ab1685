"""Test reading and writing script files, graph files, persisted tables and intermediate tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from dagloom import scratch
from dagloom.jobs.files import scan_listed_files
from dagloom.operators import gexf
from dagloom.sources import graph_files, script_files, versioned
from dagloom.sources.script_files import escape_workspace_path, read_scripts
from dagloom.sources.tables import Tables
from tests.model.gexf import parse_gexf
from tests.odd_platform import TABLES
from tests.support import (
    assert_same_rows,
    create_dataframe,
    read_published_table,
    write_tables,
)

EDGE_SCHEMA = "src string, dst string"
EDGE_CASE_NAMES = [
    "",
    " a ",
    "a,b",
    'say "x"',
    "back\\slash\\",
    "two\nlines\r\n",
    "`süd`",
    "#first",
    "null",
    "<&>",
    '""',
]


def write_files(root: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())


def test_reads_whole_files_from_paths_directories_and_globs(spark, tmp_path):
    expected_files = {
        "one.py": "﻿a\r\nb\n",
        "deep/er/50% [x]+#.py": "é",
        "some/a.sql": "x",
    }
    write_files(
        tmp_path, expected_files | {"some/b.txt": "skipped", "other.py": "skipped"}
    )
    overlapping_paths = [
        f"{tmp_path}/{path}"
        for path in ("one.py", "deep", "deep/er", "some/*.sql", "some/a.sql")
    ]
    scripts_df = read_scripts(spark, overlapping_paths, str(tmp_path))
    assert_same_rows(
        scripts_df, [(f"/{name}", text, "ok") for name, text in expected_files.items()]
    )


@pytest.mark.parametrize("folders_per_pass", [script_files.FOLDERS_PER_PASS, 0])
def test_reads_special_file_names_and_reports_unreadable_files(
    spark, tmp_path, monkeypatch, folders_per_pass
):
    monkeypatch.setattr(script_files, "FOLDERS_PER_PASS", folders_per_pass)
    valid_files = {
        "_setup.py": "a",
        ".hidden.py": "b",
        "_shared/b.py": "c",
        "09:30/[x] {y}*.gz": "d",
        "empty": "",
    }
    write_files(tmp_path, valid_files)
    # Deliberately not UTF-8.
    (tmp_path / "latin.py").write_bytes(b"gr\xf6\xdfe")
    expected = [(f"/{name}", text, "ok") for name, text in valid_files.items()] + [
        ("/latin.py", None, "utf8")
    ]
    assert_same_rows(read_scripts(spark, str(tmp_path), str(tmp_path)), expected)
    input_paths = [
        f"{tmp_path}/{name}"
        for name in (
            "_setup.py",
            "{.h*,_s*/?.py}",
            "09:30/[x] {y}*.gz",
            "gone",
            "none*",
        )
    ]
    assert_same_rows(
        read_scripts(spark, input_paths, str(tmp_path)),
        [*expected[:4], ("/gone", None, "missing")],
    )


def test_scan_reports_every_listed_file_and_overwrites_output_on_rerun(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path, **TABLES))
    scripts_dir = tmp_path / "tree"
    write_files(
        scripts_dir,
        {
            "core/_a": "FROM old.t JOIN lake.raw.r FROM old.t",
            "core/empty": "",
            "../outside": "x",
        },
    )
    # Deliberately not UTF-8.
    (scripts_dir / "core/bad").write_bytes(b"\xff")

    def run_scan(*paths):
        paths_df = create_dataframe(spark, zip(paths), "path string")
        return scan_listed_files(
            paths_df, str(scripts_dir), tables.catalog, tables.rules, f"{tmp_path}/out"
        )

    read_errors = {"/core/bad": "utf8"} | dict.fromkeys(
        ["/core/*", "/core", "/core/_a/below", "/../outside"], "missing"
    )
    loaded_rows = [
        ("/core/_a", "ok", ["lake.raw.r", "old.t"]),
        ("/core/empty", "ok", []),
    ]
    result_df = run_scan("/core/_a", "/core/_a", "/core/empty", *read_errors)
    assert_same_rows(
        result_df.drop("target"),
        loaded_rows + [(*entry, None) for entry in read_errors.items()],
    )
    assert_same_rows(
        read_published_table(spark, f"{tmp_path}/out", "unread_files"),
        read_errors.items(),
    )
    dependencies = [
        ("/core/_a", name, "lake.core._a") for name in ("lake.raw.r", "old.t")
    ]
    assert_same_rows(
        read_published_table(spark, f"{tmp_path}/out", "dependencies"), dependencies
    )
    run_scan("/core/empty")
    assert read_published_table(spark, f"{tmp_path}/out", "dependencies").isEmpty()


def test_drop_extension_strips_file_extension(spark, tmp_path):
    write_files(tmp_path, {"v1.0/table.py": "x", "v1.0/plain": "y"})
    scripts_df = read_scripts(spark, str(tmp_path), drop_extension=True)
    assert_same_rows(
        scripts_df,
        [(f"{tmp_path}/v1.0/table", "x", "ok"), (f"{tmp_path}/v1.0/plain", "y", "ok")],
    )


def test_escaped_workspace_paths_round_trip(spark, tmp_path):
    paths = [
        "/a",
        "/a/b",
        "a",
        "",
        "/",
        "/a//",
        "/_x/.y",
        "/../c:d",
        "/%41 +*?{[",
        "/s-d-c-",
        "/" + "é" * 300,
    ]
    write_files(
        tmp_path, {escape_workspace_path(path): f"text of {path}" for path in paths}
    )
    scripts_df = read_scripts(spark, str(tmp_path), root=str(tmp_path), escaped=True)
    assert_same_rows(scripts_df, [(path, f"text of {path}", "ok") for path in paths])


@pytest.mark.parametrize("file_format", graph_files.FORMAT_OPTIONS)
def test_node_names_round_trip_in_every_graph_format(spark, tmp_path, file_format):
    original = [(name, "target") for name in EDGE_CASE_NAMES]
    graph_dfs = create_dataframe(spark, original, EDGE_SCHEMA), create_dataframe(
        spark, original[:3], EDGE_SCHEMA
    )
    graph_files.write_graph(*graph_dfs, str(tmp_path), file_format)
    nodes_df, edges_df = graph_files.read_graph(spark, str(tmp_path), file_format)
    assert_same_rows(
        nodes_df,
        [
            (name, variant)
            for name in [*EDGE_CASE_NAMES, "target"]
            for variant in gexf.VARIANTS
        ],
    )
    assert_same_rows(
        edges_df,
        [(*edge, "original") for edge in original]
        + [(*edge, "reduced") for edge in original[:3]],
    )


def test_gexf_part_files_concatenate_into_one_document(spark, tmp_path):
    states = [(name, "target", "kept") for name in EDGE_CASE_NAMES] + [
        ("a,b", "null", "redundant")
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    graph_files.write_gexf(
        create_dataframe(session, states, f"{EDGE_SCHEMA}, state string"), str(tmp_path)
    )
    for variant, expected in {"original": states, "reduced": states[:-1]}.items():
        part_files = sorted(tmp_path.glob(f"variant={variant}/part-*"))
        nodes, edges = parse_gexf(b"".join(map(Path.read_bytes, part_files)).decode())
        assert len(part_files) > 1
        assert_same_rows(nodes, [(name, name) for name in [*EDGE_CASE_NAMES, "target"]])
        assert_same_rows(edges, [state[:2] for state in expected])


def test_small_and_large_workflows_round_trip_as_gexf_lines(spark, tmp_path):
    tasks_df = spark.range(26_003).selectExpr(
        "id AS task_id", "if(id < 3, 3, 26000) AS workflow_id", "'task' AS task_key"
    )
    states_df = tasks_df.selectExpr(
        "task_id - 1 AS src", "task_id AS dst", "workflow_id", "'kept' AS state"
    )
    gexf.render_workflow_lines(
        tasks_df, states_df.filter("dst NOT IN (0, 3)")
    ).write.parquet(f"{tmp_path}/documents")
    lines_df = spark.read.parquet(f"{tmp_path}/documents")
    assert lines_df.selectExpr("max(length(line))").first()[0] < 200
    for document in gexf.assemble_documents(lines_df).collect():
        expected_counts = [document.workflow_id, document.workflow_id - 1]
        assert (
            list(map(len, parse_gexf(document.gexf)))
            == [document.node_count, document.edge_count]
            == expected_counts
        )
    sorted_lines = gexf.sort_document_lines(
        lines_df.filter("workflow_id = 26000 AND variant = 'reduced'")
    ).toArrow()
    assert list(map(len, parse_gexf("\n".join(sorted_lines["line"].to_pylist())))) == [
        26_000,
        25_999,
    ]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PATCHES", 2)
    schema = "key int, value int"
    table = versioned.UpsertTable(spark, str(tmp_path), schema, ["key"], buckets=1)
    expected = {}
    for step in range(6):
        upsert_key, delete_key = step % 4, (step + 2) % 4
        table.upsert(
            create_dataframe(spark, [(upsert_key, step)] * 2, schema),
            clear=create_dataframe(spark, [(delete_key,)], "key int"),
        )
        expected[upsert_key] = step
        expected.pop(delete_key, None)
        assert_same_rows(table.read(), list(expected.items()) * 2)
    assert (len(table.versions.live()), len(table.versions.obsolete())) == (3, 4)


def test_batch_reads_and_compacts_only_affected_bucket(spark, tmp_path, monkeypatch):
    def get_bucket_dirs(df) -> set[Path]:
        return {Path(file).parent for file in df.inputFiles()}

    monkeypatch.setattr(versioned, "MAX_PATCHES", 1)
    schema = "key bigint, value int"
    key_df = create_dataframe(spark, [(0,)], "key int")
    versioned.UpsertTable(spark, str(tmp_path), schema, ["key"], 64).replace_all(
        create_dataframe(spark, [(0, 0), (1, 0)], schema)
    )
    table = versioned.UpsertTable(spark, str(tmp_path), schema, ["key"])
    other_buckets = get_bucket_dirs(table.read()) - get_bucket_dirs(table.read(key_df))
    for value in (1, 2):
        table.upsert(create_dataframe(spark, [(0, value)], schema))
    assert len(other_buckets) == len(
        get_bucket_dirs(table.read(key_df))
    ) == 1 and other_buckets < get_bucket_dirs(table.read())
    assert_same_rows(table.read(key_df), [(0, 2)])
    for _ in range(2):
        table.upsert(
            create_dataframe(spark, [], schema),
            clear=create_dataframe(spark, [(0,)], "key bigint"),
        )
    assert get_bucket_dirs(table.read()) == other_buckets
    assert_same_rows(table.read(), [(1, 0)])


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_table = scratch.save(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_table = scratch.save(outer_table.rows.limit(2))
    assert outer_table.folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Path(outer_table.folder).exists() and not Path(inner_table.folder).exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)

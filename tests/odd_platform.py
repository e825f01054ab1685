"""A small data platform of edge-case rows. All data is synthetic test data, including the corrupt payloads."""

from __future__ import annotations

from tests.support import at, make_export_row

CELL_SEPARATOR = "\n# COMMAND ----------\n"

RULES = [
    (20, "core", "lake.core."),
    (10, "stg_core", "lake.stg."),
    (30, "50%_off", "lake.sale."),
    (40, "/core/deep", "never.wins."),
    (50, "a.c", "never.matches."),
]

CATALOG = [
    *(("lake", "core", name, "MANAGED", None, None) for name in "abcdexyz"),
    ("lake", "stg", "s", "EXTERNAL", "team", "/vol/s/"),
    ("lake", "raw", "r", "EXTERNAL", None, "/vol/s"),
    ("lake", "raw", "nested", "EXTERNAL", None, "/vol/s/deep"),
    ("lake", "raw", "Größe", "VIEW", None, "/"),
    ("lake_test", "raw", "r", "MANAGED", None, ""),
    ("lake", "my_delta", "t", "MANAGED", None, None),
    (None, "old", "t", "MANAGED", None, None),
    (None, "lake.raw", "r", "MANAGED", None, None),
    ("", "bare", "t", "MANAGED", None, None),
]

SCRIPTS = [
    (
        "/etl/stg_core/s",
        "﻿FROM lake.raw.r\r\nJOIN old.t;FROM .bare.t from lake.raw.Größe",
    ),
    (
        "/etl/core/a",
        'dbutils.widgets.text("cat", "{lost}")\nDBUtils.Widgets.Text("cat","lake")\n'
        "spark.conf.set(\"var.root\", f'{base}/s')\nbase = f'/{top}'  \r\ntop = \"vol\"\nlost = 1\nunused = '{nowhere}'"
        f"{CELL_SEPARATOR}FROM {{cat}}.stg.s JOIN ${{var.cat}}.raw.r\n-- FROM old.t"
        f"{CELL_SEPARATOR}FROM parquet.`${{var.root}}/deep/day=1/` JOIN delta.`/vol/s_tmp` FROM delta.`/vol/s`",
    ),
    (
        "/etl/core/b",
        "spark.table( f'lake.core.a' ) FROM lake.stg.s\nDELETE FROM lake.core.b\nfrom delta.tables import X",
    ),
    (
        "/copy [1]/core/b",
        'spark.sql("SELECT valid_from x FROM lake.raw.nested") FROM lake.my_delta.t',
    ),
    (
        "/etl/core/c",
        "FROM lake.core.b JOIN lake.core.a JOIN `LAKE`.raw.r) JOIN raw.r,\n  # FROM lake.raw.r",
    ),
    (
        "/etl/core/d",
        'dbutils.widgets.text("p", "{q}")dbutils.widgets.text("q", "{p}")dbutils.widgets.text("u", "{}$1\\")'
        'dbutils.widgets.text("side", "l")dbutils.widgets.text("pick_l", "lake.core.c")'
        " FROM {p}.t JOIN {pick_{side}} FROM parquet.{u}",
    ),
    ("/etl/core/x", "FROM lake.core.y JOIN lake.core.c"),
    ("/etl/core/y", "FROM lake.core.x JOIN lake.core.c"),
    ("/etl/core/z", "FROM lake.core.y JOIN lake.core.a"),
    ("/etl/50%_off/_new.py", 'FROM lake.core.a FROM delta.`a,"b"&<c>`'),
    ("/etl/misc/no_rule", "FROM lake.core.z"),
    ("/etl/core/", "FROM lake.core.a"),
    ("score", ""),
    ("/etl/core/e", None),
]

EXPORTS = [
    make_export_row(1, "/etl/core/b", 1, "FROM lake.raw.r"),
    make_export_row(2, "/etl/core/c", 1, "FROM lake.core.b JOIN lake.raw.r"),
    make_export_row(3, "/etl/core/x", 2, None),
    (4, "/etl/core/b", at(3), at(3), False, "Y!Q=="),
    make_export_row(5, "/etl/core/b", 4, "FROM old.t"),
    make_export_row(2, "/etl/core/c", 1, "FROM lake.core.b JOIN lake.raw.r"),
    make_export_row(6, "/etl/core/b", 5, "FROM nothing"),
    make_export_row(7, "/etl/core/b", 5, "FROM lake.raw.r JOIN old.t", arrived=6),
    make_export_row(8, "/etl/core/x", 1, "FROM lake.raw.r", arrived=7),
    (9, "/etl/core/a", at(8), at(8), False, "/w=="),
    (10, "/etl/core/new", at(8), at(9.001), False, None),
    (11, "/etl/core/z", at(9), at(10), True, "not base64"),
    make_export_row(
        12, "/etl/core/z", 11, 'dbutils.widgets.text("a", "{a}") FROM lake.core.e'
    ),
    (13, "/etl/core/e", at(12), at(12), False, "RlJPTSBs\r\nYWtlLmNv cmUueg=="),
    make_export_row(14, "/etl/misc/new", 13, "FROM lake.core.c"),
    make_export_row(15, "/etl/core/empty", 14, ""),
    (4, "/etl/core/b", at(3), at(3), False, "Y!Q=="),
    make_export_row(1, "/etl/core/b", 1, "FROM lake.raw.r"),
]

TASKS = [
    (1, 100, "jobs", "stage & <load>", "/etl/stg_core/s", 10),
    (2, 100, "jobs", 'say "a"\x01\n', "/etl/core/a", None),
    (3, 100, "jobs", "b süd", "/etl/core/b", 30),
    (4, 100, "jobs", "b again", "/etl/core/b", -5),
    (5, 100, "jobs", "c", "/etl/core/c", 7),
    (-6, 100, "jobs", "copy", "/copy [1]/core/b", 0),
    (7, 200, "dags", "x", "/etl/core/x", 1),
    (8, 200, "dags", "y", "/etl/core/y", 1),
    (9, 200, "dags", "", None, 1),
    (10, 300, "sql", "gone", "/etl/core/gone", 2_000_000_000),
    (11, 300, "sql", "d", "/etl/core/d", 2_000_000_000),
    (12, 300, "sql", "no rule", "/etl/misc/no_rule", 4),
    (13, 300, "sql", "e", "/etl/core/e", 4),
    (14, 400, "sql", "alone", None, None),
]

LINKS = [
    *(
        (src, dst, at(1))
        for src, dst in [
            (1, 2),
            (1, 2),
            (2, 3),
            (1, 3),
            (1, 5),
            (7, 8),
            (8, 9),
            (7, 9),
            (10, 11),
        ]
    ),
    *(
        (src, dst, at(23.9))
        for src, dst in [
            (None, 1),
            (1, None),
            (None, None),
            (14, 14),
            (5, 99),
            (99, 4),
            (5, -6),
        ]
    ),
    *((src, dst, at(24)) for src, dst in [(1, 2), (5, 7), (9, 12), (1, 13)]),
    *((src, dst, at(48)) for src, dst in [(3, 5), (8, 7), (2, 3)]),
    (1, 2, at(0.5)),
    (1, 13, at(2)),
]

PARAMS = [
    (2, 5, "cat", "lake_test"),
    (2, -1, "cat", "first"),
    (2, 6, "cat", None),
    (2, 7, "Cat", "{unused}"),
    (11, 0, "q", ""),
    (9, 0, "b", "{a}{a}"),
    (9, 1, "a", "x"),
    (13, 0, "loop", "{loop}"),
    (99, 0, "unknown", "task"),
]

ATTRS = [
    (1, 0.5, None, "bronze"),
    (2, None, None, None),
    (3, 1.0, 2.0, "silver"),
    (5, 0.0, 0.0, "gold"),
    (77, 1.0, 1.0, "of a deleted task"),
]

TABLES = {
    "naming_rules": RULES,
    "catalog_tables": CATALOG,
    "scripts": SCRIPTS,
    "script_exports": EXPORTS,
    "workflow_tasks": TASKS,
    "task_links": LINKS,
    "task_params": PARAMS,
    "node_attrs": ATTRS,
}

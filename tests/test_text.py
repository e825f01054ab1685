"""Test parsing parameters, variables and references from script source. All scripts are synthetic."""

from __future__ import annotations

import base64
import random

import pytest

from dagloom.errors import CyclicGraphError, LineageError
from dagloom.operators import (
    exports,
    lineage,
    parameters,
    references,
    scopes,
    targets,
    task_runs,
    upstreams,
)
from dagloom.sources.tables import SCHEMAS, Tables
from tests import odd_platform
from tests.model import texts
from tests.model.platform import PlatformModel
from tests.support import assert_same_rows, at, create_dataframe, write_tables

SCRIPTS_SCHEMA = SCHEMAS["scripts"]


def build_widget_declarations(**defaults: str) -> str:
    return "".join(
        f'dbutils.widgets.text("{name}", "{value}")\n'
        for name, value in defaults.items()
    )


VARIABLE_CASES = {
    "chain": (build_widget_declarations(a="x", b="{a}/in"), {"a": "x", "b": "x/in"}),
    "diamond": (
        build_widget_declarations(a="{b}{c}", b="{d}", c="{d}", d="$1"),
        {"a": "$1$1", "b": "$1", "c": "$1", "d": "$1"},
    ),
    "cycle": (
        build_widget_declarations(a="{b}", b="{a}", c="{a}", d="x"),
        {"a": None, "b": None, "c": None, "d": "x"},
    ),
    "unknown": (
        build_widget_declarations(a="{missing}/x", b="{a}"),
        {"a": "{missing}/x", "b": "{missing}/x"},
    ),
    "assigned": (
        build_widget_declarations(path="{größe}/x") + "größe = '/v'\ngröße = 2",
        {"path": "/v/x", "größe": "/v"},
    ),
    "quotes": (
        build_widget_declarations(w="{a}{b}") + "a = 'conf' \r\nb = f\"x\"",
        {"w": "confx", "a": "conf", "b": "x"},
    ),
    "lexical": (
        build_widget_declarations(w="{a}{x}") + "a = b = 1\nx == 1",
        {"w": "b = 1= 1", "a": "b = 1", "x": "= 1"},
    ),
    "precedence": (
        "spark.conf.set(\"var1\", f'c')"
        + build_widget_declarations(var1="w")
        + "var1 = 'a'",
        {"var1": "c"},
    ),
    "unneeded": ("t = 'c.s.t'\nFROM {t}", {}),
    "other_spellings": (
        "dbutils.widgets.text('a', 'b') spark.conf.set(\"var.a\", \"b\")"
        + build_widget_declarations(a=""),
        {},
    ),
}

READ_CASES = {
    "comment": ("SELECT 1\n-- FROM c.s.t", ["c.s.t"]),
    "closing_quote": ('spark.sql("SELECT * FROM c.s.t")', []),
    "session_variable": (
        "spark.conf.set(\"var.k\", f'c.s')\nFROM ${var.k}.t",
        ["c.s.t"],
    ),
    "inexact_names": ("FROM s.t JOIN C.S.T JOIN x'y", []),
    "markers": (
        "from delta.tables import X\nFROM c.delta.t",
        ["c.delta.t", "c.delta.t", "delta.tables"],
    ),
    "order": (
        "FROM parquet.b JOIN c.s.t FROM parquet.a",
        ["c.s.t", "parquet.a", "parquet.b"],
    ),
}

VARIABLE_NAMES = ["a", "b", "A", "var.a", "ab", "é", "\U00010400a", "1", "", "a{b"]
WHITESPACE_VARIANTS = ["", "", " ", " ", "\t", "\n", "\r\n", " ", " "]
NOISE_FRAGMENTS = [
    *(
        "FROM ",
        "from",
        "Join\n",
        "x_",
        "\U00010400",
        "\U0001f600",
        " import",
        "importer",
        "\nfrom a import b",
    ),
    *(
        "spark.table",
        "spark.table(f'",
        "')",
        "# COMMAND ----------",
        "\n--",
        "# MAGIC",
        *"()\"',;=-#{}$`\\f",
    ),
]


def generate_random_script(rng: random.Random) -> str:
    def generate_template() -> str:
        patterns = rng.choices(
            ["{%s}", "${%s}", "${var.%s}", "{a{%s}}", "%s", "%s}", "{%s"],
            [5, 1, 1, 1, 8, 1, 1],
            k=2,
        )
        return "".join(
            pattern % rng.choice(VARIABLE_NAMES)
            for pattern in patterns[: rng.randrange(3)]
        )

    statement_factories = [
        lambda: f'dbutils.Widgets.text("{rng.choice(VARIABLE_NAMES)}",{rng.choice(WHITESPACE_VARIANTS)}"{generate_template()}")',
        lambda: f"SPARK.conf.set(\"{rng.choice(VARIABLE_NAMES)}\",{rng.choice(WHITESPACE_VARIANTS)}f'{generate_template()}'",
        lambda: rng.choice(WHITESPACE_VARIANTS).join(
            [rng.choice(VARIABLE_NAMES), "=", f"f'{generate_template()}'", "\n"]
        ),
        lambda: f"{rng.choice(['FROM', 'join'])}{rng.choice(WHITESPACE_VARIANTS)}{generate_template()}",
        lambda: "".join(
            rng.choices(NOISE_FRAGMENTS + VARIABLE_NAMES + WHITESPACE_VARIANTS, k=5)
        ),
    ]
    return "".join(
        rng.choice(statement_factories)() + rng.choice(WHITESPACE_VARIANTS)
        for _ in range(rng.randrange(25))
    )


RANDOM_SCRIPTS = {
    str(seed): generate_random_script(random.Random(seed)) for seed in range(1_500)
}


def compute_expected_rows(extract_rows):
    return [
        (path, *row)
        for path, source in RANDOM_SCRIPTS.items()
        for row in extract_rows(source)
    ]


def with_row_numbers(extract_rows):
    return lambda source: [
        (row_number, *row) for row_number, row in enumerate(extract_rows(source))
    ]


@pytest.fixture(scope="module")
def random_scripts(spark):
    return create_dataframe(spark, RANDOM_SCRIPTS.items(), SCRIPTS_SCHEMA).repartition(
        4
    )


@pytest.fixture(scope="module")
def catalog(spark):
    table_names = [("c", "s", "t"), ("c", "s", "u"), ("c", "delta", "t")]
    return create_dataframe(
        spark,
        table_names,
        "table_catalog string, table_schema string, table_name string",
    )


@pytest.mark.parametrize(
    "source, expected", VARIABLE_CASES.values(), ids=VARIABLE_CASES
)
def test_resolves_variables(spark, source, expected):
    resolved_df = parameters.resolve_variables(
        create_dataframe(spark, [("p", source)], SCRIPTS_SCHEMA)
    )
    assert [(row.name, row.value) for row in resolved_df.collect()] == list(
        expected.items()
    )


@pytest.mark.parametrize("source, expected", READ_CASES.values(), ids=READ_CASES)
def test_extracts_upstream_objects(spark, catalog, source, expected):
    upstreams_df = upstreams.upstream_objects(
        references.scan_scripts(
            create_dataframe(spark, [("p", source)], SCRIPTS_SCHEMA)
        ),
        catalog,
    )
    assert_same_rows(upstreams_df.select("pos", "object"), enumerate(expected, start=1))


@pytest.mark.parametrize(
    "operator, rows_of",
    [
        (parameters.declared_params, texts.declarations),
        (parameters.assignments, texts.assignments),
        (parameters.resolve_variables, texts.variables),
    ],
)
def test_parameters_match_model_on_random_scripts(random_scripts, operator, rows_of):
    assert_same_rows(
        operator(random_scripts), compute_expected_rows(with_row_numbers(rows_of))
    )


@pytest.mark.parametrize("clean", [False, True])
def test_references_match_model_on_random_scripts(random_scripts, clean):
    refs_df = references.explode_refs(references.scan_scripts(random_scripts, clean))
    assert_same_rows(
        refs_df,
        compute_expected_rows(lambda source: texts.expanded_references(source, clean)),
    )


def test_join_based_resolution_matches_per_row_resolution(random_scripts):
    required_df = scopes.needed_variables(
        parameters.declared_params(random_scripts),
        parameters.assignments(random_scripts),
    )
    variables_df = scopes.resolve_variables(required_df)
    assert_same_rows(
        variables_df, compute_expected_rows(with_row_numbers(texts.variables))
    )

    refs_df = references.block_refs(references.split_blocks(random_scripts))
    refs_df = refs_df.selectExpr(
        "path", "block_no", "kind", "token AS raw_token", "token"
    )
    expanded_df = scopes.expand_sql_vars(
        scopes.expand_braces(refs_df, variables_df), variables_df
    )
    assert_same_rows(expanded_df, compute_expected_rows(texts.expanded_references))


def test_tasks_exceeding_max_params_per_row_match_model(spark, tmp_path):
    folder = write_tables(tmp_path, **odd_platform.TABLES)
    tables = Tables(spark, folder)
    model = PlatformModel(folder)
    input_dfs = tables.tasks, tables.params, tables.scripts
    assert_same_rows(
        task_runs.task_variables(*input_dfs, max_params_per_row=1),
        model.task_variables(),
    )
    assert_same_rows(
        task_runs.task_upstreams(*input_dfs, tables.catalog, max_params_per_row=1),
        model.task_upstreams(),
    )


def test_long_script_is_fully_parsed(spark, catalog):
    assignment_chain = (
        "".join(f"v{depth} = '{{v{depth + 1}}}'\n" for depth in range(300))
        + "v300 = 'c.s'\n"
    )
    source = (
        build_widget_declarations(schema="{v0}")
        + "x" * 500_000
        + " " * 500_000
        + ") = 1\n"
        + assignment_chain
        + "FROM {schema}.t"
    )
    reads_df = upstreams.extract_distinct_reads(
        references.scan_scripts(
            create_dataframe(spark, [("p", source)], SCRIPTS_SCHEMA)
        ),
        catalog,
    )
    assert_same_rows(reads_df, [("p", "c.s.t")])


def test_decoding_matches_model_on_random_payloads(spark):
    rng = random.Random(1)

    def generate_payload() -> str:
        raw_bytes = b"".join(
            rng.choices(
                [b"a", b"\n", "é€".encode(), b"\xff", b"\xed\xa0\x80"],
                [9, 3, 3, 1, 1],
                k=3,
            )
        )
        encoded = base64.b64encode(raw_bytes).decode()
        offset = rng.randrange(9)
        return (
            encoded[:offset]
            + rng.choice(["", "", "\r\n", "=", "!", "é", "AAAA"])
            + encoded[offset + rng.randrange(2) :]
        )

    payloads = dict(
        enumerate(
            [
                None,
                "",
                "====",
                "YQ",
                "YR==",
                *(generate_payload() for _ in range(2_000)),
            ]
        )
    )
    rows = [
        (export_id, "p", at(0), at(0), False, content)
        for export_id, content in payloads.items()
    ]
    decoded_df = exports.decode_exports(
        create_dataframe(spark, rows, SCHEMAS["script_exports"]).repartition(2)
    )
    expected = [
        (export_id, *texts.decode(content)) for export_id, content in payloads.items()
    ]
    assert_same_rows(decoded_df.select("export_id", "source", "error"), expected)


def test_rule_matching_is_unchanged_above_max_inline_rules(spark):
    scripts_df = create_dataframe(spark, odd_platform.SCRIPTS, SCRIPTS_SCHEMA).select(
        "path"
    )
    rules_df = create_dataframe(
        spark, [*odd_platform.RULES, (99, "", "any.")], SCHEMAS["naming_rules"]
    )
    assert_same_rows(
        targets.with_matching_rules(scripts_df, rules_df, max_inline_rules=2),
        targets.with_matching_rules(scripts_df, rules_df),
    )


@pytest.mark.parametrize(
    "script, error, message",
    [
        (
            ("/s/u", build_widget_declarations(a="{a}")),
            LineageError,
            "cannot be resolved",
        ),
        (("/elsewhere/u", "FROM c.s.t"), LineageError, "no target"),
        (("/s/u", "FROM c.s.t"), CyclicGraphError, "c.s.t"),
    ],
)
def test_strict_lineage_rejects_unresolved_variables_missing_targets_and_cycles(
    spark, catalog, script, error, message
):
    scripts_df = create_dataframe(
        spark, [("/s/t", "FROM c.s.u"), script], SCRIPTS_SCHEMA
    )
    rules_df = create_dataframe(spark, [(1, "/s/", "c.s.")], SCHEMAS["naming_rules"])
    with pytest.raises(error, match=message):
        lineage.minimal_dependencies(scripts_df, catalog, rules_df, strict=True)

"""Table-level lineage graph for a corpus of scripts, and reports derived from it.

``scanned`` is the output of ``scan_scripts`` for scripts with ``path`` and ``target`` columns.
Each edge points from the object a script reads to the table it builds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from dagloom.errors import LineageError
from dagloom.operators.catalog import catalog_names
from dagloom.operators.graph.edges import (
    edge_endpoints,
    graph_edges,
    filter_valid_links,
)
from dagloom.operators.graph.reduction import edge_states, transitive_reduction
from dagloom.operators.graph.waves import execution_waves
from dagloom.operators.parameters import variable_errors
from dagloom.operators.references import (
    scan_scripts,
    explode_variables,
    extract_ordinary_and_clean_tokens,
)
from dagloom.operators.skew import skew_join
from dagloom.operators.targets import with_target
from dagloom.operators.upstreams import (
    extract_all_reads,
    extract_distinct_reads,
    filter_known_objects,
)
from dagloom.scratch import materialize

OUTSIDE_CATALOG = "(other)"
_MAX_ERROR_EXAMPLES = 5


def scan_corpus(scripts: DataFrame, rules: DataFrame, clean: bool = False) -> DataFrame:
    """Derive each script's target table and scan its source."""
    return scan_scripts(with_target(scripts, rules), clean)


def dependency_table(scanned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(path, src, dst)`` for every read, including duplicates, null targets and self-references."""
    return extract_all_reads(scanned, catalog).selectExpr(
        "path", "object AS src", "target AS dst"
    )


def script_inputs(scanned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the output of ``extract_distinct_reads``, excluding reads of a script's own target."""
    return extract_distinct_reads(scanned, catalog).filter("NOT (object <=> target)")


def table_graph(scanned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct dependencies of the scripts that have a target, as ``(src, dst, home)``."""
    return build_edges_from_reads(extract_distinct_reads(scanned, catalog))


def build_edges_from_reads(reads: DataFrame) -> DataFrame:
    """Build graph edges from ``(path, object, target)`` rows, using the script path to set each edge's ``home``."""
    return graph_edges(
        reads.selectExpr("path", "object AS src", "target AS dst"), home="path"
    )


def minimal_dependencies(
    scripts: DataFrame,
    catalog: DataFrame,
    rules: DataFrame,
    clean: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Return ``(src, dst, on_cycle)``: the minimal set of table dependencies that preserves the build order.

    ``clean`` enables stricter reference matching. ``strict`` raises ``LineageError`` on anything that
    could hide an edge: a variable error, a script with reads but no target, or a cycle.
    """
    scanned = scan_corpus(scripts, rules, clean)
    if strict:
        scanned = materialize(scanned)
        _raise_on_invalid_rows(
            variable_errors(explode_variables(scanned)),
            "Some variables cannot be resolved",
        )
        _raise_on_invalid_rows(
            extract_distinct_reads(scanned.filter("target IS NULL"), catalog).select(
                "path"
            ),
            "Some scripts have no target",
        )
    return transitive_reduction(table_graph(scanned, catalog), strict)


def compute_clean_minimal_dependencies(
    scripts: DataFrame, catalog: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the reduction under ``clean`` matching; ``only_clean`` flags the edges that default matching misses."""
    reads = filter_known_objects(
        extract_ordinary_and_clean_tokens(with_target(scripts, rules)), catalog
    )
    grouped_links = filter_valid_links(
        reads.selectExpr("object AS src", "target AS dst", "path", "clean")
    ).groupBy("src", "dst")
    edges = grouped_links.agg(
        expr("min(path) AS home"),
        expr("any(clean) AS clean"),
        expr("every(clean) AS only_clean"),
    )
    retained_edges = edge_states(edges.filter("clean")).filter("state <> 'redundant'")
    return retained_edges.selectExpr(
        "src", "dst", "state = 'cyclic' AS on_cycle", "only_clean"
    )


def script_run_order(scanned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(path, target, wave)`` with the earliest wave each script can run in, or null if a cycle blocks it.

    A table is ready once all of its producers have run, so waves are computed on the table graph,
    avoiding a producer-consumer cross join.
    """
    scanned = materialize(scanned.select("path", "target", "refs"))
    target_tables = scanned.selectExpr("target AS object").distinct()
    inputs = materialize(
        skew_join(script_inputs(scanned, catalog), target_tables, "object", "left_semi")
    )
    table_waves = execution_waves(build_edges_from_reads(inputs))
    script_waves = (
        skew_join(
            inputs,
            table_waves.selectExpr("node AS object", "wave", "wave IS NULL AS blocked"),
            "object",
            "left",
        )
        .groupBy("path")
        .agg(
            expr("max(coalesce(wave, 0)) + 1 AS wave"), expr("max(blocked) AS blocked")
        )
    )
    wave_expr = "if(blocked, NULL, coalesce(wave, 0)) AS wave"
    return scanned.join(script_waves, "path", "left").selectExpr(
        "path", "target", wave_expr
    )


def catalog_usage(scanned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(object, builders, readers, role)``, counting the scripts that build each table and the others that read it."""
    inputs_expr = "array_except(coalesce(refs.token, array()), array(target))"
    table_usages = scanned.selectExpr(
        f"posexplode(concat(array(target), {inputs_expr})) AS (place, object)"
    )
    counts = (
        table_usages.union(catalog_names(catalog).selectExpr("NULL", "object"))
        .groupBy("object")
        .agg(
            expr("count_if(place = 0) AS builders"),
            expr("count_if(place > 0) AS readers"),
            expr("max(place IS NULL) AS listed"),
        )
    )
    role = (
        when(expr("builders > 0 AND readers > 0"), "intermediate")
        .when(expr("readers > 0"), "source")
        .when(expr("builders > 0"), "final")
        .otherwise("unused")
    )
    return counts.filter("listed").select(
        "object", "builders", "readers", role.alias("role")
    )


def schema_dependencies(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll the table graph up to schema level, as ``(src_group, dst_group, edge_count, dropped_count)``.

    File sources and tables missing from the catalog are grouped under ``OUTSIDE_CATALOG``.
    """
    schemas = catalog_names(catalog).selectExpr(
        "object AS node",
        "left(object, length(object) - length(substring_index(object, '.', -1)) - 1) AS group",
    )
    return (
        edge_endpoints(edge_states(edges), schemas.distinct())
        .fillna(OUTSIDE_CATALOG, ["src_group", "dst_group"])
        .groupBy("src_group", "dst_group")
        .agg(
            expr("count(1) AS edge_count"),
            expr("count_if(state = 'redundant') AS dropped_count"),
        )
    )


def _raise_on_invalid_rows(invalid_rows: DataFrame, message: str) -> None:
    if examples := invalid_rows.distinct().take(_MAX_ERROR_EXAMPLES):
        raise LineageError(
            f"{message}, for example {[row.asDict() for row in examples]}."
        )

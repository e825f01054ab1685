"""Track lineage changes across notebook revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from dagloom.operators.exports import get_current_scripts, get_latest_revisions
from dagloom.operators.graph.paths import hops_from
from dagloom.operators.graph.waves import execution_waves
from dagloom.operators.lineage import build_edges_from_reads, scan_corpus
from dagloom.operators.references import scan_scripts
from dagloom.operators.skew import with_running_total, skew_join
from dagloom.operators.upstreams import extract_distinct_reads, filter_known_objects
from dagloom.scratch import materialize


def dependency_drift(
    scripts: DataFrame, revisions: DataFrame, catalog: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return ``(path, object, target, change)`` for the reads ``added`` or ``removed`` by each path's latest revision.

    Scripts without a revision cannot drift and are not scanned.
    """
    edited_scripts = _build_script_versions(scripts, revisions).filter(
        "before <> after"
    )
    return _detect_read_drift(
        extract_distinct_reads(scan_corpus(edited_scripts, rules), catalog)
    )


def change_impact(
    scripts: DataFrame, revisions: DataFrame, catalog: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return ``(node, hops, wave)`` for the tables whose reads changed and their current downstream tables.

    ``hops`` is the distance from the nearest changed table. ``wave`` is the rebuild order among the
    affected tables only, and is null on or downstream of a cycle.
    """
    reads = materialize(
        extract_distinct_reads(
            scan_corpus(_build_script_versions(scripts, revisions), rules), catalog
        )
    )
    changed_tables = (
        _detect_read_drift(reads)
        .filter("target IS NOT NULL")
        .selectExpr("target AS node")
        .distinct()
    )
    edges = materialize(build_edges_from_reads(reads.filter("after")))
    affected_tables = materialize(hops_from(edges, changed_tables))
    waves = execution_waves(
        skew_join(edges, affected_tables.selectExpr("node AS src"), "src", "left_semi")
    )
    return affected_tables.join(
        waves.withColumn("linked", lit(True)), "node", "left"
    ).selectExpr("node", "hops", "if(linked, wave, 0) AS wave")


def dependency_history(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(path, object, valid_from, valid_to, revisions)`` for each interval in which a script read an object.

    An interval covers consecutive revisions; ``valid_to`` is the timestamp of the revision that ended it,
    or null if it is still open. Intervals are found with gaps-and-islands: a revision's row number per
    path minus its row number per path and object is constant within an interval. Row numbering is
    distributed across tasks, even when a single path has many revisions.
    """
    scanned = scan_scripts(decoded).selectExpr(
        "path",
        "modified_at",
        "export_id",
        "error",
        "array_distinct(refs.token) AS tokens",
    )
    revisions = get_latest_revisions(scanned, per=("path", "modified_at"))
    timeline = materialize(
        with_running_total(revisions, "number", ["path"], ["modified_at"])
    )
    tokens = timeline.selectExpr(
        "path", "number", "modified_at", "explode(tokens) AS object"
    )
    intervals = (
        with_running_total(
            materialize(filter_known_objects(tokens, catalog)),
            "read_number",
            ["path", "object"],
            ["number"],
        )
        .groupBy("path", "object", expr("number - read_number"))
        .agg(
            expr("min(modified_at) AS valid_from"),
            expr("max(number) + 1 AS number"),
            expr("count(1) AS revisions"),
        )
    )
    end_times = timeline.selectExpr("path", "number", "modified_at AS valid_to")
    return intervals.join(end_times, ["path", "number"], "left").select(
        "path", "object", "valid_from", "valid_to", "revisions"
    )


def _build_script_versions(scripts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return ``(path, source, before, after)`` with one row per script version.

    The flags indicate whether the version is current before and after ``revisions`` are applied.
    """
    revisions = materialize(revisions)
    baseline = scripts.join(revisions.select("path", "export_id"), "path", "left")
    return baseline.selectExpr(
        "path", "source", "true AS before", "export_id IS NULL AS after"
    ).union(
        get_current_scripts(revisions).selectExpr("path", "source", "false", "true")
    )


def _detect_read_drift(reads: DataFrame) -> DataFrame:
    return (
        reads.filter("before <> after")
        .groupBy("path", "object", "target")
        .agg(expr("max(before) AS before"), expr("max(after) AS after"))
        .filter("before <> after")
        .selectExpr(
            "path", "object", "target", "if(after, 'added', 'removed') AS change"
        )
    )

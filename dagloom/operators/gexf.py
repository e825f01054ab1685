"""Render graphs as GEXF 1.2 documents for graph viewers.

A document is built as ``(section, line)`` rows. Lines are rendered in the partitions that hold their
nodes and edges, and any ordering that keeps the sections in sequence is a valid document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    format_string,
    length,
    lit,
    when,
)

from dagloom.functions.xml import escape_attribute
from dagloom.operators.skew import union_all

VARIANTS = ("original", "reduced")

_STATIC_SECTIONS = {
    0: (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">\n'
        '<graph mode="static" defaultedgetype="directed">\n'
        "<nodes>"
    ),
    2: "</nodes>\n<edges>",
    4: "</edges>\n</graph>\n</gexf>",
}
_NODES, _EDGES = 1, 3


def render_gexf_lines(
    graphs: DataFrame, nodes: DataFrame, edge_states: DataFrame
) -> DataFrame:
    """Return ``(graph, variant, section, line)`` for the ``original`` and ``reduced`` variants of each graph.

    The input schemas are ``(graph)``, ``(graph, node, label)`` and ``(graph, src, dst, state)``.
    """

    def escape_column(col_name: str) -> Column:
        return escape_attribute(col(col_name).cast("string"))

    def render_section(
        df: DataFrame, section: int, line: Column, variants: Column
    ) -> DataFrame:
        rendered = df.select(
            "graph",
            lit(section).alias("section"),
            line.alias("line"),
            variants.alias("variants"),
        )
        return rendered.select(
            "graph", explode("variants").alias("variant"), "section", "line"
        )

    all_variants = lit(list(VARIANTS))
    node_xml = format_string(
        '<node id="%s" label="%s"/>', escape_column("node"), escape_column("label")
    )
    # Prefixing the source length keeps edge ids unique even if node names contain the delimiter.
    edge_xml = format_string(
        '<edge id="%3$s:%1$s:%2$s" source="%1$s" target="%2$s"/>',
        escape_column("src"),
        escape_column("dst"),
        length("src"),
    )
    return union_all(
        [
            *(
                render_section(graphs, section, lit(line), all_variants)
                for section, line in _STATIC_SECTIONS.items()
            ),
            render_section(nodes, _NODES, node_xml, all_variants),
            render_section(
                edge_states,
                _EDGES,
                edge_xml,
                when(col("state") == "redundant", lit(["original"])).otherwise(
                    all_variants
                ),
            ),
        ]
    )


def render_workflow_lines(tasks: DataFrame, edge_states: DataFrame) -> DataFrame:
    """Return ``(workflow_id, variant, section, line)`` for both variants of every workflow, regardless of size.

    ``edge_states`` is the output of ``classify_intra_workflow_edges``.
    """
    nodes = tasks.selectExpr(
        "workflow_id AS graph", "task_id AS node", "task_key AS label"
    )
    lines = render_gexf_lines(
        nodes.select("graph").distinct(),
        nodes,
        edge_states.withColumnRenamed("workflow_id", "graph"),
    )
    return lines.withColumnRenamed("graph", "workflow_id")


def assemble_documents(lines: DataFrame) -> DataFrame:
    """Aggregate ``render_workflow_lines`` output into ``(workflow_id, variant, node_count, edge_count, gexf)``.

    Each document becomes a single value, which must fit in memory. ``sort_document_lines`` has no such limit.
    """
    return lines.groupBy("workflow_id", "variant").agg(
        expr(f"count_if(section = {_NODES}) AS node_count"),
        expr(f"count_if(section = {_EDGES}) AS edge_count"),
        array_join(
            expr("sort_array(collect_list(struct(section, line))).line"), "\n"
        ).alias("gexf"),
    )


def sort_document_lines(lines: DataFrame) -> DataFrame:
    """Globally sort one document's lines. When written as text, the part files concatenate in file name order."""
    return lines.orderBy("section", "line").select("line")

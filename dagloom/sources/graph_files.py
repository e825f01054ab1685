"""Export the original and reduced graphs for other tools, as node and edge tables or as GEXF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, sort_array

from dagloom.operators.gexf import VARIANTS, render_gexf_lines, sort_document_lines
from dagloom.operators.graph.edges import graph_nodes

# The CSV options let names containing whitespace, quotes, backslashes and line breaks round-trip unchanged.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": "true",
        "quoteAll": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_graph(
    original_df: DataFrame,
    reduced_df: DataFrame,
    folder: str,
    file_format: str = "parquet",
) -> None:
    """Write the ``nodes`` and ``edges`` tables, partitioned by ``variant``, to a new ``folder``.

    Both variants contain the nodes of ``original_df``. To replace an earlier output, get the folder from
    ``VersionedFolder.new_version``.
    """
    options = _get_format_options(file_format)
    tables = {
        "nodes": graph_nodes(original_df).selectExpr(
            "node", "explode(array('original', 'reduced')) AS variant"
        ),
        "edges": original_df.selectExpr("src", "dst", "'original' AS variant").union(
            reduced_df.selectExpr("src", "dst", "'reduced'")
        ),
    }
    for name, df in tables.items():
        df.write.format(file_format).options(**options).partitionBy("variant").save(
            f"{folder}/{name}"
        )


def read_graph(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    node_type: str = "string",
) -> tuple[DataFrame, DataFrame]:
    """Read the ``(node, variant)`` and ``(src, dst, variant)`` tables written by ``write_graph``."""

    def read_table(name: str, schema: str) -> DataFrame:
        reader = (
            spark.read.format(file_format)
            .options(**_get_format_options(file_format))
            .schema(f"{schema}, variant string")
        )
        # Node names are never null, but the CSV reader parses empty strings as null.
        return reader.load(f"{folder}/{name}").fillna("")

    return read_table("nodes", f"node {node_type}"), read_table(
        "edges", f"src {node_type}, dst {node_type}"
    )


def build_adjacency_lists(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Convert the tables from ``read_graph`` to sorted adjacency lists: ``(variant, node, successors)``."""
    pairs_df = nodes.selectExpr("variant", "node", "NULL AS dst").union(
        edges.select("variant", "src", "dst")
    )
    return pairs_df.groupBy("variant", "node").agg(
        sort_array(collect_list("dst")).alias("successors")
    )


def write_gexf(states: DataFrame, folder: str) -> None:
    """Write the output of ``edge_states`` to a new ``folder`` as one GEXF document per ``variant``.

    Large documents are written in parallel. Concatenate the part files in name order, e.g. with ``cat part-*``.
    """
    nodes = graph_nodes(states).selectExpr("0 AS graph", "node", "node AS label")
    lines = render_gexf_lines(
        states.sparkSession.sql("SELECT 0 AS graph"),
        nodes,
        states.selectExpr("0 AS graph", "*"),
    )
    for variant in VARIANTS:
        sort_document_lines(lines.filter(col("variant") == variant)).write.text(
            f"{folder}/variant={variant}"
        )


def read_gexf_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(variant, node_count, edge_count, byte_count)`` for each document written by ``write_gexf``."""
    return (
        spark.read.text(folder)
        .groupBy("variant")
        .agg(
            expr("count_if(startswith(value, '<node ')) AS node_count"),
            expr("count_if(startswith(value, '<edge ')) AS edge_count"),
            expr("sum(octet_length(value) + 1) AS byte_count"),
        )
    )


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {sorted(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format]

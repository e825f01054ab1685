"""Job that extracts lineage from notebook files in a directory tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dagloom.jobs.outputs import new_release
from dagloom.operators.lineage import dependency_table, scan_corpus
from dagloom.scratch import materialize
from dagloom.sources.script_files import read_listed_scripts


def scan_listed_files(
    paths_df: DataFrame,
    root_dir: str,
    catalog_df: DataFrame,
    rules_df: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Scan each ``path`` in ``paths_df`` under ``root_dir`` and return ``(path, status, target, upstreams)``.

    Writes ``dependencies`` for the readable files and ``files`` with the status of every file. Missing and
    undecodable files are also written to ``unread_files``, and their ``upstreams`` are null.
    """
    with new_release(paths_df.sparkSession, output_dir) as release:
        scanned_df = materialize(
            scan_corpus(read_listed_scripts(paths_df, root_dir), rules_df).drop(
                "variables"
            )
        )
        files_df = release.write("files", scanned_df.select("path", "status", "target"))
        release.write("unread_files", files_df.filter("status <> 'ok'").drop("target"))
        dependencies_df = release.write(
            "dependencies", dependency_table(scanned_df, catalog_df)
        )
    upstreams_df = dependencies_df.groupBy("path").agg(
        expr("sort_array(collect_set(src)) AS objects")
    )
    return files_df.join(upstreams_df, "path", "left").selectExpr(
        "path",
        "status",
        "target",
        "if(status = 'ok', coalesce(objects, array()), NULL) AS upstreams",
    )

"""DuckDB reference queries for the expected output of each streaming job after it has processed all input."""

from dagloom.jobs.results_sql import EXPORT_READS
from dagloom.plans.lineage_sql import (
    MERGED_SCRIPTS,
    LATEST_EXPORTS,
    VALID_EXPORTS,
    table_graph_sql,
    targets_sql,
)
from dagloom.plans.scripts_sql import DECODED_EXPORTS
from dagloom.plans.task_graph_sql import transitive_reduction_sql

LATEST_SCRIPTS = f"""
    SELECT path, export_id, timezone('UTC', modified_at) AS modified_at, is_deleted, source FROM {LATEST_EXPORTS}"""

LINEAGE_LOG = f"""
    SELECT export_id, object AS src, target AS dst, path, timezone('UTC', modified_at) AS modified_at
    FROM {VALID_EXPORTS} JOIN {EXPORT_READS} USING (export_id) JOIN {targets_sql("script_exports")} USING (path)"""

HOURLY_HEALTH = f"""
    SELECT date_trunc('hour', timezone('UTC', modified_at)) AS hour_start, count(*) AS export_count,
           count(*) FILTER (is_deleted) AS deleted_count, count(error) AS error_count,
           count(*) FILTER (exported_at > modified_at + INTERVAL 3600 SECOND) AS late_count
    FROM {DECODED_EXPORTS}
    JOIN (SELECT DISTINCT export_id, modified_at, exported_at FROM script_exports) USING (export_id)
    GROUP BY ALL"""

MERGED_MINIMAL_DEPENDENCIES = f"WITH merged AS {MERGED_SCRIPTS} FROM {transitive_reduction_sql(table_graph_sql('merged'))}"

EDGE_REGISTRY = """
    SELECT src, dst, timezone('UTC', min(listed_at)) AS first_listed_at,
           timezone('UTC', max(listed_at)) AS last_listed_at
    FROM task_links WHERE src <> dst GROUP BY ALL"""

DAILY_CONNECTION_COUNTS = """
    SELECT timezone('UTC', listed_at)::DATE AS day, src AS node, count(DISTINCT dst) AS connections
    FROM task_links WHERE src <> dst GROUP BY ALL"""

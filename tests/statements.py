"""SQL statements for the exact-result queries, keyed by query name."""

from dagloom.jobs import results_sql as jobs_sql
from dagloom.plans import lineage_sql, scripts_sql, task_graph_sql, workflows_sql
from dagloom.streaming import results_sql as streams_sql

STATEMENTS = {
    "decode_exports": scripts_sql.DECODED_EXPORTS,
    "widget_params": scripts_sql.WIDGET_PARAMS,
    "conf_params": scripts_sql.CONF_PARAMS,
    "declared_params": scripts_sql.DECLARED_PARAMS,
    "assignments": scripts_sql.ASSIGNMENTS,
    "placeholder_refs": scripts_sql.PLACEHOLDER_REFS,
    "needed_variables": scripts_sql.REQUIRED_VARIABLES,
    "resolve_variables": scripts_sql.RESOLVED_VARIABLES,
    "variable_errors": scripts_sql.VARIABLE_ERRORS,
    "split_blocks": scripts_sql.BLOCKS,
    "from_refs": scripts_sql.FROM_REFS,
    "join_refs": scripts_sql.JOIN_REFS,
    "table_call_refs": scripts_sql.TABLE_CALL_REFS,
    "block_refs": scripts_sql.BLOCK_REFS,
    "clean_block_refs": scripts_sql.CLEAN_BLOCK_REFS,
    "expand_braces": scripts_sql.BRACE_EXPANDED_REFS,
    "expand_sql_vars": scripts_sql.EXPANDED_REFS,
    "unexpanded_refs": scripts_sql.UNEXPANDED_REFS,
    "catalog_names": lineage_sql.CATALOG_NAMES,
    "assign_targets": lineage_sql.TARGETS,
    "rule_coverage": lineage_sql.RULE_COVERAGE,
    "target_audit": lineage_sql.TARGET_PROBLEMS,
    "known_tables": lineage_sql.KNOWN_TABLES,
    "path_sources": lineage_sql.PATH_SOURCES,
    "upstream_objects": lineage_sql.UPSTREAM_OBJECTS,
    "near_miss_refs": lineage_sql.NEAR_MISS_REFS,
    "comment_only_reads": lineage_sql.COMMENT_ONLY_READS,
    "path_source_tables": lineage_sql.PATH_SOURCE_TABLES,
    "dependency_table": lineage_sql.DEPENDENCY_TABLE,
    "catalog_usage": lineage_sql.CATALOG_USAGE,
    "minimal_dependencies": lineage_sql.MINIMAL_DEPENDENCIES,
    "minimal_dependencies_clean": lineage_sql.CLEAN_MINIMAL_DEPENDENCIES,
    "schema_dependencies": lineage_sql.SCHEMA_DEPENDENCIES,
    "root_sources": lineage_sql.ROOT_SOURCES,
    "most_depended_objects": lineage_sql.MOST_DEPENDED_OBJECTS,
    "dependency_drift": lineage_sql.DEPENDENCY_DRIFT,
    "change_impact": lineage_sql.CHANGE_IMPACT,
    "merge_script_exports": lineage_sql.MERGED_SCRIPTS,
    "drop_self_loops": task_graph_sql.LINKS_WITHOUT_SELF_LOOPS,
    "graph_edges": task_graph_sql.EDGES,
    "graph_nodes": task_graph_sql.NODES,
    "graph_size": task_graph_sql.GRAPH_SIZE,
    "connection_counts": task_graph_sql.CONNECTION_COUNTS,
    "edge_endpoints": task_graph_sql.EDGE_ENDPOINTS,
    "reachability": task_graph_sql.REACHABILITY,
    "cycle_nodes": task_graph_sql.CYCLE_NODES,
    "cycle_groups": task_graph_sql.CYCLE_GROUPS,
    "transitive_reduction": task_graph_sql.TRANSITIVE_REDUCTION,
    "node_degrees": task_graph_sql.NODE_DEGREES,
    "redundant_edges": task_graph_sql.REDUNDANT_EDGES,
    "condensed_reduction": task_graph_sql.CONDENSED_REDUCTION,
    "execution_waves": task_graph_sql.EXECUTION_WAVES,
    "independent_groups": task_graph_sql.INDEPENDENT_GROUPS,
    "task_variables": workflows_sql.TASK_VARIABLES,
    "task_upstreams": workflows_sql.TASK_UPSTREAMS,
    "missing_task_links": workflows_sql.MISSING_TASK_LINKS,
    "unneeded_task_links": workflows_sql.UNNEEDED_TASK_LINKS,
    "validate_listed_workflows": workflows_sql.LIST_VALIDATION_RESULTS,
    "complete_script_lists": workflows_sql.UNLISTED_UPSTREAM_SCRIPTS,
    "workflow_speedup": workflows_sql.WORKFLOW_SPEEDUP,
    "workflow_summary": workflows_sql.WORKFLOW_SUMMARY,
    "critical_path": workflows_sql.CRITICAL_PATH,
    "workflow_dependencies": workflows_sql.WORKFLOW_DEPENDENCIES,
    "optimize_workspace": jobs_sql.EXPORTED_EDGE_STATES,
    "script_variables": jobs_sql.EXPORTED_VARIABLES,
    "dependency_history": jobs_sql.DEPENDENCY_HISTORY,
    "script_run_order": jobs_sql.RUN_ORDER,
    "write_graph": jobs_sql.SUCCESSOR_LISTS,
    "simplify_task_lists": jobs_sql.SIMPLIFIED_TASK_LISTS,
    "derive_task_links": jobs_sql.DERIVED_TASK_LINKS,
    "optimize_listed_workflows": jobs_sql.ACCEPTED_WORKFLOW_EDGES,
    "refresh_dependencies": jobs_sql.MERGED_DEPENDENCIES,
    "refresh_reduced_graph": jobs_sql.LAST_DAY_STATE_CHANGES,
    "stream_latest_scripts": streams_sql.LATEST_SCRIPTS,
    "stream_export_upstreams": streams_sql.LINEAGE_LOG,
    "stream_export_health": streams_sql.HOURLY_HEALTH,
    "stream_minimal_dependencies": streams_sql.MERGED_MINIMAL_DEPENDENCIES,
    "stream_graph_edges": streams_sql.EDGE_REGISTRY,
    "stream_connection_counts": streams_sql.DAILY_CONNECTION_COUNTS,
}

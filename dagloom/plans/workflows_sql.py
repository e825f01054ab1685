"""DuckDB SQL reference implementations of the queries in ``dagloom.plans.workflows``."""

from dagloom.plans.lineage_sql import (
    DEPENDENCY_TABLE,
    READS,
    TABLE_GRAPH,
    TARGETS,
    referenced_objects_sql,
)
from dagloom.plans.scripts_sql import (
    VARIABLE_ERRORS,
    assignments_sql,
    declarations_sql,
    expanded_refs_sql,
    required_variables_sql,
    refs_sql,
    resolved_variables_sql,
)
from dagloom.plans.task_graph_sql import (
    EDGES,
    REACHABILITY,
    arrivals_sql,
    transitive_closure_sql,
    edge_states_sql,
)

# Treat each task as a separate script, using its task ID as the path.
_TASK_SCRIPTS = "(SELECT task_id AS path, source FROM workflow_tasks JOIN scripts ON scripts.path = script_path)"
_TASK_DECLARATIONS = f"""(
    SELECT path, ord::BIGINT AS ord, kind, name, value FROM {declarations_sql(_TASK_SCRIPTS)}
    UNION ALL
    SELECT task_id, ord + 4294967296, 'task', name, value
    FROM task_params SEMI JOIN workflow_tasks USING (task_id) WHERE value IS NOT NULL)"""
_TASK_SCOPES = resolved_variables_sql(
    required_variables_sql(_TASK_DECLARATIONS, assignments_sql(_TASK_SCRIPTS))
)

TASK_VARIABLES = f"SELECT path AS task_id, ord, name, value, status FROM {_TASK_SCOPES}"

TASK_UPSTREAMS = f"""
    SELECT task_id, actual.object, usual.path IS NOT NULL AS by_default
    FROM {referenced_objects_sql(expanded_refs_sql(refs_sql(_TASK_SCRIPTS), _TASK_SCOPES))} actual
    JOIN workflow_tasks ON task_id = actual.path
    LEFT JOIN {READS} usual ON usual.path = script_path AND usual.object = actual.object"""

_TASK_TARGETS = f"(SELECT task_id, workflow_id, path, target FROM workflow_tasks JOIN {TARGETS} ON path = script_path)"

TASK_DEPENDENCIES = f"""(
    WITH runs AS {_TASK_TARGETS}
    SELECT builder.task_id AS src, reader.task_id AS dst, reader.workflow_id, object
    FROM runs reader JOIN {READS} USING (path)
    JOIN runs builder ON builder.workflow_id = reader.workflow_id AND builder.target = object
    WHERE object IS DISTINCT FROM reader.target)"""

MISSING_TASK_LINKS = (
    f"FROM {TASK_DEPENDENCIES} ANTI JOIN {REACHABILITY} USING (src, dst)"
)

UNNEEDED_TASK_LINKS = f"""
    WITH runs AS {_TASK_TARGETS}, lineage AS {TABLE_GRAPH}
    SELECT link.src, link.dst, s.target AS src_target, d.target AS dst_target
    FROM {EDGES} link JOIN runs s ON s.task_id = link.src JOIN runs d ON d.task_id = link.dst
    ANTI JOIN {transitive_closure_sql("lineage")} flow ON flow.src = s.target AND flow.dst = d.target
    WHERE s.target <> d.target"""

_SCRIPT_LISTS = "(SELECT DISTINCT workflow_id, script_path AS path FROM workflow_tasks WHERE script_path IS NOT NULL)"
_LISTED_EDGES = f"""(
    SELECT DISTINCT workflow_id, workflow_id || ':' || d.src AS src, workflow_id || ':' || d.dst AS dst,
           d.src AS object, d.dst AS target
    FROM {_SCRIPT_LISTS} JOIN {DEPENDENCY_TABLE} d USING (path) WHERE d.src <> d.dst)"""
LISTED_EDGE_STATES = edge_states_sql(_LISTED_EDGES)

LIST_VALIDATION_RESULTS = f"""(
    WITH defects AS (
        SELECT workflow_id, count(*) AS listed,
               count(*) FILTER (path NOT IN (SELECT path FROM scripts WHERE source IS NOT NULL)) AS missing,
               count(*) FILTER (path IN (SELECT path FROM {VARIABLE_ERRORS})) AS bad_variables,
               count(*) FILTER (path IN (SELECT path FROM {DEPENDENCY_TABLE} WHERE dst IS NULL)) AS untargeted
        FROM {_SCRIPT_LISTS} GROUP BY workflow_id),
    graphs AS (
        SELECT workflow_id, count(DISTINCT node) AS nodes, count(*) // 2 AS edges, bool_or(state = 'cyclic') AS circles
        FROM (SELECT *, unnest([src, dst]) AS node FROM {LISTED_EDGE_STATES}) GROUP BY workflow_id)
    SELECT defects.*, coalesce(nodes, 0) AS node_count, coalesce(edges, 0) AS edge_count,
           coalesce(circles, false) AS cyclic, missing + bad_variables + untargeted = 0 AND NOT cyclic AS accepted
    FROM defects LEFT JOIN graphs USING (workflow_id))"""

TASK_EDGES = f"""(
    SELECT src, dst, s.workflow_id, d.workflow_id AS dst_workflow_id,
           greatest(s.duration_s, 0) AS src_duration, greatest(d.duration_s, 0) AS dst_duration
    FROM {EDGES} JOIN workflow_tasks s ON s.task_id = src JOIN workflow_tasks d ON d.task_id = dst)"""
_INTRA_WORKFLOW_EDGES = f"(FROM {TASK_EDGES} WHERE workflow_id = dst_workflow_id)"

WORKFLOW_SUMMARY = f"""
    WITH inside AS {_INTRA_WORKFLOW_EDGES},
    links AS (
        SELECT workflow_id, count(*) AS edges, count(*) FILTER (state = 'redundant') AS dropped,
               bool_or(state = 'cyclic') AS circles
        FROM {edge_states_sql("inside")} GROUP BY workflow_id),
    waves AS (
        SELECT workflow_id, count(*) AS width
        FROM workflow_tasks LEFT JOIN {arrivals_sql("inside")} ON node = task_id
        GROUP BY workflow_id, coalesce(length, 0))
    SELECT workflow_id, sum(width)::BIGINT AS task_count, coalesce(edges, 0) AS edge_count,
           coalesce(dropped, 0) AS dropped_count, coalesce(circles, false) AS cyclic,
           if(circles, NULL, count(*)) AS wave_count, if(circles, NULL, max(width)) AS max_width
    FROM waves LEFT JOIN links USING (workflow_id) GROUP BY workflow_id, edges, dropped, circles"""

CRITICAL_PATH = f"""
    WITH inside AS {_INTRA_WORKFLOW_EDGES},
    mirrored AS (SELECT dst AS src, src AS dst, dst_duration FROM inside),
    times AS (
        SELECT task_id, workflow_id, if(ahead.node IS NULL, 0, ahead.length) AS earliest_start_s,
               earliest_start_s + greatest(duration_s, 0) AS earliest_finish_s, coalesce(behind.length, 0) AS rest
        FROM workflow_tasks LEFT JOIN {arrivals_sql("inside", "src_duration")} ahead ON ahead.node = task_id
        LEFT JOIN {arrivals_sql("mirrored", "dst_duration")} behind ON behind.node = task_id)
    SELECT * EXCLUDE rest, max(earliest_finish_s) OVER workflow - earliest_finish_s - rest AS slack_s,
           slack_s = 0 AS critical
    FROM times WINDOW workflow AS (PARTITION BY workflow_id)
    QUALIFY bool_and(earliest_start_s IS NOT NULL) OVER workflow"""

WORKFLOW_DEPENDENCIES = f"""
    WITH lifted AS (
        SELECT workflow_id AS src, dst_workflow_id AS dst, count(*) AS edge_count
        FROM {TASK_EDGES} WHERE workflow_id <> dst_workflow_id GROUP BY 1, 2)
    SELECT src AS src_workflow_id, dst AS dst_workflow_id, edge_count, state FROM {edge_states_sql("lifted")}"""

UNLISTED_UPSTREAM_SCRIPTS = f"""
    WITH targets AS {TARGETS}, lists AS {_SCRIPT_LISTS},
    precedes AS (
        SELECT DISTINCT builder.path AS src, reader.path AS dst
        FROM targets reader JOIN {READS} USING (path) JOIN targets builder ON builder.target = object
        WHERE object IS DISTINCT FROM reader.target),
    needed AS (
        SELECT workflow_id, src AS path, min(hops) AS hops
        FROM {transitive_closure_sql("precedes")} JOIN lists ON lists.path = dst GROUP BY 1, 2)
    SELECT workflow_id, path, target, hops, path IN (SELECT path FROM lists) AS scheduled
    FROM needed JOIN targets USING (path) ANTI JOIN lists USING (workflow_id, path)"""


def _run_times_sql(edges: str) -> str:
    """Return SQL for ``(workflow_id, edges, seconds)``: each workflow's edge count and critical path duration."""
    return f"""(
        SELECT workflow_id, coalesce(sum(leaving), 0)::BIGINT AS edges,
               if(bool_or(node IS NOT NULL AND length IS NULL), NULL, max(coalesce(length, 0) + duration)) AS seconds
        FROM timed LEFT JOIN {arrivals_sql(edges, "src_duration")} ON node = task_id
        LEFT JOIN (SELECT src, count(*) AS leaving FROM {edges} GROUP BY src) ON src = task_id GROUP BY workflow_id)"""


WORKFLOW_SPEEDUP = f"""
    WITH timed AS (
        SELECT task_id, workflow_id, greatest(duration_s, 0) AS duration, path IS NOT NULL AS scripted
        FROM workflow_tasks LEFT JOIN scripts ON path = script_path),
    as_declared AS (SELECT src, dst, src_duration FROM {_INTRA_WORKFLOW_EDGES}),
    as_proposed AS (
        SELECT src, dst, duration AS src_duration
        FROM {edge_states_sql(TASK_DEPENDENCIES)} JOIN timed ON task_id = src WHERE state <> 'redundant'
        UNION ALL
        SELECT as_declared.* FROM as_declared JOIN timed s ON s.task_id = src JOIN timed d ON d.task_id = dst
        WHERE NOT (s.scripted AND d.scripted))
    SELECT workflow_id, old.edges AS declared_edges, new.edges AS proposed_edges, serial_s,
           old.seconds AS declared_s, new.seconds AS proposed_s, declared_s - proposed_s AS saved_s
    FROM (SELECT workflow_id, sum(duration)::BIGINT AS serial_s FROM timed GROUP BY 1 HAVING bool_or(scripted))
    JOIN {_run_times_sql("as_declared")} old USING (workflow_id)
    JOIN {_run_times_sql("as_proposed")} new USING (workflow_id)"""

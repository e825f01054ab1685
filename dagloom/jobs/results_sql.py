"""Reference DuckDB SQL for the results of this package's jobs, written against views of the input tables."""

from dagloom.plans.lineage_sql import (
    MERGED_SCRIPTS,
    LATEST_EXPORTS,
    READS,
    TABLE_GRAPH,
    TARGETS,
    VALID_EXPORTS,
    dependencies_sql,
    table_graph_sql,
    reads_sql,
    targets_sql,
)
from dagloom.plans.scripts_sql import script_variables_sql
from dagloom.plans.task_graph_sql import EDGES, arrivals_sql, nodes_sql, edge_states_sql
from dagloom.plans.workflows_sql import (
    LIST_VALIDATION_RESULTS,
    LISTED_EDGE_STATES,
    TASK_EDGES,
    TASK_DEPENDENCIES,
)

_EXPORTED_SCRIPTS = f"(FROM {LATEST_EXPORTS} WHERE NOT is_deleted)"

EXPORTED_EDGE_STATES = f"WITH exported AS {_EXPORTED_SCRIPTS} FROM {edge_states_sql(table_graph_sql('exported'))}"

EXPORTED_VARIABLES = f"""
    WITH exported AS {_EXPORTED_SCRIPTS}
    SELECT path, script_name, target,
           coalesce(list({{'name': name, 'value': value}} ORDER BY ord) FILTER (name IS NOT NULL), []) AS variables
    FROM {targets_sql("exported")} LEFT JOIN {script_variables_sql("exported")} USING (path) GROUP BY ALL"""

# Treat each export as a separate script by using its export_id as the path.
EXPORT_READS = f"""(
    WITH revision_texts AS (SELECT export_id AS path, source FROM {VALID_EXPORTS})
    SELECT path AS export_id, object FROM {reads_sql("revision_texts")})"""

DEPENDENCY_HISTORY = f"""
    WITH timeline AS (
        SELECT path, modified_at, max(export_id) AS export_id,
               row_number() OVER edits AS number, lead(modified_at) OVER edits AS replaced_at
        FROM {VALID_EXPORTS} GROUP BY path, modified_at WINDOW edits AS (PARTITION BY path ORDER BY modified_at))
    SELECT path, object, timezone('UTC', min(modified_at)) AS valid_from,
           timezone('UTC', last(replaced_at ORDER BY number)) AS valid_to, count(*) AS revisions
    FROM (SELECT *, number - row_number() OVER (PARTITION BY path, object ORDER BY number) AS run
          FROM timeline JOIN {EXPORT_READS} USING (export_id))
    GROUP BY path, object, run"""

RUN_ORDER = f"""
    WITH targets AS {TARGETS},
    precedes AS (
        SELECT DISTINCT builder.path AS src, reader.path AS dst
        FROM targets reader JOIN {READS} USING (path) JOIN targets builder ON builder.target = object
        WHERE object IS DISTINCT FROM reader.target)
    SELECT path, target, if(node IS NULL, 0, length)::INT AS wave
    FROM targets LEFT JOIN {arrivals_sql("precedes")} ON node = path"""

SUCCESSOR_LISTS = f"""
    WITH states AS {edge_states_sql(TABLE_GRAPH)}
    SELECT variant, node,
           coalesce(list(dst ORDER BY dst) FILTER (state <> if(variant = 'reduced', 'redundant', '')), []) AS successors
    FROM (SELECT node, unnest(['original', 'reduced']) AS variant FROM {nodes_sql("states")})
    LEFT JOIN states ON src = node GROUP BY ALL"""

SIMPLIFIED_TASK_LISTS = f"""
    SELECT task_id, task.workflow_id, task_key,
           coalesce(list(src ORDER BY src) FILTER (state <> 'redundant'), []) AS depends_on,
           coalesce(list(src ORDER BY src) FILTER (state = 'redundant'), []) AS dropped
    FROM workflow_tasks task LEFT JOIN {edge_states_sql(TASK_EDGES)} ON dst = task_id GROUP BY ALL"""

DERIVED_TASK_LINKS = f"""
    SELECT src, dst, workflow_id, state = 'cyclic' AS on_cycle, listed.src IS NOT NULL AS declared
    FROM {edge_states_sql(TASK_DEPENDENCIES)} LEFT JOIN {EDGES} listed USING (src, dst) WHERE state <> 'redundant'"""

ACCEPTED_WORKFLOW_EDGES = f"""
    SELECT workflow_id, object AS src, target AS dst
    FROM {LISTED_EDGE_STATES} JOIN {LIST_VALIDATION_RESULTS} USING (workflow_id) WHERE accepted AND state = 'kept'"""

MERGED_DEPENDENCIES = (
    f"WITH merged AS {MERGED_SCRIPTS} FROM {dependencies_sql('merged')}"
)

LAST_DAY_STATE_CHANGES = f"""
    WITH earlier AS (
        SELECT DISTINCT src, dst FROM task_links
        WHERE src <> dst AND listed_at <= (SELECT max(listed_at) - INTERVAL 24 HOUR FROM task_links))
    SELECT src, dst, coalesce(old.state, 'absent') AS old_state, new.state AS new_state
    FROM {edge_states_sql(EDGES)} new LEFT JOIN {edge_states_sql("earlier")} old USING (src, dst) WHERE old_state <> new_state"""

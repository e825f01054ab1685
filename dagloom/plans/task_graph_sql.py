"""DuckDB SQL reference implementations of the queries in ``dagloom.plans.task_graph``.

Each SQL builder takes the name of a ``(src, dst)`` relation.
"""


def nodes_sql(edges: str) -> str:
    """Build SQL for the distinct edge endpoints as ``(node)``."""
    return f"(SELECT DISTINCT unnest([src, dst]) AS node FROM {edges})"


def transitive_closure_sql(edges: str) -> str:
    """Build SQL for every reachable pair and its shortest distance as ``(src, dst, hops)``."""
    return f"""(
        WITH RECURSIVE reached(src, dst, hops) USING KEY (src, dst) AS (
            SELECT src, dst, 1 FROM {edges}
            UNION ALL
            SELECT DISTINCT r.src, e.dst, r.hops + 1
            FROM reached r JOIN {edges} e ON e.src = r.dst
            ANTI JOIN recurring.reached known ON known.src = r.src AND known.dst = e.dst)
        FROM reached)"""


def edge_states_sql(edges: str) -> str:
    """Build SQL that classifies each edge's ``state`` as cyclic, redundant or kept."""
    return f"""(
        WITH judged AS (FROM {edges}),
        acyclic AS (FROM judged e ANTI JOIN {transitive_closure_sql("judged")} back ON back.src = e.dst AND back.dst = e.src),
        indirect AS (SELECT DISTINCT e.src, p.dst FROM acyclic e JOIN {transitive_closure_sql("acyclic")} p ON p.src = e.dst)
        SELECT *, 'cyclic' AS state FROM judged ANTI JOIN acyclic USING (src, dst)
        UNION ALL SELECT *, 'redundant' FROM acyclic SEMI JOIN indirect USING (src, dst)
        UNION ALL SELECT *, 'kept' FROM acyclic ANTI JOIN indirect USING (src, dst))"""


def transitive_reduction_sql(edges: str) -> str:
    """Build SQL for the non-redundant edges as ``(src, dst, on_cycle)``."""
    return f"(SELECT src, dst, state = 'cyclic' AS on_cycle FROM {edge_states_sql(edges)} WHERE state <> 'redundant')"


def arrivals_sql(edges: str, weight: str = "1") -> str:
    """Build SQL for the longest weighted path to each node as ``(node, length)``.

    The length is null for nodes on or downstream of a cycle.
    """
    return f"""(
        WITH RECURSIVE paths AS {transitive_closure_sql(edges)},
        blocked AS (SELECT after.dst AS node FROM paths circle JOIN paths after USING (src) WHERE circle.dst = src),
        walks(node, length) AS (
            SELECT node, 0::BIGINT FROM {nodes_sql(edges)} ANTI JOIN blocked USING (node)
            UNION
            SELECT dst, length + {weight} FROM walks JOIN {edges} ON src = node WHERE dst NOT IN (FROM blocked))
        SELECT node, max(length) AS length FROM {nodes_sql(edges)} LEFT JOIN walks USING (node) GROUP BY node)"""


LINKS_WITHOUT_SELF_LOOPS = """
    SELECT src, dst, timezone('UTC', listed_at) AS listed_at FROM task_links WHERE (src = dst) IS NOT true"""

EDGES = "(SELECT DISTINCT src, dst FROM task_links WHERE src <> dst)"
NODES = nodes_sql(EDGES)
GRAPH_SIZE = f"SELECT (SELECT count(*) FROM {NODES}) AS node_count, (SELECT count(*) FROM {EDGES}) AS edge_count"

CONNECTION_COUNTS = f"""
    SELECT node, count(dst) AS connections, node || ' # of connections: ' || connections AS label
    FROM {NODES} LEFT JOIN {EDGES} ON src = node GROUP BY node"""

EDGE_ENDPOINTS = f"""
    SELECT src, dst, s.x AS src_x, s.y AS src_y, s.category AS src_category,
           d.x AS dst_x, d.y AS dst_y, d.category AS dst_category
    FROM {EDGES} LEFT JOIN node_attrs s ON s.node = src LEFT JOIN node_attrs d ON d.node = dst"""

REACHABILITY = transitive_closure_sql(EDGES)
CYCLE_NODES = f"SELECT src AS node FROM {REACHABILITY} WHERE src = dst"

CYCLE_GROUPS = f"""(
    WITH paths AS {REACHABILITY}
    SELECT there.src AS node, min(there.dst) AS group_id, count(*) AS group_size
    FROM paths there JOIN paths back ON back.src = there.dst AND back.dst = there.src GROUP BY ALL)"""

TRANSITIVE_REDUCTION = transitive_reduction_sql(EDGES)

NODE_DEGREES = f"""
    SELECT node, count(*) FILTER (node = dst) AS in_degree, count(*) FILTER (node = src) AS out_degree,
           count(*) AS degree
    FROM (SELECT *, unnest([src, dst]) AS node FROM {TRANSITIVE_REDUCTION}) GROUP BY node"""

REDUNDANT_EDGES = f"""
    WITH RECURSIVE states AS {edge_states_sql(EDGES)},
    kept AS (FROM states WHERE state = 'kept'),
    distances AS {transitive_closure_sql("kept")},
    next_hops AS (
        SELECT whole.src AS here, whole.dst, min(step.dst) AS next
        FROM distances whole JOIN kept step USING (src)
        LEFT JOIN distances rest ON rest.src = step.dst AND rest.dst = whole.dst
        WHERE step.dst = whole.dst OR rest.hops = whole.hops - 1 GROUP BY ALL),
    walks(src, dst, detour) AS (
        SELECT src, dst, [src] FROM states WHERE state = 'redundant'
        UNION ALL
        SELECT src, w.dst, list_append(detour, next)
        FROM walks w JOIN next_hops n ON n.dst = w.dst AND here = detour[-1])
    SELECT src, dst, (len(detour) - 1)::INT AS hops, detour FROM walks WHERE detour[-1] = dst"""

CONDENSED_REDUCTION = f"""
    WITH units AS {CYCLE_GROUPS},
    unit_links AS (
        SELECT coalesce(s.group_id, e.src) AS src, coalesce(d.group_id, e.dst) AS dst, count(*) AS edge_count
        FROM {EDGES} e LEFT JOIN units s ON s.node = e.src LEFT JOIN units d ON d.node = e.dst
        WHERE coalesce(s.group_id <> d.group_id, true) GROUP BY 1, 2)
    SELECT src AS src_unit, dst AS dst_unit, edge_count FROM {edge_states_sql("unit_links")} WHERE state = 'kept'"""

EXECUTION_WAVES = f"SELECT node, length::INT AS wave FROM {arrivals_sql(EDGES)}"

INDEPENDENT_GROUPS = f"""
    WITH RECURSIVE sides AS (FROM {EDGES} UNION SELECT dst, src FROM {EDGES}),
    smallest(node, group_id) USING KEY (node) AS (
        SELECT node, node FROM (FROM {NODES} UNION SELECT task_id FROM workflow_tasks)
        UNION ALL
        SELECT dst, min(news.group_id)
        FROM smallest news JOIN sides ON src = news.node JOIN recurring.smallest known ON known.node = dst
        WHERE news.group_id < known.group_id GROUP BY dst)
    SELECT node, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest"""

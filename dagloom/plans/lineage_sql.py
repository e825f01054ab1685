"""DuckDB SQL reference implementations of the queries in ``dagloom.plans.lineage``.

The ``scripts`` argument of each SQL builder is the name of a ``(path, source)`` relation.
"""

from dagloom.plans.scripts_sql import (
    CLEAN_BLOCK_REFS,
    DECODED_EXPORTS,
    EXPANDED_REFS,
    expanded_refs_sql,
    refs_sql,
    script_variables_sql,
)
from dagloom.plans.task_graph_sql import (
    arrivals_sql,
    transitive_closure_sql,
    transitive_reduction_sql,
    edge_states_sql,
)

CATALOG_NAMES = """(
    SELECT table_catalog, table_schema, table_name, concat_ws('.', table_catalog, table_schema, table_name) AS object
    FROM catalog_tables)"""

_IS_TABLE = f"token IN (SELECT object FROM {CATALOG_NAMES})"
_IS_FILE = "(contains(token, 'parquet.') OR contains(token, 'delta.'))"


def targets_sql(scripts: str) -> str:
    """Build SQL for each script's target table as ``(path, script_name, target)``, one row per path."""
    return f"""(
        SELECT path, split_part(path, '/', -1) AS script_name, arg_min(table_prefix, priority) || script_name AS target
        FROM {scripts} LEFT JOIN naming_rules ON contains(path, path_fragment) GROUP BY path)"""


def referenced_objects_sql(expanded_refs: str) -> str:
    """Build SQL for the distinct tables and file sources in ``expanded_refs`` as ``(path, object)``."""
    return f"(SELECT DISTINCT path, token AS object FROM {expanded_refs} WHERE {_IS_TABLE} OR {_IS_FILE})"


def reads_sql(scripts: str, refs: str | None = None) -> str:
    """Build SQL for the objects each script reads as ``(path, object)``.

    If given, ``refs`` overrides the default reference extraction.
    """
    return referenced_objects_sql(
        expanded_refs_sql(refs or refs_sql(scripts), script_variables_sql(scripts))
    )


def upstreams_sql(scripts: str) -> str:
    """Build SQL for each script's upstream objects as ``(path, pos, object, object_kind)``.

    Deduplicated tables come first, followed by file sources, which keep their duplicates.
    """
    return f"""(
        WITH tokens AS {expanded_refs_sql(refs_sql(scripts), script_variables_sql(scripts))},
        places AS (
            SELECT object, row_number() OVER (ORDER BY table_catalog NULLS FIRST, table_schema, table_name) AS place
            FROM {CATALOG_NAMES})
        SELECT path, row_number() OVER (PARTITION BY path ORDER BY object_kind DESC, place, kind, object)::INT AS pos,
               object, object_kind
        FROM (SELECT path, object, 'table' AS object_kind, min(place) AS place, '' AS kind
              FROM tokens JOIN places ON object = token GROUP BY path, object
              UNION ALL
              SELECT path, token, 'path', block_no, kind FROM tokens WHERE {_IS_FILE}))"""


def dependencies_sql(scripts: str) -> str:
    """Build SQL that joins each script's upstream objects to its target as ``(path, src, dst)``."""
    return f"""(
        SELECT path, object AS src, target AS dst
        FROM {upstreams_sql(scripts)} JOIN {targets_sql(scripts)} USING (path))"""


def table_graph_sql(scripts: str, refs: str | None = None) -> str:
    """Build SQL for the distinct ``(src, dst)`` edges of the table graph, excluding self-loops."""
    return f"""(
        SELECT DISTINCT object AS src, target AS dst
        FROM {reads_sql(scripts, refs)} JOIN {targets_sql(scripts)} USING (path) WHERE object <> target)"""


TARGETS = targets_sql("scripts")

RULE_COVERAGE = """
    SELECT priority, path_fragment, count(path) AS matched, count(path) FILTER (priority = winner) AS won
    FROM (SELECT *, min(priority) OVER (PARTITION BY path) AS winner
          FROM naming_rules LEFT JOIN scripts ON contains(path, path_fragment))
    GROUP BY ALL"""

TARGET_PROBLEMS = f"""
    WITH targets AS {TARGETS}
    SELECT path, 'no_rule' AS problem, target FROM targets WHERE target IS NULL
    UNION ALL
    SELECT path, 'not_in_catalog', target FROM targets ANTI JOIN {CATALOG_NAMES} ON object = target
    WHERE target IS NOT NULL
    UNION ALL
    SELECT path, 'shared_target', target FROM targets QUALIFY count(target) OVER (PARTITION BY target) > 1"""

KNOWN_TABLES = f"SELECT DISTINCT path, token AS object, 'table' AS object_kind FROM {EXPANDED_REFS} WHERE {_IS_TABLE}"
PATH_SOURCES = f"(SELECT path, token AS object, 'path' AS object_kind FROM {EXPANDED_REFS} WHERE {_IS_FILE})"
UPSTREAM_OBJECTS = upstreams_sql("scripts")
READS = reads_sql("scripts")

NEAR_MISS_REFS = f"""
    SELECT path, token, object, min(matched_on) AS matched_on
    FROM (SELECT *, lower(rtrim(replace(token, '`', ''), '),''"')) AS spelling
          FROM {EXPANDED_REFS} WHERE NOT {_IS_TABLE})
    JOIN (SELECT object, lower(unnest([object, table_schema || '.' || table_name])) AS spelling,
                 unnest(['full', 'short']) AS matched_on
          FROM {CATALOG_NAMES}) USING (spelling)
    GROUP BY ALL"""

COMMENT_ONLY_READS = rf"""
    WITH stripped AS (
        SELECT path, array_to_string([
            if(regexp_matches(line, '^[ \t]*(--|# MAGIC --)')
               OR regexp_matches(line, '^[ \t]*#') AND NOT regexp_matches(line, '^[ \t]*# (MAGIC|COMMAND)'), '', line)
            FOR line IN string_split(source, chr(10))], chr(10)) AS source
        FROM scripts)
    FROM {READS} EXCEPT FROM {reads_sql("stripped")}"""

PATH_SOURCE_TABLES = rf"""
    SELECT path, object, location, first(name ORDER BY length(folder) DESC, name) AS stored_table
    FROM (SELECT DISTINCT path, object, rtrim(split_part(object, '`', 2), '/') AS location
          FROM {PATH_SOURCES} WHERE regexp_full_match(object, '(parquet|delta)\.`[^`]+`'))
    LEFT JOIN (SELECT concat_ws('.', table_catalog, table_schema, table_name) AS name,
                      rtrim(storage_path, '/') AS folder
               FROM catalog_tables WHERE folder <> '') ON starts_with(location || '/', folder || '/')
    GROUP BY ALL"""

DEPENDENCY_TABLE = dependencies_sql("scripts")

CATALOG_USAGE = f"""
    WITH targets AS {TARGETS},
    inputs AS (FROM {READS} JOIN targets USING (path) WHERE object IS DISTINCT FROM target)
    SELECT *, CASE WHEN builders > 0 AND readers > 0 THEN 'intermediate' WHEN readers > 0 THEN 'source'
                   WHEN builders > 0 THEN 'final' ELSE 'unused' END AS role
    FROM (SELECT DISTINCT object,
                 (SELECT count(*) FROM targets WHERE target = listed.object) AS builders,
                 (SELECT count(*) FROM inputs WHERE inputs.object = listed.object) AS readers
          FROM {CATALOG_NAMES} listed)"""

TABLE_GRAPH = table_graph_sql("scripts")
MINIMAL_DEPENDENCIES = transitive_reduction_sql(TABLE_GRAPH)

CLEAN_MINIMAL_DEPENDENCIES = f"""
    SELECT src, dst, on_cycle, ordinary.src IS NULL AS only_clean
    FROM {transitive_reduction_sql(table_graph_sql("scripts", CLEAN_BLOCK_REFS))} LEFT JOIN {TABLE_GRAPH} ordinary USING (src, dst)"""

SCHEMA_DEPENDENCIES = rf"""
    WITH schemas AS (SELECT DISTINCT object, regexp_replace(object, '\.[^.]*$', '') AS name FROM {CATALOG_NAMES})
    SELECT coalesce(s.name, '(other)') AS src_group, coalesce(d.name, '(other)') AS dst_group,
           count(*) AS edge_count, count(*) FILTER (state = 'redundant') AS dropped_count
    FROM {edge_states_sql(TABLE_GRAPH)} LEFT JOIN schemas s ON s.object = src LEFT JOIN schemas d ON d.object = dst
    GROUP BY ALL"""

ROOT_SOURCES = f"""
    WITH lineage AS {TABLE_GRAPH}
    SELECT dst AS node, src AS root, hops FROM {transitive_closure_sql("lineage")} WHERE src NOT IN (SELECT dst FROM lineage)"""

MOST_DEPENDED_OBJECTS = f"""
    WITH lineage AS {TABLE_GRAPH}
    SELECT row_number() OVER (ORDER BY count(*) DESC, src)::INT AS pos, src AS object,
           count(*) FILTER (hops = 1) AS direct_count, count(*) AS downstream_count
    FROM {transitive_closure_sql("lineage")} WHERE src <> dst GROUP BY src QUALIFY pos <= 100"""

VALID_EXPORTS = f"""(
    FROM {DECODED_EXPORTS} JOIN (SELECT DISTINCT export_id, modified_at FROM script_exports) USING (export_id)
    WHERE error IS NULL)"""

LATEST_EXPORTS = f"""(
    FROM {VALID_EXPORTS}
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, export_id DESC) = 1)"""

MERGED_SCRIPTS = f"""(
    SELECT path, if(export_id IS NULL, old.source, new.source) AS source, export_id,
           CASE WHEN old.path IS NULL THEN 'inserted' WHEN export_id IS NULL THEN 'untouched'
                ELSE 'updated' END AS action
    FROM scripts old FULL JOIN {LATEST_EXPORTS} new USING (path) WHERE is_deleted IS NOT true)"""

DEPENDENCY_DRIFT = f"""(
    WITH merged AS {MERGED_SCRIPTS},
    drift AS (
        SELECT path, object, min(change) AS change
        FROM (SELECT *, 'removed' AS change FROM {READS} UNION ALL SELECT *, 'added' FROM {reads_sql("merged")})
        GROUP BY ALL HAVING count(*) = 1)
    SELECT path, object, target, change FROM drift JOIN {targets_sql("drift")} USING (path))"""

CHANGE_IMPACT = f"""
    WITH edited AS {MERGED_SCRIPTS},
    lineage AS {table_graph_sql("edited")},
    changed AS (SELECT DISTINCT target AS src FROM {DEPENDENCY_DRIFT} WHERE target IS NOT NULL),
    affected AS (
        SELECT dst AS node, min(hops) AS hops
        FROM (SELECT dst, hops FROM {transitive_closure_sql("lineage")} JOIN changed USING (src) UNION SELECT src, 0 FROM changed)
        GROUP BY dst),
    rebuilt AS (FROM lineage SEMI JOIN affected ON node = src)
    SELECT node, hops, if(waves.node IS NULL, 0, length)::INT AS wave
    FROM affected LEFT JOIN {arrivals_sql("rebuilt")} waves USING (node)"""

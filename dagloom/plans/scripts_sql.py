"""DuckDB SQL reference implementations of the queries in ``dagloom.plans.scripts``.

The statements run over views of the input tables and serve as both specification and test oracle. The ``scripts``
argument is the name or SQL text of a ``(path, source)`` relation, so the same rules apply to any set of scripts.
"""

_SPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_WORD_CHARS = r"\p{L}\p{N}_"

_WIDGET_PATTERN = rf'(?i)dbutils\.widgets\.text\("([^"]+)",[{_SPACE_CHARS}]*"([^"]+)"\)'
_CONF_PATTERN = (
    rf"""(?i)spark\.conf\.set\("([^"]*var[^"]*)",[{_SPACE_CHARS}]*f''([^'']*)''"""
)
_ASSIGNMENT_PATTERN = rf"([{_WORD_CHARS}]+)[{_SPACE_CHARS}]*=[{_SPACE_CHARS}]*([^;\n]+)"
_PLACEHOLDER_PATTERN = r"\{([^}]*)\}"
_TOKEN_PATTERN = rf"[{_SPACE_CHARS}]+([^{_SPACE_CHARS};]+)"
_TABLE_CALL_PATTERN = rf"""(?i)spark\.table[{_SPACE_CHARS}]*\([{_SPACE_CHARS}]*f?[''"]([^''"]+)[''"][{_SPACE_CHARS}]*\)"""
_READ_PATTERNS = {
    "from": f"(?i)FROM{_TOKEN_PATTERN}",
    "join": f"(?i)JOIN{_TOKEN_PATTERN}",
    "table_call": _TABLE_CALL_PATTERN,
}
_IMPORT_LINE_PATTERN = rf"^[ \t]*FROM[{_SPACE_CHARS}]+[^{_SPACE_CHARS};]+[ \t]+(?-i:import)(?:$|[^{_WORD_CHARS}])"


def _param_matches_sql(scripts: str, pattern: str, kind: str) -> str:
    return f"""(
        SELECT path, (generate_subscripts(names, 1) - 1)::INT AS ord, '{kind}' AS kind,
               unnest(names) AS name, unnest(texts) AS value
        FROM (SELECT path, regexp_extract_all(source, '{pattern}', 1) AS names,
                     regexp_extract_all(source, '{pattern}', 2) AS texts FROM {scripts}))"""


def declarations_sql(scripts: str) -> str:
    """Build SQL for declared parameters as ``(path, ord, kind, name, value)``: widgets, then session variables."""
    return f"""(
        SELECT path, (row_number() OVER (PARTITION BY path ORDER BY kind DESC, ord) - 1)::INT AS ord, kind, name, value
        FROM ({_param_matches_sql(scripts, _WIDGET_PATTERN, "widget")} UNION ALL {_param_matches_sql(scripts, _CONF_PATTERN, "conf")}))"""


def assignments_sql(scripts: str) -> str:
    """Build SQL for each variable's first assignment as ``(path, ord, kind, name, value)``, with quotes stripped."""
    return f"""(
        SELECT path, (row_number() OVER (PARTITION BY path ORDER BY min(ord)) - 1)::INT AS ord, kind, name,
               arg_min(value, ord).regexp_replace('[{_SPACE_CHARS}]+$', '')
                   .regexp_replace('^f?[''"]', '').regexp_replace('[''"]$', '') AS value
        FROM {_param_matches_sql(scripts, _ASSIGNMENT_PATTERN, "assignment")} GROUP BY path, kind, name)"""


def required_variables_sql(declarations: str, assignments: str) -> str:
    """Build SQL for each script's required variables as ``(path, ord, kind, name, value)``.

    Includes the last declaration of each name and the assignments that declarations reference transitively.
    """
    return f"""(
        WITH RECURSIVE declared AS {declarations},
        spare AS (FROM {assignments} ANTI JOIN declared USING (path, name)),
        mentioned(path, name) AS (
            SELECT path, unnest(regexp_extract_all(value, '{_PLACEHOLDER_PATTERN}', 1)) FROM declared
            UNION
            SELECT path, unnest(regexp_extract_all(value, '{_PLACEHOLDER_PATTERN}', 1))
            FROM mentioned JOIN spare USING (path, name))
        SELECT path, (row_number() OVER (PARTITION BY path ORDER BY late, place) - 1)::INT AS ord, kind, name, value
        FROM (SELECT path, name, arg_max(kind, ord) AS kind, arg_max(value, ord) AS value,
                     false AS late, min(ord) AS place
              FROM declared GROUP BY path, name
              UNION ALL
              SELECT path, name, kind, value, true, ord FROM spare SEMI JOIN mentioned USING (path, name)))"""


def resolved_variables_sql(required_variables: str) -> str:
    """Build SQL that recursively expands each variable's placeholders as ``(path, ord, name, value, status)``."""
    return rf"""(
        WITH RECURSIVE needed AS {required_variables},
        cut AS (
            SELECT path, name, generate_subscripts(parts, 1) AS pos, unnest(parts) AS piece
            FROM (SELECT *, regexp_extract_all(value, '\{{[^}}]*\}}?|[^{{]+') AS parts FROM needed)),
        pieces AS (
            SELECT cut.*, named.name AS ref
            FROM cut LEFT JOIN needed named ON named.path = cut.path AND piece = '{{' || named.name || '}}'),
        depends(path, name, ref) AS (
            SELECT path, name, ref FROM pieces
            UNION
            SELECT d.path, d.name, p.ref FROM depends d JOIN pieces p ON (p.path, p.name) = (d.path, d.ref)),
        circular AS (
            SELECT DISTINCT d.path, d.name, true AS circles
            FROM depends d JOIN depends c ON c.path = d.path AND c.name = d.ref AND c.ref = d.ref),
        unfolded(path, name, place, piece, ref) AS (
            SELECT path, name, [pos], piece, ref FROM pieces ANTI JOIN circular USING (path, name)
            UNION ALL
            SELECT u.path, u.name, list_append(place, p.pos), p.piece, p.ref
            FROM unfolded u JOIN pieces p ON p.path = u.path AND p.name = u.ref),
        texts AS (
            SELECT path, name, string_agg(piece, '' ORDER BY place) AS text, bool_or(piece LIKE '{{%}}') AS unknown
            FROM unfolded WHERE ref IS NULL GROUP BY ALL)
        SELECT path, ord, name, CASE WHEN circles IS NULL THEN coalesce(text, '') END AS value,
               CASE WHEN circles THEN 'circular' WHEN unknown THEN 'unresolved' ELSE 'ok' END AS status
        FROM needed LEFT JOIN circular USING (path, name) LEFT JOIN texts USING (path, name))"""


def script_variables_sql(scripts: str) -> str:
    """Build SQL that resolves each script's variables using its default parameter values."""
    return resolved_variables_sql(
        required_variables_sql(declarations_sql(scripts), assignments_sql(scripts))
    )


def _blocks_sql(scripts: str) -> str:
    return rf"""(
        SELECT path, (generate_subscripts(parts, 1) - 1)::INT AS block_no, unnest(parts) AS text
        FROM (SELECT path, regexp_split_to_array(source, '# COMMAND -{{10}}|\n--') AS parts FROM {scripts}))"""


def _tokens_sql(scripts: str, kind: str) -> str:
    return f"""(
        SELECT path, block_no, '{kind}' AS kind, unnest(regexp_extract_all(text, '{_READ_PATTERNS[kind]}', 1)) AS token
        FROM {_blocks_sql(scripts)})"""


def _clean_tokens_sql(kind: str, keyword_pattern: str) -> str:
    """Build SQL that extracts the token after each whole-word keyword match.

    DuckDB regexes lack lookbehind, so all other words are consumed whole to stop a keyword from matching mid-word.
    """
    return f"""(
        SELECT path, block_no, '{kind}' AS kind, rtrim(found, '),''"') AS token
        FROM (SELECT *, unnest(regexp_extract_all(text, '(?im){keyword_pattern}{_TOKEN_PATTERN}|[{_WORD_CHARS}]+', 1)) AS found
              FROM {_blocks_sql("scripts")})
        WHERE token <> '')"""


def refs_sql(scripts: str) -> str:
    """Build SQL for the distinct candidate references as ``(path, block_no, kind, token)``."""
    return f"({' UNION '.join(_tokens_sql(scripts, kind) for kind in _READ_PATTERNS)})"


def expanded_refs_sql(refs: str, variables: str, sql_style: bool = True) -> str:
    """Build SQL for the expanded references as ``(path, block_no, kind, raw_token, token)``.

    Variable substitutions are applied sequentially.
    """
    return f"""(
        WITH edits AS (
            SELECT path, list([sought, value] ORDER BY turn = 3, ord, turn) AS edits
            FROM (SELECT *, unnest([1, 2, 3]) AS turn, unnest(['${{', '{{', '${{var.']) || name || '}}' AS sought
                  FROM {variables})
            WHERE value IS NOT NULL AND (turn = 2 OR turn = 1 AND starts_with(name, 'var.') OR turn = 3 AND {sql_style})
            GROUP BY path)
        SELECT path, block_no, kind, token AS raw_token,
               list_reduce([[token]] || coalesce(edits, []),
                           lambda text, edit: [replace(text[1], edit[1], edit[2])])[1] AS token
        FROM {refs} LEFT JOIN edits USING (path))"""


DECODED_EXPORTS = r"""(
    SELECT export_id, path, is_deleted, source,
           CASE WHEN is_deleted THEN NULL WHEN payload IS NULL THEN 'missing'
                WHEN NOT padded THEN 'base64' WHEN source IS NULL THEN 'utf8' END AS error
    FROM (SELECT DISTINCT export_id, path, is_deleted, regexp_replace(content, '[ \t\r\n]', '', 'g') AS payload,
                 length(payload) % 4 = 0 AND regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}') AS padded,
                 CASE WHEN padded AND NOT is_deleted THEN try(decode(from_base64(payload))) END AS source
          FROM script_exports))"""

WIDGET_PARAMS = _param_matches_sql("scripts", _WIDGET_PATTERN, "widget")
CONF_PARAMS = _param_matches_sql("scripts", _CONF_PATTERN, "conf")
DECLARED_PARAMS = declarations_sql("scripts")
ASSIGNMENTS = assignments_sql("scripts")
PLACEHOLDER_REFS = f"""
    SELECT path, name, unnest(regexp_extract_all(value, '{_PLACEHOLDER_PATTERN}', 1)) AS ref FROM {DECLARED_PARAMS}"""
REQUIRED_VARIABLES = required_variables_sql(DECLARED_PARAMS, ASSIGNMENTS)
RESOLVED_VARIABLES = script_variables_sql("scripts")
VARIABLE_ERRORS = (
    f"(SELECT path, name, status FROM {RESOLVED_VARIABLES} WHERE status <> 'ok')"
)

BLOCKS = _blocks_sql("scripts")
FROM_REFS = _tokens_sql("scripts", "from")
JOIN_REFS = _tokens_sql("scripts", "join")
TABLE_CALL_REFS = _tokens_sql("scripts", "table_call")
BLOCK_REFS = refs_sql("scripts")
CLEAN_BLOCK_REFS = f"""(
    {_clean_tokens_sql("from", f"{_IMPORT_LINE_PATTERN}|FROM")} UNION {_clean_tokens_sql("join", "JOIN")} UNION {TABLE_CALL_REFS})"""

BRACE_EXPANDED_REFS = expanded_refs_sql(BLOCK_REFS, RESOLVED_VARIABLES, sql_style=False)
EXPANDED_REFS = expanded_refs_sql(BLOCK_REFS, RESOLVED_VARIABLES)
UNEXPANDED_REFS = f"""
    SELECT path, token, count(*) AS ref_count, min(block_no) AS first_block_no
    FROM {EXPANDED_REFS} WHERE token LIKE '%{{%}}%' GROUP BY ALL"""

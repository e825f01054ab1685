"""DuckDB reference implementations of the queries over views of the input tables, where expressible in SQL."""

from dagloom.llm.line_dedup import FRAME_RATIO, MAX_RATIO, MIN_PAGES

TEXTS_WITHOUT_BOILERPLATE = f"""
WITH page_lines AS (
    SELECT source, text, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT source, text, string_split(text, chr(10)) AS parts FROM documents)
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed FROM page_lines
), repeated AS (
    SELECT source, trimmed, pages, count(DISTINCT text) / pages > {FRAME_RATIO} AS is_frame
    FROM lines JOIN (SELECT source, count(DISTINCT text) AS pages FROM documents GROUP BY source) USING (source)
    WHERE trimmed <> ''
    GROUP BY source, trimmed, pages
    HAVING count(DISTINCT text) >= {MIN_PAGES} AND count(DISTINCT text) / pages > {MAX_RATIO}
), judged AS (
    SELECT source, trimmed, pages, is_frame,
           sum(CASE WHEN is_frame THEN 0 WHEN NOT is_frame THEN 1 ELSE -1 END * length(trimmed))
               OVER (PARTITION BY source, text) > 0 AND NOT is_frame AS is_copied
    FROM (SELECT DISTINCT source, text, trimmed FROM lines) LEFT JOIN repeated USING (source, trimmed)
), boilerplate AS (
    SELECT source, trimmed, true AS dropped, count(*) FILTER (NOT is_copied) + max(is_copied::int) AS n_pages
    FROM judged
    WHERE pages IS NOT NULL
    GROUP BY source, trimmed, pages
    HAVING n_pages >= {MIN_PAGES} AND n_pages / pages > {MAX_RATIO}
), cleaned AS (
    SELECT source, text, count(dropped) AS n_dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '') AS kept
    FROM lines LEFT JOIN boilerplate USING (source, trimmed)
    GROUP BY source, text
)
SELECT doc_id, source, coalesce(len(string_split(text, chr(10))), 0) AS n_lines,
       coalesce(n_dropped_lines, 0) AS n_dropped_lines, coalesce(kept, text) AS text
FROM documents LEFT JOIN cleaned USING (source, text)
"""

# The columns of ``quality_verdicts`` that do not depend on the fitted model.
QUALITY_BASE_COUNTS = r"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), phrases AS (
    SELECT doc, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc ORDER BY place)
), repeated AS (
    SELECT doc, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1
), covered AS (
    SELECT doc, count(DISTINCT place) AS n
    FROM (SELECT doc, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc)
"""

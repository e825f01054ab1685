"""Derive each script's target table from its path and prioritized naming rules."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from dagloom.operators.catalog import catalog_objects
from dagloom.operators.skew import skew_join

# Up to this many rules are inlined in the query plan as a literal. Larger rule sets are matched with a join.
MAX_INLINE_RULES = 1_000
# Number of leading characters of the path fragment used as the key of that join.
_ANCHOR_LENGTH = 8

_RULE_COLUMNS = ("priority", "path_fragment", "table_prefix")
_RULE_LIST_TYPE = (
    "array<struct<priority: bigint, path_fragment: string, table_prefix: string>>"
)


def assign_targets(scripts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``script_name`` and ``target`` to any DataFrame with a ``path`` column.

    The script name is the text after the last slash. A rule matches if its fragment occurs anywhere in
    the path. The target is the ``table_prefix`` of the matching rule with the lowest ``priority`` value
    followed by the script name, or null if no rule matches.
    """
    return with_matching_rules(scripts, rules).selectExpr(
        *scripts.columns,
        "substring_index(path, '/', -1) AS script_name",
        "concat(get(rules, 0).table_prefix, substring_index(path, '/', -1)) AS target",
    )


def with_target(scripts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add only the ``target`` column computed by ``assign_targets``."""
    return assign_targets(scripts, rules).drop("script_name")


def with_matching_rules(
    scripts: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add ``rules``, an array of the rules whose fragment occurs in ``path``, in priority order."""
    rules = rules.select(*_RULE_COLUMNS)
    collected_rules = rules.orderBy("priority").take(max_inline_rules + 1)
    if len(collected_rules) > max_inline_rules:
        return _match_rules_with_join(scripts, rules)
    inline_rules = from_json(
        lit(json.dumps([rule.asDict() for rule in collected_rules])), _RULE_LIST_TYPE
    )
    return scripts.withColumn(
        "rules",
        F.filter(
            inline_rules, lambda rule: col("path").contains(rule["path_fragment"])
        ),
    )


def rule_coverage(scripts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(priority, path_fragment, matched, won)`` for each rule.

    ``matched`` counts the scripts that the rule matches, and ``won`` those for which it is the first match.
    """
    scripts_with_rules = with_matching_rules(scripts.select("path"), rules)
    matches = scripts_with_rules.selectExpr(
        "posexplode(rules.priority) AS (place, priority)"
    )
    counts = matches.groupBy("priority").agg(
        expr("count(1) AS matched"), expr("count_if(place = 0) AS won")
    )
    return (
        rules.select("priority", "path_fragment")
        .join(counts, "priority", "left")
        .fillna(0, ["matched", "won"])
    )


def target_audit(targets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(path, problem, target)`` for scripts whose target is null, not in the catalog or not unique.

    The corresponding ``problem`` values are ``no_rule``, ``not_in_catalog`` and ``shared_target``.
    """
    producer_counts = targets.filter("target IS NOT NULL").groupBy("target").count()
    catalog_tables = catalog_objects(catalog).withColumnRenamed("object", "target")
    problems = producer_counts.join(catalog_tables, "target", "left").selectExpr(
        "target",
        "explode(array_compact(array(if(entry IS NULL, 'not_in_catalog', NULL), if(count > 1, 'shared_target', NULL))))"
        " AS problem",
    )
    unmatched_scripts = targets.filter("target IS NULL").selectExpr(
        "path", "'no_rule' AS problem", "target"
    )
    return unmatched_scripts.unionByName(
        skew_join(targets.select("path", "target"), problems, "target")
    )


def _match_rules_with_join(scripts: DataFrame, rules: DataFrame) -> DataFrame:
    keyed_rules = rules.withColumn(
        "anchor", substring("path_fragment", 1, _ANCHOR_LENGTH)
    )
    key_lengths = keyed_rules.agg(collect_set(F.length("anchor"))).first()[0]
    ngrams = transform(
        lit(key_lengths).cast("array<int>"),
        lambda length: transform(
            sequence(lit(1), F.length("path") + 1),
            lambda start: substring("path", start, length),
        ),
    )
    path_ngrams = (
        scripts.select("path")
        .distinct()
        .withColumn("anchor", explode(array_distinct(flatten(ngrams))))
    )
    rules_by_path = (
        skew_join(path_ngrams, keyed_rules, "anchor")
        .filter("contains(path, path_fragment)")
        .groupBy("path")
        .agg(sort_array(collect_list(struct(*_RULE_COLUMNS))).alias("rules"))
    )
    joined = skew_join(scripts, rules_by_path, "path", "left")
    return joined.selectExpr(*scripts.columns, "coalesce(rules, array()) AS rules")

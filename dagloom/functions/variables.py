"""Extract and resolve the templated variables of a script or task.

A *parameter* is a ``struct<kind, name, value>`` whose value may contain ``{name}`` placeholders.
A *variable* is a ``struct<name, value, status>`` whose placeholders have been substituted.
Both are stored in array columns on the script's row, so resolving a corpus requires no shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from dagloom.functions import patterns
from dagloom.functions.arrays import let, iterate_while, with_index_lookup

# Splits a value into placeholder and literal segments without dropping any characters.
_SEGMENT_PATTERN = r"\{[^}]*\}?|[^{]+"


def extract_widget_declarations(source: Column) -> Column:
    """Extract the name and default value of each text widget, in source order."""
    return _parse_parameters(
        regexp_extract_all(source, lit(patterns.WIDGET), 0), patterns.WIDGET, "widget"
    )


def extract_conf_declarations(source: Column) -> Column:
    """Extract the key and value of each session variable set by the script, in source order."""
    return _parse_parameters(
        regexp_extract_all(source, lit(patterns.CONF), 0), patterns.CONF, "conf"
    )


def extract_declarations(source: Column) -> Column:
    """Extract all widgets followed by all session variables. Later entries take precedence."""
    return concat(
        extract_widget_declarations(source), extract_conf_declarations(source)
    )


def extract_assignments(source: Column) -> Column:
    """Extract every ``name = value`` assignment in source order, preserving quotes in the value."""
    matches = array_remove(
        regexp_extract_all(source, lit(patterns.NEXT_ASSIGNMENT), 1), ""
    )
    return _parse_parameters(matches, patterns.ASSIGNMENT, "assignment")


def unquoted(assignment: Column) -> Column:
    """Strip trailing whitespace, the f-string prefix and outer quotes from an assignment's value."""
    value = regexp_replace(assignment["value"], patterns.TRAILING_SPACE, "")
    return assignment.withField(
        "value", regexp_replace(value, patterns.OUTER_QUOTES, "")
    )


def placeholders(value: Column) -> Column:
    """Extract the name of each ``{...}`` placeholder in a value."""
    return regexp_extract_all(value, lit(patterns.PLACEHOLDER), 1)


def select_required_parameters(declarations: Column, assignments: Column) -> Column:
    """Return one parameter per name: the effective declarations, then the transitively referenced assignments.

    ``assignments`` is evaluated only if a placeholder references an undeclared name.
    """

    def with_assignments(declarations: Column) -> Column:
        referenced_names = flatten(transform(declarations["value"], placeholders))
        required_assignments = let(
            array_except(referenced_names, declarations["name"]),
            lambda undeclared: when(
                size(undeclared) > 0,
                let(
                    assignments,
                    lambda entries: _find_reachable_assignments(
                        entries, undeclared, declarations["name"]
                    ),
                ),
            ).otherwise(array()),
        )
        return concat(_deduplicate_declarations(declarations), required_assignments)

    return let(declarations, with_assignments)


def resolve_parameters(parameters: Column) -> Column:
    """Resolve uniquely named parameters into variables, preserving order.

    Each value is split into segments once. Each pass then renders the values whose dependencies are
    already rendered, until a fixed point is reached. Any remaining value is part of a cycle or depends
    on one, and is marked ``circular`` with a null value. An unknown placeholder is left unchanged and
    marks its variable, and all dependent variables, as ``unresolved``.
    """

    def to_variable(name: Column, resolution: Column) -> Column:
        status = (
            when(resolution["text"].isNull(), "circular")
            .when(resolution["unknown"], "unresolved")
            .otherwise("ok")
        )
        return struct(
            name.alias("name"),
            resolution["text"].alias("value"),
            status.alias("status"),
        )

    return let(
        parameters,
        lambda entries: zip_with(
            entries["name"],
            let(_parse_templates(entries), _render_templates),
            to_variable,
        ),
    )


@functools.cache
def script_variables(source: str) -> Column:
    """Resolve the variables of the script in the ``source`` column using the script's own defaults.

    Cached because the expression is slow to build.
    """
    return resolve_parameters(
        select_required_parameters(
            extract_declarations(col(source)), extract_assignments(col(source))
        )
    )


def split_segments(value: Column) -> Column:
    """Split a value into placeholder segments (including braces) and literal text segments."""
    return regexp_extract_all(value, lit(_SEGMENT_PATTERN), 0)


def is_placeholder(segment: Column) -> Column:
    """Check whether a segment from ``split_segments`` is a placeholder."""
    return segment.startswith("{") & segment.endswith("}")


def braced(name: Column) -> Column:
    """Wrap ``name`` in braces to form its placeholder."""
    return concat(lit("{"), name, lit("}"))


def _parse_parameters(matches: Column, regex: str, kind: str) -> Column:
    return transform(
        matches,
        lambda match: struct(
            lit(kind).alias("kind"),
            regexp_extract(match, regex, 1).alias("name"),
            regexp_extract(match, regex, 2).alias("value"),
        ),
    )


def _deduplicate_declarations(declarations: Column) -> Column:
    """Keep the last declaration of each name, ordered by the name's first occurrence."""
    names = array_distinct(declarations["name"])
    reversed_names = reverse(declarations["name"])
    return with_index_lookup(
        reversed_names,
        lambda index_of: transform(
            names, lambda name: element_at(declarations, -1 - index_of(name))
        ),
    )


def _find_reachable_assignments(
    assignments: Column, root_names: Column, declared_names: Column
) -> Column:
    """Find the first assignment of each undeclared name reachable from ``root_names``, by breadth-first search."""

    def make_state(visited: Column, frontier: Column) -> Column:
        return struct(visited.alias("found"), frontier.alias("sought"))

    def traverse(index_of: Callable[[Column], Column]) -> Column:
        def expand_frontier(state: Column) -> Column:
            def next_state(new_positions: Column) -> Column:
                referenced_names = flatten(
                    transform(
                        new_positions,
                        lambda position: placeholders(assignments[position]["value"]),
                    )
                )
                return make_state(
                    concat(state["found"], new_positions),
                    array_except(referenced_names, declared_names),
                )

            return let(
                array_except(
                    array_remove(transform(state["sought"], index_of), -1),
                    state["found"],
                ),
                next_state,
            )

        initial_state = make_state(array().cast("array<int>"), root_names)
        visited = iterate_while(
            initial_state,
            lambda state: size(state["sought"]) > 0,
            expand_frontier,
            size(assignments),
        )["found"]
        return transform(
            sort_array(visited), lambda position: unquoted(assignments[position])
        )

    return with_index_lookup(assignments["name"], traverse)


def _parse_templates(parameters: Column) -> Column:
    """Parse each value into segments, where ``slot`` is the index of the referenced variable, or -1 if none."""

    def parse_values(index_of: Callable[[Column], Column]) -> Column:
        def parse_segment(segment: Column) -> Column:
            slot = when(is_placeholder(segment), index_of(segment)).otherwise(-1)
            return struct(segment.alias("text"), slot.alias("slot"))

        return transform(
            parameters["value"],
            lambda value: transform(split_segments(value), parse_segment),
        )

    return with_index_lookup(transform(parameters["name"], braced), parse_values)


def _make_resolution(text: Column, has_unknown: Column) -> Column:
    return struct(text.alias("text"), has_unknown.alias("unknown"))


def _render_templates(templates: Column) -> Column:
    """Return the resolution of each template. Its text is null as long as any segment's text is null."""

    def render(template: Column, resolutions: Column) -> Column:
        def resolve_segment(segment: Column) -> Column:
            return coalesce(
                get(resolutions, segment["slot"]),
                _make_resolution(segment["text"], is_placeholder(segment["text"])),
            )

        def concat_segments(segments: Column) -> Column:
            text = when(
                forall(segments["text"], isnotnull), array_join(segments["text"], "")
            )
            return _make_resolution(text, array_contains(segments["unknown"], True))

        return let(transform(template, resolve_segment), concat_segments)

    def make_state(resolutions: Column, previous_pending_count: Column) -> Column:
        pending_count = size(F.filter(resolutions["text"], isnull))
        return struct(
            resolutions.alias("outcomes"),
            pending_count.alias("waiting"),
            previous_pending_count.alias("waiting_before"),
        )

    def should_continue(state: Column) -> Column:
        return (state["waiting"] > 0) & (state["waiting"] < state["waiting_before"])

    def render_pending(state: Column) -> Column:
        resolutions = state["outcomes"]
        pending_count = state["waiting"]
        updated_resolutions = zip_with(
            templates,
            resolutions,
            lambda template, current: when(
                current["text"].isNull(), render(template, resolutions)
            ).otherwise(current),
        )
        return let(
            updated_resolutions, lambda updated: make_state(updated, pending_count)
        )

    template_count = size(templates)
    initial_resolutions = array_repeat(
        _make_resolution(lit(None).cast("string"), lit(False)), template_count
    )
    return iterate_while(
        make_state(initial_resolutions, template_count + 1),
        should_continue,
        render_pending,
        template_count,
    )["outcomes"]

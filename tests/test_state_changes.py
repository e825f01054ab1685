"""Test that incremental edge state updates scale with the size of the change and match a full recomputation."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest

from dagloom.operators.graph import frontier, reduction
from tests.model.graphs import Graph
from tests.support import assert_same_rows, create_dataframe

WORKFLOWS, TASKS, HUB = 3_000, 6, -1


@pytest.mark.parametrize(
    "passes", [frontier.MAX_NEARBY_PASSES, 1], ids=["nearby", "too far"]
)
def test_recomputes_only_neighborhood_of_new_edges_unless_pass_limit_is_hit(
    spark, monkeypatch, passes
):
    rng = random.Random(2)
    workflow_offsets = range(0, WORKFLOWS * TASKS, TASKS)
    workflow_edges = [
        (offset + a, offset + b)
        for offset in workflow_offsets
        for b in range(TASKS)
        for a in range(b)
        if rng.random() < 0.6
    ]
    stored_graph = Graph(
        [*workflow_edges, *((HUB, offset) for offset in workflow_offsets)]
    )
    new_edges = [
        tuple(rng.sample(range(offset, offset + TASKS), 2))
        for offset in workflow_offsets[:30]
    ]
    old_states = stored_graph.states()
    new_states = Graph([*stored_graph.edges, *new_edges]).states()
    expected = [
        (*edge, old_states.get(edge, "absent"), state)
        for edge, state in new_states.items()
        if state != old_states.get(edge)
    ]
    assert {row[2] for row in expected} == {"absent", "kept", "redundant"}

    monkeypatch.setattr(frontier, "MAX_NEARBY_PASSES", passes)
    monkeypatch.setattr(
        reduction, "edge_states", edge_states_spy := Mock(wraps=reduction.edge_states)
    )
    states_df = create_dataframe(
        spark,
        [(*edge, state) for edge, state in old_states.items()],
        "src bigint, dst bigint, state string",
    )
    assert_same_rows(
        reduction.compute_state_changes(
            states_df, create_dataframe(spark, new_edges, "src bigint, dst bigint")
        ),
        expected,
    )
    recomputed_count = edge_states_spy.call_args.args[0].count()
    assert (
        recomputed_count == len(new_states)
        if passes == 1
        else recomputed_count < len(new_states) / 100
    )

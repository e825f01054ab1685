"""Stress-based 2D layout: position each connected component's pivots, then the other nodes relative to them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pivots have converged when an iteration reduces their stress by less than this fraction.
_MIN_STRESS_IMPROVEMENT = 1e-4
# A non-pivot node has converged when an iteration moves it less than this distance.
_MIN_DISPLACEMENT = 0.02
_JITTER = 0.4
# Batch sizes are chosen so that the arrays fit in the CPU cache.
_NODE_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 1 << 16


def place_pivots(pivots: pa.Table) -> pa.Table:
    """Compute ``(node, part, x, y, slot, slots)`` for the pivots of whole components from their pairwise ``hops``.

    Components with the same pivot count (``slots``) are solved in vectorized batches but remain independent.
    """
    pivots = pivots.append_column("slots", pc.list_value_length(pivots["hops"]))
    pivots = pivots.sort_by([(name, "ascending") for name in ("slots", "part", "slot")])
    hops = pivots["hops"].combine_chunks()
    positions = []
    for n_pivots, start, n_rows in zip(
        *np.unique(pivots["slots"].to_numpy(), return_index=True, return_counts=True)
    ):
        group_hops = hops[start : start + n_rows]
        batch_size = n_pivots * max(1, _PAIR_BATCH_SIZE // n_pivots**2)
        for offset in range(0, n_rows, batch_size):
            positions.append(
                _minimize_stress(
                    _to_matrix(group_hops[offset : offset + batch_size]).reshape(
                        -1, n_pivots, n_pivots
                    )
                ).reshape(-1, 2)
            )
    x, y = np.concatenate(positions).T
    return (
        pivots.select(["node", "part", "slot", "slots"])
        .add_column(2, "x", [x])
        .add_column(3, "y", [y])
    )


def place_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute ``(node, part, x, y)`` for non-pivot nodes from their ``hops`` to the pivots at ``x`` and ``y``.

    Rows are independent, and each node is initialized near its closest pivots. Nodes with identical hops
    would overlap, so each gets a small jitter derived from its ``draw`` hash.
    """
    for batch in batches:
        for offset in range(0, len(batch), _NODE_BATCH_SIZE):
            chunk = batch[offset : offset + _NODE_BATCH_SIZE]
            positions = _place_against_pivots(
                *(_to_matrix(chunk[name]) for name in ("hops", "x", "y"))
            )
            area_fraction, angle_fraction = (
                chunk["draw"].to_numpy().view(np.uint32).reshape(-1, 2).T / 2**32
            )
            positions += (
                _JITTER * np.sqrt(area_fraction) * np.exp(2j * np.pi * angle_fraction)
            )
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "part": chunk["part"],
                    "x": positions.real,
                    "y": positions.imag,
                }
            )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def _place_against_pivots(hops: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return each row's minimum-stress position relative to the pivots at ``x`` and ``y``, as a complex number."""
    weights = 1 / np.square(hops)
    init_weights = np.square(weights) * weights
    positions, active = _compute_weighted_sums(init_weights, x, y) / init_weights.sum(
        axis=1
    ), np.arange(len(hops))
    weights /= weights.sum(axis=1, keepdims=True)
    while len(active):
        dx = positions.real[active, None] - x
        dy = positions.imag[active, None] - y
        errors = np.square(dx)
        errors += np.square(dy)
        np.sqrt(errors, out=errors)
        errors += 1e-9
        np.divide(hops, errors, out=errors)
        errors -= 1
        errors *= weights
        displacements = _compute_weighted_sums(errors, dx, dy)
        positions[active] += displacements
        if not (unconverged := np.abs(displacements) > _MIN_DISPLACEMENT).all():
            active, hops, weights, x, y = (
                array[unconverged] for array in (active, hops, weights, x, y)
            )
    return positions


def _compute_weighted_sums(
    weights: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    return np.einsum("ij,ij->i", weights, x) + 1j * np.einsum("ij,ij->i", weights, y)


def _minimize_stress(distances: np.ndarray) -> np.ndarray:
    """Minimize the Kamada-Kawai energy of each matrix by stress majorization (Gansner, Koren and North, 2004)."""
    n_pivots = distances.shape[1]
    inv_distances = np.divide(
        1, distances, out=np.zeros_like(distances), where=distances > 0
    )
    weights = np.square(inv_distances)
    inv_laplacian = np.linalg.inv(
        weights.sum(axis=2, keepdims=True) * np.eye(n_pivots) - weights + 1.0
    )
    positions = _compute_initial_positions(distances)
    active = np.arange(len(positions))
    prev_stress = np.inf
    buffers = np.empty((2, *distances.shape))
    while len(active):
        active_positions, (coefficients, dy_squared) = (
            positions[active],
            buffers[:, : len(active)],
        )
        for coords, buffer in zip(
            active_positions.transpose(2, 0, 1).copy(), (coefficients, dy_squared)
        ):
            np.square(
                np.subtract(coords[:, :, None], coords[:, None], out=buffer), out=buffer
            )
        coefficients += dy_squared
        coefficients += 1e-12
        np.divide(
            inv_distances, np.sqrt(coefficients, out=coefficients), out=coefficients
        )
        forces = (
            coefficients.sum(axis=2, keepdims=True) * active_positions
            - coefficients @ active_positions
        )
        positions[active] = active_positions = inv_laplacian @ forces
        # The majorization step gives this tight upper bound on the new stress as a by-product.
        stress = n_pivots * (n_pivots - 1) / 2 - (active_positions * forces).sum(
            axis=(1, 2)
        )
        unconverged = (stress < (1 - _MIN_STRESS_IMPROVEMENT) * prev_stress) & (
            stress >= _MIN_STRESS_IMPROVEMENT * n_pivots
        )
        if not unconverged.all():
            active = active[unconverged]
            inv_distances = inv_distances[unconverged]
            inv_laplacian = inv_laplacian[unconverged]
        prev_stress = stress[unconverged]
    return positions


def _compute_initial_positions(distances: np.ndarray) -> np.ndarray:
    """Initialize positions with classical multidimensional scaling, adding noise so symmetric nodes can separate."""
    squared = distances**2
    column_means, row_means, grand_mean = (
        squared.mean(axis=axis, keepdims=True) for axis in (1, 2, (1, 2))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        (column_means + row_means - squared - grand_mean) / 2
    )
    positions = eigenvectors[:, :, -2:] * np.sqrt(eigenvalues[:, None, -2:].clip(min=0))
    return positions + np.random.default_rng(0).normal(
        scale=0.1, size=positions.shape[1:]
    )

"""Weighted MinHash signatures, whose match rate estimates weighted Jaccard similarity.

Each element's hash seeds random points (darts) on its own weight-by-rank plane. A dart hits a set
if it falls below that element's weight. Each dart maps to one signature coordinate, which keeps the
hit with the lowest rank. Both axes are split into regions at 1, 3, 7 and so on, and each region
into unit-area cells with a Poisson-distributed number of darts, so low-rank hits can be found
without generating the rest. For ``k`` coordinates this takes about ``k log k`` steps plus one per
element, rather than ``k`` per element. See Christiani, "DartMinHash: Fast Sketching for Weighted
Sets" (2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from wedgework.llm.batches import GOLDEN_GAMMA, mix64, expand_list_indices

# Poisson(1) CDF scaled to 64 bits. A cell has more than n darts if its hash exceeds entry n.
_POISSON_CDF = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(15)]) * 2.0**64
).astype("u8")


def compute_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one signature of ``num_hashes`` dart hashes per set.

    ``set_ids`` gives the set index of each element. Every set must have a positive total weight.
    """
    total_weights = np.bincount(set_ids, weights)
    signatures = np.zeros(len(total_weights) * num_hashes, np.uint64)
    min_ranks = np.full(len(signatures), np.inf)
    expected_hits = num_hashes * (math.log(num_hashes) + 3)
    while len(set_ids):
        rank_limits = (expected_hits / total_weights)[set_ids]
        for element_idx, hits, ranks in _generate_darts(elements, weights, rank_limits):
            slots = set_ids[element_idx] * num_hashes + (
                (hits >> 32) * num_hashes >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            min_idx = np.flatnonzero(min_ranks[slots] == ranks)
            signatures[slots[min_idx]] = hits[min_idx]
        is_incomplete = np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
        expected_hits *= 2
    return signatures.reshape(-1, num_hashes)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield element indices, hashes and ranks of darts below each element's weight and rank limit."""
    for width, weight_band_idx in _iter_dyadic_bands(weights, np.arange(len(weights))):
        for height, element_idx in _iter_dyadic_bands(rank_limits, weight_band_idx):
            cell_width = width / height
            cell_height = height / width
            x_max = np.minimum(
                (weights[element_idx] - (width - 1)) / cell_width, height
            )
            y_max = np.minimum(
                (rank_limits[element_idx] - (height - 1)) / cell_height, width
            )
            num_columns = np.ceil(x_max).astype(np.int64)
            local_idx, column = expand_list_indices(
                num_columns * np.ceil(y_max).astype(np.int64)
            )
            row = np.zeros_like(column)
            if width > 1:
                row, column = np.divmod(column, num_columns[local_idx])
            region_seeds = mix64(
                elements[element_idx] + (width.bit_length() << 8 | height.bit_length())
            )
            cell_idx, darts = _darts_in(
                mix64(
                    region_seeds[local_idx]
                    + (row << 32 | column).view("u8") * GOLDEN_GAMMA
                )
            )

            local_idx = local_idx[cell_idx]
            x = column[cell_idx] + (darts >> 32).view(np.int64) * 2.0**-32
            y = row[cell_idx] + (darts & 0xFFFFFFFF).view(np.int64) * 2.0**-32
            hit_idx = np.flatnonzero((x < x_max[local_idx]) & (y < y_max[local_idx]))
            yield element_idx[local_idx[hit_idx]], mix64(
                darts[hit_idx]
            ), height - 1 + y[hit_idx] * cell_height


def _iter_dyadic_bands(
    values: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """For each band ``[size - 1, 2 * size - 1)``, yield its size and indices of values past its start."""
    size = 1
    while len(indices := indices[values[indices] > size - 1]):
        yield size, indices
        size *= 2


def _darts_in(cell_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and hash of every dart in the given cells."""
    dart_cells = []
    seeds = []
    cell_idx = np.arange(len(cell_hashes))
    for n, threshold in enumerate(_POISSON_CDF):
        remaining_idx = np.flatnonzero(cell_hashes > threshold)
        cell_hashes = cell_hashes[remaining_idx]
        cell_idx = cell_idx[remaining_idx]
        dart_cells.append(cell_idx)
        seeds.append(cell_hashes + n)
        if not len(cell_hashes):
            break
    return np.concatenate(dart_cells), mix64(np.concatenate(seeds) * GOLDEN_GAMMA)

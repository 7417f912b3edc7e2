"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element maps to a (weight, rank) quadrant containing hash-generated points ("darts") at unit density. A dart hits
a weighted set if it lies below the weight of its element. Each dart is assigned to one signature coordinate, which
stores the hit with the minimum rank. The probability that two sets match in a coordinate equals their weighted
Jaccard similarity. Darts are generated only up to a rank that fills all ``k`` coordinates. This takes about
``k log k`` darts per set, compared with ``k`` hashes per element when using one hash function per coordinate.
"""

from __future__ import annotations

import math

import numpy as np

from citygrain.llm.batches import GOLDEN_GAMMA, repeat_indices, mix64
from citygrain.llm.shingles import WeightedSets
from citygrain.runtime import runs_in_tasks

# Lookup table from 16 random bits to the Poisson-distributed number of darts in a unit area.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


@runs_in_tasks
def signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Return the minimum hit rank, which identifies the dart, for each set and coordinate. Empty sets get infinity."""
    min_ranks = np.full((sets.count, length), np.inf)
    total_weights = sets.totals()
    is_incomplete = total_weights > 0
    expected_hits = length * (math.log(length) + 2)
    while is_incomplete.any():
        entries = np.flatnonzero(is_incomplete[sets.owners])
        set_ids = sets.owners[entries]
        entry_idx, coordinates, ranks = _generate_darts(
            sets.elements[entries],
            sets.weights[entries],
            expected_hits / total_weights[set_ids],
        )
        np.minimum.at(
            min_ranks.reshape(-1),
            set_ids[entry_idx] * length + (coordinates * length).astype(np.intp),
            ranks,
        )
        is_incomplete &= np.isinf(min_ranks).any(axis=1)
        expected_hits *= 2
    return min_ranks


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the entry index, coordinate (0 to 1) and rank of each dart below its entry's weight and rank limit.

    Region ``v`` of an element spans weights ``2^v - 1`` to ``2^(v + 1) - 1``, so even large weights need few regions.
    Each region is split into unit areas along the rank axis.
    """
    entry_idx, region_idx = repeat_indices(
        np.ceil(np.log2(weights + 1.0)).astype(np.intp)
    )
    width = (1 << region_idx).astype(float)
    region_hash = mix64(elements[entry_idx] + region_idx.view(np.uint64) * GOLDEN_GAMMA)
    max_scaled_rank = max_ranks[entry_idx] * width
    max_weight_fraction = (weights[entry_idx] + 1) / width - 1

    region_idx, area_offset = repeat_indices(np.ceil(max_scaled_rank).astype(np.intp))
    area_hash = mix64(region_hash[region_idx] + area_offset.view(np.uint64))
    area_idx, dart_idx = repeat_indices(
        _DART_COUNT_LOOKUP.take((area_hash >> np.uint64(48)).view(np.int64))
    )
    dart_hash = mix64(area_hash[area_idx] + dart_idx.view(np.uint64))

    region_idx = region_idx[area_idx]
    scaled_rank = area_offset[area_idx] + (dart_hash >> np.uint64(32)) * 2.0**-32
    weight_fraction = dart_hash.astype(np.uint16) * 2.0**-16
    hits = np.flatnonzero(
        (scaled_rank < max_scaled_rank[region_idx])
        & (weight_fraction < max_weight_fraction[region_idx])
    )
    region_idx = region_idx[hits]
    return (
        entry_idx[region_idx],
        dart_hash[hits].astype(np.uint32) * 2.0**-32,
        scaled_rank[hits] / width[region_idx],
    )


def band_hashes(signature_matrix: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit hash per set and LSH band. Sets that match in every coordinate of a band share its hash."""
    ranks = signature_matrix.view(np.uint64).reshape(
        len(signature_matrix), num_bands, -1
    )
    return mix64(ranks).sum(axis=2).view(np.int64)

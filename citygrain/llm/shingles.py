"""Convert texts to weighted sets of word shingles and compute their exact Jaccard similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citygrain.llm.batches import (
    GOLDEN_GAMMA,
    repeat_indices,
    lengths_to_offsets,
    mix64,
    slices,
    token_hashes,
)
from citygrain.llm.columns import WHITE_SPACE
from citygrain.runtime import runs_in_tasks

_IS_WORD_BYTE = np.isin(np.arange(256), list(WHITE_SPACE.encode()), invert=True)
_SLICE_BYTES = 1 << 18
_MAX_MATRIX_CELLS = 1 << 22


class WeightedSets(NamedTuple):
    """A batch of ``count`` weighted sets stored as flat arrays, sorted by set index (``owners``), then by element."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.count)


@runs_in_tasks
def weighted_shingles(texts: pa.LargeStringArray, size: int) -> WeightedSets:
    """Return each text's hashed shingles of ``size`` lowercased words, weighted by occurrence count.

    A text with fewer than ``size`` words yields one shingle, and a text with no words yields an empty set.
    """
    word_hashes, offsets = token_hashes(pc.utf8_lower(texts), _IS_WORD_BYTE)
    word_counts = np.diff(offsets)
    # Zero-pad between texts so that a short text's shingle does not include words from the next text.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], size - 1), 0)
    ngrams = np.zeros(len(padded) + 1, np.uint64)
    for shift in range(size):
        ngrams = ngrams[:-1] * GOLDEN_GAMMA + padded[shift:]
    shingle_counts = np.where(
        word_counts < size, word_counts > 0, word_counts - size + 1
    )
    text_indices, positions = repeat_indices(shingle_counts)
    shingles = ngrams[
        (offsets + np.arange(len(offsets)) * (size - 1))[text_indices] + positions
    ]

    shingle_offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(shingle_offsets, shingle_offsets[1:]):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[shingle_offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return WeightedSets(
        len(texts),
        text_indices[run_starts[:-1]],
        shingles[run_starts[:-1]],
        np.diff(run_starts),
    )


def hash_shingle_occurrences(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Return a list of 64-bit hashes per text, with a distinct hash for each occurrence of each shingle.

    The unweighted Jaccard similarity of these sets equals the weighted Jaccard similarity of the shingles.
    """
    sizes = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for batch in slices(texts, _SLICE_BYTES):
        sets = weighted_shingles(batch, shingle_size)
        entry_indices, occurrence_indices = repeat_indices(sets.weights)
        sizes.append(sets.totals().astype(np.int64))
        hashes.append(
            mix64(sets.elements)[entry_indices] + occurrence_indices.view(np.uint64)
        )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(sizes)), np.concatenate(hashes).view(np.int64)
    )


def weighted_jaccard_matrix(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarity matrix for a small batch of texts.

    Shingle occurrences form the columns of a binary incidence matrix, which is multiplied by its transpose to get
    intersection sizes. Occurrences unique to one text cannot contribute and are skipped.
    """
    occurrences = hash_shingle_occurrences(texts, shingle_size)
    num_texts = len(texts)
    sizes = np.diff(occurrences.offsets.to_numpy())
    hashes = occurrences.values.to_numpy()
    text_indices = np.repeat(np.arange(num_texts), sizes)

    order = np.argsort(hashes)
    is_duplicate = np.zeros(len(hashes) + 1, bool)
    is_duplicate[1:-1] = np.diff(hashes[order]) == 0
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    text_indices = text_indices[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersections = np.zeros((num_texts, num_texts))
    chunk_size = max(1, _MAX_MATRIX_CELLS // num_texts)
    for first_column in range(0, columns.max(initial=-1) + 1, chunk_size):
        start, end = np.searchsorted(columns, [first_column, first_column + chunk_size])
        incidence = np.zeros(
            (columns[end - 1] - first_column + 1, num_texts), np.float32
        )
        incidence[columns[start:end] - first_column, text_indices[start:end]] = 1
        intersections += incidence.T @ incidence
    np.fill_diagonal(intersections, sizes)
    return intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)

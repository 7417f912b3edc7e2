"""Array helpers for operators that process Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from citygrain.runtime import runs_in_tasks

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@runs_in_tasks
def slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 4096
) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive size-limited slices of ``texts`` to bound task memory usage.

    Nulls become empty strings. Texts are never split, so one larger than ``max_bytes`` gets its own slice.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets = utf8_buffers(texts)
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
            - 1
            - start
        )
        row_count = int(np.clip(rows_within_limit, 1, max_rows))
        yield texts.slice(start, row_count)
        start += row_count


def utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes, and each text's start offset followed by the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based position in its group."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def token_hashes(
    texts: pa.LargeStringArray, byte_class_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all tokens and each text's offset into the hash array.

    A token is a maximal run of bytes of the same class in ``byte_class_lookup``. Bytes of class 0 are delimiters.
    """
    data, offsets = utf8_buffers(texts)
    byte_classes = byte_class_lookup.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    lengths = np.diff(boundaries)[token_runs]

    # Read tokens in 8-byte blocks; the shift discards bytes past the end of the token.
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return mix64(
            (blocks[positions] << excess_bits)
            + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    token_idx, block_idx = repeat_indices((lengths - 1) >> 3)
    np.add.at(
        hashes,
        token_idx,
        hash_blocks(
            starts[token_idx] + 8 * (block_idx + 1),
            lengths[token_idx] - 8 * (block_idx + 1),
        ),
    )
    return hashes, np.searchsorted(starts, offsets)

"""Elias-Fano encoding of non-decreasing sequences, with constant-time random access.

Encoding ``n`` values up to ``u`` takes about ``2 + log2(u / n)`` bits per value. The low bits are packed contiguously.
The remaining high part ``h`` of the ``i``-th value sets bit ``h + i`` of a bit vector and is recovered by a select
query for the ``i``-th set bit. The position of every 256th set bit is stored as a 32-bit sample to speed up select.

Layout (little-endian): count (32 bits), low-bit width (32 bits), bit vector size in bytes (32 bits), select samples,
packed low bits, bit vector.
"""

from __future__ import annotations

import struct

import numpy as np

from citygrain.runtime import runs_in_tasks

_HEADER = "<III"
_SELECT_STEP = 256


@runs_in_tasks
def encode_ascending(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("The values must ascend")
    count = len(values)
    low_width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    set_bit_positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
        count
    )
    high_bits = np.zeros(set_bit_positions.max(initial=-1) + 1, bool)
    high_bits[set_bit_positions] = True
    high_bits = np.packbits(high_bits, bitorder="little")
    low_bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )[:, :low_width]
    sections = (
        set_bit_positions[::_SELECT_STEP].astype("<u4"),
        np.packbits(low_bits, bitorder="little"),
        high_bits,
    )
    return struct.pack(_HEADER, count, low_width, len(high_bits)) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano:
    """A read-only view of the encoded sequence stored in ``data`` from byte ``offset`` up to ``end``."""

    def __init__(self, data: bytes, offset: int = 0):
        self._count, self._width, high_bytes = struct.unpack_from(_HEADER, data, offset)
        section_sizes = (
            4 * -(-self._count // _SELECT_STEP),
            -(-self._count * self._width // 8),
            high_bytes,
        )
        start = offset + struct.calcsize(_HEADER)
        self.end = start + sum(section_sizes)
        body = np.frombuffer(data, np.uint8, sum(section_sizes), start)
        samples, self._low, self._high = np.split(body, np.cumsum(section_sizes[:2]))
        self._samples = samples.view("<u4")

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)``, decoding only the blocks that contain them."""
        high_bits = (self._select(start, stop) - np.arange(start, stop)).astype(
            np.uint64
        )
        low_bits = _bits(self._low, start * self._width, stop * self._width).reshape(
            stop - start, self._width
        )
        return (high_bits << np.uint64(self._width)) | (
            low_bits @ (np.uint64(1) << np.arange(self._width, dtype=np.uint64))
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of set bits with rank in ``[start, stop)``, scanning between the enclosing samples."""
        start_sample = start // _SELECT_STEP
        end_sample = -(-stop // _SELECT_STEP)
        start_bit = int(self._samples[start_sample])
        end_bit = (
            int(self._samples[end_sample])
            if end_sample < len(self._samples)
            else 8 * len(self._high)
        )
        base_rank = start_sample * _SELECT_STEP
        return (
            start_bit
            + np.flatnonzero(_bits(self._high, start_bit, end_bit))[
                start - base_rank : stop - base_rank
            ]
        )


def _bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")[
        start % 8 :
    ][: end - start]

"""Elias-Fano coding: stores n sorted integers up to u in about 2 + log2(u / n) bits each.

The low bits of each value are stored verbatim. The high bits of the i-th value are encoded by
setting bit ``high + i`` of a bit vector, and recovered by finding the i-th set bit (*select*). The
position of every 256th set bit is sampled, so a select only scans from the preceding sample.
"""

import struct

import numpy as np

# Header fields: value count, low bits per value, and size of the packed low bits in bytes.
_HEADER = "<IBI"
_SAMPLE_INTERVAL = 256
_SAMPLE_DTYPE = np.dtype("<u4")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2**30 unsigned integers."""
    values = np.asarray(values, "<u8")
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not descend")
    mean_gap = int(values[-1]) // len(values) if len(values) else 0
    low_bits = max(mean_gap.bit_length() - 1, 0)
    lows = np.unpackbits(values.view(np.uint8).reshape(-1, 8), 1, low_bits, "little")
    set_positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
    highs = np.zeros(set_positions.max(initial=-1) + 1, bool)
    highs[set_positions] = True
    samples = np.append(set_positions[::_SAMPLE_INTERVAL], len(highs)).astype(
        _SAMPLE_DTYPE
    )
    packed_lows, packed_highs = (
        np.packbits(bits, bitorder="little") for bits in (lows, highs)
    )
    header = struct.pack(_HEADER, len(values), low_bits, len(packed_lows))
    return header + samples.tobytes() + packed_lows.tobytes() + packed_highs.tobytes()


class EliasFano:
    """A random-access reader that decodes a range of values without unpacking the rest."""

    def __init__(self, code: bytes):
        self._count, self._low_bits, low_bytes = struct.unpack_from(_HEADER, code)
        num_samples = -(-self._count // _SAMPLE_INTERVAL) + 1
        self._samples = np.frombuffer(
            code, _SAMPLE_DTYPE, num_samples, struct.calcsize(_HEADER)
        )
        bits = np.frombuffer(code, np.uint8)[
            struct.calcsize(_HEADER) + self._samples.nbytes :
        ]
        self._lows = bits[:low_bytes]
        self._highs = bits[low_bytes:]

    def __len__(self) -> int:
        return self._count

    def values(self, start: int, end: int) -> np.ndarray:
        """Decode the values from index ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start <= end <= self._count:
            raise IndexError(f"no values from {start} to {end} among {self._count}")
        lows = np.zeros((end - start, 64), np.uint8)
        stored_bits = _unpack_bits(
            self._lows, start * self._low_bits, end * self._low_bits
        )
        lows[:, : self._low_bits] = stored_bits.reshape(end - start, self._low_bits)
        highs = (self._select(start, end) - np.arange(start, end)).astype(np.uint64)
        return highs << self._low_bits | np.packbits(lows, bitorder="little").view(
            "<u8"
        )

    def _select(self, start: int, end: int) -> np.ndarray:
        """Return the positions of the set bits with ranks in ``[start, end)``."""
        sample_idx, skip = divmod(start, _SAMPLE_INTERVAL)
        base, stop = self._samples[[sample_idx, -(-end // _SAMPLE_INTERVAL)]].tolist()
        return (
            base
            + np.flatnonzero(_unpack_bits(self._highs, base, stop))[skip:][
                : end - start
            ]
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    aligned_bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return aligned_bits[start % 8 :][: stop - start]

"""Locality-sensitive hashing for edit distance with Order MinHash (Marçais et al., 2019).

Plain MinHash treats a text as a set, so it ignores both repetition and reordering. Here each k-mer
of code points is tagged with its occurrence index, so repeats count. Each signature entry selects
the smallest few under its own random permutation, restores their text order, and hashes the
resulting tuple. Two texts match on an entry only if they share those k-mers in the same order.

The permutations come from a single hash ring, read from a different anchor for each entry. Each
text therefore costs two sorts, regardless of signature length.

Edge cases: null is treated as empty text. Texts are padded at both ends, so empty and short texts
also have k-mers. Long texts are not truncated. Rows are processed independently, so equal texts get
equal signatures, and an empty table gives an empty result. No shuffle is required.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.llm.arrays import to_code_points, mix64, to_strings, make_text_udf

KMER_LENGTH = 8
TUPLE_LENGTH = 2
ENTRIES = 64

_ENTRY_BYTES = 2
_BASE = 0x9E3779B97F4A7C15

# A sort key packs the hash into the upper 32 bits and the k-mer's position into the lower 32 bits.
_POSITION_MASK = np.uint64(2**32 - 1)
_HASH_MASK = ~_POSITION_MASK


def signature(
    text: Column | str,
    kmer_length: int = KMER_LENGTH,
    tuple_length: int = TUPLE_LENGTH,
    entries: int = ENTRIES,
) -> Column:
    """Return the Order MinHash signature of a text as binary, with two bytes per entry."""
    if kmer_length < 2 or min(tuple_length, entries) < 1:
        raise ValueError(
            "k-mers need two code points, and tuples and signatures one element"
        )
    signature_fn = partial(_compute_signatures, kmer_length, tuple_length, entries)
    return make_text_udf(signature_fn, "binary")(text)


def similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching entries in two stored signatures (1 for equal texts)."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_ENTRY_BYTES))

    def entry_matches(start: Column) -> Column:
        return F.substring(left, start, _ENTRY_BYTES) == F.substring(
            right, start, _ENTRY_BYTES
        )

    return F.array_size(F.filter(starts, entry_matches)) / F.array_size(starts)


def kmer_hashes(text: str, kmer_length: int) -> np.ndarray:
    """Hash each k-mer of the padded text into the upper 32 bits of a uint64."""
    code_points = np.zeros(len(text) + 2 * (kmer_length - 1), np.uint64)
    code_points[kmer_length - 1 : kmer_length - 1 + len(text)] = (
        to_code_points(text) + 1
    )
    kmers = np.ones(len(text) + kmer_length - 1, np.uint64)
    for shift in range(kmer_length):
        kmers *= _BASE
        kmers += code_points[shift : shift + len(kmers)]
    return mix64(kmers) & _HASH_MASK


def _compute_signatures(
    kmer_length: int, tuple_length: int, entries: int, texts: pa.Array
) -> pa.Array:
    anchors = np.array(
        [entry * 2**32 // entries << 32 for entry in range(entries)], np.uint64
    )
    kmers = (kmer_hashes(text, kmer_length) for text in to_strings(texts))
    tuples = np.stack(
        [
            hashes[_select_kmer_positions(hashes, anchors, tuple_length)]
            for hashes in kmers
        ]
    )
    hashed = anchors
    for i in range(tuple_length):
        hashed = mix64(hashed + tuples[:, :, i])
    return pa.array(
        [row.tobytes() for row in hashed.astype(f">u{_ENTRY_BYTES}")], pa.binary()
    )


def _select_kmer_positions(
    kmers: np.ndarray, anchors: np.ndarray, tuple_length: int
) -> np.ndarray:
    """Return the sorted text positions of the k-mer occurrences after each anchor on the ring."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers | positions)
    hashes = sorted_keys & _HASH_MASK
    occurrences = positions.copy()
    occurrences[1:] -= np.maximum.accumulate(
        positions[1:] * (hashes[1:] != hashes[:-1])
    )
    ring = np.sort(
        mix64(hashes | occurrences) & _HASH_MASK | sorted_keys & _POSITION_MASK
    )
    ring_indices = np.searchsorted(ring, anchors)[:, None] + np.arange(tuple_length)
    return np.sort(ring.take(ring_indices, mode="wrap") & _POSITION_MASK, axis=1)

"""NumPy and Arrow helpers for processing columns in size-bounded slices on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**16

T = TypeVar("T")


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to whole texts, about ``slice_bytes`` at a time.

    Working memory then scales with the longest text rather than with Spark's batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield func(texts[row_slice])
        # Release unused memory, since this worker may stay idle while others run.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)


def cache_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value that is costly to send or build; return a getter for each worker's copy.

    The value's size must not depend on the data.
    """
    # Broadcast cloudpickle bytes, since a plain broadcast would pickle the class by reference.
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_cached_value() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["pickled"])
        return cache["value"]

    return get_cached_value


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` bytes each, or that many ids for lists of ids."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    return runs(length_fn(texts).fill_null(0).to_numpy(), slice_bytes)


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size exceeds ``limit`` by at most their last item."""
    starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return each item's start offset in a flat array, followed by the total length."""
    prefix_sums = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=prefix_sums[1:])
    return prefix_sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def to_list_array(
    value_offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(value_offsets, pa.int32()), values)


def to_binary_array(
    value_offsets: np.ndarray, data: np.ndarray | bytes
) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets and a byte buffer."""
    buffers = [
        None,
        pa.array(value_offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(value_offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)

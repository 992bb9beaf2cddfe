"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.support.expressions import coalesce_empty

# Approximate bytes of text a task processes at a time, which bounds its memory usage.
BATCH_BYTES = 8 << 20

# Spark's defaults (64 MB, 4,096 rows) suit narrow rows. With full texts they put most of a split
# into one batch, which the reader, Arrow, the socket buffer and the worker each hold in memory.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# SplitMix64 generator constants.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


class PerWorker:
    """An object built lazily, once per Python worker, from plain broadcast data."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *data: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    @property
    def value(self) -> Any:
        """The result of ``factory(*data)``, cached across tasks along with the broadcast."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]


def sanitise_utf8(text_col: str) -> Column:
    """Make text safe for Python: null becomes the empty string, invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(coalesce_empty(text_col))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Parquet reader and Arrow batch sizes for jobs that run inside the context.

    Sizes already set on the session are preserved; the others are unset again on exit.
    """
    unset_keys = [key for key in _SMALL_BATCH_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _SMALL_BATCH_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``BATCH_BYTES`` of ``column``."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), BATCH_BYTES
        ):
            yield batch.slice(start, end - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ranges whose total size, excluding the first item, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray], dtype: type = np.int64) -> pa.ListArray:
    """Build one Arrow list per array. Unsigned hashes wrap around to Spark's signed integers."""
    values = np.concatenate(arrays).astype(dtype) if arrays else np.empty(0, dtype)
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_hashes(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Apply a pseudorandom permutation of the 64-bit integers that differs for each seed."""
    mixed = hashes + np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, factor in _MIX_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(_LAST_SHIFT))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))

"""What the operators' Arrow tasks have in common: shared models, bounded slices and words."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 2 << 20
LOW_64_BITS = 2**64 - 1

# Empty texts need working memory too.
_BYTES_PER_ROW = 64


class _PickleByValue:
    """Pickles an object together with its class, so that executors need not import it."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. A Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def release_memory() -> None:
    """Hand a finished batch's working memory back to the system.

    A Python worker outlives its tasks. Arrow's allocator and the C library's would each keep the
    most that they ever needed, and the peaks of successive operators would add up.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def text_of(column: Column | str) -> Column:
    """A column as valid text: null is empty, and broken UTF-8 becomes U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges that each hold at most ``limit`` bytes besides their first row."""
    filled = np.cumsum(sizes.astype(np.int64) + _BYTES_PER_ROW) // limit
    return pairwise([0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(sizes)])


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Whole texts, a few megabytes at a time, so that a batch's size does not set memory use."""
    return (texts[begin:end] for begin, end in slice_bounds(byte_lengths(texts), limit))


def make_text_udf(
    compute: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that calls ``compute`` on slices, sized by its first argument's bytes."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        bounds = slice_bounds(byte_lengths(columns[0]), limit)
        result = pa.concat_arrays(
            [
                compute(*(column[begin:end] for column in columns))
                for begin, end in bounds
            ]
        )
        release_memory()
        return result

    in_slices.__name__ = compute.__name__
    return arrow_udf(in_slices, return_type)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each non-null text or binary value."""
    return pc.binary_length(texts).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the offsets that bound each text."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of ``values``, cut into rows at ``offsets``, which count elements."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(values)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sum of each run of ``values`` along the first axis; zero for an empty run."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, with A-Z in lower case, and each text's offsets."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = parts.flatten()
    is_word = byte_lengths(words) > 0
    return words.filter(is_word), lengths_to_offsets(is_word)[parts.offsets.to_numpy()]


def splitmix64(keys: np.ndarray | int) -> np.ndarray | int:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9 & LOW_64_BITS
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB & LOW_64_BITS
    return keys ^ (keys >> 31)

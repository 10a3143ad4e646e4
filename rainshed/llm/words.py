"""Vectorized word splitting and hashing, with helpers for processing text batches in tasks."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays take tens of times as much memory as the input text.
_SLICE_BYTES = 2**20
_LANE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 48

Shared = TypeVar("Shared")


def broadcast_per_worker(spark: SparkSession, value: Shared) -> Callable[[], Shared]:
    """Broadcast an object and return a getter for the copy shared by each worker's tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get() -> Shared:
        if "value" not in broadcast.value:
            broadcast.value["value"] = pickle.loads(broadcast.value["pickled"])
        return broadcast.value["value"]

    return get


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into chunks of about 1 MB without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // _SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a chunk of texts to one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in text_slices(texts)]
        )

    return arrow_udf(apply, return_type)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.Array:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(offsets, values)


def to_numpy_views(lists: pa.Array) -> list[np.ndarray]:
    """Return a NumPy view of each list in an Arrow array, which must not contain nulls."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy()
    return [
        values[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
    ]


class Words:
    """A batch of texts split into words on ASCII whitespace. A null text has no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words from ``bounds[t]`` up to
    ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *encoded, b" " * 8])
        self.bytes = np.frombuffer(self.data, np.uint8)
        is_whitespace = (self.bytes == 0x20) | (
            (self.bytes >= 0x09) & (self.bytes <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts, self.ends = boundaries.reshape(-1, 2).T.copy()
        self.bounds = self.starts.searchsorted(
            np.cumsum([1, *(len(text) + 1 for text in encoded)])
        )

    def by_text(self) -> Iterator[slice]:
        """Return the slice of word indices for each text."""
        return (slice(*bounds) for bounds in pairwise(self.bounds.tolist()))

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at ``indices``."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time, vectorized across words."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (lengths.astype(np.uint64) + (seed << 32)) * 0x9E3779B97F4A7C15
        hashes = splitmix64(
            hashes ^ (lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ lane)
            pending = pending[remaining > 8]
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(word, seed) for word in self.spelled(pending)],
            np.uint64,
        )
        return hashes

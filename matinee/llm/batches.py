"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_SIZE = 2 << 20
CHUNK_ROWS = 512


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Cut texts or lists into runs of about ``PORTION_SIZE`` bytes or entries, never inside one."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = (
        length(values).fill_null(0).to_numpy().astype(np.int64)
        + CHUNK_SIZE // CHUNK_ROWS
    )
    firsts = find_run_starts((np.cumsum(sizes) - sizes) // CHUNK_SIZE)
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(values)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The batches in pieces so small that the arrays derived from ``column`` stay small too."""
    for batch in batches:
        for rows in iter_chunk_slices(batch[column]):
            yield batch[rows]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """The texts as bytes, on which ``split`` and ``lower`` know ASCII only."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces begins, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])

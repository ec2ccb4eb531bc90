"""NumPy helpers for what a task does with one batch of rows."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_PER_SLICE = 2**20


def text_slices(texts: pa.Array, max_bytes: int = _BYTES_PER_SLICE) -> list[slice]:
    """Runs of whole texts of about ``max_bytes``, which bound the working memory of per-byte and per-word arrays."""
    bytes_before = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    firsts = run_starts(bytes_before // max_bytes).tolist()
    return [slice(*ends) for ends in pairwise([*firsts, len(texts)])]


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text`` column."""
    for batch in batches:
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges from a start up to its end."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, by the place of the first."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach = reach + step
    return values


def lookup_sorted(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in an ascending array, or -1."""
    if not len(ordered):
        return np.full(values.shape, -1)
    places = np.searchsorted(ordered, values).clip(max=len(ordered) - 1)
    return np.where(ordered[places] == values, places, -1)


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Equally long columns as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    owners: np.ndarray, n_owners: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """One list per owner, from values that come in the order of their owners."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_owners + 1)).astype(np.int32), values
    )


def packed(arrays: Iterable[np.ndarray]) -> bytes:
    """Several arrays as one value of a binary column."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def unpacked(value: bytes) -> Iterator[np.ndarray]:
    """The arrays that went into :func:`packed`."""
    buffer = io.BytesIO(value)
    while buffer.tell() < len(value):
        yield np.load(buffer)

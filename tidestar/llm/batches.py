"""Helpers for processing Arrow batches within a task using bounded memory."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def group_slices(keys: np.ndarray) -> list[slice]:
    """Return one slice for each run of consecutive equal keys."""
    if not len(keys):
        return []
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def slice_by_size(sizes: pa.Array) -> list[slice]:
    """Split rows into contiguous slices whose sizes sum to about ``SLICE_BYTES``."""
    return group_slices(
        np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"])):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that rows with the same key stay in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def repeat_rows(batch: pa.RecordBatch, counts: Sequence[int]) -> dict[str, pa.Array]:
    """Return all columns except ``text``, with row ``i`` repeated ``counts[i]`` times."""
    row_indices = np.repeat(np.arange(len(batch)), counts)
    return {
        name: batch[name].take(row_indices)
        for name in batch.schema.names
        if name != "text"
    }

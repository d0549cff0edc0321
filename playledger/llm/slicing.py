"""Helpers for splitting a task's record batches by size or by key."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playledger.batches import Batches
from playledger.llm.ragged import iter_runs

# Target slice size for text processing. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 4 << 20


def bounded_slices(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices that exceed ``limit`` bytes of ``column`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        for start, end in iter_runs((np.cumsum(sizes) - sizes) // limit):
            yield batch.slice(start, end - start)


def iter_groups(
    batches: Batches, key_cols: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Yield each key with its batch slices. Rows must be sorted by the integer ``key_cols``."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in key_cols]
            for start, end in iter_runs(*columns):
                key = tuple(column[start].item() for column in columns)
                yield key, batch.slice(start, end - start)

    for key, slices in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), slices)

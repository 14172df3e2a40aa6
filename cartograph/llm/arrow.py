"""Walking Arrow batches inside ``mapInArrow`` functions a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of about ``max_bytes`` (one row at least)."""
    for batch in batches:
        if batch.num_rows:
            step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, step):
                yield batch.slice(start, step)


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[list[dict]]:
    """Consecutive rows that agree on ``keys``, as lists of dicts; batches must arrive sorted by them."""
    group: list[dict] = []
    last = None
    for batch in slices(batches):
        for row in batch.to_pylist():
            key = tuple(row[k] for k in keys)
            if group and key != last:
                yield group
                group = []
            group.append(row)
            last = key
    if group:
        yield group

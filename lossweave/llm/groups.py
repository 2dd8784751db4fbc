"""Walking sorted Arrow batches one group at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def consecutive_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]
                       ) -> Iterator[pa.Table]:
    """The runs of rows with equal integer ``keys``; only one run is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        at = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        if held and (at[0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for stop in np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1:
            yield pa.Table.from_batches([*held, batch.slice(start, stop - start)])
            held, start = [], stop
        held.append(batch.slice(start))
        last = at[-1]
    if held:
        yield pa.Table.from_batches(held)

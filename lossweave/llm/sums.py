"""Adding up large arrays that every task has its own copy of."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_parts(tasks: DataFrame, kind: str,
              finish: Callable[[int, np.ndarray], np.ndarray] = lambda part, total: total,
              together: int = 1) -> dict[int, bytes]:
    """Sum the rows ``part, total`` of all tasks by part; returns each part's finished array.

    ``total`` holds numbers of type ``kind``; sums have 64 bits.  The parts are summed apart from each
    other, one row at a time.  Their number and size do not depend on the data, so the driver may
    hold them.  With ``together``, so many consecutive parts are finished as one, whose number is
    theirs divided by it; ``finish`` gets one row of sums for each.
    """
    wide = "f8" if np.dtype(kind).kind == "f" else "i8"

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, None
        for batch in batches:
            for at, row in zip(batch.column("part").to_pylist(), batch.column("total"), strict=True):
                row = np.frombuffer(row.as_buffer(), kind)
                if at // together != part:
                    if part is not None:
                        yield packed(part, total)
                    part, total = at // together, np.zeros((together, len(row)), wide)
                total[at % together] += row
        if part is not None:
            yield packed(part, total)

    def packed(part: int, total: np.ndarray) -> pa.RecordBatch:
        total = finish(part, total if together > 1 else total[0])
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([total.tobytes()])],
                                          ["part", "total"])

    summed = tasks.repartition(F.floor(F.col("part") / together)).sortWithinPartitions("part").mapInArrow(
        add_up, "part long, total binary").toArrow()
    return dict(zip(*summed.to_pydict().values(), strict=True))

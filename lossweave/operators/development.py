"""Cumulative and incremental loss along development lags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossweave.operators.cells import DEFAULT_KEYS


def to_incremental(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                   measures: Sequence[str] = ("rpt_loss", "paid_loss")) -> DataFrame:
    """Incremental amounts per lag: ``inc_<m>``.

    Lag 1 keeps its value; a later lag subtracts the value at exactly ``dev - 1`` of the same
    segment and year, and is null when that cell is missing or either value is null.  Negative
    increments are kept.  Row order does not matter: the window orders by lag.
    """
    keys = list(keys)
    by_lag = Window.partitionBy(*keys, "acc").orderBy("dev")
    prev_dev = F.lag("dev").over(by_lag)
    cols = []
    for m in measures:
        inc = (F.when(F.col("dev") == 1, F.col(m))
               .when(prev_dev == F.col("dev") - 1, F.col(m) - F.lag(m).over(by_lag)))
        cols.append(inc.alias(f"inc_{m}"))
    return cells.select(*keys, "acc", "dev", *cols)


def to_cumulative(increments: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                  measures: Sequence[str] = ("rpt_loss", "paid_loss")) -> DataFrame:
    """Running totals along lags: ``cum_<m>``; null from the first gap or null increment on.

    A total at ``dev`` is defined when every lag 1..dev has a non-null increment, i.e. when
    the running count of non-null increments equals ``dev``.
    """
    keys = list(keys)
    upto = (Window.partitionBy(*keys, "acc").orderBy("dev")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cols = []
    for m in measures:
        inc = F.col(f"inc_{m}")
        cum = F.when(F.count(inc).over(upto) == F.col("dev"), F.sum(inc).over(upto))
        cols.append(cum.alias(f"cum_{m}"))
    return increments.select(*keys, "acc", "dev", *cols)

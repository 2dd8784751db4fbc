"""Chain-ladder reserves: each year projected by the past development of its segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossweave.operators.cells import DEFAULT_KEYS


def chain_ladder_reserves(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Ultimate loss and reserve per accident year from volume-weighted development factors.

    The factor from lag d to d + 1 is the loss at d + 1 over the loss at d, both summed over the
    years where both are known.  A cell with conflicting figures, or past the diagonal of the last
    accident year, is unknown.  ``latest`` is the year's last known loss; ``ultimate`` is that
    times all later factors and ``reserve`` the difference.  A value that needs an unknown cell or
    an undefined factor is null.  Zero and negative losses count.

    One shuffle by segment: a year becomes one row with an array of losses by lag, and a segment's
    factors are window sums over its few years.
    """
    keys = list(keys)
    segment = Window.partitionBy(*keys)
    low, high = F.min("rpt_loss"), F.max("rpt_loss")
    rows = (cells.repartition(*keys).groupBy(*keys, "acc", "dev")
            .agg(F.when(low == high, low).alias("loss"))
            .withColumn("_first", F.min("acc").over(segment))
            .withColumn("_span", F.max("acc").over(segment) - F.col("_first") + 1)
            .withColumn("_lags", F.max("dev").over(segment)))
    known = F.col("acc") - F.col("_first") + F.col("dev") <= F.col("_span")
    rows = rows.withColumn("loss", F.when(known, F.col("loss")))
    year = Window.partitionBy(*keys, "acc").orderBy("dev").rangeBetween(1, 1)
    lag = Window.partitionBy(*keys, "dev")
    later = F.first("loss").over(year)
    rows = rows.withColumn("_later", later)
    both = F.col("loss").isNotNull() & F.col("_later").isNotNull()
    rows = rows.withColumn("_factor", F.try_divide(
        F.sum(F.when(both, F.col("_later"))).over(lag),
        F.sum(F.when(both, F.col("loss"))).over(lag)))
    factors = F.map_from_entries(F.collect_set(
        F.when(F.col("_factor").isNotNull(), F.struct("dev", "_factor"))).over(segment))
    last = F.max(F.when(F.col("loss").isNotNull(), F.struct("dev", "loss")))
    years = rows.withColumn("_factors", factors).groupBy(*keys, "acc").agg(
        last.alias("_last"), F.first("_factors").alias("_factors"), F.first("_lags").alias("_lags"))
    steps = F.when(F.col("_last.dev") < F.col("_lags"),
                   F.sequence(F.col("_last.dev"), F.col("_lags") - 1)).otherwise(F.array())
    ultimate = F.aggregate(steps, F.col("_last.loss"),
                           lambda loss, d: loss * F.try_element_at("_factors", d))
    return (years.select(*keys, "acc", F.col("_last.dev").alias("latest_dev"),
                         F.col("_last.loss").alias("latest"), ultimate.alias("ultimate"))
            .withColumn("reserve", F.col("ultimate") - F.col("latest")))

"""The wide variable tables hold the values of the long score table, element by element."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import functions as F

from lossweave.functions.numeric import keyed_normal
from lossweave.operators import scoring as G
from lossweave.plans.inputs import portfolio_clean_cells, portfolio_draws

KEYS = ["segment_id", "chain", "draw"]


def _elements(spark, table):
    """{(segment, chain, draw, element number): value} of one stored table."""
    frame = spark.table(f"wide_{table}")
    found = {}
    for row in frame.collect():
        for i, value in enumerate(row[3:], 1):
            if value is not None:
                found[(*row[:3], i)] = value
    return found, len(frame.columns) - 3


def _same(stored, expected):
    assert set(stored) == set(expected) and expected
    for key, value in expected.items():
        assert math.isclose(stored[key], value, rel_tol=1e-9, abs_tol=1e-6), key


def test_two_prediction_jobs_draw_different_noise(spark, small_dir):
    cells, draws = portfolio_clean_cells(spark, small_dir), portfolio_draws(spark, small_dir)
    one = G.predict_cumulative(cells, draws).select(*KEYS, "acc", "dev", "cum_pred")
    two = G.predict_incremental(cells, draws).select(*KEYS, "acc", "dev",
                                                     F.col("cum_pred").alias("other"))
    both = one.join(two, [*KEYS, "acc", "dev"])
    # Draws with an enormous variance overflow or vanish under any noise.
    both = both.where("cum_pred > 0 and cum_pred < double('infinity')")
    assert both.count() and both.where("cum_pred = other").count() == 0


def test_each_triangle_is_scanned_once(spark, small_dir):
    cells, draws = portfolio_clean_cells(spark, small_dir), portfolio_draws(spark, small_dir)
    plan = G.full_mu(cells, draws)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 4  # reported, paid, premium, draws


def test_prediction_noise_is_standard_normal(spark, small_dir):
    """Mean, deviation and tails of every kind of prediction, and none shares its noise."""
    cells, draws = portfolio_clean_cells(spark, small_dir), portfolio_draws(spark, small_dir)
    jobs = {"cum_pred": G.predict_cumulative(cells, draws)}
    for diagonal in ("current", "next", "ultimate"):
        jobs[diagonal] = G.predict_diagonal(cells, draws, diagonal).withColumnRenamed("pred", diagonal)
    noise = {}
    for name, found in jobs.items():
        # An enormous deviation overflows or vanishes under any noise.
        noise[name] = found.where(f"sig < 50 and {name} is not null").select(
            *KEYS, "acc", "dev", ((F.log(name) - F.col("mu")) / F.col("sig")).alias(f"z_{name}"))
        n, mean, sd, tail = noise[name].agg(
            F.count("*"), F.avg(f"z_{name}"), F.stddev(f"z_{name}"),
            F.avg((F.abs(f"z_{name}") > 1.96).cast("int"))).first()
        assert abs(mean) < 4 / n**0.5 and abs(sd - 1) < 3 / n**0.5
        assert abs(tail - 0.05) < 4 * (0.05 * 0.95 / n) ** 0.5
    for name in ("current", "next", "ultimate"):
        both = noise[name].join(noise["cum_pred"], [*KEYS, "acc", "dev"])
        assert abs(both.agg(F.corr(f"z_{name}", "z_cum_pred")).first()[0]) < 4 / both.count() ** 0.5


def test_noise_reaches_far_into_the_tails(spark):
    """Values of keyed noise follow the normal law beyond four deviations."""
    rows = 4_000_000
    z = spark.range(rows).select(keyed_normal(1, "tails", "id").alias("z"))
    for limit in (3.0, 4.0, 4.5):
        expected = rows * 2 * NormalDist().cdf(-limit)
        assert abs(z.where(F.abs("z") > limit).count() - expected) < 4 * expected**0.5

"""Quantiles of posterior and posterior predictive distributions.

A predictive distribution here is an equal-weight mixture over a segment's draws: of lognormal
losses for one cell, of their sums for a whole segment.  ``totals`` finds its quantiles from the
distribution function, one group of draws at a time, without drawing losses.  The sampler
settings fix the number of draws, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossweave.functions.partitioning import cut_lineage
from lossweave.operators.cells import DEFAULT_KEYS, grid_frame, upper_triangle, with_indices
from lossweave.operators.draws import DRAW_KEYS
from lossweave.operators.scoring import (
    diagonal_pairs,
    grid_pairs,
    pair_cells_with_draws,
    prepared_draws,
)
from lossweave.operators.totals import portfolio_quantiles, segment_terms, total_quantiles

ONE_TERM_SIMULATIONS = 256  # only for a first guess: without other terms the law is exact


def _qname(p: float) -> str:
    return f"q{int(round(p * 100)):02d}"


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """n and linearly interpolated quantiles (position p (n - 1)) of ``value`` per group."""
    out = df.groupBy(*group_cols).agg(F.count(value).alias("n"),
                                      F.percentile(value, list(probs)).alias("_q"))
    return out.select(*group_cols, "n", *[F.col("_q")[i].alias(_qname(p))
                                           for i, p in enumerate(probs)])


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value: str,
                     probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """n and approximate quantiles; each is an observed value with rank error <= n / accuracy."""
    out = df.groupBy(*group_cols).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return out.select(*group_cols, "n", *[F.col("_q")[i].alias(_qname(p))
                                           for i, p in enumerate(probs)])


def mixture_quantiles(components: DataFrame, groups: Sequence[str], probs: Sequence[float],
                      mu: str = "mu", sig: str = "sig") -> DataFrame:
    """Quantiles of the equal-weight mixture of LogNormal(mu, sig) components per group.

    Returns ``groups`` and a column ``qNN`` on the money scale for each of ``probs``.  Components
    without a mean or deviation are ignored.
    """
    terms = components.where(F.col(mu).isNotNull() & F.col(sig).isNotNull()).select(
        *groups, F.array(mu).alias("_mus"), F.col(sig).alias("_sig"))
    return total_quantiles(terms, groups, probs, simulations=ONE_TERM_SIMULATIONS)


def expected_ultimate_quantiles(cells: DataFrame, draws: DataFrame,
                                probs: Sequence[float] = (0.05, 0.5, 0.95),
                                keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Quantiles over draws of exp(mu) at each year's last lag: the noise-free ultimate."""
    keys = list(keys)
    pairs = diagonal_pairs(cells, draws, "ultimate", keys).withColumn("_em", F.exp("mu"))
    return exact_quantiles(pairs, [*keys, "acc"], "_em", probs)


def approx_full_mu_quantiles(cells: DataFrame, draws: DataFrame,
                             probs: Sequence[float] = (0.05, 0.5, 0.95),
                             keys: Sequence[str] = DEFAULT_KEYS,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles over draws of each grid cell's mu, for very large score tables."""
    keys = list(keys)
    pairs = grid_pairs(cells, draws, keys)
    return approx_quantiles(pairs, [*keys, "acc", "dev"], "mu", probs, accuracy)


def reserve_runoff(cells: DataFrame, draws: DataFrame,
                   probs: Sequence[float] = (0.05, 0.5, 0.95),
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Quantiles over draws of the loss expected to emerge in each future calendar year.

    A future cell's emergence is its exp(mu) minus that of the lag before, free of prediction
    noise.  A draw's emergence is summed over the future cells of a calendar year.
    """
    keys = list(keys)
    future = grid_frame(cells, keys).where(F.col("cal") > F.col("current_cal"))
    pairs = pair_cells_with_draws(future, prepared_draws(draws, keys), keys)
    before = (F.col("log_prem") + F.col("log_elr") + F.col("alpha_v")
              + F.try_element_at("beta", F.col("dev") - 1))
    per_draw = pairs.groupBy(
        *keys, *DRAW_KEYS, (F.col("min_acc") + F.col("cal") - 1).cast("int").alias("cal_year")).agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum(F.exp("mu") - F.exp(before)).alias("_emerging"))
    found = exact_quantiles(per_draw, [*keys, "cal_year", "n_cells"], "_emerging", probs)
    return found.drop("n").select(*keys, "cal_year", "n_cells", *[_qname(p) for p in probs])


def ultimate_loss_quantiles(cells: DataFrame, draws: DataFrame,
                            probs: Sequence[float] = (0.25, 0.5, 0.75),
                            keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Quantiles of each year's predictive ultimate loss (mixture over draws); no means."""
    keys = list(keys)
    comps = diagonal_pairs(cells, draws, "ultimate", keys)
    return mixture_quantiles(comps, [*keys, "acc"], probs, "mu", "sig_v")


def reserve_quantiles(cells: DataFrame, draws: DataFrame,
                      probs: Sequence[float] = (0.05, 0.5, 0.95),
                      keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Quantiles of the outstanding reserve: predictive ultimate minus the latest known loss."""
    keys = list(keys)
    latest = with_indices(cells, keys).where(F.col("cal") == F.col("current_cal")) \
        .select(*keys, "acc", F.col("rpt_loss").alias("latest"))
    ult = ultimate_loss_quantiles(cells, draws, probs, keys)
    out = ult.join(latest, [*keys, "acc"], "left")
    return out.select(*keys, "acc", "latest",
                      *[(F.col(_qname(p)) - F.col("latest")).alias(_qname(p)) for p in probs])


def next_diagonal_forecast_quantiles(cells: DataFrame, draws: DataFrame,
                                     probs: Sequence[float] = (0.05, 0.5, 0.95),
                                     keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Quantiles of next year's cumulative loss for each year that has a next-diagonal cell."""
    keys = list(keys)
    comps = diagonal_pairs(cells, draws, "next", keys).where(F.col("dev").isNotNull())
    return mixture_quantiles(comps, [*keys, "acc", "dev"], probs, "mu", "sig_v")


def holdout_interval_coverage(cells: DataFrame, draws: DataFrame, level: float = 0.9,
                              keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Share of held-out known cells inside their central predictive interval, per segment."""
    keys = list(keys)
    lo_p, hi_p = (1 - level) / 2, 1 - (1 - level) / 2
    held = with_indices(cells, keys).where(F.col("cal") > F.col("current_cal"))
    pairs = pair_cells_with_draws(held, prepared_draws(draws, keys), keys)
    group = [*keys, "acc", "dev"]
    bounds = mixture_quantiles(pairs, group, (lo_p, hi_p), "mu", "sig_v")
    actual = held.select(*group, "rpt_loss")
    inside = (F.col("rpt_loss") >= F.col(_qname(lo_p))) & (F.col("rpt_loss") <= F.col(_qname(hi_p)))
    return bounds.join(actual, group).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.count_if(inside).alias("n_inside")).withColumn(
        "coverage", F.col("n_inside") / F.col("n_holdout"))


def segment_total_ultimate_quantiles(cells: DataFrame, draws: DataFrame,
                                     probs: Sequence[float] = (0.05, 0.5, 0.95),
                                     keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Quantiles of each segment's predictive ultimate loss, summed over its accident years."""
    return total_quantiles(segment_terms(cells, draws, keys), keys, probs)


def portfolio_reserve_quantiles(cells: DataFrame, draws: DataFrame, portfolios: DataFrame,
                                groups: Sequence[str], probs: Sequence[float] = (0.05, 0.5, 0.95),
                                keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Quantiles of the reserve of groups of independent segments.

    ``portfolios`` has one row per segment with its ``groups``.  The reserve is the sum of the
    segments' ultimate losses less ``latest``, their latest known losses; it may be negative.
    Segments without draws are left out.  Returns ``groups, n_segments, latest`` and ``qNN`` columns.
    """
    keys, groups = list(keys), list(groups)
    terms = cut_lineage(segment_terms(cells, draws, keys))
    known = upper_triangle(cells, keys).groupBy(*keys, "acc").agg(
        F.max_by("rpt_loss", "dev").alias("_latest"))
    members = terms.select(*keys).distinct().join(portfolios.select(*keys, *groups), keys)
    latest = members.join(known, keys, "left").groupBy(*groups).agg(
        F.count_distinct(*keys).alias("n_segments"),
        F.coalesce(F.sum("_latest"), F.lit(0.0)).alias("latest"))
    totals = portfolio_quantiles(terms, portfolios, groups, probs, keys)
    same = [latest[c].eqNullSafe(totals[c]) for c in groups]
    return latest.join(totals, same).select(
        *[latest[c] for c in groups], "n_segments", "latest",
        *[(F.col(_qname(p)) - F.col("latest")).alias(_qname(p)) for p in probs])

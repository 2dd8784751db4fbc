"""Distributions of totals: ultimate losses summed over accident years, and over segments.

**One segment.**  Under a draw, the total T is a sum of independent lognormal losses, one per
accident year; over the draws it is their equal-weight mixture.  With M the largest term,
P(T > x) = P(M > x) + P(M <= x < T).  The first part is a product of normal distribution functions
and exact.  The second is a conditional Monte Carlo on the largest term (Asmussen and Kroese,
2006): given all other terms, the chance that a term is the largest and lifts the total over x is
again a normal probability.  The number of simulations is fixed for a segment, whatever the
number of its draws.  Draws whose variance is huge need none at all, as their total is their
largest term.

**Many segments.**  The total of a portfolio adds up independent segments.  Each segment's
distribution becomes a table of values on a fixed grid of probabilities, which is logarithmic in
the upper tail, as one segment's rare disaster can be likely somewhere in a large portfolio.  Two
tables are convolved into one of the same size, so partial sums merge in any order: tasks merge a
few dozen segments each, the next pass merges the results, and so on.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossweave.functions.normal_arrays import even_normals, upper_tail
from lossweave.functions.partitioning import cut_lineage, spread
from lossweave.operators.cells import DEFAULT_KEYS
from lossweave.operators.draws import DRAW_KEYS
from lossweave.operators.scoring import DEFAULT_SEED, draws_fit_triangle, prepared_draws, year_rows

SIMULATIONS = 1 << 13        # per segment, for quantiles of its total
TABLE_SIMULATIONS = 1 << 11  # per segment, for the table that portfolios add up
WIDE = 1.0                   # draws with a larger deviation get half of the simulations
MERGED_TOGETHER = 32         # tables that one task merges before the next pass
NEGLIGIBLE = 18.0            # other terms this far below x (in logs) do not lift a total over it
CERTAIN = 9.0                # deviations from which a normal amount is taken to stay within
LOG_LARGEST = float(np.log(np.finfo(float).max))
LOG_RANGE = 60.0             # amounts this far below a segment's median count as nothing

# Upper ends of the grid's probability slices, counted from the top: 480 equal ones, then 16 for
# each halving of the tail, down to 2^-34.
BODY = np.linspace(1.0, 1 / 16, 481)
EXCEEDED = np.concatenate([BODY, 2.0 ** -np.arange(4 + 1 / 16, 34 + 1 / 32, 1 / 16), [0.0]])
SLICES = -np.diff(EXCEEDED)
POSITIONS = 1 << 20          # more than the pairs of slices


class SegmentTotal:
    """The distribution of ln T for one segment: ``mu`` is draws x years, ``sig`` one per draw."""

    def __init__(self, mu: np.ndarray, sig: np.ndarray, simulations: int, seed: int):
        self.mu, self.sig = mu, sig[:, None]
        share = np.full(len(sig), 0.5 / len(sig))
        wide = sig >= WIDE
        share += 0.5 * (wide / wide.sum() if wide.any() else 1.0 / len(sig))
        # A draw's simulations follow each other and weigh as much as any other draw's.
        picked = np.searchsorted(np.cumsum(share), (np.arange(simulations) + 0.5) / simulations)
        picked = np.minimum(picked, len(sig) - 1)
        used, self.starts, self.counts = np.unique(picked, return_index=True, return_counts=True)
        odds = np.maximum(1.0, share[used] * simulations)
        self.weight = np.repeat(odds / share[used] / self.counts, self.counts)
        self.weight /= self.weight.sum()
        # Terms lie year by year, so that sums over a simulation's years run along the simulations.
        own_mu, own_sig = mu[picked].T, np.broadcast_to(sig[picked], mu[picked].T.shape)
        terms = own_mu + own_sig * even_normals(simulations, mu.shape[1], seed).T
        self.log_total = np.logaddexp.reduce(terms, axis=0)
        self.own_mu, self.own_sig = own_mu.ravel(), own_sig.ravel()
        self.others, self.largest_other = (_without_each(op, terms).ravel()
                                           for op in (np.logaddexp, np.maximum))
        self.above_others = _chance_above((self.largest_other - self.own_mu) / self.own_sig)

    def exceedance(self, t: float) -> float:
        """P(ln T > t)."""
        within = np.log1p(-np.minimum(_chance_above((t - self.mu) / self.sig), 1 - 1e-16)).sum(1)
        largest = -np.expm1(within).mean()
        # Chances, given all other terms, that one more term lifts the largest (``above``) and the
        # total (``lifted``) over t; certain where the others do so already.
        open_ = self.largest_other < t
        above = _chance_above(np.where(open_, (t - self.own_mu) / self.own_sig, -np.inf))
        lifted, first = above.copy(), np.zeros(above.shape)
        near = np.flatnonzero(open_ & (self.others > t - NEGLIGIBLE))
        others = self.others[near]
        room = np.where(others < t, t + np.log(-np.expm1(np.minimum(others - t, -1e-300))), -np.inf)
        lifted[near] = _chance_above((room - self.own_mu[near]) / self.own_sig[near])
        # The same, if the term is also the largest one: precise in the upper tail.
        first[near] = np.minimum(lifted[near], self.above_others[near]) - above[near]
        years = self.mu.shape[1]
        more, top, first = (self.weight * x.reshape(years, -1).sum(0)
                            for x in (lifted - above, above, first))
        more, top = more / years, top / years
        # The chance is that of the largest term and ``more``.  Two controls have a known mean; how much
        # of each to use follows from the least variance within the draws, and is none without any.
        controls = np.stack([top, first - more])
        errors = np.array([controls[0].sum() - largest, controls[1].sum()])
        apart, centred = self._within_draws(controls), self._within_draws(more[None])[0]
        used = np.linalg.lstsq(apart @ apart.T, apart @ centred, rcond=1e-10)[0]
        return float(np.clip(largest + more.sum() - used @ errors, largest, 1.0))

    def _within_draws(self, values: np.ndarray) -> np.ndarray:
        """Values less their mean over the simulations of the same draw."""
        means = np.add.reduceat(values, self.starts, axis=1) / self.counts
        return values - np.repeat(means, self.counts, axis=1)

    def sampled(self, exceeded: np.ndarray) -> np.ndarray:
        """Rough values of ln T by the share of simulations above them."""
        order = np.argsort(-self.log_total)
        above = np.cumsum(self.weight[order])
        return np.interp(exceeded, above / above[-1], self.log_total[order])

    def quantile(self, p: float, tolerance: float = 0.001) -> float:
        """ln of the total's p-quantile."""
        low, high = self.sampled(np.array([min(1.0, 1.03 - p), max(0.0, 0.97 - p)]))
        step = max(0.1, high - low)
        while (at_low := self.exceedance(low) - (1 - p)) < 0:
            low, step = low - step, 2 * step
        while (at_high := self.exceedance(high) - (1 - p)) > 0:
            high, step = high + step, 2 * step
        side = 0
        while high - low > tolerance:
            middle = (low * at_high - high * at_low) / (at_high - at_low)
            if not low + tolerance / 4 < middle < high - tolerance / 4 or abs(side) > 3:
                middle, side = (low + high) / 2, 0
            at = self.exceedance(middle) - (1 - p)
            if at > 0:
                low, at_low, at_high = middle, at, at_high / (2 if side > 0 else 1)
                side = max(side, 0) + 1
            else:
                high, at_high, at_low = middle, at, at_low / (2 if side < 0 else 1)
                side = min(side, 0) - 1
        return (low + high) / 2

    def table(self) -> np.ndarray:
        """Values of T on the grid, one for the middle of each slice of probability."""
        body = self.sampled(np.linspace(0.999, 0.001, 81))
        tops = self.mu.max(1, keepdims=True) + self.sig * np.arange(2.0, 7.5, 0.5)
        tail = np.quantile(tops[tops > body[-1]], np.linspace(0, 1, 49)) if (tops > body[-1]).any() else []
        nodes = np.unique(np.clip(np.concatenate([body, tail, [body[0] - 5 * (body[40] - body[0])]]),
                                  body[40] - LOG_RANGE, LOG_LARGEST))
        above = np.minimum.accumulate(np.clip([self.exceedance(t) for t in nodes], 1e-300, 1 - 1e-12))
        middle = (EXCEEDED[1:] + EXCEEDED[:-1]) / 2
        odds = lambda q: np.log(q) - np.log1p(-q)
        found = np.interp(-odds(middle), -odds(above), nodes)
        values = np.where((middle < above[-1]) & (nodes[-1] >= LOG_LARGEST), np.inf, np.exp(found))
        if self.sig.max() > WIDE:
            return values
        # Sums of many moderate segments are narrow, so even a small error of the mean would show.
        return values * (np.exp(self.mu + self.sig**2 / 2).sum(1).mean() / (values * SLICES).sum())


def _chance_above(z: np.ndarray) -> np.ndarray:
    """``upper_tail``, computed only where it is neither 0 nor 1 for any practical purpose."""
    chance = (z < 0).astype(float)
    open_ = np.nonzero(np.abs(z) < CERTAIN)
    chance[open_] = upper_tail(z[open_])
    return chance


def _without_each(op: np.ufunc, terms: np.ndarray) -> np.ndarray:
    """``op`` over all rows but one, for each row; -infinity where there is no other."""
    none = np.full((1, terms.shape[1]), -np.inf)
    before = np.vstack([none, op.accumulate(terms, axis=0)[:-1]])
    after = np.vstack([op.accumulate(terms[::-1], axis=0)[-2::-1], none])
    return op(before, after)


def add_tables(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The table of the sum of two independent amounts."""
    with np.errstate(over="ignore"):
        sums = np.add.outer(a, b).ravel()
    # Sorted as whole numbers that end in the position: for amounts from 0 on, their bits order them.
    # The rows are sorted already, which a merging sort makes use of.
    keys = (sums.view(np.int64) & -POSITIONS) | np.arange(len(sums))
    keys.sort(kind="stable")
    order = keys[::-1] & (POSITIONS - 1)
    sums, mass = sums[order], np.multiply.outer(SLICES, SLICES).ravel()[order]
    above = np.cumsum(mass) - mass / 2
    ends = np.searchsorted(above, EXCEEDED[::-1][:-1])
    ends = np.minimum(ends, len(sums) - 1)
    finite = np.where(np.isinf(sums), 0.0, sums)
    scale = max(finite.max(), 1.0)
    total = np.add.reduceat(finite / scale * mass, ends) / np.add.reduceat(mass, ends)
    with np.errstate(over="ignore"):
        return np.where(np.isinf(sums[ends]), np.inf, total * scale)[::-1]


def add_all(tables: list[np.ndarray]) -> np.ndarray:
    while len(tables) > 1:
        tables = [add_tables(*tables[k:k + 2]) if k + 1 < len(tables) else tables[k]
                  for k in range(0, len(tables), 2)]
    return tables[0]


def _quantile_names(probs: Sequence[float]) -> list[str]:
    return [f"q{round(100 * p):02d}" for p in probs]


def _kinds(df: DataFrame, columns: Sequence[str]) -> str:
    return "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in columns)


def _total_of(rows: pa.Table, simulations: int, seed: int, names: Sequence[str]) -> SegmentTotal:
    """The total of one group's rows: a list of log means (null: no such term) and a deviation."""
    means = rows.column("_mus").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    mu = np.where(np.isnan(means.astype(float)), -1e12, means.astype(float)).reshape(rows.num_rows, -1)
    key = repr([rows.column(c)[0].as_py() for c in names]).encode()
    return SegmentTotal(mu, rows.column("_sig").to_numpy(), simulations, zlib.crc32(key, seed))


def total_quantiles(terms: DataFrame, groups: Sequence[str], probs: Sequence[float],
                    simulations: int = SIMULATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Quantiles of each group's total: ``groups`` and a column ``qNN`` for each of ``probs``.

    ``terms`` has one row per component of the mixture, with the log means of the terms that it
    adds up (``_mus``, equally many in each row of a group) and their deviation (``_sig``).
    """
    groups, names = list(groups), _quantile_names(probs)

    def summarise(rows: pa.Table) -> pa.Table:
        total = _total_of(rows, simulations, seed, groups)
        with np.errstate(over="ignore"):
            found = [np.exp(total.quantile(p)) for p in probs]
        return pa.table([rows.column(c).slice(0, 1) for c in groups] + [pa.array([x]) for x in found],
                        names=[*groups, *names])

    return spread(terms.select(*groups, "_mus", "_sig"), *groups).groupBy(*groups).applyInArrow(
        summarise, _kinds(terms, groups) + ", ".join(f"{q} double" for q in names))


def segment_terms(cells: DataFrame, draws: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per segment and draw, the log means of all years' ultimate losses and their deviation."""
    keys = list(keys)
    years = year_rows(cells, keys).withColumn("_lp", F.log("premium"))
    per_segment = years.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("acc_idx", "_lp"))), lambda s: s["_lp"])
        .alias("_log_prem"), F.max("current_cal").alias("_n_years"), F.max("n_lags").alias("_n_lags"))
    return prepared_draws(draws, keys).join(per_segment, keys).where(
        draws_fit_triangle("_n_years", "_n_lags")).select(
        *keys, *DRAW_KEYS, F.element_at("sig", F.col("_n_lags")).alias("_sig"),
        F.transform("_log_prem", lambda lp, i: lp + F.col("log_elr") + F.element_at("alpha", i + 1)
                    + F.element_at("beta", F.col("_n_lags"))).alias("_mus"))


def portfolio_quantiles(terms: DataFrame, portfolios: DataFrame, groups: Sequence[str],
                        probs: Sequence[float], keys: Sequence[str] = DEFAULT_KEYS,
                        simulations: int = TABLE_SIMULATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Quantiles of totals over independent segments: ``groups`` and ``qNN`` columns.

    ``terms`` comes from ``segment_terms``; ``portfolios`` names the groups of each segment (``keys``).
    The exact probability below a quantile is within a percentage point of the stated one.
    """
    keys, groups = list(keys), list(groups)

    def tabulate(rows: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            table = _total_of(rows, simulations, seed, keys).table()
        return pa.table([*[rows.column(c).slice(0, 1) for c in keys], pa.array([table.tolist()])],
                        names=[*keys, "_table"])

    def merge(rows: pa.Table) -> pa.Table:
        tables = rows.column("_table").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        return pa.table([*[rows.column(c).slice(0, 1) for c in [*groups, "_piece"]],
                         pa.array([add_all(list(tables)).tolist()])], names=[*groups, "_piece", "_table"])

    tables = spread(terms.select(*keys, "_mus", "_sig"), *keys).groupBy(*keys).applyInArrow(
        tabulate, _kinds(terms, keys) + "_table array<double>")
    pieces = cut_lineage(tables.join(portfolios.select(*keys, *groups), keys).select(
        *groups, F.xxhash64(*keys).alias("_piece"), "_table"))
    while True:
        counts = cut_lineage(pieces.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")))
        if (counts.agg(F.max("_n")).first()[0] or 1) == 1:
            break
        same = [pieces[c].eqNullSafe(counts[c]) for c in groups]
        dealt = pieces.join(counts, same).select(*[pieces[c] for c in groups], F.pmod(
            "_piece", F.ceil(F.col("_n") / MERGED_TOGETHER)).alias("_piece"), "_table")
        pieces = cut_lineage(spread(dealt, *groups, "_piece").groupBy(*groups, "_piece").applyInArrow(
            merge, _kinds(pieces, groups) + "_piece long, _table array<double>"))
    at = [int(np.searchsorted(-EXCEEDED, p - 1, "right")) for p in probs]
    return pieces.select(*groups, *[F.element_at("_table", k).alias(q)
                                    for k, q in zip(at, _quantile_names(probs), strict=True)])

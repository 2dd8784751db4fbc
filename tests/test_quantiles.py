"""Predictive quantiles against brute-force computations on inputs built here.

Mixture quantiles are compared with a bisection of the mixture distribution function in NumPy;
segment totals, which have no closed form, with a large NumPy Monte Carlo.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from lossweave.operators import quantiles as Q

PROBS = (0.05, 0.5, 0.95)


def _mixture_quantile(mu: np.ndarray, sig: np.ndarray, p: float) -> float:
    """Money-scale p-quantile of the equal-weight mixture of LogNormal(mu, sig), by bisection."""
    phi = np.vectorize(NormalDist().cdf)
    lo, hi = float(np.min(mu - 12 * sig)), float(np.max(mu + 12 * sig))
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if np.mean(phi((mid - mu) / sig)) < p:
            lo = mid
        else:
            hi = mid
    return math.exp(0.5 * (lo + hi))


def test_mixture_quantiles_match_bisection(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in (1, 2, 3):
        mu = rng.normal(10.0 + g, 0.3, 60)
        sig = rng.uniform(0.05, 1.5, 60)
        if g == 3:
            sig[0] = 40.0  # one very wide component: a heavy-tailed odd case
        rows += [(g, float(m), float(s)) for m, s in zip(mu, sig)]
    rows.append((4, 9.0, 0.2))  # a group with a single component
    rows.append((4, None, 0.2))  # a component without a mean is ignored
    comps = spark.createDataFrame(rows, "g int, mu double, sig double")
    got = {r.g: r for r in Q.mixture_quantiles(comps, ["g"], PROBS).collect()}
    assert len(got) == 4
    for g in (1, 2, 3, 4):
        mu = np.array([m for gg, m, _ in rows if gg == g and m is not None])
        sig = np.array([s for gg, m, s in rows if gg == g and m is not None])
        for p in PROBS:
            want = _mixture_quantile(mu, sig, p)
            assert got[g][f"q{round(100 * p):02d}"] == pytest.approx(want, rel=1e-3), (g, p)


def _synthetic_cells_and_draws(spark, n_draws: int, seed: int, heavy: bool = False):
    """Two 4 x 4 upper triangles and draws with moderate last-lag deviations.

    With ``heavy`` the first draw of each segment gets a last-lag deviation of 10 instead.
    """
    rng = np.random.default_rng(seed)
    cells, draws = [], []
    for seg, first_year in ((7, 2001), (8, 2010)):
        for a in range(4):
            premium = 1000.0 * (1 + a)
            for d in range(1, 5 - a):
                cells.append((seg, first_year + a, d, premium, 500.0 * d * (1 + a), 300.0 * d))
        for k in range(n_draws):
            sig2 = [float(v) for v in rng.uniform(0.01, 0.36, 4)]
            if heavy and k == 0:
                sig2[-1] = 100.0
            draws.append((seg, 1 + k % 2, 1 + k // 2, float(rng.normal(-0.4, 0.05)),
                          [float(v) for v in rng.normal(0.0, 0.2, 3)],
                          [float(v) for v in rng.normal(0.0, 0.2, 3)], sig2))
    cell_df = spark.createDataFrame(cells, "segment_id bigint, acc int, dev int, premium double, "
                                           "rpt_loss double, paid_loss double")
    draw_df = spark.createDataFrame(draws, "segment_id bigint, chain int, draw int, "
                                           "log_elr double, r_alpha array<double>, "
                                           "r_beta array<double>, sig2 array<double>")
    return cells, draws, cell_df, draw_df


@pytest.mark.parametrize("heavy", [False, True], ids=["moderate", "one-heavy-draw"])
def test_segment_total_quantiles_match_monte_carlo(spark, heavy):
    cells, draws, cell_df, draw_df = _synthetic_cells_and_draws(spark, 200, 11, heavy)
    got = {r.segment_id: r for r in
           Q.segment_total_ultimate_quantiles(cell_df, draw_df, PROBS).collect()}
    rng = np.random.default_rng(3)
    for seg in (7, 8):
        prem = np.log(sorted({(c[1], c[3]) for c in cells if c[0] == seg}))[:, 1]
        totals = []
        for _, _, _, log_elr, r_alpha, r_beta, sig2 in (d for d in draws if d[0] == seg):
            alpha = np.array([0.0, *r_alpha])
            mu = prem + log_elr + alpha + 0.0  # beta at the last lag is the zero anchor
            z = rng.standard_normal((20000, len(mu)))
            totals.append(np.exp(mu + math.sqrt(sig2[-1]) * z).sum(axis=1))
        totals = np.concatenate(totals)
        for p in PROBS:
            want = float(np.quantile(totals, p))
            assert getattr(got[seg], f"q{int(round(p * 100)):02d}") == pytest.approx(
                want, rel=0.02), (seg, p)


def test_ultimate_quantiles_are_ordered_and_reserves_subtract_latest(spark):
    _, _, cell_df, draw_df = _synthetic_cells_and_draws(spark, 100, 4)
    ult = {(r.segment_id, r.acc): r for r in
           Q.ultimate_loss_quantiles(cell_df, draw_df).collect()}
    assert len(ult) == 8
    for r in ult.values():
        assert 0 < r.q25 <= r.q50 <= r.q75
    res = Q.reserve_quantiles(cell_df, draw_df, probs=(0.25, 0.5, 0.75)).collect()
    for r in res:
        u = ult[(r.segment_id, r.acc)]
        assert r.q50 == pytest.approx(u.q50 - r.latest, rel=1e-12, abs=1e-9)


def test_one_extreme_component_does_not_disturb_the_mixture(spark):
    rng = np.random.default_rng(6)
    mu, sig = rng.normal(10, 1, 100), rng.uniform(0.1, 0.5, 100)
    sig[40] = 300_000.0
    rows = [(1, float(m), float(s)) for m, s in zip(mu, sig, strict=True)]
    probs = (0.05, 0.25, 0.5, 0.75, 0.95)
    found = Q.mixture_quantiles(spark.createDataFrame(rows, "g long, mu double, sig double"),
                                ["g"], probs).first()
    cdf = lambda t: np.mean([NormalDist(m, s).cdf(t) for m, s in zip(mu, sig, strict=True)])
    for p in probs:
        value = np.log(found[f"q{round(100 * p):02d}"])
        assert cdf(value - 0.01) <= p <= cdf(value + 0.01)

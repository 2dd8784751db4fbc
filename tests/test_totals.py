"""Totals over accident years and over segments against plain Monte Carlo on invented losses."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lossweave.operators import quantiles as Q
from lossweave.operators import totals as T
from tests.test_quantiles import PROBS, _synthetic_cells_and_draws


def _law(kind: str, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    deviations = {"narrow": rng.uniform(0.05, 0.3, 50), "moderate": rng.uniform(0.8, 1.2, 50),
                  "mixed": np.exp(rng.normal(-1, 1.2, 50))}
    return rng.normal(8, 0.4, 8) + rng.normal(0, 0.1, (50, 8)), deviations[kind]


@pytest.mark.parametrize("kind", ["narrow", "moderate", "mixed"])
def test_chances_of_a_total_match_simulated_losses(kind):
    rng = np.random.default_rng(2)
    mu, sig = _law(kind, rng)
    total = T.SegmentTotal(mu, sig, T.SIMULATIONS, 1)
    losses = np.exp(mu + sig[:, None] * rng.standard_normal((20_000, *mu.shape))).sum(2)
    for p in PROBS:  # errors of plain simulation would have a deviation of 0.0055 at the median
        t = float(np.quantile(losses, p))
        assert total.exceedance(np.log(t)) == pytest.approx(1 - p, abs=0.005)
        assert np.exp(total.quantile(p)) == pytest.approx(t, rel=0.02)
    far = float(np.quantile(losses, 0.999))
    assert total.exceedance(np.log(far)) == pytest.approx(0.001, abs=0.0005)


def test_rare_disasters_are_as_likely_as_their_largest_loss():
    """Where only one of many draws can reach an amount, simulations alone see too little of it."""
    mu, sig = np.random.default_rng(5).normal(14, 0.4, (100, 10)), np.array([0.2] * 99 + [633.0])
    total = T.SegmentTotal(mu, sig, T.TABLE_SIMULATIONS, 1)
    for t in np.linspace(100.0, 700.0, 13):
        within = [1 - 0.5 * math.erfc((t - m) / 633.0 / math.sqrt(2.0)) for m in mu[-1]]
        assert total.exceedance(t) == pytest.approx((1 - math.prod(within)) / 100, rel=0.05)
    mu, sig = mu[-1:], sig[-1:] / 4
    total = T.SegmentTotal(np.repeat(mu, 2000, axis=0), np.repeat(sig, 2000), T.TABLE_SIMULATIONS, 1)
    within = [1 - 0.5 * math.erfc((600.0 - m) / sig[0] / math.sqrt(2.0)) for m in mu[0]]
    assert total.exceedance(600.0) == pytest.approx(1 - math.prod(within), rel=0.05)


def test_sums_of_equal_and_infinite_amounts():
    plain = np.sort(np.random.default_rng(3).lognormal(10, 1, len(T.SLICES)))
    assert T.add_tables(plain, np.zeros(len(plain))) == pytest.approx(plain, rel=1e-6)
    endless = np.where(np.arange(len(plain)) < 240, plain, np.inf)
    found = T.add_tables(endless, plain)
    assert T.SLICES[np.isinf(found)].sum() == pytest.approx(T.SLICES[240:].sum(), abs=0.003)
    assert (np.diff(found[np.isfinite(found)]) >= 0).all()


def test_a_draw_too_wide_for_doubles_gives_infinite_losses():
    table = T.SegmentTotal(np.full((10, 3), 8.0), np.array([0.1] * 8 + [5000.0] * 2), 1024, 1).table()
    share = T.SLICES[np.isinf(table)].sum()
    assert share == pytest.approx(0.2 * 0.83, abs=0.02)  # one of three terms beyond e^709
    assert (np.diff(table[np.isfinite(table)]) >= 0).all()


@pytest.mark.parametrize("wide", [0, 2])
def test_merged_tables_match_simulated_portfolios(wide):
    rng = np.random.default_rng(wide)
    laws = [_law("mixed" if k < wide else "narrow", rng) for k in range(12)]
    portfolio = np.zeros(200_000)
    for k in range(120):
        mu, sig = laws[k % 12]
        draw = rng.integers(0, len(sig), len(portfolio))
        portfolio += np.exp(mu[draw] + sig[draw, None] * rng.standard_normal((len(portfolio), 8))).sum(1)
    tables = [T.SegmentTotal(mu, sig, T.TABLE_SIMULATIONS, k).table() for k, (mu, sig) in enumerate(laws)]
    merged = T.add_all([T.add_all(tables)] * 10)
    for p in PROBS:
        value = merged[np.searchsorted(-T.EXCEEDED, p - 1, "right") - 1]
        assert (portfolio <= value).mean() == pytest.approx(p, abs=0.01)


@pytest.mark.parametrize("together", [32, 2])
def test_portfolio_reserves_match_monte_carlo(spark, monkeypatch, together):
    monkeypatch.setattr(T, "MERGED_TOGETHER", together)
    cells, draws, cell_df, draw_df = _synthetic_cells_and_draws(spark, 60, 5)
    copies = 5  # of both segments, so that several passes merge a portfolio
    shift = spark.range(copies).selectExpr("id * 100 AS _by")
    cell_df, draw_df = (df.crossJoin(shift).selectExpr(
        "segment_id + _by AS segment_id", *df.columns[1:]) for df in (cell_df, draw_df))
    members = spark.createDataFrame(
        [(s + 100 * k, "all", None) for s in (7, 8) for k in range(copies - 1)]
        + [(407, "one", "EUR"), (999, "none", "EUR")], "segment_id long, line string, currency string")
    found = {r["line"]: r for r in Q.portfolio_reserve_quantiles(
        cell_df, draw_df, members, ["line", "currency"], PROBS).collect()}
    assert {line: r["n_segments"] for line, r in found.items()} == {"all": 8, "one": 1}
    rng = np.random.default_rng(9)
    totals = {7: [], 8: []}
    for seg, _, _, log_elr, r_alpha, _, sig2 in draws:
        mu = np.log([1000.0 * (1 + a) for a in range(4)]) + log_elr + np.array([0.0, *r_alpha])
        totals[seg].append(np.exp(mu + sig2[-1] ** 0.5 * rng.standard_normal((4000, 4))).sum(1))
    totals = {seg: np.concatenate(x) for seg, x in totals.items()}
    latest = {seg: sum(max((c[2], c[4]) for c in cells if c[0] == seg and c[1] == year)[1]
                       for year in {c[1] for c in cells if c[0] == seg}) for seg in (7, 8)}
    for line, parts in (("all", [7, 8] * (copies - 1)), ("one", [7])):
        known = sum(latest[seg] for seg in parts)
        assert found[line]["latest"] == known
        reserve = sum(rng.choice(totals[seg], 200_000) for seg in parts) - known
        for p in PROBS:
            assert (reserve <= found[line][f"q{round(100 * p):02d}"]).mean() == pytest.approx(p, abs=0.01)

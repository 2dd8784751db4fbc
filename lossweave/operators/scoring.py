"""Scoring cells under posterior draws: means, likelihoods, predictions and residuals.

Every operator here is one equi-join of cells to the draws of their segment followed by native
Column expressions.  The join output of a segment is its cells times its draws; both are bounded
per segment (triangle size, sampler settings), so the work spreads over segments.  After the
join the rows are hash-partitioned by the segment keys, and every later window or grouping on
(keys, ...) reuses that partitioning without another exchange.

Prediction noise is ``keyed_normal`` of the row's identity, with one stream per operator: the
values survive task retries unchanged, and a predicted increment can be computed from the row
itself because the previous lag's prediction is the same deterministic function of its key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossweave.functions.numeric import (
    inv_gamma_log_density,
    keyed_normal,
    log_normal_density_sum,
    normal_log_density,
    normal_sf,
)
from lossweave.functions.partitioning import spread
from lossweave.operators.cells import DEFAULT_KEYS, grid_frame, positive_log, with_indices
from lossweave.operators.draws import DRAW_KEYS, with_parameters

DEFAULT_SEED = 42
# Prior of the independent-variance model: Normal(mean, sd) on log_elr and the free effects,
# InvGamma(shape, scale) on each lag variance.
LOG_ELR_PRIOR = (-0.4, 3.162)
EFFECT_PRIOR = (0.0, 3.162)
VARIANCE_PRIOR = (0.01, 0.01)


def prepared_draws(draws: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Draws with alpha, beta and sig, hash-partitioned by segment.

    Exact repeats of a (keys, chain, draw) row count once; the partitioning that finds them also
    serves the join to the cells.  Its partition count is pinned, because every draw meets a whole
    triangle there.
    """
    keys = list(keys)
    return with_parameters(spread(draws, *keys).dropDuplicates([*keys, *DRAW_KEYS]))


def draws_fit_triangle(n_years: str = "current_cal", n_lags: str = "n_lags") -> Column:
    """Whether a draw's arrays have one element per accident year and lag of the triangle.

    Written as differences, which keeps the sizes out of the join keys: as keys they would make
    Spark shuffle cells and draws again.
    """
    return ((F.size("alpha") - F.col(n_years) == 0) & (F.size("beta") - F.col(n_lags) == 0)
            & (F.size("sig") - F.col(n_lags) == 0))


def _pair_columns(keys: Sequence[str]) -> list[Column]:
    alpha = F.element_at("alpha", F.col("acc_idx"))
    beta = F.try_element_at(F.col("beta"), F.col("dev"))
    sig = F.try_element_at(F.col("sig"), F.col("dev"))
    return [alpha.alias("alpha_v"), beta.alias("beta_v"), sig.alias("sig_v")]


def pair_cells_with_draws(cells: DataFrame, draws: DataFrame,
                          keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Join indexed cells to the prepared draws of their segment that fit its triangle.

    Cells carry ``acc_idx``, ``dev``, ``premium`` and their segment's ``current_cal`` and ``n_lags``.
    Adds ``log_prem``, ``log_elr``, ``alpha_v`` = alpha[acc_idx], ``beta_v`` = beta[dev],
    ``sig_v`` = sig[dev] and ``mu`` = log_prem + log_elr + alpha + beta (in that order).
    ``beta_v``, ``sig_v`` and ``mu`` are null when ``dev`` is null.
    """
    keys = list(keys)
    pairs = cells.join(draws.select(*keys, *DRAW_KEYS, "log_elr", "alpha", "beta", "sig"),
                       keys).where(draws_fit_triangle())
    pairs = pairs.select("*", F.log("premium").alias("log_prem"), *_pair_columns(keys))
    return pairs.withColumn(
        "mu", F.col("log_prem") + F.col("log_elr") + F.col("alpha_v") + F.col("beta_v"))


def attach_parameters(cells: DataFrame, draws: DataFrame,
                      keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Every clean cell paired with every fitting draw of its segment and its parameters."""
    keys = list(keys)
    pairs = pair_cells_with_draws(with_indices(cells, keys), prepared_draws(draws, keys),
                                  keys)
    return pairs.select(*keys, *DRAW_KEYS, "acc", "dev", "log_prem", "log_elr",
                        F.col("alpha_v").alias("alpha"), F.col("beta_v").alias("beta"),
                        F.col("sig_v").alias("sig"))


def linear_predictor(cells: DataFrame, draws: DataFrame,
                     keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """``mu = log_prem + log_elr + alpha[acc_idx] + beta[dev]`` per clean cell and draw."""
    keys = list(keys)
    pairs = pair_cells_with_draws(with_indices(cells, keys), prepared_draws(draws, keys),
                                  keys)
    return pairs.select(*keys, *DRAW_KEYS, "acc", "dev", "log_prem", "log_elr",
                        F.col("alpha_v").alias("alpha"), F.col("beta_v").alias("beta"), "mu")


def grid_pairs(cells: DataFrame, draws: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
               ) -> DataFrame:
    """Every complete-grid cell paired with every fitting draw of its segment."""
    keys = list(keys)
    return pair_cells_with_draws(grid_frame(cells, keys), prepared_draws(draws, keys), keys)


def full_mu(cells: DataFrame, draws: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The log-scale mean of every grid cell (held-out and future included) under every draw."""
    return grid_pairs(cells, draws, keys).select(*keys, *DRAW_KEYS, "acc", "dev", "mu")


def training_mu(cells: DataFrame, draws: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
                ) -> DataFrame:
    """mu of every training cell (cal <= current_cal), numbered as the training vector.

    ``rowid`` numbers a segment's training cells from 1 by lag, then accident year.
    """
    keys = list(keys)
    indexed = with_indices(cells, keys).where(F.col("cal") <= F.col("current_cal"))
    indexed = indexed.withColumn(
        "rowid", F.row_number().over(Window.partitionBy(*keys).orderBy("dev", "acc")).cast("int"))
    pairs = pair_cells_with_draws(indexed, prepared_draws(draws, keys), keys)
    return pairs.select(*keys, *DRAW_KEYS, "acc", "dev", "rowid", "mu")


def log_likelihood_column(loss: str = "rpt_loss") -> Column:
    """Normal log density of ln(loss) given ``mu`` and ``sig_v``; null for unknown loss."""
    return normal_log_density(positive_log(F.col(loss)), F.col("mu"), F.col("sig_v"))


def pointwise_log_likelihood(cells: DataFrame, draws: DataFrame,
                             keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Log density of each grid cell's ln(rpt_loss) under Normal(mu, sig[dev])."""
    return grid_pairs(cells, draws, keys).select(
        *keys, *DRAW_KEYS, "acc", "dev", log_likelihood_column().alias("log_lik"))


def lognormal_log_likelihood(cells: DataFrame, draws: DataFrame,
                             keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Money-scale lognormal log density: the log-scale density minus ln(rpt_loss)."""
    ll = log_likelihood_column() - positive_log(F.col("rpt_loss"))
    return grid_pairs(cells, draws, keys).select(*keys, *DRAW_KEYS, "acc", "dev",
                                                 ll.alias("log_lik_money"))


def predicted(mu: Column, sig: Column, noise: Column) -> Column:
    """exp(mu + sig * z); overflow gives +Infinity."""
    return F.exp(mu + sig * noise)


def cumulative_prediction(seed: int, keys: Sequence[str], stream: str = "cum_pred",
                          lag_offset: int = 0) -> Column:
    """The predicted cumulative loss of the row's cell, or of its lag ``dev - lag_offset``."""
    dev = F.col("dev") - F.lit(lag_offset) if lag_offset else F.col("dev")
    if lag_offset:
        beta = F.try_element_at(F.col("beta"), dev)
        sig = F.try_element_at(F.col("sig"), dev)
        mu = F.col("log_prem") + F.col("log_elr") + F.col("alpha_v") + beta
    else:
        sig, mu = F.col("sig_v"), F.col("mu")
    noise = keyed_normal(seed, stream, *keys, "chain", "draw", "acc", dev)
    return predicted(mu, sig, noise)


def with_predictions(pairs: DataFrame, seed: int = DEFAULT_SEED,
                     keys: Sequence[str] = DEFAULT_KEYS, stream: str = "cum_pred") -> DataFrame:
    """Add ``cum_pred`` and ``inc_pred`` (cum_pred minus the same draw's cum_pred at dev - 1).

    Each query names its own noise ``stream``, so predictions of two queries are independent.
    """
    keys = list(keys)
    cum = cumulative_prediction(seed, keys, stream)
    prev = cumulative_prediction(seed, keys, stream, lag_offset=1)
    return (pairs.withColumn("cum_pred", cum)
            .withColumn("inc_pred", F.when(F.col("dev") == 1, F.col("cum_pred"))
                        .otherwise(F.col("cum_pred") - prev)))


def actual_increment() -> Column:
    """Actual incremental reported loss on the grid; null where it or lag dev - 1 is unknown."""
    return F.when(F.col("dev") == 1, F.col("rpt_loss")) \
        .otherwise(F.col("rpt_loss") - F.col("prev_rpt_loss"))


def predict_cumulative(cells: DataFrame, draws: DataFrame, seed: int = DEFAULT_SEED,
                       keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One predicted cumulative loss per grid cell and draw: exp(Normal(mu, sig))."""
    keys = list(keys)
    pairs = grid_pairs(cells, draws, keys)
    return pairs.select(*keys, *DRAW_KEYS, "acc", "dev", "mu", F.col("sig_v").alias("sig"),
                        cumulative_prediction(seed, keys, "predict_cumulative").alias("cum_pred"))


def cumulative_residuals(cells: DataFrame, draws: DataFrame, seed: int = DEFAULT_SEED,
                         keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Actual minus predicted cumulative loss, in money; null where the actual is unknown."""
    keys = list(keys)
    pairs = grid_pairs(cells, draws, keys).withColumn("cum_pred",
                                                      cumulative_prediction(
                                                          seed, keys, "cumulative_residuals"))
    return pairs.select(*keys, *DRAW_KEYS, "acc", "dev", F.col("rpt_loss").alias("actual"),
                        "cum_pred", (F.col("rpt_loss") - F.col("cum_pred")).alias("cum_residual"))


def predict_incremental(cells: DataFrame, draws: DataFrame, seed: int = DEFAULT_SEED,
                        keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Each draw's predicted cumulative path turned into predicted increments per lag."""
    keys = list(keys)
    pairs = with_predictions(grid_pairs(cells, draws, keys), seed, keys,
                             "predict_incremental")
    return pairs.select(*keys, *DRAW_KEYS, "acc", "dev", "cum_pred", "inc_pred")


def incremental_residuals(cells: DataFrame, draws: DataFrame, seed: int = DEFAULT_SEED,
                          keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Actual increment minus predicted increment for every grid cell and draw."""
    keys = list(keys)
    pairs = with_predictions(grid_pairs(cells, draws, keys), seed, keys,
                             "incremental_residuals")
    return pairs.select(*keys, *DRAW_KEYS, "acc", "dev", actual_increment().alias("inc_actual"),
                        "inc_pred", (actual_increment() - F.col("inc_pred")).alias("inc_residual"))


def score_cells(cells: DataFrame, draws: DataFrame, seed: int = DEFAULT_SEED,
                keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """All per-cell scores of every grid cell under every draw, from one cum_pred per row."""
    keys = list(keys)
    pairs = with_predictions(grid_pairs(cells, draws, keys), seed, keys,
                             "score_cells")
    return pairs.select(
        *keys, *DRAW_KEYS, "acc", "dev", "mu", F.col("sig_v").alias("sig"),
        log_likelihood_column().alias("log_lik"), "cum_pred",
        (F.col("rpt_loss") - F.col("cum_pred")).alias("cum_residual"), "inc_pred",
        (actual_increment() - F.col("inc_pred")).alias("inc_residual"))


def year_rows(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per segment and accident year with its premium and the segment's indices."""
    return grid_frame(cells, keys).where(F.col("dev") == 1).drop(
        "dev", "rpt_loss", "paid_loss", "prev_rpt_loss", "prev_paid_loss", "cal")


DIAGONALS = {
    # Lag of the year's cell on the current diagonal, the next diagonal, and the last lag.
    "current": lambda: F.col("current_cal") - F.col("acc_idx") + 1,
    "next": lambda: F.col("current_cal") - F.col("acc_idx") + 2,
    "ultimate": lambda: F.col("n_lags"),
}


def diagonal_pairs(cells: DataFrame, draws: DataFrame, diagonal: str,
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Each accident year's cell on a diagonal, paired with every draw.

    ``diagonal`` is ``current`` (cal = current_cal), ``next`` (cal = current_cal + 1) or
    ``ultimate`` (dev = N_d).  Years without such a cell keep their row with a null ``dev``.
    Filtering to one cell per year happens before the join multiplies rows by draws.
    """
    keys = list(keys)
    dev = DIAGONALS[diagonal]()
    years = year_rows(cells, keys).withColumn(
        "dev", F.when((dev >= 1) & (dev <= F.col("n_lags")), dev).cast("int"))
    return pair_cells_with_draws(years, prepared_draws(draws, keys), keys)


def predict_diagonal(cells: DataFrame, draws: DataFrame, diagonal: str,
                     seed: int = DEFAULT_SEED, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One predicted cumulative loss per year and draw on the chosen diagonal (fresh noise)."""
    keys = list(keys)
    pairs = diagonal_pairs(cells, draws, diagonal, keys)
    noise = keyed_normal(seed, f"diagonal_{diagonal}", *keys, "chain", "draw", "acc")
    pred = F.when(F.col("dev").isNotNull(), predicted(F.col("mu"), F.col("sig_v"), noise))
    return pairs.select(*keys, *DRAW_KEYS, "acc", "dev", "mu", F.col("sig_v").alias("sig"),
                        pred.alias("pred"))


def predict_current_diagonal(cells, draws, seed=DEFAULT_SEED, keys=DEFAULT_KEYS):
    """Prediction per accident year on the current valuation diagonal."""
    return predict_diagonal(cells, draws, "current", seed, keys)


def predict_next_diagonal(cells, draws, seed=DEFAULT_SEED, keys=DEFAULT_KEYS):
    """Prediction per accident year on the next calendar diagonal (null when none)."""
    return predict_diagonal(cells, draws, "next", seed, keys)


def predict_ultimate(cells, draws, seed=DEFAULT_SEED, keys=DEFAULT_KEYS):
    """Prediction per accident year at the last lag (ultimate)."""
    return predict_diagonal(cells, draws, "ultimate", seed, keys)


def log_prior_column() -> Column:
    """Full log prior density of a draw's free parameters (no truncation or Jacobian)."""
    m_e, s_e = EFFECT_PRIOR
    m_l, s_l = LOG_ELR_PRIOR
    shape, scale = VARIANCE_PRIOR
    ig = F.aggregate("sig2", F.lit(0.0), lambda acc, v: acc + inv_gamma_log_density(v, shape,
                                                                                     scale))
    elr = (F.lit(-0.5 * math.log(2 * math.pi) - math.log(s_l))
           - F.lit(0.5) * ((F.col("log_elr") - F.lit(m_l)) / F.lit(s_l)) ** 2)
    return (log_normal_density_sum(F.col("r_alpha"), m_e, s_e)
            + log_normal_density_sum(F.col("r_beta"), m_e, s_e) + elr + ig)


def _log_ratios_by_lag(cells: DataFrame, keys: list[str]) -> DataFrame:
    """One row per segment: for each lag, ln(loss / premium) of its training and held-out cells."""
    ratio = F.struct("acc_idx", (positive_log(F.col("rpt_loss")) - F.log("premium")).alias("ratio"))
    training = F.col("cal") <= F.col("current_cal")
    per_lag = (with_indices(cells, keys).where("rpt_loss > 0")
               .groupBy(*keys, "current_cal", "n_lags", "dev")
               .agg(F.collect_list(F.when(training, ratio)).alias("training"),
                    F.collect_list(F.when(~training, ratio)).alias("held_out")))
    return per_lag.groupBy(*keys, "current_cal", "n_lags").agg(
        F.collect_list(F.struct("dev", "training", "held_out")).alias("lags"))


def _draws_with_likelihoods(cells: DataFrame, draws: DataFrame, keys: list[str]) -> DataFrame:
    """Prepared draws with ``ll_train, ll_held_out, n_train, n_held_out``, one row per draw.

    A lag's cells share one deviation, so its sum follows from their number and the sum of their
    squared residuals.  A segment's cells stay in one row and are never multiplied by the draws.
    """
    def likelihood(part: str) -> Column:
        def squares(lag: Column) -> Column:
            return F.aggregate(lag[part], F.lit(0.0), lambda total, cell: total + F.pow(
                cell["ratio"] - F.col("log_elr") - F.element_at("alpha", cell["acc_idx"])
                - F.element_at("beta", lag["dev"]), F.lit(2.0)))

        def of_lag(lag: Column) -> Column:
            sig = F.element_at("sig", lag["dev"])
            return (-F.size(lag[part]) * (F.log(sig) + F.lit(0.5 * math.log(2 * math.pi)))
                    - squares(lag) / (2 * sig * sig))

        return F.aggregate("lags", F.lit(0.0), lambda total, lag: total + of_lag(lag))

    def number(part: str) -> Column:
        return F.aggregate("lags", F.lit(0).cast("long"), lambda n, lag: n + F.size(lag[part]))

    segments = _log_ratios_by_lag(cells, keys)
    return prepared_draws(draws, keys).join(segments, keys).where(draws_fit_triangle()).select(
        "*", likelihood("training").alias("ll_train"), likelihood("held_out").alias("ll_held_out"),
        number("training").alias("n_train"), number("held_out").alias("n_held_out"))


def total_log_likelihood(cells: DataFrame, draws: DataFrame,
                         keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per draw: log likelihood summed over training cells and over all known cells."""
    keys = list(keys)
    return _draws_with_likelihoods(cells, draws, keys).select(
        *keys, *DRAW_KEYS, "ll_train", (F.col("ll_train") + F.col("ll_held_out")).alias("ll_all"),
        "n_train", (F.col("n_train") + F.col("n_held_out")).alias("n_all"))


def log_posterior(cells: DataFrame, draws: DataFrame,
                  keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Training log likelihood plus the log prior density of each draw's free parameters."""
    keys = list(keys)
    scored = _draws_with_likelihoods(cells, draws, keys).withColumn("log_prior", log_prior_column())
    return scored.select(*keys, *DRAW_KEYS, "log_prior",
                         (F.col("ll_train") + F.col("log_prior")).alias("log_post"))


def predictive_tail_probability(cells: DataFrame, draws: DataFrame,
                                keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """P(predicted reported loss > actual) per known cell, averaged over the draws."""
    keys = list(keys)
    pairs = pair_cells_with_draws(with_indices(cells, keys), prepared_draws(draws, keys),
                                  keys)
    z = (F.log("rpt_loss") - F.col("mu")) / F.col("sig_v")
    return pairs.groupBy(*keys, "acc", "dev").agg(
        F.first(F.col("cal") <= F.col("current_cal")).alias("in_training"),
        F.avg(normal_sf(z)).alias("p_exceed"))


def residual_by_calendar_year(cells: DataFrame, draws: DataFrame,
                              keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Standardized log residuals of training cells averaged by segment and diagonal."""
    keys = list(keys)
    pairs = pair_cells_with_draws(
        with_indices(cells, keys).where(F.col("cal") <= F.col("current_cal")),
        prepared_draws(draws, keys), keys)
    r = (F.log("rpt_loss") - F.col("mu")) / F.col("sig_v")
    return pairs.groupBy(*keys, "cal").agg(F.count(F.lit(1)).alias("n"),
                                           F.avg(r).alias("mean_r"),
                                           F.stddev_samp(r).alias("sd_r"))


def waic_by_segment(cells: DataFrame, draws: DataFrame,
                    keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Widely applicable information criterion per segment over its training cells.

    lppd_i = ln mean exp(log_lik) (computed stably around the cell's maximum), p_waic_i =
    sample variance of log_lik; waic = -2 (sum lppd_i - sum p_waic_i).
    """
    keys = list(keys)
    pairs = pair_cells_with_draws(
        with_indices(cells, keys).where(F.col("cal") <= F.col("current_cal")),
        prepared_draws(draws, keys), keys).withColumn("log_lik", log_likelihood_column())
    cell = Window.partitionBy(*keys, "acc", "dev")
    per_cell = (pairs.withColumn("_max", F.max("log_lik").over(cell))
                .groupBy(*keys, "acc", "dev")
                .agg((F.first("_max") + F.log(F.avg(F.exp(F.col("log_lik") - F.col("_max")))))
                     .alias("lppd_i"),
                     F.var_samp("log_lik").alias("v_i")))
    return per_cell.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("lppd_i").alias("lppd"),
        F.sum("v_i").alias("p_waic")).withColumn(
        "waic", F.lit(-2.0) * (F.col("lppd") - F.col("p_waic")))

"""Posterior draws: parameter transforms, long and wide layouts, summaries and convergence.

A draws table has one row per (keys, chain, draw) with ``log_elr double`` and the arrays
``r_alpha`` (W - 1 free accident-year effects), ``r_beta`` (D - 1 free lag effects) and
``sig2`` (D lag variances).  All transforms are array expressions on that row; none shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossweave.operators.cells import DEFAULT_KEYS

DRAW_KEYS = ("chain", "draw")
VARIABLES = ("log_elr", "alpha", "beta", "sig2", "sig")
SUMMARY_VARIABLES = ("log_elr", "alpha", "beta", "sig")
SUMMARY_PROBS = (0.05, 0.25, 0.5, 0.75, 0.95)


def anchored_alpha(r_alpha: Column) -> Column:
    """Accident-year effects: 0 followed by the free effects (length W)."""
    return F.array_prepend(r_alpha, F.lit(0.0))


def anchored_beta(r_beta: Column) -> Column:
    """Lag effects: the free effects followed by 0 (length D)."""
    return F.array_append(r_beta, F.lit(0.0))


def sigma_from_variance(sig2: Column) -> Column:
    """Element-wise square root."""
    return F.transform(sig2, lambda v: F.sqrt(v))


def reverse_running_sum(values: Column) -> Column:
    """``out[d] = sum(values[d..D])``: variances that never rise with the lag."""
    return F.transform(values, lambda _, i: F.aggregate(
        F.slice(values, i + 1, F.size(values) - i), F.lit(0.0), lambda acc, x: acc + x))


def anchor_effects(draws: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """``alpha`` = [0] + r_alpha and ``beta`` = r_beta + [0] per draw."""
    return draws.select(*keys, *DRAW_KEYS, anchored_alpha(F.col("r_alpha")).alias("alpha"),
                        anchored_beta(F.col("r_beta")).alias("beta"))


def lag_sigma(draws: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """``sig`` = sqrt(sig2) element-wise per draw."""
    return draws.select(*keys, *DRAW_KEYS, sigma_from_variance(F.col("sig2")).alias("sig"))


def monotone_variance(draws: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                      increments: str = "sig2") -> DataFrame:
    """Read ``increments`` as v[1..D] and return ``sig2_mono[d] = sum(v[d..D])``."""
    return draws.select(*keys, *DRAW_KEYS,
                        reverse_running_sum(F.col(increments)).alias("sig2_mono"))


def with_parameters(draws: DataFrame) -> DataFrame:
    """Add the anchored ``alpha``, ``beta`` and the lag standard deviations ``sig``."""
    return (draws
            .withColumn("alpha", anchored_alpha(F.col("r_alpha")))
            .withColumn("beta", anchored_beta(F.col("r_beta")))
            .withColumn("sig", sigma_from_variance(F.col("sig2"))))


def _variable_entries(name: str) -> Column:
    """Array of (variable, idx, value) structs for one variable of a draw row."""
    if name == "log_elr":
        return F.array(F.struct(F.lit("log_elr").alias("variable"),
                                F.lit(None).cast("int").alias("idx"),
                                F.col("log_elr").alias("value")))
    source = {"alpha": anchored_alpha(F.col("r_alpha")),
              "beta": anchored_beta(F.col("r_beta")),
              "sig2": F.col("sig2"),
              "sig": sigma_from_variance(F.col("sig2"))}[name]
    return F.transform(source, lambda x, i: F.struct(
        F.lit(name).alias("variable"), (i + 1).cast("int").alias("idx"),
        x.cast("double").alias("value")))


def select_variables(draws: DataFrame, variables: Sequence[str] | None = None,
                     keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Named variables in long form: ``(keys, chain, draw, variable, idx, value)``.

    Names come from ``log_elr``, ``alpha``, ``beta``, ``sig2`` and ``sig``; the default is all
    five, repeats count once and an unknown name raises ``ValueError``.  ``idx`` is 1-based
    and null for the scalar ``log_elr``.  One explode per draw row, no union of scans.
    """
    names = list(dict.fromkeys(variables if variables is not None else VARIABLES))
    unknown = [n for n in names if n not in VARIABLES]
    if unknown:
        raise ValueError(f"unknown variables {unknown}; choose from {list(VARIABLES)}")
    if not names:
        raise ValueError("no variables selected")
    entries = F.concat(*[_variable_entries(n) for n in names]) if len(names) > 1 \
        else _variable_entries(names[0])
    return (draws.select(*keys, *DRAW_KEYS, F.explode(entries).alias("e"))
            .select(*keys, *DRAW_KEYS, "e.variable", "e.idx", "e.value"))


def element_label(variable: str, idx: int | None) -> str:
    """``name[i]`` for vector elements, the bare name for scalars."""
    return variable if idx is None else f"{variable}[{idx}]"


def draws_wide(draws: DataFrame, size: int | None = None, variables: Sequence[str] = SUMMARY_VARIABLES,
               keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per draw, one ``name[i]`` column per element, ``size`` elements per vector.

    Without ``size`` it is 10, or the longest vector of ``draws`` if that is longer.  Columns past
    a segment's own length are null.  Elements are read straight out of the
    arrays, so this is a projection with no pivot and no shuffle.
    """
    if size is None:
        longest = draws.agg(F.max(F.greatest(F.size("r_alpha") + 1, F.size("r_beta") + 1,
                                             F.size("sig2")))).first()[0]
        size = max(10, longest or 0)
    sources = {"alpha": anchored_alpha(F.col("r_alpha")),
               "beta": anchored_beta(F.col("r_beta")),
               "sig2": F.col("sig2"),
               "sig": sigma_from_variance(F.col("sig2"))}
    cols = []
    for name in variables:
        if name == "log_elr":
            cols.append(F.col("log_elr"))
            continue
        arr = sources[name]
        cols.extend(F.try_element_at(arr, F.lit(i)).alias(element_label(name, i))
                    for i in range(1, size + 1))
    return draws.select(*keys, *DRAW_KEYS, *cols)


def sanitize_name(name: str) -> str:
    """``x[3]`` -> ``x__3``; other names unchanged."""
    if name.endswith("]") and "[" in name:
        base, _, rest = name.partition("[")
        return f"{base}__{rest[:-1]}"
    return name


def sanitize_columns(wide: DataFrame) -> DataFrame:
    """Rename bracketed element columns to table-safe names."""
    renames = {c: sanitize_name(c) for c in wide.columns if sanitize_name(c) != c}
    return wide.withColumnsRenamed(renames)


def summarize_draws(long: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                    probs: Sequence[float] = SUMMARY_PROBS) -> DataFrame:
    """Per (keys, variable, idx) over all chains and draws: n, mean, sd and quantiles.

    Quantiles interpolate linearly between sorted values at position p (n - 1), which is
    Spark's exact ``percentile``.  A group is one parameter element of one segment, so its
    size is the number of draws, fixed by the sampler settings.
    """
    keys = list(keys)
    qs = F.percentile("value", list(probs))
    out = long.groupBy(*keys, "variable", "idx").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), qs.alias("_q"))
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    return out.select(*keys, "variable", "idx", "n", "mean", "sd",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def split_rhat(long: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Split potential scale reduction factor per (keys, variable, idx).

    Each chain's draws, in draw order, give a first half (draws 1..h) and a second half (the
    last h), h = floor(n / 2).  With sequence means and variances (divisor h - 1):
    B = h * var(means), W = mean(variances), rhat = sqrt(((h - 1) / h * W + B / h) / W);
    null where W = 0, as for the anchored zeros.
    """
    keys = list(keys)
    chain_part = Window.partitionBy(*keys, "variable", "idx", "chain")
    ranked = (long
              .withColumn("_pos", F.row_number().over(chain_part.orderBy("draw")))
              .withColumn("_n", F.count(F.lit(1)).over(chain_part)))
    h = F.floor(F.col("_n") / 2)
    halves = ranked.withColumn(
        "_half", F.when(F.col("_pos") <= h, 1).when(F.col("_pos") > F.col("_n") - h, 2)) \
        .where(F.col("_half").isNotNull()) \
        .withColumn("_h", h)
    seqs = halves.groupBy(*keys, "variable", "idx", "chain", "_half").agg(
        F.avg("value").alias("_mean"), F.var_samp("value").alias("_var"),
        F.first("_h").alias("_h"))
    stats = seqs.groupBy(*keys, "variable", "idx").agg(
        F.var_samp("_mean").alias("_var_means"), F.avg("_var").alias("_w"),
        F.avg("_h").alias("_h"))
    b = F.col("_h") * F.col("_var_means")
    w = F.col("_w")
    hh = F.col("_h")
    rhat = F.when(w > 0, F.sqrt(((hh - 1) / hh * w + b / hh) / w))
    return stats.select(*keys, "variable", "idx", rhat.alias("rhat"))

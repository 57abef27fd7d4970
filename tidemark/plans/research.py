"""Factor research: how well factors rank coming returns, alone and in a linear model."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.operators.aggregates import sharpe
from tidemark.operators.timeseries import forward_return, with_window_sums
from tidemark.plans.factors import factor_ranks, momentum, smoothed_funding
from tidemark.plans.strategy import crossover_side, fold_windows, panel_bounds
from tidemark.session import materialize

TIE = 1e-12
HORIZONS = (1, 8, 24)
FACTORS = ("mom_24h", "avg_funding_8h")
FAST_HOURS, SLOW_HOURS = (12, 24, 48), (72, 168, 336)
SHARPE_TIE = 1e-9


def _with_tied_ranks(rows: DataFrame, value: str, keys: list[str], out: str) -> DataFrame:
    """Add the 1-based rank of ``value`` within ``keys``; neighbours within ``TIE``
    of each other are tied and take their mean rank."""
    ordered = Window.partitionBy(*keys).orderBy(value)
    apart = F.col(value) - F.lag(value).over(ordered) > TIE
    numbered = rows.select("*", F.row_number().over(ordered).alias("_row"), F.when(apart, 1).otherwise(0).alias("_new"))
    grouped = numbered.select("*", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_tie"))
    return grouped.select("*", F.avg("_row").over(Window.partitionBy(*keys, "_tie")).alias(out)).drop("_row", "_new", "_tie")


def information_coefficients(panel: DataFrame) -> DataFrame:
    """Mean, deviation and ratio of the hourly rank correlation between each factor
    and the return over each horizon; always one row per factor and horizon.

    An hour counts when at least two active symbols have both values and neither
    ranking is constant.  Correlations come from exact sums of ranks.
    """
    values = panel.select(
        "timestamp", "is_active", momentum(24).alias("mom_24h"), smoothed_funding(3).alias("avg_funding_8h"),
        *[forward_return("close", hours).alias(f"fwd_{hours}") for hours in HORIZONS]).where("is_active")
    pairs = [F.struct(F.lit(factor).alias("factor"), F.lit(hours).alias("horizon_hours"),
                      F.col(factor).alias("signal"), F.col(f"fwd_{hours}").alias("outcome"))
             for factor in FACTORS for hours in HORIZONS]
    keys = ["factor", "horizon_hours", "timestamp"]
    samples = (values.select("timestamp", F.inline(F.array(*pairs)))
               .where(F.col("signal").isNotNull() & F.col("outcome").isNotNull()))
    ranked = _with_tied_ranks(_with_tied_ranks(samples, "signal", keys, "x"), "outcome", keys, "y")
    x, y = F.col("x"), F.col("y")
    sums = ranked.groupBy(*keys).agg(
        F.count(x).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * y).alias("xy"),
        F.sum(x * x).alias("xx"), F.sum(y * y).alias("yy"))
    spread = (F.col("n") * F.col("xx") - x * x) * (F.col("n") * F.col("yy") - y * y)
    hourly = sums.select("factor", "horizon_hours", F.when(
        spread > 0, (F.col("n") * F.col("xy") - x * y) / F.sqrt(F.when(spread > 0, spread))).alias("ic"))
    deviation = F.stddev_samp("ic")
    stats = hourly.groupBy("factor", "horizon_hours").agg(
        F.count("ic").alias("hours"), F.avg("ic").alias("mean_ic"),
        F.when(F.count("ic") >= 2, F.when(deviation < TIE, 0.0).otherwise(deviation)).alias("std_ic"))
    every = panel.sparkSession.createDataFrame(
        [(factor, hours) for factor in FACTORS for hours in HORIZONS], "factor string, horizon_hours int")
    return every.join(stats, ["factor", "horizon_hours"], "left").select(
        "factor", "horizon_hours", F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"), "mean_ic", "std_ic",
        F.try_divide("mean_ic", "std_ic").alias("ic_ratio"))


def _in_folds(samples: DataFrame, folds: DataFrame, first, train_days: int, test_days: int) -> DataFrame:
    """Each sample once per fold whose train or test window may hold it.

    Samples are matched to folds by the number of test lengths since ``first``, so
    the join is on equality and each sample meets a fixed number of folds.
    """
    reach = math.ceil((train_days + test_days) / test_days)
    start = F.lit(first).cast("timestamp")
    slot = F.floor((F.unix_seconds("timestamp") - F.unix_seconds(start)) / F.lit(test_days * 86_400)).cast("int")
    spread = samples.select("*", F.explode(F.sequence(slot - reach, slot)).alias("fold_id"))
    return spread.join(folds, "fold_id")


def walk_forward_model(panel: DataFrame, train_days: int = 30, test_days: int = 10, bounds=None) -> DataFrame:
    """Per fold: least-squares coefficients of the next hour's return on the ranks of
    momentum and funding, and their R2 over the test window against the train mean.

    The last train hour is left out, because its return reaches into the test window.
    Coefficients come from variances and covariances that Spark merges across tasks;
    they are NULL when constant or collinear ranks don't determine them.  ``bounds`` is
    the panel's first and last hour; without it, the panel is run once more to find them.
    """
    folds = fold_windows(panel.sparkSession, bounds or panel_bounds(panel), train_days, test_days).withColumn("fold_id", F.col("fold_id").cast("int"))
    samples = materialize(
        factor_ranks(panel, keep=("fwd_ret_1h",))
        .select("timestamp", F.col("mom_rank").alias("m"), F.col("funding_rank").alias("f"),
                F.col("fwd_ret_1h").alias("y")).dropna(), "samples")
    first = folds.agg(F.min("train_start").alias("t")).first()["t"]
    placed = _in_folds(samples, folds, first, train_days, test_days)
    time = F.col("timestamp")
    train = placed.where((time >= F.col("train_start")) & (time < F.col("test_start") - F.expr("INTERVAL 1 HOUR")))
    moments = train.groupBy("fold_id").agg(
        F.count("y").alias("train_samples"), F.avg("m").alias("m"), F.avg("f").alias("f"), F.avg("y").alias("mean_y"),
        F.var_pop("m").alias("mm"), F.var_pop("f").alias("ff"), F.covar_pop("m", "f").alias("mf"),
        F.covar_pop("m", "y").alias("my"), F.covar_pop("f", "y").alias("fy"))
    determinant = F.col("mm") * F.col("ff") - F.col("mf") * F.col("mf")
    divisor = F.when(determinant > TIE * F.col("mm") * F.col("ff"), determinant)

    def solved(own: str, other: str, own_y: str, other_y: str) -> Column:
        return F.try_divide(F.col(own_y) * F.col(other) - F.col(other_y) * F.col("mf"), divisor)

    models = moments.select(
        "*", solved("mm", "ff", "my", "fy").alias("mom_coef"), solved("ff", "mm", "fy", "my").alias("funding_coef")
    ).select("fold_id", "train_samples", "mean_y", "mom_coef", "funding_coef",
             (F.col("mean_y") - F.col("mom_coef") * F.col("m") - F.col("funding_coef") * F.col("f")).alias("intercept"))
    models = materialize(folds.select("fold_id").join(models, "fold_id", "left"), "models")

    test = placed.where((time >= F.col("test_start")) & (time < F.col("test_end"))).join(models, "fold_id")
    error = (F.col("y") - F.col("intercept") - F.col("mom_coef") * F.col("m") - F.col("funding_coef") * F.col("f"))
    from_mean = F.col("y") - F.col("mean_y")
    scores = test.groupBy("fold_id").agg(
        F.count("y").alias("test_samples"),
        (F.lit(1.0) - F.try_divide(F.sum(error * error), F.sum(from_mean * from_mean))).alias("test_r2"))
    return models.join(scores, "fold_id", "left").select(
        "fold_id", F.coalesce("train_samples", F.lit(0)).cast("bigint").alias("train_samples"),
        F.coalesce("test_samples", F.lit(0)).cast("bigint").alias("test_samples"),
        "intercept", "mom_coef", "funding_coef", "test_r2")


def crossover_search(prices: DataFrame, bounds, fast: tuple[int, ...] = FAST_HOURS, slow: tuple[int, ...] = SLOW_HOURS,
                     train_days: int = 30, test_days: int = 10) -> DataFrame:
    """Per fold, the crossover windows of the best Sharpe ratio over the train hours, and
    that choice's ratio over the test hours.

    ``prices`` holds ``symbol, timestamp, close, fwd_ret_1h`` and ``bounds`` their first
    and last hour.  All pairs of windows come from one pass over the prices.  The last
    train hour is left out, because its return reaches into the test window.  Ratios
    within 1e-9 tie, and the shorter windows win.
    """
    pairs = [(a, b) for a in fast for b in slow]
    sums = with_window_sums(prices, "close", {f"sum_{n}": n for n in sorted({*fast, *slow})})
    hourly = sums.groupBy("timestamp").agg(*[
        F.avg(F.when(F.col(f"sum_{b}").isNotNull(), crossover_side(f"sum_{a}", f"sum_{b}", a, b) * F.col("fwd_ret_1h")))
        .alias(f"ret_{a}_{b}") for a, b in pairs])
    returns = hourly.select("timestamp", F.inline(F.array(*[
        F.struct(F.lit(a).alias("fast_hours"), F.lit(b).alias("slow_hours"), F.col(f"ret_{a}_{b}").alias("ret"))
        for a, b in pairs])))
    folds = fold_windows(prices.sparkSession, bounds, train_days, test_days).withColumn("fold_id", F.col("fold_id").cast("int"))
    time = F.col("timestamp")
    in_train = (time >= F.col("train_start")) & (time < F.col("test_start") - F.expr("INTERVAL 1 HOUR"))
    in_test = (time >= F.col("test_start")) & (time < F.col("test_end"))
    placed = _in_folds(returns, folds, bounds[0], train_days, test_days).select(
        "fold_id", "fast_hours", "slow_hours", F.when(in_train, F.col("ret")).alias("train"),
        F.when(in_test, F.col("ret")).alias("test"))
    scores = placed.groupBy("fold_id", "fast_hours", "slow_hours").agg(
        sharpe("train").alias("train_sharpe"), F.count("test").alias("test_hours"), sharpe("test").alias("test_sharpe"))
    best = F.max("train_sharpe").over(Window.partitionBy("fold_id"))
    first = F.row_number().over(Window.partitionBy("fold_id").orderBy("fast_hours", "slow_hours"))
    chosen = (scores.withColumn("best", best).where(F.col("train_sharpe") >= F.col("best") - SHARPE_TIE)
              .withColumn("place", first).where("place = 1"))
    return folds.select("fold_id", "test_start").join(chosen, "fold_id", "left").select(
        "fold_id", "test_start", "fast_hours", "slow_hours", "train_sharpe",
        F.coalesce("test_hours", F.lit(0)).cast("bigint").alias("test_hours"), "test_sharpe")

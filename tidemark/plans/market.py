"""The market as a whole: an index weighted by open interest, the first week of new
listings against it, and all strategies side by side.

Everything starts from the dense hourly panel.  Windows run within one symbol; what is
left after them has one row per hour, so its size follows the calendar, not the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.numeric import safe_ratio, simple_return
from tidemark.operators.aggregates import sharpe
from tidemark.operators.quality import fill_gaps
from tidemark.operators.timeseries import by_symbol, forward_fill, trailing_return
from tidemark.plans import strategy
from tidemark.plans.symbols import lifetime_stats
from tidemark.session import materialize

INDEX_START = 1000.0
STUDY_HOURS = 168
TIE = 1e-12


def _with_level(hourly: DataFrame, value: str, start: float) -> DataFrame:
    """Add ``index_level``: ``start`` times the running product of ``1 + value``, NULLs skipped.

    Products are taken within each day and carried from day to day, so no task holds
    the whole series of hours.
    """
    growth = F.coalesce(F.product(F.lit(1.0) + F.col(value)), F.lit(1.0))
    tagged = hourly.withColumn("_day", F.date_trunc("day", "timestamp"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = tagged.groupBy("_day").agg(growth.alias("_growth")).select(
        "_day", F.coalesce(F.product("_growth").over(before), F.lit(1.0)).alias("_before"))
    inside = Window.partitionBy("_day").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    so_far = F.coalesce(F.product(F.lit(1.0) + F.col(value)).over(inside), F.lit(1.0))
    return (tagged.join(days, "_day").withColumn("index_level", F.lit(start) * F.col("_before") * so_far)
            .drop("_day", "_before"))


def open_interest_index(panel: DataFrame, first_hour: dt.datetime | None) -> DataFrame:
    """``timestamp, members, index_ret, index_level`` for each hour from the panel's second day on.

    A day's members traded on the day before and had open interest in its last hour,
    which is their weight all day; so no row depends on later hours.  Returns use
    closes carried through missing candles.  ``first_hour`` is the panel's first hour.
    """
    day = by_symbol().rowsBetween(-23, 0)
    closes = panel.select(
        "symbol", "timestamp", forward_fill("close").alias("close"),
        F.when(F.hour("timestamp") == 23, F.struct(
            F.coalesce(F.max(F.col("volume") > 0).over(day), F.lit(False)).alias("traded"),
            F.col("open_interest").alias("interest"))).alias("day_end"))
    yesterday = F.last("day_end", ignorenulls=True).over(by_symbol().rowsBetween(Window.unboundedPreceding, -1))
    rows = closes.select("timestamp", trailing_return("close").alias("ret"), yesterday.alias("yesterday"))
    interest = F.col("yesterday.interest")
    member = F.col("yesterday.traded") & (interest > 0) & F.col("ret").isNotNull()
    hourly = (rows.where(F.date_trunc("day", "timestamp") > F.date_trunc("day", F.lit(first_hour).cast("timestamp")))
              .withColumn("weight", F.when(member, interest))
              .groupBy("timestamp").agg(
                  F.count("weight").alias("members"),
                  safe_ratio(F.sum(F.col("weight") * F.col("ret")), F.sum("weight")).alias("index_ret")))
    return _with_level(hourly, "index_ret", INDEX_START).select("timestamp", "members", "index_ret", "index_level")


def listing_event_study(panel: DataFrame, first_hour: dt.datetime | None, hours: int = STUDY_HOURS) -> DataFrame:
    """Returns since the first trade, averaged over new symbols, for each of the first ``hours`` hours.

    Symbols that trade in the panel's first hour may be older and are left out.  The
    excess is over the open-interest index; a symbol counts until its last trade.
    """
    stored = materialize(panel.select("symbol", "timestamp", "close", "volume", "open_interest", "is_active",
                                      "funding_rate"), "listings")
    life = (lifetime_stats(stored).select("symbol", "first_trade_time", "last_trade_time")
            .where(F.col("first_trade_time") > F.lit(first_hour).cast("timestamp")))
    k = ((F.unix_seconds("timestamp") - F.unix_seconds("first_trade_time")) / 3600).cast("int")
    index = open_interest_index(stored, first_hour).select("timestamp", "index_level")
    prices = (stored.select("symbol", "timestamp", forward_fill("close").alias("close")).join(life, "symbol")
              .where(F.col("timestamp").between(F.col("first_trade_time"), F.col("last_trade_time")))
              .select("symbol", "timestamp", "close", k.alias("hours_after")).where(F.col("hours_after") <= hours)
              .join(index, "timestamp", "left"))

    def since_listing(name: str):
        start = F.max(F.when(F.col("hours_after") == 0, F.col(name))).over(Window.partitionBy("symbol"))
        return simple_return(F.col(name), start)

    events = prices.select("hours_after", since_listing("close").alias("ret"), since_listing("index_level").alias("market"))
    stats = events.groupBy("hours_after").agg(
        F.count("ret").alias("symbols"), F.avg("ret").alias("mean_ret"), F.median("ret").alias("median_ret"),
        F.avg((F.col("ret") > 0).cast("int")).alias("positive_share"),
        F.avg(F.col("ret") - F.col("market")).alias("mean_excess_ret"))
    every = panel.sparkSession.range(1, hours + 1).select(F.col("id").cast("int").alias("hours_after"))
    return every.join(stats, "hours_after", "left").select(
        "hours_after", F.coalesce("symbols", F.lit(0)).cast("bigint").alias("symbols"),
        "mean_ret", "median_ret", "positive_share", "mean_excess_ret")


def strategy_returns(panel: DataFrame) -> dict[str, DataFrame]:
    """The hourly returns ``timestamp, ret`` of each strategy and of the equal-weight market.

    ``panel`` also holds ``paid_funding_rate``, the rate in payment hours only.
    """
    active = panel.where("is_active")
    crossover = strategy.sma_crossover(strategy.gap_filled_inputs(fill_gaps(panel)))
    earned = F.col("timestamp") + F.expr("INTERVAL 1 HOUR")
    net = F.col("net_ret").alias("ret")
    return {
        "funding_long_short": strategy.long_short_returns(panel).select("timestamp", net),
        "momentum_long_short": strategy.long_short_returns(
            strategy.with_momentum_signal(panel), signal="mom_24h").select("timestamp", net),
        "funding_carry": strategy.long_short_returns(
            strategy.with_funding_carry(panel).where("is_active"), signal="carry", funding="paid_funding_rate",
            funding_null_as_zero=True).select("timestamp", net),
        "sma_crossover": crossover.groupBy(earned.alias("timestamp")).agg(F.avg("strategy_ret").alias("ret")),
        "equal_weight": active.groupBy("timestamp").agg(F.avg("ret_1h").alias("ret")),
    }


def scoreboard(returns: dict[str, DataFrame]) -> DataFrame:
    """One row per strategy over the hours in which all have a return.

    Drawdowns are measured on the running sum of returns, from its highest value so
    far, 0 included.
    """
    series = None
    for name, rows in returns.items():
        named = rows.select(F.lit(name).alias("strategy"), "timestamp", "ret")
        series = named if series is None else series.unionByName(named)
    known = F.count("ret").over(Window.partitionBy("timestamp"))
    shared = series.withColumn("known", known).where(F.col("known") == len(returns))
    so_far = Window.partitionBy("strategy").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    equity = shared.select("strategy", "timestamp", "ret", F.sum("ret").over(so_far).alias("equity"))
    fall = F.greatest(F.max("equity").over(so_far), F.lit(0.0)) - F.col("equity")
    falls = equity.select("*", fall.alias("fall")).withColumn("under", F.col("fall") > TIE)
    # Hours below the peak between two hours at it share the count of hours at it so far.
    runs = falls.withColumn("spell", F.count_if(~F.col("under")).over(so_far))
    length = F.count_if("under").over(Window.partitionBy("strategy", "spell"))
    stats = runs.withColumn("length", length).groupBy("strategy").agg(
        F.count("ret").alias("hours"), F.sum("ret").alias("total_return"), sharpe("ret").alias("sharpe"),
        F.max("fall").alias("max_drawdown"), F.max("length").alias("longest"))
    every = shared.sparkSession.createDataFrame([(name,) for name in returns], "strategy string")
    return every.join(stats, "strategy", "left").select(
        "strategy", F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"), "total_return", "sharpe",
        "max_drawdown", F.coalesce("longest", F.lit(0)).cast("bigint").alias("longest_drawdown_hours"))

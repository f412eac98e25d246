"""Analytics over clean daily facts: volatility, momentum, movers, ranks, coverage.

Inputs are clean facts (one row per coin and day, see ``clean_facts``). Per-coin
windows are bounded by the calendar; market-cap ranks are spread over bands of
caps, and the top-k ranking is planned with a per-partition group limit before
its shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinledger.functions import date_lit, pct_return
from coinledger.operators.facts import daily_returns
from coinledger.operators.queue import span_targets
from coinledger.session import materialize

# Bands of market cap for each factor of e.
CAP_BANDS = 64


def _day_window(lo: int, hi: int):
    return Window.partitionBy("id").orderBy(F.unix_date("date")).rangeBetween(lo, hi)


def rolling_volatility(clean: DataFrame, days: int = 30) -> DataFrame:
    """Per clean key: count and sample standard deviation of ``r1`` over the trailing ``days`` days."""
    r = daily_returns(clean.select("id", "date", "current_price"))
    w = _day_window(-(days - 1), 0)
    n = F.count("r1").over(w)
    sd = F.stddev_samp("r1").over(w)
    return r.select("id", "date", n.alias("n"), F.when(n >= 2, sd).alias("vol"))


def volatility_consistency(vol: DataFrame) -> DataFrame:
    """Per coin with some volatility: days with a value, their mean and coefficient of variation."""
    v = vol.where(F.col("vol").isNotNull())
    g = v.groupBy("id").agg(
        F.count("vol").alias("n"),
        F.avg("vol").alias("vol_mean"),
        F.stddev_samp("vol").alias("_sd"),
    )
    cv = F.when((F.col("n") >= 2) & (F.col("vol_mean") != 0), F.try_divide(F.col("_sd"), F.col("vol_mean")))
    return g.select("id", "n", "vol_mean", cv.alias("vol_cv"))


def _guarded_corr(x: str, y: str, n: F.Column) -> F.Column:
    vx = F.var_samp(x)
    vy = F.var_samp(y)
    c = F.try_divide(F.covar_samp(x, y), F.sqrt(vx * vy))
    return F.when((n >= 3) & (vx > 0) & (vy > 0), c)


def momentum_persistence(clean: DataFrame, horizon: int = 7) -> DataFrame:
    """Per coin: pairs of trailing and following ``horizon``-day returns, and their Pearson correlation.

    A pair exists for day D when the prices at D - h, D and D + h are all
    present and non-null and both bases are non-zero. The correlation is null
    for fewer than 3 pairs or a constant side; a coin without pairs has ``n`` 0.
    """
    p = clean.select("id", "date", "current_price")
    back = F.max("current_price").over(_day_window(-horizon, -horizon))
    fwd = F.max("current_price").over(_day_window(horizon, horizon))
    d = p.select("id", "current_price", back.alias("_pb"), fwd.alias("_pf"))
    pair = (
        F.col("current_price").isNotNull()
        & F.col("_pb").isNotNull()
        & F.col("_pf").isNotNull()
        & (F.col("_pb") != 0)
        & (F.col("current_price") != 0)
    )
    pairs = d.select(
        "id",
        F.when(pair, pct_return("current_price", "_pb")).alias("trailing"),
        F.when(pair, pct_return("_pf", "current_price")).alias("forward"),
    )
    n = F.count("trailing")
    return pairs.groupBy("id").agg(n.alias("n"), _guarded_corr("trailing", "forward", n).alias("corr"))


def momentum_by_market_phase(series: DataFrame, horizon: int = 7, phase_days: int = 30) -> DataFrame:
    """Whether returns over ``horizon`` days persist, apart for days of a rising ('up') and a falling ('down') market.

    ``series`` has one row per ``(id, date)`` with current_price and market_cap.
    The market is up on a day when the coins that have a cap both then and
    ``phase_days`` earlier are worth more in total than they were; a day without
    such coins is left out. Returns per phase, all coins pooled: pairs of a
    trailing and the following return, coins, their correlation, and the share
    of pairs with the same sign.
    """

    def on(column: str, day: int) -> F.Column:
        return F.max(column).over(_day_window(day, day))

    days = materialize(
        series.select(
            "id",
            "date",
            "current_price",
            "market_cap",
            on("current_price", -horizon).alias("past_price"),
            on("current_price", horizon).alias("next_price"),
            on("market_cap", -phase_days).alias("past_cap"),
        )
    )
    both = days.where((F.col("market_cap") > 0) & (F.col("past_cap") > 0))
    rising = F.sum("market_cap") > F.sum("past_cap")
    phases = both.groupBy("date").agg(F.when(rising, F.lit("up")).otherwise(F.lit("down")).alias("phase"))
    pairs = days.select(
        "id",
        "date",
        pct_return("current_price", "past_price").alias("trailing"),
        pct_return("next_price", "current_price").alias("forward"),
    ).where(F.col("trailing").isNotNull() & F.col("forward").isNotNull())
    same = F.signum("trailing") * F.signum("forward") > 0
    n = F.count("trailing")
    return pairs.join(phases, "date").groupBy("phase").agg(
        n.alias("n"),
        F.count_distinct("id").alias("n_coins"),
        _guarded_corr("trailing", "forward", n).alias("corr"),
        F.avg(same.cast("double")).alias("same_sign"),
    )


def momentum_backtest(series: DataFrame, groups: int = 5, days: int = 7) -> DataFrame:
    """What buying coins by their past week's return would have earned, week by week from Monday to Monday.

    Coins with prices on a Monday and a week to either side are dealt into
    ``groups`` of nearly equal size by trailing return; the last group holds the
    strongest. ``growth`` is what 1 dollar became when it was spread evenly over the
    group each week. Mondays with fewer coins than groups are left out.
    """
    day, price = F.unix_date("date"), F.col("current_price")
    coin = Window.partitionBy("id").orderBy(day)
    known = series.select("id", "date", F.when(price > 0, price).alias("current_price"))
    known = known.withColumn("_past", F.max("current_price").over(coin.rangeBetween(-days, -days)))
    known = known.withColumn("_next", F.max("current_price").over(coin.rangeBetween(days, days)))
    mondays = known.where(F.dayofweek("date") == 2).dropna(subset=["current_price", "_past", "_next"])
    mondays = mondays.select("id", "date", pct_return("current_price", "_past").alias("trailing"), pct_return("_next", "current_price").alias("forward"))
    place = F.row_number().over(Window.partitionBy("date").orderBy("trailing", "id")) - 1
    size = F.count(F.lit(1)).over(Window.partitionBy("date"))
    dealt = mondays.withColumn("_place", place).withColumn("_size", size).where(F.col("_size") >= groups)
    bucket = (F.floor(groups * F.col("_place") / F.col("_size")) + 1).cast("int")
    weeks = dealt.groupBy("date", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("trailing").alias("mean_trailing"), F.avg("forward").alias("mean_forward")
    )
    so_far = Window.partitionBy("bucket").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weeks.withColumn("growth", F.product(1 + F.col("mean_forward") / 100).over(so_far))


def top_movers(clean: DataFrame, k: int = 5) -> DataFrame:
    """Per date, the ``k`` coins with the largest ``r1`` (ties by id), numbered ``pos``."""
    r = daily_returns(clean.select("id", "date", "current_price")).where(F.col("r1").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("r1").desc(), F.col("id").asc())
    ranked = r.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= k)
    return ranked.select("date", "pos", "id", "r1")


def market_cap_rank(clean: DataFrame) -> DataFrame:
    """Per date, ``1 +`` the number of coins with a strictly larger cap (ties share a rank).

    No task ranks all coins of a date: caps are counted in bands of nearly equal
    size on a log scale, ranked within their band, and moved down by the number
    of coins in higher bands. Only the short table of bands is ordered per date.
    """
    c = clean.where(F.col("market_cap").isNotNull()).select("id", "date", "market_cap")
    cap = F.col("market_cap")
    band = F.when(F.isnan(cap), F.lit(2**63 - 1)).when(cap > 0, F.floor(F.ln(cap) * CAP_BANDS)).otherwise(F.lit(-(2**62)))
    caps = c.groupBy("date", "market_cap").agg(F.count(F.lit(1)).alias("_n")).withColumn("_band", band)
    larger = (Window.unboundedPreceding, -1)
    over_bands = Window.partitionBy("date").orderBy(F.col("_band").desc()).rowsBetween(*larger)
    in_band = Window.partitionBy("date", "_band").orderBy(cap.desc()).rowsBetween(*larger)
    bands = caps.groupBy("date", "_band").agg(F.sum("_n").alias("_n"))
    bands = bands.select("date", "_band", F.coalesce(F.sum("_n").over(over_bands), F.lit(0)).alias("_above"))
    ranks = caps.withColumn("_within", F.coalesce(F.sum("_n").over(in_band), F.lit(0))).join(bands, ["date", "_band"])
    ranks = ranks.select("date", "market_cap", (F.col("_above") + F.col("_within") + 1).cast("int").alias("rank"))
    return c.join(ranks, ["date", "market_cap"]).select("id", "date", "market_cap", "rank")


def return_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per coin with daily returns: count and approximate 25th, 50th and 75th percentiles of ``r1``."""
    r = daily_returns(clean.select("id", "date", "current_price")).where(F.col("r1").isNotNull())
    g = r.groupBy("id").agg(
        F.count("r1").alias("n"),
        F.percentile_approx("r1", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select("id", "n", *[F.get(F.col("_q"), i).alias(name) for i, name in enumerate(("q25", "q50", "q75"))])


def _span_keys(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return df.where(F.col("date").between(date_lit(start), date_lit(end))).select("id", "date").distinct()


def coverage(
    coins: DataFrame,
    facts: DataFrame,
    queue: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
) -> DataFrame:
    """Per coin: span days stored, only queued, and missing entirely (neither)."""
    s, e = date_lit(start), date_lit(end)
    n_days = F.datediff(e, s) + 1
    ids = coins.select("id").distinct()
    fk = facts.where(F.col("date").between(s, e)).select("id", "date", F.lit(1).alias("_f"), F.lit(0).alias("_q"))
    qk = queue.where(F.col("date").between(s, e)).select("id", "date", F.lit(0).alias("_f"), F.lit(1).alias("_q"))
    per_key = fk.unionByName(qk).groupBy("id", "date").agg(F.max("_f").alias("_f"), F.max("_q").alias("_q"))
    per_coin = per_key.groupBy("id").agg(
        F.sum("_f").alias("_stored"), F.sum(F.when(F.col("_f") == 0, F.col("_q")).otherwise(0)).alias("_queued")
    )
    j = ids.join(per_coin, "id", "left")
    stored = F.coalesce(F.col("_stored"), F.lit(0)).cast("long")
    queued = F.coalesce(F.col("_queued"), F.lit(0)).cast("long")
    return j.select("id", stored.alias("stored"), queued.alias("queued"), (n_days - stored - queued).cast("long").alias("missing"))


def find_gaps(
    coins: DataFrame,
    facts: DataFrame,
    queue: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
) -> DataFrame:
    """Coin-days of the span that are neither stored nor queued: the queue would never repair them."""
    targets = span_targets(coins.select("id").distinct(), start, end)
    known = facts.select("id", "date").unionByName(queue.select("id", "date"))
    return targets.join(known, ["id", "date"], "left_anti")

"""Market analytics over silver trades and gold candles: volume, change, volatility, gaps.

Windows never run over one symbol's whole history. A candle's predecessor is found inside its
(symbol, UTC day) partition, at most 1,440 rows; the first candle of a day takes the last candle
of the symbol's previous candle-day from a per-day summary, whose window per symbol holds one row
per day. That keeps every window task bounded however hot a symbol is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecandle.functions.times import bucket_start_ms, interval_ms

MINUTE_MS = 60_000


def with_previous(candles: DataFrame, columns: Sequence[str] = ("close", "close_brl")) -> DataFrame:
    """Add ``prev_dt`` and ``prev_<c>``: the symbol's previous candle, whatever the gap."""
    cols = ["trade_dt", *columns]
    dated = candles.withColumn("_day", F.to_date("trade_dt"))
    in_day = Window.partitionBy("symbol", "_day").orderBy("trade_dt")
    lagged = dated.select("*", *[F.lag(c).over(in_day).alias(f"_in_{c}") for c in cols])
    last_of_day = (dated.groupBy("symbol", "_day")
                   .agg(F.max_by(F.struct(*cols), F.col("trade_dt")).alias("_last")))
    by_day = Window.partitionBy("symbol").orderBy("_day")
    carried = last_of_day.select("symbol", "_day", F.lag("_last").over(by_day).alias("_carry"))
    joined = lagged.join(carried, ["symbol", "_day"], "left")
    first = F.col("_in_trade_dt").isNull()
    out = joined.select(
        *[F.col(c) for c in candles.columns],
        *[F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}")).alias(f"prev_{c if c != 'trade_dt' else 'dt'}")
          for c in cols])
    return out


def _log_return(cur: Column, prev: Column) -> Column:
    ok = cur.isNotNull() & prev.isNotNull() & (cur > 0) & (prev > 0)
    return F.when(ok, F.log(cur / prev))


def sample_stddev(x: Column) -> Column:
    return F.stddev_samp(x)


def volatility(candles: DataFrame) -> DataFrame:
    """Per symbol and UTC day: one-minute log returns' count and sample standard deviation.

    A return belongs to the day of its later candle and spans any gap; returns over a NULL or
    non-positive close are skipped. ``vol_diff = vol_brl - vol_usd``.
    """
    prev = with_previous(candles)
    r = _log_return(F.col("close"), F.col("prev_close"))
    r_brl = _log_return(F.col("close_brl"), F.col("prev_close_brl"))
    return (prev.select("symbol", F.to_date("trade_dt").alias("day"), r.alias("r"), r_brl.alias("r_brl"))
            .groupBy("symbol", "day")
            .agg(F.count("r").alias("returns"), sample_stddev(F.col("r")).alias("vol_usd"),
                 sample_stddev(F.col("r_brl")).alias("vol_brl"))
            .withColumn("vol_diff", F.col("vol_brl") - F.col("vol_usd")))


def gap_minutes(candles: DataFrame) -> DataFrame:
    """Runs of consecutive minutes without a candle between a symbol's first and last candle."""
    prev = with_previous(candles, ())
    step = F.unix_millis("trade_dt") - F.unix_millis("prev_dt")
    return (prev.where(F.col("prev_dt").isNotNull() & (step > MINUTE_MS))
            .select("symbol",
                    (F.col("prev_dt") + F.expr("INTERVAL 1 MINUTE")).alias("gap_start"),
                    (F.col("trade_dt") - F.expr("INTERVAL 1 MINUTE")).alias("gap_end"),
                    (step / MINUTE_MS - 1).cast("bigint").alias("minutes")))


def price_change(candles: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Each symbol's latest close against its last close at least ``lookback_hours`` earlier.

    The candles are computed once: each symbol's days, with the candles of a day in one row, learn
    the symbol's latest candle from a window over the days and then pick their own last candle
    before the horizon.
    """
    candle = F.struct("trade_dt", "close", "close_brl")
    days = (candles.groupBy("symbol", F.to_date("trade_dt").alias("_day"))
            .agg(F.array_sort(F.collect_list(candle)).alias("_candles")))
    dated = days.withColumn("_last", F.max(F.element_at("_candles", -1)).over(Window.partitionBy("symbol")))
    horizon = F.col("_last.trade_dt") - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")
    earlier = F.filter("_candles", lambda c: c["trade_dt"] <= horizon)
    both = (dated.select("symbol", "_last", F.try_element_at(earlier, F.lit(-1)).alias("_prior"))
            .groupBy("symbol").agg(F.max("_last").alias("_last"), F.max("_prior").alias("_prior"))
            .select("symbol", *[F.col(f"_{of}.{c}").alias(f"{of}_{name}") for of in ("last", "prior")
                                for c, name in (("trade_dt", "dt"), ("close", "close"), ("close_brl", "close_brl"))]))

    def pct(last: str, first: str) -> Column:
        return F.when(F.col(first) != 0, (F.col(last) / F.col(first) - 1) * 100)

    return both.select("symbol", "last_dt", "last_close", "last_close_brl", "prior_dt", "prior_close",
                       "prior_close_brl", pct("last_close", "prior_close").alias("change_pct"),
                       pct("last_close_brl", "prior_close_brl").alias("change_brl_pct"))


def volume(trades: DataFrame, every: str | None = None) -> DataFrame:
    """Traded volume per symbol (and per UTC window of ``every`` when given) in base units,
    USD and BRL; partial aggregation combines a hot symbol's rows before the shuffle."""
    keys: list[Column] = [F.col("symbol")]
    if every is not None:
        start = bucket_start_ms(F.col("trade_timestamp"), interval_ms(every))
        keys.append(F.timestamp_millis(start).alias("window_start"))
    aggs = [F.sum("quantity").alias("volume"),
            F.sum(F.col("price") * F.col("quantity")).alias("volume_usd"),
            F.sum(F.col("price_brl") * F.col("quantity")).alias("volume_brl"),
            F.count("trade_id").alias("trade_count")]
    if every is None:
        aggs += [F.min("trade_timestamp").alias("first_trade"), F.max("trade_timestamp").alias("last_trade")]
    return trades.groupBy(*keys).agg(*aggs)


def top_by_volume(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the highest BRL volume per trade date (ties by symbol; NULL last).

    The ranking window is partitioned by date over one row per symbol, and ``row_number <= k``
    lets Spark keep only the top ``k`` per map task before the shuffle.
    """
    daily = (trades.groupBy("trade_date", "symbol")
             .agg(F.sum(F.col("price_brl") * F.col("quantity")).alias("volume_brl")))
    w = Window.partitionBy("trade_date").orderBy(F.col("volume_brl").desc_nulls_last(), F.col("symbol"))
    return (daily.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("trade_date", F.col("rank").cast("int"), "symbol", "volume_brl"))


def daily_star(daily_candles: DataFrame, metrics: DataFrame) -> DataFrame:
    """Daily candles joined to same-day spread metrics (NULL when a day has no quotes)."""
    days = daily_candles.select("symbol", F.date_format("trade_dt", "yyyy-MM-dd").alias("day"),
                                "open", "high", "low", "close", "volume", "close_brl", "trade_count")
    spreads = metrics.select("symbol", F.col("partition_date").alias("day"), "avg_spread",
                             "max_spread", "min_spread", "avg_bid_price", "avg_ask_price",
                             "ticker_count")
    return days.join(spreads, ["symbol", "day"], "left")


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are set; NULL under two rows or a constant side."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def correlations(star: DataFrame, vol: DataFrame, rate_by_day: DataFrame) -> DataFrame:
    """Per symbol, correlation of daily return, volume and volatility with the mean spread and
    with the rate's daily change; returns and rate changes are against the previous star day."""
    w = Window.partitionBy("symbol").orderBy("day")
    rates = rate_by_day.select(F.col("trade_date").alias("day"), "usd_brl")
    daily = (star.join(vol.select("symbol", F.date_format("day", "yyyy-MM-dd").alias("day"), "vol_usd"),
                       ["symbol", "day"], "left")
             .join(F.broadcast(rates), "day", "left")
             .select("symbol", "day", "close", "volume", "avg_spread", "vol_usd", "usd_brl",
                     F.lag("close").over(w).alias("_prev_close"),
                     F.lag("usd_brl").over(w).alias("_prev_rate"))
             .select("symbol", F.col("volume").alias("x_volume"), F.col("vol_usd").alias("x_vol"),
                     F.col("avg_spread").alias("y_spread"),
                     F.try_divide(F.col("close"), F.col("_prev_close")).alias("_r"),
                     F.try_divide(F.col("usd_brl"), F.col("_prev_rate")).alias("_f"))
             .withColumn("x_ret", F.col("_r") - 1)
             .withColumn("y_fx", F.col("_f") - 1))
    return (daily.groupBy("symbol")
            .agg(*[pearson(f"x_{x}", f"y_{y}").alias(f"corr_{x}_{y}")
                   for y in ("spread", "fx") for x in ("ret", "volume", "vol")])
            .select("symbol", "corr_ret_spread", "corr_volume_spread", "corr_vol_spread",
                    "corr_ret_fx", "corr_volume_fx", "corr_vol_fx"))


def late_report(silver: DataFrame, late_after_ms: int = 3_600_000) -> DataFrame:
    """Per symbol and trade date: trades, those filed under another bronze date, those that
    arrived more than ``late_after_ms`` after they happened, and the largest arrival lag."""
    lag = F.col("ingestion_timestamp") - F.col("trade_timestamp")
    return (silver.groupBy("symbol", "trade_date")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count_if(F.col("partition_date") != F.col("trade_date")).alias("other_partition"),
                 F.count_if(lag > late_after_ms).alias("late"),
                 F.max(lag).alias("max_lag_ms")))

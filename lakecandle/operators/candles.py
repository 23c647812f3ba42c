"""OHLCV candles and spread statistics (the gold layer's facts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecandle.functions.times import bucket_start_ms, first_last_key, interval_ms, ts_to_ms

CANDLE_COLUMNS = ["symbol", "trade_dt", "open", "high", "low", "close", "volume", "open_brl",
                  "high_brl", "low_brl", "close_brl", "trade_count", "partition_date"]
METRIC_COLUMNS = ["symbol", "partition_date", "avg_spread", "max_spread", "min_spread",
                  "avg_bid_price", "avg_ask_price", "ticker_count"]


def _when_set(value: str, key):
    """Ordering key that skips rows whose ``value`` is NULL, so first/last ignore missing values."""
    return F.when(F.col(value).isNotNull(), key)


def ohlcv(trades: DataFrame, every: str = "1 minute") -> DataFrame:
    """Candles per symbol and epoch-aligned UTC window ``[start, start + every)`` with trades.

    Open and close are the first and last trade by ``(trade_timestamp, trade_id)``; the ``_brl``
    columns use ``price_brl`` the same way and are NULL only when every ``price_brl`` is NULL.
    The window start is plain arithmetic on epoch milliseconds, and first/last use one decimal
    ordering key, so the plan is a partial + final hash aggregate on ``(symbol, window)``: a hot
    symbol is spread over its windows and pre-combined before the shuffle.
    """
    step = interval_ms(every)
    order = first_last_key(F.col("trade_timestamp"), F.col("trade_id"))
    return (trades
            .select("symbol", "price", "quantity", "price_brl", "trade_id",
                    bucket_start_ms(F.col("trade_timestamp"), step).alias("_start"),
                    order.alias("_ord"))
            .groupBy("symbol", "_start")
            .agg(F.min_by("price", "_ord").alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", "_ord").alias("close"),
                 F.sum("quantity").alias("volume"),
                 F.min_by("price_brl", _when_set("price_brl", F.col("_ord"))).alias("open_brl"),
                 F.max("price_brl").alias("high_brl"),
                 F.min("price_brl").alias("low_brl"),
                 F.max_by("price_brl", _when_set("price_brl", F.col("_ord"))).alias("close_brl"),
                 F.count("trade_id").alias("trade_count"))
            .withColumn("trade_dt", F.timestamp_millis("_start"))
            .withColumn("partition_date", F.date_format("trade_dt", "yyyy-MM-dd"))
            .select(*CANDLE_COLUMNS))


def resample(candles: DataFrame, every: str) -> DataFrame:
    """Coarser candles rolled up from finer ones; equal to :func:`ohlcv` at ``every``.

    Open from the earliest candle, close from the latest, extremes and sums over all of them.
    """
    step = interval_ms(every)
    ms = ts_to_ms(F.col("trade_dt"))
    return (candles
            .withColumn("_start", bucket_start_ms(ms, step))
            .withColumn("_ms", ms)
            .groupBy("symbol", "_start")
            .agg(F.min_by("open", "_ms").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "_ms").alias("close"),
                 F.sum("volume").alias("volume"),
                 F.min_by("open_brl", _when_set("open_brl", F.col("_ms"))).alias("open_brl"),
                 F.max("high_brl").alias("high_brl"),
                 F.min("low_brl").alias("low_brl"),
                 F.max_by("close_brl", _when_set("close_brl", F.col("_ms"))).alias("close_brl"),
                 F.sum("trade_count").alias("trade_count"))
            .withColumn("trade_dt", F.timestamp_millis("_start"))
            .withColumn("partition_date", F.date_format("trade_dt", "yyyy-MM-dd"))
            .select(*CANDLE_COLUMNS))


def spread_metrics(quotes: DataFrame, by: tuple[str, ...] = ("symbol", "partition_date")) -> DataFrame:
    """Mean, max and min spread, mean bid and ask, and quote count per group; every quote
    weighs the same (no time weighting), crossed and zero-priced books included."""
    return (quotes.groupBy(*by)
            .agg(F.avg("spread").alias("avg_spread"),
                 F.max("spread").alias("max_spread"),
                 F.min("spread").alias("min_spread"),
                 F.avg("best_bid_price").alias("avg_bid_price"),
                 F.avg("best_ask_price").alias("avg_ask_price"),
                 F.count("update_id").alias("ticker_count")))

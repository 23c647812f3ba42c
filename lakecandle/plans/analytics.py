"""Market analytics queries for dashboards: volume, price change, volatility, daily star view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecandle.operators import analytics as A
from lakecandle.operators import candles as C
from lakecandle.operators import matching
from lakecandle.plans import inputs


def volume_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded volume per symbol in base units, USD and BRL."""
    return A.volume(inputs.silver_trades(spark, data_dir))


def volume_by_pair_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded volume per symbol and UTC hour."""
    return A.volume(inputs.silver_trades(spark, data_dir), "1 hour")


def price_change_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest close of each symbol against its last close at least 24 hours earlier."""
    return A.price_change(inputs.candles_1m(spark, data_dir), 24)


def volatility_usd_brl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volatility of one-minute log returns per symbol in USD and BRL."""
    return A.volatility(inputs.candles_1m(spark, data_dir))


def _star(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = C.resample(inputs.candles_1m(spark, data_dir), "1 day")
    metrics = C.spread_metrics(inputs.silver_quotes(spark, data_dir))
    return A.daily_star(daily, metrics)


def market_daily_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candles per symbol with the same day's spread metrics."""
    return _star(spark, data_dir)


def market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: correlation of daily return, volume and volatility with spread and FX change."""
    vol = A.volatility(inputs.candles_1m(spark, data_dir))
    return A.correlations(_star(spark, data_dir), vol, inputs.asof_by_day(spark, data_dir))


def top_pairs_by_volume_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the highest BRL volume on each trade date."""
    return A.top_by_volume(inputs.silver_trades(spark, data_dir), k)


def candle_gap_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of minutes without a live candle inside each symbol's traded range."""
    return A.gap_minutes(inputs.candles_1m(spark, data_dir))


def late_trade_report(spark: SparkSession, data_dir: str, late_after_ms: int = 3_600_000) -> DataFrame:
    """Per symbol and trade date: late arrivals and trades filed under another bronze date."""
    return A.late_report(inputs.silver_trades(spark, data_dir), late_after_ms)


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver trade with the best bid and ask at its time, and what it paid over the middle."""
    return matching.match_quotes(inputs.silver_trades(spark, data_dir),
                                 matching.timed_quotes(inputs.classified_quotes(spark, data_dir)))

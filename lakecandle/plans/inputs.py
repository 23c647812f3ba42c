"""Frames every query starts from, built from a folder of landed inputs.

Each function reads ``<data_dir>/<table>.parquet`` with its declared schema and applies the
operators up to one layer of the lake, lazily: callers add their own steps and Catalyst prunes
the columns and pushes the filters down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecandle.operators import candles as C
from lakecandle.operators import fx, quotes, trades
from lakecandle.session import use_utc
from lakecandle.sources.tables import read_input


def bronze_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(use_utc(spark), data_dir, "bronze_trades")


def bronze_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(use_utc(spark), data_dir, "bronze_quotes")


def classified_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.classify_trades(bronze_trades(spark, data_dir))


def classified_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.classify_quotes(bronze_quotes(spark, data_dir))


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.parse_rates(read_input(use_utc(spark), data_dir, "rate_responses"))


def deduped_trades(spark: SparkSession, data_dir: str,
                   keys: Sequence[str] = trades.DEFAULT_KEYS) -> DataFrame:
    return trades.dedup_trades(classified_trades(spark, data_dir), keys)


def silver_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated valid trades with the as-of rate and ``price_brl`` (lineage kept)."""
    return fx.convert_prices(deduped_trades(spark, data_dir), rates(spark, data_dir))


def silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.dedup_quotes(classified_quotes(spark, data_dir))


def candles_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ohlcv(silver_trades(spark, data_dir), "1 minute")


def trade_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.trade_date_calendar(deduped_trades(spark, data_dir))


def asof_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of rate of every trade date, as ``(trade_date, exchange_date, usd_brl, fx_source)``."""
    return fx.asof_join(trade_calendar(spark, data_dir), rates(spark, data_dir))


def select_typed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in columns])

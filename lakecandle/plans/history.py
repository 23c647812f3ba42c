"""Historical candles (klines): parse landed responses, keep the latest, compare and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecandle.operators import candles as C
from lakecandle.operators import klines as K
from lakecandle.plans import inputs
from lakecandle.plans.silver import LakePaths
from lakecandle.session import fresh_folder, use_utc
from lakecandle.sources import schemas
from lakecandle.sources.tables import read_input, read_table, upsert


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.parse_klines(read_input(use_utc(spark), data_dir, "kline_responses"))


def kline_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every landed kline response, named and typed."""
    return _parsed(spark, data_dir).drop("pos")


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.latest_klines(_parsed(spark, data_dir))


def store_klines(spark: SparkSession, klines: DataFrame, lake_root: str) -> DataFrame:
    """Upsert klines into the lake's kline table keyed by (symbol, interval, open_time).

    Partitioned by symbol and interval; rerunning with the same responses adds nothing.
    """
    return upsert(spark, klines, LakePaths(lake_root).klines, schemas.KLINE,
                  ["symbol", "interval", "open_time"], ["symbol", "interval"], sort_by=["open_time"])


def kline_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One kline per symbol, interval and open time from the latest response, stored and read back."""
    lake = fresh_folder(spark, "lake")
    store_klines(spark, latest(spark, data_dir), lake)
    return read_table(spark, LakePaths(lake).klines, schemas.KLINE)


def kline_range(spark: SparkSession, data_dir: str, symbol: str, interval: str,
                start: int | None = None, end: int | None = None, limit: int = 500) -> DataFrame:
    """Stored klines of one symbol and interval within time bounds, up to ``limit``."""
    return K.kline_range(latest(spark, data_dir), symbol, interval, start, end, limit)


def kline_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live one-minute candles, with klines filling the minutes that have none."""
    return K.backfill(inputs.candles_1m(spark, data_dir), latest(spark, data_dir),
                      inputs.rates(spark, data_dir))


def kline_backfill_merge_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live 5-minute, 15-minute and hourly candles, with klines filling the windows that have none."""
    minute, klines, rates = inputs.candles_1m(spark, data_dir), latest(spark, data_dir), inputs.rates(spark, data_dir)
    merged = [K.backfill(C.resample(minute, every), klines, rates, interval).select(F.lit(interval).alias("interval"), "*")
              for interval, every in (("5m", "5 minutes"), ("15m", "15 minutes"), ("1h", "1 hour"))]
    return merged[0].unionByName(merged[1]).unionByName(merged[2])


def kline_live_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live candles against klines for the same symbol and minute."""
    return K.reconcile(inputs.candles_1m(spark, data_dir), latest(spark, data_dir))


def kline_request_plan(spark: SparkSession, data_dir: str, max_candles: int = 1000) -> DataFrame:
    """The fewest requests that fetch every minute missing from both live candles and klines."""
    return K.request_plan(inputs.candles_1m(spark, data_dir), latest(spark, data_dir), max_candles)

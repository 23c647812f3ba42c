"""Reports against plain Python: correlations, ingestion latency, quote spreads and kline ranges."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakecandle.operators import analytics, klines, operations, quotes, trades
from lakecandle.sources import schemas
from tests.test_gate_and_rates import quote, trade


def test_correlations_equal_pandas(spark):
    draw = np.random.default_rng(3)
    rows = [(s, f"2026-03-{d:02d}", *draw.uniform(1, 9, 3).tolist()) for s in ("a", "b") for d in range(1, 13) if (s, d) != ("b", 5)]
    rows.append(("one", "2026-03-01", 1.0, 1.0, 1.0))
    star = pd.DataFrame(rows, columns=["symbol", "day", "close", "volume", "avg_spread"])
    star.loc[3, "avg_spread"] = None
    vol = star[["symbol", "day"]].assign(vol_usd=draw.uniform(0, 1, len(star))).drop(index=7)
    rates = pd.DataFrame({"trade_date": sorted(set(star.day))}).assign(usd_brl=lambda r: draw.uniform(4, 6, len(r)))
    days = star.merge(vol, how="left").merge(rates.rename(columns={"trade_date": "day"}), how="left").sort_values(["symbol", "day"])
    days["ret"] = days.groupby("symbol").close.transform(lambda c: c / c.shift() - 1)
    days["fx"] = days.groupby("symbol").usd_brl.transform(lambda c: c / c.shift() - 1)
    frames = [spark.createDataFrame(f.astype(object).where(f.notna(), None).values.tolist(), kinds) for f, kinds in (
        (star, "symbol string, day string, close double, volume double, avg_spread double"),
        (vol.assign(day=pd.to_datetime(vol.day).dt.date), "symbol string, day date, vol_usd double"), (rates, "trade_date string, usd_brl double"))]
    got = {r["symbol"]: r for r in analytics.correlations(*frames).collect()}
    assert set(got) == {"a", "b", "one"}
    for symbol in ("a", "b"):
        own = days[days.symbol == symbol]
        for x, column in (("ret", "ret"), ("volume", "volume"), ("vol", "vol_usd")):
            for y, other in (("spread", "avg_spread"), ("fx", "fx")):
                assert got[symbol][f"corr_{x}_{y}"] == pytest.approx(own[column].corr(own[other]), rel=1e-9)
    assert all(v is None or math.isnan(v) for v in got["one"][1:])


def test_latency_quantiles_are_observed_values(spark):
    # Each trade is ingested its number of milliseconds after it happened; one message has no time.
    rows = [(*trade(n, 0)[:8], trade(n, 0)[8] + n) for n in range(1, 201)]
    rows.append(('{"s":"ABCUSDT"}', *rows[0][1:]))
    got = operations.latency_quantiles(spark.createDataFrame(rows, schemas.BRONZE)).collect()
    assert [tuple(r) for r in got] == [("2026-03-01", 200, 200, 100, 190, 198)]


def test_spreads_of_valid_quotes(spark):
    rows = [quote(1, 0, "1.5"), quote(2, 0, "3"), quote(3, 0, "-1")]
    got = quotes.quote_spreads(quotes.classify_quotes(spark.createDataFrame(rows, schemas.BRONZE))).collect()
    assert {r["update_id"]: r["spread"] for r in got} == {1: 0.5, 2: -1.0}


def test_kline_ranges_take_the_earliest_or_the_latest(spark):
    rows = [(s, i, t) for s in ("ABCUSDT", "XYZUSDT") for i in ("1m", "5m") for t in range(0, 1200)]
    stored = spark.createDataFrame(rows, "symbol string, interval string, open_time long").repartition(5)

    def times(**bounds):
        got = klines.kline_range(stored, " abcusdt ", "1m", **bounds).collect()
        assert {(r["symbol"], r["interval"]) for r in got} <= {("ABCUSDT", "1m")}
        return [r["open_time"] for r in got]

    assert times(start=10, end=12) == [10, 11, 12]
    assert times(start=10, limit=3) == [10, 11, 12]
    assert times(end=12, limit=3) == [10, 11, 12]
    assert times(limit=2) == [1198, 1199]
    assert times() == list(range(700, 1200)) and times(start=5, limit=5000) == list(range(5, 1005))
    assert times(start=1200) == times(limit=0) == times(limit=-1) == []


def test_price_change_computes_the_candles_once(spark, capsys):
    candles = spark.range(100).select(F.lit("a").alias("symbol"), F.timestamp_seconds(F.col("id") * 3600).alias("trade_dt"),
                                      (F.col("id") + 1.0).alias("close"), F.lit(None).cast("double").alias("close_brl"))
    change = analytics.price_change(candles)
    assert [tuple(r)[2:7] for r in change.select("symbol", F.hour("last_dt"), "last_close", "last_close_brl", F.hour("prior_dt"),
                                                 "prior_close", "change_pct").collect()] == [(100.0, None, 3, 76.0, (100 / 76 - 1) * 100)]
    change.explain()
    assert capsys.readouterr().out.count("Range (") == 1


def test_price_change_without_an_earlier_candle(spark):
    candles = spark.createDataFrame([("a", dt.datetime(2026, 3, 1, 5), 2.0, 10.0)], "symbol string, trade_dt timestamp, close double, close_brl double")
    assert tuple(analytics.price_change(candles).first())[4:] == (None,) * 5


def test_valid_trades_are_told_apart_by_rules_applied_once(spark, capsys):
    bronze = spark.createDataFrame([], schemas.BRONZE)
    trades.valid(trades.classify_trades(bronze)).explain()
    assert capsys.readouterr().out.count("INVALID_QUANTITY_NON_POSITIVE") == 1

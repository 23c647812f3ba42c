"""Small hand-built inputs for the rules that real data exercises rarely.

All rows here are made up for the tests.
"""

import datetime as dt

from lakecandle.operators import feed, fx, klines, operations
from lakecandle.sources import schemas

D = dt.date


def _rates(spark, rows):
    return spark.createDataFrame(rows, schemas.FX_RATE)


def _calendar(spark, days):
    return spark.createDataFrame([(d,) for d in days], "trade_date string")


def test_asof_weekend_leading_gap_and_exact(spark):
    rates = _rates(spark, [(D(2026, 3, 4), 5.1), (D(2026, 3, 6), 5.3)])
    cal = _calendar(spark, ["2026-03-02", "2026-03-04", "2026-03-05", "2026-03-07", "2026-03-09"])
    got = {r["trade_date"]: (r["exchange_date"], r["usd_brl"], r["fx_source"])
           for r in fx.asof_join(cal, rates).collect()}
    assert got == {
        "2026-03-02": (D(2026, 3, 4), 5.1, "backfill"),
        "2026-03-04": (D(2026, 3, 4), 5.1, "exact"),
        "2026-03-05": (D(2026, 3, 4), 5.1, "prior"),
        "2026-03-07": (D(2026, 3, 6), 5.3, "prior"),
        "2026-03-09": (D(2026, 3, 6), 5.3, "prior"),
    }


def test_asof_with_no_rates_falls_back(spark):
    got = fx.asof_join(_calendar(spark, ["2026-03-02"]), _rates(spark, [])).collect()
    assert [(r["exchange_date"], r["usd_brl"], r["fx_source"]) for r in got] == [(None, 5.5, "fallback")]


def test_fallback_only_without_series(spark):
    today = D(2026, 4, 1)
    empty = fx.with_fallback(_rates(spark, []), today=today).collect()
    assert [tuple(r) for r in empty] == [(today, 5.5, "fallback")]
    some = fx.with_fallback(_rates(spark, [(D(2026, 3, 4), 5.1)]), today=today).collect()
    assert [tuple(r) for r in some] == [(D(2026, 3, 4), 5.1, "series")]
    assert fx.fallback_alerts(fx.with_fallback(_rates(spark, []), today=today)).count() == 1


def test_equi_join_fill_uses_only_traded_dates(spark):
    # Friday has a rate but no trades; Saturday is traded; Monday has a rate and trades.
    rates = _rates(spark, [(D(2026, 3, 6), 5.0), (D(2026, 3, 9), 5.2)])
    cal = _calendar(spark, ["2026-03-05", "2026-03-07", "2026-03-09"])
    got = {r["trade_date"]: (r["matched_rate"], r["usd_brl"]) for r in fx.equi_join_fill(cal, rates).collect()}
    assert got == {"2026-03-05": (None, 5.2), "2026-03-07": (None, 5.2), "2026-03-09": (5.2, 5.2)}


def test_rate_parsing_skips_bad_items_alone(spark):
    body = ('[{"data":"4/3/2026","valor":"5.1"},{"data":"05/03/2026","valor":"5,2"},'
            '{"valor":"5.3"},{"data":"06/03/2026","valor":""},{"data":"09/03/2026","valor":"5.4"}]')
    later = '[{"data":"09/03/2026","valor":"5.5"},{"data":"09/03/2026","valor":"5.6"}]'
    rows = [(dt.datetime(2026, 3, 10), body), (dt.datetime(2026, 3, 11), later),
            (dt.datetime(2026, 3, 12), None), (dt.datetime(2026, 3, 12), "<html>error</html>"),
            (dt.datetime(2026, 3, 12), '{"error": 1}')]
    got = {r["exchange_date"]: r["usd_brl"]
           for r in fx.parse_rates(spark.createDataFrame(rows, schemas.RATE_RESPONSE)).collect()}
    assert got == {D(2026, 3, 4): 5.1, D(2026, 3, 9): 5.6}
    rev = fx.rate_revisions(spark.createDataFrame(rows, schemas.RATE_RESPONSE)).collect()
    assert [(r["exchange_date"], r["values_seen"], r["first_value"], r["last_value"], r["responses"])
            for r in rev] == [(D(2026, 3, 9), 3, 5.4, 5.6, 2)]


def test_feed_unwrap_route_and_filter(spark):
    frames = [
        (1, '{"stream":"abcusdt@trade","data":{"s":"ABCUSDT","t":1}}'),
        (2, '{"stream":"abcusdt@bookTicker","data":{"s":"ABCUSDT","u":1}}'),
        (3, '{"stream":"abcusdt@aggTrade","data":{"s":"ABCUSDT"}}'),
        (4, '{"stream":"ABCUSDT@TRADE","data":{"s":"ABCUSDT"}}'),
        (5, '{"stream":"","data":{"s":"X"}}'),
        (6, '{"stream":"abcusdt@trade","data":{}}'),
        (7, '{"result":null,"id":1}'),
        (8, '{"stream":"abcusdt@trade","data":{"s":"AB'),
        (9, '{"stream":" XyZusdt @trade","data":{"t":2}}'),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2026, 3, 2), f) for i, f in frames], schemas.FEED_FRAME)
    unwrapped = feed.unwrap(df)
    assert sorted(r["frame_id"] for r in unwrapped.collect()) == [1, 2, 3, 4, 9]
    routed = {r["frame_id"]: r["topic"] for r in feed.route(unwrapped).collect()}
    assert routed == {1: "market.trades", 2: "market.book_ticker", 9: "market.trades"}
    kept = feed.filter_symbols(feed.route(unwrapped), [" XYZUSDT", "", "abcusdt "])
    assert sorted((r["frame_id"], r["symbol"]) for r in kept.collect()) == [(1, "abcusdt"), (2, "abcusdt"), (9, "xyzusdt")]
    assert feed.filter_symbols(feed.route(unwrapped), []).count() == 0
    keys = {r["frame_id"]: bytes(r["key"]) for r in feed.topic_records(feed.route(unwrapped)).collect()}
    assert keys == {1: b"ABCUSDT", 2: b"ABCUSDT", 9: b"UNKNOWN"}


def test_kline_parse_tolerates_short_long_and_error_bodies(spark):
    good = '[[1700000000000,"1.0","2.0","0.5","1.5","10",1700000059999,"15",7,"5","7.5","0"]]'
    short = '[[1700000060000,"1.1","2.1"]]'
    long_ = '[[1700000120000,"1","1","1","1","1",1700000179999,"1",1,"1","1","0","extra"], 5]'
    rows = [("abcusdt", "1m", dt.datetime(2026, 3, 2), good), ("ABCUSDT", "1m", dt.datetime(2026, 3, 3), short),
            ("ABCUSDT", "1m", dt.datetime(2026, 3, 3), long_), ("ABCUSDT", "1m", dt.datetime(2026, 3, 3), '{"code":-1}'),
            ("ABCUSDT", "1m", dt.datetime(2026, 3, 3), None), ("ABCUSDT", "1m", dt.datetime(2026, 3, 3), "[[1,")]
    parsed = klines.parse_klines(spark.createDataFrame(rows, schemas.KLINE_RESPONSE))
    got = {r["open_time"]: r for r in parsed.collect()}
    assert set(got) == {1700000000000, 1700000060000, 1700000120000}
    assert got[1700000000000]["symbol"] == "ABCUSDT" and got[1700000000000]["number_of_trades"] == 7
    assert got[1700000060000]["high"] == 2.1 and got[1700000060000]["close"] is None


def test_run_ledger_prefers_finished_latest_report(spark):
    t = dt.datetime
    rows = [(1, "gold_ohlcv", t(2026, 3, 2, 1), None, "running", 1, 1, 2_000_000_000, 1),
            (1, "gold_ohlcv", t(2026, 3, 2, 1), t(2026, 3, 2, 2), " SUCCESS", 1, 1, 2_000_000_000, 1),
            (2, "gold_ohlcv", t(2026, 3, 2, 3), t(2026, 3, 2, 2), "failed", None, None, None, None)]
    ledger = operations.run_ledger(spark.createDataFrame(rows, schemas.JOB_RUN), 0.5, 2.0)
    got = {r["run_id"]: (r["status"], r["duration_s"], r["est_cost"]) for r in ledger.collect()}
    assert got == {1: ("success", 3600.0, 0.5 * 2 + 2.0), 2: ("failed", None, None)}
    cost = operations.cost_by_job(ledger).collect()
    assert [(r["runs"], r["failed"], r["bytes_read"], r["est_cost"]) for r in cost] == [(2, 1, 2_000_000_000, 3.0)]


def test_offset_lag_at_cutoff(spark):
    t = dt.datetime
    rows = [(None, b"{}", "market.trades", 0, o, t(2026, 3, 2, 0, o)) for o in range(5, 10)]
    lag = operations.offset_lag(spark.createDataFrame(rows, schemas.TOPIC_RECORD), t(2026, 3, 2, 0, 7)).first()
    assert (lag["end_offset"], lag["committed"], lag["lag"], lag["behind_records"]) == (10, 7, 3, 3)
    none = operations.offset_lag(spark.createDataFrame(rows, schemas.TOPIC_RECORD), t(2026, 3, 1)).first()
    assert none["committed"] == 5

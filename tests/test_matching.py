"""Trades matched with quotes, and coarser klines merged into live candles, against plain Python."""

import json
from collections import defaultdict

import pytest

from lakecandle.plans import analytics, history, inputs


def _time(row):
    event = json.loads(row["raw_json"])
    for key in ("E", "T"):
        value = event.get(key)
        if isinstance(value, (int, float)) and not isinstance(value, bool) and value:
            return int(value)
    return row["ingestion_timestamp"]


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_trades_take_the_standing_quote(spark, scale, request):
    folder = request.getfixturevalue(scale)
    earliest = {}
    for row in inputs.classified_quotes(spark, folder).where("rejection_reason is null").collect():
        key = tuple(row[c] for c in ("symbol", "update_id", "best_bid_price", "best_ask_price"))
        earliest[key] = min(_time(row), earliest.get(key, 2**63))
    by_symbol = defaultdict(list)
    for (symbol, update_id, bid, ask), time in earliest.items():
        if symbol != "unknown":
            by_symbol[symbol].append((time, update_id, bid, ask))
    got = analytics.trade_quote_match(spark, folder).collect()
    trades = {(r["symbol"], r["trade_id"]): r for r in inputs.silver_trades(spark, folder).collect()}
    assert len(got) == len(trades)
    matched = 0
    for row in got:
        trade = trades[row["symbol"], row["trade_id"]]
        standing = [q for q in by_symbol[row["symbol"]] if q[0] <= trade["trade_timestamp"]]
        if not standing:
            assert row["update_id"] is None and row["effective_spread"] is None
            continue
        matched += 1
        time, update_id = max(standing)[:2]
        assert (row["quote_age_ms"], row["update_id"]) == (trade["trade_timestamp"] - time, update_id)
        middle = (row["best_bid_price"] + row["best_ask_price"]) / 2
        assert row["effective_spread_brl"] == pytest.approx(2 * abs(trade["price"] - middle) * trade["usd_brl"])
    assert matched


def test_klines_fill_only_windows_of_their_interval(spark, odd_dir):
    got = history.kline_backfill_merge_hourly(spark, odd_dir).toPandas()
    assert not got.duplicated(["interval", "symbol", "trade_dt"]).any()
    klines = history.latest(spark, odd_dir).toPandas().dropna(subset=["open", "high", "low", "close", "volume"])
    live = got[got.source == "live"]
    for interval in ("5m", "15m", "1h"):
        taken = {(s, int(t.timestamp() * 1000)) for s, t in zip(live[live.interval == interval].symbol, live[live.interval == interval].trade_dt.dt.tz_localize("UTC"))}
        own = klines[klines.interval == interval]
        expected = {(s.lower(), int(t)) for s, t in zip(own.symbol, own.open_time)} - taken
        filled = got[(got.interval == interval) & (got.source == "kline")]
        assert {(s, int(t.timestamp() * 1000)) for s, t in zip(filled.symbol, filled.trade_dt.dt.tz_localize("UTC"))} == expected

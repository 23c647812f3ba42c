"""Live candles: rates that land while the stream runs, and which minutes must equal the batch."""

import datetime as dt

import pytest

from lakecandle.operators import trades
from lakecandle.plans import inputs
from lakecandle.streaming import comparison
from tests.test_gate_and_rates import land


@pytest.mark.parametrize("minutes", [10, 600])
def test_settled_minutes_equal_a_plain_search(spark, data_root, minutes):
    valid = trades.valid(inputs.classified_trades(spark, f"{data_root}/sf0.001"))
    rows = valid.select("symbol", "trade_id", "price", "quantity", "trade_timestamp", "ingestion_timestamp").collect()
    versions, first = {}, {}
    for symbol, number, *version, at in rows:
        versions.setdefault((symbol, number), set()).add(tuple(version))
        first[symbol, number] = min(at, first.get((symbol, number), at))
    settled = {}
    for r in rows:
        one = r["symbol"], r["trade_id"]
        in_time = all(first[one] < o["ingestion_timestamp"] for o in rows if o["trade_timestamp"] >= r["trade_timestamp"] + minutes * 60_000)
        minute = r["symbol"], r["trade_timestamp"] // 60_000
        settled[minute] = settled.get(minute, True) and in_time and len(versions[one]) == 1
    got = comparison.settled_windows(valid, f"{minutes} minutes").selectExpr("symbol", "unix_millis(trade_dt) div 60000 as minute", "settled").collect()
    assert {(r["symbol"], r["minute"]): r["settled"] for r in got} == settled and len(got) == len(settled)
    assert set(settled.values()) == {True, False}

"""The gated refresh, pricing after late rates, and payloads that aren't one JSON object."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecandle.functions.payload import parse_object
from lakecandle.plans import silver
from lakecandle.sources import schemas

DAY = 86_400_000
START = 1_772_323_200_000  # 2026-03-01 00:00 UTC


def trade(number: int, day: int, price: str = "2", symbol: str = "ABCUSDT") -> tuple:
    time, date = START + day * DAY + number * 1000, f"2026-03-{day + 1:02d}"
    raw = f'{{"t":{number},"s":"{symbol}","p":"{price}","q":"1","T":{time}}}'
    return (raw, symbol.lower(), date, "00", date, "00", 0, number, time)


def quote(number: int, day: int, bid: str = "1") -> tuple:
    date = f"2026-03-{day + 1:02d}"
    return (f'{{"u":{number},"s":"ABCUSDT","b":"{bid}","B":"1","a":"2","A":"1"}}', "abcusdt", date, "00", date, "00", 1, number, START + day * DAY)


def land(spark, path: str, rows: list, schema=schemas.BRONZE) -> str:
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
    return path


def response(day: int, items: list[tuple[str, str]]) -> tuple:
    body = ",".join(f'{{"data":"{d}","valor":"{v}"}}' for d, v in items)
    return (dt.datetime(2026, 3, 1 + day), f"[{body}]")


def test_refresh_takes_over_rate_dates_of_equal_value(spark, scratch):
    rates = land(spark, f"{scratch}/rates", [response(0, [("01/03/2026", "5.0")])], schemas.RATE_RESPONSE)
    trades = land(spark, f"{scratch}/trades", [trade(1, 1)])
    silver.refresh_silver_trades(spark, trades, rates, scratch, incremental=True)
    land(spark, rates, [response(5, [("02/03/2026", "5.0")])], schemas.RATE_RESPONSE)
    silver.refresh_silver_trades(spark, trades, rates, scratch, incremental=True)
    row = silver.read_silver_trades(spark, scratch).first()
    assert (row["exchange_date"], row["fx_source"]) == (dt.date(2026, 3, 2), "exact")


def test_payload_is_one_object(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,{}]}} \n', '{"a":"}"}', '{"a":"},{"}', '{}']
    bad = ['{"a":1}}', '{"a":1},{"a":2}', '{"a":1}]}', '{"a":{}}}', '{"a":{}},{"a":2}', '{"a":{}}]}', '{"a":{}}] [{}', '{"a":{}},"b":{}', '{"a":1} x', '[{"a":1}]', "1", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r["t"] for r in rows if r["ok"]] == good



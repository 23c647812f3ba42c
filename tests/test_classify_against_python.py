"""Classification of every real and odd bronze row against the plain-Python rules."""

import os

import pandas as pd
import pytest

from lakecandle.plans import silver
from tests import brute_force as bf


def _tables(data_root):
    for name in ("sf0.01", "odd"):
        path = os.path.join(data_root, name)
        if os.path.isdir(path):
            yield path


def _mismatches(expected, got, columns):
    bad = []
    for col in columns:
        e, g = expected[col], got[col]
        same = (e == g) | (e.isna() & g.isna())
        if pd.api.types.is_float_dtype(e) or pd.api.types.is_float_dtype(g):
            same = same | ((e.astype(float) - g.astype(float)).abs() <= 1e-9 * g.astype(float).abs().clip(lower=1))
        bad.extend((col, i) for i in expected.index[~same])
    return bad


def test_trades_match_python_rules(spark, data_root):
    for folder in _tables(data_root):
        got = (silver.trade_classify(spark, folder).toPandas()
               .sort_values(["kafka_partition", "kafka_offset", "ingestion_timestamp"]).reset_index(drop=True))
        rows = []
        for raw, ing in zip(got["raw_json"], got["ingestion_timestamp"]):
            reason, typed = bf.classify_trade(raw, int(ing))
            rows.append({"rejection_reason": reason, **(typed or {})})
        expected = pd.DataFrame(rows).reindex(columns=["rejection_reason", "trade_id", "symbol", "price",
                                                       "quantity", "trade_timestamp", "is_buyer_maker",
                                                       "trade_date"])
        bad = _mismatches(expected, got[expected.columns], expected.columns)
        assert not bad, [(c, got.loc[i, "raw_json"], expected.loc[i, c], got.loc[i, c]) for c, i in bad[:10]]


def test_quotes_match_python_rules(spark, data_root):
    for folder in _tables(data_root):
        got = (silver.quote_classify(spark, folder).toPandas()
               .sort_values(["kafka_partition", "kafka_offset", "ingestion_timestamp"]).reset_index(drop=True))
        rows = []
        for raw in got["raw_json"]:
            reason, typed = bf.classify_quote(raw)
            rows.append({"rejection_reason": reason, **(typed or {})})
        cols = ["rejection_reason", "update_id", "symbol", "best_bid_price", "best_bid_qty",
                "best_ask_price", "best_ask_qty", "spread"]
        expected = pd.DataFrame(rows).reindex(columns=cols)
        bad = _mismatches(expected, got[cols], cols)
        assert not bad, [(c, got.loc[i, "raw_json"], expected.loc[i, c], got.loc[i, c]) for c, i in bad[:10]]


@pytest.mark.parametrize("raw,reason", [
    (' {"t":71,"s":"ZedUSDT","p":"0.25","q":3,"T":77} ', None),
    ('{"t":72,"s":"ZEDUSDT","p":0,"q":3}', "INVALID_PRICE_NON_POSITIVE"),
    ('{"t":73,"s":"ZEDUSDT","p":"0.25","q":"-2e-3"}', "INVALID_QUANTITY_NON_POSITIVE"),
    ('{"t":1.9,"p":"1","q":"1"}', "PARSING_ERROR: t"),
    ('{"t":true,"p":"1","q":"1"}', "PARSING_ERROR: t"),
    ('{"t":1,"p":true,"q":"1"}', "PARSING_ERROR: p"),
    ('{"t":1,"p":"1.5d","q":"1"}', "PARSING_ERROR: p"),
    ('{"t":1,"p":"1","q":"1","T":1.5}', "PARSING_ERROR: T"),
    ('{"t":1,"p":"1","q":"1"} junk', "PARSING_ERROR: json"),
    ('{"t":1,"p":"1","q":"1"}{"t":2}', "PARSING_ERROR: json"),
    ('{"t":1,"p":"1","q":"1"} x }', "PARSING_ERROR: json"),
    ('{"t":1,"p":"-1","q":"1","p":"2","x":"} y"}', None),
    ('{"s":"BTCUSDT","p":"1","q":"1","T":5}', "PARSING_ERROR: t"),
    ('{"t":4,"s":"BTCUSDT","q":"1","T":5}', "INVALID_PRICE_NON_POSITIVE"),
    ('{"t":5,"p":null,"q":"1"}', "PARSING_ERROR: p"),
    ('{"t":5,"p":"abc","q":"1"}', "PARSING_ERROR: p"),
    ('{"t":6,"p":-1,"q":0}', "INVALID_PRICE_NON_POSITIVE"),
    ('{"t":6,"p":-1,"q":"abc"}', "PARSING_ERROR: q"),
    ('{"t":7,"p":"1","q":"1","T":0}', "INVALID_TIMESTAMP_NON_POSITIVE"),
    ('{"t":8,"p":"NaN","q":"1"}', "PARSING_ERROR: p"),
    ('{"t":9,"p":"1","q":"inf"}', "PARSING_ERROR: q"),
    ('{"t":"10","p":"1","q":"1","s":42}', "PARSING_ERROR: s"),
    ('[1]', "PARSING_ERROR: json"),
    ('{"t":1', "PARSING_ERROR: json"),
])
def test_trade_edge_cases(spark, raw, reason):
    from lakecandle.operators.trades import classify_trades
    from lakecandle.sources.schemas import BRONZE
    row = (raw, "btcusdt", "1970-01-01", "00", "1970-01-01", "00", 0, 1, 10_000)
    got = classify_trades(spark.createDataFrame([row], BRONZE)).first()
    assert got["rejection_reason"] == reason
    assert got["rejection_reason"] == bf.classify_trade(raw, 10_000)[0]

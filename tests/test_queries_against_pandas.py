"""Spark queries against the pandas model on the real sf0.01 tables and the odd tables."""

import os

import pandas as pd
import pytest

from lakecandle.plans import analytics, silver
from tests import pandas_model as M


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables absent")
    return path


def assert_frames(got: pd.DataFrame, expected: pd.DataFrame, keys, rel=1e-9):
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(keys).reset_index(drop=True)
    expected = expected.sort_values(keys).reset_index(drop=True)[got.columns]
    for col in got.columns:
        g, e = got[col], expected[col]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(e):
            g, e = g.astype(float), e.astype(float)
            ok = ((g - e).abs() <= rel * e.abs().clip(lower=1e-12) + 1e-12) | (g.isna() & e.isna())
        else:
            ok = (g.astype(object) == e.astype(object)) | (g.isna() & e.isna())
        assert ok.all(), (col, got[~ok].head(3).to_dict("records"), expected[~ok].head(3).to_dict("records"))


def test_trade_dedup(spark, folder):
    got = silver.trade_dedup(spark, folder).toPandas()
    exp = M.dedup_trades(folder)
    assert_frames(got, exp, ["symbol", "trade_id"])


def test_quote_dedup(spark, folder):
    got = silver.quote_dedup(spark, folder).toPandas()
    exp = M.dedup_quotes(folder)
    assert_frames(got, exp, ["symbol", "update_id"])


def test_rates_and_asof(spark, folder):
    got = silver.fx_rates_parse(spark, folder).toPandas()
    assert_frames(got, M.rates(folder), ["exchange_date"])
    asof = silver.fx_asof_join(spark, folder).toPandas()
    exp = M.asof(M.dedup_trades(folder).trade_date, M.rates(folder))
    assert_frames(asof, exp, ["trade_date"])


def test_volume_and_top_pairs(spark, folder):
    t = M.silver_trades(folder)
    t["usd"], t["brl"] = t.price * t.quantity, t.price_brl * t.quantity
    g = t.groupby("symbol")
    exp = pd.DataFrame({"volume": g.quantity.sum(), "volume_usd": g.usd.sum(), "volume_brl": g.brl.sum(),
                        "trade_count": g.trade_id.count(), "first_trade": g.trade_timestamp.min(),
                        "last_trade": g.trade_timestamp.max()}).reset_index()
    assert_frames(analytics.volume_by_pair(spark, folder).toPandas(), exp, ["symbol"], rel=1e-6)
    daily = t.groupby(["trade_date", "symbol"]).brl.sum().reset_index(name="volume_brl")
    daily = daily.sort_values(["trade_date", "volume_brl", "symbol"], ascending=[True, False, True])
    daily["rank"] = daily.groupby("trade_date").cumcount() + 1
    exp_top = daily[daily["rank"] <= 10]
    got = analytics.top_pairs_by_volume_daily(spark, folder).toPandas()
    assert_frames(got, exp_top, ["trade_date", "rank"], rel=1e-6)


def test_volatility_and_gaps(spark, folder):
    c = M.candles(M.silver_trades(folder), 60_000)
    got = analytics.volatility_usd_brl(spark, folder).toPandas()
    assert_frames(got, M.volatility(c), ["symbol", "day"], rel=1e-6)
    assert_frames(analytics.candle_gap_minutes(spark, folder).toPandas(), M.gaps(c), ["symbol", "gap_start"])


def test_price_change(spark, folder):
    c = M.candles(M.silver_trades(folder), 60_000).sort_values("trade_dt")
    rows = []
    for sym, g in c.groupby("symbol"):
        last = g.iloc[-1]
        prior = g[g.trade_dt <= last.trade_dt - pd.Timedelta(hours=24)]
        p = prior.iloc[-1] if len(prior) else None
        pct = lambda a, b: None if b is None or b == 0 else 100 * (a / b - 1)
        rows.append({"symbol": sym, "last_dt": last.trade_dt, "last_close": last.close,
                     "last_close_brl": last.close_brl,
                     "prior_dt": None if p is None else p.trade_dt,
                     "prior_close": None if p is None else p.close,
                     "prior_close_brl": None if p is None else p.close_brl,
                     "change_pct": None if p is None else pct(last.close, p.close),
                     "change_brl_pct": None if p is None else pct(last.close_brl, p.close_brl)})
    got = analytics.price_change_24h(spark, folder).toPandas()
    assert_frames(got, pd.DataFrame(rows), ["symbol"], rel=1e-9)

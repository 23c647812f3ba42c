"""The downstream rules restated in pandas over the plain-Python classification.

Slow and single-machine on purpose: it is the model the Spark queries are compared with.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import math
import os
import re

import numpy as np
import pandas as pd

from tests import brute_force as bf

DEFAULT_RATE = 5.50


def bronze(folder, table):
    return pd.read_parquet(os.path.join(folder, f"{table}.parquet"))


@functools.lru_cache(maxsize=8)
def _classified_trades(folder):
    b = bronze(folder, "bronze_trades")
    rows = []
    for r in b.itertuples():
        reason, typed = bf.classify_trade(r.raw_json, int(r.ingestion_timestamp))
        rows.append({"rejection_reason": reason, **(typed or {}), "partition_date": r.partition_date,
                     "partition_hour": r.partition_hour, "kafka_partition": r.kafka_partition,
                     "kafka_offset": r.kafka_offset, "ingestion_timestamp": r.ingestion_timestamp})
    return pd.DataFrame(rows)


@functools.lru_cache(maxsize=8)
def _classified_quotes(folder):
    b = bronze(folder, "bronze_quotes")
    rows = []
    for r in b.itertuples():
        reason, typed = bf.classify_quote(r.raw_json)
        rows.append({"rejection_reason": reason, **(typed or {}), "partition_date": r.partition_date,
                     "partition_hour": r.partition_hour, "kafka_partition": r.kafka_partition,
                     "kafka_offset": r.kafka_offset, "ingestion_timestamp": r.ingestion_timestamp})
    return pd.DataFrame(rows)


def newest(df, keys):
    order = df.sort_values(["ingestion_timestamp", "kafka_partition", "kafka_offset"], ascending=False)
    return order.drop_duplicates(keys, keep="first")


def dedup_trades(folder):
    c = classified_trades(folder)
    return newest(c[c.rejection_reason.isna()], ["symbol", "trade_id"])


def dedup_quotes(folder):
    c = classified_quotes(folder)
    return newest(c[c.rejection_reason.isna()], ["symbol", "update_id"])


_DOT_DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")


@functools.lru_cache(maxsize=8)
def _rates(folder):
    """One rate per date: latest response, last item."""
    best = {}
    for resp in bronze(folder, "rate_responses").itertuples():
        try:
            items = json.loads(resp.body) if resp.body is not None else None
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for pos, item in enumerate(items):
            if not isinstance(item, dict):
                continue
            data, valor = item.get("data"), item.get("valor")
            if not isinstance(data, str) or not data.strip() or valor is None:
                continue
            valor = str(valor)
            if not _DOT_DECIMAL.match(valor):
                continue
            try:
                d, m, y = (int(x) for x in data.strip().split("/"))
                day = dt.date(y, m, d)
            except ValueError:
                continue
            key = (pd.Timestamp(resp.fetched_at), pos)
            if day not in best or key > best[day][0]:
                best[day] = (key, float(valor))
    return pd.DataFrame([(d, v) for d, (_, v) in sorted(best.items())], columns=["exchange_date", "usd_brl"])


def asof(trade_dates, rate_table):
    out = []
    series = list(rate_table.itertuples(index=False))
    for td in sorted(set(trade_dates)):
        day = dt.date.fromisoformat(td)
        if not series:
            out.append((td, None, DEFAULT_RATE, "fallback"))
            continue
        before = [r for r in series if r.exchange_date <= day]
        r = before[-1] if before else series[0]
        src = "exact" if r.exchange_date == day else ("prior" if r.exchange_date < day else "backfill")
        out.append((td, r.exchange_date, r.usd_brl, src))
    return pd.DataFrame(out, columns=["trade_date", "exchange_date", "usd_brl", "fx_source"])


@functools.lru_cache(maxsize=8)
def _silver_trades(folder):
    t = dedup_trades(folder)
    a = asof(t.trade_date, rates(folder))
    s = t.merge(a, on="trade_date", how="left")
    s["price_brl"] = s.price * s.usd_brl
    return s


def candles(trades, every_ms):
    t = trades.copy()
    t["start"] = t.trade_timestamp - t.trade_timestamp % every_ms
    t = t.sort_values(["trade_timestamp", "trade_id"])
    g = t.groupby(["symbol", "start"], sort=False)
    out = pd.DataFrame({
        "open": g.price.first(), "high": g.price.max(), "low": g.price.min(), "close": g.price.last(),
        "volume": g.quantity.sum(), "open_brl": g.price_brl.first(), "high_brl": g.price_brl.max(),
        "low_brl": g.price_brl.min(), "close_brl": g.price_brl.last(), "trade_count": g.trade_id.count(),
    }).reset_index()
    out["trade_dt"] = pd.to_datetime(out.start, unit="ms")
    out["partition_date"] = out.trade_dt.dt.strftime("%Y-%m-%d")
    return out.drop(columns="start")


def volatility(c):
    rows = []
    c = c.sort_values(["symbol", "trade_dt"])
    for sym, g in c.groupby("symbol"):
        closes, brl, days = g.close.to_numpy(), g.close_brl.to_numpy(), g.trade_dt.dt.date.to_numpy()
        per_day = {}
        for i, d in enumerate(days):
            per_day.setdefault(d, ([], []))
            if i == 0:
                continue
            for arr, bucket in ((closes, 0), (brl, 1)):
                a, b = arr[i - 1], arr[i]
                if a is not None and b is not None and a > 0 and b > 0:
                    per_day[d][bucket].append(math.log(b / a))
        for d, (r, rb) in per_day.items():
            vu = float(np.std(r, ddof=1)) if len(r) > 1 else None
            vb = float(np.std(rb, ddof=1)) if len(rb) > 1 else None
            rows.append((sym, d, len(r), vu, vb, None if vu is None or vb is None else vb - vu))
    return pd.DataFrame(rows, columns=["symbol", "day", "returns", "vol_usd", "vol_brl", "vol_diff"])


def gaps(c):
    rows = []
    for sym, g in c.sort_values(["symbol", "trade_dt"]).groupby("symbol"):
        ts = list(g.trade_dt)
        for a, b in zip(ts, ts[1:]):
            missing = int((b - a) / pd.Timedelta(minutes=1)) - 1
            if missing > 0:
                rows.append((sym, a + pd.Timedelta(minutes=1), b - pd.Timedelta(minutes=1), missing))
    return pd.DataFrame(rows, columns=["symbol", "gap_start", "gap_end", "minutes"])


def classified_trades(folder):
    return _classified_trades(folder).copy()


def classified_quotes(folder):
    return _classified_quotes(folder).copy()


def rates(folder):
    return _rates(folder).copy()


def silver_trades(folder):
    return _silver_trades(folder).copy()

"""Spark queries against the DuckDB SQL on real and odd tables."""

import os

import duckdb
import pandas as pd
import pytest

from lakecandle.plans import analytics, history, operations, quality, silver
from lakecandle.plans.oracle_sql import ORACLE_SQL
from tests.test_queries_against_pandas import assert_frames

TABLES = ["bronze_trades", "bronze_quotes", "topic_messages", "feed_frames", "rate_responses",
          "kline_responses", "job_runs"]
QUERIES = {
    "trade_classify": (silver.trade_classify, ["kafka_partition", "kafka_offset", "ingestion_timestamp", "raw_json"]),
    "trade_dedup": (silver.trade_dedup, ["symbol", "trade_id"]),
    "fx_rates_parse": (silver.fx_rates_parse, ["exchange_date"]),
    "fx_asof_join": (silver.fx_asof_join, ["trade_date"]),
    "volume_by_pair": (analytics.volume_by_pair, ["symbol"]),
    "ingest_throughput": (operations.ingest_throughput, ["topic", "partition", "hour"]),
    "quote_classify": (silver.quote_classify, ["kafka_partition", "kafka_offset", "ingestion_timestamp", "raw_json"]),
    "quote_dedup": (silver.quote_dedup, ["symbol", "update_id"]),
    "crossed_quote_report": (silver.crossed_quote_report, ["symbol", "partition_date"]),
    "volume_by_pair_hourly": (analytics.volume_by_pair_hourly, ["symbol", "window_start"]),
    "top_pairs_by_volume_daily": (analytics.top_pairs_by_volume_daily, ["trade_date", "rank"]),
    "late_trade_report": (analytics.late_trade_report, ["symbol", "trade_date"]),
    "duplicate_trade_report": (silver.duplicate_trade_report, ["symbol", "trade_id"]),
    "silver_stage_counts": (silver.silver_stage_counts, ["source_table"]),
    "fx_rate_revisions": (silver.fx_rate_revisions, ["exchange_date"]),
    "quality_gate": (quality.quality_gate, ["check_name"]),
    "market_daily_star": (analytics.market_daily_star, ["symbol", "day"]),
    "kline_parse": (history.kline_parse, ["symbol", "interval", "fetched_at", "open_time", "close", "volume"]),
    "kline_latest": (history.kline_latest, ["symbol", "interval", "open_time"]),
    "candle_gap_minutes": (analytics.candle_gap_minutes, ["symbol", "gap_start"]),
    "kline_live_reconcile": (history.kline_live_reconcile, ["symbol", "trade_dt"]),
    "price_change_24h": (analytics.price_change_24h, ["symbol"]),
    "volatility_usd_brl": (analytics.volatility_usd_brl, ["symbol", "day"]),
    "rejection_summary_daily": (silver.rejection_summary_daily, ["source_table", "rejection_reason", "partition_date"]),
}


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _naive(df):
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    return df


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_duckdb_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("tables absent")
    assert set(QUERIES) == set(ORACLE_SQL)
    query, keys = QUERIES[name]
    got = _naive(query(spark, folder).toPandas())
    expected = _naive(duck(folder, ORACLE_SQL[name]))
    for col in ("exchange_date", "day"):
        if col in expected and col in got and not isinstance(got[col].iloc[0] if len(got) else "", str):
            expected[col] = pd.to_datetime(expected[col]).dt.date
    assert_frames(got, expected, keys, rel=1e-6 if name == "volatility_usd_brl" else 1e-7)

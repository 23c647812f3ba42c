"""Jobs that write tables: upserts, reruns, incremental rebuilds and stream restarts."""

import os
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from lakecandle.plans import  silver
from lakecandle.sources import schemas
from lakecandle.sources.tables import read_input, read_table, replace_partitions, upsert


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def rows_of(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_upsert_moves_key_and_empties_partition(spark, scratch):
    schema = schemas.MARKET_METRICS
    target = spark.createDataFrame([("a", "2026-03-01", 1.0, 1.0, 1.0, 1.0, 1.0, 1),
                                    ("b", "2026-03-01", 2.0, 2.0, 2.0, 2.0, 2.0, 2),
                                    ("a", "2026-03-02", 3.0, 3.0, 3.0, 3.0, 3.0, 3)], schema)
    path = f"{scratch}/t"
    upsert(spark, target, path, schema, ["symbol", "ticker_count"], ["symbol", "partition_date"])
    # The key (a, 1) moves from 2026-03-01 to 2026-03-05; its old partition ends up empty.
    source = spark.createDataFrame([("a", "2026-03-05", 9.0, 9.0, 9.0, 9.0, 9.0, 1)], schema)
    for _ in range(2):
        upsert(spark, source, path, schema, ["symbol", "ticker_count"], ["symbol", "partition_date"])
        got = rows_of(read_table(spark, path, schema), ["symbol", "ticker_count"])
        assert got == [("a", "2026-03-05", 9.0, 9.0, 9.0, 9.0, 9.0, 1),
                       ("a", "2026-03-02", 3.0, 3.0, 3.0, 3.0, 3.0, 3),
                       ("b", "2026-03-01", 2.0, 2.0, 2.0, 2.0, 2.0, 2)]


def _split(spark, folder, table, scratch):
    rows = read_input(spark, folder, table)
    median = rows.select(F.percentile_approx("ingestion_timestamp", 0.5, 1_000_000)).scalar()
    early, late = f"{scratch}/{table}_early", f"{scratch}/{table}_late"
    rows.where(F.col("ingestion_timestamp") < median).write.parquet(early)
    rows.where(F.col("ingestion_timestamp") >= median).write.parquet(late)
    return early, late


def test_quotes_merge_equals_full_rebuild(spark, tiny, scratch):
    early, late = _split(spark, tiny, "bronze_quotes", scratch)
    lake = f"{scratch}/lake"
    silver.refresh_silver_quotes(spark, early, lake)
    silver.refresh_silver_quotes(spark, late, lake)
    cols = ["update_id", "symbol", "best_bid_price", "best_bid_qty", "best_ask_price", "best_ask_qty",
            "spread", "partition_date", "partition_hour"]
    merged = rows_of(silver.read_silver_quotes(spark, lake).select(*cols), ["symbol", "update_id"])
    assert merged == rows_of(silver.quote_dedup(spark, tiny), ["symbol", "update_id"])


# Made-up trades: (id, symbol, price, time in ms, ingestion time, offset).
DAY = 86_400_000
START = 20_515 * DAY  # 2026-03-03


def land(spark, folder, trades):
    rows = [(f'{{"t":{i},"s":"{s}","p":"{p}","q":"1","T":{t}}}', s.lower(), "x", "00", "2026-03-03", "00", 0, offset, ingested)
            for i, s, p, t, ingested, offset in trades]
    spark.createDataFrame(rows, schemas.BRONZE).coalesce(1).write.mode("append").parquet(folder)


def land_rates(spark, folder, body):
    spark.createDataFrame([(None, body)], "fetched_at timestamp, body string").selectExpr(
        "timestamp'2026-03-10' as fetched_at", "body").write.mode("append").parquet(folder)


def test_file_that_lands_late_is_read_by_the_next_incremental_run(spark, scratch):
    bronze, lake = f"{scratch}/bronze", f"{scratch}/lake"
    land(spark, bronze, [(1, "AUSDT", 2, START, START + 9 * DAY, 1)])
    silver.refresh_silver_trades(spark, bronze, f"{scratch}/none", lake, incremental=True)
    land(spark, bronze, [(2, "AUSDT", 3, START, START, 2)])
    silver.refresh_silver_trades(spark, bronze, f"{scratch}/none", lake, incremental=True)
    assert [r[0] for r in rows_of(silver.read_silver_trades(spark, lake), ["trade_id"])] == [1, 2]


def test_default_rate_raises_an_alert(spark, scratch):
    land(spark, f"{scratch}/bronze", [(1, "AUSDT", 2, START, START, 1)])
    silver.refresh_silver_trades(spark, f"{scratch}/bronze", f"{scratch}/none", f"{scratch}/lake")
    alerts = spark.read.parquet(silver.LakePaths(f"{scratch}/lake").fx_alerts)
    assert [r.check_name for r in alerts.collect()] == ["fx_fallback"]


def test_small_partitions_take_one_file_each_and_few_tasks_a_symbol(spark, scratch):
    days = spark.range(600).select(F.col("id").alias("n"), F.concat(F.lit("s"), F.col("id") % 3).alias("symbol"),
                                   F.date_format(F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") % 50).cast("int")), "yyyy-MM-dd").alias("day"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        for _ in range(2):  # a new table, then one whose partitions are replaced
            replace_partitions(days, f"{scratch}/days", ["symbol", "day"])
            files = [f for f in Path(scratch.removeprefix("file:")).rglob("*") if f.is_file() and f.name != "_SUCCESS"]
            assert len(files) == 150
            for symbol in ("s0", "s1", "s2"):
                assert len({f.name.split("-")[1] for f in files if f"symbol={symbol}/" in str(f)}) <= 8
            assert sorted(r.n for r in spark.read.parquet(f"{scratch}/days").collect()) == list(range(600))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

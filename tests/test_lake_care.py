"""Compaction, dead-letter replay, the way from feed to gold, and kline request plans."""

import datetime as dt
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakecandle.operators import klines as K
from lakecandle.sources import schemas
from lakecandle.sources.tables import read_new_files, table_exists

KEY = ["topic", "kafka_partition", "kafka_offset"]
START = 1_772_323_200_000  # 2026-03-01 00:00 UTC
WHEN = dt.datetime(2026, 3, 1, 5)


def record(offset: int, value: str | bytes | None, topic: str = "market.trades") -> tuple:
    data = value.encode() if isinstance(value, str) else value
    return (b"k", data, topic, 0, offset, WHEN)


def trade_text(number: int, hour: int = 0) -> str:
    return f'{{"t":{number},"s":"ABCUSDT","p":"2","q":"1","E":{START + hour * 3_600_000}}}'


def writing_tasks(spark, path) -> tuple[int, int]:
    """Files of a table and how many tasks wrote them."""
    files = spark.read.parquet(path).inputFiles()
    return len(files), len({re.search(r"part-(\d+)", f)[1] for f in files})


@pytest.fixture()
def default_sizes(spark):
    """Adaptive execution puts small partitions together up to its default size."""
    name = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(name)
    spark.conf.set(name, "1m")
    yield
    spark.conf.set(name, before)


def plain_plan(live: set[int], stored_minutes: set[int], most: int) -> list[tuple]:
    missing = [m for m in range(min(live), max(live) + 1) if m not in live and m not in stored_minutes]
    plan = []
    while missing:
        part = [m for m in missing if m < missing[0] + most]
        plan.append((part[0] * 60_000, part[-1] * 60_000, part[-1] - part[0] + 1, len(part)))
        missing = missing[len(part):]
    return plan


def test_request_plan_equals_step_by_step_plan(spark):
    dice, base = random.Random(7), START // 60_000 + 1435
    live, held, want = [], [], {}
    for n in range(25):
        minutes = {base + dice.randrange(dice.choice([3, 40, 400])) for _ in range(dice.randrange(1, 12))}
        klines = {base - 5 + dice.randrange(200) for _ in range(dice.randrange(60))}
        name = f"s{n}usdt"
        live += [(name + " " * (m % 2), m) for m in minutes]
        held += [(name.upper(), "1m", m * 60_000, 1.0) for m in klines] + [(name.upper(), "5m", m * 60_000, 1.0) for m in minutes] + [(name.upper(), "1m", (base + 1) * 60_000 + 1, 1.0)]
        want[name.upper()] = plain_plan(minutes, klines, 17)
    live += [("unknown", base), ("unknown", base + 9)]
    held += [("S0USDT", "1m", (base + i) * 60_000, None) for i in range(400)]
    candles = spark.createDataFrame(live, "symbol string, m long").select("symbol", F.timestamp_millis(F.col("m") * 60_000).alias("trade_dt"))
    klines = spark.createDataFrame(held, "symbol string, interval string, open_time long, open double")
    klines = klines.withColumns({c: F.col("open") for c in ("high", "low", "close", "volume")})
    got = {}
    for r in K.request_plan(candles, klines, 17).orderBy("symbol", "start_time").collect():
        got.setdefault(r["symbol"], []).append(tuple(r)[1:])
    assert got == {s: p for s, p in want.items() if p}


def test_files_of_a_new_table_are_listed_once(spark, scratch):
    days = spark.range(40).selectExpr("id", "cast(id as string) as day")
    days.repartition("day").write.partitionBy("day").parquet(f"{scratch}/days")
    spark.sparkContext.setJobGroup(scratch, "read a new table")
    try:
        assert table_exists(spark, f"{scratch}/days") and not table_exists(spark, f"{scratch}/none")
        seen = spark.createDataFrame([], schemas.PROCESSED_FILES)
        rows, new = read_new_files(spark, f"{scratch}/days", days.schema, seen)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(j).stageIds]
    assert [s.numTasks for s in stages if s].count(40) == 1  # a listing has a task for each of the 40 folders
    assert rows.count() == new.count() == 40

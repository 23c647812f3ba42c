"""How far the live candles can be trusted: the stream replayed and set against the batch candles.

The stream sees each trade once, at its first arrival, and drops what comes behind the watermark.
The batch job sees corrections and late trades too. A window is ``settled`` if nothing of that kind
happened in it, which is decided from the trades alone; in a settled window both must agree.
"""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecandle.functions.times import bucket_start_ms, interval_ms
from lakecandle.operators import trades
from lakecandle.streaming.candles import read_live_candles, start_live_candles

_MINUTE = 60_000
COMPARED = ["open", "high", "low", "close", "close_brl", "volume", "trade_count"]
_TOLERANCE = 1e-9


def replay_live_candles(spark: SparkSession, bronze: DataFrame, rate_responses_path: str, root: str,
                        delay: str = "10 minutes", steps: int = 4) -> tuple[DataFrame, dt.datetime]:
    """Run the live candle stream over bronze trades in the order of their ingestion.

    The rows land under ``root`` in ``steps`` parts of about the same size. After each the stream is
    resumed from its checkpoint and takes in all of that part, so no row overtakes one of an earlier
    part. Returns the candles written and the final watermark, in UTC.
    """
    shares = [k / steps for k in range(1, steps)]
    time = F.col("ingestion_timestamp")
    cuts = (bronze.select(F.percentile_approx(time, shares, 10_000)).first()[0] or []) if shares else []
    reached = "1970-01-01T00:00:00.000Z"
    for low, high in pairwise([None, *sorted(set(cuts)), None]):
        part = bronze if low is None else bronze.where(time > low)
        part = part if high is None else part.where((time <= high) | time.isNull() if low is None else time <= high)
        if low is None and high is None or not part.isEmpty():
            part.write.mode("append").parquet(f"{root}/landed")
        query = start_live_candles(spark, f"{root}/landed", rate_responses_path, f"{root}/candles", f"{root}/_checkpoint", delay)
        query.awaitTermination()
        reached = max([reached, *[p.eventTime["watermark"] for p in query.recentProgress if "watermark" in p.eventTime]])
    return read_live_candles(spark, f"{root}/candles"), dt.datetime.fromisoformat(reached)


def _overtaken_at(valid: DataFrame, times: DataFrame) -> DataFrame:
    """For each ``time`` (epoch ms): when the first trade from that time or later was ingested.

    Works on one row for each distinct millisecond. Those of a minute, 60,000 at most, are put in
    order together, and so are the minutes, of which a year has half a million.
    """
    arrived = valid.select(F.col("trade_timestamp").alias("time"), F.col("ingestion_timestamp").alias("at"))
    points = (arrived.unionByName(times.select("time", F.lit(None).cast("bigint").alias("at")))
              .groupBy("time").agg(F.min("at").alias("at")).withColumn("minute", bucket_start_ms(F.col("time"), _MINUTE)))
    after = Window.orderBy(F.col("minute").desc()).rowsBetween(Window.unboundedPreceding, -1)
    minutes = points.groupBy("minute").agg(F.min("at").alias("at")).select("minute", F.min("at").over(after).alias("later"))
    within = Window.partitionBy("minute").orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (points.withColumn("at", F.min("at").over(within)).join(minutes, "minute")
            .select("time", F.least("at", "later").alias("overtaken_at")))


def settled_windows(valid: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """``(symbol, trade_dt, settled)`` for every minute with valid trades.

    A minute is settled if each trade id in it always came with the same price, quantity and time,
    and came first before any trade that is at least ``delay`` younger.
    """
    same = ["price", "quantity", "trade_timestamp"]
    versions = (valid.withColumn("minute", bucket_start_ms(F.col("trade_timestamp"), _MINUTE)).groupBy("symbol", "trade_id", "minute")
                .agg(F.min("ingestion_timestamp").alias("first"), *[f(c).alias(f"{n}_{c}") for c in same for f, n in ((F.min, "low"), (F.max, "high"))]))
    one = Window.partitionBy("symbol", "trade_id")
    agree = F.lit(True)
    for c in same:
        agree &= F.min(f"low_{c}").over(one) == F.max(f"high_{c}").over(one)
    seen = versions.select("symbol", "minute", agree.alias("agree"), F.min("first").over(one).alias("first"),
                           (F.col("low_trade_timestamp") + interval_ms(delay)).alias("time"))
    # A trade in time is one that no trade from ``time`` on had overtaken.
    judged = seen.join(_overtaken_at(valid, seen.select("time")), "time")
    in_time = F.col("overtaken_at").isNull() | (F.col("first") < F.col("overtaken_at"))
    return (judged.groupBy("symbol", "minute").agg(F.bool_and(F.col("agree") & F.coalesce(in_time, F.lit(False))).alias("settled"))
            .select("symbol", F.timestamp_millis("minute").alias("trade_dt"), "settled"))


def compare_candles(live: DataFrame, batch: DataFrame, classified: DataFrame, watermark: dt.datetime,
                    delay: str = "10 minutes") -> DataFrame:
    """A row for each batch candle whose minute ended by the ``watermark``, beside its live candle.

    ``live_`` columns are null where the stream has no such candle. ``equal`` tells whether all
    values agree within rounding, ``settled`` whether they have to.
    """
    key = ["symbol", "trade_dt"]
    closed = batch.where(F.col("trade_dt") + F.expr("interval 1 minute") <= F.lit(watermark))
    both = (closed.select(*key, *[F.col(c).alias(f"batch_{c}") for c in COMPARED])
            .join(live.select(*key, *[F.col(c).alias(f"live_{c}") for c in COMPARED]), key, "left")
            .join(settled_windows(trades.valid(classified), delay), key, "left"))
    equal = F.lit(True)
    for c in COMPARED:
        a, b = F.col(f"live_{c}"), F.col(f"batch_{c}")
        equal &= a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= _TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    return both.select(*key, *[f"{of}_{c}" for c in COMPARED for of in ("live", "batch")],
                       F.coalesce("settled", F.lit(False)).alias("settled"), equal.alias("equal"))


def live_only(live: DataFrame, batch: DataFrame) -> DataFrame:
    """Live candles without a batch candle, as when a correction moved their only trade."""
    return live.join(batch.select("symbol", "trade_dt"), ["symbol", "trade_dt"], "left_anti")

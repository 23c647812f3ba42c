"""Operational measures: ingest throughput, latency, consumer lag, and the run ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecandle.functions import payload as P

# Relative accuracy of the latency sketch: ranks are exact to 1/10,000 of a day's rows.
QUANTILE_ACCURACY = 10_000


def throughput(records: DataFrame) -> DataFrame:
    """Records, value bytes and offset range per topic partition and UTC hour of arrival."""
    return (records.groupBy("topic", "partition", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")))


def _event_ms() -> Column:
    e_ok = P.is_number("E") & (P.view("E", "bigint") != 0)
    t_ok = P.is_number("T") & (P.view("T", "bigint") != 0)
    return F.when(e_ok, P.view("E", "bigint")).when(t_ok, P.view("T", "bigint"))


def latency_quantiles(bronze: DataFrame) -> DataFrame:
    """Daily ingestion latency of bronze rows: count, maximum, and approximate p50/p95/p99.

    Quantiles come from a mergeable sketch (``percentile_approx``), so each day is aggregated
    partially per task; every returned value is an observed latency.
    """
    fields = {"E": ["bigint"], "T": ["bigint"]}
    lat = (P.extract(bronze, F.col("raw_json"), ["partition_date", "ingestion_timestamp"], fields)
           .select("partition_date", "ingestion_timestamp", _event_ms().alias("_event"))
           .where(F.col("_event").isNotNull())
           .select("partition_date", (F.col("ingestion_timestamp") - F.col("_event")).alias("lat")))
    q = F.percentile_approx("lat", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (lat.groupBy("partition_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("lat").alias("max_latency_ms"), q.alias("_q"))
            .select("partition_date", "rows", "max_latency_ms",
                    F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def offset_lag(records: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Consumer lag per topic partition when everything before ``cutoff`` has been consumed.

    Without ``cutoff`` the median record time is used (a scalar subquery over a sketch).
    """
    ms = F.unix_micros("timestamp")
    limit = (F.lit(cutoff).cast("timestamp") if cutoff is not None
             else F.timestamp_micros(records.select(F.percentile_approx(ms, 0.5, 1_000_000)).scalar()))
    consumed = F.col("timestamp") < limit
    return (records.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("end_offset"),
                 F.coalesce(F.max(F.when(consumed, F.col("offset"))) + 1, F.min("offset")).alias("committed"),
                 F.count_if(~consumed).alias("behind_records"))
            .select("topic", "partition", "end_offset", "committed",
                    (F.col("end_offset") - F.col("committed")).alias("lag"), "behind_records"))


def run_ledger(runs: DataFrame, price_per_gb: float, price_per_hour: float) -> DataFrame:
    """One row per run id with duration and estimated cost.

    A run reported several times keeps a row with ``ended_at`` set, the latest first. Status is
    trimmed and lower-cased; duration is NULL while running or when the end precedes the start.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("ended_at").desc_nulls_last())
    duration = F.when(F.col("ended_at") >= F.col("started_at"),
                      (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6)
    cost = (F.lit(float(price_per_gb)) * F.coalesce(F.col("bytes_read"), F.lit(0)) / 1e9
            + F.lit(float(price_per_hour)) * F.col("duration_s") / 3600)
    return (runs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select("run_id", "job", "started_at", "ended_at",
                    F.lower(F.trim("status")).alias("status"), duration.alias("duration_s"),
                    "rows_read", "rows_written", "bytes_read", "bytes_written")
            .withColumn("est_cost", F.when(F.col("duration_s").isNotNull(), cost)))


def cost_by_job(ledger: DataFrame) -> DataFrame:
    """Runs, failures, time, bytes and estimated cost per job and UTC day of start."""
    return (ledger.groupBy("job", F.to_date("started_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("status") == "failed").alias("failed"),
                 F.sum("duration_s").alias("total_duration_s"),
                 F.coalesce(F.sum("bytes_read"), F.lit(0)).cast("bigint").alias("bytes_read"),
                 F.sum("est_cost").alias("est_cost")))

"""Operational reports: ingest throughput and latency, consumer lag, job runs and their cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakecandle.operators import operations as O
from lakecandle.plans import inputs
from lakecandle.plans.silver import LakePaths
from lakecandle.session import fresh_folder, use_utc
from lakecandle.sources import schemas
from lakecandle.sources.tables import append, read_input, read_table


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes and offsets per topic partition and hour of arrival."""
    return O.throughput(read_input(use_utc(spark), data_dir, "topic_messages"))


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approximate quantiles of bronze trade ingestion latency."""
    return O.latency_quantiles(inputs.bronze_trades(spark, data_dir))


def offset_lag(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Consumer lag per topic partition at ``cutoff`` (default: the median record time)."""
    return O.offset_lag(read_input(use_utc(spark), data_dir, "topic_messages"), cutoff)


def append_run_ledger(spark: SparkSession, ledger: DataFrame, lake_root: str) -> None:
    """Append ledger rows whose run id is not in the ledger table yet."""
    path = LakePaths(lake_root).run_ledger
    known = read_table(spark, path, schemas.RUN_LEDGER).select("run_id")
    append(ledger.join(known, "run_id", "left_anti").select(*schemas.RUN_LEDGER.fieldNames()), path)


def run_ledger(spark: SparkSession, data_dir: str, price_per_gb: float,
               price_per_hour: float) -> DataFrame:
    """One clean row per job run with duration and estimated cost, kept in a ledger table."""
    lake = fresh_folder(spark, "lake")
    runs = read_input(use_utc(spark), data_dir, "job_runs")
    append_run_ledger(spark, O.run_ledger(runs, price_per_gb, price_per_hour), lake)
    return read_table(spark, LakePaths(lake).run_ledger, schemas.RUN_LEDGER)


def run_cost_by_job(spark: SparkSession, data_dir: str, price_per_gb: float,
                    price_per_hour: float) -> DataFrame:
    """Runs, failures, time, bytes and cost per job and day."""
    runs = read_input(use_utc(spark), data_dir, "job_runs")
    return O.cost_by_job(O.run_ledger(runs, price_per_gb, price_per_hour))

"""Bronze to silver: typed, validated, deduplicated trades and quotes, and the rate series.

Query functions take ``(spark, data_dir)`` and return a DataFrame. The refresh jobs write the
silver and quarantine tables under a lake root and are safe to rerun.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecandle.operators import fx, quotes, trades
from lakecandle.plans import inputs
from lakecandle.session import fresh_folder, use_utc
from lakecandle.sources import schemas
from lakecandle.sources.tables import (
    append,
    drop_stage,
    read_input,
    read_new_files,
    read_table,
    replace_partitions,
    stage_to,
    table_exists,
    upsert,
)

SILVER_TRADE_COLUMNS = trades.TYPED + ["usd_brl", "exchange_date", "fx_source", "price_brl"]
TRADE_TABLE, QUOTE_TABLE = "bronze_trades", "bronze_book_ticker"

# Queries ---------------------------------------------------------------------------------------


def trade_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze trade, typed or with the reason it was rejected."""
    return inputs.classified_trades(spark, data_dir).select(*trades.CLASSIFIED)


def trade_dedup(spark: SparkSession, data_dir: str,
                keys: Sequence[str] = trades.DEFAULT_KEYS) -> DataFrame:
    """One valid trade per key, the most recently ingested."""
    return inputs.deduped_trades(spark, data_dir, keys).select(*trades.TYPED)


def trade_quarantine(spark: SparkSession, data_dir: str, now_ms: int | None = None) -> DataFrame:
    """Quarantine rows of rejected bronze trades, one per source message."""
    now = F.lit(now_ms) if now_ms is not None else F.unix_millis(F.current_timestamp())
    return (trades.quarantine_rows(inputs.classified_trades(spark, data_dir), TRADE_TABLE, now)
            .drop("partition_date"))


def duplicate_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades delivered more than once, exact repeats told apart from conflicting versions."""
    return trades.duplicate_report(inputs.classified_trades(spark, data_dir))


def fx_rates_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One USD/BRL rate per business date from the landed central-bank responses."""
    return inputs.rates(spark, data_dir)


def fx_rates_fallback(spark: SparkSession, data_dir: str, default: float = fx.DEFAULT_RATE,
                      today: dt.date | None = None) -> DataFrame:
    """The rate series, or a single default rate when no valid rate exists."""
    return fx.with_fallback(inputs.rates(spark, data_dir), default, today)


def fx_equi_join_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-date rate join over the trade-date calendar, then forward and backward fill."""
    return fx.equi_join_fill(inputs.trade_calendar(spark, data_dir), inputs.rates(spark, data_dir))


def fx_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of rate of every trade date with the date used and how it was found."""
    return inputs.asof_by_day(spark, data_dir)


def fx_rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange dates whose value changed between landed responses."""
    return fx.rate_revisions(read_input(use_utc(spark), data_dir, "rate_responses"))


def quote_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze quote, typed or with the reason it was rejected."""
    return inputs.classified_quotes(spark, data_dir).select(*quotes.CLASSIFIED)


def quote_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid-ask spread of every valid quote."""
    return quotes.quote_spreads(inputs.classified_quotes(spark, data_dir))


def quote_dedup(spark: SparkSession, data_dir: str,
                keys: Sequence[str] = quotes.DEFAULT_KEYS) -> DataFrame:
    """One valid quote per key, the most recently ingested."""
    return quotes.dedup_quotes(inputs.classified_quotes(spark, data_dir), keys).select(*quotes.TYPED)


def quote_quarantine(spark: SparkSession, data_dir: str, now_ms: int | None = None) -> DataFrame:
    """Quarantine rows of rejected bronze quotes, one per source message."""
    now = F.lit(now_ms) if now_ms is not None else F.unix_millis(F.current_timestamp())
    return (trades.quarantine_rows(inputs.classified_quotes(spark, data_dir), QUOTE_TABLE, now)
            .drop("partition_date"))


def crossed_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossed and zero-priced books per symbol and date among deduplicated quotes."""
    return quotes.crossed_quote_report(inputs.silver_quotes(spark, data_dir))


def stage_counts(classified: DataFrame, keys: Sequence[str], source_table: str) -> DataFrame:
    """Rows read, rejected (and of those, parse errors), kept after dedup and duplicates removed.

    One aggregate over the classified rows; ``kept`` is the exact count of distinct valid keys.
    """
    ok = F.col("rejection_reason").isNull()
    return (classified
            .agg(F.count(F.lit(1)).alias("rows_read"),
                 F.count_if(~ok).alias("rejected"),
                 F.count_if(F.col("rejection_reason").startswith("PARSING_ERROR")).alias("parse_errors"),
                 F.count_if(ok).alias("_valid"),
                 F.count_distinct(F.when(ok, F.struct(*keys))).alias("kept"))
            .select(F.lit(source_table).alias("source_table"), "rows_read", "rejected",
                    "parse_errors", "kept", (F.col("_valid") - F.col("kept")).alias("duplicates")))


def silver_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver job: rows read, rejected, parse errors, kept and removed as duplicates."""
    return (stage_counts(inputs.classified_trades(spark, data_dir), trades.DEFAULT_KEYS, TRADE_TABLE)
            .unionByName(stage_counts(inputs.classified_quotes(spark, data_dir),
                                      quotes.DEFAULT_KEYS, QUOTE_TABLE)))


def rejection_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined bronze messages per source table, reason and bronze partition date."""
    now = F.lit(0)
    rows = (trades.quarantine_rows(inputs.classified_trades(spark, data_dir), TRADE_TABLE, now)
            .unionByName(trades.quarantine_rows(inputs.classified_quotes(spark, data_dir), QUOTE_TABLE, now)))
    return (rows.groupBy("source_table", "rejection_reason", "partition_date")
            .agg(F.count(F.lit(1)).alias("rejected")))


# Jobs ------------------------------------------------------------------------------------------

class LakePaths:
    """Where the layers live under one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> str:
        layout = {
            "silver_trades": "silver/trades", "silver_quotes": "silver/book_ticker",
            "quarantine_trades": "silver/quarantine_trades",
            "quarantine_quotes": "silver/quarantine_book_ticker",
            "stage_counts": "ops/stage_counts", "fact_ohlcv": "gold/fact_ohlcv_1m",
            "fact_metrics": "gold/fact_market_metrics", "klines": "history/klines",
            "run_ledger": "ops/run_ledger", "processed_files": "ops/processed_files", "fx_alerts": "ops/fx_alerts",
            "quality_alerts": "ops/quality_alerts", "compactions": "ops/compactions", "topics": "topics",
            "bronze_unknown": "bronze/unknown",
            "bronze_trades": "bronze/trades",
            "bronze_quotes": "bronze/book_ticker", "dead_letters": "bronze/dead_letters",
        }
        if name not in layout:
            raise AttributeError(name)
        return f"{self.root}/{layout[name]}"


def _quarantine_new(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append quarantine rows whose (source table, partition, offset) is not there yet."""
    key = ["source_table", "kafka_partition", "kafka_offset"]
    existing = read_table(spark, path, schemas.QUARANTINE).select(*key)
    append(rows.join(existing, key, "left_anti").select(*schemas.QUARANTINE.fieldNames()), path)


def _now_ms(now_ms: int | None) -> int:
    return int(time.time() * 1000) if now_ms is None else now_ms


def _classify_staged(spark: SparkSession, classified: DataFrame) -> tuple[DataFrame, str]:
    """Classify once and keep the result as a written table for the job's several readers.

    Valid rows drop their raw JSON (the typed columns carry it), so the staged table is about
    the size of silver. Writing it also cuts the lineage: a lost executor re-reads the stage
    instead of re-parsing bronze.
    """
    return stage_to(spark, classified.withColumn(
        "raw_json", F.when(F.col("rejection_reason").isNotNull(), F.col("raw_json"))))


def _bronze_to_read(spark: SparkSession, path: str, paths: LakePaths, job: str,
                    incremental: bool) -> tuple[DataFrame, DataFrame | None]:
    """All bronze rows, or with ``incremental`` those of files the job hasn't processed yet.

    Also returns the list of new files, to be recorded once the job has written its tables; a run
    that fails before that reads them again, which is harmless because its writes are keyed.
    """
    if not incremental:
        return read_table(spark, path, schemas.BRONZE), None
    seen = read_table(spark, paths.processed_files, schemas.PROCESSED_FILES).where(F.col("job") == job)
    return read_new_files(spark, path, schemas.BRONZE, seen)


def _record_files(files: DataFrame | None, paths: LakePaths, job: str, now: int) -> None:
    if files is not None:
        append(files.select(F.lit(job).alias("job"), "file", F.lit(now).cast("bigint").alias("run_timestamp")),
               paths.processed_files)


def _known_rates(spark: SparkSession, rate_responses_path: str, paths: LakePaths) -> DataFrame:
    """The landed rate series, or without one the real rates that stored trades were priced at.

    A missing response must not replace prices of an earlier run by those at the default rate.
    """
    rates = fx.parse_rates(read_table(spark, rate_responses_path, schemas.RATE_RESPONSE))
    if not rates.isEmpty():
        return rates
    stored = read_table(spark, paths.silver_trades, schemas.SILVER_TRADE)
    stored, _ = stage_to(spark, stored.where(F.col("fx_source") != "fallback").groupBy("exchange_date")
                         .agg(F.max_by("usd_brl", "ingestion_timestamp").alias("usd_brl")))
    return stored


_RATE = ["usd_brl", "exchange_date", "fx_source"]


def changed_rate_dates(stored: DataFrame, rates: DataFrame) -> DataFrame:
    """Trade dates whose rate, rate date or source is another one by now, with ``old_`` and ``new_`` values.

    ``stored`` are silver trades. Each date has one rate, so old and new rates are compared on one
    row for each date. Where the trades of a date disagree, ``old_`` has the least of their rates.
    """
    rate = F.struct(*_RATE)
    priced = stored.groupBy("trade_date").agg(F.min(rate).alias("_low"), F.max(rate).alias("_high"))
    now = fx.asof_join(priced.select("trade_date"), rates).select("trade_date", rate.alias("_now"))
    return (priced.join(now, "trade_date")
            .where(~F.col("_low").eqNullSafe(F.col("_now")) | ~F.col("_high").eqNullSafe(F.col("_now")))
            .select("trade_date", *[F.col(f"{of}.{c}").alias(f"{name}_{c}") for c in _RATE for of, name in (("_low", "old"), ("_now", "new"))]))


def _with_changed_rates(spark: SparkSession, new: DataFrame, rates: DataFrame, keys: Sequence[str],
                        paths: LakePaths) -> DataFrame:
    """``new`` trades and the stored ones whose as-of rate is another one by now, priced afresh."""
    stored = read_table(spark, paths.silver_trades, schemas.SILVER_TRADE)
    changed = changed_rate_dates(stored, rates).select("trade_date")
    old = (stored.join(changed, "trade_date", "left_semi").join(new.select(*keys), list(keys), "left_anti")
           .drop(*_RATE, "price_brl"))
    columns = schemas.SILVER_TRADE.fieldNames()
    return new.select(*columns).unionByName(fx.convert_prices(old, rates).select(*columns))


def reprice_silver_trades(spark: SparkSession, rate_responses_path: str, lake_root: str,
                          now_ms: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Price the stored trades of every date whose rate has changed afresh, without reading bronze.

    Rewrites only the partitions that hold such trades; other rows in them are copied as they are.
    Without landed rates nothing changes, so the default rate never replaces a real one; trades
    left at the default rate raise an alert row. Returns the changed dates with old and new rates,
    and the ``(symbol, trade_date)`` pairs of the trades priced afresh.
    """
    use_utc(spark)
    paths, now = LakePaths(lake_root), _now_ms(now_ms)
    rates, _ = stage_to(spark, _known_rates(spark, rate_responses_path, paths))
    append(fx.fallback_alerts(fx.with_fallback(rates)).withColumn("run_timestamp", F.lit(now).cast("bigint")), paths.fx_alerts)
    stored = read_table(spark, paths.silver_trades, schemas.SILVER_TRADE)
    changed, _ = stage_to(spark, changed_rate_dates(stored, rates))
    due = stored.join(changed.select("trade_date"), "trade_date", "left_semi")
    pairs, _ = stage_to(spark, due.select("symbol", "partition_date", "trade_date").distinct())
    places = pairs.select("symbol", "partition_date").distinct()
    whole = stored.join(places, ["symbol", "partition_date"], "left_semi")
    # Other dates keep their rates, and pricing those again gives what they have.
    priced, folder = stage_to(spark, fx.convert_prices(whole.drop(*_RATE, "price_brl"), rates).select(*schemas.SILVER_TRADE.fieldNames()))
    replace_partitions(priced, paths.silver_trades, ["symbol", "partition_date"], ["trade_timestamp", "trade_id"])
    drop_stage(folder)
    return changed, pairs.select("symbol", "trade_date").distinct()


def refresh_silver_trades(spark: SparkSession, bronze_path: str, rate_responses_path: str,
                          lake_root: str, now_ms: int | None = None,
                          keys: Sequence[str] = trades.DEFAULT_KEYS, incremental: bool = False,
                          inspect: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Hourly job: bronze trades to silver trades, rejected rows quarantined, counts recorded.

    Reads all of bronze, or with ``incremental`` only files that no earlier run has processed,
    whatever times their rows have. Stored trades whose exchange rate has changed since are priced
    again. Without any rates, stored ones are used; the default rate raises an alert row. Upserts
    silver on ``keys`` partitioned by symbol and partition date and appends only new quarantine rows,
    so both modes give the same table. ``inspect`` is called with the classified rows, which are
    written at that time, so that checks need not parse bronze again.
    A missing bronze table leaves everything untouched. Returns the ``(symbol, trade_date)``
    pairs of the rows written and of the versions they replaced: the candle days to rebuild.
    """
    use_utc(spark)
    paths, now = LakePaths(lake_root), _now_ms(now_ms)
    bronze, files = _bronze_to_read(spark, bronze_path, paths, "silver_trades", incremental)
    classified, stage = _classify_staged(spark, trades.classify_trades(bronze))
    _quarantine_new(spark, trades.quarantine_rows(classified, TRADE_TABLE, F.lit(now)),
                    paths.quarantine_trades)
    rates = _known_rates(spark, rate_responses_path, paths)
    alerts = fx.fallback_alerts(fx.with_fallback(rates))
    append(alerts.withColumn("run_timestamp", F.lit(now).cast("bigint")), paths.fx_alerts)
    silver = fx.convert_prices(trades.dedup_trades(classified, keys), rates)
    if table_exists(spark, paths.silver_trades):
        silver = _with_changed_rates(spark, silver, rates, keys, paths)
    touched = upsert(spark, silver, paths.silver_trades, schemas.SILVER_TRADE, list(keys),
                     ["symbol", "partition_date"], sort_by=["trade_timestamp", "trade_id"],
                     report_by=["symbol", "trade_date"])
    _record_counts(spark, classified, keys, TRADE_TABLE, "silver_trades", paths, now)
    if inspect:
        inspect(classified)
    _record_files(files, paths, "silver_trades", now)
    drop_stage(stage)
    return touched


def refresh_silver_quotes(spark: SparkSession, bronze_path: str, lake_root: str,
                          now_ms: int | None = None,
                          keys: Sequence[str] = quotes.DEFAULT_KEYS, incremental: bool = False,
                          inspect: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Hourly job: bronze quotes to deduplicated silver quotes with spread, as for trades.

    Returns the ``(symbol, partition_date)`` pairs written or replaced: the metric days to rebuild.
    """
    use_utc(spark)
    paths, now = LakePaths(lake_root), _now_ms(now_ms)
    bronze, files = _bronze_to_read(spark, bronze_path, paths, "silver_book_ticker", incremental)
    classified, stage = _classify_staged(spark, quotes.classify_quotes(bronze))
    _quarantine_new(spark, trades.quarantine_rows(classified, QUOTE_TABLE, F.lit(now)),
                    paths.quarantine_quotes)
    silver = quotes.dedup_quotes(classified, keys)
    touched = upsert(spark, silver, paths.silver_quotes, schemas.SILVER_QUOTE, list(keys),
                     ["symbol", "partition_date"], sort_by=["update_id"])
    _record_counts(spark, classified, keys, QUOTE_TABLE, "silver_book_ticker", paths, now)
    if inspect:
        inspect(classified)
    _record_files(files, paths, "silver_book_ticker", now)
    drop_stage(stage)
    return touched


def _record_counts(spark, classified, keys, source_table, job, paths, now) -> None:
    counts = stage_counts(classified, keys, source_table).select(
        F.lit(job).alias("job"), "*", F.lit(now).cast("bigint").alias("run_timestamp"))
    append(counts.select(*schemas.STAGE_COUNTS.fieldNames()), paths.stage_counts)


def read_silver_trades(spark: SparkSession, lake_root: str) -> DataFrame:
    return read_table(use_utc(spark), LakePaths(lake_root).silver_trades, schemas.SILVER_TRADE)


def read_silver_quotes(spark: SparkSession, lake_root: str) -> DataFrame:
    return read_table(use_utc(spark), LakePaths(lake_root).silver_quotes, schemas.SILVER_QUOTE)


def silver_trades_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver trades job into a new lake and return the silver table it wrote."""
    lake = fresh_folder(spark, "lake")
    refresh_silver_trades(spark, f"{data_dir}/bronze_trades.parquet",
                          f"{data_dir}/rate_responses.parquet", lake)
    return read_silver_trades(spark, lake).select(*SILVER_TRADE_COLUMNS)


def silver_quotes_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver quotes job into a new lake and return the silver table it wrote."""
    lake = fresh_folder(spark, "lake")
    refresh_silver_quotes(spark, f"{data_dir}/bronze_quotes.parquet", lake)
    return read_silver_quotes(spark, lake).select(*quotes.TYPED)

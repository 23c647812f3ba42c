"""Declared schemas of every landed input and every table the jobs write.

Tables are always read with these schemas: partition discovery would otherwise turn the hour
``07`` into the integer 7 and partition dates into ``DateType``.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, D, B, TS, DT, I = StringType(), LongType(), DoubleType(), BooleanType(), TimestampType(), DateType(), IntegerType()

# Landed inputs -------------------------------------------------------------------------------

BRONZE = _schema(
    ("raw_json", S), ("symbol", S), ("date", S), ("hour", S), ("partition_date", S),
    ("partition_hour", S), ("kafka_partition", L), ("kafka_offset", L), ("ingestion_timestamp", L),
)

TOPIC_RECORD = _schema(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", S), ("partition", I), ("offset", L),
    ("timestamp", TS),
)

FEED_FRAME = _schema(("frame_id", L), ("received_at", TS), ("frame", S))

RATE_RESPONSE = _schema(("fetched_at", TS), ("body", S))

KLINE_RESPONSE = _schema(("symbol", S), ("interval", S), ("fetched_at", TS), ("body", S))

JOB_RUN = _schema(
    ("run_id", L), ("job", S), ("started_at", TS), ("ended_at", TS), ("status", S),
    ("rows_read", L), ("rows_written", L), ("bytes_read", L), ("bytes_written", L),
)

INPUTS = {
    "bronze_trades": BRONZE,
    "bronze_quotes": BRONZE,
    "topic_messages": TOPIC_RECORD,
    "feed_frames": FEED_FRAME,
    "rate_responses": RATE_RESPONSE,
    "kline_responses": KLINE_RESPONSE,
    "job_runs": JOB_RUN,
}

# Tables written by the jobs ------------------------------------------------------------------

DEAD_LETTER = _schema(
    ("original_message", S), ("error", S), ("original_topic", S), ("kafka_partition", L),
    ("kafka_offset", L), ("timestamp", L), ("record_timestamp", TS),
)

TOPIC_OUT = _schema(("frame_id", L), ("topic", S), ("key", BinaryType()), ("value", BinaryType()))

FX_RATE = _schema(("exchange_date", DT), ("usd_brl", D))

SILVER_TRADE = _schema(
    ("trade_id", L), ("symbol", S), ("price", D), ("quantity", D), ("trade_timestamp", L),
    ("is_buyer_maker", B), ("partition_date", S), ("partition_hour", S), ("trade_date", S),
    ("usd_brl", D), ("exchange_date", DT), ("fx_source", S), ("price_brl", D),
    ("kafka_partition", L), ("kafka_offset", L), ("ingestion_timestamp", L),
)

SILVER_QUOTE = _schema(
    ("update_id", L), ("symbol", S), ("best_bid_price", D), ("best_bid_qty", D),
    ("best_ask_price", D), ("best_ask_qty", D), ("spread", D), ("partition_date", S),
    ("partition_hour", S), ("kafka_partition", L), ("kafka_offset", L), ("ingestion_timestamp", L),
)

QUARANTINE = _schema(
    ("source_table", S), ("kafka_partition", L), ("kafka_offset", L), ("raw_json", S),
    ("rejection_reason", S), ("rejection_timestamp", L), ("partition_date", S),
)

CANDLE = _schema(
    ("symbol", S), ("trade_dt", TS), ("open", D), ("high", D), ("low", D), ("close", D),
    ("volume", D), ("open_brl", D), ("high_brl", D), ("low_brl", D), ("close_brl", D),
    ("trade_count", L), ("partition_date", S),
)

MARKET_METRICS = _schema(
    ("symbol", S), ("partition_date", S), ("avg_spread", D), ("max_spread", D), ("min_spread", D),
    ("avg_bid_price", D), ("avg_ask_price", D), ("ticker_count", L),
)

KLINE = _schema(
    ("symbol", S), ("interval", S), ("open_time", L), ("open", D), ("high", D), ("low", D),
    ("close", D), ("volume", D), ("close_time", L), ("quote_asset_volume", D),
    ("number_of_trades", L), ("taker_buy_base_asset_volume", D),
    ("taker_buy_quote_asset_volume", D),
)

STAGE_COUNTS = _schema(
    ("job", S), ("source_table", S), ("rows_read", L), ("rejected", L), ("parse_errors", L),
    ("kept", L), ("duplicates", L), ("run_timestamp", L),
)

RUN_LEDGER = _schema(
    ("run_id", L), ("job", S), ("started_at", TS), ("ended_at", TS), ("status", S),
    ("duration_s", D), ("rows_read", L), ("rows_written", L), ("bytes_read", L),
    ("bytes_written", L), ("est_cost", D),
)

# Bronze rows as the ingest writes them: the topic is kept so a row can be traced to its record.
# ``ingest_batch`` names the micro-batch or replay that wrote a row.
BRONZE_INGESTED = StructType(BRONZE.fields + [StructField("topic", S, True), StructField("ingest_batch", S, True)])

# Compactions of bronze tables: where the merged rows are kept until they have replaced the old files.
COMPACTION = _schema(("table_path", S), ("folder", S), ("status", S))

# Bronze files that an incremental job has processed.
PROCESSED_FILES = _schema(("job", S), ("file", S), ("run_timestamp", L))

# Checks that failed in a refresh, and runs of the gated refresh.
QUALITY_ALERT = _schema(("run_timestamp", L), ("check_name", S), ("violations", L), ("message", S))

"""Bronze trades to typed trades: parse, validate, deduplicate, quarantine.

Each bronze row is parsed once into a variant and classified by one ordered ``CASE`` chain, so a
row is either typed or carries exactly one rejection reason (the first rule it breaks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecandle.functions import payload as P
from lakecandle.functions.times import MAX_EPOCH_MS, ms_to_date_str

# Rejection reasons of trades, in the order the rules are applied.
PARSING_ERROR = "PARSING_ERROR"
INVALID_PRICE = "INVALID_PRICE_NON_POSITIVE"
INVALID_QUANTITY = "INVALID_QUANTITY_NON_POSITIVE"
INVALID_TIMESTAMP = "INVALID_TIMESTAMP_NON_POSITIVE"

LINEAGE = ["partition_date", "partition_hour", "kafka_partition", "kafka_offset", "ingestion_timestamp"]
TYPED = ["trade_id", "symbol", "price", "quantity", "trade_timestamp", "is_buyer_maker",
         "partition_date", "partition_hour", "trade_date"]
CLASSIFIED = ["trade_id", "symbol", "price", "quantity", "trade_timestamp", "is_buyer_maker",
              "partition_date", "partition_hour", "trade_date", "kafka_partition", "kafka_offset",
              "ingestion_timestamp", "raw_json", "rejection_reason"]
DEFAULT_KEYS = ("symbol", "trade_id")


def newest_first() -> list[Column]:
    """Newest copy first: the latest ingestion, then the latest position in the topic."""
    return [F.col("ingestion_timestamp").desc(), F.col("kafka_partition").desc(),
            F.col("kafka_offset").desc()]


def _parse_error(name: str) -> Column:
    return F.lit(f"{PARSING_ERROR}: {name}")


TRADE_FIELDS = {"t": ["bigint"], "p": ["double", "string"], "q": ["double", "string"], "T": ["bigint"],
                "s": ["string"], "m": ["boolean"]}


def classify_trades(bronze: DataFrame) -> DataFrame:
    """One row per bronze row: typed columns when valid, else NULLs and a ``rejection_reason``.

    Rules, first failure wins: the payload must be a JSON object; ``t`` a required integer
    (numeric strings accepted); ``p`` and ``q`` numbers or numeric strings, 0 when missing,
    never null, NaN or infinite; ``T`` an integer, the ingestion time when missing; then price,
    quantity and time must be positive; then ``s`` must be a string when present.
    """
    trade_id = P.integer("t")
    price, price_bad = P.amount("p")
    qty, qty_bad = P.amount("q")
    ts_raw = P.integer("T")
    ts = F.when(P.present("T"), ts_raw).otherwise(F.col("ingestion_timestamp"))
    ts_bad = P.present("T") & (ts_raw.isNull() | (F.abs(ts_raw) > F.lit(MAX_EPOCH_MS)))
    s_bad = P.present("s") & ~P.is_string("s")
    reason = (F.when(~F.col(P.OBJECT), _parse_error("json"))
              .when(trade_id.isNull(), _parse_error("t"))
              .when(price_bad, _parse_error("p"))
              .when(qty_bad, _parse_error("q"))
              .when(ts_bad, _parse_error("T"))
              .when(price <= 0, F.lit(INVALID_PRICE))
              .when(qty <= 0, F.lit(INVALID_QUANTITY))
              .when(ts <= 0, F.lit(INVALID_TIMESTAMP))
              .when(s_bad, _parse_error("s")))
    ok = F.col("rejection_reason").isNull()
    rows = (P.extract(bronze, F.col("raw_json"), [*LINEAGE, "raw_json"], TRADE_FIELDS)
            .withColumn("rejection_reason", reason)
            .select(
                F.when(ok, trade_id).alias("trade_id"),
                F.when(ok, P.lowered_symbol()).alias("symbol"),
                F.when(ok, price).alias("price"),
                F.when(ok, qty).alias("quantity"),
                F.when(ok, ts).alias("trade_timestamp"),
                F.when(ok, P.flag("m")).alias("is_buyer_maker"),
                "partition_date", "partition_hour",
                F.when(ok, ms_to_date_str(ts)).alias("trade_date"),
                "kafka_partition", "kafka_offset", "ingestion_timestamp", "raw_json",
                "rejection_reason",
            ))
    return P.computed_once(rows)


def valid(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("rejection_reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("rejection_reason").isNotNull())


def newest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most recently ingested row per key; exact copies are interchangeable.

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so a key
    with many copies ships only one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_trades(classified: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One valid trade per key (default symbol and trade id), lineage columns kept."""
    return newest_per_key(valid(classified), keys)


def quarantine_rows(classified: DataFrame, source_table: str, now_ms: Column) -> DataFrame:
    """One quarantine row per rejected source message (topic partition and offset).

    A message written twice at the same position yields one row, the latest written copy.
    ``partition_date`` of the bronze row is kept for daily summaries.
    """
    rows = newest_per_key(rejected(classified), ["kafka_partition", "kafka_offset"])
    return rows.select(
        F.lit(source_table).alias("source_table"), "kafka_partition", "kafka_offset", "raw_json",
        "rejection_reason", now_ms.cast("bigint").alias("rejection_timestamp"), "partition_date",
    )


def duplicate_report(classified: DataFrame) -> DataFrame:
    """Trades seen more than once: copies, distinct versions, and the ingestion span."""
    version = F.struct("price", "quantity", "trade_timestamp", "is_buyer_maker")
    return (valid(classified)
            .groupBy("symbol", "trade_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(version).alias("versions"),
                 F.min("ingestion_timestamp").alias("first_ingested"),
                 F.max("ingestion_timestamp").alias("last_ingested"))
            .where(F.col("copies") > 1)
            .select("symbol", "trade_id", "copies", "versions",
                    (F.col("versions") > 1).alias("conflicting"), "first_ingested", "last_ingested"))

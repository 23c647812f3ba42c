"""Bronze best bid/ask quotes to typed quotes with their spread."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecandle.functions import payload as P
from lakecandle.operators.trades import LINEAGE, PARSING_ERROR, newest_per_key, valid

INVALID_BID_ASK = "INVALID_BID_ASK_PRICE_NEGATIVE"
TYPED = ["update_id", "symbol", "best_bid_price", "best_bid_qty", "best_ask_price", "best_ask_qty",
         "spread", "partition_date", "partition_hour"]
CLASSIFIED = TYPED + ["kafka_partition", "kafka_offset", "ingestion_timestamp", "raw_json",
                      "rejection_reason"]
DEFAULT_KEYS = ("symbol", "update_id")


QUOTE_FIELDS = {"u": ["bigint"], "b": ["double", "string"], "a": ["double", "string"], "B": ["double", "string"],
                "A": ["double", "string"], "s": ["string"]}


def classify_quotes(bronze: DataFrame) -> DataFrame:
    """One row per bronze quote: typed columns when valid, else NULLs and a ``rejection_reason``.

    Rules, first failure wins: a JSON object; ``u`` an integer (0 when missing); ``b`` and ``a``
    numbers or numeric strings (0 when missing; null, NaN, infinite or text fail); then a negative
    bid or ask price; then the sizes ``B`` and ``A`` parsed like prices; then ``s`` a string when
    present. Zero prices, crossed books and negative sizes are valid.
    """
    u_raw = P.integer("u")
    u_bad = P.present("u") & u_raw.isNull()
    update_id = F.coalesce(u_raw, F.lit(0).cast("bigint"))
    bid, bid_bad = P.amount("b")
    ask, ask_bad = P.amount("a")
    bid_qty, bid_qty_bad = P.amount("B")
    ask_qty, ask_qty_bad = P.amount("A")
    s_bad = P.present("s") & ~P.is_string("s")
    reason = (F.when(~F.col(P.OBJECT), F.lit(f"{PARSING_ERROR}: json"))
              .when(u_bad, F.lit(f"{PARSING_ERROR}: u"))
              .when(bid_bad, F.lit(f"{PARSING_ERROR}: b"))
              .when(ask_bad, F.lit(f"{PARSING_ERROR}: a"))
              .when((bid < 0) | (ask < 0), F.lit(INVALID_BID_ASK))
              .when(bid_qty_bad, F.lit(f"{PARSING_ERROR}: B"))
              .when(ask_qty_bad, F.lit(f"{PARSING_ERROR}: A"))
              .when(s_bad, F.lit(f"{PARSING_ERROR}: s")))
    ok = F.col("rejection_reason").isNull()
    rows = (P.extract(bronze, F.col("raw_json"), [*LINEAGE, "raw_json"], QUOTE_FIELDS)
            .withColumn("rejection_reason", reason)
            .select(
                F.when(ok, update_id).alias("update_id"),
                F.when(ok, P.lowered_symbol()).alias("symbol"),
                F.when(ok, bid).alias("best_bid_price"),
                F.when(ok, bid_qty).alias("best_bid_qty"),
                F.when(ok, ask).alias("best_ask_price"),
                F.when(ok, ask_qty).alias("best_ask_qty"),
                F.when(ok, ask - bid).alias("spread"),
                "partition_date", "partition_hour", "kafka_partition", "kafka_offset",
                "ingestion_timestamp", "raw_json", "rejection_reason",
            ))
    return P.computed_once(rows)


def quote_spreads(classified: DataFrame) -> DataFrame:
    """Every valid quote with its spread (ask minus bid; negative when the book is crossed)."""
    return valid(classified).select(
        "kafka_partition", "kafka_offset", "ingestion_timestamp", "symbol", "update_id",
        "best_bid_price", "best_ask_price", "spread")


def dedup_quotes(classified: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One valid quote per key (default symbol and update id), the most recently ingested."""
    return newest_per_key(valid(classified), keys)


def crossed_quote_report(quotes: DataFrame) -> DataFrame:
    """Per symbol and date: quotes, crossed books, zero prices and negative sizes."""
    return (quotes.groupBy("symbol", "partition_date")
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.count_if(F.col("spread") < 0).alias("crossed"),
                 F.count_if((F.col("best_bid_price") == 0) | (F.col("best_ask_price") == 0)).alias("zero_price"),
                 F.count_if((F.col("best_bid_qty") < 0) | (F.col("best_ask_qty") < 0)).alias("negative_size")))


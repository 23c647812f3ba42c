"""Trades matched with the best bid and ask that stood when they happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecandle.functions import payload as P
from lakecandle.operators.trades import valid

QUOTE = ["time", "update_id", "best_bid_price", "best_ask_price"]


def _event_time(key: str) -> Column:
    return F.when(P.is_number(key) & (P.view(key, "double") != 0), P.view(key, "bigint"))


def timed_quotes(classified: DataFrame) -> DataFrame:
    """Valid quotes with their ``time``: event time ``E``, else ``T``, else when they were ingested.

    Redelivered quotes (equal symbol, update id and prices) count once, at their earliest time.
    """
    keep = ["symbol", "update_id", "best_bid_price", "best_ask_price", "ingestion_timestamp"]
    fields = {"E": ["double", "bigint"], "T": ["double", "bigint"]}
    return (P.extract(valid(classified), F.col("raw_json"), keep, fields)
            .withColumn("time", F.coalesce(_event_time("E"), _event_time("T"), "ingestion_timestamp"))
            .groupBy("symbol", "update_id", "best_bid_price", "best_ask_price").agg(F.min("time").alias("time")))


def match_quotes(trades: DataFrame, quotes: DataFrame, span_ms: int = 3_600_000) -> DataFrame:
    """Every trade with the latest quote of its symbol at or before its time, and its effective spread.

    Trades and quotes are put in order together within spans of ``span_ms``, so a busy symbol is
    spread over many tasks. A trade before the first quote of its span takes the last quote of the
    spans before, found on one row for each symbol and span. The symbol ``unknown`` matches nothing;
    trades without a quote stay, with NULLs.
    """
    columns = ["symbol", "trade_id", "trade_timestamp", "price", "quantity", "usd_brl"]
    span = F.floor(F.col("_at") / span_ms)
    events = (trades.select(*columns, F.col("trade_timestamp").alias("_at"))
              .unionByName(quotes.where("symbol != 'unknown'").select("symbol", F.struct(*QUOTE).alias("quote"), F.col("time").alias("_at")),
                           allowMissingColumns=True)
              .withColumn("_span", span))
    is_trade = F.col("quote").isNull()
    so_far = Window.partitionBy("symbol", "_span").orderBy("_at", is_trade, "quote.update_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("symbol").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.groupBy("symbol", "_span").agg(F.max("quote").alias("_latest"))
              .select("symbol", "_span", F.last("_latest", ignorenulls=True).over(earlier).alias("_before")))
    matched = (events.withColumn("_own", F.last("quote", ignorenulls=True).over(so_far)).where(is_trade)
               .join(before, ["symbol", "_span"], "left")
               .withColumn("_quote", F.coalesce("_own", "_before"))
               .select(*columns, *[F.col(f"_quote.{c}").alias(c) for c in QUOTE]))
    mid = (F.col("best_bid_price") + F.col("best_ask_price")) / 2
    effective = 2 * F.abs(F.col("price") - mid)
    return matched.select(
        "symbol", "trade_id", "trade_timestamp", "price", "quantity", "update_id", "best_bid_price", "best_ask_price",
        (F.col("trade_timestamp") - F.col("time")).alias("quote_age_ms"), effective.alias("effective_spread"),
        (effective * F.col("usd_brl")).alias("effective_spread_brl"),
        F.when(mid != 0, 10_000 * effective / mid).alias("effective_bps"))

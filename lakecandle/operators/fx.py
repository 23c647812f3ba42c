"""USD/BRL exchange rates: parse landed responses, fall back, and look rates up by date.

The rate series has one row per business day, so every table built from it is bounded by the
number of calendar days it spans, not by trade volume. That bound is what makes the broadcasts
below safe. Windows without a partition key here run over such day-bounded tables only, never
over trades.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RATE = 5.50
_DECIMAL_WITH_DOT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def rate_items(responses: DataFrame, with_response_id: bool = False) -> DataFrame:
    """Every valid item of every landed response.

    A body that is NULL, not JSON or not an array contributes nothing. An item needs a non-empty
    ``data`` as day/month/year (zero padding optional) and a non-empty ``valor`` written as a
    decimal with a dot; a bad item is skipped alone. ``pos`` is the item's place in its body;
    ``response_id`` (on request) tells responses apart.
    """
    ident = F.monotonically_increasing_id() if with_response_id else F.lit(None).cast("bigint")
    items = (responses
             .select("fetched_at", "body", ident.alias("response_id"))
             .select("fetched_at", "response_id",
                     F.posexplode(F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>"))
                     .alias("pos", "item")))
    data = F.trim(F.try_variant_get("item", "$.data", "string"))
    valor = F.try_variant_get("item", "$.valor", "string")
    value = F.when(F.regexp_like(valor, F.lit(_DECIMAL_WITH_DOT)), F.trim(valor).try_cast("double"))
    return (items
            .select("fetched_at", "response_id", "pos",
                    F.try_to_date(data, "d/M/yyyy").alias("exchange_date"),
                    value.alias("usd_brl"))
            .where(F.col("exchange_date").isNotNull() & F.col("usd_brl").isNotNull()))


def parse_rates(responses: DataFrame) -> DataFrame:
    """One rate per business date: the latest response wins, then the last item within it."""
    w = Window.partitionBy("exchange_date").orderBy(F.col("fetched_at").desc(), F.col("pos").desc())
    return (rate_items(responses)
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select("exchange_date", "usd_brl"))


def rate_revisions(responses: DataFrame) -> DataFrame:
    """Exchange dates whose value differs between responses, with first and last values seen."""
    first_key = F.struct(F.col("fetched_at"), -F.col("pos"))
    last_key = F.struct(F.col("fetched_at"), F.col("pos"))
    return (rate_items(responses, with_response_id=True)
            .groupBy("exchange_date")
            .agg(F.count_distinct("usd_brl").alias("values_seen"),
                 F.min_by("usd_brl", first_key).alias("first_value"),
                 F.max_by("usd_brl", last_key).alias("last_value"),
                 F.count_distinct("response_id").alias("responses"))
            .where(F.col("values_seen") > 1))


def with_fallback(rates: DataFrame, default: float = DEFAULT_RATE,
                  today: dt.date | None = None) -> DataFrame:
    """The series tagged ``series``, or one ``(today, default, 'fallback')`` row when it is empty.

    The fallback row is produced only from an empty series, never next to real rates.
    """
    today_col = F.lit(today) if today is not None else F.current_date()
    fallback = (rates.agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") == 0)
                .select(today_col.cast("date").alias("exchange_date"),
                        F.lit(default).cast("double").alias("usd_brl"),
                        F.lit("fallback").alias("fx_source")))
    return (rates.select("exchange_date", "usd_brl", F.lit("series").alias("fx_source"))
            .unionByName(fallback))


def fallback_alerts(rates_or_fallback: DataFrame) -> DataFrame:
    """Alert rows for the use of the default rate."""
    return (rates_or_fallback.where(F.col("fx_source") == "fallback")
            .select(F.lit("fx_fallback").alias("check_name"),
                    F.concat(F.lit("fx_fallback: default rate "), F.col("usd_brl").cast("string"),
                             F.lit(" used for "), F.col("exchange_date").cast("string")).alias("message")))


def rate_days(rates: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last rate: the rate in force that day.

    ``day`` maps to the latest ``exchange_date`` on or before it. Size: the days the series spans.
    """
    nxt = F.lead("exchange_date").over(Window.orderBy("exchange_date"))
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("exchange_date"))
    return (rates.withColumn("_next", nxt)
            .select(F.explode(F.sequence(F.col("exchange_date"), last_day)).alias("day"),
                    "exchange_date", "usd_brl"))


def asof_rate(df: DataFrame, date_col: Column, rates: DataFrame,
              default: float = DEFAULT_RATE) -> DataFrame:
    """Add ``exchange_date``, ``usd_brl`` and ``fx_source`` for the date in ``date_col``.

    The rate is the latest one on or before the date; before the first rate the earliest is used
    (``backfill``); with no rates at all ``default`` (``fallback``). Dates are clamped into the
    series' span with two scalar subqueries, so the lookup is an equi-join on a broadcast table of
    one row per day in that span, whatever the size of ``df``.
    """
    lo = rates.select(F.min("exchange_date")).scalar()
    hi = rates.select(F.max("exchange_date")).scalar()
    day = date_col.cast("date")
    probe = df.withColumn("_fx_date", day).withColumn("_fx_day", F.least(F.greatest(day, lo), hi))
    lookup = F.broadcast(rate_days(rates).withColumnRenamed("day", "_fx_day"))
    joined = probe.join(lookup, "_fx_day", "left")
    source = (F.when(F.col("exchange_date").isNull(), F.lit("fallback"))
              .when(F.col("exchange_date") == F.col("_fx_date"), F.lit("exact"))
              .when(F.col("exchange_date") < F.col("_fx_date"), F.lit("prior"))
              .otherwise(F.lit("backfill")))
    return (joined
            .withColumn("usd_brl", F.coalesce(F.col("usd_brl"), F.lit(default).cast("double")))
            .withColumn("fx_source", source)
            .drop("_fx_day", "_fx_date"))


def trade_date_calendar(trades: DataFrame) -> DataFrame:
    """Distinct trade dates; partial aggregation keeps the shuffle to one row per date per task."""
    return trades.select("trade_date").where(F.col("trade_date").isNotNull()).distinct()


def asof_join(calendar: DataFrame, rates: DataFrame, default: float = DEFAULT_RATE) -> DataFrame:
    """As-of rate for every trade date, recording the date used and how it was found."""
    return (asof_rate(calendar, F.col("trade_date"), rates, default)
            .select("trade_date", "exchange_date", "usd_brl", "fx_source"))


def equi_join_fill(calendar: DataFrame, rates: DataFrame) -> DataFrame:
    """Exact-date join of trade dates to rates, then forward and backward fill in date order.

    Only rates on traded dates are used: a weekend takes the rate of the latest earlier traded
    weekday that has one. The window runs over the day calendar, one row per trade date.
    """
    matched = (calendar.join(F.broadcast(rates), F.col("trade_date").cast("date") == F.col("exchange_date"), "left")
               .select("trade_date", F.col("usd_brl").alias("matched_rate")))
    by_date = Window.orderBy("trade_date")
    back = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = by_date.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = F.coalesce(F.last("matched_rate", ignorenulls=True).over(back),
                        F.first("matched_rate", ignorenulls=True).over(ahead))
    return matched.select("trade_date", "matched_rate", filled.alias("usd_brl"))


def convert_prices(trades: DataFrame, rates: DataFrame, default: float = DEFAULT_RATE) -> DataFrame:
    """Silver trades: as-of rate on ``trade_date`` and ``price_brl = price * usd_brl``, unrounded."""
    return (asof_rate(trades, F.col("trade_date"), rates, default)
            .withColumn("price_brl", F.col("price") * F.col("usd_brl")))

"""Historical candles (klines) from landed exchange responses.

A response body is a JSON array of 12-element arrays. Elements are read through a variant, so
numbers and numeric strings both convert and a short element simply yields NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecandle.operators import candles as C
from lakecandle.operators import fx
from lakecandle.operators.analytics import gap_minutes

# Positions 1..11 of a kline array and their types; position 12 ("ignore") is dropped.
KLINE_FIELDS = [
    ("open_time", "bigint"), ("open", "double"), ("high", "double"), ("low", "double"),
    ("close", "double"), ("volume", "double"), ("close_time", "bigint"),
    ("quote_asset_volume", "double"), ("number_of_trades", "bigint"),
    ("taker_buy_base_asset_volume", "double"), ("taker_buy_quote_asset_volume", "double"),
]
KLINE_COLUMNS = ["symbol", "interval"] + [name for name, _ in KLINE_FIELDS]


def parse_klines(responses: DataFrame) -> DataFrame:
    """One row per array element of every response body, typed; ``pos`` orders elements.

    Bodies that are NULL, not JSON or not an array (error objects) give no rows; elements that
    are not arrays are skipped. Symbols are upper-cased.
    """
    elements = responses.select(
        F.upper(F.trim("symbol")).alias("symbol"), "interval", "fetched_at",
        F.posexplode(F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")).alias("pos", "el"))
    fields = [F.try_variant_get("el", f"$[{i}]", kind).alias(name)
              for i, (name, kind) in enumerate(KLINE_FIELDS)]
    return (elements
            .where(F.try_variant_get("el", "$", "array<variant>").isNotNull())
            .select("symbol", "interval", "pos", *fields, "fetched_at"))


def latest_klines(parsed: DataFrame) -> DataFrame:
    """One kline per (symbol, interval, open_time): latest response, then the later element."""
    w = (Window.partitionBy("symbol", "interval", "open_time")
         .orderBy(F.col("fetched_at").desc(), F.col("pos").desc()))
    return (parsed.where(F.col("open_time").isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*KLINE_COLUMNS))


def kline_range(klines: DataFrame, symbol: str, interval: str, start: int | None = None,
                end: int | None = None, limit: int = 500) -> DataFrame:
    """Stored klines of one symbol and interval within inclusive open-time bounds.

    With ``start`` the ``limit`` earliest rows are returned, otherwise the ``limit`` latest;
    always ordered by open time. ``limit`` is capped at 1000 like the exchange's endpoint.
    """
    limit = max(0, min(int(limit), 1000))
    cond = (F.col("symbol") == symbol.strip().upper()) & (F.col("interval") == interval)
    if start is not None:
        cond &= F.col("open_time") >= start
    if end is not None:
        cond &= F.col("open_time") <= end
    picked = klines.where(cond)
    order = F.col("open_time").asc() if start is not None else F.col("open_time").desc()
    return picked.orderBy(order).limit(limit).orderBy("open_time")


def keyed_like_candles(klines: DataFrame, interval: str = "1m") -> DataFrame:
    """Klines of one interval keyed like live candles: lower-cased symbol, ``trade_dt`` = open time."""
    return (klines.where(F.col("interval") == interval)
            .select(F.lower("symbol").alias("symbol"), F.timestamp_millis("open_time").alias("trade_dt"),
                    "open", "high", "low", "close", "volume", "number_of_trades"))


def backfill(candles: DataFrame, klines: DataFrame, rates: DataFrame, interval: str = "1m") -> DataFrame:
    """Live candles plus klines of the same ``interval`` for windows without a live candle (live wins).

    Kline amounts are USD; the ``_brl`` columns use the as-of rate of the candle's UTC date.
    """
    hist = (keyed_like_candles(klines, interval)
            .where(F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull()
                   & F.col("close").isNotNull() & F.col("volume").isNotNull())
            .join(candles.select("symbol", "trade_dt"), ["symbol", "trade_dt"], "left_anti"))
    priced = fx.asof_rate(hist, F.to_date("trade_dt"), rates)
    rate = F.col("usd_brl")
    filled = priced.select(
        "symbol", "trade_dt", "open", "high", "low", "close", "volume",
        (F.col("open") * rate).alias("open_brl"), (F.col("high") * rate).alias("high_brl"),
        (F.col("low") * rate).alias("low_brl"), (F.col("close") * rate).alias("close_brl"),
        F.col("number_of_trades").alias("trade_count"),
        F.date_format("trade_dt", "yyyy-MM-dd").alias("partition_date"), F.lit("kline").alias("source"))
    return candles.select(*C.CANDLE_COLUMNS, F.lit("live").alias("source")).unionByName(filled)


def reconcile(candles: DataFrame, klines: DataFrame) -> DataFrame:
    """Live candles next to klines of the same symbol and minute, with close and volume gaps."""
    hist = keyed_like_candles(klines).select(
        "symbol", "trade_dt", F.col("open").alias("kline_open"), F.col("close").alias("kline_close"),
        F.col("volume").alias("kline_volume"), F.col("number_of_trades").alias("kline_trades"))
    live = candles.select("symbol", "trade_dt", F.col("open").alias("live_open"),
                          F.col("close").alias("live_close"), F.col("volume").alias("live_volume"),
                          F.col("trade_count").alias("live_trades"))
    return (live.join(hist, ["symbol", "trade_dt"])
            .select("symbol", "trade_dt", "live_open", "live_close", "live_volume", "live_trades",
                    "kline_open", "kline_close", "kline_volume", "kline_trades",
                    (F.col("live_close") - F.col("kline_close")).alias("close_diff"),
                    (F.col("live_volume") - F.col("kline_volume")).alias("volume_diff")))


def normal_symbol(text: Column) -> Column:
    """Upper-cased, without white space around it, no-break spaces included."""
    return F.upper(F.regexp_replace(text, r"^[\s\u00A0]+|[\s\u00A0]+$", ""))


# One step of the plan: a run of missing minutes ``g`` meets the request ``s`` that is open. What
# lies within its span joins it. The rest starts new requests, all but the last of them full.
_NEXT_REQUEST = """(s, g) -> if(greatest(g.first, s.first + {k}) > g.last,
    struct(s.done as done, s.first as first, g.last as last, s.missing + g.last - g.first + 1 as missing),
    transform(array(greatest(g.first, s.first + {k})), fresh -> struct(
        concat(s.done, array(
            struct(s.first as first, if(g.first < fresh, fresh - 1, s.last) as last, s.missing + fresh - least(g.first, fresh) as missing, 1L as times),
            struct(fresh as first, fresh + {k} - 1 as last, {k} as missing, (g.last - fresh) div {k} as times))) as done,
        fresh + (g.last - fresh) div {k} * {k} as first, g.last as last, (g.last - fresh) % {k} + 1 as missing))[0])"""
_NO_REQUEST = """struct(cast(array() as array<struct<first: bigint, last: bigint, missing: bigint, times: bigint>>) as done,
    -1000000000000000L as first, -1000000000000000L as last, 0L as missing)"""


def request_plan(candles: DataFrame, klines: DataFrame, max_candles: int = 1000) -> DataFrame:
    """The fewest requests for one-minute klines that fetch every minute missing from both tables.

    A minute is missing if it lies between a symbol's first and last live candle and has neither a
    candle nor a complete kline. Each request starts at the earliest missing minute not yet covered
    and spans at most ``max_candles`` minutes, which no other choice can better. The plan works on
    runs of missing minutes; a symbol has at most one for every other minute of its history.
    """
    live = candles.select(normal_symbol(F.col("symbol")).alias("symbol"), "trade_dt").where("symbol != 'UNKNOWN'").distinct()
    complete = F.lit(True)
    for name in ("open", "high", "low", "close", "volume"):
        complete = complete & F.col(name).isNotNull()
    stored = (klines.where((F.col("interval") == "1m") & complete)
              .select(normal_symbol(F.col("symbol")).alias("symbol"), F.timestamp_millis("open_time").alias("trade_dt")))
    span = live.groupBy("symbol").agg(F.min("trade_dt").alias("_first"), F.max("trade_dt").alias("_last"))
    stored = stored.join(span, "symbol").where("trade_dt between _first and _last").select("symbol", "trade_dt")
    on_minute = F.pmod(F.unix_millis("trade_dt"), F.lit(60_000)) == 0
    minute = [F.floor(F.unix_millis(c) / 60_000).alias(name) for c, name in (("gap_start", "first"), ("gap_end", "last"))]
    runs = (gap_minutes(live.unionByName(stored.where(on_minute)).distinct())
            .groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct(*minute))).alias("runs")))
    k = f"{int(max_candles)}L"
    plan = F.expr(f"aggregate(runs, {_NO_REQUEST}, {_NEXT_REQUEST.format(k=k)}, s -> concat(s.done, array(struct(s.first as first, s.last as last, s.missing as missing, 1L as times))))")
    requests = runs.select("symbol", F.inline(plan)).where("missing > 0 and times > 0")
    start = F.explode(F.expr(f"transform(sequence(0L, times - 1), i -> first + i * {k})")).alias("start")
    return (requests.select("symbol", "first", "last", "missing", start)
            .select("symbol", (F.col("start") * 60_000).alias("start_time"), ((F.col("start") + F.col("last") - F.col("first")) * 60_000).alias("end_time"),
                    (F.col("last") - F.col("first") + 1).alias("span"), "missing"))

"""Exchange feed frames to topic records: unwrap the envelope, route by stream, filter symbols.

Stateless column expressions, so the same functions serve a batch over landed frames and a
Structured Streaming query over arriving ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecandle.functions import payload as P

TRADES_TOPIC = "market.trades"
QUOTES_TOPIC = "market.book_ticker"
UNKNOWN_KEY = "UNKNOWN"
# White space trimmed from symbols, including the no-break space.
_EDGE_SPACE = r"^[\s\u00A0]+|[\s\u00A0]+$"


def unwrap(frames: DataFrame) -> DataFrame:
    """Usable envelopes as ``(frame_id, received_at, stream, data)``.

    A frame is usable when it is a JSON object whose ``stream`` is a non-empty string and whose
    ``data`` is a non-empty object; ``data`` is returned as JSON text. Everything else (bad JSON,
    control replies, missing or empty fields) is dropped. Repeated frames stay.
    """
    stream = F.when(P.is_string("stream"), P.view("stream", "string"))
    return (P.extract(frames, F.col("frame"), ["frame_id", "received_at"],
                      {"stream": ["string"], "data": ["variant"]})
            .select("frame_id", "received_at", stream.alias("stream"),
                    F.to_json(P.view("data", "variant")).alias("data"))
            .where((F.length("stream") > 0) & F.col("data").startswith("{") & (F.col("data") != "{}")))


def topic_for(stream: Column) -> Column:
    """``@trade`` routes to trades, else ``@bookTicker`` to quotes; case-sensitive substrings."""
    return (F.when(stream.contains("@trade"), F.lit(TRADES_TOPIC))
            .when(stream.contains("@bookTicker"), F.lit(QUOTES_TOPIC)))


def route(envelopes: DataFrame) -> DataFrame:
    """Envelopes with their ``topic``; streams matching neither rule are dropped."""
    return envelopes.withColumn("topic", topic_for(F.col("stream"))).where(F.col("topic").isNotNull())


def normalise_symbol(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, _EDGE_SPACE, ""))


def stream_symbol(stream: Column) -> Column:
    """The part of the stream name before the first ``@``, trimmed and lower-cased."""
    return normalise_symbol(F.substring_index(stream, "@", 1))


def subscription(symbols: Iterable[str]) -> list[str]:
    """A configured symbol list: trimmed, lower-cased, blanks ignored."""
    out = []
    for s in symbols:
        s = s.strip().lower()
        if s and s not in out:
            out.append(s)
    return out


def filter_symbols(routed: DataFrame, symbols: Iterable[str] | None) -> DataFrame:
    """Routed frames whose symbol is subscribed; ``None`` keeps all, an empty list keeps none."""
    with_symbol = routed.withColumn("symbol", stream_symbol(F.col("stream")))
    if symbols is None:
        return with_symbol
    wanted = subscription(symbols)
    return with_symbol.where(F.col("symbol").isin(*wanted) if wanted else F.lit(False))


def topic_records(routed: DataFrame, with_position: bool = False) -> DataFrame:
    """Keyed topic records: key is the payload's ``s`` as UTF-8 (case kept) or ``UNKNOWN``;
    value is the payload as UTF-8 JSON bytes.

    ``with_position`` gives them the shape of records read from a topic: partition 0, the frame's
    number as offset and its time of arrival as timestamp.
    """
    key = F.when(P.is_string("s"), P.view("s", "string")).otherwise(F.lit(UNKNOWN_KEY))
    content = [F.encode(key, "UTF-8").alias("key"), F.encode(F.col("data"), "UTF-8").alias("value")]
    records = P.extract(routed, F.col("data"), ["frame_id", "received_at", "topic", "data"], {"s": ["string"]})
    if not with_position:
        return records.select("frame_id", "topic", *content)
    return records.select(*content, "topic", F.lit(0).alias("partition"), F.col("frame_id").alias("offset"), F.col("received_at").alias("timestamp"))

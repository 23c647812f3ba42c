"""Plain-Python restatement of the classification rules, row by row with ``json.loads``.

It shares no code with the library, so agreement on real and odd rows is evidence that the
variant-based column expressions implement the rules.
"""

from __future__ import annotations

import json
import math
import re
import datetime as dt

MISSING = object()


def _load_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _integer(value):
    """int for whole numbers and their text; None for anything else, booleans and fractions too."""
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?\d+\s*", value):
        return int(value)
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def _amount(value):
    """(number, ok) for a price or size: numbers and numeric strings; NaN/inf/null/text fail."""
    if value is MISSING:
        return 0.0, True
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value):
        value = float(value)
    if isinstance(value, (int, float)) and not isinstance(value, bool) and math.isfinite(value):
        return float(value), True
    return None, False


def _symbol(obj):
    s = obj.get("s", MISSING)
    if s is MISSING or s is None or s == "":
        return "unknown"
    return s.lower() if isinstance(s, str) else None


def utc_date(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).strftime("%Y-%m-%d")


def classify_trade(raw, ingestion_ms):
    """(reason, typed dict) for one bronze trade."""
    obj = _load_object(raw)
    if obj is None:
        return "PARSING_ERROR: json", None
    t = obj.get("t", MISSING)
    trade_id = None if t is MISSING or t is None else _integer(t)
    if trade_id is None:
        return "PARSING_ERROR: t", None
    price, ok = _amount(obj.get("p", MISSING))
    if not ok:
        return "PARSING_ERROR: p", None
    qty, ok = _amount(obj.get("q", MISSING))
    if not ok:
        return "PARSING_ERROR: q", None
    raw_t = obj.get("T", MISSING)
    if raw_t is MISSING:
        ts = ingestion_ms
    else:
        ts = None if raw_t is None else _integer(raw_t)
        if ts is None:
            return "PARSING_ERROR: T", None
    if price <= 0:
        return "INVALID_PRICE_NON_POSITIVE", None
    if qty <= 0:
        return "INVALID_QUANTITY_NON_POSITIVE", None
    if ts <= 0:
        return "INVALID_TIMESTAMP_NON_POSITIVE", None
    if "s" in obj and not isinstance(obj["s"], str):
        return "PARSING_ERROR: s", None
    m = obj.get("m", False)
    maker = m is True or m == "true"
    return None, {"trade_id": trade_id, "symbol": _symbol(obj), "price": price, "quantity": qty,
                  "trade_timestamp": ts, "is_buyer_maker": maker, "trade_date": utc_date(ts)}


def classify_quote(raw):
    obj = _load_object(raw)
    if obj is None:
        return "PARSING_ERROR: json", None
    u = obj.get("u", MISSING)
    update_id = 0 if u is MISSING else (None if u is None else _integer(u))
    if update_id is None:
        return "PARSING_ERROR: u", None
    bid, ok = _amount(obj.get("b", MISSING))
    if not ok:
        return "PARSING_ERROR: b", None
    ask, ok = _amount(obj.get("a", MISSING))
    if not ok:
        return "PARSING_ERROR: a", None
    if bid < 0 or ask < 0:
        return "INVALID_BID_ASK_PRICE_NEGATIVE", None
    bq, ok = _amount(obj.get("B", MISSING))
    if not ok:
        return "PARSING_ERROR: B", None
    aq, ok = _amount(obj.get("A", MISSING))
    if not ok:
        return "PARSING_ERROR: A", None
    if "s" in obj and not isinstance(obj["s"], str):
        return "PARSING_ERROR: s", None
    return None, {"update_id": update_id, "symbol": _symbol(obj), "best_bid_price": bid,
                  "best_bid_qty": bq, "best_ask_price": ask, "best_ask_qty": aq, "spread": ask - bid}


def classify_record(value: bytes | None, record_ms: int):
    """(error, event_ms, symbol) for one topic record."""
    if value is None:
        return "PARSING_ERROR: json", None, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "PARSING_ERROR: json", None, None
    obj = _load_object(text)
    if obj is None:
        return "PARSING_ERROR: json", None, None
    if "s" in obj and not isinstance(obj["s"], str):
        return "PARSING_ERROR: s", None, None
    for name in ("E", "T"):
        v = obj.get(name, MISSING)
        if v is MISSING or v is None or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0):
            continue
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return f"PARSING_ERROR: {name}", None, None
        return None, int(v), _symbol(obj)
    return None, record_ms, _symbol(obj)

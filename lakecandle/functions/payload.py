"""Typed access to fields of a JSON payload, without a per-row Python parser.

A payload is parsed once into a ``VARIANT`` with ``try_parse_json``. Variant paths are
case-sensitive (payloads use ``t`` and ``T``, ``b`` and ``B`` as different fields) and tell a
missing key (SQL NULL) from an explicit JSON ``null`` (a variant null), which the rules need.

:func:`extract` reads every field a rule needs once per row into plain columns, behind a
single-element ``explode``. That Generate stops Catalyst from pushing filters on derived columns
(valid rows, rejected rows) below it, which would otherwise inline the parse and every field read
into each predicate that uses them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_WHOLE_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_OBJECT = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"
#: An object without inner braces: nothing can stand before or after it.
_FLAT_OBJECT = r"(?s)^[ \t\r\n]*\{[^{}]*\}[ \t\r\n]*$"
#: A decimal number as text; Java would also read type suffixes such as ``1.5d``.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
OBJECT = "_is_object"


def parse_object(text: Column) -> Column:
    """The payload as a variant when it is one JSON object, else NULL (bad JSON, arrays, scalars).

    JSON parsers stop at the end of the first value. A payload with inner braces is therefore read
    again inside an array and inside an object: what may follow it in the one may not in the other.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1
    alone = F.regexp_like(text, F.lit(_OBJECT)) & F.coalesce(in_array & in_object, F.lit(False))
    return F.when(F.regexp_like(text, F.lit(_FLAT_OBJECT)) | alone, F.try_parse_json(text))


def name_of(key: str, view: str) -> str:
    """Column holding ``view`` of payload key ``key``; case is encoded because column names in
    Spark resolve case-insensitively while payload keys do not."""
    return f"_{key.lower()}{'_upper' if key != key.lower() else ''}_{view}"


def extract(df: DataFrame, text: Column, keep: Sequence[str],
            fields: Mapping[str, Sequence[str]]) -> DataFrame:
    """``keep`` plus, for each payload key, its JSON kind and the requested typed views.

    ``fields`` maps a key to views among ``bigint``, ``double``, ``string``, ``boolean``. The
    ``kind`` column is NULL when the key is absent, ``VOID`` for JSON null, else the JSON type
    (``STRING``, ``BIGINT``, ``DOUBLE``, ``DECIMAL(p,s)``, ``BOOLEAN``, ``OBJECT<..>``...).
    ``_is_object`` tells whether the text was a JSON object at all.
    """
    # Of a repeated key the last value counts, as JSON readers commonly have it.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.col("_v")
    cols = [v.isNotNull().alias(OBJECT)]
    for key, views in fields.items():
        raw = F.try_variant_get(v, f"$.{key}", "variant")
        cols.append(F.schema_of_variant(raw).alias(name_of(key, "kind")))
        cols.extend(F.try_variant_get(v, f"$.{key}", view).alias(name_of(key, view)) for view in views)
    names = [c for key, views in fields.items() for c in [name_of(key, "kind"), *[name_of(key, w) for w in views]]]
    return (df.select(*keep, parse_object(text).alias("_v"))
              .select(*keep, *cols)
              .select(*keep, F.inline(F.array(F.struct(OBJECT, *names)))))


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` behind a Generate: filters on its columns don't compute these a second time."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def kind(key: str) -> Column:
    return F.col(name_of(key, "kind"))


def view(key: str, kind_name: str) -> Column:
    return F.col(name_of(key, kind_name))


def present(key: str) -> Column:
    return kind(key).isNotNull()


def is_string(key: str) -> Column:
    return kind(key) == F.lit("STRING")


def is_number(key: str) -> Column:
    k = kind(key)
    return k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL")


def integer(key: str) -> Column:
    """A whole number or its text (needs the ``bigint`` view); NULL for fractions and booleans."""
    whole = kind(key).isin(*_WHOLE_KINDS, "STRING") | F.regexp_like(kind(key), F.lit(r"^DECIMAL\(\d+,0\)$"))
    return F.when(whole, view(key, "bigint"))


def finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def amount(key: str, default: float = 0.0) -> tuple[Column, Column]:
    """A price or size that may be a number or a numeric string (needs ``double`` and ``string``).

    Returns ``(value, bad)``: a missing field takes ``default``; an explicit null, a boolean, a
    non-numeric text, NaN or an infinity sets ``bad``.
    """
    raw = view(key, "double")
    numeric = is_number(key) | (is_string(key) & F.regexp_like(view(key, "string"), F.lit(_NUMBER)))
    bad = present(key) & (raw.isNull() | ~finite(raw) | ~F.coalesce(numeric, F.lit(False)))
    return F.when(~present(key), F.lit(default)).otherwise(raw), bad


def flag(key: str) -> Column:
    """Boolean field (needs the ``boolean`` view); ``true``/``"true"`` are true, missing is false."""
    return F.coalesce(view(key, "boolean"), F.lit(False))


def lowered_symbol(default: str = "unknown") -> Column:
    """Lower-cased ``s`` (not trimmed; needs its ``string`` view); ``default`` when absent or empty."""
    s = F.when(is_string("s"), view("s", "string"))
    return F.when(s.isNull() | (s == ""), F.lit(default)).otherwise(F.lower(s))

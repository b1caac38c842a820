"""Decoding landed JSON payloads into rows, with values kept as text until typed.

Parsing leaves as strings keeps three things visible that a typed ``from_json`` hides: a
truncated body, one quoted number in a map, and an error object read as an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATE_BODY = "struct<date:string, rates:map<string,string>>"
MARKET_FIELDS = (
    "current_price",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
)
MARKET_ITEM = "struct<id:string, " + ", ".join(f"{f}:string" for f in MARKET_FIELDS) + ">"
#: The default mode. Without any option Spark reads the text again for each field that is used.
ONE_PASS = {"mode": "PERMISSIVE"}


#: A decimal number with an optional exponent, as JSON writes it or padded with blanks.
NUMBER = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_json_value(body="body") -> Column:
    """True when the text is one complete JSON value with nothing after it.

    JSON functions stop reading at the end of the first value, so the text is read as the
    first of two elements of an array. The second is a hash of the text, which the text can't
    hold itself, so it is only found if the text closes all that it opens and nothing more.
    """
    text = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(text).cast("string")
    pair = F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))
    return F.coalesce((F.json_array_length(pair) == 2) & (F.get_json_object(pair, "$[1]") == mark), F.lit(False))


def is_json_object(body="body") -> Column:
    """True when the text is one complete JSON object."""
    text = F.col(body) if isinstance(body, str) else body
    return F.json_object_keys(text).isNotNull() & is_json_value(text)


def is_json_array(body="body") -> Column:
    """True when the text is one complete JSON array."""
    text = F.col(body) if isinstance(body, str) else body
    return F.json_array_length(text).isNotNull() & is_json_value(text)


def as_number(text: Column) -> Column:
    """A JSON number or numeric string as a double; null when absent or not numeric."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def valid_date_text(text: Column) -> Column:
    """True when the text starts with a real ``yyyy-MM-dd`` date."""
    head = F.substring(text, 1, 10)
    return (
        text.isNotNull()
        & head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & F.try_to_date(head, "yyyy-MM-dd").isNotNull()
    )


def date_of(text: Column) -> Column:
    """The date of the first ten characters, whatever time or offset follows."""
    return F.when(valid_date_text(text), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def parse_rate_bodies(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fiat bodies as ``ok``, ``date_text`` and a code-to-rate map with text values.

    Spark would move the decoding into expressions that look up rates, and decode a body for
    each currency. It moves nothing past ``explode``, so each body is decoded once.
    """
    decoded = payloads.select(
        "payload_id", *keep, is_json_object("body").alias("_ok"), F.from_json("body", RATE_BODY, ONE_PASS).alias("_body")
    )
    once = decoded.select("payload_id", *keep, F.explode(F.array(F.struct("_ok", "_body"))).alias("_once"))
    ok, body = F.col("_once._ok"), F.col("_once._body")
    return once.select(
        "payload_id",
        *keep,
        ok.alias("ok"),
        F.when(ok, body["date"]).alias("date_text"),
        F.when(ok, body["rates"]).alias("rates"),
    )


def market_items(payloads: DataFrame, keep: tuple[str, ...] = (), every_payload: bool = False) -> DataFrame:
    """One row per element of each complete JSON array body, ``pos`` from 0.

    Elements are first split as raw JSON text, so a non-object element becomes an item
    without id instead of nulling the whole array. Numeric fields are doubles from numbers
    or numeric strings; zero stays zero here. With ``every_payload``, one without elements
    keeps a row of nulls, and ``ok`` says whether the body is a complete array.
    """
    ok, elements = is_json_array("body"), F.from_json("body", "array<string>")
    if every_payload:
        explode = F.posexplode_outer(F.when(F.col("ok"), elements))
        arrays = payloads.withColumn("ok", ok).select("payload_id", *keep, "ok", explode.alias("pos", "_raw"))
        keep = (*keep, "ok")
    else:
        arrays = payloads.where(ok).select("payload_id", *keep, F.posexplode(elements).alias("pos", "_raw"))
    item = F.from_json("_raw", MARKET_ITEM, ONE_PASS)
    return arrays.select(
        "payload_id",
        *keep,
        F.col("pos").cast("int").alias("pos"),
        item["id"].alias("asset_id"),
        *[as_number(item[f]).alias(f) for f in MARKET_FIELDS],
    )

"""Mapping landed payloads to quote records.

Fiat payloads carry a date and a map of units per quote currency; market payloads carry
an array of assets. Both become the ten quote columns, with the payload id and position
kept so that the landing order defines the record order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio import settings
from cambio.functions.quotes import pair_code, round_half_even_exact
from cambio.session import small_side
from cambio.sources.payloads import (
    as_number,
    date_of,
    market_items,
    parse_rate_bodies,
    valid_date_text,
)

FX = "fx"
MARKET = "market"


def configured(instruments: DataFrame, source: str) -> DataFrame:
    """Instruments of one source."""
    return instruments.where(F.col("source") == F.lit(source))


def fx_symbols(instruments: DataFrame) -> Column:
    """Configured fiat symbols in order of instrument id, as one array for every row.

    A scalar subquery: the executors gather the list, and any plan that uses it gets the
    same value, however long the list is.
    """
    entries = F.array_sort(F.collect_list(F.struct("instrument_id", "symbol")))
    return configured(instruments, FX).agg(entries["symbol"].alias("symbols")).scalar()


def _rate_of(symbol) -> Column:
    return as_number(F.try_element_at(F.col("rates"), symbol))


def name_lookup(
    instruments: DataFrame, pair_names: DataFrame, quote: str = settings.QUOTE_CURRENCY
) -> DataFrame:
    """Display name of every configured pair.

    A market instrument without a name falls back to its pair code; a fiat one gets a
    null name and ``missing`` true, which fails any run that quotes it.
    """
    inst = instruments.select("instrument_id", "source", pair_code("symbol", quote).alias("pair"))
    joined = inst.join(small_side(pair_names), "pair", "left")
    found = F.col("name").isNotNull()
    return joined.select(
        "instrument_id",
        "source",
        "pair",
        F.when(found, F.col("name"))
        .when(F.col("source") == F.lit(MARKET), F.col("pair"))
        .alias("name"),
        (~found & (F.col("source") != F.lit(MARKET))).alias("missing"),
    )


def unpivot_rates(rate_payloads: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per complete fiat payload and configured symbol, with its rate or null.

    The configured list is exploded inside each payload row, so a missing symbol shows up
    as a null rate rather than as no row, and codes outside the list give nothing.
    """
    parsed = parse_rate_bodies(rate_payloads).where("ok").withColumn("symbols", fx_symbols(instruments))
    return parsed.select(
        "payload_id", "rates", F.posexplode("symbols").alias("pos", "symbol")
    ).select("payload_id", "symbol", F.col("pos").cast("int").alias("pos"), _rate_of(F.col("symbol")).alias("rate"))


def checked_rates(rate_payloads: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each fiat payload decoded, with the configured ``symbols`` and the ``reason`` to reject it."""
    parsed = parse_rate_bodies(rate_payloads, keep=("source", "collected_at"))
    bad_rate = F.exists("symbols", lambda s: _rate_of(s).isNull())
    reason = (
        F.when(~F.col("ok"), F.lit("malformed"))
        .when(~valid_date_text(F.col("date_text")), F.lit("bad_date"))
        .when(bad_rate, F.lit("bad_rate"))
    )
    return parsed.withColumn("symbols", fx_symbols(instruments)).withColumn("reason", reason)


def checked_items(market_payloads: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every market item with its configured ``symbol`` (or null) and what is wrong with it.

    ``fault`` is ``malformed``, ``bad_item``, ``bad_price`` or null. A payload without items
    keeps one row, without a position.
    """
    assets = small_side(
        configured(instruments, MARKET).select(F.col("instrument_id").alias("asset_id"), "symbol")
    )
    items = market_items(market_payloads, keep=("source", "collected_at", "fetched_at"), every_payload=True)
    fault = (
        F.when(~F.col("ok"), F.lit("malformed"))
        .when(F.col("pos").isNotNull() & F.col("asset_id").isNull(), F.lit("bad_item"))
        .when(F.col("symbol").isNotNull() & F.col("current_price").isNull(), F.lit("bad_price"))
    )
    return items.join(assets, "asset_id", "left").withColumn("fault", fault)


def invalid_payloads(
    rate_payloads: DataFrame, market_payloads: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Payloads a run must reject, with the first reason that applies.

    Fiat: ``malformed`` (not one JSON object), ``bad_date``, ``bad_rate`` (a configured
    currency absent, null or not numeric). Market: ``malformed`` (not one JSON array),
    ``bad_item`` (an element without id), ``bad_price`` (a configured asset without a
    numeric price). Unknown assets are never checked and zero rates are valid here.
    """
    payload = ["payload_id", "source", "collected_at"]
    fx = checked_rates(rate_payloads, instruments).select(*payload, "reason")
    # By name, a bad item comes before a bad price.
    mk = checked_items(market_payloads, instruments).groupBy(*payload).agg(F.min("fault").alias("reason"))
    return fx.unionByName(mk).where(F.col("reason").isNotNull())


def fiat_quotes(
    rate_payloads: DataFrame,
    instruments: DataFrame,
    pair_names: DataFrame,
    quote: str = settings.QUOTE_CURRENCY,
) -> DataFrame:
    """One quote per accepted fiat payload and configured currency with a positive rate.

    The rate is units per quote currency; the price is its reciprocal rounded half to even
    at 4 places on the exact binary value. All four prices equal it and both changes are 0.
    The source time is midnight of the payload's date.
    """
    accepted = checked_rates(rate_payloads, instruments).where(F.col("reason").isNull())
    names = small_side(pair_names)
    rows = accepted.select(
        "payload_id",
        "collected_at",
        "rates",
        date_of(F.col("date_text")).alias("rate_date"),
        F.posexplode("symbols").alias("pos", "symbol"),
    ).select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "collected_at",
        pair_code("symbol", quote).alias("pair"),
        _rate_of(F.col("symbol")).alias("rate"),
        "rate_date",
    ).where(F.col("rate") > F.lit(0.0))
    price = round_half_even_exact(F.try_divide(F.lit(1.0), F.col("rate")))
    return rows.join(names, "pair", "left").select(
        "payload_id",
        "pos",
        F.lit(FX).alias("source"),
        "pair",
        "name",
        price.alias("bid"),
        price.alias("ask"),
        price.alias("high"),
        price.alias("low"),
        F.lit(0.0).alias("abs_change"),
        F.lit(0.0).alias("pct_change"),
        F.col("rate_date").cast("timestamp_ntz").alias("source_ts"),
        "collected_at",
    )


def ticker_lookup(market_payloads: DataFrame, instruments: DataFrame) -> DataFrame:
    """Market items whose id is a configured asset, with its ticker; others are dropped."""
    assets = small_side(
        configured(instruments, MARKET).select(
            F.col("instrument_id").alias("asset_id"), "symbol"
        )
    )
    return market_items(market_payloads).join(assets, "asset_id", "inner").select(
        "payload_id", "pos", "asset_id", "symbol"
    )


def _default_if_missing(value, default):
    # Absent, null and zero all take the default (a quoted "0" reads as 0 too).
    return F.coalesce(F.nullif(value, F.lit(0.0)), default)


def market_quotes(
    market_payloads: DataFrame,
    instruments: DataFrame,
    pair_names: DataFrame,
    quote: str = settings.QUOTE_CURRENCY,
) -> DataFrame:
    """One quote per configured asset of each accepted market payload.

    Bid and ask are the unrounded price. High and low default to the price, the changes to
    zero, when absent, null or zero. The source time is the payload's fetch time, so a
    payload landed twice yields the same keys.
    """
    payload = Window.partitionBy("payload_id")  # at most one page of items
    checked = checked_items(market_payloads, instruments).withColumn("reason", F.min("fault").over(payload))
    items = checked.where(F.col("reason").isNull() & F.col("symbol").isNotNull())
    names = small_side(pair_names)
    price = F.col("current_price")
    return (
        items.withColumn("pair", pair_code("symbol", quote))
        .join(names, "pair", "left")
        .select(
            "payload_id",
            "pos",
            F.lit(MARKET).alias("source"),
            "pair",
            F.coalesce(F.col("name"), F.col("pair")).alias("name"),
            price.alias("bid"),
            price.alias("ask"),
            _default_if_missing(F.col("high_24h"), price).alias("high"),
            _default_if_missing(F.col("low_24h"), price).alias("low"),
            _default_if_missing(F.col("price_change_24h"), F.lit(0.0)).alias("abs_change"),
            _default_if_missing(F.col("price_change_percentage_24h"), F.lit(0.0)).alias(
                "pct_change"
            ),
            F.col("fetched_at").alias("source_ts"),
            "collected_at",
        )
    )


def extract_quotes(
    rate_payloads: DataFrame,
    market_payloads: DataFrame,
    instruments: DataFrame,
    pair_names: DataFrame,
    quote: str = settings.QUOTE_CURRENCY,
) -> DataFrame:
    """Fiat then market quotes of every accepted payload; no write.

    Ordering by ``collected_at``, ``source`` (fx first), ``payload_id`` and ``pos`` gives
    the record order used downstream; :func:`record_order` names it.
    """
    fx = fiat_quotes(rate_payloads, instruments, pair_names, quote)
    mk = market_quotes(market_payloads, instruments, pair_names, quote)
    return fx.unionByName(mk)


def unnamed_payloads(records: DataFrame) -> DataFrame:
    """Fiat payloads with a quote whose pair has no display name, as rejected payloads.

    Market quotes fall back to their pair code, but a fiat currency without a name is an
    error in the configuration, and its collection must not be stored.
    """
    unnamed = records.where((F.col("source") == F.lit(FX)) & F.col("name").isNull())
    return unnamed.select("payload_id", "source", "collected_at", F.lit("missing_name").alias("reason")).distinct()


def record_order() -> list:
    """Order of extracted records within a collection: fx first, then payload, then pos."""
    return [
        F.when(F.col("source") == F.lit(FX), F.lit(0)).otherwise(F.lit(1)).asc(),
        F.col("payload_id").asc(),
        F.col("pos").asc(),
    ]

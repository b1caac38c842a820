"""Cleaning and enrichment of quote records.

The order of the steps is part of the semantics: the first record of every key within a
collection is kept before prices are checked, so a key whose first record is invalid loses
that collection even if a later copy is valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio import settings
from cambio.functions.quotes import spread, trend_label

# A collection and a quote key; null equals null when grouping.
DEDUP_KEY = ("collected_at", "pair", "source_ts")


def _order(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order_by]


def first_row_flag(order_by: Sequence[str | Column] = ("seq",)) -> Column:
    """True on the first record of each (collection, pair, source time), by ``order_by``."""
    w = Window.partitionBy(*DEDUP_KEY).orderBy(*_order(order_by))
    return F.row_number().over(w) == 1


def dedup_first(records: DataFrame, order_by: Sequence[str | Column] = ("seq",)) -> DataFrame:
    """Keep, within each collection, the first record of every pair and source time.

    Null collection times form one collection and null source times one key, pair text is
    compared exactly, and prices are not looked at. A record delivered twice is kept once.
    The filter on ``row_number() == 1`` lets Spark cut each group to one row before the
    shuffle as well as after it.
    """
    w = Window.partitionBy(*DEDUP_KEY).orderBy(*_order(order_by))
    return records.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def one_per_copy(records: DataFrame) -> DataFrame:
    """Each record once when it was delivered more than once.

    Raw records are identified by ``seq`` and extracted ones by payload and position, so
    deduplicating on those shuffles one small key instead of every column.
    """
    for key in (["seq"], ["payload_id", "pos"]):
        if all(k in records.columns for k in key):
            return records.dropDuplicates(key)
    return records.distinct()


def price_ok(bid="bid", ask="ask") -> Column:
    """Bid and ask both positive numbers; null and NaN fail, crossed quotes pass."""
    b, a = F.col(bid), F.col(ask)
    return (
        b.isNotNull() & a.isNotNull() & ~F.isnan(b) & ~F.isnan(a)
        & (b > F.lit(0.0)) & (a > F.lit(0.0))
    )


def valid_prices(records: DataFrame) -> DataFrame:
    """Records, each delivered copy once, whose bid and ask are both positive.

    Copies share their ``seq``, so deduplicating on it alone shuffles one column's hash
    instead of every column's.
    """
    return one_per_copy(records.where(price_ok()))


def with_spread(df: DataFrame, places: int = settings.PRICE_PLACES) -> DataFrame:
    """Add ``spread``: ask minus bid to ``places`` places, possibly negative."""
    return df.withColumn("spread", spread("ask", "bid", places))


def with_trend(
    df: DataFrame,
    threshold: float = settings.TREND_THRESHOLD,
    labels: tuple[str, str, str] = settings.TREND_LABELS,
) -> DataFrame:
    """Add ``trend``: up, down or stable from ``pct_change`` and a threshold in points."""
    up, down, stable = labels
    return df.withColumn("trend", trend_label("pct_change", threshold, up, down, stable))


def clean_quotes(
    records: DataFrame,
    order_by: Sequence[str | Column] = ("seq",),
    threshold: float = settings.TREND_THRESHOLD,
    labels: tuple[str, str, str] = settings.TREND_LABELS,
) -> DataFrame:
    """First record per key and collection, then the positive-price filter, then enrich.

    Output: the input columns plus ``spread`` and ``trend``. An empty input gives an empty
    output with the same columns. One shuffle, on the dedup key.
    """
    kept = dedup_first(records, order_by).where(price_ok())
    return with_trend(with_spread(kept), threshold, labels)


def tag_cleaning(records: DataFrame, order_by: Sequence[str | Column] = ("seq",)) -> DataFrame:
    """Every distinct record with the outcome of cleaning in ``reason``.

    ``reason`` is null for a kept record, otherwise ``duplicate`` (a later record of its
    key in its collection), ``bad_bid`` or ``bad_ask``. Used by the quarantine and the
    per-collection stage counts, so both agree with :func:`clean_quotes`.
    """
    w = Window.partitionBy(*DEDUP_KEY).orderBy(*_order(order_by))
    b, a = F.col("bid"), F.col("ask")
    bad_bid = b.isNull() | F.isnan(b) | (b <= F.lit(0.0))
    bad_ask = a.isNull() | F.isnan(a) | (a <= F.lit(0.0))
    distinct = one_per_copy(records)
    return distinct.withColumn(
        "reason",
        F.when(F.row_number().over(w) > 1, F.lit("duplicate"))
        .when(bad_bid, F.lit("bad_bid"))
        .when(bad_ask, F.lit("bad_ask")),
    )


def rejected_quote_rows(records: DataFrame) -> DataFrame:
    """The records cleaning removes, one per distinct ``seq``, with the reason."""
    return (
        tag_cleaning(records)
        .where(F.col("reason").isNotNull())
        .select("seq", "pair", "collected_at", "reason")
    )


def crossed_quotes(clean: DataFrame) -> DataFrame:
    """Cleaned quotes whose ask is below the bid; validation keeps them."""
    return clean.where(F.col("ask") < F.col("bid")).select(
        "seq", "pair", "collected_at", "bid", "ask", "spread"
    )

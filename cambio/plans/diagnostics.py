"""Diagnostics of landed payloads and raw quote records.

These answer operational questions (missing or failed collections, stale fiat dates,
misspelled pairs, dominant pairs) with aggregates that run before anything is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio import settings
from cambio.functions.quotes import pair_code, stored_decimal
from cambio.operators.clean import one_per_copy, price_ok
from cambio.operators.normalize import FX, MARKET, configured
from cambio.schemas import STORED_DECIMALS
from cambio.session import small_side
from cambio.sources.payloads import date_of, parse_rate_bodies


def duplicate_payloads(rate_payloads: DataFrame, market_payloads: DataFrame) -> DataFrame:
    """Payloads landed more than once: same source, collection and byte-identical body.

    Bodies are grouped by their SHA-256 and length rather than by the text itself, so the
    shuffle carries fixed-size keys however large the pages are.
    """
    both = rate_payloads.unionByName(market_payloads)
    return (
        both.groupBy(
            "source", "collected_at", F.sha2("body", 256).alias("_h"), F.length("body").alias("_n")
        )
        .agg(
            F.min("payload_id").alias("first_payload_id"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("payload_id")).alias("payload_ids"),
        )
        .where(F.col("copies") >= 2)
        .select("first_payload_id", "source", "collected_at", "copies", "payload_ids")
    )


def collection_payload_counts(
    rate_payloads: DataFrame, market_payloads: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Per collection: payloads landed by source, how many were rejected, id range, failed."""
    rej = rejected.select("payload_id", F.lit(1).alias("_rej"))
    both = (
        rate_payloads.select("payload_id", "collected_at", F.lit(FX).alias("_src"))
        .unionByName(market_payloads.select("payload_id", "collected_at", F.lit(MARKET).alias("_src")))
        .join(rej, "payload_id", "left")
    )
    return both.groupBy("collected_at").agg(
        F.count_if(F.col("_src") == F.lit(FX)).alias("fx_payloads"),
        F.count_if(F.col("_src") == F.lit(MARKET)).alias("market_payloads"),
        F.count("_rej").alias("rejected"),
        F.min("payload_id").alias("landed_first"),
        F.max("payload_id").alias("landed_last"),
        (F.count("_rej") > 0).alias("failed"),
    )


def fiat_rate_staleness(rate_payloads: DataFrame) -> DataFrame:
    """Days between each fiat payload's rate date and its collection date."""
    parsed = parse_rate_bodies(rate_payloads).join(
        rate_payloads.select("payload_id", "collected_at"), "payload_id"
    )
    rate_date = date_of(F.col("date_text"))
    return (
        parsed.where(F.col("ok") & rate_date.isNotNull())
        .select(
            "payload_id",
            "collected_at",
            rate_date.alias("rate_date"),
        )
        .withColumn("lag_days", F.datediff(F.to_date("collected_at"), F.col("rate_date")).cast("int"))
    )


def configured_pairs(instruments: DataFrame, quote: str = settings.QUOTE_CURRENCY) -> DataFrame:
    """Pair codes of every configured instrument."""
    return instruments.select(pair_code("symbol", quote).alias("pair")).distinct()


def missing_fiat_quotes(
    clean: DataFrame, records: DataFrame, instruments: DataFrame, quote: str = settings.QUOTE_CURRENCY
) -> DataFrame:
    """Per non-null collection, the configured fiat pairs without a cleaned quote in it."""
    fiat = configured_pairs(configured(instruments, FX), quote)
    wanted = fiat.agg(F.array_sort(F.collect_list("pair"))).scalar()
    present = (
        clean.where(F.col("collected_at").isNotNull())
        .join(small_side(fiat), "pair", "left_semi")
        .groupBy("collected_at")
        .agg(F.collect_set("pair").alias("_have"))
    )
    collections = records.where(F.col("collected_at").isNotNull()).select("collected_at").distinct()
    # What is left of the sorted list is sorted too.
    missing = F.array_except(wanted, F.coalesce(F.col("_have"), F.array().cast("array<string>")))
    return (
        collections.join(present, "collected_at", "left")
        .select("collected_at", missing.alias("missing"))
        .select("collected_at", F.size("missing").cast("int").alias("n_missing"), "missing")
    )


def unknown_pairs(records: DataFrame, instruments: DataFrame, quote: str = settings.QUOTE_CURRENCY) -> DataFrame:
    """Raw pair codes no configured instrument produces (exact text), with distinct records."""
    known = small_side(configured_pairs(instruments, quote))
    return (
        records.where(F.col("pair").isNotNull())
        .select("pair", "seq")
        .join(known, "pair", "left_anti")
        .distinct()
        .groupBy("pair")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def pair_text_variants(
    records: DataFrame, instruments: DataFrame, quote: str = settings.QUOTE_CURRENCY
) -> DataFrame:
    """Unknown raw pairs that equal a configured pair once upper-cased and trimmed."""
    known = configured_pairs(instruments, quote)
    unknown = unknown_pairs(records, instruments, quote)
    canonical = F.upper(F.regexp_replace("pair", r"^\s+|\s+$", ""))
    return (
        unknown.withColumn("canonical", canonical)
        .join(small_side(known.withColumnRenamed("pair", "canonical")), "canonical", "inner")
        .select("pair", "canonical", "n_rows")
    )


def heavy_pairs(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pairs holding at least ``min_share`` of all raw records, with their row counts.

    Counts are exact: a hash aggregate with a partial step per task costs one small
    buffer per pair and task, however skewed the pairs are, and the share is checked
    against the total, a scalar counted first.
    """
    total = records.count()
    return (
        records.where(F.col("pair").isNotNull())
        .groupBy("pair")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .where(F.col("approx_rows") >= F.lit(total * min_share))
    )


__all__ = [
    "collection_payload_counts",
    "duplicate_payloads",
    "fiat_rate_staleness",
    "heavy_pairs",
    "missing_fiat_quotes",
    "pair_text_variants",
    "unknown_pairs",
]


def collection_quality_metrics(records: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per collection and rule, how many raw records there are and how many break the rule.

    Copies of a record count once. Records are first added up by collection, pair and source
    time, which also tells how many repeat an earlier one, and then by collection. Every rule is
    judged by itself on the raw values, and a rule that nothing breaks has a row with zero.
    """
    change = F.col("pct_change")
    too_large = change.isNotNull() & ~F.isnan(change) & stored_decimal(change, STORED_DECIMALS["pct_change"]).isNull()
    key = [F.col("collected_at"), F.col("pair"), F.col("source_ts")]
    keys = one_per_copy(records).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.char_length("name") > settings.NAME_MAX_CHARS).alias("name_valid"),
        F.count_if(~price_ok()).alias("price_positive"),
        F.count_if(too_large).alias("change_in_range"),
    )
    known = instruments.select(pair_code().alias("known")).distinct()
    keys = keys.join(small_side(known), F.col("pair") == F.col("known"), "left")

    def whole(broken: Column) -> Column:  # a rule on the key holds for all its records
        return F.sum(F.when(broken, F.col("n")).otherwise(0))

    rules = {
        "pair_valid": whole(F.col("pair").isNull() | (F.char_length("pair") > settings.PAIR_MAX_CHARS)),
        "pair_configured": whole(F.col("known").isNull()),
        "name_valid": F.sum("name_valid"),
        "price_positive": F.sum("price_positive"),
        "change_in_range": F.sum("change_in_range"),
        "source_time_present": whole(F.col("source_ts").isNull()),
        "key_unique": F.sum(F.col("n") - 1),
    }
    failed = F.array(*[F.struct(F.lit(name).alias("rule"), count.alias("n_failed")) for name, count in rules.items()])
    sums = keys.groupBy("collected_at").agg(F.sum("n").alias("n_records"), failed.alias("rules"))
    return sums.select("collected_at", "n_records", F.inline("rules")).select("collected_at", "rule", "n_records", "n_failed")

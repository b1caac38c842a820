"""Reports over the stored history.

Aggregates use exact decimal arithmetic: a mean is the decimal sum over the count of
non-null values, rounded once, half away from zero. Spark's decimal ``avg`` would round an
intermediate result first. Every aggregate here is hash-based with a partial step before
the shuffle, so a pair holding a large share of the rows costs one buffer per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cambio import settings

LATEST_COLUMNS = ["id", "pair", "name", "bid", "pct_change", "trend", "collected_at"]

#: Times are ordered by their distance from here.
EPOCH = "1970-01-01 00:00:00"


def exact_mean(col: str, places: int = settings.REPORT_PLACES) -> Column:
    """Decimal mean of the non-null values, rounded half away from zero; null if none."""
    return F.round(F.try_divide(F.sum(col), F.count(col)), places)


def _rounded(c: Column, precision: int, places: int = settings.REPORT_PLACES) -> Column:
    return F.round(c, places).cast(DecimalType(precision, places))


def latest_rows(history: DataFrame) -> DataFrame:
    """Rows of each pair's latest collection, ties kept; null collection times never match.

    ``rank() == 1`` lets Spark keep only each task's top rows per pair before the shuffle,
    so a pair with a large share of the history sends a handful of rows, not all of them.
    """
    w = Window.partitionBy("pair").orderBy(F.col("collected_at").desc())
    return (
        history.where(F.col("collected_at").isNotNull())
        .withColumn("_rk", F.rank().over(w))
        .where("_rk = 1")
        .drop("_rk")
    )


def latest_quote_report(history: DataFrame) -> DataFrame:
    """Report 1: the latest quote of each pair (latest collection, ties kept), by pair."""
    return latest_rows(history).select(*LATEST_COLUMNS).orderBy("pair")


def latest_quote_as_of(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Report 1 as it stood at ``as_of``: only collections at or before that instant."""
    past = history.where(F.col("collected_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return latest_rows(past).select(*LATEST_COLUMNS).orderBy("pair")


def last_collection_per_pair(history: DataFrame) -> DataFrame:
    """Greatest non-null collection time of each stored pair (null when it has none)."""
    return history.groupBy("pair").agg(F.max("collected_at").alias("last_collected_at"))


def _pair_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        exact_mean("bid").cast(DecimalType(18, 4)).alias("avg_bid"),
        _rounded(F.min("bid"), 18).alias("min_bid"),
        _rounded(F.max("bid"), 18).alias("max_bid"),
        exact_mean("pct_change").cast(DecimalType(8, 4)).alias("avg_pct_change"),
    )


def pair_statistics_report(history: DataFrame) -> DataFrame:
    """Report 2: per pair, stored quotes and mean, min and max bid and mean change."""
    return _pair_stats(history, ["pair"]).orderBy("pair")


def monthly_pair_statistics(history: DataFrame) -> DataFrame:
    """Report 2 per pair and source month (a null month is its own group)."""
    return _pair_stats(history, ["pair", "source_month"])


def trend_distribution_report(history: DataFrame) -> DataFrame:
    """Report 3: stored quotes per trend label; unused labels get no row."""
    return history.groupBy("trend").agg(F.count(F.lit(1)).alias("n_quotes"))


def trend_distribution_by_pair(history: DataFrame) -> DataFrame:
    """Report 3 split by pair."""
    return history.groupBy("pair", "trend").agg(F.count(F.lit(1)).alias("n_quotes"))


def _seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one zoneless time to another, whatever the session's time zone."""
    zoneless = [x.cast("timestamp_ntz") for x in (start, end)]
    return (zoneless[1] - zoneless[0]).cast("interval second").cast(DecimalType(20, 6))


def _order_key(ts: str = "source_ts", tie: str = "id") -> Column:
    # One fixed-width decimal orders by time then id, so min_by/max_by stay hash-based.
    micros = _seconds_between(F.lit(EPOCH), F.col(ts)) * F.lit(10**6)
    return micros.cast(DecimalType(38, 0)) * F.lit(str(10 ** 19)).cast(DecimalType(38, 0)) + F.col(tie).cast(DecimalType(38, 0))


def daily_pair_summary(history: DataFrame) -> DataFrame:
    """Per pair and source day: first, last, lowest and highest bid and the quote count.

    Open is the bid of the earliest source time (smallest id on ties), close of the latest
    (largest id on ties). Rows without a source time or bid are left out.
    """
    rows = history.where(F.col("source_ts").isNotNull() & F.col("bid").isNotNull())
    key = _order_key()
    return rows.groupBy("pair", F.to_date("source_ts").alias("source_day")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.min_by("bid", key).alias("open_bid"),
        F.max_by("bid", key).alias("close_bid"),
        F.min("bid").alias("low_bid"),
        F.max("bid").alias("high_bid"),
    )


def spread_statistics_per_pair(history: DataFrame) -> DataFrame:
    """Per pair: count, exact mean, min and max of stored spreads, and crossed quotes."""
    return history.groupBy("pair").agg(
        F.count("spread").alias("n_spreads"),
        exact_mean("spread").cast(DecimalType(18, 4)).alias("avg_spread"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        F.count_if(F.col("spread") < F.lit(0)).alias("crossed"),
    )


def collection_sizes(history: DataFrame) -> DataFrame:
    """Per collection: rows, distinct non-null pairs and the id range given."""
    return history.groupBy("collected_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("pair").alias("n_pairs"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def first_sighting_lag(history: DataFrame) -> DataFrame:
    """Per pair, seconds from source time to collection: count, min, max and mean."""
    lag = _seconds_between(F.col("source_ts"), F.col("collected_at")).cast("double")
    rows = history.where(F.col("source_ts").isNotNull() & F.col("collected_at").isNotNull())
    return rows.withColumn("_lag", lag).groupBy("pair").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.min("_lag").alias("min_lag_s"),
        F.max("_lag").alias("max_lag_s"),
        F.avg("_lag").alias("avg_lag_s"),
    )


def trend_changes(history: DataFrame) -> DataFrame:
    """Rows whose trend differs from the previous row of the same pair.

    Order within a pair: collection time, then source time (nulls first), then id. Rows
    without a collection time or trend are left out; a pair's first row never appears.

    To keep a pair with a large share of the history from landing in one task, rows are
    split into (pair, collection day) slices. The previous row inside a slice comes from
    ``lag``; the first row of a slice takes the last row of the pair's previous non-empty
    slice, found on a table with one row per slice.
    """
    rows = history.where(F.col("collected_at").isNotNull() & F.col("trend").isNotNull()).select(
        "id", "pair", "collected_at", "source_ts", "trend",
        F.to_date("collected_at").alias("_day"),
    )
    order = [
        F.col("collected_at").asc(),
        F.col("source_ts").asc_nulls_first(),
        F.col("id").asc(),
    ]
    in_slice = Window.partitionBy("pair", "_day").orderBy(*order)
    backwards = Window.partitionBy("pair", "_day").orderBy(
        F.col("collected_at").desc(),
        F.col("source_ts").desc_nulls_last(),
        F.col("id").desc(),
    )
    with_prev = (
        rows.withColumn("_prev", F.lag("trend").over(in_slice))
        .withColumn("_pos", F.row_number().over(in_slice))
        .withColumn("_rpos", F.row_number().over(backwards))
    )
    # One row per slice, its last trend; same partitioning as above, so no new shuffle.
    slices = with_prev.where("_rpos = 1").select("pair", "_day", F.col("trend").alias("_last"))
    per_pair = Window.partitionBy("pair").orderBy("_day")
    carry = slices.select(
        "pair", "_day", F.lag("_last").over(per_pair).alias("_carry")
    )
    firsts = with_prev.where("_pos = 1").drop("_prev", "_rpos").join(carry, ["pair", "_day"]).withColumnRenamed(
        "_carry", "_prev"
    )
    rest = with_prev.where("_pos > 1").drop("_rpos")
    both = rest.unionByName(firsts.select(*rest.columns))
    return both.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("trend"))).select(
        "id", "pair", "collected_at", F.col("_prev").alias("prev_trend"), "trend"
    )


def history_integrity_check(
    history: DataFrame, labels: tuple[str, ...] = settings.TREND_LABELS
) -> DataFrame:
    """One row of counts that break the store's guarantees (all zero for a sound table)."""
    ids = history.groupBy("id").agg((F.count(F.lit(1)) - 1).alias("_extra")).agg(
        F.coalesce(F.sum("_extra"), F.lit(0)).cast("long").alias("duplicate_ids")
    )
    keys = (
        history.where(F.col("source_ts").isNotNull())
        .groupBy("pair", "source_ts")
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .agg(F.coalesce(F.sum("_extra"), F.lit(0)).cast("long").alias("duplicate_keys"))
    )
    expected_month = F.trunc(F.to_date("source_ts"), "month")
    month_bad = ~F.col("source_month").eqNullSafe(expected_month)
    rows = history.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("pair").isNull()).alias("null_pairs"),
        F.count_if(F.col("trend").isNull() | ~F.col("trend").isin(*labels)).alias("unknown_trends"),
        F.count_if(month_bad).alias("month_mismatch"),
    )
    # Three one-row aggregates stacked and folded into one row.
    stacked = rows.unionByName(ids, allowMissingColumns=True).unionByName(
        keys, allowMissingColumns=True
    )
    names = ["n_rows", "duplicate_ids", "duplicate_keys", "null_pairs", "unknown_trends", "month_mismatch"]
    return stacked.agg(*[F.max(c).cast("long").alias(c) for c in names])


def approx_bid_quantiles(history: DataFrame, size: int = 2000) -> DataFrame:
    """Approximate median and 95th percentile of each pair's non-null bids.

    Bids are sketched as whole millionths, so all 18 digits of a returned bid are exact. A
    sketch of ``size`` 2000 keeps the rank error well inside 1% of the pair's count.
    """
    millionths = (F.col("bid") * F.lit(10**6)).cast("bigint")

    def bid_at(rank: float) -> Column:
        value = F.kll_sketch_get_quantile_bigint("_sketch", F.lit(rank).cast("double"))
        return (value.cast(DecimalType(18, 0)) / F.lit(10**6)).cast(DecimalType(18, 6))

    return (
        history.where(F.col("bid").isNotNull())
        .groupBy("pair")
        .agg(F.count("bid").alias("n_bids"), F.kll_sketch_agg_bigint(millionths, size).alias("_sketch"))
        .select("pair", "n_bids", bid_at(0.5).alias("median_bid"), bid_at(0.95).alias("p95_bid"))
    )


def approx_distinct_pairs_per_month(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per source month and a HyperLogLog++ estimate of its distinct pairs."""
    return history.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("pair", rsd).alias("approx_pairs"),
    )

"""Runnable jobs: each takes a session and a folder of ``NAME.parquet`` tables.

Every function here reads the tables it needs with their declared schemas, runs one
operator or report of the library over the whole tables and returns a DataFrame. Jobs
that write (loads, layouts, snapshots) write below the session's shared work folder
(``spark.checkpoint.dir``), each run into a fresh folder, and return what they wrote
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.operators import clean as clean_ops
from cambio.operators import conform as conform_ops
from cambio.operators import load as load_ops
from cambio.operators import normalize
from cambio.plans import diagnostics, loading, outages, prices, recovery, reports
from cambio.plans.revisions import RevisedHistory
from cambio.plans.snapshot import LatestSnapshot
from cambio.plans.warehouse import Warehouse
from cambio.schemas import STORED_COLUMNS
from cambio.session import fresh_dir, materialize
from cambio.sources import history as history_store
from cambio.sources import fetch as fetch_src
from cambio.sources import jdbc as jdbc_store
from cambio.sources import payloads as payload_src
from cambio.sources.tables import read_table, table_path

# Default parameters of the parameterised reports.
AS_OF = dt.datetime(2024, 9, 1, 0, 0, 0)
FIRST_MONTH = dt.date(2024, 3, 1)
LAST_MONTH = dt.date(2024, 5, 1)
LOOKED_UP = ("USD-BRL", "EUR-BRL", "GBP-BRL", "BTC-BRL", "ETH-BRL")
ANALYST_SQL = """
SELECT pair, trend, count(*) AS n_quotes, max(collected_at) AS last_collected_at
FROM quote_history
GROUP BY pair, trend
"""


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "quote_records")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "quote_history")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ops.clean_quotes(_records(spark, tables_dir))


def _stored_copy(spark: SparkSession, tables_dir: str, purpose: str) -> history_store.HistoryTable:
    """A fresh history table holding the stored rows, laid out by source month."""
    return history_store.write_partitioned_history(
        _history(spark, tables_dir), fresh_dir(spark, purpose)
    )


def _target(spark: SparkSession, tables_dir: str) -> history_store.HistoryTable:
    """A history table over the stored rows (read-only) with a fresh folder for appends."""
    table = history_store.HistoryTable(
        spark, fresh_dir(spark, "history"), base=(table_path(tables_dir, "quote_history"),)
    )
    return table.ensure()


# -- cleaning of raw quote records -------------------------------------------------
def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First record of every pair and source time within each collection."""
    return clean_ops.dedup_first(_records(spark, tables_dir))


def valid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose bid and ask are both positive."""
    return clean_ops.valid_prices(_records(spark, tables_dir))


def quote_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of every distinct record."""
    recs = _records(spark, tables_dir).dropDuplicates(["seq"])
    return clean_ops.with_spread(recs).select("seq", "spread")


def trend_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend label of every distinct record."""
    recs = _records(spark, tables_dir).dropDuplicates(["seq"])
    return clean_ops.with_trend(recs).select("seq", "trend")


def clean_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, price-checked records with spread and trend."""
    return _clean(spark, tables_dir)


def rejected_quote_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records cleaning removes, written to a quarantine table and read back."""
    path = fresh_dir(spark, "quarantine-records")
    clean_ops.rejected_quote_rows(_records(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def crossed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned quotes whose ask is below the bid."""
    return clean_ops.crossed_quotes(_clean(spark, tables_dir))


def first_collection_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned row of the earliest collection of every key."""
    first = load_ops.first_collection_per_key(_clean(spark, tables_dir))
    return first.select("seq", "pair", "source_ts", "collected_at")


def conform_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned quotes in stored types, with the storage rule each breaks."""
    return conform_ops.conform_to_history(_clean(spark, tables_dir))


def collection_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections a load must refuse, recorded in a failures table and read back."""
    path = fresh_dir(spark, "failed-collections")
    conformed = conform_ops.conform_to_history(_clean(spark, tables_dir))
    conform_ops.collection_failures(conformed).write.parquet(path)
    return spark.read.parquet(path)


def new_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned incoming quotes whose key is not stored yet."""
    clean = _clean(spark, tables_dir)
    months = load_ops.batch_months(_records(spark, tables_dir))
    keys = load_ops.stored_keys(_history(spark, tables_dir), months)
    return load_ops.drop_stored(clean, keys).select("seq", "pair", "source_ts", "collected_at")


def ignored_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming quotes whose key is stored with another bid (the stored bid is kept)."""
    incoming = conform_ops.conform_to_history(_clean(spark, tables_dir)).where(
        F.col("source_ts").isNotNull()
    )
    stored = _history(spark, tables_dir).where(F.col("source_ts").isNotNull()).select(
        "id", F.col("pair").alias("_s_pair"), F.col("source_ts").alias("_s_ts"),
        F.col("bid").alias("stored_bid"),
    )
    cond = (incoming["pair"] == stored["_s_pair"]) & (incoming["source_ts"] == stored["_s_ts"])
    return (
        incoming.join(stored, cond)
        .where(~F.col("bid").eqNullSafe(F.col("stored_bid")))
        .select("seq", "id", "pair", "source_ts", "stored_bid", F.col("bid").alias("incoming_bid"))
    )


def missing_fiat_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured fiat pairs without a cleaned quote, per collection."""
    records = _records(spark, tables_dir)
    return diagnostics.missing_fiat_quotes(
        clean_ops.clean_quotes(records), records, _t(spark, tables_dir, "instruments")
    )


def unknown_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pairs no configured instrument produces."""
    return diagnostics.unknown_pairs(_records(spark, tables_dir), _t(spark, tables_dir, "instruments"))


def collection_quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records checked and failed, per collection and rule."""
    return diagnostics.collection_quality_metrics(
        _records(spark, tables_dir), _t(spark, tables_dir, "instruments")
    )


def pair_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pairs that differ from a configured one only by case or outer space."""
    return diagnostics.pair_text_variants(
        _records(spark, tables_dir), _t(spark, tables_dir, "instruments")
    )


def heavy_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs holding at least 1% of the raw records."""
    return diagnostics.heavy_pairs(_records(spark, tables_dir))


# -- loads into the history table --------------------------------------------------
def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all raw records at once; the rows appended, without ids."""
    table = _target(spark, tables_dir)
    result = loading.load_records(table, _records(spark, tables_dir))
    return result.new_rows().select(*STORED_COLUMNS)


def reload_same_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the same batch twice into one table; rows added by each load."""
    table = _target(spark, tables_dir)
    records = _records(spark, tables_dir)
    first = loading.load_records(table, records)
    second = loading.load_records(table, records, earlier=first)
    return spark.createDataFrame([(1, first.inserted), (2, second.inserted)], "load_no int, inserted bigint")


def surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks on the ids a load gives: unique, above the stored ones, in load order."""
    table = _target(spark, tables_dir)
    stored_max = table.max_id()
    result = loading.load_records(table, _records(spark, tables_dir))
    new = result.new_rows()
    per = new.where(F.col("collected_at").isNotNull()).groupBy("collected_at").agg(
        F.min("id").alias("lo"), F.max("id").alias("hi")
    )
    # One row per collection: the running maximum id of all earlier collections.
    earlier = Window.orderBy("collected_at").rowsBetween(Window.unboundedPreceding, -1)
    inversions = per.withColumn("_prev_hi", F.max("hi").over(earlier)).where(
        F.col("_prev_hi") > F.col("lo")
    )
    n_inv = inversions.count()
    return new.agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.coalesce(F.min(F.col("id") > F.lit(stored_max)), F.lit(True)).alias("above_stored"),
    ).withColumn("ordered", F.lit(n_inv == 0))


def load_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: extracted, duplicates, valid and inserted counts of a backfill."""
    records = _records(spark, tables_dir)
    plan = loading.plan_backfill(records, _history(spark, tables_dir))
    return loading.stage_counts(records, plan)


def backfill_in_collection_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load collection after collection; every row the iterations appended."""
    table = _target(spark, tables_dir)
    base = table.max_id()
    loading.backfill_in_collection_order(table, _records(spark, tables_dir))
    return table.read().where(F.col("id") > F.lit(base)).select(*STORED_COLUMNS)


def latest_quote_snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest quote per pair, kept by merging a backfill's new rows into a snapshot."""
    table = _target(spark, tables_dir)
    snapshot = LatestSnapshot(spark, fresh_dir(spark, "latest-snapshot")).initialise(table.read())
    result = loading.load_records(table, _records(spark, tables_dir))
    return snapshot.merge(result.new_rows()).current()


def ensure_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure the table twice over stored rows; the table read back."""
    table = _target(spark, tables_dir)
    table.ensure()
    table.ensure()
    return table.read()


def write_partitioned_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history rewritten by source month; the written table read back."""
    return _stored_copy(spark, tables_dir, "history").read()


def pruned_history_scan(
    spark: SparkSession,
    tables_dir: str,
    first_month: dt.date = FIRST_MONTH,
    last_month: dt.date = LAST_MONTH,
) -> DataFrame:
    """Stored rows of the source months in a range, reading only those partitions."""
    return _stored_copy(spark, tables_dir, "history").scan_months(first_month, last_month)


def pair_history_lookup(spark: SparkSession, tables_dir: str, pairs: tuple[str, ...] = LOOKED_UP) -> DataFrame:
    """The whole stored history of a few pairs."""
    return history_store.of_pairs(_history(spark, tables_dir), pairs)


def price_move_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw records; the alerts that their new quotes raise, from the alerts table."""
    result = loading.load_records(_target(spark, tables_dir), _records(spark, tables_dir))
    return materialize(recovery.price_move_alerts(result.new_rows()), "price-alerts")


def salvage_failed_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw records, then store the good quotes of collections that failed; those quotes."""
    table = _target(spark, tables_dir)
    result = loading.load_records(table, _records(spark, tables_dir))
    return recovery.salvage_failed_collections(table, result).recovered.new_rows().select(*STORED_COLUMNS)


def history_replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored history differs from a replay of all landed payloads into an empty table."""
    replay = history_store.HistoryTable(spark, fresh_dir(spark, "replay"))
    result = loading.load_payloads(
        replay,
        _t(spark, tables_dir, "rate_payloads"),
        _t(spark, tables_dir, "market_payloads"),
        _t(spark, tables_dir, "instruments"),
        _t(spark, tables_dir, "pair_names"),
    )
    return recovery.replay_differences(_history(spark, tables_dir), result.new_rows())


def apply_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw records, then correct stored rows collected again with another price; the changes."""
    table = _target(spark, tables_dir)
    result = loading.load_records(table, _records(spark, tables_dir))
    changes = RevisedHistory(table, fresh_dir(spark, "revision-log")).apply(result.conformed, result.failed)
    return changes.select(
        "pair", "source_ts", "old_bid", F.col("bid").alias("new_bid"), "old_ask", F.col("ask").alias("new_ask"), "revised_at"
    )


def warehouse_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the stored history into a star of pairs and quotes; every quote with its pair."""
    warehouse = Warehouse(spark, fresh_dir(spark, "warehouse"))
    warehouse.load(_history(spark, tables_dir), _t(spark, tables_dir, "instruments"))
    columns = ["id", "pair_key", "date_key", "pair", "name", "source", "bid", "ask", "pct_change", "trend", "collected_at"]
    return warehouse.read().select(*columns)


def collection_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between successful runs in which scheduled runs are missing."""
    rates, markets = _t(spark, tables_dir, "rate_payloads"), _t(spark, tables_dir, "market_payloads")
    rejected = normalize.invalid_payloads(rates, markets, _t(spark, tables_dir, "instruments"))
    payloads = rates.select("collected_at").unionByName(markets.select("collected_at"))
    return outages.collection_outages(payloads, materialize(rejected, "rejected-payloads"))


def jdbc_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill into a relational table when one is configured, else into files."""
    url = spark.conf.get(jdbc_store.URL_SETTING, None)
    if not url:
        return backfill_history(spark, tables_dir)
    store = jdbc_store.JdbcHistoryStore(spark, url, jdbc_store.table_setting(spark))
    store.ensure()
    store.insert_stored(_history(spark, tables_dir))
    return store.backfill(_records(spark, tables_dir)).select(*STORED_COLUMNS)


def load_quotes_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed payloads to new history rows; the rows appended, without ids."""
    table = _target(spark, tables_dir)
    result = loading.load_payloads(
        table,
        _t(spark, tables_dir, "rate_payloads"),
        _t(spark, tables_dir, "market_payloads"),
        _t(spark, tables_dir, "instruments"),
        _t(spark, tables_dir, "pair_names"),
    )
    return result.new_rows().select(*STORED_COLUMNS)


def payload_load_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection, the stage counts of the load from landed payloads."""
    table = _target(spark, tables_dir)
    result = loading.load_payloads(
        table,
        _t(spark, tables_dir, "rate_payloads"),
        _t(spark, tables_dir, "market_payloads"),
        _t(spark, tables_dir, "instruments"),
        _t(spark, tables_dir, "pair_names"),
    )
    return result.stages


# -- landed payloads ---------------------------------------------------------------
def fiat_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes of every accepted fiat payload."""
    return normalize.fiat_quotes(
        _t(spark, tables_dir, "rate_payloads"),
        _t(spark, tables_dir, "instruments"),
        _t(spark, tables_dir, "pair_names"),
    )


def market_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes of every accepted market payload."""
    return normalize.market_quotes(
        _t(spark, tables_dir, "market_payloads"),
        _t(spark, tables_dir, "instruments"),
        _t(spark, tables_dir, "pair_names"),
    )


def extract_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes of every accepted payload of both sources; nothing is written."""
    return normalize.extract_quotes(
        _t(spark, tables_dir, "rate_payloads"),
        _t(spark, tables_dir, "market_payloads"),
        _t(spark, tables_dir, "instruments"),
        _t(spark, tables_dir, "pair_names"),
    )


def invalid_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads with their reason, written to a quarantine table and read back.

    The collections they belong to are written beside it as failed runs, with the
    distinct reasons of each.
    """
    path = fresh_dir(spark, "quarantine-payloads")
    normalize.invalid_payloads(
        _t(spark, tables_dir, "rate_payloads"),
        _t(spark, tables_dir, "market_payloads"),
        _t(spark, tables_dir, "instruments"),
    ).write.parquet(path)
    rejected = spark.read.parquet(path)
    rejected.groupBy("collected_at").agg(
        F.count(F.lit(1)).alias("rejected_payloads"),
        F.array_sort(F.collect_set("reason")).alias("reasons"),
    ).write.parquet(fresh_dir(spark, "failed-runs"))
    return rejected


def parse_rate_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiat bodies decoded to a date and a rate map with text values."""
    return payload_src.parse_rate_bodies(_t(spark, tables_dir, "rate_payloads"))


def unpivot_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fiat payload and configured currency."""
    return normalize.unpivot_rates(
        _t(spark, tables_dir, "rate_payloads"), _t(spark, tables_dir, "instruments")
    )


def market_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every market array."""
    return payload_src.market_items(_t(spark, tables_dir, "market_payloads"))


def ticker_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market items of configured assets with their ticker."""
    return normalize.ticker_lookup(
        _t(spark, tables_dir, "market_payloads"), _t(spark, tables_dir, "instruments")
    )


def name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name of every configured pair."""
    return normalize.name_lookup(
        _t(spark, tables_dir, "instruments"), _t(spark, tables_dir, "pair_names")
    )


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads landed more than once."""
    return diagnostics.duplicate_payloads(
        _t(spark, tables_dir, "rate_payloads"), _t(spark, tables_dir, "market_payloads")
    )


def collection_payload_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed and rejected payloads per collection."""
    rates = _t(spark, tables_dir, "rate_payloads")
    market = _t(spark, tables_dir, "market_payloads")
    rejected = normalize.invalid_payloads(rates, market, _t(spark, tables_dir, "instruments"))
    return diagnostics.collection_payload_counts(rates, market, rejected)


def fiat_rate_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days each fiat rate date lags its collection."""
    return diagnostics.fiat_rate_staleness(_t(spark, tables_dir, "rate_payloads"))


# -- fetching -------------------------------------------------------------------------
def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of one collection from the instrument list."""
    return fetch_src.build_requests(_t(spark, tables_dir, "instruments"))


def _fetched(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Replayed fetches are landed once, so later reads never fetch again.
    path = fresh_dir(spark, "fetched")
    fetch_src.replay_fetch(
        _t(spark, tables_dir, "fetch_requests"), _t(spark, tables_dir, "fetch_responses")
    ).write.parquet(path)
    return spark.read.parquet(path)


def fetch_with_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome, attempts, waits and body of every request under the retry policy."""
    return _fetched(spark, tables_dir)


def _land(spark: SparkSession, tables_dir: str) -> str:
    landed = fresh_dir(spark, "landed")
    fetch_src.land_fetched(
        _t(spark, tables_dir, "fetch_requests"),
        _fetched(spark, tables_dir),
        landed,
        fresh_dir(spark, "failed-requests"),
    )
    return landed


def land_fetched_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful fetches landed as raw payload rows, before any parsing."""
    return spark.read.parquet(_land(spark, tables_dir))


def collect_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch, land and load one scheduled run; the history rows it appended.

    A collection with a request that failed stores nothing.
    """
    fetched = materialize(_fetched(spark, tables_dir), "fetched")
    requests = _t(spark, tables_dir, "fetch_requests")
    folder = fresh_dir(spark, "landed")
    fetch_src.land_fetched(requests, fetched, folder, fresh_dir(spark, "failed-requests"))
    failed = fetched.where(F.col("outcome") != fetch_src.OK).join(requests, "request_id")
    landed = spark.read.parquet(folder).join(failed.select("collected_at").distinct(), "collected_at", "left_anti")
    table = _target(spark, tables_dir)
    result = loading.load_payloads(
        table,
        fetch_src.as_payloads(landed, "fx"),
        fetch_src.as_payloads(landed, "market"),
        _t(spark, tables_dir, "instruments"),
        _t(spark, tables_dir, "pair_names"),
    )
    return result.new_rows().select(*STORED_COLUMNS)


def live_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch all requests from their endpoints, once; each one's outcome, waits and body.

    Bodies and failures are landed as after a replay. Without a network all end as exhausted.
    """
    requests = _t(spark, tables_dir, "fetch_requests")
    fetched = materialize(fetch_src.live_fetch(requests), "fetched")
    fetch_src.land_fetched(requests, fetched, fresh_dir(spark, "landed"), fresh_dir(spark, "failed-requests"))
    return fetched


def paced_fetch_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A start time for every request that keeps the market API's rate limit."""
    return fetch_src.paced_schedule(_t(spark, tables_dir, "fetch_requests"))


# -- reports over the stored history -----------------------------------------------
def latest_quote_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1: rows of each pair's latest collection."""
    return reports.latest_quote_report(_history(spark, tables_dir))


def latest_quote_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Report 1 as it stood at an instant."""
    return reports.latest_quote_as_of(_history(spark, tables_dir), as_of)


def pair_statistics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2: per-pair count, bid statistics and mean change."""
    return reports.pair_statistics_report(_history(spark, tables_dir))


def trend_distribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3: stored quotes per trend label."""
    return reports.trend_distribution_report(_history(spark, tables_dir))


def last_collection_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest collection time of each stored pair."""
    return reports.last_collection_per_pair(_history(spark, tables_dir))


def monthly_pair_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 per pair and source month."""
    return reports.monthly_pair_statistics(_history(spark, tables_dir))


def daily_pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, close, low and high bid per pair and source day."""
    return reports.daily_pair_summary(_history(spark, tables_dir))


def trend_distribution_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3 per pair."""
    return reports.trend_distribution_by_pair(_history(spark, tables_dir))


def daily_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price of every pair in reais and dollars, days without a quote included."""
    return prices.daily_price_series(_history(spark, tables_dir))


def pair_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range of the stored bids relative to their mean, per pair and source day."""
    return prices.pair_volatility(_history(spark, tables_dir))


def spread_statistics_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored spread statistics per pair."""
    return reports.spread_statistics_per_pair(_history(spark, tables_dir))


def trend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose trend differs from the previous row of the pair."""
    return reports.trend_changes(_history(spark, tables_dir))


def collection_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, pairs and id range per stored collection."""
    return reports.collection_sizes(_history(spark, tables_dir))


def first_sighting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from source time to collection, per pair."""
    return reports.first_sighting_lag(_history(spark, tables_dir))


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rows that break the store's guarantees."""
    return reports.history_integrity_check(_history(spark, tables_dir))


def approx_bid_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile bid per pair."""
    return reports.approx_bid_quantiles(_history(spark, tables_dir))


def approx_distinct_pairs_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct pairs per source month."""
    return reports.approx_distinct_pairs_per_month(_history(spark, tables_dir))


def history_sql(spark: SparkSession, tables_dir: str, sql: str = ANALYST_SQL) -> DataFrame:
    """An analyst's SQL over the stored history, registered as view ``quote_history``."""
    _history(spark, tables_dir).createOrReplaceTempView("quote_history")
    return spark.sql(sql)


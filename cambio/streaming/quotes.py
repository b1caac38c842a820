"""Cleaning raw quote records as they stream in.

One ``foreachBatch`` job keeps a ledger: every distinct record once, with the outcome of
cleaning (kept, ``duplicate``, ``bad_bid`` or ``bad_ask``) decided exactly as the batch
cleaning decides it, even when a collection is split across micro-batches. The first
record of a key wins because records arrive in ``seq`` order: a key already in the ledger
makes a later record a duplicate. The same job keeps a latest-quote snapshot current.

Running trend counts, per-collection stage counts and the latest quotes are read from
the ledger and the snapshot at any time. No watermark is used, so a collection that
lands late is counted in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambio.operators.clean import DEDUP_KEY, with_spread, with_trend
from cambio.plans.reports import latest_rows
from cambio.streaming.state import read_all, read_before, write_batch

LEDGER = "ledger"
LATEST = "latest"
LEDGER_SCHEMA = (
    "seq bigint, pair string, name string, bid double, ask double, pct_change double, "
    "source_ts timestamp_ntz, collected_at timestamp_ntz, spread double, trend string, "
    "reason string"
)
LATEST_COLUMNS = ["seq", "pair", "name", "bid", "pct_change", "trend", "collected_at"]


def _null_safe_key_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in DEDUP_KEY]).distinct().withColumn("_seen", F.lit(True))
    cond = None
    for k in DEDUP_KEY:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)


def tag_batch(batch: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Ledger rows of one micro-batch, given the ledger of all earlier batches."""
    rows = batch.dropDuplicates(["seq"])
    if prior is not None:
        # Only the collections present in this batch can hold a prior key or copy. They
        # are few, so they become a literal filter the Parquet scan can push down.
        found = batch.groupBy("collected_at").agg(F.min("seq").alias("first"), F.max("seq").alias("last")).collect()
        here = [r["collected_at"] for r in found]
        at = F.col("collected_at")
        keep = at.isin([t for t in here if t is not None]) if any(t is not None for t in here) else F.lit(False)
        if None in here:
            keep = keep | at.isNull()
        prior = prior.where(keep)
        # Records arrive in about the order of their seq, so few files of the ledger can hold a copy.
        first = min((r["first"] for r in found if r["first"] is not None), default=None)
        last = max((r["last"] for r in found if r["last"] is not None), default=None)
        copies = prior.where(F.col("seq").between(F.lit(first), F.lit(last))).select("seq")
        rows = rows.join(copies, "seq", "left_anti")
    w = Window.partitionBy(*DEDUP_KEY).orderBy("seq")
    rows = rows.withColumn("_later", F.row_number().over(w) > 1)
    if prior is not None:
        rows = _null_safe_key_join(rows, prior, "left").withColumn("_seen", F.coalesce("_seen", F.lit(False)))
    else:
        rows = rows.withColumn("_seen", F.lit(False))
    b, a = F.col("bid"), F.col("ask")
    reason = (
        F.when(F.col("_later") | F.col("_seen"), F.lit("duplicate"))
        .when(b.isNull() | F.isnan(b) | (b <= 0), F.lit("bad_bid"))
        .when(a.isNull() | F.isnan(a) | (a <= 0), F.lit("bad_ask"))
    )
    tagged = with_trend(with_spread(rows.withColumn("reason", reason)))
    return tagged.select(*[c.split(" ")[0] for c in LEDGER_SCHEMA.split(", ")])


def _apply(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    prior = read_before(spark, root, LEDGER, batch_id, LEDGER_SCHEMA)
    write_batch(tag_batch(batch, prior), root, LEDGER, batch_id)
    kept = read_all(spark, root, LEDGER, LEDGER_SCHEMA).where(
        (F.col("batch") == F.lit(batch_id)) & F.col("reason").isNull()
    ).select(*LATEST_COLUMNS)
    previous = _snapshot(spark, root, before=batch_id)
    cands = kept if previous is None else previous.unionByName(kept)
    write_batch(latest_rows(cands).select(*LATEST_COLUMNS), root, LATEST, batch_id)


def start_clean_stream(records: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the cleaning job on a stream of raw quote records."""
    writer = (
        records.writeStream.foreachBatch(lambda df, bid: _apply(df, bid, root))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ledger(spark, root: str) -> DataFrame:
    return read_all(spark, root, LEDGER, LEDGER_SCHEMA).drop("batch")


def trend_counts(spark, root: str) -> DataFrame:
    """Cleaned quotes per trend label so far."""
    return ledger(spark, root).where(F.col("reason").isNull()).groupBy("trend").agg(
        F.count(F.lit(1)).alias("n_quotes")
    )


def stage_counts(spark, root: str) -> DataFrame:
    """Per collection so far: distinct records, duplicates removed, valid records."""
    return ledger(spark, root).groupBy("collected_at").agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("reason") == F.lit("duplicate")).alias("duplicates"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
    )


def _snapshot(spark, root: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot written by a batch before ``before`` (any batch if None)."""
    snaps = read_all(spark, root, LATEST)
    if snaps is None:
        return None
    # The names of the folders tell the batches, so that no older snapshot is read.
    batches = {int(file.split("/batch=")[-1].split("/")[0]) for file in snaps.inputFiles()}
    last = max((b for b in batches if before is None or b < before), default=None)
    if last is None:
        return None
    return snaps.where(F.col("batch") == F.lit(last)).select(*LATEST_COLUMNS)


def latest_quotes(spark, root: str) -> DataFrame:
    """The current latest-quote snapshot: each pair's latest collection, ties kept."""
    return _snapshot(spark, root)

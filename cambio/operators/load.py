"""Insert-if-absent loading of cleaned quotes into the history table.

A stored row is never updated. Rows are matched on (pair, source_ts) with plain equality,
so a null source time never matches and such rows are stored on every load. Loading many
collections at once gives the same rows as loading them one after another: within a
collection the first record of a key wins (see :mod:`cambio.operators.clean`), a
collection with a row that breaks a storage rule stores nothing, and across collections
the earliest one holding a key wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.functions.quotes import month_start
from cambio.schemas import STORED_COLUMNS


def collection_order_default() -> Column:
    """Collections in collection-time order, the null collection last."""
    return F.col("collected_at").asc_nulls_last()


def first_collection_per_key(
    df: DataFrame, order: Column | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """For every pair and non-null source time keep the row of the first collection.

    ``order`` ranks collections (default: collection time, null last). Rows with a null
    source time are all kept. Within a collection a key is already unique, so groups hold
    one row per collection that saw the key. Keys in ``stored`` (see :func:`stored_keys`) are
    dropped while the rows are still dealt by key, so that both steps need one shuffle.
    """
    order = collection_order_default() if order is None else order
    keyed = df.where(F.col("source_ts").isNotNull())
    w = Window.partitionBy("pair", "source_ts").orderBy(order)
    first = keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    if stored is not None:
        first = drop_stored(first, stored)
    return first.unionByName(df.where(F.col("source_ts").isNull()))


def stored_keys(stored: DataFrame, months: list | None = None) -> DataFrame:
    """Non-null (pair, source_ts) keys of the history, optionally of some months only.

    Restricting to the months present in the batch turns into a partition filter on the
    month-partitioned table, so a load reads only the key columns of those months. Rows
    stored without a month are always read too: a month is derived from the source time
    by every load, but a table filled by other writers may lack it.
    """
    keys = stored.where(F.col("source_ts").isNotNull())
    if months is not None:
        m = F.col("source_month")
        keys = keys.where(m.isin(months) | m.isNull())
    return keys.select(F.col("pair").alias("_k_pair"), F.col("source_ts").alias("_k_ts"))


def drop_stored(batch: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose (pair, source_ts) is not among ``keys``; null never matches."""
    cond = (batch["pair"] == keys["_k_pair"]) & (batch["source_ts"] == keys["_k_ts"])
    return batch.join(keys, cond, "left_anti")


def batch_months(batch: DataFrame) -> list:
    """The distinct source months of a batch: a short list of partition values."""
    rows = batch.select(month_start("source_ts").alias("m")).distinct().collect()
    return [r["m"] for r in rows if r["m"] is not None]


def drop_failed_collections(conformed: DataFrame, failed: DataFrame) -> DataFrame:
    """Rows of collections not listed in ``failed`` (a null collection matches null)."""
    f = failed.select(F.col("collected_at").alias("_f_at")).distinct()
    return conformed.join(f, conformed["collected_at"].eqNullSafe(f["_f_at"]), "left_anti")


@dataclass
class LoadPlan:
    """The rows a load would append, and the collections it must refuse."""

    new_rows: DataFrame  # stored columns without id, plus the collection order columns
    failed: DataFrame  # collected_at, bad_rows, reasons


def plan_new_rows(
    conformed: DataFrame,
    failed: DataFrame,
    stored: DataFrame,
    order: Column | None = None,
    prune_months: bool = True,
) -> DataFrame:
    """Conformed, cleaned rows a load appends: the core of every load entry point.

    Drops the failed collections, keeps the first collection per key, then drops keys
    already stored. ``conformed`` should be written once (``cambio.session.materialize``) by
    the caller when ``prune_months`` is on, because the month list is computed from it.
    """
    # Rows are sorted by key before they are shuffled by it. Dealt out evenly, a task sorts fewer of
    # them than a split of files holds, and no more of a large collection than of others.
    ok = drop_failed_collections(conformed, failed).repartition("collected_at", "pair", "source_ts")
    months = batch_months(conformed) if prune_months else None
    return first_collection_per_key(ok, order, stored_keys(stored, months))


def stored_projection(df: DataFrame) -> DataFrame:
    """History columns without id, in table order."""
    return df.select(*STORED_COLUMNS)

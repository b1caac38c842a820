"""Load entry points: raw records or landed payloads into the history table.

A load is one plan from input to a single append:

1. clean (first record per key and collection, positive prices, spread, trend);
2. conform to the stored types and flag rows that break a storage rule;
3. write that result once to the shared folder, so the month list, the failure list and
   the rows to append all come from one materialised input, and write the failure list too;
4. drop failed collections, keep the first collection per key, drop stored keys, reading
   only the key columns of the months the batch touches;
5. number the new rows above the stored ids and append them by source month.

A collection with a rejected payload or a row that breaks a storage rule stores nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cambio.operators.clean import clean_quotes, tag_cleaning
from cambio.operators.conform import collection_failures, conform_to_history
from cambio.operators.load import collection_order_default, plan_new_rows
from cambio.operators.normalize import extract_quotes, invalid_payloads, record_order, unnamed_payloads
from cambio.schemas import STORED_COLUMNS
from cambio import session
from cambio.sources.history import HistoryTable, Prepared, assign_ids


log = logging.getLogger(__name__)

@dataclass
class BackfillPlan:
    """What a load of a batch would do, before anything is written."""

    conformed: DataFrame  # cleaned, conformed rows with their violation
    failed: DataFrame  # collected_at, bad_rows, reasons
    new_rows: DataFrame  # rows to append, stored columns without id


@dataclass
class LoadResult:
    """Outcome of one load: how many rows were appended and above which id."""

    table: HistoryTable
    base_id: int
    inserted: int
    failed: DataFrame
    stages: DataFrame | None = None  # per-collection stage counts, when asked for
    conformed: DataFrame | None = None  # all cleaned rows in stored types, with their violation

    @property
    def last_id(self) -> int:
        """The greatest id of the table after this load."""
        return self.base_id + self.inserted

    def new_rows(self) -> DataFrame:
        """The rows this load appended, read back from the table."""
        return self.table.read().where(F.col("id") > F.lit(self.base_id))


def _failed_with_payloads(failed: DataFrame, rejected: DataFrame | None) -> DataFrame:
    if rejected is None:
        return failed
    from_payloads = rejected.groupBy("collected_at").agg(
        F.count(F.lit(1)).alias("bad_rows"),
        F.array_sort(F.collect_set(F.concat(F.lit("payload_"), F.col("reason")))).alias("reasons"),
    )
    return failed.unionByName(from_payloads)


def plan_backfill(
    records: DataFrame,
    stored: DataFrame,
    order_by: Sequence[str | Column] = ("seq",),
    collection_order: Column | None = None,
    rejected: DataFrame | None = None,
    materialize: bool = True,
    keep: tuple[str, ...] = (),
    earlier: LoadResult | None = None,
) -> BackfillPlan:
    """Plan the load of ``records`` (quote records, possibly many collections).

    ``order_by`` orders records within a collection (first wins); ``collection_order``
    orders collections (default: collection time, null last); ``rejected`` lists rejected
    payloads whose collections must fail as a whole. ``keep`` names extra record columns
    carried to the new rows, such as the one ``collection_order`` reads. ``earlier`` is a load
    of the same records, whose cleaned rows and failed collections are used again.
    """
    if earlier is not None:
        conformed, failed = earlier.conformed, earlier.failed
    else:
        clean = clean_quotes(records, order_by)
        conformed = conform_to_history(clean, keep=keep)
        if materialize:
            conformed = session.materialize(conformed, "conformed")
        failed = _failed_with_payloads(collection_failures(conformed), rejected)
        if materialize:
            # Spark knows the size of a written table, so it broadcasts a short list instead of
            # shuffling all rows by their collection.
            failed = session.materialize(failed, "failed-collections")
    new_rows = plan_new_rows(conformed, failed, stored, collection_order, prune_months=materialize)
    return BackfillPlan(conformed, failed, new_rows.select(*keep, *STORED_COLUMNS))


def append_new_rows(
    table: HistoryTable, new_rows: DataFrame, collection_order: Column | None = None, known_id: int = 0
) -> tuple[int, int]:
    """Number ``new_rows`` above the stored ids in collection order and append them.

    Returns (base id, rows appended). The numbered rows are materialised before the
    append, so the plan that read the table is never re-run against the grown table.
    They are counted as they are written. ``known_id`` is an id that the table is known to have.
    """
    order = collection_order_default() if collection_order is None else collection_order
    base = table.max_id(known_id)
    numbered = assign_ids(new_rows, base, [order, F.col("pair").asc(), F.col("source_ts").asc()])
    appended = Observation()
    table.append(numbered.observe(appended, F.count(F.lit(1)).alias("rows")))
    return base, appended.get["rows"]


def load_records(
    table: HistoryTable,
    records: DataFrame,
    order_by: Sequence[str | Column] = ("seq",),
    collection_order: Column | None = None,
    rejected: DataFrame | None = None,
    with_stages: bool = False,
    collections: DataFrame | None = None,
    earlier: LoadResult | None = None,
) -> LoadResult:
    """Load quote records into the history table; the backfill entry point.

    With ``with_stages`` the per-collection stage counts are written to the work folder
    before the append (they read the plan, which must not see the grown table) and
    logged as totals. ``collections`` lists collections that get counts even without records.
    To load the same records into the table again, give the ``earlier`` load: they aren't cleaned anew.
    """
    table.ensure()
    plan = plan_backfill(records, table.read(), order_by, collection_order, rejected, earlier=earlier)
    stages = None
    if with_stages:
        stages = session.materialize(stage_counts(records, plan, order_by, collections), "stage-counts")
        totals = stages.agg(*[F.sum(c).alias(c) for c in ("extracted", "duplicates", "valid", "inserted")]).first()
        log.info("load of %s: %s", table.path, totals.asDict() if totals else {})
    known_id = earlier.last_id if earlier is not None else 0
    base, inserted = append_new_rows(table, plan.new_rows, collection_order, known_id)
    return LoadResult(table, base, inserted, plan.failed, stages, plan.conformed)


def load_payloads(
    table: HistoryTable,
    rate_payloads: DataFrame,
    market_payloads: DataFrame,
    instruments: DataFrame,
    pair_names: DataFrame,
    collection_order: Column | None = None,
) -> LoadResult:
    """The load entry point: landed payloads to new history rows.

    Payloads are validated, mapped to quote records (fiat before market within a
    collection), and loaded with a collection failing as a whole on any rejected payload.
    """
    # The rejections and the extracted records are written to the work folder, and cleaning,
    # failures and stage counts all read them from there.
    rejected = session.materialize(
        invalid_payloads(rate_payloads, market_payloads, instruments), "rejected-payloads"
    )
    records = session.materialize(
        extract_quotes(rate_payloads, market_payloads, instruments, pair_names), "extracted"
    )
    rejected = rejected.unionByName(unnamed_payloads(records))
    collections = rate_payloads.select("collected_at").unionByName(market_payloads.select("collected_at"))
    return load_records(
        table, records, record_order(), collection_order, rejected, with_stages=True, collections=collections
    )


def stage_counts(
    records: DataFrame,
    plan: BackfillPlan,
    order_by: Sequence[str | Column] = ("seq",),
    collections: DataFrame | None = None,
) -> DataFrame:
    """Per collection: extracted, duplicates removed, valid and inserted rows, and failed.

    Collections of ``collections`` without any record have zeros. Two small per-collection aggregates joined on the collection time (null matches null).
    """
    tagged = tag_cleaning(records, order_by)
    per = tagged.groupBy("collected_at").agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("reason") == F.lit("duplicate")).alias("duplicates"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
    )
    if collections is not None:
        every = collections.select(F.col("collected_at").alias("_every")).distinct()
        counts = ("extracted", "duplicates", "valid")
        per = every.join(per, every["_every"].eqNullSafe(per["collected_at"]), "left").select(
            F.col("_every").alias("collected_at"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]
        )
    ins = plan.new_rows.groupBy(F.col("collected_at").alias("_i_at")).agg(
        F.count(F.lit(1)).alias("_inserted")
    )
    bad = plan.failed.select(F.col("collected_at").alias("_f_at")).distinct()
    return (
        per.join(ins, per["collected_at"].eqNullSafe(ins["_i_at"]), "left")
        .join(bad, per["collected_at"].eqNullSafe(bad["_f_at"]), "left")
        .select(
            "collected_at",
            "extracted",
            "duplicates",
            "valid",
            F.coalesce(F.col("_inserted"), F.lit(0)).cast("long").alias("inserted"),
            F.col("_f_at").isNotNull().alias("failed"),
        )
    )


def backfill_in_collection_order(
    table: HistoryTable, records: DataFrame, order_by: Sequence[str | Column] = ("seq",)
) -> list[LoadResult]:
    """Load collection after collection, in collection-time order (null last).

    Each collection is appended before the next one starts, which is how a scheduled job fills
    the table, so a run that is cut short leaves the first collections. A collection adds
    the keys that neither the table nor an earlier collection has. One plan finds them for all
    collections and writes each one's rows to files of their own, so that an append only has to
    move files and its cost doesn't depend on the size of the table.
    """
    table.ensure()
    plan = plan_backfill(records, table.read(), order_by)
    order = collection_order_default()
    collections = [r[0] for r in plan.conformed.select("collected_at").distinct().orderBy(order).collect()]
    base = table.max_id()
    numbered = assign_ids(plan.new_rows, base, [order, F.col("pair").asc(), F.col("source_ts").asc()])
    results = []
    with table.prepared(numbered, "collected_at") as prepared:
        for at in collections:
            new = prepared.get(at, Prepared())
            table.publish(new)
            results.append(LoadResult(table, base, new.rows, plan.failed))
            base += new.rows
    return results

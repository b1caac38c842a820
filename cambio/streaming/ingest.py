"""Incremental load: landed payloads read as a stream are appended to the history.

Payloads land in the order of their ids, those of a collection together. The collection that
landed last may still be landing, so each micro-batch holds its payloads back for the next
one. All others are whole and are applied in landing order, the order of their smallest
payload id, exactly as that many one-collection loads would: a collection with a rejected payload or a row breaking
a storage rule stores nothing, and a key goes to the first collection that lands with
it unless it is already stored. Stored keys are the only state; there is no age limit.

Exactly once: a batch first stages its numbered rows under its batch id, then appends
them only if the table's greatest id is still below the staged ones. A re-run after a
failure either finds the rows appended and skips, or appends the staged rows. Payloads that
are held back are written under the batch id too, so a restart loses none. When nothing more
will land, :func:`finish_ingest` applies the last collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambio.operators.normalize import FX, MARKET, extract_quotes, invalid_payloads, record_order, unnamed_payloads
from cambio.plans.loading import plan_backfill
from cambio.sources.history import HistoryTable, assign_ids
from cambio.session import materialize, path_exists
from cambio.streaming.state import batch_path, read_all, write_batch

STAGED, HELD, FINISHED = "staged", "held", "finished"
LANDING = "_landing"


def _whole_collections(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The payloads of collections that have landed whole, from this batch and the one before."""
    spark = batch.sparkSession
    before = batch_path(root, HELD, batch_id - 1)
    if path_exists(spark, before) and not path_exists(spark, f"{batch_path(root, FINISHED, batch_id - 1)}/_SUCCESS"):
        batch = spark.read.schema(batch.schema).parquet(before).unionByName(batch)
    last = batch.agg(F.max_by(F.col("collected_at").cast("string"), "payload_id")).first()[0]
    landing = F.col("collected_at").eqNullSafe(F.lit(last).cast("timestamp_ntz"))
    write_batch(batch.where(landing), root, HELD, batch_id)
    return batch.where(~landing)


def _stage(payloads: DataFrame, staged: str, table: HistoryTable, instruments: DataFrame, pair_names: DataFrame) -> None:
    """Write the numbered rows that whole collections add to the table."""
    rates = payloads.where(F.col("source") == F.lit(FX))
    market = payloads.where(F.col("source") == F.lit(MARKET))
    rejected = invalid_payloads(rates, market, instruments)
    landing = payloads.groupBy("collected_at").agg(F.min("payload_id").alias(LANDING))
    quotes = materialize(extract_quotes(rates, market, instruments, pair_names), "extracted")
    rejected = rejected.unionByName(unnamed_payloads(quotes))
    records = quotes.join(landing, "collected_at")
    order = F.col(LANDING).asc()
    plan = plan_backfill(records, table.read(), record_order(), order, rejected, keep=(LANDING,))
    numbered = assign_ids(
        plan.new_rows, table.max_id(), [order, F.col("pair").asc(), F.col("source_ts").asc()]
    ).drop(LANDING)
    numbered.write.mode("overwrite").parquet(staged)


def _append_staged(staged: str, table: HistoryTable) -> None:
    """Append the staged rows that the table doesn't have yet.

    An append that was cut short may have left some of them. Ids only grow, so only stored
    rows from the smallest staged id on are looked at.
    """
    rows = table.spark.read.parquet(staged)
    first = rows.agg(F.min("id")).first()[0]
    if first is None:
        return
    stored = table.read().where(F.col("id") >= F.lit(first)).select("id")
    missing = materialize(rows.join(stored, "id", "left_anti"), "missing")
    if not missing.isEmpty():
        table.append(missing)


def _apply(batch: DataFrame, batch_id: int, table: HistoryTable, root: str,
           instruments: DataFrame, pair_names: DataFrame) -> None:
    staged = batch_path(root, STAGED, batch_id)
    if not path_exists(batch.sparkSession, f"{staged}/_SUCCESS"):
        _stage(_whole_collections(batch, batch_id, root), staged, table, instruments, pair_names)
    _append_staged(staged, table)


def finish_ingest(table: HistoryTable, instruments: DataFrame, pair_names: DataFrame, root: str) -> None:
    """Apply the collection that the stream still holds back, once nothing more of it will land.

    Call it while the stream is stopped. Repeating it adds nothing, and a stream started
    again afterwards goes on with what lands from then on.
    """
    held = read_all(table.spark, root, HELD)
    last = None if held is None else held.agg(F.max("batch")).first()[0]
    if last is None:
        return
    staged = batch_path(root, FINISHED, last)
    if not path_exists(table.spark, f"{staged}/_SUCCESS"):
        _stage(held.where(F.col("batch") == last).drop("batch"), staged, table, instruments, pair_names)
    _append_staged(staged, table)


def start_ingest_stream(
    payloads: DataFrame,
    table: HistoryTable,
    instruments: DataFrame,
    pair_names: DataFrame,
    root: str,
    checkpoint: str,
) -> StreamingQuery:
    """Start appending a stream of landed payloads (both sources) to ``table``.

    Processes everything available, then stops; run it again to pick up new landings.
    """
    table.ensure()
    return (
        payloads.writeStream.foreachBatch(
            lambda df, bid: _apply(df, bid, table, root, instruments, pair_names)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

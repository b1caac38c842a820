"""Micro-batches of quote records, cleaned one after another."""

from __future__ import annotations

import datetime as dt

from cambio.schemas import QUOTE_RECORDS
from cambio.session import fresh_dir
from cambio.streaming import quotes
from cambio.streaming.state import write_batch

T = [dt.datetime(2024, 1, i) for i in range(1, 5)]


def records(spark, rows):
    """Made-up records from (seq, pair, source_ts, collected_at, bid)."""
    names = QUOTE_RECORDS.fieldNames()
    made = [dict(zip(("seq", "pair", "source_ts", "collected_at", "bid"), r)) | {"ask": 2.0} for r in rows]
    return spark.createDataFrame([tuple(r.get(x) for x in names) for r in made], QUOTE_RECORDS)


def relations(df, column):
    """How many tables with the column the plan reads."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(column in leaves.apply(i).toString() for i in range(leaves.size()))


def test_batch_is_tagged_against_earlier_ones(spark):
    """Copies vanish, and known keys are duplicates, also those with missing parts and out of order."""
    prior = quotes.tag_batch(records(spark, [
        (1, "A", T[0], T[1], 1.0), (5, None, None, None, 1.0), (9, "B", None, T[1], 0.0), (12, "C", T[0], T[1], 1.0),
    ]), None)
    batch = records(spark, [
        (5, None, None, None, 1.0), (12, "C", T[0], T[1], 1.0), (6, None, None, None, 1.0), (7, "A", T[0], T[1], 1.0),
        (8, "A", T[0], T[2], 1.0), (8, "A", T[0], T[2], 1.0), (10, "B", None, T[1], 1.0), (11, "b", None, T[1], None),
        (13, "A", T[0], T[2], 1.0), (4, "A", T[0], None, 1.0),
    ])
    got = {r["seq"]: r["reason"] for r in quotes.tag_batch(batch, prior).collect()}
    assert got == {6: "duplicate", 7: "duplicate", 8: None, 10: "duplicate", 11: "bad_bid", 13: "duplicate", 4: None}
    assert quotes.tag_batch(batch.limit(0), prior).count() == 0


def test_batch_is_read_once_for_its_ledger_rows(spark):
    path = fresh_dir(spark, "records")
    records(spark, [(1, "A", T[0], T[1], 1.0)]).write.parquet(path)
    batch = spark.read.parquet(path)
    prior = quotes.tag_batch(records(spark, [(2, "A", T[0], T[1], 1.0)]), None)
    assert relations(quotes.tag_batch(batch, prior).select("seq", "reason"), "parquet") == 1


def test_newest_snapshot_before_a_batch(spark):
    root = fresh_dir(spark, "snapshots")
    assert quotes._snapshot(spark, root) is None
    row = quotes.tag_batch(records(spark, [(1, "A", T[0], T[1], 1.0)]), None).select(*quotes.LATEST_COLUMNS)
    for batch in (2, 10):
        write_batch(row.selectExpr(f"{batch}L as seq", *quotes.LATEST_COLUMNS[1:]), root, quotes.LATEST, batch)
    found = [quotes._snapshot(spark, root, x) for x in (None, 11, 10, 2)]
    assert [x and x.first()["seq"] for x in found] == [10, 10, 2, None]

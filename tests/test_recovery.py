"""Audits, salvaged collections, alerts and lookups, against what the loads themselves store."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cambio import jobs
from cambio.plans import loading, recovery
from cambio.schemas import STORED_COLUMNS
from cambio.session import fresh_dir
from cambio.sources.history import HistoryTable, write_partitioned_history
from cambio.sources.tables import read_table
from tests.conftest import data_dir

TABLES = ["odd", "sf0.001"]
PAYLOAD_TABLES = ("rate_payloads", "market_payloads", "instruments", "pair_names")


def replay(spark, folder):
    """A history loaded from the landed payloads alone."""
    table = HistoryTable(spark, fresh_dir(spark, "replay"))
    loading.load_payloads(table, *(read_table(spark, folder, x) for x in PAYLOAD_TABLES))
    return table.read()


@pytest.mark.parametrize("tables", TABLES)
def test_audit_lists_every_difference(spark, tables):
    d = data_dir(tables)
    replayed = {(r["pair"], r["source_ts"]): r["bid"] for r in replay(spark, d).collect()}
    want, matched = Counter(), set()
    for r in read_table(spark, d, "quote_history").collect():
        key = (r["pair"], r["source_ts"])
        if r["source_ts"] is None or key not in replayed:
            want["unexplained", *key, r["id"], r["bid"], None] += 1
            continue
        matched.add(key)
        if r["bid"] != replayed[key]:
            want["changed", *key, r["id"], r["bid"], replayed[key]] += 1
    want.update(("missing", *key, None, None, bid) for key, bid in replayed.items() if key not in matched)
    assert Counter(tuple(r) for r in jobs.history_replay_audit(spark, d).collect()) == want


def test_audit_of_a_replayed_history(spark):
    stored = replay(spark, data_dir("sf0.001")).persist()
    assert stored.count() > 3 and recovery.replay_differences(stored, stored).isEmpty()
    first = stored.agg(F.min("id")).first()[0]
    changed = stored.withColumn("bid", F.when(F.col("id") == first, None).otherwise(F.col("bid")))
    found = recovery.replay_differences(changed.where(F.col("id") != first + 1), stored)
    assert sorted(r["status"] for r in found.collect()) == ["changed", "missing"]
    assert [r["status"] for r in recovery.replay_differences(stored, stored.where(F.col("id") != first)).collect()] == ["unexplained"]


@pytest.mark.parametrize("tables", TABLES)
def test_failed_collections_are_recovered_quarantined_or_already_stored(spark, tables):
    d = data_dir(tables)
    table = jobs._target(spark, d)
    load = loading.load_records(table, read_table(spark, d, "quote_records"))
    before = Counter((r["pair"], r["source_ts"]) for r in table.read().collect() if r["source_ts"] is not None)
    failed = {r["collected_at"] for r in load.failed.collect()}
    rows = [r for r in load.conformed.collect() if r["collected_at"] in failed]
    best, timeless = {}, 0
    for r in rows:
        if r["violation"] is None and r["source_ts"] is None:
            timeless += 1
        elif r["violation"] is None and (r["pair"], r["source_ts"]) not in before:
            key, at = (r["pair"], r["source_ts"]), (r["collected_at"] is None, r["collected_at"])
            if key not in best or at < best[key]:
                best[key] = at
    salvage = recovery.salvage_failed_collections(table, load)
    stored = salvage.recovered.new_rows().collect()
    assert failed and rows
    assert {(r["pair"], r["source_ts"]): (r["collected_at"] is None, r["collected_at"]) for r in stored if r["source_ts"]} == best
    assert len(stored) == len(best) + timeless and len({r["id"] for r in stored}) == len(stored)
    assert salvage.quarantined.count() == sum(r["violation"] is not None for r in rows)
    assert recovery.salvage_failed_collections(table, load).recovered.inserted == timeless


@pytest.mark.parametrize("tables", TABLES)
def test_alerts_on_new_quotes_only(spark, tables):
    d = data_dir(tables)
    moves = defaultdict(list)
    for r in jobs.backfill_history(spark, d).collect():
        if r["pct_change"] is not None and abs(r["pct_change"]) > 3:
            moves[r["pair"], r["collected_at"]].append(r["pct_change"])
    want = {(*key, len(x), max(x, key=lambda c: (abs(c), c))) for key, x in moves.items()}
    assert want and {tuple(r) for r in jobs.price_move_alerts(spark, d).collect()} == want
    table = jobs._target(spark, d)
    loading.load_records(table, read_table(spark, d, "quote_records"))
    again = loading.load_records(table, read_table(spark, d, "quote_records")).new_rows()
    assert recovery.price_move_alerts(again.where(F.col("source_ts").isNotNull())).isEmpty()


def test_stage_counts_have_every_collection(spark):
    d = data_dir("sf0.001")
    landed = {r[0] for x in PAYLOAD_TABLES[:2] for r in read_table(spark, d, x).select("collected_at").collect()}
    counts = jobs.payload_load_stage_counts(spark, d).collect()
    assert sorted(r["collected_at"] for r in counts) == sorted(landed)
    assert all(r["failed"] for r in counts if r["extracted"] == 0)


def test_lookup_of_pairs(spark):
    d = data_dir("odd")
    history = read_table(spark, d, "quote_history")
    pairs = [r[0] for r in history.select("pair").distinct().limit(12).collect()]
    table = write_partitioned_history(history, fresh_dir(spark, "history"))
    for wanted in ([], pairs[:1], [*pairs, pairs[0], "never stored"], [pairs[0].lower()]):
        want = sorted(r["id"] for r in history.collect() if r["pair"] in wanted)
        assert sorted(r["id"] for r in table.of_pairs(wanted).collect()) == want
    assert jobs.pair_history_lookup(spark, d).columns == ["id", *STORED_COLUMNS]


def test_lookup_skips_row_groups_by_their_filter(spark):
    """Rows are read for a stored pair, and none for one that would only fit between stored ones."""
    history = read_table(spark, data_dir("sf0.001"), "quote_history")
    table = write_partitioned_history(history, fresh_dir(spark, "history"))
    pair = sorted(r[0] for r in history.select("pair").distinct().collect())[5]

    def rows_read(wanted):
        found = table.of_pairs([wanted])
        found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return scan.metrics().apply("numOutputRows").value()

    assert rows_read(pair) > 0 and rows_read(f"{pair}~") == 0

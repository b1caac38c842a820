"""Loads, ids, snapshots, approximate reports and the rounding and storage rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import pathlib
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

import cambio
from cambio import jobs
from cambio.operators.clean import clean_quotes
from cambio.operators.conform import conform_to_history
from cambio.operators.load import first_collection_per_key, stored_keys
from cambio.operators.normalize import extract_quotes, invalid_payloads
from cambio.plans import loading
from cambio.plans.snapshot import LatestSnapshot
from cambio.schemas import HISTORY, QUOTE_RECORDS
from cambio.session import fresh_dir
from cambio.sources.history import HistoryTable, SchemaMismatch, write_partitioned_history
from cambio.sources.tables import read_table
from tests.compare import diff
from tests.conftest import data_dir

SQL_DIR = pathlib.Path(cambio.__file__).parent


def stored_copy(spark, d):
    return write_partitioned_history(read_table(spark, d, "quote_history"), fresh_dir(spark, "t"))


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_reload_adds_only_rows_without_source_time(spark, tables):
    d = data_dir(tables)
    backfill = jobs.backfill_history(spark, d)
    got = dict(tuple(r) for r in jobs.reload_same_batch(spark, d).collect())
    assert got[1] == backfill.count()
    assert got[2] == backfill.where(F.col("source_ts").isNull()).count()


def test_second_load_uses_the_cleaned_rows_of_the_first(spark):
    records = many_collections(spark, 6)
    table, other = (HistoryTable(spark, fresh_dir(spark, "twice")) for _ in range(2))
    first = loading.load_records(table, records)
    again = loading.load_records(table, records.limit(0), earlier=first)
    loading.load_records(other, records)
    anew = loading.load_records(other, records)
    assert (again.base_id, again.inserted) == (anew.base_id, anew.inserted) == (first.last_id, 5)
    assert not diff([tuple(r) for r in again.new_rows().collect()], [tuple(r) for r in anew.new_rows().collect()])


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_surrogate_ids(spark, tables):
    (new_rows, distinct_ids, above, ordered), = [tuple(r) for r in jobs.surrogate_ids(spark, data_dir(tables)).collect()]
    assert new_rows > 0 and distinct_ids == new_rows and above and ordered


def many_collections(spark, collections):
    """Made-up records: in each collection a new key, an old one and one without source time; one has a broken row."""
    start = dt.datetime(2024, 1, 1)
    rows, at = [], [None, *(start + dt.timedelta(hours=7 * i, microseconds=i) for i in range(1, collections))]
    for i, x in enumerate(at):
        for pair, ts in ((f"P{i % 5}", start + dt.timedelta(days=i)), ("OLD", start), ("NONE", None), ("L" * 30 if i == 2 else "X", start)):
            rows.append((len(rows), pair, "made up", 1.0 + i, 2.0 + i, 2.0, 1.0, 0.0, 0.0, ts, x))
    return spark.createDataFrame(rows, "seq long, pair string, name string, bid double, ask double, high double, low double, "
                                 "abs_change double, pct_change double, source_ts timestamp_ntz, collected_at timestamp_ntz")


def test_collections_are_appended_in_turn_by_one_plan(spark):
    class Watched(HistoryTable):
        def publish(self, prepared):
            super().publish(prepared)
            if len(steps) < 5:
                steps.append({r[0] for r in self.read().select("collected_at").distinct().collect()})

    jobs_run = []
    for collections in (6, 40):
        steps = [None] * 5 if collections == 40 else []
        records = many_collections(spark, collections)
        table = Watched(spark, fresh_dir(spark, "in turn")).ensure()
        spark.sparkContext.setJobGroup(f"load {collections}", "a load in collection order")
        results = loading.backfill_in_collection_order(table, records)
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"load {collections}")))
        spark.sparkContext.setJobGroup("other", "")
        if collections == 6:
            assert [len(x) for x in steps] == [1, 1, 2, 3, 4] and None not in steps[-1]  # the second has a broken row
        at_once = HistoryTable(spark, fresh_dir(spark, "at-once"))
        loading.load_records(at_once, records)
        columns = [x for x in HISTORY.names if x != "id"]
        got, want = table.read(), at_once.read()
        assert not diff([tuple(r) for r in got.select(columns).collect()], [tuple(r) for r in want.select(columns).collect()])
        assert len(results) == collections and sum(x.inserted for x in results) == got.count()
        ids = [r[0] for r in got.orderBy(F.col("collected_at").asc_nulls_last(), "id").select("id").collect()]
        assert ids == list(range(1, len(ids) + 1))
        assert not [x for x in os.listdir(table.path) if x.startswith("_prepared")]
    assert jobs_run[1] < jobs_run[0] + 10  # not some for each collection


def test_first_collection_of_quotes_that_are_not_stored(spark):
    """Made-up rows: a stored quote, copies, a missing pair, and several without a source time."""
    t = [dt.datetime(2024, 1, i) for i in range(1, 5)]
    rows = [("A", t[0], t[1]), ("A", t[0], t[2]), ("B", t[0], None), ("B", t[0], t[3]), ("b", t[0], t[3]), ("C", None, t[1]),
            ("C", None, t[1]), ("C", None, None), (None, t[0], t[2]), (None, t[0], t[1])]
    batch = spark.createDataFrame(rows, "pair string, source_ts timestamp_ntz, collected_at timestamp_ntz")
    stored = batch.where("pair = 'A' or pair is null or source_ts is null")
    kept = [("B", t[0], t[3]), ("b", t[0], t[3]), ("C", None, t[1]), ("C", None, t[1]), ("C", None, None), (None, t[0], t[1])]
    got = first_collection_per_key(batch, stored=stored_keys(stored))
    assert not diff([tuple(r) for r in got.collect()], kept)


def test_greatest_id_above_a_known_one(spark):
    d = data_dir("sf0.001")
    table = stored_copy(spark, d)
    last = max(r[0] for r in read_table(spark, d, "quote_history").select("id").collect())
    assert [table.max_id(x) for x in (0, 1, last - 1, last)] == [last] * 4
    assert HistoryTable(spark, fresh_dir(spark, "none")).ensure().max_id() == 0


def test_ensure_creates_an_empty_table_once_and_refuses_other_schemas(spark):
    path = fresh_dir(spark, "empty")
    table = HistoryTable(spark, path).ensure().ensure()
    df = table.read()
    assert df.count() == 0
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in HISTORY.fields]
    other = fresh_dir(spark, "other")
    spark.range(3).write.parquet(other)
    with pytest.raises(SchemaMismatch):
        HistoryTable(spark, other).ensure()


def test_ensure_keeps_stored_rows(spark):
    d = data_dir("odd")
    got = [tuple(r) for r in jobs.ensure_history_table(spark, d).collect()]
    want = [tuple(r) for r in read_table(spark, d, "quote_history").collect()]
    assert not diff(got, want)


def test_snapshot_merge_keeps_the_newest_candidate(spark):
    d = data_dir("odd")
    table = stored_copy(spark, d)
    base = table.max_id()
    snapshot = LatestSnapshot(spark, fresh_dir(spark, "snap")).initialise(table.read())
    result = loading.load_records(table, read_table(spark, d, "quote_records"))
    got = [tuple(r) for r in snapshot.merge(result.new_rows()).current().collect()]
    best: dict = {}
    for r in table.read().where(F.col("collected_at").isNotNull()).collect():
        from_load = r["id"] > base
        key = (r["collected_at"], r["source_ts"] is not None, r["source_ts"] or dt.datetime.min, from_load, r["id"])
        if r["pair"] not in best or key > best[r["pair"]][0]:
            best[r["pair"]] = (key, (r["pair"], r["bid"], r["pct_change"], r["trend"], r["source_ts"], r["collected_at"], from_load))
    assert not diff(got, [v for _, v in best.values()])


def test_heavy_pairs_bounds(spark):
    d = data_dir("sf0.01")
    records = read_table(spark, d, "quote_records")
    n = records.count()
    exact = {r["pair"]: r["count"] for r in records.where(F.col("pair").isNotNull()).groupBy("pair").count().collect()}
    got = {r["pair"]: r["approx_rows"] for r in jobs.heavy_pairs(spark, d).collect()}
    assert all(p in got for p, c in exact.items() if c >= 0.01 * n)
    assert all(exact[p] >= 0.005 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())


def test_bid_quantiles_are_actual_bids_of_the_right_rank(spark):
    d = data_dir("sf0.01")
    bids: dict = {}
    for r in read_table(spark, d, "quote_history").where(F.col("bid").isNotNull()).select("pair", "bid").collect():
        bids.setdefault(r["pair"], []).append(r["bid"])
    for pair, n, median, p95 in [tuple(r) for r in jobs.approx_bid_quantiles(spark, d).collect()]:
        values = sorted(bids[pair])
        assert n == len(values)
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, median), (0.95, p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_distinct_pairs_per_month_within_five_percent(spark):
    d = data_dir("sf0.01")
    hist = read_table(spark, d, "quote_history")
    exact = {r[0]: (r[1], r[2]) for r in hist.groupBy("source_month").agg(
        F.count(F.lit(1)), F.countDistinct("pair")).collect()}
    for month, n_rows, approx in [tuple(r) for r in jobs.approx_distinct_pairs_per_month(spark, d).collect()]:
        assert n_rows == exact[month][0]
        assert abs(approx - exact[month][1]) <= 0.05 * exact[month][1]


def _records(spark, rows):
    # Made-up records for the test: one collection, edge values of prices and changes.
    at = dt.datetime(2024, 1, 2, 3, 0)
    ts = dt.datetime(2024, 1, 2, 0, 0)
    full = [(i, p, n, b, a, b, b, 0.0, c, ts + dt.timedelta(minutes=i), at) for i, (p, n, b, a, c) in enumerate(rows)]
    return spark.createDataFrame(full, QUOTE_RECORDS)


def test_rounding_and_storage_rules(spark):
    rows = [
        ("AAA-BRL", "A", 1.0, 1.03125, 0.0),          # spread 0.03125 rounds to 0.0312
        ("BBB-BRL", "B", 4e-7, 4e-7, 0.50004),        # stored bid 0, change 0.5000, trend up
        ("CCC-BRL", "C", 2.0, 1.5, -0.5),             # crossed quote, change at the bound
        ("DDD-BRL", "D", 2.0, 2.0, 10000.0),          # change too large for decimal(8,4)
        ("E" * 18 + "-BRL", "E", 2.0, 2.0, 0.0),      # pair over 20 characters
        ("FFF-BRL", "é" * 101, 2.0, 2.0, 0.0),        # name over 100 characters
        (None, "G", 2.0, 2.0, 0.0),                   # null pair
    ]
    conformed = {r["seq"]: r for r in conform_to_history(clean_quotes(_records(spark, rows))).collect()}
    assert conformed[0]["spread"] == Decimal("0.031200")
    assert conformed[1]["bid"] == Decimal("0E-6") and conformed[1]["pct_change"] == Decimal("0.5000")
    assert conformed[1]["trend"] == "alta"
    assert conformed[2]["spread"] == Decimal("-0.500000") and conformed[2]["trend"] == "estável"
    assert [conformed[i]["violation"] for i in range(7)] == [
        None, None, None, "value_overflow", "pair_too_long", "name_too_long", "null_pair"
    ]


def test_fiat_price_rounds_like_python(spark):
    from cambio.functions.quotes import round_half_even_exact
    rates = [32.0, 160.0, 30000.0, 3.0, 0.7]
    df = spark.createDataFrame([(r,) for r in rates], "rate double")
    got = [r[0] for r in df.select(round_half_even_exact(F.lit(1.0) / F.col("rate"))).collect()]
    assert got == [round(1.0 / r, 4) for r in rates]


def test_empty_batch_keeps_the_columns(spark):
    empty = spark.createDataFrame([], QUOTE_RECORDS)
    out = clean_quotes(empty)
    assert out.count() == 0
    assert out.columns == QUOTE_RECORDS.fieldNames() + ["spread", "trend"]


def test_tables_folder_comes_from_the_environment():
    assert os.path.isdir(data_dir("sf0.001"))


def test_payload_load_stage_counts_agree_with_the_load(spark):
    d = data_dir("odd")
    stages = {r["collected_at"]: r for r in jobs.payload_load_stage_counts(spark, d).collect()}
    stored = {}
    for r in jobs.load_quotes_end_to_end(spark, d).groupBy("collected_at").count().collect():
        stored[r["collected_at"]] = r["count"]
    assert sum(s["inserted"] for s in stages.values()) == sum(stored.values())
    for at, s in stages.items():
        assert s["inserted"] == stored.get(at, 0)
        assert s["duplicates"] + s["valid"] <= s["extracted"] and s["inserted"] <= s["valid"]
        assert not (s["failed"] and s["inserted"])


def test_loads_append_beside_a_read_only_base(spark):
    d = data_dir("odd")
    base_path = os.path.join(d, "quote_history.parquet")
    before = os.stat(base_path).st_mtime
    table = HistoryTable(spark, fresh_dir(spark, "layered"), base=(base_path,)).ensure()
    stored = read_table(spark, d, "quote_history").count()
    result = loading.load_records(table, read_table(spark, d, "quote_records"))
    assert table.read().count() == stored + result.inserted
    assert spark.read.parquet(table.path).count() == result.inserted
    assert os.stat(base_path).st_mtime == before

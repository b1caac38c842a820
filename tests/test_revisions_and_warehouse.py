"""Price revisions, the warehouse star and outages, against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cambio import jobs
from cambio.plans import loading
from cambio.plans.outages import collection_outages
from cambio.plans.revisions import REVISED, RevisedHistory
from cambio.plans.warehouse import Warehouse
from cambio.session import fresh_dir
from cambio.sources.tables import read_table
from tests.conftest import data_dir

TABLES = ["odd", "sf0.001"]


@pytest.mark.parametrize("tables", TABLES)
def test_revisions_take_the_newest_price_once(spark, tables):
    d = data_dir(tables)
    table = jobs._target(spark, d)
    load = loading.load_records(table, read_table(spark, d, "quote_records"))
    before = {r["id"]: r for r in table.read().collect()}
    failed = {r["collected_at"] for r in load.failed.collect()}
    newest = {}
    for r in load.conformed.collect():
        key = r["pair"], r["source_ts"]
        if None in (r["source_ts"], r["collected_at"]) or r["collected_at"] in failed:
            continue
        if key not in newest or r["collected_at"] > newest[key]["collected_at"]:
            newest[key] = r
    want, after = Counter(), {}
    for i, r in before.items():
        new = newest.get((r["pair"], r["source_ts"]))
        after[i] = r.asDict()
        if new and r["collected_at"] and new["collected_at"] > r["collected_at"] and (r["bid"], r["ask"]) != (new["bid"], new["ask"]):
            want[r["pair"], r["source_ts"], r["bid"], new["bid"], r["ask"], new["ask"], new["collected_at"]] += 1
            after[i] |= {x: new[x] for x in REVISED}
    revised = RevisedHistory(table, fresh_dir(spark, "revisions"))
    found = revised.apply(load.conformed, load.failed)
    columns = ["pair", "source_ts", "old_bid", "bid", "old_ask", "ask", "revised_at"]
    assert Counter(tuple(r) for r in found.select(columns).collect()) == want
    assert want or tables == "odd"  # whose few rows have no revision
    assert {r["id"]: r.asDict() for r in revised.read().collect()} == after
    assert revised.apply(load.conformed, load.failed).isEmpty()


@pytest.mark.parametrize("tables", TABLES)
def test_warehouse_keeps_keys_and_repeats_no_fact(spark, tables):
    d = data_dir(tables)
    history, instruments = read_table(spark, d, "quote_history"), read_table(spark, d, "instruments")
    rows = history.collect()
    names, sources = {}, {}
    for r in sorted(rows, key=lambda r: r["id"]):
        names[r["pair"]] = names.get(r["pair"]) if r["name"] is None else r["name"]
    for r in instruments.collect():
        pair = f"{r['symbol']}-BRL"
        sources[pair] = min(r["source"], sources.get(pair, "market"))
    warehouse = Warehouse(spark, fresh_dir(spark, "warehouse"))
    middle = sorted(r["id"] for r in rows)[len(rows) // 2]
    warehouse.load(history.where(F.col("id") < middle), instruments)
    first = {r["pair"]: r["pair_key"] for r in warehouse.pairs().collect()}
    for _ in range(2):
        warehouse.load(history, instruments)
    keys = {r["pair"]: r["pair_key"] for r in warehouse.pairs().collect()}
    assert first.items() <= keys.items() and len(set(keys.values())) == len(keys) == len(names)
    want = Counter(
        (r["id"], keys[r["pair"]], r["source_ts"] and int(r["source_ts"].strftime("%Y%m%d")), r["pair"],
         names[r["pair"]], sources.get(r["pair"]), r["bid"], r["collected_at"]) for r in rows
    )
    columns = ["id", "pair_key", "date_key", "pair", "name", "source", "bid", "collected_at"]
    assert Counter(tuple(r) for r in warehouse.read().select(columns).collect()) == want


def plain_outages(times, failed):
    good = sorted(set(times) - failed)
    for a, b in zip(good, good[1:], strict=False):
        missed = int((b - a) / dt.timedelta(hours=6) + 0.5) - 1
        if missed >= 1:
            yield a, b, missed, sum(a < x < b for x in failed)


@pytest.mark.parametrize("tables", TABLES)
def test_outages_of_the_landed_payloads(spark, tables):
    d = data_dir(tables)
    times = [r[0] for x in ("rate_payloads", "market_payloads") for r in read_table(spark, d, x).select("collected_at").collect()]
    failed = {r["collected_at"] for r in jobs.invalid_payloads(spark, d).collect()}
    assert {tuple(r) for r in jobs.collection_outages(spark, d).collect()} == set(plain_outages(times, failed))


def test_outages_over_months_without_success(spark):
    start = dt.datetime(2024, 1, 30)
    hours = [0, 6, 15, 24, 32, 33, 48, 900, 906, 1700, 2400, 2409]  # made-up runs
    times = [start + dt.timedelta(hours=x) for x in hours]
    failed = {times[i] for i in (3, 6, 7, 8)}
    runs, bad = (spark.createDataFrame([(x,) for x in rows], "collected_at timestamp_ntz") for rows in (times + times[:3], failed))
    found = collection_outages(runs, bad).collect()
    assert sorted(map(tuple, found)) == sorted(plain_outages(times, failed)) and len(found) >= 4

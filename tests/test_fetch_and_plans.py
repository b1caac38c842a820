"""The live fetch policy, independence from partitioning, and the shape of job plans."""

from __future__ import annotations

import re

import pytest

from cambio import jobs
from cambio.plans import loading
from cambio.session import fresh_dir
from cambio.sources.fetch import fetch_one, replay_fetch
from cambio.sources.history import write_partitioned_history
from cambio.sources.tables import read_table
from tests import plain_payloads as ref
from tests.compare import diff
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_live_policy_equals_replay(spark, tables):
    d = data_dir(tables)
    answers: dict = {}
    for r in ref.rows(d, "fetch_responses"):
        answers.setdefault(r["request_id"], {})[r["attempt"]] = (r["status"], r["retry_after"], r["body"])
    want = []
    slept: list = []
    for req in ref.rows(d, "fetch_requests"):
        script = answers.get(req["request_id"], {})
        calls = iter(range(1, 100))

        def transport(url, params, timeout, script=script, calls=calls):
            # Plays back the recorded answers in attempt order, as the endpoint gave them.
            return script.get(next(calls))

        outcome, attempts, waits, body = fetch_one(
            req["url"], dict(req["params"]), transport=transport, sleep=slept.append
        )
        want.append((req["request_id"], outcome, attempts, waits, body))
    got = [tuple(r) for r in replay_fetch(read_table(spark, d, "fetch_requests"),
                                          read_table(spark, d, "fetch_responses")).collect()]
    assert not diff(got, want)
    assert slept == [w for *_, waits, _ in want for w in waits]


def test_backfill_does_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    records = read_table(spark, d, "quote_records")
    outputs = []
    for parts, shuffle in ((1, "3"), (7, "11")):
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        try:
            table = write_partitioned_history(read_table(spark, d, "quote_history"), fresh_dir(spark, "p"))
            result = loading.load_records(table, records.repartition(parts))
            outputs.append([tuple(r) for r in result.new_rows().drop("id").collect()])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outputs[0] and not diff(outputs[0], outputs[1])


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "MapInArrow")
PLAN_JOBS = [
    "clean_quotes", "conform_to_history", "rejected_quote_rows", "first_collection_per_key",
    "new_quotes", "ignored_price_revisions", "extract_quotes", "invalid_payloads",
    "fetch_with_retry", "latest_quote_report", "pair_statistics_report", "daily_pair_summary",
    "trend_changes", "missing_fiat_quotes", "pair_text_variants", "load_stage_counts",
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_and_partition_every_window(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not re.search(r"Window \[.*\], \[\], \[", plan)


def test_lookups_are_broadcast(spark):
    plan = executed_plan(jobs.extract_quotes(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    # Only payloads meet payloads in a shuffle join; instruments and names are broadcast.
    for line in plan.splitlines():
        if "SortMergeJoin" in line:
            assert "payload_id" in line


def test_extraction_reads_each_payload_table_once(spark):
    plan = executed_plan(jobs.extract_quotes(spark, data_dir("sf0.001")))
    for table in ("rate_payloads", "market_payloads"):
        scans = [line for line in plan.splitlines() if "FileScan" in line and table in line]
        assert len(scans) == 1


def test_month_scan_prunes_partitions(spark):
    df = jobs.pruned_history_scan(spark, data_dir("sf0.001"))
    plan = executed_plan(df)
    assert "PartitionFilters: [isnotnull(source_month" in plan
    months = {r[0] for r in df.select("source_month").distinct().collect()}
    assert all(jobs.FIRST_MONTH <= m <= jobs.LAST_MONTH for m in months)


def test_load_reads_only_key_columns_of_stored_history(spark):
    d = data_dir("sf0.001")
    from cambio.operators.load import drop_stored, stored_keys
    table = write_partitioned_history(read_table(spark, d, "quote_history"), fresh_dir(spark, "k"))
    months = [r[0] for r in table.read().select("source_month").distinct().limit(1).collect()]
    plan = executed_plan(drop_stored(jobs.clean_quotes(spark, d), stored_keys(table.read(), months)))
    assert "ReadSchema: struct<pair:string,source_ts:timestamp_ntz>" in plan


def test_load_reads_cleaned_rows_once_for_timed_and_once_for_timeless_quotes(spark):
    d = data_dir("sf0.001")
    plan = loading.plan_backfill(read_table(spark, d, "quote_records"), read_table(spark, d, "quote_history"))
    leaves = plan.new_rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    relations = [leaves.apply(i).toString() for i in range(leaves.size())]
    assert sum("violation" in x for x in relations) == 2  # the list of failed collections is read from its own table
    by_key = [x for x in executed_plan(plan.new_rows).splitlines() if "Exchange hashpartitioning(pair" in x]
    assert len(by_key) == 1

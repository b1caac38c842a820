"""Payload decoding, validation, mapping and fetching against plain-Python statements."""

from __future__ import annotations

import re

import pytest

from cambio import jobs
from cambio.operators.normalize import extract_quotes, invalid_payloads
from tests import plain_payloads as ref
from tests.compare import diff
from tests.conftest import data_dir

CASES = ["parse_rate_bodies", "unpivot_rates", "market_items", "invalid_payloads",
         "fiat_quotes", "market_quotes", "fetch_with_retry"]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", CASES)
def test_payload_query_matches_python(spark, name, tables):
    d = data_dir(tables)
    got = [tuple(r) for r in getattr(jobs, name)(spark, d).collect()]
    want = getattr(ref, name)(d)
    problems = diff(got, want)
    assert not problems, problems


def test_extract_quotes_is_fiat_then_market(spark):
    d = data_dir("odd")
    got = [tuple(r) for r in jobs.extract_quotes(spark, d).collect()]
    assert not diff(got, ref.fiat_quotes(d) + ref.market_quotes(d))


def test_ticker_lookup_keeps_only_configured_ids(spark):
    d = data_dir("odd")
    assets = ref.market_assets(d)
    want = [(pid, pos, aid, assets[aid]) for pid, pos, aid, *_ in ref.market_items(d) if aid in assets]
    got = [tuple(r) for r in jobs.ticker_lookup(spark, d).collect()]
    assert not diff(got, want)


def test_name_lookup_fallbacks(spark):
    d = data_dir("odd")
    names = ref.names(d)
    want = []
    for r in ref.rows(d, "instruments"):
        pair = f"{r['symbol']}-BRL"
        name = names.get(pair)
        if name is None and r["source"] == "market":
            want.append((r["instrument_id"], r["source"], pair, pair, False))
        else:
            want.append((r["instrument_id"], r["source"], pair, name, name is None))
    got = [tuple(r) for r in jobs.name_lookup(spark, d).collect()]
    assert not diff(got, want)


def test_duplicate_payloads_groups_identical_bodies(spark):
    d = data_dir("odd")
    groups: dict = {}
    for t in ("rate_payloads", "market_payloads"):
        for r in ref.rows(d, t):
            groups.setdefault((r["source"], r["collected_at"], r["body"]), []).append(r["payload_id"])
    want = [(min(ids), s, at, len(ids), sorted(ids)) for (s, at, _), ids in groups.items() if len(ids) > 1]
    got = [tuple(r) for r in jobs.duplicate_payloads(spark, d).collect()]
    assert not diff(got, want)


def test_collection_payload_counts(spark):
    d = data_dir("odd")
    rejected = {r[0] for r in ref.invalid_payloads(d)}
    per: dict = {}
    for t, src in (("rate_payloads", "fx"), ("market_payloads", "market")):
        for r in ref.rows(d, t):
            per.setdefault(r["collected_at"], []).append((src, r["payload_id"]))
    want = []
    for at, ps in per.items():
        n_rej = sum(pid in rejected for _, pid in ps)
        ids = [pid for _, pid in ps]
        want.append((at, sum(s == "fx" for s, _ in ps), sum(s == "market" for s, _ in ps),
                     n_rej, min(ids), max(ids), n_rej > 0))
    got = [tuple(r) for r in jobs.collection_payload_counts(spark, d).collect()]
    assert not diff(got, want)


def test_fiat_rate_staleness(spark):
    d = data_dir("odd")
    want = []
    for pid, ok, date_text, _ in ref.parse_rate_bodies(d):
        day = ref.rate_date(date_text) if ok else None
        if day is None:
            continue
        at = next(r["collected_at"] for r in ref.rows(d, "rate_payloads") if r["payload_id"] == pid)
        want.append((pid, at, day, (at.date() - day).days))
    got = [tuple(r) for r in jobs.fiat_rate_staleness(spark, d).collect()]
    assert not diff(got, want)


def test_build_requests_pages(spark):
    d = data_dir("sf0.001")
    inst = ref.rows(d, "instruments")
    got = {(r["source"], r["page_no"]): dict(r["params"]) for r in jobs.build_requests(spark, d).collect()}
    fx = sorted(r["instrument_id"] for r in inst if r["source"] == "fx")
    assert got[("fx", 0)] == {"base": "BRL", "symbols": ",".join(fx)}
    market = sorted(r["instrument_id"] for r in inst if r["source"] == "market")
    pages = [market[i:i + 250] for i in range(0, len(market), 250)]
    assert len(got) == 1 + len(pages)
    for n, page in enumerate(pages, start=1):
        assert got[("market", n)] == {
            "vs_currency": "brl", "ids": ",".join(page), "price_change_percentage": "24h", "page": str(n)
        }


def test_each_body_and_item_is_decoded_once(spark):
    # Made-up payloads; only the plans over them are looked at.
    payload = "select 1L payload_id, '{}' source, timestamp_ntz'2024-01-01' collected_at, timestamp_ntz'2024-01-01' fetched_at, '{}' body"
    rates, market = (spark.sql(payload.format(*x)).repartition(1) for x in (("fx", "{}"), ("market", "[]")))
    inst = spark.createDataFrame([("EUR", "fx", "EUR"), ("coin", "market", "COIN")], "instrument_id string, source string, symbol string")
    names = spark.createDataFrame([("EUR-BRL", "made up")], "pair string, name string")
    for df in (invalid_payloads(rates, market, inst), extract_quotes(rates, market, inst, names)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "from_json" in plan
        for line in plan.splitlines():
            # A lambda runs for each currency, and a decoder of a single field for each field.
            assert not re.search(r"from_json.*lambdafunction|lambdafunction.*from_json", line)
            assert not re.search(r"from_json\(StructField\([^()]*\), (?!StructField)", line)

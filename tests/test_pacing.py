"""The live fetch with made-up endpoints and clocks: pace, retries and hosts that are down."""

from __future__ import annotations

import json
import time

from cambio.sources import fetch
from tests.conftest import data_dir
from cambio.sources.tables import read_table


class Clock:
    """Time that only passes when somebody sleeps."""

    def __init__(self):
        self.now = 100.0

    def __call__(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def test_attempts_at_a_host_keep_their_distance():
    clock, starts = Clock(), {}
    answers = {1: [(503, None, None), (200, None, "[]")], 2: [(429, "1", None), (200, None, "{}")], 3: [(200, None, "[1]")]}

    def transport(url, params, timeout):
        starts.setdefault(url.split("/")[2], []).append(clock.now)
        clock.now += 0.5
        return answers[params["id"]].pop(0)

    requests = [(1, "a", "http://a/x", {"id": 1}), (2, "a", "http://a/y", {"id": 2}), (3, "b", "http://b/x", {"id": 3})]
    found = list(fetch.fetch_in_turn(requests, 6, transport=transport, sleep=clock.sleep, clock=clock))
    assert found == [(1, "ok", 2, [2], "[]"), (2, "ok", 2, [1], "{}"), (3, "ok", 1, [], "[1]")]
    assert starts["a"] == [100.0, 106.0, 112.0, 118.0] and starts["b"] == [118.5]


def test_a_host_that_is_down_is_tried_for_one_request():
    clock, calls = Clock(), []

    def transport(url, params, timeout):
        calls.append(url)
        return (None, None, None) if "down" in url else (500, None, None)

    requests = [(i, host, f"http://{host}/{i}", {}) for host in ("down", "busy") for i in range(3)]
    found = list(fetch.fetch_in_turn(requests, 1, transport=transport, sleep=clock.sleep, clock=clock))
    assert [row[1] for row in found] == ["exhausted"] * 6
    assert [row[2] for row in found] == [4, 0, 0, 4, 4, 4] and len(calls) == 16


def test_hosts_keep_their_pace_across_tasks(spark):
    def transport(url, params, timeout):
        return 200, None, json.dumps([url, time.time()])

    rows = [(i, f"https://host{i % 3}.example/{i}", {}, None) for i in range(12)]
    requests = spark.createDataFrame(rows, "request_id long, url string, params map<string,string>, collected_at timestamp_ntz")
    starts = {}
    for row in fetch.live_fetch(requests.repartition(6), interval=0.2, transport=transport).collect():
        url, at = json.loads(row["body"])
        starts.setdefault(url.split("/")[2], []).append(at)
    assert sorted(map(len, starts.values())) == [4, 4, 4]
    for times in starts.values():
        times.sort()
        assert all(later - earlier > 0.19 for earlier, later in zip(times, times[1:]))


def test_schedule_in_slices(spark, monkeypatch):
    requests = read_table(spark, data_dir("sf0.01"), "fetch_requests")
    whole = sorted(tuple(r) for r in fetch.paced_schedule(requests, interval=3000).collect())
    monkeypatch.setattr(fetch, "SLICE", 3)
    assert sorted(tuple(r) for r in fetch.paced_schedule(requests, interval=3000).collect()) == whole
    assert any(r[3] for r in whole)

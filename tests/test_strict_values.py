"""Values that a lenient parser would accept, and answers that must not stop a fetch."""

import datetime as dt

from pyspark.sql import functions as F

from cambio.plans import reports
from cambio.sources import fetch, payloads


def test_only_complete_json_and_plain_numbers_count(spark):
    bodies = ['{"a":1}', '{"a":1} junk', '{"a":1}}', "[1]", "[1][2]", "12", "1,2", "", None]
    df = spark.createDataFrame([(x,) for x in bodies], "body string")
    found = df.select(payloads.is_json_object(), payloads.is_json_array(), payloads.is_json_value()).collect()
    assert [i for i, row in enumerate(found) if row[0]] == [0]
    assert [i for i, row in enumerate(found) if row[1]] == [3]
    assert [i for i, row in enumerate(found) if row[2]] == [0, 3, 5]
    texts = ["1.5", " -2e3 ", ".5", "2f", "1.5d", "0x1p3", "NaN", "Infinity", ""]
    numbers = spark.createDataFrame([(x,) for x in texts], "x string").select(payloads.as_number(F.col("x"))).collect()
    assert [row[0] for row in numbers] == [1.5, -2000.0, 0.5, *[None] * 6]


def test_replay_takes_answers_in_order_of_attempts_with_gaps(spark):
    requests = spark.createDataFrame([(1,), (2,), (3,)], "request_id long")
    answers = [(1, 1, 500, None, None), (1, 6, 200, None, "{}"), (2, 1, 429, "99999999999", None), (3, 1, 200, None, "123")]
    responses = spark.createDataFrame(answers, "request_id long, attempt int, status int, retry_after string, body string")
    found = {row["request_id"]: row["outcome"] for row in fetch.replay_fetch(requests, responses).collect()}
    assert found == {1: "ok", 2: "error", 3: "ok"}


def test_lag_and_daily_bids_do_not_depend_on_the_time_zone(spark):
    night = dt.datetime(2024, 3, 31)
    rows = [(i, "A-BRL", float(i), night + dt.timedelta(hours=i), night + dt.timedelta(hours=i + 4)) for i in range(1, 5)]
    schema = "id long, pair string, bid double, source_ts timestamp_ntz, collected_at timestamp_ntz"
    df, zone = spark.createDataFrame(rows, schema), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert reports.first_sighting_lag(df).first()["max_lag_s"] == 14400
        day = reports.daily_pair_summary(df).first()
        assert (day["open_bid"], day["close_bid"]) == (1.0, 4.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_text_after_a_complete_value_is_refused(spark):
    bodies = ['{"a":1}] junk', "[1]] junk", "[1]], [2]", '[1],"end"] x', "[1] 2", "{} {}", "[1", "", " [1] ", '{"a":[1]}', "[]"]
    df = spark.createDataFrame([(x,) for x in bodies], "body string")
    found = df.select("body", (payloads.is_json_object() | payloads.is_json_array()).alias("whole")).collect()
    assert [r["body"] for r in found if r["whole"]] == [" [1] ", '{"a":[1]}', "[]"]

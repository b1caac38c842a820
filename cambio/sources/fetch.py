"""The HTTP source: a table of requests fetched with retries, landed before parsing.

Requests are rows, so many fetches run in parallel across executors. The retry policy
is applied in two places that share its rules:

* :func:`replay_fetch` applies it to recorded transport answers (one row per request and
  attempt) with a fold over each request's at most ``MAX_ATTEMPTS`` answers, entirely in
  JVM expressions. It is how a run is audited or re-run without calling the network.
* :func:`live_fetch` calls the endpoints from the executors (``mapInPandas``) and returns
  the same columns. Its output is landed at once, so a recomputation never calls again.

Policy: a 200 with a JSON body ends ``ok``; a 200 with another body, or a 4xx other than
429, ends ``error``. A 429 waits ``Retry-After`` seconds when it is a 32-bit integer, the
backoff when absent, and ends ``error`` otherwise. A 5xx or a network error waits the
backoff. The backoff starts at ``INITIAL_BACKOFF_S`` and doubles after every wait. After
``MAX_ATTEMPTS`` attempts without a result (the last wait included), or when the answers
run out, the outcome is ``exhausted``.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio import settings
from cambio.operators.numbering import number_rows
from cambio.sources.payloads import is_json_value

FETCH_RESULT = "request_id bigint, outcome string, attempts int, waits array<int>, body string"
OK, ERROR, EXHAUSTED = "ok", "error", "exhausted"

#: Requests whose start times are worked out together.
SLICE = 100_000


def _step(acc: Column, r: Column, max_attempts: int) -> Column:
    """One answer applied to the fold state (done, outcome, attempts, waits, body, backoff)."""
    status, body, retry = r["status"], r["body"], r["retry_after"]
    json_body = is_json_value(body)
    integer_retry = retry.rlike(r"^[0-9]+$")
    wait = (
        F.when(status.isNull() | ((status >= 500) & (status < 600)), acc["backoff"])
        .when((status == 429) & retry.isNull(), acc["backoff"])
        .when((status == 429) & integer_retry, retry.try_cast("int"))
    )
    outcome = (
        F.when((status == 200) & json_body, F.lit(OK))
        .when(wait.isNull(), F.lit(ERROR))
        .when(acc["attempts"] + 1 >= max_attempts, F.lit(EXHAUSTED))
    )
    updated = F.struct(
        outcome.isNotNull().alias("done"),
        outcome.alias("outcome"),
        (acc["attempts"] + 1).alias("attempts"),
        F.when(wait.isNotNull(), F.concat(acc["waits"], F.array(wait))).otherwise(acc["waits"]).alias("waits"),
        F.when(outcome == F.lit(OK), body).alias("body"),
        F.when(wait.isNotNull(), acc["backoff"] * 2).otherwise(acc["backoff"]).alias("backoff"),
    )
    return F.when(acc["done"], acc).otherwise(updated)


def replay_fetch(
    requests: DataFrame,
    responses: DataFrame,
    max_attempts: int = settings.MAX_ATTEMPTS,
    initial_backoff: int = settings.INITIAL_BACKOFF_S,
) -> DataFrame:
    """Outcome of every request under the retry policy, from its recorded answers.

    Only the first ``max_attempts`` answers of a request are used, in the order of their
    attempt numbers, which may have gaps.
    """
    used = (
        responses.dropDuplicates(["request_id", "attempt"])
        .groupBy("request_id")
        .agg(F.array_sort(F.collect_list(F.struct("attempt", "status", "retry_after", "body"))).alias("_all"))
        .select("request_id", F.slice("_all", 1, max_attempts).alias("_answers"))
    )
    start = F.struct(
        F.lit(False).alias("done"),
        F.lit(None).cast("string").alias("outcome"),
        F.lit(0).alias("attempts"),
        F.array().cast("array<int>").alias("waits"),
        F.lit(None).cast("string").alias("body"),
        F.lit(initial_backoff).alias("backoff"),
    )
    empty = F.array().cast(
        "array<struct<attempt:int,status:int,retry_after:string,body:string>>"
    )
    folded = F.aggregate(
        F.coalesce(F.col("_answers"), empty), start, lambda acc, r: _step(acc, r, max_attempts)
    )
    return (
        requests.select("request_id")
        .join(used, "request_id", "left")
        .select("request_id", folded.alias("_s"))
        .select(
            "request_id",
            F.coalesce(F.col("_s.outcome"), F.lit(EXHAUSTED)).alias("outcome"),
            F.col("_s.attempts").alias("attempts"),
            F.col("_s.waits").alias("waits"),
            F.col("_s.body").alias("body"),
        )
    )


def http_get(url: str, params: dict, timeout: int) -> tuple:
    """One GET: (status, Retry-After header, body); status None on a network error."""
    full = url + ("?" + urllib.parse.urlencode(params) if params else "")
    req = urllib.request.Request(full, headers={"User-Agent": settings.USER_AGENT, "Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.headers.get("Retry-After"), resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.headers.get("Retry-After"), None
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None, None


def fetch_one(
    url: str,
    params: dict,
    max_attempts: int = settings.MAX_ATTEMPTS,
    backoff: int = settings.INITIAL_BACKOFF_S,
    timeout: int = settings.TIMEOUT_S,
    transport=http_get,
    sleep=time.sleep,
) -> tuple:
    """The retry policy against one endpoint: (outcome, attempts, waits, body).

    ``transport(url, params, timeout)`` returns (status, retry_after, body), or None when
    it has nothing more to answer; ``sleep`` waits. Both are parameters so the policy
    runs the same against a live endpoint and against recorded answers.
    """
    waits: list[int] = []
    attempts = 0
    for _ in range(max_attempts):
        answer = transport(url, params, timeout)
        if answer is None:
            break
        attempts += 1
        status, retry_after, body = answer
        if status == 200:
            try:
                json.loads(body)
            except (TypeError, ValueError):
                return ERROR, attempts, waits, None
            return OK, attempts, waits, body
        if status is None or 500 <= status < 600 or (status == 429 and retry_after is None):
            wait = backoff
        elif status == 429 and retry_after.isascii() and retry_after.isdigit() and int(retry_after) < 2**31:
            wait = int(retry_after)
        else:
            return ERROR, attempts, waits, None
        waits.append(wait)
        sleep(wait)
        backoff *= 2
    return EXHAUSTED, attempts, waits, None


def fetch_in_turn(
    requests: Iterable[tuple],
    interval: float = settings.HOST_INTERVAL_S,
    max_attempts: int = settings.MAX_ATTEMPTS,
    initial_backoff: int = settings.INITIAL_BACKOFF_S,
    timeout: int = settings.TIMEOUT_S,
    transport=http_get,
    sleep=time.sleep,
    clock=time.monotonic,
) -> Iterator[tuple]:
    """Fetch requests (``request_id``, ``host``, ``url``, ``params``) one after another.

    Attempts at one host start at least ``interval`` seconds apart, retries included. A host
    that gave no answer at all to every attempt of a request is taken as down: its other
    requests end as exhausted without an attempt, instead of waiting for it again and again.
    """
    next_start: dict[str, float] = {}
    down: set[str] = set()
    for request_id, host, url, params in requests:
        if host in down:
            yield request_id, EXHAUSTED, 0, [], None
            continue
        answered = []

        def paced(url: str, params: dict, timeout: int, host: str = host, answered: list = answered) -> tuple:
            now = clock()
            start = max(now, next_start.get(host, now))
            if start > now:
                sleep(start - now)
            next_start[host] = start + interval
            answer = transport(url, params, timeout)
            answered.append(answer is None or answer[0] is not None)
            return answer

        outcome, attempts, waits, body = fetch_one(
            url, dict(params or {}), max_attempts, initial_backoff, timeout, paced, sleep
        )
        if attempts and not any(answered):
            down.add(host)
        yield request_id, outcome, attempts, waits, body


def live_fetch(requests: DataFrame, **policy) -> DataFrame:
    """Fetch every request from the executors; write the result before reading it twice.

    All requests of a host are in one task, in order of collection and id, so that its rate
    limit holds over the whole cluster, and different hosts are fetched side by side.
    ``policy`` is passed on to :func:`fetch_in_turn`.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["request_id"], b["host"], b["url"], b["params"]))
        for row in fetch_in_turn(rows, **policy):
            yield pd.DataFrame([row], columns=["request_id", "outcome", "attempts", "waits", "body"])

    # A fixed number, or adaptive execution would put all hosts of a small table in one task.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    return (
        requests.select("request_id", host.alias("host"), "url", "params", "collected_at")
        .repartition(tasks, "host")
        .sortWithinPartitions("host", "collected_at", "request_id")
        .mapInPandas(run, FETCH_RESULT)
    )


def paced_schedule(
    requests: DataFrame, source: str = "market", interval: int = settings.HOST_INTERVAL_S
) -> DataFrame:
    """When each request may start if those of ``source`` keep ``interval`` seconds apart.

    Requests of the source go in order of collection and id, each at its collection time or
    ``interval`` seconds after the one before, whichever is later. That is the greatest value
    of "collection time less the intervals before it" so far, plus the intervals before it.
    The running maximum is taken inside slices of the sorted requests, after the maxima of the
    slices before. Other sources start at their collection time.
    """
    limited = number_rows(
        requests.where(F.col("source") == source).select("request_id", "source", "collected_at"),
        [F.col("collected_at").asc(), F.col("request_id").asc()],
    )
    seconds = F.expr("cast(cast(collected_at - timestamp_ntz'2000-01-01' as interval second) as decimal(20,6))")
    limited = limited.withColumn("slice", F.floor(F.col("rn") / SLICE)).withColumn("slack", seconds - F.col("rn") * interval)
    so_far = Window.partitionBy("slice").orderBy("rn").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # a row for each slice
    tops = limited.groupBy("slice").agg(F.max("slack").alias("top"))
    tops = tops.select("slice", F.max("top").over(before).alias("top"))
    delay = F.greatest(F.max("slack").over(so_far), "top") - F.col("slack")
    delayed = limited.join(tops, "slice").select("request_id", "source", "collected_at", delay.alias("delay"))
    start = F.expr("collected_at + make_dt_interval(0, 0, 0, cast(delay as decimal(18,6)))")
    free = requests.where(~F.col("source").eqNullSafe(source)).select(
        "request_id", "source", F.col("collected_at").alias("start_at"), F.lit(0.0).alias("delay_s")
    )
    return delayed.select("request_id", "source", start.alias("start_at"), F.col("delay").cast("double").alias("delay_s")).unionByName(free)


def fetched_at(collected_at: Column, waits: Column) -> Column:
    """Fetch time of a replayed request: its collection time plus the waits it sat out.

    Deterministic, so a replay lands the same value.
    """
    total = F.aggregate(waits, F.lit(0), lambda a, w: a + w)
    return F.timestamp_add("SECOND", total, collected_at)


def land_fetched(requests: DataFrame, fetched: DataFrame, landed_path: str, failed_path: str) -> None:
    """Write successful bodies as raw payload rows, and failed requests with their outcome."""
    joined = fetched.join(requests.select("request_id", "source", "collected_at"), "request_id")
    (
        joined.where(F.col("outcome") == F.lit(OK))
        .select(
            "request_id", "source", "collected_at",
            fetched_at(F.col("collected_at"), F.col("waits")).alias("fetched_at"),
            "body",
        )
        .write.parquet(landed_path)
    )
    joined.where(F.col("outcome") != F.lit(OK)).select(
        "request_id", "source", "collected_at", "outcome", "attempts", "waits"
    ).write.parquet(failed_path)


def as_payloads(landed: DataFrame, source: str) -> DataFrame:
    """Landed rows of one source in the payload table layout; the request id is the id."""
    return landed.where(F.col("source") == F.lit(source)).select(
        F.col("request_id").alias("payload_id"), "source", "collected_at", "fetched_at", "body"
    )


def build_requests(
    instruments: DataFrame,
    page_size: int = settings.MARKET_PAGE_SIZE,
    fx_url: str = settings.FX_ENDPOINT,
    market_url: str = settings.MARKET_ENDPOINT,
) -> DataFrame:
    """Requests of one collection: one for all fiat symbols, one per page of market ids.

    Fiat ids are comma-joined in ascending order into one request. Market ids, sorted,
    are numbered globally and cut into pages of ``page_size``; each page is one request
    whose id list is at most ``page_size`` long.
    """
    fx = (
        instruments.where(F.col("source") == F.lit("fx"))
        .agg(F.array_join(F.array_sort(F.collect_list("instrument_id")), ",").alias("_ids"))
        .select(
            F.lit("fx").alias("source"),
            F.lit(0).alias("page_no"),
            F.lit(fx_url).alias("url"),
            F.create_map(
                F.lit("base"), F.lit(settings.FX_BASE), F.lit("symbols"), F.col("_ids")
            ).alias("params"),
        )
    )
    market_ids = instruments.where(F.col("source") == F.lit("market")).select("instrument_id")
    numbered = number_rows(market_ids, [F.col("instrument_id").asc()])
    pages = (
        numbered.withColumn("page_no", (F.floor((F.col("rn") - 1) / F.lit(page_size)) + 1).cast("int"))
        .groupBy("page_no")
        .agg(F.array_join(F.array_sort(F.collect_list("instrument_id")), ",").alias("_ids"))
        .select(
            F.lit("market").alias("source"),
            "page_no",
            F.lit(market_url).alias("url"),
            F.create_map(
                F.lit("vs_currency"), F.lit(settings.MARKET_VS_CURRENCY),
                F.lit("ids"), F.col("_ids"),
                F.lit("price_change_percentage"), F.lit(settings.MARKET_CHANGE_WINDOW),
                F.lit("page"), F.col("page_no").cast("string"),
            ).alias("params"),
        )
    )
    return fx.unionByName(pages)

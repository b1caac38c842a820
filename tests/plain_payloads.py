"""Plain-Python statements of what the payload queries return, for small tables.

Each function reads rows with pyarrow and loops over them; they are slow and simple on
purpose, so that they can be checked by eye against the rules they state.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq

DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def loads(body):
    """Decoded body with every number kept as written text, or None when not JSON."""
    try:
        return json.loads(body, parse_float=str, parse_int=str, parse_constant=str)
    except (ValueError, TypeError):
        return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def number(v):
    """A number or numeric string as a float; None when absent or not numeric."""
    if v is None or isinstance(v, (dict, list, bool)):
        return None
    text = v.strip() if isinstance(v, str) else str(v)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
        return None
    return float(text)


def rate_date(text):
    if not isinstance(text, str) or not DATE.match(text[:10]):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def fx_symbols(tables_dir: str) -> list[str]:
    inst = sorted((r["instrument_id"], r["symbol"]) for r in rows(tables_dir, "instruments") if r["source"] == "fx")
    return [s for _, s in inst]


def market_assets(tables_dir: str) -> dict[str, str]:
    return {r["instrument_id"]: r["symbol"] for r in rows(tables_dir, "instruments") if r["source"] == "market"}


def names(tables_dir: str) -> dict[str, str]:
    return {r["pair"]: r["name"] for r in rows(tables_dir, "pair_names")}


def parse_rate_bodies(tables_dir: str) -> list[tuple]:
    out = []
    for p in rows(tables_dir, "rate_payloads"):
        doc = loads(p["body"])
        if not isinstance(doc, dict):
            out.append((p["payload_id"], False, None, None))
            continue
        rates = doc.get("rates")
        rates = {k: as_text(v) for k, v in rates.items()} if isinstance(rates, dict) else None
        out.append((p["payload_id"], True, as_text(doc.get("date")), rates))
    return out


def unpivot_rates(tables_dir: str) -> list[tuple]:
    symbols = fx_symbols(tables_dir)
    out = []
    for pid, ok, _, rates in parse_rate_bodies(tables_dir):
        if not ok:
            continue
        for pos, s in enumerate(symbols):
            out.append((pid, s, pos, number((rates or {}).get(s))))
    return out


def market_items(tables_dir: str) -> list[tuple]:
    fields = ["current_price", "high_24h", "low_24h", "price_change_24h", "price_change_percentage_24h"]
    out = []
    for p in rows(tables_dir, "market_payloads"):
        doc = loads(p["body"])
        if not isinstance(doc, list):
            continue
        for pos, item in enumerate(doc):
            item = item if isinstance(item, dict) else {}
            out.append((p["payload_id"], pos, as_text(item.get("id")), *[number(item.get(f)) for f in fields]))
    return out


def invalid_payloads(tables_dir: str) -> list[tuple]:
    symbols = fx_symbols(tables_dir)
    assets = market_assets(tables_dir)
    out = []
    for p in rows(tables_dir, "rate_payloads"):
        doc = loads(p["body"])
        reason = None
        if not isinstance(doc, dict):
            reason = "malformed"
        elif rate_date(as_text(doc.get("date"))) is None:
            reason = "bad_date"
        else:
            rates = doc.get("rates") if isinstance(doc.get("rates"), dict) else {}
            if any(number(rates.get(s)) is None for s in symbols):
                reason = "bad_rate"
        if reason:
            out.append((p["payload_id"], p["source"], p["collected_at"], reason))
    for p in rows(tables_dir, "market_payloads"):
        doc = loads(p["body"])
        reason = None
        if not isinstance(doc, list):
            reason = "malformed"
        else:
            items = [i if isinstance(i, dict) else {} for i in doc]
            if any(i.get("id") is None for i in items):
                reason = "bad_item"
            elif any(as_text(i.get("id")) in assets and number(i.get("current_price")) is None for i in items):
                reason = "bad_price"
        if reason:
            out.append((p["payload_id"], p["source"], p["collected_at"], reason))
    return out


def fiat_quotes(tables_dir: str) -> list[tuple]:
    symbols = fx_symbols(tables_dir)
    rejected = {r[0] for r in invalid_payloads(tables_dir)}
    pair_names = names(tables_dir)
    out = []
    for p in rows(tables_dir, "rate_payloads"):
        if p["payload_id"] in rejected:
            continue
        doc = loads(p["body"])
        day = rate_date(as_text(doc.get("date")))
        for pos, s in enumerate(symbols):
            rate = number(doc["rates"].get(s))
            if rate is None or not rate > 0:
                continue
            price = round(1.0 / rate, 4)
            pair = f"{s}-BRL"
            out.append((p["payload_id"], pos, "fx", pair, pair_names.get(pair), price, price, price, price,
                        0.0, 0.0, dt.datetime.combine(day, dt.time()), p["collected_at"]))
    return out


def market_quotes(tables_dir: str) -> list[tuple]:
    assets = market_assets(tables_dir)
    rejected = {r[0] for r in invalid_payloads(tables_dir)}
    pair_names = names(tables_dir)

    def default(v, d):
        x = number(v)
        return d if x is None or x == 0 else x

    out = []
    for p in rows(tables_dir, "market_payloads"):
        if p["payload_id"] in rejected:
            continue
        for pos, item in enumerate(loads(p["body"])):
            if not isinstance(item, dict) or as_text(item.get("id")) not in assets:
                continue
            price = number(item.get("current_price"))
            pair = f"{assets[as_text(item['id'])]}-BRL"
            out.append((p["payload_id"], pos, "market", pair, pair_names.get(pair, pair), price, price,
                        default(item.get("high_24h"), price), default(item.get("low_24h"), price),
                        default(item.get("price_change_24h"), 0.0),
                        default(item.get("price_change_percentage_24h"), 0.0),
                        p["fetched_at"], p["collected_at"]))
    return out


def fetch_with_retry(tables_dir: str, max_attempts: int = 4, backoff: int = 2) -> list[tuple]:
    answers: dict[int, dict[int, dict]] = {}
    for r in rows(tables_dir, "fetch_responses"):
        answers.setdefault(r["request_id"], {})[r["attempt"]] = r
    out = []
    for req in rows(tables_dir, "fetch_requests"):
        rid, waits, wait_s, outcome, body, used = req["request_id"], [], backoff, None, None, 0
        script = answers.get(rid, {})
        for attempt in range(1, max_attempts + 1):
            if attempt not in script:
                break
            a = script[attempt]
            used = attempt
            status, retry = a["status"], a["retry_after"]
            if status == 200:
                doc = loads(a["body"])
                if isinstance(doc, (dict, list)):
                    outcome, body = "ok", a["body"]
                else:
                    outcome = "error"
                break
            if status is None or 500 <= status < 600 or (status == 429 and retry is None):
                w = wait_s
            elif status == 429 and re.fullmatch(r"[0-9]+", retry):
                w = int(retry)
            else:
                outcome = "error"
                break
            waits.append(w)
            wait_s *= 2
        out.append((rid, outcome or "exhausted", used, waits, body))
    return out


def nan_safe(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v

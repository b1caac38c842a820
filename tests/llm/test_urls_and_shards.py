"""URL rules and shards against plain Python, on random and odd rows."""

import math
import zlib
from collections import defaultdict

import numpy as np

from cambio.llm import sharding, url_rules


def plain_rule(rules, host, path):
    """Of the rules that fit, the one with the longest host and then the longest path."""
    fits = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)


def test_longest_rule_equals_a_look_at_all_rules():
    random = np.random.default_rng(5)

    def some(parts, least, most):
        return random.choice(parts, random.integers(least, most + 1)).tolist()

    def host():
        return ".".join(some(["a", "b", "ab"], 1, 4))

    def path():
        return "/" + "".join(some(["x", "y", "/"], 0, 5))

    fitting = 0
    for _ in range(60):
        named = {(r.host, r.path): r for r in (url_rules.Rule("block", host(), path()) for _ in range(12))}
        trie = url_rules.build_trie(named.values())
        for _ in range(60):
            at = host(), path()
            want = plain_rule(named.values(), *at)
            assert url_rules.match(trie, *at) == want, (at, list(named))
            fitting += want is not None
    assert fitting > 500


def test_no_pages_have_no_verdicts(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(none, url_rules.PAGE_RULES).collect() == []


def test_sizes_checksums_and_places_of_odd_rows(spark):
    texts = [None, "", "é", "same", "same", "long " * 50_000]
    rows = [(i % 40 if i % 7 else None, texts[i % len(texts)]) for i in range(120)]
    tree = sharding.balanced_tree(2, 2, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.place_documents(docs, tree, sharding.with_new_region(tree, 4)).collect()
    content = [(i, (text or "").encode()) for i, text in rows]
    want = [(i, len(x) + 1, zlib.crc32(x)) for i, x in content]

    def order(row):
        return row[0] is None, row[0] or 0, row[1:]

    assert sorted([(r["doc_id"], r["size"], r["text_crc32"]) for r in found], key=order) == sorted(want, key=order)
    shards, slots = defaultdict(set), defaultdict(list)
    for row in found:
        shards[row["doc_id"]].add((row["shard"], row["grown_shard"]))
        slots[row["shard"]].append((row["slot"], -math.inf if row["doc_id"] is None else row["doc_id"]))
    assert all(len(x) == 1 for x in shards.values())
    for places in slots.values():
        assert [slot for slot, _ in sorted(places)] == list(range(len(places)))
        assert [key for _, key in sorted(places)] == sorted(key for _, key in places)

"""SimHash groups against all pairs compared one by one."""

import numpy as np
import pytest
import xxhash

from cambio.llm import simhash
from tests.llm.conftest import TEXTS


def plain_fingerprint(text, words):
    parts = [x for x in (text or "").encode().lower().replace(b"\x0b", b" ").split()]
    shingles = [b" ".join(parts[i : i + words]) for i in range(len(parts) - words + 1)] or ([b" ".join(parts)] if parts else [])
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """The smallest key that links lead to, for each row."""
    component = list(range(len(prints)))
    for i, (_, x) in enumerate(prints):
        for j, (_, y) in enumerate(prints[:i]):
            if (x ^ y).bit_count() <= radius:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    first = {}
    for c, (key, _) in zip(component, prints, strict=True):
        first[c] = min(first.get(c, key), key)
    return [first[c] for c in component]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 7)


def test_groups_equal_all_pairs(spark, small_tiles):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(list("abcdefgh"), 60)) for _ in range(12)]
    texts = [*TEXTS, (9, "repeated id"), *((100 + i, base[i % 12] + " z" * int(rng.integers(0, 4))) for i in range(80)), (300, "a\x0bb c\x1cd E")]
    prints = [(i, plain_fingerprint(text, 3)) for i, text in texts]
    want = sorted((i, f"{x:016x}", c) for (i, x), c in zip(prints, plain_components(prints, 3), strict=True))
    docs = spark.createDataFrame([(i, text, 0, 0) for i, text in texts], "doc_id long, text string, fingerprint int, key int")
    assert sorted(tuple(x) for x in simhash.simhash_groups(docs, words=3).collect()) == want


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_close_fingerprints_are_linked_across_tiles(spark, small_tiles, radius):
    rng = np.random.default_rng(radius)
    values = {int(x) for x in rng.integers(-(2**63), 2**63, 60)}
    for x in list(values):
        for _ in range(3):
            x ^= int((1 << rng.integers(0, 63)) | (1 << rng.integers(0, 63)))
            values.add(x)
    df = spark.createDataFrame([(x,) for x in values], "fingerprint long")
    links = [tuple(x) for x in simhash.close_pairs(df, radius).collect()]
    keyed = [(x, x & (2**64 - 1)) for x in sorted(values)]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= radius for a, b in links)
    component = {x: x for x in values}
    for a, b in links:
        old, new = component[a], component[b]
        component = {x: new if c == old else c for x, c in component.items()}
    first = {}
    for x, c in component.items():
        first[c] = min(first.get(c, x), x)
    assert [first[component[x]] for x, _ in keyed] == plain_components(keyed, radius)


def test_text_keys_and_no_documents(spark):
    docs = spark.createDataFrame([("b", "x y z"), ("a", "X  y z"), (None, "x y z"), (None, "q r s t u v")], "id string, text string")
    found = {(x["id"], x["component_id"]) for x in simhash.simhash_groups(docs, key="id").collect()}
    assert found == {("b", "a"), ("a", "a"), (None, "a"), (None, None)}
    assert simhash.simhash_groups(docs.limit(0), key="id").count() == 0

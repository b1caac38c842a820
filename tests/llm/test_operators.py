"""Each corpus operator against a plain statement of its result on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cambio.llm import byte_bpe, exact_copies, fingerprints, near_copies, packing, quality, repeated_text, sharding, token_files, url_rules
from cambio.llm.components import connected
from cambio.llm.token_ids import text_encoder
from cambio.session import fresh_dir
from tests.llm.conftest import TEXTS

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")


def rows(df):
    return {tuple(row) for row in df.collect()}


def test_byte_bpe_equals_tiktoken_and_decodes(docs):
    with open(RANKS, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.encode_documents(docs, RANKS).select("doc_id", "ids", "decoded").collect()
    texts = {i: text or "" for i, text in TEXTS}
    assert len(found) == len(TEXTS)
    for i, ids, decoded in found:
        assert np.frombuffer(bytes(ids), "<u4").tolist() == plain.encode_ordinary(texts[i])
        assert bytes(decoded) == texts[i].encode()


def test_long_pieces_merge_like_tiktoken():
    with open(RANKS, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    plain = tiktoken.Encoding("plain", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    letters = np.random.default_rng(1).choice(list("aeinrst"), 5000)
    for piece in ("".join(letters), "ab" * 3000, "a" * 4001):
        assert byte_bpe.merge_bytes(piece.encode(), ranks) == plain.encode_ordinary(piece)


def test_packing_is_gapless_and_tight(docs):
    path, capacity = os.path.join(FOLDER, "word_bpe_49k.json"), 64
    placed = packing.pack_documents(docs, path, capacity=capacity).collect()
    tokenizer, want = Tokenizer.from_file(path), set()
    for i, text in TEXTS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            want.add((i, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert {tuple(row)[:5] for row in placed} == want
    sequences = defaultdict(list)
    for row in placed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= -(-sum(row["length"] for row in placed) // capacity) + 1


def test_lengths_that_leave_gaps_are_packed_over_several_steps(spark, monkeypatch):
    monkeypatch.setattr(packing, "LANE_ROWS", 40)
    lengths = np.random.default_rng(3).integers(1, 101, 400).tolist() + [60] * 50
    pieces = spark.createDataFrame([(i, x) for i, x in enumerate(lengths)], "id long, length long")
    placed = packing.pack(pieces, 100).collect()
    fill = Counter()
    for row in placed:
        fill[row["sequence_id"]] += row["length"]
    assert sorted(row["id"] for row in placed) == list(range(len(lengths))) and max(fill.values()) <= 100


def test_url_rules():
    trie = url_rules.build_trie(url_rules.PAGE_RULES)
    cases = {
        ("a.net", "/x"): "net/", ("a.example.net", "/en/1"): "example.net/en/", ("example.net", "/en"): "net/",
        ("net", "/"): "net/", ("planet", "/"): None, ("w.org", "/fr/"): "org/fr/", ("w.org", "/"): None, ("", ""): None,
        ("a.net", ""): None,
    }
    for (host, path), name in cases.items():
        assert getattr(url_rules.match(trie, host, path), "name", None) == name


def test_judged_urls(spark):
    urls = [(1, "HTTP://A.Net/x?y://z"), (2, None), (3, "no scheme"), (4, "x://b.example.com/de/#a"), (4, "x://b.example.com/de/#a")]
    found = url_rules.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), url_rules.PAGE_RULES).collect()
    assert sorted(map(tuple, found), key=lambda x: x[0]) == [
        (1, "a.net", "/x", "net/", "block"), (2, "", "", None, "allow"), (3, "", "", None, "allow"),
        *[(4, "b.example.com", "/de/", "example.com/de/", "block")] * 2,
    ]


def test_shards_are_gapless_and_growth_moves_into_the_new_one(spark):
    tree = sharding.balanced_tree(2, 2, 2)
    many = spark.range(4000).selectExpr("id AS doc_id", "cast(id AS string) AS text")
    found = sharding.place_documents(many, tree, sharding.with_new_region(tree, 8)).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 8)
    assert sorted(slots) == list(range(8)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(400 < len(x) < 600 for x in slots.values())


def plainly_without_repeats(texts, length):
    want, counts = set(), Counter()
    contents = {i: (text or "").encode() for i, text in texts}
    for content in contents.values():
        counts.update(content[i : i + length] for i in range(len(content) - length + 1))
    for i, content in contents.items():
        covered = [False] * len(content)
        for start in range(len(content) - length + 1):
            if counts[content[start : start + length]] > 1:
                covered[start : start + length] = [True] * length
        runs = sum(x and not y for x, y in zip(covered, [False, *covered], strict=False))
        want.add((i, len(content), sum(covered), runs, bytes(x for x, gone in zip(content, covered, strict=True) if not gone)))
    return want


def test_repeated_text_equals_brute_force(docs):
    length = 60
    want = plainly_without_repeats(TEXTS, length)
    found = repeated_text.without_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert {(*row[:4], bytes(row[4])) for row in found.collect()} == want
    assert repeated_text.cut_repeats(docs, length).columns == docs.columns


def test_no_task_compares_all_surroundings_of_a_frequent_string(spark, monkeypatch):
    random, line, most = np.random.default_rng(3), "a line that stands in all of these made-up texts, ", 20
    texts = []
    for i in range(200):
        before, after = ("".join(random.choice(list("abcdefgh "), 80)) for _ in range(2))
        texts.append((i, before + line + after))
        if i % 10 == 0:  # the same but for the ends, so that some windows are repeated
            texts.append((1000 + i, f"{i}" + before[20 + i // 10 :] + line + after[: i // 5]))
    compare = repeated_text.repeated_windows

    def watched(groups, length):
        def small():
            for group in groups:
                assert group.num_rows <= 2 * most
                yield group

        return compare(small(), length)

    monkeypatch.setattr(repeated_text, "SURROUNDINGS", most)
    monkeypatch.setattr(repeated_text, "repeated_windows", watched)
    found = repeated_text.without_repeats(spark.createDataFrame(texts, "doc_id long, text string"), 60)
    found = found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    want = plainly_without_repeats(texts, 60)
    assert any(removed for _, _, removed, _, _ in want)
    assert {(*row[:4], bytes(row[4])) for row in found.collect()} == want


def test_near_copies_equal_brute_force(spark, docs):
    base = [f"w{i}" for i in range(80)]
    changed = [(100 + i, " ".join([*base[:i], "new", *base[i + 1 :]])) for i in range(0, 80, 4)]
    both = docs.select("doc_id", "text").unionByName(spark.createDataFrame(changed, "doc_id long, text string"))
    sets = {}
    for i, text in [*TEXTS, *changed]:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    names = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    names[a] = names[b] = min(names[a], names[b])
    want = {(i, len(sets[i]), names[i], names[i] == i) for i in sets}
    assert rows(near_copies.near_copy_groups(both, words=3, threshold=0.85)) == want


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40)], "a long, b long")
    assert rows(connected(links)) == {(i, 1) for i in range(1, 31)} | {(40, 40), (50, 40)}


def test_token_files_round_trip(spark, docs):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    files = token_files.TokenFiles.write(docs, "doc_id", "text", text_encoder(spark, path, 2, byte_bpe.SPLIT_PATTERN), fresh_dir(spark, "test-files"))
    tokenizer, want, start = Tokenizer.from_file(path), {}, 0
    for i, text in sorted(TEXTS, key=lambda x: x[0]):
        want[i] = start, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start += len(want[i][1])
    found = files.read("doc_id").collect()
    assert {row["doc_id"]: (row["start"], np.frombuffer(bytes(row["ids"]), "<u4").tolist()) for row in found} == want


@pytest.mark.parametrize("most", [3, 300, 70_000, 20_000_000])
def test_ids_of_every_width_are_decoded(most):
    ids = np.random.default_rng(2).integers(0, most, 100_001).astype("<u4")
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_exact_copies(docs):
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    want = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert rows(exact_copies.copy_groups(docs)) == want
    twice = exact_copies.copy_groups(docs.unionByName(docs)).collect()
    assert sum(row["kept"] for row in twice) == len(groups) and len(twice) == 2 * len(TEXTS)


def test_fingerprints(docs):
    ordered = [(i, text or "") for i, text in sorted(TEXTS, key=lambda x: -x[0])]
    want = set()
    for (i, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        half = len(text) // 2
        want.add((i, len(text), hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()))
    found = fingerprints.compare_with_next(docs).collect()
    assert {tuple(row)[:3] for row in found} == want and len(found) == len(TEXTS)
    assert all(0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1 for row in found)
    prints = {row["doc_id"]: row["fingerprint"] for row in found}
    assert prints[5] == prints[4] != prints[1]


def passages_of(text):
    return set(fingerprints.Passages([text]).digests.tolist())


def plain_likeness(left, right):
    a, b = passages_of(left), passages_of(right)
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0


def test_likeness_is_the_share_of_common_passages(spark):
    """Both likenesses equal those of plain sets, and stored fingerprints give them again."""
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice([f"word{j}" for j in range(500)], n)) for n in (0, 1, 3, 12, 80, 81, 700, 9000, 40)]
    texts += [texts[6] + " and more", "\n".join(f"line {i}" for i in range(900)), None, texts[4]]
    rows = [(i % 11, text) for i, text in enumerate(texts)] + [(None, "no key"), (None, None)]
    found = fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ordered = sorted(((-1 if i is None else i, text or "") for i, text in rows), reverse=True)
    want = Counter()
    for (i, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        near = plain_likeness(text, fingerprints.edited(text, after)), plain_likeness(text, after)
        want[(None if i < 0 else i, len(text), *(round(x, 9) for x in near))] += 1
    assert Counter((row[0], row[1], round(row["near_edited"], 9), round(row["near_next"], 9)) for row in found) == want
    stored = [row["fingerprint"] for row in found], [row["edited_fingerprint"] for row in found]
    assert fingerprints.compare_fingerprints(*stored).tolist() == [row["near_edited"] for row in found]


def test_fingerprints_of_any_size_tell_which_passages_differ():
    lines = [f"line {i} of a made-up text" for i in range(2000)]
    left, right = "\n".join(lines), "\n".join(lines[1990:] + ["other"] * 3)
    cells = [fingerprints.Cells.parse(fingerprints.Cells.of(fingerprints.Passages([x])).fingerprints()) for x in (left, right)]
    _, digests, signs = fingerprints.differences(*cells)
    assert set(digests[signs == 1].tolist()) == passages_of(left) - passages_of(right)
    assert set(digests[signs == -1].tolist()) == passages_of(right) - passages_of(left)


def test_quality_on_held_out_documents(spark):
    random = np.random.default_rng(5)
    texts, good = [], []
    for i in range(900):  # made-up words; bad texts have one of three that good ones never have
        words = random.choice([f"word{j}" for j in range(60)], 40).tolist()
        good.append(int(i % 3 > 0))
        texts.append(" ".join(words if good[-1] else [*words, f"vile{i % 2}"]))
    docs = spark.createDataFrame([(i, text, "en", "a") for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, good[i], 0) for i in range(600)], "doc_id long, quality int, toxic int")
    odd = spark.createDataFrame([(1000, None, None, None), (1000, None, None, None), (1001, "", "en", "a")], docs.schema)
    found = quality.score_documents(docs.unionByName(odd), labels).collect()
    kept = {row["doc_id"]: row["kept"] for row in found}
    assert len(found) == 903 and np.mean([kept[i] == bool(good[i]) for i in range(600, 900)]) > 0.95


def test_exchange_of_labels_teaches_words_without_labels(spark):
    """Page data gives bad documents away, and co-training finds the bad words that no label has."""
    random = np.random.default_rng(6)
    rows = []
    for i in range(1500):  # made-up words; after the labelled documents, bad texts have a word of their own
        good = i % 3 > 0
        words = random.choice([f"word{j}" for j in range(60)], 40).tolist()
        words += [] if good else ["vile" if i < 300 else "nasty"]
        rows.append((i, " ".join(words), "en", ("fine" if good else "spam") if i < 1200 else "new", int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good int")
    labels = docs.where("doc_id < 300").select("doc_id", F.col("good").alias("quality"), F.lit(0).alias("toxic"))
    right = []
    for rounds in (0, 2):
        model = quality.train(docs.drop("good"), labels, "doc_id", ["source", "lang"], rounds)
        new = [row for row in rows if row[3] == "new"]
        texts = [row[1] for row in new]
        seen = quality.word_view(texts), quality.page_view(texts, [["new"] * len(new), ["en"] * len(new)])
        right.append(np.mean((quality.scores(seen[0], model.words, len(new)) > 0) == np.array([row[4] for row in new])))
    assert right[1] >= right[0] and right[1] > 0.9


def test_empty_tables(spark, docs):
    none = docs.where("false")
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tree = sharding.balanced_tree(1, 1, 2)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (
        byte_bpe.encode_documents(none, RANKS), packing.pack_documents(none, path), exact_copies.copy_groups(none),
        near_copies.near_copy_groups(none), repeated_text.without_repeats(none), fingerprints.compare_with_next(none),
        sharding.place_documents(none, tree, sharding.with_new_region(tree, 2)), quality.score_documents(none, labels),
        token_files.TokenFiles.write(none, "doc_id", "text", text_encoder(spark, path), fresh_dir(spark, "none")).read("doc_id"),
    ):
        assert found.count() == 0

"""Phrases against counts of all word sequences in plain Python."""

import re
from collections import Counter

import numpy as np

from cambio.llm import collocations

#: Made-up sentences with phrases that repeat, punctuation, capitals and odd white space.
PHRASES = ["New York city", "new york", "in spite of the", "in spite of", "Straße 7", "a\tb", "x y z w v", "naïve \U0001f600 don't", "the", "of the", "\x1c\x00 q"]


def made_up(count):
    rng = np.random.default_rng(11)
    for i in range(count):
        parts = [str(x) + str(rng.choice([" ", "  ", ", ", ". ", "\n", " \t"])) for x in rng.choice(PHRASES, int(rng.integers(0, 14)))]
        yield i, "".join(parts), [None, "en", "de", ""][i % 4 if i % 3 else 1]


def plain(docs, least, listed, covered):
    """What the operator returns, from a count of every sequence of up to four words."""
    counts, totals = {}, Counter()
    for _, text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda x: x.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, found in counts.items():
        candidates = {x: a for x, a in found.items() if len(x) > 1 and a >= least}
        kept = []
        for phrase, a in candidates.items():
            inside = any(
                100 * f >= covered * a and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
                for longer, f in candidates.items() if len(longer) > len(phrase)
            )
            if not inside:
                score, k = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, first, rest) in enumerate(sorted(kept)[:listed], 1):
            rows.append((lang, rank, phrase.decode(), -a, first, rest, totals[lang], -score))
    return sorted(rows)


def test_phrases_equal_plain_counts(spark):
    docs = [*made_up(300), (1, None, "en"), (1, "new york", "en"), (2, "word " * 5000, "fr"), (3, "", "it")]
    df = spark.createDataFrame([(*x, 0, 0) for x in docs], "doc_id long, text string, lang string, n int, w1 int")
    for least, listed in ((30, 2000), (5, 7), (1, 40)):
        found = sorted(tuple(x) for x in collocations.collocations(df, least=least, listed=listed).collect())
        assert found == plain(docs, least, listed, 80)
        assert least > 5 or found


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(none).count() == 0

"""Two tokenizers aligned, against a plain merge of their token ends."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cambio.llm import alignment
from tests.llm.conftest import TEXTS

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, x) for x in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]

#: Made-up texts that tokenizers treat specially: the mark for spaces, strings of special tokens,
#: runs of spaces and characters without a token of their own.
ODD = [
    (101, "a▁b"), (102, "<s> hi </s> <|endoftext|> <unk> <0x41>"), (103, "   three  spaces  "), (104, "tab\tand\r\nline \x00 \U0001f9ff"),
    (105, " "), (106, "nbsp\xa0　x"), (107, "中文 text ﬁ é"), (108, None), (102, "repeated id"),
]


def plain_groups(text, first, second):
    """The groups of one text, by walking over both lists of tokens."""
    if not text:
        return []
    letters = {**{chr(i): i for r in ((33, 127), (161, 173), (174, 256)) for i in range(*r)}}
    letters |= {chr(256 + n): i for n, i in enumerate(i for i in range(256) if i not in letters.values())}
    a = [(i, bytes(letters[x] for x in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return []
    ends_a, ends_b = (np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(([x for x, _ in a[i:k]], [x for x, _ in b[j:m]]))
        i, j = k, m
    return groups


def test_alignment_equals_a_plain_merge(spark):
    texts = TEXTS + ODD
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))  # the same vocabulary
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    groups = [(i, plain_groups(text, first, second)) for i, text in texts]
    counts = Counter((a[-1], b[-1]) for _, found in groups for a, b in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    want = []
    for i, found in groups:
        links = [(a[-1], b[-1]) for a, b in found]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        want.append((
            i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links), sum(counts[x] == best[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if found else "",
        ))
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in texts], "doc_id long, text string, links int, key string")
    assert sorted(tuple(x) for x in alignment.alignment_summary(docs, *PATHS).collect()) == sorted(want)
    full = {(x["doc_id"], bytes(x["a"])): x for x in alignment.align_documents(docs, *PATHS).collect()}
    for i, found in groups:
        a = [x for group, _ in found for x in group]
        row = full[i, np.array(a, "<u4").tobytes()]
        assert np.frombuffer(bytes(row["b_groups"]), "<u4").tolist() == np.cumsum([len(b) for _, b in found]).tolist()
        assert np.frombuffer(bytes(row["a_groups"]), "<u4").tolist() == np.cumsum([len(x) for x, _ in found]).tolist()


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_summary(none, *PATHS).count() == 0


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 9))
def test_pieces_of_the_merge_find_what_the_whole_finds(left, right, piece):
    a, b = (np.array(sorted(x), np.int64) for x in (left, right))
    i, j = alignment.shared_ends(a, b, piece)
    assert a[i].tolist() == b[j].tolist() == sorted(left & right)


def test_no_piece_has_a_space_after_another_letter():
    tokens = alignment.piece_tokens(open(PATHS[1], "rb").read())
    assert not [x for x in tokens.spelled if b" " in x.lstrip(b" ")]

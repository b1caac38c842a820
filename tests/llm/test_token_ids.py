"""Remembered words and pieces have the ids that the tokenizer gives for whole texts."""

import os
import random
import re
from array import array

import pytest
from tokenizers import Tokenizer

from cambio.llm.byte_bpe import SPLIT_PATTERN, WORD_PATTERN
from cambio.llm.token_ids import word_ids

FILES = [("word_bpe_49k.json", None), ("byte_bpe_50k.json", SPLIT_PATTERN)]


def opened(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.mark.parametrize("name, pattern", FILES)
def test_ids_of_odd_texts(name, pattern):
    # Made-up texts of letters, digits, quotes, control characters and white space.
    draw, letters = random.Random(5), [*map(chr, range(256)), *"'''sStTdlmrev    \n", "İ", "Σ", "é", " ", "中"]
    content = opened(name)
    memory, tokenizer = word_ids(content, pattern), Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    for _ in range(5000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 12)))
        got = b"".join(memory[x] for x in re.findall(WORD_PATTERN, text))
        assert got == array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), ascii(text)


def test_latin_words_need_no_normaliser():
    memory, asked = word_ids.__wrapped__(opened("word_bpe_49k.json"), None), []
    memory.whole = lambda text: asked.append(text) or b""
    for word in ("Plain", " Words,", "\nDon't", " déjà", " 中文"):
        memory[word]
    assert asked == [" 中文"]

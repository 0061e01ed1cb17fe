"""Token ids against those of the tokenizers library, with its files as they come."""

from __future__ import annotations

import random
import sys

import pytest
from tokenizers import Tokenizer

from custsight.llm.tokens import TextEncoder, tokenizer_file


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_library(name):
    path = tokenizer_file(name)
    library, ours = Tokenizer.from_file(path), TextEncoder(path)
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha()]
    texts = [f"a {c} b{c}d {c.upper()}x" for c in letters if ord(c) < 0x3000]
    texts += [" ".join(f"{c}a{c}" for c in letters[i:i + 500]) for i in range(0, len(letters), 500)]
    texts += ["in İstanbul now", "hello <|endoftext|> world", "<|startoftext|>", "x<|ENDOFTEXT|> y", " ", "\n", "a" * 5000]
    rng = random.Random(4)
    parts = ["the", "İ", "ß", "don't", "Ünï", " ", "  ", "\n", "\t", "12", "!", "...", "'s", "ǅ", "é", "é", "東京",
             "🎉", "<|endoftext|>", "-", "_", "A", " ", "̇", "ŉ"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(100_000)]
    wrong = [text for text in texts if ours.encode(text).tolist() != library.encode(text, add_special_tokens=False).ids]
    assert not wrong, (len(wrong), wrong[:10])

"""Domain scores against a plain model that counts n-grams in dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from custsight.llm import domain_score
from custsight.llm.domain_score import ORDERS, SMOOTHING

TEXTS = {1: "the river and the stone", 2: "", 3: None, 4: "ein fluss und ein stein", 5: "the river", 6: "ω\n\n\U0001F600 x",
         7: "".join(random.Random(2).choices("ab \n", k=700)), 8: "the river"}
TARGET = {1, 2, 7, 99}


def plain_losses(text, texts):
    """Bits a token of ``text`` under a model counted on ``texts``, over the characters of all texts."""
    def grams(t):
        t = "\n" * ORDERS + (t or "")
        return [[t[i - n:i] for n in range(1, ORDERS + 1)] for i in range(ORDERS, len(t) + 1)]

    counts = Counter(g for t in texts for own in grams(t) for g in own)
    total = sum(n for g, n in counts.items() if len(g) == 1)
    vocabulary = len({own[0] for t in TEXTS.values() for own in grams(t)}) + 1
    bits = []
    for own in grams(text):
        chance = (counts[own[0]] + 1) / (total + vocabulary)
        for gram in own[1:]:
            chance = (counts[gram] + SMOOTHING * chance) / (counts[gram[:-1]] + SMOOTHING)
        bits.append(-math.log2(min(chance, 1)))
    return sum(bits) / len(bits)


@pytest.mark.parametrize("block", [1_000_000, 50])
def test_losses_equal_those_of_a_plain_model(spark, monkeypatch, block):
    monkeypatch.setattr(domain_score, "BLOCK_CHARS", block)
    rows = [(t, i in TARGET) for i, t in TEXTS.items()]
    sums = domain_score.count_grams(spark.createDataFrame(rows, "text string, in_target boolean")).toPandas()
    model = [domain_score.GramCounts(own["gram"].to_numpy().view("uint64"), own[["target", "background"]].to_numpy())
             for _, own in sums.groupby("size")]
    for order in (list(TEXTS.values()), list(TEXTS.values())[::-1]):
        total, tokens = domain_score.losses(model, order)
        for text, loss, n in zip(order, total, tokens):
            assert n == len(text or "") + 1
            assert loss[0] / n == pytest.approx(plain_losses(text, [TEXTS[i] for i in TARGET if i in TEXTS]), abs=1e-4)
            assert loss[1] / n == pytest.approx(plain_losses(text, TEXTS.values()), abs=1e-4)
            (alone,), _ = domain_score.losses(model, [text])
            assert loss == pytest.approx(alone, abs=1e-9)

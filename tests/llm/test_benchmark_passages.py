"""Search for benchmark passages against full edit distances, on made-up texts with many repeats."""

from __future__ import annotations

import random
import time
import tracemalloc

import pytest

from custsight.llm import decontaminate
from custsight.llm.decontaminate import PassageIndex


def least_edits(item, text):
    """Edits of the best place for ``item`` in ``text``, by the whole table of distances."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[j - 1] + 1))
    return min(row)


def changed(text, edits, rng, letters):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + 1] = rng.choice(["", rng.choice(letters), chars[at] + rng.choice(letters)])
    return "".join(chars)


@pytest.mark.parametrize("letters", ["abcdefgh", "ab", "aaaaaaab-"])
@pytest.mark.parametrize("window, hits", [(1_000_000, 4_000_000), (150, 50)])
def test_found_passages_equal_brute_force(monkeypatch, letters, window, hits):
    monkeypatch.setattr(decontaminate, "WINDOW", window)
    monkeypatch.setattr(decontaminate, "MOST_HITS", hits)
    rng = random.Random(letters)
    sizes = [1, 3, 5, 9, 10, 19, 25, 40, 79, 80, 90, 120]
    items = ["".join(rng.choices(letters, k=n)) for n in sizes]
    index = PassageIndex(items)
    for round in range(8):
        parts = [changed(i, rng.randint(0, len(i) // 8), rng, letters) for i in rng.sample(items, 3)]
        text = "".join(p + "".join(rng.choices(letters, k=rng.randint(0, 150))) for p in parts)
        expected = {n: least for n, item in enumerate(items) if (least := least_edits(item, text)) <= len(item) // 10}
        assert {item: edits for item, _, _, edits in index.find(text)} == expected


def test_long_runs_of_one_character_take_little_memory():
    index = PassageIndex(["-" * 200 + "a real question, " * 12, "=" * 90, "x" + "-" * 100])
    text = "-" * 300_000
    tracemalloc.start()
    start = time.monotonic()
    # The last item is one edit from a run of dashes.
    assert [item for item, *_ in index.find(text)] == [2]
    assert [item for item, *_ in index.find(f"{text}{'=' * 81}{text}")] == [1, 2]
    assert time.monotonic() - start < 60 and tracemalloc.get_traced_memory()[1] < 400_000_000
    tracemalloc.stop()


def test_white_space_longer_than_a_window(monkeypatch):
    monkeypatch.setattr(decontaminate, "WINDOW", 100)
    item = "what is the name of the river that the old bridge of the town leads across in the end"
    text = "start " + item.replace("river", "river" + " " * 5000).upper()
    assert PassageIndex([item]).find(text) == [(0, 6, len(text), 0)]

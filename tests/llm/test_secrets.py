"""Formats against a plain search, and the network on kinds of secrets that no format knows.

All passwords, tokens and keys here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from custsight.llm import secrets
from custsight.llm.secrets import find_secrets

WORDS = "river stone quiet market window garden letter morning silver bridge".split()


def plain_findings(text: str) -> list[tuple[int, str, int]]:
    """Matches of the formats, found by trying every place in turn."""
    name = "(?:[pP][aA][sS][sS][wW](?:[oO][rR][dD]|[dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    kinds = {"assign": (name + r"""["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 8),
             "access": ("(AKIA[A-Z0-9]+)", 16), "hex": ("([0-9a-f]+)", 32)}
    found = []
    for order, (kind, (pattern, least)) in enumerate(kinds.items()):
        at = 0
        while at < len(text):
            m = re.compile(pattern).match(text, at)
            if m and len(m[1]) >= least:
                found.append((at, order, kind, m.end()))
            at = m.end() if m else at + 1
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def written(found) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in found)


def corpus():
    rng = random.Random(5)

    def draw(letters, size):
        return "".join(rng.choice(letters) for _ in range(size))

    def prose():
        return " ".join(rng.choices(WORDS, k=rng.randint(4, 9)))

    texts = []
    for i in range(400):
        # Without a name before it, a value must have a known format to count as a labelled secret.
        value = draw("0123456789abcdef", 40) if i % 2 else draw("abcdefghijklmnopqrstuvwxyz0123456789", 24)
        name = rng.choice(["token = ", "Password: ", "api_key=", *[""] * (i % 2)])
        texts.append(f"{prose()} {name}\"{value}\" {prose()}"
                     if i % 4 else f"{prose()} {draw('0123456789', 16)} {prose()}.{i} {draw('0123456789', 3)}-5550-{i} {prose()}")
    unseen = [f"{prose()} {draw('ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789', 36)} {prose()}" for _ in range(40)]
    clean = [f"{prose()} {draw('0123456789', 16)} {'/'.join(rng.sample(WORDS, 3))} {prose()}" for _ in range(40)]
    return texts, unseen, clean


def test_formats_and_unseen_kinds(spark):
    texts, unseen, clean = corpus()
    odd = ["", None, "TOKEN:short", "token=abcdefgh", "apikey'  =  'abcdefghi é", "ſecret=abcdefghi", "AKIA" + "A" * 12,
           "xAKIAB", "f" * 31, "f" * 32, "password=password=abcdefgh", "token " * 3 + "=" * 9, "a" * 200_000,
           "1b" * 100_000, "é" * 50 + " secret: 0123456789abcdef0123456789abcdef0"]
    rows = list(enumerate([*texts, *unseen, *clean, *odd, odd[3]]))
    df = spark.createDataFrame([(i if i else None, t, "x") for i, t in rows],
                               "doc_id long, text string, known string").repartition(4)
    found = {r.doc_id or 0: r for r in find_secrets(df).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        own = plain_findings(text or "") if len(text or "") < 1000 else None
        if own is not None:
            assert found[i].base_sha256 == sha256(written(own).encode()).hexdigest(), text
            assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [
                sum(k == kind for _, k, _ in own) for kind in ("assign", "access", "hex")]
            assert set(written([s]) for s in own) <= set(found[i].spans.split(","))
    first = len(texts)
    assert sum("likely" in found[i].spans for i in range(first, first + 40)) >= 34
    assert sum("likely" in found[i].spans for i in range(first + 40, first + 80)) <= 2


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "token=abcdefgh"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.spans) for r in find_secrets(df).collect()} == {(1, "assign:0:14"), (2, "")}
    assert find_secrets(df.limit(0)).collect() == []


def test_learning_from_several_parts(spark, monkeypatch):
    monkeypatch.setattr(secrets, "PART_ROWS", 400)
    monkeypatch.setattr(secrets, "LEAST_ROWS", 100)
    texts, unseen, clean = corpus()
    df = spark.createDataFrame(list(enumerate([*unseen, *clean, *texts])), "doc_id long, text string").repartition(4)
    found = {r.doc_id: "likely" in r.spans for r in find_secrets(df).collect()}
    assert sum(found[i] for i in range(40)) >= 34 and sum(found[i] for i in range(40, 80)) <= 2


def test_every_candidate_is_learned_from(spark):
    rows = spark.range(25_030).select(F.rpad(F.col("id").cast("string"), 72, "x").cast("binary").alias("window"),
                                      (F.col("id") < 30).alias("known"))
    parts = [secrets._unpacked(row) for row in secrets._parts(rows, {True: 30, False: 25_000}).collect()]
    seen = Counter((code.tobytes(), bool(known)) for part in parts for code, known in zip(part.codes, part.known))
    assert len(parts) == 3 and set(seen) == {(bytes(r.window), r.known) for r in rows.collect()}
    assert all(n == 1 for (_, known), n in seen.items() if not known)
    # The few secrets are in all parts, but each counts once for the threshold, as all others do.
    assert all(part.known.sum() == 30 for part in parts) and sum((part.known & part.first).sum() for part in parts) == 30
    assert sum(part.first.sum() for part in parts) == 25_030


def test_threshold_and_later_windows_come_from_all_candidates(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(secrets, "_calibrate", lambda logit, truth, count, recall: counted.append(count.sum()) or ((1.0, 0.0), 0.5))
    # Made-up values: 40 known ones of two different windows each, and 30 others of one.
    rng = random.Random(3)
    texts = [f"key {''.join(rng.choices('0123456789abcdef', k=70))} end" for _ in range(40)]
    texts += [f"see {'/'.join(rng.choices(WORDS, k=3))}/{i} end" for i in range(30)]
    found = secrets.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    # A network may drop some of the others as doubtful, but no known value.
    assert secrets.fit_secret_model(found, steps=150) and 80 < counted[0] <= 110

"""Document quality by weak supervision.

Simple rules each vote that a text is good or bad, or abstain.  They overlap, so that
each kind of poor text is seen by several.  No rule is trusted beforehand: expectation maximisation over the votes of all documents
estimates how often each rule votes which way on good and on bad texts, and a
document's probability of being good follows from all of its votes together.
Fixed base limits reject very short and very repetitive texts outright.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custsight.workspace import materialize, ship_package

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: (name, measure, good up to, bad from): a rule abstains between its two limits.
SHARE_RULES = (
    ("symbols", "symbols_per_word", 0.05, 0.2),
    ("repetition", "repeated_words", 0.15, 0.4),
    ("capitals", "capital_letters", 0.15, 0.4),
    ("shouting", "exclaimed_words", 0.05, 0.2),
    ("repeated_lines", "repeated_lines", 0.1, 0.5),
    ("monotony", "commonest_word", 0.12, 0.3),
    ("vocabulary", "recurring_words", 0.7, 0.9),
    ("odd_words", "odd_endings", 0.1, 0.3),
    ("odd_characters", "odd_characters", 0.03, 0.1),
)
#: (name, measure, bad below, good from, good to, bad above).
RANGE_RULES = (
    ("word_length", "mean_word", 2.0, 3.0, 10.0, 14.0),
    ("sentence_length", "words_per_stop", 1.5, 3.0, 60.0, 200.0),
)
RULES = tuple(r[0] for r in (*SHARE_RULES, *RANGE_RULES))

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FEATURES = ", ".join(f"{c} long" for c in _COUNTS) + ", votes string"


def repeated_words(words: list) -> int:
    """Words that lie in a three-word window found at least twice, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    starts = np.fromiter((seen[w] > 1 for w in windows), dtype=bool, count=len(windows))
    inside = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        inside[shift:shift + len(starts)] |= starts
    return int(inside.sum())


def describe(text: str | None) -> tuple:
    """The five counts of a text and its votes, one character a rule: g(ood), b(ad) or - (abstains)."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    if not n:
        return 0, 0, 0, 0, 0, "-" * len(RULES)
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = (n, len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
              len(lines) - len(set(lines)), repeated_words(words))
    letters = max(1, sum(map(str.isalpha, text)) if not text.isascii()
                  else len(raw) - len(raw.translate(None, _LETTERS)))
    stops = raw.count(b".") + raw.count(b"?") + raw.count(b"!")
    seen = Counter(words)
    measures = {
        "symbols_per_word": counts[2] / n,
        "repeated_words": counts[4] / n,
        "capital_letters": (len(raw) - len(raw.translate(None, _CAPITALS))) / letters,
        "exclaimed_words": raw.count(b"!") / n,
        "repeated_lines": counts[3] / len(lines),
        "commonest_word": max(seen.values()) / n,
        "recurring_words": 1 - len(seen) / n,
        "odd_endings": sum(w[-1] in _ODD for w in words) / n,
        "odd_characters": (len(raw) - len(raw.translate(None, _ODD))) / counts[1],
        "mean_word": counts[1] / n,
        "words_per_stop": n / max(1, stops),
    }
    votes = [_vote(measures[m], None, None, good, bad) for _, m, good, bad in SHARE_RULES]
    votes += [_vote(measures[m], low, least, most, high) for _, m, low, least, most, high in RANGE_RULES]
    return *counts, "".join(votes)


_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LETTERS = _CAPITALS + _CAPITALS.lower()
#: Characters that rarely end a word of prose.
_ODD = b"!#$%&*+/<=>@[\\]^_`{|}~"


def _vote(x: float, low: float | None, least: float | None, most: float, high: float) -> str:
    if x >= high or low is not None and x < low:
        return "b"
    return "g" if x <= most and (least is None or x >= least) else "-"


@dataclass(frozen=True)
class RuleModel:
    """Estimated share of good texts, and log odds that each vote of each rule adds."""

    prior: float
    odds: tuple[dict[str, float], ...]

    def probability(self, votes: Column) -> Column:
        """Probability that a text with these votes is good."""
        total = F.lit(float(np.log(self.prior / (1 - self.prior))))
        for at, odds in enumerate(self.odds):
            vote = F.substring(votes, at + 1, 1)
            total = total + F.when(vote == "g", odds["g"]).when(vote == "b", odds["b"]).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(votes: DataFrame, rounds: int = 200) -> RuleModel:
    """Estimate the rules' accuracies from the vote strings of all documents (column ``votes``).

    Spark counts each combination of votes.  There are at most 3 to the power of
    the number of rules, so the driver gets a small table whatever the input.
    An empty table gives a model in which every vote counts for little.
    """
    seen = votes.groupBy("votes").count().toPandas()
    table = np.array([list(v) for v in seen["votes"]]).reshape(len(seen), len(RULES))
    weight = seen["count"].to_numpy(dtype=float)
    good, bad = table == "g", table == "b"
    belief = np.where(bad.any(axis=1), 0.1, 0.9)
    prior, odds = 0.5, []
    for _ in range(rounds):
        sides = []
        for share in (belief * weight, (1 - belief) * weight):
            # One made-up text a vote keeps chances off 0 and 1.
            g, b = share @ good + [1.0] * len(RULES), share @ bad + [1.0] * len(RULES)
            sides.append((g / (g + b), b / (g + b)))
        total = weight.sum()
        prior = float((belief @ weight + 1) / (total + 2))
        gain_good, gain_bad = (np.log(sides[0][k] / sides[1][k]) for k in (0, 1))
        logit = np.log(prior / (1 - prior)) + good @ gain_good + bad @ gain_bad
        new = 1 / (1 + np.exp(-logit))
        odds = [{"g": float(a), "b": float(b)} for a, b in zip(gain_good, gain_bad)]
        settled = len(new) == 0 or np.abs(new - belief).max() < 1e-6
        belief = new
        if settled:
            break
    return RuleModel(prior, tuple(odds))


def rule_features(text: Column) -> Column:
    """The counts and votes of a text column as one struct."""

    @F.pandas_udf(_FEATURES)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([describe(t) for t in texts], columns=[*_COUNTS, "votes"])

    return of.asNondeterministic()(text)


def _base_failed(f: str = "") -> Column:
    n, repeated = F.col(f"{f}n_words"), F.col(f"{f}n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text).

    Returns doc_id, the five counts, ``base_failed``, ``quality`` (probability
    that the text is good) and ``kept``.  Null and empty texts have no words and
    fail the base limits.  Repeated rows are judged each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    found = materialize(docs.select("doc_id", rule_features(F.col("text")).alias("f"))
                        .select("doc_id", "f.*"), "quality-features")
    model = fit_rules(found.where(~_base_failed()))
    return (found.withColumn("base_failed", _base_failed())
            .withColumn("quality", model.probability(F.col("votes")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the base limits and is probably good, unchanged.

    Texts are read twice, once to estimate the rules and once to judge, so that
    no text is shuffled or stored in between.
    """
    ship_package(docs.sparkSession)
    features = docs.select(rule_features(F.col("text")).alias("f"))
    model = fit_rules(features.where(~_base_failed("f.")).select("f.votes"))
    judged = docs.select(F.struct(*docs.columns).alias("row"), rule_features(F.col("text")).alias("f"))
    return judged.where(~_base_failed("f.") & (model.probability(F.col("f.votes")) >= 0.5)).select("row.*")

"""How much a text reads like a target domain: cross-entropy difference of two n-gram models.

One model is counted on texts of the target domain, the other on all texts.  Both
are character n-gram models over the same vocabulary, with the same orders and
smoothing, so their losses can be compared token by token.  A text's score is the mean
over its tokens of target loss minus background loss, in bits; the lower, the closer to
the target.

Every n-gram has a count of its own.  Tasks count what they read, Spark adds the counts up,
and the sums go back to the tasks for scoring, so the models grow with the number of
different n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custsight.workspace import ship_package

ORDERS = 4
#: Characters worked on at a time, which bounds memory for long texts.
BLOCK_CHARS = 1_000_000
#: Weight of an n-gram's shorter history against its own counts.
SMOOTHING = 5.0
#: Counts that a task gathers before it adds them up.
HELD_COUNTS = 2_000_000
#: Stands before each text, so that its first characters have a history that is the same for all texts.
_MARK = "\n" * ORDERS
#: Characters at the start of each part that only serve as history.
_LEAD = ORDERS - 1
_MIX = 0x9E3779B97F4A7C15


def gram_keys(text: str) -> Iterator[np.ndarray]:
    """For orders 1, 2, ... and each character of a text a 64-bit key of the n-gram that ends there."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    grams = codes
    for _ in range(ORDERS):
        yield grams
        longer = codes.copy()
        longer[1:] += (grams[:-1] + np.uint64(1)) * np.uint64(_MIX)
        grams = longer


class GramCounts:
    """Looks up the counts of n-grams of one order, (target, background); unseen ones have zeros."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys = keys.astype(np.uint64)
        self.counts = np.vstack([counts, np.zeros((1, 2))]).astype(np.float32)
        self.total = counts.sum(axis=0, dtype=np.float64)
        self.bits = (2 * len(keys) + 1).bit_length()
        self.rows = np.full(1 << self.bits, -1, dtype=np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._first(self.keys)
        while len(left):
            free = self.rows[at] < 0
            self.rows[at[free]] = left[free]
            lost = self.rows[at] != left
            left, at = left[lost], self._next(at[lost])

    def _first(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(32))) * np.uint64(_MIX)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, at: np.ndarray) -> np.ndarray:
        return (at + 1) & ((1 << self.bits) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros((len(keys), 2), dtype=np.float32)
        at = self._first(keys)
        rows = self.rows[at]
        left = np.flatnonzero((rows >= 0) & (self.keys[rows] != keys))
        while len(left):
            at[left] = self._next(at[left])
            rows[left] = own = self.rows[at[left]]
            left = left[(own >= 0) & (self.keys[own] != keys[left])]
        return self.counts[rows]


def blocks(texts: Iterable[str | None]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(text, numbers, starts): texts strung together after marks, long ones over several blocks.

    ``numbers`` are the texts in a block and ``starts`` where each part begins in it.  The first
    _LEAD characters of a part are history for what follows and not counted themselves:
    marks, or the end of the part before.
    """
    parts, numbers, starts, size = [], [], [], 0
    for number, text in enumerate(texts):
        text = _MARK + (text or "")
        for at in range(0, len(text) - _LEAD, BLOCK_CHARS):
            part = text[at:at + BLOCK_CHARS + _LEAD]
            parts.append(part)
            numbers.append(number)
            starts.append(size)
            size += len(part)
            if size >= BLOCK_CHARS:
                yield "".join(parts), np.array(numbers), np.array(starts)
                parts, numbers, starts, size = [], [], [], 0
    if parts:
        yield "".join(parts), np.array(numbers), np.array(starts)


def _counted(size: int, starts: np.ndarray) -> np.ndarray:
    """Which characters of a block are tokens of their text."""
    own = np.ones(size, dtype=bool)
    own[np.add.outer(starts, np.arange(_LEAD)).ravel()] = False
    return own


def count_grams(texts: DataFrame) -> DataFrame:
    """(size, gram, background, target): counts of each n-gram of ``texts`` (text, in_target)."""

    def added(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(parts).groupby(["size", "gram"], as_index=False, sort=False).sum()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for batch in batches:
            for side in (0, 1):
                for text, _, starts in blocks(batch["text"][batch["in_target"] == bool(side)]):
                    counted = _counted(len(text), starts)
                    for size, keys in enumerate(gram_keys(text), 1):
                        own, n = np.unique(keys[counted], return_counts=True)
                        parts.append(pd.DataFrame({"size": np.int32(size), "gram": own.view(np.int64),
                                                   "background": n, "target": n * side}))
                        held += len(own)
                    if held > HELD_COUNTS:
                        parts = [added(parts)]
                        held = len(parts[0])
                        if held > HELD_COUNTS // 2:
                            yield parts[0]
                            parts, held = [], 0
        if parts:
            yield added(parts)

    parts = texts.select("text", "in_target").mapInPandas(count, "size int, gram long, background long, target long")
    return parts.groupBy("size", "gram").agg(F.sum("background").alias("background"), F.sum("target").alias("target"))


def losses(model: list[GramCounts], texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Summed loss in bits of each text under the target and the background model, and its number of tokens."""
    total, tokens = np.zeros((len(texts), 2)), np.zeros(len(texts), dtype=np.int64)
    # All characters seen, and one for those that aren't.
    vocabulary = len(model[0].keys) + 1
    for text, numbers, starts in blocks(texts):
        for order, keys in enumerate(gram_keys(text)):
            seen = model[order].find(keys)
            if not order:
                chance = ((seen + 1) / (model[0].total + vocabulary)).astype(np.float32)
            else:
                # The history of an n-gram is the shorter one that ends a character earlier.
                chance[1:] = (seen[1:] + SMOOTHING * chance[1:]) / (history[:-1] + SMOOTHING)
            history = seen
        bits = -np.log2(np.minimum(chance, 1)) * _counted(len(text), starts)[:, None]
        np.add.at(total, numbers, np.add.reduceat(bits, starts, axis=0, dtype=np.float64))
        np.add.at(tokens, numbers, np.diff(np.r_[starts, len(text)]) - _LEAD)
    return total, tokens


def score_domain(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text) against the domain of the documents named in ``target_ids`` (doc_id).

    Returns doc_id, ``n_tokens``, ``target_loss``, ``background_loss`` (bits a token) and
    ``score``, their difference.  A text's tokens are its characters and the
    mark before it, which is all that null and empty texts have.  A text has the same score
    whatever texts are scored with it.  With no
    target documents both models are uniform or background only, and scores say
    nothing.  Repeated rows are scored each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    wanted = target_ids.select("doc_id").distinct().withColumn("in_target", F.lit(True))
    # The target grows with the documents, so the join is planned for that at every size.
    texts = docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left").select(
        "text", F.coalesce("in_target", F.lit(False)).alias("in_target"))
    sums = count_grams(texts).toPandas()
    model = []
    for size in range(1, ORDERS + 1):
        own = sums[sums["size"] == size]
        model.append(GramCounts(own["gram"].to_numpy(np.int64).view(np.uint64),
                                own[["target", "background"]].to_numpy(np.float64)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_tokens long, target_loss double, background_loss double")
    def score(texts: pd.Series) -> pd.DataFrame:
        loss, tokens = losses(shared.value, list(texts))
        return pd.DataFrame({"n_tokens": tokens, "target_loss": loss[:, 0] / tokens,
                             "background_loss": loss[:, 1] / tokens})

    scored = docs.select("doc_id", score.asNondeterministic()(F.col("text")).alias("s")).select("doc_id", "s.*")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))

"""Finding benchmark passages in documents, small edits included.

A passage of m characters that appears with at most k edits still shares at least
m + 1 - q (k + 1) of its q-grams with the text, on diagonals (text position
minus passage position) that lie at most k apart.  So shared q-grams are
counted in overlapping bands of diagonals, and only where a band reaches that
number an alignment restricted to the band decides.  Nothing within the edit budget
is missed.

Texts are compared without regard to case or the amount of white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custsight.workspace import ship_package

#: Lengths of q-grams, powers of two; the first that finds all edits of a passage is used.
GRAMS = (8, 4)
EDIT_SHARE = 0.1
#: Benchmark characters searched in one pass over the documents; more take more passes.
BLOCK_CHARS = 4_000_000
#: Characters of a document looked at in one go, which bounds memory for very long texts.
WINDOW = 1_000_000
#: Hits of q-grams looked at in one go.
MOST_HITS = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 22


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Lower-case code point of each code point below 2^16, white space as a space."""
    chars = [chr(c) for c in range(1 << 16)]
    return np.array([32 if c.isspace() else ord(low) if len(low := c.lower()) == 1 else ord(c)
                     for c in chars], dtype=np.uint32)


def normalize(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case with runs of white space as one space, and their places in ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(codes < 1 << 16, _folded()[np.minimum(codes, (1 << 16) - 1)], codes)
    space = codes == 32
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    places = np.flatnonzero(keep)
    return codes[places], places


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` characters from each place on."""
    h, width, base = codes.astype(np.uint64) + np.uint64(1), 1, _BASE
    while width < gram:
        h = h[:-width] * np.uint64(base) + h[width:] if len(h) > width else h[:0]
        width, base = 2 * width, base * base % (1 << 64)
    return h


def banded_distance(pattern: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """(edits, end) of the best place for all of ``pattern`` in ``text`` on diagonals low to high."""
    diagonals = np.arange(low, high + 1)
    steps = np.arange(len(diagonals))
    padded = np.r_[np.zeros(max(0, -low), np.uint32), text,
                   np.zeros(max(0, high + len(pattern) - len(text)) + 1, np.uint32)]
    shift = low + max(0, -low)
    cost = np.zeros(len(diagonals), dtype=np.int64)
    for i, char in enumerate(pattern):
        same = cost + (padded[shift + i:shift + i + len(diagonals)] != char)
        same[:-1] = np.minimum(same[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(same - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), int(min(len(text), max(0, diagonals[best] + len(pattern))))


class PassageIndex:
    """A bounded set of passages, ready to search texts for them.

    Passages are searched by q-grams of eight characters, or of four where eight would not find
    all edits within budget.  Those too short for any edit are searched as they are.
    """

    def __init__(self, passages: list[str | None], edit_share: float = EDIT_SHARE):
        codes = [_trim(normalize(p or "")[0]) for p in passages]
        self.margin = 2 * max(map(len, codes), default=0) + 2
        self.short: list[tuple[int, np.ndarray]] = []
        by_gram: dict[int, list[tuple[int, np.ndarray, int]]] = {}
        for item, own in enumerate(codes):
            edits = int(len(own) * edit_share)
            gram = next((g for g in GRAMS if _least_shared(len(own), edits, g) >= max(1, len(own) // 8)), None)
            if gram:
                by_gram.setdefault(gram, []).append((item, own, edits))
            elif len(own):
                if edits:
                    raise ValueError(f"edit_share {edit_share} is too large to search for")
                self.short.append((item, own))
        self.indexes = [_GramIndex(gram, *zip(*own)) for gram, own in by_gram.items()]

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(passage, start, end, edits) in characters of ``text``, the best place of each passage."""
        codes, origin = normalize(text or "")
        found: dict[int, tuple[int, int, int, int]] = {}
        for item, own in self.short:
            if (at := _exact(codes, own)) is not None:
                found[item] = item, at, at + len(own), 0
        for at in range(0, len(codes), WINDOW):
            for index in self.indexes:
                for item, start, end, edits in index.find(codes[at:at + WINDOW + self.margin], self.margin):
                    if item not in found or edits < found[item][3]:
                        found[item] = item, at + start, at + end, edits
        return [(item, int(origin[start]), int(origin[end - 1]) + 1, edits)
                for item, start, end, edits in (found[item] for item in sorted(found))]


def _least_shared(size: int, edits: int, gram: int) -> int:
    """How many of a passage's q-grams stay whole whatever the edits."""
    return size + 1 - gram * (edits + 1)


def _exact(codes: np.ndarray, pattern: np.ndarray) -> int | None:
    """The first place of ``pattern`` in ``codes``."""
    text, wanted, at = codes.tobytes(), pattern.tobytes(), -1
    while (at := text.find(wanted, at + 1)) >= 0:
        if at % 4 == 0:
            return at // 4
    return None


class _GramIndex:
    """The q-grams of one length of some passages."""

    def __init__(self, gram: int, numbers: tuple[int, ...], codes: tuple[np.ndarray, ...], edits: tuple[int, ...]):
        self.gram, self.numbers, self.codes, self.edits = gram, numbers, codes, edits
        self.needed = np.array([_least_shared(len(c), e, gram) for c, e in zip(codes, edits)])
        grams = [gram_hashes(c, gram) for c in codes]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.items = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.places = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[self._slot(self.hashes)] = True
        self.band = max(edits) + 1

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(_BASE)) >> np.uint64(64 - _FILTER_BITS)

    def find(self, codes: np.ndarray, margin: int) -> list[tuple[int, int, int, int]]:
        """(passage, start, end, edits) in ``codes``; a text with very many hits is searched in halves.

        Halves overlap by ``margin``, which holds any passage with its edits.
        """
        hashes = gram_hashes(codes, self.gram)
        at = np.flatnonzero(self.seen[self._slot(hashes)])
        first = np.searchsorted(self.hashes, hashes[at], "left")
        count = np.searchsorted(self.hashes, hashes[at], "right") - first
        if count.sum() < self.needed.min():
            return []
        own = np.flatnonzero(count)
        own = own[self._ends(at[own], first[own])]
        at, first, count = at[own], first[own], count[own]
        hits = int(count.sum())
        half = len(codes) // 2
        if hits > MOST_HITS and half > 2 * margin:
            right = [(item, half + start, half + end, edits)
                     for item, start, end, edits in self.find(codes[half:], margin)]
            return self.find(codes[:half + margin], margin) + right
        hit = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(hits)
        return self._banded(codes, self.items[hit], self.places[hit], np.repeat(at, count))

    def _ends(self, at: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """Which hits are the first or last of their q-gram within a stretch as long as a band is wide.

        Those between fall into the same bands, so a run of one character costs no more than its bands.
        """
        stretch = at // self.band
        order = np.lexsort((gram, stretch))
        new = (np.diff(gram[order]) != 0) | (np.diff(stretch[order]) != 0)
        return np.sort(order[np.r_[True, new] | np.r_[new, True]])

    def _banded(self, codes: np.ndarray, item: np.ndarray, place: np.ndarray, at: np.ndarray) -> list:
        """Verified passages among hits of q-grams at ``place`` in ``item`` and ``at`` in the text."""
        enough = (np.bincount(item, minlength=len(self.needed)) >= self.needed)[item]
        if not enough.any():
            return []
        item, place, band = item[enough], place[enough], (at - place)[enough] // self.band
        # Each hit counts in two overlapping bands, so some band holds all diagonals of a passage.
        item, place, band = np.r_[item, item], np.r_[place, place], np.r_[band, band - 1]
        _, own, count = np.unique(item << 40 | band + (1 << 39), return_inverse=True, return_counts=True)
        enough = count[own] >= self.needed[item]
        if not enough.any():
            return []
        # A frequent q-gram may be in the band many times; each place of the passage counts once.
        hits = np.stack([item[enough], band[enough], place[enough]])
        hits = hits[:, np.lexsort(hits[::-1])]
        new = np.r_[True, (hits[:, 1:] != hits[:, :-1]).any(axis=0)]
        item, band, _ = hits[:, new]
        starts = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (band[1:] != band[:-1])])
        enough = starts[np.diff(np.r_[starts, len(item)]) >= self.needed[item[starts]]]
        out, known = [], {}
        for item, band in zip(item[enough].tolist(), band[enough].tolist()):
            slack, low = self.edits[item], band * self.band
            begin = max(0, low - slack)
            region = codes[begin:low + 2 * self.band + len(self.codes[item]) + slack]
            # Repetitive texts have the same region over and over.
            key = item, low - begin, region.tobytes()
            if key not in known:
                known[key] = self._verify(region, item, low - begin)
            if known[key]:
                start, end, edits = known[key]
                out.append((self.numbers[item], begin + start, begin + end, edits))
        return out

    def _verify(self, region: np.ndarray, item: int, low: int) -> tuple[int, int, int] | None:
        """(start, end, edits) of a passage in the band of diagonals that begins at ``low``."""
        pattern, slack = self.codes[item], self.edits[item]
        if (exact := _exact(region, pattern)) is not None:
            return exact, exact + len(pattern), 0
        edits, end = banded_distance(pattern, region, low - slack, low + 2 * self.band - 1 + slack)
        if edits > slack or not end:
            return None
        back = region[:end][::-1]
        _, length = banded_distance(pattern[::-1], back, -slack, slack)
        return end - max(1, length), end, edits


def _trim(codes: np.ndarray) -> np.ndarray:
    text = np.flatnonzero(codes != 32)
    return codes[text[0]:text[-1] + 1] if len(text) else codes[:0]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[list, PassageIndex]]:
    """(ids, index) for parts of the benchmark of about ``block_chars`` characters."""
    benchmark = benchmark.select("item_id", "text").distinct()
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // block_chars)
    for part in range(parts):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = own.orderBy("item_id", "text").collect()
        yield [r.item_id for r in rows], PassageIndex([r.text for r in rows])


def _found(text: Column, ids: list, index: PassageIndex, id_type: str) -> Column:
    @F.pandas_udf(f"array<struct<item_id {id_type}, start int, end int, edits int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": ids[item], "start": start, "end": end, "edits": edits}
                           for item, start, end, edits in index.find(t)] for t in texts], dtype=object)

    return of.asNondeterministic()(text)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Benchmark items found in ``docs``: (doc_id, item_id, start, end, edits), a row per document and item.

    ``start`` and ``end`` are characters of the text; the best place is given where
    an item appears more than once.  Null texts hold nothing, and null or blank items
    are in no text.  A tenth of an item's characters may differ, so items under ten are found as they are.  Repeated documents give repeated results, repeated
    benchmark rows count once, and other columns are ignored.  The benchmark is searched in blocks of bounded size, one
    pass over the documents each.
    """
    ship_package(docs.sparkSession)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    found = [docs.select("doc_id", F.explode(_found(F.col("text"), ids, index, id_type)).alias("hit"))
             .select("doc_id", "hit.*") for ids, index in _blocks(benchmark, block_chars)]
    if not found:
        nothing = F.array().cast(f"array<struct<item_id {id_type}, start int, end int, edits int>>")
        found = [docs.select("doc_id", F.explode(nothing).alias("hit")).select("doc_id", "hit.*")]
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; other rows stay unchanged."""
    ship_package(docs.sparkSession)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    for ids, index in _blocks(benchmark, block_chars):
        docs = docs.where(F.size(_found(F.col("text"), ids, index, id_type)) == 0)
    return docs

"""Near-duplicate documents by SimHash fingerprints and anchor points.

A document's fingerprint has one bit per bit of its shingles' hashes, set where
more than half of the hashes have it set.  Two documents are linked when their
fingerprints differ in at most three bits.

Links are found with anchor points.  Two fingerprints at most three bits apart
are at most one bit apart in their lower or in their upper 31 bits.  The anchors
of a 31-bit half are the words of the Hamming(31, 26) code, which covers all
31-bit words with radius one.  Each fingerprint is copied to every anchor within
the covering radius plus the half's share of the threshold, 1 + 1 bits: 16
anchors for most halves.  The anchor nearest to one of the two fingerprints then
always holds both, so comparing the fingerprints of each anchor misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custsight.operators.components import connected_components
from custsight.workspace import materialize, ship_package

#: Most differing bits of a link.  The anchors below are laid out for this distance.
MAX_BITS = 3
_HALF = 31
#: Fingerprints of one anchor that are compared in one go; larger anchors are compared block by block.
ANCHOR_BLOCK = 20_000


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text; 0 for null or a text without words.

    A-Z are lower-cased; words are what stands between ASCII white space.  A
    text with fewer words than a shingle has one shingle, the whole sequence.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, seed) for s in shingles], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """The fingerprint of a text column as a long (the 64 bits, signed)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(t, shingle_words, seed) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return of.asNondeterministic()(text)


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every code word at most two bits from each 31-bit word."""
    syndrome = np.zeros(len(words), dtype=np.int64)
    for bit in range(_HALF):
        syndrome ^= ((words >> bit) & 1) * (bit + 1)
    at = np.flatnonzero(syndrome == 0)
    rows, found = [at], [words[at]]
    for first in range(1, _HALF + 1):
        second = syndrome ^ first
        at = np.flatnonzero((second == 0) | (second > first))
        other = np.where(second[at] > 0, np.left_shift(1, np.maximum(second[at] - 1, 0)), 0)
        rows.append(at)
        found.append(words[at] ^ (1 << (first - 1)) ^ other)
    return np.concatenate(rows), np.concatenate(found)


def _to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fp"].to_numpy(dtype=np.int64)
        for half in (0, 1):
            rows, found = anchors((prints >> (half * 32)) & ((1 << _HALF) - 1))
            yield pd.DataFrame({"anchor": found | (half << _HALF), "fp": prints[rows]})


def _forest(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one group, one fewer than each part has members."""
    rest = prints
    while len(rest):
        front, rest = [rest[:1]], rest[1:]
        while front and len(rest):
            for one in front.pop():
                near = np.bitwise_count(rest ^ one) <= MAX_BITS
                if near.any():
                    hit, rest = rest[near], rest[~near]
                    yield np.full(len(hit), one), hit
                    front.append(hit)


def _links(keys: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    for start, size in zip(starts[sizes > 4], sizes[sizes > 4]):
        yield from _forest(prints[start:start + size])
    small = np.repeat(sizes <= 4, sizes)
    keys, prints = keys[small], prints[small]
    for gap in (1, 2, 3):
        a, b = prints[:-gap], prints[gap:]
        hit = (keys[:-gap] == keys[gap:]) & (np.bitwise_count(a ^ b) <= MAX_BITS)
        yield a[hit], b[hit]


def _compare(batches: Iterator[pd.DataFrame], block: int | None) -> Iterator[pd.DataFrame]:
    """Links (a, b) within each anchor of a partition sorted by anchor.

    An anchor with more than ``block`` fingerprints isn't compared here: its
    rows come back as (a = fingerprint, anchor, part), cut into parts of at most
    that size.
    """
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    large, parts = None, 0

    def linked(keys, prints):
        found = [x for x in _links(keys, prints) if len(x[0])] if len(keys) else []
        if found:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "anchor": None, "part": None})

    def left(prints):
        return pd.DataFrame({"a": prints.view(np.int64), "b": None, "anchor": large, "part": parts})

    for batch in batches:
        keys = np.r_[keys, batch["anchor"].to_numpy(dtype=np.int64)]
        prints = np.r_[prints, batch["fp"].to_numpy(dtype=np.int64).view(np.uint64)]
        if not len(keys):
            continue
        if large is not None and (own := int((keys == large).sum())) < len(keys):
            if own:
                parts += 1
                yield left(prints[:own])
            keys, prints, large = keys[own:], prints[own:], None
        last = int(np.searchsorted(keys, keys[-1]))
        yield from linked(keys[:last], prints[:last])
        keys, prints = keys[last:], prints[last:]
        while block and len(keys) > block:
            parts = parts + 1 if large is not None else 0
            large = int(keys[0])
            yield left(prints[:block])
            keys, prints = keys[block:], prints[block:]
        if large is not None:
            parts += 1
            yield left(prints)
            keys, prints = keys[:0], prints[:0]
    yield from linked(keys, prints)


def _compared(rows: DataFrame, block: int | None) -> DataFrame:
    return (rows.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(lambda batches: _compare(batches, block), "a long, b long, anchor long, part int"))


def fingerprint_links(prints: DataFrame, anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` (fp, distinct) at most three bits apart.

    Chains of the returned links join everything that is linked; links that
    add nothing to that within an anchor are left out.
    """
    ship_package(prints.sparkSession)
    found = materialize(_compared(prints.select("fp").mapInPandas(_to_anchors, "anchor long, fp long"),
                                  anchor_block), "simhash-links")
    links = found.where("anchor is null").select("a", "b")
    large = found.where("anchor is not null")
    if not large.isEmpty():
        # Every pair of an anchor's parts meets once, each pair in a group of its own.
        parts = large.groupBy("anchor").agg(F.max("part").alias("last"))
        pairs = (large.join(parts, "anchor")
                 .select("a", "anchor", "part", F.explode(F.sequence(F.lit(0), "last")).alias("other"))
                 .select(F.xxhash64("anchor", F.least("part", "other"), F.greatest("part", "other"))
                         .alias("anchor"), F.col("a").alias("fp")))
        links = links.unionByName(_compared(pairs, None).select("a", "b"))
    return links.distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """Group near-duplicate documents: (doc_id, text_key, fp, component, component_id), one row per row of ``docs``.

    ``component`` is the group's own key, the smallest fingerprint that chains of
    links reach, and ``component_id`` the smallest doc_id in the group.  Groups can
    share a ``component_id`` where documents share a doc_id or have none.
    ``text_key`` tells apart rows that share a doc_id.  Null and empty texts have fingerprint zero and are linked like any
    other; rows without a doc_id get the group's smallest, or null if it has none.
    Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    own = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                                  fingerprint(F.col("text"), shingle_words, seed).alias("fp")), "simhash")
    prints = own.groupBy("fp").agg(F.min("doc_id").alias("least"))
    groups = connected_components(fingerprint_links(prints))
    linked = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = materialize(linked.join(least, "component").select("fp", "component", "component_id"),
                        "simhash-groups")
    return own.join(named, "fp").select("doc_id", "text_key", "fp", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id.

    Of a group's rows that share that doc_id, or that all have none, one stays.  All columns are kept as they are.
    """
    groups = near_duplicates(docs, shingle_words, seed)
    id_key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    first = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), id_key.alias("id"), "text_key")).alias("first"))
    first = first.select(F.col("first.id").alias("id"), F.col("first.text_key").alias("key"))
    rows = docs.select(id_key.alias("id"), F.xxhash64("text").alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(first, ["id", "key"]).dropDuplicates(["id", "key"]).select("row.*")

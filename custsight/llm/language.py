"""Languages of words and texts with a linear-chain conditional random field.

Words are labelled in their order, so a text may change language on the way.  A
word speaks for a language through its affixes, character n-grams and itself as a
lexicon entry, and learned transitions say how likely the next word is in the same
language.  Forward-backward gives each word's probability of each language; a text's
language is the one with most words.

Features are hashed into tables of fixed size, and all steps work on arrays of many
words at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custsight.workspace import ship_package

SLOTS = 1 << 18
#: Words labelled as one chain; longer texts are cut into such chains.
CHAIN = 64
#: Most characters worked on at a time, which bounds memory for long texts.
BLOCK_CHARS = 1_000_000
#: Labelled texts that are learned from, and the longest of them.
SAMPLE_TEXTS, SAMPLE_CHARS = 2_000, 20_000
UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(1 << 17)])


def _slots(keys: np.ndarray, family: int) -> np.ndarray:
    return (((keys + np.uint64(family)) * _MIX) >> np.uint64(64 - 18)).astype(np.int64)


def word_features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(slots, starts, places) of a text's words, which are runs of letters.

    ``slots`` has one row of feature slots a character: two n-grams, which at the
    ends of a word are its affixes, and the word as a whole.  ``starts`` are the words'
    first rows and ``places`` their positions in the text.
    """
    codes = np.frombuffer(f" {text.lower()}   ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = (codes < 1 << 17) & _letters()[np.minimum(codes, (1 << 17) - 1)]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    first = np.flatnonzero(letter[at] & ~letter[at - 1])
    pair = codes[:-1] << np.uint64(17) | codes[1:]
    triple = pair[at - 1] << np.uint64(17) | codes[at + 1]
    quad = triple[:] * _MIX + codes[at + 2]
    if len(first):
        order = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
        powers = (order.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * _MIX
        whole = np.add.reduceat((codes[at] + np.uint64(7)) * powers, first)
        whole = np.repeat(whole, np.diff(np.r_[first, len(at)]))
    else:
        whole = at.astype(np.uint64)
    return np.stack([_slots(triple, 1), _slots(quad, 2), _slots(whole, 3)], axis=1), first, at[first] - 1


def _chains(lengths: np.ndarray) -> np.ndarray:
    """Word numbers as rows of CHAIN places, -1 where a text's last chain has no more words."""
    per = -(-lengths // CHAIN)
    first = np.repeat(np.r_[0, np.cumsum(lengths)[:-1]], per)
    part = np.arange(per.sum()) - np.repeat(np.r_[0, np.cumsum(per)[:-1]], per)
    words = (first + part * CHAIN)[:, None] + np.arange(CHAIN)
    return np.where(words < np.repeat(np.cumsum(lengths), per)[:, None], words, -1)


@dataclass
class LanguageModel:
    """Weights of feature slots and transitions for each of ``labels``."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """What each word's features say for each language, words as rows."""
        if not len(starts):
            return np.zeros((0, len(self.labels)), np.float32)
        total = self.weights[slots[:, 0]] + self.weights[slots[:, 1]]
        total += self.weights[slots[:, 2]]
        size = np.diff(np.r_[starts, len(slots)])[:, None]
        return np.add.reduceat(total, starts, axis=0) / np.sqrt(size)

    def chances(self, scores: np.ndarray, chains: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
        """Each word's probability of each language by forward-backward, for all chains at once.

        ``pairs``, if given, takes in the expected number of each transition.
        """
        there = chains >= 0
        local = np.where(there[:, :, None], np.exp(scores - scores.max(axis=1, keepdims=True))[chains], 1.0)
        move = np.exp(self.moves)
        ahead = np.empty_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, CHAIN):
            step = (ahead[:, t - 1] @ move) * local[:, t]
            ahead[:, t] = step / step.sum(axis=1, keepdims=True)
        ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
        back = np.ones_like(local[:, 0])
        out = ahead
        for t in range(CHAIN - 1, -1, -1):
            here = ahead[:, t].copy()
            both = here * back
            out[:, t] = both / both.sum(axis=1, keepdims=True)
            if t:
                coming = local[:, t] * back
                if pairs is not None:
                    joint = ahead[:, t - 1][:, :, None] * move * coming[:, None, :]
                    joint /= joint.sum(axis=(1, 2), keepdims=True)
                    pairs += joint[there[:, t]].sum(axis=0)
                back = np.where(there[:, t, None], coming @ move.T, 1.0)
                back /= back.sum(axis=1, keepdims=True)
        result = np.empty((len(scores), len(self.labels)))
        result[chains[there]] = out[there]
        return result


def learn_languages(texts: list[str], labels: list[str], passes: int = 4, batch: int = 100,
                    rate: float = 0.3) -> LanguageModel:
    """Fit the field to labelled texts by gradient steps on the likelihood of their words' labels."""
    names = sorted(set(labels))
    model = LanguageModel(names, np.zeros((SLOTS, len(names)), np.float32), np.zeros((len(names),) * 2))
    seen_w, seen_m = np.full_like(model.weights, 1e-4), np.full_like(model.moves, 1e-4)
    data = []
    for text, label in zip(texts, labels):
        slots, starts, _ = word_features(text)
        if len(starts):
            data.append((slots, starts, names.index(label)))
    order = np.random.default_rng(0)
    for _ in range(passes if len(names) > 1 else 0):
        mixed = order.permutation(len(data))
        for at in range(0, len(data), batch):
            part = [data[i] for i in mixed[at:at + batch]]
            counts = np.array([len(starts) for _, starts, _ in part])
            slots = np.concatenate([s for s, _, _ in part])
            shift = np.r_[0, np.cumsum([len(s) for s, _, _ in part])[:-1]]
            starts = np.concatenate([s + n for (_, s, _), n in zip(part, shift)])
            truth = np.repeat([label for _, _, label in part], counts)
            chains, expected = _chains(counts), np.zeros_like(model.moves)
            wrong = -model.chances(model.scores(slots, starts), chains, expected)
            wrong[np.arange(len(truth)), truth] += 1
            size = np.diff(np.r_[starts, len(slots)])
            each = np.repeat(wrong / np.sqrt(size)[:, None], size, axis=0)
            gain = np.stack([sum(np.bincount(slots[:, f], each[:, k], SLOTS) for f in range(slots.shape[1]))
                             for k in range(len(names))], axis=1) / len(truth)
            seen_w += gain ** 2
            model.weights += rate * gain / np.sqrt(seen_w)
            steps = np.zeros_like(expected)
            inner = (chains[:, 1:] >= 0).sum(axis=1)
            np.add.at(steps, (truth[chains[:, 0]],) * 2, inner)
            moved = (steps - expected) / len(truth)
            seen_m += moved ** 2
            model.moves += rate * moved / np.sqrt(seen_m)
    return model


def _pieces(texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
    """(numbers, text): texts strung together up to BLOCK_CHARS, longer ones cut at white space."""
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        at = 0
        while at < len(text) or not text:
            end = len(text)
            if end - at > BLOCK_CHARS:
                end = text.rfind(" ", at + 1, at + BLOCK_CHARS)
                end = at + BLOCK_CHARS if end < 0 else end
            numbers.append(number)
            parts.append(text[at:end])
            size, at = size + end - at, end
            if size >= BLOCK_CHARS:
                yield numbers, parts
                numbers, parts, size = [], [], 0
            if not text:
                break
    if parts:
        yield numbers, parts


def label_texts(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """How many words of each text are in each language, as sums of probabilities."""
    total = np.zeros((len(texts), len(model.labels)))
    for numbers, parts in _pieces(texts):
        # Lower-casing may change lengths, so places are counted in the lower-cased parts.
        parts = [p.lower() for p in parts]
        ends = np.cumsum([len(p) + 1 for p in parts])
        slots, starts, places = word_features("\n".join(parts))
        if not len(starts):
            continue
        own = np.searchsorted(ends, places, "right")
        counts = np.bincount(own, minlength=len(parts))
        chances = model.chances(model.scores(slots, starts), _chains(counts[counts > 0]))
        number = np.asarray(numbers)[own]
        for k in range(len(model.labels)):
            total[:, k] += np.bincount(number, chances[:, k], len(texts))
    return total


def fit_language_model(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS,
                       sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from a fixed random choice of different ``labelled`` (text, lang) rows, whole texts.

    At most ``sample_texts`` texts of at most ``sample_chars`` characters are taken, so
    the driver never holds more.  Repeated rows count once.  Rows without a language or
    text are left out.
    """
    rows = (labelled.select("text", "lang", F.xxhash64("text").alias("key"))
            .where("lang is not null and text is not null").where(F.length("text") <= sample_chars))
    # Keys are chosen first, so that no task sends texts that are not taken.
    last = (rows.select("key", "lang").distinct().orderBy("key", "lang").limit(sample_texts)
            .agg(F.max("key")).first()[0])
    taken = (rows.where(F.col("key") <= F.lit(last).cast("long")).groupBy("key", "lang")
             .agg(F.min("text").alias("text")).orderBy("key", "lang").limit(sample_texts).collect())
    return learn_languages([r.text for r in taken], [r.lang for r in taken])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, ``lang_pred`` and ``score``, the share of words in that language.

    A null text or one without letters is ``und`` with score 0, and so is all
    text if the model knows no language.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        if not model.labels:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        words = label_texts(model, texts)
        best, total = words.argmax(axis=1), words.sum(axis=1)
        return pd.DataFrame({
            "lang_pred": [model.labels[k] if n else UNKNOWN for k, n in zip(best, total)],
            "score": np.clip(words.max(axis=1) / np.maximum(total, 1e-9), 0, 1)})

    def predicted(text: Column) -> Column:
        return predict.asNondeterministic()(text)

    return docs.select("doc_id", predicted(F.col("text")).alias("p")).select("doc_id", "p.*")

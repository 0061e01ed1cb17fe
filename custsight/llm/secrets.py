"""Secrets in texts: known formats, and a small convolutional network for all that looks alike.

Assigned passwords and tokens, access keys and long hexadecimal strings are found by
their format.  Every other string that could be a secret is a candidate.  A
network reads its characters and the text around it, and tells how likely it is one.

The known findings label the candidates that the network learns from: those inside a finding are
secrets, the others are not.  Some findings are shown with a value drawn at random or in the
surroundings of another candidate, so that neither a format nor a keyword alone decides.
It consists of two networks that learn from one half of the candidates each.  What each makes of the other half tells
how to turn outputs into probabilities, and the threshold is lowered from one half if the wanted recall asks for it.
So every candidate counts for the network and for the threshold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custsight.operators.ranking import positions
from custsight.workspace import materialize, ship_package

KINDS = ("assign", "access", "hex", "likely")
_NAME = "password|passwd|secret|token|api_?key"
#: Each format with the group that must have a least length.
FORMATS = {
    "assign": (re.compile(rf"""(?i:{_NAME})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}
#: Strings without white space that aren't just a word: at least 8 characters and a digit, a mark or a capital inside.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z.-]*+[0-9+/_=]|[A-Z]*+[a-z.-]++[A-Z])[A-Za-z0-9+/_.=-]{8,}+")
#: Characters read before a candidate, and from its start on.  Longer ones are read in several windows.
BEFORE, READ = 24, 48
_WIDTH, _FILTERS = 5, 24
#: Windows in a part, and the least of each label; how often the weights of all parts are averaged; windows in a batch.
PART_ROWS, LEAST_ROWS, ROUNDS, BATCH = 10_000, 1_000, 5, 128
#: Weights are added up as whole numbers of this fraction.
ONE = 1 << 30
_PART_SCHEMA = "codes binary, known binary, half binary, first binary"
_SHAPES = ("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
           "abcdefghijklmnopqrstuvwxyz0123456789_-", "0123456789abcdef")


class SecretModel(NamedTuple):
    """Weights by place in the filter and character, filter offsets, output weights, calibration and threshold."""
    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    scale: tuple[float, float]
    threshold: float


def known_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all matches of the formats, in order."""
    return sorted((m.start(), m.end(), kind) for kind, (pattern, group, least) in enumerate(FORMATS.values())
                  for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)


def _window(text: str, start: int, end: int, at: int) -> bytes:
    """What the network reads from ``at`` on: one byte a character, with the top bit set inside the candidate."""
    first = at - BEFORE
    part = text[max(first, 0):at + READ]
    codes = np.zeros(BEFORE + READ, np.uint8)
    own = np.frombuffer(part.encode("ascii", "replace"), np.uint8) & 127
    skip = max(-first, 0)
    codes[skip:skip + len(own)] = own
    codes[max(start - first, 0):end - first] |= 128
    return codes.tobytes()


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """All candidates with their windows; ``known`` ones lie in a finding."""
    found, at = [], 0
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][1] <= start:
            at += 1
        found.append({"start": start, "end": end, "known": any(k[0] < end and start < k[1] for k in known[at:at + 3]),
                      "windows": [_window(text, start, end, i) for i in range(start, end, READ)]})
    return found


def _activity(codes: np.ndarray, filters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's highest value in each window, and where it is."""
    steps = codes.shape[1] - _WIDTH + 1
    filters = filters.astype(np.float32)
    values = filters[0].take(codes[:, :steps], axis=0)
    for k in range(1, _WIDTH):
        values += filters[k].take(codes[:, k:k + steps], axis=0)
    place = values.argmax(axis=1)
    return np.take_along_axis(values, place[:, None], 1)[:, 0] + offsets, place


def _logits(codes: np.ndarray, filters: np.ndarray, offsets: np.ndarray, output: np.ndarray) -> np.ndarray:
    parts = [np.maximum(_activity(part, filters, offsets)[0], 0) @ output[:-1] + output[-1]
             for part in np.array_split(codes, len(codes) // 4096 + 1)]
    return np.concatenate(parts)


def _varied(codes: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """More examples.

    Secrets: known ones with another value, half of them in the surroundings of candidates that aren't.
    Others: words of the texts joined by marks, like paths and names in code.
    """
    secret = codes[rng.choice(np.flatnonzero(labels), len(codes))].copy()
    moved = rng.random(len(secret)) < 0.5
    secret[moved] = codes[rng.choice(np.flatnonzero(~labels), moved.sum())]
    for row in secret:
        shape = np.frombuffer(_SHAPES[rng.integers(len(_SHAPES))].encode(), np.uint8)
        size = int(rng.integers(20, READ + 1))
        after = row[BEFORE:][row[BEFORE:] < 128][:READ - size]
        row[BEFORE:BEFORE + size] = rng.choice(shape, size) | 128
        row[BEFORE + size:] = 0
        row[BEFORE + size:BEFORE + size + len(after)] = after
    # Only what stands before a candidate is text; later windows have its own characters there.
    text = np.flatnonzero(codes[:, BEFORE - 1] < 128)
    words = codes[rng.choice(np.flatnonzero(~labels), len(codes) if len(text) else 0)].copy()
    value = codes[rng.choice(text, len(words)), :BEFORE] & 127
    marks = rng.choice(np.frombuffer(b"/._-=", np.uint8), len(words))
    letters = np.isin(value, np.frombuffer(_SHAPES[0].encode(), np.uint8))
    words[:, BEFORE:2 * BEFORE] = np.where(letters, value, marks[:, None]) | 128
    words[:, 2 * BEFORE:] &= 127
    return np.r_[codes, secret, words], np.r_[labels, np.ones(len(secret), bool), np.zeros(len(words), bool)]


def _probability(logit: np.ndarray, scale: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scale[0] * logit + scale[1], -30, 30)))


def _descend(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, steps: int,
             rng: np.random.Generator) -> list[np.ndarray]:
    """``weights`` after ``steps`` more batches, or all rows once if that takes more; steps are scaled by their moments."""
    weights, steps = [w.copy() for w in weights], max(steps, -(-len(x) // BATCH))
    passes = [rng.permutation(len(x)) for _ in range(-(-steps * BATCH // len(x)))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step, rows in enumerate(np.concatenate(passes)[:steps * BATCH].reshape(steps, BATCH), 1):
        own = x[rows]
        active, place = _activity(own, *weights[:2])
        hidden = np.maximum(active, 0)
        error = (_probability(hidden @ weights[2][:-1] + weights[2][-1], (1, 0)) - y[rows]) / len(rows)
        back = error[:, None] * weights[2][:-1] * (active > 0)
        slopes = [np.zeros_like(weights[0]), back.sum(axis=0), np.r_[error @ hidden, error.sum()]]
        for k in range(_WIDTH):
            # Only the place with the highest value has a part in the result.
            np.add.at(slopes[0][k], (np.take_along_axis(own, place + k, 1), np.arange(_FILTERS)), back)
        for w, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            w -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


class _Part(NamedTuple):
    """Windows that are learned from together, and for each whether it is a known secret, its half, and if it is the first copy."""
    codes: np.ndarray
    known: np.ndarray
    half: np.ndarray
    first: np.ndarray


def _packed(part: _Part) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: [values.tobytes()] for name, values in part._asdict().items()})


def _unpacked(row) -> _Part:
    return _Part(np.frombuffer(row["codes"], np.uint8).reshape(-1, BEFORE + READ),
                 *(np.frombuffer(row[name], np.bool_) for name in _Part._fields[1:]))


def _parts(rows: DataFrame, sizes: dict[bool, int]) -> DataFrame:
    """All ``rows`` (window, known), dealt to parts of about PART_ROWS.

    Where one label is too rare for each part to have LEAST_ROWS of it, its windows are in several parts.
    """
    n_parts = -(-sum(sizes.values()) // PART_ROWS)
    copies = {label: min(n_parts, -(-LEAST_ROWS * n_parts // size)) for label, size in sizes.items()}
    placed = positions(rows, [F.col("known"), F.xxhash64("window"), F.col("window")], out="place")
    last = F.when(F.col("known"), copies[True] - 1).otherwise(copies[False] - 1)
    dealt = placed.select("*", F.explode(F.sequence(F.lit(0), last)).alias("copy"))
    dealt = dealt.withColumn("part", F.expr(f"(place div 10 + copy) % {n_parts}"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        place = table["place"].to_numpy()
        codes = np.frombuffer(b"".join(table["window"].to_pylist()), np.uint8)
        return pa.Table.from_batches([_packed(_Part(codes, table["known"].to_numpy(), place // 5 % 2 == 1,
                                                     table["copy"].to_numpy() == 0))])

    packed = dealt.groupBy("part").applyInArrow(pack, _PART_SCHEMA)
    return materialize(packed.repartition(n_parts), "secret-windows")


def _learn(parts: DataFrame, groups: list[Callable[[_Part], np.ndarray]], steps: int, seed: int) -> list[list[np.ndarray]]:
    """Filters, offsets and output weights of one network for each of ``groups``, which picks windows of a part.

    All parts go on from the same weights, each with its own windows, and the results are averaged.  This is
    repeated ROUNDS times, or done once where there is only one part.
    """
    n_parts, rng = parts.count(), np.random.default_rng(seed)
    rounds = ROUNDS if n_parts > 1 else 1
    networks = [[rng.normal(0, 0.1, (_WIDTH, 256, _FILTERS)), np.zeros(_FILTERS), np.r_[rng.normal(0, 0.3, _FILTERS), 0]]
                for _ in groups]
    for turn in range(rounds):
        def descend(row, networks=networks, turn=turn):
            part, found = _unpacked(row), []
            own_rng = np.random.default_rng([seed, turn, crc32(row["codes"])])
            for pick, weights in zip(groups, networks):
                own = pick(part)
                codes, known = part.codes[own], part.known[own]
                if known.any() and not known.all():
                    weights = _descend(weights, *_varied(codes, known, own_rng), steps // rounds, own_rng)
                # Whole numbers, so that the sum doesn't depend on the order.
                found.append([np.rint(w * ONE).astype(np.int64) for w in weights])
            return found

        total = parts.rdd.map(descend).treeReduce(lambda a, b: [[x + y for x, y in zip(*both)] for both in zip(a, b)])
        networks = [[w / (ONE * n_parts) for w in weights] for weights in total]
    return networks


def _joined(one: list[np.ndarray], other: list[np.ndarray]) -> list[np.ndarray]:
    """A network whose output is the mean of two."""
    output = np.r_[one[2][:-1], other[2][:-1], one[2][-1] + other[2][-1]] / 2
    return [np.concatenate([one[0], other[0]], axis=2), np.r_[one[1], other[1]], output]


def _calibrate(logit: np.ndarray, truth: np.ndarray, count: np.ndarray, recall: float) -> tuple[tuple[float, float], float]:
    """Scale and offset that turn logits into probabilities, and the threshold; ``logit`` ascends, each seen ``count`` times."""
    inputs, start = np.c_[logit, np.ones(len(logit))], np.array([1.0, 0.0])

    def loss(scale):
        z = inputs @ scale
        return count @ (np.logaddexp(0, z) - truth * z) + 0.05 * ((scale - start) ** 2).sum()

    scale = start
    for _ in range(50):
        # Newton steps of a logistic fit, held near its start where the classes don't overlap.
        p = _probability(logit, tuple(scale))
        slope = inputs.T @ (count * (p - truth)) + 0.1 * (scale - start)
        step = np.linalg.solve((inputs * (count * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2), slope)
        while loss(scale - step) > loss(scale) and np.abs(step).max() > 1e-9:
            step = step / 2
        scale = scale - step
    # More likely than not, unless too many known secrets would fail that.
    order = np.argsort(sure := _probability(logit[truth], tuple(scale)))
    seen = count[truth][order].cumsum()
    threshold = min(0.5, float(sure[order][np.searchsorted(seen, int((1 - recall) * seen[-1]), "right")]))
    return (float(scale[0]), float(scale[1])), threshold


def fit_secret_model(found: DataFrame, recall: float = 0.95, steps: int = 1500, seed: int = 1) -> SecretModel | None:
    """The network for candidates as ``scan`` returns them; None with fewer than 10 different ones of a label.

    It learns from all windows of all candidates, equal ones once, and so does the threshold.
    Some of those that no format knows are secrets all the same.  Those that a network trained on the other half
    of the windows takes for secrets are not held against it.
    """
    rows = found.select(F.explode("candidates").alias("c")).select("c.known", F.explode("c.windows").alias("window"))
    rows = materialize(rows.groupBy("window").agg(F.max("known").alias("known")), "secret-examples")
    sizes = {r["known"]: r["count"] for r in rows.groupBy("known").count().collect()}
    if min(sizes.get(label, 0) for label in (False, True)) < 10:
        return None
    parts = _parts(rows, sizes)
    halves = _learn(parts, [lambda part: part.half, lambda part: ~part.half], steps // 3, seed)

    def drop_doubtful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in map(_unpacked, batch.to_pylist()):
                sure = part.known.copy()
                for own, weights in ((~part.half, halves[0]), (part.half, halves[1])):
                    sure[own] |= _logits(part.codes[own], *weights) <= 0
                yield _packed(_Part(*(values[sure] for values in part)))

    parts = materialize(parts.mapInArrow(drop_doubtful, _PART_SCHEMA), "secret-windows")
    networks = _learn(parts, [lambda part: part.half, lambda part: ~part.half], steps, seed + 1)

    def judge(row):
        part, counts = _unpacked(row), Counter()
        for other, weights in zip((~part.half, part.half), networks):
            # Copies count once.
            own = other & part.first
            # Hundredths, so that few different ones are left to count.
            logit = np.rint(100 * np.clip(_logits(part.codes[own], *weights), -100, 100)).astype(int)
            counts.update(zip(logit.tolist(), part.known[own].tolist()))
        return counts.items()

    judged = sorted(parts.rdd.flatMap(judge).reduceByKey(int.__add__).collect())
    logit, truth, count = (np.array(values) for values in zip(*((at / 100, known, n) for (at, known), n in judged)))
    return SecretModel(*_joined(*networks), *_calibrate(logit, truth, count, recall))


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, ``known`` (findings by format) and ``candidates`` of each row of ``docs``, in shared storage."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))
    candidate = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()),
                                    ("windows", pa.list_(pa.binary()))]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            known = list(map(known_findings, texts))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"],
                 pa.array([[dict(zip(("start", "end", "kind"), s)) for s in own] for own in known], span),
                 pa.array(list(map(candidates, texts, known)), candidate)], ["doc_id", "known", "candidates"])

    schema = (f"doc_id {id_type}, known array<struct<start:int,end:int,kind:int>>, "
              "candidates array<struct<start:int,end:int,known:boolean,windows:array<binary>>>")
    return materialize(docs.select("doc_id", "text").mapInArrow(find, schema), "secret-candidates")


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2])))


def find_secrets(docs: DataFrame, **options) -> DataFrame:
    """Secrets of each row of ``docs`` (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex, ``base_sha256`` (digest of what the formats find),
    ``spans`` (also what the network finds, as kind ``likely``), each as kind:start:end by start and kind,
    in characters and end exclusive.  Null and empty texts have none, repeated rows get the same spans, and
    other columns are ignored.  With too few known findings to learn from, only formats count.
    """
    found = scan(docs)
    model = fit_secret_model(found, **options)
    counts = [f"n_{kind}" for kind in FORMATS]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [[(s["start"], s["end"], s["kind"]) for s in own] for own in batch["known"].to_pylist()]
            spans = [list(own) for own in known]
            new = [(at, c) for at, own in enumerate(batch["candidates"].to_pylist()) for c in own if not c["known"]]
            if model and new:
                codes = np.frombuffer(b"".join(w for _, c in new for w in c["windows"]), np.uint8)
                logit = _logits(codes.reshape(-1, BEFORE + READ), *model[:3])
                # The highest window of a candidate counts.
                first = np.cumsum([0, *(len(c["windows"]) for _, c in new[:-1])])
                likely = _probability(np.maximum.reduceat(logit, first), model.scale) >= model.threshold
                for at, c in (new[i] for i in np.flatnonzero(likely)):
                    spans[at].append((c["start"], c["end"], len(FORMATS)))
            numbers = [pa.array([sum(s[2] == kind for s in own) for own in known], pa.int64())
                       for kind in range(len(FORMATS))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *numbers, pa.array([sha256(_written(own).encode()).hexdigest() for own in known],
                                                     pa.string()), pa.array(list(map(_written, spans)), pa.string())],
                ["doc_id", *counts, "base_sha256", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(judge, f"doc_id {id_type}, {', '.join(f'{c} long' for c in counts)}, "
                                   "base_sha256 string, spans string")

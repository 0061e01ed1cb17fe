"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut a text into tokens.  Where a token of each ends at the same byte,
the two are linked, and the tokens since the last such place form a group.  How often
two ids are linked in the corpus tells how well one translates the other.

The links are kept as an inverted index.  Documents are numbered within blocks, and each
pair of ids has, for each block, a compressed bitmap of the documents that link it and
further bitmaps, called planes, for the binary digits of how often each one links it
again.  Document counts are the bits of the first bitmap; link counts add the bits of each
plane times its weight.  A pair's blocks hold different documents, so their counts add up.  At the
end the index is read the other way round: every posting hands its pair's count to the
documents in its bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from custsight.llm.tokens import encoder
from custsight.workspace import materialize, ship_package

#: Links that a task gathers before it writes a block, and documents that a block can number.
BLOCK_LINKS = 2_000_000
BLOCK_DOCS = 1 << 16


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Spelling:
    """The bytes of a vocabulary's tokens."""

    def __init__(self, tokens: list[bytes]):
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array(list(map(len, tokens)))
        self.start = np.cumsum(self.size) - self.size

    def ends(self, ids: np.ndarray, text: np.ndarray) -> np.ndarray | None:
        """Where each token ends in ``text``; None if the tokens don't spell it."""
        size = self.size[ids]
        ends = np.cumsum(size)
        if not len(ids) or ends[-1] != len(text):
            return None
        at = np.repeat(self.start[ids] - ends + size, size) + np.arange(len(text))
        return ends if np.array_equal(self.letters[at], text) else None


class Aligner:
    """Groups and links of texts, for a byte-level tokenizer file (A) and a sentencepiece model (B)."""

    def __init__(self, byte_level: str, pieces: str):
        self.first, self.second = encoder(byte_level, plain=True), SentencePieceProcessor(model_file=pieces)
        letters, vocabulary = _byte_letters(), self.first.tokenizer.get_vocab()
        a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a[i] = bytes(map(letters.__getitem__, token)) if set(token) <= letters.keys() else token.encode()
        spelled = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        b = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
             for i, piece in enumerate(spelled)]
        self.a, self.b, self.n = _Spelling(a), _Spelling(b), max(len(a), len(b))
        #: Every id as text with the mark that follows it: within a side, between the sides, after a group.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.n)]

    def align(self, text: str | None) -> tuple[np.ndarray, int, int, str]:
        """The linked pairs of a text in order, its tokens of both kinds and its groups as text.

        There are none for null and empty texts, and for those that the tokens don't spell
        byte for byte after a leading space.
        """
        nothing = np.empty(0, np.int64), 0, 0, ""
        if not text:
            return nothing
        a = self.first.encode(" " + text).astype(np.int64)
        b = np.array(self.second.encode(text), dtype=np.int64)
        whole = np.frombuffer((" " + text).encode(), np.uint8)
        ends_a, ends_b = self.a.ends(a, whole), self.b.ends(b, whole)
        if ends_a is None or ends_b is None:
            return nothing
        last_a = np.searchsorted(ends_a, ends_b)
        last_b = np.flatnonzero(ends_a[last_a] == ends_b)
        last_a = last_a[last_b]
        # In the text of the groups, a token stands behind its own side and the other side's tokens so far.
        group_a = np.searchsorted(last_a, np.arange(len(a)))
        group_b = np.searchsorted(last_b, np.arange(len(b)))
        place_a = np.arange(len(a)) + np.r_[0, last_b + 1][group_a]
        place_b = np.arange(len(b)) + (last_a + 1)[group_b]
        pairs = a[last_a] << 32 | b[last_b]
        marked = np.empty(len(a) + len(b), np.int64)
        marked[place_a], marked[place_b] = a, b
        marked[place_a[last_a]] += self.n
        marked[place_b[last_b]] += 2 * self.n
        return pairs, len(a), len(b), "".join(map(self.written.__getitem__, marked.tolist()))[:-1]


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def aligner(byte_level: str, pieces: str) -> Aligner:
    """This worker's aligner for two tokenizer files, read once."""
    if (byte_level, pieces) not in _ALIGNERS:
        _ALIGNERS[byte_level, pieces] = Aligner(byte_level, pieces)
    return _ALIGNERS[byte_level, pieces]


def _bitmaps(pairs: np.ndarray, docs: np.ndarray, n_docs: int) -> tuple[np.ndarray, pa.Array]:
    """Each pair with the compressed bitmap of its documents; the input is sorted by pair and document.

    A bitmap is the list of its documents in two bytes each or, where that is shorter, one bit
    for each document of the block.  The bits take an odd number of bytes, which tells them apart.
    """
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
    ends = np.r_[starts[1:], len(pairs)]
    width = -(-n_docs // 8) | 1
    listed = docs.astype("<u2").tobytes()
    dense = np.flatnonzero(2 * (ends - starts) > width)
    maps, at = [], 0
    sizes = 2 * (ends - starts)
    for i in dense:
        bits = np.zeros(8 * width, dtype=bool)
        bits[docs[starts[i]:ends[i]]] = True
        maps += [listed[at:2 * starts[i]], np.packbits(bits).tobytes()]
        at, sizes[i] = 2 * ends[i], width
    data = b"".join([*maps, listed[at:]])
    offsets = np.r_[0, np.cumsum(sizes)].astype("<i4")
    return pairs[starts], pa.Array.from_buffers(pa.binary(), len(starts),
                                                [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _documents(bitmap: bytes) -> np.ndarray:
    """The numbers of the documents in a compressed bitmap."""
    if len(bitmap) % 2:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
    return np.frombuffer(bitmap, "<u2")


def _popcount(bitmap: Column) -> Column:
    size = F.octet_length(bitmap)
    return F.when(size % 2 == 0, F.shiftright(size, 1)).otherwise(F.bitmap_count(bitmap)).cast("long")


def _postings(links: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """(plane, pairs, bitmaps) of a block, from the linked pairs of each text.

    Plane 0 has all documents of a pair.  Plane p has those whose number of further links
    has the binary digit 2 ** (p - 1).
    """
    docs = np.repeat(np.arange(len(links), dtype=np.uint32), [len(own) for own in links])
    pairs = np.concatenate([np.empty(0, "<i8"), *links])
    if not len(pairs):
        return
    order = np.lexsort((docs, pairs))
    pairs, docs = pairs[order], docs[order]
    first = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]) | (docs[1:] != docs[:-1])])
    again = np.diff(np.r_[first, len(pairs)]) - 1
    pairs, docs = pairs[first], docs[first]
    yield 0, *_bitmaps(pairs, docs, len(links))
    for digit in range(int(again.max()).bit_length()):
        held = (again >> digit & 1).astype(bool)
        if held.any():
            yield digit + 1, *_bitmaps(pairs[held], docs[held], len(links))


def _rows(schema: pa.Schema, size: int, **columns) -> pa.RecordBatch:
    """``size`` rows with the given columns; all others are null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[field.name], field.type) if field.name in columns
                                       else pa.nulls(size, field.type) for field in schema], schema=schema)


def index_links(docs: DataFrame, byte_level: str, pieces: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """The documents and the inverted index of their linked ids, as rows of two kinds.

    Documents have doc_id, ``block``, ``number`` in the block, n_a, n_b, n_groups, n_links and
    groups_sha256.  Postings have ``block``, ``plane``, ``pair`` (the first id times 2 ** 32, plus
    the second) and ``docs``, a compressed bitmap.  Written to shared storage.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, block, held, n_held = aligner(byte_level, pieces), TaskContext.get().partitionId() << 32, [], 0
        schema = None
        for batch in batches:
            schema = pa.schema([("block", pa.int64()), ("doc_id", batch.schema.field("doc_id").type),
                                ("number", pa.int32()), *((name, pa.int64()) for name in counts),
                                ("groups_sha256", pa.string()), ("plane", pa.int32()), ("pair", pa.int64()),
                                ("docs", pa.binary())])
            found = []
            for at, text in enumerate(batch["text"], 1):
                pairs, n_a, n_b, groups = tool.align(text.as_py())
                found.append((len(held), n_a, n_b, len(pairs), len(pairs),
                              sha256(groups.encode()).hexdigest() if groups else ""))
                held.append(pairs)
                n_held += len(pairs)
                full = n_held >= block_links or len(held) == BLOCK_DOCS
                if full or at == len(batch):
                    columns = dict(zip(["number", *counts, "groups_sha256"], zip(*found)))
                    yield _rows(schema, len(found), block=np.full(len(found), block),
                                doc_id=batch["doc_id"].slice(at - len(found), len(found)), **columns)
                    found = []
                if full:
                    yield from postings(schema, block, held)
                    block, held, n_held = block + 1, [], 0
        if held:
            yield from postings(schema, block, held)

    def postings(schema: pa.Schema, block: int, held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for plane, pairs, bitmaps in _postings(held):
            yield _rows(schema, len(pairs), block=np.full(len(pairs), block), plane=np.full(len(pairs), plane),
                        pair=pairs, docs=bitmaps)

    schema = (f"block long, doc_id {id_type}, number int, {', '.join(f'{name} long' for name in counts)}, "
              "groups_sha256 string, plane int, pair long, docs binary")
    return materialize(docs.select("doc_id", "text").mapInArrow(index, schema), "link-index")


def count_pairs(index: DataFrame) -> DataFrame:
    """(pair, docs, links, best): the documents and links of each pair of ids in the whole index.

    ``best`` tells whether no other pair with the same second id has more links.
    """
    weight = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    bits = index.where("plane is not null").select("pair", "plane", _popcount(F.col("docs")).alias("n"), weight.alias("w"))
    pairs = bits.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("docs"),
                                     F.sum(F.col("n") * F.col("w")).alias("links"))
    second = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    return pairs.withColumn("best", F.col("links") == F.max("links").over(second))


def score_documents(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents of an index with the counts that its postings return to them.

    ``count_sum`` adds up the count of the pair of each link, and ``n_best`` counts the links
    whose pair is the best of its second id.
    """
    id_type = index.schema["doc_id"].dataType.simpleString()

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        is_doc = pa.compute.is_null(block["plane"])
        docs, postings = block.filter(is_doc), block.filter(pa.compute.invert(is_doc))
        counts = counts.sort_by("own_pair")
        sums, best = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
        at = np.searchsorted(counts["own_pair"].to_numpy(), postings["pair"].to_numpy())
        weight = 1 << np.maximum(postings["plane"].to_numpy().astype(np.int64) - 1, 0)
        links = counts["links"].to_numpy()[at] * weight
        is_best = counts["best"].to_numpy()[at] * weight
        found = [_documents(bitmap) for bitmap in postings["docs"].to_pylist()]
        if found:
            sizes, numbers = [len(own) for own in found], np.concatenate(found)
            np.add.at(sums, numbers, np.repeat(links, sizes))
            np.add.at(best, numbers, np.repeat(is_best, sizes))
        numbers = docs["number"].to_numpy()
        return (docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
                .append_column("n_best", pa.array(best[numbers])).append_column("count_sum", pa.array(sums[numbers]))
                .append_column("groups_sha256", docs["groups_sha256"]))

    # Only keys go to the pairs' counts and back, as a frequent pair has large bitmaps in every block.
    counts = index.where("plane = 0").select("block", "pair").join(pairs, "pair").select(
        F.col("block").alias("own_block"), F.col("pair").alias("own_pair"), "links", "best")
    columns = index.select("block", "doc_id", "number", "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
                           "plane", "pair", "docs")
    return columns.groupBy("block").cogroup(counts.groupBy("own_block")).applyInArrow(
        score, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups_sha256 string")


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str,
                     block_links: int = BLOCK_LINKS) -> tuple[DataFrame, DataFrame]:
    """(documents, pairs) of ``docs`` (doc_id, text): see score_documents and count_pairs.

    One row for each document, repeated rows included; other columns are ignored.  Null and
    empty texts, and texts that the tokens don't spell byte for byte, have no tokens.
    """
    index = index_links(docs, byte_level, pieces, block_links)
    pairs = materialize(count_pairs(index), "link-counts")
    return score_documents(index, pairs), pairs

"""Packing documents into token sequences of one length by the harmonic method.

Piece lengths fall into classes by how many of them a sequence holds: class k
has lengths above capacity / (k + 1) and up to capacity / k, and k pieces of it fill a
sequence.  A sequence only ever takes pieces of one class, so each worker fills
its own without looking at the others.  Lengths that would leave much of their
share empty are first cut to exactly a k-th of the capacity, and what is left
of the document falls into a smaller class.

What a worker has left in unfinished sequences at the end is strung together
and cut at the capacity.  The last stretch is cut into powers of two, which need no
padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from custsight.llm.tokens import encoder
from custsight.workspace import ship_package

CAPACITY = 4096
#: Pieces up to this share of the capacity are never cut; they waste little.
_SMALL = 16
#: Largest share of its k-th of a sequence that an uncut piece may leave empty.
_LOOSE = 64
_PIECE = "doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class HarmonicPacker:
    """Turns documents into finished sequences; a piece is (doc, start, doc_tokens, ids)."""

    def __init__(self, capacity: int = CAPACITY):
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = {}

    def add(self, doc, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Take a document and yield the sequences that it finishes."""
        at, size = 0, len(ids)
        while at < size:
            length = self._piece_length(size - at)
            fits = self.capacity // length
            own = self.open.setdefault(fits, [])
            own.append((doc, at, size, ids[at:at + length]))
            at += length
            if len(own) == fits:
                yield self.open.pop(fits)

    def _piece_length(self, rest: int) -> int:
        if rest >= self.capacity:
            return self.capacity
        fits = self.capacity // rest
        share = self.capacity / fits
        if rest * _SMALL <= self.capacity or (share - rest) * _LOOSE <= share:
            return rest
        return self.capacity // (fits + 1)

    def finish(self) -> Iterator[list[tuple]]:
        """Yield the rest, as full sequences and at last some whose length is a power of two."""
        left = [piece for fits in sorted(self.open) for piece in self.open[fits]]
        self.open = {}
        total = sum(len(piece[3]) for piece in left)
        room, own = self._room(total), []
        for doc, start, size, ids in left:
            while len(ids):
                part = ids[:room]
                own.append((doc, start, size, part))
                start, ids, room, total = start + len(part), ids[len(part):], room - len(part), total - len(part)
                if not room:
                    yield own
                    room, own = self._room(total), []

    def _room(self, total: int) -> int:
        return self.capacity if total >= self.capacity else 1 << total.bit_length() >> 1


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pack the tokens of all ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, ``start`` (tokens of its document before
    it), ``length``, ``doc_tokens`` (the document's tokens with the end token),
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian unsigned
    32-bit).  Each token lies in exactly one piece.  Null and empty texts are
    just the end token; repeated rows are packed each; other columns are ignored.
    Sequences are filled per partition of ``docs``, without a shuffle.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, packer = encoder(tokenizer_path), HarmonicPacker(capacity)
        number = TaskContext.get().partitionId() << 40
        end = np.array([end_id], dtype="<u4")

        def rows(sequences) -> pd.DataFrame:
            nonlocal number
            out = []
            for pieces in sequences:
                offset = 0
                for doc, start, size, ids in pieces:
                    out.append((doc, start, len(ids), size, number, offset, ids.tobytes()))
                    offset += len(ids)
                number += 1
            return pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens",
                                              "sequence_id", "offset", "ids"])

        for batch in batches:
            # A few hundred documents at a time bound what waits to be sent.
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield rows(sequence for doc, text in zip(part["doc_id"].array, part["text"])
                           for sequence in packer.add(doc, np.r_[tokens.encode(text), end]))
        yield rows(packer.finish())

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(pack, _PIECE.format(id_type=id_type))

"""Token alignment against one that walks over the bytes of every text."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from custsight.llm.alignment import _bitmaps, _documents, align_tokenizers
from custsight.llm.tokens import tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
TEXTS = ["the cat sat on the mat", "the cat sat on the mat", "", None, " two  spaces\n\nand lines \t x ",
         "Straße, naïve façade: 東京 🎉", "a▁b is not spelled", "<|endoftext|> </s> <0x41>", "\x00\x01", "don't   stop",
         "the the the the the the the the the " * 40, "x" * 5000, "é" * 3000 + " end"]


def plain(texts):
    """(n_a, n_b, links, groups) of each text, with the tokenizers as they come."""
    first, second = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    first.encode_special_tokens = True
    for text in texts:
        if not text or "▁" in text:
            yield 0, 0, [], ""
            continue
        coded = first.encode(" " + text, add_special_tokens=False)
        # Byte-level tokens are written with one letter for each byte.
        ends_a = np.cumsum([len(token) for token in coded.tokens]).tolist()
        pieces = second.encode(text, out_type=str)
        ends_b = np.cumsum([1 if len(p) == 6 and p.startswith("<0x") else len(p.replace("▁", " ").encode())
                            for p in pieces]).tolist()
        ids_a, ids_b, links, groups, i, j = coded.ids, second.encode(text), [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            links.append((ids_a[x - 1], ids_b[y - 1]))
            groups.append(",".join(map(str, ids_a[i:x])) + "|" + ",".join(map(str, ids_b[j:y])))
            i, j = x, y
        yield len(ids_a), len(ids_b), links, ";".join(groups)


def test_equals_plain_alignment(spark):
    found = list(plain(TEXTS))
    counts = Counter(link for _, _, links, _ in found for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = sorted((i % 11, n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links),
                       sum(counts[x] for x in links), sha256(groups.encode()).hexdigest() if groups else "")
                      for i, (n_a, n_b, links, groups) in enumerate(found))
    # Ids repeat, and the extra columns are named like those of the index.
    df = spark.createDataFrame([(i % 11, t, 1, "x") for i, t in enumerate(TEXTS)],
                               "doc_id long, text string, pair int, block string").repartition(3)
    for block_links in (50, 2_000_000):
        docs, pairs = align_tokenizers(df, A, B, block_links)
        assert sorted(map(tuple, docs.collect())) == expected
    holding = Counter(link for _, _, links, _ in found for link in set(links))
    assert {(r.pair >> 32, r.pair & 0xFFFFFFFF): (r.docs, r.links) for r in pairs.collect()} == {
        link: (holding[link], n) for link, n in counts.items()}


def test_no_documents(spark):
    docs, pairs = align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), A, B)
    assert docs.collect() == pairs.collect() == []


def test_bitmaps_keep_their_documents():
    rng = np.random.default_rng(1)
    for n_docs in (1, 8, 9, 3000, 1 << 16):
        own = [np.flatnonzero(rng.random(n_docs) < share) for share in (1, 0.5, 0.01)]
        own = [docs if len(docs) else np.array([n_docs - 1]) for docs in own]
        pairs, maps = _bitmaps(np.repeat([3, 5, 9], list(map(len, own))), np.concatenate(own), n_docs)
        assert pairs.tolist() == [3, 5, 9]
        for docs, bitmap in zip(own, maps.to_pylist()):
            assert _documents(bitmap).tolist() == docs.tolist()
            assert len(bitmap) <= n_docs // 8 + 2

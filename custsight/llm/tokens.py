"""Token ids of texts, with a file of the tokenizers library.

The tokenizers read here split a text before every space that follows something
other than white space, whatever the words are.  So a text is cut there, each distinct
piece is encoded once per worker and its ids are kept.  The ids are those of
encoding the whole text, at a fraction of the time.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Pieces kept by a worker; when there are more, it starts afresh.
KEPT_PIECES = 1_000_000
_SPACED = re.compile(r"\s ")
_CUT = re.compile(r"(?<!\s) ")
#: Letters of European languages, which every tokenizer here takes as one run whatever follows.
#: Those that become two characters in lower case are left out, as the second may end the run.
_LETTERS = [c for c in map(chr, (*range(65, 91), *range(97, 123), *range(0xC0, 0x180)))
            if c.isalpha() and len(c.lower()) == 1]
#: Such a word and the punctuation after it, except apostrophes, which may start a contraction.
_WORD = re.compile(f"([{''.join(_LETTERS)}]+)([!-&(-/:-@[-`{{-~]*)")
_TWO_LINES = re.compile(r"(\S+)\n(\S+)")


class _Pieces(dict):
    """Ids of pieces as bytes, encoded when first asked for.

    Plain words go straight to the tokenizer's model, which is several times faster
    than encoding them as texts.  ``written`` has how the model's vocabulary spells
    each letter, taken from the tokenizer itself.  ``prefix`` is what stands before
    each piece in the text, a space or nothing.
    """

    def __init__(self, tokenizer: Tokenizer, prefix: str = " "):
        super().__init__()
        self.prefix = prefix
        self.encode, self.model = tokenizer.encode, tokenizer.model

        def spelled(text: str) -> str:
            if tokenizer.normalizer:
                text = tokenizer.normalizer.normalize_str(text)
            return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))

        self.written = {ord(c): spelled(c) for c in _LETTERS}
        self.before = spelled(prefix + "a").removesuffix(spelled("a"))
        self.newline = self._text("\n")
        self.tails: dict[str, bytes] = {}
        self.starts = _Pieces(tokenizer, "") if prefix else self

    def _text(self, text: str) -> bytes:
        return array("I", self.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = _WORD.fullmatch(piece)
        if not word:
            if lines := _TWO_LINES.fullmatch(piece):
                # The end of a line and the start of the next: hardly ever seen again as a whole.
                return self[lines[1]] + self.newline + self.starts[lines[2]]
            found = self._text(self.prefix + piece)
        elif tail := word[2]:
            if tail not in self.tails:
                self.tails[tail] = self._text(tail)
            found = self[word[1]] + self.tails[tail]
        else:
            spelled = self.before + piece.translate(self.written)
            found = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        self[piece] = found
        return found


class TextEncoder:
    """Encodes texts with one tokenizer file.

    Strings of special tokens in a text become the special ids, as the tokenizer does it by
    itself, or are ordinary text if ``plain``.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.tokenizer = tokenizer
        self.pieces = _Pieces(tokenizer)
        self.untouched = None if plain else Tokenizer.from_file(path)
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(added), re.IGNORECASE) if added and not plain else None

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers; none for null."""
        if not text:
            return np.empty(0, dtype="<u4")
        if self.special and self.special.search(text):
            return np.array(self.untouched.encode(text, add_special_tokens=False).ids, dtype="<u4")
        first, *rest = _CUT.split(text) if _SPACED.search(text) else text.split(" ")
        for kept in (self.pieces, self.pieces.starts):
            if len(kept) > KEPT_PIECES:
                kept.clear()
                kept.tails.clear()
        start = array("I", self.tokenizer.encode(first, add_special_tokens=False).ids).tobytes()
        return np.frombuffer(start + b"".join(map(self.pieces.__getitem__, rest)), dtype="<u4")


_ENCODERS: dict[tuple[str, bool], TextEncoder] = {}


def encoder(path: str, plain: bool = False) -> TextEncoder:
    """This worker's encoder for a tokenizer file, read once; see TextEncoder."""
    if (path, plain) not in _ENCODERS:
        _ENCODERS[path, plain] = TextEncoder(path, plain)
    return _ENCODERS[path, plain]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

"""Token ids of whole texts with a tokenizer file, one lookup per word.

Meant for byte-pair tokenizers that split texts by a pattern, drop white space
and never join characters across it, so a text's ids are those of its words in
a row. Each worker keeps the ids of the words it
has met and asks the library only for new ones.
"""

from __future__ import annotations

import functools
import json
from array import array
from collections.abc import Iterable
from unicodedata import is_normalized

import regex
from tokenizers import Tokenizer

#: Words a worker remembers; beyond them it starts afresh.
REMEMBERED = 250_000


#: Byte-level tokenizers write bytes that are no printable Latin-1 character as letters from U+0100 on.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class WordTokenizer:
    """Texts to unsigned 32-bit ids, as bytes in the machine's (little-endian) order."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._model = self._library.model
        self._special = [t.content.encode() for t in self._library.get_added_tokens_decoder().values()]
        self._lowers = self._library.normalizer.normalize_str("A") == "a"
        steps = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
        self._split = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")).findall
        self._words: dict[bytes, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        known, out = self._words, []
        for text in texts:
            words = (text or "").encode().split()
            if len(known) > REMEMBERED:
                known.clear()
                self._pieces.clear()
            for word in set(words).difference(known):
                known[word] = self._learn(word)
            out.append(b"".join([known[w] for w in words]))
        return out

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if b"<" in word and any(s in word for s in self._special):
            return array("I", self._library.encode(text, add_special_tokens=False).ids).tobytes()
        if self._lowers and text.isprintable() and is_normalized("NFC", text) and "\u03a3" not in text:
            text = text.lower()  # as the library does, letter by letter; a capital sigma depends on its place
            pieces = [text] if text.isalpha() else self._split(text)
            if not text.isascii():
                pieces = [p.encode().decode("latin-1").translate(_BYTE_LETTERS) for p in pieces]
        else:
            pieces = [p for p, _ in self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))]
        return b"".join([self._pieces.get(p) or self._piece(p) for p in pieces])

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces[piece] = array("I", [t.id for t in self._model.tokenize(piece)]).tobytes()
        return ids


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer for a definition, kept from task to task."""
    return WordTokenizer(definition)

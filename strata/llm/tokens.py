"""Token ids of whole texts, as the tokenizers library gives them, with repeated words encoded once."""

from __future__ import annotations

import gc
import re
from array import array

from tokenizers import Tokenizer

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"([{_LETTERS}]+)([.,!?;:]*)")
_LINES = re.compile(rf"[{_LETTERS}.,!?;:]+(\n[{_LETTERS}.,!?;:]+)+")


class TextEncoder:
    """Encodes texts with a tokenizer file; ids come as little-endian unsigned 32-bit integers.

    The tokenizer must start a new token at a space between two words, as byte-level
    and word-level BPE files do. The ids of a text are then those of its words in
    turn, and each process encodes a word once. A text in which white space runs on
    past a space is encoded in one piece if the tokenizer keeps white space.
    """

    #: Words remembered at most. The newer half is kept when the older one goes.
    WORDS = 750_000

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.spaced = bool(self._encode(" a") != self._encode("a"))
        self.lower = self._encode("A") == self._encode("a")
        self.line_end = self._encode("a\nb")[len(self._encode("a")):-len(self._encode("b"))]
        self.later = _Words(self, " " if self.spaced else "")
        self.first = _Words(self, "") if self.spaced else self.later

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *later = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        except TypeError:  # a word without ids of its own
            return self._encode(text)


class _Words(dict):
    def __init__(self, encoder: TextEncoder, before: str) -> None:
        super().__init__()
        self.encoder, self.before = encoder, before
        # How the model spells a leading space.
        spell = encoder.tokenizer.pre_tokenizer.pre_tokenize_str
        self.mark = spell(" a")[0][0][:-1] if before else ""
        # Byte-level models spell letters beyond ASCII as several characters.
        self.letters = {c: spell(chr(c))[0][0] for c in range(0xC0, 0x100) if chr(c).isalpha()}
        self.older: dict[str, bytes | None] = {}

    def __missing__(self, word: str) -> bytes | None:
        if len(self) > TextEncoder.WORDS // 2:
            self.older = dict(self)
            self.clear()
        if word in self.older:
            self[word] = ids = self.older.pop(word)
            return ids
        plain = _PLAIN.fullmatch(word)
        if plain and plain[2]:  # letters and punctuation are tokens of their own
            ids = self[plain[1]] + (self.encoder.first[plain[2]])
        elif plain:  # these letters need no normalising or splitting, which costs more than the merges
            spelt = (word.lower() if self.encoder.lower else word).translate(self.letters)
            ids = array("I", [t.id for t in self.encoder.tokenizer.model.tokenize(self.mark + spelt)]).tobytes()
        elif self.encoder.spaced and (not word or word[-1].isspace()):
            ids = None
        elif _LINES.fullmatch(word):  # a single line end between two words is a token of its own, or none
            line, *later = word.split("\n")
            ids = self[line] + b"".join(self.encoder.line_end + self.encoder.first[x] for x in later)
        else:
            ids = self.encoder._encode(self.before + word)
        self[word] = ids
        return ids


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The process's encoder for a file, so that tasks after the first find the words of earlier ones."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
        gc.freeze()  # else every full garbage collection walks through all remembered words
    return _ENCODERS[path]

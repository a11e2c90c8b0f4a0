"""Fast encoding of many texts with one tokenizer file.

Word lists follow a power law, so most of a corpus is words seen before.  ``WordEncoder``
keeps the ids that the tokenizers library gave for each word and asks it only for new ones.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from operator import attrgetter

TOKEN_ID = attrgetter("id")
MAX_WORDS = 400_000  # in each of a worker's two generations of known words
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# A space before a visible character always starts a new piece of byte-level BPE.
WORD_START = re.compile(r" (?=\S)")
# Pieces that need no knowledge of Unicode, contractions or special strings to be told apart.
SIGNS = r"!-&(-/:;=-@\[-`{-~"
PLAIN = re.compile(rf"(?:[{LETTERS}]+|[0-9]+|[{SIGNS}]+|\n(?=[{LETTERS}0-9{SIGNS}]))+")
PARTS = re.compile(rf"[{LETTERS}]+|[0-9]+|[{SIGNS}]+|\n")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, once per worker, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[int, str]:
    """The visible character that byte-level BPE writes for each byte."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Ids of texts under a byte-level BPE tokenizer, as little-endian unsigned 32-bit numbers.

    A dictionary from a word, meant with a space before it, to its ids.  Only for tokenizers
    that take the text as it is and split it by the usual byte-level pattern.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        import json

        config = json.loads(self.tokenizer.to_str())
        before = config["pre_tokenizer"] or {}
        if config["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.model = self.tokenizer.model  # each access to the attribute makes a new object
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        self.space = " ".translate(self.letters)
        self.parts: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        """Ids of text that the split pattern leaves whole."""
        return self.visible_piece(piece.encode().decode("latin-1").translate(self.letters))

    def visible_piece(self, visible: str) -> bytes:
        return array("I", map(TOKEN_ID, self.model.tokenize(visible))).tobytes()

    def part(self, part: str) -> bytes:
        """Ids of a piece inside a word; there are far fewer of these than words."""
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= MAX_WORDS // 4:
                self.parts.clear()
            ids = self.parts[part] = self.piece(part)
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise KeyError(word)  # the space before it belongs to a run of white space
        ids = self.older.get(word)
        if ids is None:
            if word.isascii() and word.isalpha():  # the most common case; these letters stand for themselves
                ids = self.visible_piece(self.space + word)
            elif PLAIN.fullmatch(word):
                first, *rest = PARTS.findall(word)
                ids = b"".join([self[first], *map(self.part, rest)]) if rest else self.piece(" " + word)
            else:
                ids = self.whole(" " + word)
        if len(self) >= MAX_WORDS:  # words in use move on to the next generation, the others go
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """What the library's ``encode(text, add_special_tokens=False)`` gives."""
        first, *words = text.split(" ")
        try:
            return b"".join([self.whole(first), *map(self.__getitem__, words)])
        except KeyError:
            first, *words = WORD_START.split(text)
            return b"".join([self.whole(first), *map(self.__getitem__, words)])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)

"""Encoding and decoding of word-based BPE through a trie of the distinct words.

For every prefix of a word, BPE has one last token.  It is the suffix ``t`` of the prefix that
stays as it is when BPE is applied to ``t`` and to the token before it.  The last token thus
depends only on the last tokens of shorter prefixes, so a walk through the trie of all words
works out each shared prefix once, and a word's tokens follow by stepping back from its end.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.tables import read_table
from skyfold.llm.tokens import byte_letters, load_tokenizer, tokenizer_path
from skyfold.session import ship_package

MAX_WORDS = 600_000  # encodings kept per Python worker
MAX_PAIRS = 2_000_000
TEXTS_AT_ONCE = 1000  # whose new words share a trie
# What Python's split() takes for white space, but Unicode does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACES = regex.compile(r"\p{White_Space}+")


class TrieEncoder:
    """Encodes like a ``.json`` tokenizer of this kind: NFC, lower case, pieces by a pattern,
    bytes as letters, and a suffix that marks the end of a word."""

    def __init__(self, path: str):
        config = json.loads(load_tokenizer(path).to_str())
        model = config["model"]
        splits = [p for p in (config["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or len(splits) != 1 or config["decoder"]:
            raise ValueError(f"{path} is not a word-based BPE tokenizer")
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.decimal = {token: str(i) for token, i in self.ids.items()}
        self.merges = {(a, b): rank for rank, (a, b) in enumerate(map(tuple, model["merges"]))}
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        # Tokens that BPE builds from their own letters; only these can appear.  Each has the rank of
        # its last merge and the two parts that it joins; single letters have the rank -1.
        self.tokens: dict[str, tuple[int, str, str]] = {}
        for token in self.ids:
            if len(self.symbols(token)) == 1:
                self.tokens[token] = (-1, token, token)
            elif pair := self.last_merge(token):
                self.tokens[token] = (self.merges[pair], *pair)
        self.longest = max(map(len, self.tokens))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.id_text: dict[str, str] = {}
        self.token_text: dict[str, str] = {}

    def symbols(self, token: str) -> list[str]:
        """The letters of a token or word; an end-of-word suffix belongs to the last one."""
        if token.endswith(self.suffix) and len(token) > len(self.suffix):
            inner = token[:-len(self.suffix)]
            return [*inner[:-1], inner[-1] + self.suffix]
        return list(token)

    def last_merge(self, token: str) -> tuple[str, str] | None:
        """The two parts that BPE joins last to build a token of several letters; none where it ends with more tokens.

        BPE by its definition: apply the merge of lowest rank, leftmost first, until none is left."""
        symbols, pair = self.symbols(token), None
        while len(symbols) > 1:
            rank, i = min((self.merges.get(p, len(self.merges)), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.merges):
                return None
            pair = (symbols[i], symbols[i + 1])
            symbols[i:i + 2] = ["".join(pair)]
        return pair

    def stays(self, left: str, right: str) -> bool:
        """Whether BPE leaves two neighbouring tokens as they are.

        Goes back in time: the later of the two tokens' last merges is undone, until only letters
        are left.  At each step, the parts that then touch must not have had an earlier merge."""
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        x, y, before = left, right, len(self.merges)
        while self.merges.get((x, y), len(self.merges)) >= before:
            (rank_x, _, x_end), (rank_y, y_start, _) = self.tokens[x], self.tokens[y]
            if rank_x == rank_y == -1:
                self.pairs[left, right] = True
                return True
            if rank_x > rank_y:
                x, before = x_end, rank_x
            else:  # of equal merges the one further left comes first
                y, before = y_start, rank_y + 1
        self.pairs[left, right] = False
        return False

    def last_token(self, prefix: str, last: list[str], end: str = "") -> str:
        """The last token of ``prefix``, given those of its shorter prefixes; ``end`` is the suffix of a whole word."""
        for start in range(max(0, len(prefix) - self.longest), len(prefix)):
            token = prefix[start:] + end
            if token in self.tokens:
                if not start:
                    return token
                stays = self.pairs.get((last[start], token))
                if stays or stays is None and self.stays(last[start], token):
                    return token
        raise ValueError(f"no encoding for {prefix!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Tokens of distinct words, given in the tokenizer's letters.

        In sorted order words follow each other as in a depth-first walk of their trie:
        ``last`` holds the last tokens along the path, and what two words share stays.
        """
        path, last = "", [""]
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for n in range(len(last), len(word)):
                last.append(self.last_token(word[:n], last))
            path = word[:len(last) - 1]
            tokens = [self.last_token(word, last, self.suffix)]
            at = len(word) - len(tokens[0]) + len(self.suffix)
            while at:
                tokens.append(last[at])
                at -= len(last[at])
            yield word, tokens[::-1]

    def learn(self, chunks: set[str]) -> None:
        """Encode runs of visible characters that are not known yet."""
        if len(self.id_text) + len(chunks) > MAX_WORDS:
            self.id_text.clear()
            self.token_text.clear()
        # Runs of ASCII letters are one piece each and stand for themselves.
        pieces = {c: (c,) if c.isascii() and c.isalpha() else
                  tuple(p.encode().decode("latin-1").translate(self.letters) for p in self.pattern.findall(c))
                  for c in chunks if c not in self.id_text}
        encoded = dict(self.encode_words({p for parts in pieces.values() for p in parts}))
        for chunk, parts in pieces.items():
            tokens = encoded[parts[0]] if len(parts) == 1 else [t for p in parts for t in encoded[p]]
            self.id_text[chunk] = " ".join([self.decimal[t] for t in tokens])
            self.token_text[chunk] = " ".join(tokens)

    def chunks(self, text: str) -> list[str]:
        """Runs of visible characters of a text without special strings, as the tokenizer normalises it."""
        text = unicodedata.normalize("NFC", text)
        # Lower case letter by letter: str.lower() alone gives a sigma at the end of a word another form.
        text = text.replace("Σ", "σ").lower()
        return [c for c in SPACES.split(text) if c] if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """Of each text, the ids and the decoded tokens, both joined by single spaces."""
        split = [[self.chunks(part) if i % 2 == 0 else part for i, part in enumerate(self.specials.split(t))] for t in texts]
        self.learn({c for parts in split for part in parts[::2] for c in part})
        for parts in split:
            ids, tokens = [], []
            for i, part in enumerate(parts):
                if i % 2:
                    ids.append(str(self.special[part]))
                    tokens.append(part)
                else:
                    ids += map(self.id_text.__getitem__, part)
                    tokens += map(self.token_text.__getitem__, part)
            yield " ".join(ids), " ".join(tokens)


@lru_cache(maxsize=1)
def trie_encoder(path: str) -> TrieEncoder:
    return TrieEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` are decimal numbers joined by single spaces; ``decoded`` is what the tokenizers
    library decodes them to, special tokens included.  Null and blank texts give empty
    strings; repeated rows are encoded one by one.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids, decoded = zip(*encoder.encode([t or "" for t in part["text"].to_pylist()]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids), pa.array(decoded)], ["doc_id", "ids", "decoded"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids string, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    n_tokens = F.when(F.col("ids") == "", 0).otherwise(F.size(F.split("ids", " "))).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))

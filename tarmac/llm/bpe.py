"""Byte-pair encoding by dynamic programming over prefixes.

The byte-pair encoding of a text has a useful property: cut off its last
token, and what is left is the encoding of the shorter text.  So it is enough
to know, for every prefix, the one token that ends its encoding.  An automaton
over the vocabulary lists the tokens that end at each position; of those,
exactly one fits the last token of the prefix before it.  Following these last
tokens back from the end gives the ids.  No merge queue is needed, and the work
per byte is bounded by the vocabulary.
"""

from __future__ import annotations

import copy
import hashlib
import json
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.texts import map_texts
from tarmac.sources.tables import read_table

# How the tokenizer splits a text before it encodes the pieces.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same for ASCII text, in less time.
ASCII_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
# Words, and pieces of words, whose ids a task remembers; it starts anew beyond that.  A task of 30 MB has about so many.
REMEMBERED_WORDS = 600_000
REMEMBERED_PAIRS = 500_000
# Longer ones are encoded each time; text without blanks would fill the memory with words that never recur.
REMEMBERED_LENGTH = 64


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class PrefixEncoder:
    """Encodes and decodes texts with the vocabulary of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        to_byte = printable_bytes()
        ids = stored["model"]["vocab"]
        self.size = 1 + max([*ids.values(), *(token["id"] for token in stored["added_tokens"])])
        self.bytes_of = [b""] * self.size
        for token, number in ids.items():
            self.bytes_of[number] = bytes(to_byte[char] for char in token)
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        for token, number in self.special.items():
            self.bytes_of[number] = token.encode()
        # Merges in order of rank; the token a merge makes, and the two halves of each token.
        self.made: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.rank = [-1] * self.size
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            token = ids[left + right]
            self.made[ids[left], ids[right]] = token
            if token not in self.halves:
                self.halves[token], self.rank[token] = (ids[left], ids[right]), rank
        self.endings = ahocorasick.Automaton()
        for number in ids.values():
            token = self.bytes_of[number]
            self.endings.add_word(token.decode("latin-1"), (number, len(token)))
        self.endings.make_automaton()
        self.forget()

    def forget(self) -> None:
        """Remember nothing of the texts encoded so far."""
        self.fits: dict[int, bool] = {}
        self.words: dict[str, bytes | None] = {}
        self.pieces: dict[str, bytes] = {}

    def pair_fits(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' bytes together is just these two tokens.

        Undoes the merges beside the seam from the last to the first.  The
        pair fails if a merge across the seam would have come before the one undone.
        """
        before = float("inf")
        while True:
            across = self.made.get((left, right))
            if across is not None and self.rank[across] < before:
                return False
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] >= 0:
                # Of equal merges the leftmost comes first, so one across the seam beats this one.
                before, right = self.rank[right] + 1, self.halves[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given as one character per byte."""
        last, done = [-1] * (len(piece) + 1), 0
        fits, size = self.fits, self.size
        for end, (token, length) in self.endings.iter(piece):
            end += 1
            if end == done:
                continue
            # Longer tokens come first.  If none of them fits, the single byte does.
            if 1 < length < end:
                before = last[end - length]
                pair = before * size + token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self.pair_fits(before, token)
                if not fit:
                    continue
            last[end], done = token, end
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return ids[::-1]

    def encode_plain(self, text: str) -> bytes:
        """Ids, as little-endian 32-bit integers, of a text without special tokens."""
        known, split = self.pieces, ASCII_SPLIT if text.isascii() else SPLIT
        return b"".join([known[piece] if piece in known else self.piece(piece) for piece in split.findall(text)])

    def piece(self, piece: str) -> bytes:
        """Ids of one piece of the split text, remembered for its next occurrence."""
        if len(self.pieces) >= REMEMBERED_WORDS:
            self.pieces.clear()
        found = np.array(self.encode_piece(piece.encode().decode("latin-1")), "<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            self.pieces[piece] = found
        return found

    def word(self, word: str) -> bytes | None:
        """Ids of a word with the space before it; None if white space at its ends could split otherwise."""
        if len(self.words) >= REMEMBERED_WORDS:
            self.words.clear()
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        odd = not word or word[0].isspace() or word[-1].isspace()
        found = None if odd else self.encode_plain(" " + word)
        if len(word) <= REMEMBERED_LENGTH:
            self.words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian 32-bit integers; special tokens' strings get their ids."""
        for token, number in self.special.items():
            if token in text:
                return np.array([number], "<u4").tobytes().join(self.encode(part) for part in text.split(token))
        first, *words = text.split(" ")
        known = self.words
        found = [known[word] if word in known else self.word(word) for word in words]
        if None in found or (words and (not first or first[-1].isspace())):
            return self.encode_plain(text)
        return self.encode_plain(first) + b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> PrefixEncoder:
    """The encoder of a tokenizer file, built once in each Python worker."""
    return PrefixEncoder(path)


class TaskEncoder:
    """Gives each task an encoder whose remembered words go with the task, not with the Python worker."""

    def __init__(self, path: str) -> None:
        self.path, self.own = path, None

    def __call__(self) -> PrefixEncoder:
        if self.own is None:
            self.own = copy.copy(encoder(self.path))
            self.own.forget()
        return self.own


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text as little-endian 32-bit integers.

    A null or empty text has no ids.  Repeated rows give repeated results.
    """
    coder = TaskEncoder(tokenizer)
    return map_texts(docs, lambda texts: {"ids": [coder().encode(text) for text in texts]}, "ids binary")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every text encoded, then decoded from its ids.

    A null text counts as empty.  Equal digests of texts and decoded texts
    show that nothing was lost.
    """
    own = TaskEncoder(tokenizer)

    def columns(texts: list[str]) -> dict:
        coder = own()
        ids = [coder.encode(text) for text in texts]
        return {"n_tokens": [len(each) // 4 for each in ids],
                "ids_sha256": [hashlib.sha256(each).hexdigest() for each in ids],
                "decoded_sha256": [hashlib.sha256(coder.decode(each).encode()).hexdigest() for each in ids]}

    return map_texts(docs, columns, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoding round trip of every document with the vocabulary in TOKENIZER_DIR."""
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer_file())

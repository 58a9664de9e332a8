"""Secrets in whole texts: fixed patterns, and a tagger that learned what secrets look like.

The patterns find assignments, access keys and long hexadecimal strings.  A
linear-chain conditional random field, fitted on texts that these patterns have
labelled, tags every word as outside, begin or inside of a secret.  It judges a
word by its shape, its neighbours and the kind of file, so it also reports
secrets of forms that no pattern names.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import map_texts, slices
from tarmac.llm.viterbi import best_paths
from tarmac.sources.tables import read_table

KINDS = ("assign", "access", "hex", "tagged")
# Letters of the name match in either case, but only as ASCII letters.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = (b"pass", b"secret", b"token", b"key", b"cred", b"auth", b"bearer", b"pwd")
EDGES = "\"'`,;()[]{}<>"

OUTSIDE, BEGIN, INSIDE = range(3)
SIZES, MAKES, FACTS = 5, 6, 3
SHAPES = SIZES * MAKES * 2 ** FACTS
FILES = 4
# Texts that the tagger is fitted on, about this many.
FIT_DOCUMENTS = 4000
# Words on each side of a fitted word.
REACH = 4
SECRETS_PER_TEXT = 4
FIT_STEPS = 100


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every match of the patterns, by start and then kind."""
    found = [(match.start(), 0, match.end()) for match in ASSIGN.finditer(text) if len(match[1]) >= 6]
    if "AKIA" in text:
        found += [(match.start(), 1, match.end()) for match in ACCESS.finditer(text)]
    found += [(match.start(), 2, match.end()) for match in HEX.finditer(text)]
    return sorted(found)


def joined(spans: list[tuple[int, int, int]]) -> str:
    """kind:start:end of each span, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def char_table(chars: str) -> np.ndarray:
    """Whether each ASCII character is one of ``chars``; the last entry stands for all others."""
    table = np.zeros(129, bool)
    table[[ord(char) for char in chars]] = True
    return table


SPACE, DIGIT = char_table(" \t\n\r\v\f"), char_table("0123456789")
UPPER, SIGN = char_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), char_table("+/_=-")
JOINT, EDGE, OTHER = char_table("=:"), char_table(EDGES + ".:!?"), char_table("@#$%&*|~^\\")


def places(text: bytes, part: bytes):
    """Where ``part`` occurs in ``text``."""
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


class Words:
    """Place and shape of all words of some texts; words end at ASCII white space."""

    def __init__(self, texts: list[str]) -> None:
        whole = "\n".join([*texts, ""])
        chars = np.minimum(np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32), 128).astype(np.uint8)
        inside = ~SPACE[chars]
        change = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.starts, self.ends = change[::2], change[1::2]
        # Where each text begins in the joined texts, and how many words it has.
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.lengths = np.diff(self.bounds)
        self.shapes = self.shape(chars) if len(self.starts) else np.zeros(0, np.int64)

    def count(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked characters each word has."""
        total = np.cumsum(marks, dtype=np.int32)
        return total[self.ends - 1] - total[self.starts] + marks[self.starts]

    def shape(self, chars: np.ndarray) -> np.ndarray:
        """A number for the length, make-up and facts of each word."""
        digit = DIGIT[chars]
        digits, signs, edges = self.count(digit), self.count(SIGN[chars]), self.count(EDGE[chars])
        # Digits among the letters rather than behind them mark random strings.
        turns = self.count(np.diff(digit, append=False) & ~SPACE[chars])
        size = self.ends - self.starts - edges
        made_of = np.select(
            [self.count(OTHER[chars]) > 0, digits + signs == 0, digits == size, signs + (turns > 2) == 0, signs == 0],
            [5, 0, 1, 2, 3], 4)
        named = np.zeros(len(size), bool)
        folded = (chars + 32 * UPPER[chars].astype(np.uint8)).tobytes()
        for name in NAMES:
            named[np.searchsorted(self.ends, list(places(folded, name)), side="right")] = True
        number = np.searchsorted([6, 12, 20, 32], size, side="right") * MAKES + made_of
        for fact in (self.count(UPPER[chars]) > 1, named, self.count(JOINT[chars]) > 0):
            number = number * 2 + fact
        return number

    def text(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shapes, starts and ends of the words of one text."""
        part = slice(self.bounds[number], self.bounds[number + 1])
        return self.shapes[part], self.starts[part] - self.offsets[number], self.ends[part] - self.offsets[number]


def file_kind(shapes: np.ndarray) -> int:
    """How much of a file looks like settings or data rather than prose."""
    return int(np.searchsorted([0.01, 0.1, 0.4], np.mean(shapes % 2) if len(shapes) else 0.0))


def features(shapes: np.ndarray, kind: np.ndarray | int, first: np.ndarray | None = None) -> np.ndarray:
    """A column each for a word's own shape, its left and right neighbours' and the file; all numbered apart."""
    blank = SHAPES
    left, right = np.full_like(shapes, blank), np.full_like(shapes, blank)
    left[..., 1:], right[..., :-1] = shapes[..., :-1], shapes[..., 1:]
    if first is not None:
        left[first], right[first[1:] - 1] = blank, blank
    step = SHAPES + 1
    return np.stack([shapes, step + left, 2 * step + right, 3 * step + np.broadcast_to(kind, shapes.shape)], -1)


def labels(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """The tag of each word: where a span begins, where it goes on, or outside."""
    tags = np.full(len(starts), OUTSIDE)
    for start, _, end in spans:
        first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(starts, end)
        tags[first + 1:last] = INSIDE
        tags[first:first + 1] = BEGIN
    return tags


def parts() -> np.ndarray:
    """Which parts make up each feature, a row per feature.

    A shape is its length, its make-up and the facts about it, which are
    weighed one by one; so a shape that no fitted text shows is judged by its parts.
    """
    number = np.arange(SHAPES)
    made = np.zeros((SHAPES + 1, SIZES + MAKES + FACTS + 1))
    made[number, number // 2 ** FACTS // MAKES] = 1
    made[number, SIZES + number // 2 ** FACTS % MAKES] = 1
    for fact in range(FACTS):
        made[number, SIZES + MAKES + fact] = number >> fact & 1
    made[SHAPES, -1] = 1
    every = np.kron(np.eye(3), made)
    return np.block([[every, np.zeros((len(every), FILES))], [np.zeros((FILES, every.shape[1])), np.eye(FILES)]])


class Tagger:
    """Weights of a linear-chain conditional random field with three tags."""

    def __init__(self, windows: np.ndarray, tags: np.ndarray) -> None:
        """Fit on ``windows`` (window, word, feature) and their ``tags`` by gradient ascent."""
        made = parts()
        weights, self.moves = np.zeros((made.shape[1], 3)), np.zeros((3, 3))
        if not len(windows):
            weights[:, OUTSIDE] = 10.0
        given = np.eye(3)[tags]
        pairs = np.einsum("nta,ntb->ab", given[:, :-1], given[:, 1:])
        seen = [np.zeros_like(weights), np.zeros_like(self.moves)]
        for _ in range(FIT_STEPS if len(windows) else 0):
            single, double = self.marginals((made @ weights)[windows].sum(2))
            miss = (given - single).reshape(-1, 3)
            gap = np.stack([sum(np.bincount(windows[:, :, column].ravel(), miss[:, tag], len(made))
                                for column in range(windows.shape[2])) for tag in range(3)], 1)
            for values, slope, squares in ((weights, made.T @ gap - 0.01 * weights, seen[0]),
                                           (self.moves, pairs - double - 0.01 * self.moves, seen[1])):
                squares *= 0.9
                squares += 0.1 * slope ** 2
                values += 0.1 * slope / np.sqrt(squares + 1e-6)
        self.own = made @ weights

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each tag at each word, and the expected number of each pair of tags."""
        n, words, _ = scores.shape
        emit = np.exp(scores - scores.max(2, keepdims=True))
        move = np.exp(self.moves)
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
        for t in range(1, words):
            step = (ahead[:, t - 1] @ move) * emit[:, t]
            ahead[:, t] = step / step.sum(1, keepdims=True)
        for t in range(words - 2, -1, -1):
            step = (back[:, t + 1] * emit[:, t + 1]) @ move.T
            back[:, t] = step / step.sum(1, keepdims=True)
        single = ahead * back
        single /= single.sum(2, keepdims=True)
        double = ahead[:, :-1, :, None] * move * (back[:, 1:] * emit[:, 1:])[:, :, None]
        double /= double.sum((2, 3), keepdims=True)
        return single, double.sum((0, 1))

    def tag(self, shapes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The tags on the best path through the words of each text."""
        if not len(shapes):
            return shapes
        ends = np.cumsum(lengths)
        kinds = np.repeat([file_kind(shapes[end - n:end]) for n, end in zip(lengths, ends)], lengths)
        first = np.unique(ends - lengths)
        return best_paths(self.own[features(shapes, kinds, first[first < len(shapes)])].sum(1), lengths, self.moves)


def fit_tagger(docs: DataFrame, documents: int = FIT_DOCUMENTS) -> Tagger:
    """A tagger fitted on words around pattern matches and on words in the middle of texts.

    About ``documents`` texts are used, picked by a hash, and at most
    ``SECRETS_PER_TEXT`` matches of each.
    """
    docs = docs.select("text").where(F.col("text").isNotNull())
    share = min(1.0, documents / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    width = 2 * REACH + 1

    def windows(batches):
        for batch in slices(batches):
            texts, rows = batch.column("text").to_pylist(), []
            words = Words(texts)
            for number, text in enumerate(texts):
                shapes, starts, ends = words.text(number)
                tags = labels(starts, ends, pattern_spans(text))
                middles = np.append(np.flatnonzero(tags == BEGIN)[:SECRETS_PER_TEXT], len(tags) // 2)
                for at in middles if len(tags) >= width else ():
                    at = min(max(at - REACH, 0), len(tags) - width)
                    rows.append({"shapes": shapes[at:at + width], "tags": tags[at:at + width], "file": file_kind(shapes)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("shapes", pa.list_(pa.int64())), ("tags", pa.list_(pa.int64())), ("file", pa.int64())]))

    found = picked.mapInArrow(windows, "shapes array<bigint>, tags array<bigint>, file bigint").toArrow().to_pandas()
    if not len(found):
        return Tagger(np.zeros((0, width, 4), np.int64), np.zeros((0, width), np.int64))
    return Tagger(features(np.stack(found["shapes"]), found["file"].to_numpy()[:, None]), np.stack(found["tags"]))


def tagged_spans(text: str, tags: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the words tagged as secrets, without quotes at their ends, that touch no span in ``plain``."""
    found = []
    for at in np.flatnonzero((tags == BEGIN) | ((tags == INSIDE) & (np.append(OUTSIDE, tags[:-1]) == OUTSIDE))):
        last = at
        while last + 1 < len(tags) and tags[last + 1] == INSIDE:
            last += 1
        start, end = int(starts[at]), int(ends[last])
        while start < end and text[start] in EDGES:
            start += 1
        while end > start and text[end - 1] in EDGES + ".:!?":
            end -= 1
        if end > start and not any(start < other and begin < end for begin, _, other in plain):
            found.append((start, 3, end))
    return found


def find_secrets(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every whole text.

    The counts and the digest cover what the patterns find; ``spans`` also
    lists what only the tagger finds.  Positions count code points, ends are
    exclusive.  A null text counts as empty; repeated rows give repeated results.
    """
    def columns(texts: list[str]) -> dict:
        plain, words = [pattern_spans(text) for text in texts], Words(texts)
        tags = tagger.tag(words.shapes, words.lengths)
        every = list(plain)
        for number in np.unique(np.searchsorted(words.bounds, np.flatnonzero(tags), side="right") - 1):
            _, starts, ends = words.text(number)
            own = tags[words.bounds[number]:words.bounds[number + 1]]
            every[number] = sorted(plain[number] + tagged_spans(texts[number], own, starts, ends, plain[number]))
        return {f"n_{name}": [sum(kind == number for _, kind, _ in spans) for spans in plain]
                for number, name in enumerate(KINDS[:3])} | {
            "base_sha256": [hashlib.sha256(joined(spans).encode()).hexdigest() for spans in plain],
            "spans": [joined(spans) for spans in every]}

    return map_texts(docs, columns, "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, fit_tagger(docs))

"""Language identification with labelled spans for mixed-language texts.

Every word gets a score for each language from its letter trigrams and its
whole form; the script of its letters first narrows the languages it can
belong to.  A best path over the words with a penalty for each change of
language turns the word scores into spans.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import groups, map_texts, slices
from tarmac.llm.viterbi import best_paths
from tarmac.sources.tables import read_table

# Whether each code point is a letter; words are runs of letters.
IS_LETTER = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)
# First code point of each stretch of letters of one script; "other" ends a stretch.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0700, "other"), (0x0750, "arabic"), (0x0780, "other"),
    (0x08A0, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B00, "other"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "burmese"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1780, "khmer"),
    (0x1800, "mongolian"), (0x18B0, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB10, "other"),
    (0x20000, "han"), (0x323B0, "other"),
]
RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
SCRIPTS = sorted({script for _, script in SCRIPT_RANGES})
RANGE_SCRIPT = np.array([SCRIPTS.index(script) for _, script in SCRIPT_RANGES])

BUCKETS = 1 << 16
# Labelled documents of each language that the model is fitted on, about this many of those there are.
FIT_DOCUMENTS = 3000
# A language uses a script that holds at least this share of its words.
SCRIPT_SHARE = 0.005
CHANGE_PENALTY = 8.0
OTHER_SCRIPT = 1000.0
NO_LANGUAGE = "und"


def lower(text: str) -> str:
    """The text in lower case, character by character; only a dotted capital I would become two."""
    return text.replace("İ", "i").lower()


class Words(NamedTuple):
    """The words of some texts one after the other."""

    letters: np.ndarray
    """Code points of all words, with a blank before the first word and after each."""
    sizes: np.ndarray
    starts: np.ndarray
    """Where each word starts in its text."""
    lengths: np.ndarray
    """The number of words of each text."""


def split_words(texts: list[str]) -> Words:
    """All runs of letters of the texts, in lower case."""
    points = np.frombuffer(" ".join(["", *map(lower, texts), ""]).encode("utf-32-le"), np.uint32)
    is_letter = IS_LETTER[points]
    change = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    kept = is_letter.copy()
    kept[ends] = True
    letters = np.where(is_letter, points, ord(" "))[kept]
    begins = np.cumsum([1, *(len(text) + 1 for text in texts)])
    lengths = np.diff(np.searchsorted(starts, begins))
    return Words(np.append(np.uint32(ord(" ")), letters), ends - starts, starts - np.repeat(begins[:-1], lengths), lengths)


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words one after the other, and where each word's begin.

    A word of n letters has n trigrams, the outer ones with a blank, and one
    feature for its whole form.
    """
    letters, sizes = words.letters.astype(np.uint64), words.sizes
    begin = np.cumsum(sizes + 1) - sizes - 1
    features = letters[:-1] * np.uint64(1_000_003) + letters[1:]
    features[:-1] = features[:-1] * np.uint64(1_000_003) + letters[2:]
    place = np.arange(len(letters) - 1) - np.repeat(begin, sizes + 1)
    powers = np.cumprod(np.full(sizes.max() + 1, 0x5851F42D4C957F2D, np.uint64))
    # The slot of the trigram that would reach into the next word holds the whole form.
    features[begin + sizes] = np.add.reduceat(letters[:-1] * powers[place], begin)
    return ((features * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64), begin


def word_scripts(words: Words) -> np.ndarray:
    """The number of the script of each word's first letter."""
    first = words.letters[np.cumsum(words.sizes + 1) - words.sizes]
    return RANGE_SCRIPT[np.searchsorted(RANGE_STARTS, first, side="right") - 1]


class LanguageModel:
    """Scores of every feature for every language, and the scripts each language uses."""

    def __init__(self, counts: pd.DataFrame) -> None:
        """``counts`` has lang, bucket and n; buckets from BUCKETS on count words of a script."""
        self.languages = sorted(counts["lang"].unique())
        table = np.zeros((BUCKETS + len(SCRIPTS), len(self.languages)))
        table[counts["bucket"], np.searchsorted(self.languages, counts["lang"])] = counts["n"]
        seen, scripts = table[:BUCKETS] + 0.2, table[BUCKETS:]
        self.scores = np.log(seen / seen.sum(0)).astype(np.float32)
        uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)
        uses |= ~uses.any(1, keepdims=True)
        self.barred = np.where(uses, 0.0, -OTHER_SCRIPT).astype(np.float32)
        self.moves = np.where(np.eye(len(self.languages), dtype=bool), 0.0, -CHANGE_PENALTY)

    def score_words(self, words: Words) -> np.ndarray:
        """A row per word with its log likelihood in each language."""
        if not len(words.sizes):
            return np.zeros((0, len(self.languages)), np.float32)
        features, begin = word_features(words)
        return np.add.reduceat(self.scores[features], begin) + self.barred[word_scripts(words)]

    def label(self, texts: list[str]) -> dict[str, list]:
        """Language, share of the letters in it, and spans of each text."""
        found: dict[str, list] = {"lang_pred": [], "score": [], "spans": []}
        for group in groups(texts):
            for name, column in self.label_group(group).items():
                found[name] += column
        return found

    def label_group(self, texts: list[str]) -> dict[str, list]:
        """The same for texts that are worked on together."""
        languages, words = self.languages, split_words(texts)
        if not languages or not len(words.sizes):
            return {"lang_pred": [NO_LANGUAGE] * len(texts), "score": [0.0] * len(texts), "spans": [[] for _ in texts]}
        _, sizes, starts, lengths = words
        paths = best_paths(self.score_words(words), lengths, self.moves)
        document = np.repeat(np.arange(len(texts)), lengths)
        letters = np.bincount(document * len(languages) + paths, sizes, len(texts) * len(languages))
        letters = letters.reshape(len(texts), len(languages))
        total, best = letters.sum(1), letters.argmax(1)
        ends = np.cumsum(lengths)
        return {"lang_pred": [languages[k] if n else NO_LANGUAGE for k, n in zip(best, total)],
                "score": (letters.max(1) / np.maximum(total, 1)).tolist(),
                "spans": [self.spans(len(text), paths[end - n:end], starts[end - n:end]) for text, n, end in zip(texts, lengths, ends)]}

    def spans(self, size: int, path: np.ndarray, starts: np.ndarray) -> list[dict]:
        """Stretches of one language in a text of ``size`` characters, each up to the first word of the next."""
        if not len(path):
            return []
        changes = np.flatnonzero(path[1:] != path[:-1]) + 1
        begins = [0, *starts[changes].tolist()]
        return [{"lang": self.languages[path[k]], "start": start, "end": end}
                for k, start, end in zip([0, *changes], begins, [*begins[1:], size])]


def fit_language_model(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """A model from the columns text and lang; rows where either is null don't count.

    Of each language, about ``documents`` rows are used, picked by a hash of
    their text; a language with fewer rows is used in full.
    """
    labelled = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, documents / size)).otherwise(share)
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def features(batches):
        for batch in slices(batches):
            rows = pd.DataFrame({"text": batch.column("text").to_pylist(), "lang": batch.column("lang").to_pylist()})
            for lang, texts in rows.groupby("lang")["text"]:
                found = np.zeros(BUCKETS + len(SCRIPTS), np.int64)
                for words in map(split_words, groups(texts)):
                    if len(words.sizes):
                        found += np.bincount(np.append(word_features(words)[0], BUCKETS + word_scripts(words)), minlength=len(found))
                bucket = np.flatnonzero(found)
                if len(bucket):
                    yield pa.RecordBatch.from_pydict(
                        {"lang": pa.array([lang] * len(bucket), pa.string()), "bucket": bucket, "n": found[bucket]})

    return LanguageModel(picked.mapInArrow(features, "lang string, bucket bigint, n bigint")
                         .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())


def label_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(doc_id, lang_pred, score, spans): the main language of every whole text and its spans.

    ``score`` is the share of the letters that lie in spans of the main
    language.  Texts that are null or have no letters are ``und`` with score 0
    and no spans, as are all texts if the model knows no language.
    """
    return map_texts(docs, model.label, "lang_pred string, score double, "
                     "spans array<struct<lang:string,start:bigint,end:bigint>>", keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out.

    A document is held out if the checksum of its id leaves 1 when divided by
    3; one without an id neither is held out nor teaches.
    """
    docs = read_table(spark, data_dir, "documents")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    model = fit_language_model(docs.where(third != 1))
    return (label_languages(docs, model)
            .select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans"))

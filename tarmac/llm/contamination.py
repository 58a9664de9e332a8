"""Find benchmark items in documents, copied or lightly reworded.

Documents are cut into overlapping passages, weighted by TF-IDF over the words
of the benchmark.  A randomised singular value decomposition of all passages
gives a space of few dimensions in which reworded passages stay close.  Passages
near an item there are compared with it word by word: the longest common
subsequence must hold most of the item, or a good part of it together with its
answer, the last sentence.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tarmac.llm.shingles import word_hashes
from tarmac.llm.texts import slices
from tarmac.session import new_work_path
from tarmac.sources.tables import read_table

PASSAGE_WORDS = 32
STEP_WORDS = 16
DIMENSIONS = 128
NEAR = 0.4
# Words in more than this share of the passages, and in more than so many, tell nothing about an
# item; but each item keeps its rarest words, however common they are.
COMMON_SHARE, COMMON_PASSAGES, RAREST = 0.005, 50, 8
# Share of an item's words that a copy has in order; a smaller share will do if the answer is there too.
COPIED, REWORDED, ANSWERED = 0.75, 0.6, 0.75
# A larger benchmark is searched for in several passes.
ITEMS_AT_ONCE = 2000
# Shorter items are no evidence of a copy.
LEAST_WORDS = 5
SPACE = " \t\n\v\f\r"
KNOWN = ("words", "places", "size")
SENTENCE_END = re.compile(r"[.!?]\s+")


class KnownWords:
    """The words of some texts that any benchmark item has: their text, their hash and their place there."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        words, places = batch.column("words").to_pylist(), batch.column("places").to_pylist()
        self.sizes = batch.column("size").to_numpy()
        self.words = np.frombuffer(b"".join(words), np.uint64)
        self.place = np.frombuffer(b"".join(places), np.uint32).astype(np.int64)
        counts = np.array([len(each) // 4 for each in places], np.int64)
        self.ends = np.cumsum(counts)
        self.text = np.repeat(np.arange(len(counts)), counts)

    def stretch(self, text: int, first: int, last: int) -> np.ndarray:
        """The words of a text from place ``first`` up to ``last``; 0 stands for words that no item has."""
        own = slice(self.ends[text - 1] if text else 0, self.ends[text])
        place = self.place[own]
        some = slice(*np.searchsorted(place, [first, last]))
        found = np.zeros(max(0, min(last, self.sizes[text]) - first), np.uint64)
        found[place[some] - first] = self.words[own][some]
        return found


def store_known_words(docs: DataFrame, vocabularies: list[Vocabulary]) -> DataFrame:
    """``docs`` as ``doc``, with the words that any vocabulary has: hashes, places, and the size of the whole text.

    Written to the shared folder, so that each text is split and hashed once, whatever reads it later.
    """
    every = np.unique(np.concatenate([vocabulary.terms for vocabulary in vocabularies]))
    schema = T.StructType([T.StructField("doc", docs.schema), *T.StructType.fromDDL("words binary, places binary, size bigint").fields])

    def run(batches):
        for batch in slices(batches):
            words, lengths = word_hashes([text or "" for text in batch.column("doc").field("text").to_pylist()])
            ends = np.cumsum(lengths)
            found = np.flatnonzero(every[np.minimum(np.searchsorted(every, words), len(every) - 1)] == words)
            cuts = np.searchsorted(found, [0, *ends])
            hashes, places = words[found].astype(np.uint64), (found - np.repeat(ends - lengths, np.diff(cuts))).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array([values[start:end].tobytes() for start, end in zip(cuts, cuts[1:])], pa.binary())
                                        for values in (hashes, places)), pa.array(lengths, pa.int64())],
                names=["doc", "words", "places", "size"])

    spark, folder = docs.sparkSession, new_work_path(docs.sparkSession, "benchmark-words")
    (docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc")).mapInArrow(run, schema)
     .write.parquet(folder))
    return spark.read.parquet(folder)


class Vocabulary:
    """The words of some benchmark items, as sorted hashes."""

    def __init__(self, items: list[tuple]) -> None:
        self.ids = [item_id for item_id, _ in items]
        texts = [text for _, text in items]
        words, lengths = word_hashes(texts)
        self.items = np.split(words, np.cumsum(lengths)[:-1])
        # The answer is the last sentence; an item of one sentence ends with it.
        self.answers = [min(len(SENTENCE_END.split(text.rstrip())[-1].split()), max(1, len(own) // 2))
                        for text, own in zip(texts, self.items)]
        self.terms = np.unique(words)
        self.own = [np.searchsorted(self.terms, own) for own in self.items]
        self.spread = np.random.default_rng(7).normal(size=(len(self.terms), DIMENSIONS)).astype(np.float32)

    def known(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The term of each word, and whether it is one."""
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return term, self.terms[term] == words

    def passages(self, texts: KnownWords, width: int,
                 weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, place) of every word that the vocabulary has; ``place`` counts blocks of ``width`` words.

        With ``weight``, only of those that have any.
        """
        term, known = self.known(texts.words)
        if weight is not None:
            known &= weight[term] > 0
        return texts.text[known], term[known], texts.place[known] // width


def summed(table: np.ndarray, row: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """For each group, the sum of the table's rows that it names."""
    order = np.argsort(group, kind="stable")
    row, sizes = row[order], np.bincount(group, minlength=groups)
    starts, total = np.cumsum(sizes) - sizes, np.zeros((groups, table.shape[1]), np.float32)
    # Most groups are small: their first rows are added all at once, then their second ones, and so on.
    some = np.flatnonzero(sizes)
    for number in range(min(PASSAGE_WORDS, sizes.max(initial=0))):
        some = some[sizes[some] > number]
        total[some] += table[row[starts[some] + number]]
    for large in np.flatnonzero(sizes > PASSAGE_WORDS):
        total[large] += table[row[starts[large] + PASSAGE_WORDS:starts[large] + sizes[large]]].sum(0)
    return total


def count_passages(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The logarithm of each term's inverse frequency among all passages; 0 for common terms."""
    def run(batches):
        seen = np.zeros(len(vocabulary.terms) + 1, np.int64)
        for batch in slices(batches):
            words = KnownWords(batch)
            text, term, place = vocabulary.passages(words, PASSAGE_WORDS)
            pairs = np.unique(((text << 32) + place) * len(vocabulary.terms) + term)
            seen[:-1] += np.bincount(pairs % len(vocabulary.terms), minlength=len(vocabulary.terms))
            seen[-1] += (-(-words.sizes // PASSAGE_WORDS)).sum()
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(seen)), "n": seen})

    found = texts.select(*KNOWN).mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = np.zeros(len(vocabulary.terms) + 1)
    counts[found["term"]] = found["n"]
    passages, counts = counts[-1], counts[:-1]
    used = counts <= max(COMMON_PASSAGES, COMMON_SHARE * passages)
    for terms in vocabulary.own:
        used[terms[np.argsort(counts[terms], kind="stable")[:RAREST]]] = True
    return np.where(used, 0.1 + np.log((passages + 1) / (counts + 1)), 0).astype(np.float32)


def latent_space(texts: DataFrame, vocabulary: Vocabulary, weight: np.ndarray) -> np.ndarray:
    """The main directions of all weighted passages: a row per term.

    With A the matrix of passages, one pass over the documents gives A'A times
    a random matrix, and from this product the leading singular vectors follow.
    The items count as passages too, so that the space has room for each.
    """
    names = [f"d{number}" for number in range(DIMENSIONS)]
    spread = vocabulary.spread * weight[:, None]

    def run(batches):
        product = np.zeros((len(vocabulary.terms), DIMENSIONS))
        for batch in slices(batches):
            text, term, place = vocabulary.passages(KnownWords(batch), PASSAGE_WORDS, weight)
            passage = np.unique((text << 32) + place, return_inverse=True)[1]
            along = summed(spread, term, passage, passage.max(initial=-1) + 1)
            product += summed(along, passage, term, len(product))
        product *= weight[:, None]
        used = np.flatnonzero(product.any(1))
        yield pa.RecordBatch.from_pydict({"term": used} | dict(zip(names, product[used].T.copy())))

    schema = "term bigint, " + ", ".join(f"{name} double" for name in names)
    found: pd.DataFrame = (texts.select(*KNOWN).mapInArrow(run, schema).groupBy("term")
                           .agg(*(F.sum(name).alias(name) for name in names)).toArrow().to_pandas())
    product = np.zeros((len(vocabulary.terms), DIMENSIONS))
    product[found["term"]] = found[names]
    for terms in vocabulary.own:
        value = weight[terms][:, None]
        np.add.at(product, terms, value * (vocabulary.spread[terms] * value).sum(0))
    core = vocabulary.spread.T.astype(np.float64) @ product
    value, vector = np.linalg.eigh((core + core.T) / 2)
    keep = value > 1e-9 * max(value.max(), 1e-300)
    return np.linalg.svd(product @ (vector[:, keep] / np.sqrt(value[keep])), full_matrices=False)[0].astype(np.float32)


def common_words(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each prefix of ``second``, the length of its longest common subsequence with ``first``."""
    places: dict[int, int] = {}
    for place, word in enumerate(first.tolist()):
        places[word] = places.get(word, 0) | 1 << place
    every = (1 << len(first)) - 1
    row, lengths = every, []
    for word in second.tolist():
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & every
        lengths.append(len(first) - row.bit_count())
    return np.array([0, *lengths])


class Finder:
    """Searches texts for the items of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary, weight: np.ndarray, space: np.ndarray) -> None:
        self.vocabulary = vocabulary
        self.rows = space * weight[:, None]
        self.weight = weight
        # Where each word stands in each item.
        self.places: list[dict[int, list[int]]] = [{} for _ in vocabulary.items]
        for places, words in zip(self.places, vocabulary.items):
            for place, word in enumerate(words.tolist()):
                places.setdefault(word, []).append(place)
        aims = np.stack([self.rows[terms].sum(0) for terms in vocabulary.own])
        self.aims = aims / np.maximum(np.linalg.norm(aims, axis=1, keepdims=True), 1e-9)

    def find(self, texts: KnownWords) -> list[list[dict]]:
        """The items that each text holds, with the share of their words found in order."""
        text, term, place = self.vocabulary.passages(texts, STEP_WORDS, self.weight)
        found: list[dict[int, float]] = [{} for _ in texts.sizes]
        if not len(term):
            return [[] for _ in found]
        blocks, block = np.unique((text << 32) + place, return_inverse=True)
        total = summed(self.rows, term, block, len(blocks))
        # A passage is a block and the one after it.
        follows = np.flatnonzero(np.diff(blocks) == 1)
        passages = total.copy()
        passages[follows] += total[follows + 1]
        near = passages @ self.aims.T > NEAR * np.linalg.norm(passages, axis=1, keepdims=True)
        for passage, item in zip(*np.nonzero(near)):
            number, step = int(blocks[passage] >> 32), int(blocks[passage] & 0xFFFFFFFF)
            if found[number].get(item, 0) < 1:
                share = self.share(texts, number, step * STEP_WORDS, item)
                if share:
                    found[number][item] = max(share, found[number].get(item, 0))
        return [[{"item_id": self.vocabulary.ids[item], "share": share} for item, share in sorted(each.items())]
                for each in found]

    def share(self, texts: KnownWords, text: int, start: int, number: int) -> float | None:
        """The share of the item's words that stand in order near ``start`` in a text; None if too few."""
        item = self.vocabulary.items[number]
        size = len(item)
        part = texts.stretch(text, max(0, start - size), start + PASSAGE_WORDS + size)
        at = self.places[number]
        if len(at.keys() & part.tolist()) < REWORDED * len(at):
            return None
        # Where the item would begin, by the words that both have, in steps of a few words.
        votes = Counter((place - other) // 4 for place, word in enumerate(part.tolist()) for other in at.get(word, ()))
        if not votes or votes.most_common(1)[0][1] < size / 8:
            return None
        begin = votes.most_common(1)[0][0] * 4 - size // 8
        part = part[max(0, begin):max(0, begin) + size + size // 4 + 4]
        share = float(common_words(item, part)[-1] / size)
        answer = item[-self.vocabulary.answers[number]:]
        if share >= COPIED or share >= REWORDED and common_words(answer, part)[-1] >= ANSWERED * len(answer):
            return share
        return None


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``items``: the benchmark items in each document, as an array of (item_id, share).

    ``share`` is the part of the item's words that the document has in order.
    Items and texts that are null or have no words match nothing, nor do items
    of fewer than five words, which any text may hold by chance; so the array
    is empty for clean documents.  Repeated items and documents give repeated results.
    ``docs`` may have any other columns; one named ``items`` is replaced.
    """
    docs = docs.drop("items")
    benchmark = benchmark.select("item_id", "text").where(F.size(F.split(F.btrim("text", F.lit(SPACE)), f"[{SPACE}]+")) >= LEAST_WORDS)
    rounds = -(-benchmark.count() // ITEMS_AT_ONCE)
    found = T.ArrayType(T.StructType([T.StructField("item_id", benchmark.schema["item_id"].dataType), T.StructField("share", T.DoubleType())]))
    vocabularies = []
    for number in range(rounds):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == number)
        items = sorted((tuple(row) for row in part.collect()), key=str)
        vocabularies += [Vocabulary(items)] if items else []
    if not vocabularies:
        return docs.withColumn("items", F.array().cast(found))
    texts = store_known_words(docs, vocabularies)
    finders = []
    for vocabulary in vocabularies:
        weight = count_passages(texts, vocabulary)
        finders.append(Finder(vocabulary, weight, latent_space(texts, vocabulary, weight)))
        # Only the search for directions needs it.
        vocabulary.spread = None
    kind = to_arrow_type(found)

    def run(batches):
        for batch in slices(batches):
            words = KnownWords(batch)
            own = [finder.find(words) for finder in finders]
            items = [[item for each in own for item in each[number]] for number in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(items, kind)], names=["doc", "items"])

    schema = T.StructType([T.StructField("doc", docs.schema), T.StructField("items", found)])
    return texts.mapInArrow(run, schema).select("doc.*", "items")


def document_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, share): every benchmark item found in a document."""
    found = find_benchmark_items(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                 read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.item_id", "item.share")

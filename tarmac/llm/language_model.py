"""Score texts by logistic mixing of bit predictors.

A text is coded bit by bit, its words lower-cased and one blank apart.  The bytes that
are most frequent in the training texts have codes of four bits, the others of eight or twelve.  Several
contexts (the bytes before, across words, the word so far, and that with the word before
it) each predict the next bit from how often it was set after them in the
training texts.  A set of weights, chosen by how many contexts are known, mixes
the predictions.  The weights are learned on training texts that the counts leave
out, and go on learning within each text that is scored.  A last table, learned
there too, corrects mixed predictions that proved too bold or too timid.
"""

from __future__ import annotations

from collections import Counter
from copy import copy
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import map_texts, slices
from tarmac.session import new_work_path
from tarmac.sources.tables import read_table

# The one, two, three and five bytes before, the word so far, and the word so far after the last word.
CONTEXTS = 6
# Each context has a table of 2**bits slots, by the size of the training texts.
LEAST_BITS, MOST_BITS = 16, 22
# Slots whose counts travel together.
PART_SLOTS = 4096
# Texts are worked on together up to about this many bytes and parts; their weights learn after so many bytes of each.
GROUP_BYTES, GROUP_PARTS, STEP_BYTES = 1 << 18, 64, 128
# A longer text is worked on in parts of about this size, each with some bytes before it as context.
PART_BYTES, LEAD_BYTES = 1 << 12, 64
# One in so many training texts teaches the weights and isn't counted.
TUNING = 50
# Predictions are stored as log odds in steps of a sixteenth, up to 12 either way once they are mixed.
SCALE, MOST_ODDS = 16, 12
# Bits that a correction learned from fewer of them is drawn towards the mixed prediction by.
DOUBT = 30.0
# Stands for the end of a text among the words; no word holds a blank.
END = " "
# The most frequent words go to every task; the counts of the others are joined.
FREQUENT_WORDS = 300_000
# A task passes its word counts on when it holds this many.
COUNTED_WORDS = 300_000


def pick(values: np.ndarray, places: np.ndarray, axis: int | None = None) -> np.ndarray:
    """``values.take`` for places that all exist, in less time as they aren't checked first."""
    return values.take(places, axis, mode="clip")


def split(text: str) -> list[bytes]:
    """The words of a text, lower-cased (A-Z only); they end at ASCII white space."""
    return text.encode().lower().split()


def joined(words: list[bytes]) -> bytes:
    """The bytes that stand for a text of these words, with an end mark."""
    return b" ".join(words) + b"\n"


def coded(text: str) -> bytes:
    """The bytes that stand for a text."""
    return joined(split(text))


def parts(texts: list[bytes], most: int = GROUP_BYTES):
    """Lists of (text number, bytes, lead) of about ``most`` bytes; the lead is context and belongs to the part before.

    Texts of similar length come together, as they are worked on side by side.
    """
    group, size = [], 0
    for number, text in sorted(enumerate(texts), key=lambda each: len(each[1])):
        for start in range(0, len(text), PART_BYTES):
            # Contexts begin with a word, so the lead does too, where one is near.
            lead = text.find(b" ", max(0, start - LEAD_BYTES), start) + 1 or max(0, start - LEAD_BYTES) if start else 0
            group.append((number, text[lead:start + PART_BYTES], start - lead))
            size += len(group[-1][1])
            if size >= most or len(group) == GROUP_PARTS:
                yield group
                group, size = [], 0
    if group:
        yield group


class ByteCode:
    """A code of one to three blocks of four bits for every byte, the shorter the more frequent the byte is."""

    def __init__(self, order: np.ndarray) -> None:
        """``order`` has all bytes, the most frequent first."""
        rank = np.argsort(order)
        second, third = rank - 13, rank - 45
        self.sizes = 1 + (second >= 0) + (third >= 0)
        self.blocks = np.stack([
            np.select([second < 0, third < 0], [rank, 13 + second // 16], 15),
            np.where(third < 0, second % 16, third // 16), third % 16]).astype(np.uint32)


# Odd numbers that scramble 32-bit integers when multiplied.
ODD = [np.uint32(value) for value in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)]
# Zeros between parts, so that no context reaches into the part before.
GAP = bytes(5)


def contexts(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each context of every byte; ``first`` is where parts begin, each after a gap."""
    wide = data.astype(np.uint32)
    one, two, three, four, five = (np.append(np.zeros(back, np.uint32), wide[:-back]) for back in range(1, 6))
    seen = np.empty((CONTEXTS, len(data)), np.uint32)
    seen[0] = one
    seen[1] = seen[0] + (two << np.uint32(8))
    seen[2] = seen[1] + (three << np.uint32(16))
    seen[3] = (seen[2] + (four << np.uint32(24))) * ODD[0] + five * ODD[1]
    begins = one == ord(" ")
    begins[first] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, len(data)))
    # A running sum tells apart the words so far; subtracting its value at the start makes it the word's own.
    place = np.arange(starts[0], len(data), dtype=np.uint32) - np.repeat(starts.astype(np.uint32), sizes)
    letters = (wide[starts[0]:] + (place << np.uint32(8)) + np.uint32(1)) * ODD[2]
    letters = (letters ^ (letters >> np.uint32(15))) * ODD[3]
    running = np.append(np.uint32(0), np.cumsum(letters, dtype=np.uint32))[:-1]
    word = running - np.repeat(running[starts - starts[0]], sizes)
    last = np.where(np.isin(starts, first, assume_unique=True), np.uint32(0), word[starts - starts[0] - 1])
    seen[4, starts[0]:] = word
    seen[5, starts[0]:] = word + np.repeat(last * ODD[4] + ODD[1], sizes)
    return seen


def blocks(group: list[tuple[int, bytes, int]], bits: int, code: ByteCode, in_order: bool = True) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(part, place, value, rows) for the first, second and third blocks of four bits: the part of each block, the place
    of its byte there, its value, and by context the row of sixteen slots that predicts it.  Leads are left out; all are
    in order of place if ``in_order``, else text by text."""
    sizes, leads = (np.array(values) for values in zip(*((len(text), lead) for _, text, lead in group)))
    data = np.frombuffer(GAP + GAP.join(text for _, text, _ in group), np.uint8)
    first, sizes = np.cumsum(sizes + len(GAP)) - sizes, sizes - leads
    seen = contexts(data, first)
    before = np.cumsum(sizes) - sizes
    number = np.arange(sizes.sum())
    place = (number - np.repeat(before, sizes)).astype(np.uint16)
    order = np.argsort(place, kind="stable") if in_order else number
    own = np.repeat(np.arange(len(group)), sizes)[order]
    place, kept = place[order], order + (first + leads - before)[own]
    data, seen = data[kept], pick(seen, kept, 1)
    seen += np.arange(1, CONTEXTS + 1, dtype=np.uint32)[:, None] * ODD[4]
    seen *= ODD[0]
    seen ^= seen >> np.uint32(15)
    found = []
    for number in range(3):
        if number:
            # The blocks so far belong to the context of the next.
            more = np.flatnonzero(code.sizes[data] > number)
            seen = pick(seen, more, 1) + (value[more] + np.uint32(1)) * ODD[number]
            own, place, data = own[more], place[more], data[more]
        value = code.blocks[number][data]
        rows = seen * ODD[3]
        rows ^= rows >> np.uint32(16)
        rows *= ODD[2]
        rows >>= np.uint32(32 - bits + 4)
        rows += np.arange(CONTEXTS, dtype=np.uint32)[:, None] << np.uint32(bits - 4)
        found.append((own, place, value, rows))
    return found


# For each value of four bits: the slot of every bit but the first (which has slot 1) among the block's sixteen, by the
# bits before it, and all bits.
NODES = np.array([[(1 << done) + (value >> (4 - done)) for done in range(1, 4)] for value in range(16)]).T.copy()
BITS = np.array([[value >> (3 - done) & 1 for done in range(4)] for value in range(16)]).T.copy()


def log_odds(counts: np.ndarray) -> np.ndarray:
    """The prediction of each slot from how often each value of four bits followed its context.

    The first slot of each row, which predicts nothing, is 1 if the context is known.
    """
    counts, odds = counts.reshape(-1, 16), np.zeros((counts.size // 16, 16))
    for done in range(4):
        zero, one = np.moveaxis(counts.reshape(len(counts), 1 << done, 2, -1).sum(-1), 2, 0)
        odds[:, 1 << done:2 << done] = np.log((one + 0.2) / (zero + 0.2)) * SCALE
    odds[:, 0] = counts.any(1)
    return np.clip(np.rint(odds), -127, 127).astype(np.int8).ravel()


class MixedModel:
    """The prediction of every slot, the weights to begin a text with and the last correction, by number of known contexts."""

    def __init__(self, table: np.ndarray, bits: int, code: ByteCode = ByteCode(np.arange(256))) -> None:
        self.table, self.bits, self.code = table, bits, code
        self.weights = np.full((CONTEXTS + 1, CONTEXTS), 0.3, np.float32)
        odds = np.arange(-MOST_ODDS * SCALE, MOST_ODDS * SCALE + 1) / SCALE
        self.plain = (1 / (1 + np.exp(-odds))).astype(np.float32)
        self.correct(np.zeros((2, CONTEXTS + 1, len(odds))))

    def correct(self, bits: np.ndarray) -> None:
        """Set the last correction from how many bits were 0 and 1 at each number of known contexts and mixed prediction."""
        one = (bits[1] + DOUBT * self.plain) / (bits.sum(0) + DOUBT)
        self.logs = np.log10(np.stack([1 - one, one])).astype(np.float32)
        # How far each prediction was off, in the same places.
        self.misses = np.stack([np.broadcast_to((bit - self.plain) / SCALE, one.shape) for bit in (0, 1)]).astype(np.float32)

    def mixed(self, group: list[tuple[int, bytes, int]], seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The logarithm of each part's probability, and the weights at its end.

        ``seen`` is for counting the bits, as :meth:`correct` takes them.
        """
        found = blocks(group, self.bits, self.code)
        # A row per context, a column per text and number of known contexts.
        weights = np.tile(self.weights.T, (1, len(group)))
        total, table, levels = np.zeros(len(group)), self.table.reshape(-1, 16), len(self.plain)
        # Where the logarithms of each value's bits begin, and the middle of their predictions.
        begin = (BITS * ((CONTEXTS + 1) * levels) + MOST_ODDS * SCALE + 0.5).astype(np.float32)
        steps = range(0, int(found[0][1][-1]) + 1, STEP_BYTES)
        bounds = [np.append(np.searchsorted(place, np.array(steps, np.uint16)), len(place)) for _, place, _, _ in found]
        for step in range(len(steps)):
            now = [slice(*bound[step:step + 2]) for bound in bounds]
            text, value = (np.concatenate([each[column][part] for each, part in zip(found, now)], dtype=np.intp) for column in (0, 2))
            rows = np.concatenate([each[3][:, part] for each, part in zip(found, now)], 1, dtype=np.intp)
            # Sixteen slots lie side by side, so one look into the table serves four bits.
            nodes = pick(NODES, value, 1)
            nodes += np.arange(0, 16 * len(value), 16)
            inputs, known = np.empty((CONTEXTS, 4, len(value)), np.float32), np.zeros(len(value), np.int8)
            for context in range(CONTEXTS):
                slots = pick(table, rows[context], 0)
                known += slots[:, 0]
                inputs[context, 0], inputs[context, 1:] = slots[:, 1], pick(slots.ravel(), nodes)
            gate = text * (CONTEXTS + 1) + known
            odds = np.einsum("cbn,cn->bn", inputs, pick(weights.astype(np.float32), gate, 1))
            np.clip(odds, -MOST_ODDS * SCALE, MOST_ODDS * SCALE, out=odds)
            odds += pick(begin, value, 1)
            odds += known * np.float32(levels)
            at = odds.astype(np.intp)
            total += np.bincount(text, pick(self.logs, at).sum(0), len(group))
            if seen is not None:
                seen += np.bincount(at.ravel(), minlength=seen.size).reshape(seen.shape)
            miss = pick(self.misses, at)
            rate = 0.02 / np.sqrt(np.maximum(4 * np.bincount(gate, minlength=weights.shape[1]), 1))
            for context, change in enumerate(np.einsum("cbn,bn->cn", inputs, miss)):
                weights[context] += rate * np.bincount(gate, change, weights.shape[1])
        return total, weights.T.reshape(len(group), CONTEXTS + 1, CONTEXTS)

    def log10(self, texts: list[bytes]) -> np.ndarray:
        """The logarithm of each text's probability."""
        total = np.zeros(len(texts))
        for group in parts(texts):
            np.add.at(total, [number for number, _, _ in group], self.mixed(group)[0])
        return total


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count): the words of the texts where ``training`` holds, END once for each text."""
    def count(batches):
        found = Counter()

        def made():
            return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()).cast(pa.string()),
                                               "count": pa.array(found.values(), pa.int64())})

        for batch in slices(batches, 100):
            for text in batch.column("text").to_pylist():
                found.update(split(text))
            found[END.encode()] += batch.num_rows
            if len(found) >= COUNTED_WORDS:
                yield made()
                found.clear()
        yield made()

    return (docs.where("training").select(F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(count, "word string, count bigint").groupBy("word").agg(F.sum("count").alias("count")))


def fit_code(counted: DataFrame) -> ByteCode:
    """A code by how often each byte occurs in the counted words."""
    def count(batches):
        total = np.zeros(256)
        for batch in batches:
            words = [word.encode() for word in batch.column("word").to_pylist()]
            times = np.repeat(batch.column("count").to_numpy(), [len(word) for word in words])
            total += np.bincount(np.frombuffer(b"".join(words), np.uint8), times, 256)
        yield pa.RecordBatch.from_pydict({"byte": np.arange(256), "count": total.astype(np.int64)})

    found = counted.mapInArrow(count, "byte bigint, count bigint").groupBy("byte").agg(F.sum("count").alias("count")).toArrow().to_pandas()
    total = np.zeros(256, np.int64)
    total[found["byte"]] = found["count"]
    # Each word has a blank after it, which outnumbers any letter.
    total[ord(" ")] = total.sum() + 1
    return ByteCode(np.argsort(-total, kind="stable"))


def fit_model(docs: DataFrame, code: ByteCode) -> MixedModel:
    """A model of the texts where ``training`` holds."""
    docs = docs.where("training").select(F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(np.clip(size.bit_length(), LEAST_BITS, MOST_BITS))
    tuning = F.pmod(F.xxhash64("text"), F.lit(TUNING)) == 0

    def count(batches):
        total = np.zeros(CONTEXTS << bits, np.uint32)
        for batch in slices(batches):
            for group in parts([coded(text) for text in batch.column("text").to_pylist()], GROUP_BYTES // 4):
                for _, _, value, rows in blocks(group, bits, code, in_order=False):
                    np.add.at(total, (rows * np.uint32(16) + value).ravel().astype(np.intp), np.uint32(1))
        for part, counts in enumerate(total.reshape(-1, PART_SLOTS)):
            place = np.flatnonzero(counts)
            if len(place):
                yield pa.RecordBatch.from_pydict({"part": [part], "place": [place.astype(np.uint16).tobytes()],
                                                  "counts": [counts[place].tobytes()]})

    def predict(batches):
        part, total = None, np.zeros(PART_SLOTS)

        def made():
            return pa.RecordBatch.from_pydict({"part": [part], "odds": [log_odds(total).tobytes()]})

        for batch in batches:
            for own, place, counts in zip(*(batch.column(name) for name in ("part", "place", "counts"))):
                if own.as_py() != part:
                    if part is not None:
                        yield made()
                    part, total = own.as_py(), np.zeros(PART_SLOTS)
                total[np.frombuffer(place.as_py(), np.uint16)] += np.frombuffer(counts.as_py(), np.uint32)
        if part is not None:
            yield made()

    found = (docs.where(~tuning).mapInArrow(count, "part bigint, place binary, counts binary")
             .repartition("part").sortWithinPartitions("part").mapInArrow(predict, "part bigint, odds binary").toArrow())
    table = np.zeros((CONTEXTS << bits) // PART_SLOTS * PART_SLOTS, np.int8)
    for part, odds in zip(found["part"].to_pylist(), found["odds"]):
        table[part * PART_SLOTS:(part + 1) * PART_SLOTS] = np.frombuffer(odds.as_py(), np.int8)
    model = MixedModel(table, bits, code)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tune(batches):
        own, size = copy(shared.value), 0
        seen = np.zeros((2, CONTEXTS + 1, len(own.plain)), np.int64)
        for batch in slices(batches):
            for group in parts([coded(text) for text in batch.column("text").to_pylist()]):
                own.weights = own.mixed(group, seen)[1].mean(0).astype(np.float32)
                size += sum(len(text) for _, text, _ in group)
        if size:
            yield pa.RecordBatch.from_pydict({"size": [size], "weights": [own.weights.astype(float).ravel()], "seen": [seen.ravel()]})

    tuned = docs.where(tuning).mapInArrow(tune, "size bigint, weights array<double>, seen array<bigint>").toArrow().to_pandas()
    if len(tuned):
        model.weights = np.average(np.stack(tuned["weights"]), 0, tuned["size"]).reshape(model.weights.shape).astype(np.float32)
        model.correct(np.stack(tuned["seen"]).sum(0).reshape(2, CONTEXTS + 1, -1))
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every whole text.

    ``docs`` has doc_id, text and ``training``, which says what to learn from.
    Words are lower-cased (A-Z only) and end at ASCII white space; the end of a text is a token
    too.  ``base_score`` adds up logarithms of word frequencies, ``score`` is the
    logarithm of the whole text's probability in the mixed model.  A null text counts as empty.  Repeated rows are learned from and scored each for itself.
    """
    spark, folder = docs.sparkSession, new_work_path(docs.sparkSession, "words")
    count_words(docs).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    model = fit_model(docs, fit_code(counted))
    tokens, distinct = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    # Classes of words by count, most frequent first, for as long as they fit.
    size = F.floor(F.log2("count") * 4).cast("int")
    classes = counted.where("count > 0").groupBy(size.alias("size")).count().orderBy(F.desc("size")).toArrow().to_pandas()
    fits = classes[classes["count"].cumsum() <= FREQUENT_WORDS]["size"]
    is_frequent = (F.col("count") > 0) & (size >= int(fits.min())) if len(fits) else F.lit(False)
    frequent: pd.DataFrame = counted.where(is_frequent | (F.col("word") == END)).toArrow().to_pandas()
    base = lambda count: np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))
    values = np.stack([np.ones(len(frequent)), frequent["count"] > 0, base(frequent["count"])], 1)
    shared = spark.sparkContext.broadcast(([word.encode() for word in frequent["word"]], values, model))
    rows: dict[bytes, int] = {}

    def sums(texts: list[str]) -> dict:
        words, own, model = shared.value
        if not rows:
            rows.update(zip(words, range(len(words))))
        total, rest, coded_texts = np.zeros((len(texts), 3)), [], []
        for number, text in enumerate(texts):
            tokens = split(text)
            coded_texts.append(joined(tokens))
            tokens.append(END.encode())
            found = np.fromiter(map(rows.get, tokens, repeat(-1)), np.int64, len(tokens))
            total[number] = own.take(found[found >= 0], 0).sum(0)
            rest.append([tokens[at].decode() for at in np.flatnonzero(found < 0)])
        return {"sums": total, "rest": rest, "score": model.log10(coded_texts)}

    (map_texts(docs, lambda texts: {name: list(column) for name, column in sums(texts).items()},
               "sums array<double>, rest array<string>, score double").write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts").withColumn("row", F.monotonically_increasing_id())
    rare = (texts.select("row", F.explode("rest").alias("word")).join(counted.where(~is_frequent), "word", "left")
            .groupBy("row").agg(F.count(F.lit(1)).alias("tokens"), F.count_if(F.col("count") > 0).alias("known"),
                                F.sum(F.log10((F.coalesce("count", F.lit(0)) + 0.5) / F.lit(tokens + 0.5 * (distinct + 1)))).alias("base")))
    add = lambda number, name: F.col("sums")[number] + F.coalesce(F.col(name), F.lit(0))
    return (texts.drop("rest").join(rare, "row", "left").select(
        "doc_id", add(0, "tokens").cast("bigint").alias("n_tokens"), add(1, "known").cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), add(2, "base").alias("base_score"), "score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of every document; a fifth of them, by the checksum of the id, is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scores = score_texts(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])

"""Groups of near-duplicate texts.

ProbMinHash draws a signature for each text: every different shingle sends arrivals at
the same rate, each to a random register, and a register keeps the earliest.
A shingle stops once its next arrival comes after all registers are taken.  Two
texts agree in a register with the probability of their similarity, however often
a shingle repeats in one of them.  Texts that
agree in a band of registers become candidates; their shingles are then compared
in full, and the links that hold are joined into groups.

Groups of copies can be huge.  Equal texts are reduced to one before anything is
paired, and within a band texts are first compared with two of their number only,
which differ from band to band.  That joins most groups.  Texts that still share a
band with texts of other groups are then compared with all that have one of their
rarest shingles in common, as any two similar texts do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix, shingles
from tarmac.llm.texts import slices
from tarmac.session import materialize
from tarmac.sources.tables import read_table

SIMILARITY = 0.8
# Texts of similarity 0.8 share no band once in 40,000 times.
BANDS, BAND_ROWS = 20, 4


def signatures(text: np.ndarray, shingle: np.ndarray, texts: int,
               registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """A row of registers for each text, from its different shingles."""
    first = np.full(texts * registers, np.inf)
    kept = np.zeros(texts * registers, np.uint64)
    arrival, step = np.zeros(len(text)), 0
    while len(text):
        step += 1
        draw = mix(shingle + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        arrival = arrival - np.log(((draw >> np.uint64(12)) + np.uint64(1)) * 2.0 ** -52)
        # The low bits, which the arrival doesn't use, choose the register.
        place = text * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, arrival)
        won = first[place] == arrival
        kept[place[won]] = shingle[won]
        going = arrival < first.reshape(texts, registers).max(1)[text]
        text, shingle, arrival = text[going], shingle[going], arrival[going]
    return kept.reshape(texts, registers)


def text_bands(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, bands): a hash of each text and one of each band of its signature; none without words."""
    def run(batches):
        for batch in slices(batches):
            text, shingle, _ = shingles([text or "" for text in batch.column("text").to_pylist()])
            signature = signatures(text, shingle, batch.num_rows).reshape(batch.num_rows, BANDS, BAND_ROWS)
            bands = np.zeros(signature.shape[:2], np.uint64)
            for row in range(BAND_ROWS):
                bands = mix(bands + signature[:, :, row])
            bands = list(bands.astype(np.int64))
            for empty in np.setdiff1d(np.arange(batch.num_rows), text):
                bands[empty] = []
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "text_id", "bands"])

    docs = docs.select("doc_id", text_id(), "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_id binary, bands array<bigint>")


def text_id():
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_id")


def candidates(texts: DataFrame) -> DataFrame:
    """(a, b): pairs of texts, a < b, that share a band; each text with two of the band's."""
    keys = texts.select("text_id", F.posexplode("bands").alias("band", "key"))
    # Which two texts the others are compared with depends on the band.
    chosen = F.struct(F.xxhash64("text_id", "band").alias("order"), "text_id")
    hubs = (keys.groupBy("band", "key").agg(F.min(chosen).alias("low"), F.max(chosen).alias("high"))
            .where("low.text_id != high.text_id")
            .select("band", "key", F.array("low.text_id", "high.text_id").alias("hubs")))
    return (keys.join(hubs, ["band", "key"])
            .select("text_id", F.explode("hubs").alias("hub")).where("text_id != hub")
            .select(F.least("text_id", "hub").alias("a"), F.greatest("text_id", "hub").alias("b")).distinct())


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(text_id, shingles) of the texts whose text_id is in ``wanted``."""
    def run(batches):
        for batch in slices(batches):
            text, shingle, _ = shingles(batch.column("text").to_pylist())
            parts = np.split(shingle.astype(np.int64), np.searchsorted(text, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), pa.array(parts, pa.list_(pa.int64()))],
                                             names=["text_id", "shingles"])

    docs = docs.where(F.col("text").isNotNull()).select(text_id(), "text").join(wanted, "text_id", "left_semi")
    return docs.groupBy("text_id").agg(F.first("text").alias("text")).mapInArrow(run, "text_id binary, shingles array<bigint>")


def similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least this Jaccard similarity."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("text_id").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    both = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.where(both >= similarity * (F.size("a_set") + F.size("b_set") - both)).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """(node, label): for every node of the undirected links (a, b) the smallest node that it is connected with."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                         .select("node", F.least("node", "least").alias("label")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        spread = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("least"))
        jump = labels.select(F.col("node").alias("least"), F.col("label").alias("far"))
        moved = materialize(spread.join(jump, "least", "left")
                            .select("node", F.least("least", "far").alias("label"), (F.least("least", "far") != F.col("label")).alias("moved")))
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels


def with_labels(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs whose two texts don't have the same label yet."""
    for side in "ab":
        pairs = pairs.join(labels.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label")), side, "left")
    return pairs.where(F.coalesce("a_label", "a") != F.coalesce("b_label", "b")).select("a", "b")


def texts_apart(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """(text_id, label): the texts that share a band with a text of another label."""
    keys = (texts.join(labels.withColumnRenamed("node", "text_id"), "text_id", "left")
            .select("text_id", F.coalesce("label", "text_id").alias("label"), F.posexplode("bands").alias("band", "key")))
    mixed = keys.groupBy("band", "key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    return keys.join(mixed, ["band", "key"], "left_semi").select("text_id", "label").distinct()


def sharing_rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """(a, b): every pair of texts with different labels that may reach the similarity, from (text_id, label, shingles).

    With all shingles in one order, rarest first, the first that two similar
    texts share stands early in both; how early follows from their sizes.
    """
    def early(size, share):
        # Taking off a little keeps rounding errors from asking for one shingle too many.
        return size - F.ceil(size * share - 1e-6) + 1

    rows = sets.select("text_id", F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    ordered = (rows.join(shared, "shingle").groupBy("text_id")
               .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("order")))
    # Shingles of one text only come first; they take up places but lead to no other text.
    places = (sets.select("text_id", "label", F.size("shingles").alias("size")).join(ordered, "text_id")
              .withColumn("own", F.col("size") - F.size("order"))
              .withColumn("order", F.slice("order", F.lit(1), F.greatest(F.lit(0), early(F.col("size"), similarity) - F.col("own")).cast("int")))
              .select("text_id", "label", "size", "own", F.posexplode("order").alias("place", "one"))
              .select("text_id", "label", "size", (F.col("own") + F.col("place") + 1).alias("place"), "one.shingle"))
    places = materialize(places)
    both = similarity / (1 + similarity)
    short = places.where(F.col("place") <= early(F.col("size"), 2 * both)).alias("short")
    left = lambda side: F.col(f"{side}.size") - F.col(f"{side}.place") + 1
    return (short.join(places.alias("long"), "shingle")
            .where("short.label != long.label AND struct(short.size, short.text_id) < struct(long.size, long.text_id)")
            .where(F.least(left("short"), left("long")) >= (F.col("short.size") + F.col("long.size")) * both - 1e-6)
            .select(F.least("short.text_id", "long.text_id").alias("a"), F.greatest("short.text_id", "long.text_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id): the group of every document, named by its smallest doc_id.

    Documents are linked if the sets of their five-word shingles have a
    Jaccard similarity of at least ``similarity``; linked ones are in one
    group, also by way of others.  Case and white space don't count.  Texts of fewer than five
    words are one shingle.  Documents without words are equal to nothing and
    make a group each; one without doc_id has its group's name all the same.
    """
    bands = materialize(text_bands(docs))
    texts = materialize(bands.where(F.size("bands") > 0).groupBy("text_id")
                        .agg(F.min(F.struct("doc_id", "bands")).alias("one")).select("text_id", "one.bands"))
    pairs = materialize(candidates(texts))
    sets = materialize(shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()))
    # One comparison for each text joins most groups; the rest is for texts still apart.
    links = materialize(similar(pairs.groupBy("b").agg(F.min("a").alias("a")), sets, similarity))
    links = materialize(links.unionByName(similar(with_labels(pairs, connected(links)), sets, similarity)))
    labels = connected(links)
    apart = texts_apart(texts.join(sets.select("text_id"), "text_id", "left_semi"), labels).join(sets, "text_id")
    last = materialize(similar(sharing_rare_shingles(materialize(apart), similarity), sets, similarity))
    if not last.isEmpty():
        labels = connected(links.unionByName(last))
    grouped = (bands.select("doc_id", "text_id", (F.size("bands") > 0).alias("full"))
               .join(labels.withColumnRenamed("node", "text_id"), "text_id", "left")
               .withColumn("label", F.coalesce("label", "text_id")))
    names = grouped.where("full").groupBy("label").agg(F.min("doc_id").alias("class_id"))
    # Texts without words all share one hash; they take no part in the join.
    return (grouped.where("full").join(names, "label").select("doc_id", "class_id")
            .unionByName(grouped.where("NOT full").select("doc_id", F.col("doc_id").alias("class_id"))))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

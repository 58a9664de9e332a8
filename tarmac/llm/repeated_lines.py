"""Delete later copies of repeated runs of lines.

Every document is a sequence of line numbers, equal for equal lines.  The
suffixes of all sequences are put in order by prefix doubling: once runs of k
lines are ranked, a run of 2k lines is a pair of ranks, and ranking the pairs
takes one more sort.  Suffixes that share a long enough prefix form an interval
of that order.  The first of them in document order keeps its lines, the others
lose them.  Only lines that occur more than once are ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import materialize
from tarmac.sources.tables import read_table

# A run of lines counts as a repeated passage from this number of words on.
MIN_WORDS = 25


def in_run():
    """The lines of a run in order."""
    return Window.partitionBy("key", "run").orderBy("at")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(key, run, at, line, words, rank): lines that occur more than once, ranked.

    Blank lines are left out; ``at`` counts the others.  A run is a stretch of
    such lines without any other between them.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, n: F.struct(
        n.alias("line"), F.unhex(F.md5(line)).alias("id"), F.size(F.split(F.trim(line), r"\s+")).alias("words"),
        (F.trim(line) != "").alias("full"))), lambda line: line["full"])
    # Stored once, so that texts aren't split again for each use of their lines.
    lines = materialize(docs.select(document_key(), F.posexplode(lines).alias("at", "found")).select("key", "at", "found.*").drop("full"))
    again = lines.groupBy("id").count().where("count > 1").select("id")
    lines = lines.join(again, "id", "left_semi").dropDuplicates(["key", "at"])
    run = F.col("at") - F.row_number().over(Window.partitionBy("key").orderBy("at"))
    return with_rank(lines.select("key", "at", "line", "words", "id", run.alias("run")), "id").drop("id")


def document_key() -> Column:
    """What tells documents apart; rows that repeat both id and text are one document."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def with_rank(rows: DataFrame, *columns: str) -> DataFrame:
    """Add ``rank``: the place of the columns' values in the order of all values that occur more than once, else -1."""
    ranked = materialize(rows.groupBy(*columns).count().where("count > 1").orderBy(*columns)
                         .select(*columns, F.monotonically_increasing_id().alias("rank")))
    return materialize(rows.join(ranked, list(columns), "left").withColumn("rank", F.coalesce("rank", F.lit(-1))))


def shortest(words: Column, min_words: int) -> Column:
    """How many leading elements of ``words`` add up to ``min_words``; null if all together don't."""
    total = F.aggregate(words, F.struct(F.lit(0).alias("sum"), F.lit(0).alias("size")), lambda seen, word: F.struct(
        (seen["sum"] + word).alias("sum"), (seen["size"] + (seen["sum"] < min_words).cast("int")).alias("size")))
    return F.when(total["sum"] >= min_words, total["size"])


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(key, cut): for each document with later copies, its cut lines as an array of (first, last) line numbers."""
    ahead, back = in_run().rowsBetween(0, min_words - 1), in_run().rowsBetween(1 - min_words, 0)
    rows = repeated_lines(docs)
    # The shortest passage that starts with a line and the shortest that ends with it.
    rows = materialize(rows.select("*", shortest(F.collect_list("words").over(ahead), min_words).alias("from_size"),
                                   shortest(F.reverse(F.collect_list("words").over(back)), min_words).alias("to_size")))
    longest = rows.agg(F.max(F.greatest("from_size", "to_size"))).first()[0] or 0
    later, size = None, 1
    while size <= longest:
        later = union(later, later_of_size(rows, size, ahead, back))
        size *= 2
        if size <= longest:
            pairs = rows.withColumnRenamed("rank", "left").withColumn("right", F.lead("left", size // 2).over(in_run()))
            pairs = pairs.withColumn("right", F.coalesce("right", F.lit(-1)))
            # A pair with a part that occurs once occurs once itself; its own place keeps it apart.
            alone = (F.col("left") < 0) | (F.col("right") < 0)
            ranked = with_rank(pairs.where(~alone), "left", "right")
            rows = ranked.unionByName(pairs.where(alone).withColumn("rank", F.lit(-1).cast("bigint"))).drop("left", "right")
    if later is None:
        return rows.select("key", F.array(F.struct(F.col("line").alias("first"), F.col("line").alias("last"))).alias("cut")).limit(0)
    marks = later.groupBy("key", "at").agg(F.max("reach").alias("reach"), F.min("since").alias("since"))
    covered = ((F.max("reach").over(in_run().rowsBetween(Window.unboundedPreceding, 0)) >= F.col("at"))
               | (F.min("since").over(in_run().rowsBetween(0, Window.unboundedFollowing)) <= F.col("at")))
    cut = (rows.select("key", "run", "at", "line").join(marks, ["key", "at"], "left")
           .withColumn("covered", F.coalesce(covered, F.lit(False))).where("covered"))
    island = F.col("at") - F.row_number().over(Window.partitionBy("key").orderBy("at"))
    return (cut.select("key", "line", island.alias("island")).groupBy("key", "island")
            .agg(F.min("line").alias("first"), F.max("line").alias("last"))
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cut")))


def union(first: DataFrame | None, second: DataFrame) -> DataFrame:
    return second if first is None else first.unionByName(second)


def later_of_size(rows: DataFrame, size: int, ahead, back) -> DataFrame:
    """(key, at, reach, since): passages of ``size`` to ``2 * size - 1`` lines that occurred before.

    Two ranked runs of ``size`` lines, at its start and at its end, name a passage.
    """
    ranks = rows.select("key", "at", "from_size", "to_size", F.collect_list("rank").over(ahead).alias("next"),
                        F.collect_list("rank").over(back).alias("past"))
    fits = lambda column: F.col(column).between(size, 2 * size - 1)
    start = ranks.where(fits("from_size")).select(
        "key", "at", F.col("from_size").alias("lines"), F.col("at").alias("begin"), F.col("next")[0].alias("left"),
        F.col("next")[F.col("from_size") - size].alias("right"))
    end = ranks.where(fits("to_size")).select(
        "key", "at", F.col("to_size").alias("lines"), (F.col("at") - F.col("to_size") + 1).alias("begin"),
        F.col("past")[F.size("past") - F.col("to_size")].alias("left"), F.col("past")[F.size("past") - size].alias("right"))
    found = materialize(start.unionByName(end).where("left >= 0 AND right >= 0"))
    first = found.groupBy("lines", "left", "right").agg(F.min(F.struct("key", "begin")).alias("first"))
    return (found.join(first, ["lines", "left", "right"]).where(F.struct("key", "begin") != F.col("first"))
            .select("key", "at", F.when(F.col("begin") == F.col("at"), F.col("at") + F.col("lines") - 1).alias("reach"),
                    F.when(F.col("begin") != F.col("at"), F.col("begin")).alias("since")))


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``text`` cut down, and ``cut``: the deleted lines as an array of (first, last) line numbers.

    A line is deleted if it belongs to a run of lines of at least
    ``min_words`` words, blank lines aside, that already occurred: in a document of smaller doc_id,
    or further up in the same one.  Lines count as equal if all their characters
    are.  Null and empty texts stay as they are.  Rows that repeat both id and text
    count as one document and get equal results.  ``docs`` may have any other columns but ``cut``.
    """
    cuts = later_copies(docs.select("doc_id", "text"), min_words).select(F.col("key").alias("_key"), "cut")
    left = F.filter(F.split("text", "\n"), lambda line, n: ~F.exists(
        "cut", lambda part: (part["first"] <= n) & (n <= part["last"])))
    return (docs.join(cuts, document_key() == F.col("_key"), "left")
            .select(*(F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text")
                      if name == "text" else F.col(f"`{name}`") for name in docs.columns),
                    F.coalesce("cut", F.array().cast("array<struct<first:int,last:int>>")).alias("cut")))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text, cut): every document without the passages that earlier ones hold."""
    return delete_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))

"""Nearest vectors by an inverted multi-index.

Each half of the vectors has a codebook of its own, and a pair of codes names a
cell.  A query visits cells in order of the summed distance of its halves to
the two centroids, taken from a heap, for as long as a cell may hold a nearer
vector than those known.  What is found there is compared in full.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import slices
from tarmac.sources.tables import read_table

# Vectors that the codebooks are fitted on and that give queries their first neighbours, about this many.
SAMPLE = 20_000
CELL_VECTORS = 200
MOST_CODES = 1024
# Standard deviations that a vector may be nearer than those of its cell are on average.
SLACK = 1.5
# Larger cells are searched by several tasks.
PART_VECTORS = 20_000
# Pairs of a query and a vector that are compared together.
PAIRS_AT_ONCE = 1_000_000


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding): rows that can be compared; of equal vectors no more than can be among any answers.

    Left out are vectors that are null, zero, of unusual length or that hold null or non-finite components.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
               .where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite & F.exists("embedding", lambda x: x != 0)))
    usual = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return vectors.where(F.size("embedding") == (usual["size"] if usual else 0))


def matrix(column) -> np.ndarray:
    return np.stack([np.asarray(row, np.float64) for row in column])


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors / np.abs(vectors).max(1, keepdims=True), axis=1, keepdims=True) \
        / np.abs(vectors).max(1, keepdims=True)


def squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1), 0)


class MultiIndex:
    """Two codebooks, one for each half, and the sample they were fitted on."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: int) -> None:
        self.ids, self.sample = ids, unit(vectors)
        self.half = max(1, vectors.shape[1] // 2)
        draw = np.random.default_rng(11)
        self.books = []
        for part in (self.sample[:, :self.half], self.sample[:, self.half:]):
            centres = part[draw.choice(len(part), min(codes, len(part)), replace=False)]
            for _ in range(8):
                near = squares(part, centres).argmin(1)
                sizes = np.bincount(near, minlength=len(centres))
                sums = np.stack([np.bincount(near, column, len(centres)) for column in part.T], 1) if part.shape[1] else centres
                centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
            self.books.append(centres)
        self.sample_cells = self.cells(self.sample)
        left, right = np.divmod(self.sample_cells, len(self.books[1]))
        rest = self.sample - np.hstack([self.books[0][left], self.books[1][right]])
        self.rest = float((rest ** 2).sum(1).mean())

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each unit vector."""
        return (squares(vectors[:, :self.half], self.books[0]).argmin(1) * len(self.books[1])
                + squares(vectors[:, self.half:], self.books[1]).argmin(1))

    def visits(self, query_id: int, query: np.ndarray, k: int) -> tuple[list[int], float]:
        """The cells to search for the ``k`` nearest of a unit vector, and a cosine that all of them reach."""
        known = np.where(self.ids == query_id, -np.inf, self.sample @ query)
        best = np.argpartition(known, -k)[-k:] if len(known) > k else np.arange(0)
        least = known[best].min(initial=np.inf) if len(best) else -1.0
        reach = 2 - 2 * least
        left = squares(query[None, :self.half], self.books[0])[0]
        right = squares(query[None, self.half:], self.books[1])[0]
        first, second = np.argsort(left), np.argsort(right)
        heap, cells = [(left[first[0]] + right[second[0]], 0, 0)], []
        while heap:
            distance, i, j = heapq.heappop(heap)
            spread = 2 * np.sqrt(distance * self.rest / len(query))
            # The first cell is the one that copies of the query are in.
            if cells and distance + self.rest - SLACK * (spread + self.rest / 2) > reach and distance > self.rest:
                break
            cells.append(int(first[i] * len(right) + second[j]))
            if j + 1 < len(right):
                heapq.heappush(heap, (left[first[i]] + right[second[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (left[first[i + 1]] + right[second[0]], i + 1, 0))
        # The known neighbours are among the answers unless nearer ones are found.
        return sorted({*cells, *self.sample_cells[best].tolist()}), float(least)


def best_pairs(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
               least: np.ndarray, k: int) -> pd.DataFrame:
    """(query_id, vec_id, score): for each query the ``k`` vectors of largest cosine, of those that reach ``least``."""
    norms, lengths = np.sqrt((vectors * vectors).sum(1)), np.sqrt((queries * queries).sum(1))
    units, out, step = (vectors / norms[:, None]).T, [], max(1, PAIRS_AT_ONCE // len(vectors))
    for start in range(0, len(queries), step):
        now = slice(start, start + step)
        near = (queries[now] / lengths[now, None]) @ units >= least[now, None] - 1e-9
        query, found = np.nonzero(near & (query_ids[now, None] != ids))
        query += start
        # Summed row by row, equal vectors have equal scores wherever they stand.
        score = (vectors[found] * queries[query]).sum(1) / (norms[found] * lengths[query])
        order = np.lexsort((ids[found], -score, query))
        query, found, score = query[order], found[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        out.append(pd.DataFrame({"query_id": query_ids[query[best]], "vec_id": ids[found[best]], "score": score[best]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, sample_size: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest cosine to each query, nearest first.

    Both inputs have vec_id and embedding.  A query isn't its own neighbour;
    ties go to the smaller vec_id.  Vectors that are null, zero, not of the usual length or that hold
    null or non-finite components take no part, nor do rows without vec_id.  The
    search is approximate: a neighbour is missed if its cell looks too far away.
    The index is fitted on about ``sample_size`` of the vectors.
    """
    vectors, queries = usable(vectors), usable(queries)
    total = vectors.count()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_size / total)
    sample = vectors.where(share).toArrow().to_pandas()
    if not len(sample):
        sample = vectors.limit(sample_size).toArrow().to_pandas()
    index = MultiIndex(sample["vec_id"].to_numpy(), matrix(sample["embedding"]),
                       int(np.clip(round((total / CELL_VECTORS) ** 0.5), 1, MOST_CODES)))

    def place(batches):
        for batch in slices(batches):
            cells = index.cells(unit(matrix(batch.column("embedding").to_pylist())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], names=["vec_id", "embedding", "cell"])

    # Of equal vectors only the k + 1 of smallest id can be in an answer, one of them being the query itself.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    placed = (vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
              .mapInArrow(place, "vec_id bigint, embedding array<double>, cell bigint"))
    sizes = placed.groupBy("cell").count().where(F.col("count") > PART_VECTORS).toArrow().to_pandas()
    parts = {int(cell): -(-int(size) // PART_VECTORS) for cell, size in zip(sizes["cell"], sizes["count"])}

    def visit(batches):
        for batch in slices(batches, 50):
            rows = []
            for query_id, vector, own in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(),
                                             unit(matrix(batch.column("embedding").to_pylist()))):
                cells, least = index.visits(query_id, own, k)
                rows += [(query_id, vector, least, cell, part) for cell in cells for part in range(parts.get(cell, 1))]
            kinds = (pa.int64(), pa.list_(pa.float64()), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                             names=["query_id", "query", "least", "cell", "part"])

    def compare(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_pairs(found["vec_id"].to_numpy(), matrix(found["embedding"]),
                          asked["query_id"].to_numpy(), matrix(asked["query"]), asked["least"].to_numpy(), k)

    slot = F.lit(0).cast("bigint")
    for cell, count in parts.items():
        slot = F.when(F.col("cell") == cell, F.pmod(F.xxhash64("vec_id"), F.lit(count))).otherwise(slot)
    visits = queries.mapInArrow(visit, "query_id bigint, query array<double>, least double, cell bigint, part bigint")
    found = (placed.withColumn("part", slot).groupBy("cell", "part").cogroup(visits.groupBy("cell", "part"))
             .applyInPandas(compare, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every embedding whose vec_id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))

"""Nearest neighbours by a tree of k-means clusters, searched nearest branch first.

The tree is fitted on a bounded sample and every vector is filed in one of its
leaves.  A query walks the tree with a priority queue: the branch whose centre is
nearest is opened next, whatever its level, which gives the leaves in the order in
which they are worth visiting.  How many leaves to visit is not guessed.  For a
sample of queries the true neighbours are found by comparing with every vector,
and visits are widened until the leaves visited hold the share asked for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offertally.llm.staging import staged, table

NEIGHBOURS = 10
QUERY_EVERY = 100
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 128
RECALL = 0.97
BRANCHES = 8
LEAF_SAMPLE = 64
CELL_ROWS = 8192
CELL_QUERIES = 2048


@dataclass
class ClusterTree:
    """Centres of all nodes, the children of each, and the number of each leaf (-1 for inner nodes)."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)
    leaf: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf reached by going to the nearest child at every level."""
        at = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            at[rows] = node
            if self.children[node] and len(rows):
                nearest = distances(vectors[rows], self.centres[self.children[node]]).argmin(1)
                waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return self.leaf[at]

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, those behind the nearest open branch first."""
        away = distances(query[None], self.centres)[0]
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield int(self.leaf[node])
            for child in self.children[node]:
                heapq.heappush(queue, (float(away[child]), child))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two small sets, up to rounding."""
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


def fit_tree(vectors: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_SAMPLE, seed: int = 5) -> ClusterTree:
    """Split the vectors by k-means again and again until parts hold at most ``leaf_rows``."""
    rng = np.random.default_rng(seed)
    centres, children = [vectors.mean(0) if len(vectors) else np.zeros(vectors.shape[1])], [[]]
    waiting = [(0, np.arange(len(vectors)))]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_rows:
            continue
        part = vectors[rows]
        means = part[rng.choice(len(part), branches, replace=False)]
        for _ in range(10):
            own = distances(part, means).argmin(1)
            means = np.stack([part[own == i].mean(0) if (own == i).any() else means[i] for i in range(branches)])
        own = distances(part, means).argmin(1)
        if len(set(own.tolist())) < 2:
            continue
        for i in np.unique(own):
            children[node].append(len(centres))
            waiting.append((len(centres), rows[own == i]))
            centres.append(means[i])
            children.append([])
    leaf = np.full(len(centres), -1)
    ends = [i for i, below in enumerate(children) if not below]
    leaf[ends] = np.arange(len(ends))
    return ClusterTree(np.stack(centres), children, leaf)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest(query: np.ndarray, vectors: np.ndarray, owner: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``ids`` of the ``count`` nearest, ties to the smaller id, and their exact distances."""
    away = np.sqrt(((vectors - query) ** 2).sum(1))[owner]
    if len(away) > count:
        close = np.flatnonzero(away <= np.partition(away, count - 1)[count - 1])
    else:
        close = np.arange(len(away))
    close = close[np.lexsort((ids[close], away[close]))[:count]]
    return close, away[close]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that can be compared.

    Left out are rows without an id and vectors that are null, empty, zero, or
    hold null or non-finite numbers; also vectors longer or shorter than most.
    """
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    some = F.exists("embedding", lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.coalesce(sound & some, F.lit(False)))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def distinct_vectors(rows: DataFrame, ids: int) -> DataFrame:
    """Each distinct vector once, with the ``ids`` smallest ids that have it.

    No more of them can be among the nearest of anything, so a vector that fills
    a third of the table takes no more room than any other.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    few = rows.withColumn("n", F.dense_rank().over(order)).where(F.col("n") <= ids)
    return (few.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
            .withColumn("vector_id", F.xxhash64("embedding", F.col("ids")[0])))


def _filed(vectors: DataFrame, tree: ClusterTree) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.file(_matrix(batch.column("embedding")))))

    return vectors.mapInArrow(run, "embedding array<double>, ids array<long>, vector_id long, leaf long")


def calibrated_visits(filed: DataFrame, tree: ClusterTree, count: int, recall: float, queries: int) -> int:
    """How many leaves a query must visit for the share ``recall`` of true neighbours to lie in them."""
    asked = filed.orderBy(F.hash("vector_id"), "vector_id").limit(queries).toArrow().combine_chunks()
    points = _matrix(asked["embedding"].combine_chunks()) if asked.num_rows else np.zeros((0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, leaf, ids = _matrix(batch.column("embedding")), batch.column("leaf").to_numpy(), np.arange(batch.num_rows)
            if len(vectors):
                for i, point in enumerate(points):
                    close, away = nearest(point, vectors, ids, ids, count + 1)
                    yield pa.record_batch([pa.array(np.full(len(close), i)), pa.array(away), pa.array(leaf[close])],
                                          names=["query", "score", "leaf"])

    order = Window.partitionBy("query").orderBy("score", "leaf")
    true = (filed.select("embedding", "leaf").mapInArrow(run, "query long, score double, leaf long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count + 1).collect())
    rank = [{leaf: n for n, leaf in enumerate(tree.visits(point), 1)} for point in points]
    needed = np.array([rank[row["query"]][row["leaf"]] for row in true if row["score"] > 0])
    visits = 1
    while len(needed) and (needed <= visits).mean() < recall:
        visits += 1
    return visits


def _probes(queries: DataFrame, tree: ClusterTree, visits: int, held: np.ndarray, count: int) -> DataFrame:
    """The leaves each query visits: ``visits``, and more while they hold too few vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaf = [], []
            for i, query in enumerate(_matrix(batch.column("embedding"))):
                seen = 0
                for n, number in enumerate(tree.visits(query)):
                    if n >= visits and seen > count:
                        break
                    row.append(i)
                    leaf.append(number)
                    seen += held[number]
            yield pa.record_batch([*(c.take(pa.array(row, pa.int64())) for c in (batch.column("embedding"), batch.column("vector_id"))),
                                   pa.array(leaf, pa.int64())], names=["embedding", "vector_id", "leaf"])

    return queries.mapInArrow(run, "embedding array<double>, vector_id long, leaf long")


def _compare(count: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if queries.num_rows and vectors.num_rows:
            points, owner_ids = _matrix(vectors["embedding"].combine_chunks()), vectors["ids"].combine_chunks()
            owner = np.repeat(np.arange(len(points)), owner_ids.value_lengths().to_numpy())
            ids = owner_ids.flatten().to_numpy()
            for name, query in zip(queries["vector_id"].to_numpy(), _matrix(queries["embedding"].combine_chunks())):
                close, away = nearest(query, points, owner, ids, count + 1)
                for column, values in zip(found, (np.full(len(close), name), ids[close], away)):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(c)) for c in found], names=["vector_id", "neighbour", "score"])

    return run


def search(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, recall: float = RECALL,
           sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``count`` nearest vectors found for every row of ``queries``, a part of ``vectors``.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller vec_id and a row is never its own
    neighbour.  See :func:`usable` for the rows that take no part.  Equal vectors
    are searched once.  The tree is fitted on ``sample_rows`` distinct vectors;
    a table many times larger wants a larger sample, for more leaves.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    distinct = staged(distinct_vectors(rows, count + 1), "vectors")
    sample = distinct.orderBy("vector_id").limit(sample_rows).select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(_matrix(sample["embedding"].combine_chunks()))
    filed = staged(_filed(distinct, tree), "filed-vectors")
    visits = calibrated_visits(filed, tree, count, recall, CALIBRATION_QUERIES)
    leaves = int(tree.leaf.max()) + 1
    sizes = np.zeros(leaves, np.int64)
    held = np.zeros(leaves, np.int64)
    for leaf, size, ids in filed.groupBy("leaf").agg(F.count("*"), F.sum(F.size("ids"))).collect():
        sizes[leaf], held[leaf] = size, ids

    asked = usable(queries).join(distinct.select("embedding", "vector_id"), "embedding").select(
        F.col("vec_id").alias("query_id"), "vector_id").distinct()
    asked = staged(asked, "queries")
    points = distinct.join(asked.select("vector_id").distinct(), "vector_id", "left_semi")
    probes = staged(_probes(points.select("embedding", "vector_id"), tree, visits, held, count), "visits")
    asking = dict(map(tuple, probes.groupBy("leaf").count().collect()))
    cells = spark.createDataFrame(
        [(i, -(-int(sizes[i]) // CELL_ROWS), -(-n // CELL_QUERIES)) for i, n in asking.items()],
        "leaf long, row_blocks long, query_blocks long")

    def blocks(name: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col(name), F.lit(1)) - 1))

    left = probes.join(F.broadcast(cells), "leaf").select(
        "leaf", "embedding", "vector_id", F.pmod("vector_id", "query_blocks").alias("b"), blocks("row_blocks").alias("a"))
    right = filed.join(F.broadcast(cells), "leaf").select(
        "leaf", "embedding", "ids", F.pmod("vector_id", F.greatest("row_blocks", F.lit(1))).alias("a"), blocks("query_blocks").alias("b"))
    found = left.groupBy("leaf", "a", "b").cogroup(right.groupBy("leaf", "a", "b")).applyInArrow(
        _compare(count), "vector_id long, neighbour long, score double")
    order = Window.partitionBy("vector_id").orderBy("score", "neighbour")
    best = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= count + 1)
    ranked = Window.partitionBy("query_id").orderBy("score", "neighbour")
    return (asked.join(best, "vector_id").where("neighbour <> query_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("neighbour").alias("vec_id"), "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))

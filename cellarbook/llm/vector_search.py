"""Approximate nearest neighbours by balanced posting lists.

Vectors are gathered in lists around centroids; a vector near a border is put in
several lists. A small graph over the centroids leads a query to the nearest
ones, and only lists whose distance is within a ratio of the nearest are read.
How many lists and which ratio that takes depends on the vectors and their
number, so both are measured on a sample whose true neighbours are known.
Spark joins queries with lists; each task compares a block of queries with a
block of one list.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cellarbook.llm.storage import stored

LIST_ROWS = 256
SAMPLE_ROWS = 20000
BORDER_RATIO = 1.15
MOST_COPIES = 4
LEAST_RATIO = 1.5
GRAPH_DEGREE = 24
LEAST_LISTS = 48
SOUGHT_RECALL = 0.99
TRIAL_QUERIES = 1000
BLOCK_ROWS = 2048
MATRIX_CELLS = 1 << 20


def _row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Slices of the rows of a large matrix, so that only ``MATRIX_CELLS`` of it are held at once."""
    step = max(1, MATRIX_CELLS // n_columns)
    return (slice(at, at + step) for at in range(0, n_rows, step))


class Centroids(NamedTuple):
    """Centres of the posting lists and the graph that links each to near ones.

    Links go both ways: some centres are among the nearest of no other.
    """

    points: np.ndarray
    links: np.ndarray
    radius: float

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        squares = (vectors**2).sum(1)[:, None] + (self.points**2).sum(1)[None, :] - 2 * vectors @ self.points.T
        return np.sqrt(np.maximum(squares, 0))

    def nearest(self, vector: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Walk over the graph: the ``width`` nearest lists found and their distances.

        Each step opens all lists among the nearest whose neighbours are not seen yet.
        """
        far = np.full(len(self.points), np.inf)
        opened = np.zeros(len(self.points), bool)
        best = np.zeros(0, np.int64)
        fresh = np.arange(0, len(self.points), max(1, len(self.points) // 8))
        while len(fresh):
            far[fresh] = np.sqrt(((self.points[fresh] - vector) ** 2).sum(1))
            best = np.concatenate([best, fresh])
            best = best[np.argsort(far[best], kind="stable")[:width]]
            edge = best[~opened[best]]
            opened[edge] = True
            fresh = np.flatnonzero(self.links[edge].any(0) & np.isinf(far))
        return best, far[best]

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest lists of each vector, and which of them hold it: the first, and others hardly farther."""
        near = np.empty((len(vectors), min(MOST_COPIES, len(self.points))), np.int64)
        held = np.empty(near.shape, bool)
        for part in _row_blocks(len(vectors), len(self.points)):
            far = self.distances(_lifted(vectors[part], self.radius))
            near[part] = np.argsort(far, axis=1, kind="stable")[:, :MOST_COPIES]
            far = np.take_along_axis(far, near[part], 1)
            held[part] = far <= BORDER_RATIO * far[:, :1] + 1e-12
        return near, held


def fit_centroids(sample: np.ndarray, n_lists: int, radius: float, rounds: int = 8) -> Centroids:
    """k-means centres of a sample; a centre with over twice its share gives way to two."""
    rng = np.random.default_rng(0)
    points = sample[rng.permutation(len(sample))[:n_lists]]
    for _ in range(rounds):
        squares = (points**2).sum(1)[None, :]
        owner = np.concatenate([(squares - 2 * sample[part] @ points.T).argmin(1) for part in _row_blocks(len(sample), len(points))])
        count = np.bincount(owner, minlength=len(points))
        sums = np.zeros_like(points)
        np.add.at(sums, owner, sample)
        points = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], points)
        crowded = np.flatnonzero(count > 2 * len(sample) / n_lists)
        empty = np.argsort(count, kind="stable")[: len(crowded)]
        for full, spare in zip(crowded[np.argsort(-count[crowded])], empty):
            if count[spare] < count[full] / 4:
                points[spare] = sample[rng.choice(np.flatnonzero(owner == full))]
    points = np.unique(points, axis=0)
    squares = (points**2).sum(1)[None, :]
    links = np.zeros((len(points), len(points)), bool)
    for part in _row_blocks(len(points), len(points)):
        near = (squares - 2 * points[part] @ points.T).argsort(1)[:, : GRAPH_DEGREE + 1]
        np.put_along_axis(links[part], near, True, 1)
    return Centroids(points, links | links.T, radius)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def _lifted(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Add a coordinate that gives all vectors the same length.

    Among vectors of one length the largest inner product is the nearest one.
    """
    rest = np.sqrt(np.maximum(radius**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def _aimed(queries: np.ndarray, radius: float) -> np.ndarray:
    """Queries among lifted vectors: of the same length, without the added coordinate."""
    return np.column_stack([queries * (radius / np.linalg.norm(queries, axis=1))[:, None], np.zeros(len(queries))])


def search_limits(
    centroids: Centroids, sample: pd.DataFrame, queries: pd.DataFrame, n_rows: int, count: int
) -> tuple[int, float]:
    """How many of the nearest lists to read, and how much farther than the nearest they may be.

    Each limit alone lets ``SOUGHT_RECALL`` of the queries' true neighbours through.
    The nearest few of the sample stand for the ``count`` nearest of all ``n_rows``
    vectors: as many as the sample has of those on average, and one at least.
    """
    if not len(queries):
        return LEAST_LISTS, LEAST_RATIO
    vectors, every_asked = _matrix(sample["vector"]), _matrix(queries["vector"])
    ids, asked_ids = sample["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    few = min(len(sample), -(-count * len(sample) // n_rows))
    places, ratios = [], []
    for part in _row_blocks(len(every_asked), len(sample)):
        asked = every_asked[part]
        scores = asked @ vectors.T
        scores[asked_ids[part, None] == ids] = -np.inf
        close = np.argpartition(-scores, few - 1, axis=1)[:, :few]
        query = np.repeat(np.arange(len(asked)), few)
        far = centroids.distances(_aimed(asked, centroids.radius))
        near, held = centroids.lists_of(vectors[close.ravel()])
        first = np.where(held, far.argsort(1).argsort(1)[query[:, None], near], len(centroids.points)).min(1)
        far = np.maximum(np.sort(far, axis=1), 1e-9)
        places.append(first)
        ratios.append(far[query, first] / far[query, 0])
    lists = np.quantile(np.concatenate(places), SOUGHT_RECALL, method="higher") + 1
    ratio = np.quantile(np.concatenate(ratios), SOUGHT_RECALL, method="higher")
    return max(LEAST_LISTS, int(lists)), max(LEAST_RATIO, float(ratio))


def _assign(centroids: Centroids):
    """One row for each list that holds a vector."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            near, held = centroids.lists_of(_matrix(batch["vector"]))
            row, copy = np.nonzero(held)
            yield pd.DataFrame({"list": near[row, copy], "vec_id": batch["vec_id"].to_numpy()[row], "vector": batch["vector"].to_numpy()[row]})

    return run


def _route(centroids: Centroids, width: int, ratio: float, list_rows: np.ndarray, least_rows: int):
    """Lists to read for each query: near ones of the ``width`` nearest, and more until they hold ``least_rows`` rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            for query, vector, aimed in zip(batch["vec_id"], batch["vector"], _aimed(_matrix(batch["vector"]), centroids.radius)):
                place, far = centroids.nearest(aimed, width)
                earlier = np.cumsum(list_rows[place]) - list_rows[place]
                place = place[(far <= ratio * far[0] + 1e-12) | (earlier < least_rows)]
                yield pd.DataFrame({"list": place, "query_id": query, "query": [vector] * len(place)})

    return run


def _best(count: int):
    """The best candidates of one block of a list for one block of queries."""

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            asked = _matrix(queries["query"])
            for query, vector, scores in zip(queries["query_id"], asked, asked @ vectors.T):
                scores[ids == query] = -np.inf
                keep = min(count, len(scores))
                close = np.flatnonzero(scores >= np.partition(scores, -keep)[-keep] - 1e-9)
                close = close[ids[close] != query]
                exact = (vectors[close] * vector).sum(1)  # alike for equal vectors, unlike a matrix product
                order = np.lexsort((ids[close], -exact))[:count]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[close][order], "score": exact[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One ``(vec_id, vector)`` per id; without null, zero and non-finite vectors.

    Of several vectors with one id the smallest counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.col("embedding").cast("array<double>")).alias("vector")
    )


def drawn_vectors(rows: DataFrame, n_rows: int, most: int) -> pd.DataFrame:
    """The ``most`` of ``n_rows`` vectors with the smallest hashes of their ids: the same sample in every run.

    Only about twice as many are sorted. Without that bound each task would pass on
    ``most`` vectors of its own.
    """
    draw = F.xxhash64("vec_id")
    if n_rows > 2 * most:
        rows = rows.where(draw < -(2**63) + 2**65 * most // n_rows)
    return rows.orderBy(draw).limit(most).toArrow().to_pandas()


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``. A query's own id is no candidate;
    ties go to the smaller id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score`` (double precision). The centroids are fitted on at most
    ``SAMPLE_ROWS`` vectors, all vectors are indexed. Raise that bound with the
    collection to keep lists short; long lists are read in blocks, so results do
    not depend on it. An empty table gives no rows.
    """
    rows = stored(usable_vectors(vectors), "vectors")
    lengths = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n_rows, longest = rows.agg(F.count("*"), F.sqrt(F.max(lengths))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n_rows:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = drawn_vectors(rows, n_rows, SAMPLE_ROWS)
    n_lists = min(-(-n_rows // LIST_ROWS), -(-len(sample) // 8))
    centroids = fit_centroids(_lifted(_matrix(sample["vector"]), longest), n_lists, longest)

    lists = rows.mapInPandas(_assign(centroids), "list long, vec_id long, vector array<double>")
    lists = stored(lists, "posting-lists")
    list_rows = np.zeros(len(centroids.points), np.int64)
    for row in lists.groupBy("list").count().collect():  # one row per centroid
        list_rows[row["list"]] = row["count"]
    asked = stored(usable_vectors(queries), "queries")
    trial = drawn_vectors(asked, asked.count(), TRIAL_QUERIES)
    width, ratio = search_limits(centroids, sample, trial, n_rows, count)
    route = _route(centroids, width, ratio, list_rows, 2 * MOST_COPIES * count)
    asked = asked.mapInPandas(route, "list long, query_id long, query array<double>")
    asked = stored(asked, "routed-queries")

    blocks = lists.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks")).join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks")), "list"
    )

    def dealt(table: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Deal rows into the blocks of their side and repeat them for those of the other."""
        return (
            table.join(blocks, "list")
            .withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
            .drop("row_blocks", "query_blocks")
            .groupBy("list", "row_block", "query_block")
        )

    found = dealt(asked, "query_id", "query_block", "row_block").cogroup(
        dealt(lists, "vec_id", "row_block", "query_block")
    ).applyInPandas(_best(count), "query_id long, vec_id long, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))

"""Nearest neighbours by an adaptive dimension scan of inverted lists.

Vectors are filed under the nearest of a set of centres. A query looks into the lists of its
nearest centres, as many as a sample of vectors compared with all others shows to be needed. There, vectors are compared in a rotated space, a block of columns at a time:
after a random rotation a partial distance estimates the whole one, so a candidate that is
already too far, by a test at a fixed error level, is given up early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope.llm.common import stored
from donorscope.operators.stats import small_side
from donorscope.session import ship_package

COLUMNS = 16
#: Strictness of the test: a candidate goes when its estimate exceeds the bound by this many units over sqrt(dimensions seen).
EPSILON = 2.1
ROWS = 1024
#: Lists that every query looks into, all of them in a small table.
MIN_PROBES = 32
#: Vectors whose true neighbours tell how many lists a query needs.
CALIBRATION_ROWS = 200
#: Queries that a task compares with a part of a list.
QUERY_ROWS = 16_384


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors of the most frequent length that are finite, complete and not zero."""
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (usual["n"] if usual else 0))


def fit_centres(vectors: DataFrame, n_vectors: int, sample_rows: int = 20_000, rounds: int = 8) -> np.ndarray:
    """Centres by k-means on at most about ``sample_rows`` vectors, picked by hash.

    About the square root of the number of vectors, and at most a twentieth of the sample.
    """
    share = min(1.0, sample_rows / max(n_vectors, 1))
    picked = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(2 * sample_rows)
    points = np.array([row[0] for row in picked.select("embedding").collect()])
    k = max(1, min(int(n_vectors**0.5), len(points) // 20))
    centres = points[np.random.default_rng(3).choice(len(points), k, replace=False)]
    for _ in range(rounds):
        near = _distances(points, centres).argmin(axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(near, minlength=k)
        np.add.at(sums, near, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances up to a term that is the same for all centres."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _matrix(column: pa.Array | pa.ChunkedArray, n: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)


def _file_under(centres: np.ndarray, counts: np.ndarray | None, probes: int, wanted: int):
    def file_under(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's lists: the nearest, or for queries as many as hold enough candidates."""
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(_distances(_matrix(batch.column("embedding"), batch.num_rows), centres), axis=1, kind="stable")
            if counts is None:
                lists = order[:, :1].tolist()
            else:
                enough = (np.cumsum(counts[order], axis=1) <= wanted).sum(axis=1) + 1
                lists = [row[:max(probes, n)].tolist() for row, n in zip(order, enough)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], names=[*batch.schema.names, "lists"])

    return file_under


def _nearest_lists(ids: np.ndarray, asked: np.ndarray, k: int):
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists and distances of the k vectors of this task that are nearest to each asked one."""
        best, lists = np.full((len(ids), k), np.inf), np.zeros((len(ids), k), np.int32)
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch.column("embedding"), batch.num_rows)
            far = (asked**2).sum(axis=1)[:, None] + _distances(asked, points)
            far[ids[:, None] == batch.column("vec_id").to_numpy()] = np.inf
            far, own = np.hstack([best, far]), np.hstack([lists, np.tile(batch.column("list").to_numpy(), (len(ids), 1))])
            keep = np.argpartition(far, k - 1, axis=1)[:, :k]
            best, lists = np.take_along_axis(far, keep, axis=1), np.take_along_axis(own, keep, axis=1)
        query, place = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_pydict({"query": query, "far": best[query, place], "list": lists[query, place]})

    return nearest


def needed_probes(filed: DataFrame, centres: np.ndarray, k: int, recall: float) -> int:
    """Nearest lists that together hold the share ``recall`` of the true k nearest vectors of a sample."""
    if len(centres) <= MIN_PROBES:
        return len(centres)
    sample = filed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_ROWS).select("vec_id", "embedding").collect()
    ids, asked = np.array([r["vec_id"] for r in sample]), np.array([r["embedding"] for r in sample])
    found = filed.mapInArrow(_nearest_lists(ids, asked, k), "query long, far double, list int")
    nearest = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("far", "list"))).where(F.col("rank") <= k)
    order = np.argsort(np.argsort(_distances(asked, centres), axis=1, kind="stable"), axis=1)
    places = sorted(int(order[r["query"], r["list"]]) for r in nearest.select("query", "list").collect())
    return max(MIN_PROBES, places[min(len(places) - 1, int(recall * len(places)))] + 1)


def scan(query: np.ndarray, turned_query: np.ndarray, points: np.ndarray, turned: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest points found by (distance, id), giving up candidates from partial distances."""
    best_ids, best, size = ids[:0], np.empty(0), turned.shape[1]
    for row in range(0, len(points), ROWS):
        alive, partial = np.arange(row, min(row + ROWS, len(points))), 0.0
        if len(best) == k:
            bound = best[-1] ** 2
            for column in range(0, size, COLUMNS):
                seen = min(column + COLUMNS, size)
                partial = partial + ((turned[alive, column:seen] - turned_query[column:seen]) ** 2).sum(axis=1)
                slack = (1 + EPSILON / seen**0.5) ** 2 * seen / size if seen < size else 1 + 1e-9
                stay = partial <= bound * slack + 1e-12
                alive, partial = alive[stay], partial[stay]
        exact = np.sqrt(((points[alive] - query) ** 2).sum(axis=1))
        best, best_ids = np.concatenate([best, exact]), np.concatenate([best_ids, ids[alive]])
        order = np.lexsort((best_ids, best))[:k]
        best, best_ids = best[order], best_ids[order]
    return best_ids, best


def _search(rotation: np.ndarray, k: int):
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if points.num_rows and queries.num_rows:
            ids = points.column("vec_id").to_numpy()
            vectors, asked = _matrix(points.column("embedding"), len(ids)), _matrix(queries.column("embedding"), queries.num_rows)
            turned, turned_asked = vectors @ rotation, asked @ rotation
            for i, query in enumerate(queries.column("vec_id").to_numpy()):
                near, far = scan(asked[i], turned_asked[i], vectors, turned, ids, k + 1)
                other = near != query
                found.append((np.full(min(int(other.sum()), k), query), near[other][:k], far[other][:k]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95, list_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest other vectors by Euclidean distance.

    ``queries`` holds rows of ``vectors``. Each looks into so many of the nearest lists that they
    hold the share ``recall`` of a sample's true neighbours, more if those hold too few vectors. Lists over ``list_rows`` rows are split, and a query visits
    all parts; queries are dealt in blocks, so that no task holds them all. Scores are exact distances of the original vectors; ties go to the smaller
    vec_id. Vectors that are NULL, zero, of an unusual length or not finite take no part; an
    empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    vectors = usable_vectors(vectors)
    n = vectors.count()
    schema = "vec_id long, embedding array<double>, lists array<int>"
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centres = fit_centres(vectors, n)
    filed = stored(vectors.mapInArrow(_file_under(centres, None, 1, 0), schema).select("vec_id", "embedding", F.col("lists")[0].alias("list")), "lists")
    sizes = filed.groupBy("list").count().collect()
    counts = np.zeros(len(centres), np.int64)
    for row in sizes:
        counts[row["list"]] = row["count"]
    parts = small_side(vectors.sparkSession.createDataFrame([(i, int(-(-c // list_rows))) for i, c in enumerate(counts.tolist()) if c], "list int, parts int"))
    queries = usable_vectors(queries)
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    asked = queries.mapInArrow(_file_under(centres, counts, needed_probes(filed, centres, k, recall), k), schema)
    asked = asked.select("vec_id", "embedding", F.explode("lists").alias("list")).join(parts, "list").select(
        "vec_id", "embedding", "list", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    placed = filed.join(parts, "list").select("vec_id", "embedding", "list", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"),
                                              F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(centres.shape[1],) * 2))[0]
    found = placed.groupBy("list", "part", "block").cogroup(asked.groupBy("list", "part", "block")).applyInArrow(
        _search(rotation, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

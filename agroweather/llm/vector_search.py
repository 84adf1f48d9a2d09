"""Approximate nearest neighbours by inverted lists and adaptive dimension scans."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroweather.llm.storage import written
from agroweather.llm.vectors import answers_per_row, best_per_query, distinct_vectors, finite, matrix

#: Vectors that the index is fitted on at most; every vector is indexed.
SAMPLE = 16_384
#: Vectors per list aimed at, fewest lists, fewest sampled vectors behind a list, and most
#: vectors in one task's part of a list.
LIST_ROWS, FEWEST_LISTS, FITTED_BY, PART_ROWS = 2048, 16, 32, 8192
#: Columns scanned between two tests, and how sure a test must be to give up a vector.
STEP, SURENESS = 16, 2.1
FOUND = "query long, candidate long, first_id long, score double"


class ListIndex:
    """Centres of inverted lists, a random rotation and the number of lists to probe.

    Vectors get one more component that brings them all to the largest length, so the
    nearest by distance is the one with the largest inner product. ``probes`` is the
    smallest number of lists that holds ``recall`` of the true neighbours within the
    sample; the whole table has nearer ones, which share a list more often.
    """

    def __init__(self, sample: np.ndarray, longest: float, n_rows: int, answers: int, recall: float,
                 list_rows: int = LIST_ROWS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.longest, size = longest, sample.shape[1] + 1
        self.rotation = np.linalg.qr(rng.standard_normal((size, size)))[0].astype(np.float32)
        points = self.rotated(sample)
        n_lists = max(1, min(max(n_rows // list_rows, FEWEST_LISTS), len(sample) // FITTED_BY))
        self.centres = points[rng.choice(len(points), n_lists, replace=False)]
        for _ in range(10):
            own = self.nearest(points, 1)[:, 0]
            for k in np.unique(own):
                self.centres[k] = points[own == k].mean(0)
        own = self.nearest(points, 1)[:, 0]
        asked = rng.choice(len(points), min(256, len(points)), replace=False)
        scores = sample[asked] @ sample.T
        k = min(answers + 1, len(points))
        near = own[np.argpartition(-scores, k - 1, axis=1)[:, :k]]
        order = self.nearest(self.rotated(sample[asked], query=True), n_lists)
        place = np.argsort(order, axis=1)[np.arange(len(asked))[:, None], near]
        held = np.array([(place < p).mean() for p in range(1, n_lists + 1)])
        self.probes = int(np.argmax(held >= min(recall, held[-1]))) + 1

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(
            np.maximum(0, self.longest ** 2 - (vectors ** 2).sum(1)))
        return (np.column_stack((vectors, rest)) / (self.longest or 1)).astype(np.float32) @ self.rotation

    def nearest(self, points: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each point, nearest first."""
        far = (self.centres ** 2).sum(1) - 2 * points @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :n].astype(np.int32)


def adaptive_scan(points: np.ndarray, query: np.ndarray, limit: float) -> np.ndarray:
    """Places of the points within ``limit`` of the query, squared distances.

    Distances are summed over a few columns at a time. After a random rotation the sum
    over d of D columns estimates the whole; a point is given up as soon as its estimate is
    so far above the limit that the chance of an error is small.
    """
    alive, sums, size = np.arange(len(points)), np.zeros(len(points), np.float32), points.shape[1]
    for at in range(0, size, STEP):
        end = min(at + STEP, size)
        gap = points[alive, at:end] - query[at:end]
        sums = sums + np.einsum("ij,ij->i", gap, gap)
        slack = (1 + SURENESS / np.sqrt(end)) ** 2 * end / size if end < size else 1.0
        near = sums <= limit * slack * (1 + 1e-5) + 1e-6
        alive, sums = alive[near], sums[near]
    return alive


def score_to_beat(vectors: np.ndarray, points: np.ndarray, vector: np.ndarray, point: np.ndarray, wanted: int) -> float:
    """A score that at least ``wanted`` vectors of a list reach, or minus infinity for a short list.

    Only the vectors that look nearest by the first columns are scored in full.
    """
    if len(points) <= 2 * wanted:
        return -np.inf
    gap = points[:, :STEP] - point[:STEP]
    near = np.argpartition(np.einsum("ij,ij->i", gap, gap), 2 * wanted)[:2 * wanted]
    return float(np.partition(vectors[near] @ vector, -wanted)[-wanted])


def nearest_neighbours(rows: DataFrame, is_query: Column, answers: int, id_column: str = "vec_id",
                       vector_column: str = "embedding", recall: float = 0.97, list_rows: int = LIST_ROWS,
                       fit_rows: int = SAMPLE) -> DataFrame:
    """The ``answers`` rows with the largest inner product for each query row.

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, the inner product in
    double precision, ties to the smaller id. Vectors that are null, empty, all zero or
    hold a null or non-finite component take no part, nor do null ids or vectors of another
    length than most. Repeated rows count once, other columns are ignored, and an empty table
    gives an empty result.

    The index is fitted on at most ``fit_rows`` vectors, chosen by hash; every vector is put
    into its list, and long lists are split over tasks. Lists hold about ``list_rows`` vectors.
    Each needs ``FITTED_BY`` sampled ones, so a table of more than ``fit_rows * list_rows /
    FITTED_BY`` rows has longer lists unless ``fit_rows`` grows with it. A query first
    searches its nearest list, which gives it a distance to beat in the other lists it
    probes. In every list it gives up vectors early. ``recall`` is the share of true
    neighbours that the probed lists should hold.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = rows.where(finite(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common[0] if common else 0
    usable = written(usable.where(F.size("vector") == length).distinct(), "search-vectors")
    asking = usable.where("asks").select(F.col("id").alias("query_id"), "vector")
    number = F.monotonically_increasing_id()
    vectors = written(distinct_vectors(usable, answers).withColumn("candidate", number), "search-candidates")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n_rows, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    if not n_rows:
        return answers_per_row(asking, vectors.select("vector", "ids", F.lit(0.0).alias("score")), answers)
    sample = vectors.orderBy(F.xxhash64("candidate")).select("vector").limit(fit_rows).toPandas()
    index = ListIndex(matrix(sample["vector"]), longest, n_rows, answers, recall, list_rows)

    @F.pandas_udf("int")
    def own_list(column: pd.Series) -> pd.Series:
        return pd.Series(index.nearest(index.rotated(matrix(column)), 1)[:, 0])

    @F.pandas_udf("array<int>")
    def probed_lists(column: pd.Series) -> pd.Series:
        return pd.Series(list(index.nearest(index.rotated(matrix(column), query=True), index.probes)))

    listed = written(vectors.withColumn("list", own_list("vector")), "search-lists")
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    held = listed.select("candidate", "first_id", "vector", "list").join(parts, "list").withColumn(
        "part", F.pmod(F.xxhash64("candidate"), "parts").cast("int")).groupBy("list", "part")
    queries = asking.select("vector").distinct().withColumn("query", number)
    probing = written(queries.withColumn("lists", probed_lists("vector")), "search-queries")

    def search(asked: DataFrame) -> DataFrame:
        spread = asked.join(parts.toDF("list", "of"), "list").withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("of") - 1)))
        return held.cogroup(spread.groupBy("list", "part")).applyInPandas(
            lambda have, ask: _scan_list(have, ask, index, answers + 1), FOUND)

    placed = probing.select("query", "vector", F.posexplode("lists").alias("turn", "list"))
    near = written(best_per_query(search(placed.where("turn = 0").withColumn("to_beat", F.lit(None).cast("double"))),
                                  answers), "search-near")
    to_beat = near.groupBy("query").agg(
        F.when(F.count("*") > answers, F.min("score")).alias("to_beat"))
    rest = search(placed.where("turn > 0").join(to_beat, "query", "left"))
    found = best_per_query(near.union(rest), answers)
    best = (found.join(vectors.select("candidate", "ids"), "candidate").join(probing.select("query", "vector"), "query")
            .select("vector", "ids", "score"))
    return answers_per_row(asking, best, answers)


def _scan_list(have: pd.DataFrame, ask: pd.DataFrame, index: ListIndex, wanted: int) -> pd.DataFrame:
    """Search a part of a list for its queries. One without a score to beat first gets one from the list itself."""
    columns = {"query": "int64", "candidate": "int64", "first_id": "int64", "score": "float64"}
    if have.empty or ask.empty:
        return pd.DataFrame(columns=list(columns)).astype(columns)
    vectors, queries = matrix(have["vector"]), matrix(ask["vector"])
    points, asked = index.rotated(vectors), index.rotated(queries, query=True)
    firsts, candidates, out = have["first_id"].to_numpy(), have["candidate"].to_numpy(), []
    for query, vector, point, beat in zip(ask["query"], queries, asked, ask["to_beat"], strict=True):
        if np.isnan(beat):
            beat = score_to_beat(vectors, points, vector, point, wanted)
        alive = adaptive_scan(points, point, float(point @ point) + 1 - 2 * beat / index.longest ** 2)
        scores = np.einsum("ij,j->i", vectors[alive], vector)
        best = np.lexsort((firsts[alive], -scores))[:wanted]
        out.append((np.full(len(best), query), candidates[alive[best]], firsts[alive[best]], scores[best]))
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*out, strict=True)), strict=True)))

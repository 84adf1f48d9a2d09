"""Exact highest inner products of integer vectors by a three-phase uniform threshold."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroweather.llm.storage import written
from agroweather.llm.vectors import answers_per_row, best_per_query, distinct_vectors, finite, matrix

#: Rows of a block of candidates and of a block of queries: what one task compares.
CANDIDATES, QUERIES = 16_384, 2048
#: Queries whose partial scores a task holds at once.
QUERIES_AT_ONCE = 128
FOUND = "query long, candidate long, first_id long, score long"


def whole_steps(vector: Column | str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, worked out in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def exact_top(rows: DataFrame, is_query: Column, answers: int, id_column: str = "vec_id",
              vector_column: str = "embedding", groups: int = 2) -> DataFrame:
    """The ``answers`` highest inner products of each query row with all other rows.

    ``vector_column`` holds whole numbers; vectors that are null, empty or hold a null
    take no part, nor do null ids, and a vector is compared only with those of its
    length. Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller
    id; fewer rows where fewer candidates exist. Repeated rows count once, other columns are
    ignored, and an empty table gives an empty result. Scores must fit 64 bits.

    A vector's components are split into ``groups``, each with its own list of partial
    scores. Phase one takes the top of every list; the exact scores of what is there give
    each query a cutoff that enough vectors reach. Phase two sends the cutoff to all
    blocks and collects the entries with a partial score of at least cutoff / groups: a
    vector that reaches the cutoff in total has one. Phase three works out the exact scores
    of those alone.
    """
    usable = rows.where(finite(F.col(vector_column).cast("array<double>")) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).distinct()
    usable = written(usable, "topk-vectors")
    asking = usable.where("asks").select(F.col("id").alias("query_id"), "vector")
    number = F.monotonically_increasing_id()
    candidates = written(distinct_vectors(usable, answers).withColumn("candidate", number), "topk-candidates")
    queries = written(asking.select("vector").distinct().withColumn("query", number), "topk-queries")
    n_candidates, n_queries = candidates.count(), queries.count()
    blocks, query_blocks = -(-n_candidates // CANDIDATES) or 1, -(-n_queries // QUERIES) or 1

    def spread(table: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in a block of its own side, once for every block of the other."""
        return table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))).withColumn("length", F.size("vector"))

    keys = ["block", "query_block", "length"]
    held = spread(candidates.select("candidate", "first_id", "vector"), "candidate", "block", blocks, "query_block",
                  query_blocks).groupBy(*keys)
    wanted = answers + 1

    def compare(cutoffs: DataFrame, find) -> DataFrame:
        asked = spread(cutoffs, "query", "query_block", query_blocks, "block", blocks).groupBy(*keys)
        return held.cogroup(asked).applyInPandas(
            lambda have, ask: _block_scores(have, ask, wanted, groups, find), FOUND)

    seen = compare(queries.withColumn("cutoff", F.lit(0).cast("long")), _tops)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "candidate")
    cutoffs = (seen.withColumn("place", F.row_number().over(order)).where(F.col("place") == wanted)
               .select("query", F.col("score").alias("cutoff")))
    with_cutoff = written(queries.join(cutoffs, "query", "left"), "topk-cutoffs")
    found = best_per_query(compare(with_cutoff, _reaching), answers)
    best = (found.join(candidates.select("candidate", "ids"), "candidate").join(queries, "query")
            .select("vector", "ids", "score"))
    return answers_per_row(asking, best, answers)


def _block_scores(have: pd.DataFrame, ask: pd.DataFrame, wanted: int, groups: int, find) -> pd.DataFrame:
    """Run ``find`` on the partial scores of a block, a few queries at a time."""
    columns = [c.split()[0] for c in FOUND.split(", ")]
    if have.empty or ask.empty:
        return pd.DataFrame(columns=columns).astype("int64")
    x, q = matrix(have["vector"]), matrix(ask["vector"])
    # Doubles hold these sums exactly while they stay below 2 ** 53.
    kind = float if float(np.abs(x).max()) * float(np.abs(q).max()) * x.shape[1] < 2 ** 53 else np.int64
    parts = [(q[:, c].astype(kind), x[:, c].T.astype(kind)) for c in np.array_split(np.arange(x.shape[1]), groups)]
    cutoffs, out = ask["cutoff"].to_numpy(float, na_value=-np.inf), []
    for at in range(0, len(q), QUERIES_AT_ONCE):
        some = slice(at, at + QUERIES_AT_ONCE)
        partial = [a[some] @ b for a, b in parts]
        rows, hits = find(partial, cutoffs[some], wanted)
        scores = sum(p[rows, hits] for p in partial).astype(np.int64)
        ids = have["first_id"].to_numpy()[hits]
        order = np.lexsort((ids, -scores, rows))
        first = np.searchsorted(rows[order], rows[order])
        order = order[np.arange(len(order)) - first < wanted]
        out.append(pd.DataFrame({"query": ask["query"].to_numpy()[some][rows[order]],
                                 "candidate": have["candidate"].to_numpy()[hits[order]], "first_id": ids[order],
                                 "score": scores[order]}))
    return pd.concat(out)


def _tops(partial: list[np.ndarray], cutoffs: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The tops of each query's lists, every vector once."""
    last = max(0, partial[0].shape[1] - wanted)
    seen = np.zeros(partial[0].shape, bool)
    for scores in partial:
        np.put_along_axis(seen, np.argpartition(scores, last, axis=1)[:, last:], True, axis=1)
    return np.nonzero(seen)


def _reaching(partial: list[np.ndarray], cutoffs: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors with a partial score of at least an equal share of the cutoff, and of
    these the ones whose total reaches it."""
    share = cutoffs[:, None] / len(partial)
    rows, hits = np.nonzero(np.logical_or.reduce([p >= share for p in partial]))
    reached = sum(p[rows, hits] for p in partial) >= cutoffs[rows]
    return rows[reached], hits[reached]

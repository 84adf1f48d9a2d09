"""Shared steps of vector searches: distinct vectors and answers per query row."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is present, not empty and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def distinct_vectors(rows: DataFrame, answers: int) -> DataFrame:
    """Equal vectors of ``id, vector`` as one row ``vector, ids, first_id``.

    ``ids`` are the smallest ``answers + 1`` ids. A query wants no more answers than
    that from one vector, itself apart, since equal vectors score the same and smaller
    ids come first; so a vector with any number of copies costs one entry.
    """
    order = Window.partitionBy("vector").orderBy("id")
    return (rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= answers + 1)
            .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.min("id").alias("first_id")))


def best_per_query(scored: DataFrame, answers: int) -> DataFrame:
    """The ``answers + 1`` best rows of each ``query``: highest score, then smallest id.

    As many distinct vectors are enough: each of them brings an id that goes before
    all ids of a vector that comes after it.
    """
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    return scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= answers + 1).drop("place")


def answers_per_row(queries: DataFrame, best: DataFrame, answers: int) -> DataFrame:
    """Rank the answers of every query row.

    ``queries`` has ``query_id, vector``; ``best`` has ``vector`` (the query's),
    ``ids`` and ``score`` for the best vectors found. Returns ``query_id, rank, vec_id,
    score``, without the query's own id.
    """
    listed = best.select("vector", "score", F.explode("ids").alias("vec_id")).groupBy("vector").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, answers)
    return (queries.join(listed, "vector").select("query_id", F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score")))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))

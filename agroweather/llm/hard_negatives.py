"""Mining hard negatives from blocks of vectors along a Hilbert curve."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroweather.llm.storage import written
from agroweather.llm.vectors import finite, matrix

#: Vectors of a block, and those that one task orders and cuts into blocks.
BLOCK_ROWS, PART_ROWS = 1024, 16_384
#: Blocks whose bounds one task compares with a part's questions.
ZONES_AT_ONCE = 4096
#: Questions that a block answers at once.
QUESTIONS_AT_ONCE = 256
#: Components that the curve runs through, and bits of each.
CURVE_AXES, CURVE_BITS = 8, 7

BLOCK = ("block long, part int, ids array<long>, labels array<string>, vectors binary, lowest array<long>, "
         "highest array<long>")
ANSWER = "anchor_id long, about long, vec_id long, score long"
#: Scores between these are all there are.
LEAST, MOST = -(1 << 62), 1 << 62


def hilbert_place(axes: np.ndarray, bits: int) -> np.ndarray:
    """The place of points on a Hilbert curve through a grid of ``bits`` bits an axis.

    ``axes`` is points by axes. After J. Skilling, "Programming the Hilbert curve" (2004).
    """
    x = axes.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = x[i] >> bit & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def score_bounds(vectors: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between which values lie the inner products of each vector with all vectors of each block.

    A component adds its product with the block's smallest or largest value, whichever
    end fits its sign. Returns two arrays, vectors by blocks.
    """
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ lowest.T + down @ highest.T, up @ highest.T + down @ lowest.T


def _component_ranges(rows: DataFrame) -> pd.DataFrame:
    """Per component its smallest and largest value and its variance."""

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["vector"]).astype(float)
            if len(x):
                yield pd.DataFrame({"axis": np.arange(x.shape[1]), "low": x.min(0), "high": x.max(0), "n": len(x),
                                    "total": x.sum(0), "squares": (x ** 2).sum(0)})

    found = rows.select("vector").mapInPandas(
        ranges, "axis int, low double, high double, n long, total double, squares double")
    spread = F.sum("squares") / F.sum("n") - F.pow(F.sum("total") / F.sum("n"), 2)
    return found.groupBy("axis").agg(F.min("low").alias("low"), F.max("high").alias("high"), spread.alias("spread")
                                     ).orderBy(F.desc("spread"), "axis").limit(CURVE_AXES).toPandas()


def curve_blocks(rows: DataFrame, n_rows: int) -> DataFrame:
    """Write ``id, label, vector`` rows as blocks of neighbours on a Hilbert curve.

    The curve runs through the components that vary most. A row of the result is a block of
    up to ``BLOCK_ROWS`` vectors with the smallest and largest value of each component, which
    Parquet keeps in columns of their own. Equal vectors are ordered by id, so any number of
    them is spread over blocks and tasks.
    """
    axes = _component_ranges(rows)
    chosen, low = axes["axis"].to_numpy(), axes["low"].to_numpy()
    step = np.maximum(axes["high"].to_numpy() - low, 1e-9) / (1 << CURVE_BITS)

    @F.pandas_udf("long")
    def place(vectors: pd.Series) -> pd.Series:
        cells = (matrix(vectors)[:, chosen] - low) / step
        return pd.Series(hilbert_place(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                some = batch.iloc[at:at + BLOCK_ROWS]
                x = matrix(some["vector"]).astype(np.int64)
                yield pd.DataFrame({
                    "block": [part << 32 | number], "part": part, "ids": [some["id"].to_numpy()],
                    "labels": [some["label"].tolist()], "vectors": [x.tobytes()], "lowest": [x.min(0)],
                    "highest": [x.max(0)]})
                number += 1

    placed = written(rows.withColumn("place", place("vector")), "negative-places")
    ordered = placed.repartitionByRange(-(-n_rows // PART_ROWS), "place", "id").sortWithinPartitions("place", "id")
    return written(ordered.select("id", "label", "vector").mapInPandas(blocks, BLOCK), "negative-blocks")


def first_in_windows(blocks: DataFrame, questions: DataFrame, answers: int, reads: DataFrame | None = None) -> DataFrame:
    """Answer questions for the best scores within a window.

    A question ``part, anchor_id, about, label, same, vector, low, high`` asks for the ``answers``
    vectors with the highest inner products from ``low`` to ``high``, ties to the smaller id,
    among those with the same label or those with another one, without the anchor itself.
    Returns ``anchor_id, about, rank, vec_id, score``.

    The bounds of a block's scores tell whether it can hold an answer. Only blocks that a
    window of a part's questions reaches are read for that part, unless ``reads`` names
    the pairs ``part, block``.
    """
    questions = written(questions, "negative-questions")
    reads = reads or written(_blocks_to_read(blocks, questions), "negative-reads")
    held = reads.toDF("part", "block").join(blocks.drop("part"), "block").groupBy("part", "block")
    asking = reads.toDF("part", "block").join(questions, "part").groupBy("part", "block")
    found = held.cogroup(asking).applyInPandas(lambda have, ask: _answers(have, ask, answers), ANSWER)
    order = Window.partitionBy("anchor_id", "about").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= answers)


def _blocks_to_read(blocks: DataFrame, questions: DataFrame) -> DataFrame:
    """The blocks that each part's questions must read.

    The questions of a part meet the bounds of all blocks, some thousand in a task.
    """
    n_blocks, last_part = blocks.agg(F.count("*"), F.max("part")).first()
    last_page = -(-n_blocks // ZONES_AT_ONCE) - 1
    zones = blocks.select("block", "lowest", "highest", F.pmod(F.xxhash64("block"), F.lit(last_page + 1)).cast("int")
                          .alias("page"), F.explode(F.sequence(F.lit(0), F.lit(last_part))).alias("part"))
    asked = questions.select("part", "vector", "low", "high", F.explode(F.sequence(F.lit(0), F.lit(last_page)))
                             .alias("page"))

    def reached(have: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        hit = np.zeros(len(have), bool)
        for at in range(0, len(ask) if len(have) else 0, QUESTIONS_AT_ONCE):
            hit |= _reaching(ask.iloc[at:at + QUESTIONS_AT_ONCE], have).any(0)
        return have.loc[hit, ["part", "block"]]

    return zones.groupBy("part", "page").cogroup(asked.groupBy("part", "page")).applyInPandas(
        reached, "part int, block long")


def _reaching(ask: pd.DataFrame, blocks: pd.DataFrame) -> np.ndarray:
    """Whether the window of each question can hold a score of each block."""
    least, most = score_bounds(matrix(ask["vector"]), matrix(blocks["lowest"]), matrix(blocks["highest"]))
    return (least <= ask["high"].to_numpy()[:, None]) & (most >= ask["low"].to_numpy()[:, None])


def _answers(have: pd.DataFrame, ask: pd.DataFrame, answers: int) -> pd.DataFrame:
    """The best answers of one block to each question."""
    out = [pd.DataFrame(columns=[c.split()[0] for c in ANSWER.split(", ")]).astype("int64")]
    for block in have.itertuples() if len(ask) else ():
        order = np.argsort(block.ids)
        ids, labels = block.ids[order], np.asarray(block.labels, object)[order]
        vectors = np.frombuffer(block.vectors, np.int64).reshape(len(ids), -1)[order]
        ask = ask[_reaching(ask, have.loc[[block.Index]])[:, 0]]
        # Doubles hold these sums exactly while they stay below 2 ** 53.
        sure = len(ask) and float(np.abs(vectors).max()) * max(
            float(np.abs(v).max()) for v in ask["vector"]) * vectors.shape[1] < 2 ** 53
        turned = vectors.T.astype(float if sure else np.int64)
        for at in range(0, len(ask), QUESTIONS_AT_ONCE):
            some = ask.iloc[at:at + QUESTIONS_AT_ONCE]
            anchor, low, high, same = (some[c].to_numpy()[:, None] for c in ("anchor_id", "low", "high", "same"))
            scores = (matrix(some["vector"]).astype(turned.dtype) @ turned).astype(np.int64)
            fits = (scores >= low) & (scores <= high) & (ids != anchor) & (
                (labels == some["label"].to_numpy()[:, None]) == same)
            best = np.argsort(np.where(fits, -scores, MOST), axis=1, kind="stable")[:, :answers]
            rows, place = np.nonzero(np.take_along_axis(fits, best, 1))
            hits = best[rows, place]
            out.append(pd.DataFrame({"anchor_id": anchor[rows, 0], "about": some["about"].to_numpy()[rows],
                                     "vec_id": ids[hits], "score": scores[rows, hits]}))
    return pd.concat(out)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Find vectors of other labels that lie almost as near to an anchor as its own kind.

    ``vector_column`` holds whole numbers; scores are inner products, higher ones come
    first, ties go to the smaller id. An anchor's positives are its first ``positives``
    other rows of the same label. For each of them, the negatives are the first
    ``negatives`` rows of other labels that score at most as high and at least
    ``least_percent`` % of it. Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``, exactly.

    Rows with a null id or label take no part, nor do vectors that are null, empty, hold a
    null, or have another length than most. Repeated rows count once, other columns are
    ignored and an empty table gives an empty result. Scores must fit 62 bits.

    All vectors are stored in blocks along a Hilbert curve. An anchor first searches its own
    stretch of the curve. The last positive there is a score to beat, so of the other
    blocks only those that can beat it are read. The negatives' windows choose their blocks
    by the same bounds.
    """
    vector = F.col(vector_column).cast("array<long>")
    usable = rows.where(finite(F.col(vector_column).cast("array<double>")) & F.col(id_column).isNotNull()
                        & F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).distinct()
    usable = written(usable, "negative-vectors")
    common = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not common:
        return usable.select(*(F.lit(0).cast(kind).alias(name) for name, kind in (
            ("anchor_id", "long"), ("positive_id", "long"), ("rank", "int"), ("negative_id", "long"),
            ("positive_score", "long"), ("negative_score", "long"))))
    usable = usable.where(F.size("vector") == common["length"])
    blocks = curve_blocks(usable.drop("asks"), common["count"])
    homes = blocks.select("part", F.explode("ids").alias("id")).distinct()
    anchors = written(usable.where("asks").join(homes, "id").select(
        "part", F.col("id").alias("anchor_id"), F.col("id").alias("about"), "label", "vector"), "negative-anchors")

    alike = anchors.withColumn("same", F.lit(True)).withColumn("high", F.lit(MOST))
    near = first_in_windows(blocks, alike.withColumn("low", F.lit(LEAST)), positives, blocks.select("part", "block"))
    to_beat = near.groupBy("anchor_id").agg(F.when(F.count("*") == positives, F.min("score")).alias("low"))
    best = written(first_in_windows(
        blocks, alike.join(to_beat, "anchor_id", "left").fillna(LEAST, "low"), positives), "negative-positives").select(
        "anchor_id", F.col("vec_id").alias("about"), F.col("score").alias("high"))

    windows = anchors.drop("about").join(best.where("high >= 0"), "anchor_id").withColumn("same", F.lit(False)).withColumn(
        "low", F.expr(f"(high * {least_percent} + 99) div 100"))
    return first_in_windows(blocks, windows, negatives).join(best, ["anchor_id", "about"]).select(
        "anchor_id", F.col("about").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))

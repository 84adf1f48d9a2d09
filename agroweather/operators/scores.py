"""Classifier scores: current scores, actions, detail tables and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroweather.functions.numbers import not_nan
from agroweather.schemas import SITE

SCORE_KEY = ["model", "date", *SITE]
PLANT_YES, PLANT_NO = "Consider planting this week", "Hold"
IRRIG_YES, IRRIG_NO = "Plan irrigation soon", "No action"
DEFAULT_THRESHOLD = 0.60
RECOMMENDATION_COLUMNS = ["model", "date", *SITE, "planting_prob", "irrigation_prob",
                          "planting_recommendation", "irrigation_recommendation"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per model, date and site: the latest ``scored_at``, then the
    greatest ``score_id``.  Stored values, NaN and null included, are kept."""
    rest = ["score_id", "run_id", "planting_prob", "irrigation_prob"]
    w = F.max(F.struct("scored_at", *rest)).alias("_w")
    out = scores.groupBy(*SCORE_KEY).agg(w)
    return out.select(*SCORE_KEY, *[F.col(f"_w.{c}").alias(c) for c in rest],
                      F.col("_w.scored_at").alias("scored_at"))


def at_least(prob: Column, threshold: float) -> Column:
    """``prob >= threshold`` with null and NaN failing."""
    return prob.isNotNull() & ~F.isnan(prob) & (prob >= F.lit(float(threshold)))


def recommend(latest: DataFrame, threshold: float = DEFAULT_THRESHOLD,
              irrigation_threshold: float | None = None) -> DataFrame:
    """Action texts for planting and irrigation probabilities."""
    it = threshold if irrigation_threshold is None else irrigation_threshold
    plant = F.when(at_least(F.col("planting_prob"), threshold), PLANT_YES).otherwise(PLANT_NO)
    irrig = F.when(at_least(F.col("irrigation_prob"), it), IRRIG_YES).otherwise(IRRIG_NO)
    cols = [c for c in RECOMMENDATION_COLUMNS[:-2] if c in latest.columns]
    return latest.select(*cols, plant.alias("planting_recommendation"),
                         irrig.alias("irrigation_recommendation"))


def action_days(recs: DataFrame, task: str) -> DataFrame:
    """Rows whose recommendation for ``task`` is the positive text; no date cut-off."""
    if task == "planting":
        return recs.where(F.col("planting_recommendation") == PLANT_YES)
    return recs.where(F.col("irrigation_recommendation") == IRRIG_YES)


def action_order(task: str) -> list[Column]:
    prob = "planting_prob" if task == "planting" else "irrigation_prob"
    return [F.asc("latitude"), F.asc("longitude"), F.asc("date"), F.desc(prob)]


def action_summary(days: DataFrame, task: str, keys: list[str], names: tuple[str, str, str]) -> DataFrame:
    """First and last action day, distinct days and highest probability per group."""
    prob = "planting_prob" if task == "planting" else "irrigation_prob"
    first, last, count = names
    return days.groupBy(*keys).agg(F.min("date").alias(first), F.max("date").alias(last),
                                   F.count_distinct("date").alias(count),
                                   F.max(not_nan(F.col(prob))).alias("max_prob"))


def recommendation_counts(recs: DataFrame) -> DataFrame:
    long = recs.selectExpr("model", "stack(2, 'planting', planting_recommendation, "
                                    "'irrigation', irrigation_recommendation) as (task, recommendation)")
    return long.groupBy("model", "task", "recommendation").agg(F.count(F.lit(1)).alias("days"))


def latest_days_per_site(recs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent days per model and site.  The rank filter is
    applied per partition before the shuffle (a window group limit)."""
    rank = F.row_number().over(Window.partitionBy("model", *SITE).orderBy(F.desc("date")))
    out = recs.withColumn("recency", rank.cast("int")).where(F.col("recency") <= n)
    return out.select("model", *SITE, "recency", "date", "planting_prob", "irrigation_prob",
                      "planting_recommendation", "irrigation_recommendation")


def top_probability_days(latest: DataFrame, n: int = 10) -> DataFrame:
    """Per model and task, the ``n`` site-days with the highest probability.

    Each map task keeps only its own top ``n`` per group before the shuffle, so
    the four (model, task) groups, each holding every scored row, stay cheap.
    """
    long = latest.selectExpr("model", "date", "latitude", "longitude",
                             "stack(2, 'planting', planting_prob, 'irrigation', irrigation_prob) as (task, prob)")
    long = long.where(F.col("prob").isNotNull() & ~F.isnan("prob"))
    order = [F.desc("prob"), F.asc("latitude"), F.asc("longitude"), F.asc("date")]
    rank = F.row_number().over(Window.partitionBy("model", "task").orderBy(*order))
    out = long.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
    return out.select("model", "task", "rank", "date", *SITE, "prob")


def monthly_mean_probs(latest: DataFrame, digits: int = 3) -> DataFrame:
    """Mean probabilities per model and calendar month, NaN skipped, rounded
    half to even."""
    return latest.groupBy("model", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bround(F.avg(not_nan(F.col("planting_prob"))), digits).alias("planting_mean"),
        F.bround(F.avg(not_nan(F.col("irrigation_prob"))), digits).alias("irrigation_mean"))


def action_episodes(days: DataFrame, task: str) -> DataFrame:
    """Runs of consecutive dates among the action days of a model and site.

    A date minus its rank is the same for all dates of a run, so one window over a
    site's days, which the calendar bounds, finds the runs.
    """
    prob = "planting_prob" if task == "planting" else "irrigation_prob"
    rank = F.row_number().over(Window.partitionBy("model", *SITE).orderBy("date"))
    runs = days.withColumn("_run", F.date_sub("date", rank))
    return runs.groupBy("model", *SITE, "_run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"), F.max(prob).alias("max_prob")) \
        .select(F.lit(task).alias("task"), "model", *SITE, "first_day", "last_day", "days", "max_prob")


def recommendation_flips(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per model, date and site: how many runs scored it and how often their advice changed.

    A run counts with its latest score, and runs follow each other by the time of it.
    """
    # One shuffle serves both the latest score of each run and the order of the runs.
    placed = scores.repartition(*SCORE_KEY)
    last = F.max(F.struct("scored_at", "score_id", "planting_prob", "irrigation_prob")).alias("_s")
    runs = placed.groupBy(*SCORE_KEY, "run_id").agg(last).select(*SCORE_KEY, "_s.*")
    order = Window.partitionBy(*SCORE_KEY).orderBy("scored_at", "score_id")
    flips = {}
    for task in ("planting", "irrigation"):
        acts = at_least(F.col(f"{task}_prob"), threshold)
        flips[f"{task}_flips"] = acts != F.lag(acts).over(order)
    return runs.withColumns(flips).groupBy(*SCORE_KEY).agg(
        F.count(F.lit(1)).alias("runs"), *[F.count_if(name).alias(name) for name in flips])


def grid_weeks(recs: DataFrame, grid_sites: DataFrame) -> DataFrame:
    """Per grid, model and week from Monday: how many of the grid's sites have
    scores, planting advice and irrigation alerts.

    ``grid_sites`` has one row per grid and site. Days are folded into site weeks
    before they meet the grids.
    """
    weeks = recs.groupBy("model", *SITE, F.trunc("date", "week").alias("week_start")).agg(
        F.max(F.col("planting_recommendation") == PLANT_YES).alias("_plant"),
        F.max(F.col("irrigation_recommendation") == IRRIG_YES).alias("_irrigate"))
    return weeks.join(grid_sites.select("grid_id", *SITE), SITE).groupBy("grid_id", "model", "week_start").agg(
        F.count(F.lit(1)).alias("scored_sites"), F.count_if("_plant").alias("planting_sites"),
        F.count_if("_irrigate").alias("irrigation_sites"))


def stale_scores(latest: DataFrame, readings: DataFrame, window_days: int = 30) -> DataFrame:
    """For each current score, how many readings in its feature window have changed since.

    ``readings`` comes from ``feed.reading_history``. A score looks at the scored day and the
    ``window_days - 1`` days before it, which lie in two blocks of ``window_days`` days at most,
    so scores and readings meet on site and block.
    """
    block = F.floor(F.unix_date("date") / window_days)
    scores = latest.select(*SCORE_KEY, "score_id", "scored_at", F.explode(F.array(block - 1, block)).alias("_block"))
    known = readings.select(*SITE, block.alias("_block"), F.col("date").alias("_day"), "received_at", "changes")
    near = F.col("_day").between(F.date_sub("date", window_days - 1), F.col("date"))
    s, k = scores.alias("s"), known.alias("k")
    same = [F.col(f"s.{c}") == F.col(f"k.{c}") for c in [*SITE, "_block"]]
    met = s.join(k, [*same, near], "left").select("s.*", "_day", "received_at", "changes")
    then = F.array_max(F.filter("changes", lambda change: change.received_at <= F.col("scored_at")))
    stale = F.col("_day").isNotNull() & ~F.coalesce(then.is_final, F.lit(False))
    return met.withColumn("_stale", stale).groupBy(*SCORE_KEY, "score_id", "scored_at").agg(
        F.count_if("_stale").alias("changed_values"),
        F.max(F.when(F.col("_stale"), F.col("received_at"))).alias("last_received_at"))

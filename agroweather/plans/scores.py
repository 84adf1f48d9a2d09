"""Jobs over stored classifier scores: actions, reports and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroweather.operators import metrics, scores as ops
from agroweather.operators.documents import grid_sites
from agroweather.operators.feed import reading_history
from agroweather.plans.common import labeled, materialize, output_dir
from agroweather.schemas import KEY, SITE
from agroweather.sources.sinks import write_sorted, write_table
from agroweather.sources.tables import day_scores, site_grids, weather_feed

JOINED_COLUMNS = ["model", *KEY, "planting_prob", "irrigation_prob", "planting_window", "irrigation_flag"]
LATEST_COLUMNS = ["model", *KEY, "score_id", "run_id", "planting_prob", "irrigation_prob", "scored_at"]


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_scores(day_scores(spark, data_dir))


def _recs(spark: SparkSession, data_dir: str, threshold: float = ops.DEFAULT_THRESHOLD) -> DataFrame:
    return ops.recommend(_latest(spark, data_dir), threshold)


def latest_scores_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir).select(*LATEST_COLUMNS)


def recommend_actions(spark: SparkSession, data_dir: str,
                      threshold: float = ops.DEFAULT_THRESHOLD) -> DataFrame:
    return _recs(spark, data_dir, threshold).select(*ops.RECOMMENDATION_COLUMNS)


def _detail(spark: SparkSession, data_dir: str, task: str, job: str, out_dir: str | None) -> DataFrame:
    out = output_dir(spark, job, out_dir)
    days = ops.action_days(_recs(spark, data_dir), task).select(*ops.RECOMMENDATION_COLUMNS)
    return write_sorted(days, f"{out}/{task}_days", ops.action_order(task))


def planting_action_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every site-day recommended for planting, site and date order."""
    return _detail(spark, data_dir, "planting", "planting_action_days", out_dir)


def irrigation_action_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every site-day with an irrigation alert, site and date order."""
    return _detail(spark, data_dir, "irrigation", "irrigation_action_days", out_dir)


def planting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    days = ops.action_days(_recs(spark, data_dir), "planting")
    return ops.action_summary(days, "planting", ["model", *SITE], ("first_date", "last_date", "num_days"))


def irrigation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    days = ops.action_days(_recs(spark, data_dir), "irrigation")
    return ops.action_summary(days, "irrigation", ["model", *SITE], ("first_alert", "last_alert", "alerts"))


def summarize_recommendations(recs: DataFrame, out: str, model: F.Column | None = None) -> DataFrame:
    """Write the two detail tables and the two per-site summaries of ``recs``
    under ``out`` and return both summaries in common columns with ``task``."""
    if model is not None:
        recs = recs.withColumn("model", model)
    keys = ["model", *SITE]
    parts = []
    for task, names in [("planting", ("first_date", "last_date", "num_days")),
                        ("irrigation", ("first_alert", "last_alert", "alerts"))]:
        days = write_sorted(ops.action_days(recs, task).select(*ops.RECOMMENDATION_COLUMNS),
                            f"{out}/{task}_days_detailed", ops.action_order(task))
        summary = write_table(ops.action_summary(days, task, keys, names), f"{out}/{task}_summary_by_site")
        parts.append(summary.select(F.lit(task).alias("task"), *keys,
                                    F.col(names[0]).alias("first_day"), F.col(names[1]).alias("last_day"),
                                    F.col(names[2]).alias("days"), "max_prob"))
    return parts[0].unionByName(parts[1])


def analyze_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current scores to action detail tables and per-site summaries."""
    out = output_dir(spark, "analyze_recommendations", out_dir)
    return summarize_recommendations(_recs(spark, data_dir), out)


def recommendation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.recommendation_counts(_recs(spark, data_dir))


def latest_days_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_days_per_site(_recs(spark, data_dir))


def top_probability_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_probability_days(_latest(spark, data_dir))


def monthly_mean_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_mean_probs(_latest(spark, data_dir))


def action_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive recommended days per task, model and site, so that a farmer
    sees each stretch to act in and not only the first and last day of many years."""
    recs = _recs(spark, data_dir)
    planting, irrigation = (ops.action_episodes(ops.action_days(recs, task), task) for task in ("planting", "irrigation"))
    return planting.unionByName(irrigation)


def recommendation_stability(spark: SparkSession, data_dir: str,
                             threshold: float = ops.DEFAULT_THRESHOLD) -> DataFrame:
    """How often successive scoring runs flip the advice for a site and day."""
    return ops.recommendation_flips(day_scores(spark, data_dir), threshold)


def weekly_grid_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, model and week: at how many of the grid's sites action is recommended."""
    grids = site_grids(spark, data_dir)
    size = F.size(F.array_distinct("latitudes")) * F.size(F.array_distinct("longitudes"))
    weeks = ops.grid_weeks(_recs(spark, data_dir), grid_sites(grids))
    return weeks.join(grids.select("grid_id", "grid_name", size.cast("long").alias("sites")), "grid_id").select(
        "grid_id", "grid_name", "model", "week_start", "sites", "scored_sites", "planting_sites", "irrigation_sites")


def mark_stale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scores with the number of readings behind them that the feed has brought or
    revised since they were made; those above 0 should be computed again."""
    return ops.stale_scores(_latest(spark, data_dir), reading_history(weather_feed(spark, data_dir)))


# ---------------------------------------------------------------- evaluation

def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labeled(spark, data_dir).select(*KEY, "planting_window", "irrigation_flag")
    return _latest(spark, data_dir).join(lab, KEY, "inner").select(*JOINED_COLUMNS)


def _pairs(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return metrics.score_label_pairs(_joined(spark, data_dir), *keep)


def join_scores_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scores with the rule labels of the same site and date."""
    return _joined(spark, data_dir)


def threshold_f1_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_curve(_pairs(spark, data_dir))


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested action threshold per model and label (reported, not applied)."""
    return metrics.best_threshold(metrics.threshold_curve(_pairs(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per model and label.  The pairs feed two branches of the AUC
    plan (per-bucket running counts and bucket offsets), so they are written
    once."""
    pairs = materialize(_pairs(spark, data_dir), "roc_auc", "pairs")
    return metrics.exact_auc(pairs, ["model", "label"])


def roc_auc_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = materialize(_pairs(spark, data_dir, *SITE), "roc_auc_by_site", "pairs")
    return metrics.exact_auc(pairs, ["model", "label", *SITE], buckets=64)


def f1_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    out = metrics.confusion(_pairs(spark, data_dir), ["model", "label"], threshold)
    return out.select("model", "label", "tp", "fp", "fn", "tn", "f1")


def score_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-year backtest of the stored scores.  The rows are counted once by year and
    probability; the fold layout, the usability check and the metrics of all folds read
    the counts."""
    pairs = _pairs(spark, data_dir, "date").withColumn("year", F.year("date"))
    counts = materialize(metrics.score_counts(pairs, ["model", "label", "year"]), "score_backtest_metrics", "counts")
    return metrics.backtest_scores(counts)


def backtest_tuned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether thresholds tuned on earlier years beat the fixed one in the two years after."""
    counts = materialize(metrics.threshold_counts(_pairs(spark, data_dir, "date"), ops.DEFAULT_THRESHOLD),
                         "backtest_tuned_thresholds", "counts")
    return metrics.tuned_threshold_backtest(counts)


def reliability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored probabilities against how often the label really holds, in ten bands."""
    return metrics.reliability(_pairs(spark, data_dir))


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.select_best(score_backtest_metrics(spark, data_dir))


def isotonic_map_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A monotone map from probability to label frequency per model and label. Each
    group's fit and map read the pairs, so they are written once."""
    return metrics.isotonic_maps(materialize(_pairs(spark, data_dir), "isotonic_map_scores", "pairs"))

"""Model jobs: training input, fold layouts, fits, backtests, calibration and
the end-to-end refresh from downloaded documents to recommendations."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroweather.operators import calibration, evaluation, folds, forecast, matrix
from agroweather.operators.cleaning import clean_daily
from agroweather.operators.features import daily_features
from agroweather.operators.labels import feature_columns, label_days
from agroweather.operators.labels_report import complete_case_audit, feature_null_profile, label_totals
from agroweather.operators.metrics import exact_auc
from agroweather.operators.models import (ForestParams, LogisticParams, class1_probability, class_counts,
                                          fit_candidate, both_classes, medians_of, parallel_fits)
from agroweather.operators.scores import recommend
from agroweather.plans.common import labeled, materialize, output_dir
from agroweather.plans.daily import LABELED_COLUMNS
from agroweather.plans.documents import ingest_documents
from agroweather.plans.scores import summarize_recommendations
from agroweather.schemas import DAILY_COLUMNS, KEY, LABELS, ORDER_COLUMNS
from agroweather.session import work_root
from agroweather.sources.sinks import write_sorted, write_table
from agroweather.sources.tables import point_docs

RECS_COLUMNS = [*KEY, "planting_prob", "irrigation_prob", "planting_recommendation",
                "irrigation_recommendation"]


def _frame(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, list[str]]:
    """Training frame written once under ``out`` (cutting the feature
    lineage before the fitting loops) and its feature list."""
    lab = labeled(spark, data_dir)
    feats = feature_columns(lab)
    return write_table(matrix.training_frame(lab, feats), f"{out}/training_frame"), feats


# ---------------------------------------------------------------- inputs

def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.training_matrix(labeled(spark, data_dir))


def _features(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, list[str]]:
    """The feature columns, written once for jobs that pass over them more than once."""
    lab = labeled(spark, data_dir)
    feats = feature_columns(lab)
    return materialize(matrix.training_frame(lab, feats).select(*feats), job, "features"), feats


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians that fill missing features."""
    return matrix.feature_medians(*_features(spark, data_dir, "impute_median"))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labeled(spark, data_dir)
    feats = feature_columns(lab)
    return matrix.approx_medians(matrix.training_frame(lab, feats), feats)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of each feature, missing values filled with its median."""
    frame, feats = _features(spark, data_dir, "standardize_features")
    return matrix.scaling_stats(frame, feats, medians_of(frame, feats))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds.class_weights(labeled(spark, data_dir))


def year_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds.year_folds(labeled(spark, data_dir))


def usable_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds.usable_folds(labeled(spark, data_dir))


def group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds.group_folds(labeled(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration folds of the complete labeled rows.  The rows feed both the
    per-site counts and the per-row ranks, so they are written once."""
    lab = labeled(spark, data_dir)
    feats = feature_columns(lab)
    complete = materialize(matrix.complete_rows(matrix.training_frame(lab, feats), feats)
                           .select(*KEY, *LABELS, *[c for c in ORDER_COLUMNS]),
                           "stratified_folds", "complete_rows")
    return folds.stratified_folds(complete).select("label", *KEY, "class", "fold")


# ---------------------------------------------------------------- single fits

def _single_fit(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None,
                forest: ForestParams, logistic: LogisticParams) -> DataFrame:
    out = output_dir(spark, f"{kind}_model", out_dir)
    frame, feats = _frame(spark, data_dir, out)
    parts, medians = [], medians_of(frame, feats)
    for label in LABELS:
        model = fit_candidate(frame, label, feats, kind, forest, logistic, medians)
        scored = class1_probability(model, frame.select(*KEY, *feats, label), "prob")
        parts.append(scored.select(*KEY, F.lit(label).alias("label"), "prob"))
    return parts[0].unionByName(parts[1])


def logistic_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   logistic: LogisticParams = LogisticParams()) -> DataFrame:
    """Fit the weighted L2 logistic model per label on all labeled rows and
    return each row's fitted probability."""
    return _single_fit(spark, data_dir, "logreg", out_dir, ForestParams(), logistic)


def forest_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 forest: ForestParams = ForestParams()) -> DataFrame:
    """Fit the weighted random forest per label on all labeled rows and return
    each row's fitted probability."""
    return _single_fit(spark, data_dir, "rf", out_dir, forest, LogisticParams())


# ---------------------------------------------------------------- evaluation

def grouped_cv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               forest: ForestParams = ForestParams()) -> DataFrame:
    """Site-grouped cross-validation of both candidates per label."""
    out = output_dir(spark, "grouped_cv", out_dir)
    frame, feats = _frame(spark, data_dir, out)
    site_folds = write_table(folds.group_folds(frame), f"{out}/site_folds")
    return evaluation.grouped_cv(frame, site_folds, feats, forest=forest)


def time_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  forest: ForestParams = ForestParams()) -> DataFrame:
    """Expanding-year backtest of both candidates per label."""
    out = output_dir(spark, "time_backtest", out_dir)
    frame, feats = _frame(spark, data_dir, out)
    return evaluation.time_backtest(frame, feats, forest=forest)


def refit_and_score(frame: DataFrame, feats: list[str], chosen: dict[str, str],
                    forest: ForestParams = ForestParams()) -> DataFrame:
    """Refit the chosen model of each label on all rows (a separate fit per
    label) and add ``planting_prob`` and ``irrigation_prob``.  A label with a
    single class overall scores 0."""
    out = frame
    for label, col in [("planting_window", "planting_prob"), ("irrigation_flag", "irrigation_prob")]:
        if not both_classes(class_counts(frame, label)):
            out = out.withColumn(col, F.lit(0.0))
            continue
        model = fit_candidate(frame, label, feats, chosen.get(label, "logreg"), forest)
        out = class1_probability(model, out, col)
    return out


def fit_and_score(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  forest: ForestParams = ForestParams()) -> DataFrame:
    """Pick each label's model by backtest, refit it on all rows and score them."""
    out = output_dir(spark, "fit_and_score", out_dir)
    frame, feats = _frame(spark, data_dir, out)
    chosen = evaluation.choose_models(evaluation.time_backtest(frame, feats, forest=forest))
    scored = refit_and_score(frame, feats, chosen, forest)
    return scored.select(*KEY, "planting_prob", "irrigation_prob")


def train_recommend(frame: DataFrame, feats: list[str], out: str,
                    forest: ForestParams = ForestParams()) -> DataFrame:
    """Report, evaluate, select, refit, score and publish recommendations."""
    write_table(label_totals(frame).coalesce(1), f"{out}/report_label_totals")
    write_table(feature_null_profile(frame).coalesce(1), f"{out}/report_missing_features")
    write_table(complete_case_audit(frame).coalesce(1), f"{out}/report_complete_rows")
    site_folds = write_table(folds.group_folds(frame), f"{out}/site_folds")
    write_table(evaluation.grouped_cv(frame, site_folds, feats, forest=forest), f"{out}/grouped_cv")
    backtest = write_table(evaluation.time_backtest(frame, feats, forest=forest), f"{out}/time_backtest")
    chosen = evaluation.choose_models(backtest)
    scored = refit_and_score(frame, feats, chosen, forest)
    recs = recommend(scored.select(*KEY, "planting_prob", "irrigation_prob"))
    return write_sorted(recs.select(*RECS_COLUMNS), f"{out}/recommendations",
                        ["latitude", "longitude", "date"])


def train_and_recommend(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        forest: ForestParams = ForestParams()) -> DataFrame:
    out = output_dir(spark, "train_and_recommend", out_dir)
    frame, feats = _frame(spark, data_dir, out)
    return train_recommend(frame, feats, out, forest)


def forecast_next_week(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict, for every day of the latest year, whether its site will see planting or
    irrigation days in the next seven days.

    Only days whose next week ends before that year teach the models. Publishes the fitted
    forests (``model_planting``, ``model_irrigation``), ``report_auc`` over the days whose
    outcome is known, and ``forecast``, the result. An outcome that never varies in the
    training rows is its own forecast and leaves no model.
    """
    out = output_dir(spark, "forecast_next_week", out_dir)
    frame, feats = _frame(spark, data_dir, out)
    known = write_table(forecast.with_outcomes(frame), f"{out}/outcomes")
    latest = known.agg(F.max(F.year("date"))).first()[0]
    train = known.where(F.year(F.date_add("date", 7)) < F.lit(latest))
    scored = known.where(F.year("date") == F.lit(latest))
    for outcome in forecast.OUTCOMES:
        name = outcome.removesuffix("_next")
        model = forecast.fit_outcome(train.where(F.col(outcome).isNotNull()), outcome, feats)
        if isinstance(model, PipelineModel):
            model.write().overwrite().save(f"{out}/model_{name}")
        scored = forecast.with_probability(model, scored, f"{name}_prob")
    result = write_table(scored.select(*KEY, *forecast.OUTCOMES, "planting_prob", "irrigation_prob"), f"{out}/forecast")
    pairs = result.selectExpr("stack(2, 'planting', planting_prob, planting_next, 'irrigation', irrigation_prob, "
                              "irrigation_next) as (outcome, prob, y)").where("y is not null")
    write_table(exact_auc(pairs, ["outcome"]).coalesce(1), f"{out}/report_auc")
    return result


# ---------------------------------------------------------------- calibration

def _calibrate(frame: DataFrame, feats: list[str], out: str, forest: ForestParams) -> DataFrame:
    complete = matrix.complete_rows(frame, feats)
    layout = write_table(folds.stratified_folds(complete), f"{out}/calibration_folds")
    key = [*KEY, *[c for c in ORDER_COLUMNS if c in complete.columns]]
    medians = medians_of(complete, feats)
    scored = complete

    def fitted(label: str):
        label_folds = layout.where(F.col("label") == label).select(*key, "fold")
        return calibration.fit_members(complete, label_folds, label, feats, forest, medians=medians)

    with ThreadPoolExecutor(max_workers=min(len(LABELS), parallel_fits(complete.count()))) as pool:
        fits = list(pool.map(fitted, LABELS))
    for members, name, col in zip(fits, ["planting", "irrigation"], ["planting_cal", "irrigation_cal"], strict=True):
        calibration.save_members(members, f"{out}/model_{name}_calibrated")
        scored = calibration.calibrated_probability(members, scored, col)
    return scored


def saved_models_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the calibrated models of a data folder are published by default."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/calibrated_models/{name}"


def calibrate_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          forest: ForestParams = ForestParams()) -> DataFrame:
    """Fit, save and apply the calibrated ensembles on complete rows.

    Models are saved under ``out_dir/model_planting_calibrated`` and
    ``out_dir/model_irrigation_calibrated``, replacing earlier ones. Without
    ``out_dir`` that is the folder in which ``score_with_saved_models`` looks.
    """
    out = out_dir.rstrip("/") if out_dir else saved_models_dir(spark, data_dir)
    frame, feats = _frame(spark, data_dir, out)
    scored = _calibrate(frame, feats, out, forest)
    return write_table(scored.select(*KEY, "planting_cal", "irrigation_cal"), f"{out}/calibrated")


def score_saved(frame: DataFrame, feats: list[str], model_dir: str) -> DataFrame:
    """Score complete rows with the saved calibrated models; nothing is refitted."""
    complete = matrix.complete_rows(frame, feats)
    scored = complete
    for name, col in [("planting", "planting_cal"), ("irrigation", "irrigation_cal")]:
        members = calibration.load_members(f"{model_dir}/model_{name}_calibrated")
        scored = calibration.calibrated_probability(members, scored, col)
    return scored.select(*KEY, "planting_cal", "irrigation_cal")


def score_with_saved_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Load the saved calibrated models from ``model_dir`` and score the
    complete labeled rows.

    Without ``model_dir`` they are those that ``calibrate_classifiers`` last saved for
    this data folder; only where it never ran does it run first."""
    if model_dir is None:
        model_dir = saved_models_dir(spark, data_dir)
        if not _done(spark, f"{model_dir}/calibrated"):
            calibrate_classifiers(spark, data_dir)
    lab = labeled(spark, data_dir)
    feats = feature_columns(lab)
    return score_saved(matrix.training_frame(lab, feats), feats, model_dir)


# ---------------------------------------------------------------- end to end

def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def refresh_recommendations_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                       forest: ForestParams = ForestParams()) -> DataFrame:
    """Downloaded documents to per-site recommendation summaries.

    Stages (ingest, clean, features, labels, train and recommend, summaries)
    each publish a table under ``out_dir`` before the next starts.  A rerun with
    the same ``out_dir`` skips every stage whose table is complete, so a
    stopped run resumes from its last finished stage.
    """
    out = output_dir(spark, "refresh_recommendations", out_dir)
    read = spark.read.parquet
    if not _done(spark, f"{out}/ingest/daily"):
        ingest_documents(point_docs(spark, data_dir), f"{out}/ingest")
    if not _done(spark, f"{out}/cleaned"):
        daily = read(f"{out}/ingest/daily")
        write_table(clean_daily(daily, daily.count()).select(*DAILY_COLUMNS), f"{out}/cleaned")
    if not _done(spark, f"{out}/features"):
        write_table(daily_features(read(f"{out}/cleaned")), f"{out}/features")
    if not _done(spark, f"{out}/labeled"):
        write_table(label_days(read(f"{out}/features")).select(*LABELED_COLUMNS), f"{out}/labeled")
    lab = read(f"{out}/labeled")
    feats = feature_columns(lab)
    if not _done(spark, f"{out}/train/recommendations"):
        frame = write_table(matrix.training_frame(lab, feats), f"{out}/train/training_frame")
        train_recommend(frame, feats, f"{out}/train", forest)
    if not _done(spark, f"{out}/summary"):
        recs = read(f"{out}/train/recommendations")
        summary = summarize_recommendations(recs, f"{out}/reports", F.lit("chosen"))
        write_table(summary, f"{out}/summary")
    return read(f"{out}/summary")


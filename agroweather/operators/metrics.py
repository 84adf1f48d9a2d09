"""Evaluation of scores against rule labels: exact AUC, F1, thresholds,
year backtests and isotonic calibration maps.

Everything works on *pairs*: one row per (model, label name, probability,
label value).  Counting by distinct probability first makes the work depend on
the number of distinct scores, not rows, and keeps every aggregation partial.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroweather.operators.isotonic import apply_blocks, monotone_blocks
from agroweather.operators.ranking import add_before

# Action thresholds scanned when tuning: 0.30 to 0.80 in 26 steps, each
# computed as 0.3 + i * 0.02 in double arithmetic.
THRESHOLD_STEPS = 26
THRESHOLDS = [0.3 + i * 0.02 for i in range(THRESHOLD_STEPS)]
# Log-odds of probabilities next to 1 stay below this.
MOST_LOG_ODDS = 40.0
PAIRS = [("planting_prob", "planting_window"), ("irrigation_prob", "irrigation_flag")]


def score_label_pairs(joined: DataFrame, *keep: str) -> DataFrame:
    """Scores joined to labels, unpivoted to one row per label name:
    ``label`` (name), ``prob`` and ``y`` (the 0/1 label)."""
    cols = ", ".join(f"'{lab}', {prob}, {lab}" for prob, lab in PAIRS)
    return joined.selectExpr("model", *keep, f"stack({len(PAIRS)}, {cols}) as (label, prob, y)")


def _valid(prob: Column) -> Column:
    return prob.isNotNull() & ~F.isnan(prob)


def confusion(pairs: DataFrame, groups: list[str], threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn and positive-class F1 at one threshold per group.

    Null and NaN probabilities predict 0; F1 is 0 when undefined.
    """
    pred = _valid(F.col("prob")) & (F.col("prob") >= F.lit(float(threshold)))
    y = F.col("y") == 1
    out = pairs.groupBy(*groups).agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))
    return out.withColumn("f1", f1_expr())


def f1_expr() -> Column:
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return F.when(den > 0, (2 * F.col("tp")).cast("double") / den).otherwise(F.lit(0.0))


def thresholds_passed(prob: Column) -> Column:
    """How many of the action thresholds a probability reaches; 0 for null and NaN."""
    return sum(F.when(_valid(prob) & (prob >= F.lit(t)), F.lit(1)).otherwise(F.lit(0)) for t in THRESHOLDS)


def threshold_curve(pairs: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Confusion counts and F1 at each of the 26 thresholds per group.

    Each row is reduced to the number of thresholds it passes (26 comparisons
    against the exact thresholds, no row expansion); counts per (group, that
    number, class) are then spread over the 26 steps on the small aggregate.
    """
    groups = groups or ["model", "label"]
    counts = pairs.withColumn("k", thresholds_passed(F.col("prob"))).groupBy(*groups, "k").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    steps = counts.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(THRESHOLD_STEPS - 1))))
    above = F.col("k") > F.col("step")
    out = steps.groupBy(*groups, "step").agg(
        F.sum(F.when(above, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum("pos").cast("long").alias("_p"))
    thresholds = F.array(*[F.lit(t) for t in THRESHOLDS])
    out = out.withColumn("fn", F.col("_p") - F.col("tp")) \
        .withColumn("threshold", F.element_at(thresholds, F.col("step") + 1)) \
        .withColumn("f1", f1_expr())
    return out.select(*groups, F.col("step").cast("int").alias("step"), "threshold", "tp", "fp", "fn", "f1")


def best_threshold(curve: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Per group, the step with the highest F1; the lowest threshold wins ties."""
    groups = groups or ["model", "label"]
    best = F.min_by(F.struct("threshold", "f1"), F.struct(-F.col("f1"), F.col("threshold")))
    out = curve.groupBy(*groups).agg(best.alias("_b"))
    return out.select(*groups, F.col("_b.threshold").alias("threshold"), F.col("_b.f1").alias("f1"))


def score_counts(pairs: DataFrame, groups: list[str]) -> DataFrame:
    """Rows of either class, ``pos`` and ``neg``, per group and distinct probability."""
    return pairs.groupBy(*groups, "prob").agg(
        F.count_if(F.col("y") == 1).cast("long").alias("pos"),
        F.count_if(F.col("y") == 0).cast("long").alias("neg"))


def counted_f1(counts: DataFrame, groups: list[str], threshold: float = 0.5) -> DataFrame:
    """Positive-class F1 at one threshold per group, from a result of ``score_counts``."""
    acts = _valid(F.col("prob")) & (F.col("prob") >= F.lit(float(threshold)))
    return counts.groupBy(*groups).agg(
        F.sum(F.when(acts, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(acts, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(acts, 0).otherwise(F.col("pos"))).alias("fn")).select(*groups, f1_expr().alias("f1"))


def exact_auc(pairs: DataFrame, groups: list[str], buckets: int = 4096) -> DataFrame:
    """``counted_auc`` of single rows; they are counted per distinct probability first."""
    return counted_auc(score_counts(pairs.where(_valid(F.col("prob"))), groups), groups, buckets)


def counted_auc(counts: DataFrame, groups: list[str], buckets: int = 4096) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting one half.

    ``auc = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (P * N)``, null when P or N is 0.  Rows with a null or NaN
    probability are left out.

    ``counts`` is a result of ``score_counts``.  The lower-scored negatives are
    counted by bucket and inside each bucket, so that no single task has to hold a
    whole group.  Buckets are equally wide in log-odds, as fitted scores crowd near 0
    and 1.  Products are summed as decimals, so the result is exact for any row count.
    """
    prob = F.col("prob")
    log_odds = F.when(prob <= 0, -MOST_LOG_ODDS).when(prob >= 1, MOST_LOG_ODDS).otherwise(
        F.greatest(F.lit(-MOST_LOG_ODDS), F.ln(F.try_divide(prob, 1 - prob))))
    counts = counts.where(_valid(prob)).withColumn("bucket", F.floor(log_odds * (buckets / (2 * MOST_LOG_ODDS))).cast("int"))
    j = add_before(counts, groups, ["bucket", "prob"], "neg", "neg_before")
    dec = "decimal(38,0)"
    twice = F.col("pos").cast(dec) * (2 * F.col("neg_before") + F.col("neg")).cast(dec)
    out = j.groupBy(*groups).agg(F.sum("pos").cast("long").alias("positives"),
                                 F.sum("neg").cast("long").alias("negatives"),
                                 F.sum(twice).alias("_u2"))
    den = F.col("positives").cast(dec) * F.col("negatives").cast(dec) * F.lit(2).cast(dec)
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u2").cast("double") / den.cast("double"))
    return out.select(*groups, "positives", "negatives", auc.alias("auc"))


def expanding_year_folds(years: DataFrame, by: list[str], n_test_years: int = 2,
                         min_years_train: int = 2) -> DataFrame:
    """Fold layout from distinct years per group ``by``.

    With ``Y`` the sorted years of a group, for ``i`` from ``min_years_train``
    to ``len(Y) - n_test_years`` fold ``i - 1`` trains on ``Y[:i]`` and tests on
    ``Y[i:i + n_test_years]``.  ``years`` has one row per group and year (a
    calendar-bounded table), so the ranking windows are tiny.
    """
    w = Window.partitionBy(*by).orderBy("year")
    ranked = years.withColumn("r", F.row_number().over(w) - 1) \
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*by)))
    last = F.col("n") - n_test_years
    has = last >= min_years_train
    seq = F.when(has, F.sequence(F.lit(min_years_train), F.greatest(last, F.lit(min_years_train))))
    folds = ranked.withColumn("i", F.explode(F.coalesce(seq, F.array().cast("array<int>"))))
    role = (F.when(F.col("r") < F.col("i"), F.lit("train"))
            .when(F.col("r") < F.col("i") + n_test_years, F.lit("test")))
    folds = folds.withColumn("role", role).where(F.col("role").isNotNull())
    return folds.select(*by, (F.col("i") - 1).cast("int").alias("fold"), "year", "role")


def fold_usability(class_counts: DataFrame, folds: DataFrame, by: list[str]) -> DataFrame:
    """Rows and classes on each side of each fold, and whether it is usable.

    ``class_counts`` has (``by``..., label, year, y, rows).
    """
    j = class_counts.join(F.broadcast(folds), [*by, "year"])
    side = j.groupBy(*by, "label", "fold").agg(
        F.sum(F.when(F.col("role") == "train", F.col("rows")).otherwise(0)).cast("long").alias("train_rows"),
        F.sum(F.when(F.col("role") == "test", F.col("rows")).otherwise(0)).cast("long").alias("test_rows"),
        F.count_distinct(F.when(F.col("role") == "train", F.col("y"))).cast("int").alias("train_classes"),
        F.count_distinct(F.when(F.col("role") == "test", F.col("y"))).cast("int").alias("test_classes"))
    return side.withColumn("usable", (F.col("train_classes") == 2) & (F.col("test_classes") == 2))


def fold_summary(per_fold: DataFrame, groups: list[str]) -> DataFrame:
    """Mean and population deviation of AUC (defined folds only) and F1 over
    the used folds of each group; F1 figures are 0 with no fold."""
    out = per_fold.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("auc").alias("auc_mean"), F.stddev_pop("auc").alias("auc_std"),
        F.avg("f1").alias("f1_mean"), F.stddev_pop("f1").alias("f1_std"))
    return out


def backtest_scores(counts: DataFrame, n_test_years: int = 2, min_years_train: int = 2) -> DataFrame:
    """Expanding-year backtest of stored scores per model and label.

    ``counts`` has the ``score_counts`` of each model, label and year.  Test years overlap,
    so each fold adds up the counts of its years instead of reading their rows again.
    """
    folds = expanding_year_folds(counts.select("model", "year").distinct(), ["model"], n_test_years, min_years_train)
    class_counts = counts.groupBy("model", "label", "year").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")) \
        .selectExpr("model", "label", "year", "stack(2, 1, pos, 0, neg) as (y, rows)").where("rows > 0")
    usable = fold_usability(class_counts, folds, ["model"]).where("usable") \
        .select("model", "label", "fold")
    groups = ["model", "label", "fold"]
    tests = counts.join(F.broadcast(folds.where(F.col("role") == "test").drop("role")), ["model", "year"]) \
        .join(F.broadcast(usable), groups) \
        .groupBy(*groups, "prob").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    per_fold = counted_f1(tests, groups).join(counted_auc(tests, groups).select(*groups, "auc"), groups, "left")
    summary = fold_summary(per_fold, ["model", "label"])
    models = counts.select("model", "label").distinct()
    out = models.join(summary, ["model", "label"], "left")
    return out.select("model", "label", F.coalesce("folds", F.lit(0)).alias("folds"),
                      "auc_mean", "auc_std",
                      F.coalesce("f1_mean", F.lit(0.0)).alias("f1_mean"),
                      F.coalesce("f1_std", F.lit(0.0)).alias("f1_std"))


def select_best(metrics: DataFrame, by: str = "label", preferred: str = "logreg") -> DataFrame:
    """Per ``by``, the model with the highest ``auc_mean`` (null as -1); on ties
    the preferred model, then model names in order."""
    key = F.struct(-F.coalesce(F.col("auc_mean"), F.lit(-1.0)),
                   F.when(F.col("model") == preferred, 0).otherwise(1), F.col("model"))
    out = metrics.groupBy(by).agg(F.min_by(F.struct("model", "auc_mean"), key).alias("_b"))
    return out.select(by, F.col("_b.model").alias("model"), F.col("_b.auc_mean").alias("auc_mean"))


def threshold_counts(pairs: DataFrame, fixed: float = 0.60) -> DataFrame:
    """Rows per model, label, year, class, number of thresholds passed and whether
    ``fixed`` is reached: all that a backtest of thresholds needs, in a small table."""
    at_fixed = _valid(F.col("prob")) & (F.col("prob") >= F.lit(fixed))
    return pairs.groupBy("model", "label", F.year("date").alias("year"), "y",
                         thresholds_passed(F.col("prob")).alias("k"),
                         at_fixed.alias("at_fixed")).agg(F.count(F.lit(1)).alias("rows"))


def tuned_threshold_backtest(counts: DataFrame, n_test_years: int = 2, min_years_train: int = 2) -> DataFrame:
    """Per used fold, the threshold with the best F1 on its training years, and the F1 that
    this and the fixed threshold reach on its test years. ``counts``: see ``threshold_counts``."""
    folds = expanding_year_folds(counts.select("model", "year").distinct(), ["model"], n_test_years, min_years_train)
    used = fold_usability(counts, folds, ["model"]).where("usable").select("model", "label", "fold")
    groups = ["model", "label", "fold"]
    sides = counts.join(folds, ["model", "year"]).join(used, groups)

    def f1_where(acts: Column) -> list[Column]:
        def rows(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("rows")).otherwise(0))
        return [rows(acts & (F.col("y") == 1)).alias("tp"), rows(acts & (F.col("y") == 0)).alias("fp"),
                rows(~acts & (F.col("y") == 1)).alias("fn")]

    steps = sides.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(THRESHOLD_STEPS - 1)))) \
        .groupBy(*groups, "role", "step").agg(*f1_where(F.col("k") > F.col("step"))).withColumn("f1", f1_expr())
    best = steps.where("role = 'train'").groupBy(*groups).agg(
        F.min_by("step", F.struct(-F.col("f1"), F.col("step"))).alias("step"))
    tuned = steps.where("role = 'test'").join(best, [*groups, "step"]).select(
        *groups, F.element_at(F.array(*[F.lit(t) for t in THRESHOLDS]), F.col("step") + 1).alias("threshold"),
        F.col("f1").alias("f1_tuned"))
    fixed = sides.where("role = 'test'").groupBy(*groups).agg(
        F.min("year").cast("int").alias("first_test_year"), F.sum("rows").alias("test_rows"),
        *f1_where(F.col("at_fixed"))).withColumn("f1_fixed", f1_expr())
    return tuned.join(fixed, groups).select("model", "label", "first_test_year", "threshold", "test_rows",
                                            "f1_tuned", "f1_fixed")


def reliability(pairs: DataFrame, bands: int = 10) -> DataFrame:
    """Per model, label and band of equal width: mean probability, observed frequency of
    the label and mean squared error. Probabilities outside 0 to 1 are left out."""
    prob = F.col("prob")
    band = sum((prob >= F.lit(b / bands)).cast("int") for b in range(1, bands))
    return pairs.where(prob.between(0.0, 1.0)).groupBy("model", "label", band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("prob").alias("mean_prob"),
        F.avg(F.col("y").cast("double")).alias("observed"),
        F.avg((prob - F.col("y")) * (prob - F.col("y"))).alias("squared_error"))


def isotonic_maps(pairs: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Non-decreasing least-squares map from probability to label frequency.

    Rows are counted per distinct probability and pooled by ``monotone_blocks``. Returns one
    row per group and distinct probability.
    """
    groups = groups or ["model", "label"]
    counts = pairs.where(_valid(F.col("prob"))).groupBy(*groups, "prob").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("y").cast("double")).alias("total"))
    blocks = monotone_blocks(counts.withColumnRenamed("rows", "weight"), groups)
    return apply_blocks(counts, blocks, groups).select(*groups, "prob", "rows", "calibrated")

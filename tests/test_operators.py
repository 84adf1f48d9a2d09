"""Operators on small hand-built tables (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from agroweather.operators import cleaning, metrics, scores
from agroweather.operators.cleaning import distinct_rows, duplicate_count
from agroweather.operators.features import daily_features

DAILY = ("date date, latitude double, longitude double, ALLSKY_SFC_SW_DWN double, "
         "PRECTOTCORR double, RH2M double, T2M double, src_order long")


def _day(m, d, y=2015):
    return dt.date(y, m, d)


def _daily(spark, rows):
    return spark.createDataFrame(rows, DAILY)


def test_rolling_windows_count_rows_not_days(spark):
    rows = [(_day(1, 1), 40.0, -87.0, 1.0, 1.0, 50.0, 10.0, 0),
            (_day(3, 1), 40.0, -87.0, 1.0, None, 50.0, 20.0, 1),
            (_day(3, 2), 40.0, -87.0, 1.0, None, 50.0, 30.0, 2),
            (_day(3, 3), 40.0, -87.0, 1.0, 4.0, 50.0, 40.0, 3)]
    out = daily_features(_daily(spark, rows)).orderBy("date").collect()
    assert [r["T2M_7d_avg"] for r in out[:2]] == [10.0, 15.0]
    # A 2-row sum would give 1, 1, null, 4; the 7-row sum skips nulls.
    assert [r["PRECTOTCORR_7d_sum"] for r in out] == [1.0, 1.0, 1.0, 5.0]


def test_large_tables_are_cleaned_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "SITE_PARTITION_ROWS", 10)
    rows = [(_day(1, 1 + i % 20), 40.0 + i // 20, -87.0, 1.0, 1.0, 50.0, float(i), i) for i in range(1000)]
    raw = _daily(spark, rows)
    clean = cleaning.clean_daily(raw, raw.count())
    assert clean.rdd.getNumPartitions() == 100
    assert sorted(r["src_order"] for r in clean.collect()) == list(range(1000))


def test_cumulative_gdd_restarts_each_year_and_skips_nulls(spark):
    rows = [(_day(12, 29), 40.0, -87.0, 1.0, 0.0, 50.0, 11.0, 0),
            (_day(12, 30), 40.0, -87.0, 1.0, 0.0, 50.0, None, 1),
            (_day(12, 31), 40.0, -87.0, 1.0, 0.0, 50.0, 12.0, 2),
            (_day(1, 1, 2016), 40.0, -87.0, 1.0, 0.0, 50.0, 15.0, 3)]
    out = daily_features(_daily(spark, rows)).orderBy("date").collect()
    assert [r["Cumulative_GDD_year"] for r in out] == [1.0, None, 3.0, 5.0]


def test_rows_sharing_a_date_keep_stored_order(spark):
    rows = [(_day(1, 1), 40.0, -87.0, 1.0, 0.0, 50.0, 30.0, 5),
            (_day(1, 1), 40.0, -87.0, 1.0, 0.0, 50.0, 10.0, 2)]
    out = daily_features(_daily(spark, rows)).orderBy("src_order").collect()
    assert [r["T2M_7d_avg"] for r in out] == [10.0, 20.0]


def test_duplicates_and_distinct_rows(spark):
    rows = [(_day(1, 1), 1.0, 2.0, 1.0, 1.0, 1.0, 1.0, i) for i in range(3)] + \
           [(_day(1, 2), 1.0, 2.0, 1.0, 1.0, 1.0, 1.0, 9)]
    df = _daily(spark, rows)
    cols = [c for c in df.columns if c != "src_order"]
    assert tuple(duplicate_count(df, cols).first()) == (4, 2)
    kept = distinct_rows(df, cols).orderBy("date").collect()
    assert [r["src_order"] for r in kept] == [0, 9]


def test_recommend_thresholds(spark):
    df = spark.createDataFrame([("m", _day(1, 1), 1.0, 2.0, 0.60, 0.60), ("m", _day(1, 2), 1.0, 2.0, 0.59, None),
                                ("m", _day(1, 3), 1.0, 2.0, float("nan"), float("nan"))],
                               "model string, date date, latitude double, longitude double, "
                               "planting_prob double, irrigation_prob double")
    got = [(r.planting_recommendation, r.irrigation_recommendation)
           for r in scores.recommend(df).orderBy("date").collect()]
    assert got == [("Consider planting this week", "Plan irrigation soon"), ("Hold", "No action"),
                   ("Hold", "No action")]


def test_monthly_mean_rounds_half_to_even(spark):
    df = spark.createDataFrame([("m", _day(1, 1), 1.0, 2.0, 0.0625, 0.0625)],
                               "model string, date date, latitude double, longitude double, "
                               "planting_prob double, irrigation_prob double")
    assert scores.monthly_mean_probs(df).first()["planting_mean"] == 0.062


def _pairs(spark, probs, ys, model="m", label="l"):
    return spark.createDataFrame([(model, label, p, y) for p, y in zip(probs, ys)],
                                 "model string, label string, prob double, y int")


def test_auc_f1_and_best_threshold(spark):
    pairs = _pairs(spark, [0.1, 0.4, 0.4, 0.8], [0, 1, 0, 1])
    auc = metrics.exact_auc(pairs, ["model", "label"]).first()
    assert auc["auc"] == 0.875 and (auc["positives"], auc["negatives"]) == (2, 2)
    assert abs(metrics.confusion(pairs, ["model", "label"], 0.5).first()["f1"] - 2 / 3) < 1e-12
    best = metrics.best_threshold(metrics.threshold_curve(pairs)).first()
    assert best["threshold"] == 0.3 and abs(best["f1"] - 0.8) < 1e-12


def test_auc_matches_brute_force_with_ties(spark):
    import random
    rng = random.Random(7)
    probs = [rng.choice([0.0, 0.25, 0.5, 0.5, 0.75, 1.0, rng.random()]) for _ in range(300)]
    ys = [rng.randint(0, 1) for _ in probs]
    pos = [p for p, y in zip(probs, ys) if y == 1]
    neg = [p for p, y in zip(probs, ys) if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = metrics.exact_auc(_pairs(spark, probs, ys), ["model", "label"], buckets=8).first()["auc"]
    assert abs(got - brute) < 1e-12


def test_backtest_adds_up_the_counts_of_overlapping_test_years(spark):
    # Three folds test on 2012-13, 2013-14 and 2014-15; the last has no positive row and is not used.
    rows = [(2010, 0.9, 1), (2011, 0.1, 0), (2012, 0.6, 1), (2012, 0.7, 0), (2013, 0.8, 1), (2013, 0.6, 0),
            (2013, None, 1), (2014, 0.2, 0), (2014, 0.6, 0), (2015, 0.6, 0)]
    pairs = spark.createDataFrame([("m", "l", *r) for r in rows], "model string, label string, year int, prob double, y int")
    found = metrics.backtest_scores(metrics.score_counts(pairs, ["model", "label", "year"])).first()
    # By hand: AUC 2.5 of 4 pairs and 3 of 3; F1 with 2 hits, 2 false alarms, 1 miss and 1 hit, 2 false alarms, 1 miss.
    aucs, f1s = (2.5 / 4, 1.0), (4 / 7, 2 / 5)
    assert found["folds"] == 2
    for name, (one, two) in {"auc": aucs, "f1": f1s}.items():
        assert abs(found[f"{name}_mean"] - (one + two) / 2) < 1e-12
        assert abs(found[f"{name}_std"] - abs(one - two) / 2) < 1e-12


def test_single_class_gives_null_auc_and_zero_f1(spark):
    pairs = _pairs(spark, [0.1, 0.2], [0, 0])
    assert metrics.exact_auc(pairs, ["model", "label"]).first()["auc"] is None
    assert metrics.confusion(pairs, ["model", "label"]).first()["f1"] == 0.0


def test_fold_summary_and_selection(spark):
    per_fold = spark.createDataFrame([("m", 0.8, 0.5), ("m", 1.0, 0.5)], "model string, auc double, f1 double")
    s = metrics.fold_summary(per_fold, ["model"]).first()
    assert abs(s["auc_mean"] - 0.9) < 1e-12 and abs(s["auc_std"] - 0.1) < 1e-12
    tied = spark.createDataFrame([("l", "rf", 0.9), ("l", "logreg", 0.9), ("k", "rf", None), ("k", "logreg", None)],
                                 "label string, model string, auc_mean double")
    assert {r.label: r.model for r in metrics.select_best(tied).collect()} == {"l": "logreg", "k": "logreg"}


def test_isotonic_map(spark):
    pairs = _pairs(spark, [1.0, 2.0, 2.0, 3.0], [0, 1, 0, 1])
    out = {r.prob: r.calibrated for r in metrics.isotonic_maps(pairs).collect()}
    assert out == {1.0: 0.0, 2.0: 0.5, 3.0: 1.0}


def test_year_folds_layout(spark):
    years = spark.createDataFrame([(y,) for y in [2015, 2016, 2018, 2019, 2020]], "year int")
    got = sorted((r.fold, r.year, r.role) for r in metrics.expanding_year_folds(years, []).collect())
    assert got == [(1, 2015, "train"), (1, 2016, "train"), (1, 2018, "test"), (1, 2019, "test"),
                   (2, 2015, "train"), (2, 2016, "train"), (2, 2018, "train"), (2, 2019, "test"),
                   (2, 2020, "test")]
    three = spark.createDataFrame([(y,) for y in [2015, 2016, 2017]], "year int")
    assert metrics.expanding_year_folds(three, []).count() == 0

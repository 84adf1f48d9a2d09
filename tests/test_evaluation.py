"""Folds, backtests and calibration on small worked tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from agroweather.operators import  metrics
from agroweather.operators.metrics import exact_auc


@pytest.fixture(scope="module")
def frame(spark):
    """Six sites over six years. A day is a planting day if ``a`` is positive; the last site has none,
    and irrigation days exist in the first two years alone."""
    rng = np.random.default_rng(5)
    rows = []
    for site in range(6):
        for year in range(2015, 2021):
            for day in range(12):
                a = float(rng.uniform(0.5, 3)) * (1 if day % 3 == 0 and site < 5 else -1)
                rows.append((dt.date(year, 1 + day, 1), float(site), 1.0, a, float(rng.normal()), int(a > 0),
                             int(year < 2017 and day % 2 == 0)))
    return spark.createDataFrame(rows, "date date, latitude double, longitude double, a double, b double, "
                                       "planting_window int, irrigation_flag int").cache()


def test_folds_are_usable_with_both_classes_on_both_sides(spark):
    counts = spark.createDataFrame(
        [("x", 1, 0, 5), ("x", 1, 1, 2), ("x", 2, 0, 4), ("x", 3, 0, 3), ("x", 3, 1, 1), ("z", 1, 0, 5), ("z", 2, 1, 1),
         ("z", 3, 1, 9)], "label string, year int, y int, rows long")
    folds = spark.createDataFrame([(0, 1, "train"), (0, 2, "test"), (1, 1, "train"), (1, 2, "train"), (1, 3, "test")],
                                  "fold int, year int, role string")
    found = metrics.fold_usability(counts, folds, []).select(
        "label", "fold", "train_rows", "test_rows", "train_classes", "test_classes", "usable").collect()
    assert sorted(map(tuple, found)) == [("x", 0, 7, 4, 2, 1, False), ("x", 1, 11, 4, 2, 2, True),
                                         ("z", 0, 5, 1, 1, 1, False), ("z", 1, 6, 9, 2, 1, False)]

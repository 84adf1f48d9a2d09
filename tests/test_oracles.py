"""Each job with a reference SQL statement returns exactly what the SQL does,
on a regular data set and on the one with nulls, repeats and odd values."""

from __future__ import annotations

import pytest

from agroweather.plans import daily, feed, scores
from agroweather.plans.daily_sql import ORACLE_SQL as DAILY_SQL
from agroweather.plans.feed_sql import ORACLE_SQL as FEED_SQL
from agroweather.plans.scores_sql import ORACLE_SQL as SCORES_SQL
from tests.conftest import assert_same_rows, duck, odd_dir, scale_dir

CASES = ([(daily, name, sql) for name, sql in DAILY_SQL.items()]
         + [(feed, name, sql) for name, sql in FEED_SQL.items()]
         + [(scores, name, sql) for name, sql in SCORES_SQL.items()])
DATASETS = ["sf0.01", "odd"]


def _dir(ds: str) -> str:
    return odd_dir() if ds == "odd" else scale_dir(ds)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, module, name, sql, dataset):
    data_dir = _dir(dataset)
    job = getattr(module, name)
    result = job(spark, data_dir)
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(result.collect(), expected, f"{name}@{dataset}")

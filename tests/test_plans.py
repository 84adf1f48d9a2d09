"""Plan shape: the per-site feature plan shuffles the data once and stays on
the JVM."""

from __future__ import annotations

from agroweather.plans import common, feed
from tests.conftest import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labeled_plan_has_one_data_shuffle(spark):
    plan = _plan(common.labeled(spark, scale_dir("sf0.01")))
    # Besides the one hash exchange on the site, the only exchanges move the
    # small list of input files that ranks stored order.
    assert plan.count("Exchange hashpartitioning(site_hash") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortAggregate" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = feed.latest_feed_values(spark, scale_dir("sf0.01"))
    plan = _plan(df)
    assert "PushedFilters" in plan and "ReadSchema" in plan


def test_top_k_limits_before_shuffle(spark):
    from agroweather.plans import scores
    plan = _plan(scores.top_probability_days(spark, scale_dir("sf0.01")))
    assert "WindowGroupLimit" in plan

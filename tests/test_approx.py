"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F
from agroweather.plans import common, daily, feed
from tests.conftest import scale_dir


def test_distinct_key_estimates_within_five_percent(spark):
    d = scale_dir("sf0.1")
    got = {r.parameter: r for r in feed.approx_distinct_feed_keys(spark, d).collect()}
    raw = spark.read.parquet(f"{d}/weather_feed.parquet")
    exact = raw.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("latitude", "longitude").alias("sites"),
        F.count_distinct("latitude", "longitude", "day").alias("site_days")).collect()
    for e in exact:
        g = got[e.parameter]
        assert g.rows == e.rows
        assert abs(g.sites_approx - e.sites) <= 0.05 * e.sites
        assert abs(g.site_days_approx - e.site_days) <= 0.05 * e.site_days


def _rank_ok(values, m, tol, slack=1):
    """The middle rank n/2 falls within the ranks that ``m`` occupies (from the
    count below it to the count at or below it), widened by the tolerance;
    with no ties this is |r - n/2| <= tol * n + slack."""
    n = len(values)
    below = sum(1 for v in values if v < m)
    at_or_below = sum(1 for v in values if v <= m)
    return below - tol * n - slack <= n / 2 <= at_or_below + tol * n + slack


def test_approx_site_sun_median_rank_error(spark):
    d = scale_dir("sf0.01")
    approx = {(r.latitude, r.longitude): r for r in daily.approx_site_sun_median(spark, d).collect()}
    rows = common.labeled(spark, d).select("latitude", "longitude", "ALLSKY_7d_avg").collect()
    by_site = {}
    for r in rows:
        by_site.setdefault((r.latitude, r.longitude), []).append(r.ALLSKY_7d_avg)
    for site, vals in by_site.items():
        assert approx[site].rows == len(vals)
        assert _rank_ok([v for v in vals if v is not None], approx[site].sun_median_approx, 0.01)

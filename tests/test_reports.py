"""Reports over feed, scores and labels, on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from agroweather.operators import  scores
from agroweather.operators.feed import latency_by_site, reading_history
from agroweather.operators.series import complete_series, own_values
from agroweather.plans import feed
from agroweather.schemas import DAY_SCORES_SCHEMA, WEATHER_FEED_SCHEMA
from tests.conftest import scale_dir
from tests.helpers import frame, write_tables

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _at(days: float) -> dt.datetime:
    return DAY + dt.timedelta(days=days)


def _scores(spark, rows):
    """Rows of run, date, planting probability and hours until the score was made."""
    return spark.createDataFrame([(i, run, "rf", day, 1.0, 2.0, prob, None, _at(hours / 24))
                                  for i, (run, day, prob, hours) in enumerate(rows)], DAY_SCORES_SCHEMA)


def test_latency_percentiles_are_delays_that_occur(spark):
    rows = [(i, _at(delay), 1.0, 2.0, "T2M", "20240301", None) for i, delay in enumerate([4, 1, 3, 2])]
    rows += [rows[0], (9, _at(50), 1.0, 2.0, "T2M", "junk", 1.0), (10, _at(-1.5), 5.0, 2.0, "T2M", "20240301", 1.0)]
    got = {r.latitude: tuple(r)[2:] for r in latency_by_site(spark.createDataFrame(rows, WEATHER_FEED_SCHEMA)).collect()}
    assert got == {1.0: (4, 1.0, 2.0, 4.0, 4.0, 4.0), 5.0: (1, *[-1.5] * 5)}


def test_flips_follow_the_last_score_of_each_run(spark):
    day, other = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    table = _scores(spark, [(1, day, 0.1, 0), (1, day, 0.7, 1), (2, day, 0.5, 2), (3, day, 0.6, 3), (1, other, 0.9, 0)])
    got = {r.date: (r.runs, r.planting_flips, r.irrigation_flips) for r in scores.recommendation_flips(table).collect()}
    assert got == {day: (3, 2, 0), other: (1, 0, 0)}


def test_episodes_run_over_month_ends_and_stop_at_gaps(spark):
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 3)]
    recs = scores.recommend(scores.latest_scores(_scores(spark, [(1, d, 0.7 + i / 10, 0) for i, d in enumerate(days)])))
    got = scores.action_episodes(scores.action_days(recs, "planting"), "planting").orderBy("first_day").collect()
    assert [(r.first_day, r.last_day, r.days, round(r.max_prob, 6)) for r in got] == [
        (days[0], days[1], 2, 0.8), (days[2], days[2], 1, 0.9)]


def test_scores_are_stale_only_where_the_known_value_changed(spark):
    readings = [("20240301", 5.0, 1), ("20240301", 6.0, 2), ("20240301", 5.0, 3),  # back to the first value
                ("20240229", 1.0, 1), ("20240229", 1.0, 9),  # repeated
                ("20240228", 1.0, 8), ("20240131", 1.0, 8)]  # new; older than the window
    records = spark.createDataFrame([(i, _at(hour / 24), 1.0, 2.0, "T2M", day, value)
                                     for i, (day, value, hour) in enumerate(readings)], WEATHER_FEED_SCHEMA)
    for hour, changed, last in [(0, 3, 9), (1, 1, 8), (2, 2, 8), (3, 1, 8), (8, 0, None)]:
        latest = scores.latest_scores(_scores(spark, [(1, dt.date(2024, 3, 1), 0.5, hour)]))
        row = scores.stale_scores(latest, reading_history(records)).select(
            "changed_values", F.unix_seconds("last_received_at").alias("last")).first()
        assert row.changed_values == changed, hour
        assert row.last == (last and int(_at(last / 24).timestamp())), hour


def test_series_fill_from_other_sites_of_the_grid(spark):
    day, columns = dt.date(2024, 3, 1), "date date, latitude double, longitude double, " \
        "ALLSKY_SFC_SW_DWN double, PRECTOTCORR double, RH2M double, T2M double"
    later = day + dt.timedelta(days=2)
    rows = [(day, 1.0, 1.0, 1.0, 2.0, -999.0, 4.0), (day, 1.0, 1.0, 3.0, 2.0, None, 4.0),
            (later, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (day, 1.0, 2.0, 9.0, 9.0, 9.0, float("inf")),
            (day, 7.0, 7.0, None, 1.0, 1.0, 1.0)]
    # The first two sites share two grids and still count once.
    grids = frame(spark, [(1, 1.0, 1.0), (1, 1.0, 2.0), (2, 1.0, 1.0), (2, 1.0, 2.0)],
                  "grid_id long, latitude double, longitude double")
    got = {(r.latitude, r.longitude, r.date): tuple(r)[3:]
           for r in complete_series(own_values(frame(spark, rows, columns)), grids).collect()}
    assert got == {
        (1.0, 1.0, day): (2.0, 2.0, 9.0, 4.0, 1, 0),
        (1.0, 1.0, day + dt.timedelta(days=1)): (None, None, None, None, 0, 4),
        (1.0, 1.0, later): (1.0, 1.0, 1.0, 1.0, 0, 0),
        (1.0, 2.0, day): (9.0, 9.0, 9.0, 4.0, 1, 0),
        (7.0, 7.0, day): (None, 1.0, 1.0, 1.0, 0, 1)}


def test_a_second_nightly_update_changes_nothing(spark, scratch_dir):
    src, out = scale_dir("sf0.001"), f"{scratch_dir}/nightly"
    assert feed.nightly_feed_update(spark, src, out).count() > 0
    merged = spark.read.parquet(f"{out}/merged").drop("origin", "src_order")
    again = write_tables(spark, {})
    merged.withColumn("date", F.col("date").cast("string")).coalesce(1).write.parquet(f"{again}/daily_readings.parquet")
    spark.read.parquet(f"{src}/weather_feed.parquet").write.parquet(f"{again}/weather_feed.parquet")
    assert feed.nightly_feed_update(spark, again, f"{out}-again").collect() == []

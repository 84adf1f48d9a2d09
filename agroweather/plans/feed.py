"""Jobs over the streamed observation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroweather.operators import feed as ops
from agroweather.operators.cleaning import by_site, clean_daily, enough_partitions
from agroweather.operators.features import daily_features
from agroweather.operators.labels import label_changes, label_days
from agroweather.plans.common import cleaned, output_dir
from agroweather.plans.daily import LABELED_COLUMNS
from agroweather.schemas import DAILY_COLUMNS, ORDER_COLUMNS
from agroweather.sources.sinks import write_sorted, write_table
from agroweather.sources.tables import read_table, weather_feed

MERGED_COLUMNS = [*DAILY_COLUMNS, "origin"]


def dedupe_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record once, as delivered."""
    return ops.dedupe_records(weather_feed(spark, data_dir))


def parse_compact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null day string of the feed and the date it names."""
    days = weather_feed(spark, data_dir).select("day").where(F.col("day").isNotNull()).distinct()
    return days.select("day", ops.parse_compact_dates(F.col("day")).alias("date"))


def latest_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable value per site, date and parameter, with delivery counts."""
    return ops.latest_values(weather_feed(spark, data_dir))


def pivot_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily wide table averaging every delivered value."""
    return ops.pivot_feed_daily(weather_feed(spark, data_dir)).select(*DAILY_COLUMNS)


def merge_feed_into_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the feed's latest values into the cleaned daily table and publish
    the merged table (``merged`` under ``out_dir``, replaced on rerun)."""
    out = output_dir(spark, "merge_feed_into_daily", out_dir)
    merged = _merged(spark, data_dir, cleaned(spark, data_dir).select(*DAILY_COLUMNS), f"{out}/merged")
    return merged.select(*MERGED_COLUMNS)


def _merged(spark: SparkSession, data_dir: str, daily: DataFrame, path: str) -> DataFrame:
    """The feed's latest values merged into ``daily``, written in series order, so that rows of
    one day keep theirs in the next update. The number of partitions follows from the rows."""
    feed = weather_feed(spark, data_dir)
    rows = read_table(spark, data_dir, "daily_readings").count() + feed.count()
    merged = ops.merge_into_daily(daily, ops.latest_daily(feed, rows), rows)
    order = ["latitude", "longitude", "date", *[c for c in ORDER_COLUMNS if c in daily.columns]]
    return write_sorted(merged, path, order, partitions=next(iter(enough_partitions(spark, rows)), None))


def feed_quality_report(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    return ops.quality_report(weather_feed(spark, data_dir), late_days)


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revision_report(weather_feed(spark, data_dir))


def busiest_feed_sites(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ops.busiest_sites(weather_feed(spark, data_dir), n)


def approx_distinct_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_keys(weather_feed(spark, data_dir))


def feed_latency_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, how long after their day observations arrive."""
    return ops.latency_by_site(weather_feed(spark, data_dir))


def nightly_feed_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the daily table, rebuild features and labels, and list the
    site-days that came, went or changed a label.

    Publishes ``merged``, ``features`` and ``labeled`` under ``out_dir``; the result is
    the table ``changes`` there.
    """
    out = output_dir(spark, "nightly_feed_update", out_dir)
    daily = cleaned(spark, data_dir)
    merged = _merged(spark, data_dir, daily.select(*DAILY_COLUMNS, *ORDER_COLUMNS), f"{out}/merged")
    rows = merged.count()
    built = write_table(daily_features(clean_daily(merged, rows)), f"{out}/features")
    after = write_table(label_days(by_site(built, rows)).select(*LABELED_COLUMNS), f"{out}/labeled")
    before = label_days(daily_features(daily))
    return write_table(label_changes(before, after, rows), f"{out}/changes")

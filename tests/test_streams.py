"""Streaming jobs give the batch result whatever the batching, and a stopped
job resumes from its checkpoint without loss or double counting."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroweather.plans import common, feed, streams
from agroweather.streaming.buckets import BucketedTable
from tests.conftest import assert_same_rows, scale_dir


def _split_copy(spark, src_dir: str, table: str, parts: int) -> str:
    """Copy one table into a new folder of ``parts`` files, in stored order."""
    folder = tempfile.mkdtemp(prefix="agroweather-stream-")
    os.makedirs(f"{folder}/{table}.parquet")
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    rows = df.collect()
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/_stage{i}")
        part = [f for f in os.listdir(f"{folder}/_stage{i}") if f.endswith(".parquet")][0]
        shutil.copy(f"{folder}/_stage{i}/{part}", f"{folder}/{table}.parquet/part-{i:03d}.parquet")
    return folder


def test_feed_to_daily_resumes_and_matches_batch(spark):
    src = scale_dir("sf0.001")
    folder = _split_copy(spark, src, "weather_feed", 3)
    out = tempfile.mkdtemp(prefix="agroweather-stream-out-")
    # First run sees only the first two files (the third is held back).
    held = f"{folder}/weather_feed.parquet/part-002.parquet"
    shutil.move(held, f"{folder}/held.bin")
    streams.stream_feed_to_daily(spark, folder, out, max_files_per_trigger=1)
    shutil.move(f"{folder}/held.bin", held)
    resumed = streams.stream_feed_to_daily(spark, folder, out, max_files_per_trigger=1)
    batch = feed.latest_feed_values(spark, src)
    from agroweather.operators.feed import wide_by_parameter
    expected = wide_by_parameter(batch, "max").select(*resumed.columns)
    assert_same_rows(resumed.collect(), expected.collect(), "stream_feed_to_daily")
    # Rerunning with nothing new changes nothing.
    again = streams.stream_feed_to_daily(spark, folder, out, max_files_per_trigger=1)
    assert_same_rows(again.collect(), expected.collect(), "stream_feed_to_daily rerun")


def test_rolling_features_match_batch_across_batches(spark):
    src = scale_dir("sf0.001")
    folder = _split_copy(spark, src, "daily_readings", 4)
    out = tempfile.mkdtemp(prefix="agroweather-stream-out-")
    got = streams.stream_rolling_features(spark, folder, out, max_files_per_trigger=1)
    expected = common.features(spark, src).select(*got.columns)
    assert_same_rows(got.collect(), expected.collect(), "stream_rolling_features")


def _late_copy(spark, parts: int) -> str:
    """The daily table in files by date, the latest days first, so most rows of later files are late."""
    rows = spark.read.parquet(f"{scale_dir('sf0.001')}/daily_readings.parquet").toPandas()
    folder = tempfile.mkdtemp(prefix="agroweather-stream-")
    os.makedirs(f"{folder}/daily_readings.parquet")
    year = rows["date"].fillna("").str.extract(r"(\d{4})")[0].fillna("0").astype(int)
    for i in range(parts):
        rows[-year % parts == i].to_parquet(f"{folder}/daily_readings.parquet/part-{i:03d}.parquet", index=False)
        os.utime(f"{folder}/daily_readings.parquet/part-{i:03d}.parquet", (1e9 + i, 1e9 + i))
    return folder


def test_late_rows_and_restarts_leave_features_and_alerts_as_in_one_batch(spark):
    folder = _late_copy(spark, 4)
    features, alerts = (tempfile.mkdtemp(prefix="agroweather-stream-out-") for _ in range(2))
    held = f"{folder}/daily_readings.parquet/part-003.parquet"
    shutil.move(held, f"{folder}/held.bin")
    streams.stream_rolling_features(spark, folder, features, max_files_per_trigger=1)
    streams.stream_irrigation_alerts(spark, folder, alerts, max_files_per_trigger=1)
    shutil.move(f"{folder}/held.bin", held)
    got = streams.stream_rolling_features(spark, folder, features, max_files_per_trigger=1)
    assert_same_rows(got.collect(), common.features(spark, folder).select(*got.columns).collect(), "late features")
    flags = streams.stream_irrigation_alerts(spark, folder, alerts, max_files_per_trigger=1)
    expected = common.labeled(spark, folder).where("irrigation_flag = 1").select(*flags.columns).distinct()
    assert_same_rows(flags.collect(), expected.collect(), "late alerts")
    assert spark.read.parquet(f"{alerts}/changes").where("change = 'withdrawn'").count() > 0


def test_a_batch_rewrites_only_its_buckets_and_can_be_replayed(spark):
    table = BucketedTable(tempfile.mkdtemp(prefix="agroweather-buckets-"), T.StructType.fromDDL("k double, n bigint"), ["k"], 8)

    def add(batch_id: int, rows: list) -> list[int]:
        return table.update(batch_id, spark.createDataFrame(rows, "k double, n long"), lambda old, new: old.union(
            new).groupBy("k").agg(F.sum("n").alias("n")))

    add(0, [(float(k), 1) for k in range(50)])
    for _ in range(2):  # the second time as after a failure
        assert len(add(1, [(-0.0, 5), (0.0, 5)])) == 1
        assert {r.k: r.n for r in table.read(spark).collect()} == {float(k): 1 + 10 * (k == 0) for k in range(50)}
    assert len(os.listdir(f"{table.path}/rows/batch_id=1")) <= 4  # one bucket, and the writer's own files
    assert add(2, []) == [] and table.read(spark).count() == 50
    assert table.read(spark, before=1).agg(F.sum("n")).first()[0] == 50


def test_feed_arrivals_count_each_record_once(spark):
    src = scale_dir("sf0.001")
    folder = _split_copy(spark, src, "weather_feed", 2)
    out = tempfile.mkdtemp(prefix="agroweather-stream-out-")
    got = streams.stream_feed_arrivals(spark, folder, out, max_files_per_trigger=1)
    total = got.agg(F.sum("records")).first()[0]
    distinct = spark.read.parquet(f"{src}/weather_feed.parquet").select("record_id").distinct().count()
    assert total == distinct


def test_irrigation_alerts_match_batch(spark):
    src = scale_dir("sf0.001")
    folder = _split_copy(spark, src, "daily_readings", 3)
    out = tempfile.mkdtemp(prefix="agroweather-stream-out-")
    got = streams.stream_irrigation_alerts(spark, folder, out, max_files_per_trigger=1)
    expected = common.labeled(spark, src).where("irrigation_flag = 1") \
        .select("latitude", "longitude", "date").distinct()
    assert_same_rows(got.collect(), expected.collect(), "stream_irrigation_alerts")
    changes = spark.read.parquet(f"{out}/changes")
    net = changes.groupBy("latitude", "longitude", "date").agg(
        F.sum(F.when(F.col("change") == "added", 1).otherwise(-1)).alias("n")).where("n > 0")
    assert_same_rows(net.select("latitude", "longitude", "date").collect(), expected.collect(), "alert changes")

"""Streaming jobs: each takes in what has arrived and returns its current result.

Results are stored tables that a batch changes only where it must (see
``agroweather.streaming.buckets``). Rerunning a job with the same ``out_dir`` resumes from
its checkpoint: no input is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroweather.functions.dates import day_start_micros, parse_compact_dates
from agroweather.operators import documents as docs_ops
from agroweather.operators.cleaning import clean_daily
from agroweather.operators.feed import merge_newest, newest_readings
from agroweather.operators.features import DAILY_FEATURES
from agroweather.operators.labels import LABEL_HELPERS, irrigation_flags, refresh_windows
from agroweather.plans.common import output_dir
from agroweather.schemas import (DAILY_COLUMNS, DAILY_READINGS_SCHEMA, MEASURES, ORDER_COLUMN, POINT_DOCS_SCHEMA, SITE,
                                 WEATHER_FEED_SCHEMA)
from agroweather.sources.sinks import write_table
from agroweather.sources.tables import table_path
from agroweather.streaming.buckets import BucketedTable
from agroweather.streaming.log import read_log, run_batches, run_to_log, stream_source

STREAM_ORDER = T.StructType([T.StructField("batch", T.LongType()), T.StructField("file", T.StringType()),
                             T.StructField("row", T.LongType())])
ROLLING_COLUMNS = ["date", "latitude", "longitude", "T2M", "PRECTOTCORR", "T2M_7d_avg", "T2M_30d_avg",
                   "PRECTOTCORR_7d_sum", "PRECTOTCORR_30d_sum", "GDD", "year", "Cumulative_GDD_year"]


def measure_schema(fields: str) -> T.StructType:
    """A row per site and date with a struct of ``fields`` for each measure."""
    measures = ", ".join(f"{m} struct<{fields}>" for m in MEASURES)
    return T.StructType.fromDDL(f"date date, latitude double, longitude double, {measures}")


def stream_feed_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None, late_days: int = 7) -> DataFrame:
    """Arrivals per UTC day of ``received_at``: distinct records, distinct
    sites and late records; no record is dropped for lateness."""
    out = output_dir(spark, "stream_feed_arrivals", out_dir)
    run_to_log(stream_source(spark, table_path(data_dir, "weather_feed"), WEATHER_FEED_SCHEMA, max_files_per_trigger),
               f"{out}/log", f"{out}/checkpoint")
    log = read_log(spark, f"{out}/log", WEATHER_FEED_SCHEMA)
    records = log.groupBy("record_id").agg(*[F.any_value(c).alias(c) for c in
                                             ["received_at", "latitude", "longitude", "day"]])
    date = parse_compact_dates(F.col("day"))
    late = date.isNotNull() & (F.unix_micros("received_at")
                               >= day_start_micros(date) + F.lit(int(late_days) * 86_400_000_000))
    win = F.window("received_at", "1 day")
    out_df = records.groupBy(win.alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(*SITE).alias("sites"),
        F.count_if(late).alias("late_records"))
    return write_table(out_df.select(F.col("w.start").alias("window_start"), "records", "sites",
                                     "late_records"), f"{out}/arrivals")


def _values(table: BucketedTable, spark: SparkSession, value) -> DataFrame:
    """The daily table behind a stored table that keeps a struct per measure."""
    return table.read(spark).select("date", *SITE, *[value(m).alias(m) for m in MEASURES]).select(*DAILY_COLUMNS)


def stream_feed_to_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily wide table of the latest revision of each measure.

    The table keeps each measure's newest record. A batch is folded into the buckets of
    the sites it brings; earlier batches are not read again.
    """
    out = output_dir(spark, "stream_feed_to_daily", out_dir)
    table = BucketedTable(f"{out}/daily", measure_schema("received_at: timestamp, record_id: bigint, value: double"), SITE)
    source = stream_source(spark, table_path(data_dir, "weather_feed"), WEATHER_FEED_SCHEMA, max_files_per_trigger)
    run_batches(source, f"{out}/checkpoint", lambda batch, n: table.update(n, newest_readings(batch), merge_newest))
    return _values(table, spark, lambda m: F.col(f"{m}.value"))


def stream_document_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily table of all valid documents received so far.

    Each body is parsed once, when it arrives: invalid documents are quarantined, and the
    values of the others are added to the stored sums and counts that the means come from.
    """
    out = output_dir(spark, "stream_document_ingest", out_dir)
    table = BucketedTable(f"{out}/daily", measure_schema("total: double, n: bigint"), SITE)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = write_table(docs_ops.parse_documents(batch), f"{out}/parsed/batch_id={batch_id}")
        write_table(docs_ops.rejected(parsed), f"{out}/rejected/batch_id={batch_id}")
        table.update(batch_id, docs_ops.value_sums(docs_ops.flatten(docs_ops.valid(parsed))), docs_ops.merge_sums)

    source = stream_source(spark, table_path(data_dir, "point_docs"), POINT_DOCS_SCHEMA, max_files_per_trigger)
    run_batches(source, f"{out}/checkpoint", ingest)
    return _values(table, spark, lambda m: F.try_divide(f"{m}.total", f"{m}.n"))


def _windows_table(path: str) -> BucketedTable:
    """Cleaned daily rows with the windows that the rules need, in buckets of sites."""
    doubles = [c for c in (*MEASURES, *DAILY_FEATURES, *LABEL_HELPERS) if c != "year"]
    return BucketedTable(path, T.StructType(
        [T.StructField("date", T.DateType()), T.StructField("latitude", T.DoubleType()),
         T.StructField("longitude", T.DoubleType()), *[T.StructField(c, T.DoubleType()) for c in doubles],
         T.StructField("year", T.IntegerType()), T.StructField("irrigation_flag", T.IntegerType()),
         T.StructField(ORDER_COLUMN, STREAM_ORDER)]), SITE)


def _daily_batches(spark: SparkSession, data_dir: str, out: str, max_files: int | None, on_batch) -> None:
    """Hand over the cleaned rows of each batch; a row's order is its batch, file and place."""
    source = stream_source(spark, table_path(data_dir, "daily_readings"), DAILY_READINGS_SCHEMA, max_files, True)

    def cleaned(batch: DataFrame, batch_id: int) -> None:
        order = F.struct(F.lit(batch_id).cast("long").alias("batch"), "src_file", "src_row").cast(STREAM_ORDER)
        rows = clean_daily(batch.withColumn(ORDER_COLUMN, order).drop("src_file", "src_row"))
        on_batch(rows.select(*DAILY_COLUMNS, ORDER_COLUMN), batch_id)

    run_batches(source, f"{out}/checkpoint", cleaned)


def stream_rolling_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Rolling features over every daily row received so far.

    They are stored by site. A batch redoes the windows of the sites it brings, from the
    earliest new date on; so a late row changes those after it, and nothing before.
    """
    out = output_dir(spark, "stream_rolling_features", out_dir)
    table = _windows_table(f"{out}/features")
    _daily_batches(spark, data_dir, out, max_files_per_trigger, lambda rows, n: table.update(n, rows, refresh_windows))
    return table.read(spark).select(*ROLLING_COLUMNS)


def stream_irrigation_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Current irrigation alerts (site and date) over every daily row received.

    Rule windows are stored by site and redone from the earliest new date on. The flags of
    a rewritten bucket then follow from the stored windows and each site's sunny cut-off.
    They are compared with the flags stored before, and the alerts that a batch adds
    or withdraws are published under ``changes``.
    """
    out = output_dir(spark, "stream_irrigation_alerts", out_dir)
    table = _windows_table(f"{out}/windows")

    def alerts(rows: DataFrame) -> DataFrame:
        return rows.where("irrigation_flag = 1").select(*SITE, "date").distinct()

    def publish(rows: DataFrame, batch_id: int) -> None:
        touched = table.update(batch_id, rows, lambda old, new: irrigation_flags(refresh_windows(old, new)))
        before = alerts(table.read(rows.sparkSession, batch_id, touched))
        now = alerts(table.read(rows.sparkSession, batch_id + 1, touched))
        added = now.join(before, [*SITE, "date"], "left_anti").withColumn("change", F.lit("added"))
        gone = before.join(now, [*SITE, "date"], "left_anti").withColumn("change", F.lit("withdrawn"))
        write_table(added.unionByName(gone), f"{out}/changes/batch_id={batch_id}")

    _daily_batches(spark, data_dir, out, max_files_per_trigger, publish)
    return alerts(table.read(spark))

"""Parquet table scans with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agroweather.schemas import ORDER_COLUMN, TABLE_SCHEMAS

_ROW_BITS = 40


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               with_order: bool = False) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema.

    With ``with_order`` the scan adds ``src_order``, the stored position of
    each record (see ``stored_order``), which the rolling windows use to order
    rows that share a site and date.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(data_dir, name))
    if with_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
        df = stored_order(df, "_file", "_row")
    return df


def stored_order(df: DataFrame, file_col: str, row_col: str) -> DataFrame:
    """Replace a file path and row-in-file pair by one sortable ``src_order``.

    Files are ranked by path (the order of part files); the rank goes in the
    high bits and the row position in the low 40 bits.  The rank table has one
    row per input file, so broadcasting it is bounded by the file count, and
    the resulting key is a plain long that hash aggregation and sorting handle
    without string comparisons.
    """
    files = df.select(F.col(file_col).alias("_rank_file")).distinct()
    ranked = files.withColumn("_file_rank", F.row_number().over(Window.orderBy("_rank_file")) - 1)
    joined = df.join(F.broadcast(ranked), df[file_col] == ranked["_rank_file"])
    order = F.shiftleft(F.col("_file_rank").cast("long"), _ROW_BITS) + F.col(row_col).cast("long")
    return joined.withColumn(ORDER_COLUMN, order).drop(file_col, row_col, "_rank_file", "_file_rank")


def daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw daily wide export, with its stored-order columns."""
    return read_table(spark, data_dir, "daily_readings", with_order=True)


def weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_feed")


def point_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_docs")


def site_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_grids")


def day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "day_scores")

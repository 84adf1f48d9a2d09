"""Writing shared intermediates once, in storage that every executor can read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.session import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the written table.

    The result no longer depends on the plan that made it: several readers share
    one computation, and a lost executor costs a read.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_stored_place(rows: DataFrame, column: str) -> DataFrame:
    """Add a struct ``file, row`` that names the stored row behind each row.

    It stays the same however Spark splits the table, so rows can be told apart in one
    step and found again in another. Rows that don't come straight from Parquet files are
    first written to a shared folder.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return rows.withColumn(column, place)
    except AnalysisException:
        return written(rows, "placed-rows").withColumn(column, place)

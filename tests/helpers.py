"""Building small tables for tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from agroweather.schemas import TABLE_SCHEMAS


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]], parts: int = 1) -> str:
    """Write each table's rows as ``<dir>/<name>.parquet`` and return the folder."""
    folder = tempfile.mkdtemp(prefix="agroweather-tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, TABLE_SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)

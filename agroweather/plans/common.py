"""Shared stages of the daily pipeline, built lazily from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroweather.operators.cleaning import clean_daily
from agroweather.operators.features import daily_features, extended_features
from agroweather.operators.labels import label_days
from agroweather.session import new_output_dir
from agroweather.sources.tables import daily_readings, read_table


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned daily rows, with their stored-order columns."""
    return clean_daily(daily_readings(spark, data_dir), read_table(spark, data_dir, "daily_readings").count())


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_features(cleaned(spark, data_dir))


def extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended_features(features(spark, data_dir))


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_days(features(spark, data_dir))


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_output_dir(spark, job)


def materialize(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` once under a fresh folder of the working folder and read it
    back.

    Used where one intermediate feeds several branches of a plan: the branches
    then scan the written table instead of each re-running the plan that made
    it, and the lineage is cut, so a lost executor costs a re-read, not a
    recomputation.
    """
    path = f"{new_output_dir(df.sparkSession, job)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

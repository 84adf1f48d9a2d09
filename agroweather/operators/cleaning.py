"""Profiling and cleaning the daily wide export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroweather.functions.dates import normalize_dates
from agroweather.functions.numbers import finite_or_null, is_missing
from agroweather.schemas import DAILY_COLUMNS, HIDDEN_COLUMNS, MEASURES, ORDER_COLUMNS, SITE_HASH

#: Daily rows in a partition of whole sites, about, once there are enough to keep all cores busy.
SITE_PARTITION_ROWS = 250_000


def _numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.NumericType)


def _missing(df: DataFrame, name: str):
    """Null, or NaN for floating columns."""
    field = df.schema[name]
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return is_missing(F.col(name))
    return F.col(name).isNull()


def parse_daily_dates(raw: DataFrame, column: str = "date") -> DataFrame:
    """Replace the text ``date`` column with parsed calendar dates."""
    parsed = normalize_dates(F.col(column), raw.schema[column].dataType)
    return raw.withColumn(column, parsed)


def nonfinite_to_null(df: DataFrame, columns: Iterable[str] = MEASURES,
                      missing_values: Iterable[float] = ()) -> DataFrame:
    """Set NaN, infinities and any declared fill codes to null; rows all stay."""
    codes = list(missing_values)
    return df.withColumns({c: finite_or_null(F.col(c), codes) for c in columns})


def drop_missing_rows(df: DataFrame, columns: Iterable[str] = DAILY_COLUMNS) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``; infinities stay."""
    cond = None
    for c in columns:
        m = _missing(df, c)
        cond = m if cond is None else (cond | m)
    return df.where(~cond) if cond is not None else df


def distinct_rows(df: DataFrame, columns: Iterable[str] = DAILY_COLUMNS) -> DataFrame:
    """Keep one row of each group of rows equal in ``columns``.

    When the stored-order columns are present the first stored copy is kept
    (its position is carried along), so later window ordering is stable.  The
    grouping aggregates partially before the shuffle, so a value combination
    repeated very many times costs no more than one repeated a few times.
    """
    cols = list(columns)
    if all(c in df.columns for c in ORDER_COLUMNS):
        return df.groupBy(*cols).agg(*[F.min(c).alias(c) for c in ORDER_COLUMNS])
    return df.dropDuplicates(cols)


def clean_daily(raw: DataFrame, rows: int = 0) -> DataFrame:
    """Parse dates, drop rows with a missing value, then drop exact repeats.

    Infinities and fill codes are kept as values; rows with the same site and
    date but different measures all stay.  Rows are hash-partitioned by site
    before the repeats are dropped: equal rows share a site, so the drop needs
    no further shuffle, and the per-site windows that follow reuse the same
    partitioning.  (Exact repeats are rare, so a map-side combine before the
    shuffle would save little.)

    Each task holds the sites of its partition in memory. So a large table needs more
    partitions than the session's setting gives; ``rows``, the number of raw rows, tells
    how many.
    """
    parsed = parse_daily_dates(raw) if isinstance(raw.schema["date"].dataType, T.StringType) else raw
    return distinct_rows(by_site(drop_missing_rows(parsed), rows), [*DAILY_COLUMNS, SITE_HASH])


def enough_partitions(spark: SparkSession, rows: int) -> list[int]:
    """How many partitions so many daily rows need, or nothing where the session's setting will do."""
    partitions = rows // SITE_PARTITION_ROWS
    return [partitions] if partitions > spark.sparkContext.defaultParallelism else []


def by_site(df: DataFrame, rows: int) -> DataFrame:
    """Rows dealt by site into partitions that hold about the same number however many ``rows`` there are."""
    return with_site_hash(df).repartition(*enough_partitions(df.sparkSession, rows), SITE_HASH)


def with_site_hash(df: DataFrame) -> DataFrame:
    """Add ``site_hash``; -0.0 is hashed as 0.0 so equal coordinates agree."""
    def norm(c: str):
        return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c))
    return df.withColumn(SITE_HASH, F.xxhash64(norm("latitude"), norm("longitude")))


def null_profile(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Missing values (null or NaN) per column, one row per column in order."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in HIDDEN_COLUMNS]
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    rows = ", ".join(f"'{c}', {i + 1}, m{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {rows}) as (column_name, position, missing)")


def duplicate_count(df: DataFrame, columns: Iterable[str] = DAILY_COLUMNS) -> DataFrame:
    """Rows, and rows beyond the first copy of each group of equal rows.

    Null equals null and NaN equals NaN, as in a grouping.
    """
    groups = df.groupBy(*columns).count()
    return groups.agg(F.sum("count").cast("long").alias("rows"),
                      F.sum(F.col("count") - 1).cast("long").alias("duplicates")) \
        .select(F.coalesce("rows", F.lit(0)).alias("rows"),
                F.coalesce("duplicates", F.lit(0)).alias("duplicates"))


def table_profile(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Columns in order with their SQL type, present (non-null, non-NaN) values,
    the row count and the column count, from one pass over the table."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in HIDDEN_COLUMNS]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(~_missing(df, c)).alias(f"p{i}") for i, c in enumerate(cols)]
    counts = df.agg(*aggs)
    entries = ", ".join(
        f"'{c}', {i + 1}, '{df.schema[c].dataType.simpleString().upper()}', p{i}"
        for i, c in enumerate(cols))
    return counts.selectExpr(
        f"stack({len(cols)}, {entries}) as (column_name, position, data_type, present)",
        "rows", f"{len(cols)} as columns")

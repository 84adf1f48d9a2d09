"""Writing job outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_sorted(df: DataFrame, path: str, order: list[str | Column], fmt: str = "parquet",
                 mode: str = "overwrite", partitions: int | None = None) -> DataFrame:
    """Write ``df`` globally sorted by ``order`` and return the written table.

    A task sorts a whole partition, so large tables need more ``partitions`` than the
    session's setting gives.

    The global sort range-partitions the rows, so part files are sorted among
    themselves and within; reading the result back cuts the lineage of the plan
    that produced it.
    """
    in_order = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order) if partitions else df.orderBy(*order)
    writer = in_order.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
        return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)
    writer.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as it is partitioned and return the written table."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
        return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)
    writer.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def read_csv(spark, path: str, schema=None) -> DataFrame:
    """Read a CSV with a header; declare ``schema`` when it is known."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)

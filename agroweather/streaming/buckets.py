"""A stored table that a stream keeps current by rewriting only what a batch touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroweather.streaming.log import read_log

#: Hash buckets of a table. A bucket is rewritten as a whole, so large tables want more.
BUCKETS = 64


class BucketedTable:
    """Rows in hash buckets of some key columns, with a version of a bucket per batch.

    ``rows/batch_id=n/bucket=b`` holds what bucket ``b`` was after batch ``n``, and
    ``commits/batch_id=n`` names the buckets that the batch rewrote; it is written last.
    A batch starts from what the batches before it left, so one that is replayed after a
    failure gives the same rows again. Versions that no reader needs any more stay in place.
    """

    def __init__(self, path: str, schema: T.StructType, key: list[str], buckets: int = BUCKETS):
        self.path, self.schema, self.key, self.buckets = path, schema, key, buckets

    def read(self, spark: SparkSession, before: int | None = None, only: list[int] | None = None) -> DataFrame:
        """The current rows, or those before a batch, of all buckets or only some."""
        commits = read_log(spark, f"{self.path}/commits", T.StructType(
            [T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())]))
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        if only is not None:
            commits = commits.where(F.col("bucket").isin(only))
        # One row a bucket, whatever the table holds.
        latest = commits.groupBy("bucket").agg(F.max("batch_id").alias("batch_id")).collect()
        files = [f"{self.path}/rows/batch_id={r.batch_id}/bucket={r.bucket}" for r in latest]
        return spark.read.schema(self.schema).parquet(*files) if files else spark.createDataFrame([], self.schema)

    def update(self, batch_id: int, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Merge a batch's ``changes`` into the buckets that their keys fall in.

        ``merge`` gets the rows of these buckets and the changes, and returns the buckets'
        new rows. The changes are written first, so they are worked out once. Returns the
        buckets touched.
        """
        spark, added = changes.sparkSession, f"{self.path}/changes/batch_id={batch_id}"
        self._with_bucket(changes).write.mode("overwrite").parquet(added)
        changed = spark.read.schema(changes.schema.add("bucket", T.IntegerType())).parquet(added)
        touched = [r.bucket for r in changed.select("bucket").distinct().collect()]
        if touched:
            new = merge(self.read(spark, batch_id, touched), changed.drop("bucket"))
            self._with_bucket(new.select(self.schema.fieldNames())).repartition("bucket").write.mode(
                "overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/batch_id={batch_id}")
        spark.createDataFrame([(b,) for b in touched], "bucket int").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/commits/batch_id={batch_id}")
        return touched

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        # 0.0 and -0.0 are equal keys.
        key = [F.when(F.col(c) == 0, F.lit(0).cast(rows.schema[c].dataType)).otherwise(F.col(c)) for c in self.key]
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int"))

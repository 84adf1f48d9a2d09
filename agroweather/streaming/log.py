"""Exactly-once batch log for file streams.

Each micro-batch is written to ``<log>/batch_id=<n>``.  A batch replayed after
a failure rewrites only its own folder, and the stream checkpoint records which
batches are done, so after any number of stops and restarts the log holds
every input row exactly once per batch that delivered it.  Results are then
computed from the log with the same operators as the batch jobs, which makes
them independent of how the input was split into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None, with_order: bool = False) -> DataFrame:
    """A file stream over a Parquet table: one file, or a folder whose files are
    picked up as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # Streams take a folder or a pattern; this pattern matches ``path`` alone, a file too.
    df = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    if with_order:
        df = df.select("*", F.col("_metadata.file_path").alias("src_file"),
                       F.col("_metadata.row_index").alias("src_row"))
    return df


def run_to_log(source: DataFrame, log_path: str, checkpoint: str) -> None:
    """Drain everything currently available from ``source`` into the log."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    run_batches(source, checkpoint, write_batch)


def run_batches(source: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Hand everything currently available from ``source`` to ``on_batch``, batch by batch.

    A batch that was interrupted comes again with the same id and rows, so ``on_batch``
    must then give the same result.
    """
    query = (source.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_log(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    """All logged rows; an empty table before the first batch."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(log_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log_path)

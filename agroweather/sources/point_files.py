"""Point documents saved as one JSON file per site in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File names written by the downloader: PowerData_Lat_<lat>_Lon_<lon>.json
POINT_FILE_GLOB = "PowerData_Lat_*_Lon_*.json"


def read_point_files(spark: SparkSession, folder: str, pattern: str = POINT_FILE_GLOB,
                     recursive: bool = False) -> DataFrame:
    """One row per matching file: ``doc_id``, ``file_name``, ``fetched_at`` (the
    file's modification time) and ``body`` (the whole text).

    Each file is read whole by one task, and files are spread over tasks, so
    the scan scales with the number of files.  The result has the columns of
    the ``point_docs`` table and feeds the same parsing and ingestion.  An empty
    folder gives an empty table.
    """
    reader = spark.read.option("wholetext", True).option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    text = reader.text(folder)
    path = F.col("_metadata.file_path")
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    return text.select(F.xxhash64(path).alias("doc_id"), name.alias("file_name"),
                       F.col("_metadata.file_modification_time").alias("fetched_at"),
                       F.col("value").alias("body"))


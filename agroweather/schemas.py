"""Column names and declared schemas shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The four measures of a daily record, in the column order of the daily table
# (the pivot writes them in name order).
MEASURES = ["ALLSKY_SFC_SW_DWN", "PRECTOTCORR", "RH2M", "T2M"]
# The order in which downloads request them.
REQUEST_PARAMETERS = ["T2M", "PRECTOTCORR", "RH2M", "ALLSKY_SFC_SW_DWN"]

SITE = ["latitude", "longitude"]
KEY = ["date", "latitude", "longitude"]
DAILY_COLUMNS = ["date", "latitude", "longitude", *MEASURES]

# Numeric code the source writes for a missing value.
FILL_VALUE = -999.0

# Hidden column that carries each row's position in the stored table (file
# rank in the high bits, row within the file in the low 40 bits), used to
# order rows that share a site and date.
ORDER_COLUMNS = ["src_order"]
ORDER_COLUMN = "src_order"

# Hidden 64-bit hash of a site's coordinates.  Per-site work partitions on it
# first: a long key needs no floating-point normalisation, so one hash
# partitioning of the cleaned rows serves the de-duplication and every
# per-site window after it.
SITE_HASH = "site_hash"
HIDDEN_COLUMNS = [*ORDER_COLUMNS, SITE_HASH]

LABELS = ["planting_window", "irrigation_flag"]

DAILY_READINGS_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ALLSKY_SFC_SW_DWN", T.DoubleType()),
    T.StructField("PRECTOTCORR", T.DoubleType()),
    T.StructField("RH2M", T.DoubleType()),
    T.StructField("T2M", T.DoubleType()),
])

WEATHER_FEED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

POINT_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SITE_GRIDS_SCHEMA = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("grid_name", T.StringType()),
    T.StructField("latitudes", T.ArrayType(T.DoubleType())),
    T.StructField("longitudes", T.ArrayType(T.DoubleType())),
    T.StructField("parameters", T.ArrayType(T.StringType())),
    T.StructField("community", T.StringType()),
    T.StructField("start_day", T.StringType()),
    T.StructField("end_day", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

DAY_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("planting_prob", T.DoubleType()),
    T.StructField("irrigation_prob", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "daily_readings": DAILY_READINGS_SCHEMA,
    "weather_feed": WEATHER_FEED_SCHEMA,
    "point_docs": POINT_DOCS_SCHEMA,
    "site_grids": SITE_GRIDS_SCHEMA,
    "day_scores": DAY_SCORES_SCHEMA,
}

# Point document payload, as far as ingestion reads it.  Coordinates and the
# parameter block are first read as raw JSON text so that a wrong shape can be
# told apart from a missing field.
DOC_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("geometry", T.StructType([T.StructField("coordinates", T.StringType())])),
    T.StructField("properties", T.StructType([T.StructField("parameter", T.StringType())])),
])
COORDINATES_SCHEMA = T.ArrayType(T.DoubleType())

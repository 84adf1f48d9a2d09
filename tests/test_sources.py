"""Reading point documents from JSON files and CSV round trips."""

from __future__ import annotations

import os
import tempfile

from agroweather.operators.cleaning import clean_daily
from agroweather.schemas import DAILY_COLUMNS, DAILY_READINGS_SCHEMA
from agroweather.sources.sinks import read_csv, write_table
from agroweather.sources.tables import read_table
from tests.conftest import assert_same_rows, scale_dir


def test_csv_round_trip(spark):
    src = scale_dir("sf0.001")
    cleaned = clean_daily(read_table(spark, src, "daily_readings", with_order=True)).select(*DAILY_COLUMNS)
    path = os.path.join(tempfile.mkdtemp(prefix="agroweather-csv-"), "cleaned")
    back = write_table(cleaned, path, fmt="csv")
    assert_same_rows(back.collect(), cleaned.collect(), "csv")
    raw = read_csv(spark, path)
    assert raw.count() == cleaned.count()
    typed = read_csv(spark, path, DAILY_READINGS_SCHEMA)
    assert typed.schema["date"].dataType.simpleString() == "string"

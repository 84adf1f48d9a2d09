"""Documents, requests and the feed on small made-up tables."""

from __future__ import annotations

import datetime as dt
from agroweather.operators import feed as feed_ops
from agroweather.plans import feed
from tests.helpers import write_tables

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

# Made-up documents: one good, one whose file name disagrees with its payload,
# one truncated, one error body, one with a single coordinate, one whose
# parameter block is a list.
GOOD = ('{"type": "Feature", "geometry": {"coordinates": [-87.0, 40.33, 200.0]}, "properties": {"parameter": '
        '{"T2M": {"20150501": 20.0, "20150502": null}, "RH2M": {"20150501": -999.0, "2015": 1.0}, '
        '"WS2M": {"20150501": 3.0}}}}')
DOCS = [
    (1, "PowerData_Lat_40.33_Lon_-87.0.json", T0, GOOD),
    (2, "PowerData_Lat_1.0_Lon_2.0.json", T0, GOOD),
    (3, "PowerData_Lat_40.33_Lon_-87.0.json", T0, GOOD[:60]),
    (4, "x.json", T0, '{"header": {"title": "Request rejected"}, "errors": ["429"]}'),
    (5, "x.json", T0, '{"geometry": {"coordinates": [-87.0]}, "properties": {"parameter": {}}}'),
    (6, "x.json", T0, '{"geometry": {"coordinates": [-87.0, 40.0]}, "properties": {"parameter": [1, 2]}}'),
]


FEED = "record_id long, received_at timestamp, latitude double, longitude double, parameter string, day string, value double"


def _at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _feed_rows():
    t = _at
    return [
        (1, t(0), 40.0, -87.0, "T2M", "20200101", 10.0),
        (1, t(0), 40.0, -87.0, "T2M", "20200101", 10.0),    # redelivered copy
        (2, t(5), 40.0, -87.0, "T2M", "20200101", 12.0),    # revision
        (3, t(5), 40.0, -87.0, "T2M", "20200101", 11.0),    # same time, higher id wins
        (4, t(9), 40.0, -87.0, "T2M", "20200101", -999.0),  # fill code, not usable
        (5, t(1), 40.0, -87.0, "RH2M", "junk", 50.0),        # bad day
        (6, t(24 * 400), 40.0, -87.0, "RH2M", "20200101", 60.0),  # very late
    ]


def test_latest_values_dedupe_and_quality(spark):
    df = spark.createDataFrame(_feed_rows(), FEED)
    latest = {(r.parameter): r for r in feed_ops.latest_values(df).collect()}
    assert latest["T2M"].value == 11.0 and latest["T2M"].deliveries == 3
    assert latest["RH2M"].value == 60.0
    assert feed_ops.dedupe_records(df).count() == 6
    q = {r.parameter: r for r in feed_ops.quality_report(df).collect()}
    assert (q["T2M"].rows, q["T2M"].records, q["T2M"].redelivered, q["T2M"].fill_values) == (5, 4, 1, 1)
    assert (q["RH2M"].bad_days, q["RH2M"].late_records) == (1, 1)
    rev = feed_ops.revision_report(df).first()
    assert (rev.keys, rev.revised_keys, rev.max_revision) == (2, 1, 2.0)


def test_merge_origin(spark):
    target = spark.createDataFrame([(dt.date(2020, 1, 1), 40.0, -87.0, 1.0, 2.0, 3.0, 4.0),
                                    (dt.date(2020, 1, 2), 40.0, -87.0, 1.0, 2.0, 3.0, 4.0)],
                                   "date date, latitude double, longitude double, ALLSKY_SFC_SW_DWN double, "
                                   "PRECTOTCORR double, RH2M double, T2M double")
    source = spark.createDataFrame([(dt.date(2020, 1, 1), 40.0, -87.0, None, None, None, 9.0),
                                    (dt.date(2020, 1, 3), 40.0, -87.0, None, None, 7.0, None)], target.schema)
    out = {r.date.day: r for r in feed_ops.merge_into_daily(target, source).collect()}
    assert (out[1].origin, out[1].T2M, out[1].RH2M) == ("merged", 9.0, 3.0)
    assert out[2].origin == "daily"
    assert (out[3].origin, out[3].RH2M, out[3].T2M) == ("feed", 7.0, None)


def test_busiest_sites_share(spark):
    d = write_tables(spark, {"weather_feed": _feed_rows()
                             + [(9, T0, 1.0, 2.0, "T2M", "20200101", 1.0)]})
    rows = feed.busiest_feed_sites(spark, d).collect()
    assert [(r["rank"], r.latitude, r.records) for r in rows] == [(1, 40.0, 6), (2, 1.0, 1)]
    assert abs(rows[0].share - 6 / 7) < 1e-12

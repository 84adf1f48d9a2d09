"""Reference SQL (DuckDB dialect) stating what the feed jobs return."""

from __future__ import annotations

from agroweather.plans.daily_sql import CLEANED_CTES

_MEASURES = ["ALLSKY_SFC_SW_DWN", "PRECTOTCORR", "RH2M", "T2M"]

# Compact day string -> DATE: pad with zeros to eight characters (never cut),
# exactly eight digits of a real date, years 1677-2262.
_PADDED = "CASE WHEN length(day) < 8 THEN lpad(day, 8, '0') ELSE day END"
_DAY_DATE = f"""(CASE WHEN regexp_matches({_PADDED}, '^[0-9]{{8}}$')
  AND year(CAST(try_strptime({_PADDED}, '%Y%m%d') AS DATE)) BETWEEN 1677 AND 2262
  THEN CAST(try_strptime({_PADDED}, '%Y%m%d') AS DATE) END)"""
_FEED = f"feed AS (SELECT *, {_DAY_DATE} AS date FROM weather_feed)"
_USABLE = f"""{_FEED},
usable AS (SELECT * FROM feed WHERE date IS NOT NULL AND value IS NOT NULL AND value <> -999.0)"""
# Common table expressions ending in ``usable``, for reuse by other statements.
USABLE_FEED_CTES = _USABLE
_LATEST = f"""{_USABLE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude, date, parameter
                               ORDER BY received_at DESC, record_id DESC) AS rn,
         count(DISTINCT record_id) OVER (PARTITION BY latitude, longitude, date, parameter) AS deliveries
  FROM usable),
latest AS (SELECT latitude, longitude, date, parameter, value, received_at, deliveries FROM ranked WHERE rn = 1)"""

PARSE_COMPACT_DATES_SQL = f"""
SELECT day, {_DAY_DATE} AS date FROM (SELECT DISTINCT day FROM weather_feed WHERE day IS NOT NULL)
"""

DEDUPE_FEED_RECORDS_SQL = """
SELECT record_id, received_at, latitude, longitude, parameter, day, value
FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM weather_feed) WHERE rn = 1
"""

LATEST_FEED_VALUES_SQL = f"""WITH {_LATEST}
SELECT latitude, longitude, date, parameter, value, received_at, deliveries FROM latest
"""

PIVOT_FEED_DAILY_SQL = f"""WITH {_FEED}
SELECT date, latitude, longitude,
  {", ".join(f"avg(value) FILTER (WHERE parameter = '{m}') AS {m}" for m in _MEASURES)}
FROM feed WHERE date IS NOT NULL AND value IS NOT NULL AND parameter IN ({", ".join(f"'{m}'" for m in _MEASURES)})
GROUP BY date, latitude, longitude
"""

FEED_QUALITY_REPORT_SQL = f"""WITH {_FEED},
records AS (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM feed),
stored AS (SELECT parameter, count(*) AS rows, count(DISTINCT record_id) AS records FROM weather_feed GROUP BY parameter)
SELECT s.parameter, s.rows, s.records, s.rows - s.records AS redelivered,
  count(*) FILTER (WHERE r.value IS NULL) AS null_values,
  count(*) FILTER (WHERE r.value = -999.0) AS fill_values,
  count(*) FILTER (WHERE r.date IS NULL) AS bad_days,
  count(*) FILTER (WHERE r.date IS NOT NULL
    AND epoch_us(r.received_at) >= epoch_us(CAST(r.date AS TIMESTAMP) + INTERVAL 7 DAY)) AS late_records
FROM stored s JOIN records r ON r.parameter = s.parameter AND r.rn = 1
GROUP BY s.parameter, s.rows, s.records
"""

REVISION_REPORT_SQL = f"""WITH {_USABLE},
once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM usable) WHERE rn = 1),
per_key AS (SELECT latitude, longitude, date, parameter, count(*) AS n, min(value) AS lo, max(value) AS hi
            FROM once GROUP BY ALL)
SELECT latitude, longitude, CAST(sum(n) AS BIGINT) AS records, count(*) AS keys,
       count(*) FILTER (WHERE hi > lo) AS revised_keys, coalesce(max(hi - lo), 0.0) AS max_revision
FROM per_key GROUP BY latitude, longitude
"""

BUSIEST_FEED_SITES_SQL = """
WITH records AS (SELECT DISTINCT record_id, latitude, longitude FROM weather_feed),
per_site AS (SELECT latitude, longitude, count(*) AS records FROM records GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY records DESC, latitude, longitude) AS rank FROM per_site)
SELECT CAST(rank AS INTEGER) AS rank, latitude, longitude, records,
       records / (SELECT count(*) FROM records) AS share
FROM ranked WHERE rank <= 10
"""

MERGE_FEED_INTO_DAILY_SQL = f"""{CLEANED_CTES},
{_LATEST},
source AS (
  SELECT date, latitude, longitude,
    {", ".join(f"max(value) FILTER (WHERE parameter = '{m}') AS s_{m}" for m in _MEASURES)}
  FROM latest WHERE parameter IN ({", ".join(f"'{m}'" for m in _MEASURES)}) GROUP BY ALL)
SELECT coalesce(t.date, s.date) AS date, coalesce(t.latitude, s.latitude) AS latitude,
       coalesce(t.longitude, s.longitude) AS longitude,
       {", ".join(f"CASE WHEN s.s_{m} IS NOT NULL THEN s.s_{m} ELSE t.{m} END AS {m}" for m in _MEASURES)},
       CASE WHEN t.date IS NULL THEN 'feed'
            WHEN {" OR ".join(f"s.s_{m} IS NOT NULL" for m in _MEASURES)} THEN 'merged'
            ELSE 'daily' END AS origin
FROM cleaned t FULL OUTER JOIN source s
  ON t.date = s.date AND t.latitude = s.latitude AND t.longitude = s.longitude
"""

FEED_LATENCY_BY_SITE_SQL = f"""WITH {_FEED},
delays AS (
  SELECT DISTINCT record_id, latitude, longitude,
    (epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP))) / 86400000000.0 AS delay
  FROM feed WHERE date IS NOT NULL)
SELECT latitude, longitude, count(*) AS records, min(delay) AS min_days,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY delay) AS median_days,
       percentile_disc(0.9) WITHIN GROUP (ORDER BY delay) AS p90_days,
       percentile_disc(0.99) WITHIN GROUP (ORDER BY delay) AS p99_days, max(delay) AS max_days
FROM delays GROUP BY latitude, longitude
"""

ORACLE_SQL = {
    "feed_latency_by_site": FEED_LATENCY_BY_SITE_SQL,
    "parse_compact_dates": PARSE_COMPACT_DATES_SQL,
    "dedupe_feed_records": DEDUPE_FEED_RECORDS_SQL,
    "latest_feed_values": LATEST_FEED_VALUES_SQL,
    "pivot_feed_daily": PIVOT_FEED_DAILY_SQL,
    "feed_quality_report": FEED_QUALITY_REPORT_SQL,
    "revision_report": REVISION_REPORT_SQL,
    "busiest_feed_sites": BUSIEST_FEED_SITES_SQL,
    "merge_feed_into_daily": MERGE_FEED_INTO_DAILY_SQL,
}

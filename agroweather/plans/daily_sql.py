"""Reference SQL (DuckDB dialect) stating what the daily jobs return.

Each constant is a complete query over tables registered as views under their
own names; the tests run them and compare with the Spark jobs.  They are
written for clarity, not speed, and rely on the scan order of
``daily_readings`` for rows that share a site and date.
"""

from __future__ import annotations

_MEASURES = ["ALLSKY_SFC_SW_DWN", "PRECTOTCORR", "RH2M", "T2M"]

# Mixed-format day text -> DATE (trim white space, ISO with 1-2 digit parts,
# else exactly eight digits; years outside 1677-2262 give null).
_PARSED_DATE = """CASE WHEN year(d) BETWEEN 1677 AND 2262 THEN d END"""
_DATE_TEXT = "regexp_replace(date, '^\\s+|\\s+$', '', 'g')"
_DATE_OF_TEXT = f"""(SELECT {_PARSED_DATE} FROM (SELECT CASE
    WHEN regexp_matches(t, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(t, '^[0-9]{{8}}$') THEN CAST(try_strptime(t, '%Y%m%d') AS DATE) END AS d
  FROM (SELECT {_DATE_TEXT} AS t)))"""

_RAW = "raw AS (SELECT *, row_number() OVER () AS src_row FROM daily_readings)"
_PARSED = f"""parsed AS (
  SELECT CASE
      WHEN regexp_matches(t, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(t, '^[0-9]{{8}}$') THEN CAST(try_strptime(t, '%Y%m%d') AS DATE) END AS d0,
    latitude, longitude, {", ".join(_MEASURES)}, src_row
  FROM (SELECT {_DATE_TEXT} AS t, * EXCLUDE (date) FROM raw)),
parsed_dates AS (
  SELECT CASE WHEN year(d0) BETWEEN 1677 AND 2262 THEN d0 END AS date, * EXCLUDE (d0) FROM parsed)"""
_NOT_MISSING = " AND ".join(
    ["date IS NOT NULL"]
    + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in ["latitude", "longitude", *_MEASURES]])
_CLEANED = f"""kept AS (SELECT * FROM parsed_dates WHERE {_NOT_MISSING}),
cleaned AS (
  SELECT date, latitude, longitude, {", ".join(_MEASURES)}, min(src_row) AS src_row
  FROM kept GROUP BY ALL)"""
_BASE = f"WITH {_RAW},\n{_PARSED},\n{_CLEANED}"
# Common table expressions ending in ``cleaned``, for reuse by other statements.
CLEANED_CTES = _BASE


def _rolling(col: str, n: int, how: str) -> str:
    return (f"{how}({col}) OVER (PARTITION BY latitude, longitude ORDER BY date, src_row "
            f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)")


_FEATURES = f"""gdd AS (
  SELECT *, year(date) AS year, CASE WHEN T2M IS NOT NULL THEN greatest(T2M - 10.0, 0.0) END AS GDD
  FROM cleaned),
features AS (
  SELECT date, latitude, longitude, {", ".join(_MEASURES)},
    {_rolling("T2M", 7, "avg")} AS T2M_7d_avg,
    {_rolling("T2M", 30, "avg")} AS T2M_30d_avg,
    {_rolling("PRECTOTCORR", 7, "sum")} AS PRECTOTCORR_7d_sum,
    {_rolling("PRECTOTCORR", 30, "sum")} AS PRECTOTCORR_30d_sum,
    GDD, CAST(year AS INTEGER) AS year,
    CASE WHEN GDD IS NOT NULL THEN sum(GDD) OVER (PARTITION BY latitude, longitude, year
      ORDER BY date, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS Cumulative_GDD_year,
    src_row
  FROM gdd)"""


def _ge(a: str, b: str) -> str:
    return f"({a} >= {b} AND NOT isnan({a}))"


def _le(a: str, b: str) -> str:
    return f"({a} <= {b} AND NOT isnan({a}))"


_HELPERS = f"""helpers AS (
  SELECT *, Cumulative_GDD_year AS Cumulative_GDD,
    {_rolling("ALLSKY_SFC_SW_DWN", 7, "avg")} AS ALLSKY_7d_avg,
    {_rolling("RH2M", 7, "avg")} AS RH2M_7d_avg,
    {_rolling("PRECTOTCORR", 7, "sum")} AS PRECTOTCORR_7d_sum_recalc,
    {_rolling("T2M", 7, "avg")} AS T2M_7d_avg_recalc,
    {_rolling("PRECTOTCORR", 3, "sum")} AS Rain_3d_sum,
    CAST(0.0 AS DOUBLE) AS ET0_7d_sum
  FROM features),
sun AS (
  SELECT *, quantile_cont(ALLSKY_7d_avg, 0.5) OVER (PARTITION BY latitude, longitude) AS sun_cut
  FROM helpers),
labeled AS (
  SELECT * EXCLUDE (sun_cut),
    CASE WHEN {_ge("Cumulative_GDD_year", "50")} AND {_le("Cumulative_GDD_year", "300")}
          AND {_ge("T2M_7d_avg", "8")} AND {_le("T2M_7d_avg", "28")}
          AND {_ge("PRECTOTCORR_7d_sum", "0")} AND {_le("PRECTOTCORR_7d_sum", "40")}
          AND {_le("Rain_3d_sum", "20")} THEN 1 ELSE 0 END AS planting_window,
    CASE WHEN {_le("PRECTOTCORR_7d_sum", "20")} AND {_ge("T2M_7d_avg", "15")}
          AND ({_ge("ALLSKY_7d_avg", "sun_cut")} OR {_ge("ET0_7d_sum - PRECTOTCORR_7d_sum", "4")})
         THEN 1 ELSE 0 END AS irrigation_flag
  FROM sun)"""

_FEATURE_COLUMNS = ("date, latitude, longitude, ALLSKY_SFC_SW_DWN, PRECTOTCORR, RH2M, T2M, T2M_7d_avg, "
                    "T2M_30d_avg, PRECTOTCORR_7d_sum, PRECTOTCORR_30d_sum, GDD, year, Cumulative_GDD_year")
_LABELED = f"{_BASE},\n{_FEATURES},\n{_HELPERS}"
# Common table expressions ending in ``labeled``, for reuse by other statements.
LABELED_CTES = _LABELED

NORMALIZE_DATES_SQL = f"""
SELECT raw, {_DATE_OF_TEXT.replace("date,", "raw,").replace("(date,", "(raw,")} AS date
FROM (SELECT DISTINCT date AS raw FROM daily_readings WHERE date IS NOT NULL)
""".replace(_DATE_TEXT, _DATE_TEXT.replace("(date,", "(raw,"))

NONFINITE_TO_NULL_SQL = "SELECT date, latitude, longitude, " + ", ".join(
    f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in _MEASURES) + " FROM daily_readings"

NULL_PROFILE_SQL = f"""{_BASE}
SELECT column_name, position, missing FROM (
  SELECT 'date' AS column_name, 1 AS position, count(*) FILTER (WHERE date IS NULL) AS missing FROM parsed_dates
  {"".join(f" UNION ALL SELECT '{c}', {i + 2}, count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) FROM parsed_dates" for i, c in enumerate(["latitude", "longitude", *_MEASURES]))})
"""

DUPLICATE_COUNT_SQL = f"""{_BASE}
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS duplicates
FROM (SELECT count(*) AS n FROM parsed_dates GROUP BY date, latitude, longitude, {", ".join(_MEASURES)})
"""

TABLE_PROFILE_SQL = f"""
SELECT column_name, position, data_type, present, (SELECT count(*) FROM daily_readings) AS rows, 7 AS columns
FROM (
  SELECT 'date' AS column_name, 1 AS position, 'STRING' AS data_type, count(date) AS present FROM daily_readings
  {"".join(f" UNION ALL SELECT '{c}', {i + 2}, 'DOUBLE', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) FROM daily_readings" for i, c in enumerate(["latitude", "longitude", *_MEASURES]))})
"""

CLEAN_DAILY_READINGS_SQL = f"""{_BASE}
SELECT date, latitude, longitude, {", ".join(_MEASURES)} FROM cleaned
"""

PREVIEW_ROWS_SQL = f"""{_BASE}
SELECT CAST(row_number() OVER (ORDER BY latitude, longitude, date, {", ".join(_MEASURES)}) AS INTEGER) AS position,
       date, latitude, longitude, {", ".join(_MEASURES)}
FROM cleaned ORDER BY position LIMIT 5
"""

DAILY_GAP_REPORT_SQL = f"""{_BASE}
SELECT latitude, longitude, min(date) AS first_date, max(date) AS last_date,
       CAST(sum(n) AS BIGINT) AS rows, count(*) AS days,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days,
       CAST(max(date) - min(date) + 1 - count(*) AS INTEGER) AS missing_days,
       count(*) FILTER (WHERE n > 1) AS repeated_dates
FROM (SELECT latitude, longitude, date, count(*) AS n FROM cleaned GROUP BY ALL)
GROUP BY latitude, longitude
"""

SITE_KEYS_SQL = f"""{_BASE}
SELECT latitude, longitude, CAST(latitude AS VARCHAR) || '_' || CAST(longitude AS VARCHAR) AS site_key,
       count(*) AS rows
FROM cleaned GROUP BY latitude, longitude
"""

DAILY_AGRO_INDICES_SQL = f"""{_BASE}
SELECT date, latitude, longitude,
  CASE WHEN isfinite(T2M) THEN greatest(T2M - 10.0, 0.0) END AS GDD,
  CASE WHEN isfinite(T2M) AND isfinite(RH2M) AND T2M <> -237.3 THEN greatest(
      0.6108 * exp(17.27 * T2M / (T2M + 237.3)) - 0.6108 * exp(17.27 * T2M / (T2M + 237.3)) * (RH2M / 100.0),
      0.0) END AS VPD_kPa,
  CASE WHEN isfinite(T2M) AND isfinite(ALLSKY_SFC_SW_DWN)
       THEN 0.0023 * (T2M + 17.8) * sqrt(8.0) * (ALLSKY_SFC_SW_DWN * 0.408) END AS ET0_mm
FROM cleaned
"""

BUILD_DAILY_FEATURES_SQL = f"""{_BASE},
{_FEATURES}
SELECT {_FEATURE_COLUMNS}, Cumulative_GDD_year AS Cumulative_GDD FROM features
"""

LABEL_DAYS_SQL = f"""{_LABELED}
SELECT {_FEATURE_COLUMNS}, Cumulative_GDD, ALLSKY_7d_avg, RH2M_7d_avg, PRECTOTCORR_7d_sum_recalc,
       T2M_7d_avg_recalc, Rain_3d_sum, ET0_7d_sum, planting_window, irrigation_flag
FROM labeled
"""

SITE_PLANTING_WINDOWS_SQL = f"""{_LABELED}
SELECT latitude, longitude, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS num_days
FROM labeled WHERE planting_window = 1 GROUP BY latitude, longitude
"""

IRRIGATION_RULE_SUMMARY_SQL = f"""{_LABELED}
SELECT latitude, longitude, min(date) AS first_alert, max(date) AS last_alert, count(DISTINCT date) AS alerts
FROM labeled WHERE irrigation_flag = 1 GROUP BY latitude, longitude
"""

YEARLY_PLANTING_SEASON_SQL = f"""{_LABELED}
SELECT latitude, longitude, year, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days, CAST(dayofyear(min(date)) AS INTEGER) AS first_day_of_year
FROM labeled WHERE planting_window = 1 GROUP BY latitude, longitude, year
"""

PLANTING_SEASON_TREND_SQL = f"""{_LABELED},
seasons AS (
  SELECT latitude, longitude, year, CAST(dayofyear(min(date) FILTER (WHERE planting_window = 1)) AS DOUBLE) AS first_day
  FROM labeled GROUP BY latitude, longitude, year
  HAVING dayofyear(min(date)) <= 7 AND max(planting_window) = 1)
SELECT latitude, longitude, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       avg(first_day) AS mean_first_day,
       CASE WHEN count(*) > 1 THEN regr_slope(first_day, CAST(year AS DOUBLE)) END AS first_day_slope
FROM seasons GROUP BY latitude, longitude
"""

LABEL_TOTALS_SQL = f"""{_LABELED}
SELECT count(*) AS rows, CAST(sum(planting_window) AS BIGINT) AS planting_positives,
       CAST(sum(irrigation_flag) AS BIGINT) AS irrigation_positives
FROM labeled
"""

LABEL_CROSSTAB_BY_YEAR_SQL = f"""{_LABELED}
SELECT 'planting_window' AS label, year, count(*) FILTER (WHERE planting_window = 0) AS negatives,
       count(*) FILTER (WHERE planting_window = 1) AS positives FROM labeled GROUP BY year
UNION ALL
SELECT 'irrigation_flag', year, count(*) FILTER (WHERE irrigation_flag = 0),
       count(*) FILTER (WHERE irrigation_flag = 1) FROM labeled GROUP BY year
"""

MONTHLY_LABEL_PREVALENCE_SQL = f"""{_LABELED}
SELECT CAST(month(date) AS INTEGER) AS month, count(*) AS rows, avg(planting_window) AS planting_share,
       avg(irrigation_flag) AS irrigation_share
FROM labeled GROUP BY month(date)
"""

SITE_SUN_MEDIAN_SQL = f"""{_LABELED}
SELECT latitude, longitude, count(*) AS rows, quantile_cont(ALLSKY_7d_avg, 0.5) AS sun_median
FROM labeled GROUP BY latitude, longitude
"""

_FEATURE_LIST = ["ALLSKY_SFC_SW_DWN", "PRECTOTCORR", "RH2M", "T2M", "T2M_7d_avg", "T2M_30d_avg",
                 "PRECTOTCORR_7d_sum", "PRECTOTCORR_30d_sum", "GDD", "year", "Cumulative_GDD_year",
                 "Cumulative_GDD", "ALLSKY_7d_avg", "RH2M_7d_avg", "PRECTOTCORR_7d_sum_recalc",
                 "T2M_7d_avg_recalc", "Rain_3d_sum", "ET0_7d_sum"]
_COMPLETE = " AND ".join(f"isfinite(CAST({c} AS DOUBLE))" for c in _FEATURE_LIST)

COMPLETE_CASE_AUDIT_SQL = f"""{_LABELED}
SELECT label, class, rows, complete_rows FROM (
  SELECT 'planting_window' AS label, c.class, count(l.planting_window) AS rows,
         count(*) FILTER (WHERE l.planting_window IS NOT NULL AND {_COMPLETE.replace("isfinite(CAST(", "isfinite(CAST(l.")}) AS complete_rows
  FROM (VALUES (0), (1)) c(class) LEFT JOIN labeled l ON l.planting_window = c.class GROUP BY c.class
  UNION ALL
  SELECT 'irrigation_flag', c.class, count(l.irrigation_flag),
         count(*) FILTER (WHERE l.irrigation_flag IS NOT NULL AND {_COMPLETE.replace("isfinite(CAST(", "isfinite(CAST(l.")})
  FROM (VALUES (0), (1)) c(class) LEFT JOIN labeled l ON l.irrigation_flag = c.class GROUP BY c.class)
"""

FEATURE_NULL_PROFILE_SQL = f"""{_LABELED},
counts AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) FILTER (WHERE NOT isfinite(CAST({c} AS DOUBLE)) OR {c} IS NULL) AS missing FROM labeled" for i, c in enumerate(_FEATURE_LIST))})
SELECT column_name, missing, CAST(row_number() OVER (ORDER BY missing DESC, position) AS INTEGER) AS rank
FROM counts
"""

DISTINCT_COUNTS_SQL = f"""{_LABELED}
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM labeled)) AS sites,
       list_sort(list(DISTINCT year)) AS years,
       CAST(count(DISTINCT planting_window) AS INTEGER) AS planting_classes,
       CAST(count(DISTINCT irrigation_flag) AS INTEGER) AS irrigation_classes
FROM labeled
"""

_USABLE_VALUE = "isfinite({0}) AND {0} <> -999.0"
COMPLETE_DAILY_SERIES_SQL = f"""WITH {_RAW},
{_PARSED},
own AS (
  SELECT date, latitude, longitude,
    {", ".join(f"avg(DISTINCT {m}) FILTER (WHERE {_USABLE_VALUE.format(m)}) AS {m}" for m in _MEASURES)}
  FROM parsed_dates WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
sites AS (
  SELECT DISTINCT grid_id, latitude, longitude
  FROM (SELECT grid_id, unnest(latitudes) AS latitude, longitudes FROM site_grids), unnest(longitudes) AS l(longitude)),
neighbours AS (
  SELECT DISTINCT a.latitude, a.longitude, b.latitude AS other_latitude, b.longitude AS other_longitude
  FROM sites a JOIN sites b ON a.grid_id = b.grid_id AND (a.latitude, a.longitude) <> (b.latitude, b.longitude)),
days AS (
  SELECT latitude, longitude, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM own GROUP BY latitude, longitude),
fills AS (
  SELECT n.latitude, n.longitude, o.date, {", ".join(f"avg(o.{m}) AS f_{m}" for m in _MEASURES)}
  FROM neighbours n JOIN own o ON o.latitude = n.other_latitude AND o.longitude = n.other_longitude GROUP BY ALL)
SELECT date, latitude, longitude, {", ".join(f"coalesce(o.{m}, f_{m}) AS {m}" for m in _MEASURES)},
       CAST({" + ".join(f"(o.{m} IS NULL AND f_{m} IS NOT NULL)::INTEGER" for m in _MEASURES)} AS INTEGER) AS filled,
       CAST({" + ".join(f"(o.{m} IS NULL AND f_{m} IS NULL)::INTEGER" for m in _MEASURES)} AS INTEGER) AS missing
FROM days LEFT JOIN own o USING (latitude, longitude, date) LEFT JOIN fills USING (latitude, longitude, date)
"""

ORACLE_SQL = {
    "complete_daily_series": COMPLETE_DAILY_SERIES_SQL,
    "normalize_dates": NORMALIZE_DATES_SQL,
    "nonfinite_to_null": NONFINITE_TO_NULL_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "clean_daily_readings": CLEAN_DAILY_READINGS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "daily_gap_report": DAILY_GAP_REPORT_SQL,
    "site_keys": SITE_KEYS_SQL,
    "daily_agro_indices": DAILY_AGRO_INDICES_SQL,
    "build_daily_features": BUILD_DAILY_FEATURES_SQL,
    "label_days": LABEL_DAYS_SQL,
    "site_planting_windows": SITE_PLANTING_WINDOWS_SQL,
    "irrigation_rule_summary": IRRIGATION_RULE_SUMMARY_SQL,
    "yearly_planting_season": YEARLY_PLANTING_SEASON_SQL,
    "planting_season_trend": PLANTING_SEASON_TREND_SQL,
    "label_totals": LABEL_TOTALS_SQL,
    "label_crosstab_by_year": LABEL_CROSSTAB_BY_YEAR_SQL,
    "monthly_label_prevalence": MONTHLY_LABEL_PREVALENCE_SQL,
    "site_sun_median": SITE_SUN_MEDIAN_SQL,
    "complete_case_audit": COMPLETE_CASE_AUDIT_SQL,
    "feature_null_profile": FEATURE_NULL_PROFILE_SQL,
    "distinct_counts": DISTINCT_COUNTS_SQL,
}

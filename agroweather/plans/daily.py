"""Jobs over the daily wide export: profiling, cleaning, features and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agroweather.functions.numbers import decimal_text
from agroweather.operators import cleaning, labels_report
from agroweather.operators.documents import grid_sites
from agroweather.operators.features import agro_indices, site_partition
from agroweather.operators.series import complete_series, own_values
from agroweather.plans.common import cleaned, extended, features, labeled, materialize, output_dir
from agroweather.schemas import DAILY_COLUMNS, MEASURES, SITE
from agroweather.sources.sinks import write_sorted, write_table
from agroweather.sources.tables import daily_readings, site_grids

FEATURE_COLUMNS = [*DAILY_COLUMNS, "T2M_7d_avg", "T2M_30d_avg", "PRECTOTCORR_7d_sum",
                   "PRECTOTCORR_30d_sum", "GDD", "year", "Cumulative_GDD_year", "Cumulative_GDD"]
EXTENDED_COLUMNS = [*FEATURE_COLUMNS, "VPD_kPa", "ET0_mm", "Rain_14d_sum", "Rain_3d_sum",
                    "ET0_7d_sum", "VPD_7d_avg"]
LABELED_COLUMNS = [*FEATURE_COLUMNS, "ALLSKY_7d_avg", "RH2M_7d_avg", "PRECTOTCORR_7d_sum_recalc",
                   "T2M_7d_avg_recalc", "Rain_3d_sum", "ET0_7d_sum", "planting_window",
                   "irrigation_flag"]
SITE_DATE = ["latitude", "longitude", "date"]


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_daily_dates(daily_readings(spark, data_dir))


# ---------------------------------------------------------------- profiling

def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date text of the export with the date it parses to."""
    raw = daily_readings(spark, data_dir).select(F.col("date").alias("raw")) \
        .where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", cleaning.normalize_dates(F.col("raw")).alias("date"))


def nonfinite_to_null(spark: SparkSession, data_dir: str,
                      missing_values: tuple[float, ...] = ()) -> DataFrame:
    """The export with NaN, infinities and declared fill codes set to null."""
    raw = daily_readings(spark, data_dir).select(*DAILY_COLUMNS)
    return cleaning.nonfinite_to_null(raw, MEASURES, missing_values)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column after date parsing."""
    return cleaning.null_profile(_parsed(spark, data_dir), DAILY_COLUMNS)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier row exactly, dates compared after parsing."""
    return cleaning.duplicate_count(_parsed(spark, data_dir), DAILY_COLUMNS)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw export with type, present values and table size."""
    return cleaning.table_profile(daily_readings(spark, data_dir), DAILY_COLUMNS)


# ---------------------------------------------------------------- cleaning

def clean_daily_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the export, clean it and publish the cleaned table.

    Writes ``missing_by_column`` and ``duplicates`` (the profile before
    cleaning) and ``cleaned`` (sorted by site and date) under ``out_dir``, and
    returns the cleaned table as written.
    """
    out = output_dir(spark, "clean_daily_readings", out_dir)
    write_table(null_profile(spark, data_dir).coalesce(1), f"{out}/missing_by_column")
    write_table(duplicate_count(spark, data_dir).coalesce(1), f"{out}/duplicates")
    return write_sorted(cleaned(spark, data_dir).select(*DAILY_COLUMNS), f"{out}/cleaned", SITE_DATE)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned rows in site, date and value order."""
    order = [F.asc_nulls_last(c) for c in ["latitude", "longitude", "date", *MEASURES]]
    top = cleaned(spark, data_dir).select(*DAILY_COLUMNS).orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one partition costs nothing.
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), *DAILY_COLUMNS)


def daily_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: span, rows, distinct days, missing days and repeated dates."""
    rows = cleaned(spark, data_dir)
    site = site_partition(rows)
    out = rows.groupBy(*site, "date").count().groupBy(*site).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("count").cast("long").alias("rows"), F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("count") > 1).alias("repeated_dates"))
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return out.select(*SITE, "first_date", "last_date", "rows", "days", span.alias("span_days"),
                      (span - F.col("days")).cast("int").alias("missing_days"), "repeated_dates")


def site_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned site with its text key ``<lat>_<lon>`` and row count."""
    sites = cleaned(spark, data_dir).groupBy(*SITE).count()
    key = F.concat(decimal_text("latitude"), F.lit("_"), decimal_text("longitude"))
    return sites.select(*SITE, key.alias("site_key"), F.col("count").alias("rows"))


# ---------------------------------------------------------------- features

def build_daily_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the 15-column feature table sorted by site and date."""
    out = output_dir(spark, "build_daily_features", out_dir)
    return write_sorted(features(spark, data_dir).select(*FEATURE_COLUMNS), f"{out}/features", SITE_DATE)


def build_extended_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the 21-column extended feature table sorted by site and date."""
    out = output_dir(spark, "build_extended_features", out_dir)
    return write_sorted(extended(spark, data_dir).select(*EXTENDED_COLUMNS),
                        f"{out}/extended_features", SITE_DATE)


def daily_agro_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDD, vapour pressure deficit and reference ET0 per cleaned row."""
    return agro_indices(cleaned(spark, data_dir)).select("date", *SITE, "GDD", "VPD_kPa", "ET0_mm")


def site_sun_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of the seven-row radiation mean over each site's history."""
    return labeled(spark, data_dir).groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile("ALLSKY_7d_avg", F.lit(0.5)).alias("sun_median"))


def approx_site_sun_median(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate per-site median (rank error at most rows / accuracy) that
    keeps a fixed-size sketch per site instead of every value."""
    return labeled(spark, data_dir).groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("ALLSKY_7d_avg", 0.5, accuracy).alias("sun_median_approx"))


# ---------------------------------------------------------------- labels

def label_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the labeled table (23 columns) with its prevalence reports.

    Writes ``positives`` (totals), ``positives_by_year`` and ``labeled`` (sorted
    by site and date) under ``out_dir`` and returns the labeled table.
    """
    out = output_dir(spark, "label_days", out_dir)
    table = labeled(spark, data_dir)
    written = write_sorted(table.select(*LABELED_COLUMNS), f"{out}/labeled", SITE_DATE)
    write_table(labels_report.label_totals(written).coalesce(1), f"{out}/positives")
    write_table(labels_report.label_crosstab_by_year(written).coalesce(1), f"{out}/positives_by_year")
    return written


def label_days_computed_et0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with the water-deficit test on computed evapotranspiration."""
    df = labels_report.label_variants(extended(spark, data_dir))
    return df.select("date", *SITE, "ET0_7d_sum", "planting_window", "irrigation_flag")


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels_report.label_totals(labeled(spark, data_dir))


def label_crosstab_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels_report.label_crosstab_by_year(labeled(spark, data_dir))


def complete_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels_report.complete_case_audit(labeled(spark, data_dir))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels_report.feature_null_profile(labeled(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels_report.distinct_counts(labeled(spark, data_dir))


def site_planting_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the first and last planting-rule day and how many days qualify."""
    return labels_report.first_last_days(labeled(spark, data_dir), "planting_window", SITE,
                                         ("first_date", "last_date", "num_days"))


def irrigation_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the first and last irrigation-rule day and how many days fire."""
    return labels_report.first_last_days(labeled(spark, data_dir), "irrigation_flag", SITE,
                                         ("first_alert", "last_alert", "alerts"))


def yearly_planting_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planting season per site and year, with the day of year it opens."""
    df = labeled(spark, data_dir)
    out = labels_report.first_last_days(df, "planting_window", [*SITE, "year"],
                                        ("first_date", "last_date", "days"))
    return out.withColumn("first_day_of_year", F.dayofyear("first_date"))


def planting_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, how the planting season's opening day moves across years.

    From the per-year seasons: the number of years with a season, the first
    and last such year, the mean opening day of year, and the least-squares
    slope of opening day on year (days per year; null with fewer than two
    years).  A negative slope means the season opens earlier over time. Years whose
    rows start after the first week of January are left out, as their season may
    have opened unseen.
    """
    planting_day = F.when(F.col("planting_window") == 1, F.col("date"))
    seasons = labeled(spark, data_dir).groupBy(*SITE, "year").agg(
        F.min("date").alias("starts"), F.dayofyear(F.min(planting_day)).alias("first_day_of_year")) \
        .where((F.dayofyear("starts") <= 7) & F.col("first_day_of_year").isNotNull())
    return seasons.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("years"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("first_day_of_year").alias("mean_first_day"),
        F.regr_slope(F.col("first_day_of_year").cast("double"), F.col("year").cast("double"))
        .alias("first_day_slope"))


def monthly_label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels_report.monthly_label_prevalence(labeled(spark, data_dir))


def compare_irrigation_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, irrigation days with the shipped zero and with computed ET0."""
    return labels_report.compare_irrigation_variants(extended(spark, data_dir))


def complete_daily_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish a daily series without gaps per site, so that seven rows are seven days;
    missing measures come from the other sites of the site's grids."""
    out = output_dir(spark, "complete_daily_series", out_dir)
    own = materialize(own_values(_parsed(spark, data_dir)), "complete_daily_series", "own_values")
    return write_table(complete_series(own, grid_sites(site_grids(spark, data_dir))), f"{out}/daily")

"""Per-site rolling windows and agronomic features.

All windows of a job share one partitioning, by site, and one ordering:
calendar year, date, then the stored position of rows that share a date.
Ordering by year first (a function of the date, so the order is unchanged)
lets the yearly running total reuse the same sort, so the whole feature plan
has a single shuffle on the site.  A site's series is bounded by the calendar
(about 4,000 days for eleven years), so each window partition stays small
however many sites the table holds.

Windows count rows, not days: a gap in the series does not shorten a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from agroweather.functions.agro import growing_degree_days, reference_et0, vapor_pressure_deficit
from agroweather.schemas import ORDER_COLUMNS, SITE, SITE_HASH

DAILY_FEATURES = ["T2M_7d_avg", "T2M_30d_avg", "PRECTOTCORR_7d_sum", "PRECTOTCORR_30d_sum",
                  "GDD", "year", "Cumulative_GDD_year", "Cumulative_GDD"]
#: Every rolling column of the library: the measure it reads, its rows, and mean or sum.
WINDOW_MEASURES = {
    "T2M_7d_avg": ("T2M", 7, "mean"),
    "T2M_7d_avg_recalc": ("T2M", 7, "mean"),
    "T2M_30d_avg": ("T2M", 30, "mean"),
    "RH2M_7d_avg": ("RH2M", 7, "mean"),
    "VPD_7d_avg": ("VPD_kPa", 7, "mean"),
    "ALLSKY_7d_avg": ("ALLSKY_SFC_SW_DWN", 7, "mean"),
    "Rain_3d_sum": ("PRECTOTCORR", 3, "sum"),
    "PRECTOTCORR_7d_sum": ("PRECTOTCORR", 7, "sum"),
    "PRECTOTCORR_7d_sum_recalc": ("PRECTOTCORR", 7, "sum"),
    "Rain_14d_sum": ("PRECTOTCORR", 14, "sum"),
    "PRECTOTCORR_30d_sum": ("PRECTOTCORR", 30, "sum"),
    "ET0_7d_sum": ("ET0_mm", 7, "sum"),
}
EXTENDED_FEATURES = ["VPD_kPa", "ET0_mm", "Rain_14d_sum", "Rain_3d_sum", "ET0_7d_sum", "VPD_7d_avg"]


def _order_columns(df: DataFrame) -> list[str]:
    extra = [c for c in ORDER_COLUMNS if c in df.columns]
    return ["year", "date", *extra]


def site_partition(df: DataFrame) -> list[str]:
    """Partition columns for per-site work: the site hash first when present."""
    return [SITE_HASH, *SITE] if SITE_HASH in df.columns else list(SITE)


def site_window(df: DataFrame) -> WindowSpec:
    """Rows of one site in series order."""
    return Window.partitionBy(*site_partition(df)).orderBy(*_order_columns(df))


def site_year_window(df: DataFrame) -> WindowSpec:
    """Rows of one site and calendar year in series order."""
    return Window.partitionBy(*site_partition(df), "year").orderBy(*_order_columns(df)[1:])


def rolling(column: str | Column, rows: int, how: str, window: WindowSpec) -> Column:
    """Mean or sum of the current row and up to ``rows - 1`` rows before it.

    Early windows are shorter; nulls are skipped and an all-null window is null.
    """
    col = F.col(column) if isinstance(column, str) else column
    frame = window.rowsBetween(-(rows - 1), Window.currentRow)
    agg = F.avg(col) if how == "mean" else F.sum(col)
    return agg.over(frame)


def windowed(df: DataFrame, names: list[str]) -> dict[str, Column]:
    """The rolling columns called ``names``, over each site's rows in series order."""
    window = site_window(df)
    return {name: rolling(*WINDOW_MEASURES[name], window) for name in names}


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date")) if "year" not in df.columns else df


def cumulative_gdd(df: DataFrame) -> Column:
    """Running total of ``GDD`` per site, restarting each calendar year.

    A row without ``GDD`` gets null; later rows keep counting from the rows
    that had a value.
    """
    running = F.sum("GDD").over(site_year_window(df).rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow))
    return F.when(F.col("GDD").isNotNull(), running)


def daily_features(clean: DataFrame) -> DataFrame:
    """The cleaned daily table plus rolling temperature and rain windows,
    growing degree days and their per-year running total (15 columns)."""
    df = with_year(clean).withColumn("GDD", growing_degree_days("T2M"))
    df = df.withColumns({
        **windowed(df, ["T2M_7d_avg", "T2M_30d_avg", "PRECTOTCORR_7d_sum", "PRECTOTCORR_30d_sum"]),
        "Cumulative_GDD_year": cumulative_gdd(df),
    }).withColumn("Cumulative_GDD", F.col("Cumulative_GDD_year"))
    base = [c for c in clean.columns if c != "year"]
    return df.select(*[c for c in base if c not in DAILY_FEATURES], *DAILY_FEATURES)


def extended_features(features: DataFrame) -> DataFrame:
    """The daily features plus vapour pressure deficit, reference
    evapotranspiration and their windows (21 columns)."""
    df = features.withColumns({
        "VPD_kPa": vapor_pressure_deficit("T2M", "RH2M"),
        "ET0_mm": reference_et0("T2M", "ALLSKY_SFC_SW_DWN"),
    })
    return df.withColumns(windowed(df, ["Rain_14d_sum", "Rain_3d_sum", "ET0_7d_sum", "VPD_7d_avg"]))


def agro_indices(clean: DataFrame) -> DataFrame:
    """Growing degree days, vapour pressure deficit and reference
    evapotranspiration for each row; row-local, so no shuffle at all."""
    return clean.select(
        "date", *SITE,
        growing_degree_days("T2M", finite_only=True).alias("GDD"),
        vapor_pressure_deficit("T2M", "RH2M").alias("VPD_kPa"),
        reference_et0("T2M", "ALLSKY_SFC_SW_DWN").alias("ET0_mm"),
        *[c for c in [*ORDER_COLUMNS, SITE_HASH] if c in clean.columns])

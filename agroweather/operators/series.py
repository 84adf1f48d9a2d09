"""Daily series without gaps, filled from the other sites of a site's grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroweather.functions.numbers import finite_or_null
from agroweather.schemas import FILL_VALUE, KEY, MEASURES, SITE


def own_values(readings: DataFrame) -> DataFrame:
    """One row per site and date: the mean of each measure's distinct usable values."""
    usable = readings.dropna(subset=KEY).select(
        *KEY, *[finite_or_null(F.col(m), [FILL_VALUE]).alias(m) for m in MEASURES])
    return usable.groupBy(*KEY).agg(*[F.expr(f"avg(DISTINCT {m})").alias(m) for m in MEASURES])


def complete_series(own: DataFrame, grid_sites: DataFrame) -> DataFrame:
    """Every calendar day from each site's first to its last date.

    A measure without an own value is the mean of that day's own values at the other sites
    in the site's grids, else null; ``filled`` and ``missing`` count the two cases. As the
    site itself has no value there, the mean over all sites of the grids is that mean.

    Sites are grouped by the set of grids they belong to, mostly one grid. Values are summed
    per set and day, and a set takes the sums of all sets that share a grid with it, so each
    site counts once and sites are never paired.
    """
    sets = grid_sites.groupBy(*SITE).agg(F.array_sort(F.collect_set("grid_id")).alias("grids"))
    in_grid = sets.select("grids").distinct().withColumn("grid_id", F.explode("grids"))
    near = in_grid.join(in_grid.withColumnRenamed("grids", "other"), "grid_id").select("grids", "other").distinct()
    sums = own.join(sets, SITE).groupBy(F.col("grids").alias("other"), "date").agg(
        *[F.sum(m).alias(f"_s{m}") for m in MEASURES], *[F.count(m).alias(f"_n{m}") for m in MEASURES])
    fills = near.join(sums, "other").groupBy("grids", "date").agg(
        *[F.try_divide(F.sum(f"_s{m}"), F.sum(f"_n{m}")).alias(f"_fill{m}") for m in MEASURES])
    spans = own.groupBy(*SITE).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    days = spans.join(sets, SITE, "left").select(*SITE, "grids", F.explode(F.sequence("_first", "_last")).alias("date"))
    rows = days.join(own, KEY, "left").join(fills, ["grids", "date"], "left")

    def count(condition) -> Column:
        return sum(F.when(condition(m), 1).otherwise(0) for m in MEASURES).cast("int")

    return rows.select(
        *KEY, *[F.coalesce(m, f"_fill{m}").alias(m) for m in MEASURES],
        count(lambda m: F.col(m).isNull() & F.col(f"_fill{m}").isNotNull()).alias("filled"),
        count(lambda m: F.col(m).isNull() & F.col(f"_fill{m}").isNull()).alias("missing"))

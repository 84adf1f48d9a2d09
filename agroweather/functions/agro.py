"""Agronomic indices computed per daily row."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from agroweather.functions.numbers import is_finite

# Base temperature (degrees C) for growing degree days.
GDD_BASE_TEMP = 10.0
# Tetens saturation vapour pressure constants (kPa, degrees C).
TETENS_A, TETENS_B, TETENS_C = 0.6108, 17.27, 237.3
# Hargreaves-style reference evapotranspiration: coefficient, temperature
# offset (degrees C), assumed diurnal range (degrees C) and the factor that
# turns MJ/m2/day of radiation into mm/day of evaporation.
HARGREAVES_COEF, HARGREAVES_OFFSET = 0.0023, 17.8
DIURNAL_RANGE = 8.0
RADIATION_TO_MM = 0.408


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def growing_degree_days(t2m: Column | str = "T2M", base: float = GDD_BASE_TEMP,
                        finite_only: bool = False) -> Column:
    """``max(T2M - base, 0)`` with no upper cap; null stays null.

    ``finite_only`` also gives null for NaN and infinite temperatures.
    """
    t = _c(t2m)
    keep = is_finite(t) if finite_only else t.isNotNull()
    return F.when(keep, F.greatest(t - F.lit(base), F.lit(0.0)))


def vapor_pressure_deficit(t2m: Column | str = "T2M", rh2m: Column | str = "RH2M") -> Column:
    """Vapour pressure deficit in kPa from mean temperature and humidity.

    ``es = 0.6108 * exp(17.27 T / (T + 237.3))`` and ``VPD = max(es - es * RH / 100, 0)``.
    Null when an input is null, NaN or infinite, or when ``T = -237.3``.
    """
    t, rh = _c(t2m), _c(rh2m)
    ok = is_finite(t) & is_finite(rh) & (t != F.lit(-TETENS_C))
    es = F.lit(TETENS_A) * F.exp(F.try_divide(F.lit(TETENS_B) * t, t + F.lit(TETENS_C)))
    ea = es * (rh / F.lit(100.0))
    return F.when(ok, F.greatest(es - ea, F.lit(0.0)))


def reference_et0(t2m: Column | str = "T2M", radiation: Column | str = "ALLSKY_SFC_SW_DWN",
                  diurnal_range: float | Column = DIURNAL_RANGE) -> Column:
    """Approximate reference evapotranspiration in mm/day.

    ``0.0023 * (T + 17.8) * sqrt(range) * (0.408 * radiation)``, with surface
    radiation and a fixed diurnal range standing in for extraterrestrial
    radiation and the observed range; not clipped, so it is negative below
    -17.8 degrees C.  ``diurnal_range`` may be a column of observed ranges.
    """
    t, r = _c(t2m), _c(radiation)
    if isinstance(diurnal_range, Column):
        root = F.sqrt(diurnal_range)
        ok = is_finite(t) & is_finite(r) & is_finite(diurnal_range)
    else:
        root = F.lit(math.sqrt(diurnal_range))
        ok = is_finite(t) & is_finite(r)
    ra = r * F.lit(RADIATION_TO_MM)
    return F.when(ok, F.lit(HARGREAVES_COEF) * (t + F.lit(HARGREAVES_OFFSET)) * root * ra)

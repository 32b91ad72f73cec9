"""Agronomy formulas as column expressions.

Reference evapotranspiration follows the Hargreaves equation with
extraterrestrial radiation from latitude and day of year (FAO Irrigation and
Drainage Paper 56, Allen et al. 1998, equations 21-25 and 52). The vegetation
index is the normalised difference of near-infrared and red reflectance
(Rouse et al., 1974).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SOLAR_CONSTANT = 0.0820  # MJ m-2 min-1
MJ_TO_MM = 0.408  # mm of water evaporated per MJ m-2
HARGREAVES_COEFFICIENT = 0.0023
HARGREAVES_OFFSET = 17.8

# Upper bounds of the vegetation classes, in order; above the last is healthy vegetation.
NDVI_CLASSES = (
    (0.2, "Bare Soil"),
    (0.4, "Sparse Vegetation"),
    (0.6, "Moderate Vegetation"),
)
NDVI_TOP_CLASS = "Healthy Vegetation"


def extraterrestrial_radiation(latitude_deg: Column, day_of_year: Column) -> Column:
    """Daily extraterrestrial radiation Ra in MJ m-2 day-1."""
    phi = F.radians(latitude_deg)
    angle = F.lit(2 * math.pi) * day_of_year / F.lit(365.0)
    dr = F.lit(1.0) + F.lit(0.033) * F.cos(angle)
    delta = F.lit(0.409) * F.sin(angle - F.lit(1.39))
    arg = -F.tan(phi) * F.tan(delta)
    omega = F.acos(F.least(F.greatest(arg, F.lit(-1.0)), F.lit(1.0)))
    return (F.lit(1440.0 / math.pi) * F.lit(SOLAR_CONSTANT) * dr
            * (omega * F.sin(phi) * F.sin(delta) + F.cos(phi) * F.cos(delta) * F.sin(omega)))


def hargreaves_et0(tmin: Column, tmax: Column, ra: Column) -> Column:
    """Reference evapotranspiration in mm/day from daily temperature extremes and Ra."""
    tmean = (tmax + tmin) / F.lit(2.0)
    return (F.lit(HARGREAVES_COEFFICIENT) * (tmean + F.lit(HARGREAVES_OFFSET))
            * F.sqrt(tmax - tmin) * F.lit(MJ_TO_MM) * ra)


def vapour_pressure(temperature: Column) -> Column:
    """Saturation vapour pressure in kPa at a temperature in °C (FAO 56, equation 11)."""
    return F.lit(0.6108) * F.exp(F.lit(17.27) * temperature / (temperature + F.lit(237.3)))


def penman_monteith_et0(tmin: Column, tmax: Column, dew_point: Column, wind_speed: Column, net_radiation: Column,
                        pressure: Column) -> Column:
    """Reference evapotranspiration in mm/day by the FAO Penman-Monteith equation (FAO 56, equation 6).

    Temperatures in °C, wind at 2 m in m/s, net radiation in MJ m-2 day-1, air
    pressure in kPa; soil heat flux is negligible over a day. Null if any input is.
    """
    mean = (tmin + tmax) / F.lit(2.0)
    deficit = (vapour_pressure(tmin) + vapour_pressure(tmax)) / F.lit(2.0) - vapour_pressure(dew_point)
    slope = F.lit(4098.0) * vapour_pressure(mean) / F.pow(mean + F.lit(237.3), F.lit(2.0))
    psychrometric = F.lit(0.000665) * pressure
    energy = F.lit(MJ_TO_MM) * slope * net_radiation
    wind = psychrometric * F.lit(900.0) / (mean + F.lit(273.0)) * wind_speed * deficit
    return (energy + wind) / (slope + psychrometric * (F.lit(1.0) + F.lit(0.34) * wind_speed))


def pixel_ndvi(red: Column, nir: Column) -> Column:
    """(nir - red) / (nir + red) for a valid pixel, else null."""
    return F.when(valid_pixel(red, nir), (nir - red) / (nir + red))


def valid_pixel(red: Column, nir: Column) -> Column:
    return red.isNotNull() & nir.isNotNull() & ((red + nir) != 0)


def ndvi_class(ndvi: Column) -> Column:
    """Vegetation class of a mean NDVI (null stays null)."""
    expr = None
    for bound, label in NDVI_CLASSES:
        expr = F.when(ndvi < bound, label) if expr is None else expr.when(ndvi < bound, label)
    return expr.when(ndvi.isNotNull(), NDVI_TOP_CLASS)


def normalise_crop(crop: Column) -> Column:
    """Crop names compare trimmed and lower-cased."""
    return F.lower(F.trim(crop))

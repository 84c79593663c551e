"""Radar backscatter formulas: decibel conversion, local incidence angle and terrain corrections.

All angles are in degrees.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, cos, lit, log10, radians, sin, tan, try_divide

REFERENCE_ANGLE = 35.0


def to_linear(decibels: Column) -> Column:
    """Convert backscatter from decibels to linear power."""
    return F.pow(10.0, decibels / 10)


def to_decibels(power: Column) -> Column:
    """Convert linear power to decibels, returning null for non-positive values."""
    return 10 * log10(power)


def local_incidence_cosine(
    incidence_angle: Column, look_direction: Column, slope: Column, aspect: Column
) -> Column:
    """Compute the cosine of the local incidence angle from the terrain slope in range and azimuth."""
    tan_slope = tan(radians(slope))
    relative_aspect = radians(look_direction - aspect)
    range_slope = atan(tan_slope * cos(relative_aspect))
    azimuth_slope = atan(tan_slope * sin(relative_aspect))
    return cos(azimuth_slope) * cos(radians(incidence_angle) - range_slope)


def angle_normalisation(
    incidence_cosine: Column, reference_angle: float = REFERENCE_ANGLE
) -> Column:
    """Return the cosine-squared factor that normalises backscatter to ``reference_angle``."""
    return try_divide(
        lit(math.cos(math.radians(reference_angle)) ** 2),
        incidence_cosine * incidence_cosine,
    )


def is_layover(incidence_angle: Column, slope: Column, aspect: Column) -> Column:
    """Flag layover using the legacy rule, which compares aspect with the incidence angle, not the look direction."""
    return (F.abs(aspect - incidence_angle) < 90) & (slope >= incidence_angle)


def is_shadow(incidence_angle: Column, slope: Column) -> Column:
    """Flag radar shadow using the legacy rule, which treats any slope up to the incidence angle as shadow."""
    return slope <= incidence_angle

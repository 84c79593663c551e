"""Column expressions for cloud masking and spectral indices of optical pixels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from vadose.functions.values import finite_or_null
from vadose.schemas import OPTICAL_BANDS

# Bitmask for the opaque cloud and cirrus flags in the qa60 band.
CLOUD_BITS = (1 << 10) | (1 << 11)
# Band pairs (a, b) for indices of the form (a - b) / (a + b): vegetation, open water and burn ratio.
NORMALIZED_DIFFERENCES = {
    "NDVI": ("b8", "b4"),
    "NDWI": ("b3", "b8"),
    "NBR": ("b8", "b12"),
}
# Band pairs (a, b) for indices of the form a / b: moisture stress.
RATIOS = {"MSI": ("b11", "b8")}

INDICES = (*NORMALIZED_DIFFERENCES, *RATIOS)
OPTICAL_VARIABLES = (*(band.upper() for band in OPTICAL_BANDS), *INDICES)


def is_clear() -> Column:
    """Check whether the pixel is free of cloud and cirrus. A null ``qa60`` returns false."""
    return col("qa60").bitwiseAND(CLOUD_BITS).eqNullSafe(0)


def normalized_difference(a: Column, b: Column) -> Column:
    """Compute (a - b) / (a + b). Return null if either input is negative or both are 0, keeping results in [-1, 1]."""
    return when((a >= 0) & (b >= 0), try_divide(a - b, a + b))


def input_bands(name: str) -> tuple[str, ...]:
    """Return the bands required to compute one of ``OPTICAL_VARIABLES``."""
    return (NORMALIZED_DIFFERENCES | RATIOS).get(name, (name.lower(),))


def optical_variable(name: str) -> Column:
    """Return an unscaled band or index from ``OPTICAL_VARIABLES``, or null for cloudy pixels or missing inputs."""
    bands = [finite_or_null(band) for band in input_bands(name)]
    if name in NORMALIZED_DIFFERENCES:
        value = normalized_difference(*bands)
    else:
        value = try_divide(*bands) if name in RATIOS else bands[0]
    return when(is_clear(), value)

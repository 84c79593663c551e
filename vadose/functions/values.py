"""Column expressions for missing values, range validation, and parsing numbers and dates."""

import datetime
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, regexp_replace, when

# Valid range (inclusive) of volumetric soil moisture in m³/m³.
MOISTURE_RANGE = (0.0, 1.0)
# Sentinel values that providers use for missing readings.
FILL_VALUES = (-9999.0, -999.0)
# Absolute tolerance for rounding error in floating-point comparisons.
TOLERANCE = 1e-9

DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
SPACE = r"\p{IsWhite_Space}"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing expressions through unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, propagating nulls. NaN returns false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    value = as_column(value)
    return when(is_finite(value), value)


def is_measured(value: Column | str) -> Column:
    """Check whether a reading is finite and not a fill value."""
    return is_finite(value) & ~as_column(value).isin(*FILL_VALUES)


def mask_out_of_range(
    value: Column | str, bounds: tuple[float, float] | None = MOISTURE_RANGE
) -> Column:
    """Replace values outside ``bounds`` with null. Pass ``None`` to disable masking."""
    value = as_column(value)
    return value if bounds is None else when(value.between(*bounds), value)


def parse_decimal(text: Column) -> Column:
    """Parse an optionally padded decimal, or return null. A plain cast would also accept ``1d`` and ``NaN``."""
    return when(text.rlike(rf"^\s*+{DECIMAL}\s*+\z"), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def utc_time(timestamp: datetime.date | str | None = None) -> Column:
    """Convert a UTC date or time (default: now) to a timestamp literal independent of the session time zone."""
    return lit(
        str(timestamp or datetime.datetime.now(datetime.UTC).replace(tzinfo=None))
    ).cast("timestamp_ntz")


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` would leave tabs and carriage returns."""
    return regexp_replace(text, rf"^{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def explode_literals(names: Iterable[str]) -> Column:
    """Explode a literal array of names, repeating each input row once per name."""
    return explode(lit(list(names)))


def select_by_name(key_col: str, choices: Mapping[str, Column]) -> Column:
    """Select the expression in ``choices`` whose key matches the row's ``key_col`` value."""
    return coalesce(
        *(when(col(key_col) == key, value) for key, value in choices.items())
    )

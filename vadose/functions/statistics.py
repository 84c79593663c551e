"""Named statistics and other aggregate expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    covar_pop,
    get,
    median,
    min_by,
    shiftright,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from vadose.functions.values import as_column

_AGGREGATES = {
    "mean": avg,
    "median": median,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "std": stddev_pop,
}

STATISTICS = tuple(_AGGREGATES)
# Statistics that are each exported as a separate daily table.
TABLE_STATISTICS = ("mean", "max", "min", "std", "median")
# A series with a range below this threshold is treated as constant, so no linear fit is computed.
CONSTANT_TOLERANCE = 1e-9


def check_names(
    names: Iterable[str], allowed: Sequence[str], kind: str
) -> tuple[str, ...]:
    """Deduplicate names, preserving order. Raise ``ValueError`` if none are given or any is unknown."""
    names = tuple(dict.fromkeys([names] if isinstance(names, str) else names))
    unknown = [name for name in names if name not in allowed]
    if unknown or not names:
        message = f"Unknown {kind} {unknown[0]!r}" if unknown else f"No {kind} given"
        raise ValueError(f"{message}; choose from {', '.join(allowed)}.")
    return names


def check_statistics(names: Iterable[str]) -> tuple[str, ...]:
    """Validate and deduplicate statistic names."""
    return check_names(names, STATISTICS, "statistic")


def statistic(
    name: str, value: Column | str, *, sample: bool = False, is_bounded: bool = False
) -> Column:
    """Return the named aggregate. ``std`` is the population standard deviation unless ``sample`` is set.

    Set ``is_bounded`` for groups of bounded size to compute the median with ``collect_list``, which is several
    times faster.
    """
    if is_bounded and name == "median":
        return median_of_sorted(sort_array(collect_list(value)))
    return stddev_samp(value) if sample and name == "std" else _AGGREGATES[name](value)


def median_of_sorted(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower, upper = (
        get(sorted_values, shiftright(size(sorted_values) - offset, 1))
        for offset in (1, 0)
    )
    return lower / 2 + upper / 2


def first_non_null(value: Column | str, order: Column | str) -> Column:
    """Return the first non-null value when sorted by ``order``."""
    value = as_column(value)
    return min_by(value, when(value.isNotNull(), as_column(order)))


def linear_fit(y: Column | str, x: Column | str) -> Column:
    """Return the least-squares fit of y on x as (slope, intercept, correlation), or null if either is constant."""
    has_variance = (F.max(x) - F.min(x) >= CONSTANT_TOLERANCE) & (
        F.max(y) - F.min(y) >= CONSTANT_TOLERANCE
    )
    covariance = covar_pop(y, x)
    variance = var_pop(x)
    slope = try_divide(covariance, variance)
    fit = struct(
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        try_divide(covariance, sqrt(variance * var_pop(y))).alias("correlation"),
    )
    return when(has_variance, fit)


def value_range(value: Column | str, prefix: str) -> list[Column]:
    """Return min and max aggregates aliased as ``<prefix>_min`` and ``<prefix>_max``."""
    return [F.min(value).alias(f"{prefix}_min"), F.max(value).alias(f"{prefix}_max")]

"""Estimate root-zone soil moisture and profile water storage from daily sensor means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    lag,
    lead,
    lit,
    unix_date,
)

from vadose.functions.values import finite_or_null
from vadose.schemas import SITE, STATION

# After this many characteristic times a day's weight is below 1e-21, which is negligible in double precision.
_MEMORY = 50


def soil_water_index(surface: DataFrame, characteristic_days: float = 20) -> DataFrame:
    """Compute ``swi``, each site's running mean of ``soil_moisture`` weighted by exp(-age / ``characteristic_days``).

    This is the exponential filter of Wagner et al. (1999), computed as a ratio of two running sums with weights
    relative to the start of a block of days. Blocks prevent the weights from overflowing, and each day is replicated
    into the next block so the filter doesn't reset at block boundaries.
    """
    if characteristic_days <= 0:
        raise ValueError("The characteristic time must be positive.")
    scaled_time = unix_date("date") / characteristic_days
    source_block = floor(scaled_time / _MEMORY)
    weight = exp(scaled_time - col("block") * _MEMORY)
    window = Window.partitionBy(*SITE, "block").orderBy("date")
    return (
        surface.withColumn("block", explode(array(source_block, source_block + 1)))
        .withColumn(
            "swi",
            F.sum(weight * col("soil_moisture")).over(window)
            / F.sum(weight).over(window),
        )
        .where(col("block") == source_block)
        .select(*SITE, "date", col("soil_moisture").alias("surface_moisture"), "swi")
    )


def profile_storage(
    sensors: DataFrame, valid_days: DataFrame, profile_mm: int = 1000
) -> DataFrame:
    """Compute ``storage_mm``, the water stored in the top ``profile_mm`` of soil, per station and date.

    Each depth with a value on that date represents the layer extending halfway to the depths above and below it.
    """
    top = finite_or_null("depth_from")
    bottom = finite_or_null("depth_to")
    depth = col("depth_mm")
    midpoint_mm = F.round(500 * (top + bottom))
    in_profile = sensors.where((top >= 0) & (bottom >= 0) & (midpoint_mm <= profile_mm))
    window = Window.partitionBy(*STATION, "date").orderBy(depth)
    layer_top = coalesce((lag(depth).over(window) + depth) / 2, lit(0))
    layer_bottom = coalesce((lead(depth).over(window) + depth) / 2, lit(profile_mm))
    return (
        valid_days.join(
            in_profile.select(
                "sensor_key", *STATION, midpoint_mm.cast("long").alias("depth_mm")
            ),
            "sensor_key",
        )
        .groupBy(*STATION, "date", depth)
        .agg(avg("sm_mean").alias("moisture"))
        .withColumn("water", col("moisture") * (layer_bottom - layer_top))
        .groupBy(*STATION, "date")
        .agg(
            count("*").alias("depth_count"),
            F.max(depth).alias("deepest_mm"),
            F.sum("water").alias("storage_mm"),
        )
    )

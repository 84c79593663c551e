"""Match ground measurements with satellite observations at the same site."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from vadose.functions.geometry import has_position
from vadose.functions.statistics import linear_fit
from vadose.operators.daily import valid_daily_means
from vadose.operators.radar import POLARISATIONS
from vadose.operators.sensors import filter_surface_sensors, readings_for_sensors
from vadose.operators.sites import site_daily_means
from vadose.schemas import SITE


def surface_moisture(sensors: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute ``soil_moisture`` per site and date by averaging the valid daily means of the site's surface sensors."""
    surface_sensors = filter_surface_sensors(sensors.where(has_position()))
    valid_days = valid_daily_means(readings_for_sensors(surface_sensors, observations))
    return site_daily_means(valid_days.join(surface_sensors, "sensor_key")).drop(
        "sensor_count"
    )


def with_same_day_samples(
    site_days: DataFrame, samples: DataFrame, variables: Iterable[str]
) -> DataFrame:
    """Left-join samples on site and date, adding one column per variable with its name in lower case."""
    pivoted_samples = samples.groupBy(*SITE, "date").agg(
        *(
            F.max(when(col("variable") == name, col("value"))).alias(name.lower())
            for name in variables
        )
    )
    return site_days.join(pivoted_samples, [*SITE, "date"], "left")


def backscatter_correlations(matchups: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Correlate backscatter with ``soil_moisture`` per site and polarisation, giving sensitivity in dB per m^3/m^3."""
    polarisations = [col(name.lower()).alias(name) for name in POLARISATIONS]
    return (
        matchups.unpivot(
            [*SITE, "soil_moisture"], polarisations, "variable", "decibels"
        )
        .where(col("decibels").isNotNull())
        .groupBy(*SITE, "variable")
        .agg(
            count("*").alias("pair_count"),
            linear_fit("decibels", "soil_moisture").alias("fit"),
        )
        .where(col("pair_count") >= min_pairs)
        .select(
            *SITE,
            "variable",
            "pair_count",
            "fit.correlation",
            col("fit.slope").alias("sensitivity")
        )
    )

"""Reports on the size and quality of the loaded data."""

from pyspark.sql import DataFrame, SparkSession

from vadose.operators import holdings, quality
from vadose.operators.sensors import soil_moisture
from vadose.sources.tables import Tables


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each network's invalid day count, coverage and value range before and after masking."""
    tables = Tables(spark, folder)
    return quality.quality_report(soil_moisture(tables.sensors), tables.observations)


def network_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each network's station count, bounding box and ranges of elevation, depth and mean soil moisture."""
    tables = Tables(spark, folder)
    return quality.network_summary(soil_moisture(tables.sensors), tables.observations)


def statistic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of the per-sensor moisture mean and standard deviation for each network."""
    tables = Tables(spark, folder)
    return quality.level_box_plots(soil_moisture(tables.sensors), tables.observations)


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, sensor and distinct timestamp counts and the time range per network and variable."""
    return holdings.overview(Tables(spark, folder).observations)


def approx_dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of sensors, sensor-days and readings, for data too large to count exactly."""
    return holdings.estimated_overview(Tables(spark, folder).observations)


def approx_moisture_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate soil-moisture quantiles per network and month from all raw readings."""
    return holdings.estimated_quantiles(
        soil_moisture(Tables(spark, folder).observations)
    )


def quality_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each quality code per network, variable and month."""
    return holdings.flag_summary(Tables(spark, folder).observations)


def networks_without_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network and variable pairs that have no data to extract, with the reason."""
    tables = Tables(spark, folder)
    return holdings.networks_without_data(tables.sensors, tables.observations)

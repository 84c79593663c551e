"""Queries over the loaded sensors and readings: daily series, site series and derived metrics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vadose.functions.statistics import STATISTICS
from vadose.jobs.cleaning import run_quality_control, write_filled_series
from vadose.models.regimes import cluster_regimes
from vadose.operators import (
    calendars,
    calibration,
    climatology,
    clipping,
    daily,
    faults,
    neighbours,
    proximity,
    sensors,
    series,
    sites,
    soil_water,
)
from vadose.operators.matchups import surface_moisture
from vadose.operators.quality import sensor_levels
from vadose.operators.sensors import readings_for_sensors, soil_moisture
from vadose.schemas import NETWORK
from vadose.sources.tables import Tables
from vadose.storage import new_work_folder


def _read_moisture_readings(spark: SparkSession, folder: str) -> DataFrame:
    return soil_moisture(Tables(spark, folder).observations)


def _read_moisture_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return soil_moisture(Tables(spark, folder).sensors)


def _compute_valid_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    return daily.valid_daily_means(
        readings_for_sensors(
            _read_moisture_sensors(spark, folder), Tables(spark, folder).observations
        )
    )


def static_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each soil-moisture sensor's ID within its network and the daily tables' leading attribute columns."""
    return sensors.static_attributes(_read_moisture_sensors(spark, folder))


def select_series(
    spark: SparkSession,
    folder: str,
    network: str = "OROVANE",
    variable: str = "soil moisture",
    station: str | None = None,
) -> DataFrame:
    """Return the readings for one network and variable in time order, excluding missing values."""
    tables = Tables(spark, folder)
    return sensors.select_series(
        tables.sensors, tables.observations, network, variable, station
    )


def daily_statistics(
    spark: SparkSession, folder: str, statistics: Iterable[str] = STATISTICS
) -> DataFrame:
    """Compute daily soil-moisture statistics per sensor, masking out-of-range results."""
    return daily.daily_statistics(_read_moisture_readings(spark, folder), statistics)


def daily_percentiles(
    spark: SparkSession, folder: str, percentiles: Sequence[float] = (10, 25, 75, 90)
) -> DataFrame:
    """Compute exact daily soil-moisture percentiles per sensor."""
    return daily.daily_percentiles(_read_moisture_readings(spark, folder), percentiles)


def flag_screened_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily means before and after filtering readings by range and quality flag."""
    return daily.screened_daily_means(_read_moisture_readings(spark, folder))


def station_multi_variable_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's daily soil moisture, soil and air temperature and precipitation in wide format."""
    tables = Tables(spark, folder)
    return daily.station_daily_values(tables.sensors, tables.observations)


def daily_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per soil-moisture sensor and day in its network's calendar, with reasons for missing values."""
    return calendars.daily_calendar(
        _read_moisture_sensors(spark, folder), Tables(spark, folder).observations
    )


def daily_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily sums per sensor over each network's shared calendar. Empty sums are 0, as in array libraries."""
    return calendars.daily_sums(
        _read_moisture_sensors(spark, folder),
        Tables(spark, folder).observations,
        empty_sum_zero=True,
    )


def pivot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the valid daily means to one row per sensor and one column per day in their date range."""
    return series.pivot_calendar(
        daily.valid_daily_means(_read_moisture_readings(spark, folder)),
        ["sensor_key"],
        "sm_mean",
    )


def sensor_data_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive days on which a soil-moisture sensor has no valid mean."""
    return calendars.data_gaps(
        _read_moisture_sensors(spark, folder), Tables(spark, folder).observations
    )


def site_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the station list: one row per location with the first non-missing value of each attribute."""
    return sites.site_attributes(_read_moisture_sensors(spark, folder))


def site_daily_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the five daily soil-moisture statistics by location, applying five aggregations to each."""
    return sites.site_daily_statistics(
        _read_moisture_sensors(spark, folder), Tables(spark, folder).observations
    )


def nearest_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Find each site's three nearest neighbours within 50 km, for cross-checks and gap filling."""
    return neighbours.nearest_sites(
        sites.distinct_sites(_read_moisture_sensors(spark, folder))
    )


def site_proximity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group sensors across networks into study areas: connected components with edges of at most 5 km."""
    return proximity.proximity_groups(Tables(spark, folder).sensors)


def weekly_monthly_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly and monthly soil-moisture statistics and coverage per sensor."""
    return climatology.period_statistics(
        daily.valid_daily_means(_read_moisture_readings(spark, folder))
    )


def rolling_moisture_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's daily moisture anomaly relative to the preceding 30 days."""
    return climatology.rolling_anomalies(
        daily.valid_daily_means(_read_moisture_readings(spark, folder))
    )


def moisture_by_land_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly soil moisture by climate class, land cover and soil layer."""
    return climatology.moisture_by_land_cover(
        _read_moisture_sensors(spark, folder), _compute_valid_daily_means(spark, folder)
    )


def sigma_clipped_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moisture statistics per sensor after removing all outliers beyond three standard deviations."""
    return clipping.sigma_clipped_statistics(_read_moisture_readings(spark, folder))


def sensor_pair_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear regressions between a station's soil-moisture sensors, for drift detection and gap filling."""
    return calibration.sensor_pair_fits(
        _read_moisture_sensors(spark, folder), _compute_valid_daily_means(spark, folder)
    )


def depth_neighbour_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear regressions between soil-moisture sensors at adjacent depths. Scales to stations of any size."""
    return calibration.depth_neighbour_fits(
        _read_moisture_sensors(spark, folder), _compute_valid_daily_means(spark, folder)
    )


def neighbour_gap_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return daily soil moisture, filling gaps from adjacent depths or interpolating short gaps."""
    tables = Tables(spark, folder)
    return write_filled_series(
        tables.sensors,
        tables.observations,
        f"{new_work_folder(spark, 'filled')}/daily.parquet",
    )


def reading_quality_control_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid soil-moisture readings, quarantine the rest, and return all with their quality control result."""
    tables = Tables(spark, folder)
    return run_quality_control(
        tables.sensors, tables.observations, new_work_folder(spark, "checked")
    ).drop(*NETWORK)


def stuck_sensor_runs(
    spark: SparkSession, folder: str, fewest_days: int = 3
) -> DataFrame:
    """Find runs of days on which a soil-moisture sensor reports a constant in-range value."""
    return faults.find_stuck_runs(_read_moisture_readings(spark, folder), fewest_days)


def wetting_without_rain(
    spark: SparkSession, folder: str, least_rise: float = 0.05
) -> DataFrame:
    """Detect sharp rises in surface soil moisture on days without rain, which suggest irrigation or a sensor fault."""
    tables = Tables(spark, folder)
    return faults.wetting_without_rain(tables.sensors, tables.observations, least_rise)


def soil_water_index(
    spark: SparkSession, folder: str, characteristic_days: float = 20
) -> DataFrame:
    """Estimate each site's root-zone moisture by applying an exponential filter to its surface series."""
    surface = surface_moisture(
        _read_moisture_sensors(spark, folder), Tables(spark, folder).observations
    )
    return soil_water.soil_water_index(surface, characteristic_days)


def profile_water_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute water storage (mm) in the top metre of soil per station and day."""
    return soil_water.profile_storage(
        _read_moisture_sensors(spark, folder), _compute_valid_daily_means(spark, folder)
    )


def sensor_regime_clusters(
    spark: SparkSession, folder: str, fewest_days: int = 10
) -> DataFrame:
    """Cluster sensors with at least ``fewest_days`` valid days into five moisture regimes, ordered dry to wet."""
    return cluster_regimes(
        sensor_levels(_read_moisture_readings(spark, folder)).where(
            col("valid_days") >= fewest_days
        )
    )

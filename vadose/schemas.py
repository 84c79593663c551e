"""Input table schemas and their key columns.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. Coordinates are degrees in EPSG:4326.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

NETWORK = ("continent", "network")
STATION = (*NETWORK, "station")
SITE = (*NETWORK, "latitude", "longitude")
# The highest-cardinality column comes first, so Spark can resolve most sort comparisons on that key alone.
SITE_SORT_KEYS = SITE[::-1]
PIXEL = ("scene_id", "px", "py")
GRID_CELL = ("grid_id", "px", "py")
BOX = ("min_lon", "min_lat", "max_lon", "max_lat")

SOIL_MOISTURE = "soil_moisture"
PRECIPITATION = "precipitation"
GROUND_VARIABLES = (SOIL_MOISTURE, "soil_temperature", "air_temperature", PRECIPITATION)

PLACEMENT = ("elevation", "depth_from", "depth_to")
SOIL_TEXTURE = ("clay_fraction", "sand_fraction", "silt_fraction", "organic_carbon")
SOIL_PROPERTIES = (*SOIL_TEXTURE, "saturation")
LAND_CLASSES = (
    "climate_kg",
    "climate_insitu",
    "lc_2000",
    "lc_2005",
    "lc_2010",
    "lc_insitu",
)
# The leading columns of every daily table, in output order.
STATIC_ATTRIBUTES = (
    "sensor_id",
    "network",
    "station",
    "sensor_name",
    "latitude",
    "longitude",
    *PLACEMENT,
    *SOIL_TEXTURE,
)
OPTICAL_BANDS = ("b2", "b3", "b4", "b5", "b6", "b7", "b8", "b11", "b12")
UNKNOWN = "Unknown"

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLES = {
    "observations": _build_schema(
        sensor_key=_LONG,
        continent=_TEXT,
        network=_TEXT,
        variable=_TEXT,
        ts=_TIME,
        value=_DOUBLE,
        quality_flag=_TEXT,
        provider_flag=_TEXT,
        delivered_at=_TIME,
    ),
    "sensors": _build_schema(
        sensor_key=_LONG,
        continent=_TEXT,
        network=_TEXT,
        station=_TEXT,
        variable=_TEXT,
        instrument=_TEXT,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        **dict.fromkeys((*PLACEMENT, *SOIL_PROPERTIES), _DOUBLE),
        **dict.fromkeys(LAND_CLASSES, _TEXT),
        timerange_from=_TIME,
        timerange_to=_TIME,
    ),
    "archives": _build_schema(path=_TEXT, modified_at=_TIME, content=BinaryType()),
    "members": _build_schema(
        member_id=_LONG,
        archive=_TEXT,
        continent=_TEXT,
        file_path=_TEXT,
        lines=ArrayType(_TEXT),
        error=_TEXT,
    ),
    "csv_files": _build_schema(path=_TEXT, content=_TEXT),
    "run_log": _build_schema(
        run_id=_LONG,
        logged_at=_TIME,
        archive=_TEXT,
        continent=_TEXT,
        network=_TEXT,
        statistic=_TEXT,
        status=_TEXT,
        message=_TEXT,
    ),
    "grids": _build_schema(
        grid_id=_LONG, west=_DOUBLE, north=_DOUBLE, cell_deg=_DOUBLE
    ),
    "scenes": _build_schema(
        scene_id=_LONG,
        collection=_TEXT,
        grid_id=_LONG,
        acquired_at=_TIME,
        **dict.fromkeys(BOX, _DOUBLE),
        cloud_pct=_DOUBLE,
        instrument_mode=_TEXT,
        orbit_pass=_TEXT,
        resolution_m=_INT,
        polarisations=ArrayType(_TEXT),
    ),
    "optical_pixels": _build_schema(
        scene_id=_LONG,
        px=_LONG,
        py=_LONG,
        qa60=_INT,
        **dict.fromkeys(OPTICAL_BANDS, _DOUBLE),
    ),
    "radar_pixels": _build_schema(
        scene_id=_LONG, px=_LONG, py=_LONG, vv=_DOUBLE, vh=_DOUBLE, angle=_DOUBLE
    ),
    "dem": _build_schema(grid_id=_LONG, px=_LONG, py=_LONG, elevation=_DOUBLE),
    "daily_history": _build_schema(sensor_key=_LONG, date=DateType(), sm_mean=_DOUBLE),
}

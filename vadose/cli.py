"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vadose.functions.backscatter import REFERENCE_ANGLE
from vadose.functions.statistics import STATISTICS, TABLE_STATISTICS
from vadose.jobs import features, layers
from vadose.jobs.catalog import run_catalog
from vadose.jobs.daily_tables import export_long_daily_tables
from vadose.jobs.extraction import COMPLETION_SOURCES, run_extraction
from vadose.jobs.ingest import ReadingStore
from vadose.jobs.input_tables import build_input_tables
from vadose.jobs.monitoring import (
    write_drought_classes,
    write_homogenised_history,
    write_moisture_maps,
)
from vadose.jobs.onboarding import OnboardingStore
from vadose.jobs.rollup import run_site_rollup
from vadose.jobs.site_means import SiteMeans, run_site_means
from vadose.operators.catalog import CASCADE, METHODS
from vadose.operators.scenes import STUDY_PERIOD, Period
from vadose.operators.sensors import soil_moisture
from vadose.plans import (
    catalog,
    downloads,
    exchange,
    ground,
    monitoring,
    reports,
    satellite,
    updates,
)
from vadose.session import build_session
from vadose.sinks.formats import FORMATS
from vadose.sources.archives import archives_in_folder
from vadose.sources.tables import Tables
from vadose.streaming.archives import read_archive_stream, ingest_archives

_DATA_ROOT_HELP = "folder with one subfolder of zip archives per continent"
_TABLES_HELP = "folder of input tables"


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in ``vadose.plans``, keyed by name."""
    return {
        name: function
        for module in (
            catalog,
            downloads,
            exchange,
            ground,
            monitoring,
            reports,
            satellite,
            updates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert zip archives to wide daily tables per continent, statistic and network."""
    run_extraction(
        spark,
        options.data_root,
        options.format,
        options.overwrite,
        options.statistics,
        options.finished_by,
    )


def _roll_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Aggregate the daily CSV tables into one time series per location."""
    run_site_rollup(spark, options.data_root, options.overwrite)


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract optical, radar and terrain variables at the rolled-up sites."""
    period = Period(options.start, options.end)
    if options.site_means:
        sites = SiteMeans(spark, options.site_means).station_list()
    else:
        sites = features.read_station_lists(spark, options.data_root)
    if sites.isEmpty():
        raise ValueError("There is no station list; run roll-up or site-means first.")
    imagery = Tables(spark, options.imagery)
    features.extract_features(
        sites,
        imagery,
        options.data_root,
        options.variables,
        period,
        options.reference_angle,
        options.overwrite,
    )


def _site_means(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new zip archives into the stored daily, site and station tables."""
    run_site_means(spark, options.data_root, options.output, options.overwrite)


def _catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a geolocated sensor catalog from files in mixed layouts."""
    run_catalog(spark, options.input, options.output, options.method, options.overwrite)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest readings from all archives that haven't been loaded yet."""
    store = ReadingStore(spark, options.output)
    if options.watch:
        ingest_archives(
            read_archive_stream(spark, options.data_root), store, options.watch
        ).awaitTermination()
    else:
        store.load(archives_in_folder(spark, options.data_root))


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert zip archives to the sensors and observations tables used by queries and layers."""
    build_input_tables(archives_in_folder(spark, options.data_root), options.output)


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a point layer with each sensor's statistics and coverage."""
    tables = Tables(spark, options.tables)
    layers.write_sensor_profiles(
        tables.sensors,
        tables.observations,
        options.output,
        options.format,
        options.overwrite,
    )


def _daily_points(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a point layer with every sensor-day's unmasked statistics and attributes."""
    tables = Tables(spark, options.tables)
    layers.write_daily_points(
        tables.sensors,
        tables.observations,
        options.output,
        options.format,
        options.overwrite,
    )


def _long_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the unmasked daily means as a long-format CSV table."""
    tables = Tables(spark, options.tables)
    layers.write_long_csv(tables.sensors, tables.observations, options.output)


def _long_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write long-format daily tables, partitioned by statistic, continent and network."""
    readings = soil_moisture(Tables(spark, options.tables).observations)
    stats_to_overwrite = options.statistics
    export_long_daily_tables(
        readings,
        options.output,
        options.statistics,
        options.format,
        stats_to_overwrite if options.overwrite else (),
    )


def _onboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new downloads into a single sensor registry and readings table."""
    store = OnboardingStore(spark, options.output)
    if options.start_from:
        seed_tables = Tables(spark, options.start_from)
        store.start_from(seed_tables.sensors, seed_tables.observations)
    store.onboard(archives_in_folder(spark, options.data_root))


def _homogenise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove level shifts caused by sensor replacement or recalibration from the daily history."""
    tables = Tables(spark, options.tables)
    write_homogenised_history(
        tables.sensors,
        tables.daily_history,
        options.output,
        options.shift,
        options.overwrite,
    )


def _drought(spark: SparkSession, options: argparse.Namespace) -> None:
    """Assign each sensor-day a drought class relative to the same season in previous years."""
    tables = Tables(spark, options.tables)
    history = Tables(spark, options.history or options.tables).daily_history
    write_drought_classes(
        tables.observations, history, options.output, options.window, options.overwrite
    )


def _maps(spark: SparkSession, options: argparse.Namespace) -> None:
    """Interpolate the sites' daily surface moisture onto a global grid."""
    tables = Tables(spark, options.tables)
    grid_args = (options.cell_size, options.reach)
    write_moisture_maps(
        tables.sensors,
        tables.observations,
        options.output,
        *grid_args,
        options.overwrite,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    result = named_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vadose", description="Soil-moisture and satellite time series on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **path_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            command_parser.add_argument(arg_name, help=help_text)
        return command_parser

    extract = add_command("extract", _extract, data_root=_DATA_ROOT_HELP)
    extract.add_argument("--format", default="csv", type=str.lower, choices=FORMATS)
    extract.add_argument(
        "--statistics", nargs="+", default=TABLE_STATISTICS, choices=STATISTICS
    )
    extract.add_argument(
        "--finished-by",
        default="files",
        choices=COMPLETION_SOURCES,
        help="what proves an output finished",
    )

    roll_up = add_command("roll-up", _roll_up, data_root="folder that extract wrote to")

    features_cmd = add_command(
        "features",
        _features,
        data_root="folder that roll-up wrote to",
        imagery="folder of raster tables",
    )
    features_cmd.add_argument(
        "--variables",
        nargs="+",
        default=features.STANDARD_VARIABLES,
        choices=features.ALL_VARIABLES,
    )
    features_cmd.add_argument(
        "--start", type=datetime.date.fromisoformat, default=STUDY_PERIOD.start
    )
    features_cmd.add_argument(
        "--end",
        type=datetime.date.fromisoformat,
        default=STUDY_PERIOD.end,
        help="not included",
    )
    features_cmd.add_argument(
        "--reference-angle", type=float, default=REFERENCE_ANGLE, help="in degrees"
    )
    features_cmd.add_argument(
        "--site-means",
        metavar="FOLDER",
        help="take the stations from this output of site-means",
    )

    site_means = add_command(
        "site-means",
        _site_means,
        data_root=_DATA_ROOT_HELP,
        output="folder for the stored tables",
    )
    catalog_cmd = add_command(
        "catalog",
        _catalog,
        input="folder of archives or a members table",
        output="folder to fill",
    )
    catalog_cmd.add_argument("--method", default=CASCADE, choices=METHODS)
    ingest = add_command(
        "ingest",
        _ingest,
        data_root=_DATA_ROOT_HELP,
        output="folder of the reading store",
    )
    ingest.add_argument(
        "--watch",
        metavar="INTERVAL",
        help='keep looking for archives, say every "1 minute"',
    )
    add_command(
        "tables", _tables, data_root=_DATA_ROOT_HELP, output="new folder for the tables"
    )
    add_command(
        "long-csv",
        _long_csv,
        tables=_TABLES_HELP,
        output="new folder for the CSV files",
    )
    profile = add_command(
        "profile", _profile, tables=_TABLES_HELP, output="folder for the layer"
    )
    daily_points = add_command(
        "daily-points",
        _daily_points,
        tables=_TABLES_HELP,
        output="folder for the layer",
    )
    long_tables = add_command(
        "long-tables",
        _long_tables,
        tables=_TABLES_HELP,
        output="root of the partitioned table",
    )
    long_tables.add_argument(
        "--statistics", nargs="+", default=TABLE_STATISTICS, choices=STATISTICS
    )
    onboard = add_command(
        "onboard",
        _onboard,
        data_root=_DATA_ROOT_HELP,
        output="folder of the register and the readings",
    )
    onboard.add_argument(
        "--start-from",
        metavar="TABLES",
        help="first copy in these sensors and observations",
    )
    homogenise = add_command(
        "homogenise",
        _homogenise,
        tables=_TABLES_HELP,
        output="folder for the history and its level shifts",
    )
    homogenise.add_argument(
        "--shift", type=float, default=0.05, help="the least jump to take out, in m³/m³"
    )
    drought = add_command(
        "drought",
        _drought,
        tables=_TABLES_HELP,
        output="folder for the classes and the report",
    )
    drought.add_argument(
        "--window",
        type=int,
        default=15,
        help="days on either side that count as the same season",
    )
    drought.add_argument(
        "--history",
        metavar="FOLDER",
        help="take the baseline from this output of homogenise",
    )
    maps = add_command("maps", _maps, tables=_TABLES_HELP, output="root of the maps")
    maps.add_argument("--cell-size", type=float, default=0.25, help="in degrees")
    maps.add_argument("--reach", type=float, default=50.0, help="in kilometres")

    for export_parser in (profile, daily_points, long_tables):
        export_parser.add_argument(
            "--format", default="parquet", type=str.lower, choices=FORMATS
        )
    for subparser in (
        extract,
        roll_up,
        features_cmd,
        site_means,
        catalog_cmd,
        profile,
        daily_points,
        long_tables,
        homogenise,
        drought,
        maps,
    ):
        subparser.add_argument(
            "--overwrite", action="store_true", help="replace the outputs that exist"
        )

    query = add_command("query", _query)
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.add_argument("tables", help=_TABLES_HELP)
    query.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("vadose").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"vadose: {error}", file=sys.stderr)
        return 1
    return 0

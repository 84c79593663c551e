"""Roll up wide daily tables (one row per sensor) into wide site tables (one row per location).

The first pass reads only coordinates to number the sites and detect oversized sites and unusable files. The values
are then shuffled once, by site, as whole rows.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    size,
    struct,
    transform,
    when,
)

from vadose.functions.geometry import has_position
from vadose.functions.statistics import first_non_null
from vadose.functions.values import (
    select_by_name,
    explode_literals,
    finite_or_null,
    parse_decimal,
)
from vadose.operators.balancing import large_table, lookup_table, split_hot_keys
from vadose.operators.ledger import SKIPPED, SUCCESS
from vadose.operators.ranking import with_group_position
from vadose.operators.series import packed_series
from vadose.operators.sites import (
    ROLLUP_COLUMNS,
    oversized_sites,
    roll_up_large_groups,
    rolled_up_series,
)
from vadose.sinks.exports import export_wide_tables
from vadose.sinks.files import (
    existing_outputs,
    log_outputs,
    filter_pending_outputs,
    with_exists_flag,
)
from vadose.sinks.formats import get_file_format
from vadose.sources.wide_csv import (
    DAILY_TABLES,
    SITE_TABLES,
    exported_records,
    paths_of,
    records_in_folder,
    records_in_table,
    tables_in_folder,
)
from vadose.storage import (
    materialize,
    qualify_path,
    require_folder,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# Maximum rows per site to aggregate in memory (7 MB for ten years of daily values).
SITE_ROW_LIMIT = 256

_POSITION_COLUMNS = ["longitude", "latitude"]
_SITE_KEYS = [*_POSITION_COLUMNS, "path"]
_TEXT_COLUMNS = ("network", "station", "sensor_name", "geometry")


@dataclass(frozen=True)
class SiteRollup:
    """Result of a roll-up run, with the computed ``site_days`` and the ``path`` of each ``unusable`` daily table."""

    site_days: DataFrame
    unusable: DataFrame
    outputs: DataFrame
    root: str

    def manifest(self) -> DataFrame:
        """List the currently stored site tables with their ``status`` in this run and site, date and value counts."""
        cells = SITE_TABLES.inner_cells()
        table_stats = (
            exported_records(self.outputs, self.root, SITE_TABLES)
            .groupBy(*SITE_TABLES.key_columns())
            .agg(
                count("*").alias("site_count"),
                F.max(size(cells)).cast("long").alias("date_count"),
                F.sum(size(array_remove(cells, ""))).alias("value_count"),
            )
        )
        status = when(col("exists"), SKIPPED).otherwise(SUCCESS).alias("status")
        return self.outputs.select(*DAILY_TABLES.key_columns(), "roll_up", status).join(
            table_stats, SITE_TABLES.keys
        )


def run_site_rollup(
    spark: SparkSession, data_root: str, overwrite: bool = False
) -> SiteRollup:
    """Roll up each daily table under ``data_root`` into five ``<roll-up>/<network>.csv`` tables alongside it."""
    root = require_folder(spark, data_root)
    return roll_up_daily_tables(
        tables_in_folder(spark, root, DAILY_TABLES), root, overwrite
    )


def roll_up_daily_tables(
    files: DataFrame,
    output_root: str,
    overwrite: bool = False,
    median_group_limit: int = SITE_ROW_LIMIT,
) -> SiteRollup:
    """Write missing site tables, or all with ``overwrite``. Only daily tables with pending outputs are read.

    ``files`` holds each ``path`` relative to the data root and its ``content``, which is optional for files under
    ``output_root``. Tables that are empty, have an unexpected layout or have no coordinates are reported and skipped.
    """
    root = qualify_path(files.sparkSession, output_root)
    files = files.where(DAILY_TABLES.matches(col("path")))
    outputs = _with_outputs(files.select("path"))
    completed_outputs = (
        None if overwrite else existing_outputs(outputs, root, get_file_format("csv"))
    )
    if completed_outputs is not None:
        files = files.join(
            lookup_table(
                filter_pending_outputs(outputs, completed_outputs).select("path")
            ),
            "path",
            "left_semi",
        )
    if "content" in files.columns:
        records = records_in_table(files, DAILY_TABLES)
    else:
        pending_paths = None if completed_outputs is None else paths_of(files)
        records = records_in_folder(
            files.sparkSession, root, DAILY_TABLES, only=pending_paths
        )

    rows = _parse_rows(records)
    is_unusable = col("group_size") == 0
    sites, metrics = materialize_with_metrics(
        _number_sites(rows, files),
        most_rows=F.max("sensor_count"),
        unusable=count_if(is_unusable),
        example=F.min(when(is_unusable, col("path"))),
    )
    hot_sites = (
        oversized_sites(sites, median_group_limit)
        if (metrics["most_rows"] or 0) > median_group_limit
        else None
    )
    rolled_up = materialize(
        large_table(_aggregate_sites(rows.where(has_position()), hot_sites)).join(
            sites, _SITE_KEYS
        )
    )
    export_wide_tables(_build_output_rows(rolled_up, completed_outputs), root).checked()

    unusable = sites.where(is_unusable).select("path")
    outputs = with_exists_flag(outputs, completed_outputs)
    if metrics["unusable"]:
        log.warning(
            "Skipped %(unusable)d daily tables without readable rows, such as %(example)s.",
            metrics,
        )
    log_outputs(outputs.join(unusable, "path", "left_anti"))
    return SiteRollup(_to_site_days(rolled_up), unusable, outputs, root)


def _with_outputs(rows: DataFrame) -> DataFrame:
    """Explode each daily table row into one row per ``roll_up`` and add its ``output`` path."""
    exploded = rows.select(
        "*",
        *DAILY_TABLES.key_columns(),
        explode_literals(ROLLUP_COLUMNS).alias("roll_up"),
    )
    return exploded.withColumn("output", concat_ws("/", *SITE_TABLES.segments())).drop(
        *DAILY_TABLES.keys
    )


def _parse_rows(records: DataFrame) -> DataFrame:
    """Parse records into coordinates, raw ``attributes`` (null if missing) and parallel ``dates`` and ``values``."""

    def cell_or_null(label: str) -> Column:
        cell = DAILY_TABLES.cell(label)
        has_value = (
            cell.rlike(r"\S")
            if label in _TEXT_COLUMNS
            else parse_decimal(cell).isNotNull()
        )
        return when(has_value, cell).alias(label)

    dated_cells = F.filter(
        DAILY_TABLES.dated_cells(), lambda entry: entry["date"].isNotNull()
    )
    values = transform(
        transform("dated.cell", parse_decimal), lambda value: finite_or_null(value)
    )
    return (
        records.where(size("labels") > len(DAILY_TABLES.leading))
        .withColumn("dated", dated_cells)
        .select(
            *(
                parse_decimal(DAILY_TABLES.cell(name)).alias(name)
                for name in _POSITION_COLUMNS
            ),
            "path",
            "row_no",
            struct(*map(cell_or_null, DAILY_TABLES.leading)).alias("attributes"),
            cell_or_null("geometry"),
            col("dated.date").alias("dates"),
            values.alias("values"),
        )
    )


def _number_sites(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return each site's ``sensor_count``, its ``position`` in its table and the table's site count as ``group_size``.

    Each file also gets a sentinel row with null coordinates that sorts first, so files without sites can be detected.
    """
    locations = rows.select(
        "path",
        *(when(has_position(), col(name)).alias(name) for name in _POSITION_COLUMNS),
    )
    locations = locations.unionByName(files.select("path"), allowMissingColumns=True)
    sensor_counts = locations.groupBy(*_SITE_KEYS).agg(
        count("latitude").alias("sensor_count")
    )
    numbered = with_group_position(sensor_counts, ["path"], _POSITION_COLUMNS)
    return numbered.withColumns(
        {name: col(name) - 1 for name in ("position", "group_size")}
    )


def _aggregate_sites(rows: DataFrame, hot_sites: DataFrame | None) -> DataFrame:
    """Aggregate by site, returning the first non-null value of each non-date column and the roll-ups in date order."""
    first_values = (
        first_non_null(col("attributes")[label], "row_no").alias(label)
        for label in DAILY_TABLES.leading
    )
    attribute_aggs = [
        struct(*first_values).alias("attributes"),
        first_non_null("geometry", "row_no").alias("geometry"),
    ]
    rows, hot_rows = (
        (rows, None)
        if hot_sites is None
        else split_hot_keys(rows, hot_sites.select(*_SITE_KEYS))
    )
    sites = (
        rows.groupBy(*_SITE_KEYS)
        .agg(
            *attribute_aggs,
            any_value("dates").alias("dates"),
            collect_list("values").alias("rows"),
        )
        .withColumn("series", rolled_up_series(col("dates"), col("rows")))
        .drop("dates", "rows")
    )
    if hot_rows is None:
        return sites
    cells = hot_rows.select(
        *_SITE_KEYS, inline(arrays_zip("dates", "values")).alias("date", "value")
    )
    series = (
        roll_up_large_groups(cells, [*_SITE_KEYS, "date"])
        .groupBy(*_SITE_KEYS)
        .agg(packed_series(*ROLLUP_COLUMNS).alias("series"))
    )
    return sites.unionByName(
        hot_rows.groupBy(*_SITE_KEYS)
        .agg(*attribute_aggs)
        .join(series, _SITE_KEYS, "left")
    )


def _build_output_rows(
    rolled_up: DataFrame, completed_outputs: DataFrame | None
) -> DataFrame:
    """Build one row per site and pending output. Sites from a table without dates get empty ``cells``."""
    cells = select_by_name(
        "roll_up", {name: col(f"series.{name}") for name in ROLLUP_COLUMNS}
    )
    return filter_pending_outputs(
        _with_outputs(rolled_up), completed_outputs
    ).withColumns(
        {"labels": coalesce("series.date", array()), "cells": coalesce(cells, array())}
    )


def _to_site_days(rolled_up: DataFrame) -> DataFrame:
    site_days = rolled_up.select(
        *DAILY_TABLES.key_columns(),
        *_POSITION_COLUMNS,
        "attributes.station",
        inline("series"),
    )
    return site_days.select(
        *DAILY_TABLES.keys, "latitude", "longitude", "date", "station", *ROLLUP_COLUMNS
    )

"""Build the sensor catalog and its summary report from files in mixed layouts."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if

from vadose.operators import catalog, catalog_reports
from vadose.operators.balancing import repartition_if_small
from vadose.operators.ranking import with_group_position
from vadose.session import run_concurrently
from vadose.sinks.exports import export_point_layer
from vadose.sinks.tables import export_table
from vadose.sources.archives import archives_in_folder, scan_members
from vadose.sources.tables import Tables
from vadose.storage import (
    list_names,
    materialize,
    qualify_path,
    require_absent,
    require_folder,
    materialize_with_metrics,
    write_text,
)

log = logging.getLogger(__name__)


class EmptyCatalogError(ValueError):
    """Raised when no archive member contains coordinates."""


@dataclass(frozen=True)
class Catalog:
    """Catalogued sensors, files rejected for missing coordinates, and a report of summary counts and ranges."""

    sensors: DataFrame
    rejects: DataFrame
    report: dict


def run_catalog(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    method: str = catalog.CASCADE,
    overwrite: bool = False,
) -> Catalog:
    """Build the catalog from a folder's ``members`` table, falling back to a recursive scan for zip archives."""
    if "members.parquet" in list_names(require_folder(spark, input_folder)):
        members = Tables(spark, input_folder).members
    else:
        members = report_unreadable(
            scan_members(archives_in_folder(spark, input_folder))
        )
    return build_catalog(
        repartition_if_small(members), output_folder, method, overwrite
    )


def report_unreadable(scan_results: DataFrame) -> DataFrame:
    """Materialize the output of ``scan_members``, log a warning for read failures, and return only member rows."""
    scan_results = materialize(scan_results)
    is_archive = col("file_path").isNull()
    sample_error = F.min(concat_ws(": ", "archive", "file_path", "error"))
    unreadable = scan_results.where(col("error").isNotNull())
    error_summary = unreadable.agg(
        count_if(is_archive), count("file_path"), sample_error
    ).first()
    if error_summary[-1] is not None:
        log.warning(
            "Could not read %d archives and %d members, such as %s", *error_summary
        )
    return scan_results.where(~is_archive)


def build_catalog(
    members: DataFrame,
    output_folder: str,
    method: str = catalog.CASCADE,
    overwrite: bool = False,
) -> Catalog:
    """Write ``catalog.csv``, the point layer ``catalog.parquet``, ``rejects.parquet`` and ``report.json``.

    The first three are folders of parts, and the report is written once they are all there. An earlier catalog is
    replaced only with ``overwrite``. Members without a ``member_id`` are numbered in the order of their archives.
    """
    if not overwrite:
        require_absent(members.sparkSession, f"{output_folder}/catalog.csv")
    candidates, counts = materialize_with_metrics(
        catalog.search(members, method), all=count("*"), located=count("latitude")
    )
    candidate_count = counts["all"]
    located_count = counts["located"]
    if not located_count:
        raise EmptyCatalogError(
            f"None of the {candidate_count} candidate sensor files holds coordinates."
        )
    if "member_id" not in candidates.columns:
        candidates = with_group_position(
            candidates, [], ["archive", "member_index"]
        ).withColumnRenamed("position", "member_id")

    sensors = materialize(catalog.final_catalog(candidates, method))
    rejects = candidates.where(col("issue").isNotNull()).select(
        "archive", "file_path", "issue", "first_lines"
    )
    totals, largest_networks, *_ = run_concurrently(
        members.sparkSession,
        catalog_reports.totals(sensors).first,
        catalog_reports.top_networks(catalog.located(candidates)).collect,
        lambda: export_table(
            sensors, output_folder, "catalog", "csv", overwrite=overwrite
        ),
        lambda: export_point_layer(
            sensors, output_folder, "catalog", overwrite=overwrite
        ),
        lambda: export_table(rejects, output_folder, "rejects", overwrite=overwrite),
    )
    report = {
        "method": method,
        "rejected_count": candidate_count - located_count,
        "filtered_count": located_count - totals.sensor_count,
        **totals.asDict(),
        "largest_networks": {
            network.network_id: network.sensor_count for network in largest_networks
        },
    }
    write_text(
        f"{qualify_path(members.sparkSession, output_folder)}/report.json",
        json.dumps(report, indent=2),
    )
    log.info("Sensor catalog: %s", report)
    return Catalog(sensors, rejects, report)

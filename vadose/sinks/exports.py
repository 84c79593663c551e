"""Exports for spreadsheets and GIS tools: wide tables with a column per date, and point layers.

Regardless of size, a wide table is written as a single file and a layer as a single folder of part files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, floor, size, struct

from vadose.functions.geometry import point, point_wkt
from vadose.operators.balancing import get_shuffle_partitions
from vadose.sinks.files import Receipts, write_files, write_folder
from vadose.sinks.formats import get_file_format
from vadose.sinks.tables import export_table
from vadose.storage import qualify_path, require_absent

# Approximate number of wide-table cells that each task sorts and writes (100 to 200 MB of text).
CELLS_PER_TASK = 10_000_000


def export_wide_tables(
    rows: DataFrame,
    root: str,
    format_name: str = "csv",
    cells_per_task: int = CELLS_PER_TASK,
) -> Receipts:
    """Write table rows (see ``vadose.sinks.formats``) to ``output``, a path relative to ``root`` with no extension.

    ``position`` is the row index within an output, from 0 to ``group_size - 1``. Failed outputs are reported in the
    returned receipts instead of raising an exception.
    """
    file_format = get_file_format(format_name)
    position = col("position")
    rows_per_part = ceil(
        cells_per_task / (len(rows.schema["attributes"].dataType) + size("labels"))
    )
    part = floor(position / rows_per_part).alias("part")
    is_last = (position == col("group_size") - 1).alias("is_last")
    # Render before the shuffle so that only the first row of each part carries the labels.
    rendered = rows.select(
        "output",
        part,
        position,
        is_last,
        *file_format.render(rows, position % rows_per_part == 0),
    )
    # Set the partition count explicitly: much of the cost is per-file overhead, which AQE doesn't account for.
    clustered = rendered.repartition(
        get_shuffle_partitions(rows.sparkSession), "output", "part"
    )
    return write_files(
        clustered.sortWithinPartitions("output", "part", "position").drop("position"),
        root,
        file_format,
    )


def export_point_layer(
    rows: DataFrame,
    folder: str,
    name: str,
    format_name: str = "parquet",
    position: tuple[str, str] = ("longitude", "latitude"),
    *,
    overwrite: bool = False,
) -> None:
    """Write all rows to ``<folder>/<name>.<format>`` with an EPSG:4326 point built from the ``position`` columns.

    No shuffle is performed: each partition becomes one part file, and an empty layer gets one empty part file.
    Raises an error if the layer already exists, unless ``overwrite`` is set.
    """
    spark = rows.sparkSession
    file_format = get_file_format(format_name)
    geometry = point(*position)
    if file_format.extension == "csv":
        export_table(
            rows.withColumn("geometry", point_wkt(geometry)),
            folder,
            name,
            "csv",
            overwrite=overwrite,
        )
        return
    target = f"{qualify_path(spark, folder)}/{name}.{file_format.extension}"
    if not overwrite:
        require_absent(spark, target)
    write_folder(
        rows.select(struct("*").alias("attributes"), geometry.alias("geometry")),
        target,
        file_format,
    )

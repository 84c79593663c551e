"""Streaming radar samples match the batch result as pixels arrive, despite duplicates, interruptions and replays."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.support import assert_same_rows, connect_duckdb
from vadose.operators.scenes import filter_by_period, dual_polarised_radar
from vadose.operators.sensors import soil_moisture
from vadose.operators.sites import distinct_sites
from vadose.plans.updates_sql import STREAM_RADAR_FEATURES
from vadose.sources.tables import Tables
from vadose.streaming.pixels import RadarSamples


def test_late_pixels_update_samples_and_duplicates_are_ignored(
    spark, awkward_folder, tmp_path, stop_at_commit
):
    input_dir = tmp_path / "in"
    store = RadarSamples(spark, str(tmp_path / "out"))
    (input_dir / "radar_pixels.parquet").mkdir(parents=True)
    for source in Path(awkward_folder).glob("*.parquet"):
        if source.stem != "radar_pixels":
            shutil.copyfile(source, input_dir / source.name)
    pixels = pq.read_table(f"{awkward_folder}/radar_pixels.parquet")
    tables = Tables(spark, str(input_dir))
    sites = distinct_sites(soil_moisture(tables.sensors))
    scenes = dual_polarised_radar(filter_by_period(tables.scenes))
    random_values = np.random.default_rng(0).random(len(pixels))

    def write_batch(name: str, mask: np.ndarray) -> None:
        pq.write_table(
            pixels.filter(mask), input_dir / f"radar_pixels.parquet/{name}.parquet"
        )

    def run_and_compare() -> dict:
        store.follow(
            tables.stream("radar_pixels"), sites, scenes, tables.grids, tables.dem
        ).awaitTermination()
        samples = store.read().toArrow()
        assert_same_rows(
            samples,
            connect_duckdb(str(input_dir)).sql(STREAM_RADAR_FEATURES).to_arrow_table(),
        )
        keys = (
            tuple(row.values()) for row in samples.drop_columns("value").to_pylist()
        )
        return dict(zip(keys, samples["value"].to_pylist()))

    write_batch("first", random_values < 0.8)
    partial_result = run_and_compare()
    write_batch("overlapping", random_values > 0.6)
    with stop_at_commit("samples"):
        run_and_compare()
    full_result = run_and_compare()
    assert any(
        abs(full_result[key] - partial_result[key]) > 1e-9
        for key in partial_result.keys() & full_result.keys()
    )

    write_batch("repeated", random_values < 0.3)
    assert run_and_compare() == full_result and len(store.samples.loads()) == 2

import random

import pytest

from sedge.streaming import bundles, squares, tiles
from sedge.streaming.feed import Feed
from tests.support import handmade, maps
from tests.support.compare import assert_rows_equal
from tests.support.truth import (
    get_valid_pixels,
    group_by_key,
    has_pixels,
    count_layer_features_by_square,
    mean,
    deduplicate_by_key,
)


@pytest.fixture
def replay(truth, workspace, tmp_path):
    """Write a table's rows to three files in random order, and run a job before and after the last file."""

    def replay_table(table, job):
        rows = [tuple(vars(row).values()) for row in getattr(truth, table)]
        random.Random(1).shuffle(rows)
        for batch_ids in ((0, 1), (2,)):
            for batch_id in batch_ids:
                (tmp_path / str(batch_id)).mkdir()
                handmade.write_table(tmp_path / str(batch_id), table, rows[batch_id::3])
            result_df = job(Feed(str(tmp_path), files_per_batch=1), workspace)
        return result_df

    return replay_table


def test_weather_stream_deduplicates_tiles(spark, truth, replay):
    pixels_by_cell_band = group_by_key(
        ((maps.format_hex_id(pixel.cell), pixel.tile.band_id), pixel)
        for pixel in truth.rain_pixels
    )
    expected = [
        (
            *key,
            len(pixels),
            mean(pixel.value for pixel in pixels),
            max(pixel.tile.received_at for pixel in pixels),
        )
        for key, pixels in pixels_by_cell_band.items()
    ]
    assert_rows_equal(
        replay("raster_tiles", lambda *args: tiles.stream_weather_table(spark, *args)),
        expected,
    )


def test_heavy_rain_on_flood_prone_cell_emits_one_alert(spark, root, truth, replay):
    heavy_rain_values = group_by_key(
        (
            (
                pixel.tile.tile_id,
                pixel.cell,
                pixel.tile.band_id,
                pixel.tile.received_at,
            ),
            pixel.value,
        )
        for pixel in truth.rain_pixels
        if pixel.value >= 25 and round(truth.targets.get(pixel.cell, 0), 6) > 2
    )
    expected = [
        (
            tile_id,
            maps.format_hex_id(cell),
            band,
            received_at,
            len(values),
            max(values),
            truth.targets[cell],
        )
        for (tile_id, cell, band, received_at), values in heavy_rain_values.items()
    ]
    assert_rows_equal(
        replay(
            "raster_tiles", lambda *args: tiles.stream_rain_alerts(spark, root, *args)
        ),
        expected,
    )


def test_tile_arrivals_are_aggregated_by_event_date(spark, truth, replay):
    midnight = {"hour": 0, "minute": 0, "second": 0, "microsecond": 0}
    daily_arrivals = group_by_key(
        ((tile.received_at.replace(**midnight), tile.subdataset), tile)
        for tile in truth.raster_tiles
    )
    expected = []
    for key, arrivals in daily_arrivals.items():
        distinct_tiles, bands = deduplicate_by_key(arrivals, "tile_id"), [
            tile.band_id for tile in arrivals
        ]
        pixel_counts = [len(tile.pixels) for tile in distinct_tiles if has_pixels(tile)]
        valid_fraction = (
            len(get_valid_pixels(distinct_tiles)) / sum(pixel_counts)
            if pixel_counts
            else None
        )
        counts = (
            len(arrivals),
            len(distinct_tiles),
            len(distinct_tiles) - len(pixel_counts),
        )
        expected.append((*key, *counts, min(bands), max(bands), valid_fraction))
    assert_rows_equal(
        replay("raster_tiles", lambda *args: tiles.stream_tile_arrivals(spark, *args)),
        expected,
    )


def test_bundle_is_emitted_when_its_last_file_arrives(spark, truth, replay):
    required_files = [
        row
        for row in truth.landed_files
        if row.file_path.endswith((".shp", ".shx", ".dbf"))
    ]
    expected = []
    for stem, files in group_by_key(
        (row.file_path[:-4], row) for row in required_files if row.size_bytes > 0
    ).items():
        if len(files) == 3:
            first_at, _, last_at = sorted(row.modified_at for row in files)
            total_bytes = sum(row.size_bytes for row in files)
            expected.append(
                (
                    stem,
                    first_at,
                    last_at,
                    int((last_at - first_at).total_seconds()),
                    total_bytes,
                )
            )
    assert_rows_equal(
        replay(
            "landed_files", lambda *args: bundles.stream_complete_bundles(spark, *args)
        ),
        expected,
    )


def test_square_counts_handle_out_of_order_changes(spark, root, truth, replay):
    floods = [
        row for row in truth.features_at() if row.layer_name in ("warning", "historic")
    ]
    expected = [
        (maps.square_name(square), layer_counts["warning"], layer_counts["historic"])
        for square, layer_counts in count_layer_features_by_square(floods).items()
    ]
    assert_rows_equal(
        replay(
            "uk_feature_changes",
            lambda *args: squares.stream_uk_cell_counts(spark, root, *args),
        ),
        expected,
    )

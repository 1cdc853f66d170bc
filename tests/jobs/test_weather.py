from sedge.plans import weather
from tests.support import maps, planar
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.truth import BANDS, group_by_key, mean, drop_nulls


def test_weather_table_is_saved_and_can_be_rebuilt(spark, root, truth, workspace):
    cells = {cell for cell, band in truth.cell_rain if band in BANDS}
    weather.weather_cell_table(
        spark, root, workspace, resolution=5, subdataset="land_cover"
    )
    weather.weather_cell_table(spark, root, workspace)
    assert_rows_equal(
        workspace.table("weather"),
        [(maps.format_hex_id(cell), *truth.weather(cell)) for cell in cells],
    )


def test_approx_quantiles_are_within_rank_error(spark, root, truth):
    values_by_band = group_by_key(
        (pixel.tile.band_id, pixel.value) for pixel in truth.rain_pixels
    )
    actual = collect_records(weather.approx_rain_quantiles(spark, root))

    assert_rows_equal(
        [(row.band_id, row.n_pixels, row.max_mm) for row in actual],
        [(band, len(values), max(values)) for band, values in values_by_band.items()],
    )
    for row in actual:
        values = values_by_band[row.band_id]
        for probability, quantile in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.002) * len(values) + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.002) * len(values) - 1
            )


def test_zonal_rain_counts_each_pixel_once_per_map_unit(spark, root, truth):
    pixels_by_centre = group_by_key((pixel.point, pixel) for pixel in truth.rain_pixels)
    centres = list(pixels_by_centre)
    candidates = planar.find_nearby_bbox_pairs(
        [planar.bounding_box(row.geom) for row in truth.soil],
        [centre * 2 for centre in centres],
    )
    zones = {
        (truth.soil[i].mukey, centres[j])
        for i, j in candidates
        if planar.covers(truth.soil[i].geom, centres[j])
    }
    rain = group_by_key(
        ((mukey, pixel.tile.band_id), pixel.value)
        for mukey, centre in zones
        for pixel in pixels_by_centre[centre]
    )
    expected = [
        (*key, len(values), mean(values), max(values)) for key, values in rain.items()
    ]
    assert_rows_equal(weather.zonal_rain_by_map_unit(spark, root), expected)


def test_rain_at_soil_centroids_samples_all_covering_pixels(spark, root, truth):
    def get_pixel_bbox(pixel):
        half_width = pixel.tile.pixel_width / 2
        half_height = pixel.tile.pixel_height / 2
        return (
            pixel.lon - half_width,
            pixel.lat - half_height,
            pixel.lon + half_width,
            pixel.lat + half_height,
        )

    values_by_bbox = group_by_key(
        (get_pixel_bbox(pixel), pixel.value) for pixel in truth.rain_pixels
    )
    bboxes = list(values_by_bbox)
    centroids = [maps.from_albers(*planar.centroid(row.geom)) * 2 for row in truth.soil]
    samples = group_by_key(
        (i, value)
        for i, j in planar.find_nearby_bbox_pairs(centroids, bboxes)
        for value in values_by_bbox[bboxes[j]]
    )
    expected = [
        (row.objectid, len(values), mean(values), max(values, default=None))
        for i, row in enumerate(truth.soil)
        for values in [samples.get(i, [])]
    ]
    assert_rows_equal(weather.rain_at_soil_centroids(spark, root), expected)


def test_gap_filling_averages_neighbours_from_earlier_iterations(spark, root, truth):
    region = truth.soil_cells | {
        cell for cell, band in truth.cell_rain if band in BANDS
    }
    expected = []
    for band in BANDS:
        known, step = {}, 0
        frontier = {
            cell: truth.cell_rain[cell, band]
            for cell in region
            if (cell, band) in truth.cell_rain
        }
        while frontier:
            expected += [
                (maps.format_hex_id(cell), band, value, step)
                for cell, value in frontier.items()
            ]
            known, step = known | frontier, step + 1
            neighbour_values = {
                cell: drop_nulls(map(known.get, maps.hex_neighbours(cell)))
                for cell in region - set(known)
            }
            frontier = {
                cell: mean(values)
                for cell, values in neighbour_values.items()
                if values
            }
        expected += [
            (maps.format_hex_id(cell), band, None, None) for cell in region - set(known)
        ]
    assert_rows_equal(weather.fill_weather_gaps(spark, root), expected)


def test_landed_weather_table_reads_netcdf_files(spark, handmade_root):
    cells = [
        maps.format_hex_id(maps.point_to_hex(*maps.albers(lon, lat)))
        for lat in (42, 42.1)
        for lon in (-77, -76.9, -76.8)
    ]
    expected = zip(
        cells, [1.0, 2.0, None, 4.0, None, 6.0], [7.0, 8.0, 9.0, 10.0, 11.0, 12.0]
    )
    assert_rows_equal(
        weather.landed_weather_table(spark, handmade_root),
        [(*row, *[None] * 7) for row in expected],
    )

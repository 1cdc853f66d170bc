import math

from sedge.plans import water
from tests.support import maps, planar
from tests.support.compare import assert_rows_equal
from tests.support.truth import group_by_key, find_nearby_row_pairs


def test_water_features_sum_line_lengths_and_union_areas(spark, root, truth):
    lengths = group_by_key(
        item
        for line in truth.water_lines
        for item in maps.line_length_by_hex(line.geom).items()
    )
    chips = group_by_key(
        chip for area in truth.water_areas for chip in maps.hex_chips(area.geom).items()
    )
    expected = []
    for cell in lengths | chips:
        cell_lengths = lengths.get(cell, [])
        cell_chips = chips.get(cell, [])
        water_fraction = planar.area_where(cell_chips, bool) / maps.HEX_AREA
        expected.append(
            (
                maps.format_hex_id(cell),
                len(cell_lengths),
                math.fsum(cell_lengths),
                len(cell_chips),
                water_fraction,
            )
        )
    assert_rows_equal(
        water.water_features_by_cell(spark, root), expected, tolerance=1e-6
    )


def test_nearest_water_line_has_no_distance_limit(spark, root, truth):
    expected = []
    for cell in truth.soil_cells:
        centre = maps.hex_centre(cell)
        distances = {
            line.water_id: planar.distance_to_boundary(centre, line.geom)
            for line in truth.water_lines
        }
        min_distance = min(distances.values(), default=None)
        nearest_id = min(
            (
                water_id
                for water_id in distances
                if distances[water_id] <= min_distance + 0.001
            ),
            default=None,
        )
        expected.append(
            (
                maps.format_hex_id(cell),
                nearest_id,
                min_distance and maps.zero_if_sliver(min_distance),
            )
        )
    assert_rows_equal(water.nearest_water_line(spark, root), expected, tolerance=1e-6)


def test_soil_near_water_finds_polygons_within_100_metres(spark, root, truth):
    def compute_distance(soil, feature):
        if any(
            planar.contains_point(soil.geom, ring[0])
            for ring in planar.rings(feature.geom)
        ):
            return 0.0
        if feature.layer_name == "area" and any(
            planar.contains_point(feature.geom, ring[0])
            for ring in planar.rings(soil.geom)
        ):
            return 0.0
        soil_edges = planar.edges(soil.geom)
        water_edges = planar.edges(feature.geom)
        edge_distances = [math.inf]
        for i, j in planar.find_nearby_edge_pairs(soil_edges, water_edges, 100):
            edge_distances += [
                planar.distance_to_edge(endpoint, *water_edges[j])
                for endpoint in soil_edges[i]
            ]
            edge_distances += [
                planar.distance_to_edge(endpoint, *soil_edges[i])
                for endpoint in water_edges[j]
            ]
        intersects = any(
            planar.intersect_edges(soil_edges[i], water_edges[j])
            for i, j in planar.find_nearby_edge_pairs(soil_edges, water_edges)
        )
        return 0.0 if intersects else min(edge_distances)

    matches_by_soil = group_by_key(
        ((soil.objectid, soil.mukey), (distance, feature.layer_name))
        for soil, feature in find_nearby_row_pairs(
            truth.soil, truth.water_lines + truth.water_areas, 100
        )
        if (distance := compute_distance(soil, feature)) <= 100
    )
    expected = []
    for key, matches in matches_by_soil.items():
        distances, layers = zip(*matches)
        expected.append(
            (
                *key,
                layers.count("line"),
                layers.count("area"),
                maps.zero_if_sliver(min(distances)),
            )
        )
    assert_rows_equal(water.soil_near_water(spark, root), expected, tolerance=1e-6)


def test_steps_to_open_water_traverses_only_soil_cells(spark, root, truth):
    water_cells = {
        cell for area in truth.water_areas for cell in maps.hex_chips(area.geom)
    }
    frontier = {
        cell: (0, maps.format_hex_id(cell)) for cell in truth.soil_cells & water_cells
    }
    visited = {}
    while frontier:
        visited |= frontier
        candidates_by_cell = group_by_key(
            (neighbour, (steps + 1, source))
            for cell, (steps, source) in frontier.items()
            for neighbour in maps.hex_neighbours(cell)
            if neighbour in truth.soil_cells and neighbour not in visited
        )
        frontier = {
            cell: min(candidates) for cell, candidates in candidates_by_cell.items()
        }
    expected = [
        (maps.format_hex_id(cell), *visited.get(cell, (None, None)))
        for cell in truth.soil_cells
    ]
    assert_rows_equal(water.steps_to_open_water(spark, root), expected)


def test_upstream_length_counts_lines_once_in_braids_and_cycles(spark, root, truth):
    lines_by_endpoint = group_by_key(
        (planar.points(line.stored)[-1], line) for line in truth.water_lines
    )
    lengths = {line.water_id: planar.length(line.geom) for line in truth.water_lines}
    expected = []
    for line in truth.water_lines:
        upstream_ids, stack = set(), [line]
        while stack:
            if (current := stack.pop()).water_id not in upstream_ids:
                upstream_ids.add(current.water_id)
                stack += lines_by_endpoint.get(planar.points(current.stored)[0], [])
        line_length, total_length = (
            maps.zero_if_sliver(sum(map(lengths.get, ids)))
            for ids in ([line.water_id], upstream_ids)
        )
        expected.append((line.water_id, line_length, len(upstream_ids), total_length))
    assert_rows_equal(
        water.upstream_water_length(spark, root), expected, tolerance=1e-6
    )

import itertools
import math

from sedge.plans import roads
from tests.support import maps, planar
from tests.support.compare import assert_rows_equal
from tests.support.truth import group_by_key, find_nearby_row_pairs


def test_road_length_by_cell_and_class(spark, root, truth):
    segments_by_cell = group_by_key(
        (cell, (road.mtfcc if road.mtfcc in ("S1100", "S1200") else "other", length_m))
        for road in truth.road_lines
        for cell, length_m in maps.line_length_by_hex(road.geom).items()
    )
    expected = []
    for cell, segments in segments_by_cell.items():
        class_lengths = [
            math.fsum(group_by_key(segments).get(name, ()))
            for name in ("S1100", "S1200", "other")
        ]
        expected.append(
            (
                maps.format_hex_id(cell),
                len(segments),
                sum(class_lengths),
                *class_lengths,
            )
        )
    assert_rows_equal(roads.road_length_by_cell(spark, root), expected, tolerance=1e-4)


def test_crossings_count_disjoint_intersections(spark, root, truth):
    def touches(a, b):
        return any(
            planar.distance_to_edge(endpoint, *other) < 1e-9
            for edge, other in ((a, b), (b, a))
            for endpoint in edge
        )

    expected = []
    for road, stream in find_nearby_row_pairs(truth.road_lines, truth.water_lines):
        road_edges, stream_edges = planar.edges(road.geom), planar.edges(stream.geom)
        intersections = {
            planar.intersect_edges(road_edges[i], stream_edges[j])
            for i, j in planar.find_nearby_edge_pairs(road_edges, stream_edges)
        } - {None}
        if intersections:
            crossings = planar.groups(
                intersections,
                [
                    pair
                    for pair in itertools.combinations(intersections, 2)
                    if touches(*pair)
                ],
            )
            x, y = map(float, min(intersections)[0])
            expected.append(
                (
                    road.road_id,
                    stream.water_id,
                    len(crossings),
                    x,
                    y,
                    maps.format_hex_id(maps.point_to_hex(x, y)),
                )
            )
    assert_rows_equal(roads.road_water_crossings(spark, root), expected)


def test_flood_prone_length_counts_each_segment_once(spark, root, truth):
    flood_prone_cokeys = {
        row.cokey
        for row in truth.comonth
        if row.flodfreqcl in ("Frequent", "Very frequent")
    }
    flood_prone_mukeys = {
        row.mukey for row in truth.component if row.cokey in flood_prone_cokeys
    }
    polygons = [row.geom for row in truth.soil if row.mukey in flood_prone_mukeys]
    bboxes = [planar.bounding_box(polygon) for polygon in polygons]

    def get_flood_prone_length(edge):
        candidates = [
            polygons[j]
            for _, j in planar.find_nearby_bbox_pairs(
                [planar.bounding_box([[edge]])], bboxes
            )
        ]
        segments = planar.split_edges(
            [edge], [side for polygon in candidates for side in planar.edges(polygon)]
        )
        midpoints = {seg: planar.between(*seg, 0.5) for seg in segments}
        return sum(
            math.dist(*seg)
            for seg in segments
            if any(planar.covers(geom, midpoints[seg]) for geom in candidates)
        )

    expected = []
    for road in truth.road_lines:
        length = maps.zero_if_sliver(planar.length(road.geom))
        flood_prone_length = maps.zero_if_sliver(
            sum(map(get_flood_prone_length, planar.edges(road.geom)))
        )
        expected.append(
            (
                road.road_id,
                road.mtfcc,
                length,
                flood_prone_length,
                flood_prone_length / length if length else 0.0,
            )
        )
    assert_rows_equal(
        roads.flood_prone_road_lengths(spark, root), expected, tolerance=1e-3
    )


def test_classifies_roads_as_closed_connected_or_cut_off(spark, root, truth):
    flooded_cells = {
        cell for cell, target in truth.targets.items() if round(target, 6) > 2
    }
    primary_ids = {road.road_id for road in truth.road_lines if road.mtfcc == "S1100"}
    cells_by_road = {
        road.road_id: {maps.point_to_hex(*point) for point in planar.points(road.geom)}
        for road in truth.road_lines
    }
    closed_ids = {
        road for road in cells_by_road if cells_by_road[road] & flooded_cells
    } - primary_ids
    open_roads = [road for road in truth.road_lines if road.road_id not in closed_ids]
    junctions = group_by_key(
        (point, road.road_id)
        for road in open_roads
        for point in planar.points(road.stored)
    )
    edges = [
        edge for road_ids in junctions.values() for edge in itertools.pairwise(road_ids)
    ]

    expected = [(road, "closed", None, None) for road in closed_ids]
    for component in planar.groups(set(cells_by_road) - closed_ids, edges):
        status = "connected" if component & primary_ids else "cut_off"
        expected += [
            (road, status, min(component), len(component)) for road in component
        ]
    assert_rows_equal(roads.roads_cut_off_by_floods(spark, root), expected)

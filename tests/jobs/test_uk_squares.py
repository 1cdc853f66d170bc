import json
import re
from collections import Counter

import pytest

from sedge.plans import uk_squares
from tests.support import maps, planar
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.truth import (
    feature_chips,
    group_by_key,
    judge_feature,
    count_layer_features_by_square,
)

GRADES = [
    "Grade 1",
    "Grade 2",
    "Grade 3",
    "Grade 4",
    "Grade 5",
    "Non Agricultural",
    "Urban",
    "Exclusion",
]
FLOODS = ("warning", "historic")


def expected_feature_counts(truth):
    """Map each square's name to its counts of warnings, historic floods and parcels per grade, including unknown."""
    categories = []
    for row in truth.uk_polygons(*FLOODS, "land_class"):
        grade = row.properties.get("alc_grade")
        category = (
            row.layer_name
            if row.layer_name in FLOODS
            else grade if grade in GRADES else None
        )
        categories += [
            (maps.square_name(square), category)
            for square in feature_chips(row.feature)
        ]
    return {
        name: [values.count(category) for category in (*FLOODS, *GRADES, None)]
        for name, values in group_by_key(categories).items()
    }


def subdivide_chips(chips, side):
    """Subdivide chips from squares of width ``10 * side`` into squares of width ``side``; None means a full square."""
    child_chips = {}
    for square, geom in chips.items():
        if geom is None or planar.area(geom) > 100 * side**2 - 1e-6:
            child_chips |= dict.fromkeys(maps.get_child_squares(square))
        else:
            child_chips |= maps.clip_to_grid_squares(geom, side)
    return child_chips


def test_cell_features_have_one_row_per_warning_and_flood_pair(
    spark, truth, workspace, tmp_path
):
    for layer in (*FLOODS, "land_class", "alert"):
        raw_features = [
            row.feature for row in truth.uk_features if row.layer_name == layer
        ]
        features = [
            json.loads(text)
            for text in raw_features
            if judge_feature(text).properties is not None
        ]
        (tmp_path / f"{layer}.json").write_text(
            json.dumps({"type": "FeatureCollection", "features": features})
        )
    expected = [
        (name, min(n_warnings, 1), min(n_floods, 1), *parcel_counts)
        for name, (n_warnings, n_floods, *parcel_counts) in expected_feature_counts(
            truth
        ).items()
        for _ in range(max(n_warnings, 1) * max(n_floods, 1))
    ]
    uk_squares.uk_cell_features(spark, str(tmp_path), workspace)

    features_df = workspace.table("uk_flood_features")
    assert_rows_equal(features_df, expected)
    assert not any(" " in name for name in features_df.columns)


def test_distinct_cell_features_have_one_row_of_flags_per_square(spark, root, truth):
    expected = [
        (name, *(min(count, 1) for count in counts))
        for name, counts in expected_feature_counts(truth).items()
    ]
    assert_rows_equal(uk_squares.uk_cell_features_distinct(spark, root), expected)


def test_grade_column_names_are_sanitised(spark, root, truth, workspace):
    counts = Counter()
    for row in truth.uk_polygons("land_class"):
        column = (
            "alc_"
            + re.sub(
                "[^A-Za-z0-9]", "_", row.properties.get("alc_grade") or "unknown"
            ).lower()
        )
        counts.update(
            (maps.square_name(square, 1000), column)
            for square in feature_chips(row.feature, 1000)
        )
    squares, columns = ({key[i] for key in counts} for i in (0, 1))

    expected = [
        (square, column, counts[square, column])
        for square in squares
        for column in columns
    ]
    assert_rows_equal(
        uk_squares.grade_columns_from_data(spark, root, workspace), expected
    )
    assert workspace.table("land_grades").columns == ["index_id", *sorted(columns)]


def test_coverage_fractions_count_overlapping_area_once(spark, root, truth):
    chips_by_square = group_by_key(
        (square, (row.layer_name, geom))
        for row in truth.uk_polygons(*FLOODS)
        for square, geom in feature_chips(row.feature).items()
    )

    def compute_coverage(chips, required_layers):
        layers, geometries = zip(*chips)
        area = planar.area_where(
            geometries,
            lambda covering_indices: {layers[i] for i in covering_indices}
            >= required_layers,
        )
        return maps.zero_if_sliver(area) / 10_000

    expected = [
        (
            maps.square_name(square),
            *(
                compute_coverage(chips, required)
                for required in ({"warning"}, {"historic"}, set(FLOODS))
            ),
        )
        for square, chips in chips_by_square.items()
    ]
    assert_rows_equal(
        uk_squares.uk_cell_cover_shares(spark, root), expected, tolerance=1e-8
    )


def test_squares_roll_up_to_the_whole_grid(spark, root, truth):
    layers_by_parent = {("ALL", 0): []}
    for (col, row), layers in count_layer_features_by_square(
        truth.uk_polygons(*FLOODS, "land_class")
    ).items():
        parents = [
            (
                maps.square_name((col // 10**level, row // 10**level), 100 * 10**level),
                4 - level,
            )
            for level in (1, 2, 3)
        ]
        for parent in [*parents, ("ALL", 0)]:
            layers_by_parent.setdefault(parent, []).append(set(layers))
    expected = []
    for parent, squares in layers_by_parent.items():
        layer_sets = ({"warning"}, {"historic"}, set(FLOODS))
        n_warning, n_flooded, n_both = (
            sum(layers >= required for layers in squares) for required in layer_sets
        )
        expected.append(
            (
                *parent,
                len(squares),
                n_warning,
                n_flooded,
                n_both,
                n_both / n_flooded if n_flooded else None,
            )
        )
    assert_rows_equal(uk_squares.uk_grid_rollup(spark, root), expected)


def test_warning_areas_are_compacted_to_the_fewest_squares(spark, root, truth):
    covered = {
        square
        for row in truth.uk_polygons("warning")
        for square in subdivide_chips(feature_chips(row.feature), 10)
    }
    expected = []
    for side in (10, 100, 1000, 10_000, 100_000):
        children_by_parent = group_by_key(
            ((col // 10, row // 10), (col, row)) for col, row in covered
        )
        covered = {
            parent
            for parent, children in children_by_parent.items()
            if len(children) == 100
        }
        unmerged = [
            square
            for parent, children in children_by_parent.items()
            if parent not in covered
            for square in children
        ]
        expected += [(maps.square_name(square, side), side) for square in unmerged]
    assert_rows_equal(uk_squares.compact_warning_cells(spark, root), expected)


def test_metre_squares_are_counted_per_kilometre_square(spark, root, truth):
    masks = {layer: Counter() for layer in FLOODS}
    for row in truth.uk_polygons(*FLOODS):
        for square, geom in subdivide_chips(feature_chips(row.feature), 10).items():
            metre_chips = subdivide_chips({square: geom}, 1)
            masks[row.layer_name][square] |= sum(
                1 << (east % 10 * 10 + north % 10) for east, north in metre_chips
            )
    counts = Counter()
    for col, row in {*masks["warning"], *masks["historic"]}:
        warning_mask, flood_mask = (masks[layer][col, row] for layer in FLOODS)
        for index, mask in enumerate(
            (warning_mask, flood_mask, warning_mask & flood_mask)
        ):
            counts[(col // 100, row // 100), index] += mask.bit_count()
    expected = [
        (
            maps.square_name(square, 1000),
            layer_counts.total(),
            *(float(counts[square, index]) for index in range(3)),
        )
        for square, layer_counts in count_layer_features_by_square(
            truth.uk_polygons(*FLOODS), 1000
        ).items()
    ]
    # A corner chip whose area is exactly at the sliver threshold may be either kept or dropped.
    assert_rows_equal(
        uk_squares.uk_metre_cell_counts(spark, root), expected, tolerance=2
    )


def test_chip_estimates_are_within_25_percent(spark, root, truth):
    rows_by_layer = group_by_key((row.layer_name, row) for row in truth.uk_polygons())
    estimates = group_by_key(
        (row.layer_name, row)
        for row in collect_records(uk_squares.tessellation_size_estimate(spark, root))
    )

    assert estimates.keys() == rows_by_layer.keys()
    for layer, rows in rows_by_layer.items():
        counts = [
            sum(len(feature_chips(row.feature, 10**power)) for row in rows)
            for power in (5, 4, 3, 2)
        ]
        chips_10m = [
            chip
            for row in rows
            for chip in subdivide_chips(feature_chips(row.feature), 10).items()
        ]
        counts += [
            len(chips_10m),
            sum(
                100 if geom is None else len(subdivide_chips({square: geom}, 1))
                for square, geom in chips_10m
            ),
        ]
        actual = sorted(estimates[layer], key=lambda row: row.resolution)
        assert [row.est_chips for row in actual] == pytest.approx(
            counts, rel=0.25, abs=10
        )
        assert [row.est_chips for row in actual] == sorted(
            row.est_chips for row in actual
        )
        area = sum(planar.area(row.geom) for row in rows)
        expected = [
            (resolution, 10 ** (6 - resolution), len(rows), area)
            for resolution in range(1, 7)
        ]
        assert_rows_equal(
            [
                (row.resolution, row.side_m, row.n_features, row.area_m2)
                for row in actual
            ],
            expected,
            1e-4,
        )


def test_alert_area_lookup_uses_persisted_squares(spark, root, truth, workspace):
    layer_counts = count_layer_features_by_square(
        truth.uk_polygons(*FLOODS, "land_class")
    )
    expected = []
    for row in truth.uk_polygons("alert"):
        squares = feature_chips(row.feature)
        matched = [square for square in squares if square in layer_counts]
        with_warning, flooded = (
            {square for square in matched if layer_counts[square][layer]}
            for layer in FLOODS
        )
        expected.append(
            (
                row.feature_id,
                *map(
                    len,
                    (squares, matched, with_warning, flooded, flooded - with_warning),
                ),
            )
        )
    assert_rows_equal(
        uk_squares.alert_area_cell_lookup(spark, root, workspace), expected
    )
    assert workspace.table("uk_square_layers").count() == len(layer_counts)


def test_edge_adjacent_flooded_squares_form_a_zone(spark, root, truth):
    layer_counts = count_layer_features_by_square(truth.uk_features)
    flooded = {square for square in layer_counts if layer_counts[square]["historic"]}
    edges = [
        ((col, row), neighbour)
        for col, row in flooded
        for neighbour in flooded & {(col + 1, row), (col, row + 1)}
    ]
    expected = []
    for zone in planar.groups(flooded, edges):
        names = sorted(map(maps.square_name, zone))
        n_warning = sum(layer_counts[square]["warning"] > 0 for square in zone)
        expected += [(name, names[0], len(zone), n_warning) for name in names]
    assert_rows_equal(uk_squares.contiguous_flood_zones(spark, root), expected)

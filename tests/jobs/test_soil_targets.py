import json
import math

import pytest

from sedge.operators.summarise import LARGE_TALLY_THRESHOLD
from sedge.plans import soil_targets
from sedge.sources.tables import SOIL_TABLES
from tests.support import handmade, maps, planar
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.truth import (
    RATINGS,
    GroundTruth,
    group_by_key,
    judge_wkb,
    mean,
    deduplicate_by_key,
)


@pytest.fixture
def key_lists(tmp_path, root, truth, workspace):
    """Register the soil tables in the workspace and return a directory of JSON key lists."""
    for name in SOIL_TABLES:
        workspace.attach(root, name)
    for name in soil_targets.SAMPLE_TYPES:
        mukeys = [row.mukey for row in truth.sample_keys if row.sample_type == name]
        (tmp_path / f"{name}.json").write_text(json.dumps(mukeys))
    return str(tmp_path)


def test_builds_one_target_table_per_key_list(truth, workspace, key_lists):
    soil_targets.build_targets(workspace, key_lists, soil_targets.SAMPLE_TYPES)

    for name in soil_targets.SAMPLE_TYPES:
        targets_df, mukeys = workspace.table(f"targets_{name}"), truth.listed(
            name
        ) & set(truth.scored)
        expected = [
            (maps.format_hex_id(cell), *summary)
            for cell, summary in truth.summaries(mukeys).items()
        ]
        assert_rows_equal(targets_df.drop("wkb"), expected)

        areas_by_cell = group_by_key(
            (chip.cell, chip.area) for chip in truth.soil_chips if chip.mukey in mukeys
        )
        for row in collect_records(targets_df):
            chip, cell = planar.transform_points(
                judge_wkb(row.wkb)[1], maps.albers
            ), maps.parse_hex_id(row.cell_id)
            assert maps.point_to_hex(*planar.centroid(chip)) == cell
            assert pytest.approx(planar.area(chip), abs=0.01) in areas_by_cell[cell]


def test_high_cardinality_map_unit_is_summarised_exactly(workspace, tmp_path):
    tables = handmade.edge_case_tables()
    samples = {"all": range(100, 120), "test": [100, 107]}
    for cokey in range(10**6, 10**6 + LARGE_TALLY_THRESHOLD):
        tables["component"].append(
            (
                cokey,
                100,
                f"soil {cokey}",
                "No",
                None,
                "A",
                f"form {cokey % 700}",
                1,
                2,
                None,
                3,
            )
        )
        tables["comonth"].append((cokey, cokey, 1, "January", "Rare", None, None))
    for name, keys in samples.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(list(keys)))
    truth = GroundTruth(handmade.write_tables(tmp_path, **tables))

    result_df = soil_targets.soil_targets_per_sample(
        workspace, str(tmp_path), list(samples), root=truth.root
    )
    summaries = {name: truth.summaries(keys) for name, keys in samples.items()}
    assert any(chip.mukey == 100 for chip in truth.soil_chips)
    assert_rows_equal(
        result_df,
        [
            (name, maps.format_hex_id(cell), *row)
            for name in samples
            for cell, row in summaries[name].items()
        ],
    )


def test_rejects_unknown_sample_type_before_writing(workspace, tmp_path):
    with pytest.raises(ValueError, match="unknown sample type"):
        soil_targets.build_targets(workspace, str(tmp_path), ["all", "everything"])
    assert not workspace.has("targets_all")


def test_target_map_exports_each_cell_in_lon_lat(spark, root, truth, workspace):
    cells_df = soil_targets.soil_target_map(spark, root, workspace)

    assert_rows_equal(
        cells_df.drop("geojson"),
        [(maps.format_hex_id(cell), target) for cell, target in truth.targets.items()],
    )
    assert_rows_equal(
        spark.read.text(workspace.path("target_map")).toDF("geojson"),
        cells_df.select("geojson"),
    )
    for row in collect_records(cells_df):
        feature = json.loads(row.geojson)
        vertices = planar.points(
            planar.transform_points(feature["geometry"]["coordinates"], maps.albers)
        )
        assert feature["properties"] == {"cell_id": row.cell_id, "target": row.target}
        assert (
            max(
                map(
                    math.dist,
                    vertices,
                    maps.hex_vertices(maps.parse_hex_id(row.cell_id)),
                )
            )
            < 0.001
        )


def test_scored_polygons_and_chips_are_exported_in_lon_lat(
    spark, truth, workspace, key_lists
):
    rows = collect_records(
        soil_targets.export_soil_map_layers(
            workspace, key_lists, "all", root=truth.root
        )
    )
    mukeys = truth.listed("all")
    scores = group_by_key(
        (row.mukey, truth.scores[row.cokey])
        for row in truth.component
        if row.cokey in truth.scores
    )
    polygons = {
        str(row.objectid): row
        for row in truth.soil
        if row.mukey in mukeys and row.mukey in scores
    }
    expected = [
        ("polygons", key, mean(scores[row.mukey])) for key, row in polygons.items()
    ]
    expected += [
        ("chips", maps.format_hex_id(cell), summary[-1])
        for cell, summary in truth.summaries(mukeys).items()
    ]
    assert_rows_equal(
        [(row.layer_name, row.item_id, row.target) for row in rows], expected
    )

    chip_areas = group_by_key(
        (maps.format_hex_id(c.cell), c.area)
        for c in truth.soil_chips
        if str(c.objectid) in polygons
    )
    for row in rows:
        feature = json.loads(row.geojson)
        geom = planar.transform_points(feature["geometry"]["coordinates"], maps.albers)
        assert feature["properties"] == {"item_id": row.item_id, "target": row.target}
        assert all(
            (planar.signed_area(ring) > 0) == (not n)
            for part in geom
            for n, ring in enumerate(part)
        )
        areas = (
            chip_areas[row.item_id]
            if row.layer_name == "chips"
            else [planar.area(polygons[row.item_id].geom)]
        )
        assert pytest.approx(planar.area(geom), abs=0.1) in areas
    assert spark.read.text(workspace.path("soil_map", "polygons")).count() == len(
        polygons
    )


def test_area_weighted_targets(spark, root, truth):
    def weighted_mean(pairs, name):
        pairs = [
            (weight, getattr(row, name))
            for weight, row in pairs
            if getattr(row, name) is not None
        ]
        return (
            sum(weight * value for weight, value in pairs)
            / sum(weight for weight, _ in pairs)
            if pairs
            else None
        )

    weighted_rows_by_cell = group_by_key(
        (chip.cell, (chip.area * row.comppct_r / 100, row))
        for chip in truth.soil_chips
        for row in deduplicate_by_key(truth.scored.get(chip.mukey, ()), "cokey")
        if (row.comppct_r or 0) > 0
    )
    expected = []
    for cell, pairs in weighted_rows_by_cell.items():
        class_weights = group_by_key(
            (row.drainagecl, weight)
            for weight, row in pairs
            if row.drainagecl is not None
        )
        dominant_class = min(
            ((-round(sum(weights)), name) for name, weights in class_weights.items()),
            default=(0, None),
        )[1]
        means = weighted_mean(pairs, "target"), weighted_mean(pairs, "slope_r")
        expected.append(
            (
                maps.format_hex_id(cell),
                sum(weight for weight, _ in pairs),
                *means,
                dominant_class,
            )
        )
    assert_rows_equal(
        soil_targets.area_weighted_soil_targets(spark, root), expected, tolerance=1e-4
    )


def test_monthly_profile_flags_one_peak_per_cell(spark, root, truth):
    ratings = group_by_key(
        ((row.cokey, row.monthseq), RATINGS.get(row.flodfreqcl, 0))
        for row in truth.comonth
    )
    expected = []
    for cell, rows in truth.pairs().items():
        rating_keys = [
            (row.cokey, month)
            for row in rows
            for month in range(1, 13)
            if (row.cokey, month) in ratings
        ]
        scores_by_month = group_by_key(
            (month, mean(ratings[cokey, month])) for cokey, month in rating_keys
        )
        peak_month = min(
            (
                (-round(mean(scores), 6), month)
                for month, scores in scores_by_month.items()
            ),
            default=(0, 0),
        )[1]
        cell_id = maps.format_hex_id(cell)
        expected += [
            (cell_id, month, len(scores), mean(scores), month == peak_month)
            for month, scores in scores_by_month.items()
        ]
    assert_rows_equal(soil_targets.monthly_flood_profile(spark, root), expected)

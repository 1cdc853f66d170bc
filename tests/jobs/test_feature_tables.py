import math
from collections import Counter

import pytest

from sedge.plans import feature_tables
from sedge.workspace import Workspace
from tests.support import handmade, maps
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.truth import BANDS, count_layer_features_by_square


def test_train_and_test_tables_share_schema_and_use_disjoint_map_units(
    spark, root, truth, workspace
):
    road_lengths = Counter()
    stream_lengths = Counter()
    for lengths, lines in (
        (road_lengths, truth.road_lines),
        (stream_lengths, truth.water_lines),
    ):
        for line in lines:
            lengths.update(maps.line_length_by_hex(line.geom))
    units_by_split = {
        "train": truth.listed("sample") - truth.listed("test"),
        "test": truth.listed("test"),
    }
    expected = [
        (
            split,
            maps.format_hex_id(cell),
            *summary,
            *truth.weather(cell),
            road_lengths[cell],
            stream_lengths[cell],
        )
        for split, units in units_by_split.items()
        for cell, summary in truth.summaries(units).items()
    ]
    assert_rows_equal(
        feature_tables.train_test_feature_tables(spark, root, workspace),
        expected,
        tolerance=1e-5,
    )
    assert (
        workspace.table("features_train").dtypes
        == workspace.table("features_test").dtypes
    )


def test_resumed_build_produces_expected_tables(spark, root, truth):
    key_by_table = {
        "mupolygon": "objectid",
        "component": "cokey",
        "comonth": "comonthkey",
    }
    expected = [
        (
            name,
            len(getattr(truth, name)),
            len({getattr(row, key) for row in getattr(truth, name)}),
            0.0,
        )
        for name, key in key_by_table.items()
    ]
    weather_cells = {cell for cell, band in truth.cell_rain if band in BANDS}
    targets = [summary[-1] for summary in truth.summaries(truth.listed("all")).values()]
    square_counts = count_layer_features_by_square(
        truth.uk_polygons("warning", "historic", "land_class")
    ).values()
    warning_flags = [
        counts["warning"] > 0
        for counts in square_counts
        for _ in range((counts["warning"] or 1) * (counts["historic"] or 1))
    ]
    expected += [
        (
            "weather",
            len(weather_cells),
            len(weather_cells),
            math.fsum(truth.cell_rain.get((cell, 1), 0) for cell in weather_cells),
        ),
        ("targets_all", len(targets), len(targets), math.fsum(targets)),
        (
            "uk_flood_features",
            len(warning_flags),
            len(square_counts),
            float(sum(warning_flags)),
        ),
    ]
    assert_rows_equal(feature_tables.build_in_two_runs(spark, root), expected)


def test_restart_skips_committed_tables_and_rebuilds_incomplete_ones(
    spark, handmade_root, tmp_path
):
    def run_build(edition=1, root=handmade_root):
        return feature_tables.build_features(
            spark, root, workspace, stop_after="weather", edition=edition
        )

    def list_part_files(table):
        return {
            path.name for path in (tmp_path / "restarted.db" / table).glob("*/part-*")
        }

    workspace = Workspace(spark, str(tmp_path), "restarted")
    initial_rows = collect_records(run_build())
    initial_files = {
        row.table_name: list_part_files(row.table_name) for row in initial_rows
    }
    next((tmp_path / "restarted.db" / "weather").glob("*/_SUCCESS")).unlink()
    spark.sql("DROP TABLE restarted.comonth")

    assert_rows_equal(run_build(), initial_rows)
    assert [
        table
        for table in initial_files
        if list_part_files(table) != initial_files[table]
    ] == ["weather"]

    assert_rows_equal(run_build(edition=2), initial_rows)
    assert all(
        list_part_files(table) != initial_files[table] for table in initial_files
    )
    assert not any(
        row.n_rows
        for row in collect_records(
            run_build(edition=2, root=handmade.write_tables(tmp_path))
        )
    )


def test_targets_are_rebuilt_when_upstream_table_is_rewritten(
    spark, tmp_path, workspace
):
    root = handmade.write_tables(tmp_path)
    version_dirs = []
    for _ in range(2):
        feature_tables.build_features(
            spark, root, workspace, "all", stop_after="targets_all"
        )
        version_dirs.append(workspace.files("targets_all"))
        workspace.save(workspace.table("mupolygon"), "mupolygon")
    assert len(set(version_dirs)) == 2


def test_failed_rebuild_preserves_published_targets(spark, root, truth, caplog):
    expected = []
    for stage, units in (
        ("after_failure", truth.listed("sample_small")),
        ("after_retry", truth.listed("all")),
    ):
        pairs_by_cell = truth.pairs(units)
        for cell, summary in truth.summaries(units).items():
            expected.append(
                (
                    stage,
                    maps.format_hex_id(cell),
                    summary[-1],
                    len(pairs_by_cell[cell]) if "retry" in stage else None,
                )
            )
    assert_rows_equal(feature_tables.publish_targets_safely(spark, root), expected)
    assert "the rebuild of flood_targets failed" in caplog.text


@pytest.mark.parametrize(
    "arguments", [{"sample_type": "most"}, {"stop_after": "lunch"}]
)
def test_invalid_arguments_are_rejected_before_build_starts(
    spark, handmade_root, workspace, arguments
):
    with pytest.raises(ValueError, match="unknown"):
        feature_tables.build_features(spark, handmade_root, workspace, **arguments)
    assert not workspace.has("mupolygon")

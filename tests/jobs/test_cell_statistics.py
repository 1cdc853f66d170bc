import math
import statistics

from sedge.plans import cell_statistics
from tests.support import maps
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.truth import (
    BANDS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    group_by_key,
    mean,
    drop_nulls,
)


def test_targets_are_smoothed_over_two_rings(spark, root, truth):
    expected = []
    for cell, target in truth.targets.items():
        inner_ring = set(maps.hex_neighbours(cell))
        outer_ring = (
            {
                candidate
                for neighbour in inner_ring
                for candidate in maps.hex_neighbours(neighbour)
            }
            - inner_ring
            - {cell}
        )
        inner_targets, outer_targets = (
            drop_nulls(map(truth.targets.get, ring))
            for ring in (inner_ring, outer_ring)
        )
        smoothed = mean([target] * 4 + inner_targets * 2 + outer_targets)
        expected.append(
            (
                maps.format_hex_id(cell),
                target,
                len(inner_targets),
                len(outer_targets),
                mean(inner_targets),
                mean(outer_targets),
                smoothed,
            )
        )
    assert_rows_equal(cell_statistics.neighbourhood_targets(spark, root), expected)


def test_hotspots_match_getis_ord_statistic(spark, root, truth):
    n = len(truth.targets)
    global_mean = mean(truth.targets.values())
    stddev = statistics.pstdev(truth.targets.values() or [0])
    expected = []
    for cell, target in truth.targets.items():
        local_targets = [
            target,
            *drop_nulls(map(truth.targets.get, maps.hex_neighbours(cell))),
        ]
        w = len(local_targets)
        z_score = None
        label = "none"
        if w < n and stddev >= 1e-9:
            z_score = (sum(local_targets) - global_mean * w) / (
                stddev * math.sqrt((n * w - w * w) / (n - 1))
            )
            label = "hot" if z_score > 1.96 else "cold" if z_score < -1.96 else "none"
        expected.append((maps.format_hex_id(cell), target, w, z_score, label))
    assert_rows_equal(cell_statistics.flood_hotspots(spark, root), expected)


def test_numeric_features_are_profiled_and_correlated_with_target(spark, root, truth):
    feature_rows = [
        (*row[len(TEXT_COLUMNS) : -1], *truth.weather(cell), row[-1])
        for cell, row in truth.summaries().items()
    ]
    expected = []
    for col_index, name in enumerate(
        [*NUMERIC_COLUMNS, *(f"weather_band_{band}" for band in BANDS)]
    ):
        values, targets = (
            [row[i] for row in feature_rows if row[col_index] is not None]
            for i in (col_index, -1)
        )
        profile = [None] * 5
        if values:
            has_variance = (
                min(statistics.pstdev(values), statistics.pstdev(targets)) >= 1e-9
            )
            correlation = (
                statistics.correlation(values, targets) if has_variance else None
            )
            profile = [
                mean(values),
                min(values),
                max(values),
                statistics.pstdev(values),
                correlation,
            ]
        expected.append((name, len(values), len(feature_rows) - len(values), *profile))
    assert_rows_equal(
        cell_statistics.feature_target_correlations(spark, root), expected
    )


def test_leakage_is_classified_by_proximity_to_training_data(spark, root, truth):
    units_by_cell = {
        cell: set(keys)
        for cell, keys in group_by_key(
            (chip.cell, chip.mukey) for chip in truth.soil_chips
        ).items()
    }
    test_units = truth.listed("test")
    train_units = truth.listed("sample")
    expected = []
    for cell, cell_units in units_by_cell.items():
        if cell_units & test_units:
            n_train_neighbours = sum(
                bool(units_by_cell.get(neighbour, set()) & train_units)
                for neighbour in maps.hex_neighbours(cell)
            )
            leakage_checks = {
                "same_unit": cell_units & test_units & train_units,
                "same_cell": cell_units & train_units,
                "neighbour": n_train_neighbours,
                "none": True,
            }
            counts = (
                len(cell_units & test_units),
                len(cell_units & train_units),
                len(cell_units & test_units & train_units),
                n_train_neighbours,
            )
            expected.append(
                (
                    maps.format_hex_id(cell),
                    *counts,
                    next(filter(leakage_checks.get, leakage_checks)),
                )
            )
    assert_rows_equal(cell_statistics.split_leakage_cells(spark, root), expected)


def test_approx_cell_counts_per_drainage_class_are_within_tolerance(spark, root, truth):
    components_by_class = group_by_key(
        ("unknown" if row.drainagecl is None else row.drainagecl, row)
        for row in truth.component
    )
    rows = collect_records(cell_statistics.approx_cells_per_drainage_class(spark, root))

    assert sorted(row.drainagecl for row in rows) == sorted(components_by_class)
    for row in rows:
        units = {component.mukey for component in components_by_class[row.drainagecl]}
        exact_count = len(
            {chip.cell for chip in truth.soil_chips if chip.mukey in units}
        )
        assert row.n_components == len(
            {component.cokey for component in components_by_class[row.drainagecl]}
        )
        assert abs(row.approx_cells - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )

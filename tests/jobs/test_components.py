import json
import math
from urllib.parse import quote

from sedge.plans import components
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.truth import group_by_key, deduplicate_by_key


def test_holds_out_20_percent_of_each_stratum(spark, root, truth, workspace):
    split_df = components.stratified_component_holdout(spark, root, workspace)
    unique_components = deduplicate_by_key(truth.component, "cokey")
    assert_rows_equal(
        split_df.drop("split"),
        [
            (row.cokey, row.mukey, truth.scores.get(row.cokey, 0) > 0)
            for row in unique_components
        ],
    )

    rows = collect_records(split_df)
    for splits in group_by_key((row.any_flood, row.split) for row in rows).values():
        assert (
            splits.count("test")
            == round(len(splits) / 5)
            == len(splits) - splits.count("train")
        )
    for split in ("train", "test"):
        saved_df = workspace.table(f"component_{split}").select("cokey")
        assert_rows_equal(
            saved_df, [(row.cokey,) for row in rows if row.split == split]
        )


def test_key_list_overlap_is_computed_pairwise(spark, root, truth, tmp_path):
    key_lists = group_by_key((row.sample_type, row.mukey) for row in truth.sample_keys)
    for sample_type, mukeys in key_lists.items():
        stem = quote(sample_type, safe="").replace("_", "%5F") or "sample_type="
        (tmp_path / f"{stem}.json").write_text(json.dumps(mukeys, indent=1))
    polygon_keys = {row.mukey for row in truth.mupolygon}
    expected = [
        (
            a,
            b,
            len(key_lists[a]),
            len(keys),
            len(keys - polygon_keys),
            len(keys & set(key_lists[b])),
            keys <= set(key_lists[b]),
        )
        for a, keys in zip(key_lists, map(set, key_lists.values()))
        for b in key_lists
    ]
    assert_rows_equal(components.key_list_overlap(spark, root, str(tmp_path)), expected)


def test_join_audit_reports_first_stage_that_drops_map_unit(spark, root, truth):
    unique_components = deduplicate_by_key(truth.component, "cokey")
    stages = {
        "no_component": unique_components,
        "no_months": [row for row in unique_components if row.cokey in truth.scores],
        "no_polygon": truth.mupolygon,
        "no_usable_polygon": truth.soil,
    }
    expected = []
    for mukey in {
        row.mukey for row in truth.component + truth.mupolygon + truth.sample_keys
    }:
        counts = {
            drop_reason: sum(row.mukey == mukey for row in rows)
            for drop_reason, rows in stages.items()
        }
        outcome = next(
            (drop_reason for drop_reason, count in counts.items() if not count), "kept"
        )
        expected.append(
            (
                mukey,
                *counts.values(),
                outcome if mukey in truth.listed("all") else "not_listed",
            )
        )
    assert_rows_equal(components.soil_join_loss_audit(spark, root), expected)

import json

import pytest

from sedge import cli
from sedge.jobs import JOBS
from sedge.workspace import Workspace
from tests.support import maps
from tests.support.compare import assert_rows_equal
from tests.support.truth import GroundTruth


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert (
            f"usage: sedge {name}" in capsys.readouterr().out
            and name in parser.format_help()
        )


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert (
        parse(["soil_near_water", "--root", "raw", "--distance-m", "50"]).distance_m
        == 50.0
    )
    assert parse(
        ["load_vector_layers", "--root", "raw", "--layers", "roads", "comonth"]
    ).layers == ["roads", "comonth"]


def test_job_reads_tables_loaded_by_upstream_job(spark, handmade_root, tmp_path):
    truth = GroundTruth(handmade_root)
    output_args = ["--folder", str(tmp_path / "out"), "--schema", "from_the_shell"]
    (tmp_path / "sample_small.json").write_text(
        json.dumps(list(truth.listed("sample")))
    )

    cli.main(
        [
            "load_vector_layers",
            "--root",
            handmade_root,
            "--save",
            "loaded",
            *output_args,
        ]
    )
    cli.main(["soil_cell_targets", "--key-lists", str(tmp_path), *output_args])

    workspace = Workspace(spark, str(tmp_path / "out"), "from_the_shell")
    expected = [
        (maps.format_hex_id(cell), *row)
        for cell, row in truth.summaries(truth.listed("sample")).items()
    ]
    assert_rows_equal(workspace.table("targets_sample_small").drop("wkb"), expected)
    assert workspace.table("loaded").count() == 6

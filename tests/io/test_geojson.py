"""Tests that GeoJSON files yield the same rows at any block size. The malformed files are synthetic."""

import codecs
import json

import pyarrow as pa
import pytest

from sedge.sources import geojson
from tests.support.compare import assert_rows_equal, collect_records


def feature(feature_id):
    geometry = {
        "type": "Polygon",
        "coordinates": [[[feature_id, vertex] for vertex in range(feature_id % 7 * 3)]],
    }
    properties = {
        "note": ['é,{"type":"Feature"}', "]}[{", "\\", [{"features": []}, {}], '\\\\"'][
            feature_id % 5
        ]
    }
    members = [
        ("type", "Feature"),
        ("id", feature_id),
        ("properties", properties),
        ("geometry", geometry),
    ]
    return dict(members[feature_id % 2 :][:: 1 if feature_id % 3 else -1])


FEATURES = [feature(feature_id) for feature_id in range(15)]
LINES = [json.dumps(feature, ensure_ascii=False) for feature in FEATURES]
LISTED = ", ".join(LINES)
CUT = '{"type": "Feature", "geometry": {"ty'
HEADER = {
    "type": "FeatureCollection",
    "links": [{"name": "other"}],
    "crs": {"properties": {"name": "EPSG:27700"}},
}

# File name -> (content, expected layer name, expected features).
FILES = {
    "name_first.json": (
        json.dumps(HEADER | {"name": "Pasté", "features": FEATURES}, indent=1),
        "Pasté",
        FEATURES,
    ),
    "name_last.json": (
        json.dumps({"features": FEATURES} | HEADER | {"name": "Last"}),
        "Last",
        FEATURES,
    ),
    "marked.json": (
        f'{codecs.BOM_UTF8.decode()}{{"features":[{LISTED}]}}',
        "marked",
        FEATURES,
    ),
    "cut.json": (f'{{"features": [{LISTED}, {CUT}', "cut", [*FEATURES, CUT]),
    "cut_tail.json": (
        f'{{"features": [{LISTED}], "name": "Lo',
        "cut_tail",
        [*FEATURES, '], "name": "Lo'],
    ),
    "none.json": (json.dumps(HEADER | {"features": []}, indent=8), "none", []),
    "single.json": (json.dumps(FEATURES[3], indent=2), "single", FEATURES[3:4]),
    "lines.geojson": (
        "\r\n".join([*LINES[:5], "", CUT, *LINES[5:]]),
        "lines",
        [*FEATURES[:5], CUT, *FEATURES[5:]],
    ),
    "layer=a%2Fb/bad_start.txt": (
        "\n".join([CUT, *LINES, ""]),
        "a/b",
        [CUT, *FEATURES],
    ),
}


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return text


@pytest.mark.parametrize("name", FILES)
def test_parsed_features_are_independent_of_block_size(monkeypatch, name):
    monkeypatch.setattr(geojson, "_STEP_BYTES", 7)
    content, layer, expected = FILES[name]
    file = pa.BufferReader(content.encode())
    for block_bytes in (*range(1, 12), 50, 333, file.size(), 1 << 20):
        blocks = [
            block | geojson._summarise_block_depth(file, block)[0]
            for block in geojson._split_into_blocks(file, name, block_bytes)
        ]
        blocks = geojson._resolve_block_states(file, blocks)
        assert {block["layer_name"] for block in blocks} == {layer}
        assert [
            try_parse_json(row["feature"])
            for block in blocks
            for row in geojson._read_block_features(file, block)
        ] == expected


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    layers_dir = tmp_path_factory.mktemp("layers")
    for name, (content, *_) in (
        FILES | {"_temporary/a.json": FILES["marked.json"]}
    ).items():
        (layers_dir / name).parent.mkdir(exist_ok=True)
        (layers_dir / name).write_bytes(content.encode())
    return str(layers_dir)


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_reads_mixed_layouts_from_one_directory(spark, folder, block_bytes):
    rows = collect_records(geojson.read_layers(spark, folder, block_bytes=block_bytes))
    expected = [
        (f["id"] if f in FEATURES else None, layer, f)
        for _, layer, features in FILES.values()
        for f in features
    ]
    assert_rows_equal(
        [(row.feature_id, row.layer_name, try_parse_json(row.feature)) for row in rows],
        expected,
    )


def test_filters_layers_by_name_and_raises_on_missing_layer(spark, folder):
    rows = collect_records(
        geojson.read_layers(spark, folder, ["Last", "cut", "none"], renumber=True)
    )
    assert len({row.feature_id for row in rows}) == len(rows) == 2 * len(FEATURES) + 1
    with pytest.raises(ValueError, match=r"holds the layers \['name_last'\]"):
        geojson.read_layers(spark, folder, ["Last", "name_last"])

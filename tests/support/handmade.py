"""Small raw tables that cover edge cases. All data is synthetic, including the corrupt bytes and malformed text."""

import itertools
import json
import math
import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sedge.sources.tables import SCHEMAS
from tests.support import formats, maps, planar
from tests.support.odd_shapes import POLYGONS
from tests.support.planar import rectangle

START = datetime(2024, 1, 1, tzinfo=UTC)
# Test coordinates are offsets in metres from these origins, in EPSG:5070 and the British National Grid.
US_ORIGIN = (1_500_000, 2_300_000)
UK_ORIGIN = (399_000, 199_000)


def write_table(root, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, f"{root}/{name}.parquet", row_group_size=64)


def write_tables(root, **tables):
    """Write every raw table under ``root``. Omitted tables are written with no rows."""
    for name in SCHEMAS:
        write_table(root, name, tables.get(name, ()))
    return str(root)


def edge_case_tables():
    rng = random.Random(7)
    component, comonth = _components(rng)
    return {
        "mupolygon": _make_soil_polygons(rng),
        "component": component,
        "comonth": comonth,
        "sample_keys": _make_sample_keys(),
        "roads": _make_roads(),
        "hydrography": _build_hydrography_rows(rng),
        "raster_tiles": _build_raster_tile_rows(rng),
        "uk_features": _build_uk_feature_rows(rng),
        "uk_feature_changes": _build_uk_change_rows(rng),
        "listing_pages": _build_listing_page_rows(),
        "landed_files": _build_landed_file_rows(),
    }


def hours_after_start(hours):
    return START + timedelta(hours=hours)


def in_albers(x, y):
    return float(US_ORIGIN[0] + x), float(US_ORIGIN[1] + y)


def in_degrees(x, y):
    return maps.from_albers(*in_albers(x, y))


def in_britain(x, y):
    return UK_ORIGIN[0] + x, UK_ORIGIN[1] + y


def random_ring(rng, x, y, radius, corners=24):
    """Generate a random simple ring, usually concave, around ``(x, y)``."""
    angles = [2 * math.pi * i / corners for i in range(corners)]
    radii = [radius * rng.uniform(0.5, 1) for _ in angles]
    ring = [
        (round(x + r * math.cos(a), 2), round(y + r * math.sin(a), 2))
        for a, r in zip(angles, radii)
    ]
    return ring + ring[:1]


def polygon_wkb(geom, transform=in_albers, **wkb_options):
    geom_type = formats.POLYGON if len(geom) == 1 else formats.MULTI_POLYGON
    return formats.wkb(
        geom_type, planar.transform_points(geom, transform), **wkb_options
    )


def line_wkb(*parts, **wkb_options):
    geom_type = formats.LINE if len(parts) == 1 else formats.MULTI_LINE
    return formats.wkb(
        geom_type,
        planar.transform_points([[part] for part in parts], in_degrees),
        **wkb_options,
    )


def feature(geom, transform=in_britain, **properties):
    parts = planar.transform_points(geom, transform)
    geom_type, coordinates = (
        ("Polygon", parts[0]) if len(parts) == 1 else ("MultiPolygon", parts)
    )
    geometry = {"type": geom_type, "coordinates": coordinates}
    return json.dumps(
        {"type": "Feature", "properties": properties, "geometry": geometry}
    )


def _make_soil_polygons(rng):
    transforms = {
        5070: in_albers,
        4326: in_degrees,
        3857: lambda x, y: maps.mercator(*in_degrees(x, y)),
    }
    corners = {
        (i, j): (900 * i + rng.uniform(-200, 200), 900 * j + rng.uniform(-200, 200))
        for i, j in itertools.product(range(13), range(10))
    }
    rows = []
    for n, (i, j) in enumerate(itertools.product(range(12), range(9))):
        ring = [corners[i + di, j + dj] for di, dj in rectangle(0, 0, 1, 1)][
            :: 1 if n % 3 else -1
        ]
        srid = 4326 if n % 7 == 0 else 3857 if n % 11 == 0 else 5070
        mukey = 100 if n % 3 == 1 else 101 + i // 3 * 3 + j // 3
        rows.append(
            (mukey, polygon_wkb([[ring]], transforms[srid], order="<>"[n % 2]), srid)
        )

    filled_hole = rectangle(20_000, 1000, 20_600, 1500)
    edge_cases = [
        (
            113,
            [
                [
                    rectangle(10_500, -1000, 24_000, 9000),
                    rectangle(13_000, 1500, 19_000, 7000),
                    filled_hole,
                ]
            ],
        ),
        (114, [[filled_hole]]),
        (
            114,
            [
                [random_ring(rng, 3000, 3000, 2500, 60)],
                [random_ring(rng, 8000, 9500, 700)],
            ],
        ),
        *[(mukey, [[rectangle(2000, 2000, 2800, 2600)]]) for mukey in (101, 101, 115)],
        (-5, [[random_ring(rng, 70_000, 40_000, 2000)]]),
        (2**62, [[rectangle(24_000, 3000, 60_000, 3300)]]),
        (116, [[rectangle(-3000, 0, -2000, 900)]]),
        (117, [[rectangle(-3000, 2000, -2000, 2900)]]),
        (118, POLYGONS["bow tie"][1]),
    ]
    rows += [(mukey, polygon_wkb(geom), 5070) for mukey, geom in edge_cases]
    for n, (_, geom) in enumerate(POLYGONS.values()):
        rows.append(
            (
                110,
                polygon_wkb(geom, lambda x, y, n=n: in_albers(x + 900 * n, y - 2500)),
                5070,
            )
        )
    square = [[rectangle(0, 10_000, 1000, 11_000)]]
    rows += [
        (
            101,
            polygon_wkb(
                [[maps.hex_vertices(maps.point_to_hex(*in_albers(5000, 13_000)))]],
                lambda x, y: (x, y),
            ),
            5070,
        ),
        (101, polygon_wkb(square, in_degrees, with_z=True), 4326),
        (101, polygon_wkb(POLYGONS["bow tie"][1], in_degrees), 4326),
        (101, polygon_wkb([[rectangle(190, 40, 191, 41)]], lambda x, y: (x, y)), 4326),
        *[(101, polygon_wkb(square), srid) for srid in (None, 0, 27700)],
        *[
            (118, wkb, 5070)
            for wkb in (None, b"", polygon_wkb(square)[:-9], line_wkb([(0, 0), (5, 5)]))
        ],
    ]
    survey_areas = ["NY001", "NY003", "ny001"]
    return [(n + 1, survey_areas[n // 5 % 3], "Aa", *row) for n, row in enumerate(rows)]


def _components(rng):
    labels = ["None", "Very rare", "Rare", "Occasional", "Frequent", "Very frequent"]
    unrecognised_labels = [None, "Common", " Frequent", "RARE"]
    names = ["Alder", "alder", "Alder ", "", "Émile", "Ａ", "\U0001f30a", None]
    drainage = ["Well drained", "Poorly drained", "unknown", None]
    component, comonth = [], []
    for mukey in [*range(100, 116), 117, 118, 119, -5, 2**62]:
        for _ in range(rng.randint(1, 4)):
            cokey = 1000 + len(component)
            is_flood_prone = mukey % 3 == 2
            text_values = [
                rng.choice(values)
                for values in (
                    names,
                    ["Yes", "No"],
                    drainage,
                    "ABC",
                    [None, "flat " * 300],
                )
            ]
            numeric_values = [
                rng.choice([None, 0, 15, 40, 85]),
                rng.choice([None, rng.uniform(0, 3 if is_flood_prone else 20)]),
            ]
            component.append(
                (
                    cokey,
                    mukey,
                    *text_values,
                    *numeric_values,
                    rng.uniform(50, 600),
                    None,
                )
            )
            for month in rng.sample(
                [*range(1, 13), 3, 0, None], 0 if mukey == 117 else rng.randint(1, 14)
            ):
                label = rng.choice(
                    labels[3:] * 5 + unrecognised_labels
                    if is_flood_prone
                    else labels[: mukey % 4] + unrecognised_labels
                )
                comonth.append((len(comonth), cokey, month, "May", label, None, None))
    comonth.append((len(comonth), 9999, 1, None, "Frequent", "Long", "None"))
    return component + component[::5], comonth + comonth[::9]


def _make_sample_keys():
    keys_by_sample_type = {
        "all": [*range(100, 112), *range(113, 120), 101, -5, 2**62, 555],
        "sample": [*range(100, 109), 100, 113],
        "test": [107, 108, 109, 110, 114, 556],
        "sample_small": [101, 102],
        "Sample ": [101],
        "": [102, 555],
        "_trial/é 100%": [112, 112],
    }
    return [
        (mukey, sample_type)
        for sample_type, keys in keys_by_sample_type.items()
        for mukey in keys
    ]


def _make_roads():
    def junction(i, j):
        return 2100 * i + 37 * j, 1900 * j + 23 * i

    rows = [("S1100", line_wkb([junction(0, j) for j in range(5)]))]
    for i, j in itertools.product(range(8), range(5)):
        mtfcc = ["S1200", "S1400", None, "s1100"][(i + j) % 4]
        rows.append(
            (mtfcc, line_wkb([junction(i, j), junction(i + 1, j)], order="<>"[i % 2]))
        )
    rows += [
        rows[3],
        (
            "S1400",
            line_wkb(
                [junction(8, 0), junction(8, 1)],
                [junction(8, 3), (30_000, 3100), (61_000, 3200)],
            ),
        ),
        # Roads that overlap a stream, end on one, and cross one repeatedly.
        (
            "S1400",
            line_wkb([(0, 500), (1000, 1000), (2000, 1500), (3000, 1200), (3100, 100)]),
        ),
        ("S1400", line_wkb([(4000, 100), (5000, 2500)])),
        (
            "S1400",
            line_wkb(
                [(5200, 4000), (5600, 1000), (5600, 1000), (6100, 4000), (6600, 1000)]
            ),
        ),
        # A road along the boundary of a flood-prone polygon, and two isolated roads.
        ("S1200", line_wkb([(0, 10_000), (1000, 10_000), (1500, 10_000)])),
        ("S1400", line_wkb([(-40_000, 0), (-39_000, 200)])),
        ("S1400", line_wkb([(-45_000, 0), (-45_000, 0.004)])),
    ]
    invalid_wkbs = [
        None,
        rows[0][1][:-3],
        line_wkb(),
        line_wkb([(5, 5), (5, 5)]),
        line_wkb([(0, 0), (9, 9)], [(1, 1)]),
    ]
    invalid_wkbs += [
        formats.wkb(formats.LINE, [[[(-77.0, 42.0), end]]])
        for end in ((-77.0, 95.0), (math.nan, 42.0))
    ]
    rows += [("S1100", wkb) for wkb in invalid_wkbs]
    rows = [(500 - n, "roads.zip", None, "M", *row) for n, row in enumerate(rows)]
    return rows + rows[::6]


def _build_hydrography_rows(rng):
    lines = [
        [[(1000, 1000), (2000, 1500), (3000, 1200)]],
        [[(2500, 4000), (2700, 3000)], [(2750, 2500), (3000, 1200)]],
        [[(3000, 1200), (5000, 2500)]],
        # A braided channel, a three-edge cycle, a self-loop, and an outflow from the cycle.
        [[(5000, 2500), (6000, 3000), (7000, 2500)]],
        [[(5000, 2500), (6000, 2000), (7000, 2500)]],
        [[(7000, 2500), (8000, 3000)]],
        [[(8000, 3000), (8000, 2050)]],
        [[(8000, 2050), (7000, 2500)]],
        [[(8000, 3000), (8300, 3300), (7900, 3400), (8000, 3000)]],
        [[(8000, 2050), (9500, 600)]],
        # One line inside a soil polygon's hole, and one fully contained in a soil polygon.
        [[(13_060, 3000), (14_000, 3500)]],
        [[(22_000, 5000), (22_100, 5100)]],
    ]
    rows = [
        ("line", line_wkb(*parts, with_z=n % 2 == 1))
        for n, parts in enumerate(lines + lines[-1:])
    ]
    areas = [
        [[random_ring(rng, 1500, 6500, 1800), rectangle(1300, 6300, 1700, 6700)]],
        [[random_ring(rng, 2500, 7000, 1200)]],
        [[rectangle(-9000, -4000, -1500, 1400)]],
        [[rectangle(22_000, 7000, 22_100, 7100)]],
        POLYGONS["bow tie"][1],
    ]
    rows += [("area", polygon_wkb(geom, in_degrees)) for geom in areas + areas[:1]]
    rows += [
        ("area", rows[0][1]),
        ("line", rows[-1][1]),
        ("Line", rows[0][1]),
        ("line", None),
        ("area", None),
    ]
    return [
        (90 - n, layer, None, 460, START, wkb) for n, (layer, wkb) in enumerate(rows)
    ]


def _build_raster_tile_rows(rng):
    west, north = (round(degrees, 2) for degrees in in_degrees(-2000, 10_000))
    rows = []

    def sample_rainfall(band, nodata):
        edge_case = rng.choice([None, math.nan, math.inf, nodata, 0.0, 1.0, 25.0])
        return (
            edge_case
            if rng.random() < 0.1
            else round(rng.expovariate(1 / (1 + band % 4 * 4)), 1)
        )

    for band, col, row in itertools.product(
        [0, *range(1, 12), 13, 14], range(2), range(2)
    ):
        nodata, lon_offset = [-999.0, None][col], 360 * row
        grid_spec = (
            west + 0.08 * col + lon_offset,
            north - 0.06 * row,
            0.01,
            0.01,
            8,
            6,
        )
        rows.append(
            (
                f"rain_{row}.nc",
                "precip",
                band,
                *grid_spec,
                nodata,
                [sample_rainfall(band, nodata) for _ in range(48)],
            )
        )
    classes = [11, 21, 24, 41, 43, 81, 82, 90, 95, 31, 255, 0, 256, 41.5, -1, None]
    rows += [
        (
            "coarse.nc",
            "precip",
            2,
            west + 0.013,
            north - 0.007,
            0.03,
            0.02,
            3,
            2,
            0.0,
            [0.0, 4, 30, 5, 6, 7],
        ),
        ("rain_0.nc", "precip", 20, west, north, 0.01, 0.01, 2, 2, None, None),
        ("rain_0.nc", "precip", 1, west, north, 0.01, 0.01, 2, 2, None, [40.0] * 3),
        ("rain_0.nc", "precip", 1, west, north, 0.0, 0.01, 2, 2, None, [40.0] * 4),
        ("rain_0.nc", "precip", 1, west, north, 0.01, 0.01, -2, -2, None, [40.0] * 4),
        ("rain_0.nc", "precip", 21, west, north, 0.01, 0.01, 0, 0, None, []),
        (
            "rain_0.nc",
            "precip",
            22,
            west,
            north,
            0.01,
            0.01,
            1,
            2,
            math.nan,
            [None, math.nan],
        ),
        ("rain_0.nc", "Precip", 1, west, north, 0.01, 0.01, 2, 2, None, [40.0] * 4),
        *[
            (
                "cover.tif",
                "land_cover",
                band,
                west,
                north,
                0.004,
                0.004,
                20,
                20,
                0.0,
                rng.choices(classes, k=400),
            )
            for band in (1, 2)
        ],
    ]
    rows = [
        (n, *row, hours_after_start(rng.randrange(96))) for n, row in enumerate(rows)
    ]
    return rows + rows[::7] + rows[-2:]


def _build_uk_feature_rows(rng):
    grades = [
        "Grade 1",
        "Grade 2",
        "Grade 2",
        "Grade 3",
        "Urban",
        "Non Agricultural",
        "grade 2",
        "Grade 5 ",
    ]
    grades += ["Grade 3a/b.`é", "\U0001f30a", "", "unknown", None]
    rows = []
    for i, j in itertools.product(range(6), range(5)):
        parcel = rectangle(
            350 * i, 400 * j, 350 * i + 350 + 40 * (i == j), 400 * j + 400
        )
        rows.append(
            (
                "land_class",
                feature([[parcel]], alc_grade=grades[(i // 2 + 3 * j) % len(grades)]),
            )
        )
    for n in range(30):
        ring = random_ring(
            rng, rng.uniform(0, 2200), rng.uniform(0, 2000), rng.uniform(40, 300)
        )
        layer = ["warning", "historic", "historic", "warning", "alert"][n % 5]
        rows.append(
            (
                layer,
                feature(
                    [[ring]],
                    qdial=rng.choice(["007", 'a "b"\\', None]),
                    name="Brook\né",
                ),
            )
        )
    for n, (name, (_, geom)) in enumerate(POLYGONS.items()):
        if name != "not a number":
            translated = planar.transform_points(
                geom, lambda x, y, n=n: (x + 250 * n, y - 700)
            )
            rows.append(
                (["warning", "historic", "land_class"][n % 3], feature(translated))
            )

    def identity(x, y):
        return x, y

    square = [[rectangle(500, 500, 800, 700)]]
    angles = [2 * math.pi * (step % 400) / 400 for step in range(401)]
    ellipse = [
        [
            [
                (
                    round(3000 + 420 * math.cos(angle), 2),
                    round(900 + 310 * math.sin(angle), 2),
                )
                for angle in angles
            ]
        ]
    ]
    reordered = dict(
        reversed(
            json.loads(
                feature(square, lambda x, y: (*in_britain(x, y), 12.5), qdial="01")
            ).items()
        )
    )
    rows += [
        *[("warning", feature(square, qdial=f"0{n}")) for n in range(3)],
        *[
            ("historic", feature(geom))
            for geom in (square, square, ellipse, [[rectangle(800, 500, 1300, 600)]])
        ],
        *[
            ("warning", feature([[rectangle(west, 3000, east, 4000)]]))
            for west, east in ((1000, 1555), (1555, 2130))
        ],
        ("warning", json.dumps(reordered, indent=1)),
        ("Warning", feature(square)),
        *[
            (layer, feature([[rectangle(-150, -50, 250, 120)]], identity))
            for layer in ("warning", "historic")
        ],
        *[
            (layer, feature([[rectangle(-900, 0, -500, 300)]], identity))
            for layer in ("warning", "historic", "alert")
        ],
        rows[0],
    ]
    valid_json = feature(square, qdial="9")
    invalid_geometries = [
        "null",
        '{"type": "Point", "coordinates": [1, 2]}',
        '{"type": "Polygon", "coordinates": [[1, 2], [3, 4]]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [5], [5, 5], [0, 0]]]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [5, null], [5, 5], [0, 0]]]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [5, "0"], [5, 5], [0, 0]]]}',
        '{"type": "Polygon"}',
    ]
    invalid_features = [
        None,
        "",
        "[1]",
        "{}",
        valid_json[:-1],
        valid_json[:90],
        valid_json + "}",
    ]
    invalid_features += [
        f'{{"type": "Feature", "properties": null, "geometry": {geometry}}}'
        for geometry in invalid_geometries
    ]
    return [
        (n + 1, *row)
        for n, row in enumerate(rows + [("warning", text) for text in invalid_features])
    ]


def _build_uk_change_rows(rng):
    rows = []
    for _ in range(60):
        valid_json = feature(
            [[random_ring(rng, rng.uniform(0, 900), rng.uniform(0, 900), 200, 8)]]
        )
        change_kind = rng.choice(["upsert", "upsert", "upsert", "delete", "UPSERT"])
        payload = (
            None
            if change_kind == "delete"
            else rng.choice([valid_json] * 6 + [None, valid_json[:60]])
        )
        layer = rng.choice(["warning", "warning", "historic", "land_class"])
        offset_hours = rng.randrange(6) * 0.75
        feature_id = rng.choice([*range(28, 42), 900, 901, 902])
        rows.append(
            (
                feature_id,
                layer,
                change_kind,
                hours_after_start(offset_hours),
                hours_after_start(rng.randrange(240)),
                payload,
            )
        )
    rows = [
        (n, *row)
        for n, row in enumerate([*rows, (903, "warning", "delete", START, START, None)])
    ]
    return rows + rows[::8]


def _build_listing_page_rows():
    def render_link(name):
        return f'<tr><td><a href="{name}">{name}</a></td></tr>'

    first, second, third = (
        render_link(f"tl_rd22_3600{n}_roads.zip") for n in (1, 3, 5)
    )
    pages = [
        "\n".join(
            [
                third,
                "  <table> ",
                first,
                render_link("tl_rd22_42001.zip"),
                first,
                "</table>",
                third,
            ]
        ),
        "\r\n".join(
            [
                "<table>",
                "",
                first + second,
                "tl_rd22_36 bare",
                "<table>",
                "</table>",
                third,
                "</table>",
            ]
        ),
        "\r".join(
            [
                "é ",
                "<table>",
                render_link("TL_RD22_36001.zip"),
                'href="tl_rd22_36&amp;',
                third,
                "</table>",
            ]
        ),
        "\n".join(["</table>", "<table>", first, "</table>"]),
        "\n".join(["\t<table>", first, "</table>"]),
        "\n".join(["<table>", first]),
        "<table>\n</table>",
        "",
        None,
    ]
    return [
        (n, f"https://example.org/{n}/", hours_after_start(n // 2), page)
        for n, page in enumerate(pages)
    ]


def _build_landed_file_rows():
    lines_shp = formats.encode_shp(
        3,
        [
            [[(-77.0, 42.0), (-76.5, 42.5)]],
            None,
            [[(1, 1), (2, 2)], [(3, 3), (4, 4), (5, 3)]],
        ],
    )
    roads_dbf = formats.encode_dbf(
        ["LINEARID", "FULLNAME", "MTFCC"],
        [["01", " Rue Émile", "S1400"]] * 2 + [[""] * 3],
    )
    roads_zip = formats.encode_zip({"roads.shp": lines_shp, "roads.dbf": roads_dbf})
    shell = rectangle(0, 0, 9, 9)[::-1]
    hole = rectangle(1, 1, 8, 8)
    inner_shell = rectangle(2, 2, 7, 7)[::-1]
    inner_hole = rectangle(3, 3, 4, 4)
    areas_shp = formats.encode_shp(
        5, [[shell], None, [inner_hole, shell, inner_shell, hole]]
    )
    water_dbf = formats.encode_dbf(
        ["PERM_ID", "GNIS_NAME", "FTYPE"],
        [["a", "Pond", " 390"], ["b", "", ""], ["c", "", "4"]],
    )
    rain = np.array([[[1, 2, -999], [4, np.nan, 6]], [[7, 8, 9], [10, 11, 12]]], ">f4")
    base_variables = {
        "lat": (["lat"], np.array([42.0, 42.1], ">f8"), {}),
        "lon": (["lon"], np.array([283.0, 283.1, 283.2], ">f8"), {}),
        "gauge_count": (["time", "lat", "lon"], np.ones((2, 2, 3), ">i2"), {}),
    }
    precip = {
        "precip": (
            ["time", "lat", "lon"],
            rain,
            {"missing_value": np.array([-999], ">f4")},
        )
    }
    weather_nc = formats.encode_netcdf(
        base_variables | precip,
        {"title": "Rain", "title 2": "é", "version": np.array([2], ">i4")},
    )
    files = {
        "road/shapefile/tl_rd22_36001_roads.zip": roads_zip,
        "road/shapefile/copy 50% [a+b].zip": roads_zip,
        "road/shapefile/_copy.zip": roads_zip,
        "road/shapefile/tl_rd22_36003_roads.zip.tmp": roads_zip,
        "road/shapefile/tl_rd22_36005_roads.zip": b"",
        "road/shapefile/cut.zip": roads_zip[:-30],
        "road/shapefile/no_attributes.zip": formats.encode_zip(
            {"roads.shp": lines_shp}
        ),
        "road/shapefile/upper.ZIP": roads_zip,
        "hydrography/data/a/water_area.shp": areas_shp,
        "hydrography/data/a/water_area.dbf": water_dbf,
        "hydrography/data/a/water_area.shx": b"index",
        "hydrography/data/a/water_area.shp.xml": b"<notes/>",
        "hydrography/data/a/water_area.old.shp": areas_shp,
        "hydrography/data/a/water_line.shp": lines_shp,
        "hydrography/data/a/water_line.dbf": water_dbf,
        "hydrography/data/a/water_line.shx": b"",
        "hydrography/data/a/water_line_codes.dbf": water_dbf,
        "hydrography/data/a/water_line.d/notes.txt": b"notes",
        "hydrography/data/b/water_area.shp": areas_shp,
        "hydrography/data/b/water_line.shp": lines_shp[:-5],
        "hydrography/data/b/water_line.dbf": water_dbf,
        "hydrography/data/b/water_line.shx": b"index",
        "hydrography/data/c/water_line.shp": lines_shp,
        "hydrography/data/c/water_line.dbf": water_dbf[:-20],
        "hydrography/data/c/water_area.dbf": water_dbf,
        "weather/data/rain.nc": weather_nc,
        "weather/data/gauges.nc": formats.encode_netcdf(base_variables, {}),
        "weather/data/cut.nc": weather_nc[:-4],
        "weather/data/empty.nc": b"",
        "weather/data/rain.NC": weather_nc,
        "weather/data.d/NOTES": b"notes",
        "Légende.TÉXT": b"notes",
    }
    return [
        (path, len(content), hours_after_start(n * 7 % 11 / 7), content)
        for n, (path, content) in enumerate(files.items())
    ]

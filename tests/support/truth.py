"""Load raw tables into plain Python lists and compute brute-force reference results shared by many jobs."""

import json
import math
from collections import Counter, defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support import formats, maps, planar

RATINGS = {
    "Very frequent": 5,
    "Frequent": 4,
    "Occasional": 3,
    "Rare": 2,
    "Very rare": 1,
}
TEXT_COLUMNS = ["compname", "majcompflag", "drainagecl", "hydgrp", "geomdesc"]
NUMERIC_COLUMNS = ["comppct_r", "slope_r", "elev_r", "airtempa_r"]
BANDS = range(1, 10)


def group_by_key(pairs):
    """Group ``(key, value)`` pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def drop_nulls(values):
    return [value for value in values if value is not None]


def mean(values):
    values = drop_nulls(values)
    return math.fsum(values) / len(values) if values else None


def most_common_value(values):
    counts = Counter(drop_nulls(values))
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def deduplicate_by_key(rows, key):
    return list({getattr(row, key): row for row in rows}.values())


def with_fields(row, **fields):
    return SimpleNamespace(**vars(row) | fields)


@cache
def judge_wkb(content):
    """Parse a WKB polygon and return its validation status and geometry."""
    geom_type, geom = formats.read_wkb(content)
    if geom_type in (formats.POLYGON, formats.MULTI_POLYGON):
        return planar.verdict(geom), geom
    return (
        "missing" if content is None else "wrong_type" if geom_type else "unreadable"
    ), None


@cache
def judge_feature(text):
    """Parse and validate a GeoJSON Feature.

    The result has the fields ``verdict``, ``properties`` (None unless ``text`` is a JSON object), ``kind`` and ``geom``.
    """
    result = SimpleNamespace(
        verdict="missing" if text is None else "unreadable",
        properties=None,
        kind=None,
        geom=None,
    )
    try:
        feature = json.loads(text)
        result.properties = feature.get("properties") or {}
        if feature.get("geometry") is None:
            return with_fields(result, verdict="missing")
        result.kind = feature["geometry"]["type"]
        if result.kind not in ("Polygon", "MultiPolygon"):
            return with_fields(result, verdict="wrong_type")
        coords = feature["geometry"]["coordinates"]
        geom = planar.transform_points(
            [coords] if result.kind == "Polygon" else coords,
            lambda x, y, *_: (x + 0.0, y + 0.0),
        )
    except (ValueError, TypeError, AttributeError, KeyError):
        return result
    return with_fields(result, verdict=planar.verdict(geom), geom=geom)


@cache
def feature_chips(text, side=100):
    feature = judge_feature(text)
    return (
        maps.clip_to_grid_squares(feature.geom, side)
        if feature.verdict == "valid"
        else {}
    )


def count_layer_features_by_square(features, side=100):
    """Count the features with a chip in each grid square, grouped by layer."""
    layers_by_square = group_by_key(
        (square, row.layer_name)
        for row in features
        for square in feature_chips(row.feature, side)
    )
    return {
        square: Counter(layer_names) for square, layer_names in layers_by_square.items()
    }


def has_pixels(tile):
    dimensions = (tile.n_cols, tile.n_rows, tile.pixel_width, tile.pixel_height)
    return (
        tile.pixels is not None
        and min(dimensions) > 0
        and len(tile.pixels) == tile.n_cols * tile.n_rows
    )


@cache
def _build_location_fields(lon, lat):
    point = maps.albers(lon, lat)
    return {"lon": lon, "lat": lat, "point": point, "cell": maps.point_to_hex(*point)}


def get_valid_pixels(tiles):
    valid_pixels = []
    for tile in filter(has_pixels, tiles):
        for index, value in enumerate(tile.pixels):
            if value is not None and math.isfinite(value) and value != tile.nodata:
                row, col = divmod(index, tile.n_cols)
                lon = tile.west + (col + 0.5) * tile.pixel_width
                lat = tile.north - (row + 0.5) * tile.pixel_height
                location = _build_location_fields(lon - 360 if lon > 180 else lon, lat)
                valid_pixels.append(
                    SimpleNamespace(
                        tile=tile, row=row, col=col, value=value, **location
                    )
                )
    return valid_pixels


def _has_valid_coordinates(geom):
    return all(abs(lon) <= 180 and abs(lat) <= 90 for lon, lat in planar.points(geom))


def _get_valid_lines(rows):
    lines = []
    for row in rows:
        geom_type, geom = formats.read_wkb(row.geom_0)
        is_line = (
            geom_type in (formats.LINE, formats.MULTI_LINE)
            and geom
            and _has_valid_coordinates(geom)
        )
        if is_line and all(len(set(part)) > 1 for part in planar.rings(geom)):
            lines.append(
                with_fields(
                    row, stored=geom, geom=planar.transform_points(geom, maps.albers)
                )
            )
    return lines


class GroundTruth:
    """Expose each table under ``root`` as a lazily loaded attribute, along with derived reference results."""

    def __init__(self, root):
        self.root = root

    def __getattr__(self, table_name):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.root}/{table_name}.parquet").to_pylist()
        ]
        setattr(self, table_name, rows)
        return rows

    def listed(self, sample_type):
        return {row.mukey for row in self.sample_keys if row.sample_type == sample_type}

    @cached_property
    def scores(self):
        ratings = group_by_key(
            (row.cokey, RATINGS.get(row.flodfreqcl, 0)) for row in self.comonth
        )
        return {cokey: mean(values) for cokey, values in ratings.items()}

    @cached_property
    def scored(self):
        """Scored component rows grouped by map unit, including duplicates."""
        rows = [
            with_fields(row, target=self.scores[row.cokey])
            for row in self.component
            if row.cokey in self.scores
        ]
        return group_by_key((row.mukey, row) for row in rows)

    @cached_property
    def soil(self):
        polygons = []
        for row in self.mupolygon:
            status, geom = judge_wkb(row.shape)
            if status == "valid" and (
                row.shape_srid in (5070, 3857)
                or row.shape_srid == 4326
                and _has_valid_coordinates(geom)
            ):
                polygons.append(
                    with_fields(
                        row,
                        stored=geom,
                        geom=planar.transform_points(
                            geom, maps.TO_ALBERS[row.shape_srid]
                        ),
                    )
                )
        return polygons

    @cached_property
    def soil_chips(self):
        chips = (
            (row, *chip)
            for row in self.soil
            for chip in maps.hex_chips(row.geom).items()
        )
        return [
            with_fields(row, cell=cell, area=planar.area(chip_geom))
            for row, cell, chip_geom in chips
        ]

    @cached_property
    def soil_cells(self):
        return {chip.cell for chip in self.soil_chips}

    def pairs(self, mukeys=None):
        """Join soil chips to scored components on ``mukey`` and group the matching component rows by cell."""
        chips = [
            chip for chip in self.soil_chips if mukeys is None or chip.mukey in mukeys
        ]
        return group_by_key(
            (chip.cell, row)
            for chip in chips
            for row in self.scored.get(chip.mukey, ())
        )

    def summaries(self, mukeys=None):
        """Aggregate by cell, taking the mode of each text column and the mean of each numeric column and the target."""
        return {
            cell: (
                *(
                    most_common_value(getattr(row, column) for row in rows)
                    for column in TEXT_COLUMNS
                ),
                *(
                    mean(getattr(row, column) for row in rows)
                    for column in (*NUMERIC_COLUMNS, "target")
                ),
            )
            for cell, rows in self.pairs(mukeys).items()
        }

    @cached_property
    def targets(self):
        return {
            cell: mean(row.target for row in rows)
            for cell, rows in self.pairs().items()
        }

    @cached_property
    def rain_tiles(self):
        return [tile for tile in self.raster_tiles if tile.subdataset == "precip"]

    @cached_property
    def rain_pixels(self):
        """Valid precipitation pixels from tiles deduplicated by ``tile_id``."""
        return get_valid_pixels(deduplicate_by_key(self.rain_tiles, "tile_id"))

    @cached_property
    def cell_rain(self):
        values_by_cell_band = group_by_key(
            ((pixel.cell, pixel.tile.band_id), pixel.value)
            for pixel in get_valid_pixels(self.rain_tiles)
        )
        return {key: mean(values) for key, values in values_by_cell_band.items()}

    def weather(self, cell):
        return [self.cell_rain.get((cell, band)) for band in BANDS]

    @cached_property
    def road_lines(self):
        return _get_valid_lines(deduplicate_by_key(self.roads, "road_id"))

    @cached_property
    def water_lines(self):
        return _get_valid_lines(
            row for row in self.hydrography if row.layer_name == "line"
        )

    @cached_property
    def water_areas(self):
        parsed_areas = [
            (row, *judge_wkb(row.geom_0))
            for row in self.hydrography
            if row.layer_name == "area"
        ]
        valid_areas = [
            (row, geom)
            for row, status, geom in parsed_areas
            if status == "valid" and _has_valid_coordinates(geom)
        ]
        return [
            with_fields(row, geom=planar.transform_points(geom, maps.albers))
            for row, geom in valid_areas
        ]

    def uk_polygons(self, *layers):
        features = [
            with_fields(row, **vars(judge_feature(row.feature)))
            for row in self.uk_features
        ]
        return [
            row
            for row in features
            if row.verdict == "valid" and (row.layer_name in layers or not layers)
        ]

    @cached_property
    def edits(self):
        changes = [
            row
            for row in self.uk_feature_changes
            if row.change_kind in ("upsert", "delete")
        ]
        return sorted(changes, key=lambda row: (row.changed_at, row.change_id))

    def features_at(self, as_of=None):
        """Return the feature snapshot after applying changes up to and including ``as_of``, or all changes if None."""
        snapshot = {
            row.feature_id: with_fields(row, change_id=None, changed_at=None)
            for row in self.uk_features
        }
        snapshot |= {
            change.feature_id: change
            for change in self.edits
            if as_of is None or change.changed_at <= as_of
        }
        return [
            row
            for row in snapshot.values()
            if getattr(row, "change_kind", None) != "delete"
        ]


def find_nearby_row_pairs(left_rows, right_rows, margin=0.0):
    """Return the row pairs whose bounding boxes are at most ``margin`` apart on each axis."""
    bboxes = (
        [planar.bounding_box(row.geom) for row in side]
        for side in (left_rows, right_rows)
    )
    return [
        (left_rows[i], right_rows[j])
        for i, j in planar.find_nearby_bbox_pairs(*bboxes, margin)
    ]

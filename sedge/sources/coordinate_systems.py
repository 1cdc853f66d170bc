"""EPSG code lookup for coordinate systems defined in well-known text (WKT)."""

import re

from sedge.functions.projections import (
    BRITISH_GRID,
    CONUS_ALBERS,
    LON_LAT,
    WEB_MERCATOR,
)

NAD83 = 4269

# EPSG codes keyed by the coordinate system name in a layer's WKT.
_EPSG_CODES = {
    "GCS_WGS_1984": LON_LAT,
    "WGS 84": LON_LAT,
    "GCS_North_American_1983": NAD83,
    "NAD83": NAD83,
    "WGS_1984_Web_Mercator_Auxiliary_Sphere": WEB_MERCATOR,
    "NAD_1983_Contiguous_USA_Albers": CONUS_ALBERS,
    "USA_Contiguous_Albers_Equal_Area_Conic_USGS_version": CONUS_ALBERS,
    "British_National_Grid": BRITISH_GRID,
}


def parse_epsg_code(wkt: str) -> int | None:
    """Return the EPSG code at the end of ``wkt``, falling back to a lookup by name, or None if unknown."""
    authority_match = re.search(
        r'(?:AUTHORITY|ID)\["EPSG",\s*"?(\d{4,6})"?\]\s*\]\s*\Z', wkt
    )
    return (
        int(authority_match[1])
        if authority_match
        else _EPSG_CODES.get(wkt.partition('"')[2].partition('"')[0])
    )

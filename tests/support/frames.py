"""Build small DataFrames from Python rows and convert between shapes and geometry values."""

import contextlib

import pyarrow as pa

from sedge.functions.columns import arrow_schema
from sedge.functions.geometry import GEOMETRY


def make_df(spark, schema_ddl, rows):
    schema = arrow_schema(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table, schema_ddl)


def as_geom(shape):
    """Convert a shape (nested lists of members, rings and points) to a geometry value."""
    if shape is None:
        return None
    return [
        [{"x": [x for x, _ in ring], "y": [y for _, y in ring]} for ring in member]
        for member in shape
    ]


def as_shape(geom):
    return [[list(zip(ring["x"], ring["y"])) for ring in member] for member in geom]


def make_layer_df(spark, shapes, id_col="id"):
    """Create a DataFrame with one row per shape, storing the shape's index in ``id_col``."""
    return make_df(
        spark, f"{id_col} bigint, geom {GEOMETRY}", enumerate(map(as_geom, shapes))
    )


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)

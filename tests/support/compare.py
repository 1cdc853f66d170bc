"""Compare job output with expected rows, ignoring row order."""

import configparser
import math
from pathlib import Path
from types import SimpleNamespace

import duckdb
from pyspark.sql import DataFrame


def collect_records(df):
    """Collect DataFrame rows as ``SimpleNamespace`` objects, with timestamps in UTC."""
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def _to_tuples(rows):
    rows = collect_records(rows) if isinstance(rows, DataFrame) else rows
    return [
        tuple(vars(row).values()) if isinstance(row, SimpleNamespace) else tuple(row)
        for row in rows
    ]


def _values_match(actual, expected, tolerance):
    if float in (type(actual), type(expected)) and None not in (actual, expected):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order: non-float values exactly, and floats within ``tolerance``.

    If both inputs have column names, those must also match.
    """
    if hasattr(actual, "columns") and hasattr(expected, "columns"):
        assert actual.columns == expected.columns
    actual, expected = _to_tuples(actual), _to_tuples(expected)
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def match_key(row):
        return repr([value for i, value in enumerate(row) if i not in float_indices])

    def sort_key(row):
        return match_key(row), [row[i] or 0 for i in sorted(float_indices)]

    actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    actual_keys = set(map(match_key, actual))
    expected_keys = set(map(match_key, expected))
    unexpected = sorted(actual_keys - expected_keys)[:5]
    missing = sorted(expected_keys - actual_keys)[:5]
    assert not (
        unexpected or missing
    ), f"unexpected rows: {unexpected}; missing rows: {missing}"
    assert len(actual) == len(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not all(
            _values_match(*values, tolerance)
            for values in zip(actual_row, expected_row, strict=True)
        )
    ]
    assert not mismatches[:5], f"{len(mismatches)} of {len(actual)} rows differ"


def load_expected_schemas():
    """Load the expected column names and types for each job."""
    config = configparser.ConfigParser()
    config.read(Path(__file__).parent.parent / "jobs" / "columns.ini")
    return {
        job: [tuple(column.split()) for column in schema.split(",")]
        for job, schema in config["columns"].items()
    }


def run_sql(root, sql):
    """Run ``sql`` in DuckDB against the Parquet tables under ``root`` and return the rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(root).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).fetchall()

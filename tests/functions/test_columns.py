import pytest
from pyspark.sql.types import NumericType

from sedge.functions import columns
from sedge.operators.features import count_classes, distinct_values
from tests.support.compare import assert_rows_equal
from tests.support.frames import make_df, settings


def test_numeric_columns_include_integers_and_decimals(spark):
    df = make_df(
        spark, "key bigint, a int, b decimal(9, 2), c float, d string, e boolean", []
    )
    assert columns.get_columns_by_type(df, NumericType, exclude=["key"]) == [
        "a",
        "b",
        "c",
    ]


def test_renaming_handles_special_characters_and_rejects_collisions(spark):
    df = make_df(spark, "key int, `Grade 1.5` int, `a``b` int", [])
    assert columns.prefix_columns(
        columns.snake_case_columns(df), "n_", keep=["key"]
    ).columns == ["key", "n_grade_1.5", "n_a`b"]
    with pytest.raises(ValueError, match="grade_1"):
        columns.snake_case_columns(make_df(spark, "`Grade 1` int, grade_1 int", []))


def test_pivot_counts_classes_and_enforces_max_values(spark):
    df = make_df(
        spark, "key int, kind string", [(1, "b"), (1, "b"), (1, "a"), (2, None)]
    )
    assert_rows_equal(
        count_classes(df, ["key"], "kind", distinct_values(df, "kind")),
        [(1, 1, 2), (2, 0, 0)],
    )
    with settings(spark, {"spark.sql.pivotMaxValues": "1"}), pytest.raises(
        ValueError, match="more than 1"
    ):
        distinct_values(df, "kind")

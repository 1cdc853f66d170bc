"""Schema-agnostic helpers for selecting, renaming and transforming columns."""

import string
from collections import Counter
from collections.abc import Callable, Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType


def double(value: float) -> str:
    """Format ``value`` as an exact SQL double literal; a bare ``0.1`` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing dots, spaces and backticks in the name."""
    return "`" + name.replace("`", "``") + "`"


def get_columns_by_type(
    df: DataFrame, data_type: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns of a given type, such as ``NumericType``, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in exclude
    ]


def rename_columns(df: DataFrame, rename_func: Callable[[str], str]) -> DataFrame:
    """Rename every column, raising ``ValueError`` if the new names collide case-insensitively."""
    new_names = [rename_func(name) for name in df.columns]
    if duplicates := [
        name for name, count in Counter(map(str.lower, new_names)).items() if count > 1
    ]:
        raise ValueError(f"several columns would be named {duplicates}")
    return df.toDF(*new_names)


def prefix_columns(df: DataFrame, prefix: str, keep: Collection[str] = ()) -> DataFrame:
    """Add ``prefix`` to every column name except those in ``keep``."""
    return rename_columns(df, lambda name: name if name in keep else prefix + name)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces, which many table formats reject, with underscores."""
    return rename_columns(df, lambda name: name.lower().replace(" ", "_"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so that the result is locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    Predicate pushdown inlines an expression into any filter on its alias, but does not inline generators.
    """
    return F.explode(F.array(value))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema, for tasks that build their own record batches."""
    return to_arrow_schema(StructType.fromDDL(ddl))

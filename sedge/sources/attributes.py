"""Typed columns for attributes whose schema is discovered from the source files."""

import re
from collections.abc import Collection, Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge.operators.features import distinct_values

Field = tuple[str, str]


def get_declared_fields(records: DataFrame) -> list[Field]:
    """Return the distinct (attribute name, SQL type) pairs in the ``types`` map column."""
    schemas = records.selectExpr("map_entries(types) AS fields").distinct()
    return list(
        map(
            tuple,
            distinct_values(schemas.selectExpr("explode(fields) AS field"), "field"),
        )
    )


def column_names(
    fields: Iterable[Field], used_names: Collection[str]
) -> dict[Field, str]:
    """Map each field to a sanitised lowercase name, resolving collisions by appending its type, then a number."""
    names, used_names = {}, set(used_names)
    for attribute, sql_type in fields:
        base_name = re.sub(r"\W", "_", attribute.lower(), flags=re.ASCII) or "unnamed"
        candidates = chain(
            [base_name, f"{base_name}_{sql_type}"],
            (f"{base_name}_{sql_type}_{suffix}" for suffix in count(2)),
        )
        names[attribute, sql_type] = next(
            name for name in candidates if name not in used_names
        )
        used_names.add(names[attribute, sql_type])
    return names


def cast_attributes(names: dict[Field, str]) -> list[Column]:
    """Cast the strings in the ``attributes`` map to typed columns, with null where ``types`` lacks the field."""
    columns = []
    for (attribute, sql_type), name in names.items():
        raw_value = F.when(
            F.col("types")[attribute] == sql_type, F.col("attributes")[attribute]
        )
        if sql_type == "date":
            raw_value = F.regexp_replace(
                raw_value, r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3"
            )
        columns.append(
            (raw_value.try_cast("decimal(38)") if sql_type == "bigint" else raw_value)
            .try_cast(sql_type)
            .alias(name)
        )
    return columns

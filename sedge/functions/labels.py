"""Ordinal encoding of flood labels."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating for each flood frequency class in the soil tables.
FLOOD_RATINGS = {
    "Very frequent": 5,
    "Frequent": 4,
    "Occasional": 3,
    "Rare": 2,
    "Very rare": 1,
}
NO_FLOODING_LABEL = "None"
FLOOD_PRONE_RATING = FLOOD_RATINGS["Frequent"]
HIGHEST_RATING = max(FLOOD_RATINGS.values())


def encode_ordinal(
    label_col: str, mapping: Mapping[str, int], default: int | None = 0
) -> Column:
    """Map labels to ranks by exact match in ``mapping``, using ``default`` for unmatched or null labels."""
    case_expr = reduce(
        lambda acc, item: acc.when(F.col(label_col) == item[0], item[1]),
        mapping.items(),
        F,
    )
    return case_expr.otherwise(default)


def flood_rating() -> Column:
    """Encode the frequency class of a monthly flooding record as a rating from 0 to 5."""
    return encode_ordinal("flodfreqcl", FLOOD_RATINGS)

"""DataFrame helpers shared by the LLM operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast threshold: with a few fixed-width columns, this many rows take less than 32 MB.
BROADCAST_ROWS = 250_000


def digest(text: Column | str) -> Column:
    """Return a 16-byte hash of the text. An 8-byte hash would collide across billions of documents."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def row_as_struct() -> Column:
    """Pack all columns into a ``doc`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("doc")


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if the row count ``rows`` is at most ``BROADCAST_ROWS``. Assumes narrow fixed-width rows."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def bounded_sample(
    df: DataFrame, rows: int, max_rows: int, key: Column | str
) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``key``, or return ``df`` if its row count ``rows`` is within the limit.

    A hash threshold is applied before sorting, so the tasks emit only slightly more rows than the sample needs.
    """
    if rows <= max_rows:
        return df
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)
    return (
        df.where(hash_fraction < (1.2 * max_rows + 40) / rows)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )

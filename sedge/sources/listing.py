"""Extract links from saved HTML directory listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions.columns import evaluate_once
from sedge.sources.files import relative_path


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read each page's ``file_path`` and ``html``, plus ``listing_id`` if the file name is numeric.

    Each page is read as a single value, which preserves line order and keeps pages separate.
    """
    pages_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return pages_df.select(
        F.expr(
            "try_cast(substring_index(_metadata.file_name, '.', 1) AS bigint) AS listing_id"
        ),
        relative_path(spark, folder),
        F.col("value").alias("html"),
    )


def extract_lines_between_markers(
    pages_df: DataFrame,
    text_col: str,
    start_marker: str,
    end_marker: str,
    strip_all: bool = False,
) -> DataFrame:
    """Return one row per ``line`` strictly between a page's first ``start_marker`` and first ``end_marker`` lines.

    ``row_num`` is the zero-based line number within the page. Markers may be padded with spaces, or with any
    whitespace if ``strip_all`` is set. Pages with missing or out-of-order markers produce no rows.
    """

    def trim(line: Column) -> Column:
        return F.regexp_replace(line, r"^\s+|\s+$", "") if strip_all else F.trim(line)

    start_pos, end_pos = (
        F.array_position(F.transform("_lines", trim), marker)
        for marker in (start_marker, end_marker)
    )
    return (
        pages_df.select(
            "*", evaluate_once(F.split(text_col, r"\r\n|\r|\n")).alias("_lines")
        )
        .select("*", F.stack(F.lit(1), start_pos, end_pos).alias("_first", "_last"))
        .where("_first > 0 AND _last > _first")
        .selectExpr(
            "*",
            "posexplode(slice(_lines, int(_first + 1), int(_last - _first - 1))) AS (_place, line)",
        )
        .selectExpr(
            f"* EXCEPT ({text_col}, _lines, _first, _last, _place)",
            "_first + _place AS row_num",
        )
    )


def extract_href(line: Column | str) -> Column:
    """Extract the target of a line's last link. A line without a link is returned unchanged."""
    return F.substring_index(F.substring_index(line, 'href="', -1), '">', 1)

"""Summarise attributes by type: the mode for text columns and the mean for numeric columns.

Rows are first pre-aggregated into a tally, with one row per key, attribute and text value. Tallies are additive,
so hot keys are aggregated map-side and a many-to-many join can be summarised without materialising it.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sedge.functions.columns import get_columns_by_type, quoted
from sedge.operators.features import union_by_name
from sedge.operators.partitioning import get_partition_count_for_rows
from sedge.storage import checkpoint

# If a key has more entries than this, they are looked up as needed instead of replicated to every linked row.
LARGE_TALLY_THRESHOLD = 1000
# Target number of replicated entries that one task aggregates in memory.
ENTRIES_PER_TASK = 250_000

# The mode is the value with the highest rounded weight; ties go to the value that sorts first.
_MODE_SQL = "(min(struct(-round(weight) AS rank, text)) FILTER (WHERE text IS NOT NULL AND {0})).text"
_MEAN_SQL = "try_divide(sum(total) FILTER (WHERE {0}), sum(weight) FILTER (WHERE {0}))"


@dataclass(frozen=True)
class Tally:
    """A partial aggregate holding the ``weight`` and weighted ``total`` of attribute values, grouped by ``keys``.

    An attribute's ``slot`` is its index in ``texts + numbers``.
    """

    rows: DataFrame
    keys: list[str]
    texts: list[str]
    numbers: list[str]
    long_keys: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        skip: Collection[str] = (),
        weight_sql: str = "1L",
    ) -> "Tally":
        """Build a tally of every text and numeric column except ``keys`` and ``skip``, weighted by ``weight_sql``."""
        text_columns, numeric_columns = (
            get_columns_by_type(df, data_type, [*keys, *skip])
            for data_type in (StringType, NumericType)
        )
        value_exprs = [f"{quoted(name)}, double(NULL)" for name in text_columns]
        value_exprs += [
            f"string(NULL), double({quoted(name)})" for name in numeric_columns
        ]
        stack_args = ", ".join(
            f"{slot}, {value}" for slot, value in enumerate(value_exprs)
        )
        rows = (
            df.selectExpr(
                *keys,
                f"{weight_sql} AS weight",
                f"stack({len(value_exprs)}, {stack_args}) AS (slot, text, number)",
            )
            .groupBy(*keys, "slot", "text")
            .agg(
                F.expr("sum(if(text IS NULL AND number IS NULL, 0, weight)) AS weight"),
                F.expr("sum(weight * number) AS total"),
            )
        )
        return cls(rows, list(keys), text_columns, numeric_columns)

    def stored(self, large_tally_threshold: int = LARGE_TALLY_THRESHOLD) -> "Tally":
        """Return a checkpointed tally with ``long_keys`` computed. Call before ``through`` if there are text columns."""
        rows = checkpoint(self.rows)
        large_keys = (
            rows.groupBy(*self.keys)
            .count()
            .where(F.col("count") > large_tally_threshold)
        )
        return replace(
            self, rows=rows, long_keys=None if large_keys.isEmpty() else large_keys
        )

    def through(
        self,
        links: DataFrame,
        keys: Sequence[str],
        weight_sql: str,
        entries_per_task: int = ENTRIES_PER_TASK,
    ) -> DataFrame:
        """Join to distinct ``links``, each representing ``weight_sql`` rows, and return the ``wide`` summary by ``keys``.

        Each replica of a tally belongs to a different output group, so map-side aggregation would use memory
        without reducing the data. Replicas are first repartitioned by ``keys``, with partitions sized by entry count.
        """
        keys = list(keys)
        links = checkpoint(
            links.selectExpr(*dict.fromkeys(keys + self.keys), f"{weight_sql} AS times")
        )
        aggregate_entries = (
            self._all_entries if self.long_keys is None else self._contenders
        )
        return Tally(
            aggregate_entries(links, keys, entries_per_task),
            keys,
            self.texts,
            self.numbers,
        ).wide()

    def _all_entries(
        self, links: DataFrame, keys: list[str], entries_per_task: int
    ) -> DataFrame:
        """Aggregate all entries per output group, for small tallies. Each tally is shuffled as one row, then exploded."""
        entries = F.expr("collect_list(struct(slot, text, weight, total)) AS entries")
        tally_arrays = (
            self.rows.groupBy(*self.keys)
            .agg(entries)
            .join(links.groupBy(*self.keys).count(), self.keys)
        )
        tally_arrays = checkpoint(
            tally_arrays.selectExpr(
                *self.keys, "entries", "count * size(entries) AS copies"
            )
        )
        n_partitions = get_partition_count_for_rows(
            links.sparkSession,
            tally_arrays.agg(F.sum("copies")).first()[0] or 0,
            entries_per_task,
        )

        # Salt tallies with many links, otherwise one task would buffer all of a tally's replicas for the shuffle.
        n_salts = F.ceil(F.col("copies") / entries_per_task)
        salted_keys = [*self.keys, "lane"]
        salted_links = links.join(tally_arrays.drop("entries"), self.keys)
        salted_links = salted_links.select(
            *links.columns, F.pmod(F.xxhash64(*links.columns), n_salts).alias("lane")
        )
        salted_tallies = tally_arrays.select(
            *self.keys,
            "entries",
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane"),
        )
        joined = (
            salted_links.repartition(n_partitions, *salted_keys)
            .join(salted_tallies.repartition(n_partitions, *salted_keys), salted_keys)
            .repartition(n_partitions, *keys)
        )
        return _sum_entries(joined.select(*keys, "times", F.inline("entries")), keys)

    def _count_copies(self, links: DataFrame, entry_counts: DataFrame) -> int:
        """Return the total number of entries replicated to ``links``, given the ``count`` of entries per key."""
        link_counts = links.groupBy(*self.keys).agg(F.count("*").alias("uses"))
        return (
            link_counts.join(entry_counts, self.keys)
            .selectExpr("sum(uses * count)")
            .first()[0]
            or 0
        )

    def _contenders(
        self, links: DataFrame, keys: list[str], entries_per_task: int
    ) -> DataFrame:
        """Compute exact entries for all numeric attributes and every candidate text mode, for large tallies.

        Replicating a large tally to all its links would be quadratic. However, a value found only in a group's
        largest tally cannot outrank that tally's own mode. The only candidates are therefore that mode and the
        values from the group's other links, so only those are looked up in the largest tally.
        """
        largest_link_expr = F.max(F.struct("count", *links.columns)).alias("top")
        largest_links = (
            links.join(self.long_keys, self.keys).groupBy(*keys).agg(largest_link_expr)
        )
        largest_links = checkpoint(largest_links.select("top.*").drop("count"))
        other_links = checkpoint(links.join(largest_links, links.columns, "anti"))
        n_entries = self._count_copies(
            other_links, self.rows.groupBy(*self.keys).count()
        )
        n_entries += largest_links.count() * len(self.texts + self.numbers)
        n_partitions = get_partition_count_for_rows(
            links.sparkSession, n_entries, entries_per_task
        )
        other_entries = checkpoint(
            _sum_entries(
                other_links.join(self.rows, self.keys).repartition(n_partitions, *keys),
                keys,
            )
        )
        modes = self.rows.groupBy(*self.keys, "slot").agg(
            F.expr(_MODE_SQL.format("true")).alias("text")
        )

        # Use a struct as a null-safe join key, because numeric attributes have a null text.
        entry_key = F.struct("slot", "text").alias("entry")
        candidates = union_by_name(
            [other_entries, largest_links.join(modes, self.keys)]
        ).select(*keys, entry_key)
        candidates = candidates.repartition(n_partitions, *keys).distinct()
        matched_entries = candidates.join(largest_links, keys).join(
            self.rows.select("*", entry_key), [*self.keys, "entry"]
        )
        return _sum_entries(
            union_by_name(
                [matched_entries, other_entries.selectExpr("*", "1 AS times")]
            ).repartition(n_partitions, *keys),
            keys,
        )

    def wide(self) -> DataFrame:
        """Return one row per key, with the text modes and then the numeric means under their original column names."""
        templates = [_MODE_SQL] * len(self.texts) + [_MEAN_SQL] * len(self.numbers)
        columns = enumerate(zip(templates, self.texts + self.numbers))
        return self.rows.groupBy(*self.keys).agg(
            *(
                F.expr(f"{template.format(f'slot = {slot}')} AS {quoted(name)}")
                for slot, (template, name) in columns
            )
        )

    def long(self) -> DataFrame:
        """Return one row per key and ``attribute``, with ``n_values``, ``text_mode`` and ``number_mean``."""
        attribute = F.lit(self.texts + self.numbers)[F.col("slot")].alias("attribute")
        return self.rows.groupBy(*self.keys, attribute).agg(
            F.sum("weight").alias("n_values"),
            F.expr(_MODE_SQL.format("true")).alias("text_mode"),
            F.expr(_MEAN_SQL.format("true")).alias("number_mean"),
        )


def _sum_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum(times * {name}) AS {name}") for name in ("weight", "total")
    )
    return entries.groupBy(*keys, "slot", "text").agg(*sum_exprs)

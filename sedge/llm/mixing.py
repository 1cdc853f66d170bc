"""Mix sources to target weights using hash thresholds and only built-in Spark functions.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled with one extra copy of
the documents whose hash is at or below a threshold. Thresholds come from word count histograms by source and hash
bucket, so documents are filtered at the scan and never sorted. Mixes for different budgets are nested: a larger mix
is a superset of a smaller one.

A null source is treated as a separate source, and null text has zero words. Rows with the same id and text are each
counted and get the same number of copies. Sources with no words or no positive weight are excluded. Empty input
produces no rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge.llm import frames
from sedge.llm.thresholds import KEY_BITS, find_weighted_thresholds
from sedge.operators.ordered import add_running_total
from sedge.storage import checkpoint

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: Column) -> Column:
    """Count words, defined as runs of characters other than ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default_weight)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = _with_cumulative_sum(
            sources.withColumn("nameless", F.isnull("source")),
            ["nameless", "source"],
            F.lit(1),
            "nth",
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            ((F.col("nth") - 1) % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("nameless", "nth")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """Sampling thresholds for each source and budget. Create with ``plan_mix``."""

    budgets: tuple[float, ...]
    thresholds: DataFrame
    sources: int
    sizes: DataFrame
    keys: tuple[Column, Column]

    def report(self, budget: float) -> DataFrame:
        """Return ``doc_id, size, source_size, target, copies`` for every document, even those with zero copies."""
        return self._with_copies(self.sizes, budget).select(
            "doc_id", "size", "source_size", "target", "copies"
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy. ``docs`` must be the input used for the plan."""
        with_copies = self._with_copies(
            docs.select(frames.row_as_struct(), *self.keys), budget
        )
        return with_copies.select(
            "doc", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("doc.*")

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        thresholds = self.thresholds.where(F.col("goal") == self.budgets.index(budget))
        joined = df.join(frames.broadcast_if_small(thresholds, self.sources), "group")
        return joined.withColumn("copies", F.expr("epochs + if(key <= cut, 1, 0)"))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix for each budget, expressed as a multiple of the corpus word count.

    Each budget is split across sources by weight. Targets are capped at ``max_epochs`` times the source's word count,
    and the excess is redistributed by weight. A source's sampled word count is within half a document of its target.
    """
    if max_epochs < 1 or not budgets or min(budgets) < 0:
        raise ValueError(
            "max_epochs must be positive, and budgets must be given and not negative"
        )
    text = frames.text_or_empty(text_col)
    source = F.col(source_col).cast("string")
    keys = (
        F.coalesce(frames.digest(source), F.lit(b"")).alias("group"),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), id_col, text), 64 - KEY_BITS
        ).alias("key"),
    )
    doc_sizes = checkpoint(
        docs.select(
            F.col(id_col).alias("doc_id"),
            source.alias("source"),
            word_count(text).alias("size"),
            *keys,
        )
    )
    source_sizes = checkpoint(
        doc_sizes.groupBy("group", "source").agg(F.sum("size").alias("source_size"))
    )
    sources = checkpoint(weighting(source_sizes))
    num_sources, total_words = sources.agg(F.count("*"), F.sum("source_size")).first()

    words_per_weight = _solve_words_per_weight(
        sources, [budget * (total_words or 0) for budget in budgets], max_epochs
    )
    targets = (
        sources.select(
            "*", F.posexplode(F.lit(words_per_weight)).alias("goal", "level")
        )
        .withColumn(
            "target",
            F.expr(
                f"if(weight > 0, least(weight * level, {max_epochs}D * source_size), 0D)"
            ),
        )
        .selectExpr(
            "group",
            "goal",
            "source_size",
            "target",
            "int(target / greatest(source_size, 1)) AS epochs",
        )
    )
    remainders = targets.selectExpr(
        "group", "goal", "bigint(round(target - epochs * source_size)) AS need"
    )
    thresholds = find_weighted_thresholds(
        doc_sizes.selectExpr("group", "key", "size AS weight"),
        remainders.where("need > 0"),
    )
    return MixPlan(
        tuple(budgets),
        checkpoint(targets.join(thresholds, ["group", "goal"], "left")),
        num_sources,
        doc_sizes,
        keys,
    )


def _with_cumulative_sum(
    df: DataFrame, order_cols: list[str], value: Column, output_col: str
) -> DataFrame:
    return add_running_total(
        df.repartitionByRange(*order_cols),
        [],
        order_cols,
        F.spark_partition_id(),
        value,
        output_col,
    )


def _solve_words_per_weight(
    sources: DataFrame, word_budgets: list[float], max_epochs: int
) -> list[float]:
    """Solve for the words per unit of weight at which the capped targets sum to each budget (water-filling).

    Sources saturate in order of cap / weight. Assuming that all sources before a given one are capped yields a lower
    bound on the level, which is exact for the first uncapped source. The solution is the maximum of these bounds.
    """
    active_sources = sources.where("weight > 0").selectExpr(
        "group", "weight", f"{max_epochs} * source_size AS cap"
    )
    ranked = active_sources.withColumn("fills_at", F.col("cap") / F.col("weight"))
    ranked = _with_cumulative_sum(ranked, ["fills_at", "group"], F.col("cap"), "caps")
    ranked = _with_cumulative_sum(
        ranked, ["fills_at", "group"], F.col("weight"), "weights"
    )
    total_weight = active_sources.agg(F.sum("weight")).first()[0] or 0.0
    uncapped_weight = F.greatest(total_weight - F.col("weights"), F.lit(0.0)) + F.col(
        "weight"
    )
    levels = ranked.agg(
        *(
            F.max((budget - F.col("caps") + F.col("cap")) / uncapped_weight)
            for budget in word_budgets
        )
    ).first()
    return [level or 0.0 for level in levels]

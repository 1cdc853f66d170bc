"""Non-spatial jobs for soil components and map units: flood scores, summaries, samples and key lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions import labels
from sedge.operators import sampling
from sedge.operators.features import union_by_name
from sedge.operators.summarise import Tally
from sedge.plans.layers import prepare_soil_polygons
from sedge.sinks.files import write_key_list
from sedge.sources.key_lists import read_key_lists
from sedge.sources.tables import read_table, scan_table
from sedge.storage import checkpoint
from sedge.workspace import Workspace


def compute_flood_scores(comonth: DataFrame) -> DataFrame:
    """Aggregate by ``cokey``: row count, unrecognised label count, mean (``target``) and max (``worst``) rating."""
    is_recognised = F.col("flodfreqcl").isin(
        *labels.FLOOD_RATINGS, labels.NO_FLOODING_LABEL
    )
    return (
        comonth.withColumn("rating", labels.flood_rating())
        .groupBy("cokey")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count_if(is_recognised)).alias("n_unrecognised"),
            F.avg("rating").alias("target"),
            F.max("rating").alias("worst"),
        )
    )


def scored(component: DataFrame, comonth: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``target`` to components. Those without monthly records are dropped unless ``how`` is ``left``."""
    return component.join(
        compute_flood_scores(comonth).select("cokey", "target"), "cokey", how
    )


def read_scored_components(
    spark: SparkSession, root: str, how: str = "inner"
) -> DataFrame:
    """Return deduplicated components with their ``target``."""
    return scored(
        read_table(spark, root, "component").distinct(),
        read_table(spark, root, "comonth"),
        how,
    )


def _read_component_keys(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "component").select("cokey", "mukey").distinct()


def component_flood_scores(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate each component's monthly flood frequency classes into a score from 0 to 5.

    ``target`` is the mean rating over the component's monthly records and ``worst`` is the maximum. Labels
    without an exact match are rated 0 and counted in ``n_unrecognised``.
    """
    return _read_component_keys(spark, root).join(
        compute_flood_scores(read_table(spark, root, "comonth")), "cokey"
    )


def map_unit_typed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summarise every attribute in the component table's schema by map unit.

    Returns one row per unit and ``attribute``: the mode for strings (smallest value on ties) or the mean for
    numeric columns. Nulls are ignored.
    """
    return Tally.of(
        read_table(spark, root, "component"), ["mukey"], skip=["cokey"]
    ).long()


def stratified_component_holdout(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    test_share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Split components into ``component_train`` and ``component_test``, stratified by ``any_flood``.

    Each stratum contributes its exact share to the test set. The split is deterministic and depends only on
    the keys and ``seed``.
    """
    workspace = workspace or Workspace.scratch(spark)
    any_flood = "coalesce(target, 0) > 0 AS any_flood"
    components = read_scored_components(spark, root, "left").selectExpr(
        "* EXCEPT (target)", any_flood
    )
    split_df = checkpoint(
        sampling.stratified_split(components, "cokey", ["any_flood"], test_share, seed)
    )
    workspace.save_all(
        {
            f"component_{split}": split_df.where(F.col("split") == split)
            for split in ("train", "test")
        }
    )
    return split_df.select("cokey", "mukey", "any_flood", "split")


def sample_map_units(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    one_in: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Draw whole map units for trial runs, and write them as key list ``key_lists/sample_small.json``.

    Every unit with both components and polygons has the same chance. All of them are returned, with
    ``chosen`` true for one in ``one_in``, rounded up.
    """
    workspace = workspace or Workspace.scratch(spark)
    component_counts = (
        _read_component_keys(spark, root)
        .groupBy("mukey")
        .agg(F.count("*").alias("n_components"))
    )
    polygon_counts = (
        scan_table(spark, root, "mupolygon")
        .groupBy("mukey")
        .agg(F.count("*").alias("n_polygons"))
    )
    candidates = component_counts.join(polygon_counts, "mukey")
    flagged_units = checkpoint(
        sampling.mark_stratified_sample(
            candidates, "mukey", lambda n: F.ceil(n / one_in), seed=seed
        )
    )
    write_key_list(
        flagged_units.where("chosen").select("mukey"),
        workspace.path("key_lists", "sample_small.json"),
    )
    return flagged_units


def key_list_overlap(spark: SparkSession, root: str, key_lists: str) -> DataFrame:
    """Compare the key lists in a directory pairwise to detect duplicate, unknown and shared keys.

    Keys shared by test and training lists cause data leakage and inflate model scores. The counts describe
    ``list_a``; ``n_shared`` and ``is_subset`` compare it with ``list_b``.
    """
    known_keys = (
        scan_table(spark, root, "mupolygon")
        .selectExpr("mukey", "true AS known")
        .distinct()
    )
    entries = checkpoint(
        read_key_lists(spark, key_lists).groupBy("mukey", "sample_type").count()
    )
    list_stats = (
        entries.join(known_keys, "mukey", "left")
        .groupBy(F.col("sample_type").alias("list_a"))
        .agg(
            F.sum("count").alias("n_entries"),
            F.count("*").alias("n_keys"),
            F.expr("count_if(known IS NULL) AS n_unknown"),
        )
    )
    # Pre-aggregate keys by the set of lists containing them, so list pairs are generated only once per set.
    overlap_counts = (
        entries.groupBy("mukey")
        .agg(F.sort_array(F.collect_list("sample_type")).alias("names"))
        .groupBy("names")
        .count()
        .selectExpr("*", "explode(names) AS list_a")
        .selectExpr("*", "explode(names) AS list_b")
        .groupBy("list_a", "list_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    list_names = entries.agg(F.collect_set("sample_type")).scalar()
    return (
        list_stats.withColumn("names", list_names)
        .selectExpr("* EXCEPT (names)", "explode(names) AS list_b")
        .join(overlap_counts, ["list_a", "list_b"], "left")
        .fillna(0, "n_shared")
        .selectExpr("*", "n_shared = n_keys AS is_subset")
    )


def soil_join_loss_audit(spark: SparkSession, root: str) -> DataFrame:
    """Report whether the target job keeps each map unit, or which join or filter drops it.

    Inner joins silently drop unmatched units. Each row counts a unit's components, scored components,
    polygons and usable polygons, and ``outcome`` gives the first check it fails.
    """
    components = scored(
        _read_component_keys(spark, root), read_table(spark, root, "comonth"), "left"
    )
    source_dfs = [
        read_table(spark, root, "sample_keys").selectExpr(
            "mukey", "if(sample_type = 'all', 1, NULL) AS listed"
        ),
        components.selectExpr("mukey", "1 AS n_components", "target AS n_scored"),
        scan_table(spark, root, "mupolygon").selectExpr("mukey", "1 AS n_polygons"),
        prepare_soil_polygons(read_table(spark, root, "mupolygon")).selectExpr(
            "mukey", "1 AS n_usable"
        ),
    ]
    drop_reasons = {
        "listed": "not_listed",
        "n_components": "no_component",
        "n_scored": "no_months",
        "n_polygons": "no_polygon",
        "n_usable": "no_usable_polygon",
    }
    when_clauses = " ".join(
        f"WHEN {count_column} = 0 THEN '{reason}'"
        for count_column, reason in drop_reasons.items()
    )
    unit_counts = (
        union_by_name(source_dfs)
        .groupBy("mukey")
        .agg(*(F.count(name).alias(name) for name in drop_reasons))
    )
    return unit_counts.selectExpr(
        "* EXCEPT (listed)", f"CASE {when_clauses} ELSE 'kept' END AS outcome"
    )

"""Test the operators' hot-key code paths, triggered on small inputs by lowering their skew thresholds."""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sedge.operators import features, ordered, quantiles, sampling
from sedge.operators.partitioning import repeat_rows
from sedge.operators.summarise import Tally
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.frames import make_df
from tests.support.truth import most_common_value, group_by_key, mean


@pytest.mark.parametrize("long_tally", [5, 1000])
def test_tally_through_links_matches_expanded_join(spark, long_tally):
    rng = random.Random(2)
    names = [None, "", " a", *"abcdefghijklmnÉ"]
    sizes = [None, 1, 2, 7]
    rows = [
        (rng.choice([0, 0, 0, 1, 1, *range(12)]), rng.choice(names), rng.choice(sizes))
        for _ in range(90)
    ]
    rows.append((50, None, None))
    links = [
        (cell, unit, rng.randint(1, 4))
        for cell in range(60)
        for unit in rng.sample(range(13), cell % 5)
    ]
    links += [(60, 0, 1), (61, 50, 2), (62, 0, 1), (62, 1, 3)]

    tally = Tally.of(
        make_df(spark, "unit int, `odd.name` string, size int", rows), ["unit"]
    ).stored(long_tally)
    result_df = tally.through(
        make_df(spark, "cell int, unit int, n int", links), ["cell"], "n"
    )
    assert (tally.long_keys is None) == (long_tally > len(rows))

    rows_by_cell = group_by_key(
        (cell, row) for cell, unit, n in links for row in rows * n if row[0] == unit
    )
    expected = [
        (cell, most_common_value(r[1] for r in group), mean(r[2] for r in group))
        for cell, group in rows_by_cell.items()
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("values_per_task", [10, 1000])
def test_medians_are_exact_for_groups_of_any_size(spark, values_per_task):
    rng = random.Random(3)
    groups = {
        "hot": [round(rng.gauss(0, 50), 1) for _ in range(400)] + [0.0] * 30,
        "close": [1 + step * 1e-9 for step in range(31)],
        "copies": [4.5] * 200,
        "pair": [-1.0, 2.0],
        "single": [1e-300],
    }
    df = make_df(
        spark,
        "name string, value double",
        [(name, v) for name, values in groups.items() for v in values],
    )
    expected = [
        (name, len(v), mean(v), min(v), max(v), statistics.median(v))
        for name, v in groups.items()
    ]
    assert_rows_equal(
        quantiles.compute_summary_stats(df, ["name"], "value", values_per_task),
        expected,
    )


def test_running_totals_and_next_values_carry_across_buckets(spark):
    rng = random.Random(4)
    times_by_name = {"hot": sorted(rng.sample(range(-500, 500), 200)), "lone": [7]}
    df = make_df(
        spark,
        "name string, at bigint",
        [(name, ts) for name in times_by_name for ts in times_by_name[name]],
    )
    bucket = F.expr("at div 40")

    totals_df = ordered.add_running_total(
        df, ["name"], ["at"], bucket, F.col("at"), "total"
    )
    result_df = ordered.add_next_value(totals_df, ["name"], "at", bucket, "next")
    expected = {
        name: zip(times, itertools.accumulate(times), [*times[1:], None])
        for name, times in times_by_name.items()
    }
    assert_rows_equal(
        result_df, [(name, *row) for name in expected for row in expected[name]]
    )


def test_stratified_split_has_exact_size_and_is_independent_of_row_order(spark):
    rows = [(key, "hot" if key % 3 else None) for key in range(500)] + [(1000, "lone")]

    def collect_test_split(rows, num_partitions):
        keys_df = make_df(spark, "key int, stratum string", rows).repartition(
            num_partitions
        )
        split_rows = collect_records(
            sampling.stratified_split(keys_df, "key", ["stratum"], 0.2)
        )
        assert len(split_rows) == len(rows)
        return {(row.key, row.stratum) for row in split_rows if row.split == "test"}

    test_split = collect_test_split(rows, 1)
    assert Counter(stratum for _, stratum in test_split) == {"hot": 67, None: 33}
    assert collect_test_split(rows[::-1], 7) == test_split


def test_repeat_rows_expands_in_chunks(spark):
    df = make_df(
        spark,
        "name string, n int",
        [("many", 23), ("even", 10), ("once", 1), ("never", 0), ("null", None)],
    )
    repeated = collect_records(repeat_rows(df, F.col("n"), portion=5))
    assert Counter(row.name for row in repeated) == {"many": 23, "even": 10, "once": 1}


def test_keys_match_numerically_and_duplicate_keys_do_not_duplicate_rows(spark):
    df = make_df(
        spark,
        "name string, key string",
        [("a", "7"), ("b", "007"), ("c", "x"), ("d", None), ("e", "8")],
    )
    keys_df = make_df(spark, "key int", [(7,), (7,), (None,), (9,)])
    for filter_by_keys in (features.restrict, features.sieve):
        assert_rows_equal(
            filter_by_keys(df, keys_df, "key").where("key IS NOT NULL"),
            [("a", 7), ("b", 7)],
        )
    assert features.restrict(df, keys_df, "key").count() == 2


def test_sieve_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = features.sieve(
        spark.range(-200_000, 200_000), spark.range(-200_000, 200_000, 2), "id"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 != 0)"
    ).first()
    assert true_positives == 200_000 and false_positives < 1000

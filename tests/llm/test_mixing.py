import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from sedge.llm import mixing, queries
from tests.llm import corpus


def size(text):
    return len((text or "").encode().split())


def redistribute_budget(sizes, weights, budget):
    """Cap each source's target at twice its size, redistributing the excess by weight until no cap is exceeded."""
    capped = set()
    while True:
        remaining = budget * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (
                2 * sizes[s]
                if s in capped
                else weights[s] and remaining * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_corpus_mix_meets_source_targets(spark):
    docs_by_id = {row["doc_id"]: row for row in corpus.read_table_rows("documents")}
    report_df = queries.source_mix(spark, corpus.folder())
    rows_by_source = defaultdict(list)
    for row in report_df.collect():
        assert row.size == size(docs_by_id[row.doc_id]["text"]) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[docs_by_id.pop(row.doc_id)["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = redistribute_budget(
        sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))), 1.5
    )
    for source, rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 1
        )
    assert not docs_by_id and not corpus.uses_python_udf(report_df)


def test_mixes_are_nested_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    sources = rng.choices(["hot", "rare", "banned", None], [12, 1, 2, 5], k=1500)
    rows = [
        (n, corpus.random_text(rng.randrange(30), n), source)
        for n, source in enumerate(sources)
    ]
    weights = {"hot": 1, "rare": 3, "banned": 0, None: 2}
    budgets = (0.0, 0.3, 1.2, 5.0)
    sizes = {
        source: sum(size(text) for _, text, s in rows if s == source)
        for source in weights
    }
    mix = mixing.plan_mix(
        corpus.documents(spark, rows), mixing.named_weights(weights), budgets
    )
    previous_sample = Counter()
    for budget in budgets:
        sample = Counter(mix.take(corpus.documents(spark, rows, 7), budget).collect())
        for source, target in redistribute_budget(sizes, weights, budget).items():
            assert (
                abs(
                    sum(
                        size(row.text)
                        for row in sample.elements()
                        if row.source == source
                    )
                    - target
                )
                <= 15
            )
        assert previous_sample <= sample
        previous_sample = sample
    repartitioned_mix = mixing.plan_mix(
        corpus.documents(spark, rows, 5), mixing.named_weights(weights), [1.2]
    )
    assert sorted(repartitioned_mix.report(1.2).collect()) == sorted(
        mix.report(1.2).collect()
    )


def test_mix_handles_edge_case_rows_and_orders_sources_by_code_point(spark):
    rows = [
        *corpus.edge_case_rows(),
        (20, corpus.random_text(40_000, 1), "😀"),
        (21, corpus.random_text(50_000, 2), "\uffff"),
    ]
    rows.append((22, "", "Z"))
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    mix = mixing.plan_mix(docs_df, mixing.round_robin_weights((5, 2, 1)))
    sorted_sources = [*sorted({row[2] for row in rows} - {None}), None]
    sizes = {
        source: sum(size(text) for _, text, s in rows if s == source)
        for source in sorted_sources
    }
    targets = redistribute_budget(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), 1.0
    )
    report = mix.report(1.0).collect()
    expected = Counter(
        (doc_id, size(text), sizes[source], round(targets[source], 3))
        for doc_id, text, source in rows
    )
    assert (
        Counter(
            (row.doc_id, row.size, row.source_size, round(row.target, 3))
            for row in report
        )
        == expected
    )
    sampled_df = mix.take(docs_df, 1.0)
    assert sampled_df.columns == docs_df.columns and sampled_df.count() == sum(
        row.copies for row in report
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.plan_mix(corpus.documents(spark, []), mixing.round_robin_weights([1]))
        .report(1.0)
        .isEmpty()
    )

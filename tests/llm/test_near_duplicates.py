import random
import re
from collections import Counter

import numpy as np
import pytest

from sedge.llm import near_duplicates, order_minhash, queries
from sedge.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from sedge.llm.order_minhash import Similarity, banded_distance, hash_occurrences
from tests.llm import corpus
from tests.support.frames import make_df, settings


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) or [
        text or ""
    ]
    return [tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))]


def brute_force_clusters(texts):
    sequences = list(map(shingles, texts))
    counts = list(map(Counter, sequences))
    hash_sets = [set(map(hash, sequence)) for sequence in sequences]

    def is_near_duplicate(a, b):
        max_length = max(len(sequences[a]), len(sequences[b]))
        # Skip alignment when fewer than half the shingles are shared: such pairs are far below the threshold.
        if (
            hash_sets[a].isdisjoint(hash_sets[b])
            or 2 * (counts[a] & counts[b]).total() < max_length
        ):
            return False
        return 5 * corpus.edit_distance(sequences[a], sequences[b]) <= max_length

    return corpus.connected_components(len(texts), is_near_duplicate)


def count_sketch_matches(left_words, right_words):
    similarity = Similarity()
    a, b = (similarity.shingles(" ".join(words)) for words in (left_words, right_words))
    return int(
        (
            similarity.sketch(a, hash_occurrences(a))
            == similarity.sketch(b, hash_occurrences(b))
        ).sum()
    )


@pytest.mark.parametrize("columns_at_once", [3, 256])
def test_banded_distance_matches_full_edit_distance(monkeypatch, columns_at_once):
    monkeypatch.setattr(order_minhash, "_COLUMNS_AT_ONCE", columns_at_once)
    monkeypatch.setattr(order_minhash, "_FIRST_BAND", 1)
    rng = random.Random(3)
    for seed in range(300):
        original = corpus.random_words(rng.choice((1, 5, 60, 400)), seed)
        rotation = rng.choice((0, 0, len(original) // 12, len(original) // 9))
        edited = corpus.apply_random_edits(
            original[rotation:] + original[:rotation],
            rng.randrange(1 + len(original) // 3),
            seed,
        )
        alphabet_size = rng.choice((2, 5, 5000))
        a, b = (
            np.array(
                [corpus.WORDS.index(word) % alphabet_size for word in words], np.uint64
            )
            for words in (original, edited)
        )
        distance = corpus.edit_distance(a, b)
        assert (
            banded_distance(a, b, 0)
            >= banded_distance(a, b, (distance - abs(len(a) - len(b))) // 2)
            == distance
        )
        assert Similarity().aligns(a, b) == (5 * distance <= max(len(a), len(b)))


def test_sketches_are_sensitive_to_order_and_repetition():
    passages = [corpus.random_words(200, seed) for seed in range(12)]
    text = sum(passages, [])
    shuffled = sum(reversed(passages), [])
    assert count_sketch_matches(text, corpus.apply_random_edits(text, 10, 0)) >= 30
    assert count_sketch_matches(text, shuffled) <= 3
    assert count_sketch_matches(passages[0] * 2, passages[0] * 20) <= 3


@pytest.mark.parametrize("block_rows", [5, 256])
def test_clusters_match_brute_force_alignment(spark, block_rows):
    base = corpus.random_words(150, 1)
    passage = corpus.random_words(120, 2)
    edit_chain = [corpus.random_words(200, 3)]
    for step in range(25):
        edit_chain.append(corpus.apply_random_edits(edit_chain[-1], 6, step))
    variants = [corpus.apply_random_edits(base, seed % 14, seed) for seed in range(90)]
    subvariants = [
        corpus.apply_random_edits(variants[13], 2, seed) for seed in range(200, 210)
    ]
    shared_prefix_docs = [
        passage + corpus.random_words(20 + 3 * seed, 100 + seed) for seed in range(40)
    ]
    texts = [
        " ".join(words)
        for words in edit_chain
        + variants
        + subvariants
        + shared_prefix_docs
        + [base[75:] + base[:75]]
    ]
    texts += [
        texts[0],
        texts[0].upper() + "!",
        "tick " * 100,
        "tick " * 95,
        "tick " * 50,
        "?!",
        "?!",
        "!?",
        None,
        "",
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(texts)
    actual = near_duplicate_classes(
        corpus.documents(spark, list(enumerate(texts))), block_rows=block_rows
    ).collect()
    assert sorted(actual) == [
        (n, label, expected.count(label)) for n, label in enumerate(expected)
    ]
    assert 30 < len(set(expected)) < len(texts) - 60


def test_probe_count_is_bounded_for_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    probe_counts = []
    original_fn = near_duplicates.meet_in_blocks
    monkeypatch.setattr(
        near_duplicates,
        "meet_in_blocks",
        lambda *args: probe_counts.append(args[1].count()) or original_fn(*args),
    )
    base = corpus.random_words(120, 5)
    passage = corpus.random_text(70, 6)
    variants = [
        (n, " ".join(corpus.apply_random_edits(base, 1, n)) + f" {n}")
        for n in range(3000)
    ]
    paired_docs = [
        (n, f"{passage} {corpus.random_text(30, n // 2)} {n}")
        for n in range(3000, 6000)
    ]
    clusters = near_duplicate_classes(
        corpus.documents(spark, variants + paired_docs), block_rows=50
    ).collect()
    assert sorted(clusters) == [(n, 0, 3000) for n, _ in variants] + [
        (n, n - n % 2, 2) for n, _ in paired_docs
    ]
    assert sum(probe_counts) < 3 * len(clusters)


def test_skewed_block_is_split_without_losing_edges(spark, monkeypatch):
    def record_block_sizes(members_df, probes_df, *args):
        block_sizes.extend(
            row["count"]
            for row in members_df.union(probes_df).groupBy("block").count().collect()
        )
        return original_fn(members_df, probes_df, *args)

    block_sizes = []
    original_fn = near_duplicates.meet_in_blocks
    monkeypatch.setattr(near_duplicates, "meet_in_blocks", record_block_sizes)
    rows = [
        (n, n, n if n > 3 else 0, f"{corpus.random_text(60, n % 3)} {n}")
        for n in range(400)
    ]
    nodes_df = make_df(
        spark, "node bigint, component bigint, block bigint, text string", rows
    )
    candidates_df = nodes_df.where("block > 0").selectExpr("node", "0L AS destination")
    edges = near_duplicates._verify_candidates(
        nodes_df, candidates_df, Similarity(), block_rows=20, among_hosts=True
    ).collect()
    pairs = {tuple(sorted(edge)) for edge in edges}
    assert corpus.connected_components(400, lambda a, b: (a, b) in pairs) == [
        n % 3 for n in range(400)
    ]
    # Expect three spanning trees, plus a redundant edge between nodes 0 and 3 from each of the 19 extra sub-blocks.
    assert len(edges) == 400 - 3 + 19 and max(block_sizes) <= 2 * 20


def test_deduplication_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    long_duplicate = " ".join(
        corpus.apply_random_edits(corpus.random_words(60_000, 4), 500, 1)
    )
    rows = [
        *corpus.edge_case_rows(),
        (40, long_duplicate, "web"),
        (None, "least", "web"),
        (None, corpus.random_text(20, 8), "web"),
    ]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 4, 5, 6, 6, None, -(2**63), 2**63 - 1]
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(corpus.documents(spark, [])).isEmpty()


def test_corpus_clusters_match_brute_force(spark):
    ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in corpus.read_table_rows("documents")
        )
    )
    actual = (
        queries.near_duplicate_documents(spark, corpus.folder())
        .select("doc_id", "class_id", "kept")
        .collect()
    )
    assert sorted(actual) == [
        (doc_id, ids[label], doc_id == ids[label])
        for doc_id, label in zip(ids, brute_force_clusters(texts))
    ]


def test_deduplication_uses_skew_join_for_heavily_duplicated_text(spark):
    docs_df = corpus.documents(
        spark,
        [(n, corpus.random_text(8, n * (n < 20))) for n in range(3000)],
        partitions=6,
    )
    deduped_df = drop_near_duplicates(docs_df)
    skew_join_conf = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500",
    }
    with settings(spark, skew_join_conf):
        assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(20))
    assert "skew=true" in deduped_df._jdf.queryExecution().executedPlan().toString()

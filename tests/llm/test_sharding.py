import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sedge.llm import frames, queries
from sedge.llm.sharding import assign_shards, write_shards
from sedge.llm.thresholds import find_weighted_thresholds
from tests.llm import corpus
from tests.support.frames import make_df


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_weighted_thresholds_minimise_error_from_target(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    rows = [
        (g, rng.randrange(num_keys), rng.randrange(9))
        for g, num_keys in enumerate((2**62, 40))
        for _ in range(400)
    ]
    totals = [sum(weight for g, _, weight in rows if g == group) for group in (0, 1)]
    targets = [
        (group, target, target)
        for group, total in enumerate(totals)
        for target in (1, total // 3, total)
    ]
    weighted_df = make_df(spark, "group int, key bigint, weight bigint", rows)
    thresholds = find_weighted_thresholds(
        weighted_df,
        make_df(spark, "group int, goal int, need bigint", targets),
        buckets=8,
    ).collect()

    def compute_error(group, target, threshold):
        return abs(
            target
            - sum(weight for g, key, weight in rows if g == group and key <= threshold)
        )

    assert len(thresholds) == len(targets)
    for group, target, threshold in thresholds:
        assert compute_error(group, target, threshold) == min(
            compute_error(group, target, key) for key in [-1, *(row[1] for row in rows)]
        )


def test_shards_are_split_along_widest_dimension(spark):
    points_df = make_df(
        spark,
        "doc_id bigint, x int, y int",
        [(n, n // 32, n % 32 * 1000) for n in range(1024)],
    )
    shards = group_by_shard(
        assign_shards(points_df, ["x", "y"], target_bytes=256, size=F.lit(1)).collect()
    )
    quadrants = {
        shard: {(row.doc.x // 16, row.doc.y // 16000) for row in rows}
        for shard, rows in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_sharding_splits_skewed_keys_and_colocates_small_groups(spark):
    rows = [
        (
            n,
            "same text again" if n % 2 else corpus.random_text(3, n // 6),
            "hot" if n % 5 else None,
        )
        for n in range(900)
    ]
    sharded_df = assign_shards(
        corpus.documents(spark, rows),
        ["source", "lang"],
        shards=3,
        together=F.col("text"),
    )
    shards = group_by_shard(sharded_df.collect())
    sizes = [sum(row.size for row in shard_rows) for shard_rows in shards.values()]
    assert len(sizes) == 3 and max(sizes) - min(sizes) < 200
    shards_per_text = Counter(
        text
        for shard_rows in shards.values()
        for text in {row.doc.text for row in shard_rows}
    )
    assert shards_per_text.pop("same text again") > 1 and set(
        shards_per_text.values()
    ) == {1}


def test_edge_case_rows_are_all_sharded_and_written(spark, tmp_path):
    docs_df = corpus.with_clashing_columns(
        corpus.documents(spark, corpus.edge_case_rows())
    )
    extreme_value_col = F.expr(
        "CASE doc_id WHEN 1 THEN double('nan') WHEN 2 THEN double('-inf') ELSE doc_id * 1e289D END"
    )
    sharded_df = assign_shards(docs_df, [extreme_value_col, "source"], shards=2)
    group_by_shard(rows := sharded_df.collect())
    assert Counter(row.doc for row in rows) == Counter(docs_df.collect())
    assert all(row.size == len((row.doc.text or "").encode()) + 1 for row in rows)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert Counter(
        spark.read.parquet(str(tmp_path / "shards"))
        .select(*sharded_df.columns)
        .collect()
    ) == Counter(rows)


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(corpus.documents(spark, []), ["n_chars"], shards=2).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(corpus.documents(spark, []), ["n_chars"])


def test_corpus_is_split_into_sixteen_balanced_shards(spark):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in corpus.read_table_rows("documents")
    }
    rows = queries.document_shards(spark, corpus.folder()).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = [
        sum(row.size for row in shard_rows)
        for _, shard_rows in sorted(group_by_shard(rows).items())
    ]
    assert len(sizes) == 16
    assert all(
        abs(size - sum(sizes) / 16) <= max(map(len, texts.values())) for size in sizes
    )

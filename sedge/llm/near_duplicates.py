"""Cluster documents into transitively connected near-duplicate classes using Order MinHash.

Texts with a matching sketch share an LSH *bucket*. Buckets can be very large, so pairs are never materialised:

1. Exact duplicates collapse into one node. Nodes that share too few buckets with others need no further work.
2. The remaining nodes are assigned to *blocks* of bounded size, co-located with other members of their buckets, and
   aligned within each block. The nodes assigned to a block are its *hosts*.
3. Each bucket's leader (its smallest node) probes all blocks of that bucket. This connects even a very large cluster
   of near-duplicates in linear time.
4. In oversized buckets, a shingle count filter prunes texts that overlap too little with other classes. This removes
   the many texts that only share a passage, also in linear time.
5. If a bucket still contains several classes, all but the largest also probe its blocks.

Every candidate pair is therefore aligned, already connected or provably too different, and no bucket is capped.
Heavily probed blocks are salted, with the hosts replicated per salt value, to spread the work across tasks.

Null text is treated as empty, and texts without words match only exact duplicates. Duplicate rows each count toward
the class size. A class id is null only if all ids in the class are null. Empty input produces no rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sedge.kernels import ragged
from sedge.llm import frames
from sedge.llm.batches import (
    Cogroup,
    limit_arrow_batch_size,
    meet_in_blocks,
    slice_by_bytes,
)
from sedge.llm.order_minhash import Similarity, hash_occurrences
from sedge.operators.features import sieve
from sedge.operators.graph import connected_components
from sedge.operators.partitioning import join_lookup, repartition_evenly
from sedge.storage import checkpoint

BLOCK_ROWS = 256
# When sizing blocks, a text counts as one extra row per this many bytes.
_BYTES_PER_SLOT = 32 << 10


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` for every row, where ``class_id`` is the smallest id in the class."""
    doc_digests, classes = _classify(
        _with_dedup_keys(docs, id_col, text_col), similarity, block_rows
    )
    return doc_digests.join(classes, "digest", "left").selectExpr(
        "doc_id",
        "if(class_size IS NULL, doc_id, first.doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id from each class. Most unique documents pass through without a shuffle."""
    keyed_docs = _with_dedup_keys(docs, id_col, text_col)
    _, classes = _classify(keyed_docs, similarity, block_rows)
    candidates = sieve(keyed_docs, classes, "hash").join(
        classes.drop("hash"), "digest", "left"
    )
    representatives = candidates.where(
        "class_size IS NULL OR digest = first.digest AND doc_id <=> first.doc_id"
    )
    # Deduplicate on a key other than the join key; otherwise Spark cannot split skewed partitions in that join.
    deduplicated = representatives.select(
        F.hex("digest").alias("text_key"), "doc"
    ).dropDuplicates(["text_key"])
    return (
        sieve(keyed_docs, classes, "hash", "anti")
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )


def _with_dedup_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = frames.text_or_empty(text_col)
    keys = [frames.digest(text).alias("digest"), F.xxhash64(text).alias("hash")]
    return docs.select(
        frames.row_as_struct(), F.col(id_col).alias("doc_id"), text.alias("text"), *keys
    )


def _classify(
    keyed_docs: DataFrame, similarity: Similarity, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id, digest`` for every row and ``digest, hash, first, class_size`` for texts with duplicates."""

    @F.arrow_udf("array<bigint>")
    def order_minhash(texts: pa.Array) -> pa.Array:
        shingled_texts = (similarity.shingles(text.as_py()) for text in texts)
        return pa.array(
            [
                similarity.sketch(shingles, hash_occurrences(shingles))
                for shingles in shingled_texts
            ],
            pa.list_(pa.int64()),
        )

    limit_arrow_batch_size(keyed_docs.sparkSession)
    num_slots = (1 + F.octet_length("text") / _BYTES_PER_SLOT).alias("places")
    sketches = checkpoint(
        keyed_docs.select(
            "doc_id", "digest", "hash", num_slots, order_minhash("text").alias("sketch")
        )
    )
    nodes = checkpoint(
        sketches.groupBy("digest", "hash", "places")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _bucket_members(nodes, similarity.min_agreeing)
    node_blocks = checkpoint(
        _assign_blocks(
            nodes.select("node", "digest", "hash", "places"), members, block_rows
        )
    )
    node_texts = (
        sieve(keyed_docs, node_blocks, "hash")
        .select("digest", "text")
        .dropDuplicates(["digest"])
        .join(node_blocks, "digest")
    )
    node_texts = checkpoint(node_texts.select("node", "block", "text"))
    components = _components(node_texts, node_blocks, members, similarity, block_rows)

    labelled = (
        nodes.drop("sketch")
        .join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
    )
    labelled = checkpoint(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest")
    ).alias("first")
    classes = (
        labelled.groupBy("component")
        .agg(representative, F.sum("copies").alias("class_size"))
        .where("class_size > 1")
    )
    classified = join_lookup(labelled, classes, "component").select(
        "digest", "hash", "first", "class_size"
    )
    return sketches.select("doc_id", "digest"), checkpoint(classified)


def _bucket_members(nodes: DataFrame, min_shared_buckets: int) -> DataFrame:
    """Return ``bucket, node, leader`` for the buckets that contain candidate pairs after prefix filtering.

    Candidates share at least ``min_shared_buckets`` buckets, so they still collide if each text is dropped from one
    fewer than that. Dropping each from its largest buckets empties those filled only by common boilerplate.
    """
    entries = nodes.select("node", F.explode("sketch").alias("bucket"))
    collisions = join_lookup(
        entries, entries.groupBy("bucket").count().where("count > 1"), "bucket"
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    )
    members = checkpoint(
        collisions.withColumn("rank", rank)
        .where(F.col("rank") >= min_shared_buckets)
        .select("bucket", "node")
    )
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    return checkpoint(
        join_lookup(members, leaders.where("size > 1").drop("size"), "bucket")
    )


def _assign_blocks(nodes: DataFrame, members: DataFrame, block_rows: int) -> DataFrame:
    """Group members by their smallest leader and hash-partition each group into as many blocks as it needs."""
    anchored = checkpoint(
        members.groupBy("node").agg(F.min("leader").alias("anchor")).join(nodes, "node")
    )
    block_counts = anchored.groupBy("anchor").agg(
        F.ceil(F.sum("places") / block_rows).alias("blocks")
    )
    block = F.xxhash64("anchor", F.pmod("hash", "blocks")).alias("block")
    return join_lookup(anchored, block_counts, "anchor").select(
        "node", "digest", "hash", block
    )


def _components(
    node_texts: DataFrame,
    node_blocks: DataFrame,
    members: DataFrame,
    similarity: Similarity,
    block_rows: int,
) -> DataFrame:
    """Return ``node, component`` for every text assigned to a block."""
    node_blocks = node_blocks.select("node", "block")
    non_leaders = members.where("node != leader")
    probes = (
        non_leaders.join(node_blocks, "node")
        .selectExpr("leader AS node", "block AS destination")
        .distinct()
    )
    singletons = node_texts.withColumn("component", F.col("node"))
    links = _verify_candidates(
        singletons, checkpoint(probes), similarity, block_rows, among_hosts=True
    )
    labels = checkpoint(connected_components(node_blocks, links))

    node_texts = node_texts.join(labels.drop("block"), "node")
    unresolved = _find_unresolved_buckets(non_leaders.join(labels, "node"))
    is_oversized = F.col("size") > block_rows
    if not unresolved.where(is_oversized).isEmpty():
        candidate_nodes = _filter_by_shingle_overlap(
            node_texts.join(unresolved.where(is_oversized), "node", "semi"), similarity
        )
        candidate_members = unresolved.where(is_oversized).join(
            candidate_nodes, "node", "semi"
        )
        unresolved = checkpoint(
            unresolved.where(~is_oversized).unionByName(candidate_members)
        )
    probes = checkpoint(_route_probes(unresolved))
    if probes.isEmpty():
        return labels.drop("block")
    links = _verify_candidates(
        node_texts, probes, similarity, block_rows, among_hosts=False
    )
    merged = connected_components(
        labels.selectExpr("node AS member", "component AS node"), links
    )
    return merged.selectExpr("member AS node", "component")


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return ``bucket, size, node, block`` for multi-component buckets. ``stays`` flags the largest component."""
    members = checkpoint(members)
    counts_by_bucket = members.groupBy("bucket", "component").count().groupBy("bucket")
    agg_exprs = (
        "max_by(component, struct(count, component)) AS largest",
        "sum(count) AS size",
        "count(*) AS components",
    )
    unresolved = join_lookup(
        members,
        counts_by_bucket.agg(*map(F.expr, agg_exprs)).where("components > 1"),
        "bucket",
    )
    return checkpoint(
        unresolved.selectExpr(
            "bucket", "size", "node", "block", "component = largest AS stays"
        )
    )


def _filter_by_shingle_overlap(
    node_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to possibly reach the threshold."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches):
            occurrence_hashes = [
                hash_occurrences(similarity.shingles(text.as_py()))
                for text in batch["text"]
            ]
            lengths = np.array([len(hashes) for hashes in occurrence_hashes])
            rows = (
                batch.drop_columns("text")
                .append_column("length", pa.array(lengths))
                .take(ragged.parent_indices(lengths))
            )
            yield rows.append_column(
                "shingle", pa.array(np.concatenate(occurrence_hashes).view(np.int64))
            )

    schema = "node bigint, component bigint, length bigint, shingle bigint"
    shingles = repartition_evenly(
        node_texts.select("node", "component", "text")
    ).mapInArrow(explode_shingles, schema)
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    overlap_counts = (
        join_lookup(shingles, shingle_flags.where("is_common"), "shingle")
        .groupBy("node", "length")
        .count()
    )
    return overlap_counts.where(
        F.col("count") + 1 > similarity.threshold * F.col("length")
    ).select("node")


def _route_probes(unresolved: DataFrame) -> DataFrame:
    """Return the ``node, destination`` probes needed to compare bucket members from different components."""
    destinations = unresolved.groupBy(
        "bucket", F.col("block").alias("destination")
    ).agg(F.max("stays").alias("waits"))
    # When two texts could each probe the other's block, only the one with the higher block id does.
    probes = join_lookup(unresolved.where("NOT stays"), destinations, "bucket")
    probes = probes.where("destination < block OR destination > block AND waits")
    return probes.select("node", "destination").distinct()


def _verify_candidates(
    node_texts: DataFrame,
    probes: DataFrame,
    similarity: Similarity,
    block_rows: int,
    among_hosts: bool,
) -> DataFrame:
    """Return verified ``src, dst`` links. Each salted block emits only those needed to connect its components."""

    def find_links(cogroups: Iterator[Cogroup]) -> Iterator[pa.RecordBatch]:
        for hosts, probe_batches in cogroups:
            block = _Block(hosts, similarity)
            if among_hosts and hosts["sitting"][0].as_py() == 0:
                yield from _links_to_batch(block.link_hosts())
            for batch in probe_batches:
                yield from _links_to_batch(block.link_visitors(batch))

    probe_rows = (
        node_texts.join(probes, "node")
        .where("destination != block")
        .withColumn("block", F.col("destination"))
    )
    hosts = (
        node_texts
        if among_hosts
        else node_texts.join(
            probes.selectExpr("destination AS block").distinct(), "block", "semi"
        )
    )
    return meet_in_blocks(
        *_split_skewed_blocks(hosts, probe_rows, probes, block_rows),
        find_links,
        "src bigint, dst bigint",
    )


def _split_skewed_blocks(
    hosts: DataFrame, visits: DataFrame, probes: DataFrame, max_probes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the ``block`` key so that each salted block receives at most about ``max_probes`` probes.

    ``hosts`` are replicated for every salt value (``sitting``), and the probe rows in ``visits`` are hashed to one.
    """
    num_salts = F.ceil(F.count("*") / max_probes).alias("sittings")
    skewed_blocks = checkpoint(
        probes.groupBy(F.col("destination").alias("block"))
        .agg(num_salts)
        .where("sittings > 1")
    )
    skewed_blocks = frames.broadcast_if_small(skewed_blocks, skewed_blocks.count())

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        salted = (
            df.join(skewed_blocks, "block", "left")
            .fillna(1, "sittings")
            .withColumn("sitting", F.expr(salt_expr))
        )
        return salted.selectExpr(
            "xxhash64(block, sitting) AS block", "sitting", "component", "text"
        )

    return add_salt(hosts, "explode(sequence(0L, sittings - 1))"), add_salt(
        visits, "pmod(xxhash64(node), sittings)"
    )


def _links_to_batch(links: Iterator[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    if pairs := list(links):
        yield pa.record_batch(list(np.array(pairs, np.int64).T), ["src", "dst"])


class _Block:
    """The texts assigned to one block, with their current component labels."""

    def __init__(self, hosts: pa.RecordBatch, similarity: Similarity):
        self._similarity = similarity
        self._components = hosts["component"].to_numpy().copy()
        self._shingles = [similarity.shingles(text.as_py()) for text in hosts["text"]]
        self._lengths = np.array([len(shingles) for shingles in self._shingles])
        self._marks = np.zeros(
            1 << min(26, int(self._lengths.max()).bit_length() + 8), bool
        )
        self._slots, sketches = zip(*map(self._describe, self._shingles))
        self._sketches = np.array(sketches)

    def link_hosts(self) -> Iterator[tuple[int, int]]:
        for host in range(1, len(self._shingles)):
            features = self._shingles[host], self._slots[host], self._sketches[host]
            yield from self._link(self._components[host], *features, hosts=host)

    def link_visitors(self, probe_batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        for component, text in zip(
            probe_batch["component"].to_numpy(), probe_batch["text"]
        ):
            shingles = self._similarity.shingles(text.as_py())
            yield from self._link(
                component,
                shingles,
                *self._describe(shingles),
                hosts=len(self._shingles),
            )

    def _describe(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        occurrence_hashes = hash_occurrences(shingles)
        slots = (occurrence_hashes >> 32 & len(self._marks) - 1).astype(np.uint32)
        return slots, self._similarity.sketch(shingles, occurrence_hashes)

    def _link(
        self,
        component: int,
        shingles: np.ndarray,
        slots: np.ndarray,
        sketch: np.ndarray,
        hosts: int,
    ):
        """Align a text with candidates in the first ``hosts`` rows, best first, and yield a link for each merge."""
        is_sketch_match = (self._sketches[:hosts] == sketch).sum(
            axis=1
        ) >= self._similarity.min_agreeing
        candidates = np.flatnonzero(
            is_sketch_match & (self._components[:hosts] != component)
        )
        if not len(candidates):
            return
        # Each shingle of the longer text that the other lacks costs an edit. This lower bound prunes most pairs.
        max_lengths = np.maximum(self._lengths[candidates], len(shingles))
        edit_slack = self._similarity.edits_allowed(max_lengths) - (
            max_lengths - self._shared_at_most(slots, candidates)
        )
        for host in candidates[
            np.argsort(-edit_slack)[: np.count_nonzero(edit_slack >= 0)]
        ]:
            host_component = self._components[host]
            if host_component != component and self._similarity.aligns(
                shingles, self._shingles[host]
            ):
                self._components[self._components == component] = host_component
                yield component, host_component
                component = host_component

    def _shared_at_most(self, slots: np.ndarray, hosts: np.ndarray) -> np.ndarray:
        self._marks[slots] = True
        hits = self._marks.take(np.concatenate([self._slots[host] for host in hosts]))
        self._marks[slots] = False
        return np.add.reduceat(
            hits, np.cumsum(self._lengths[hosts]) - self._lengths[hosts], dtype=np.int64
        )

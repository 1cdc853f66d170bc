"""Helpers for vector columns and matrices, and for partitioning cells of vectors into bounded-size blocks."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from sedge.kernels import ragged
from sedge.llm.batches import Cogroup, CogroupFunction, meet_in_blocks, slice_by_rows
from sedge.operators.partitioning import repartition_evenly
from sedge.storage import checkpoint

# Maximum number of distance matrix elements that a task processes at once.
MAX_MATRIX_ELEMENTS = 1 << 21
# Approximate limit on vector components per bundle of blocks. Each block in a bundle takes one bit of a bitmask.
_BUNDLE_VALUES, _MASK_BITS = 1 << 23, 63
_DESTINATIONS_FIELD = StructField(
    "stops", ArrayType(StructType().add("bundle", LongType()).add("mask", LongType()))
)

# Maps a batch of probe rows to parallel arrays of row indices and destination block IDs.
RoutingFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null, non-zero and has only finite components."""
    all_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert valid vectors to the rows of a float64 matrix, zero-padding those shorter than ``dim``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    if len(values) == len(lengths) * dim:
        return values.reshape(len(lengths), dim)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Small values are subject to rounding error."""
    return (
        np.square(points).sum(axis=1)[:, None]
        + np.square(others).sum(axis=1)
        - 2 * points @ others.T
    )


def with_computed_column(
    df: DataFrame, field: StructField, compute: Callable, batch_size: int
) -> DataFrame:
    """Add a column by applying ``compute`` to each batch of at most ``batch_size`` rows."""

    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(field.name, compute(batch))
            for batch in slice_by_rows(batches, batch_size)
        )

    return df.mapInArrow(add_column, StructType([*df.schema, field]))


@dataclass(frozen=True)
class BlockLayout:
    """Mapping from cells to block IDs. Block counts scale with row counts, so a skewed cell spans many tasks.

    Blocks are the unit of comparison, and bundles of ``per_bundle`` blocks are the unit of shuffling: a probe row
    is shuffled once per bundle, with a bitmask of its destination blocks in that bundle.
    """

    sizes: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray
    per_bundle: int

    def of(self, cells: np.ndarray) -> np.ndarray:
        """Return the block IDs of the given cells, grouped by cell."""
        return ragged.concat_ranges(self.firsts[cells], self.counts[cells])


def cogroup_blocks(
    hosts: DataFrame,
    blocks: BlockLayout,
    probes: DataFrame,
    route_fn: RoutingFunction,
    cogroup_fn: CogroupFunction,
    schema: str,
    among_hosts: bool = False,
) -> DataFrame:
    """Apply ``cogroup_fn`` to each block's build-side rows (``hosts``) and each batch of probes routed to it.

    If ``among_hosts`` is set, each block is also paired once with itself.
    """
    bundle_exprs = (
        f"block div {blocks.per_bundle} AS bundle",
        f"shiftleft(1L, int(block % {blocks.per_bundle})) AS mask",
    )
    hosts = hosts.selectExpr("*", *bundle_exprs)
    routed_probes = _replicate_probes(probes, route_fn, blocks)
    return meet_in_blocks(
        hosts,
        routed_probes,
        lambda bundles: cogroup_fn(_split_bundles(bundles, among_hosts)),
        schema,
        "bundle",
        numbered=True,
    )


def _replicate_probes(
    probes: DataFrame, route_fn: RoutingFunction, blocks: BlockLayout
) -> DataFrame:
    """Repartition the probes evenly, then emit a copy of each per destination ``bundle``, with its ``mask``."""

    def compute_destinations(batch: pa.RecordBatch) -> pa.Array:
        row_ids, block_ids = route_fn(batch)
        masks = np.zeros(
            (len(batch), blocks.firsts[-1] // blocks.per_bundle + 1), np.int64
        )
        np.bitwise_or.at(
            masks,
            (row_ids, block_ids // blocks.per_bundle),
            1 << block_ids % blocks.per_bundle,
        )
        row_ids, bundle_ids = np.nonzero(masks)
        destinations = pa.StructArray.from_arrays(
            [bundle_ids, masks[row_ids, bundle_ids]], ["bundle", "mask"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_ids, np.arange(len(batch) + 1)).astype(np.int32),
            destinations,
        )

    batch_size = MAX_MATRIX_ELEMENTS // max(len(blocks.counts), int(blocks.firsts[-1]))
    return with_computed_column(
        repartition_evenly(probes),
        _DESTINATIONS_FIELD,
        compute_destinations,
        batch_size,
    ).selectExpr("* EXCEPT (stops)", "inline(stops)")


def _split_bundles(bundles: Iterator[Cogroup], among_hosts: bool) -> Iterator[Cogroup]:
    for hosts, probes in bundles:
        bits = hosts["mask"].to_numpy()
        blocks = {bit: hosts.filter(bits == bit) for bit in np.unique(bits)}
        if among_hosts:
            yield from ((block, [block]) for block in blocks.values())
        for batch in probes:
            masks = batch["mask"].to_numpy()
            for bit, block in blocks.items():
                if (targets_block := (masks & bit) != 0).any():
                    yield block, [batch.filter(targets_block)]


def assign_cells_and_blocks(
    df: DataFrame,
    key: str,
    assign_cells: Callable[[pa.RecordBatch], np.ndarray],
    num_cells: int,
    block_rows: int,
    dim: int,
) -> tuple[DataFrame, BlockLayout]:
    """Checkpoint rows with their ``cell``, then hash ``key`` to assign a ``block`` of about ``block_rows`` rows.

    One count per cell is collected and broadcast, so ``num_cells`` must be bounded. Bundles are as large as the
    vector dimension ``dim`` allows, while leaving at least one bundle per core.
    """
    field = StructField("cell", IntegerType())
    assigned = checkpoint(
        with_computed_column(
            df,
            field,
            lambda batch: pa.array(assign_cells(batch), pa.int32()),
            MAX_MATRIX_ELEMENTS // num_cells,
        )
    )
    cell_sizes = np.zeros(num_cells, np.int64)
    for cell, size in assigned.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    block_counts = -(-cell_sizes // block_rows)
    bundle_capacity = _BUNDLE_VALUES // (
        dim * int(np.clip(cell_sizes.max(), 1, block_rows))
    )
    blocks_per_core = (
        int(block_counts.sum()) // df.sparkSession.sparkContext.defaultParallelism
    )
    blocks = BlockLayout(
        cell_sizes,
        block_counts,
        ragged.offsets(block_counts),
        max(1, min(_MASK_BITS, bundle_capacity, blocks_per_core)),
    )
    lookup = pa.table(
        {
            "cell": np.arange(num_cells, dtype=np.int32),
            "first": blocks.firsts[:-1],
            "blocks": block_counts,
        }
    )
    block = (F.col("first") + F.pmod(F.xxhash64(key), "blocks")).alias("block")
    joined = assigned.join(F.broadcast(df.sparkSession.createDataFrame(lookup)), "cell")
    return joined.select(*assigned.columns, block), blocks

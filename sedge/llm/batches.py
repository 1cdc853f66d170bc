"""Helpers for limiting Arrow batch sizes and cogrouping a bounded build side with a streamed probe side."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.operators.partitioning import get_partition_count

MAX_BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Cogroup = tuple[pa.RecordBatch, Iterable[pa.RecordBatch]]
CogroupFunction = Callable[[Iterator[Cogroup]], Iterator[pa.RecordBatch]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``MAX_BATCH_BYTES``, unless the session already sets a limit.

    The executor and its Python worker hold several off-heap copies of each batch, so document batches use hundreds
    of megabytes at Spark's default size. The setting is not restored because plans read it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def _split_by_key(batch: pa.RecordBatch, *keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return (
        batch[start:stop]
        for start, stop in pairwise([0, *boundaries, len(batch)])
        if start < stop
    )


def slice_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` in the ``text`` column, excluding each slice's last row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        yield from _split_by_key(batch, (np.cumsum(sizes) - sizes) // max_bytes)


def slice_by_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``max_rows`` rows, with a minimum of one row per slice."""
    step = max(1, max_rows)
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


def _iter_cogroups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[Cogroup]:
    chunks = (
        (chunk[key][0].as_py(), chunk["visiting"][0].as_py(), chunk)
        for batch in batches
        for chunk in _split_by_key(
            batch, batch[key].to_numpy(), batch["visiting"].to_numpy()
        )
    )
    for _, group in groupby(chunks, itemgetter(0)):
        sides = groupby(group, itemgetter(1))
        is_probe, first_side = next(sides)
        if not is_probe:
            build_batch = pa.concat_batches([chunk for *_, chunk in first_side])
            yield build_batch, (
                chunk for _, probe_chunks in sides for *_, chunk in probe_chunks
            )


def meet_in_blocks(
    hosts: DataFrame,
    visitors: DataFrame,
    work: CogroupFunction,
    schema: str,
    key: str = "block",
    numbered: bool = False,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``work`` to each partition's (build batch, probe batches) pairs.

    The build side, ``hosts``, is held in memory one key at a time. The probe side, ``visitors``, is streamed and can
    be any size. Range partitioning balances row counts, whereas hashing could put several full blocks in one task.
    Set ``numbered`` for keys numbered from 0 to assign them round-robin instead and skip the range sampling pass.
    """
    tagged_df = hosts.withColumn("visiting", F.lit(0)).unionByName(
        visitors.withColumn("visiting", F.lit(1))
    )
    num_partitions = get_partition_count(tagged_df.sparkSession)
    partition_id = (F.col(key) % num_partitions).cast("int")
    df = (
        tagged_df.repartitionById(num_partitions, partition_id)
        if numbered
        else tagged_df.repartitionByRange(num_partitions, key)
    )
    return df.sortWithinPartitions(key, "visiting").mapInArrow(
        lambda batches: work(_iter_cogroups(batches, key)), schema
    )

"""Store token ids as Parquet list columns, in a layout optimised for selective reads.

A store is a directory with two tables. ``tokens`` has one row per document, sorted by document id across files.
Row groups and pages are small and indexed, so filters on ids or offsets can skip data, and lengths can be read
without the token ids. ``manifest`` has one row per file with its global token offset, and is written last.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedge.kernels import ragged
from sedge.llm import frames
from sedge.llm.batches import limit_arrow_batch_size, slice_by_bytes
from sedge.llm.tokenizing import ID_TYPE, Encoder

_TOKENS_SCHEMA = "doc_id bigint, part int, first bigint, stop bigint, ids array<int>"
_MANIFEST_SCHEMA = "part int, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint, part_start bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token ids. ``dictionary`` suits most vocabularies; ``delta`` avoids dictionary page reads."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"unknown encoding {self.encoding!r}; choose dictionary or delta"
            )
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A row holds thousands of values, so page sizes must be checked far more often than by default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store created by ``write_tokens``."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return each file's document id range, document and token counts, and global token offset."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, where ``start`` is the document's global token offset.

        Filters on ``doc_id`` are pushed down to the page indexes, and ``ids`` is only read if selected.
        """
        return self._located(_read_token_rows(self.spark, self.path))

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the token ids in the global offset range ``[start, stop)`` as ``doc_id, start, ids``."""
        overlapping = self.manifest().where(
            f"part_start < {stop} AND part_start + tokens > {start} AND {start} < {stop}"
        )
        part_key = F.struct("part", "part_start")
        first, last = overlapping.agg(F.min(part_key), F.max(part_key)).first()
        predicate = "false"
        if first:
            predicate = (
                f"(part > {first.part} OR part = {first.part} AND stop > {start - first.part_start}) AND "
                f"(part < {last.part} OR part = {last.part} AND first < {stop - last.part_start})"
            )
        start_expr = f"greatest(start, {start})"
        ids_expr = f"slice(ids, int({start_expr} - start) + 1, int(least(start + n_tokens, {stop}) - {start_expr})) AS ids"
        rows = self._located(_read_token_rows(self.spark, self.path).where(predicate))
        return rows.selectExpr("doc_id", f"{start_expr} AS start", ids_expr)

    def _located(self, rows: DataFrame) -> DataFrame:
        part_offsets = self.manifest().select("part", "part_start")
        joined = rows.join(
            frames.broadcast_if_small(part_offsets, part_offsets.count()), "part"
        )
        return joined.selectExpr(
            "doc_id", "part_start + first AS start", "stop - first AS n_tokens", "ids"
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    vocab_path: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Tokenise each full text using ``vocab_path``, append ``end_id``, and write a store to a new directory.

    A null or empty text is stored as just ``end_id``. Rows are sorted by id (nulls first) and then by text, and
    duplicate rows are preserved. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    limit_arrow_batch_size(spark)
    encoder = Encoder(spark, vocab_path, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_by_bytes(batches):
            encoded = encoder.encode(batch["text"])
            offsets = ragged.offsets(
                np.array([len(ids) // ID_TYPE.itemsize for ids in encoded])
            )
            ids = pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.frombuffer(b"".join(encoded), "<i4")
            )
            offset_cols = {
                "first": tokens_written + offsets[:-1],
                "stop": tokens_written + offsets[1:],
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    **offset_cols,
                    "ids": ids,
                }
            )
            tokens_written += offsets[-1]

    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        frames.text_or_empty(text_col).alias("text"),
    )
    # Adding a text prefix to the partition key spreads a hot id across files while preserving the sort order.
    ordered = rows.repartitionByRange(
        "doc_id", F.substring("text", 1, 32)
    ).sortWithinPartitions("doc_id", "text")
    tokens = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode_partition, _TOKENS_SCHEMA
    )
    tokens.write.options(**options).parquet(f"{path}/tokens")

    preceding_tokens = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts = _read_token_rows(spark, path).groupBy("part")
    manifest = parts.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.max("stop").alias("tokens"),
    )
    manifest.withColumn("part_start", preceding_tokens).write.parquet(
        f"{path}/manifest"
    )
    return TokenStore(spark, path)


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")

"""Pack tokenised documents into fixed-capacity sequences using bounded-space online best-fit bin packing."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.llm.batches import MAX_BATCH_BYTES, limit_arrow_batch_size, slice_by_bytes
from sedge.llm.tokenizing import ID_TYPE, WORD_CACHE_SIZE, Encoder

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
_SEQUENCE_BITS = 38


class OpenBins:
    """Tracks up to ``max_open`` partially filled bins. Bit n of the bitset is set if some bin has n free slots."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._most_open = max_open
        self._bitset = 0
        self._by_free = defaultdict(list)
        self._open = 0
        self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the fullest bin that fits it and return the bin id and offset.

        If none fits, open a new bin, first closing the fullest one if the open bin limit has been reached.
        """
        if free_slots := self._least_free(length):
            bin_id = self._take(free_slots)
        else:
            if self._open == self._most_open:
                self._take(self._least_free(1))
            bin_id, free_slots = self._made, self._capacity
            self._made += 1
        if remaining := free_slots - length:
            self._by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_slots

    def _least_free(self, required_slots: int) -> int:
        fit_mask = self._bitset >> required_slots
        return fit_mask and required_slots + (fit_mask & -fit_mask).bit_length() - 1

    def _take(self, free_slots: int) -> int:
        bins = self._by_free[free_slots]
        if len(bins) == 1:
            self._bitset ^= 1 << free_slots
        self._open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    capacity: int = 4096,
    open_bins: int = 1024,
    lookahead_bytes: int = MAX_BATCH_BYTES,
    words_remembered: int = WORD_CACHE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per packed piece: ``doc_id, piece, start, length, sequence_id, offset`` and 32-bit token ``ids``.

    Each document is tokenised using the file at ``vocabulary_path`` and terminated with ``end_id``. Only documents
    longer than ``capacity`` are split, into full pieces plus a remainder. Each task streams its documents through its
    own ``open_bins`` bins, so no shuffle is needed. Pieces within each ``lookahead_bytes`` of text are placed longest
    first to improve utilisation; a value of 1 disables this reordering. Rows are sorted within each partition, so
    packing is deterministic across reruns.

    Null or empty text produces one piece containing only the end id. Duplicate rows are packed separately, and null
    ids are preserved. Ties between equally full bins go to the most recently used. Empty input produces no rows.
    """
    if min(capacity, open_bins, lookahead_bytes) < 1:
        raise ValueError("capacity, open_bins and lookahead_bytes must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    encoder = Encoder(docs.sparkSession, vocabulary_path, end_id, words_remembered)
    bytes_per_token = ID_TYPE.itemsize

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        for batch in slice_by_bytes(batches, lookahead_bytes):
            pieces = [
                (
                    row_idx,
                    piece_idx,
                    token_ids[start : start + capacity * bytes_per_token],
                )
                for row_idx, token_ids in enumerate(encoder.encode(batch["text"]))
                for piece_idx, start in enumerate(
                    range(0, len(token_ids), capacity * bytes_per_token)
                )
            ]
            row_indices, piece_indices, token_ids = zip(
                *sorted(pieces, key=lambda piece: -len(piece[2]))
            )
            lengths = [len(piece_bytes) // bytes_per_token for piece_bytes in token_ids]
            bin_ids, offsets = zip(*map(bins.place, lengths))
            base_sequence_id = batch["lane"][0].as_py() << _SEQUENCE_BITS
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(list(row_indices)),
                    "piece": pa.array(piece_indices, pa.int32()),
                    "start": [piece_idx * capacity for piece_idx in piece_indices],
                    "length": lengths,
                    "sequence_id": [base_sequence_id + bin_id for bin_id in bin_ids],
                    "offset": offsets,
                    "ids": token_ids,
                }
            )

    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")
    )
    sorted_rows = rows.sortWithinPartitions("doc_id", "text").withColumn(
        "lane", F.spark_partition_id()
    )
    return sorted_rows.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus piece ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )

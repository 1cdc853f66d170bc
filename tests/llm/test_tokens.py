import random
import string
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from sedge.llm import queries, tokenizing
from sedge.llm.packing import OpenBins, assemble_sequences, pack_documents
from sedge.llm.token_store import StorageLayout, write_tokens
from sedge.llm.tokenizing import Encoder, vocabulary_path
from tests.llm import corpus
from tests.support import frames

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *"aZé É.,!'s5\t\n\x0b\x1c\x85\xa0\u0301\u030c\u2003ßİΣ×😀",
        "<|endoftext|>",
        "'ll",
        "Word",
    ]
)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.VOCABULARY)


@pytest.mark.parametrize("name", [queries.VOCABULARY, "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(spark, name):
    texts = [row[1] for row in corpus.edge_case_rows()]

    @settings(max_examples=600, database=None)
    @given(st.lists(EDGE_CASE_FRAGMENTS, max_size=25).map("".join) | st.text())
    def collect_examples(text):
        texts.append(text)

    collect_examples()
    encoder = Encoder(spark, vocabulary_path(name), 7, words_remembered=50)
    assert encoder.encode(texts) == list(
        map(as_bytes, corpus.token_ids(texts, 7, name))
    )


def test_encoding_repeated_words_avoids_per_word_allocations(spark, vocabulary):
    encoder = Encoder(spark, vocabulary, 7)
    text = "the river rose again " * 40_000
    encoder.encode([""])
    tracemalloc.start()
    try:
        encoded = encoder.encode([text])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert encoded == list(map(as_bytes, corpus.token_ids([text], 7)))
    assert peak < 3 * len(encoded[0])


def test_word_is_tokenized_once_regardless_of_trailing_punctuation(
    spark, vocabulary, monkeypatch
):
    tokenizer_inputs = []
    original_encode = tokenizing._encode

    def spy_encode(tokenizer, texts):
        tokenizer_inputs.extend(texts := list(texts))
        return original_encode(tokenizer, texts)

    monkeypatch.setattr(tokenizing, "_encode", spy_encode)
    encoder = Encoder(spark, vocabulary, 7)
    texts = [f"Rivière{mark} RIVIÈRE.{mark}" for mark in string.punctuation]
    assert [ids for text in texts for ids in encoder.encode([text])] == list(
        map(as_bytes, corpus.token_ids(texts, 7))
    )
    assert " ".join(tokenizer_inputs).lower().count("rivière") == 1


def test_encoding_sliced_arrow_array_matches_reference_tokenizer(spark, vocabulary):
    texts = [
        f"Ab{a}{b} {a}{b} {a}s{b}" for a, b in product(map(chr, range(0x100)), repeat=2)
    ]
    texts += [row[1] for row in corpus.edge_case_rows()]
    encoded = Encoder(spark, vocabulary, 7, words_remembered=50).encode(
        pa.array(["left out", *texts])[1:]
    )
    assert encoded == list(map(as_bytes, corpus.token_ids(texts, 7)))


def test_punctuation_splitting_follows_pre_tokenizer(spark, tmp_path):
    tokens = map("".join, product(string.printable, ["", "</w>"]))
    tokenizer = Tokenizer(
        models.BPE(
            {token: n for n, token in enumerate(tokens)}, [], end_of_word_suffix="</w>"
        )
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        normalizers.Lowercase(),
        pre_tokenizers.Whitespace(),
    )
    tokenizer.save(path := str(tmp_path / "letters.json"))
    texts = [f"Weir{a} weir{a}{b}" for a, b in product(string.punctuation, repeat=2)]
    assert Encoder(spark, path, 7).encode(texts) == [
        as_bytes([*tokenizer.encode(text).ids, 7]) for text in texts
    ]


@pytest.mark.parametrize("most_open", [1, 3, 50])
def test_open_bins_match_naive_best_fit(most_open):
    rng = random.Random(most_open)
    bins = OpenBins(100, most_open)
    free_space = {}
    next_bin_id = 0
    for length in (rng.randint(1, 100) for _ in range(3000)):
        if candidates := [
            bin_id for bin_id in reversed(free_space) if free_space[bin_id] >= length
        ]:
            bin_id = min(candidates, key=free_space.get)
        else:
            if len(free_space) == most_open:
                del free_space[min(reversed(free_space), key=free_space.get)]
            bin_id, next_bin_id = next_bin_id, next_bin_id + 1
        remaining = free_space.pop(bin_id, 100)
        assert bins.place(length) == (bin_id, 100 - remaining)
        if remaining > length:
            free_space[bin_id] = remaining - length


def expected_pieces(rows, capacity):
    encoded = corpus.token_ids([row[1] for row in rows], 1)
    return [
        (
            row[0],
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            as_bytes(ids[start : start + capacity]),
        )
        for row, ids in zip(rows, encoded)
        for start in range(0, len(ids), capacity)
    ]


def build_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sum(other.length for other in sequences[piece.sequence_id])
            <= capacity - piece.length
        )
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_corpus_packing_is_near_optimal(spark):
    expected = expected_pieces(
        [(row["doc_id"], row["text"]) for row in corpus.read_table_rows("documents")],
        4096,
    )
    pieces = queries.packed_sequences(spark, corpus.folder()).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        len(build_sequences(pieces, 4096))
        <= 1.01 * sum(piece.length for piece in pieces) / 4096 + 1
    )


@pytest.mark.parametrize("lookahead_bytes", [1, 1 << 20])
def test_edge_case_rows_are_packed_and_assembled(spark, vocabulary, lookahead_bytes):
    rows = [*corpus.edge_case_rows(), (30, "a " * 255), (31, "a " * 256)]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    packed_df = pack_documents(
        docs_df,
        vocabulary,
        1,
        capacity=256,
        open_bins=2,
        lookahead_bytes=lookahead_bytes,
    )
    pieces = packed_df.coalesce(1).collect()
    assert Counter((*piece[:4], piece.ids) for piece in pieces) == Counter(
        expected_pieces(rows, 256)
    )
    build_sequences(pieces, 256)
    expected = {
        key: b"".join(piece.ids for piece in sequence)
        for key, sequence in build_sequences(packed_df.collect(), 256).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_corpus_round_trips_through_token_store(spark):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in corpus.read_table_rows("documents")
    )
    encoded = corpus.token_ids([text for _, text in docs], 2)
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc[0], start, len(ids), zlib.crc32(as_bytes(ids)))
        for doc, start, ids in zip(docs, starts, encoded)
    ]
    assert sorted(queries.stored_tokens(spark, corpus.folder()).collect()) == expected


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_applies_parquet_layout_and_supports_range_reads(
    spark, vocabulary, tmp_path, encoding, stored_as
):
    rows = corpus.edge_case_rows() + [
        (n, corpus.random_text(150, n), "web") for n in range(1000, 100, -1)
    ]
    layout = StorageLayout(
        encoding, row_group_bytes=64 << 10, page_bytes=16 << 10, page_rows=16
    )
    with frames.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs_df = corpus.with_clashing_columns(corpus.documents(spark, rows))
        store = write_tokens(docs_df, str(tmp_path / "store"), vocabulary, 2, layout)
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    encoded = corpus.token_ids([row[1] for row in rows], 2)

    files = [
        pq.ParquetFile(path)
        for path in sorted((tmp_path / "store" / "tokens").glob("*.parquet"))
    ]
    assert [ids for file in files for ids in file.read()["ids"].to_pylist()] == encoded
    row_groups = [
        file.metadata.row_group(n) for file in files for n in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files) > 1
    column_chunks = [
        group.column(n) for group in row_groups for n in range(group.num_columns)
    ]
    assert all(
        chunk.has_column_index and chunk.has_offset_index for chunk in column_chunks
    )
    assert all(
        stored_as in group.column(4).encodings
        for group in row_groups
        if group.num_rows > 16
    )

    token_stream = list(chain.from_iterable(encoded))
    for start, stop in (
        (0, 1),
        (150_000, 400_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (5, 5),
    ):
        actual = sorted(store.span(start, stop).collect(), key=lambda row: row.start)
        assert [token for row in actual for token in row.ids] == token_stream[
            start:stop
        ]
    plan = (
        store.documents()
        .where("doc_id = 500")
        .select("n_tokens")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,500)" in plan and "ids" not in plan


def test_empty_input_returns_no_pieces_and_empty_store(spark, vocabulary, tmp_path):
    assert pack_documents(corpus.documents(spark, []), vocabulary, 1).isEmpty()
    store = write_tokens(
        corpus.documents(spark, []), str(tmp_path / "store"), vocabulary, 2
    )
    assert store.documents().isEmpty() and store.span(0, 10).isEmpty()

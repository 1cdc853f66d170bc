"""Encode text as little-endian uint32 token ids, using a vocabulary file from the ``tokenizers`` library."""

import os
import re
import string
from collections.abc import Callable, Iterable
from functools import partial
from itertools import batched, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sedge.llm.batches import slice_by_bytes

ID_TYPE = np.dtype("<u4")
# Each cached word uses about 150 bytes of worker memory.
WORD_CACHE_SIZE = 900_000

_TEXTS_PER_BATCH = 128
_BYTES_PER_BATCH = 1 << 20
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = " Élan, it's  42\tHELLO.\r\nhello... (e\u0301 naïve?) 中文\x0b'S x \x0c"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts inside Spark tasks. The vocabulary is broadcast, so executors do not need a copy of the file.

    Most words recur across texts. If the vocabulary ignores case and whitespace and has an end-of-word suffix,
    each worker caches the token ids of about ``words_remembered`` words and only calls the tokenizer on cache
    misses. Otherwise, full texts are passed to the tokenizer. Both paths produce the same token ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        words_remembered: int = WORD_CACHE_SIZE,
    ):
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._most_words = words_remembered
        # Workers reuse their copy of a broadcast value across tasks, so any state added to this dict persists too.
        self._worker = spark.sparkContext.broadcast(
            {"vocabulary": Path(path).read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Encode each full text without adding special tokens, then append the end id. Nulls are treated as empty."""
        worker_state = self._worker.value
        texts = pa.array(texts, pa.large_string()).fill_null("")
        if "encode" not in worker_state:
            tokenizer = _load_tokenizer(worker_state["vocabulary"])
            cache = _supports_word_cache(tokenizer) and _WordCache(
                tokenizer, self._most_words
            )
            worker_state["encode"] = (
                cache.encode
                if cache
                else lambda batch: _encode(tokenizer, batch.to_pylist())
            )
        batches = slice_by_bytes([pa.record_batch({"text": texts})], _BYTES_PER_BATCH)
        return [
            ids + self._end
            for batch in batches
            for ids in worker_state["encode"](batch["text"])
        ]


def _load_tokenizer(vocabulary: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: Iterable[str]) -> list[bytes]:
    return [
        np.array(encoding.ids, ID_TYPE).tobytes()
        for batch in batched(texts, _TEXTS_PER_BATCH)
        for encoding in tokenizer.encode_batch_fast(
            list(batch), add_special_tokens=False
        )
    ]


def _supports_word_cache(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not getattr(tokenizer.model, "end_of_word_suffix", None) or not all(
        re.fullmatch(r"<\S+>", t) for t in added_tokens
    ):
        return False
    return _WordCache(tokenizer, 0).encode(
        pa.array([_PROBE_TEXT], pa.large_string())
    ) == _encode(tokenizer, [_PROBE_TEXT])


class _WordCache:
    """Caches token ids by word. Evicts the newest entries when full, since frequent words tend to appear early."""

    def __init__(self, tokenizer: Tokenizer, max_words: int):
        self._tokenizer = tokenizer
        self._most_words = max_words
        self._known = {b"": b""}
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        # Punctuation can only be looked up separately if the tokenizer also splits it from the preceding word.
        word_ids, *punct_ids = _encode(tokenizer, ["a", *string.punctuation])
        joined_ids = _encode(tokenizer, ["a" + char for char in string.punctuation])
        self._marks = "".join(
            char
            for char, ids, joined in zip(string.punctuation, punct_ids, joined_ids)
            if joined == word_ids + ids
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode texts, splitting words and concatenating ids in Arrow so Python handles each distinct word only once."""
        if len(self._known) > self._most_words:
            self._known = dict(
                islice(self._known.items(), 1 + self._most_words * 2 // 3)
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids = pa.ListArray.from_arrays(
            word_lists.offsets, self._word_ids(words.dictionary).take(words.indices)
        )
        return pc.binary_join(ids, pa.scalar(b"", pa.large_binary())).to_pylist()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding Latin-letter words as a lowercase stem plus trailing punctuation."""
        stems = pc.ascii_rtrim(words, self._marks)
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        is_latin = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        return pc.binary_join_element_wise(
            self._recall(
                pc.utf8_lower(pc.if_else(is_latin, stems, "")), self._encode_stems
            ),
            self._recall(
                pc.if_else(is_latin, suffixes, words), partial(_encode, self._tokenizer)
            ),
            pa.scalar(b"", pa.large_binary()),
        )

    def _recall(
        self, words: pa.Array, encode: Callable[[Iterable[str]], list[bytes]]
    ) -> pa.Array:
        """Look up each word's token ids, computing cache misses with ``encode`` and caching the results."""
        dict_encoded = words.cast(pa.large_binary()).dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.get, distinct)), pa.large_binary())
        if ids.null_count:
            is_miss = ids.is_null()
            new_words = distinct[is_miss.to_numpy(zero_copy_only=False)]
            new_ids = encode(map(bytes.decode, new_words))
            self._known.update(zip(new_words, new_ids, strict=True))
            ids = pc.replace_with_mask(
                ids, is_miss, pa.array(new_ids, pa.large_binary())
            )
        return ids.take(dict_encoded.indices)

    def _encode_stems(self, stems: Iterable[str]) -> list[bytes]:
        """Encode Latin-letter words in bulk and split at end-of-word tokens, which is far cheaper than a call per word."""
        ids = b"".join(_encode(self._tokenizer, map(" ".join, batched(stems, 256))))
        end_offsets = (
            np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
        ) * ID_TYPE.itemsize
        return [ids[start:stop] for start, stop in pairwise([0, *end_offsets.tolist()])]

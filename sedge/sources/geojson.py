"""Read GeoJSON files of any size into rows that each hold the raw JSON of one ``feature``.

Files are split into byte-range blocks, and each task reads the features that start in its block. In a
line-delimited file, features start after a newline. In a FeatureCollection they start at the top level of the
features array, which cannot be determined from a single block. So a first pass computes each block's change in
nesting depth, both for a start inside a string and for one outside, and a prefix scan over these summaries
resolves the actual parser state at the start of every block.
"""

import codecs
import json
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge import storage
from sedge.functions.columns import arrow_schema
from sedge.operators.partitioning import repartition_evenly
from sedge.sources.files import list_files, open_file

FILE_PATTERNS = tuple(
    f"*.{extension}"
    for extension in ("geojson", "json", "geojsonl", "jsonl", "ndjson", "txt")
)
BLOCK_BYTES = 4 << 20

_BLOCK_SCHEMA = """file_path string, layer_name string, srid int, by_line boolean, is_first boolean, start bigint,
    stop bigint, flips boolean, changes array<bigint>, lows array<bigint>, quoted boolean, depth bigint"""
_FEATURE_SCHEMA = (
    "file_path string, layer_name string, srid int, position bigint, feature string"
)
# Matches the hidden and metadata names used by Spark and other tools, in any path segment.
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))"
_STEP_BYTES = 64 << 10
# Size limit for a single value. Longer text can only be the remainder of a corrupt file, and is truncated.
_MAX_TEXT_BYTES = 1 << 30

_MEMBER_PATTERN = re.compile(r'\s*[{,]\s*("(?:[^"\\\n]|\\.)*")\s*:\s*')
# The start of a member spans at most three lines, so that much unparsed text is malformed rather than incomplete.
_THREE_LINES_PATTERN = re.compile(r"(?:\s*\S.*\n){3}")
_DEPTH_DELTAS = np.zeros(256, np.int8)
_DEPTH_DELTAS[list(b"{[")], _DEPTH_DELTAS[list(b"}]")] = 1, -1


def read_layers(
    spark: SparkSession,
    folder: str,
    layers: Sequence[str] | None = None,
    renumber: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read ``feature_id, layer_name, feature`` from the files under ``folder``, optionally filtered to ``layers``.

    Raises ValueError if a requested layer is not found. ``feature_id`` is the feature's own ``id``, if any; with
    ``renumber`` it is a hash of the file path and byte offset.
    """
    features = read_features(
        list_files(spark, folder, globs=FILE_PATTERNS), folder, layers, block_bytes
    )
    return features.select(
        (generate_surrogate_id() if renumber else extract_feature_id()).alias(
            "feature_id"
        ),
        "layer_name",
        "feature",
    )


def read_features(
    listing_df: DataFrame,
    folder: str,
    layers: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read ``file_path, layer_name, srid, position, feature`` from the listed files under ``folder``.

    The format (FeatureCollection or line-delimited) is detected from each file's content. The layer name comes
    from the first path segment under ``folder`` (``warning.json``, ``warning/`` or ``layer=warning/``), unless a
    collection has a ``name`` before or after its features. Malformed text still produces a row, so that it can
    be quarantined.
    """
    url = storage.qualify_path(listing_df.sparkSession, folder)
    block_schema = arrow_schema(_BLOCK_SCHEMA)

    def flat_map_files(df: DataFrame, func, schema_ddl: str) -> DataFrame:
        output_schema = arrow_schema(schema_ddl)

        def process_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                with open_file(url, row["file_path"]) as file:
                    yield pa.RecordBatch.from_pylist(
                        [row | result for result in func(file, row)], output_schema
                    )

        return repartition_evenly(df).mapInArrow(process_files, schema_ddl)

    def resolve_states(blocks: pa.Table) -> pa.Table:
        with open_file(url, blocks["file_path"][0].as_py()) as file:
            return pa.Table.from_pylist(
                _resolve_block_states(file, blocks.sort_by("start").to_pylist()),
                block_schema,
            )

    files_df = listing_df.where(
        ~F.col("file_path").rlike(_HIDDEN_PATH_PATTERN) & (F.col("size_bytes") > 0)
    ).select("file_path")
    blocks_df = flat_map_files(
        files_df,
        lambda file, row: _split_into_blocks(file, row["file_path"], block_bytes),
        _BLOCK_SCHEMA,
    )
    blocks_df = storage.checkpoint(
        flat_map_files(blocks_df, _summarise_block_depth, _BLOCK_SCHEMA)
        .groupBy("file_path")
        .applyInArrow(resolve_states, _BLOCK_SCHEMA)
    )
    if layers is not None:
        blocks_df = blocks_df.where(F.col("layer_name").isin(*layers))
        if missing := set(layers) - {
            row.layer_name
            for row in blocks_df.select("layer_name").distinct().collect()
        }:
            raise ValueError(
                f"no GeoJSON file under {folder} holds the layers {sorted(missing)}"
            )
    return flat_map_files(blocks_df, _read_block_features, _FEATURE_SCHEMA)


def extract_feature_id() -> Column:
    """Extract a feature's integer ``id``. A leading ``id`` is recovered even if the JSON is truncated."""
    leading_id = F.regexp_extract(
        "feature",
        r'^\s*\{\s*("type"\s*:\s*"Feature"\s*,\s*)?"id"\s*:\s*(-?\d+)\s*[,}]',
        2,
    )
    return F.coalesce(
        leading_id.try_cast("bigint"),
        F.get_json_object("feature", "$.id").try_cast("bigint"),
    )


def generate_surrogate_id() -> Column:
    """Generate a deterministic surrogate key from a feature's file path and byte offset."""
    return F.xxhash64("file_path", "position")


def _split_into_blocks(
    file: pa.NativeFile, path: str, block_bytes: int
) -> Iterator[dict]:
    """Parse a file's header and split the remaining bytes into blocks."""
    bom_size = len(codecs.BOM_UTF8) * (
        file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
    )
    read_size = _STEP_BYTES
    while not (
        header := _parse_header(
            file.read_at(read_size, bom_size),
            is_whole=bom_size + read_size >= file.size(),
        )
    ):
        read_size *= 4
    members, is_line_delimited, header_size = header
    partition_prefix, name = re.match(
        r"(?s)(\w+=)?([^/]*?)(?:/|\.\w+\Z)", path
    ).groups()
    layer = {
        "layer_name": unquote(name) if partition_prefix else name,
        "by_line": is_line_delimited,
    } | _extract_layer_metadata(members)
    for start in range(bom_size + header_size, file.size() + 1, block_bytes):
        yield layer | {
            "is_first": start == bom_size + header_size,
            "start": start,
            "stop": start + block_bytes,
        }


def _parse_header(content: bytes, is_whole: bool) -> tuple[dict, bool, int] | None:
    """Return a collection's leading members, whether the file is line-delimited, and the offset of its features.

    Returns None if more of the file must be read to decide.
    """
    # Latin-1 keeps character offsets equal to byte offsets.
    text, position = content.decode("latin-1"), 0
    try:
        while member := _MEMBER_PATTERN.match(text, position):
            if member[1] == '"features"' and text.startswith("[", member.end()):
                return (
                    _try_parse_json(content[: member.end()] + b"0}") or {},
                    False,
                    member.end() + 1,
                )
            position = json.JSONDecoder().raw_decode(text, member.end())[1]
    except json.JSONDecodeError as error:
        position = error.pos
    except RecursionError:
        return {}, True, 0
    else:
        if position and text[position:].lstrip().startswith("}"):
            return {}, "\n" not in text[:position].lstrip(), 0
    return (
        ({}, True, 0)
        if is_whole or _THREE_LINES_PATTERN.match(text, position)
        else None
    )


def _try_parse_json(raw_json: bytes) -> dict | None:
    try:
        return json.loads(raw_json.decode(errors="replace"))
    except (ValueError, RecursionError):
        return None


def _extract_layer_metadata(members: dict) -> dict:
    metadata = (
        {"layer_name": members["name"]} if isinstance(members.get("name"), str) else {}
    )
    epsg_match = re.search(
        r"EPSG:(?:[\d.]*:)?(\d{4,6})\b", json.dumps(members.get("crs"))
    )
    return metadata | ({"srid": int(epsg_match[1])} if epsg_match else {})


def _scan_brackets(
    file: pa.NativeFile, start: int, content: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Return each bracket's offset, depth delta and preceding quote parity, plus the overall quote parity.

    A parity is True for an odd number of unescaped quotes.
    """
    backslashes = 0
    while backslashes < start and file.read_at(1, start - backslashes - 1) == b"\\":
        backslashes += 1
    content = b"_" + content[1:] if backslashes % 2 else content
    codes = np.frombuffer(
        content.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    quotes = np.flatnonzero(codes == ord('"'))
    brackets = np.flatnonzero(_DEPTH_DELTAS[codes])
    return (
        brackets,
        _DEPTH_DELTAS[codes[brackets]],
        np.searchsorted(quotes, brackets) % 2 == 1,
        len(quotes) % 2 == 1,
    )


def _summarise_block_depth(file: pa.NativeFile, block: dict) -> list[dict]:
    """Compute a block's net depth change and minimum depth, for a start outside a string and for one inside."""
    content = (
        b""
        if block["by_line"]
        else file.read_at(block["stop"] - block["start"], block["start"])
    )
    _, deltas, quote_parity, toggles_string = _scan_brackets(
        file, block["start"], content
    )
    depths = [
        np.cumsum(np.append(0, deltas[quote_parity == in_string]))
        for in_string in (False, True)
    ]
    return [
        {
            "flips": toggles_string,
            "changes": [depth[-1] for depth in depths],
            "lows": [depth.min() for depth in depths],
        }
    ]


def _resolve_block_states(file: pa.NativeFile, blocks: list[dict]) -> list[dict]:
    """Return the blocks up to the end of the features array, with their initial parser state and trailer metadata."""
    in_string, depth = False, 0
    for count, block in enumerate(blocks, 1):
        block.update(quoted=in_string, depth=depth)
        if depth + block["lows"][in_string] < 0:
            *_, array_end = next(_scan_feature_boundaries(file, block))
            metadata = _extract_layer_metadata(
                _read_trailer(file, block["start"] + array_end)[0] or {}
            )
            return [block | metadata for block in blocks[:count]]
        in_string, depth = (
            in_string != block["flips"],
            depth + block["changes"][in_string],
        )
    return blocks


def _read_trailer(file: pa.NativeFile, end: int) -> tuple[dict | None, bytes]:
    """Return the members after the array that closes at ``end`` (None if malformed), and their raw bytes."""
    trailer = file.read_at(min(file.size() - end, _MAX_TEXT_BYTES), end)
    return _try_parse_json(b'{"features":[' + trailer), trailer


def _scan_feature_boundaries(
    file: pa.NativeFile, block: dict
) -> Iterator[tuple[bytes, np.ndarray, int | None]]:
    """Yield the bytes, feature end offsets and array end offset (or None) of a block and of each chunk after it."""
    start = block["start"]
    size = block["stop"] - block["start"]
    in_string = block["quoted"]
    depth = block["depth"]
    while content := file.read_at(size, start):
        if block["by_line"]:
            yield content, np.flatnonzero(
                np.frombuffer(content, np.uint8) == ord("\n")
            ) + 1, None
        else:
            brackets, deltas, quote_parity, toggles_string = _scan_brackets(
                file, start, content
            )
            brackets = brackets[quote_parity == in_string]
            deltas = deltas[quote_parity == in_string]
            depths = depth + np.cumsum(deltas, dtype=np.int64)
            in_array = np.minimum.accumulate(depths) >= 0
            yield content, brackets[in_array & (depths == 0)] + 1, (
                None if in_array.all() else int(brackets[~in_array][0])
            )
            in_string = in_string != toggles_string
            depth = depth + int(deltas.sum())
        start, size = start + len(content), _STEP_BYTES


def _read_block_features(file: pa.NativeFile, block: dict) -> Iterator[dict]:
    """Yield the feature after each boundary in this block, reading past the block to complete the last one."""
    buffer, boundaries, array_end = bytearray(), [0] * block["is_first"], None
    for content, feature_ends, array_end in _scan_feature_boundaries(file, block):
        is_past_block, offset = bool(buffer), len(buffer)
        buffer += content
        boundaries += (offset + feature_ends[: 1 if is_past_block else None]).tolist()
        if not boundaries or is_past_block and len(feature_ends):
            array_end = None
            break
        if array_end is not None or len(buffer) - boundaries[-1] > _MAX_TEXT_BYTES:
            boundaries.append(len(buffer) if array_end is None else offset + array_end)
            break
    else:
        boundaries.append(len(buffer))

    separators = b" \t\r\n\x1e" + b"," * (not block["by_line"])
    text_by_offset = {
        start: buffer[start:stop].strip(separators)
        for start, stop in zip(boundaries, boundaries[1:])
    }
    if array_end is not None:
        members, trailer = _read_trailer(file, block["start"] + boundaries[-1])
        text_by_offset[boundaries[-1]] = trailer if members is None else b""
    for start, text in text_by_offset.items():
        if text:
            yield {
                "position": block["start"] + start,
                "feature": text.decode(errors="replace"),
            }

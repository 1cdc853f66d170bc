"""File outputs: ZIP archives, key lists, GeoJSON features and previews."""

import contextlib
import itertools
import posixpath
import uuid
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge import storage
from sedge.functions import geojson

KEYS_PER_FILE = 1_000_000


@contextlib.contextmanager
def create_file(folder_url: str, relative_path: str) -> Iterator[pa.NativeFile]:
    """Open a file under a shared folder for writing from a task.

    Data goes to a temporary file that is moved into place once it is complete.
    """
    if relative_path.startswith("/") or ".." in relative_path.split("/"):
        raise ValueError(f"{relative_path!r} would be written outside {folder_url}")
    filesystem, folder = storage.resolve_executor_path(folder_url)
    target_path = posixpath.join(folder, relative_path)
    temp_path = posixpath.join(posixpath.dirname(target_path), f"_{uuid.uuid4().hex}")
    filesystem.create_dir(posixpath.dirname(target_path))
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def write_archives(members: DataFrame, folder: str) -> int:
    """Write one ZIP file per ``archive`` under ``folder`` and return the number of archives written.

    Members (``file_path`` and ``file_bytes``) are streamed into the archive one at a time. A rerun or task
    retry overwrites the whole archive.
    """
    folder_url = storage.qualify_path(members.sparkSession, folder)

    def zip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        n_archives = 0
        for name, files in itertools.groupby(rows, key=lambda row: row[0]):
            with create_file(folder_url, name) as stream, zipfile.ZipFile(
                stream, "w"
            ) as archive:
                for _, path, content in files:
                    archive.writestr(
                        zipfile.ZipInfo(posixpath.basename(path)),
                        content,
                        zipfile.ZIP_DEFLATED,
                    )
            n_archives += 1
        yield pa.record_batch({"written": [n_archives]})

    partitioned = members.select("archive", "file_path", "file_bytes").repartition(
        "archive"
    )
    counts = partitioned.sortWithinPartitions("archive", "file_path").mapInArrow(
        zip_members, "written bigint"
    )
    return counts.agg(F.sum("written")).first()[0] or 0


def write_key_list(
    keys: DataFrame, path: str, keys_per_file: int = KEYS_PER_FILE
) -> None:
    """Write a single-column DataFrame as a folder of JSON arrays, splitting long lists across multiple files."""
    keys = keys.toDF("key")
    n_files = keys.count() // keys_per_file + 1
    buckets = (
        keys.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_files)))
        if n_files > 1
        else keys.groupBy()
    )
    arrays = buckets.agg(
        F.to_json(F.sort_array(F.collect_list("key"))).alias("value")
    ).select("value")
    arrays.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def preview(df: DataFrame, n_rows: int, order: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n_rows`` rows for inspection. The result is deterministic if ``order`` has no ties."""
    return (df.orderBy(*order) if order else df).limit(n_rows)


def write_features(df: DataFrame, properties: Sequence[str], folder: str) -> DataFrame:
    """Write newline-delimited GeoJSON Features and return ``df`` with ``geom`` replaced by the ``geojson`` text."""
    features = storage.checkpoint(
        df.withColumn("geojson", geojson.to_feature(properties)).drop("geom")
    )
    features.select("geojson").write.mode("overwrite").text(folder)
    return features

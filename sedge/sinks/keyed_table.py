"""Upserts and deletes on plain Parquet, for clusters without a transactional table format."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sedge import storage
from sedge.operators.features import distinct_values, sieve, union_by_name

COMPACTION_THRESHOLD = 16


class KeyedTable:
    """A merge-on-read table with one row per key, stored as delta folders named by their version range.

    A commit writes only the changed rows and becomes visible once Spark marks its folder as complete. An
    interrupted writer therefore leaves the previous version readable, and replaying a version is idempotent.
    Reads return the latest row per key. Once there are ``compact_after`` folders, a commit compacts the newest
    ones but skips any that is much larger than those combined, so most of the table is rarely rewritten.

    ``partition`` is a SQL expression over the key columns with at most a few thousand distinct values. Key
    lookups use it for partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        partition: str = "0",
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._partition = F.expr(f"string({partition}) AS part")
        self._written = set()

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max(self._live_folders(), default=-1)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` its latest version or filtered to the keys in ``among``."""
        if not (live_folders := self._live_folders(before)):
            return self.spark.createDataFrame([], self.schema)
        df = self._rows(live_folders)
        if among is not None:
            key_hash = F.xxhash64(*self.keys).alias("_key")
            pruned = df.where(
                F.col("part").isin(
                    distinct_values(among.select(self._partition), "part")
                )
            )
            df = sieve(
                pruned.select("*", key_hash), among.select(key_hash), "_key"
            ).join(among, self.keys, "semi")
        columns = StructType.fromDDL(self.schema).names
        return (
            (self._newest(df) if len(live_folders) > 1 else df)
            .where("NOT deleted")
            .select(*columns)
        )

    def commit(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, which must have unique keys. Rows where ``deleted`` is true delete their key.

        Folders created by this writer are removed once neither the new nor the previous version needs them.
        """
        live_folders = self._live_folders()
        latest_version = max(live_folders, default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            # A replayed micro-batch must still be computed, so that its state is committed.
            changes.write.format("noop").mode("overwrite").save()
            return
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        folders_to_compact = (
            self._worth_merging(live_folders)
            if len(live_folders) >= self.compact_after
            else {}
        )
        start_version = max(live_folders.keys() - folders_to_compact, default=-1) + 1
        if folders_to_compact:
            combined = union_by_name(
                [
                    self._rows(folders_to_compact).drop("part"),
                    changes.withColumn("_version", F.lit(version)),
                ]
            )
            changes = self._newest(combined).where(
                F.lit(start_version > 0) | ~F.col("deleted")
            )
        path = f"{self.folder}/{version:010d}-from-{start_version}"
        changes.select("*", self._partition).hint("rebalance", "part").write.parquet(
            path, "overwrite", "part"
        )
        for obsolete_path in self._written - set(live_folders.values()):
            storage.remove(self.spark, obsolete_path)
        self._written = self._written & set(live_folders.values()) | {path}

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, deleted boolean, part string")
        return union_by_name(
            reader.parquet(path).withColumn("_version", F.lit(version))
            for version, path in folders.items()
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        values = F.struct(
            *(name for name in df.columns if name not in (*self.keys, "_version"))
        )
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(values, "_version").alias("_row"))
            .select(*self.keys, "_row.*")
        )

    def _worth_merging(self, live_folders: dict[int, str]) -> dict[int, str]:
        """Select the folders to compact.

        The newer half is always selected. Older folders are added as long as each is at most twice the
        combined size of all newer ones.
        """
        selected, total_size = {}, 0
        for version, path in live_folders.items():
            size = storage.size_in_bytes(self.spark, path)
            if 2 * len(selected) >= len(live_folders) and size > 2 * total_size:
                break
            selected[version], total_size = path, total_size + size
        return selected

    def _live_folders(self, before: int | None = None) -> dict[int, str]:
        """Return the committed folders not superseded by a later one, keyed by end version, newest first."""
        live_folders = {}
        for name in reversed(storage.list_folder(self.spark, self.folder)):
            version_match = re.fullmatch(r"(\d+)-from-(\d+)", name)
            is_candidate = version_match and (
                before is None or int(version_match[1]) < before
            )
            if is_candidate and storage.is_committed(
                self.spark, f"{self.folder}/{name}"
            ):
                live_folders[int(version_match[1])], before = (
                    f"{self.folder}/{name}",
                    int(version_match[2]),
                )
        return live_folders

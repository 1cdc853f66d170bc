"""Job output storage: a catalog schema for tables and a directory for their data files."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sedge import storage
from sedge.session import run_concurrently
from sedge.sources.tables import table_path, table_schema


class SchemaMismatchError(ValueError):
    """Raised when a table's columns do not match the expected schema."""


def require_same_columns(
    expected_df: DataFrame, actual_df: DataFrame, name: str
) -> None:
    if expected_df.dtypes != actual_df.dtypes:
        raise SchemaMismatchError(
            f"{name} should have the columns {expected_df.dtypes}, not {actual_df.dtypes}"
        )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain schema or table name")
    return name


class Workspace:
    """Manages tables in catalog schema ``schema``, storing their files and all other outputs under ``folder``.

    ``table_format`` may be ``parquet``, ``orc`` or, if the cluster supports it, ``delta``. Parquet and ORC tables
    cannot be overwritten atomically, so each save writes a versioned directory and the catalog points to the
    latest committed version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.table_format = table_format
        self.folder = storage.qualify_path(spark, folder)
        self.schema = _validate_identifier(schema)
        self._written: dict[str, list[str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the shared checkpoint directory, for runs that do not specify one."""
        name = storage.generate_unique_name()
        return cls(spark, f"{storage.get_checkpoint_dir(spark)}/{name}", name)

    def path(self, *parts: str) -> str:
        return "/".join((self.folder, *parts))

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version, from this session or an earlier one."""
        return self.files(name) is not None

    def files(self, name: str) -> str | None:
        """Return the directory of the table's latest committed version, or None if there is none."""
        table_dir = self._location(name)
        if self.table_format == "delta":
            log_entries = storage.list_folder(self.spark, f"{table_dir}/_delta_log")
            return (
                table_dir
                if any(re.fullmatch(r"\d+\.json", entry) for entry in log_entries)
                else None
            )
        version_dirs = (
            f"{table_dir}/{version}" for version in reversed(self._versions(name))
        )
        return next(
            (path for path in version_dirs if storage.is_committed(self.spark, path)),
            None,
        )

    def table(self, name: str) -> DataFrame:
        """Read a table by name, re-registering it from its data files if the catalog entry is missing."""
        if not self.spark.catalog.tableExists(self._qualified(name)) and (
            data_path := self.files(name)
        ):
            return self._enter(name, data_path, self.table_format)
        return self.spark.read.table(self._qualified(name))

    def attach(self, root: str, raw_table: str, name: str | None = None) -> DataFrame:
        """Register a raw table as an external table. Later saves under that name do not modify the raw files."""
        data_path = storage.qualify_path(self.spark, table_path(root, raw_table))
        return self._enter(
            name or raw_table,
            data_path,
            "parquet",
            table_schema(self.spark, root, raw_table),
        )

    def save(self, df: DataFrame, name: str, replace_schema: bool = False) -> DataFrame:
        """Overwrite a table and read it back. Schema changes are rejected unless ``replace_schema`` is set.

        The existing table stays readable until the new version is committed, and is unchanged if the write fails.
        The previous version's files are retained for active readers; older versions are deleted if this
        workspace wrote them.
        """
        if not replace_schema and self.has(name):
            require_same_columns(self.table(name), df, name)
        if self.table_format == "delta":
            self._create_schema()
            options = {"path": self._location(name), "overwriteSchema": replace_schema}
            df.write.saveAsTable(self._qualified(name), "delta", "overwrite", **options)
            return self.table(name)

        next_version = (
            max(
                (int(version.partition("-")[0]) for version in self._versions(name)),
                default=0,
            )
            + 1
        )
        version_dir = f"{self._location(name)}/{next_version:08d}-{storage.generate_unique_name()}"
        try:
            df.write.save(version_dir, self.table_format)
        except Exception:
            storage.remove(self.spark, version_dir)
            raise
        saved_df = self._enter(name, version_dir, self.table_format, df.schema)
        written_dirs = self._written.setdefault(name, [])
        written_dirs.append(version_dir)
        if len(written_dirs) > 2:
            storage.remove(self.spark, written_dirs.pop(0))
        return saved_df

    def save_all(
        self, dfs: Mapping[str, DataFrame], replace_schema: bool = False
    ) -> dict[str, DataFrame]:
        """Save multiple tables concurrently using ``save``."""
        saved_dfs = run_concurrently(
            self.spark, lambda name: self.save(dfs[name], name, replace_schema), dfs
        )
        return dict(zip(dfs, saved_dfs))

    def _enter(
        self,
        name: str,
        data_path: str,
        table_format: str,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Register an external table at ``data_path``. Dropping an existing one does not delete its files."""
        name = self._qualified(name)
        catalog = self.spark.catalog
        self._create_schema()
        if catalog.tableExists(name) and catalog.getTable(name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
        return catalog.createTable(
            name, data_path, table_format, schema and schema.toNullable()
        )

    def _versions(self, name: str) -> list[str]:
        return [
            entry
            for entry in storage.list_folder(self.spark, self._location(name))
            if re.match(r"\d+-", entry)
        ]

    def _qualified(self, name: str) -> str:
        return f"{self.schema}.{_validate_identifier(name)}"

    def _location(self, name: str) -> str:
        return self.path(f"{self.schema}.db", _validate_identifier(name))

    def _create_schema(self) -> None:
        location = (
            self.path(f"{self.schema}.db").replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION '{location}'"
        )

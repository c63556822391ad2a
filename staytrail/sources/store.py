"""Versioned Parquet tables with atomic multi-table commits.

Spark cannot replace several folders atomically, and an overwrite deletes the old data before the new data exists. Each
run therefore writes new folders, ``<root>/<table>/run=<id>``, and commits by creating a manifest in ``<root>/_versions``
that lists the active folders. Readers use the latest manifest, so a run that fails before committing has no effect.

This module never deletes data. ``unused_folders`` lists the folders that an operator can safely remove.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staytrail.operators.concurrency import run_concurrently
from staytrail.sources.files import FileSystemClient

log = logging.getLogger(__name__)

# Tiered compaction factor: this many folders in one tier are merged into a single folder in the next. This keeps the
# folder count low under streaming appends while rewriting each row only a few times.
MERGE_EVERY = 16

_RUN_NAME = re.compile(r"run=(?P<version>\d+)-[0-9a-f]+")


class ConcurrentPublishError(RuntimeError):
    """Raised when another run commits first, making this transaction's base snapshot stale."""


class Snapshot:
    """One version of a store: its tables and the ``labels`` that jobs use to track progress."""

    def __init__(
        self,
        store: "TableStore",
        version: int,
        tables: Mapping[str, dict],
        labels: Mapping[str, object],
    ):
        self.store = store
        self.version = version
        self.tables = dict(tables)
        self.labels = dict(labels)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to the table directory."""
        return self.tables[name]["folders"] if name in self else []

    def read(self, name: str, folder_slice: slice = slice(None)) -> DataFrame:
        """Read a table, optionally limited to a slice of its folders (ordered oldest first)."""
        if name not in self:
            raise LookupError(f"No table {name!r} is published in {self.store.root}.")
        return self._read(name, self.folders(name)[folder_slice])

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.tables}

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        base_path = f"{self.store.root}/{name}"
        schema = StructType.fromJson(self.tables[name]["schema"])
        paths = [f"{base_path}/{folder}" for folder in folders]
        if not paths:
            return spark.createDataFrame([], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, which are invisible to other readers until commit."""

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace the entire table with ``df``."""
        self._record(name, df, [self._write(name, df, partition_by)])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, writing them concurrently."""
        run_concurrently(
            self.store.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def withdraw(self, name: str) -> None:
        """Drop a table from this version if it exists, without deleting its files."""
        self.tables.pop(name, None)

    def append(
        self,
        name: str,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df`` to the table. When recent folders are compacted, apply ``compact_fn`` to the merged rows."""
        append_count = self.tables[name]["appends"] + 1 if name in self else 1
        folders = self.folders(name)
        num_retained = len(folders) - _count_folders_to_compact(append_count)
        if folders[num_retained:]:
            df = self._read(name, folders[num_retained:]).unionByName(df)
            df = compact_fn(df) if compact_fn else df
        self._record(
            name, df, [*folders[:num_retained], self._write(name, df)], append_count
        )

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        # Rebalance to avoid small files while still splitting skewed partitions.
        run_folder = self._write(
            name, df.hint("rebalance", partition_col), partition_col
        )
        partitions = {
            folder.rpartition("/")[2]: folder for folder in self.folders(name)
        }
        for entry in self.store.files.names(f"{self.store.root}/{name}/{run_folder}"):
            if entry.startswith(f"{partition_col}="):
                partitions[entry] = f"{run_folder}/{entry}"
        self._record(name, df, list(partitions.values()))

    def new_run(self) -> str:
        """Generate a run folder name that is unique across versions and attempts."""
        return f"run={self.version:08d}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        run_folder = self.new_run()
        self.store.write_folder(f"{name}/{run_folder}", df, partition_by)
        return run_folder

    def _record(
        self, name: str, df: DataFrame, folders: list[str], append_count: int = 0
    ) -> None:
        self.tables[name] = {
            "schema": df.schema.toNullable().jsonValue(),
            "folders": folders,
            "appends": append_count,
        }


def _count_folders_to_compact(append_count: int) -> int:
    return (
        0
        if append_count % MERGE_EVERY
        else MERGE_EVERY - 1 + _count_folders_to_compact(append_count // MERGE_EVERY)
    )


class TableStore:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystemClient(spark)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot. Version 0 is the empty store."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self, version, **json.loads(self.files.read(self._version_file(version)))
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot. Use ``current`` for consistent reads across tables."""
        return self.current().read(name)

    @contextmanager
    def publication(
        self, base_snapshot: Snapshot | None = None
    ) -> Iterator[Transaction]:
        """Open a transaction on ``base_snapshot`` and commit it only if the block exits without an error."""
        base_snapshot = base_snapshot or self.current()
        txn = Transaction(
            self, base_snapshot.version + 1, base_snapshot.tables, base_snapshot.labels
        )
        yield txn
        manifest = json.dumps({"tables": txn.tables, "labels": txn.labels})
        try:
            self.files.create(self._version_file(txn.version), manifest)
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"Version {txn.version} of {self.root} is already published."
            ) from error
        log.info(
            "Published version %d of %s with the tables %s",
            txn.version,
            self.root,
            ", ".join(txn.tables),
        )

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Atomically replace the given tables."""
        with self.publication() as txn:
            txn.replace_all(tables)
        return txn

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the folders not needed by the latest ``keep_versions`` versions or by a run in progress."""
        latest_version = self._newest_version()
        retained_versions = range(
            max(1, min(latest_version, latest_version - keep_versions + 1)),
            latest_version + 1,
        )
        manifests = " ".join(
            self.files.read(self._version_file(version))
            for version in retained_versions
        )
        return [
            f"{self.root}/{table}/{run}"
            for table in self.files.names(self.root)
            if not table.startswith("_")
            for run in self.files.names(f"{self.root}/{table}")
            if (match := _RUN_NAME.fullmatch(run))
            and int(match["version"]) <= latest_version
            and run not in manifests
        ]

    def write_folder(
        self, folder: str, df: DataFrame, partition_by: str | None
    ) -> None:
        """Write a new Parquet folder for a transaction, failing if it already exists."""
        df.write.parquet(
            f"{self.root}/{folder}", mode="errorifexists", partitionBy=partition_by
        )

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"

    def _newest_version(self) -> int:
        # Versions are contiguous, so an exponential search finds the latest without listing the full history.
        version, step = 0, 1
        while step:
            if self.files.exists(self._version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

"""A store of named tables persisted between job runs as ordinary Spark output.

A plain ``overwrite`` deletes a table before its replacement is complete, and cannot update two
tables atomically. A commit therefore only writes new directories, then publishes a manifest listing
the directories of every table. A job that stops before that point leaves the tables unchanged.

A table may be hash-partitioned on one column using Spark's ``partitionBy``. The partition count
scales with the size of each change, and lookups prune partitions that cannot contain their values.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinfold.functions.quoting import identifier
from twinfold.operators.skew import broadcast_if_small, is_small, prefilter_by_hashes
from twinfold.session import materialize_with_metrics, run_concurrently, scratch_dir
from twinfold.sources.files import Folder, VersionedDocument

MAX_PARTS = 32
ROWS_PER_PARTITION = 50_000
MAX_PARTITIONS = 2**14
_PARTITION_COLUMN = "_partition"
_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"},
}


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``, optionally partitioned by a column."""

    rows: DataFrame
    partition_by: str | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows``. ``partition_by`` only applies if this change creates the table."""

    rows: DataFrame
    partition_by: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Delete existing rows whose ``key`` is in ``rows`` or ``removed``, then insert ``rows``."""

    rows: DataFrame
    key: Sequence[str]
    removed: DataFrame | None = None

    @property
    def partition_by(self) -> str:
        return self.key[0]


Change = Replace | Append | Upsert


class TableStore:
    """The tables stored under ``root``. Supports a single writer and any number of readers.

    Write cost scales with the size of the change, not of the table. Once a table has more than
    ``max_parts`` parts, the small ones are compacted. Directories that the manifest no longer
    references are not deleted. Rows for a partitioned table are counted before they are written,
    so materialize DataFrames that are expensive to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        max_parts: int = MAX_PARTS,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._format = {"format": file_format, **_FORMAT_OPTIONS[file_format]}
        self._max_parts = max_parts
        self._manifest = VersionedDocument(spark, f"{self.root}/_manifest")

    def exists(self, name: str) -> bool:
        return name in self._current()[1]["tables"]

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self._read_table(self._table(name))

    def read_matching(self, name: str, values_df: DataFrame) -> DataFrame:
        """Return the table's rows semi-joined to ``values_df`` on its only column.

        If the table is partitioned by that column, only the matching partitions are read.
        """
        table, [column] = self._table(name), values_df.columns
        data_type = StructType.fromJson(table["schema"])[column].dataType
        keys_df, metrics = materialize_with_metrics(
            values_df.select(
                F.col(identifier(column)).try_cast(data_type).alias(column)
            ).distinct(),
            n_values=F.expr("count(*)"),
            hashes=F.collect_set(_hash_partition_expr(column, MAX_PARTITIONS)),
        )
        hashes = metrics["hashes"] if table.get("partition_by") == column else None
        df = self._read_table(table, hashes)
        if not is_small(metrics["n_values"]):
            key_hash = F.xxhash64(identifier(column))
            df = prefilter_by_hashes(
                df, key_hash, keys_df.select(key_hash), metrics["n_values"]
            )
        matched_df = df.join(
            broadcast_if_small(keys_df, metrics["n_values"]), column, "left_semi"
        )
        return matched_df.select(*map(identifier, df.columns))

    def unlisted_folders(self, name: str) -> list[str]:
        """List the table's unreferenced directories. Delete them only while the store is idle."""
        parts = self._table(name)["parts"]
        referenced = tuple(
            folder for part in parts for folder in [part["rows"], *part["supersedes"]]
        )
        folders = Folder(self.spark, f"{self.root}/{name}").matching("*")
        return [folder for folder in folders if not folder.endswith(referenced)]

    def register(self, name: str) -> None:
        """Register a snapshot of the table as a temporary view with the same name."""
        self.read(name).createOrReplaceTempView(name)

    def create(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        if self.exists(name):
            raise TableExistsError(f"Table {name!r} already exists in {self.root}.")
        self.commit({name: Replace(rows, partition_by)})

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back from the store."""
        self.commit({name: Replace(rows)})
        return self.read(name)

    def progress(self, job: str) -> int | None:
        """Return the last progress marker committed by ``job``, or None if there is none."""
        return self._current()[1]["progress"].get(job)

    def commit(
        self, changes: Mapping[str, Change], progress: Mapping[str, int] | None = None
    ) -> None:
        """Apply ``changes`` atomically, creating any tables that do not exist yet."""
        version, manifest = self._current()
        tables = manifest["tables"]
        names = list(changes)
        updated_tables = run_concurrently(
            self.spark,
            lambda name: self._apply(name, tables.get(name), changes[name]),
            names,
        )
        tables.update(zip(names, updated_tables))
        manifest["progress"].update(progress or {})
        self._manifest.write(manifest, after=version)

    def _current(self) -> tuple[int, dict[str, Any]]:
        version, manifest = self._manifest.read()
        return version, manifest or {"tables": {}, "progress": {}}

    def _table(self, name: str) -> dict[str, Any]:
        tables = self._current()[1]["tables"]
        if name not in tables:
            raise LookupError(f"No table {name!r} is stored in {self.root}.")
        return tables[name]

    def _apply(
        self, name: str, table: dict[str, Any] | None, change: Change
    ) -> dict[str, Any]:
        if table is None or isinstance(change, Replace):
            table = {"schema": change.rows.schema.jsonValue(), "key": None, "parts": []}
            table["partition_by"] = change.partition_by
        schema = StructType.fromJson(table["schema"])
        write = partial(self._write, name, table)
        if dict(change.rows.dtypes) != {
            f.name: f.dataType.simpleString() for f in schema
        }:
            raise ValueError(
                f"The rows for {name!r} do not have its columns: {schema.toDDL()}"
            )
        part = {"rows": write(change.rows), "supersedes": []}
        if isinstance(change, Upsert):
            if table["key"] not in (None, list(change.key)):
                raise ValueError(
                    f"The key of {name!r} is {table['key']}, not {change.key}."
                )
            if table.get("partition_by") not in (None, *change.key):
                raise ValueError(
                    f"The key of {name!r} must include {table['partition_by']}."
                )
            table = {**table, "key": list(change.key)}
            part["supersedes"].append(part["rows"])
            if change.removed is not None:
                part["supersedes"].append(write(change.removed.select(*change.key)))
        table = {**table, "parts": [*table["parts"], part]}
        return (
            self._compact(name, table)
            if len(table["parts"]) > self._max_parts
            else table
        )

    def _compact(self, name: str, table: dict[str, Any]) -> dict[str, Any]:
        """Merge parts, starting at the first that is no larger than all later parts combined."""
        parts = table["parts"]
        sizes = [
            Folder(self.spark, f"{self.root}/{part['rows']}").size() for part in parts
        ]
        candidate_starts = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidate_starts, len(parts) - 2)
        rows = self._read_table({**table, "parts": parts[start:]})
        merged_part = {"rows": self._write(name, table, rows), "supersedes": []}
        tombstone_folders = [
            folder for part in parts[start:] for folder in part["supersedes"]
        ]
        if start and tombstone_folders:
            keys_df = (
                self._load(table, tombstone_folders).select(*table["key"]).distinct()
            )
            merged_part["supersedes"].append(self._write(name, table, keys_df))
        return {**table, "parts": [*parts[:start], merged_part]}

    def _write(self, name: str, table: dict[str, Any], rows: DataFrame) -> str:
        """Write ``rows`` to a new directory, suffixed with the partition count if partitioned."""
        folder = f"{name}/{uuid.uuid4().hex}"
        column = table.get("partition_by")
        n_rows = rows.count() if column else 0
        writer = rows.write
        if n_rows > ROWS_PER_PARTITION:
            # Use a power of two so that every partition count divides MAX_PARTITIONS.
            n_partitions = min(
                1 << ((n_rows - 1) // ROWS_PER_PARTITION).bit_length(), MAX_PARTITIONS
            )
            hashed_df = rows.withColumn(
                _PARTITION_COLUMN, _hash_partition_expr(column, n_partitions)
            )
            writer = hashed_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            )
            folder += f"-{n_partitions}"
        writer.save(f"{self.root}/{folder}", **self._format)
        return folder

    def _load(
        self,
        table: dict[str, Any],
        folders: Sequence[str],
        hashes: Collection[int] | None = None,
    ) -> DataFrame:
        """Read ``folders``, pruning partitioned ones to the partitions that match ``hashes``."""
        reader = self.spark.read.schema(StructType.fromJson(table["schema"]))
        unpartitioned_paths, scans = [], []
        for path in (f"{self.root}/{folder}" for folder in folders):
            if not (n_partitions := path.rpartition("/")[2].partition("-")[2]):
                unpartitioned_paths.append(path)
                continue
            scan = reader.load(path, **self._format)
            if hashes is not None:
                partition_ids = ", ".join(
                    map(str, sorted({h % int(n_partitions) for h in hashes}))
                )
                scan = scan.filter(
                    f"{_PARTITION_COLUMN} IN ({partition_ids or 'NULL'})"
                )
            scans.append(scan.drop(_PARTITION_COLUMN))
        scans += (
            [reader.load(unpartitioned_paths, **self._format)]
            if unpartitioned_paths
            else []
        )
        return reduce(DataFrame.union, scans)

    def _read_table(
        self, table: dict[str, Any], hashes: Collection[int] | None = None
    ) -> DataFrame:
        """Read all parts, excluding rows whose key was upserted or deleted by a later part."""
        key = table["key"]
        parts = table["parts"]
        load = partial(self._load, table, hashes=hashes)
        tombstone_dfs = [
            load(part["supersedes"]).select(*key, F.lit(part_index).alias("_part"))
            for part_index, part in enumerate(parts)
            if part_index and part["supersedes"]
        ]
        if not tombstone_dfs:
            return load([part["rows"] for part in parts])
        part_dfs = [
            load([part["rows"]]).withColumn("_part", F.lit(part_index))
            for part_index, part in enumerate(parts)
        ]
        df = reduce(DataFrame.union, part_dfs)
        tombstones_df = reduce(DataFrame.union, tombstone_dfs)
        join_conditions = [df[column] == tombstones_df[column] for column in key]
        join_conditions.append(df["_part"] < tombstones_df["_part"])
        return df.join(tombstones_df, join_conditions, "left_anti").drop("_part")


def _hash_partition_expr(column: str, n_partitions: int) -> Column:
    return F.expr(f"int(pmod(xxhash64({identifier(column)}), {n_partitions}))")


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """Open the store at ``root``, or a new one under the session's shared scratch directory."""
    return TableStore(spark, root or scratch_dir(spark, "store"))

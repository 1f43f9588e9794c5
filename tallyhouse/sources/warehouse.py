"""A warehouse of Parquet directories, with a manifest that lists the directories of each table.

A load writes several tables, and plain Parquet can't commit them atomically. Data is therefore only
written to new directories, and becomes visible when the next manifest version references them.
Readers never see the partial output of a failed job. Nothing is overwritten or deleted.

    _manifests/0000000007.json
    dim_account/part=p3f2a.../key_range=0/*.parquet
    fact_financials/part=p91c0.../year=2024/*.parquet
    rejects/failed_SOURCE_TIME_RUN/*.csv

Only one writer at a time is supported. A commit fails if its manifest version already exists.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.frames import union_all
from tallyhouse.sources.dataset import literal_table
from tallyhouse.sources.files import StoragePath
from tallyhouse.sources.rejects import read_rejects, write_rejects

# The partition column name and its SQL expression for each partitioned table.
PARTITIONS = {
    "fact_financials": ("year", "year"),
    "monthly_statements": ("year_month", "year_month"),
    "dim_account": ("key_range", "shiftright(account_key, 20)"),
}

# Extracts the directory of a row's source file, in the format used by manifests.
FILE_PARTITION_SQL = (
    "regexp_extract(_metadata.file_path, '/(part=[^/]+(/[^/]+)?)/[^/]+$', 1)"
)

# Per-session callback that runs after each commit made by that session.
POST_COMMIT_HOOKS: WeakKeyDictionary[SparkSession, Callable[[Snapshot], None]] = (
    WeakKeyDictionary()
)


class WarehouseError(RuntimeError):
    """A table is missing, or another writer got in the way."""


class Warehouse:
    """A warehouse rooted at a directory. Reads always use the latest committed snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = StoragePath(spark, path)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, for consistent multi-table reads or for staging writes."""
        manifest_dir = self.root / "_manifests"
        latest = manifest_dir.last_name("[0-9]*.json")
        if latest is None:
            return Snapshot(self.root, version=0)
        manifest = json.loads((manifest_dir / latest).read_text())
        return Snapshot(self.root, int(latest.removesuffix(".json")), **manifest)

    def table(self, name: str) -> DataFrame:
        return self.snapshot().table(name)

    def rejects(self) -> DataFrame:
        return self.snapshot().rejects()

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted data directories that the latest snapshot doesn't reference.

        They are safe to delete as long as no job is writing or reading an older snapshot.
        """
        used = self.snapshot().folders()
        names = [name for name in self.root.folder_names() if not name.startswith("_")]
        folders = [
            f"{name}/{part}"
            for name in names
            for part in (self.root / name).folder_names()
        ]
        return [
            f"{self.root.path}/{folder}" for folder in folders if folder not in used
        ]

    def attach(self, paths: Mapping[str, str]) -> Warehouse:
        """Register existing Parquet data as star schema tables without copying or modifying it."""
        snapshot = self.snapshot()
        for name, path in paths.items():
            if snapshot.has(name):
                raise WarehouseError(f"{self.root.path} already has a table {name}")
            location = StoragePath(self.spark, path)
            if not location.exists():
                raise FileNotFoundError(path)
            snapshot.create(name, schemas.WAREHOUSE_TABLES[name], attached=location.uri)
        snapshot.commit()
        return self


class Snapshot:
    """One version of a warehouse. Its writes are invisible to other readers until ``commit``.

    ``marks`` holds small key-value metadata that is committed atomically with the data, such as the
    ID of the last micro-batch that a stream has applied.
    """

    def __init__(
        self,
        root: StoragePath,
        version: int,
        tables: dict[str, dict[str, Any]] | None = None,
        reject_folders: Sequence[str] = (),
        marks: dict[str, Any] | None = None,
    ):
        self.spark = root.spark
        self.root = root
        self.version = version
        self.marks = marks or {}
        self._tables = tables or {}
        self._reject_folders = list(reject_folders)

    def has(self, name: str) -> bool:
        return name in self._tables

    def parts(self, name: str) -> list[str]:
        """Return the table's data directories, relative to the table root."""
        return list(self._entry(name)["parts"])

    def contents(self, name: str) -> tuple:
        """Return a fingerprint that changes whenever the table's data changes."""
        return (
            (self._entry(name)["attached"], *self.parts(name)) if self.has(name) else ()
        )

    def folders(self) -> set[str]:
        """Return the directory of each write in this snapshot, relative to the warehouse root."""
        parts = [(name, part) for name in self._tables for part in self.parts(name)]
        data_folders = {f"{name}/{part.partition('/')[0]}" for name, part in parts}
        return data_folders | {f"rejects/{name}" for name in self._reject_folders}

    def table(self, name: str) -> DataFrame:
        entry = self._entry(name)
        return self._read(name, entry["parts"], entry["attached"])

    def written_rows(self, name: str) -> DataFrame:
        """Read the table, excluding attached external data."""
        return self._read(name, self.parts(name), None)

    def rejects(self) -> DataFrame:
        """Read the rejected records of all committed loads."""
        folders = [f"{self.root.path}/rejects/{name}" for name in self._reject_folders]
        return read_rejects(self.spark, *folders)

    def create(
        self, name: str, schema: schemas.Schema, attached: str | None = None
    ) -> None:
        """Create an empty table, or one backed by the existing Parquet data at ``attached``."""
        self._tables[name] = {"schema": dict(schema), "parts": [], "attached": attached}

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the rows as written."""
        parts = self._write(name, df)
        if not self.has(name):
            self.create(name, dict(df.dtypes))
        self._tables[name]["parts"] += parts
        return self._read(name, parts, None)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return it. ``df`` may read from the same table."""
        parts = self._write(name, df)
        self.create(name, dict(df.dtypes))
        self._tables[name]["parts"] = parts
        return self.table(name)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        parts = self._write(name, df)
        if not self.has(name):
            self.create(name, {})
        entry = self._entry(name)
        replaced = set(map(_partition_value, parts))
        entry["schema"] = dict(df.dtypes)
        entry["parts"] = [
            p for p in entry["parts"] if _partition_value(p) not in replaced
        ] + parts
        if entry["attached"]:
            entry["detached"] = sorted(replaced.union(entry.get("detached", ())))

    def partitions_of(self, name: str, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Read the table partitions present in ``df``, pruning all others."""
        entry = self._entry(name)
        partition_expr = F.expr(PARTITIONS[name][1])
        values = [row[0] for row in df.select(partition_expr).distinct().collect()]
        value_strings = set(map(str, values))
        parts = [
            part for part in entry["parts"] if _partition_value(part) in value_strings
        ]
        return self._read(name, parts, entry["attached"], *extra_exprs).where(
            partition_expr.isin(values)
        )

    def update(self, name: str, updates: DataFrame, key: str) -> None:
        """Update matching rows with the columns of ``updates``, which must be unique on ``key``.

        ``updates`` must identify each row's partition. Only those partitions are scanned, and only
        the directories that contain a matching row are rewritten.
        """
        entry = self._entry(name)
        partition_expr = F.expr(PARTITIONS[name][1])
        candidates = self.partitions_of(
            name, updates, f"{FILE_PARTITION_SQL} AS _folder"
        )
        matches = (
            candidates.join(updates, key, "left_semi")
            .select("_folder", partition_expr)
            .distinct()
            .collect()
        )
        affected_parts = {folder for folder, _ in matches}.intersection(entry["parts"])
        detached = [
            partition for folder, partition in matches if folder not in affected_parts
        ]
        attached_df = self._read(name, [], entry["attached"]).where(
            partition_expr.isin(detached)
        )
        target_df = self._read(name, sorted(affected_parts), None).union(attached_df)

        new_values = F.col("_new")
        columns = [column for column in updates.columns if column != key]
        joined = target_df.join(
            updates.select(key, F.struct(*columns).alias("_new")), key, "left"
        )
        assignments = {
            c: F.when(new_values.isNull(), F.col(c)).otherwise(new_values[c])
            for c in columns
        }
        new_parts = self._write(name, joined.withColumns(assignments).drop("_new"))
        entry["parts"] = [
            part for part in entry["parts"] if part not in affected_parts
        ] + new_parts
        entry["detached"] = sorted({*entry.get("detached", ()), *map(str, detached)})

    def add_rejects(
        self, rejects: DataFrame, source: str, run_id: str | None = None
    ) -> str | None:
        """Write a run's rejected records and return their directory, or None if there are none."""
        path = write_rejects(rejects, f"{self.root.path}/rejects", source, run_id)
        if path:
            self._reject_folders.append(path.rpartition("/")[2])
        return path

    def drop(self, name: str) -> None:
        """Remove a table from the manifest if it exists. Its files are not deleted."""
        self._tables.pop(name, None)

    def drop_rejects(self, but_of_source: str) -> None:
        """Remove all other sources' rejects from the manifest. Their files are not deleted."""
        pattern = rf"failed_{re.escape(but_of_source)}_[0-9]+_[0-9]+_[0-9a-f]+"
        self._reject_folders = [
            name for name in self._reject_folders if re.fullmatch(pattern, name)
        ]

    def commit(self) -> None:
        """Atomically publish all changes made through this snapshot."""
        manifest = {
            "tables": self._tables,
            "reject_folders": self._reject_folders,
            "marks": self.marks,
        }
        manifest_dir = self.root / "_manifests"
        manifest_dir.make_folder()
        manifest_path = manifest_dir / f"{self.version + 1:010d}.json"
        try:
            manifest_path.publish_text(
                json.dumps(manifest, indent=1), drafts=self.root / "_drafts"
            )
        except FileExistsError as error:
            raise WarehouseError(
                f"another writer has changed {self.root.path}"
            ) from error
        self.version += 1
        if self.spark in POST_COMMIT_HOOKS:
            POST_COMMIT_HOOKS[self.spark](self)

    def _entry(self, name: str) -> dict[str, Any]:
        if not self.has(name):
            raise WarehouseError(f"{self.root.path} has no table {name}")
        return self._tables[name]

    def _read(
        self, name: str, parts: Sequence[str], attached: str | None, *extra_exprs: str
    ) -> DataFrame:
        schema = self._entry(name)["schema"]
        detached = self._entry(name).get("detached")
        base_path = f"{self.root.path}/{name}"
        scans = []
        if attached:
            scan = self.spark.read.schema(schemas.to_ddl(schema)).parquet(attached)
            if detached:
                # Skip the partitions of the attached data that have since been rewritten.
                scan = scan.where(~F.expr(PARTITIONS[name][1]).isin(detached))
            scans.append(scan)
        if parts:
            reader = self.spark.read.schema(schemas.to_ddl(schema)).option(
                "basePath", base_path
            )
            scans.append(reader.parquet(*[f"{base_path}/{part}" for part in parts]))
        if not scans:
            return literal_table(self.spark, schema)
        return union_all(scan.selectExpr(*schema, *extra_exprs) for scan in scans)

    def _write(self, name: str, df: DataFrame) -> list[str]:
        part = f"part=p{uuid.uuid4().hex}"
        target = self.root / name / part
        if name not in PARTITIONS:
            df.write.parquet(target.path)
            return [part]
        column, partition_sql = PARTITIONS[name]
        output_df = (
            df
            if column == partition_sql
            else df.withColumn(column, F.expr(partition_sql))
        )
        output_df.write.partitionBy(column).parquet(target.path)
        return [f"{part}/{partition}" for partition in target.folder_names()]


def _partition_value(part: str) -> str:
    return part.rpartition("=")[2]


def repartition_for_write(name: str, df: DataFrame) -> DataFrame:
    """Rebalance ``df`` by the partitioning of table ``name`` to avoid writing small files."""
    if name not in PARTITIONS:
        return df.hint("rebalance")
    keyed_df = df.withColumn("_partition", F.expr(PARTITIONS[name][1]))
    return keyed_df.hint("rebalance", "_partition").drop("_partition")

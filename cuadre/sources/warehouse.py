"""Plain Parquet result tables with atomic multi-table commits.

Overwriting a Parquet folder deletes the old table before the new one is complete, and cannot span
two tables. Instead, a job writes to new folders and then commits a *release*, a small manifest file
that lists the folders of every table (:mod:`cuadre.sources.layout`).

Readers and the tables' SQL views use the latest release. A run that fails, is rejected or is killed
commits no release, and so changes nothing. Published files are immutable. Only one writer at a time
is supported.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from os import PathLike
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.functions.money import truncated_blocks
from cuadre.sources import layout, views
from cuadre.sources.buckets import read_bucketed, write_bucketed
from cuadre.sources.folders import Folder, OwnedFolder
from cuadre.sources.retention import RetentionPolicy, Version
from cuadre.sources.scratch import is_scratch, literal_frame, create_scratch_folder

Output = str | PathLike | None
Partition = int | str | date

# Compaction fan-in: this many folders of one level are merged into one folder of the next level.
FOLDERS_PER_MERGE = 16

_MAX_KEY_PARTITIONS = 1024
_DATABASE_MARKER = "sql database"
_DEFAULT_PARTITION = "all"


class ConcurrentReleaseError(RuntimeError):
    """Another job published while this one was writing."""


@dataclass
class _Manifest:
    number: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    appends: dict[str, dict[str, int]] = field(default_factory=dict)
    sort_keys: dict[str, list[str]] = field(default_factory=dict)
    buckets: dict[str, tuple[str, int]] = field(default_factory=dict)
    # A folder with an empty file, so that SQL can infer the schema of a table with no partitions.
    blanks: dict[str, str] = field(default_factory=dict)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.schemas[table])

    def listed(self, table: str) -> set[str]:
        paths = {
            folder
            for folders in self.folders.get(table, {}).values()
            for folder in folders
        }
        return paths | {self.blanks[table]} if table in self.blanks else paths


class Warehouse:
    """The published tables under a root folder, which defaults to a new scratch folder.

    With ``keep_releases``, folders written through this instance are deleted once they have been
    unreferenced for that many releases. A DataFrame read from an older release then fails.
    """

    def __init__(
        self, spark: SparkSession, root: Output = None, keep_releases: int | None = None
    ) -> None:
        self.spark = spark
        self.root = (
            create_scratch_folder(spark) if root is None else Folder(spark, root)
        )
        self._releases = self.root / layout.RELEASES
        self._retention = (
            None if keep_releases is None else RetentionPolicy(keep_releases)
        )
        self._known: _Manifest | None = None
        self._viewed: dict[tuple[str, str], dict] = {}

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return list(self._latest().schemas)

    def has(self, table: str) -> bool:
        """Return whether the table has ever been published."""
        return table in self._latest().schemas

    def partitions(self, table: str) -> dict[str, int]:
        """Return the number of folders in each of the table's partitions, by partition name."""
        return {
            name: len(paths)
            for name, paths in self._latest().folders.get(table, {}).items()
        }

    def read(
        self, table: str, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later releases."""
        manifest = self._latest()
        table_dir = self.root / table
        if table not in manifest.schemas:
            raise KeyError(f"table {table} is not published in {self.root.path}")
        partition_folders = manifest.folders[table]
        schema = manifest.schema(table)
        names = partition_folders if partitions is None else set(map(str, partitions))
        folders = [
            folder for name in names for folder in partition_folders.get(name, [])
        ]
        if folders and table in manifest.buckets:
            path = f"{table_dir.uri}/{folders[0]}"
            return read_bucketed(self.spark, path, schema, *manifest.buckets[table])
        return _scan(table_dir, folders, schema)

    def read_or_empty(
        self,
        table: str,
        schema: StructType | str,
        partitions: Iterable[Partition] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with ``schema`` if not yet published."""
        if self.has(table):
            return self.read(table, partitions)
        return literal_frame(self.spark, [], schema)

    def locate(self, table: str) -> tuple[str, list[str]]:
        """Return the base path of a table's versions and the currently published folders in it."""
        manifest = self._latest()
        table_path = f"{self.root.path}/{table}"
        folders = [
            f"{table_path}/{folder}" for folder in sorted(manifest.listed(table))
        ]
        return f"{table_path}/{layout.schema_folder(manifest.schema(table))}", folders

    def mark(self, name: str) -> Any:
        """Return the progress marker that a job recorded under this name, or ``None``."""
        return self._latest().marks.get(name)

    def unused_folders(self, table: str) -> list[str]:
        """List a table's superseded and orphaned folders, for a retention policy to expire.

        Call this only while no job is writing, since new folders look orphaned until published.
        """
        referenced = self._latest().listed(table)
        table_dir = self.root / table
        ancestors = {
            folder.rsplit("/", levels)[0] for folder in referenced for levels in (1, 2)
        }

        def find_unused(folder: str) -> Iterator[str]:
            if folder in ancestors - referenced:
                for name in (table_dir / folder).visible_names():
                    yield from find_unused(f"{folder}/{name}")
            elif folder not in referenced:
                yield f"{table_dir.path}/{folder}"

        return sorted(
            path for name in table_dir.visible_names() for path in find_unused(name)
        )

    def view_statements(self, database: str) -> list[str]:
        """Return DDL for views that let any Spark session query the latest tables by name."""
        manifest = self._latest()
        return [
            views.build_database_ddl(database, self.root),
            *(
                self._view_statement(database, table, manifest)
                for table in manifest.schemas
            ),
        ]

    def register_views(self, database: str | None = None) -> None:
        """Create a view per table: persistent in ``database``, or else a temporary snapshot."""
        if database:
            self._declare_views(database, self._latest(), self.tables())
        else:
            for table in self.tables():
                self.read(table).createOrReplaceTempView(views.quoted(table))

    def mend_views(self, database: str) -> list[str]:
        """Recreate views that are missing or have an outdated schema, and return their names."""
        manifest = self._latest()
        stale_views = [
            table
            for table in manifest.schemas
            if not views.is_view_current(
                database, table, manifest.schema(table), self.root
            )
        ]
        if stale_views:
            self._viewed.clear()
            self._declare_views(database, manifest, stale_views)
        return stale_views

    def keep_views_in(self, database: str) -> None:
        """Register views in a database, and maintain them for future tables and sessions."""
        if not is_scratch(self.spark, self.root.path):
            views.register_database(database, self.root)
        if self.mark(_DATABASE_MARKER) != database:
            with self.release() as release:
                release.mark(_DATABASE_MARKER, database)
        self.register_views(database)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Publish the block's writes atomically on exit, unless it raises or calls ``refuse``."""
        previous = self._latest()
        manifest = copy.deepcopy(previous)
        release = Release(self, manifest)
        try:
            yield release
        except Exception:
            self._discard(release)
            raise
        if self._retention:
            self._retention.watch(release.written)
        if not release.refusals:
            if database := manifest.marks.get(_DATABASE_MARKER):
                # A new table's view is empty until the commit, then exposes all rows at once.
                self._declare_views(
                    database, manifest, manifest.schemas.keys() - previous.schemas
                )
            self._publish(manifest)
            if database:
                self.register_views(database)
            if self._retention:
                self._retention.expire(manifest.number, manifest.listed)

    def new_folder(self, table: str, schema: StructType) -> OwnedFolder:
        """Allocate a folder for a table's new files, invisible to readers until published."""
        return OwnedFolder(
            self.root / table / layout.schema_folder(schema), layout.VERSION_PREFIX
        )

    def _publish(self, manifest: _Manifest) -> None:
        manifest.number += 1
        name = layout.release_file_name(manifest.number)
        try:
            self._releases.create_text(name, json.dumps(asdict(manifest)))
        except FileExistsError as error:
            raise ConcurrentReleaseError(
                f"{self.root.path} changed; run again"
            ) from error

    def _discard(self, release: Release) -> None:
        for version in release.written:
            version.folder.remove()

    def _declare_views(
        self, database: str, manifest: _Manifest, tables: Iterable[str]
    ) -> None:
        if not any(database == registered_db for registered_db, _ in self._viewed):
            self.spark.sql(views.build_database_ddl(database, self.root))
        for table in tables:
            if self._viewed.get((database, table)) != manifest.schemas[table]:
                self.spark.sql(self._view_statement(database, table, manifest))
                self._viewed[database, table] = manifest.schemas[table]

    def _view_statement(self, database: str, table: str, manifest: _Manifest) -> str:
        schema = manifest.schema(table)
        return views.build_view_ddl(database, table, schema, self.root, manifest.number)

    def _latest(self) -> _Manifest:
        manifest = self._known or _Manifest()
        if self._known is None:
            stems = (name.removesuffix(".json") for name in self._releases.names())
            number = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        else:
            number = manifest.number
            while self._releases.contains(layout.release_file_name(number + 1)):
                number += 1
        if number != manifest.number:
            manifest = _Manifest(
                **json.loads(self._releases.read_text(layout.release_file_name(number)))
            )
        self._known = manifest
        return manifest


class Release:
    """Staged changes not yet visible to readers. Each write returns its rows reread from disk."""

    def __init__(self, warehouse: Warehouse, manifest: _Manifest) -> None:
        self.warehouse = warehouse
        self.refusals: list[str] = []
        self.written: list[Version] = []
        self._contents = manifest
        self._measures: dict[str, dict[str, Column]] = {}
        self._observations: dict[str, Observation] = {}

    def replace(
        self, table: str, rows: DataFrame, by: Column | None = None
    ) -> DataFrame:
        """Overwrite the whole table, partitioning it on ``by`` if given."""
        self._forget(table)
        return (
            self.append(table, rows)
            if by is None
            else self.append_partitions(table, rows, by)
        )

    def replace_in_buckets(
        self, table: str, rows: DataFrame, key: str, buckets: int
    ) -> DataFrame:
        """Overwrite a dimension table (one row per key), bucketed so joins need not shuffle it."""
        self._forget(table)
        version = self._open(table, rows)
        folder = self._list_part(version, _DEFAULT_PARTITION)
        path = f"{self.warehouse.root.uri}/{table}/{folder}"
        write_bucketed(
            self._observed(table, rows.repartition(buckets, key)), path, key, buckets
        )
        self._add(table, {_DEFAULT_PARTITION: folder})
        self._contents.buckets[table] = key, buckets
        return self._read(table, [folder])

    def append(
        self, table: str, rows: DataFrame, partition: Partition = _DEFAULT_PARTITION
    ) -> DataFrame:
        """Append rows to a table, or to one of its partitions.

        The latest folders are periodically compacted within the same release, so a stream's folder
        count and write amplification grow only logarithmically with the number of batches.
        """
        name = str(partition)
        folder = self._write(table, self._observed(table, rows), name)
        if to_compact := self._add(table, {name: folder}):
            compacted = self._write(
                table, self._read(table, to_compact).hint("rebalance"), name
            )
            self._contents.folders[table][name].append(compacted)
        return self._read(table, [folder])

    def append_partitions(self, table: str, rows: DataFrame, by: Column) -> DataFrame:
        """:meth:`append` rows in a single pass, using ``by`` as the partition expression."""
        folders = self._write_partitions(
            table, self._observed(table, _rebalance_by_partition(rows, by))
        )
        if to_compact := self._add(table, folders):
            compacted = self._write_partitions(
                table, _rebalance_by_partition(self._read(table, to_compact), by)
            )
            for name, folder in compacted.items():
                self._contents.folders[table][name].append(folder)
        return self._read(table, folders.values())

    def replace_partition(
        self, table: str, rows: DataFrame, partition: Partition
    ) -> DataFrame:
        """Overwrite one partition, even if ``rows`` is empty, and leave the others unchanged."""
        self._contents.folders.get(table, {}).pop(str(partition), None)
        return self.append(table, rows, partition)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        by: Column,
        clearing: Iterable[Partition] = (),
    ) -> DataFrame:
        """Dynamically overwrite, in a single pass, each partition that ``by`` assigns a row to.

        The partitions listed in ``clearing`` are overwritten even if they receive no rows.
        """
        folders = self._write_partitions(
            table, self._observed(table, _rebalance_by_partition(rows, by))
        )
        for partition in (*clearing, *folders):
            self._contents.folders[table].pop(str(partition), None)
        self._add(table, folders)
        return self._read(table, folders.values())

    def keep_sorted(self, table: str, key: Sequence[str]) -> None:
        """Set the sort key for a table's future files, so that key lookups skip most pages."""
        self._contents.sort_keys[table] = list(key)

    def measure(self, table: str, **aggregates: Column) -> None:
        """Register extra metrics to observe on a table's next write; see :meth:`figures`."""
        self._measures[table] = aggregates

    def figures(self, table: str) -> dict[str, Any]:
        """Return ``rows`` and other metrics of a table's last write, without a new Spark job."""
        return self._observations[table].get

    def rows(self, table: str) -> int:
        """Return the row count of a table's last write."""
        return self.figures(table)["rows"]

    def mark(self, name: str, progress: Any) -> None:
        """Record a job's progress marker (any JSON value), to be committed with the tables."""
        self._contents.marks[name] = progress

    def refuse(self, reason: str) -> None:
        """Prevent this release from being published. Its files stay readable for inspection."""
        self.refusals.append(reason)

    def _forget(self, table: str) -> None:
        manifest = self._contents
        for metadata in (
            manifest.schemas,
            manifest.folders,
            manifest.buckets,
            manifest.blanks,
        ):
            metadata.pop(table, None)

    def _observed(self, table: str, rows: DataFrame) -> DataFrame:
        """Attach metrics. No shuffle may follow: only the last stage counts retried tasks once."""
        metrics = {"rows": F.count("*"), **self._measures.pop(table, {})}
        observation = self._observations[table] = Observation()
        return rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )

    def _write(self, table: str, rows: DataFrame, partition: str) -> str:
        folder = self._list_part(self._open(table, rows), partition)
        if key := self._contents.sort_keys.get(table):
            rows = rows.sortWithinPartitions(*key)
        rows.write.parquet(f"{self.warehouse.root.path}/{table}/{folder}")
        return folder

    def _write_partitions(
        self, table: str, partitioned_df: DataFrame
    ) -> dict[str, str]:
        version = self._open(table, partitioned_df.drop(layout.PART))
        if key := self._contents.sort_keys.get(table):
            partitioned_df = partitioned_df.sortWithinPartitions(layout.PART, *key)
        partitioned_df.write.partitionBy(layout.PART).parquet(version.folder.path)
        names = [
            name.removeprefix(layout.PART_PREFIX)
            for name in version.folder.visible_names()
        ]
        if not names and table not in self._contents.blanks:
            self._contents.blanks[table] = self._write(table, self._read(table, []), "")
        return {name: self._list_part(version, name) for name in names}

    def _list_part(self, version: Version, partition: str) -> str:
        schema_dir = layout.schema_folder(self._contents.schema(version.table))
        folder = (
            f"{schema_dir}/{version.folder.name}/{layout.partition_folder(partition)}"
        )
        version.parts.add(folder)
        return folder

    def _add(self, table: str, folders: dict[str, str]) -> list[str]:
        """Add partition folders to the manifest; remove and return those due for compaction."""
        appends = self._contents.appends.setdefault(table, {})
        to_compact = []
        for partition, folder in folders.items():
            active_folders = self._contents.folders[table].setdefault(partition, [])
            count = appends[partition] = (
                appends.get(partition, 0) + 1 if active_folders else 1
            )
            active_folders.append(folder)
            merge_count = 1
            while count % FOLDERS_PER_MERGE == 0:
                count = count // FOLDERS_PER_MERGE
                merge_count = merge_count + FOLDERS_PER_MERGE - 1
            if merge_count > 1:
                to_compact += active_folders[-merge_count:]
                del active_folders[-merge_count:]
        return to_compact

    def _read(self, table: str, folders: Iterable[str]) -> DataFrame:
        return _scan(
            self.warehouse.root / table, list(folders), self._contents.schema(table)
        )

    def _open(self, table: str, rows: DataFrame) -> Version:
        self._contents.schemas.setdefault(table, rows.schema.toNullable().jsonValue())
        schema = self._contents.schema(table)
        actual = rows.schema.simpleString()
        if actual != (expected := schema.simpleString()):
            raise ValueError(
                f"table {table} holds {expected}, but was offered {actual}"
            )
        if table in self._contents.buckets:
            raise ValueError(
                f"table {table} is in buckets, and can only be replaced whole"
            )
        _reject_reserved_columns(rows)
        self._contents.folders.setdefault(table, {})
        self.written.append(Version(table, self.warehouse.new_folder(table, schema)))
        return self.written[-1]


def restore_databases(spark: SparkSession) -> None:
    """Recreate views registered by earlier sessions, unless they are current in the catalog.

    A view in the metastore can be stale if a job stopped right after changing a table's schema.
    """
    for database, root in views.get_registered_databases(spark).items():
        warehouse = Warehouse(spark, root)
        if warehouse.mark(_DATABASE_MARKER) == database:
            warehouse.mend_views(database)


def key_block(key: str, size: int = 1_000_000) -> Column:
    """Assign blocks of ``size`` consecutive numeric keys round-robin to at most 1,024 partitions.

    Small tables get few partitions, and sequentially issued keys affect only the latest one.
    """
    return F.pmod(truncated_blocks(F.zeroifnull(key), size), F.lit(_MAX_KEY_PARTITIONS))


def collect_partitions(rows: DataFrame, by: Column) -> list[Partition]:
    """Collect the distinct partition values in ``rows``; ``by`` must have bounded cardinality."""
    return [partition for (partition,) in rows.select(by).distinct().collect()]


def _rebalance_by_partition(rows: DataFrame, by: Column) -> DataFrame:
    """Add the partition column and rebalance: small partitions get one file, large ones several."""
    _reject_reserved_columns(rows)
    return rows.withColumn(layout.PART, layout.partition_value(by)).hint(
        "rebalance", layout.PART
    )


def _reject_reserved_columns(rows: DataFrame) -> None:
    if conflicts := {layout.PART, layout.VERSION} & {
        name.lower() for name in rows.columns
    }:
        raise ValueError(
            f"a published table cannot have a column called {min(conflicts)}"
        )


def _scan(table_dir: Folder, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return literal_frame(table_dir.spark, [], schema)
    return table_dir.spark.read.schema(schema).parquet(
        *(f"{table_dir.path}/{name}" for name in folders)
    )

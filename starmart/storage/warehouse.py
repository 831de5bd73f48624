"""A file-based warehouse with atomic multi-table commits.

Spark writes every change to new folders. A small versioned manifest then lists the folders of each table,
and readers use the latest manifest. A run that fails before committing leaves nothing visible to readers,
and commits never overwrite or delete files, so running queries get snapshot isolation.
"""

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.functions.dates import month_label
from starmart.schemas import SCHEMAS
from starmart.storage import files

log = logging.getLogger(__name__)

# Matches folders written by a draft, but not those of plain Parquet or adopted (external) tables.
DATA_FOLDER_PATTERN = re.compile(r"[^/:]+/[0-9a-f]{32}(/month=[^/]+)?")

# Reader and writer options that give each format a lossless round trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class MissingTableError(LookupError):
    """Raised when the requested table has not been published by any load."""


class ConcurrentChangeError(RuntimeError):
    """Raised when another run committed first. The change must be retried on the latest snapshot."""


@dataclass(frozen=True)
class Table:
    """Table metadata. `folders` maps each data folder to its month partition, or to None if unpartitioned.

    After a folder is partially rewritten, its entry is replaced by one entry per remaining file.
    """

    schema: StructType
    file_format: str = "parquet"
    folders: dict[str, str | None] = field(default_factory=dict)

    @property
    def is_monthly(self) -> bool:
        """Whether the table is partitioned by month."""
        return any(self.folders.values())

    def without(self, columns: Collection[str]) -> "Table":
        """Return a copy with `columns` dropped from the schema, backed by the same Parquet files."""
        return replace(
            self,
            schema=StructType(
                [column for column in self.schema if column.name not in columns]
            ),
        )

    def within(self, months: Collection[str]) -> "Table":
        """Return a copy pruned to the folders that may contain rows for the given months."""
        matching_folders = {
            path: month
            for path, month in self.folders.items()
            if month is None or month in months
        }
        return replace(self, folders=matching_folders)


@dataclass
class Snapshot:
    """All tables at one version. `marks` holds metadata committed with them, such as which exports were loaded.

    `made` tracks the folders and manifests written by this run.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    marks: dict[str, int | str] = field(default_factory=dict)
    made: set[str] = field(default_factory=set, compare=False)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, months: Collection[str] | None = None) -> DataFrame:
        """Read a table. If `months` is given, prune the partitions of all other months."""
        table = self.table(name)
        return self._scan(table if months is None else table.within(months))

    def table(self, name: str) -> Table:
        """Return a table's metadata in this snapshot."""
        if name not in self.tables:
            raise MissingTableError(
                f"{self.root} has no table {name}; run the load first."
            )
        return self.tables[name]

    def extends(self, previous: "Snapshot", name: str) -> bool:
        """Return whether all changes to a table since the `previous` snapshot were append-only."""
        return previous._paths(name).keys() <= self._paths(name).keys()

    def added_since(self, previous: "Snapshot", name: str) -> DataFrame:
        """Read the folders added to a declared table since the `previous` snapshot."""
        table = self.tables.get(name, Table(SCHEMAS[name]))
        old_paths = previous._paths(name)
        return self._scan(
            replace(
                table,
                folders={
                    path: None for path in self._paths(name) if path not in old_paths
                },
            )
        )

    def data_files(self) -> set[str]:
        """Return the data file paths of all tables."""
        return {
            files.from_uri(uri)
            for name in self.tables
            for uri in self.read(name).inputFiles()
        }

    def draft(self) -> "Draft":
        """Start a transaction based on this snapshot."""
        return Draft(self)

    def locate(self, folder: str) -> str:
        """Resolve a table folder against the root, unless it is the qualified path of an adopted folder."""
        return folder if ":/" in folder else posixpath.join(self.root, folder)

    def _paths(self, name: str) -> dict[str, str]:
        """Map qualified paths to a table's `folders` entries. The result is empty if the table does not exist."""
        root = files.qualify_path(self.spark, self.root)
        folders = self.tables[name].folders if name in self else ()
        return {
            entry if ":/" in entry else posixpath.join(root, entry): entry
            for entry in folders
        }

    def _scan(self, table: Table) -> DataFrame:
        reader = self.spark.read.schema(table.schema).options(
            **FORMAT_OPTIONS.get(table.file_format, {})
        )
        return reader.format(table.file_format).load(
            [self.locate(folder) for folder in table.folders]
        )


class Draft(Snapshot):
    """An uncommitted transaction. It reads its own writes; other readers see them after `publish`.

    Different tables may be written from different threads. `by_month` names the time column used to
    partition new rows by month. Write methods return the written rows, read back from storage. These include
    the columns listed in `notes`, which are only used for load reporting and are excluded from the table schema.
    """

    def __init__(self, base: Snapshot):
        super().__init__(
            base.spark,
            base.root,
            base.version,
            dict(base.tables),
            dict(base.marks),
            base.made,
        )
        self.base, self.consulted = base, set()

    def table(self, name: str) -> Table:
        self.consulted.add(name)
        return super().table(name)

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        by_month: str | None = None,
        notes: Collection[str] = (),
    ) -> DataFrame:
        """Overwrite a table with `df`, creating the table if it does not exist."""
        written = self._write(name, df, file_format, by_month)
        self.tables[name] = written.without(notes)
        return self._scan(written)

    def append(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        by_month: str | None = None,
        notes: Collection[str] = (),
    ) -> DataFrame:
        """Append to a table, creating it in `file_format` if needed. New columns are null in existing rows."""
        table = self.tables.get(name, Table(df.schema, file_format))
        aligned_df = (
            self._scan(replace(table, folders={}))
            .limit(0)
            .unionByName(df, allowMissingColumns=True)
        )
        appended = self._write(name, aligned_df, table.file_format, by_month)
        self.tables[name] = replace(
            appended.without(notes), folders=table.folders | appended.folders
        )
        return self._scan(appended)

    def rewrite_months(
        self,
        name: str,
        months: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        by_month: str,
    ) -> DataFrame:
        """Rewrite the folders that may contain `months` using `transform`, leaving all others unchanged."""
        table = self.table(name)
        affected = table.within(months)
        written = self._write(
            name, transform(self._scan(affected)), table.file_format, by_month
        )
        unchanged = {
            path: month
            for path, month in table.folders.items()
            if path not in affected.folders
        }
        self.tables[name] = replace(written, folders=unchanged | written.folders)
        return self._scan(written)

    def rewrite_files(
        self,
        name: str,
        uris: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        by_month: str | None = None,
    ) -> None:
        """Rewrite the files in `uris` (`_metadata.file_path` values) using `transform`, leaving others unchanged."""
        table = self.table(name)
        entries = self._paths(name)
        rewrite_paths = set(map(files.from_uri, uris))
        affected = {_lookup_by_path(path, entries) for path in rewrite_paths}
        unchanged = {
            entry: month
            for entry, month in table.folders.items()
            if entry not in affected
        }
        root = files.qualify_path(self.spark, self.root)
        for path in map(
            files.from_uri,
            self._scan(replace(table, folders=dict.fromkeys(affected))).inputFiles(),
        ):
            if path not in rewrite_paths:
                unchanged[path.removeprefix(f"{root}/")] = table.folders[
                    _lookup_by_path(path, entries)
                ]
        df = self._scan(replace(table, folders=dict.fromkeys(rewrite_paths)))
        written = self._write(name, transform(df), table.file_format, by_month)
        self.tables[name] = replace(written, folders=unchanged | written.folders)

    def drop(self, *names: str) -> None:
        """Drop the given tables from the next snapshot, if they exist."""
        self.tables = {
            name: table for name, table in self.tables.items() if name not in names
        }

    def adopt(self, name: str, source: Snapshot) -> None:
        """Shallow-clone a table from `source`. Its files are referenced in place and never modified."""
        table = source.table(name)
        folders = {
            files.qualify_path(self.spark, source.locate(path)): month
            for path, month in table.folders.items()
        }
        self.tables[name] = replace(table, folders=folders)

    def publish(self) -> Snapshot:
        """Commit all changes atomically."""
        version = self.version + 1
        tables = {
            name: {**vars(t), "schema": t.schema.jsonValue()}
            for name, t in self.tables.items()
        }
        manifest = json.dumps({"tables": tables, "marks": self.marks})
        try:
            files.create_text_atomically(
                self.spark, _version_file_path(self.root, f"{version:012d}"), manifest
            )
        except FileExistsError as exc:
            raise ConcurrentChangeError(
                f"{self.root} changed after version {self.version}."
            ) from exc
        self.made.add(_version_file_path("", f"{version:012d}"))
        return Snapshot(
            self.spark,
            self.root,
            version,
            dict(self.tables),
            dict(self.marks),
            self.made,
        )

    def rebased(self, latest: Snapshot) -> "Draft":
        """Rebase this draft onto `latest`, failing if anything it read or wrote was changed concurrently."""
        rebased = latest.draft()
        rebased.consulted = self.consulted
        for base, ours, theirs, read_set in (
            (self.base.tables, self.tables, rebased.tables, self.consulted),
            (self.base.marks, self.marks, rebased.marks, set()),
        ):
            write_set = {
                name for name in {*base, *ours} if base.get(name) != ours.get(name)
            }
            if conflicts := sorted(
                name
                for name in write_set | read_set
                if base.get(name) != theirs.get(name)
            ):
                raise ConcurrentChangeError(
                    f"Another run changed {', '.join(conflicts)} in {self.root}."
                )
            for name in write_set - ours.keys():
                del theirs[name]
            theirs |= {name: ours[name] for name in write_set & ours.keys()}
        return rebased

    def _write(
        self, name: str, df: DataFrame, file_format: str, by_month: str | None
    ) -> Table:
        folder = posixpath.join(name, uuid.uuid4().hex)
        path = posixpath.join(self.root, folder)
        options = FORMAT_OPTIONS.get(file_format, {})
        self.made.add(folder)
        if by_month is None:
            df.write.options(**options).save(path, file_format)
            return Table(df.schema, file_format, {folder: None})
        with_month_df = df.withColumn("month", month_label(by_month))
        with_month_df.write.options(**options).save(
            path, file_format, partitionBy="month"
        )
        partitions = files.glob_names(self.spark, posixpath.join(path, "month=*"))
        folders = {
            posixpath.join(folder, partition): partition.removeprefix("month=")
            for partition in partitions
        }
        return Table(df.schema, file_format, folders)


@dataclass(frozen=True)
class Warehouse:
    """Versioned tables under `root`, which need not exist yet. Requires a file system with atomic rename."""

    spark: SparkSession
    root: str
    made: set[str] = field(default_factory=set, compare=False)

    def versions(self) -> list[int]:
        """Return the published versions in ascending order."""
        names = files.glob_names(self.spark, _version_file_path(self.root, "[0-9]*"))
        return [int(name.removesuffix(".json")) for name in names]

    def version_stream(self) -> DataFrame:
        """Return a streaming DataFrame with one row per published `version`."""
        manifests_df = self.spark.readStream.text(
            _version_file_path(self.root, "[0-9]*"), wholetext=True
        )
        return manifests_df.selectExpr(
            "bigint(substring_index(_metadata.file_name, '.', 1)) AS version"
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load a published snapshot, defaulting to the latest version."""
        if version is None:
            latest = files.glob_last_name(
                self.spark, _version_file_path(self.root, "[0-9]*")
            )
            if latest is None:
                return Snapshot(self.spark, self.root, made=self.made)
            version = int(latest.removesuffix(".json"))
        manifest = json.loads(
            files.read_text(
                self.spark, _version_file_path(self.root, f"{version:012d}")
            )
        )
        tables = {
            name: Table(**{**entry, "schema": StructType.fromJson(entry["schema"])})
            for name, entry in manifest["tables"].items()
        }
        return Snapshot(
            self.spark, self.root, version, tables, manifest["marks"], self.made
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    def draft(self) -> Draft:
        """Start a transaction based on the latest snapshot."""
        return self.snapshot().draft()

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the block exits without an error."""
        draft = self.draft()
        yield draft
        draft.publish()

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite one table in a single commit and read it back."""
        with self.change() as draft:
            return draft.replace(name, df, file_format)

    def expired_files(self, versions_to_keep: int = 1) -> list[str]:
        """List the data files under the root that only expired versions reference, then those versions' manifests."""
        if versions_to_keep < 1:
            raise ValueError("The latest version has to be kept.")
        versions = self.versions()
        root = files.qualify_path(self.spark, self.root)
        expired = versions[:-versions_to_keep]
        retained = versions[-versions_to_keep:]
        tables = [
            table
            for version in expired
            for table in self.snapshot(version).tables.values()
        ]
        folders = {
            match[0]
            for table in tables
            for entry in table.folders
            if (match := DATA_FOLDER_PATTERN.match(entry))
        }
        candidates = {
            path
            for folder in folders
            for path in files.glob_paths(self.spark, f"{root}/{folder}/part-*")
        }
        unreferenced = candidates.difference(
            *(self.snapshot(version).data_files() for version in retained)
        )
        return [
            *sorted(unreferenced),
            *(_version_file_path(root, f"{version:012d}") for version in expired),
        ]

    def expire(self, versions_to_keep: int = 1) -> None:
        """Delete the `expired_files` written through this instance and log a count of the rest.

        Files from earlier runs are known only from the manifests, which is not enough to delete them safely.
        """
        root = files.qualify_path(self.spark, self.root)
        owned_paths = {posixpath.join(root, entry): entry for entry in self.made}
        skipped_count = 0
        for path in self.expired_files(versions_to_keep):
            if _lookup_by_path(path, owned_paths):
                files.remove_file(self.spark, path)
            else:
                skipped_count += 1
        if skipped_count:
            log.warning(
                "%d expired files of earlier runs remain in %s; expired_files lists them.",
                skipped_count,
                self.root,
            )


def _lookup_by_path(path: str, entries: Mapping[str, str]) -> str | None:
    """Return the entry for `path` or its nearest ancestor, or None if there is no match."""
    while path not in entries and (parent := posixpath.dirname(path)) != path:
        path = parent
    return entries.get(path)


def _version_file_path(root: str, version: str) -> str:
    return posixpath.join(root, "_versions", f"{version}.json")

"""Publish multiple tables atomically, so that readers see either all of a run's output or none of it.

Each run writes to a new numbered directory, then commits by writing a manifest of every table's directories::

    output/v000001/daily_flow/part-...
    output/v000001/_COMPLETE.json
    output/v000001/_SUPERSEDED            a later version has replaced every table in this one
    output/v000002/_COMPLETE.json
    output/v000003/...                    no manifest: an interrupted run, ignored by readers

The highest committed version is the current one. Data is never moved or overwritten, so an interrupted run
leaves the previous version readable. Each output directory supports only one writer at a time.
"""

import json
import re
from collections import deque
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cashtide.scaling.parallel import run_concurrently
from cashtide.sources.filesystem import FileSystem, NewFolder

COMPLETE = "_COMPLETE.json"
STARTED = "_STARTED"
SUPERSEDED = "_SUPERSEDED"
# To limit small files, an append compacts the table's last directory into the new one if it is below this size.
SMALL_FOLDER_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Table:
    """Metadata for a table stored in external Parquet data (``adopted``), if any, and the ``versions`` that wrote it.

    ``parts`` maps each partition to the version that last wrote it. A ``view`` stores only SQL over other tables.
    """

    schema: dict
    versions: Sequence[str] = ()
    adopted: str | None = None
    grows: bool = False
    sorted_by: Sequence[str] = ()
    parts: Mapping[str, str] = field(default_factory=dict)
    view: str | None = None


@dataclass
class Version:
    """A consistent snapshot of the tables in a directory. ``notes`` holds metadata recorded by the job."""

    spark: SparkSession
    root: str
    name: str
    tables: dict[str, Table]
    notes: dict[str, Any]

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def number(self) -> int:
        return _parse_version_number(self.name)

    def schema(self, table: str) -> StructType:
        """Return the table's stored schema."""
        return StructType.fromJson(self.tables[table].schema)

    def paths(self, table: str, parts: Collection[str] | None = None) -> list[str]:
        """Return a table's Parquet paths, oldest first, optionally limited to the partitions in ``parts``."""
        metadata = self.tables[table]
        data_paths = [f"{self.root}/{version}/{table}" for version in metadata.versions]
        selected_parts = [
            (part, version)
            for part, version in metadata.parts.items()
            if parts is None or part in parts
        ]
        data_paths += [
            f"{self.root}/{version}/{table}/part={part}"
            for part, version in selected_parts
        ]
        return [metadata.adopted, *data_paths] if metadata.adopted else data_paths

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table or view as of this version with its declared schema. ``parts`` limits the partitions read."""
        if view := self.tables[table].view:
            return self.spark.sql(
                view,
                **{
                    name: self.read(name)
                    for name in self.tables
                    if f"{{{name}}}" in view
                },
            )
        schema = self.schema(table)
        paths = self.paths(table, parts)
        if not paths:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        return self.spark.read.schema(schema).parquet(*paths)


class Draft(Version):
    """An uncommitted version. Reads reflect its own writes; each table can be written only once."""

    def declare(
        self,
        table: str,
        schema: StructType,
        adopt: str | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        """Create an append-only table if it doesn't exist, either empty or referencing the Parquet data at ``adopt``.

        Each append is sorted by ``sorted_by``, so that filters on the first sort column skip most files.
        """
        external_uri = adopt and FileSystem(self.spark, adopt).absolute(adopt)
        self.tables.setdefault(
            table,
            Table(
                schema.jsonValue(),
                adopted=external_uri,
                grows=True,
                sorted_by=sorted_by,
            ),
        )

    def declare_view(self, name: str, schema: StructType, query: str) -> None:
        """Define a view from a SQL query that references tables with ``{table}`` placeholders."""
        self.tables[name] = Table(schema.jsonValue(), view=query)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's entire contents with ``df``."""
        df.write.parquet(f"{self.path}/{table}")
        self.tables[table] = Table(df.schema.jsonValue(), [self.name])

    def replace_parts(
        self, table: str, df: DataFrame, column: str, old_parts: Collection[str] = ()
    ) -> None:
        """Drop ``old_parts`` and write one partition per ``column`` value (must be path-safe), keeping the rest."""
        path = f"{self.path}/{table}"
        df.withColumn("part", col(column)).hint("rebalance", "part").write.partitionBy(
            "part"
        ).parquet(path)
        entries = FileSystem(self.spark, path).list_names(path)
        new_parts = {
            name.removeprefix("part="): self.name
            for name in entries
            if name.startswith("part=")
        }
        existing_parts = self.tables[table].parts if table in self.tables else {}
        retained_parts = {
            part: version
            for part, version in existing_parts.items()
            if part not in old_parts
        }
        self.tables[table] = Table(
            df.schema.jsonValue(), parts=retained_parts | new_parts
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` at a cost independent of table size. Column names and types must match the table schema."""
        self.declare(table, df.schema)
        schema = self.schema(table)
        metadata = self.tables[table]
        if df.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"cannot append {df.schema.simpleString()} to {table}: {schema.simpleString()}"
            )
        retained_versions = list(metadata.versions)
        if (
            retained_versions
            and FileSystem(self.spark, self.root).size(self.paths(table)[-1])
            < SMALL_FOLDER_BYTES
        ):
            df = df.union(self.spark.read.schema(schema).parquet(self.paths(table)[-1]))
            retained_versions.pop()
        if metadata.sorted_by:
            df = df.orderBy(*metadata.sorted_by)
        df.write.parquet(f"{self.path}/{table}")
        self.tables[table] = replace(metadata, versions=[*retained_versions, self.name])

    def write_all(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write independent tables concurrently."""
        writes = [
            partial(self.replace, table, df) for table, df in (replace or {}).items()
        ]
        writes += [
            partial(self.append, table, df) for table, df in (append or {}).items()
        ]
        run_concurrently(self.spark, *writes)


class TableFolder:
    """A versioned directory of published tables.

    Of the versions this instance wrote, it retains the last ``keep`` for active readers and deletes those that no
    retained version references. Versions from earlier runs are never deleted: they are marked as superseded, and
    :meth:`superseded` lists them for a retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 2):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)
        self._kept: deque[Version] = deque(maxlen=max(keep, 1))
        self._made: dict[str, NewFolder] = {}

    def latest(self) -> Version | None:
        """Return the current version, or None if no run has committed."""
        return self._latest_of(self._names())

    def current(self) -> Version:
        """Return the current version, raising ``FileNotFoundError`` if no run has committed."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return version

    def read(self, table: str) -> DataFrame:
        """Read a table as of the current version."""
        return self.current().read(table)

    @contextmanager
    def publish(self, *, fresh: bool = False) -> Iterator[Draft]:
        """Yield a draft of the next version and commit it when the block exits without an error.

        Unmodified tables and notes carry over from the previous version unless ``fresh`` is set.
        """
        names = self._names()
        base = self._latest_of(names)
        base_references = _referenced_versions(base) if base else set()
        name = f"v{max(map(_parse_version_number, names), default=0) + 1:06d}"
        tables, notes = (base.tables, base.notes) if base and not fresh else ({}, {})
        draft = Draft(self.spark, self.path, name, tables, notes)
        version_dir = NewFolder(self.spark, draft.path)
        self._files.create_marker(f"{draft.path}/{STARTED}")
        yield draft
        latest = self.latest()
        if (latest and latest.name) != (base and base.name):
            raise RuntimeError(
                f"another run published in {self.path} meanwhile; run again"
            )
        manifest = {
            "tables": {table: asdict(entry) for table, entry in draft.tables.items()},
            "notes": draft.notes,
        }
        self._files.create_text(f"{draft.path}/{COMPLETE}", json.dumps(manifest))
        for superseded_name in base_references - _referenced_versions(draft):
            self._files.create_marker(f"{self.path}/{superseded_name}/{SUPERSEDED}")
        self._made[name] = version_dir
        self._kept.append(draft)
        self._remove_own_superseded()

    def superseded(self) -> list[str]:
        """List the directories of earlier and interrupted runs that the current version does not reference."""
        current = self.current()
        names = self._names()
        referenced = _referenced_versions(current)
        return [
            f"{self.path}/{name}"
            for name in names[: names.index(current.name)]
            if name not in referenced
        ]

    def _names(self) -> list[str]:
        return sorted(
            (
                name
                for name in self._files.list_names(self.path)
                if re.fullmatch(r"v\d+", name)
            ),
            key=_parse_version_number,
        )

    def _latest_of(self, names: Sequence[str]) -> Version | None:
        for name in reversed(names):
            manifest_path = f"{self.path}/{name}/{COMPLETE}"
            if self._files.exists(manifest_path):
                manifest = json.loads(self._files.read_text(manifest_path))
                tables = {
                    table: Table(**entry) for table, entry in manifest["tables"].items()
                }
                return Version(self.spark, self.path, name, tables, manifest["notes"])
        return None

    def _remove_own_superseded(self) -> None:
        for name in self._made.keys() - set().union(
            *map(_referenced_versions, self._kept)
        ):
            self._made.pop(name).remove()


def _referenced_versions(version: Version) -> set[str]:
    return {version.name}.union(*(table.versions for table in version.tables.values()))


def _parse_version_number(name: str) -> int:
    return int(name.removeprefix("v"))

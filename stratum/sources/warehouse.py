"""Bronze, silver and gold tables stored as Parquet under one shared root.

Plain Parquet has no transactions, so each table keeps a small manifest: a
numbered JSON file listing the Parquet folders that make up the current
version.  Data folders are written once and never changed; a writer first
writes new folders, then publishes the next manifest with an atomic rename.
Readers always see a complete version, old or new.

* ``replace`` writes the whole table (optionally partitioned) as new folders.
* ``replace_partitions`` rewrites only the given partition values and keeps
  the folders of all others, so a late event rewrites its days, not history.
* ``update_partitions`` does the same, but shuffles only the new rows.
* ``append`` adds the folders of one load under a tag; appending the same tag
  again replaces that load, which makes replayed stream batches idempotent.
* ``fold`` puts many small loads together as one, for fewer and larger files.

Tables that belong together switch together: a release names one version of
each.  A warehouse reads the tables that its current release names in those
versions, and a job builds its new versions on them, so what a stopped job
left behind is never seen.

All file-system calls go through Hadoop's FileSystem API, so the root may be
any cluster file system.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PART = "_part"
CODEC = "zstd"  # ids are random text, which the default codec hardly shortens
FILES_PER_FOLDER = 1000
MAX_UPDATES = 8  # of a partition value, then its rows are laid out anew

# With these settings Spark answers counts from the footers of Parquet files.
_FOOTER_COUNTS = {"spark.sql.parquet.aggregatePushdown": "true",
                  "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text"}


class NumberedFiles:
    """JSON records numbered from 1 in a folder; each appears at once and never changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self.folder = folder
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, number: int, prefix: str = "", suffix: str = ""):
        """Records lie in folders of FILES_PER_FOLDER, so that finding the latest lists few names."""
        return self._Path(f"{self.folder}/{number // FILES_PER_FOLDER:06d}/{prefix}{number:09d}.json{suffix}")

    def _names(self, folder) -> list[str]:
        return [status.getPath().getName() for status in self._fs.listStatus(folder)]

    def latest(self) -> int:
        """The greatest number, 0 if there is none."""
        if not self._fs.exists(self._Path(self.folder)):
            return 0
        for part in sorted(self._names(self._Path(self.folder)), reverse=True):
            # A writer that stopped early may have left a folder without any record.
            numbers = [int(name[:-5]) for name in self._names(self._Path(f"{self.folder}/{part}")) if name.endswith(".json")]
            if numbers:
                return max(numbers)
        return 0

    def read(self, number: int) -> dict:
        stream = self._fs.open(self._file(number))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()

    def publish(self, record: dict) -> int:
        number = self.latest() + 1
        tmp = self._file(number, ".", f".{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        out.write(bytearray(json.dumps(record).encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, self._file(number)):
            raise RuntimeError(f"another writer published number {number} in {self.folder}")
        return number


def _partition(entry: str) -> str:
    """The partition value of a manifest entry, which may stand after the tag of a load."""
    return entry.rsplit("/", 1)[-1]


class Table:
    """A table as of its latest version, or as of ``version`` (0: before the first).

    A write makes a new version from the one this object stands for.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._pinned = version
        self._versions = NumberedFiles(spark, f"{self.path}/_versions")
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- manifest ---------------------------------------------------------
    def version(self) -> int:
        return self._versions.latest() if self._pinned is None else self._pinned

    def exists(self) -> bool:
        return self.version() > 0

    def manifest(self) -> dict | None:
        version = self.version()
        return self._versions.read(version) if version else None

    def _publish(self, manifest: dict) -> int:
        return self._versions.publish(manifest)

    # -- writing ----------------------------------------------------------
    def _write_folder(self, df: DataFrame, partition_by: str | Column | None, sort_within: Iterable[str] | None,
                      in_place: bool = False) -> dict[str, str]:
        """Write df to a fresh folder; returns {partition value or '': folder}."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        if partition_by is None:
            out = df.sortWithinPartitions(*sort_within) if sort_within else df
            out.write.mode("errorifexists").parquet(folder, compression=CODEC)
            return {"": folder}
        key = F.col(partition_by) if isinstance(partition_by, str) else partition_by
        out = df.withColumn(_PART, key.cast("string"))
        order = [_PART, *(sort_within or [])]
        # Range partitioning on (partition, sort keys) gives balanced tasks even
        # when one partition value is huge, and files that do not overlap.
        out = (out if in_place else out.repartitionByRange(*order)).sortWithinPartitions(*order)
        out.write.mode("errorifexists").partitionBy(_PART).parquet(folder, compression=CODEC)
        entries = {}
        for status in self._fs.listStatus(self._Path(folder)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PART + "="):
                value = self.spark.sparkContext._jvm.java.net.URLDecoder.decode(name[len(_PART) + 1:], "UTF-8")
                entries[value] = f"{folder}/{name}"
        return entries

    def replace(self, df: DataFrame, partition_by: str | Column | None = None,
                sort_within: Iterable[str] | None = None) -> int:
        entries = self._write_folder(df, partition_by, sort_within)
        return self._publish({"schema": df.schema.jsonValue(), "entries": entries})

    def replace_partitions(self, df: DataFrame, values: Iterable[str], partition_by: str | Column,
                           sort_within: Iterable[str] | None = None) -> int:
        """Replace the listed partition values (as text) with the rows of df.

        Values listed but absent from df are emptied; unlisted values keep
        their folders.  A value spread over several loads ends up in one folder.
        """
        current = self.manifest() or {"entries": {}}
        values = set(values)
        entries = {k: v for k, v in current["entries"].items() if _partition(k) not in values}
        entries.update(self._write_folder(df, partition_by, sort_within))
        return self._publish({"schema": df.schema.jsonValue(), "entries": entries})

    def update_partitions(self, kept: DataFrame, new: DataFrame, values: Iterable[str], partition_by: Column,
                          sort_within: Iterable[str]) -> int:
        """Replace the listed partition values with their rows ``kept``, still as they are stored, and ``new`` ones.

        Kept rows are written by the tasks that read them.  That leaves more
        files each time, so now and then all rows are laid out anew.
        """
        current, values = self.manifest() or {"entries": {}}, set(values)
        others = {k: v for k, v in current["entries"].items() if _partition(k) not in values}
        updates = 1 + max((int(k.split("/")[0]) for k in current["entries"].keys() - others.keys() if "/" in k), default=0)
        if updates > MAX_UPDATES:
            return self.replace_partitions(kept.unionByName(new), values, partition_by, sort_within)
        rows = kept.unionByName(new.repartitionByRange(partition_by, *sort_within))
        written = self._write_folder(rows, partition_by, sort_within, in_place=True)
        return self._publish({"schema": rows.schema.jsonValue(),
                              "entries": others | {f"{updates}/{value}": folder for value, folder in written.items()}})

    def append(self, df: DataFrame, tag: str, partition_by: str | Column | None = None,
               sort_within: Iterable[str] | None = None, in_place: bool = False) -> int:
        """Add the rows of df as the load ``tag``.

        With ``in_place`` each task writes the rows it holds, without a
        shuffle: for rows of which a task holds few partition values.
        """
        current = self.manifest() or {"entries": {}}
        entries = {k: v for k, v in current["entries"].items() if not k.startswith(f"{tag}/")}
        for value, folder in self._write_folder(df, partition_by, sort_within, in_place).items():
            entries[f"{tag}/{value}"] = folder
        return self._publish({"schema": df.schema.jsonValue(), "entries": entries})

    def fold(self, tags: Iterable[str], into: str, partition_by: str | Column | None = None,
             sort_within: Iterable[str] | None = None, merge: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Store the rows of several loads, or what ``merge`` makes of them, as one load under the tag ``into``."""
        tags, current = set(tags), self.manifest()
        entries = {k: v for k, v in current["entries"].items() if k.rpartition("/")[0] not in tags}
        rows = self.read(tags=tags)
        for value, folder in self._write_folder(merge(rows) if merge else rows, partition_by, sort_within).items():
            entries[f"{into}/{value}"] = folder
        return self._publish({"schema": current["schema"], "entries": entries})

    # -- reading ----------------------------------------------------------
    def read(self, schema: StructType | None = None, partitions: Iterable[str] | None = None,
             tags: Iterable[str] | None = None) -> DataFrame:
        """The current version; with ``partitions``, only those partition
        values are read (pruning happens before any file is opened); with
        ``tags``, only the loads appended under those tags."""
        manifest = self.manifest()
        if manifest is None:
            if schema is None:
                raise FileNotFoundError(f"table {self.path} has no version")
            return self.spark.createDataFrame([], schema)
        stored = StructType.fromJson(manifest["schema"])
        wanted = None if partitions is None else set(partitions)
        loads = None if tags is None else {f"{t}/" for t in tags}
        folders = [folder for key, folder in manifest["entries"].items()
                   if (wanted is None or _partition(key) in wanted)
                   and (loads is None or any(key.startswith(t) for t in loads))]
        if not folders:
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(*folders)

    def null_counts(self, columns: Iterable[str]) -> dict[str, int]:
        """NULLs in each column, as counted when the files were written; no row is read."""
        columns, before = list(columns), {key: self.spark.conf.get(key) for key in _FOOTER_COUNTS}
        try:
            for key, value in _FOOTER_COUNTS.items():
                self.spark.conf.set(key, value)
            total, *filled = self.read().agg(F.count("*"), *(F.count(c) for c in columns)).first()
        finally:
            for key, value in before.items():
                self.spark.conf.set(key, value)
        # Without any row the counts are NULL.
        return {column: (total or 0) - (n or 0) for column, n in zip(columns, filled)}

    def partitions(self) -> list[str]:
        manifest = self.manifest() or {"entries": {}}
        return sorted(manifest["entries"])

    def tags(self) -> list[str]:
        """The tags of all loads appended."""
        return sorted({key.rpartition("/")[0] for key in self.partitions() if "/" in key})

    def loads_of(self, values: Iterable[str]) -> dict[str, int]:
        """Over how many loads each partition value is spread."""
        counts = Counter(map(_partition, self.partitions()))
        return {value: counts[value] for value in values}

    def at(self, version: int) -> Table:
        return Table(self.spark, self.path, version)


@dataclass(frozen=True)
class Release:
    """Versions of tables ('layer/name') that belong together, and what the job noted about them."""

    number: int
    tables: dict[str, int]
    notes: dict


class Warehouse:
    """Tables by layer and name below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._releases = NumberedFiles(spark, f"{self.root}/_releases")

    def release(self, number: int | None = None) -> Release | None:
        """A release by number; without one the current release, None if there is none yet."""
        number = number or self._releases.latest()
        return Release(number, **self._releases.read(number)) if number else None

    def publish(self, tables: dict[str, int], notes: dict | None = None, retired: Iterable[str] = ()) -> Release:
        """Switch readers to new versions of tables, all at once.

        Other tables of the current release keep their versions; ``retired``
        ones are no longer part of it.
        """
        current = self.release()
        kept = {name: version for name, version in (current.tables if current else {}).items() if name not in retired}
        return self.release(self._releases.publish({"tables": kept | tables, "notes": notes or {}}))

    def restore(self, number: int) -> Release:
        """Make the tables of an earlier release current again, under a new number."""
        earlier = self.release(number)
        return self.release(self._releases.publish(
            {"tables": earlier.tables, "notes": earlier.notes | {"restored_from": number}}))

    def table(self, layer: str, name: str, release: Release | None = None) -> Table:
        """A table as the release has it (default: the current one); unreleased tables in their latest version."""
        release = release or self.release()
        return Table(self.spark, f"{self.root}/{layer}/{name}", release.tables.get(f"{layer}/{name}") if release else None)

    def read(self, layer: str, name: str, schema: StructType | None = None, release: Release | None = None) -> DataFrame:
        return self.table(layer, name, release).read(schema)

"""Published tables as versions made of Parquet folders.

A table's rows are dealt to parts: weekly and daily tables have one for each month, others a few by the hash of
their first column.  A version is a list of part folders and a schema, committed by appending
one row to the table's small manifest (itself Parquet).  A change writes new folders for the parts
it touches, and the next version shares all others with the last one.  New columns change the schema
only: Parquet returns NULL for what a file lacks.

Readers take the newest committed version, so a failed write leaves the previous one in
place, and reading a table back cuts the lineage of the job that produced it.

Writing is two steps, ``stage`` and ``commit``: a refresh can stage the new contents, compare
them with the committed version from files, and commit only the parts that differ.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

MANIFEST = "_versions"
# ``location`` is the folder that a version wrote, if any.  An entry without a schema and a location
# says that its version has expired.  Entries with a location only are whole tables in one folder.
MANIFEST_SCHEMA = ("version bigint, location string, committed_at timestamp, as_of date, "
                   "part_column string, parts map<string, string>, schema string")
DATE_COLUMNS = ("week_ending_date", "week_end_date", "report_date")
HASH_PARTS = 16


class Version(NamedTuple):
    """One committed state of a table: the folder of each part, and the schema they are read with."""

    number: int
    part_column: str | None
    parts: dict[str, str]
    schema: StructType


def _part_column(schema: StructType) -> str:
    return next((c for c in DATE_COLUMNS if c in schema.names), schema.names[0])


def _label(schema: StructType, column: str | None) -> Column:
    """The part that a row belongs to."""
    if column is None:
        return F.lit("all")
    if isinstance(schema[column].dataType, DateType):
        return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none"))
    return F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(HASH_PARTS)).cast("string")


class TableStore:
    """Versioned Parquet tables below one shared root folder.

    The newest committed version of each table is remembered after it is first
    looked up or written, so repeated reads in one run do not re-read the manifest.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._heads: dict[str, Version] = {}
        self._staged: dict[str, Version] = {}
        self._written: set[str] = set()

    def _manifest_path(self, name: str) -> str:
        return f"{self.root}/{name}/{MANIFEST}"

    def _manifest(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._manifest_path(name))
        except AnalysisException:
            return None

    def _version(self, entry) -> Version:
        if entry["schema"] is None:
            return Version(entry["version"], None, {"all": entry["location"]}, self.spark.read.parquet(entry["location"]).schema)
        return Version(entry["version"], entry["part_column"], entry["parts"], StructType.fromJson(json.loads(entry["schema"])))

    def _read(self, version: Version, parts: Iterable[str] | None = None) -> DataFrame:
        folders = [folder for part, folder in version.parts.items() if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], version.schema)
        return self.spark.read.schema(version.schema).parquet(*folders)

    def current(self, name: str) -> Version | None:
        """The newest committed version, or None."""
        if name not in self._heads:
            manifest = self._manifest(name)
            entry = manifest.orderBy(F.col("version").desc()).first() if manifest is not None else None
            if entry is None:
                return None
            self._heads[name] = self._version(entry)
        return self._heads[name]

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def _head(self, name: str) -> Version:
        head = self.current(name)
        if head is None:
            raise KeyError(f"table {name!r} does not exist below {self.root}")
        return head

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The table's rows, or those of some parts."""
        return self._read(self._head(name), parts)

    def part_of(self, name: str) -> Column:
        """The part that a row of ``name`` belongs to."""
        head = self._head(name)
        return _label(head.schema, head.part_column)

    def parts_with(self, name: str, rows: DataFrame) -> dict[str, int]:
        """The parts that ``rows`` belong to, with their numbers of rows."""
        found = rows.groupBy(self.part_of(name).alias("part")).agg(F.count("*").alias("n")).collect()
        return {r["part"]: r["n"] for r in found}

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a fresh folder for ``name`` without committing it; returns the folder."""
        location = f"{self.root}/{name}/staged-{uuid.uuid4().hex}"
        head = self.current(name)
        column = head.part_column if head and (head.part_column is None or head.part_column in df.columns) else _part_column(df.schema)
        dealt = df.withColumn("part", _label(df.schema, column)).hint("rebalance", "part")
        dealt.write.mode("errorifexists").partitionBy("part").parquet(location)
        path, files = self._file_system(location)
        names = [status.getPath().getName() for status in files.listStatus(path)]
        parts = {n.removeprefix("part="): f"{location}/{n}" for n in names if n.startswith("part=")}
        self._staged[location] = Version(-1, column, parts, df.schema)
        return location

    def staged(self, location: str) -> DataFrame:
        """The rows of a staged folder."""
        return self._read(self._staged[location])

    def commit(self, name: str, location: str, as_of: dt.date | None = None, changed: Iterable[str] | None = None) -> DataFrame:
        """Make a staged folder the next version of ``name`` and return it read back.

        With ``changed``, only these parts are taken from the staged folder, and all others stay as
        they are.  ``as_of`` notes the run date that the version was built for.
        """
        new, head = self._staged.pop(location), self.current(name)
        self._written.add(location)
        parts = new.parts
        if changed is not None and head is not None and head.part_column == new.part_column:
            changed = set(changed)
            parts = {part: folder for part, folder in head.parts.items() if part not in changed}
            parts |= {part: folder for part, folder in new.parts.items() if part in changed}
            for part, folder in new.parts.items():
                if part not in changed:
                    self._delete(folder)
        return self._append(name, Version(-1, new.part_column, parts, new.schema), location, as_of)

    def _append(self, name: str, new: Version, location: str | None, as_of: dt.date | None) -> DataFrame:
        head = self.current(name)
        new = new._replace(number=0 if head is None else head.number + 1)
        entry = self.spark.createDataFrame(
            [(new.number, location, dt.datetime.now(), as_of, new.part_column, new.parts, new.schema.json())], MANIFEST_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self._manifest_path(name))
        self._heads[name] = new
        return self._read(new)

    def replace(self, name: str, df: DataFrame, parts: Iterable[str]) -> DataFrame:
        """Put ``df`` in place of all rows of these parts; the files of all others stay."""
        return self.commit(name, self.stage(name, df), changed=parts)

    def set_schema(self, name: str, schema: StructType) -> DataFrame:
        """Read ``name`` with another schema from now on; columns that its files lack are NULL."""
        return self._append(name, self._head(name)._replace(schema=schema), None, None)

    def discard(self, location: str) -> None:
        """Remove a folder that ``stage`` created in this run and that was never committed."""
        if location not in self._staged:
            raise ValueError(f"{location} was not staged by this store or is already committed")
        del self._staged[location]
        self._delete(location)

    def _file_system(self, location: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _delete(self, location: str) -> None:
        path, files = self._file_system(location)
        files.delete(path, True)

    def write(self, name: str, df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back from storage."""
        return self.commit(name, self.stage(name, df), as_of)

    def create_empty(self, name: str, schema: StructType) -> DataFrame:
        return self.write(name, self.spark.createDataFrame([], schema))

    def versions(self, name: str) -> DataFrame:
        """The readable versions of ``name``, one manifest row each."""
        manifest = self._manifest(name)
        if manifest is None:
            raise KeyError(f"table {name!r} does not exist below {self.root}")
        expired = manifest.where("schema is null and location is null").select("version")
        return manifest.join(expired, "version", "left_anti")

    def history(self, name: str) -> DataFrame:
        """All readable versions of ``name`` in one frame, each row with its version's ``version_date``."""
        found = self.versions(name).collect()  # one row per version
        parts = [self._read(self._version(v)).withColumn("version_date", F.lit(v["as_of"]).cast("date")) for v in found]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def expire(self, name: str, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions of ``name``; the latest always stays.

        The manifest is changed first, so no reader meets a version that is half removed.  Folders that a
        remaining version shares stay.  Of the others, those that this store wrote are deleted; the
        folders of earlier runs are returned, for the storage's own clean-up.
        """
        entries = self.versions(name).orderBy(F.col("version").desc()).collect()
        old = entries[max(keep, 1):]
        if not old:
            return []
        marks = self.spark.createDataFrame([(v["version"], *[None] * 6) for v in old], MANIFEST_SCHEMA)
        marks.coalesce(1).write.mode("append").parquet(self._manifest_path(name))

        def folders(some) -> set[str]:
            return {folder for v in some for folder in (v["parts"] or {"all": v["location"]}).values() if folder}

        used = folders(entries[: max(keep, 1)])
        shared_roots = {folder.partition("/part=")[0] for folder in used}
        left = []
        for folder in sorted({v["location"] for v in old if v["location"]} | folders(old) - used):
            root = folder.partition("/part=")[0]
            # A folder of which nothing is shared goes as a whole, any other part by part.
            if (folder == root) == (root in shared_roots):
                continue
            if root in self._written:
                self._delete(folder)
            else:
                left.append(folder)
        return left

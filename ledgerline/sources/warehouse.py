"""Layer tables stored as Parquet folders under one root.

A table name is ``<layer>.<table>`` (``silver.customers``) and lives in
``<root>/<layer>/<table>``.  A table is either replaced or appended to:

* Replacing writes a new version into a folder of its own.  Readers turn to it
  once Spark has marked the write as complete, so they never meet a missing or
  partial table, and a write stopped midway changes nothing.  Older versions
  stay for results that still read them, until `remove_versions` frees them.
* Appending adds one folder per run (``run=<name>``) to the current version.
  Repeating a run, as a stream does after a failure, replaces that run's rows
  only.

With ``sql_names`` every table can be queried as ``<layer>.<table>`` in SQL.
Row counts come from the written files, where Parquet keeps them in each file's
footer, so reporting them does not rescan the data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RUN = "run"


@dataclass(frozen=True)
class Version:
    """One stored version of a table; `completed` is None while it is written, and after a write that stopped midway."""

    path: str
    completed: dt.datetime | None


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, sql_names: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sql_names = sql_names
        self._made: set[str] = set()  # versions written through this object, the only ones it removes

    def path(self, table: str) -> str:
        layer, _, name = table.partition(".")
        if not name:
            raise ValueError(f"table names are <layer>.<table>, got {table!r}")
        return f"{self.root}/{layer}/{name}"

    def _folder(self, path: str):
        """Hadoop's file system and path object of a folder, which may be on any storage that Spark can reach."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def versions(self, table: str) -> list[Version]:
        """Stored versions of a replaced table, oldest first."""
        files, home = self._folder(self.path(table))
        names = [s.getPath().getName() for s in files.listStatus(home)] if files.exists(home) else []
        found = []
        for name in sorted(n for n in names if n.startswith("version-")):
            _, mark = self._folder(f"{self.path(table)}/{name}/_SUCCESS")
            done = files.getFileStatus(mark).getModificationTime() if files.exists(mark) else None
            found.append(Version(f"{self.path(table)}/{name}", done and dt.datetime.fromtimestamp(done / 1000, dt.timezone.utc)))
        return found

    def current(self, table: str) -> str:
        """Folder that readers of the table see now."""
        complete = [v.path for v in self.versions(table) if v.completed]
        return complete[-1] if complete else self.path(table)

    def exists(self, table: str) -> bool:
        """Whether the table was ever written to."""
        files, home = self._folder(self.path(table))
        return files.exists(home)

    def replace(
        self, df: DataFrame, table: str, partition_by: list[str] | None = None, count_rows: bool = True
    ) -> int | None:
        """Replace the table's rows and schema; returns the rows written, or None without `count_rows`."""
        versions = self.versions(table)
        number = int(versions[-1].path.rsplit("/", 1)[1].split("-")[1]) + 1 if versions else 1
        path = f"{self.path(table)}/version-{number:09d}-{uuid.uuid4().hex}"
        self._made.add(path)
        # A task sorts its rows by folder before it writes them. Gathered by folder first, they come in parts of bounded size.
        rows = df.hint("rebalance", *partition_by) if partition_by else df
        rows.write.partitionBy(*partition_by or []).parquet(path)
        if partition_by:
            self._keep_columns(df, path)
        if self.sql_names:
            self._name_in_sql(table, path, df.schema)
        return self.spark.read.parquet(path).count() if count_rows else None

    def _keep_columns(self, df: DataFrame, path: str) -> None:
        """A split table without rows has no file that tells its columns; give it an empty one."""
        files, place = self._folder(path)
        if all(s.isFile() for s in files.listStatus(place)):
            df.limit(0).write.mode("append").parquet(path)

    def _name_in_sql(self, table: str, path: str, schema: StructType) -> None:
        layer, _, name = table.partition(".")
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema if f.name != RUN)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS SELECT {columns} FROM parquet.`{path}`")

    def append(self, df: DataFrame, table: str, run: str | None = None) -> int:
        """Add the rows of one run, creating the table when absent; a run of the same name is replaced. Returns its rows."""
        home = self.current(table)
        path = f"{home}/{RUN}={run or uuid.uuid4().hex}"
        self._made.add(path)
        df.write.mode("overwrite").parquet(path)
        if self.sql_names:
            self._name_in_sql(table, home, df.schema)
        return self.spark.read.parquet(path).count()

    def replace_appended(self, df: DataFrame, table: str) -> int:
        """Replace all rows of a table that runs are appended to; later runs are added to what is left."""
        return self.replace(df.withColumn(RUN, F.lit("kept")), table, partition_by=[RUN])

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.current(table)).drop(RUN)

    def remove_versions(self, table: str, replaced_before: dt.datetime) -> list[str]:
        """Delete the versions that a newer one replaced before the given time; returns their folders.

        The current version always stays, whatever its age. What a stopped write left behind counts as replaced by the
        next complete version. Only versions written through this object are removed, never folders it merely found.
        """
        versions = self.versions(table)
        # Runs appended before the table was first replaced lie beside its versions.
        replaced = {path: 0 for path in self._made if path.startswith(f"{self.path(table)}/{RUN}=")}
        replaced |= {v.path: place + 1 for place, v in enumerate(versions) if v.path in self._made}
        removed = []
        for path, later in replaced.items():
            follower = next((v.completed for v in versions[later:] if v.completed), None)
            if follower and follower < replaced_before:
                files, folder = self._folder(path)
                files.delete(folder, True)
                removed.append(path)
        self._made -= set(removed)
        return removed

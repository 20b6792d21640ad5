"""Parquet tables whose files count only once a commit names them.

Every write goes to a folder of its own.  A small commit file then lists the
folders that make up the table, with its schema.  Readers follow the newest
commit, so a write that stopped partway, the first one included, leaves the table
as it was, and a replaced table changes at once.  Folders that no commit names
any more stay on disk.  One process at a time may write a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


@dataclass
class Commit:
    """What a table consists of: rows per folder, by folder name, and the writer's note."""

    number: int
    schema: StructType
    rows: dict[str, int]
    note: object = None


@dataclass
class StoredTables:
    """Tables below one root folder.

    Partitioned writes first rebalance rows by the partition columns: small
    partitions get one file each, and adaptive execution splits a large one
    over as many tasks as its size needs.  Rows that are ``gathered`` already, so
    that each task holds few partitions, are written where they are.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _hadoop(self, path: str):
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(context._jsc.hadoopConfiguration())

    def last_commit(self, name: str) -> Commit | None:
        folder, files = self._hadoop(f"{self.path(name)}/_commits")
        if not files.exists(folder):
            return None
        numbers = [int(f.getPath().getName().removesuffix(".json")) for f in files.listStatus(folder)
                   if f.getPath().getName().endswith(".json")]
        if not numbers:
            return None
        stream = files.open(self._hadoop(f"{self.path(name)}/_commits/{max(numbers):010d}.json")[0])
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        content = json.loads(text)
        return Commit(max(numbers), StructType.fromJson(content["schema"]), content["rows"], content["note"])

    def commit(self, name: str, commit: Commit) -> None:
        """Make ``commit`` the table's content, in one step."""
        final, files = self._hadoop(f"{self.path(name)}/_commits/{commit.number:010d}.json")
        draft, _ = self._hadoop(f"{self.path(name)}/_commits/{uuid.uuid4().hex}.draft")
        content = {"schema": commit.schema.jsonValue(), "rows": commit.rows, "note": commit.note}
        stream = files.create(draft)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"table {name!r} was changed by another writer")

    def exists(self, name: str) -> bool:
        return self.last_commit(name) is not None

    def read(self, name: str, folders: Sequence[str] | None = None, folder_column: str | None = None) -> DataFrame:
        """The table, or only what the named ``folders`` hold; ``folder_column`` adds each row's folder."""
        commit = self.last_commit(name)
        if commit is None:
            raise FileNotFoundError(f"table {name!r} has not been written yet")
        folders = list(commit.rows) if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], commit.schema).limit(0)  # Spark leaves out joins with it
        # The schema keeps partition values as they were written: '02020' stays text.
        schema = StructType([*commit.schema.fields]).add("_folder", StringType())
        data = f"{self.path(name)}/data"
        table = self.spark.read.schema(schema).option("basePath", data).parquet(*[f"{data}/_folder={f}" for f in folders])
        return table.select(*commit.schema.names, *([F.col("_folder").alias(folder_column)] if folder_column else []))

    def placed(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> DataFrame:
        """The rows as they are written, those of a partition brought together."""
        return df.hint("rebalance", *partition_by) if partition_by else df

    def _write(self, df: DataFrame, name: str, partition_by: Sequence[str], kept: Commit | None, note: object,
               gathered: bool = False) -> None:
        last = self.last_commit(name)
        number = last.number + 1 if last else 1
        folder = f"{number:010d}-{uuid.uuid4().hex}"
        writer = (df if gathered else self.placed(df, name, partition_by)).write.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = f"{self.path(name)}/data/_folder={folder}"
        writer.parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path).count()  # reads Parquet footers only
        fields = [*kept.schema.fields] if kept else []
        fields += [f for f in df.schema.fields if f.name not in {known.name for known in fields}]
        self.commit(name, Commit(number, StructType(fields), {**(kept.rows if kept else {}), folder: written}, note))

    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), note: object = None,
                gathered: bool = False) -> None:
        """Replace a table whole, schema included.  ``df`` may read the table."""
        self._write(df, name, partition_by, None, note, gathered)

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), note: object = None,
               gathered: bool = False) -> None:
        self._write(df, name, partition_by, self.last_commit(name), note, gathered)

    def delete(self, name: str, matching: Callable[[DataFrame, str], DataFrame], partition_by: Sequence[str] = (),
               add: DataFrame | None = None, gathered: bool = False) -> None:
        """Take rows out of a table, and put the rows ``add`` in if any were found.

        ``matching`` joins rows with what shall go, by the join type it is given
        (``left_semi`` or ``left_anti``).  Only folders that hold such rows are
        written anew.  Rows stay ``gathered`` if ``matching`` joins them where they are.
        """
        last = self.last_commit(name)
        found = matching(self.read(name, folder_column="_holder"), "left_semi").select("_holder").distinct()
        folders = {r[0] for r in found.collect()}  # one for each write at most
        if not folders:
            return
        kept = matching(self.read(name, sorted(folders)), "left_anti").select(*last.schema.names)
        others = {folder: n for folder, n in last.rows.items() if folder not in folders}
        self._write(kept if add is None else kept.unionByName(add), name, partition_by,
                    Commit(last.number, last.schema, others), last.note, gathered)

    def rows(self, name: str) -> int:
        """The number of rows written to the table, known without reading it."""
        commit = self.last_commit(name)
        return sum(commit.rows.values()) if commit else 0

"""Tables that a stream keeps current while other jobs read them.

A batch never changes files that readers may be using.  It writes new folders and then
publishes a version: one small file that lists the folders which now make up the table.
The file appears at once or not at all, so a reader sees the table before the batch or
after it, never in between.

A batch builds on the newest version of an earlier batch.  If it is repeated after a
stop, it starts from the same version again and its outcome replaces the first one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrace import session

# Folders that none of so many last versions lists are deleted.
KEPT_VERSIONS = 10

# Names of a table's parts, each with the folders that hold its rows.
Parts = dict[str, list[str]]


class Published:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._made: list[str] = []  # by this run, so that it may delete them
        self._recent: list[set[str]] = []

    def parts(self, before_batch: int | None = None) -> Parts:
        """The newest version, or the newest of a batch before ``before_batch``."""
        versions = f"{self.path}/versions"
        if not session.exists(self.spark, versions):
            return {}
        batch = F.get_json_object("value", "$.batch").cast("long")
        listed = self.spark.read.option("recursiveFileLookup", "true").schema("value string").text(versions)
        if before_batch is not None:
            listed = listed.where(batch < before_batch)
        newest = listed.orderBy(batch.desc()).first()
        return json.loads(newest["value"])["parts"] if newest else {}

    def write(self, rows: DataFrame) -> str:
        """Writes ``rows`` to a new folder, which no reader sees before it is published."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        self._made.append(folder)
        rows.write.parquet(folder)
        return folder

    def write_parts(self, rows: DataFrame, by: str) -> dict[str, str]:
        """Writes ``rows`` to one new folder for each value of ``by`` (a whole number)."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.where(F.col(by).isNotNull()).write.partitionBy(by).parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder).select(by).distinct().collect()
        folders = {str(r[by]): f"{folder}/{by}={r[by]}" for r in written}
        self._made.extend(folders.values())
        return folders

    def publish(self, batch: int, parts: Parts) -> None:
        version = f"{self.path}/versions/{uuid.uuid4().hex}"
        line = json.dumps({"batch": batch, "parts": parts})
        self.spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(version)
        self._made.append(version)
        self._recent = [*self._recent, {version, *(f for folders in parts.values() for f in folders)}][-KEPT_VERSIONS:]
        used = set().union(*self._recent)
        if len(self._recent) == KEPT_VERSIONS:
            for folder in [f for f in self._made if f not in used]:
                self._made.remove(folder)
                session.delete_folder(self.spark, folder)

    def read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

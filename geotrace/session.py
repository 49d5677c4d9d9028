"""Where jobs keep intermediate tables and streaming state.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local session may fall back to a fresh temporary folder, because there
the machine's own disk is the shared storage.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="geotrace-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


# Folders this process created under the shared work folder, so that it can
# remove them (and only them) when their readers are done.
_CREATED: list[str] = []


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _CREATED.append(path)
    return path


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    fs, place = _file_system(spark, path)
    return fs.exists(place)


def delete_folder(spark: SparkSession, path: str) -> bool:
    """Deletes a folder, which the caller must have made itself in this run."""
    fs, place = _file_system(spark, path)
    return fs.exists(place) and fs.delete(place, True)


def remove_work_tables(spark: SparkSession, among: list[str] | None = None, unless_read_by=None) -> int:
    """Deletes work folders this process created (intermediate tables and stream
    outputs) and returns how many it removed.

    ``among`` limits this to some of them; folders that the DataFrame
    ``unless_read_by`` reads stay.  Call it only once no other DataFrame that reads
    them is still needed.
    """
    read = {part for f in unless_read_by.inputFiles() for part in f.split("/")} if unless_read_by is not None else set()
    removed = 0
    for created in [c for c in _CREATED if (among is None or c in among) and c.rsplit("/", 1)[-1] not in read]:
        _CREATED.remove(created)
        removed += delete_folder(spark, created)
    return removed


def work_tables() -> list[str]:
    """The work folders this process created and has not removed."""
    return list(_CREATED)


def tidy(operator):
    """Decorates a function that returns a DataFrame: intermediate tables it wrote
    and its result does not read are deleted when it returns."""

    @functools.wraps(operator)
    def run(*args, **kwargs):
        before = set(_CREATED)
        result = operator(*args, **kwargs)
        remove_work_tables(result.sparkSession, [c for c in _CREATED if c not in before], result)
        return result

    return run


def file_source_path(path: str) -> str:
    """A path a streaming file source accepts for ``path``.

    Streaming sources watch folders; a single local file is addressed by a
    glob that matches only that file.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        head, tail = os.path.split(path)
        return f"{head}/{{{tail}}}"
    return path


def materialize(df, name: str = "stage"):
    """Writes ``df`` as a Parquet table in a fresh folder under the shared
    checkpoint folder and returns a DataFrame that reads it back, cutting the
    lineage.

    Used where a large intermediate result feeds several later steps: the plan
    above it is computed once (a reliable ``checkpoint()`` would compute it a
    second time to save it), and a lost executor costs a re-read of the table
    instead of a recomputation from the raw input.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)

"""Homes kept current over a stream of movement rows.

Spark's state store remembers the distinct night visits of every user, so a visit counts
once however often and however late it arrives.  Each batch works out the homes of the
users with new night rows and publishes them; folders of earlier batches are merged once
there are many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotrace import schemas
from geotrace.operators import home as hm
from geotrace.plans.tables import MOVEMENT, table_path
from geotrace.session import file_source_path, new_run_dir
from geotrace.streaming.published import Published

_HOMES = "homes"
_SCHEMA = "uid string, home string, prob double, batch long"
MERGE_AFTER = 20


def _newest(homes: DataFrame) -> DataFrame:
    """Each user's home as of the last batch that worked it out."""
    last = F.max_by(F.struct("home", "prob", "batch"), "batch").alias("last")
    return homes.groupBy("uid").agg(last).select("uid", "last.*")


def _update(table: Published, merge_after: int):
    def update(visits: DataFrame, batch_id: int) -> None:
        visits = visits.select("uid", F.explode("visits").alias("visit")).select("uid", "visit.*")
        homes = hm.homes_of_visits(visits).withColumn("batch", F.lit(batch_id).cast("long"))
        folders = [*table.parts(before_batch=batch_id).get(_HOMES, []), table.write(homes)]
        if len(folders) >= merge_after:
            folders = [table.write(_newest(table.read(folders, _SCHEMA)))]
        table.publish(batch_id, {_HOMES: folders})

    return update


def start_detect_home(
    spark: SparkSession,
    source: str,
    state_dir: str,
    tz_offset: int = 8,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    merge_after: int = MERGE_AFTER,
) -> StreamingQuery:
    """Starts the stream; :func:`read_homes` returns its current result at any time.

    Rows may arrive in any order.  The progress and the visits seen so far are kept in
    ``state_dir``, so that a stopped stream goes on where it was.
    """
    reader = spark.readStream.schema(schemas.MOVEMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    nights = hm.night_rows(reader.parquet(file_source_path(source)), tz_offset)
    visits = nights.groupBy("uid").agg(F.collect_set(F.struct("location", "hour", "hod")).alias("visits"))
    writer = (
        visits.writeStream.outputMode("update")
        .foreachBatch(_update(Published(spark, state_dir), merge_after))
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_homes(spark: SparkSession, state_dir: str) -> DataFrame:
    """``uid, home, prob``: one row per user with a night visit so far."""
    table = Published(spark, state_dir)
    return _newest(table.read(table.parts().get(_HOMES, []), _SCHEMA)).select("uid", "home", "prob")


def stream_detect_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the stream over the movement table until all rows have arrived and returns
    the homes it found."""
    state = new_run_dir(spark, "stream-detect-home")
    start_detect_home(spark, table_path(data_dir, MOVEMENT), state).awaitTermination()
    return read_homes(spark, state)

"""Hourly flow counts kept up to date over a stream of movement rows.

Pairing consecutive rows needs every row of a (user, bucket) group in order,
and rows may arrive late, after later buckets.  Each micro-batch therefore

1. adds its rows to a store cut into groups of buckets (``part``, 24 buckets
   by default);
2. counts the flows of the parts it touched anew from all their rows; and
3. publishes the new counts in place of the old ones of these parts.

Once a part has many small folders of rows they are merged into one.  Readers
see each batch as a whole (see :mod:`geotrace.streaming.published`), and a batch
that is repeated after a stop neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotrace import schemas
from geotrace.functions import timecols as tc
from geotrace.operators import flows as fl
from geotrace.plans.tables import MOVEMENT, table_path
from geotrace.session import file_source_path, new_run_dir
from geotrace.streaming.published import Published

# Parts of the published table: rows and counts of each group of buckets.
_ROWS = "rows "
_EDGES = "edges "
_ROW_SCHEMA = "uid string, time double, location string"
_EDGE_SCHEMA = "bucket bigint, origin string, destination string, n_users bigint, n_trips bigint"
MERGE_AFTER = 20


def _part(bucket, buckets_per_part: int):
    return F.floor(bucket / F.lit(buckets_per_part)).cast("bigint")


def _update(table: Published, interval: float, buckets_per_part: int, merge_after: int):
    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("uid", "time", "location").withColumn("part", _part(tc.index_of("time", interval), buckets_per_part))
        parts = table.parts(before_batch=batch_id)
        added = table.write_parts(rows, "part")
        stored = {f"{_ROWS}{part}": [*parts.get(f"{_ROWS}{part}", []), folder] for part, folder in added.items()}
        many = [f for folders in stored.values() if len(folders) >= merge_after for f in folders]
        if many:
            merged = table.read(many, _ROW_SCHEMA).withColumn("part", _part(tc.index_of("time", interval), buckets_per_part))
            stored |= {f"{_ROWS}{part}": [folder] for part, folder in table.write_parts(merged, "part").items()}
        affected = table.read([f for folders in stored.values() for f in folders], _ROW_SCHEMA)
        edges = fl.flow_counts(affected, interval).withColumn("part", _part(F.col("bucket"), buckets_per_part))
        counted = table.write_parts(edges, "part")
        new_edges = {f"{_EDGES}{part}": [counted[part]] if part in counted else [] for part in added}
        table.publish(batch_id, {**parts, **stored, **new_edges})

    return update


def start_flow_counts(
    spark: SparkSession,
    source: str,
    state_dir: str,
    interval: float = 3600,
    available_now: bool = True,
    buckets_per_part: int = 24,
    max_files_per_trigger: int | None = None,
    merge_after: int = MERGE_AFTER,
) -> StreamingQuery:
    """Starts the stream; :func:`read_flow_counts` returns its current result at any time."""
    reader = spark.readStream.schema(schemas.MOVEMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(file_source_path(source))
    writer = (
        stream.writeStream.foreachBatch(_update(Published(spark, state_dir), interval, buckets_per_part, merge_after))
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_flow_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current result: ``bucket, origin, destination, n_users, n_trips``."""
    table = Published(spark, state_dir)
    return table.read([f for part, folders in table.parts().items() if part.startswith(_EDGES) for f in folders], _EDGE_SCHEMA)


def stream_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the stream over the movement table until all rows have arrived and
    returns the hourly flow counts it maintained."""
    state = new_run_dir(spark, "stream-flow-counts")
    start_flow_counts(spark, table_path(data_dir, MOVEMENT), state).awaitTermination()
    return read_flow_counts(spark, state)

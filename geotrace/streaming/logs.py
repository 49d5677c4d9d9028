"""Streaming jobs over raw web-log lines.

Lines arrive as files in a folder.  Each job runs two streaming queries over
the same source, one for the rows that read and one for the lines set aside,
each with its own checkpoint and an exactly-once file sink.  Stopping and
restarting a job resumes both from their last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotrace import schemas
from geotrace.plans import cleansing as cl
from geotrace.plans.tables import LOG_LINES, table_path
from geotrace.session import file_source_path, new_run_dir
from geotrace.sources import readers as rd


def _line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_source_path(source)).select("value")


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, available_now: bool, partition_by: list[str] | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def start_split_by_day(
    spark: SparkSession, source: str, out_dir: str, tz_offset_hours: float = 8.0, available_now: bool = True
) -> list[StreamingQuery]:
    """Appends each line with a readable time under ``out_dir/days/day=SET<MMdd>/``
    and each other line under ``out_dir/rejected/``."""
    parsed = cl.lines_by_day(_line_stream(spark, source), tz_offset_hours)
    return [
        _start(parsed.rows, "text", f"{out_dir}/days", f"{out_dir}/_checkpoints/days", available_now, ["day"]),
        _start(parsed.rejected, "text", f"{out_dir}/rejected", f"{out_dir}/_checkpoints/rejected", available_now),
    ]


def start_parse_lines(spark: SparkSession, source: str, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Appends typed rows to the Parquet table ``out_dir/rows`` and malformed lines,
    with their text, to ``out_dir/rejected``."""
    parsed = rd.parse_web_log_lines(_line_stream(spark, source))
    return [
        _start(parsed.rows, "parquet", f"{out_dir}/rows", f"{out_dir}/_checkpoints/rows", available_now),
        _start(parsed.rejected, "text", f"{out_dir}/rejected", f"{out_dir}/_checkpoints/rejected", available_now),
    ]


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def stream_split_logs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the day-splitting stream over the raw lines until all have arrived
    and returns what it wrote: ``day, value``."""
    out = new_run_dir(spark, "split-logs-by-day")
    _await(start_split_by_day(spark, table_path(data_dir, LOG_LINES), out))
    return spark.read.text(f"{out}/days").select(F.col("day").cast("string"), "value")


def stream_parse_web_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the parsing stream over the raw lines until all have arrived and
    returns the typed table it wrote."""
    out = new_run_dir(spark, "parse-web-log-lines")
    _await(start_parse_lines(spark, table_path(data_dir, LOG_LINES), out))
    return spark.read.schema(schemas.WEB_LOG_SCHEMA).parquet(f"{out}/rows")

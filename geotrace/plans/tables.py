"""Where a data folder keeps each input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEB_LOGS = "web_logs"
LOG_LINES = "log_lines"
CALL_RECORDS = "call_records"
MOVEMENT = "movement"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (a Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))

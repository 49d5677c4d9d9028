"""Intermediate tables of operators that shuffle much of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrace import session


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished jobs now.  It does so once the
    JVM that planned them has collected their plans, which may otherwise take half
    an hour, while the files fill the disks of the executors."""
    spark.sparkContext._jvm.System.gc()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """:func:`geotrace.session.materialize`, after which the table's shuffle files go."""
    table = session.materialize(df, name)
    release_shuffles(df.sparkSession)
    return table

"""Writers for the text layouts the jobs produce.

Every writer replaces what is at its path (save mode ``overwrite``), so a
rerun never mixes old and new output.  Times are written with
``format_string`` so large epoch values never turn into exponent notation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrace.operators.profile import profile_lines_text


def movement_lines(movement: DataFrame, location: str = "location", uid: str = "uid") -> DataFrame:
    """``value``: ``uid,time,location`` with the time to three decimals."""
    return movement.select(
        F.concat_ws(
            ",",
            F.col(uid).cast("string"),
            F.format_string("%.3f", F.col("time")),
            F.col(location).cast("string"),
        ).alias("value")
    )


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """One text line per row of ``column``, unchanged."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_by_day(df: DataFrame, path: str, day: str = "day", column: str = "value") -> None:
    """One folder ``day=<label>`` per day label holding that day's lines unchanged.

    Rows are rebalanced on the label first so each day is written by a few
    tasks instead of every task writing a small file per day.
    """
    (
        df.select(F.col(day).alias("day"), F.col(column).alias("value"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .partitionBy("day")
        .text(path)
    )


def write_movement(movement: DataFrame, path: str) -> None:
    """``uid,time,location`` lines, in the DataFrame's order."""
    write_lines(movement_lines(movement), path)


def write_movement_json(movement: DataFrame, path: str) -> None:
    """One JSON object per line, which reads back unchanged: times keep all their digits
    and locations may hold commas."""
    movement.select("uid", "time", "location").write.mode("overwrite").json(path)


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    """``code,location`` lines.  Written as text: the location may itself hold commas."""
    dictionary.select(F.concat_ws(",", F.col("code").cast("string"), F.col("location")).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def write_flows(flows: DataFrame, path: str) -> None:
    """``bucket,origin,destination,n_users,n_trips`` lines, in the DataFrame's order.
    A location that holds a comma or a quote is quoted, with inner quotes doubled."""
    flows.select("bucket", "origin", "destination", "n_users", "n_trips").write.mode("overwrite").csv(
        path, header=False, escape='"'
    )


def write_gyration(gyration: DataFrame, path: str) -> None:
    """``uid<TAB>metres`` lines."""
    gyration.select(
        F.concat_ws("\t", F.col("uid"), F.coalesce(F.col("radius_m").cast("string"), F.lit(""))).alias("value")
    ).write.mode("overwrite").text(path)


def write_profile(profile: DataFrame, path: str) -> None:
    """The five labelled lines of a one-row profile, in one file:
    ``(Records:,n)``, ``(LON:,min,max)``, ``(LAT:,min,max)``,
    ``(TotalUsers:,n)``, ``(TotalBS:,n)``."""
    write_lines(profile_lines_text(profile).coalesce(1), path)

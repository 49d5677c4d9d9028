"""The order in which a user's rows are read.

Rows are ordered by time, then by an explicit sequence number when the table
carries one (``seq``, which places rows that share a time), then by location
text.  The last key makes every ordering total, so results never depend on
the order in which rows arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_columns(df: DataFrame, time: str = "time", location: str = "location") -> list[Column]:
    cols = [F.col(time)]
    if "seq" in df.columns:
        cols.append(F.col("seq").asc_nulls_first())
    cols.append(F.col(location))
    return cols

"""Dense, repeatable integer codes for user ids and locations.

A key's code is its zero-based rank among the distinct keys when they are
ordered by ``(sha2(salt || key), key)``.  The rank is computed without sending
all keys to one task: keys are numbered within each group of the same leading
hex digits of their digest, and each group is offset by the sizes of the
groups before it.  The table of group sizes has at most ``16 ** prefix_digits``
rows, a fixed bound, so it is broadcast.  Codes depend only on the salt and
the set of keys, never on row order or partitioning.

This is pseudonymisation, not anonymisation: trajectories can still identify
people.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_codes(keys: DataFrame, key: str, salt: str, prefix_digits: int = 3, code: str = "code") -> DataFrame:
    """``key, code`` for the distinct non-null values of ``key``; codes run 0 to n-1."""
    if not 1 <= prefix_digits <= 4:
        raise ValueError("prefix_digits must be between 1 and 4")
    distinct = keys.select(F.col(key)).filter(F.col(key).isNotNull()).distinct()
    hashed = distinct.withColumn("_h", F.sha2(F.concat(F.lit(salt), F.col(key).cast("string")), 256)).withColumn(
        "_p", F.substring("_h", 1, prefix_digits)
    )
    ranked = hashed.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_p").orderBy("_h", key)) - 1
    )
    sizes = hashed.groupBy("_p").agg(F.count(F.lit(1)).alias("_size"))
    # At most 16**prefix_digits rows: a whole-table window over it is bounded.
    offsets = sizes.select(
        "_p",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return ranked.join(F.broadcast(offsets), "_p", "inner").select(
        F.col(key), (F.col("_off") + F.col("_r")).cast("bigint").alias(code)
    )


def pseudonymize_users(movement: DataFrame, salt: str, prefix_digits: int = 3) -> DataFrame:
    """Movement with ``uid`` replaced by ``uid_code``; the mapping is not kept."""
    codes = dense_codes(movement, "uid", salt, prefix_digits, "uid_code")
    rest = [c for c in movement.columns if c != "uid"]
    return movement.join(codes, "uid", "inner").select("uid_code", *rest)


class CodedLocations(NamedTuple):
    movement: DataFrame
    dictionary: DataFrame


def pseudonymize_locations(movement: DataFrame, salt: str, prefix_digits: int = 3) -> CodedLocations:
    """Movement with ``location`` replaced by ``location_code``, and the
    ``code, location`` dictionary of the locations that occur."""
    codes = dense_codes(movement, "location", salt, prefix_digits, "location_code")
    cols = [F.col("location_code") if c == "location" else F.col(c) for c in movement.columns]
    coded = movement.join(codes, "location", "inner").select(*cols)
    dictionary = codes.select(F.col("location_code").alias("code"), "location")
    return CodedLocations(coded, dictionary)

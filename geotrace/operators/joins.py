"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32
# Parts of one user's rows where a user table is looked up.
USER_PARTS = 8


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: list[str], how: str = "inner", salts: int = SALTS, shuffled: bool = False
) -> DataFrame:
    """Joins ``rows`` with ``lookup`` (at most one row per key), splitting every key.

    Each key is cut into ``salts`` parts by a hash of the ``spread_by`` columns
    of ``rows``, and the lookup row is repeated once per part, so the rows of a
    hot key are spread over up to ``salts`` tasks whatever plan is chosen.  The
    part is derived from values, not at random: a recomputed task sends each row
    to the same place.  Null keys match null keys.  Columns that both sides have
    besides the keys are not allowed.

    ``shuffled`` is for lookups that grow with the rows.  Spark takes the repeated
    lookup for as small as the one given, so it would gather up to ``salts`` times
    what it means to in the driver and send that to every task; this keeps it from it.
    """
    salted = rows.withColumn("_part", F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts)).cast("int"))
    repeated = lookup.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        *[c for c in lookup.columns if c not in keys],
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_part_no"),
    )
    if shuffled:
        repeated = repeated.hint("merge")
    on = F.col("_part") == F.col("_part_no")
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    joined = salted.join(repeated, on, how)
    return joined.drop("_part", "_part_no", *[f"_key_{k}" for k in keys])

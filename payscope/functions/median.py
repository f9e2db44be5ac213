"""Exact medians that never gather a group in one task.

A Greenwald-Khanna sketch (``percentile_approx``) per group gives two values whose ranks
lie within n / ACCURACY of chosen ranks just below and just above the middle, so the
median lies between them. One distributed pass then counts each group's values below
that bracket, and each distinct value inside it (a map-side combined count); only those
few are ranked to pick the one or two middle values. The result is the textbook median:
the middle value, or the mean of the two middle values for an even count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, Window

ACCURACY = 10_000


def _covers(rank):
    """The counted value whose rank range (_upto - _c, _upto] holds ``rank``."""
    return (F.col("_upto") - F.col("_c") < rank) & (rank <= F.col("_upto"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median",
                 accuracy: int = ACCURACY) -> DataFrame:
    """One row per group of ``keys`` (none of them NULL) with a non-NULL ``value``: ``keys..., out``."""
    keys = list(keys)
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    margin = 3.0 / accuracy
    around = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    bracket = (values.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", around, accuracy).alias("_q"))
               .select(*keys, "_n", F.col("_q")[0].alias("_low"), F.col("_q")[1].alias("_high")))
    # Values below the bracket are counted together, as NULL, which sorts first.
    counted = (values.join(bracket, keys).where(F.col("_v") <= F.col("_high"))
               .groupBy(*keys, "_n", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    by_value = (Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    return (counted.withColumn("_upto", F.sum("_c").over(by_value))
            .where(_covers(low) | _covers(high))
            .groupBy(*keys)
            .agg(((F.max(F.when(_covers(low), F.col("_v"))) + F.max(F.when(_covers(high), F.col("_v")))) / 2).alias(out)))

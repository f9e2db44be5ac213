"""Per-key sequence operations that stay parallel when one key is huge.

A window over all rows of a key sends that key to one task. When the ordering starts
with a timestamp, rows can instead be processed per (key, UTC day) -- a hot key then
spreads over as many tasks as it has days -- and the days are stitched together on a
small table with one row per (key, day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, Window

DAY_MICROS = 86_400_000_000


def day_bucket(ts: str) -> Column:
    """UTC day number of a timestamp; ordering by the timestamp orders the days."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(DAY_MICROS))


def number_in_order(df: DataFrame, key: str, order: Sequence[str], out: str = "number",
                    first_as: str | None = None) -> DataFrame:
    """``out``: 1, 2, ... per ``key`` in ``order`` (its first column a timestamp), the
    same numbers ``row_number()`` over the whole key would give. With ``first_as``,
    also the key's earliest ``order[0]`` value.

    The per-day counts come from the numbered rows themselves (already partitioned by
    key and day), so the input is read once; only the small per-(key, day) table is
    shuffled by key.
    """
    in_day = Window.partitionBy(key, "_day").orderBy(*order)
    local = df.withColumn("_day", day_bucket(order[0])).withColumn("_k", F.row_number().over(in_day))
    per_day = local.groupBy(key, "_day").agg(F.max("_k").alias("_n"), F.min(order[0]).alias("_t0"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.min("_t0").over(Window.partitionBy(key)).alias(first_as)] if first_as else []
    offsets = per_day.select(key, "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), *extra)
    return (local.join(offsets, [key, "_day"])
            .withColumn(out, (F.col("_before") + F.col("_k")).cast("int"))
            .drop("_day", "_k", "_before"))


def next_in_order(df: DataFrame, key: str, order: Sequence[str], value: str, out: str = "next") -> DataFrame:
    """``out``: a struct holding ``value`` of the next row of the same ``key`` in
    ``order`` (first column a timestamp), NULL for a key's last row. The struct keeps
    a NULL value distinguishable from "no next row"."""
    bucketed = df.withColumn("_day", day_bucket(order[0]))
    in_day = Window.partitionBy(key, "_day").orderBy(*order)
    local = bucketed.withColumn(out, F.lead(F.struct(F.col(value).alias("v"))).over(in_day))
    firsts = (bucketed.groupBy(key, "_day")
              .agg(F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("_value"))).alias("_first")))
    following = Window.partitionBy(key).orderBy("_day")
    stitch = firsts.select(key, "_day", F.lead(F.struct(F.col("_first._value").alias("v"))).over(following)
                           .alias("_next_day"))
    return (local.join(stitch, [key, "_day"])
            .withColumn(out, F.coalesce(F.col(out), F.col("_next_day")))
            .drop("_day", "_next_day"))


def latest_before(rows: DataFrame, marks: DataFrame, keys: Sequence[str], value: str, out: str = "latest") -> DataFrame:
    """``rows`` with ``out``: a struct holding ``value`` of the latest of ``marks`` with the same ``keys`` whose
    ``event_time`` is at or before the row's own, NULL if there is none. Of marks at one time the smallest value
    counts, NULL last. A NULL key matches nothing.

    Rows and marks stand in one time order, in which the last mark is carried forward within
    each (key, UTC day); days are stitched together on a small table.
    """
    keys = list(keys)
    known = marks.dropna(subset=keys).select(*keys, "event_time", F.struct(F.col(value).alias(value)).alias("_mark"))
    times = (rows.select(*keys, "event_time", F.struct("*").alias("_row")).unionByName(known, allowMissingColumns=True)
             .withColumn("_day", day_bucket("event_time")))
    # Marks stand before rows of the same time, and the one that counts stands last among them.
    order = ["event_time", F.col("_row").isNotNull(), F.col(f"_mark.{value}").desc_nulls_first()]
    so_far = Window.partitionBy(*keys, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = times.withColumn("_carried", F.last("_mark", ignorenulls=True).over(so_far))
    newest = F.struct((-F.unix_micros("event_time")).alias("_order"), F.col(f"_mark.{value}").isNull().alias("_missing"), "_mark")
    days = carried.groupBy(*keys, "_day").agg(F.min(F.when(F.col("_mark").isNotNull(), newest)).alias("_newest"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*keys, "_day", F.last("_newest._mark", ignorenulls=True).over(earlier).alias("_before"))
    return (carried.where(F.col("_row").isNotNull()).join(before, [*keys, "_day"], "left")
            .select("_row.*", F.coalesce("_carried", "_before").alias(out)))

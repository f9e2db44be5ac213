"""Approximate answers for very large inputs: quantiles from Spark's
Greenwald-Khanna sketches and heavy hitters from mergeable Misra-Gries summaries."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F, Window

from payscope.operators.reports import eligible, payment_hours
from payscope.params import ReportParams

# Rank error of percentile_approx is at most n / ACCURACY.
ACCURACY = 10_000


def approx_price_quantiles(purchases: DataFrame, quantiles=(0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate price percentiles per offer id over all purchase rows with a price."""
    v = F.col("usd_value")
    q = F.percentile_approx(v, list(quantiles), ACCURACY)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (purchases.where(v.isNotNull() & ~F.isnan(v))
            .groupBy("offer_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("offer_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def approx_payment_hours_median(bucketed: DataFrame, params: ReportParams) -> DataFrame:
    """Approximate median hours to first payment per arm and offer bucket."""
    rows = eligible(bucketed, params).withColumn("_h", payment_hours())
    return (rows.groupBy("ab_group", "offer")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("_h", 0.5, ACCURACY).alias("median_hours_approx")))


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: keep the ``capacity`` largest counters after subtracting
    the next largest from all of them."""
    if len(counts) <= capacity:
        return counts
    ordered = counts.sort_values(ascending=False, kind="mergesort")
    cut = ordered.iloc[capacity]
    kept = ordered.iloc[:capacity] - cut
    return kept[kept > 0]


def _summaries(capacity: int):
    """Folds rows, or earlier summaries, into one summary. A row without an item carries the number of rows behind it."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            if "count" in batch.columns:
                rows += int(batch.loc[batch["item"].isna(), "count"].sum())
                counts = batch.groupby("item")["count"].sum()
            else:
                rows += len(batch)
                counts = batch["item"].value_counts()
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), capacity)
        yield pd.DataFrame({"item": [None, *summary.index], "count": [rows, *summary.to_numpy(dtype="int64")]})
    return summarise


def heavy_hitters(items: DataFrame, column: str, epsilon: float = 0.001) -> DataFrame:
    """``item, count`` summaries in which any value's count is undercounted by at most
    ``epsilon`` times the number of rows. The row without an item has the number of all rows, which have one.

    Each task folds its rows, batch by batch, into ``1 / epsilon`` counters; the task
    summaries are then merged the same way. Memory is bounded by the counters and a
    batch, whatever the number of distinct values.
    """
    capacity = int(1.0 / epsilon)
    schema = "item string, count long"
    summaries = items.select(F.col(column).cast("string").alias("item")).mapInPandas(_summaries(capacity), schema)
    # Merge as a two-level tree: about sqrt(P) tasks each fold sqrt(P) task summaries,
    # then one task folds those, so no task reads more than ~sqrt(P) x capacity rows.
    parts = summaries.rdd.getNumPartitions()
    middle = max(1, int(math.isqrt(parts)))
    if middle > 1:
        summaries = summaries.repartition(middle).mapInPandas(_summaries(capacity), schema)
    return summaries.repartition(1).mapInPandas(_summaries(capacity), schema)


def approx_heavy_offers(offer_events: DataFrame, share: float = 0.01, epsilon: float = 0.001,
                        show_event: str = "ActivateOffer") -> DataFrame:
    """Offers holding at least ``share`` of all shows (every such offer is returned;
    none below ``share - epsilon``), with counts at most ``epsilon`` of the shows low."""
    shows = offer_events.where((F.col("event_name") == show_event) & F.col("offer_id").isNotNull())
    # The summary has at most 1 / epsilon rows, so one window over it is small.
    summary = heavy_hitters(shows, "offer_id", epsilon).withColumn("_total", F.max(F.when(F.col("item").isNull(), F.col("count"))).over(Window.partitionBy()))
    return (summary.where(F.col("item").isNotNull() & (F.col("count") >= (F.lit(share) - F.lit(epsilon)) * F.col("_total")))
            .select(F.col("item").alias("offer_id"), F.col("count").alias("shows_approx")))

"""Control-versus-test comparisons per offer bucket, and offer prices.

All four comparisons read the same *eligible* rows: first purchases before day
``n_days`` of users observed for more than ``n_days`` days. They are derived from one
small per-(arm, offer) statistics table, so the facts are scanned once for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, Window

from payscope.functions.expressions import (
    MONEY, arm_difference, elapsed_seconds, money, round_half_even, to_hours,
)
from payscope.functions.median import exact_median
from payscope.operators.offers import filter_mature, first_purchases
from payscope.params import ReportParams

SHARE_COLUMNS = ["offer", "control_abs", "test_abs", "control", "test", "difference"]
TIME_COLUMNS = ["offer", "control", "test", "difference"]
PRICE_COLUMNS = ["offer", "average", "median"]


def eligible(bucketed: DataFrame, params: ReportParams, arms: Sequence[str] | None = None) -> DataFrame:
    """First purchases before ``n_days`` of mature users, in the given arms
    (every non-NULL arm when ``arms`` is None)."""
    rows = filter_mature(first_purchases(bucketed, params.n_days), params.n_days)
    if arms is None:
        return rows.where(F.col("ab_group").isNotNull())
    return rows.where(F.col("ab_group").isin(list(arms)))


def payment_hours() -> F.Column:
    return to_hours(elapsed_seconds("registration_time", "event_time"))


def show_hours() -> F.Column:
    return to_hours(elapsed_seconds("registration_time", "show_time"))


def revenue_by_arm(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact decimal revenue per (keys, arm, offer bucket); 0 when all amounts are NULL."""
    return (rows.groupBy(*keys, "ab_group", "offer")
            .agg(F.coalesce(F.sum(money("usd_value")), F.lit(0).cast(MONEY)).alias("revenue")))


def payers_by_arm(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows (first-time payers) per (keys, arm, offer bucket)."""
    return rows.groupBy(*keys, "ab_group", "offer").agg(F.count(F.lit(1)).alias("payers"))


def median_by_arm(rows: DataFrame, column: str, keys: Sequence[str] = (), out: str = "median") -> DataFrame:
    """Exact median of ``column`` per (keys, arm, offer bucket), NULLs skipped."""
    return exact_median(rows, [*keys, "ab_group", "offer"], column, out)


def revenue_and_payers(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, ab_group, offer): payers (rows) and exact decimal revenue, 0 when all
    amounts are NULL."""
    return (rows.groupBy(*keys, "ab_group", "offer")
            .agg(F.count(F.lit(1)).alias("payers"),
                 F.coalesce(F.sum(money("usd_value")), F.lit(0).cast(MONEY)).alias("revenue")))


def arm_offer_stats(rows: DataFrame) -> DataFrame:
    """Per (ab_group, offer): payers, revenue (exact decimal, 0 when all amounts are
    NULL) and the exact medians of payment and first-show hours."""
    sums = revenue_and_payers(rows)
    hours = rows.select(
        "ab_group", "offer",
        F.inline(F.array(
            F.struct(F.lit("payment").alias("metric"), payment_hours().alias("hours")),
            F.struct(F.lit("show").alias("metric"), show_hours().alias("hours")))))
    medians = (exact_median(hours, ["ab_group", "offer", "metric"], "hours")
               .groupBy("ab_group", "offer")
               .agg(F.max(F.when(F.col("metric") == "payment", F.col("median"))).alias("median_payment_hours"),
                    F.max(F.when(F.col("metric") == "show", F.col("median"))).alias("median_show_hours")))
    return sums.join(medians, ["ab_group", "offer"], "left")


def arm_offer_metrics(bucketed: DataFrame, params: ReportParams) -> DataFrame:
    """The comparison metrics in long form for every non-NULL arm, unrounded."""
    stats = arm_offer_stats(eligible(bucketed, params))
    return stats.select("ab_group", "offer", F.col("revenue").cast("double").alias("revenue"),
                        "payers", "median_payment_hours", "median_show_hours")


def pivot_arms(stats: DataFrame, measure: str, params: ReportParams, keys: Sequence[str] = ()) -> DataFrame:
    """Long to wide: one measure as ``_c`` (control) and ``_t`` (test) columns, NULL
    when the arm has no row. The arms are given, so no job discovers them."""
    arm = F.col("ab_group")
    return (stats.where(arm.isin(params.control, params.test))
            .groupBy(*keys, "offer")
            .agg(F.max(F.when(arm == params.control, F.col(measure))).alias("_c"),
                 F.max(F.when(arm == params.test, F.col(measure))).alias("_t")))


def share_of_arm(df: DataFrame, column: str, keys: Sequence[str] = (), out: str = "share") -> DataFrame:
    """Each value as a percentage of its arm's total (within ``keys``), unrounded.
    ``df`` is already aggregated to one row per arm and offer bucket."""
    total = F.sum(column).over(Window.partitionBy(*keys, "ab_group"))
    return df.withColumn(out, F.try_divide(F.col(column).cast("double"), total.cast("double")) * F.lit(100.0))


def merge_absolute_and_share(absolute: DataFrame, shares: DataFrame) -> DataFrame:
    """Put absolute values (suffixed ``_abs``) beside percentages, by offer."""
    renamed = absolute.select("offer", *[F.col(c).alias(f"{c}_abs") for c in absolute.columns if c != "offer"])
    return renamed.join(shares, "offer", "inner")


def align_offers(report: DataFrame, revenue: DataFrame) -> DataFrame:
    """Keep the offers of the revenue report, in offer order."""
    return report.join(revenue.select("offer"), "offer", "left_semi").orderBy("offer")


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename columns: ``{source: target}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def _percent(part, total) -> F.Column:
    """``part / total * 100`` rounded half to even to 2 places; NULL on a zero total."""
    return round_half_even(F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0), 2)


def share_report(stats: DataFrame, measure: str, params: ReportParams, abs_type: str,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Shares of each arm's total per offer bucket, one report per value of ``keys``.

    Each report has one row per offer bucket -- at most top_n + pinned + 1 rows -- so
    the window computing an arm's total over a report is small.
    """
    keys = list(keys)
    wide = pivot_arms(stats, measure, params, keys)
    report = Window.partitionBy(*keys)
    out = (wide
           .withColumn("_tc", F.sum("_c").over(report))
           .withColumn("_tt", F.sum("_t").over(report))
           .select(*keys, "offer",
                   F.col("_c").cast(abs_type).alias("control_abs"),
                   F.col("_t").cast(abs_type).alias("test_abs"),
                   _percent(F.col("_c"), F.col("_tc")).alias("control"),
                   _percent(F.col("_t"), F.col("_tt")).alias("test")))
    return out.withColumn("difference", arm_difference("test", "control", 2))


def median_report(stats: DataFrame, measure: str, params: ReportParams, digits: int,
                  keys: Sequence[str] = ()) -> DataFrame:
    wide = pivot_arms(stats, measure, params, keys)
    return (wide.select(*keys, "offer",
                        round_half_even("_c", digits).alias("control"),
                        round_half_even("_t", digits).alias("test"))
            .withColumn("difference", arm_difference("test", "control", digits)))


def comparison_stats(bucketed: DataFrame, params: ReportParams) -> DataFrame:
    return arm_offer_stats(eligible(bucketed, params, arms=(params.control, params.test)))


def share_stats(bucketed: DataFrame, params: ReportParams) -> DataFrame:
    """What the share reports need: payers and revenue, without the medians."""
    return revenue_and_payers(eligible(bucketed, params, arms=(params.control, params.test)))


def revenue_share(bucketed: DataFrame, params: ReportParams, stats: DataFrame | None = None) -> DataFrame:
    """Each bucket's share of first-purchase revenue per arm, in percent, 2 places."""
    stats = share_stats(bucketed, params) if stats is None else stats
    return share_report(stats, "revenue", params, "double").orderBy("offer")


def payer_share(bucketed: DataFrame, params: ReportParams, stats: DataFrame | None = None) -> DataFrame:
    """Each bucket's share of first-time payers per arm, in percent, 2 places."""
    stats = share_stats(bucketed, params) if stats is None else stats
    return share_report(stats, "payers", params, "bigint").orderBy("offer")


def time_to_first_payment(bucketed: DataFrame, params: ReportParams, stats: DataFrame | None = None) -> DataFrame:
    """Median hours from registration to first payment, 1 place."""
    stats = comparison_stats(bucketed, params) if stats is None else stats
    return median_report(stats, "median_payment_hours", params, 1).orderBy("offer")


def time_to_first_show(bucketed: DataFrame, params: ReportParams, stats: DataFrame | None = None) -> DataFrame:
    """Median hours from registration to the first show of the first-bought offer, 0 places."""
    stats = comparison_stats(bucketed, params) if stats is None else stats
    return median_report(stats, "median_show_hours", params, 0).orderBy("offer")


def price_stats(bucketed: DataFrame) -> DataFrame:
    """Unrounded mean (exact decimal sum over the count) and exact median of the
    non-NULL prices per offer bucket; NULL when a bucket has no price."""
    sums = (bucketed.groupBy("offer")
            .agg(F.sum(money("usd_value")).alias("_sum"), F.count("usd_value").alias("_n")))
    medians = exact_median(bucketed, ["offer"], "usd_value")
    return (sums.join(medians, "offer", "left")
            .select("offer", F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")).alias("average"),
                    "median"))


def offer_prices(bucketed: DataFrame) -> DataFrame:
    """Average and median USD per bucket over every fact row, 2 places."""
    return (price_stats(bucketed)
            .select("offer", round_half_even("average", 2).alias("average"), round_half_even("median", 2).alias("median"))
            .orderBy("offer"))


def to_long(report: DataFrame, name: str, measures: Sequence[str]) -> DataFrame:
    """A report as ``report, offer, measure, value`` rows, NULL cells left out."""
    cast = report.select("offer", *[F.col(m).cast("double").alias(m) for m in measures])
    return (cast.unpivot(["offer"], list(measures), "measure", "value")
            .where(F.col("value").isNotNull())
            .select(F.lit(name).alias("report"), "offer", "measure", "value"))


def sort_report(report: DataFrame, by: str, ascending: bool = True) -> DataFrame:
    """Order a report by a metric, NULLs last."""
    order = F.asc_nulls_last(by) if ascending else F.desc_nulls_last(by)
    return report.orderBy(order, "offer")


def label_columns(report: DataFrame) -> DataFrame:
    """Display names: control, test, difference, average, median in title case, and
    ``(Abs)`` suffixes on absolute values."""
    names = {"control_abs": "Control (Abs)", "test_abs": "Test (Abs)", "control": "Control",
             "test": "Test", "difference": "Difference", "average": "Average", "median": "Median",
             "offer": "Offer"}
    return report.withColumnsRenamed({k: v for k, v in names.items() if k in report.columns})

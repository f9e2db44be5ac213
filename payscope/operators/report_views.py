"""Many views of the offer report from one fact table.

Every per-user step of the facts (numbering, first payment, first show) is
independent of other users, so the facts for a platform or country-group setting are
the unfiltered facts restricted to that setting's users. The grid therefore builds
the facts once and fans each fact row out only to the settings it belongs to; the
backfill builds them once and moves only the maturity cut with the report date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, Window

from payscope.operators.offers import OTHER, control_candidates, first_purchases
from payscope.operators.reports import eligible, label_columns, revenue_and_payers, share_report
from payscope.params import ALL, ReportParams


def _settings(platforms: Sequence[str], groups: Sequence[str]) -> F.Column:
    return F.array(*[F.struct(F.lit(p).alias("platform"), F.lit(g).alias("country_group"))
                     for p in platforms for g in groups])


def _member(setting: F.Column) -> F.Column:
    """Whether the fact row's user passes a (platform, country group) setting."""
    p, g = setting["platform"], setting["country_group"]
    return (((p == F.lit(ALL)) | (p == F.col("platform")))
            & ((g == F.lit(ALL)) | F.coalesce(F.like(g, F.concat(F.lit("%"), F.col("tier"), F.lit("%"))),
                                               F.lit(False))))


def report_settings_grid(facts: DataFrame, params: ReportParams, n_days_options: Sequence[int],
                         top_n_options: Sequence[int], platforms: Sequence[str],
                         groups: Sequence[str]) -> DataFrame:
    """Revenue share for every (n_days, top_n, platform, country_group) at once.

    ``facts`` must be built with platform and country group ``All``.
    """
    fanned = (facts.where(F.col("purchase_number") == 1)
              .withColumn("_s", F.explode(F.filter(_settings(platforms, groups), _member)))
              .withColumn("n_days", F.explode(F.array(*[F.lit(int(n)) for n in n_days_options])))
              .where(F.col("retention_day") < F.col("n_days"))
              .select(F.col("_s.platform").alias("platform"), F.col("_s.country_group").alias("country_group"),
                      "n_days", "user_id", "offer_id", "ab_group", "usd_value", "max_retention_day"))
    keys = ["n_days", "platform", "country_group"]
    candidates = fanned.where((F.col("ab_group") == params.control) & F.col("offer_id").isNotNull())
    if params.pinned:
        candidates = candidates.where(~F.col("offer_id").isin(list(params.pinned)))
    deepest = max(top_n_options)
    ranked = (candidates.groupBy(*keys, "offer_id").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_rank", F.row_number().over(
                  Window.partitionBy(*keys).orderBy(F.desc("_n"), F.asc("offer_id"))))
              .where(F.col("_rank") <= deepest).drop("_n"))
    # At most settings x n_days options x the deepest top_n rows: a proven bound.
    eligible = fanned.where((F.col("max_retention_day") > F.col("n_days"))
                            & F.col("ab_group").isin(params.control, params.test))
    pinned = F.col("offer_id").isin(list(params.pinned)) if params.pinned else F.lit(False)
    bucketed = (eligible.join(F.broadcast(ranked), [*keys, "offer_id"], "left")
                .withColumn("top_n", F.explode(F.array(*[F.lit(int(k)) for k in top_n_options])))
                .withColumn("offer", F.when(pinned | (F.col("_rank") <= F.col("top_n")), F.col("offer_id"))
                            .otherwise(F.lit(OTHER))))
    all_keys = ["n_days", "top_n", "platform", "country_group"]
    stats = revenue_and_payers(bucketed, all_keys)
    return share_report(stats, "revenue", params, "double", all_keys)


def report_backfill(facts: DataFrame, bucketed: DataFrame, params: ReportParams, first: dt.date,
                    last: dt.date) -> DataFrame:
    """Revenue and payer share as they read on each ``as_of`` from ``first`` to
    ``last``, in long form with an ``as_of`` column.

    Buckets do not depend on the report date; only the maturity cut
    ``as_of - registration_date - 1 > n_days`` does. Eligible rows are first summed per
    (arm, offer, first date they count), and only those sums are spread over dates.
    """
    n = params.n_days
    base = F.lit(params.as_of)
    # registration_date = params.as_of - max_retention_day - 1, so the first report
    # date a row counts on is registration_date + n + 2.
    counts_from = F.date_add(base, F.lit(n + 1) - F.col("max_retention_day"))
    rows = (bucketed.where((F.col("purchase_number") == 1) & (F.col("retention_day") < n)
                           & F.col("ab_group").isin(params.control, params.test))
            .withColumn("_from", counts_from))
    sums = revenue_and_payers(rows, ["_from"])
    spread = (sums.where(F.col("_from") <= F.lit(last))
              .withColumn("as_of", F.explode(F.sequence(F.greatest(F.col("_from"), F.lit(first)), F.lit(last))))
              .groupBy("as_of", "ab_group", "offer")
              .agg(F.sum("payers").alias("payers"), F.sum("revenue").alias("revenue")))
    revenue = share_report(spread, "revenue", params, "double", ["as_of"])
    payers = share_report(spread, "payers", params, "bigint", ["as_of"])
    measures = ["control_abs", "test_abs", "control", "test", "difference"]
    return (_long_with(revenue, "revenue_share", measures).unionByName(_long_with(payers, "payer_share", measures)))


def _long_with(report: DataFrame, name: str, measures: Sequence[str]) -> DataFrame:
    cast = report.select("as_of", "offer", *[F.col(m).cast("double").alias(m) for m in measures])
    return (cast.unpivot(["as_of", "offer"], list(measures), "measure", "value")
            .where(F.col("value").isNotNull())
            .select("as_of", F.lit(name).alias("report"), "offer", "measure", "value"))


def report_by_store(facts: DataFrame, params: ReportParams) -> DataFrame:
    """The revenue and payer share reports of every store on its own, with its own top offers and totals.

    ``facts`` are those of the report with the ``store`` of each purchase.
    """
    first = control_candidates(first_purchases(facts, params.n_days), params.control, params.pinned).where(F.col("offer_id").isNotNull())
    counts = first.groupBy("store", "offer_id").agg(F.count(F.lit(1)).alias("_n"))
    # One row per offer of a store.
    rank = F.row_number().over(Window.partitionBy("store").orderBy(F.desc("_n"), "offer_id"))
    top = counts.withColumn("_rank", rank).where(F.col("_rank") <= params.top_n).select("store", "offer_id", F.lit(True).alias("_listed"))
    named = F.col("_listed").isNotNull() | F.coalesce(F.col("offer_id").isin(list(params.pinned)), F.lit(False))
    bucketed = facts.join(top, ["store", "offer_id"], "left").withColumn("offer", F.when(named, F.col("offer_id")).otherwise(F.lit(OTHER)))
    stats = revenue_and_payers(eligible(bucketed, params, arms=(params.control, params.test)), ["store"])
    sides = []
    for measure, name, kind in (("revenue", "revenue", "double"), ("payers", "payers", "bigint")):
        report = share_report(stats, measure, params, kind, ["store"])
        sides.append(report.select("store", "offer", *[F.col(c).alias(f"{name}_{c}") for c in report.columns if c not in ("store", "offer")]))
    return sides[0].join(sides[1], ["store", "offer"])


REPORT_TITLES = {
    "revenue_share": "Revenue per offer, % from total",
    "payer_share": "Paying share, %",
    "time_to_first_payment": "Payment time, hours",
    "time_to_first_show": "First show time, hours",
    "offer_prices": "Offer prices",
}
DISPLAYED = ["Control_Abs", "Test_Abs", "Control", "Test", "Difference", "Average", "Median"]


def report_display(tables: dict[str, DataFrame]) -> DataFrame:
    """The five report tables as one, titled and with labelled columns, in the order in which they are shown.

    In the four comparisons offers follow their share of control revenue; prices follow the offer's name.
    A table has one row per offer bucket, so its window is small.
    """
    by_share = Window.orderBy(F.asc_nulls_last("control"), "offer")
    places = tables["revenue_share"].select("offer", F.row_number().over(by_share).alias("position"))
    shown = None
    for number, (name, title) in enumerate(REPORT_TITLES.items(), 1):
        if name == "offer_prices":
            table = tables[name].withColumn("position", F.row_number().over(Window.orderBy("offer")))
        else:
            table = tables[name].join(places, "offer")
        table = label_columns(table).withColumnsRenamed({"Control (Abs)": "Control_Abs", "Test (Abs)": "Test_Abs"})
        cells = [(F.col(c) if c in table.columns else F.lit(None)).cast("double").alias(c) for c in DISPLAYED]
        table = table.select(F.lit(number).alias("report_number"), F.lit(title).alias("report"), "position", "Offer", *cells)
        shown = table if shown is None else shown.unionByName(table)
    return shown.orderBy("report_number", "position")

"""Offer A/B report jobs: cohort, facts, offer buckets and the five comparison tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import cohort as C, event_log as EL, facts as FA, offers as OF, report_views as V, reports as R, timeline as TL
from payscope.params import ReportParams, TimelineParams
from payscope.plans.settings import REPORT, TIMELINE
from payscope.sources.sinks import materialize, run_dir, write_table
from payscope.sources.tables import GameTables


def _tables(spark: SparkSession, location: str) -> GameTables:
    return GameTables.load(spark, location)


def _facts(t: GameTables, params: ReportParams) -> DataFrame:
    """The fact table, computed once: every report branches from it."""
    return materialize(build_facts(t, params))


def build_facts(t: GameTables, params: ReportParams) -> DataFrame:
    return FA.offer_facts(t.users, t.assignments, t.purchases, t.offer_events, params)


def _bucketed(t: GameTables, params: ReportParams, facts: DataFrame | None = None) -> DataFrame:
    facts = _facts(t, params) if facts is None else facts
    return OF.bucket_offers(facts, OF.top_offers(facts, params), params)


def experiment_cohort(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    t = _tables(spark, location)
    return C.experiment_cohort(t.users, t.assignments, params)


def cohort_summary(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    t = _tables(spark, location)
    return C.cohort_summary(C.experiment_cohort(t.users, t.assignments, params))


def purchase_sequence(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    t = _tables(spark, location)
    return FA.purchase_sequence(t.purchases, C.experiment_cohort(t.users, t.assignments, params), params)


def first_exposures(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    t = _tables(spark, location)
    seq = FA.purchase_sequence(t.purchases, C.experiment_cohort(t.users, t.assignments, params), params,
                               with_first_payment=True)
    return FA.first_exposures(t.offer_events, seq, params)


def offer_facts(spark: SparkSession, location: str, params: ReportParams = REPORT,
                output: str | None = None) -> DataFrame:
    """Build the fact table and write it (to ``output`` or a fresh folder under the
    checkpoint directory) so reports reuse the written rows."""
    path = output or f"{run_dir(spark, 'offer_facts')}/facts"
    return write_table(build_facts(_tables(spark, location), params), path)


def top_offers(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    return OF.top_offers(_facts(_tables(spark, location), params), params)


def bucket_offers(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    return _bucketed(_tables(spark, location), params)


def revenue_share(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    return R.revenue_share(_bucketed(_tables(spark, location), params), params)


def payer_share(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    return R.payer_share(_bucketed(_tables(spark, location), params), params)


def time_to_first_payment(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    return R.time_to_first_payment(_bucketed(_tables(spark, location), params), params)


def time_to_first_show(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    return R.time_to_first_show(_bucketed(_tables(spark, location), params), params)


def offer_prices(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    return R.offer_prices(_bucketed(_tables(spark, location), params))


def arm_offer_metrics(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    return R.arm_offer_metrics(_bucketed(_tables(spark, location), params), params)


REPORT_MEASURES = {
    "revenue_share": R.SHARE_COLUMNS[1:],
    "payer_share": R.SHARE_COLUMNS[1:],
    "time_to_first_payment": R.TIME_COLUMNS[1:],
    "time_to_first_show": R.TIME_COLUMNS[1:],
    "offer_prices": R.PRICE_COLUMNS[1:],
}


def build_report(facts: DataFrame, params: ReportParams) -> dict[str, DataFrame]:
    """The five report tables from one set of (already written) facts."""
    bucketed = materialize(OF.bucket_offers(facts, OF.top_offers(facts, params), params))
    # One small row per (arm, offer bucket), shared by the four comparisons.
    stats = materialize(R.comparison_stats(bucketed, params))
    return {
        "revenue_share": R.revenue_share(bucketed, params, stats),
        "payer_share": R.payer_share(bucketed, params, stats),
        "time_to_first_payment": R.time_to_first_payment(bucketed, params, stats),
        "time_to_first_show": R.time_to_first_show(bucketed, params, stats),
        "offer_prices": R.offer_prices(bucketed),
    }


def write_report(tables: dict[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Write each report table to ``<location>/<name>`` and return them read back."""
    return {name: write_table(df.coalesce(1), f"{location}/{name}") for name, df in tables.items()}


def report_long(tables: dict[str, DataFrame]) -> DataFrame:
    """All report tables as ``report, offer, measure, value`` rows, NULL cells left out."""
    parts = [R.to_long(df, name, REPORT_MEASURES[name]) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def offer_ab_report(spark: SparkSession, location: str, params: ReportParams = REPORT,
                    output: str | None = None) -> DataFrame:
    """The whole report for one setting: facts are built once and written, the five
    tables are computed from the written facts and written to ``output``; the result
    is their cells in long form."""
    out = output or run_dir(spark, "offer_ab_report")
    facts = write_table(build_facts(_tables(spark, location), params), f"{out}/facts")
    written = write_report(build_report(facts, params), out)
    return report_long(written)


def offer_report_display(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    """The whole report ready to show: titled tables, labelled columns, offers in order of their control revenue share."""
    return V.report_display(build_report(_facts(_tables(spark, location), params), params))


def offer_report_by_store(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    """Revenue and payer shares in each app store, as prices and offer lists differ between stores."""
    t = _tables(spark, location)
    return V.report_by_store(materialize(FA.offer_facts(t.users, t.assignments, t.purchases, t.offer_events, params, ["store"])), params)


def page_query_sizes(spark: SparkSession, location: str, params: ReportParams = REPORT, timeline: TimelineParams = TIMELINE) -> DataFrame:
    """How much data the offer report and a user timeline cover, to be shown before they run."""
    t = _tables(spark, location)
    since = lambda table: FA.filter_events_since(table, params.events_since)
    covered = {
        "offer_report": [t.users.drop("country"), t.assignments.select("user_id", "experiment_id", "ab_group"),
                         since(t.purchases).select("user_id", "offer_id", "usd_value", "event_time"),
                         since(t.offer_events).select("user_id", "offer_id", "event_name", "event_time")],
        "user_timeline": [TL.filter_lookback(t.event_params, timeline)],
    }
    return EL.covered_sizes(covered)

"""Small operators, sinks and the shape of the physical plans."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from payscope.functions.expressions import round_half_even, tier_matches, utc_date
from payscope.functions.median import exact_median
from payscope.operators import event_log as EL, reports as R, timeline as TL
from payscope.params import ReportParams, TimelineParams
from payscope.plans import offer_report as J
from payscope.sources.sinks import read_latest, write_version
from payscope.sources.sql import run_query
from payscope.sources.tables import GameTables, load_table
from payscope.streaming.common import BatchLog
from payscope.streaming.events import hourly_counts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [0.125, 0.135, 2.675, -0.125, 1.005, 33.335, -0.0001, 66.665]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double")
           .select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in values]


def test_tier_like_is_reversed(spark):
    df = spark.createDataFrame([("T1",), ("T2",), ("T0",), ("",), (None,), ("T",)], "tier string")
    got = {r.tier: r.m for r in df.select("tier", tier_matches("T1, T2", "tier").alias("m")).collect()}
    assert got == {"T1": True, "T2": True, "T0": False, "": True, None: None, "T": True}


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert df.select(utc_date("t")).collect()[0][0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_exact_median_even_odd_and_duplicates(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("b", 5.0), ("b", 7.0),
            ("c", None), ("d", -2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": 2.5, "b": 5.0, "d": -2.0}


def test_share_merge_and_align(spark):
    stats = spark.createDataFrame([("0", "A", 3), ("0", "B", 1), ("1", "A", 2)], "ab_group string, offer string, n long")
    shares = {(r.ab_group, r.offer): r.share for r in R.share_of_arm(stats, "n").collect()}
    assert shares == {("0", "A"): 75.0, ("0", "B"): 25.0, ("1", "A"): 100.0}
    absolute = spark.createDataFrame([("A", 3.0), ("B", 1.0)], "offer string, control double")
    pct = spark.createDataFrame([("A", 75.0), ("B", 25.0)], "offer string, control double")
    merged = R.merge_absolute_and_share(absolute, pct)
    assert sorted(merged.columns) == ["control", "control_abs", "offer"]
    aligned = R.align_offers(spark.createDataFrame([("B", 1.0), ("C", 2.0)], "offer string, x double"), absolute)
    assert [r.offer for r in aligned.collect()] == ["B"]


def test_sort_and_labels(spark):
    df = spark.createDataFrame([("A", None), ("B", 2.0), ("C", 1.0)], "offer string, control double")
    assert [r.offer for r in R.sort_report(df, "control").collect()] == ["C", "B", "A"]
    assert R.label_columns(df).columns == ["Offer", "Control"]


def test_run_query_binds_parameters(spark, sf001):
    GameTables.load(spark, sf001).register_views()
    text = "x' OR '1'='1"  # made up for the test: an injection attempt stays a plain value
    rows = run_query(spark, "SELECT count(*) AS n FROM event_params WHERE event_name = :name", {"name": text}).collect()
    assert rows[0].n == 0


def test_versioned_partitions_replace_only_rewritten_dates(spark):
    table = tempfile.mkdtemp(prefix="versions-") + "/t"
    first = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2)], "d date, v int")
    write_version(first, table, "d")
    write_version(spark.createDataFrame([(dt.date(2024, 1, 2), 20)], "d date, v int"), table, "d")
    got = sorted((r.d, r.v) for r in read_latest(spark, table, "d").collect())
    assert got == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 20)]


def test_batch_log_writes_a_batch_once(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="log-") + "/l")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    log.append(df, 0)
    log.append(df, 0)  # a replayed batch after a restart
    log.append(spark.createDataFrame([(1, "b")], "k int, v string"), 1)
    assert log.read().count() == 2
    assert [r.v for r in log.current(["k"]).collect()] == ["b"]


def test_timeline_filters_reach_the_scan(spark, sf001):
    params = TimelineParams(as_of=dt.date(2024, 8, 20), days_back=7, events="SessionStart, LevelEnd")
    plan = _plan(TL.user_timeline(load_table(spark, "event_params", sf001), 42, params))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    for needle in ("user_id", "event_time", "event_name"):
        assert needle in pushed


def test_report_plan_prunes_columns_and_stays_in_the_jvm(spark, sf001):
    df = J.revenue_share(spark, sf001)
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    facts = J.build_facts(GameTables.load(spark, sf001), ReportParams(
        cohort_start="2024-06-07", cohort_end="2024-07-05", experiments=("exp_offer_price_24",),
        as_of="2024-08-21"))
    plan = _plan(facts)
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp,event_name:string>" not in plan
    purchases_scan = [s for s in plan.split("FileScan") if "iap_purchases" in s][0]
    assert "received_time" not in purchases_scan.split("ReadSchema")[1].split("\n")[0]
    assert "event_time" in purchases_scan.split("PushedFilters")[1].split("]")[0]


def test_day_split_sequences_equal_plain_windows(spark):
    import random

    from pyspark.sql import Window

    from payscope.functions.sequences import next_in_order, number_in_order

    rng = random.Random(5)
    start = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        user = 1 if i % 3 else rng.randint(2, 40)  # user 1 holds two thirds of the rows
        when = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        rows.append((user, when, i, rng.choice(["a", "b", None])))  # k is unique: callers order by a key
    df = spark.createDataFrame(rows, "user_id long, t timestamp, k long, v string")
    order = ["t", "k", "v"]
    plain = Window.partitionBy("user_id").orderBy(*order)
    expected = df.withColumn("n", F.row_number().over(plain)).withColumn(
        "nx", F.lead(F.struct(F.col("v").alias("v"))).over(plain))
    got = next_in_order(number_in_order(df, "user_id", order, "n"), "user_id", order, "v", "nx")
    key = ["user_id", "t", "k", "v", "n", "nx"]
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == \
        sorted(map(tuple, expected.select(*key).collect()), key=str)


def test_exact_median_on_a_hot_group_with_ties(spark):
    import random
    import statistics

    rng = random.Random(11)
    rows = [("hot", float(rng.choice([0.0, 0.0, 0.0, 1.5, 2.25]) if i % 4 else rng.uniform(-5, 50)))
            for i in range(30000)]
    rows += [(f"g{i % 37}", float(rng.randint(0, 9))) for i in range(2000)]
    rows += [("one", 7.0), ("two", 1.0), ("two", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(16)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    expected = {}
    for g, v in rows:
        expected.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in expected.items()}


def test_per_arm_aggregates(spark):
    rows = spark.createDataFrame(
        [("0", "A", 1.5, 2.0), ("0", "A", None, 4.0), ("1", "A", 2.25, None), ("0", "B", None, 1.0)],
        "ab_group string, offer string, usd_value double, hours double")
    revenue = {(r.ab_group, r.offer): float(r.revenue) for r in R.revenue_by_arm(rows).collect()}
    assert revenue == {("0", "A"): 1.5, ("1", "A"): 2.25, ("0", "B"): 0.0}
    payers = {(r.ab_group, r.offer): r.payers for r in R.payers_by_arm(rows).collect()}
    assert payers == {("0", "A"): 2, ("1", "A"): 1, ("0", "B"): 1}
    medians = {(r.ab_group, r.offer): r.median for r in R.median_by_arm(rows, "hours").collect()}
    assert medians == {("0", "A"): 3.0, ("0", "B"): 1.0}
    prices = {r.offer: (r.average, r.median) for r in R.price_stats(rows).collect()}
    assert prices == {"A": (1.875, 1.875), "B": (None, None)}


def test_load_table_from_the_catalog(spark, sf001):
    from payscope.sources.schemas import SCHEMAS

    raw = spark.read.parquet(f"{sf001}/app_users.parquet")
    # Declared types are enforced even when the catalog table stores the id as text.
    raw.withColumn("user_id", F.col("user_id").cast("string")).createOrReplaceGlobalTempView("app_users")
    got = load_table(spark, "app_users", "global_temp", fmt="table")
    assert got.schema == SCHEMAS["app_users"]
    assert got.count() == raw.count()
    assert got.select("user_id").exceptAll(raw.select("user_id")).count() == 0


def test_a_version_that_never_committed_is_not_read(spark):
    table = tempfile.mkdtemp(prefix="versions-") + "/t"
    write_version(spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "d date, v int"), table, "d")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        # Stands for a writer stopped before its commit: files exist, the marker does not.
        write_version(spark.createDataFrame([(dt.date(2024, 1, 1), 99)], "d date, v int"), table, "d")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert [(r.d, r.v) for r in read_latest(spark, table, "d").collect()] == [(dt.date(2024, 1, 1), 1)]


def test_sessions_read_the_log_once(spark):
    minute = 60_000_000
    rows = [(1, 0, 1), (1, 0, 1), (1, 29, 1), (1, 50, 2), (1, 90, 1), (None, 5, 3), (2, None, 4), (2, 7, 4)]
    log = (spark.createDataFrame(rows, "user_id bigint, minute bigint, event_id bigint").repartition(3)
           .select("user_id", F.timestamp_micros(F.col("minute") * minute).alias("event_time"), "event_id"))
    path = tempfile.mkdtemp(prefix="sessions-") + "/log"
    log.write.parquet(path)
    sessions = EL.user_sessions(spark.read.parquet(path))
    got = [(r.user_id, r.session_start.timestamp(), r.events, r.duration_seconds) for r in sessions.collect()]
    assert sorted(got) == [(1, 0, 2, 3000), (1, 5400, 1, 0), (2, 420, 1, 0)]
    final = _plan(sessions).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_hourly_counts_hold_each_row_once(spark):
    rows = [(1, 0, 10, "shop", 2), (1, 0, 10, "play", 1), (1, 0, 10, None, 1), (1, 0, 11, "play", 3), (1, 0, 11, "play", 3),
            (1, 0, None, "quit", 1), (1, 1, 10, None, 1), (None, 0, 10, "play", 1), (None, None, 12, "play", 4)]
    hours = hourly_counts(spark.createDataFrame(rows, "user_id bigint, window_start int, event_id bigint, event_name string, rows bigint"))
    assert {(r.user_id, r.window_start): (r.events, r.rows, r.event_names) for r in hours.collect()} == {
        (1, 0): (2, 11, 3), (1, 1): (1, 1, 0), (None, 0): (1, 1, 1), (None, None): (1, 4, 1)}
    assert "Expand" not in _plan(hours)

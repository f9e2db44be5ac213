"""Streaming jobs: fed the input in several arrival batches, stopped and restarted,
their final tables equal the batch definitions over the whole input."""

import os
import tempfile

import duckdb
import pytest

from payscope.plans import streams as ST
from payscope.plans.streams_sql import STREAM_RESULTS
from tests.conftest import TABLES, assert_same, duck_for

EXPECTED = STREAM_RESULTS


def _stage(con, source, target, name, part, parts=4):
    """Write the ``part``-th quarter of a table, in its file (arrival) order, as one
    new file in the streamed folder."""
    folder = os.path.join(target, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    total = con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]
    lo, hi = part * total // parts, (part + 1) * total // parts
    con.execute(f"COPY (SELECT * FROM read_parquet('{source}/{name}.parquet') LIMIT {hi - lo} OFFSET {lo}) "
                f"TO '{folder}/part-{part}.parquet' (FORMAT parquet)")


JOBS = [(name, getattr(ST, name)) for name in EXPECTED]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_stream_matches_batch_and_rerun_changes_nothing(spark, sf001, name, job):
    con = duck_for(sf001)
    assert_same(job(spark, sf001), con, EXPECTED[name])
    # A second run resumes from the checkpoint: nothing new, nothing counted twice.
    assert_same(job(spark, sf001), con, EXPECTED[name])


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_stream_resumes_over_staged_arrivals(spark, sf001, name, job):
    target = tempfile.mkdtemp(prefix="arrivals-")
    source = duck_for(sf001)
    streamed = ("iap_purchases", "offer_events", "event_params")
    for table in TABLES:
        # Dimension tables are static: whole from the start.
        for part in (range(2) if table in streamed else range(4)):
            _stage(source, sf001, target, table, part)
    job(spark, target, files_per_batch=1)
    for table in streamed:
        for part in range(2, 4):
            _stage(source, sf001, target, table, part)
    # The restarted stream sees only the two new files, one micro-batch each; later
    # files hold rows that arrived late for days already reported.
    got = job(spark, target, files_per_batch=1)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{target}/{table}.parquet/*.parquet')")
    assert_same(got, con, EXPECTED[name])


def test_a_purchase_before_the_assignment_never_counts_for_the_arm(spark):
    """The store delivers it again later, with a device time after the assignment."""
    target = tempfile.mkdtemp(prefix="arrivals-")
    con = duckdb.connect()
    write = lambda name, part, rows: (os.makedirs(f"{target}/{name}.parquet", exist_ok=True),
                                      con.execute(f"COPY ({rows}) TO '{target}/{name}.parquet/part-{part}.parquet' (FORMAT parquet)"))
    write("app_users", 0, "SELECT 1::BIGINT AS user_id, false AS is_test_user, 'iOS' AS platform, 'T1' AS tier, 'DE' AS country, "
                          "DATE '2024-07-01' AS registration_date, TIMESTAMPTZ '2024-07-01 00:00:00Z' AS registration_time")
    write("ab_assignments", 0, "SELECT '1' AS user_id, 'e' AS experiment_id, '0' AS ab_group, TIMESTAMPTZ '2024-07-02 00:00:00Z' AS assigned_time")
    bought = ("SELECT {0}::BIGINT AS purchase_id, 1::BIGINT AS user_id, 'a' AS offer_id, 2.0::DOUBLE AS usd_value, "
              "TIMESTAMPTZ '{1}Z' AS event_time, TIMESTAMPTZ '{2}Z' AS received_time, 's' AS store")
    write("iap_purchases", 0, bought.format(1, "2024-07-01 10:00:00", "2024-07-01 10:00:05"))
    assert ST.stream_arm_revenue(spark, target, files_per_batch=1).count() == 0
    write("iap_purchases", 1, bought.format(1, "2024-07-03 10:00:00", "2024-07-03 10:00:05") + " UNION ALL "
          + bought.format(2, "2024-07-03 11:00:00", "2024-07-03 11:00:05"))
    assert [(r.ab_group, r.purchases, r.revenue) for r in ST.stream_arm_revenue(spark, target, files_per_batch=1).collect()] == [("0", 1, 2.0)]

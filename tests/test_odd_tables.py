"""Every job with reference SQL also agrees with it on the odd tables: extra NULLs,
repeated rows and repeated keys."""

import os
import uuid

import pytest

from payscope.plans import data_quality_sql, incremental, offer_report_sql, streams
from payscope.plans.streams_sql import STREAM_RESULTS
from tests.conftest import assert_same, duck_for
from tests.test_experiments import CASES as EXPERIMENTS
from tests.test_monetization_and_approx import CASES as MONETIZATION
from tests.test_offer_report_oracle import CASES as REPORT
from tests.test_quality_and_log_oracle import CASES as QUALITY

CASES = REPORT + QUALITY + EXPERIMENTS + MONETIZATION


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck_for(odd)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_tables(spark, odd, odd_duck, name, job, sql):
    assert_same(job(spark, odd), odd_duck, sql)


STREAMS = sorted(STREAM_RESULTS)


@pytest.mark.parametrize("name", STREAMS)
def test_streams_match_their_batch_statement_on_odd_tables(spark, odd, odd_duck, name):
    spark.conf.set("spark.payscope.stateTag", uuid.uuid4().hex)  # fresh state for this run
    assert_same(getattr(streams, name)(spark, odd), odd_duck, STREAM_RESULTS[name])


def test_incremental_tables_on_odd_tables(spark, odd, odd_duck):
    spark.conf.set("spark.payscope.stateTag", uuid.uuid4().hex)  # fresh state for this run
    assert_same(incremental.merge_purchase_batches(spark, odd), odd_duck, data_quality_sql.DEDUP_PURCHASES)
    assert_same(incremental.incremental_offer_facts(spark, odd), odd_duck, offer_report_sql.OFFER_FACTS)

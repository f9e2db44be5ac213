"""Random inputs against independent Python models of the scalar rules."""

import re

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from payscope.functions.expressions import round_half_even, tier_matches
from payscope.params import TimelineParams

FINITE = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(FINITE, min_size=1, max_size=300), st.sampled_from([0, 1, 2]))
def test_half_even_rounding_matches_numpy(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", digits)).collect()]
    assert got == [float(np.round(v, digits)) + 0.0 for v in values]


def _like(text, pattern):
    """SQL LIKE with % and _ wildcards, no escapes."""
    regex = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(regex, text, flags=re.S) is not None


TIERS = st.one_of(st.none(), st.text(alphabet="T0123_%, ", max_size=4))


@settings(max_examples=5, deadline=None)
@given(st.lists(TIERS, min_size=1, max_size=50), st.sampled_from(["T0", "T1, T2", "T3"]))
def test_tier_match_is_like_with_the_tier_as_pattern(spark, tiers, label):
    df = spark.createDataFrame([(t,) for t in tiers], "tier string")
    got = [r[0] for r in df.select(tier_matches(label, "tier")).collect()]
    assert got == [None if t is None else _like(label, f"%{t}%") for t in tiers]


@given(st.lists(st.text(alphabet="ab ,", max_size=5), max_size=5))
def test_event_filter_tokens(parts):
    text = ",".join(parts)
    params = TimelineParams(as_of="2024-01-01", events=text)
    tokens = [p.strip() for p in text.split(",")]
    assert params.tokens == tuple(tokens)
    assert params.filters_names == all(tokens)

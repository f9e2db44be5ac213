"""Running SQL text over registered tables with bound parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_query(spark: SparkSession, sql: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Run SQL (CTEs and subqueries allowed) with named parameters bound as values.

    Values are never pasted into the text: ``:name`` markers are bound by Spark, so free
    text from users cannot change the query.
    """
    return spark.sql(sql, args=dict(params or {}))

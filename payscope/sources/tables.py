"""Loading the five input tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from payscope.sources.schemas import SCHEMAS


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``: ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Scan one input table with its declared schema.

    ``location`` is a folder holding ``<name>.parquet`` (a file or a folder of parts),
    or, with ``fmt="table"``, a catalog database name. Column pruning and filters on
    the result reach the scan.
    """
    schema = SCHEMAS[name]
    if fmt == "table":
        df = spark.read.table(f"{location}.{name}")
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.format(fmt).schema(schema).load(table_path(location, name))


@dataclass(frozen=True)
class GameTables:
    """The five input tables of one game, as lazily scanned DataFrames."""

    users: DataFrame
    assignments: DataFrame
    purchases: DataFrame
    offer_events: DataFrame
    event_params: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, location: str, fmt: str = "parquet") -> "GameTables":
        return cls(
            users=load_table(spark, "app_users", location, fmt),
            assignments=load_table(spark, "ab_assignments", location, fmt),
            purchases=load_table(spark, "iap_purchases", location, fmt),
            offer_events=load_table(spark, "offer_events", location, fmt),
            event_params=load_table(spark, "event_params", location, fmt),
        )

    def register_views(self) -> None:
        """Expose the tables to ``spark.sql`` under their table names."""
        self.users.createOrReplaceTempView("app_users")
        self.assignments.createOrReplaceTempView("ab_assignments")
        self.purchases.createOrReplaceTempView("iap_purchases")
        self.offer_events.createOrReplaceTempView("offer_events")
        self.event_params.createOrReplaceTempView("event_params")

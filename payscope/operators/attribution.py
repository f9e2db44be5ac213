"""Which offer pop-up placement led to each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payscope.functions.expressions import money, nan_to_null
from payscope.functions.sequences import latest_before
from payscope.operators.quality import dedup_purchases


def revenue_by_placement(purchases: DataFrame, offer_events: DataFrame, show_event: str) -> DataFrame:
    """Per placement (NULL its own group): shows, and the purchases, buyers and revenue credited to them.

    A purchase is credited to the latest show of its offer to its buyer at or before it, however old. One further row,
    with ``credited`` false, holds the purchases that no show came before. Repeated rows count once.
    """
    shows = (offer_events.where(F.col("event_name") == show_event)
             .select("user_id", "offer_id", "event_time", "placement").distinct())
    bought = dedup_purchases(purchases).select("purchase_id", "user_id", "offer_id", "event_time", nan_to_null("usd_value").alias("usd_value"))
    credited = latest_before(bought, shows, ["user_id", "offer_id"], "placement", "show").select(
        F.col("show.placement").alias("placement"), F.col("show").isNotNull().alias("credited"), "purchase_id", "user_id", "usd_value")
    # Shows are counted before they meet the purchases.
    shown = shows.groupBy("placement").agg(F.count(F.lit(1)).alias("shows")).withColumn("credited", F.lit(True))
    return (credited.unionByName(shown, allowMissingColumns=True)
            .groupBy("placement", "credited")
            .agg(F.coalesce(F.sum("shows"), F.lit(0)).alias("shows"), F.count("purchase_id").alias("purchases"),
                 F.countDistinct("user_id").alias("buyers"),
                 F.coalesce(F.sum(money("usd_value")), F.lit(0)).cast("double").alias("revenue"))
            .withColumn("revenue_per_show", F.try_divide("revenue", "shows")))

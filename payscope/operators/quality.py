"""Input hygiene: store re-deliveries, validated purchases, clean experiment arms,
orphan rows, exact repeats, late arrivals and a per-table dirty-row report."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payscope.functions.expressions import digits_key, user_key, utc_date

PURCHASE_COLUMNS = ["purchase_id", "user_id", "offer_id", "usd_value", "event_time",
                    "received_time", "store"]
# Order in which competing deliveries of one purchase are ranked: first received wins.
DELIVERY_ORDER = ["received_time", "event_time", "offer_id", "usd_value", "store"]


def known_users(users: DataFrame) -> DataFrame:
    """``user_id, _known`` for every user of the users table (ids are unique there)."""
    return users.select("user_id", F.lit(True).alias("_known")).distinct()


def first_delivery(purchases: DataFrame, count_as: str | None = "copies",
                   last_received_as: str | None = "last_received_time") -> DataFrame:
    """One row per purchase_id: the row received first (ties by event time, offer,
    amount and store, NULLs first), plus the number of rows and the latest arrival.

    The smallest struct is kept by a partial (map-side) aggregate, so re-deliveries
    collapse before the shuffle.
    """
    others = [c for c in PURCHASE_COLUMNS if c not in DELIVERY_ORDER and c != "purchase_id"]
    ranked = F.struct(*[F.col(c) for c in DELIVERY_ORDER + others])
    aggs = [F.min(ranked).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    if last_received_as:
        aggs.append(F.max("received_time").alias(last_received_as))
    out = purchases.groupBy("purchase_id").agg(*aggs)
    extra = [c for c in (count_as, last_received_as) if c]
    return out.select("purchase_id", *[F.col(f"_first.{c}").alias(c) for c in PURCHASE_COLUMNS[1:]], *extra)


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    """Collapse store re-deliveries: one row per purchase_id as first received."""
    return first_delivery(purchases)


def unique_purchases(purchases: DataFrame) -> DataFrame:
    """Distinct purchases, each with its first-received row and NaN amounts as NULL:
    the purchase input of every revenue analysis."""
    first = first_delivery(purchases, None, None)
    return first.withColumn("usd_value", F.nanvl("usd_value", F.lit(None).cast("double")))


def purchase_rejection(offer: str = "offer_id", value: str = "usd_value", known: str = "_known") -> F.Column:
    """The first failing check of a purchase row, or NULL when it passes."""
    v = F.col(value)
    return (F.when(F.col(offer).isNull(), F.lit("null_offer"))
            .when(v.isNull() | F.isnan(v) | (v < 0), F.lit("bad_value"))
            .when(F.col(known).isNull(), F.lit("unknown_user")))


def clean_purchases(purchases: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchases into ``(accepted, quarantine)``.

    quarantine: every rejected row with its ``reason``. accepted: one row per
    purchase_id of the remaining rows (first received), with ``deliveries``.
    """
    checked = (purchases.join(known_users(users), "user_id", "left")
               .withColumn("reason", purchase_rejection()))
    quarantine = checked.where(F.col("reason").isNotNull()).select(*PURCHASE_COLUMNS, "reason")
    accepted = first_delivery(checked.where(F.col("reason").isNull()).select(*PURCHASE_COLUMNS),
                              count_as="deliveries", last_received_as=None)
    return accepted, quarantine


def parse_user_key(text: str | F.Column = "user_id") -> F.Column:
    """A text user key with surrounding ASCII spaces removed, as a long when it is 1 to
    19 digits that fit a signed 64-bit integer; otherwise NULL."""
    key = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(digits_key(key), key.try_cast("bigint"))


def resolve_assignments(assignments: DataFrame, users: DataFrame) -> DataFrame:
    """One row per parsed user and experiment: the earliest arm (ties by the smaller
    arm), the number of distinct arms seen, whether they conflict, and whether the
    user exists."""
    parsed = (assignments
              .withColumn("user_id", parse_user_key("user_id"))
              .where(F.col("user_id").isNotNull() & F.col("ab_group").isNotNull()))
    per = (parsed.groupBy("user_id", "experiment_id")
           .agg(F.min(F.struct("assigned_time", "ab_group")).alias("_first"),
                F.countDistinct("ab_group").cast("int").alias("arms")))
    return (per.join(known_users(users), "user_id", "left")
            .select("user_id", "experiment_id", F.col("_first.ab_group").alias("ab_group"),
                    F.col("_first.assigned_time").alias("assigned_time"), "arms",
                    (F.col("arms") > 1).alias("conflicted"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known_user")))


def orphan_rows(users: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and UTC date: rows whose user is missing from the users table.

    Each table is first reduced to row counts per (user, date) -- the hot QA account
    becomes a handful of rows -- and only then joined to the users.
    """
    parts = []
    for name, df in tables.items():
        per_user_day = (df.groupBy("user_id", utc_date("event_time").alias("event_date"))
                        .agg(F.count(F.lit(1)).alias("_rows")))
        flagged = per_user_day.join(known_users(users), "user_id", "left")
        orphan = F.col("_known").isNull()
        parts.append(flagged.groupBy("event_date").agg(
            F.sum(F.when(orphan, F.col("_rows")).otherwise(0)).alias("orphan_rows"),
            F.countDistinct(F.when(orphan, F.col("user_id"))).alias("orphan_users"),
            F.sum("_rows").alias("all_rows"))
            .where(F.col("orphan_rows") > 0)
            .select(F.lit(name).alias("table_name"), "event_date", "orphan_rows", "orphan_users", "all_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_copies(df: DataFrame, count_as: str = "copies") -> DataFrame:
    """Distinct rows (NULL equal to NULL) with how often each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_as))


def dedup_offer_events(offer_events: DataFrame) -> DataFrame:
    return count_copies(offer_events.select("user_id", "offer_id", "event_name", "event_time", "placement"))


def late_arrivals(purchases: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Per UTC arrival date: rows, rows delayed more than the threshold, their share
    and the worst delay in hours (negative delays kept as they are)."""
    delay_micros = F.unix_micros("received_time") - F.unix_micros("event_time")
    late = delay_micros > F.lit(int(threshold_hours * 3_600_000_000))
    return (purchases.groupBy(utc_date("received_time").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.max(delay_micros).alias("_max"))
            .select("received_date", "rows", "late_rows",
                    (F.col("late_rows") / F.col("rows")).alias("late_share"),
                    (F.col("_max") / F.lit(3_600_000_000.0)).alias("max_delay_hours")))


def _repeats(df: DataFrame) -> F.Column:
    """Rows beyond the first of identical rows, as a scalar subquery.

    Rows are told apart by 128 bits of hashes, so tasks needn't hold whole rows. Hashes pass over NULLs, so which columns are NULL is hashed too.
    """
    values = [*[F.col(c).isNull() for c in df.columns], *df.columns]
    digests = df.select(F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit("second"), *values).alias("_b"))
    return count_copies(digests).select(F.sum(F.col("copies") - 1)).scalar()


def _check_rows(table: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    return (counts.unpivot(["total_rows"], checks, "check", "failed_rows")
            .select(F.lit(table).alias("table_name"), "check",
                    F.coalesce(F.col("failed_rows").cast("bigint"), F.lit(0).cast("bigint")).alias("failed_rows"),
                    F.col("total_rows").cast("bigint").alias("total_rows")))


def _flag(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def input_quality_report(users: DataFrame, assignments: DataFrame, purchases: DataFrame,
                         offer_events: DataFrame, event_params: DataFrame) -> DataFrame:
    """Failed and total rows for each known kind of dirty row in each input table."""
    known = known_users(users)
    u = users.agg(F.count(F.lit(1)).alias("total_rows"),
                  _flag(F.col("is_test_user").isNull()).alias("null_test_flag"),
                  _flag(F.col("platform").isNull()).alias("null_platform"),
                  _flag(F.col("tier").isNull()).alias("null_tier"))

    keys = known.select(user_key("user_id").alias("_key"), "_known")
    well_formed = digits_key("user_id")
    a = (assignments.join(keys, F.col("user_id") == F.col("_key"), "left")
         .agg(F.count(F.lit(1)).alias("total_rows"),
              _flag(F.col("ab_group").isNull()).alias("null_group"),
              _flag(F.col("user_id").isNull() | ~well_formed).alias("bad_user_key"),
              _flag(well_formed & F.col("_known").isNull()).alias("unknown_user"))
         .withColumn("exact_repeat", _repeats(assignments)))

    registered = users.select("user_id", "registration_date", F.lit(True).alias("_known"))
    v = F.col("usd_value")
    p = (purchases.join(registered, "user_id", "left")
         .agg(F.count(F.lit(1)).alias("total_rows"),
              _flag(F.col("offer_id").isNull()).alias("null_offer"),
              _flag(v.isNull() | F.isnan(v) | (v < 0)).alias("bad_value"),
              _flag(F.col("_known").isNull()).alias("unknown_user"),
              (F.count(F.lit(1)) - F.countDistinct("purchase_id")).alias("repeat_delivery"),
              _flag(utc_date("event_time") < F.col("registration_date")).alias("before_registration")))

    o = (offer_events.groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("_rows"), _flag(F.col("offer_id").isNull()).alias("_null_offer"))
         .join(known, "user_id", "left")
         .agg(F.sum("_rows").alias("total_rows"),
              F.sum("_null_offer").alias("null_offer"),
              F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))).alias("unknown_user"))
         .withColumn("exact_repeat", _repeats(offer_events)))

    e = (event_params.groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("_rows"),
              _flag(F.col("event_name").isNull()).alias("_null_name"),
              _flag(F.col("param_name").isNull()).alias("_null_param"),
              _flag(F.col("string_value").isNull() & F.col("int_value").isNull()
                    & F.col("float_value").isNull()).alias("_empty"))
         .join(known, "user_id", "left")
         .agg(F.sum("_rows").alias("total_rows"),
              F.sum("_null_name").alias("null_event_name"),
              F.sum("_null_param").alias("null_param_name"),
              F.sum("_empty").alias("empty_slots"),
              F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))).alias("unknown_user"))
         .withColumn("exact_repeat", _repeats(event_params)))

    return (_check_rows("app_users", u, ["null_test_flag", "null_platform", "null_tier"])
            .unionByName(_check_rows("ab_assignments", a, ["null_group", "bad_user_key", "unknown_user",
                                                           "exact_repeat"]))
            .unionByName(_check_rows("iap_purchases", p, ["null_offer", "bad_value", "unknown_user",
                                                          "repeat_delivery", "before_registration"]))
            .unionByName(_check_rows("offer_events", o, ["null_offer", "unknown_user", "exact_repeat"]))
            .unionByName(_check_rows("event_params", e, ["null_event_name", "null_param_name", "empty_slots",
                                                         "unknown_user", "exact_repeat"])))

"""Declared schemas of the five input tables. Reading with them fixes column types up
front, so query plans never depend on what a file happens to contain."""

from pyspark.sql import types as T

APP_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("is_test_user", T.BooleanType()),
    T.StructField("platform", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("registration_time", T.TimestampType()),
])

AB_ASSIGNMENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("ab_group", T.StringType()),
    T.StructField("assigned_time", T.TimestampType()),
])

IAP_PURCHASES = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("usd_value", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_time", T.TimestampType()),
    T.StructField("store", T.StringType()),
])

OFFER_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("placement", T.StringType()),
])

EVENT_PARAMS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("param_name", T.StringType()),
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
])

SCHEMAS = {
    "app_users": APP_USERS,
    "ab_assignments": AB_ASSIGNMENTS,
    "iap_purchases": IAP_PURCHASES,
    "offer_events": OFFER_EVENTS,
    "event_params": EVENT_PARAMS,
}

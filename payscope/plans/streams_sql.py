"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs: once a
stream has processed all input, its table equals these batch statements."""

from payscope.plans.data_quality_sql import DEDUP_PURCHASES
from payscope.plans.event_log_sql import USER_SESSIONS

STREAM_RESULTS = {
    "stream_dedup_purchases": """
        SELECT purchase_id, user_id, offer_id, usd_value, event_time, received_time, store FROM (""" +
        DEDUP_PURCHASES + ")",
    "stream_daily_revenue": """
        SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, store, count(*) AS purchases,
               count(DISTINCT user_id) AS buyers,
               CAST(coalesce(sum(CAST(CASE WHEN isnan(usd_value) THEN NULL ELSE usd_value END AS DECIMAL(38,6))), 0)
                    AS DOUBLE) AS revenue
        FROM (""" + DEDUP_PURCHASES + ") GROUP BY ALL",
    "stream_arm_revenue": """
        WITH resolved AS (
            SELECT user_id, experiment_id, ab_group, assigned_time, arms > 1 AS conflicted
            FROM (SELECT *, row_number() OVER (PARTITION BY user_id, experiment_id
                                               ORDER BY assigned_time NULLS FIRST, ab_group NULLS FIRST) AS rn,
                         count(DISTINCT ab_group) OVER (PARTITION BY user_id, experiment_id) AS arms
                  FROM (SELECT TRY_CAST(trim(user_id) AS BIGINT) AS user_id, experiment_id, ab_group, assigned_time
                        FROM ab_assignments
                        WHERE regexp_full_match(trim(user_id), '[0-9]{1,19}') AND ab_group IS NOT NULL)
                  WHERE user_id IS NOT NULL)
            WHERE rn = 1
        )
        SELECT r.experiment_id, r.ab_group, CAST(timezone('UTC', p.event_time) AS DATE) AS event_date,
               count(DISTINCT p.purchase_id) AS purchases, count(DISTINCT p.user_id) AS buyers,
               CAST(coalesce(sum(CAST(CASE WHEN isnan(p.usd_value) THEN NULL ELSE p.usd_value END
                                      AS DECIMAL(38,6))), 0) AS DOUBLE) AS revenue
        FROM (""" + DEDUP_PURCHASES + """) p
        JOIN resolved r ON r.user_id = p.user_id AND NOT r.conflicted AND p.event_time >= r.assigned_time
        GROUP BY ALL""",
    "stream_first_payment": """
        SELECT user_id, purchase_id, event_time, offer_id, usd_value, purchases FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time NULLS FIRST,
                          purchase_id NULLS FIRST, received_time NULLS FIRST, offer_id NULLS FIRST,
                          usd_value NULLS FIRST) AS rn,
                   count(DISTINCT purchase_id) OVER (PARTITION BY user_id) AS purchases
            FROM iap_purchases)
        WHERE rn = 1""",
    "stream_first_shows": """
        SELECT user_id, offer_id, min(event_time), max(event_time), count(*) FROM offer_events
        WHERE event_name = 'ActivateOffer' AND offer_id IS NOT NULL GROUP BY ALL""",
    "stream_offer_funnel": """
        SELECT offer_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
               count(*) FILTER (WHERE event_name = 'ActivateOffer'), count(*) FILTER (WHERE event_name = 'ClickOffer'),
               count(*) FILTER (WHERE event_name = 'CloseOffer'),
               count(DISTINCT user_id) FILTER (WHERE event_name = 'ActivateOffer')
        FROM offer_events GROUP BY ALL""",
    "stream_user_hourly_activity": """
        SELECT user_id, date_trunc('hour', timezone('UTC', event_time)) AS window_start, count(DISTINCT event_id),
               count(*), count(DISTINCT event_name)
        FROM event_params GROUP BY ALL""",
    "stream_event_params_sink": """
        SELECT CAST(timezone('UTC', event_time) AS DATE), count(*), count(DISTINCT event_id), count(DISTINCT user_id)
        FROM event_params GROUP BY 1""",
    "stream_user_sessions": USER_SESSIONS,
}

"""Reference SQL (DuckDB dialect) for the data-quality jobs, over views named after
the input tables."""

UTC_DATE = "CAST(timezone('UTC', {}) AS DATE)"

DEDUP_PURCHASES = """
SELECT purchase_id, user_id, offer_id, usd_value, event_time, received_time, store, copies, last_received_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY received_time NULLS FIRST,
               event_time NULLS FIRST, offer_id NULLS FIRST, usd_value NULLS FIRST, store NULLS FIRST,
               user_id NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY purchase_id) AS copies,
           max(received_time) OVER (PARTITION BY purchase_id) AS last_received_time
    FROM iap_purchases
)
WHERE rn = 1"""

CLEAN_PURCHASES = """
WITH checked AS (
    SELECT p.purchase_id, p.user_id, p.offer_id, p.usd_value, p.event_time, p.received_time, p.store,
           CASE WHEN p.offer_id IS NULL THEN 'null_offer'
                WHEN p.usd_value IS NULL OR isnan(p.usd_value) OR p.usd_value < 0 THEN 'bad_value'
                WHEN u.user_id IS NULL THEN 'unknown_user' END AS reason
    FROM iap_purchases p LEFT JOIN (SELECT DISTINCT user_id FROM app_users) u ON u.user_id = p.user_id
)
SELECT purchase_id, user_id, offer_id, usd_value, event_time, received_time, store, deliveries
FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY received_time NULLS FIRST,
               event_time NULLS FIRST, offer_id NULLS FIRST, usd_value NULLS FIRST, store NULLS FIRST,
               user_id NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY purchase_id) AS deliveries
    FROM checked WHERE reason IS NULL
)
WHERE rn = 1"""

RESOLVE_ASSIGNMENTS = """
WITH parsed AS (
    SELECT TRY_CAST(trim(user_id) AS BIGINT) AS user_id, experiment_id, ab_group, assigned_time
    FROM ab_assignments
    WHERE regexp_full_match(trim(user_id), '[0-9]{1,19}') AND ab_group IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, experiment_id
                                 ORDER BY assigned_time NULLS FIRST, ab_group NULLS FIRST) AS rn,
           count(DISTINCT ab_group) OVER (PARTITION BY user_id, experiment_id) AS arms
    FROM parsed WHERE user_id IS NOT NULL
)
SELECT r.user_id, r.experiment_id, r.ab_group, r.assigned_time, CAST(r.arms AS INTEGER) AS arms,
       r.arms > 1 AS conflicted, EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = r.user_id) AS known_user
FROM ranked r WHERE rn = 1"""

ORPHAN_ROWS = """
WITH known AS (SELECT DISTINCT user_id FROM app_users),
rows AS (
    SELECT 'iap_purchases' AS table_name, user_id, event_time FROM iap_purchases
    UNION ALL SELECT 'offer_events', user_id, event_time FROM offer_events
    UNION ALL SELECT 'event_params', user_id, event_time FROM event_params
)
SELECT table_name, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       count(*) FILTER (WHERE k.user_id IS NULL) AS orphan_rows,
       count(DISTINCT r.user_id) FILTER (WHERE k.user_id IS NULL) AS orphan_users,
       count(*) AS all_rows
FROM rows r LEFT JOIN known k ON k.user_id = r.user_id
GROUP BY ALL
HAVING count(*) FILTER (WHERE k.user_id IS NULL) > 0"""

DEDUP_OFFER_EVENTS = """
SELECT user_id, offer_id, event_name, event_time, placement, count(*) AS copies
FROM offer_events GROUP BY ALL"""

LATE_ARRIVALS = """
SELECT CAST(timezone('UTC', received_time) AS DATE) AS received_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_time) - epoch_us(event_time) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE epoch_us(received_time) - epoch_us(event_time) > 86400000000) / count(*)
           AS late_share,
       max(epoch_us(received_time) - epoch_us(event_time)) / 3600000000::DOUBLE AS max_delay_hours
FROM iap_purchases GROUP BY 1"""

INPUT_QUALITY_REPORT = """
WITH known AS (SELECT DISTINCT user_id FROM app_users),
u AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE is_test_user IS NULL) AS null_test_flag,
             count(*) FILTER (WHERE platform IS NULL) AS null_platform,
             count(*) FILTER (WHERE tier IS NULL) AS null_tier
      FROM app_users),
a AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE ab_group IS NULL) AS null_group,
             count(*) FILTER (WHERE user_id IS NULL OR NOT regexp_full_match(user_id, '[0-9]{1,19}')) AS bad_user_key,
             count(*) FILTER (WHERE regexp_full_match(user_id, '[0-9]{1,19}')
                              AND user_id NOT IN (SELECT CAST(user_id AS VARCHAR) FROM known)) AS unknown_user,
             count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ab_assignments)) AS exact_repeat
      FROM ab_assignments),
p AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE p.offer_id IS NULL) AS null_offer,
             count(*) FILTER (WHERE p.usd_value IS NULL OR isnan(p.usd_value) OR p.usd_value < 0) AS bad_value,
             count(*) FILTER (WHERE x.user_id IS NULL) AS unknown_user,
             count(*) - count(DISTINCT p.purchase_id) AS repeat_delivery,
             count(*) FILTER (WHERE CAST(timezone('UTC', p.event_time) AS DATE) < x.registration_date)
                 AS before_registration
      FROM iap_purchases p LEFT JOIN app_users x ON x.user_id = p.user_id),
o AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE offer_id IS NULL) AS null_offer,
             count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM known)) AS unknown_user,
             count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offer_events)) AS exact_repeat
      FROM offer_events),
e AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE event_name IS NULL) AS null_event_name,
             count(*) FILTER (WHERE param_name IS NULL) AS null_param_name,
             count(*) FILTER (WHERE string_value IS NULL AND int_value IS NULL AND float_value IS NULL)
                 AS empty_slots,
             count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM known)) AS unknown_user,
             count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_params)) AS exact_repeat
      FROM event_params)
SELECT 'app_users' AS table_name, 'null_test_flag' AS "check", null_test_flag AS failed_rows, n AS total_rows FROM u
UNION ALL SELECT 'app_users', 'null_platform', null_platform, n FROM u
UNION ALL SELECT 'app_users', 'null_tier', null_tier, n FROM u
UNION ALL SELECT 'ab_assignments', 'null_group', null_group, n FROM a
UNION ALL SELECT 'ab_assignments', 'bad_user_key', bad_user_key, n FROM a
UNION ALL SELECT 'ab_assignments', 'unknown_user', unknown_user, n FROM a
UNION ALL SELECT 'ab_assignments', 'exact_repeat', exact_repeat, n FROM a
UNION ALL SELECT 'iap_purchases', 'null_offer', null_offer, n FROM p
UNION ALL SELECT 'iap_purchases', 'bad_value', bad_value, n FROM p
UNION ALL SELECT 'iap_purchases', 'unknown_user', unknown_user, n FROM p
UNION ALL SELECT 'iap_purchases', 'repeat_delivery', repeat_delivery, n FROM p
UNION ALL SELECT 'iap_purchases', 'before_registration', before_registration, n FROM p
UNION ALL SELECT 'offer_events', 'null_offer', null_offer, n FROM o
UNION ALL SELECT 'offer_events', 'unknown_user', unknown_user, n FROM o
UNION ALL SELECT 'offer_events', 'exact_repeat', exact_repeat, n FROM o
UNION ALL SELECT 'event_params', 'null_event_name', null_event_name, n FROM e
UNION ALL SELECT 'event_params', 'null_param_name', null_param_name, n FROM e
UNION ALL SELECT 'event_params', 'empty_slots', empty_slots, n FROM e
UNION ALL SELECT 'event_params', 'unknown_user', unknown_user, n FROM e
UNION ALL SELECT 'event_params', 'exact_repeat', exact_repeat, n FROM e"""

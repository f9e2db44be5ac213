"""Reference SQL (DuckDB dialect) for the exact spend and retention jobs."""

from payscope.plans.experiments_sql import FIRST_RECEIVED_CTE

VALUED_CTE = "WITH " + FIRST_RECEIVED_CTE + """,
valued AS (SELECT * FROM purch WHERE usd_value IS NOT NULL),
people AS (SELECT user_id, registration_date FROM app_users WHERE is_test_user IS NULL OR NOT is_test_user)"""

TOP_SPENDERS = VALUED_CTE + """,
per_user AS (
    SELECT user_id, CAST(sum(CAST(usd_value AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
           count(DISTINCT purchase_id) AS purchases, min(event_time) AS first_purchase_time,
           max(event_time) AS last_purchase_time
    FROM valued GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY p.revenue DESC, p.user_id) AS INTEGER) AS rank, p.user_id, p.revenue,
       p.purchases, p.first_purchase_time, p.last_purchase_time, u.is_test_user
FROM per_user p LEFT JOIN app_users u ON u.user_id = p.user_id
QUALIFY rank <= 100"""

COHORT_REVENUE_TRIANGLE = VALUED_CTE + """,
bought AS (
    SELECT v.user_id, v.usd_value, p.registration_date,
           date_diff('day', p.registration_date, CAST(timezone('UTC', v.event_time) AS DATE)) AS d
    FROM valued v JOIN people p ON p.user_id = v.user_id
),
sizes AS (SELECT registration_date, count(*) AS users FROM people GROUP BY 1),
days AS (SELECT range AS day FROM range(0, 31))
SELECT s.registration_date, CAST(days.day AS INTEGER) AS day, s.users,
       CAST(coalesce((SELECT sum(CAST(b.usd_value AS DECIMAL(38,6))) FROM bought b
                      WHERE b.registration_date = s.registration_date AND b.d BETWEEN 0 AND days.day), 0)
            AS DOUBLE) AS revenue,
       (SELECT count(DISTINCT b.user_id) FROM bought b
        WHERE b.registration_date = s.registration_date AND b.d BETWEEN 0 AND days.day) AS payers
FROM sizes s CROSS JOIN days"""

OFFER_TRANSITIONS = "WITH " + FIRST_RECEIVED_CTE + """,
pairs AS (
    SELECT user_id, offer_id AS from_offer,
           lead(offer_id) OVER (PARTITION BY user_id ORDER BY event_time, purchase_id) AS to_offer,
           lead(purchase_id) OVER (PARTITION BY user_id ORDER BY event_time, purchase_id) AS next_id
    FROM purch
)
SELECT from_offer, to_offer, count(*) AS transitions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_offer) AS share
FROM pairs WHERE next_id IS NOT NULL GROUP BY from_offer, to_offer"""

RETENTION_BY_REGISTRATION_DAY = """
WITH people AS (SELECT user_id, registration_date FROM app_users WHERE is_test_user IS NULL OR NOT is_test_user),
active AS (
    SELECT DISTINCT e.user_id,
           date_diff('day', p.registration_date, CAST(timezone('UTC', e.event_time) AS DATE)) AS d
    FROM event_params e JOIN people p ON p.user_id = e.user_id
)
SELECT registration_date, users, d1, d7, d14, d1 / users AS d1_rate, d7 / users AS d7_rate, d14 / users AS d14_rate
FROM (
    SELECT p.registration_date, count(*) AS users,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.user_id = p.user_id AND a.d = 1)) AS d1,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.user_id = p.user_id AND a.d = 7)) AS d7,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.user_id = p.user_id AND a.d = 14)) AS d14
    FROM people p GROUP BY p.registration_date
)"""

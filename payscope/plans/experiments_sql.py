"""Reference SQL (DuckDB dialect) for the experiment jobs at their configured settings.

Jobs whose result needs a distribution tail (t, normal or chi-square p-values) have no
statement here, since DuckDB has no such functions; their tests compute the
statistics independently instead.
"""

from payscope.plans.data_quality_sql import DEDUP_PURCHASES
from payscope.plans.event_log_sql import USER_SESSIONS
from payscope.plans.offer_report_sql import BUCKETED_CTE, COHORT_CTE, FACTS_CTE, SEQUENCE_CTE

FIRST_PAYMENT_CONVERSION = "WITH " + FACTS_CTE + """,
users AS (SELECT DISTINCT user_id, ab_group FROM cohort
          WHERE date_diff('day', registration_date, DATE '2024-08-21') - 1 > 7),
paid AS (SELECT DISTINCT user_id FROM facts WHERE purchase_number = 1 AND retention_day < 7)
SELECT u.ab_group, count(*) AS users, count(p.user_id) AS payers, count(p.user_id) / count(*) AS conversion
FROM users u LEFT JOIN paid p ON p.user_id = u.user_id GROUP BY u.ab_group"""

FIRST_PAYMENT_CURVE = "WITH " + FACTS_CTE + """,
users AS (SELECT DISTINCT user_id, ab_group FROM cohort
          WHERE date_diff('day', registration_date, DATE '2024-08-21') - 1 >= 14),
fp AS (SELECT user_id, min(retention_day) AS d FROM facts WHERE purchase_number = 1 GROUP BY user_id),
days AS (SELECT range AS day FROM range(0, 15))
SELECT u.ab_group, CAST(days.day AS INTEGER) AS day, count(*) AS users,
       count(*) FILTER (WHERE fp.d <= days.day) AS payers,
       count(*) FILTER (WHERE fp.d <= days.day) / count(*) AS share
FROM users u CROSS JOIN days LEFT JOIN fp ON fp.user_id = u.user_id
GROUP BY u.ab_group, days.day"""

FIRST_PAYMENT_SURVIVAL = "WITH " + FACTS_CTE + """,
users AS (SELECT DISTINCT user_id, ab_group,
                 least(14, date_diff('day', registration_date, DATE '2024-08-21') - 1) AS c
          FROM cohort),
fp AS (SELECT user_id, min(retention_day) AS d FROM facts WHERE purchase_number = 1 GROUP BY user_id),
observed AS (SELECT u.ab_group, u.c, CASE WHEN fp.d <= u.c THEN fp.d END AS e
             FROM users u LEFT JOIN fp ON fp.user_id = u.user_id WHERE u.c >= 0),
grid AS (
    SELECT o.ab_group, d.range AS day,
           count(*) FILTER (WHERE d.range <= coalesce(o.e, o.c)) AS at_risk,
           count(*) FILTER (WHERE o.e = d.range) AS events
    FROM observed o CROSS JOIN range(0, 15) d
    GROUP BY o.ab_group, d.range
)
SELECT ab_group, CAST(day AS INTEGER) AS day, at_risk, events,
       product(CASE WHEN at_risk > 0 THEN 1 - events / at_risk ELSE 1.0 END)
           OVER (PARTITION BY ab_group ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM grid"""

FIRST_RECEIVED_CTE = """
purch AS (
    SELECT purchase_id, user_id, offer_id, CASE WHEN isnan(usd_value) THEN NULL ELSE usd_value END AS usd_value,
           event_time
    FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY received_time NULLS FIRST,
                     event_time NULLS FIRST, offer_id NULLS FIRST, usd_value NULLS FIRST, store NULLS FIRST,
                     user_id NULLS FIRST) AS rn
          FROM iap_purchases)
    WHERE rn = 1
)"""

ARPU_CTE = COHORT_CTE + "," + FIRST_RECEIVED_CTE + """,
users AS (SELECT DISTINCT user_id, ab_group, registration_date FROM cohort
          WHERE date_diff('day', registration_date, DATE '2024-08-21') - 1 > 7),
rev AS (
    SELECT u.user_id, sum(CAST(p.usd_value AS DECIMAL(38,6))) AS revenue
    FROM (SELECT DISTINCT user_id, registration_date FROM users) u JOIN purch p ON p.user_id = u.user_id
    WHERE date_diff('day', u.registration_date, CAST(timezone('UTC', p.event_time) AS DATE)) BETWEEN 0 AND 6
    GROUP BY u.user_id
)"""

ARPU_BY_ARM = "WITH " + ARPU_CTE + """
SELECT ab_group, users, payers, revenue, revenue / users AS arpu, revenue / NULLIF(payers, 0) AS arppu
FROM (SELECT u.ab_group, count(*) AS users, count(r.user_id) AS payers,
             CAST(coalesce(sum(r.revenue), 0) AS DOUBLE) AS revenue
      FROM users u LEFT JOIN rev r ON r.user_id = u.user_id GROUP BY u.ab_group)"""

ARPU_PER_USER = "WITH " + ARPU_CTE + """
SELECT u.ab_group, CAST(coalesce(r.revenue, 0) AS DOUBLE) AS revenue
FROM users u LEFT JOIN rev r ON r.user_id = u.user_id WHERE u.ab_group IN ('0', '1')"""

RESOLVED_CTE = """
resolved AS (
    SELECT user_id, experiment_id, ab_group, arms > 1 AS conflicted,
           EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = r.user_id) AS known_user
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, experiment_id
                                       ORDER BY assigned_time NULLS FIRST, ab_group NULLS FIRST) AS rn,
                 count(DISTINCT ab_group) OVER (PARTITION BY user_id, experiment_id) AS arms
          FROM (SELECT TRY_CAST(trim(user_id) AS BIGINT) AS user_id, experiment_id, ab_group, assigned_time
                FROM ab_assignments
                WHERE regexp_full_match(trim(user_id), '[0-9]{1,19}') AND ab_group IS NOT NULL)
          WHERE user_id IS NOT NULL) r
    WHERE rn = 1
)"""

EXPERIMENT_OVERLAP = "WITH " + RESOLVED_CTE + """
SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, count(DISTINCT a.user_id) AS users,
       count(DISTINCT a.user_id) FILTER (WHERE a.ab_group = b.ab_group) AS same_arm
FROM resolved a JOIN resolved b ON a.user_id = b.user_id AND a.experiment_id < b.experiment_id
WHERE NOT a.conflicted AND NOT b.conflicted
GROUP BY 1, 2"""

SAMPLE_RATIO_COUNTS = "WITH " + RESOLVED_CTE + """
SELECT experiment_id, ab_group, count(*) AS n FROM resolved WHERE known_user AND NOT conflicted GROUP BY ALL"""

OFFER_SHOW_CONVERSION = "WITH " + COHORT_CTE + """,
users AS (SELECT DISTINCT user_id, ab_group FROM cohort WHERE ab_group IN ('0', '1')),
shows AS (
    SELECT user_id, offer_id, min(event_time) AS t0 FROM offer_events
    WHERE event_name = 'ActivateOffer' AND offer_id IS NOT NULL
      AND CAST(timezone('UTC', event_time) AS DATE) >= DATE '2024-06-07'
    GROUP BY user_id, offer_id
),
flagged AS (
    SELECT s.user_id, s.offer_id,
           EXISTS (SELECT 1 FROM iap_purchases p WHERE p.user_id = s.user_id AND p.offer_id = s.offer_id
                   AND p.event_time >= s.t0 AND p.event_time <= s.t0 + INTERVAL 14 DAY) AS bought
    FROM shows s
)
SELECT f.offer_id, u.ab_group, count(*) AS shown_users, count(*) FILTER (WHERE f.bought) AS buyers,
       count(*) FILTER (WHERE f.bought) / count(*) AS rate
FROM flagged f JOIN users u ON u.user_id = f.user_id
GROUP BY f.offer_id, u.ab_group"""

REVENUE_BY_RETENTION_DAY = "WITH " + FACTS_CTE + """
SELECT ab_group, retention_day, CAST(coalesce(sum(CAST(usd_value AS DECIMAL(38,6))), 0) AS DOUBLE) AS revenue,
       count(*) AS purchases, count(DISTINCT user_id) AS payers
FROM facts GROUP BY ALL"""

REPEAT_PURCHASE_RATE = "WITH " + FACTS_CTE + """,
rep AS (SELECT user_id, max(purchase_number) >= 2 AS r FROM facts GROUP BY user_id),
firsts AS (SELECT DISTINCT user_id, ab_group FROM facts WHERE purchase_number = 1)
SELECT f.ab_group, count(*) AS payers, count(*) FILTER (WHERE rep.r) AS repeaters,
       count(*) FILTER (WHERE rep.r) / count(*) AS rate
FROM firsts f JOIN rep ON rep.user_id = f.user_id GROUP BY f.ab_group"""

REPORT_SETTINGS_GRID = "WITH " + FACTS_CTE + """,
settings AS (
    SELECT * FROM (VALUES ('Android'), ('iOS'), ('All')) p(platform_s)
    CROSS JOIN (VALUES ('All'), ('T0'), ('T1, T2')) g(group_s)
    CROSS JOIN (VALUES (3), (7), (14)) n(n_days)
    CROSS JOIN (VALUES (5), (10), (20)) k(top_n)
),
sf AS (
    SELECT s.platform_s, s.group_s, s.n_days, s.top_n, f.*
    FROM settings s JOIN facts f
      ON (s.platform_s = 'All' OR f.platform = s.platform_s)
     AND (s.group_s = 'All' OR coalesce(s.group_s LIKE '%' || f.tier || '%', false))
),
top AS (
    SELECT platform_s, group_s, n_days, top_n, offer_id,
           row_number() OVER (PARTITION BY platform_s, group_s, n_days, top_n ORDER BY count(*) DESC, offer_id) AS rk
    FROM sf
    WHERE ab_group = '0' AND purchase_number = 1 AND retention_day < n_days AND offer_id IS NOT NULL
      AND offer_id NOT IN ('sk.bundle_start_s', 'sk.bundle_start_m', 'sk.bundle_start_l')
    GROUP BY platform_s, group_s, n_days, top_n, offer_id
    QUALIFY rk <= top_n
),
elig AS (
    SELECT sf.*, CASE WHEN sf.offer_id IN ('sk.bundle_start_s', 'sk.bundle_start_m', 'sk.bundle_start_l')
                        OR t.offer_id IS NOT NULL THEN sf.offer_id ELSE 'Other' END AS offer
    FROM sf LEFT JOIN top t ON t.platform_s = sf.platform_s AND t.group_s = sf.group_s
                           AND t.n_days = sf.n_days AND t.top_n = sf.top_n AND t.offer_id = sf.offer_id
    WHERE sf.purchase_number = 1 AND sf.retention_day < sf.n_days AND sf.max_retention_day > sf.n_days
      AND sf.ab_group IN ('0', '1')
),
wide AS (
    SELECT n_days, top_n, platform_s, group_s, offer,
           CASE WHEN count(*) FILTER (WHERE ab_group = '0') > 0
                THEN coalesce(sum(CAST(usd_value AS DECIMAL(38,6))) FILTER (WHERE ab_group = '0'), 0) END AS rev_c,
           CASE WHEN count(*) FILTER (WHERE ab_group = '1') > 0
                THEN coalesce(sum(CAST(usd_value AS DECIMAL(38,6))) FILTER (WHERE ab_group = '1'), 0) END AS rev_t
    FROM elig GROUP BY ALL
),
shares AS (
    SELECT CAST(n_days AS INTEGER) AS n_days, CAST(top_n AS INTEGER) AS top_n, platform_s AS platform,
           group_s AS country_group, offer, CAST(rev_c AS DOUBLE) AS control_abs, CAST(rev_t AS DOUBLE) AS test_abs,
           round_even(CAST(rev_c AS DOUBLE)
                      / NULLIF(CAST(sum(rev_c) OVER (PARTITION BY n_days, top_n, platform_s, group_s) AS DOUBLE), 0)
                      * 100::DOUBLE * 100, 0) / 100 + 0.0 AS control,
           round_even(CAST(rev_t AS DOUBLE)
                      / NULLIF(CAST(sum(rev_t) OVER (PARTITION BY n_days, top_n, platform_s, group_s) AS DOUBLE), 0)
                      * 100::DOUBLE * 100, 0) / 100 + 0.0 AS test
    FROM wide
)
SELECT *, round_even((test - control) * 100, 0) / 100 + 0.0 AS difference FROM shares"""

REPORT_BACKFILL = "WITH " + BUCKETED_CTE + """,
dates AS (SELECT CAST(range AS DATE) AS as_of FROM range(DATE '2024-06-07', DATE '2024-08-22', INTERVAL 1 DAY)),
elig AS (
    SELECT d.as_of, b.* FROM bucketed b CROSS JOIN dates d
    WHERE b.purchase_number = 1 AND b.retention_day < 7 AND b.ab_group IN ('0', '1')
      AND b.max_retention_day - date_diff('day', d.as_of, DATE '2024-08-21') > 7
),
daily AS (
    SELECT as_of, offer,
           CASE WHEN count(*) FILTER (WHERE ab_group = '0') > 0
                THEN coalesce(sum(CAST(usd_value AS DECIMAL(38,6))) FILTER (WHERE ab_group = '0'), 0) END AS rev_c,
           CASE WHEN count(*) FILTER (WHERE ab_group = '1') > 0
                THEN coalesce(sum(CAST(usd_value AS DECIMAL(38,6))) FILTER (WHERE ab_group = '1'), 0) END AS rev_t,
           nullif(count(*) FILTER (WHERE ab_group = '0'), 0) AS pay_c,
           nullif(count(*) FILTER (WHERE ab_group = '1'), 0) AS pay_t
    FROM elig GROUP BY ALL
),
s AS (
    SELECT as_of, offer, CAST(rev_c AS DOUBLE) AS rca, CAST(rev_t AS DOUBLE) AS rta,
           round_even(CAST(rev_c AS DOUBLE) / NULLIF(CAST(sum(rev_c) OVER (PARTITION BY as_of) AS DOUBLE), 0)
                      * 100::DOUBLE * 100, 0) / 100 + 0.0 AS rc,
           round_even(CAST(rev_t AS DOUBLE) / NULLIF(CAST(sum(rev_t) OVER (PARTITION BY as_of) AS DOUBLE), 0)
                      * 100::DOUBLE * 100, 0) / 100 + 0.0 AS rt,
           CAST(pay_c AS DOUBLE) AS pca, CAST(pay_t AS DOUBLE) AS pta,
           round_even(CAST(pay_c AS DOUBLE) / NULLIF(CAST(sum(pay_c) OVER (PARTITION BY as_of) AS DOUBLE), 0)
                      * 100::DOUBLE * 100, 0) / 100 + 0.0 AS pc,
           round_even(CAST(pay_t AS DOUBLE) / NULLIF(CAST(sum(pay_t) OVER (PARTITION BY as_of) AS DOUBLE), 0)
                      * 100::DOUBLE * 100, 0) / 100 + 0.0 AS pt
    FROM daily
),
cells AS (
    SELECT as_of, 'revenue_share' AS report, offer, 'control_abs' AS measure, rca AS value FROM s
    UNION ALL SELECT as_of, 'revenue_share', offer, 'test_abs', rta FROM s
    UNION ALL SELECT as_of, 'revenue_share', offer, 'control', rc FROM s
    UNION ALL SELECT as_of, 'revenue_share', offer, 'test', rt FROM s
    UNION ALL SELECT as_of, 'revenue_share', offer, 'difference', round_even((rt - rc) * 100, 0) / 100 + 0.0 FROM s
    UNION ALL SELECT as_of, 'payer_share', offer, 'control_abs', pca FROM s
    UNION ALL SELECT as_of, 'payer_share', offer, 'test_abs', pta FROM s
    UNION ALL SELECT as_of, 'payer_share', offer, 'control', pc FROM s
    UNION ALL SELECT as_of, 'payer_share', offer, 'test', pt FROM s
    UNION ALL SELECT as_of, 'payer_share', offer, 'difference', round_even((pt - pc) * 100, 0) / 100 + 0.0 FROM s
)
SELECT as_of, report, offer, measure, value FROM cells WHERE value IS NOT NULL"""


RETENTION_BY_ARM = "WITH " + COHORT_CTE + """,
users AS (SELECT DISTINCT user_id, ab_group, registration_date,
                 date_diff('day', registration_date, DATE '2024-08-21') - 1 AS observed FROM cohort),
active AS (
    SELECT DISTINCT e.user_id,
           date_diff('day', r.registration_date, CAST(timezone('UTC', e.event_time) AS DATE)) AS day
    FROM event_params e JOIN (SELECT DISTINCT user_id, registration_date FROM users) r ON r.user_id = e.user_id
),
days AS (SELECT * FROM (VALUES (1), (7), (14)) d(day))
SELECT u.ab_group, CAST(d.day AS INTEGER) AS day, count(DISTINCT u.user_id) AS eligible_users,
       count(DISTINCT u.user_id) FILTER (WHERE a.user_id IS NOT NULL) AS retained_users,
       count(DISTINCT u.user_id) FILTER (WHERE a.user_id IS NOT NULL) / count(DISTINCT u.user_id) AS rate
FROM users u CROSS JOIN days d
LEFT JOIN active a ON a.user_id = u.user_id AND a.day = d.day
WHERE u.observed >= d.day
GROUP BY u.ab_group, d.day"""

OFFER_PRICE_POINTS = "WITH " + SEQUENCE_CTE + """,
rows AS (
    SELECT DISTINCT offer_id, ab_group, usd_value, purchase_id, user_id FROM seq
    WHERE retention_day BETWEEN 0 AND 14 AND ab_group IN ('0', '1') AND offer_id IS NOT NULL
      AND usd_value IS NOT NULL
)
SELECT offer_id, ab_group, usd_value, count(DISTINCT purchase_id) AS purchases, count(DISTINCT user_id) AS buyers,
       count(DISTINCT purchase_id) / sum(count(DISTINCT purchase_id)) OVER (PARTITION BY offer_id, ab_group) AS share
FROM rows GROUP BY offer_id, ab_group, usd_value"""

SESSION_LENGTH_BY_ARM = "WITH " + COHORT_CTE + f""",
users AS (SELECT DISTINCT experiment_id, ab_group, user_id, registration_date FROM cohort
          WHERE date_diff('day', registration_date, DATE '2024-08-21') - 1 > 7),
sessions AS ({USER_SESSIONS}),
early AS (
    SELECT u.experiment_id, u.ab_group, s.* FROM users u JOIN sessions s ON s.user_id = u.user_id
    WHERE date_diff('day', u.registration_date, CAST(timezone('UTC', s.session_start) AS DATE)) BETWEEN 0 AND 6
),
arms AS (SELECT experiment_id, ab_group, count(DISTINCT user_id) AS users FROM users GROUP BY ALL)
SELECT a.experiment_id, a.ab_group, a.users, count(DISTINCT e.user_id) AS active_users, count(e.user_id) AS sessions,
       count(e.user_id) / a.users AS sessions_per_user, median(e.duration_seconds) AS median_seconds,
       median(e.duration_seconds) FILTER (e.session_end > e.session_start) AS median_measured_seconds
FROM arms a LEFT JOIN early e ON e.experiment_id = a.experiment_id AND e.ab_group IS NOT DISTINCT FROM a.ab_group
GROUP BY a.experiment_id, a.ab_group, a.users"""

OFFER_TOTALS = "WITH " + COHORT_CTE + f""",
members AS (SELECT DISTINCT user_id, platform, tier, registration_date, ab_group FROM cohort),
bought AS (
    SELECT purchase_id, b.user_id, b.offer_id, m.platform, m.tier, m.ab_group, CASE WHEN isnan(b.usd_value) THEN NULL ELSE b.usd_value END AS usd_value
    FROM ({DEDUP_PURCHASES}) b JOIN members m ON m.user_id = b.user_id
    WHERE date_diff('day', m.registration_date, CAST(timezone('UTC', b.event_time) AS DATE)) BETWEEN 0 AND 14
),
once AS (SELECT DISTINCT ON (purchase_id) * FROM bought),
totals AS (
    SELECT offer_id, platform, tier, ab_group, grouping(offer_id, platform, tier) * 2 AS g, count(*) AS purchases,
           count(DISTINCT user_id) AS buyers, coalesce(sum(usd_value), 0) AS revenue
    FROM bought GROUP BY ab_group, CUBE (offer_id, platform, tier)
    UNION ALL
    SELECT offer_id, platform, tier, NULL, grouping(offer_id, platform, tier) * 2 + 1, count(*), count(DISTINCT user_id), coalesce(sum(usd_value), 0)
    FROM once GROUP BY CUBE (offer_id, platform, tier)
)
SELECT concat_ws(',', CASE WHEN g & 8 = 0 THEN 'offer_id' END, CASE WHEN g & 4 = 0 THEN 'platform' END, CASE WHEN g & 2 = 0 THEN 'tier' END,
                 CASE WHEN g & 1 = 0 THEN 'ab_group' END) AS grouped_by, offer_id, platform, tier, ab_group, purchases, buyers, revenue
FROM totals WHERE purchases > 0"""

"""Reference SQL (DuckDB dialect) for the offer report jobs at their configured
settings, over views named after the input tables. Tests run these statements in
DuckDB and compare them with the Spark jobs.

Spelled-out details keep the engines bit-compatible: UTC dates via
``timezone('UTC', ...)``, ``NULLS FIRST`` on every ascending sort key, money summed as
DECIMAL(38,6), half-even rounding as ``round_even(x * 10^d, 0) / 10^d``, and medians as
the mean of the two middle values.
"""

COHORT_CTE = """
cohort AS (
    SELECT u.user_id, u.is_test_user, u.platform, u.tier, u.country, u.registration_date,
           u.registration_time, a.experiment_id, a.ab_group
    FROM app_users u
    JOIN ab_assignments a ON a.user_id = CAST(u.user_id AS VARCHAR)
    WHERE u.is_test_user = false
      AND u.registration_date BETWEEN DATE '2024-06-07' AND DATE '2024-07-05'
      AND a.experiment_id IN ('exp_offer_price_24', 'exp_offer_price_25')
)"""

SEQUENCE_CTE = COHORT_CTE + """,
seq AS (
    SELECT p.user_id, p.purchase_id, p.offer_id, p.usd_value, p.event_time, c.platform, c.tier,
           c.ab_group, c.registration_time,
           CAST(row_number() OVER (PARTITION BY p.user_id ORDER BY p.event_time NULLS FIRST,
                p.purchase_id NULLS FIRST, p.offer_id NULLS FIRST, p.usd_value NULLS FIRST,
                c.ab_group NULLS FIRST) AS INTEGER) AS purchase_number,
           CAST(date_diff('day', c.registration_date, CAST(timezone('UTC', p.event_time) AS DATE)) AS INTEGER)
               AS retention_day,
           CAST(date_diff('day', c.registration_date, DATE '2024-08-21') - 1 AS INTEGER) AS max_retention_day,
           min(p.event_time) OVER (PARTITION BY p.user_id) AS first_payment
    FROM (SELECT purchase_id, user_id, offer_id,
                 CASE WHEN isnan(usd_value) THEN NULL ELSE usd_value END AS usd_value, event_time
          FROM iap_purchases
          WHERE CAST(timezone('UTC', event_time) AS DATE) >= DATE '2024-06-07') p
    JOIN cohort c ON c.user_id = p.user_id
)"""

FACTS_CTE = SEQUENCE_CTE + """,
shows AS (
    SELECT user_id, offer_id, min(event_time) AS show_time
    FROM offer_events
    WHERE event_name = 'ActivateOffer' AND offer_id IS NOT NULL
      AND CAST(timezone('UTC', event_time) AS DATE) >= DATE '2024-06-07'
    GROUP BY user_id, offer_id
),
payers AS (SELECT DISTINCT user_id, first_payment FROM seq),
exposures AS (
    SELECT s.user_id, s.offer_id, s.show_time
    FROM shows s JOIN payers f ON f.user_id = s.user_id
    WHERE s.show_time <= f.first_payment
),
facts AS (
    SELECT s.user_id, s.offer_id, s.platform, s.tier, s.ab_group, s.usd_value, s.purchase_number,
           s.retention_day, s.max_retention_day, s.registration_time, s.event_time, e.show_time
    FROM seq s LEFT JOIN exposures e ON e.user_id = s.user_id AND e.offer_id = s.offer_id
    WHERE s.retention_day BETWEEN 0 AND 14
)"""

BUCKETED_CTE = FACTS_CTE + """,
top AS (
    SELECT offer_id, count(*) AS first_purchases,
           row_number() OVER (ORDER BY count(*) DESC, offer_id ASC) AS rank
    FROM facts
    WHERE ab_group = '0' AND purchase_number = 1 AND retention_day < 7 AND offer_id IS NOT NULL
      AND offer_id NOT IN ('sk.bundle_start_s', 'sk.bundle_start_m', 'sk.bundle_start_l')
    GROUP BY offer_id
    QUALIFY rank <= 10
),
bucketed AS (
    SELECT f.*,
           CASE WHEN f.offer_id IN ('sk.bundle_start_s', 'sk.bundle_start_m', 'sk.bundle_start_l')
                  OR f.offer_id IN (SELECT offer_id FROM top) THEN f.offer_id ELSE 'Other' END AS offer
    FROM facts f
),
eligible AS (
    SELECT * FROM bucketed
    WHERE purchase_number = 1 AND retention_day < 7 AND max_retention_day > 7 AND ab_group IS NOT NULL
),
hours AS (
    SELECT ab_group, offer, 'payment' AS metric,
           CAST(epoch_us(event_time) - epoch_us(registration_time) AS DOUBLE) / 1e6 / 3600::DOUBLE AS h
    FROM eligible
    UNION ALL
    SELECT ab_group, offer, 'show' AS metric,
           CAST(epoch_us(show_time) - epoch_us(registration_time) AS DOUBLE) / 1e6 / 3600::DOUBLE AS h
    FROM eligible
),
ranked_hours AS (
    SELECT *, row_number() OVER (PARTITION BY ab_group, offer, metric ORDER BY h) AS rn,
           count(*) OVER (PARTITION BY ab_group, offer, metric) AS n
    FROM hours WHERE h IS NOT NULL
),
medians AS (
    SELECT ab_group, offer, metric,
           (max(h) FILTER (WHERE rn = (n + 1) // 2) + max(h) FILTER (WHERE rn = n // 2 + 1)) / 2 AS m
    FROM ranked_hours GROUP BY ab_group, offer, metric
),
stats AS (
    SELECT e.ab_group, e.offer, count(*) AS payers,
           coalesce(sum(CAST(e.usd_value AS DECIMAL(38,6))), 0) AS revenue,
           (SELECT m FROM medians d WHERE d.ab_group = e.ab_group AND d.offer = e.offer
                AND d.metric = 'payment') AS median_payment_hours,
           (SELECT m FROM medians d WHERE d.ab_group = e.ab_group AND d.offer = e.offer
                AND d.metric = 'show') AS median_show_hours
    FROM eligible e GROUP BY e.ab_group, e.offer
),
wide AS (
    SELECT offer,
           max(revenue) FILTER (WHERE ab_group = '0') AS rev_c,
           max(revenue) FILTER (WHERE ab_group = '1') AS rev_t,
           max(payers) FILTER (WHERE ab_group = '0') AS pay_c,
           max(payers) FILTER (WHERE ab_group = '1') AS pay_t,
           max(median_payment_hours) FILTER (WHERE ab_group = '0') AS tp_c,
           max(median_payment_hours) FILTER (WHERE ab_group = '1') AS tp_t,
           max(median_show_hours) FILTER (WHERE ab_group = '0') AS ts_c,
           max(median_show_hours) FILTER (WHERE ab_group = '1') AS ts_t
    FROM stats WHERE ab_group IN ('0', '1') GROUP BY offer
),
totals AS (
    SELECT sum(rev_c) AS rev_tc, sum(rev_t) AS rev_tt, sum(pay_c) AS pay_tc, sum(pay_t) AS pay_tt FROM wide
)"""

EXPERIMENT_COHORT = "WITH " + COHORT_CTE + "\nSELECT * FROM cohort"

COHORT_SUMMARY = "WITH " + COHORT_CTE + """
SELECT experiment_id, ab_group, platform, tier, count(*) AS assignment_rows,
       count(DISTINCT user_id) AS users
FROM cohort GROUP BY ALL"""

PURCHASE_SEQUENCE = "WITH " + SEQUENCE_CTE + """
SELECT user_id, purchase_id, offer_id, usd_value, event_time, platform, tier, ab_group,
       registration_time, purchase_number, retention_day, max_retention_day
FROM seq"""

FIRST_EXPOSURES = "WITH " + FACTS_CTE + "\nSELECT * FROM exposures"

OFFER_FACTS = "WITH " + FACTS_CTE + "\nSELECT * FROM facts"

TOP_OFFERS = "WITH " + BUCKETED_CTE + """
SELECT offer_id, CAST(first_purchases AS BIGINT) AS first_purchases, CAST(rank AS INTEGER) AS rank
FROM top"""

BUCKET_OFFERS = "WITH " + BUCKETED_CTE + """
SELECT user_id, offer_id, ab_group, usd_value, purchase_number, retention_day, max_retention_day,
       registration_time, event_time, show_time, offer
FROM bucketed"""

REVENUE_SHARE = "WITH " + BUCKETED_CTE + """
SELECT offer, control_abs, test_abs, control, test,
       round_even((test - control) * 100, 0) / 100 + 0.0 AS difference
FROM (
    SELECT offer, CAST(rev_c AS DOUBLE) AS control_abs, CAST(rev_t AS DOUBLE) AS test_abs,
           round_even(CAST(rev_c AS DOUBLE) / NULLIF(CAST(rev_tc AS DOUBLE), 0) * 100::DOUBLE * 100, 0) / 100 + 0.0
               AS control,
           round_even(CAST(rev_t AS DOUBLE) / NULLIF(CAST(rev_tt AS DOUBLE), 0) * 100::DOUBLE * 100, 0) / 100 + 0.0
               AS test
    FROM wide, totals
    WHERE rev_c IS NOT NULL OR rev_t IS NOT NULL
)
ORDER BY offer"""

PAYER_SHARE = "WITH " + BUCKETED_CTE + """
SELECT offer, control_abs, test_abs, control, test,
       round_even((test - control) * 100, 0) / 100 + 0.0 AS difference
FROM (
    SELECT offer, CAST(pay_c AS BIGINT) AS control_abs, CAST(pay_t AS BIGINT) AS test_abs,
           round_even(CAST(pay_c AS DOUBLE) / NULLIF(CAST(pay_tc AS DOUBLE), 0) * 100::DOUBLE * 100, 0) / 100 + 0.0
               AS control,
           round_even(CAST(pay_t AS DOUBLE) / NULLIF(CAST(pay_tt AS DOUBLE), 0) * 100::DOUBLE * 100, 0) / 100 + 0.0
               AS test
    FROM wide, totals
    WHERE pay_c IS NOT NULL OR pay_t IS NOT NULL
)
ORDER BY offer"""

TIME_TO_FIRST_PAYMENT = "WITH " + BUCKETED_CTE + """
SELECT offer, control, test, round_even((test - control) * 10, 0) / 10 + 0.0 AS difference
FROM (
    SELECT offer, round_even(tp_c * 10, 0) / 10 + 0.0 AS control, round_even(tp_t * 10, 0) / 10 + 0.0 AS test
    FROM wide WHERE pay_c IS NOT NULL OR pay_t IS NOT NULL
)
ORDER BY offer"""

TIME_TO_FIRST_SHOW = "WITH " + BUCKETED_CTE + """
SELECT offer, control, test, round_even(test - control, 0) + 0.0 AS difference
FROM (
    SELECT offer, round_even(ts_c, 0) + 0.0 AS control, round_even(ts_t, 0) + 0.0 AS test
    FROM wide WHERE pay_c IS NOT NULL OR pay_t IS NOT NULL
)
ORDER BY offer"""

ARM_OFFER_METRICS = "WITH " + BUCKETED_CTE + """
SELECT ab_group, offer, CAST(revenue AS DOUBLE) AS revenue, CAST(payers AS BIGINT) AS payers,
       median_payment_hours, median_show_hours
FROM stats"""

OFFER_PRICES = "WITH " + BUCKETED_CTE + """,
price_ranked AS (
    SELECT offer, usd_value, row_number() OVER (PARTITION BY offer ORDER BY usd_value) AS rn,
           count(*) OVER (PARTITION BY offer) AS n
    FROM bucketed WHERE usd_value IS NOT NULL
),
price_median AS (
    SELECT offer, (max(usd_value) FILTER (WHERE rn = (n + 1) // 2)
                   + max(usd_value) FILTER (WHERE rn = n // 2 + 1)) / 2 AS m
    FROM price_ranked GROUP BY offer
)
SELECT b.offer,
       round_even(CAST(sum(CAST(b.usd_value AS DECIMAL(38,6))) AS DOUBLE)
                  / NULLIF(CAST(count(b.usd_value) AS DOUBLE), 0) * 100, 0) / 100 + 0.0 AS average,
       round_even(any_value(m.m) * 100, 0) / 100 + 0.0 AS median
FROM bucketed b LEFT JOIN price_median m ON m.offer = b.offer
GROUP BY b.offer
ORDER BY b.offer"""

OFFER_AB_REPORT = "WITH " + BUCKETED_CTE + """,
price_ranked AS (
    SELECT offer, usd_value, row_number() OVER (PARTITION BY offer ORDER BY usd_value) AS rn,
           count(*) OVER (PARTITION BY offer) AS n
    FROM bucketed WHERE usd_value IS NOT NULL
),
price_median AS (
    SELECT offer, (max(usd_value) FILTER (WHERE rn = (n + 1) // 2)
                   + max(usd_value) FILTER (WHERE rn = n // 2 + 1)) / 2 AS m
    FROM price_ranked GROUP BY offer
),
prices AS (
    SELECT b.offer,
           round_even(CAST(sum(CAST(b.usd_value AS DECIMAL(38,6))) AS DOUBLE)
                      / NULLIF(CAST(count(b.usd_value) AS DOUBLE), 0) * 100, 0) / 100 + 0.0 AS average,
           round_even(any_value(m.m) * 100, 0) / 100 + 0.0 AS median
    FROM bucketed b LEFT JOIN price_median m ON m.offer = b.offer
    GROUP BY b.offer
),
shares AS (
    SELECT offer, CAST(rev_c AS DOUBLE) AS rc_abs, CAST(rev_t AS DOUBLE) AS rt_abs,
           round_even(CAST(rev_c AS DOUBLE) / NULLIF(CAST(rev_tc AS DOUBLE), 0) * 100::DOUBLE * 100, 0) / 100 + 0.0 AS rc,
           round_even(CAST(rev_t AS DOUBLE) / NULLIF(CAST(rev_tt AS DOUBLE), 0) * 100::DOUBLE * 100, 0) / 100 + 0.0 AS rt,
           CAST(pay_c AS DOUBLE) AS pc_abs, CAST(pay_t AS DOUBLE) AS pt_abs,
           round_even(CAST(pay_c AS DOUBLE) / NULLIF(CAST(pay_tc AS DOUBLE), 0) * 100::DOUBLE * 100, 0) / 100 + 0.0 AS pc,
           round_even(CAST(pay_t AS DOUBLE) / NULLIF(CAST(pay_tt AS DOUBLE), 0) * 100::DOUBLE * 100, 0) / 100 + 0.0 AS pt,
           round_even(tp_c * 10, 0) / 10 + 0.0 AS tpc, round_even(tp_t * 10, 0) / 10 + 0.0 AS tpt,
           round_even(ts_c, 0) + 0.0 AS tsc, round_even(ts_t, 0) + 0.0 AS tst
    FROM wide, totals
    WHERE pay_c IS NOT NULL OR pay_t IS NOT NULL
),
cells AS (
    SELECT 'revenue_share' AS report, offer, 'control_abs' AS measure, rc_abs AS value FROM shares
    UNION ALL SELECT 'revenue_share', offer, 'test_abs', rt_abs FROM shares
    UNION ALL SELECT 'revenue_share', offer, 'control', rc FROM shares
    UNION ALL SELECT 'revenue_share', offer, 'test', rt FROM shares
    UNION ALL SELECT 'revenue_share', offer, 'difference', round_even((rt - rc) * 100, 0) / 100 + 0.0 FROM shares
    UNION ALL SELECT 'payer_share', offer, 'control_abs', pc_abs FROM shares
    UNION ALL SELECT 'payer_share', offer, 'test_abs', pt_abs FROM shares
    UNION ALL SELECT 'payer_share', offer, 'control', pc FROM shares
    UNION ALL SELECT 'payer_share', offer, 'test', pt FROM shares
    UNION ALL SELECT 'payer_share', offer, 'difference', round_even((pt - pc) * 100, 0) / 100 + 0.0 FROM shares
    UNION ALL SELECT 'time_to_first_payment', offer, 'control', tpc FROM shares
    UNION ALL SELECT 'time_to_first_payment', offer, 'test', tpt FROM shares
    UNION ALL SELECT 'time_to_first_payment', offer, 'difference', round_even((tpt - tpc) * 10, 0) / 10 + 0.0 FROM shares
    UNION ALL SELECT 'time_to_first_show', offer, 'control', tsc FROM shares
    UNION ALL SELECT 'time_to_first_show', offer, 'test', tst FROM shares
    UNION ALL SELECT 'time_to_first_show', offer, 'difference', round_even(tst - tsc, 0) + 0.0 FROM shares
    UNION ALL SELECT 'offer_prices', offer, 'average', average FROM prices
    UNION ALL SELECT 'offer_prices', offer, 'median', median FROM prices
)
SELECT report, offer, measure, value FROM cells WHERE value IS NOT NULL"""

USER_TIMELINE = """
SELECT event_time, event_name, event_id, param_name, string_value, int_value, float_value
FROM event_params
WHERE user_id = 8540370747962193647
  AND CAST(timezone('UTC', event_time) AS DATE) BETWEEN DATE '2024-08-19' AND DATE '2024-08-20'
ORDER BY event_time DESC, event_name NULLS FIRST, event_id NULLS FIRST, param_name NULLS FIRST"""

USER_TIMELINES_BATCH = """
SELECT user_id, event_time, event_name, event_id, param_name, string_value, int_value, float_value
FROM event_params
WHERE user_id IN (SELECT user_id FROM app_users)
  AND CAST(timezone('UTC', event_time) AS DATE) BETWEEN DATE '2024-08-19' AND DATE '2024-08-20'"""

PAGE_QUERY_SIZES = """
WITH sizes AS (
    SELECT 'offer_report' AS query, count(*) AS rows,
           sum(8 * (user_id IS NOT NULL)::INT + (is_test_user IS NOT NULL)::INT + coalesce(strlen(platform), 0) + coalesce(strlen(tier), 0)
               + 4 * (registration_date IS NOT NULL)::INT + 8 * (registration_time IS NOT NULL)::INT) AS bytes FROM app_users
    UNION ALL
    SELECT 'offer_report', count(*), sum(coalesce(strlen(user_id), 0) + coalesce(strlen(experiment_id), 0) + coalesce(strlen(ab_group), 0)) FROM ab_assignments
    UNION ALL
    SELECT 'offer_report', count(*), sum(16 + coalesce(strlen(offer_id), 0) + 8 * (usd_value IS NOT NULL)::INT) FROM iap_purchases
    WHERE event_time >= TIMESTAMPTZ '2024-06-07 00:00:00Z'
    UNION ALL
    SELECT 'offer_report', count(*), sum(16 + coalesce(strlen(offer_id), 0) + coalesce(strlen(event_name), 0)) FROM offer_events
    WHERE event_time >= TIMESTAMPTZ '2024-06-07 00:00:00Z'
    UNION ALL
    SELECT 'user_timeline', count(*), sum(24 + coalesce(strlen(event_name), 0) + coalesce(strlen(param_name), 0) + coalesce(strlen(string_value), 0)
               + 8 * (int_value IS NOT NULL)::INT + 8 * (float_value IS NOT NULL)::INT) FROM event_params
    WHERE event_time >= TIMESTAMPTZ '2024-08-19 00:00:00Z' AND event_time < TIMESTAMPTZ '2024-08-21 00:00:00Z'
)
SELECT query, sum(rows)::BIGINT AS rows, coalesce(sum(bytes), 0)::BIGINT AS bytes, coalesce(sum(bytes), 0) / 1024^3 AS gib FROM sizes GROUP BY query"""

OFFER_REPORT_DISPLAY = f"""
WITH share AS ({REVENUE_SHARE}), payers AS ({PAYER_SHARE}), paid AS ({TIME_TO_FIRST_PAYMENT}), shown AS ({TIME_TO_FIRST_SHOW}), prices AS ({OFFER_PRICES}),
places AS (SELECT offer, row_number() OVER (ORDER BY control NULLS LAST, offer) AS position FROM share),
tables AS (
    SELECT 1 AS report_number, 'Revenue per offer, % from total' AS report, position, share.* FROM share JOIN places USING (offer)
    UNION ALL BY NAME SELECT 2 AS report_number, 'Paying share, %' AS report, position, payers.* FROM payers JOIN places USING (offer)
    UNION ALL BY NAME SELECT 3 AS report_number, 'Payment time, hours' AS report, position, paid.* FROM paid JOIN places USING (offer)
    UNION ALL BY NAME SELECT 4 AS report_number, 'First show time, hours' AS report, position, shown.* FROM shown JOIN places USING (offer)
    UNION ALL BY NAME SELECT 5 AS report_number, 'Offer prices' AS report, row_number() OVER (ORDER BY offer) AS position, prices.* FROM prices
)
SELECT report_number, report, position::INTEGER AS position, offer AS "Offer", control_abs::DOUBLE AS "Control_Abs", test_abs::DOUBLE AS "Test_Abs",
       control AS "Control", test AS "Test", difference AS "Difference", average AS "Average", median AS "Median"
FROM tables ORDER BY report_number, position"""

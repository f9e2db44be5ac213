"""Reference SQL (DuckDB dialect) for the player jobs, over views named after the input tables."""

from payscope.plans.data_quality_sql import DEDUP_PURCHASES, RESOLVE_ASSIGNMENTS

REVENUE_BY_PLACEMENT = f"""
WITH bought AS ({DEDUP_PURCHASES}),
shows AS (SELECT DISTINCT user_id, offer_id, event_time, placement FROM offer_events WHERE event_name = 'ActivateOffer'),
matched AS (
    SELECT b.purchase_id, b.user_id, CASE WHEN isnan(b.usd_value) THEN NULL ELSE b.usd_value END AS usd_value,
           s.placement, s.event_time IS NOT NULL AS credited
    FROM bought b LEFT JOIN shows s ON s.user_id = b.user_id AND s.offer_id = b.offer_id AND s.event_time <= b.event_time
    QUALIFY row_number() OVER (PARTITION BY b.purchase_id ORDER BY s.event_time DESC NULLS LAST, s.placement NULLS LAST) = 1
),
groups AS (SELECT placement, true AS credited, count(*) AS shows FROM shows GROUP BY placement
           UNION ALL SELECT NULL, false, 0 WHERE EXISTS (SELECT 1 FROM matched WHERE NOT credited)),
totals AS (SELECT placement, credited, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
                  coalesce(sum(usd_value), 0) AS revenue FROM matched GROUP BY ALL)
SELECT g.placement, g.credited, g.shows, coalesce(t.purchases, 0) AS purchases, coalesce(t.buyers, 0) AS buyers,
       coalesce(t.revenue, 0)::DOUBLE AS revenue, CASE WHEN g.shows > 0 THEN coalesce(t.revenue, 0) / g.shows END AS revenue_per_show
FROM groups g LEFT JOIN totals t ON t.placement IS NOT DISTINCT FROM g.placement AND t.credited = g.credited"""

PLAYER_DAYS = f"""
WITH played AS (
    SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS activity_date, count(DISTINCT event_id) AS events FROM event_params GROUP BY ALL
),
ads AS (
    SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS activity_date, sum(float_value) AS ad_revenue
    FROM (SELECT DISTINCT * FROM event_params WHERE event_name = 'AdImpression' AND param_name = 'ad_revenue')
    WHERE NOT isnan(float_value) GROUP BY ALL
),
offers AS (
    SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS activity_date, count(*) FILTER (event_name = 'ActivateOffer') AS shows,
           count(*) FILTER (event_name = 'ClickOffer') AS clicks
    FROM (SELECT DISTINCT * FROM offer_events) GROUP BY ALL
),
bought AS (
    SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS activity_date, count(*) AS purchases,
           coalesce(sum(usd_value) FILTER (NOT isnan(usd_value)), 0) AS revenue
    FROM ({DEDUP_PURCHASES}) GROUP BY ALL
),
days AS (SELECT user_id, activity_date FROM played UNION SELECT user_id, activity_date FROM offers UNION SELECT user_id, activity_date FROM bought)
SELECT user_id, activity_date, CAST(activity_date - registration_date AS INTEGER) AS retention_day, coalesce(events, 0) AS events,
       coalesce(ad_revenue, 0) AS ad_revenue, coalesce(shows, 0) AS shows, coalesce(clicks, 0) AS clicks, coalesce(purchases, 0) AS purchases,
       coalesce(revenue, 0) AS revenue, sum(coalesce(revenue, 0)) OVER (PARTITION BY user_id ORDER BY activity_date) AS revenue_to_date
FROM days LEFT JOIN played USING (user_id, activity_date) LEFT JOIN ads USING (user_id, activity_date)
LEFT JOIN offers USING (user_id, activity_date) LEFT JOIN bought USING (user_id, activity_date)
LEFT JOIN (SELECT user_id, registration_date FROM app_users) USING (user_id)"""

NICKNAME_INDEX = r"""
WITH named AS (
    SELECT user_id, string_value AS nickname, event_time,
           trim(regexp_replace(lower(nfc_normalize(string_value)), '[\t-\r\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS search_key
    FROM event_params WHERE param_name = 'nickname' AND string_value IS NOT NULL
),
used AS (
    SELECT search_key, user_id, min(event_time) AS first_used, max(event_time) AS last_used,
           first(nickname ORDER BY event_time DESC, nickname) AS nickname
    FROM named WHERE search_key <> '' GROUP BY ALL
)
SELECT search_key, user_id, nickname, first_used, last_used, last_used = max(last_used) OVER (PARTITION BY user_id) AS is_current FROM used"""

_ERASED = r"""
SELECT '{0}' AS table_name, count(*) AS rows_before, count(listed.user_id) AS rows_removed, count(*) - count(listed.user_id) AS rows_after,
       count(DISTINCT listed.user_id) AS players_removed
FROM {0} t LEFT JOIN (SELECT user_id FROM app_users WHERE is_test_user) listed ON listed.user_id = {1}"""

_PARSED = r"CASE WHEN regexp_full_match(trim(t.user_id, ' '), '[0-9]{1,19}') THEN TRY_CAST(trim(t.user_id, ' ') AS BIGINT) END"

ERASE_PLAYERS = " UNION ALL ".join(
    _ERASED.format(name, _PARSED if name == "ab_assignments" else "t.user_id")
    for name in ("app_users", "ab_assignments", "iap_purchases", "offer_events", "event_params"))

_STEPS = ",\n".join(f"""
p{n} AS (SELECT user_id, {', '.join(f'step_{i}' for i in range(1, n))}, event_name AS step_{n}, min(event_time) AS reached
       FROM p{n - 1} JOIN events USING (user_id) WHERE event_time > reached GROUP BY ALL)""" for n in range(2, 5))

PATHS_TO_FIRST_PAYMENT = f"""
WITH payers AS (SELECT user_id, min(event_time) AS paid_at FROM ({DEDUP_PURCHASES})
                WHERE user_id IN (SELECT user_id FROM app_users WHERE NOT is_test_user) GROUP BY user_id),
played AS (SELECT event_id, first(row(event_time, user_id, event_name) ORDER BY event_time, user_id, event_name NULLS FIRST) AS e
           FROM event_params GROUP BY event_id),
history AS (SELECT e[2] AS user_id, e[3] AS event_name, e[1] AS event_time FROM played
            UNION ALL SELECT user_id, event_name, event_time FROM offer_events),
events AS (SELECT DISTINCT user_id, event_name, event_time FROM history JOIN payers USING (user_id)
           WHERE event_time < paid_at AND event_name IS NOT NULL),
p1 AS (SELECT user_id, event_name AS step_1, min(event_time) AS reached FROM events GROUP BY ALL),{_STEPS},
paths AS (SELECT * FROM p4 UNION ALL BY NAME SELECT * FROM p3 UNION ALL BY NAME SELECT * FROM p2 UNION ALL BY NAME SELECT * FROM p1)
SELECT step_1, step_2, step_3, step_4, count(*) AS players, count(*) / (SELECT count(*) FROM payers) AS share
FROM paths GROUP BY step_1, step_2, step_3, step_4 HAVING count(*) >= 0.1 * (SELECT count(*) FROM payers)"""

_LATEST = ",\n           ".join(
    f"first(string_value ORDER BY event_time DESC, string_value) FILTER (param_name = '{name}' AND string_value IS NOT NULL) AS {name}"
    for name in ("nickname", "device", "app_version"))

PLAYER_PROFILES = f"""
WITH state AS (
    SELECT user_id, {_LATEST},
           max(int_value) FILTER (param_name = 'level') AS level, max(event_time) AS last_seen,
           count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS active_days
    FROM event_params GROUP BY user_id
),
spent AS (
    SELECT user_id, count(*) AS purchases, coalesce(sum(usd_value) FILTER (NOT isnan(usd_value)), 0) AS revenue, max(event_time) AS last_purchase_time
    FROM ({DEDUP_PURCHASES}) GROUP BY user_id
),
arms AS (SELECT user_id, map_from_entries(list(row(experiment_id, ab_group) ORDER BY experiment_id)) AS experiments FROM ({RESOLVE_ASSIGNMENTS}) GROUP BY user_id)
SELECT user_id, is_test_user, platform, country, registration_time, nickname, device, app_version, level, last_seen, coalesce(active_days, 0) AS active_days,
       coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue, last_purchase_time, coalesce(experiments, map()::MAP(VARCHAR, VARCHAR)) AS experiments
FROM app_users LEFT JOIN state USING (user_id) LEFT JOIN spent USING (user_id) LEFT JOIN arms USING (user_id)"""

ERRORS_BY_RELEASE = r"""
WITH events AS (
    SELECT event_id, first(row(event_time, user_id, event_name) ORDER BY event_time, user_id, event_name NULLS FIRST) AS e,
           first(string_value ORDER BY string_value NULLS FIRST, int_value NULLS FIRST, float_value NULLS FIRST) FILTER (param_name = 'message') AS message,
           first(string_value ORDER BY string_value NULLS FIRST, int_value NULLS FIRST, float_value NULLS FIRST) FILTER (param_name = 'app_version') AS app_version
    FROM event_params GROUP BY event_id
),
versions AS (SELECT DISTINCT e[2] AS user_id, e[1] AS event_time, app_version FROM events WHERE app_version IS NOT NULL),
errors AS (
    SELECT event_id, e[2] AS user_id, e[1] AS event_time,
           regexp_replace(array_to_string(string_split(message, chr(10))[1:2], chr(10)), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS fault
    FROM events WHERE e[3] = 'Error' AND message IS NOT NULL
),
found AS (
    SELECT r.*, v.app_version FROM errors r LEFT JOIN versions v ON v.user_id = r.user_id AND v.event_time <= r.event_time
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY v.event_time DESC NULLS LAST, v.app_version) = 1
)
SELECT fault, f.app_version, count(*) AS errors, count(DISTINCT f.user_id) AS players, min(f.event_time) AS first_seen, max(f.event_time) AS last_seen,
       any_value(p.release_players) AS release_players, count(DISTINCT f.user_id) / any_value(p.release_players) AS affected_share
FROM found f LEFT JOIN (SELECT app_version, count(DISTINCT user_id) AS release_players FROM versions GROUP BY app_version) p ON p.app_version = f.app_version
GROUP BY fault, f.app_version"""

METRIC_ALERTS = f"""
WITH days AS ({PLAYER_DAYS}),
people AS (SELECT user_id, 'platform' AS dimension, platform AS segment FROM app_users WHERE NOT is_test_user
           UNION ALL SELECT user_id, 'country', country FROM app_users WHERE NOT is_test_user),
calendar AS (SELECT DISTINCT dimension, segment, CAST(d AS DATE) AS activity_date
             FROM people, range(DATE '2024-05-27', DATE '2024-08-21', INTERVAL 1 DAY) r(d)),
daily AS (
    SELECT c.dimension, c.segment, c.activity_date, count(*) FILTER (s.events > 0)::DOUBLE AS players, count(*) FILTER (s.purchases > 0)::DOUBLE AS payers,
           coalesce(sum(s.revenue), 0)::DOUBLE AS revenue, coalesce(sum(s.ad_revenue), 0)::DOUBLE AS ad_revenue
    FROM calendar c LEFT JOIN (SELECT * FROM people JOIN days USING (user_id)) s
      ON s.dimension = c.dimension AND s.segment IS NOT DISTINCT FROM c.segment AND s.activity_date = c.activity_date
    GROUP BY ALL
),
long AS (UNPIVOT daily ON players, payers, revenue, ad_revenue INTO NAME metric VALUE value),
expected AS (SELECT a.dimension, a.segment, a.metric, a.activity_date, a.value, median(b.value) AS expected, list(b.value) AS history
             FROM long a JOIN long b ON b.dimension = a.dimension AND b.segment IS NOT DISTINCT FROM a.segment AND b.metric = a.metric
              AND b.activity_date BETWEEN a.activity_date - 28 AND a.activity_date - 1
             WHERE a.activity_date >= DATE '2024-06-24' GROUP BY ALL),
scored AS (SELECT *, list_median(list_transform(history, lambda v: abs(v - expected))) AS spread FROM expected)
SELECT dimension, segment, metric, activity_date, value, expected, spread, 0.6745 * (value - expected) / spread AS score
FROM scored WHERE spread > 0.000001 AND abs(0.6745 * (value - expected) / spread) > 3.5"""

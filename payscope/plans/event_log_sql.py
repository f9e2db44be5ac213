"""Reference SQL (DuckDB dialect) for the event-log jobs, over views named after the
input tables."""

EVENT_NAME_DAILY = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_name,
       count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users, count(*) AS rows
FROM event_params GROUP BY ALL"""

PARAM_PROFILE = """
SELECT event_name, param_name, count(*) AS rows, count(DISTINCT event_id) AS events,
       count(string_value) AS string_rows, count(int_value) AS int_rows, count(float_value) AS float_rows,
       count(*) FILTER (WHERE string_value IS NULL AND int_value IS NULL AND float_value IS NULL) AS empty_rows,
       min(int_value) AS min_int, max(int_value) AS max_int, min(float_value) AS min_float,
       max(float_value) AS max_float, CAST(max(length(string_value)) AS INTEGER) AS max_chars,
       count(DISTINCT string_value) AS distinct_strings
FROM event_params GROUP BY ALL"""

HEAVY_EVENT_USERS = """
SELECT e.user_id, e.rows, e.share, e.events, u.is_test_user
FROM (SELECT user_id, count(*) AS rows, count(*) / (SELECT count(*) FROM event_params) AS share,
             count(DISTINCT event_id) AS events
      FROM event_params GROUP BY user_id) e
LEFT JOIN app_users u ON u.user_id = e.user_id
WHERE e.share >= 0.01"""

DAILY_ACTIVE_USERS = """
SELECT CAST(timezone('UTC', e.event_time) AS DATE) AS event_date, u.platform,
       count(DISTINCT e.user_id) AS active_users
FROM event_params e LEFT JOIN app_users u ON u.user_id = e.user_id
WHERE u.is_test_user IS NULL OR NOT u.is_test_user
GROUP BY ALL"""

USER_SESSIONS = """
WITH t AS (SELECT DISTINCT user_id, event_time FROM event_params),
flagged AS (
    SELECT user_id, event_time,
           CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                  OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time))
                     > 1800000000 THEN 1 ELSE 0 END AS new_session
    FROM t
),
numbered AS (
    SELECT user_id, event_time,
           sum(new_session) OVER (PARTITION BY user_id ORDER BY event_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT n.user_id, min(n.event_time) AS session_start, max(n.event_time) AS session_end,
       count(DISTINCT e.event_id) AS events,
       CAST((epoch_us(max(n.event_time)) - epoch_us(min(n.event_time))) // 1000000 AS BIGINT) AS duration_seconds
FROM numbered n JOIN event_params e ON e.user_id = n.user_id AND e.event_time = n.event_time
GROUP BY n.user_id, n.session"""

SCAN_FOOTPRINT = """
WITH r AS (
    SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS d FROM event_params
    WHERE CAST(timezone('UTC', event_time) AS DATE) BETWEEN DATE '2024-05-01' AND DATE '2024-08-31'
)
SELECT d AS event_date, 'user_id' AS column_name, count(*) AS rows, count(user_id) AS non_null,
       CAST(8 * count(user_id) AS BIGINT) AS bytes FROM r GROUP BY d
UNION ALL SELECT d, 'event_time', count(*), count(event_time), CAST(8 * count(event_time) AS BIGINT) FROM r GROUP BY d
UNION ALL SELECT d, 'event_name', count(*), count(event_name), CAST(coalesce(sum(strlen(event_name)), 0) AS BIGINT)
          FROM r GROUP BY d
UNION ALL SELECT d, 'event_id', count(*), count(event_id), CAST(8 * count(event_id) AS BIGINT) FROM r GROUP BY d
UNION ALL SELECT d, 'param_name', count(*), count(param_name), CAST(coalesce(sum(strlen(param_name)), 0) AS BIGINT)
          FROM r GROUP BY d
UNION ALL SELECT d, 'string_value', count(*), count(string_value),
          CAST(coalesce(sum(strlen(string_value)), 0) AS BIGINT) FROM r GROUP BY d
UNION ALL SELECT d, 'int_value', count(*), count(int_value), CAST(8 * count(int_value) AS BIGINT) FROM r GROUP BY d
UNION ALL SELECT d, 'float_value', count(*), count(float_value), CAST(8 * count(float_value) AS BIGINT)
          FROM r GROUP BY d"""

EVENT_PARAMS_BY_DAY = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS rows,
       count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT * FROM event_params) GROUP BY 1"""

-- Volunteers active at one moment, hour by hour: every start of a session and every full hour is tried as the peak.
WITH gaps AS (
    SELECT user_name, created_at,
           CASE WHEN created_at - lag(created_at) OVER w < INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS opens
    FROM classifications
    WINDOW w AS (PARTITION BY user_name ORDER BY created_at, classification_id)
), numbered AS (
    SELECT user_name, created_at, sum(opens) OVER (PARTITION BY user_name ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session_number
    FROM gaps
), sessions AS (
    SELECT min(created_at) AS s, max(created_at) AS e FROM numbered GROUP BY user_name, session_number
), hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(created_at)), date_trunc('hour', max(created_at)), INTERVAL 1 HOUR)) AS h
    FROM classifications
), moments AS (
    SELECT h, h AS t FROM hours
    UNION
    SELECT date_trunc('hour', s), s FROM sessions
), counted AS (
    SELECT h, t, (SELECT count(*) FROM sessions WHERE s <= t AND e >= t) AS n FROM moments
), peaks AS (
    SELECT h, n, t FROM counted QUALIFY row_number() OVER (PARTITION BY h ORDER BY n DESC, t) = 1
), means AS (
    SELECT h, sum(epoch_us(least(e, h + INTERVAL 1 HOUR)) - epoch_us(greatest(s, h))) / 3600000000.0 AS mean
    FROM hours JOIN sessions ON s < h + INTERVAL 1 HOUR AND e >= h
    GROUP BY h
)
SELECT h AS time_start, h + INTERVAL 1 HOUR AS time_end, n AS peak_volunteers, t AS peak_at, coalesce(mean, 0) AS mean_volunteers
FROM peaks LEFT JOIN means USING (h)

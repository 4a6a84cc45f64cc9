-- One row per user session: size, span, summed and median browser duration in minutes.
WITH r AS (
  SELECT classification_id, user_name, user_id, created_at,
         TRY_CAST(CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.started_at') END AS TIMESTAMPTZ) AS started_at,
         TRY_CAST(CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.finished_at') END AS TIMESTAMPTZ) AS finished_at,
         lag(created_at) OVER (PARTITION BY user_name ORDER BY created_at, classification_id) AS prev
  FROM classifications
),
f AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) >= 3600000000 THEN 1 ELSE 0 END AS s,
         (epoch_us(finished_at) - epoch_us(started_at)) / 60e6 AS d
  FROM r
),
x AS (
  SELECT *, CAST(sum(s) OVER (PARTITION BY user_name ORDER BY created_at, classification_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_number
  FROM f
)
SELECT user_name, session_number, count(*) AS n_class, min(created_at) AS session_start,
       max(created_at) AS session_end, sum(d) AS length_minutes, CAST(median(d) AS DOUBLE) AS median_duration_minutes
FROM x GROUP BY user_name, session_number

-- Sessions over all rows (a gap of 60 minutes or more splits), one row per session.
WITH r AS (
  SELECT classification_id, user_name, created_at,
         lag(created_at) OVER (PARTITION BY user_name ORDER BY created_at, classification_id) AS prev
  FROM classifications
),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) >= 3600000000 THEN 1 ELSE 0 END AS s FROM r),
x AS (SELECT *, sum(s) OVER (PARTITION BY user_name ORDER BY created_at, classification_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number FROM f)
SELECT user_name, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_class
FROM x GROUP BY user_name, session_number

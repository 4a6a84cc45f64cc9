-- Session numbers per user in (created_at, id) order; a gap of 60 minutes or more starts a session.
WITH r AS (
  SELECT classification_id, user_name, created_at,
         lag(created_at) OVER (PARTITION BY user_name ORDER BY created_at, classification_id) AS prev
  FROM classifications
),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) >= 3600000000 THEN 1 ELSE 0 END AS s FROM r)
SELECT classification_id, user_name, created_at,
       CAST(sum(s) OVER (PARTITION BY user_name ORDER BY created_at, classification_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_number
FROM f

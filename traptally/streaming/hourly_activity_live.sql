-- The hourly series of workflow 4471 after every row has arrived, with the hours that late rows may still change.
WITH c AS (
  SELECT date_trunc('hour', created_at) AS h, created_at, user_name, user_name NOT LIKE 'not-logged-in%' AS reg
  FROM classifications WHERE workflow_id = 4471
),
hours AS (
  SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h, max(created_at) AS newest FROM c
)
SELECT hours.h AS time_start, hours.h + INTERVAL 1 HOUR AS time_end, count(c.h) AS n_class_total,
       count(c.h) FILTER (WHERE reg) AS n_class_registered, count(c.h) FILTER (WHERE NOT reg) AS n_class_unregistered,
       count(DISTINCT user_name) AS n_users_total, count(DISTINCT user_name) FILTER (WHERE reg) AS n_users_registered,
       count(DISTINCT user_name) FILTER (WHERE NOT reg) AS n_users_unregistered,
       any_value(newest) >= hours.h + INTERVAL 73 HOUR AS settled
FROM hours LEFT JOIN c ON c.h = hours.h
GROUP BY hours.h

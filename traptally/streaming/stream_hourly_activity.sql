-- Hourly rows of workflow 4471 for every hour with at least one row, late rows included.
WITH r AS (
  SELECT user_name, date_trunc('hour', timezone('UTC', created_at)) AS h,
         NOT starts_with(user_name, 'not-logged-in') AS reg
  FROM classifications WHERE workflow_id = 4471
)
SELECT timezone('UTC', h) AS time_start, timezone('UTC', h + INTERVAL 1 HOUR) AS time_end,
       count(*) AS n_class_total, count(*) FILTER (WHERE reg) AS n_class_registered,
       count(*) FILTER (WHERE NOT reg) AS n_class_unregistered, count(DISTINCT user_name) AS n_users_total,
       count(DISTINCT user_name) FILTER (WHERE reg) AS n_users_registered,
       count(DISTINCT user_name) FILTER (WHERE NOT reg) AS n_users_unregistered
FROM r GROUP BY h

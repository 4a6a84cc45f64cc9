-- Per-user session profile over all rows.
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
),
sess AS (
  SELECT user_name, session_number, count(*) AS n, sum(d) AS len FROM x GROUP BY user_name, session_number
),
sx AS (
  SELECT *, max(session_number) OVER (PARTITION BY user_name) AS ns, max(len) OVER (PARTITION BY user_name) AS top
  FROM sess
),
ps AS (
  SELECT user_name, CAST(count(*) AS INTEGER) AS n_sessions, CAST(min(n) AS BIGINT) AS class_per_session_min,
         CAST(max(n) AS BIGINT) AS class_per_session_max, CAST(median(n) AS DOUBLE) AS class_per_session_med,
         avg(n) AS class_per_session_mean, avg(len) AS session_length_mean,
         CAST(median(len) AS DOUBLE) AS session_length_median, min(len) AS session_length_min,
         max(len) AS session_length_max,
         CAST(min(session_number) FILTER (WHERE len = top) AS INTEGER) AS which_session_longest,
         max(ns) AS ns,
         sum(len) FILTER (WHERE session_number <= 2) AS len_f, sum(len) FILTER (WHERE session_number > ns - 2) AS len_l,
         sum(n) FILTER (WHERE session_number <= 2) AS n_f, sum(n) FILTER (WHERE session_number > ns - 2) AS n_l,
         '[' || string_agg(CAST(n AS VARCHAR), '; ' ORDER BY session_number) || ']' AS class_count_session_list
  FROM sx GROUP BY user_name
),
pu AS (
  SELECT user_name, max(user_id) FILTER (WHERE NOT starts_with(user_name, 'not-logged-in')) AS user_id, count(*) AS n_class,
         CAST(count(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) AS INTEGER) AS n_days,
         min(CAST(timezone('UTC', created_at) AS DATE)) AS first_day,
         max(CAST(timezone('UTC', created_at) AS DATE)) AS last_day,
         (epoch_us(last(finished_at ORDER BY created_at, classification_id, finished_at NULLS FIRST))
          - epoch_us(first(started_at ORDER BY created_at, classification_id, started_at NULLS FIRST))) / 3600e6 AS tdiff_firstlast_hours,
         sum(d) AS time_spent_classifying_total_minutes, avg(d) AS class_length_mean_overall,
         CAST(median(d) AS DOUBLE) AS class_length_median_overall
  FROM x GROUP BY user_name
)
SELECT pu.user_name, user_id, n_class, n_sessions, n_days, first_day, last_day, tdiff_firstlast_hours,
       time_spent_classifying_total_minutes, class_per_session_min, class_per_session_max, class_per_session_med,
       class_per_session_mean, class_length_mean_overall, class_length_median_overall, session_length_mean,
       session_length_median, session_length_min, session_length_max, which_session_longest,
       CASE WHEN ns >= 4 THEN coalesce(len_f / 2.0, 0.0) ELSE 0.0 END AS mean_session_length_first2,
       CASE WHEN ns >= 4 THEN coalesce(len_l / 2.0, 0.0) ELSE 0.0 END AS mean_session_length_last2,
       CASE WHEN ns >= 4 THEN coalesce(len_f / n_f, 0.0) ELSE 0.0 END AS mean_class_length_first2,
       CASE WHEN ns >= 4 THEN coalesce(len_l / n_l, 0.0) ELSE 0.0 END AS mean_class_length_last2,
       class_count_session_list
FROM pu JOIN ps ON pu.user_name = ps.user_name

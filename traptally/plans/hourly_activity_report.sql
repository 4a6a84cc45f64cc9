-- Dense hourly series of workflow 4471 with registered shares and bands.
WITH r AS (
  SELECT user_name, date_trunc('hour', timezone('UTC', created_at)) AS h,
         NOT starts_with(user_name, 'not-logged-in') AS reg
  FROM classifications WHERE workflow_id = 4471
),
hours AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM r),
agg AS (
  SELECT h, count(*) AS ct, count(*) FILTER (WHERE reg) AS cr, count(*) FILTER (WHERE NOT reg) AS cu,
         count(DISTINCT user_name) AS ut, count(DISTINCT user_name) FILTER (WHERE reg) AS ur,
         count(DISTINCT user_name) FILTER (WHERE NOT reg) AS uu
  FROM r GROUP BY h
),
d AS (
  SELECT hours.h, coalesce(ct, 0) AS ct, coalesce(cr, 0) AS cr, coalesce(cu, 0) AS cu,
         coalesce(ut, 0) AS ut, coalesce(ur, 0) AS ur, coalesce(uu, 0) AS uu
  FROM hours LEFT JOIN agg ON hours.h = agg.h
),
f AS (
  SELECT *, CASE WHEN ct = 0 THEN NULL ELSE cr / ct END AS fc, CASE WHEN ct = 0 THEN NULL ELSE 25.0 / ct END AS dc,
            CASE WHEN ut = 0 THEN NULL ELSE ur / ut END AS fu, CASE WHEN ut = 0 THEN NULL ELSE 5.0 / ut END AS du
  FROM d
)
SELECT timezone('UTC', h) AS time_start, timezone('UTC', h + INTERVAL 1 HOUR) AS time_end,
       CAST(ct AS BIGINT) AS n_class_total, CAST(cr AS BIGINT) AS n_class_registered,
       CAST(cu AS BIGINT) AS n_class_unregistered, CAST(ut AS BIGINT) AS n_users_total,
       CAST(ur AS BIGINT) AS n_users_registered, CAST(uu AS BIGINT) AS n_users_unregistered,
       fc AS frac_class_registered, least(dc, 1 - fc) AS class_band_upper, least(dc, fc) AS class_band_lower,
       fu AS frac_users_registered, least(du, 1 - fu) AS users_band_upper, least(du, fu) AS users_band_lower
FROM f

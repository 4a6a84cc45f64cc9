-- Weekly retention by first-activity week (weeks start Monday UTC), zero-filled to the last active week.
WITH c AS (
  SELECT *,
    coalesce(subject_ids, CASE WHEN json_valid(subject_data) AND json_type(subject_data) = 'OBJECT'
      AND len(json_keys(subject_data)) = 1 THEN TRY_CAST(json_keys(subject_data)[1] AS BIGINT) END) AS subj,
    CASE WHEN regexp_full_match(workflow_version, '[0-9]+\.[0-9]+')
      THEN TRY_CAST(split_part(workflow_version, '.', 1) AS INTEGER) END AS vmaj,
    CASE WHEN regexp_full_match(workflow_version, '[0-9]+\.[0-9]+')
      THEN TRY_CAST(split_part(workflow_version, '.', 2) AS INTEGER) END AS vmin,
    coalesce(CASE WHEN json_valid(metadata) THEN json_type(metadata, '$.live_project') = 'BOOLEAN'
      AND json_extract_string(metadata, '$.live_project') = 'true' END, false) AS live
  FROM classifications
),
scoped AS (SELECT * FROM c WHERE workflow_id = 4471 AND vmaj = 52),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_name, subj, workflow_id, workflow_version
                                 ORDER BY classification_id, created_at, annotations, metadata, user_id NULLS FIRST, user_ip NULLS FIRST, subject_data NULLS FIRST, subject_ids NULLS FIRST, user_name NULLS FIRST, workflow_id NULLS FIRST, workflow_name NULLS FIRST, workflow_version NULLS FIRST, gold_standard NULLS FIRST, expert NULLS FIRST) AS rn
    FROM scoped WHERE live) WHERE rn = 1
),
w AS (SELECT DISTINCT user_name, CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week FROM kept),
cohort AS (SELECT user_name, min(week) AS cohort_week FROM w GROUP BY user_name),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week),
last AS (SELECT max(week) AS last_week FROM w),
grid AS (SELECT cohort_week, cohort_size, CAST(unnest(range(0, CAST((last_week - cohort_week) / 7 AS BIGINT) + 1)) AS INTEGER) AS week_offset
         FROM sizes, last),
act AS (SELECT cohort_week, CAST((w.week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS n_active
        FROM w JOIN cohort USING (user_name) GROUP BY ALL)
SELECT grid.cohort_week, grid.week_offset, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(n_active, 0) AS BIGINT) AS n_active
FROM grid LEFT JOIN act ON grid.cohort_week = act.cohort_week AND grid.week_offset = act.week_offset

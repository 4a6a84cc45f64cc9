-- Daily rows, active, new and registered users over cleaned rows, silent days filled.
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
k AS (SELECT user_name, CAST(timezone('UTC', created_at) AS DATE) AS day FROM kept),
firsts AS (SELECT user_name, min(day) AS day FROM k GROUP BY user_name),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM k),
agg AS (SELECT day, count(*) AS n_class, count(DISTINCT user_name) AS n_users,
               count(DISTINCT user_name) FILTER (WHERE NOT starts_with(user_name, 'not-logged-in')) AS n_reg
        FROM k GROUP BY day),
new AS (SELECT day, count(*) AS n_new FROM firsts GROUP BY day)
SELECT days.day, CAST(coalesce(n_class, 0) AS BIGINT) AS n_class, CAST(coalesce(n_users, 0) AS BIGINT) AS n_users,
       CAST(coalesce(n_new, 0) AS BIGINT) AS n_new_users, CAST(coalesce(n_reg, 0) AS BIGINT) AS n_registered_users
FROM days LEFT JOIN agg ON days.day = agg.day LEFT JOIN new ON days.day = new.day

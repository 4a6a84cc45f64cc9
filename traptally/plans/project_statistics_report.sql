-- Project figures for workflow 4471 major 52: scope, live and dedup counts, then engagement over kept rows.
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
u AS (SELECT user_name, count(*) AS x FROM kept GROUP BY user_name),
s AS (SELECT subj, count(*) AS n FROM kept WHERE subj IS NOT NULL GROUP BY subj),
g AS (SELECT x, row_number() OVER (ORDER BY x) AS i, count(*) OVER () AS nn, sum(x) OVER () AS t FROM u)
SELECT
  (SELECT count(*) FROM scoped) AS n_scoped,
  (SELECT count(*) FROM scoped WHERE NOT live) AS n_not_live,
  (SELECT count(*) FROM scoped WHERE live) - (SELECT count(*) FROM kept) AS n_duplicates,
  (SELECT count(*) FROM kept) AS n_class,
  (SELECT count(*) FROM s) AS n_subjects,
  (SELECT count(*) FROM u) AS n_users,
  (SELECT count(*) FROM u WHERE NOT starts_with(user_name, 'not-logged-in')) AS n_users_registered,
  (SELECT count(*) FROM u WHERE starts_with(user_name, 'not-logged-in')) AS n_users_anonymous,
  (SELECT count(*) FROM kept WHERE NOT starts_with(user_name, 'not-logged-in')) AS n_class_registered,
  (SELECT count(*) FROM kept WHERE starts_with(user_name, 'not-logged-in')) AS n_class_anonymous,
  (SELECT count(DISTINCT user_ip) FROM kept) AS n_ips,
  (SELECT CAST(timezone('UTC', min(created_at)) AS DATE) FROM kept) AS first_day,
  (SELECT CAST(timezone('UTC', max(created_at)) AS DATE) FROM kept) AS last_day,
  (SELECT max(classification_id) FROM kept) AS max_classification_id,
  (SELECT avg(n) FROM s) AS subject_class_mean,
  (SELECT CAST(median(n) AS DOUBLE) FROM s) AS subject_class_median,
  (SELECT CAST(min(n) AS BIGINT) FROM s) AS subject_class_min,
  (SELECT CAST(max(n) AS BIGINT) FROM s) AS subject_class_max,
  (SELECT avg(x) FROM u) AS user_class_mean,
  (SELECT CAST(median(x) AS DOUBLE) FROM u) AS user_class_median,
  (SELECT CAST(min(x) AS BIGINT) FROM u) AS user_class_min,
  (SELECT CAST(max(x) AS BIGINT) FROM u) AS user_class_max,
  (SELECT sum(CAST(x AS DOUBLE) * (2 * i - nn - 1)) / (CAST(max(nn) AS DOUBLE) * max(t)) FROM g) AS gini

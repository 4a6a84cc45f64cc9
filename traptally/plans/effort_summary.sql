-- Effort over cleaned rows from durations strictly between 0 and 30 minutes.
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
d AS (SELECT epoch_us(TRY_CAST(CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.finished_at') END AS TIMESTAMPTZ))
    - epoch_us(TRY_CAST(CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.started_at') END AS TIMESTAMPTZ)) AS us FROM kept),
v AS (SELECT CASE WHEN us > 0 AND us < 1800000000 THEN us / 1e6 END AS secs FROM d)
SELECT count(*) AS n_rows, count(secs) AS n_valid,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(secs) / count(*) END AS frac_valid,
       sum(secs) / 86400.0 AS total_days, sum(secs) / 86400.0 / 365.0 AS total_years,
       avg(secs) AS mean_seconds, CAST(median(secs) AS DOUBLE) AS median_seconds,
       count(*) * (avg(secs) / 86400.0) / 365.0 AS extrapolated_years,
       count(*) * (avg(secs) / 86400.0) / 365.0 * 168.0 / 40.0 AS fte_years
FROM v

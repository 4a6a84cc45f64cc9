-- Rows whose browser duration lies strictly between 0 and 30 minutes.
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
d AS (
  SELECT classification_id, user_name, created_at,
    epoch_us(TRY_CAST(CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.finished_at') END AS TIMESTAMPTZ))
    - epoch_us(TRY_CAST(CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.started_at') END AS TIMESTAMPTZ)) AS us
  FROM c
)
SELECT classification_id, user_name, created_at, us / 1e6 AS duration_seconds
FROM d WHERE us > 0 AND us < 1800000000

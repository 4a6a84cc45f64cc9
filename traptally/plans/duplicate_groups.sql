-- Members of repeated (user, subject, workflow, version) keys among live 4471/52 rows.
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
s AS (
  SELECT *, count(*) OVER (PARTITION BY user_name, subj, workflow_id, workflow_version) AS group_size
  FROM c WHERE workflow_id = 4471 AND vmaj = 52 AND live
)
SELECT classification_id, user_name, subj AS subject_id, workflow_id, workflow_version, created_at,
       user_name || '_' || CAST(subj AS VARCHAR) || '_' || CAST(workflow_id AS VARCHAR) || 'v' || workflow_version AS group_tag,
       group_size
FROM s WHERE group_size > 1

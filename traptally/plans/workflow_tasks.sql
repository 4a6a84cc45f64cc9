-- Tasks of each workflow version in use with type, first-task flag and English question text.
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
versions AS (SELECT DISTINCT workflow_id, vmaj, vmin FROM c WHERE vmaj IS NOT NULL AND vmin IS NOT NULL),
vt AS (
  SELECT v.workflow_id, v.vmaj AS version_major, v.vmin AS version_minor, wc.language, wc.strings,
         w.first_task, t.key AS task, t.value AS spec, t.value ->> 'type' AS task_type,
         CAST(json_array_length(json_keys(w.tasks)) AS INTEGER) AS n_tasks
  FROM versions v
  JOIN workflows w ON w.workflow_id = v.workflow_id AND w.version = v.vmaj
  JOIN workflow_contents wc ON wc.workflow_id = v.workflow_id AND wc.version = v.vmin,
  json_each(w.tasks) t
)
SELECT workflow_id, version_major, version_minor, task, task_type, task = first_task AS is_first,
       CASE WHEN spec ->> 'question' IS NOT NULL THEN strings ->> ('$."' || (spec ->> 'question') || '"')
            ELSE strings ->> ('$."' || (spec ->> 'instruction') || '"') END AS text,
       n_tasks
FROM vt WHERE language = 'en'

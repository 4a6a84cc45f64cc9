-- One row per annotation element of rows whose annotations are an array: task and raw answer text.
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
)
SELECT classification_id, subj AS subject_id, e.value ->> 'task' AS task,
       CASE WHEN json_type(e.value, '$.value') IS NULL OR json_type(e.value, '$.value') = 'NULL' THEN NULL
            WHEN json_type(e.value, '$.value') = 'VARCHAR' THEN e.value ->> 'value'
            ELSE CAST(json_extract(e.value, '$.value') AS VARCHAR) END AS value_text
FROM c, json_each(CASE WHEN json_valid(c.annotations) AND json_type(c.annotations) = 'ARRAY' THEN c.annotations END) e

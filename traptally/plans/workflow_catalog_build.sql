-- Labelled catalog items of every workflow version in use, one set per language.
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
),
lbl AS (SELECT *, CAST(NULL AS VARCHAR) AS none FROM vt),
items AS (
  SELECT workflow_id, version_major, version_minor, language, task, task_type, 'question' AS item_kind,
         none AS parent_key, task AS item_key, CAST(NULL AS INTEGER) AS position,
         strings ->> ('$."' || (spec ->> 'question') || '"') AS label
  FROM lbl WHERE task_type IN ('single', 'multiple')
  UNION ALL
  SELECT workflow_id, version_major, version_minor, language, task, task_type,
         CASE WHEN task_type = 'shortcut' THEN 'shortcut' ELSE 'answer' END, none, a.key, CAST(a.key AS INTEGER),
         strings ->> ('$."' || (a.value ->> 'label') || '"')
  FROM lbl, json_each(spec -> 'answers') a WHERE task_type IN ('single', 'multiple', 'shortcut')
  UNION ALL
  SELECT workflow_id, version_major, version_minor, language, task, task_type, 'instruction', none, task,
         CAST(NULL AS INTEGER), strings ->> ('$."' || (spec ->> 'instruction') || '"')
  FROM lbl WHERE task_type = 'drawing'
  UNION ALL
  SELECT workflow_id, version_major, version_minor, language, task, task_type, 'tool', none, a.key, CAST(a.key AS INTEGER),
         strings ->> ('$."' || (a.value ->> 'label') || '"')
  FROM lbl, json_each(spec -> 'tools') a WHERE task_type = 'drawing'
  UNION ALL
  SELECT workflow_id, version_major, version_minor, language, task, task_type, 'choice', none, a.value ->> '$',
         CAST(a.key AS INTEGER),
         strings ->> ('$."' || json_extract_string(spec, '$.choices."' || (a.value ->> '$') || '".label') || '"')
  FROM lbl, json_each(spec -> 'choicesOrder') a WHERE task_type = 'survey'
  UNION ALL
  SELECT workflow_id, version_major, version_minor, language, task, task_type, 'survey_question', none,
         a.value ->> '$', CAST(a.key AS INTEGER),
         strings ->> ('$."' || json_extract_string(spec, '$.questions."' || (a.value ->> '$') || '".label') || '"')
  FROM lbl, json_each(spec -> 'questionsOrder') a WHERE task_type = 'survey'
  UNION ALL
  SELECT workflow_id, version_major, version_minor, language, task, task_type, 'survey_answer', q.value ->> '$',
         b.value ->> '$', CAST(b.key AS INTEGER),
         strings ->> ('$."' || json_extract_string(spec, '$.questions."' || (q.value ->> '$') || '".answers."'
                                                         || (b.value ->> '$') || '".label') || '"')
  FROM lbl, json_each(spec -> 'questionsOrder') q,
       json_each(json_extract(spec, '$.questions."' || (q.value ->> '$') || '".answersOrder')) b
  WHERE task_type = 'survey'
)
SELECT * FROM items

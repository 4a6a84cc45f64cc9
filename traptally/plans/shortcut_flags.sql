-- Per workflow-4471 row, shortcut task present, and tick box of its version: whether it was ticked.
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
rows4471 AS (SELECT * FROM c WHERE workflow_id = 4471 AND json_valid(annotations) AND json_type(annotations) = 'ARRAY'),
versions AS (SELECT DISTINCT workflow_id, vmaj, vmin FROM rows4471 WHERE vmaj IS NOT NULL AND vmin IS NOT NULL),
boxes AS (
  SELECT v.workflow_id, v.vmaj, v.vmin, t.key AS task, CAST(a.key AS INTEGER) AS box_position,
         wc.strings ->> ('$."' || (a.value ->> 'label') || '"') AS box_label
  FROM versions v
  JOIN workflows w ON w.workflow_id = v.workflow_id AND w.version = v.vmaj
  JOIN workflow_contents wc ON wc.workflow_id = v.workflow_id AND wc.version = v.vmin AND wc.language = 'en',
  json_each(w.tasks) t, json_each(t.value -> 'answers') a
  WHERE t.value ->> 'type' = 'shortcut'
),
tr AS (
  SELECT r.classification_id, r.subj, r.user_name, r.workflow_id, r.vmaj, r.vmin, e.value ->> 'task' AS task,
         json_extract(e.value, '$.value') AS v
  FROM rows4471 r, json_each(r.annotations) e
)
SELECT tr.classification_id, tr.subj AS subject_id, tr.user_name, tr.task, box_position, box_label,
       coalesce(CASE WHEN json_type(v) = 'ARRAY' THEN list_contains(json_transform(v, '["VARCHAR"]'), box_label) END,
                false) AS ticked
FROM tr JOIN boxes ON tr.workflow_id = boxes.workflow_id AND tr.vmaj = boxes.vmaj AND tr.vmin = boxes.vmin
                  AND tr.task = boxes.task

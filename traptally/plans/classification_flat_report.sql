-- Every T0 mark of every row with classification, subject record and retirement fields in one row.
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
tasks AS (
  SELECT c.*, t.value AS tv
  FROM c, json_each(CASE WHEN json_valid(c.annotations) AND json_type(c.annotations) = 'ARRAY'
                         THEN c.annotations END) t
),
marks AS (
  SELECT tasks.*, CAST(m.key AS INTEGER) AS mark_index, m.value ->> 'choice' AS choice, m.value AS mv
  FROM tasks, json_each(CASE WHEN json_type(tv, '$.value') = 'ARRAY' THEN tv -> 'value' END) m
  WHERE json_type(m.value) = 'OBJECT' AND m.value ->> 'choice' IS NOT NULL
),
flat AS (
  SELECT marks.*,
         CASE WHEN json_valid(subject_data) AND json_type(subject_data) = 'OBJECT' AND len(json_keys(subject_data)) = 1
              THEN json_keys(subject_data)[1] END AS skey
  FROM marks WHERE tv ->> 'task' = 'T0'
),
rec AS (SELECT *, json_extract(subject_data, '$."' || skey || '"') AS r FROM flat),
ret AS (SELECT *, CASE WHEN json_type(r) = 'OBJECT' AND json_type(r, '$.retired') = 'OBJECT'
                       THEN json_extract(r, '$.retired') END AS rt FROM rec)
SELECT classification_id, user_name, workflow_id, workflow_version, created_at, TRY_CAST(skey AS BIGINT) AS subject_id,
       CASE WHEN json_type(r) = 'OBJECT' THEN r ->> 'ID' END AS capture_id,
       CASE WHEN json_type(r) = 'OBJECT' THEN r ->> '$."#Image 1"' END AS imagename1,
       CASE WHEN json_type(r) = 'OBJECT' THEN r ->> '$."#Image 2"' END AS imagename2,
       CASE WHEN json_type(r) = 'OBJECT' THEN r ->> '$."#Image 3"' END AS imagename3,
       TRY_CAST(rt ->> 'id' AS BIGINT) AS retired_id,
       TRY_CAST(rt ->> 'classifications_count' AS INTEGER) AS retired_classifications_count,
       rt ->> 'retirement_reason' AS retirement_reason, TRY_CAST(rt ->> 'retired_at' AS TIMESTAMPTZ) AS retired_at,
       mark_index, choice, coalesce((SELECT map_from_entries(list((a.key, CASE WHEN json_type(a.value) = 'VARCHAR' THEN a.value ->> '$'
                                                      WHEN json_type(a.value) = 'NULL' THEN NULL
                                                      ELSE CAST(a.value AS VARCHAR) END)))
                  FROM json_each(CASE WHEN json_type(mv, '$.answers') = 'OBJECT' THEN json_extract(mv, '$.answers') END) a),
                 CAST(MAP {} AS MAP(VARCHAR, VARCHAR))) AS answers
FROM ret

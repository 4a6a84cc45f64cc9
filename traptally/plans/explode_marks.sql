-- Every mark (element with a choice) of every task's list value, all rows, with answers as a map.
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
)
SELECT classification_id, subj AS subject_id, user_name, workflow_id, workflow_version, created_at,
       tv ->> 'task' AS task, mark_index, choice,
       CASE WHEN choice = 'NOTHINGHERE' THEN 'Z_NOTHINGHERE' ELSE choice END AS choice_z,
       coalesce((SELECT map_from_entries(list((a.key, CASE WHEN json_type(a.value) = 'VARCHAR' THEN a.value ->> '$'
                                                      WHEN json_type(a.value) = 'NULL' THEN NULL
                                                      ELSE CAST(a.value AS VARCHAR) END)))
                  FROM json_each(CASE WHEN json_type(mv, '$.answers') = 'OBJECT' THEN json_extract(mv, '$.answers') END) a),
                 CAST(MAP {} AS MAP(VARCHAR, VARCHAR))) AS answers,
       CASE WHEN json_type(mv, '$.answers.HOWMANY') = 'VARCHAR' THEN mv -> 'answers' ->> 'HOWMANY'
            WHEN json_type(mv, '$.answers.HOWMANY') IN ('NULL') THEN NULL
            ELSE CAST(json_extract(mv, '$.answers.HOWMANY') AS VARCHAR) END AS number_of_animals
FROM marks

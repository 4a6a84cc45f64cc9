-- Per DEER mark of task T0: composition vector and behaviour list.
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
t AS (
  SELECT c.classification_id, c.subj, c.user_name, e.value AS tv
  FROM c, json_each(CASE WHEN json_valid(c.annotations) AND json_type(c.annotations) = 'ARRAY' THEN c.annotations END) e
),
m AS (
  SELECT classification_id, subj, user_name, CAST(k.key AS INTEGER) AS mark_index, k.value AS mv
  FROM t, json_each(CASE WHEN tv ->> 'task' = 'T0' AND json_type(tv, '$.value') = 'ARRAY' THEN tv -> 'value' END) k
  WHERE json_type(k.value) = 'OBJECT' AND k.value ->> 'choice' = 'DEER'
)
SELECT classification_id, subj AS subject_id, user_name, mark_index,
       [coalesce(TRY_CAST(mv -> 'answers' ->> 'ADULTANTLERLESS' AS INTEGER), 0),
        coalesce(TRY_CAST(mv -> 'answers' ->> 'ADULTANTLERED' AS INTEGER), 0),
        coalesce(TRY_CAST(mv -> 'answers' ->> 'ADULTHEADNOTVISIBLE' AS INTEGER), 0),
        coalesce(TRY_CAST(mv -> 'answers' ->> 'YOUNG' AS INTEGER), 0)] AS deer_counts,
       CASE WHEN json_type(mv, '$.answers.BEHAVIOR') = 'ARRAY'
            THEN json_transform(json_extract(mv, '$.answers.BEHAVIOR'), '["VARCHAR"]')
            ELSE CAST([] AS VARCHAR[]) END AS behaviours
FROM m

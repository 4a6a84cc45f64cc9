-- Long tallies per subject of cleaned rows: choices, choice-question-answers and shortcut boxes.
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
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_name, subj, workflow_id, workflow_version
                                 ORDER BY classification_id, created_at, annotations, metadata, user_id NULLS FIRST, user_ip NULLS FIRST, subject_data NULLS FIRST, subject_ids NULLS FIRST, user_name NULLS FIRST, workflow_id NULLS FIRST, workflow_name NULLS FIRST, workflow_version NULLS FIRST, gold_standard NULLS FIRST, expert NULLS FIRST) AS rn
    FROM c WHERE workflow_id = 4471 AND vmaj = 52 AND live) WHERE rn = 1
),
k AS (SELECT row_number() OVER () AS rid, * FROM kept),
tasks AS (
  SELECT k.rid, k.subj, k.classification_id, e.value ->> 'task' AS task, json_extract(e.value, '$.value') AS v
  FROM k, json_each(CASE WHEN json_valid(k.annotations) AND json_type(k.annotations) = 'ARRAY' THEN k.annotations END) e
),
marks AS (
  SELECT t.rid, t.subj, t.classification_id, m.value ->> 'choice' AS choice, m.value AS mv
  FROM tasks t, json_each(CASE WHEN t.task = 'T0' AND json_type(t.v) = 'ARRAY' THEN t.v END) m
  WHERE json_type(m.value) = 'OBJECT' AND m.value ->> 'choice' IS NOT NULL
),
shortcut AS (SELECT rid, subj, classification_id, v FROM tasks WHERE task = 'T1'),
counted AS (
  SELECT subj, count(*) AS class_count FROM (
    SELECT subj, classification_id FROM marks UNION SELECT subj, classification_id FROM shortcut) GROUP BY subj
),
answers AS (
  SELECT marks.subj, choice, a.key AS question, a.value AS av
  FROM marks, json_each(CASE WHEN json_type(mv, '$.answers') = 'OBJECT' THEN json_extract(mv, '$.answers') END) a
  WHERE json_type(a.value) <> 'NULL'
),
items AS (
  SELECT subj, choice, question, i.value ->> '$' AS answer
  FROM answers, json_each(av) i WHERE json_type(av) = 'ARRAY' AND json_type(i.value) <> 'NULL'
  UNION ALL
  SELECT subj, choice, question, CASE WHEN json_type(av) = 'VARCHAR' THEN av ->> '$' ELSE CAST(av AS VARCHAR) END
  FROM answers WHERE json_type(av) <> 'ARRAY'
),
ticks AS (
  SELECT DISTINCT rid, subj, i.value ->> '$' AS answer
  FROM shortcut, json_each(CASE WHEN json_type(v) = 'ARRAY' THEN v END) i WHERE json_type(i.value) <> 'NULL'
),
long AS (
  SELECT subj, 'choice' AS level, choice, CAST(NULL AS VARCHAR) AS question, CAST(NULL AS VARCHAR) AS answer,
         count(*) AS n_votes FROM marks GROUP BY subj, choice
  UNION ALL
  SELECT subj, 'answer', choice, question, answer, count(*) FROM items GROUP BY subj, choice, question, answer
  UNION ALL
  SELECT subj, 'shortcut', NULL, NULL, answer, count(*) FROM ticks GROUP BY subj, answer
)
SELECT long.subj AS subject_id, level, choice, question, answer, n_votes, class_count,
       CASE WHEN level = 'shortcut' THEN n_votes / class_count END AS frac
FROM long JOIN counted ON long.subj = counted.subj

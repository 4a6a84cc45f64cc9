-- Most-voted HOWMANY per (subject, choice), ties kept.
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
nodup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subj, user_name ORDER BY classification_id, created_at, annotations, metadata,
      user_id NULLS FIRST, user_ip NULLS FIRST, subject_data NULLS FIRST, subject_ids NULLS FIRST, user_name NULLS FIRST,
      workflow_id NULLS FIRST, workflow_name NULLS FIRST, workflow_version NULLS FIRST, gold_standard NULLS FIRST, expert NULLS FIRST) AS rn FROM c)
  WHERE rn = 1 AND workflow_id = 4471 AND vmaj = 52 AND vmin = 10
),
tasks AS (
  SELECT n.subj, n.user_name, n.classification_id, t.value AS tv
  FROM nodup n, json_each(CASE WHEN json_valid(n.annotations) AND json_type(n.annotations) = 'ARRAY'
                               THEN n.annotations END) t
),
marks AS (
  SELECT subj AS subject_id, user_name, classification_id, CAST(m.key AS INTEGER) AS mark_index,
         m.value ->> 'choice' AS choice, m.value AS mv
  FROM tasks, json_each(CASE WHEN tv ->> 'task' = 'T0' AND json_type(tv, '$.value') = 'ARRAY'
                             THEN tv -> 'value' END) m
  WHERE json_type(m.value) = 'OBJECT' AND m.value ->> 'choice' IS NOT NULL
),
cnt AS (
  SELECT subject_id, choice, mv -> 'answers' ->> 'HOWMANY' AS number_of_animals,
         count(mv -> 'answers' ->> 'HOWMANY') AS n
  FROM marks GROUP BY ALL
),
modal AS (
  SELECT subject_id, choice, number_of_animals, CAST(n AS BIGINT) AS number_of_votes_for_count,
         CASE WHEN sum(n) OVER (PARTITION BY subject_id) = 0 THEN NULL
              ELSE n / sum(n) OVER (PARTITION BY subject_id) END AS frac_votes_for_count,
         max(n) OVER (PARTITION BY subject_id, choice) AS top
  FROM cnt
)
SELECT subject_id, choice, number_of_animals, number_of_votes_for_count, frac_votes_for_count
FROM modal WHERE number_of_votes_for_count = top

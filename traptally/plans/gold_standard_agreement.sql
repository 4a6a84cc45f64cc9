-- Per user: non-gold cleaned rows on gold subjects and exact matches of their choice sets.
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
ch AS (
  SELECT k.rid, m.value ->> 'choice' AS choice
  FROM k,
       json_each(CASE WHEN json_valid(k.annotations) AND json_type(k.annotations) = 'ARRAY' THEN k.annotations END) e,
       json_each(CASE WHEN e.value ->> 'task' = 'T0' AND json_type(e.value, '$.value') = 'ARRAY'
                      THEN e.value -> 'value' END) m
  WHERE json_type(m.value) = 'OBJECT' AND m.value ->> 'choice' IS NOT NULL
),
sets AS (
  SELECT k.rid, k.subj, k.user_name, k.classification_id, k.created_at, coalesce(k.gold_standard, false) AS gold,
         coalesce((SELECT list_sort(list_distinct(list(choice))) FROM ch WHERE ch.rid = k.rid), CAST([] AS VARCHAR[])) AS cs
  FROM k
),
g AS (SELECT subj, arg_min(cs, (classification_id, created_at)) AS gold_set FROM sets WHERE gold GROUP BY subj)
SELECT user_name, count(*) AS n_gold_subjects, count(*) FILTER (WHERE cs = gold_set) AS n_exact,
       count(*) FILTER (WHERE cs = gold_set) / count(*) AS accuracy
FROM sets JOIN g ON sets.subj = g.subj WHERE NOT gold GROUP BY user_name

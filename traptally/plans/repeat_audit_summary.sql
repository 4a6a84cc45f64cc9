-- Range of choice-list sizes, pairs with several marks and agreeing pairs of the repeat audit.
SELECT min(n_marks) AS min_marks, max(n_marks) AS max_marks, count(*) AS n_pairs,
       count(*) FILTER (WHERE n_marks > 1) AS n_pairs_several_marks, count(*) FILTER (WHERE all_agree) AS n_pairs_agreeing
FROM (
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
ids AS (
  SELECT subj, user_name, classification_id, min(annotations) AS annotations
  FROM c WHERE workflow_id = 4471 GROUP BY subj, user_name, classification_id
),
ch AS (
  SELECT i.subj, i.user_name, i.classification_id, k.value ->> 'choice' AS choice
  FROM ids i,
       json_each(CASE WHEN json_valid(i.annotations) AND json_type(i.annotations) = 'ARRAY' THEN i.annotations END) e,
       json_each(CASE WHEN e.value ->> 'task' = 'T0' AND json_type(e.value, '$.value') = 'ARRAY'
                      THEN e.value -> 'value' END) k
  WHERE json_type(k.value) = 'OBJECT' AND k.value ->> 'choice' IS NOT NULL
),
pairs AS (SELECT subj, user_name, count(*) AS n FROM ids GROUP BY subj, user_name HAVING count(*) >= 2),
lists AS (SELECT subj, user_name, list_sort(list(choice)) AS choices FROM ch GROUP BY subj, user_name)
SELECT p.subj AS subject_id, p.user_name, p.n AS n_classifications,
       coalesce(l.choices, CAST([] AS VARCHAR[])) AS choices,
       CAST(len(coalesce(l.choices, CAST([] AS VARCHAR[]))) AS INTEGER) AS n_marks,
       len(list_distinct(coalesce(l.choices, CAST([] AS VARCHAR[])))) = 1 AS all_agree
FROM pairs p LEFT JOIN lists l ON p.subj IS NOT DISTINCT FROM l.subj AND p.user_name = l.user_name
) audit

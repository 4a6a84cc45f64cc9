-- Active survey subjects per upload batch with export and platform classification counts.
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
per AS (SELECT subj, count(*) AS n, max(created_at) AS last FROM kept GROUP BY subj),
active AS (SELECT subject_id, subject_set_id, classifications_count FROM subjects
           WHERE workflow_id = 4471 AND retired_at IS NULL)
SELECT subject_set_id, count(*) AS n_active, count(*) FILTER (WHERE n IS NULL) AS n_never_classified,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS export_classifications,
       CAST(coalesce(sum(classifications_count), 0) AS BIGINT) AS platform_classifications,
       max(last) AS last_classified_at
FROM active LEFT JOIN per ON active.subject_id = per.subj GROUP BY subject_set_id

-- Surplus rows and repeated keys among live 4471/52 rows.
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
k AS (
  SELECT count(*) AS n FROM c WHERE workflow_id = 4471 AND vmaj = 52 AND live
  GROUP BY user_name, subj, workflow_id, workflow_version
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS n_surplus,
       CASE WHEN coalesce(sum(n), 0) = 0 THEN NULL ELSE (coalesce(sum(n), 0) - count(*)) * 100.0 / sum(n) END AS pct_surplus,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS n_repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS n_rows_in_repeated_keys
FROM k

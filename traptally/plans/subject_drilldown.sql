-- Every classification and T0 mark of the most classified subject (ties to the smallest id); rows without marks
-- give one row with NULL mark fields.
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
busiest AS (SELECT subj FROM c WHERE subj IS NOT NULL GROUP BY subj ORDER BY count(*) DESC, subj LIMIT 1),
r AS (SELECT row_number() OVER () AS rid, * FROM c WHERE subj = (SELECT subj FROM busiest)),
m AS (
  SELECT r.rid, CAST(k.key AS INTEGER) AS mark_index, k.value ->> 'choice' AS choice, k.value AS mv
  FROM r, json_each(CASE WHEN json_valid(r.annotations) AND json_type(r.annotations) = 'ARRAY' THEN r.annotations END) e,
       json_each(CASE WHEN e.value ->> 'task' = 'T0' AND json_type(e.value, '$.value') = 'ARRAY'
                      THEN e.value -> 'value' END) k
  WHERE json_type(k.value) = 'OBJECT' AND k.value ->> 'choice' IS NOT NULL
)
SELECT classification_id, user_name, created_at, workflow_version, mark_index, choice,
       CASE WHEN m.mv IS NOT NULL THEN coalesce((SELECT map_from_entries(list((a.key, CASE WHEN json_type(a.value) = 'VARCHAR' THEN a.value ->> '$'
                                                      WHEN json_type(a.value) = 'NULL' THEN NULL
                                                      ELSE CAST(a.value AS VARCHAR) END)))
                  FROM json_each(CASE WHEN json_type(mv, '$.answers') = 'OBJECT' THEN json_extract(mv, '$.answers') END) a),
                 CAST(MAP {} AS MAP(VARCHAR, VARCHAR))) END AS answers
FROM r LEFT JOIN m ON r.rid = m.rid

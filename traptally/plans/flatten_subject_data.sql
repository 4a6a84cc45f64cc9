-- One row per key of each subject_data object, with the record's fields and retirement.
WITH e AS (
  SELECT c.classification_id, s.key, s.value AS v
  FROM classifications c,
       json_each(CASE WHEN json_valid(c.subject_data) AND json_type(c.subject_data) = 'OBJECT'
                      THEN c.subject_data END) s
),
r AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.retired') = 'OBJECT'
                     THEN json_extract(v, '$.retired') END AS ret FROM e)
SELECT classification_id, TRY_CAST(key AS BIGINT) AS subject_id,
       CASE WHEN json_type(v) = 'OBJECT' THEN v ->> 'ID' END AS capture_id,
       CASE WHEN json_type(v) = 'OBJECT' THEN v ->> '$."#Image 1"' END AS imagename1,
       CASE WHEN json_type(v) = 'OBJECT' THEN v ->> '$."#Image 2"' END AS imagename2,
       CASE WHEN json_type(v) = 'OBJECT' THEN v ->> '$."#Image 3"' END AS imagename3,
       TRY_CAST(ret ->> 'id' AS BIGINT) AS retired_id,
       TRY_CAST(ret ->> 'workflow_id' AS INTEGER) AS retired_workflow_id,
       TRY_CAST(ret ->> 'subject_id' AS BIGINT) AS retired_subject_id,
       TRY_CAST(ret ->> 'classifications_count' AS INTEGER) AS retired_classifications_count,
       ret ->> 'retirement_reason' AS retirement_reason,
       TRY_CAST(ret ->> 'created_at' AS TIMESTAMPTZ) AS retired_created_at,
       TRY_CAST(ret ->> 'updated_at' AS TIMESTAMPTZ) AS retired_updated_at,
       TRY_CAST(ret ->> 'retired_at' AS TIMESTAMPTZ) AS retired_at
FROM r

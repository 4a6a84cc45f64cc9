-- Browser times, live flag, creation time and UTC day of every row.
SELECT classification_id, created_at, CAST(timezone('UTC', created_at) AS DATE) AS created_day,
  TRY_CAST(CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.started_at') END AS TIMESTAMPTZ) AS started_at,
  TRY_CAST(CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.finished_at') END AS TIMESTAMPTZ) AS finished_at,
  CASE WHEN json_valid(metadata) AND json_type(metadata, '$.live_project') = 'BOOLEAN'
       THEN json_extract_string(metadata, '$.live_project') = 'true' END AS live_project
FROM classifications

-- Distinct label texts of all workflow strings with their column-safe slugs.
WITH l AS (
  SELECT DISTINCT e.value ->> '$' AS label
  FROM workflow_contents w, json_each(w.strings) e WHERE json_type(e.value) = 'VARCHAR'
),
s1 AS (
  SELECT label, replace(replace(translate(lower(label), '!"#%''()*+,-./:;<=>?@[\]^_`{|}~', ''), ' ', '_'), chr(10), '_') AS s
  FROM l
),
s2 AS (SELECT label, replace(replace(s, '__', '_'), '__', '_') AS s FROM s1),
s3 AS (SELECT label, CASE WHEN length(s) > 35 THEN left(s, 16) || '__' || right(s, 16) ELSE s END AS s FROM s2)
SELECT label, regexp_replace(regexp_replace(s, '^_', ''), '_$', '') AS slug FROM s3

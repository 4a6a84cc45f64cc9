-- Per row with an annotations array: T0 marks with a choice plus T1 entries, and T0's list length.
WITH r AS (
  SELECT row_number() OVER () AS rid, classification_id, annotations FROM classifications
  WHERE json_valid(annotations) AND json_type(annotations) = 'ARRAY'
),
t AS (
  SELECT r.rid, r.classification_id, e.value ->> 'task' AS task, json_extract(e.value, '$.value') AS v
  FROM r LEFT JOIN LATERAL json_each(r.annotations) e ON true
),
per_task AS (
  SELECT rid, classification_id,
         CASE WHEN task = 'T0' AND json_type(v) = 'ARRAY' THEN json_array_length(v) ELSE 0 END AS n_list,
         CASE WHEN task = 'T0' AND json_type(v) = 'ARRAY'
              THEN (SELECT count(*) FROM json_each(v) m
                    WHERE json_type(m.value) = 'OBJECT' AND m.value ->> 'choice' IS NOT NULL) ELSE 0 END AS n_marked,
         CASE WHEN task = 'T1' THEN 1 ELSE 0 END AS n_short
  FROM t
)
SELECT classification_id, CAST(sum(n_marked) + sum(n_short) AS INTEGER) AS n_marks,
       CAST(sum(n_list) AS INTEGER) AS n_choices
FROM per_task GROUP BY rid, classification_id

-- Subjects per (camera, consensus species) with mean support and tied subjects.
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
v AS (SELECT subject_id, choice, count(*) AS votes FROM marks GROUP BY subject_id, choice),
s AS (SELECT subject_id, sum(votes) AS total, max(votes) AS top, count(*) AS n_choices FROM v GROUP BY subject_id),
t AS (SELECT v.subject_id, count(*) AS n_tied FROM v JOIN s ON v.subject_id = s.subject_id AND v.votes = s.top GROUP BY v.subject_id),
w AS (SELECT subject_id, choice, row_number() OVER (PARTITION BY subject_id ORDER BY votes DESC, choice = 'NOTHINGHERE', choice) AS rn FROM v),
cons AS (
  SELECT s.subject_id, w.choice AS species, CAST(s.total AS BIGINT) AS num_classifications,
         CAST(s.top AS BIGINT) AS number_votes_for_species, s.top / s.total AS frac_votes_for_species,
         CASE WHEN s.n_choices = 1 OR s.total = 1 THEN 0.0
              ELSE -(t.n_tied * (s.top / s.total) * ln(s.top / s.total)) / ln(s.total) END AS top_choice_evenness,
         CAST(t.n_tied AS INTEGER) AS n_tied
  FROM s JOIN w ON s.subject_id = w.subject_id AND w.rn = 1 JOIN t ON t.subject_id = s.subject_id
),
img AS (
  SELECT subject_id, workflow_id,
    CASE WHEN len(string_split(imagename1, '_')) >= 3 THEN left(string_split(imagename1, '_')[3], 6) END AS camera_id,
    imagename1, imagename2, imagename3, imagelink1, imagelink2, imagelink3
  FROM (
    SELECT subject_id, workflow_id,
      CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN metadata ->> '$."#Image 1"' END AS imagename1,
      CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN metadata ->> '$."#Image 2"' END AS imagename2,
      CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN metadata ->> '$."#Image 3"' END AS imagename3,
      CASE WHEN json_valid(locations) AND json_type(locations) = 'OBJECT' THEN locations ->> '$."0"' END AS imagelink1,
      CASE WHEN json_valid(locations) AND json_type(locations) = 'OBJECT' THEN locations ->> '$."1"' END AS imagelink2,
      CASE WHEN json_valid(locations) AND json_type(locations) = 'OBJECT' THEN locations ->> '$."2"' END AS imagelink3
    FROM subjects WHERE workflow_id = 4471)
)
SELECT camera_id, species, count(*) AS n_subjects, avg(frac_votes_for_species) AS mean_support,
       count(*) FILTER (WHERE n_tied > 1) AS n_tied_subjects
FROM cons LEFT JOIN img ON cons.subject_id = img.subject_id GROUP BY camera_id, species

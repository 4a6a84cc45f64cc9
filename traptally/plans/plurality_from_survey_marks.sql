-- Plurality consensus on T0 marks of live workflow 4471 version 52.10 rows, first per (user, subject).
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
rows1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subj, user_name ORDER BY classification_id, created_at, annotations, metadata, user_id NULLS FIRST, user_ip NULLS FIRST, subject_data NULLS FIRST, subject_ids NULLS FIRST, user_name NULLS FIRST, workflow_id NULLS FIRST, workflow_name NULLS FIRST, workflow_version NULLS FIRST, gold_standard NULLS FIRST, expert NULLS FIRST) AS rn
    FROM c WHERE workflow_id = 4471 AND vmaj = 52 AND vmin = 10 AND live) WHERE rn = 1
),
marks AS (
  SELECT r.subj AS subject_id, r.classification_id, m.value AS mv, m.value ->> 'choice' AS choice
  FROM rows1 r,
       json_each(CASE WHEN json_valid(r.annotations) AND json_type(r.annotations) = 'ARRAY' THEN r.annotations END) e,
       json_each(CASE WHEN e.value ->> 'task' = 'T0' AND json_type(e.value, '$.value') = 'ARRAY'
                      THEN e.value -> 'value' END) m
  WHERE json_type(m.value) = 'OBJECT' AND m.value ->> 'choice' IS NOT NULL
),
mapped AS (
  SELECT subject_id, classification_id, CASE WHEN choice <> 'NOTHINGHERE' THEN choice END AS species,
         CASE WHEN json_type(mv, '$.answers.HOWMANY') = 'VARCHAR' THEN
           CASE mv -> 'answers' ->> 'HOWMANY' WHEN '1150' THEN '11-50' WHEN '51' THEN '51+'
             ELSE CASE WHEN (mv -> 'answers' ->> 'HOWMANY') IN ('1', '2', '3', '4', '5', '6', '7', '8', '9', '10')
                       THEN mv -> 'answers' ->> 'HOWMANY' END END END AS b,
         CASE WHEN json_type(mv, '$.answers.BEHAVIOR') = 'ARRAY'
              THEN json_transform(json_extract(mv, '$.answers.BEHAVIOR'), '["VARCHAR"]') END AS beh,
         coalesce(json_type(mv, '$.answers.YOUNGPRESENT') = 'VARCHAR' AND (mv -> 'answers' ->> 'YOUNGPRESENT') = 'YES', false) AS yp
  FROM marks
),
lines AS (
  SELECT subject_id, classification_id, species, CASE WHEN count(*) FILTER (WHERE b = '11-50') > 0 THEN '11-50'
         WHEN count(*) FILTER (WHERE b = '51+') > 0 THEN '51+'
         WHEN sum(CASE WHEN b NOT IN ('11-50', '51+') THEN CAST(b AS INTEGER) END) IS NULL THEN NULL
         WHEN sum(CASE WHEN b NOT IN ('11-50', '51+') THEN CAST(b AS INTEGER) END) <= 10
           THEN CAST(sum(CASE WHEN b NOT IN ('11-50', '51+') THEN CAST(b AS INTEGER) END) AS VARCHAR)
         WHEN sum(CASE WHEN b NOT IN ('11-50', '51+') THEN CAST(b AS INTEGER) END) <= 50 THEN '11-50'
         ELSE '51+' END AS species_count,
         bool_or(coalesce(list_contains(beh, 'STANDING'), false)) AS standing,
         bool_or(coalesce(list_contains(beh, 'RESTING'), false)) AS resting,
         bool_or(coalesce(list_contains(beh, 'MOVING'), false)) AS moving,
         bool_or(coalesce(list_contains(beh, 'EATING'), false)) AS eating,
         bool_or(coalesce(list_contains(beh, 'INTERACTING'), false)) AS interacting,
         bool_or(yp) AS babies
  FROM mapped GROUP BY subject_id, classification_id, species
),
pc AS (
  SELECT subject_id, classification_id, count(*) FILTER (WHERE species IS NOT NULL AND species <> '') AS n_species
  FROM lines GROUP BY subject_id, classification_id
),
subj AS (
  SELECT subject_id, count(*) AS number_of_classifications, count(*) FILTER (WHERE n_species = 0) AS number_of_blanks,
         CAST(sum(n_species) AS BIGINT) AS number_of_votes,
         CAST(quantile_disc(n_species, 0.5) FILTER (WHERE n_species > 0) AS INTEGER) AS k
  FROM pc GROUP BY subject_id
),
sv AS (
  SELECT *, CASE species_count WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 4 WHEN '5' THEN 5
                 WHEN '6' THEN 6 WHEN '7' THEN 7 WHEN '8' THEN 8 WHEN '9' THEN 9 WHEN '10' THEN 10
                 WHEN '11-50' THEN 11 WHEN '51+' THEN 12 END AS r
  FROM lines WHERE species IS NOT NULL AND species <> ''
),
sp AS (
  SELECT subject_id, species, count(*) AS species_votes, min(r) AS rmin, quantile_disc(r, 0.5) AS rmed, max(r) AS rmax,
         count(*) FILTER (WHERE standing) AS f1, count(*) FILTER (WHERE resting) AS f2,
         count(*) FILTER (WHERE moving) AS f3, count(*) FILTER (WHERE eating) AS f4,
         count(*) FILTER (WHERE interacting) AS f5, count(*) FILTER (WHERE babies) AS f6
  FROM sv GROUP BY subject_id, species
),
spread AS (
  SELECT subject_id, CAST(count(*) AS INTEGER) AS number_of_species, sum(species_votes * ln(species_votes)) AS snln,
         sum(species_votes) AS sn
  FROM sp GROUP BY subject_id
),
ranked AS (
  SELECT sp.*, spread.number_of_species, spread.snln, spread.sn, subj.* EXCLUDE (subject_id),
         row_number() OVER (PARTITION BY sp.subject_id ORDER BY species_votes DESC, species) AS species_index
  FROM sp JOIN spread ON sp.subject_id = spread.subject_id JOIN subj ON sp.subject_id = subj.subject_id
),
bins AS (SELECT * FROM (VALUES (1, '1'), (2, '2'), (3, '3'), (4, '4'), (5, '5'), (6, '6'), (7, '7'), (8, '8'),
                                (9, '9'), (10, '10'), (11, '11-50'), (12, '51+')) t(r, label))
SELECT ranked.subject_id,  number_of_classifications, number_of_votes, number_of_blanks,
       CASE WHEN number_of_species < 2 THEN 0.0 ELSE (ln(sn) - snln / sn) / ln(number_of_species) END AS pielou_evenness,
       number_of_species, CAST(species_index AS INTEGER) AS species_index, species, species_votes,
       species_votes / (number_of_classifications - number_of_blanks) AS species_fraction_support,
       (SELECT label FROM bins WHERE bins.r = rmin) AS species_count_min,
       (SELECT label FROM bins WHERE bins.r = rmed) AS species_count_median,
       (SELECT label FROM bins WHERE bins.r = rmax) AS species_count_max,
       f1 / species_votes AS species_fraction_standing, f2 / species_votes AS species_fraction_resting,
       f3 / species_votes AS species_fraction_moving, f4 / species_votes AS species_fraction_eating,
       f5 / species_votes AS species_fraction_interacting, f6 / species_votes AS species_fraction_babies
FROM ranked WHERE species_index <= k

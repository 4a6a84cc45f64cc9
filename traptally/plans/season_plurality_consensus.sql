-- Plurality consensus per subject of the condensed season votes.
WITH v AS (
  SELECT *, CASE WHEN trim(species_count) IN ('1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11-50', '51+')
                 THEN trim(species_count) END AS b
  FROM season_votes
),
lines AS (
  SELECT classification_id, species, min(subject_code) AS subject_code, min(capture_event_id) AS capture_event_id,
         min(retire_reason) AS retire_reason, min(season) AS season, min(site) AS site, min(roll) AS roll,
         min(filenames) AS filenames,
         CASE WHEN count(*) FILTER (WHERE b = '11-50') > 0 THEN '11-50'
         WHEN count(*) FILTER (WHERE b = '51+') > 0 THEN '51+'
         WHEN sum(CASE WHEN b NOT IN ('11-50', '51+') THEN CAST(b AS INTEGER) END) IS NULL THEN NULL
         WHEN sum(CASE WHEN b NOT IN ('11-50', '51+') THEN CAST(b AS INTEGER) END) <= 10
           THEN CAST(sum(CASE WHEN b NOT IN ('11-50', '51+') THEN CAST(b AS INTEGER) END) AS VARCHAR)
         WHEN sum(CASE WHEN b NOT IN ('11-50', '51+') THEN CAST(b AS INTEGER) END) <= 50 THEN '11-50'
         ELSE '51+' END AS species_count,
         CASE WHEN count(*) FILTER (WHERE trim(standing) <> '') = 0 THEN NULL ELSE bool_or(lower(trim(standing)) = 'true') END AS standing,
         CASE WHEN count(*) FILTER (WHERE trim(resting) <> '') = 0 THEN NULL ELSE bool_or(lower(trim(resting)) = 'true') END AS resting,
         CASE WHEN count(*) FILTER (WHERE trim(moving) <> '') = 0 THEN NULL ELSE bool_or(lower(trim(moving)) = 'true') END AS moving,
         CASE WHEN count(*) FILTER (WHERE trim(eating) <> '') = 0 THEN NULL ELSE bool_or(lower(trim(eating)) = 'true') END AS eating,
         CASE WHEN count(*) FILTER (WHERE trim(interacting) <> '') = 0 THEN NULL ELSE bool_or(lower(trim(interacting)) = 'true') END AS interacting,
         CASE WHEN count(*) FILTER (WHERE trim(babies) <> '') = 0 THEN NULL ELSE bool_or(lower(trim(babies)) = 'true') END AS babies
  FROM v GROUP BY classification_id, species
),
pc AS (
  SELECT subject_code, classification_id, count(*) FILTER (WHERE species IS NOT NULL AND species <> '') AS n_species,
         arg_min({'capture_event_id': capture_event_id, 'retire_reason': retire_reason, 'season': season, 'site': site,
                  'roll': roll, 'filenames': filenames}, species) AS carry
  FROM lines GROUP BY subject_code, classification_id
),
subj AS (
  SELECT subject_code, count(*) AS number_of_classifications, count(*) FILTER (WHERE n_species = 0) AS number_of_blanks,
         CAST(sum(n_species) AS BIGINT) AS number_of_votes,
         CAST(quantile_disc(n_species, 0.5) FILTER (WHERE n_species > 0) AS INTEGER) AS k,
         arg_min(carry, classification_id) AS carry
  FROM pc GROUP BY subject_code
),
sv AS (
  SELECT *, CASE species_count WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 4 WHEN '5' THEN 5
                 WHEN '6' THEN 6 WHEN '7' THEN 7 WHEN '8' THEN 8 WHEN '9' THEN 9 WHEN '10' THEN 10
                 WHEN '11-50' THEN 11 WHEN '51+' THEN 12 END AS r
  FROM lines WHERE species IS NOT NULL AND species <> ''
),
sp AS (
  SELECT subject_code, species, count(*) AS species_votes, min(r) AS rmin, quantile_disc(r, 0.5) AS rmed, max(r) AS rmax,
         count(*) FILTER (WHERE standing) AS f1, count(*) FILTER (WHERE resting) AS f2,
         count(*) FILTER (WHERE moving) AS f3, count(*) FILTER (WHERE eating) AS f4,
         count(*) FILTER (WHERE interacting) AS f5, count(*) FILTER (WHERE babies) AS f6
  FROM sv GROUP BY subject_code, species
),
spread AS (
  SELECT subject_code, CAST(count(*) AS INTEGER) AS number_of_species, sum(species_votes * ln(species_votes)) AS snln,
         sum(species_votes) AS sn
  FROM sp GROUP BY subject_code
),
ranked AS (
  SELECT sp.*, spread.number_of_species, spread.snln, spread.sn, subj.* EXCLUDE (subject_code),
         row_number() OVER (PARTITION BY sp.subject_code ORDER BY species_votes DESC, species) AS species_index
  FROM sp JOIN spread ON sp.subject_code = spread.subject_code JOIN subj ON sp.subject_code = subj.subject_code
),
bins AS (SELECT * FROM (VALUES (1, '1'), (2, '2'), (3, '3'), (4, '4'), (5, '5'), (6, '6'), (7, '7'), (8, '8'),
                                (9, '9'), (10, '10'), (11, '11-50'), (12, '51+')) t(r, label))
SELECT ranked.subject_code, ranked.carry.capture_event_id AS capture_event_id, ranked.carry.retire_reason AS retire_reason,
       ranked.carry.season AS season, ranked.carry.site AS site, ranked.carry.roll AS roll, ranked.carry.filenames AS filenames, number_of_classifications, number_of_votes, number_of_blanks,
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

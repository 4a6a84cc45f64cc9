-- One row per classification id: the copy with the smallest created_at, then annotations, then metadata.
SELECT classification_id, user_name, user_id, user_ip, workflow_id, workflow_name, workflow_version, created_at, gold_standard, expert, metadata, annotations, subject_data, subject_ids FROM (
  SELECT *, row_number() OVER (PARTITION BY classification_id
    ORDER BY created_at NULLS FIRST, annotations NULLS FIRST, metadata NULLS FIRST, user_name NULLS FIRST,
             user_id NULLS FIRST, user_ip NULLS FIRST, workflow_id NULLS FIRST, workflow_name NULLS FIRST,
             workflow_version NULLS FIRST, gold_standard NULLS FIRST, expert NULLS FIRST, subject_data NULLS FIRST,
             subject_ids NULLS FIRST) AS rn
  FROM classifications) WHERE rn = 1

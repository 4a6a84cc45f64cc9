-- Season 8 lines, without the tutorial subject or blank-retired subjects.
SELECT * FROM season_votes
WHERE season = '8' AND subject_code <> 'CTE0000001'
  AND (retire_reason IS NULL OR retire_reason NOT IN ('blank', 'blank_consensus', 'consensus_blank'))

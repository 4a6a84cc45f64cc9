-- Images, links and camera of each subject row of workflow 4471.
WITH img AS (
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
SELECT subject_id, workflow_id, camera_id, imagename1, imagename2, imagename3, imagelink1, imagelink2, imagelink3
FROM img

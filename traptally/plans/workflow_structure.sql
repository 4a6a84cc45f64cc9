-- Per workflow row and task: counts of answers, tools, details, questions and choices, and tool types.
WITH t AS (
  SELECT w.workflow_id, w.version, e.key AS task, e.value AS spec,
         CAST(json_array_length(json_keys(w.tasks)) AS INTEGER) AS n_tasks_in_workflow
  FROM workflows w, json_each(w.tasks) e
),
tools AS (
  SELECT t.workflow_id, t.version, t.task, CAST(o.key AS INTEGER) AS i, o.value AS tool FROM t, json_each(t.spec -> 'tools') o
),
details AS (
  SELECT workflow_id, version, task, i, CAST(d.key AS INTEGER) AS j, d.value ->> 'type' AS dtype
  FROM tools, json_each(tool -> 'details') d
),
tt AS (SELECT workflow_id, version, task, list(tool ->> 'type' ORDER BY i) AS tool_types FROM tools GROUP BY ALL),
dt AS (SELECT workflow_id, version, task, count(*) AS n_details, list(dtype ORDER BY i, j) AS detail_types FROM details GROUP BY ALL)
SELECT t.workflow_id, t.version, t.task, spec ->> 'type' AS task_type,
       CAST(coalesce(json_array_length(spec, '$.answers'), 0) AS INTEGER) AS n_answers,
       CAST(coalesce(json_array_length(spec, '$.tools'), 0) AS INTEGER) AS n_tools,
       coalesce(tt.tool_types, CAST([] AS VARCHAR[])) AS tool_types,
       CAST(coalesce(dt.n_details, 0) AS INTEGER) AS n_details,
       coalesce(dt.detail_types, CAST([] AS VARCHAR[])) AS detail_types,
       CAST(coalesce(json_array_length(spec, '$.questionsOrder'), 0) AS INTEGER) AS n_questions,
       CAST(coalesce(json_array_length(spec, '$.choicesOrder'), 0) AS INTEGER) AS n_choices,
       spec ->> 'unlinkedTask' AS unlinked_task, n_tasks_in_workflow
FROM t LEFT JOIN tt USING (workflow_id, version, task) LEFT JOIN dt USING (workflow_id, version, task)

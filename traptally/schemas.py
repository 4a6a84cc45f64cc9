"""Explicit schemas for every table the jobs read, and for the JSON inside them.

Reading with a fixed schema keeps types stable (a version such as ``52.10``
must never become the float 52.1), lets Parquet prune columns, and makes a
malformed file fail loudly instead of silently changing type.
"""

from pyspark.sql import types as T

CLASSIFICATIONS = T.StructType([
    T.StructField("classification_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_ip", T.StringType()),
    T.StructField("workflow_id", T.IntegerType()),
    T.StructField("workflow_name", T.StringType()),
    T.StructField("workflow_version", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("gold_standard", T.BooleanType()),
    T.StructField("expert", T.BooleanType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("annotations", T.StringType()),
    T.StructField("subject_data", T.StringType()),
    T.StructField("subject_ids", T.LongType()),
])

CLASSIFICATION_COLUMNS = [f.name for f in CLASSIFICATIONS.fields]

SUBJECTS = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("project_id", T.IntegerType()),
    T.StructField("workflow_id", T.IntegerType()),
    T.StructField("subject_set_id", T.IntegerType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("locations", T.StringType()),
    T.StructField("classifications_count", T.IntegerType()),
    T.StructField("retired_at", T.TimestampType()),
    T.StructField("retirement_reason", T.StringType()),
])

WORKFLOWS = T.StructType([
    T.StructField("workflow_id", T.IntegerType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("first_task", T.StringType()),
    T.StructField("tasks", T.StringType()),
    T.StructField("retirement", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

WORKFLOW_CONTENTS = T.StructType([
    T.StructField("workflow_id", T.IntegerType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("strings", T.StringType()),
])

SEASON_VOTE_COLUMNS = [
    "classification_id", "user_name", "subject_code", "capture_event_id", "created_at",
    "retire_reason", "season", "site", "roll", "filenames", "capture_timestamps",
    "species", "species_count", "standing", "resting", "moving", "eating",
    "interacting", "babies",
]
SEASON_VOTES = T.StructType([T.StructField(c, T.StringType()) for c in SEASON_VOTE_COLUMNS])

TABLES = {
    "classifications": CLASSIFICATIONS,
    "subjects": SUBJECTS,
    "workflows": WORKFLOWS,
    "workflow_contents": WORKFLOW_CONTENTS,
    "season_votes": SEASON_VOTES,
}

# --- JSON cell schemas -------------------------------------------------------

# metadata: only the three fields the jobs use; from_json skips the rest.
METADATA_JSON = "struct<started_at:string,finished_at:string,live_project:boolean>"

# annotations: an array of tasks whose value is polymorphic (list of marks,
# list of labels, a single label, drawing points). Keep value as raw JSON text
# and parse it per task type.
ANNOTATIONS_JSON = "array<struct<task:string,value:string>>"

# A survey task's value: the list of marks. Answers map question key to text;
# a list answer survives as compact JSON text.
MARK_LIST_JSON = "array<struct<choice:string,answers:map<string,string>>>"

# subject_data: one key (the subject id) mapping to its record.
SUBJECT_RECORD_JSON = (
    "map<string,struct<ID:string,`#Image 1`:string,`#Image 2`:string,`#Image 3`:string,"
    "retired:struct<id:bigint,workflow_id:int,subject_id:bigint,classifications_count:int,"
    "retirement_reason:string,created_at:string,updated_at:string,retired_at:string>>>"
)

# workflows.tasks: one schema covers single, multiple, drawing, survey and shortcut tasks.
TASKS_JSON = (
    "map<string,struct<"
    "type:string,question:string,instruction:string,unlinkedTask:string,"
    "answers:array<struct<label:string>>,"
    "tools:array<struct<type:string,label:string,"
    "details:array<struct<type:string,question:string,answers:array<struct<label:string>>>>>>,"
    "choicesOrder:array<string>,choices:map<string,struct<label:string,questionsOrder:array<string>>>,"
    "questionsOrder:array<string>,"
    "questions:map<string,struct<label:string,multiple:boolean,answersOrder:array<string>,"
    "answers:map<string,struct<label:string>>>>>>"
)

STRINGS_JSON = "map<string,string>"

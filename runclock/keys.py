"""Key columns for each entity. A stage always refers to a single stage attempt."""

RUN_KEY = ["run_id"]
JOB_KEY = ["run_id", "job_id"]
TASK_KEY = ["run_id", "task_id"]
STAGE_ATTEMPT_KEY = ["run_id", "stage_id", "attempt"]
STAGE_ID_KEY = ["run_id", "stage_id"]
EXECUTOR_KEY = ["run_id", "executor_id"]
STAGE_EXECUTOR_KEY = [*STAGE_ATTEMPT_KEY, "executor_id"]
STAGE_BUCKET_KEY = [*STAGE_ATTEMPT_KEY, "bucket"]
CLUSTER_SIZE_KEY = ["algo", "nodes"]

"""Match task start and end events as they arrive, to detect hung tasks and missing log lines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runclock.functions.event_kinds import TASK_END, TASK_START
from runclock.functions.expressions import named
from runclock.keys import TASK_KEY
from runclock.operators.decode import decode_events
from runclock.sources.scratch import materialize, scratch_scope
from runclock.sources.versioned import MAX_VERSIONS, VersionedTable
from runclock.streaming.queries import start_foreach_batch, use_rocksdb_state_store

# Any end event that identifies its task closes it, even if other fields are missing.
_ANY_TASK_END = replace(TASK_START, name=TASK_END.name)


def compute_task_states(lines: DataFrame) -> DataFrame:
    """Compute the state of each task from a batch or stream of lines.

    ``state`` is 'open' if the end event is missing, 'no_start' if the start event is missing, and
    null once both have arrived. The other columns come from the task's first line.
    """
    tasks = (
        decode_events(lines, [TASK_START, _ANY_TASK_END])
        .groupBy(*TASK_KEY)
        .agg(
            *named(
                started=f"bool_or(kind = '{TASK_START.name}')",
                ended=f"bool_or(kind = '{TASK_END.name}')",
                earliest="min_by(struct(stage_id, attempt, executor_id, launch_ms), line_no)",
            )
        )
    )
    state = "CASE WHEN NOT ended THEN 'open' WHEN NOT started THEN 'no_start' END"
    return tasks.select(*TASK_KEY, *named(state=state), "earliest.*")


class OpenTasks:
    """A table at ``path`` of tasks that are missing either their start or their end event.

    The streaming state is one small row per task, so even a very large run causes no skew.
    State is never evicted, because the two events can arrive arbitrarily far apart.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self.results = VersionedTable(spark, f"{path}/results", TASK_KEY)

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume matching task events from a stream of lines."""
        writer = compute_task_states(lines).writeStream.outputMode("update")
        with use_rocksdb_state_store(lines.sparkSession):
            return start_foreach_batch(writer, self.path, self._apply, **trigger)

    def read(self) -> DataFrame:
        """Return the unmatched tasks as of the last committed batch."""
        return self.results.read()

    def _apply(self, load: str, batch_df: DataFrame) -> None:
        with scratch_scope(self.spark):
            # State is only committed when the batch is evaluated, so evaluate replayed batches too.
            batch_df = materialize(batch_df, "tasks")
            unmatched_tasks = batch_df.filter("state IS NOT NULL")
            keys = unmatched_tasks.select(*TASK_KEY)
            if self.results.versions():
                closed_tasks = batch_df.filter("state IS NULL").join(
                    self.read(), TASK_KEY, "left_semi"
                )
                keys = keys.union(closed_tasks.select(*TASK_KEY))
            self.results.upsert(load, keys, unmatched_tasks)
        self.results.compact(when_over=MAX_VERSIONS)

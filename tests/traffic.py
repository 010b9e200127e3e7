"""Collect shuffle, broadcast and output row counts from executed query plans."""

from collections import Counter
from collections.abc import Callable, Iterator
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

_EXCHANGES = {
    "Exchange": ("shuffled", "shuffleRecordsWritten"),
    "BroadcastExchange": ("broadcast", "numOutputRows"),
}


def _walk_plan_nodes(plan) -> Iterator:
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan_nodes(plan.plan())
    else:
        yield plan
        children = plan.children()
        for index in range(children.size()):
            yield from _walk_plan_nodes(children.apply(index))


def collect_row_metrics(build_report: Callable[[], DataFrame]) -> Counter[str]:
    """Return the 'shuffled', 'broadcast' and 'written' row counts for a report.

    The counts include any intermediate tables the report writes to Parquet.
    """
    row_counts = Counter()
    original_write = DataFrameWriter.parquet

    def record_metrics(df: DataFrame) -> None:
        execution = df._jdf.queryExecution()
        row_counts["written"] += execution.toRdd().count()
        for node in _walk_plan_nodes(execution.executedPlan()):
            if node.nodeName() in _EXCHANGES:
                category, metric_name = _EXCHANGES[node.nodeName()]
                row_counts[category] += node.metrics().apply(metric_name).value()

    def write_with_metrics(writer: DataFrameWriter, path: str) -> None:
        record_metrics(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", write_with_metrics):
        record_metrics(build_report())
    return row_counts

"""Extract time metrics from JSON with an unknown schema.

Spark's JSON functions require either a schema or a fixed depth, and its variant type does not
preserve key order. This extraction therefore runs in Python, on Arrow batches.
"""

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIME_MARKER = "Time"

METRICS_DDL = "array<struct<key_path: string, metric: string, raw_value: double>>"
_METRICS_TYPE = pa.list_(
    pa.struct(
        [
            ("key_path", pa.string()),
            ("metric", pa.string()),
            ("raw_value", pa.float64()),
        ]
    )
)


def _find_time_metrics(
    text: str, decoder: json.JSONDecoder
) -> list[tuple[bytes, bytes, float]]:
    """Traverse nested objects in document order, keeping the last metric for each key path."""
    metrics = {}
    stack = [("", iter(decoder.decode(text)))]
    while stack:
        prefix, members = stack[-1]
        for key, value in members:
            if type(value) is tuple:
                stack.append((f"{prefix}{key}/", iter(value)))
                break
            if type(value) is float and TIME_MARKER in key:
                metrics[prefix + key] = (key, value)
        else:
            stack.pop()
    return [
        (path.encode(errors="replace"), key.encode(errors="replace"), value)
        for path, (key, value) in metrics.items()
    ]


def _find_time_metrics_batch(lines: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(object_pairs_hook=tuple, parse_int=float)
    metrics = [
        (
            None
            if line is None
            else _find_time_metrics(line.decode(errors="replace"), decoder)
        )
        for line in lines.to_pylist()
    ]
    return pa.array(metrics, _METRICS_TYPE)


def extract_time_metrics(json_object: Column) -> Column:
    """Extract numeric values whose key contains 'Time', at any depth. Arrays are not traversed."""
    return arrow_udf(_find_time_metrics_batch, METRICS_DDL)(json_object.cast("binary"))

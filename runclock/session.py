"""Default Spark configuration for this library. It never overrides user or cluster settings."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# The open cost is also the minimum split size; its 4 MB default holds about 80 MB of log text.
_SMALL_SPLIT_CONF = {"spark.sql.files.openCostInBytes": "512k"}

DEFAULTS = {
    "spark.app.name": "runclock",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs several round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports share most of their generated code; the default codegen cache is too small to hold it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **_SMALL_SPLIT_CONF,
}
SPLITS_PER_CORE = 4

_conf_override_lock = threading.Lock()
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``config`` and the ``DEFAULTS``. Any other session works too."""
    overrides = list(
        {**(config or {}), **({"spark.master": master} if master else {})}.items()
    )
    # Settings from spark-submit and spark-defaults.conf are only visible once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Settings are reference-counted across threads and unset when the last block using them exits.
    """
    with _conf_override_lock:
        managed_keys = [
            key
            for key in settings
            if _conf_override_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _conf_override_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in managed_keys:
                _conf_override_counts[spark, key] -= 1
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the split size so that even modest inputs get a few splits per core.

    Log text compresses unevenly, by about 20x, and is expensive to parse. Splits sized for
    typical tables would leave most cores idle. Large inputs are not affected.
    """
    min_partitions = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return unless_set(
        spark,
        {"spark.sql.files.minPartitionNum": str(min_partitions), **_SMALL_SPLIT_CONF},
    )

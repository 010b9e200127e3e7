"""Filter tables to selected runs, so lines from other runs are never decoded."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from runclock.keys import RUN_KEY

MAX_BROADCAST_RUNS = 500_000

Names = Collection[str] | str | None


def to_unique_list(names: Collection[str] | str) -> list[str]:
    """Normalize one or more names to a deduplicated list."""
    return [names] if isinstance(names, str) else list(dict.fromkeys(names))


@dataclass(frozen=True)
class RunChoice:
    """Filter for runs in both ``run_ids`` and the ``runs`` table; None disables that condition."""

    run_ids: Names = None
    runs: DataFrame | None = None

    @classmethod
    def named(
        cls, registry: DataFrame, run_ids: Names = None, algos: Names = None
    ) -> Self:
        """Build a filter on run id and algorithm, looking up algorithms in ``registry``."""
        if algos is None:
            return cls(run_ids)
        runs = registry.filter(col("algo").isin(to_unique_list(algos))).select(*RUN_KEY)
        return cls(run_ids, broadcast(runs) if _can_broadcast(runs) else runs)

    @classmethod
    def at_least(cls, runs: DataFrame) -> Self:
        """Build a best-effort filter for ``runs``, the only runs that can affect a result.

        If there are too many to broadcast, no filter is applied: shuffling raw text to drop the
        other runs would cost more than decoding them.
        """
        runs = runs.select(*RUN_KEY)
        return cls(None, broadcast(runs) if _can_broadcast(runs) else None)

    def __call__(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to the selected runs."""
        if self.run_ids is not None:
            df = df.filter(col("run_id").isin(to_unique_list(self.run_ids)))
        if self.runs is not None:
            df = df.join(self.runs, RUN_KEY, "left_semi").select(*df.columns)
        return df


def _can_broadcast(runs: DataFrame) -> bool:
    return runs.count() <= MAX_BROADCAST_RUNS

"""A merge-on-read Parquet table with exactly-once upserts that never rewrite existing files.

Each load adds one version::

    rows/version=N/    the load's rows; a table may have other such *parts*
    keys/version=N/    the keys it replaces; a key with no rows is deleted
    names/NAME/N       an empty marker file for each attempt of the load NAME
    commits/P/N        written last: commits the version and lists the active versions

A partial load is never visible, and files are never overwritten or deleted. No operation needs to
list all past loads. A table supports one writer at a time and any number of readers.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runclock.functions.expressions import with_sql_columns
from runclock.sources import filesystem

logger = logging.getLogger(__name__)

# Number of versions a writer should accumulate between calls to ``compact``.
MAX_VERSIONS = 32

_COMMITS_PER_FOLDER = 1_000


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``; rows with the same ``key`` values are replaced together."""

    spark: SparkSession
    path: str
    key: Sequence[str]
    parts: Sequence[str] = ("rows",)
    partition_by: Sequence[str] = ()

    def version_of(self, load: str) -> int | None:
        """Return the version committed by ``load``, or None if it has not been committed."""
        attempts = map(int, self._list(self._attempts(load)))
        return next(
            (version for version in attempts if self._exists(self._commit(version))),
            None,
        )

    def loads(self) -> dict[str, int]:
        """Map each committed load's name to its version. Intended for inspection; may be slow."""
        names = (unquote(entry.removeprefix("load=")) for entry in self._list("names"))
        return {name: version for name in names if (version := self.version_of(name))}

    def versions(self) -> list[int]:
        """Return the active versions listed in the latest commit."""
        for folder in reversed(self._list("commits")):
            if commits := [
                name for name in self._list(f"commits/{folder}") if name.isdigit()
            ]:
                latest_commit_path = f"{self.path}/commits/{folder}/{commits[-1]}"
                return json.loads(filesystem.read_text(self.spark, latest_commit_path))
        if self._exists("loads"):
            raise ValueError(
                f"{self.path} has the layout of release 0.1; load it anew elsewhere"
            )
        return []

    @contextmanager
    def loading(
        self, load: str | None = None, replaces_all: bool = False
    ) -> Iterator[int]:
        """Yield a new version to ``write`` all parts to, and commit it if the block succeeds."""
        previous_versions = self.versions()
        version = max(previous_versions, default=0) + 1
        while self._exists(f"{self._commit(version)}.begun"):
            version += 1
        filesystem.create_text(self.spark, f"{self.path}/{self._commit(version)}.begun")
        if load is not None:
            filesystem.create_text(
                self.spark, f"{self.path}/{self._attempts(load)}/{version}"
            )
        yield version
        manifest = json.dumps(
            [version] if replaces_all else [*previous_versions, version]
        )
        filesystem.publish_text(
            self.spark, f"{self.path}/{self._commit(version)}", manifest
        )
        logger.info("committed load %r as version %d of %s", load, version, self.path)

    def write(self, version: int, part: str, df: DataFrame) -> DataFrame:
        """Write 'keys' or another part of an uncommitted version, and read it back."""
        folder = self._folder(part, version)
        df.write.partitionBy(*(() if part == "keys" else self.partition_by)).parquet(
            folder
        )
        filesystem.create_text(self.spark, f"{folder}/_schema.json", df.schema.json())
        return self.scan(part, [version]).drop("version")

    def upsert(self, load: str, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all rows for the distinct ``keys`` with ``rows``; skip a committed ``load``."""
        if not self.version_of(load):
            with self.loading(load) as version:
                self.write(version, "keys", keys)
                self.write(version, "rows", rows.sortWithinPartitions(*self.key))

    def scan(self, part: str, versions: Sequence[int]) -> DataFrame:
        """Read one part of the given versions without merging, adding a ``version`` column."""
        if not versions:
            raise FileNotFoundError(f"nothing has been loaded into {self.path} yet")
        folders = [self._folder(part, version) for version in sorted(versions)]
        schema_json = json.loads(
            filesystem.read_text(self.spark, f"{folders[-1]}/_schema.json")
        )
        reader = self.spark.read.schema(
            StructType.fromJson(schema_json).add("version", "long")
        )
        return reader.option("basePath", f"{self.path}/{part}").parquet(*folders)

    def read(self, part: str = "rows") -> DataFrame:
        """Return the current snapshot: each key's rows from the latest load that wrote that key."""
        versions = self.versions()
        rows = self.scan(part, versions)
        if len(versions) > 1:
            latest_version = f"max(version) OVER (PARTITION BY {', '.join(self.key)})"
            superseded_keys = with_sql_columns(
                self.scan("keys", versions), newest=latest_version
            ).filter("version < newest")
            rows = rows.join(
                superseded_keys, [*self.key, "version"], "left_anti"
            ).select(*rows.columns)
        return rows.drop("version")

    def compact(self, when_over: int = 1) -> None:
        """Rewrite the snapshot as one version if more than ``when_over`` versions are active."""
        if len(self.versions()) > when_over:
            with self.loading(replaces_all=True) as version:
                keys = self.read("keys").select(*self.key).limit(0)
                for part in self.parts:
                    rows = self.read(part).sortWithinPartitions(
                        *self.partition_by, *self.key
                    )
                    keys = keys.union(self.write(version, part, rows).select(*self.key))
                self.write(version, "keys", keys.distinct())

    def _folder(self, part: str, version: int) -> str:
        return f"{self.path}/{part}/version={version}"

    def _commit(self, version: int) -> str:
        return f"commits/{version // _COMMITS_PER_FOLDER:07d}/{version:010d}"

    def _attempts(self, load: str) -> str:
        return f"names/load={quote(load, safe='')}"

    def _list(self, folder: str) -> list[str]:
        return filesystem.list_names(self.spark, f"{self.path}/{folder}")

    def _exists(self, name: str) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/{name}")

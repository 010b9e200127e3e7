"""Test scratch storage and versioned tables with upserts by key."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from runclock.session import unless_set
from runclock.sources import filesystem, scratch, versioned
from runclock.sources.tables import create_literal_table
from runclock.sources.versioned import VersionedTable


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "a table"), ["key"])


def _keys(spark, keys: str):
    return create_literal_table(spark, [(key,) for key in keys], "key string")


def _upsert(
    table: VersionedTable, load_name: str, keys: str, rows: list[tuple]
) -> None:
    df = create_literal_table(table.spark, rows, "value int, key string")
    table.upsert(load_name, _keys(table.spark, keys), df)


def _collect_sorted_rows(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_upsert_replaces_and_deletes_by_key_and_is_idempotent(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    _upsert(table, "2025/03: first", "abc", [(1, "a"), (2, "a"), (3, "b"), (4, "c")])
    _upsert(table, "second", "ab", [(5, "a")])
    _upsert(table, "2025/03: first", "abc", [(9, "a")])
    assert _collect_sorted_rows(table.read()) == [(4, "c"), (5, "a")]
    assert table.loads() == {"2025/03: first": 1, "second": 2}


def test_interrupted_load_is_not_committed_and_can_be_retried(table):
    _upsert(table, "first", "a", [(1, "a")])
    with pytest.raises(KeyboardInterrupt), table.loading("second") as version:
        table.write(version, "keys", _keys(table.spark, "a"))
        raise KeyboardInterrupt
    assert _collect_sorted_rows(table.read()) == [(1, "a")]
    _upsert(table, "second", "a", [(2, "a")])
    assert _collect_sorted_rows(table.read()) == [(2, "a")]


def test_compaction_preserves_rows_and_committed_load_names(table):
    _upsert(table, "first", "ab", [(1, "a"), (2, "b")])
    table.compact(when_over=0)
    _upsert(table, "second", "b", [])
    table.compact()
    _upsert(table, "first", "ab", [(1, "a"), (2, "b")])
    assert table.versions() == [4]
    assert _collect_sorted_rows(table.read()) == [(1, "a")]


def test_file_listings_stay_bounded_as_load_history_grows(table, monkeypatch):
    monkeypatch.setattr(versioned, "_COMMITS_PER_FOLDER", 4)
    for load_index in range(30):
        with table.loading(f"load-{load_index}", replaces_all=True):
            pass
    listings = []
    original_list_names = filesystem.list_names

    def list_names_spy(*args):
        listings.append(original_list_names(*args))
        return listings[-1]

    monkeypatch.setattr(filesystem, "list_names", list_names_spy)
    _upsert(table, "last", "a", [(1, "a")])
    assert (table.version_of("load-6"), table.versions()) == (7, [30, 31])
    assert max(map(len, listings)) <= 8


def test_temporary_config_stays_set_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    key = "spark.sql.files.minPartitionNum"
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(unless_set(session, {key: "7"}))
        first.close()
        assert session.conf.get(key, None) == "7"
    assert session.conf.get(key, None) is None


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        path = Path(
            urlparse(scratch.materialize(spark.range(3), "brief").inputFiles()[0]).path
        )
        assert (
            path.is_relative_to(urlparse(scratch.get_checkpoint_folder(spark)).path)
            and path.exists()
        )
    assert not path.exists()
    assert unscoped_df.count() == 3


def test_local_session_falls_back_to_local_dir_without_setting_checkpoint_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert scratch.get_checkpoint_folder(
        SimpleNamespace(conf={}, sparkContext=context)
    ).startswith("file:")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))

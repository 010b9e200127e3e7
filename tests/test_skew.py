"""Test that skew-aware windows and joins are correct and split large groups across tasks."""

from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runclock.operators import skew
from runclock.sources.tables import create_literal_table
from tests.compare import as_dict, get_physical_plan

ROWS = st.lists(
    st.tuples(st.sampled_from("aaaaab c"), st.integers(-3, 3), st.integers(-50, 50)),
    min_size=20,
    max_size=120,
)


def _compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        values = [row[3] for row in group_rows]
        padded = [None, *values, None]
        for index, (row, running_sum) in enumerate(
            zip(group_rows, accumulate(values), strict=True)
        ):
            preceding_max = max(values[:index], default=None)
            lag_and_lead = padded[index], padded[index + 2]
            expected.append(
                (
                    *row,
                    index + 1,
                    len(values),
                    running_sum,
                    preceding_max,
                    *lag_and_lead,
                )
            )
    return expected


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(drawn=ROWS)
def test_window_functions_match_python_reference_with_and_without_blocks(
    spark, splitting_spark, drawn
):
    rows = [
        (group, time, row_id, value)
        for row_id, (group, time, value) in enumerate(drawn)
    ]
    for session in (spark, splitting_spark):
        result = skew.with_window_columns(
            create_literal_table(
                session, rows, "name string, time int, id int, value int"
            ),
            by=["name"],
            order=["time", "id"],
            position=skew.row_number(),
            size=skew.group_size(),
            total=skew.running_sum("value"),
            most=skew.preceding_max("value"),
            before=skew.lag("value"),
            after=skew.lead("value"),
        )
        assert sorted(tuple(row) for row in result.collect()) == _compute_expected_rows(
            rows
        )


def test_skewed_group_is_split_across_partitions_despite_tied_timestamps(spark):
    session = spark.newSession()
    session.conf.set(skew.BLOCK_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(200_000).selectExpr(
        "IF(id < 160000, 0, id) AS key", "7 AS time", "id"
    )
    numbered = skew.with_window_columns(
        skewed_df, ["key"], ["time", "id"], position=skew.row_number()
    )
    assert numbered.where("position != IF(key = 0, id + 1, 1)").isEmpty()
    partition_ids = numbered.selectExpr(
        "spark_partition_id() AS task", "position"
    ).toPandas()["task"]
    assert partition_ids.value_counts(normalize=True).max() < 0.25


def test_skew_join_splits_hot_key_even_when_aggregated_by_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "IF(id < 500, id, 0) AS key", "id"
    )
    lookup_df = session.range(500).selectExpr("id AS key", "id + 1 AS weight")
    joined = skew.join_skewed_groups(skewed_df, lookup_df, ["key"])
    totals = joined.groupBy("key").sum("id", "weight")
    assert len(totals.collect()) == 500
    assert "skew=true" in get_physical_plan(totals)


def test_only_groups_within_size_limit_are_collected_into_arrays(splitting_spark):
    max_group_size = 2 * skew.MAX_BLOCKS_PER_ARRAY
    df = splitting_spark.range(2 * max_group_size + 1).selectExpr(
        f"id < {max_group_size} AS fits"
    )

    def make_counter(method: str):
        return (
            lambda subset_df: subset_df.groupBy("fits")
            .count()
            .selectExpr(f"'{method}' AS by", "count")
        )

    counts = skew.dispatch_by_group_size(
        df, ["fits"], make_counter("lists"), make_counter("blocks")
    )
    assert as_dict(counts, "by", "count") == {
        "lists": max_group_size,
        "blocks": max_group_size + 1,
    }


@pytest.mark.parametrize("count", [3, 1_500])
def test_limit_per_group_below_and_above_pushdown_threshold(splitting_spark, count):
    df = splitting_spark.range(4_000).selectExpr("id < 2 AS small", "id")
    result = skew.limit_per_group(df, ["small"], ["-id"], count)
    assert sorted(row.id for row in result.collect()) == [
        0,
        1,
        *range(4_000 - count, 4_000),
    ]

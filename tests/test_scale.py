"""Tests for physical plan properties that matter at scale but do not show in small results."""

import re

import pytest
from pyspark.sql import functions as F

from crewbook.operators.aggregates import latest_per_key
from crewbook.operators.joins import (
    exclude_flagged,
    keep_known_keys,
    left_enrich,
    filter_by_batch_keys,
    tiled_join,
)
from crewbook.plans.attendance.queries import attendance_summary
from crewbook.plans.leave.queries import leave_summary
from crewbook.plans.pay.queries import salary_summary
from crewbook.scratch import save_step
from tests.compare import assert_rows_equal


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@pytest.mark.parametrize("join", [keep_known_keys, exclude_flagged, left_enrich])
def test_skew_join_applies_with_other_joins_and_aggregates_on_same_key(spark, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    facts = session.range(90_000).selectExpr(
        "if(id % 3 = 0, 7, id % 5000) AS k", "xxhash64(id) AS v"
    )
    lookup = session.range(8000).groupBy(F.expr("id div 2 AS k")).count()
    joined = join(left_enrich(facts, lookup.toDF("k", "before"), "k"), lookup, "k")
    plan = get_final_plan(joined.groupBy("k").agg(F.max(F.struct("*"))))
    assert plan.count("skew=true") == 2


def test_latest_per_key_applies_window_group_limit_before_shuffle(spark):
    plan = get_final_plan(
        latest_per_key(spark.range(100).selectExpr("id % 2 AS k", "id"), "k", ["id"])
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_attendance_summary_uses_one_pruned_scan_and_parses_hours_once(
    spark, messy_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = get_final_plan(attendance_summary(session, messy_dir))
    (scan,) = re.findall(r"attendance\.parquet.*ReadSchema: (.*)", plan)
    assert (
        "hourly_time" in scan and "work_date" not in scan and "received_at" not in scan
    )
    assert plan.count("RLIKE(hourly_time") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("summary", "shuffles"),
    [(salary_summary, 2), (leave_summary, 2), (attendance_summary, 3)],
)
def test_summary_joins_employee_master_without_extra_shuffle(
    strained, messy_dir, summary, shuffles
):
    assert (
        get_final_plan(summary(strained, messy_dir)).count("Exchange hashpartitioning")
        == shuffles
    )


def test_stored_rows_are_filtered_by_batch_keys_before_shuffle(strained):
    stored = save_step(strained.range(100_000).selectExpr("nullif(id, 0) AS id"))
    filtered = filter_by_batch_keys(
        stored, stored.where("id IN (70, 90) OR id IS NULL"), "id"
    )
    plan = get_final_plan(filtered)
    assert "BroadcastHashJoin" in plan and "GreaterThanOrEqual(id,70)" in plan
    assert {row.id for row in filtered.collect()} == {None, 70, 90}


@pytest.mark.parametrize("wanted", [[], [7, 7, 9], [7, None], [None]])
def test_batch_without_null_keys_uses_primitive_join_key(strained, wanted):
    stored = save_step(strained.range(40).selectExpr("nullif(id div 2, 0) AS id"))
    batch = strained.range(1).select(
        F.explode(F.lit(wanted).cast("array<bigint>")).alias("id")
    )
    filtered = filter_by_batch_keys(stored, batch, "id")
    assert ("struct<id:bigint>, " in get_final_plan(filtered)) == (None in wanted)
    assert_rows_equal(filtered, [(key,) for key in set(wanted)] * 2)


def test_tiled_join_distributes_hot_key_across_partitions(strained):
    left = strained.range(203).selectExpr(
        "if(id < 200, 0, nullif(id, 202)) AS k", "id AS a"
    )
    right = strained.range(100, 202).selectExpr(
        "if(id < 200, 0, nullif(id, 201)) AS k", "id AS b"
    )
    joined = tiled_join(left, right, "k", tile_rows=10)
    assert_rows_equal(joined, left.join(right, "k"))
    partition_counts = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 9000

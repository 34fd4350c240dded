"""Tests that skew-resistant operators match the equivalent standard window functions and joins."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from logmirror.operators.joins import Lookup, measure_size_bytes
from logmirror.operators.scans import (
    SLICE_COLUMN,
    before,
    whole_group_scan,
    with_running_aggregates,
    slice_by_value,
    slice_with_skew_check,
    cumulative_scan,
)
from tests.support import make_isolated_session, collect_row_counts


@pytest.fixture(scope="module")
def readings(as_if_large):
    rng = random.Random(4)
    rows = [
        {
            "key": rng.choice("aaab"),
            "position": position,
            "value": rng.choice([None, *range(-5, 50)]),
        }
        for position in rng.sample(range(-300_000, 300_000), 800)
    ]
    return as_if_large.createDataFrame(pa.Table.from_pylist(rows))


@pytest.mark.parametrize("evenly", [False, True])
def test_sliced_scans_match_window_aggregates(readings, evenly):
    if evenly:
        sliced_df = slice_with_skew_check(
            readings, ["key"], ["position"], position=lit(0)
        )
    else:
        sliced_df = slice_by_value(readings, "position")
    assert sliced_df.filter("key = 'a'").select(SLICE_COLUMN).distinct().count() > 2
    scans = {
        "earlier": before(F.sum, "value"),
        "highest": cumulative_scan(F.max, "value"),
        "lowest": whole_group_scan(F.min, "value"),
    }
    ordered_window = Window.partitionBy("key").orderBy("position")
    expected_df = readings.select(
        "*",
        coalesce(
            F.sum("value").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        ),
        F.max("value").over(ordered_window),
        F.min("value").over(Window.partitionBy("key")),
    )
    assert collect_row_counts(
        with_running_aggregates(sliced_df, ["key"], ["position"], **scans).drop(
            SLICE_COLUMN
        )
    ) == collect_row_counts(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(either_scale, how):
    df = either_scale.range(200).withColumn(
        "key", when(col("id") > 4, greatest(col("id") % 30, lit(20)))
    )
    lookup_df = either_scale.range(50).select(
        (col("id") % 25).alias("key"), col("id").alias("detail")
    )
    assert collect_row_counts(
        Lookup(lookup_df, ["key"]).join(df, how)
    ) == collect_row_counts(df.join(lookup_df, "key", how))


def test_lookup_above_broadcast_threshold_spreads_hot_key_across_partitions(spark):
    thresholds = {
        "spark.logmirror.broadcast_bytes": 10_000,
        "spark.logmirror.task_rows": 100,
    }
    session = make_isolated_session(
        spark, thresholds | {"spark.sql.adaptive.enabled": False}
    )
    lookup_df = session.range(3).select(
        col("id").alias("key"), repeat(lit("x"), 5_000).alias("detail")
    )
    assert measure_size_bytes(lookup_df) > 15_000
    skewed_df = session.range(6_000).withColumn("key", (col("id") < 10).cast("bigint"))
    partition_counts = (
        Lookup(lookup_df, ["key"])
        .join(skewed_df.coalesce(1))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 6_000
    assert max(row["count"] for row in partition_counts) < 2_000


def test_pick_and_omit_return_complementary_rows(either_scale):
    df = either_scale.range(50_000)
    lookup = Lookup(either_scale.range(0, 60_000, 3), ["id"])
    assert sorted(row.id for row in lookup.pick(df).collect()) == list(
        range(0, 50_000, 3)
    )
    assert sorted(row.id for row in lookup.omit(df).collect()) == [
        n for n in range(50_000) if n % 3
    ]

"""Tests that distributed plans match their single-task equivalents and balance work across partitions."""

import re
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tests.support import (
    assert_rows_equal,
    sample_data_dir,
    frame,
    physical_plan,
    settings,
)
from tickloom.plans import slices
from tickloom.plans.joins import as_of_join, fits_broadcast, lookup_join
from tickloom.plans.ordered import (
    Ordering,
    take_top_n,
    running_max,
    row_count,
    running_sum,
)
from tickloom.plans.passes import run_concurrently
from tickloom.plans.scratch import (
    materialize,
    materialize_with_cleanup,
    get_scratch_root,
    temporary_tables,
)
from tickloom.queries import exploration, rollups

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data where about half the rows share a key and half share a rank. Key, rank and value include nulls."""
    rng = Random(2)
    rows = [
        (
            row_id,
            rng.choice(["hot", rng.choice([None, "", "a", "z", f"rare{row_id}"])]),
            rng.choice([7, rng.choice([None, *range(50)])]),
            rng.choice([None] * 30 + [float(rng.randrange(-9, 99))]),
        )
        for row_id in range(3000)
    ]
    return materialize(
        frame(spark, "id bigint, key string, rank int, value double", rows)
    )


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("rows_per_slice", [slices.ROWS_PER_SLICE, 40])
def test_running_aggregates_match_native_window(
    skewed, monkeypatch, by, rows_per_slice
):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", rows_per_slice)
    result_df = Ordering(skewed, ["rank", "id"], by).running(
        place=row_count(),
        so_far=running_sum("value"),
        whole=running_sum("value").overall(),
        record=running_max("value").before(),
    )
    window_spec = Window.partitionBy(*by).orderBy("rank", "id")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window_spec),
        zeroifnull(F.sum("value").over(window_spec)),
        zeroifnull(F.sum("value").over(Window.partitionBy(*by))),
        F.max("value").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_rows_equal(result_df, expected_df)


def test_hot_key_with_skewed_sort_value_is_split_across_partitions(skewed):
    numbered_df = Ordering(skewed, ["rank"], ["key"], spread=["id"]).running(
        place=row_count()
    )
    assert max_partition_fraction(numbered_df) < 0.18
    hot_row_numbers = [
        row_number
        for (row_number,) in numbered_df.filter("key = 'hot'").select("place").collect()
    ]
    assert sorted(hot_row_numbers) == list(range(1, len(hot_row_numbers) + 1))


def test_heavily_duplicated_rows_are_merged_only_when_enabled(spark):
    df = spark.range(3000).select(greatest("id", lit(2000)).alias("id"))
    assert (
        Ordering(df, ["id"], merge_copies=True).running(place=row_count()).count()
        == 1000
    )
    assert Ordering(df, ["id"]).running(place=row_count()).count() == 3000


def test_unrepresentative_sample_does_not_affect_results(skewed):
    result_df = Ordering(
        skewed, ["id"], ["key"], like=skewed.filter("key = 'z' AND id < 300")
    ).running(place=row_count())
    assert_rows_equal(
        result_df,
        skewed.select(
            "*", F.row_number().over(Window.partitionBy("key").orderBy("id"))
        ),
    )


def test_selects_rows_by_position_without_full_sort(skewed, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 100)
    ordering = Ordering(skewed, ["id"])
    assert_rows_equal(
        ordering.at_places(lambda n: array(lit(1), n - 1000, n)).select("id"),
        [(0,), (1999,), (2999,)],
    )
    assert (
        ordering.search(lambda place: place.outside == 0, place=row_count()).count()
        < 300
    )


@pytest.mark.parametrize("length", [1, 4, 300])
def test_trailing_aggregate_matches_native_window_across_small_slices(spark, length):
    df = spark.range(1000).select(
        "id", (col("id") % 7 > 4).alias("key"), (col("id") * 37 % 101).alias("rank")
    )
    trailing_window = (
        Window.partitionBy("key").orderBy("rank", "id").rowsBetween(1 - length, 0)
    )
    result_df = Ordering(df, ["rank", "id"], ["key"]).trailing(
        length, total=F.sum("id")
    )
    assert physical_plan(result_df).count("Exchange") == 1
    assert_rows_equal(
        result_df, df.withColumn("total", F.sum("id").over(trailing_window))
    )


def test_take_top_n(skewed):
    assert_rows_equal(
        take_top_n(skewed.select("id"), [-col("id")], 2), [(1, 2999), (2, 2998)]
    )
    assert take_top_n(skewed, ["id"], 0).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        take_top_n(skewed, ["id"], -1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(spark, skewed, how):
    lookup_df = frame(
        spark,
        "key string, fact int",
        [("hot", 1), ("hot", 2), ("", 3), (None, 4), ("absent", 5)],
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup_join(skewed, lookup_df, ["key"], "id", how)
        assert not re.search(
            r"Broadcast|hashpartitioning\(.*_salt", physical_plan(joined_df)
        )
        if how == "left":
            deduplicated_df = joined_df.filter("fact IS DISTINCT FROM 2")
            assert max_partition_fraction(deduplicated_df) < 0.18
        assert_rows_equal(joined_df, skewed.join(lookup_df, "key", how))


def test_fits_broadcast_accounts_for_string_length(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert fits_broadcast(frame(spark, "key string", [("short",), (None,)]))
        assert not fits_broadcast(frame(spark, "key string", [("long" * 300,)]))


def test_as_of_join_forward_fills_across_slices_without_events(spark, skewed):
    events = [
        ("hot", 3, 30),
        ("hot", 3, 31),
        ("hot", 40, 5),
        ("hot", 45, 99),
        ("a", 7, 70),
        ("other", 0, 1),
    ]
    probes_df = skewed.filter("rank IS NOT NULL").drop("value")
    result_df = as_of_join(
        probes_df,
        frame(spark, "key string, time int, reading int", events),
        ["key"],
        probe_time="rank",
        event_time="time",
        best=col("reading"),
        name="best",
    )
    expected = [
        (
            *probe,
            max(
                (
                    value
                    for key, time, value in events
                    if key == probe.key and time <= probe.rank
                ),
                default=None,
            ),
        )
        for probe in probes_df.collect()
    ]
    assert_rows_equal(result_df, expected)


def test_scan_applies_time_filter_pushdown_and_column_pruning(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        rollup_plan = physical_plan(
            rollups.hourly_rollup(spark, sample_data_dir("sf0.001"))
        )
        lorenz_plan = physical_plan(
            exploration.lorenz_curve(spark, sample_data_dir("sf0.001"))
        )
    assert (
        "GreaterThanOrEqual(currenttimestamp,2024-10-28T13:00), LessThan(currenttimestamp,"
        in rollup_plan
    )
    assert "trade_id" not in rollup_plan + lorenz_plan


def test_temporary_tables_are_created_in_scratch_root_and_deleted_on_exit(spark):
    with temporary_tables():
        df = materialize(spark.range(3))
        table_dir = Path(urlsplit(df.inputFiles()[0]).path).parent
        assert df.count() == 3 and table_dir.parent == Path(
            urlsplit(get_scratch_root(spark)).path
        )
    assert not table_dir.exists() and table_dir.parent.exists()


def test_materialize_with_cleanup_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def double_ids():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].select((2 * col("id")).alias("id"))

    assert_rows_equal(materialize_with_cleanup(spark, double_ids), [(0,), (2,), (4,)])
    assert not any(
        Path(urlsplit(file).path).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_scratch_root_on_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert get_scratch_root(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)

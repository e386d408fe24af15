"""Rows with a hot key are distributed across many tasks without changing the results."""

import random
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.samples import utc_timestamp, create_df, collect_sorted_rows
from tillslip.operators import ordering, skew
from tillslip.operators.pacing import schedule_requests
from tillslip.sources.scratch import materialize

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def wide(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(skew.BROADCAST_BYTES_CONF, "0")
    session.conf.set(skew.HOT_KEY_ROWS_CONF, "10")
    return session


def create_skewed_df(spark):
    """Create a DataFrame in which two thirds of the rows have key 0."""
    key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 500 - 250)
    return spark.range(0, ROW_COUNT, numPartitions=32).select(
        "id", key.alias("key"), F.hash("id").alias("value")
    )


def max_partition_size(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_lookup_join_matches_regular_join(wide, how, first_key):
    df = create_skewed_df(wide).withColumn(
        "key", F.when(F.col("id") % 5 > 0, F.col("key"))
    )
    lookup_df = materialize(
        wide.range(first_key, 200).select(
            F.col("id").alias("key"), F.explode(F.lit([1, 2]))
        )
    )
    assert collect_sorted_rows(
        skew.lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, ["key"], how))


def test_lookup_join_distributes_hot_key_across_partitions(wide):
    df = create_skewed_df(wide)
    lookup_df = materialize(wide.range(-250, 250).toDF("key"))
    assert max_partition_size(df.join(lookup_df, "key")) > ROW_COUNT / 2
    assert max_partition_size(skew.lookup_join(df, lookup_df, ["key"])) < ROW_COUNT / 4


def test_broadcasts_only_tables_verified_within_size_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set(skew.BROADCAST_BYTES_CONF, "50000")

    def is_broadcast(lookup_df):
        skew.lookup_join(session.range(10), lookup_df, ["id"], "left").explain()
        return "Broadcast" in capsys.readouterr().out

    assert is_broadcast(materialize(session.range(1000)))
    assert not is_broadcast(
        materialize(session.range(1000).withColumn("repetitive", F.lit("x" * 1000)))
    )
    assert not is_broadcast(materialize(session.range(100_000)))
    assert not is_broadcast(session.range(10**12))


def test_small_file_with_large_decoded_size_is_not_broadcast(spark, capsys):
    lookup_df = materialize(
        spark.range(0, 3000, numPartitions=1).withColumn(
            "repetitive", F.repeat(F.lit("x"), 100_000)
        )
    )
    assert (
        sum(Path(urlsplit(path).path).stat().st_size for path in lookup_df.inputFiles())
        < 50_000
    )
    skew.lookup_join(spark.range(10), lookup_df, ["id"], "left").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_salted_lookup_join_evaluates_input_once(wide):
    row_counter = wide.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = create_skewed_df(wide).mapInArrow(count_rows, create_skewed_df(wide).schema)
    assert (
        skew.lookup_join(
            df, materialize(wide.range(-250, 250).toDF("key")), ["key"]
        ).count()
        == row_counter.value
        == ROW_COUNT
    )


def test_two_phase_window_distributes_hot_key_across_partitions(wide):
    def add_local_count(df, window):
        return df.withColumn("seen", F.count("*").over(window))

    counted_df = ordering.two_phase_window(
        create_skewed_df(wide),
        ["key"],
        ["id"],
        add_local_count,
        lambda boundary_df, _: boundary_df.withColumn("before", F.lit(0)),
    )
    assert counted_df.count() == ROW_COUNT
    assert counted_df.agg(F.max("seen")).first()[0] < ROW_COUNT / 8


def test_two_phase_windows_match_native_window_functions(wide):
    df = create_skewed_df(wide)
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    for actual_df, expected_col in [
        (
            ordering.with_row_number(df, ["key"], ["id"], "result"),
            F.row_number().over(window),
        ),
        (
            ordering.with_running_sum(df, ["key"], ["id"], F.col("value"), "result"),
            F.sum("value").over(window),
        ),
        (
            ordering.with_lag(df, ["key"], ["id"], "value", "result"),
            F.lag("value").over(window),
        ),
        (
            ordering.with_preceding_max(df, ["key"], ["id"], F.col("value"), "result"),
            F.max("value").over(preceding_window),
        ),
    ]:
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            df.withColumn("result", expected_col)
        )


@pytest.mark.parametrize("span_seconds", [100, 5000, 100_000])
def test_rate_limiting_skewed_host_matches_sequential_scheduling(wide, span_seconds):
    rng = random.Random(5)
    start = utc_timestamp("2025-04-22")
    delay = timedelta(seconds=2.5)
    requests = [
        (
            request_id,
            start.date(),
            rng.choice("hhhhab"),
            start + timedelta(seconds=rng.randrange(4 * span_seconds) / 4),
        )
        for request_id in range(3000)
    ]
    start_times_by_host, expected = {}, []
    for request_id, _, host, requested_at in sorted(
        requests, key=lambda request: (request[3], request[0])
    ):
        start_times = start_times_by_host.setdefault(host, [])
        start_times.append(
            max(requested_at, start_times[-1] + delay) if start_times else requested_at
        )
        expected.append(
            (
                request_id,
                len(start_times),
                start_times[-1],
                (start_times[-1] - requested_at).total_seconds(),
            )
        )

    scheduled_df = schedule_requests(
        create_df(
            wide,
            requests,
            "request_id bigint, run_date date, host string, requested_at timestamp",
        ),
        delay,
    )
    assert collect_sorted_rows(
        scheduled_df, "request_id", "slot", "planned_at", "wait_seconds"
    ) == sorted(expected)

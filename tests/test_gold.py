import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tests.samples import (
    utc_timestamp,
    create_df,
    make_price_row,
    to_decimal,
    silver,
    collect_sorted_rows,
)
from tillslip import schemas
from tillslip.functions import money, utc
from tillslip.operators import freshness, marts, quality
from tillslip.operators.marts import PREMIUM, PRICE
from tillslip.plans import gold, release


def create_staged_df(spark, *observations):
    return marts.stage_prices(silver(spark, *observations))


def load(lake, *observations):
    """Append observations to the silver table and return staged prices for the whole table."""
    lake.silver.append(silver(lake.spark, *observations).to(lake.silver.schema))
    return marts.stage_prices(lake.silver.read())


def corrupt_partition(lake, day):
    """Corrupt the Parquet files in a date partition so that any read of them fails."""
    for path in Path(lake.silver.path, f"observed_date={day}").rglob("*.parquet"):
        path.write_bytes(b"made-up damage")


def test_price_comparison_uses_latest_price_and_breaks_ties_by_load_order(spark):
    staged_df = create_staged_df(
        spark,
        make_price_row(1, "a", price=12, observed="2025-03-02"),
        make_price_row(2, "a", price=15, discounted=11, observed="2025-03-02"),
        make_price_row(2**63 - 1, "a", price=1, observed="2025-03-01T23:59:59.999999"),
        make_price_row(3, "b", price=11),
        make_price_row(4, "c", price=14),
        make_price_row(5, "c", price=None, discounted=1, observed="2025-03-09"),
    )
    comparison_df = marts.price_comparison(staged_df)
    assert collect_sorted_rows(comparison_df, "vendor", PRICE, PREMIUM) == [
        ("a", 11, 0),
        ("b", 11, 0),
        ("c", 14, 3),
    ]
    shares = collect_sorted_rows(
        marts.vendor_position(comparison_df),
        "vendor",
        "cheapest_win_share",
        "discounted_share",
    )
    assert shares == [("a", Decimal("0.5"), 1), ("b", Decimal("0.5"), 0), ("c", 0, 0)]


def test_exact_mean_avoids_double_rounding_below_half_cent(spark):
    amounts_df = spark.range(20_001).select(
        F.when(F.col("id") < 10_000, 0.01)
        .otherwise(0)
        .cast(money.MONEY_TYPE)
        .alias("amount")
    )
    assert amounts_df.agg(money.exact_mean("amount")).first()[0] == 0


def test_day_filter_excludes_largest_gaps(spark):
    days_df = spark.range(-5, 60).withColumn(
        "noon",
        F.timestamp_micros(F.col("id") * utc.MICROS_PER_DAY + 12 * utc.MICROS_PER_HOUR),
    )
    filtered_df = days_df.filter(
        utc.build_day_filter("noon", [50, -2, 1, 0, 30], max_spans=3)
    )
    assert [day for day, _ in collect_sorted_rows(filtered_df)] == [
        -2,
        -1,
        0,
        1,
        30,
        50,
    ]


def test_failed_data_test_preserves_last_valid_marts(spark, lake):
    connectors_df = create_df(
        spark, [("corner", "informal")], schemas.VENDOR_CONNECTORS
    )
    drift_event = (
        1,
        "corner",
        "price",
        "new_field",
        None,
        "int",
        utc_timestamp("2025-03-01"),
    )
    valid_inputs = [
        silver(spark, make_price_row(1)),
        create_df(spark, [drift_event], schemas.SCHEMA_DRIFT_LOG),
    ]
    for _ in range(2):
        results = gold.build_gold(lake, *valid_inputs, connectors_df)
        assert {(result.status, result.row_count) for result in results} == {
            ("pass", 1)
        }

    invalid_inputs = [
        silver(spark, make_price_row(2, "stranger")),
        valid_inputs[1].withColumn("kind", F.lit("type_change")),
    ]
    statuses = {
        result.model: result.status
        for result in gold.build_gold(lake, *invalid_inputs, connectors_df)
    }
    assert statuses == {gold.STAGING: "fail", gold.DRIFT: "fail"} | dict.fromkeys(
        [gold.COMPARISON, gold.TREND, gold.POSITION], "skipped"
    )
    assert collect_sorted_rows(lake.price_comparison.read(), "vendor") == [("corner",)]
    assert collect_sorted_rows(lake.drift_summary.read(), "kind") == [("new_field",)]


def test_data_tests_count_failures_independently_and_only_not_null_rejects_nulls(spark):
    df = create_df(
        spark,
        [("a", 0.0), ("a", 1.0), ("b", 1.01), ("b", -0.01), (None, None), (None, None)],
        "key string, share double",
    )
    tests = [
        *quality.not_null("key"),
        quality.unique("key"),
        quality.accepted_values("key", ["a"]),
        quality.is_fraction("share"),
    ]
    report_df = quality.evaluate(df, [*tests, quality.unique("key", "share")])
    assert collect_sorted_rows(report_df, "test", "failures", "status") == [
        ("accepted_values", 1, "fail"),
        ("is_fraction", 2, "fail"),
        ("not_null", 2, "fail"),
        ("unique", 0, "pass"),
        ("unique", 2, "fail"),
    ]
    with pytest.raises(quality.DataTestError, match="is_fraction"):
        quality.assert_tests_pass(df, tests)


@pytest.mark.parametrize(
    "test, columns, passing, offending",
    [
        (quality.unique_pair, marts.OFFER, [(1, 2), (2, 1)], [(1, 1), (1, 1)]),
        (quality.premium_non_negative, [PREMIUM], [(0,), (None,)], [(-1,)]),
        (
            quality.wins_bounded,
            ["times_as_cheapest", "products_listed"],
            [(2, 2)],
            [(3, 2)],
        ),
        (
            quality.trend_consistent,
            ["observation_count", f"min_{PRICE}", f"avg_{PRICE}", f"max_{PRICE}"],
            [(1, 5, 5, 5)],
            [(2, 5, 7, 6)],
        ),
    ],
)
def test_mart_assertions_detect_violations(spark, test, columns, passing, offending):
    schema = ", ".join(f"{name} int" for name in columns)
    assert test().offenders(create_df(spark, passing, schema)).count() == 0
    assert test().offenders(create_df(spark, passing + offending, schema)).count() == 1


def test_freshness_uses_ingestion_time_and_exact_age(spark):
    backfilled_df = silver(
        spark,
        make_price_row(
            1, price=to_decimal(1), observed="2020-01-01", ingested="2025-03-01"
        ),
    )
    check_times = [
        "2025-02-28",
        "2025-03-02",
        "2025-03-02T00:00:00.000001",
        "2025-03-03",
        "2025-03-03T00:00:00.000001",
    ]
    report_df = freshness.source_freshness(
        backfilled_df, [utc_timestamp(check_time) for check_time in check_times]
    )
    assert [
        status for _, status in collect_sorted_rows(report_df, "checked_at", "status")
    ] == ["pass", "pass", "warn", "warn", "error"]


def test_failed_mart_build_preserves_previous_release(spark, lake):
    release.publish_release(
        lake, {"sound": spark.range(1), "broken": spark.range(1)}, "drill"
    )
    with pytest.raises(PySparkException):
        failing_df = spark.range(1).select(
            F.raise_error("stopped").cast("bigint").alias("id")
        )
        release.publish_release(
            lake, {"sound": spark.range(2), "broken": failing_df}, "drill"
        )
    assert [spark.table(f"drill.{name}").count() for name in ("sound", "broken")] == [
        2,
        1,
    ]
    assert [
        release_dir.split("/")[-2]
        for release_dir in release.list_superseded_releases(lake)
    ] == ["sound"]

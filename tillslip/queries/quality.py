"""Data quality tests, freshness checks and reconciliations across all layers."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.operators import audits, freshness, marts, quality
from tillslip.plans import gold
from tillslip.queries.common import create_temp_lake
from tillslip.schemas import DRIFT_KINDS
from tillslip.sources.inputs import Inputs

CHECK_TIMES = tuple(datetime(2025, 4, day, 12, tzinfo=UTC) for day in (1, 2, 3))
FIRST_EXPECTED_DAY = date(2025, 1, 1)
LAST_EXPECTED_DAY = date(2025, 3, 31)


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and the four marts, and return the failure count for each of their 42 data tests."""
    inputs, lake = create_temp_lake(spark, data_dir)
    gold.run_models(lake, inputs.product_price, inputs.schema_drift_log)
    return gold.check_models(lake, inputs.product_price, inputs.vendor_connectors)


def source_freshness(
    spark: SparkSession, data_dir: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Check silver freshness: warn after 24 hours without a load and report an error after 48."""
    return freshness.source_freshness(
        Inputs(spark, data_dir).product_price, check_times
    )


def vendor_load_health(
    spark: SparkSession, data_dir: str, checked_at: datetime = CHECK_TIMES[0]
) -> DataFrame:
    """Report freshness and ingestion lag per vendor, since a table-level check can miss a single stale feed."""
    inputs = Inputs(spark, data_dir)
    return freshness.vendor_load_health(
        inputs.product_price, inputs.vendor_connectors, checked_at
    )


def missing_days(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_EXPECTED_DAY,
    end: date = LAST_EXPECTED_DAY,
) -> DataFrame:
    """Return the date ranges to backfill, where an accepted vendor has no silver rows."""
    inputs = Inputs(spark, data_dir)
    return freshness.missing_days(
        inputs.product_price, inputs.vendor_connectors, inputs.bronze_lines, start, end
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts from bronze to staging to detect silent data loss."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_layers(
        inputs.bronze_lines, inputs.field_map, inputs.product_price
    )


def dq_not_null(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("product_name", "price_rand"),
) -> DataFrame:
    """Return silver rows with a null in a required column, which excludes them from every mart."""
    violations_df = quality.missing_values(
        Inputs(spark, data_dir).product_price, columns
    )
    return violations_df.select("id", "column_name", "vendor", "observed_at")


def dq_unique(
    spark: SparkSession,
    data_dir: str,
    key: Sequence[str] = (*marts.OFFER, "observed_at"),
) -> DataFrame:
    """Find duplicates by product, vendor and event time, where the latest record depends on the tie-breaker."""
    return audits.tied_observations(
        marts.stage_prices(Inputs(spark, data_dir).product_price), key
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown vendors and drift kinds in every layer, with the row count for each value."""
    inputs = Inputs(spark, data_dir)
    vendor_test = quality.accepted_values(
        "vendor", inputs.vendor_connectors.select("vendor")
    )
    checks = [
        ("vendor_feed", inputs.vendor_feed, vendor_test),
        ("bronze_lines", inputs.bronze_lines, vendor_test),
        ("product_price", inputs.product_price, vendor_test),
        ("schema_drift_log", inputs.schema_drift_log, vendor_test),
        (
            "schema_drift_log",
            inputs.schema_drift_log,
            quality.accepted_values("kind", DRIFT_KINDS),
        ),
    ]
    reports = (
        test.offenders(df).select(
            F.lit(table).alias("table_name"),
            F.lit(test.column_name).alias("column_name"),
            "*",
        )
        for table, df, test in checks
    )
    return reduce(DataFrame.unionByName, reports)


def dq_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount ratios outside the range [0, 1]."""
    invalid_df = quality.is_fraction("share").offenders(
        audits.discount_shares(Inputs(spark, data_dir).product_price)
    )
    return invalid_df.select(
        "id", "measure", "vendor", F.col("share").alias("offending_value")
    )


def dq_drift_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift log rows that cannot be diagnosed because a type required by their drift kind is missing."""
    return (
        quality.drift_types_present()
        .offenders(Inputs(spark, data_dir).schema_drift_log)
        .drop("detected_at")
    )

"""Queries for ingesting fetched records through bronze into silver."""

from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.functions import money, strict_json, utc
from tillslip.operators import harmonize, marts, quality, records
from tillslip.operators.marts import OFFER, PREMIUM, PRICE, TREND_GROUP
from tillslip.operators.ordering import with_row_number
from tillslip.plans import gold, ingest, publish
from tillslip.plans.incremental import refresh_trend
from tillslip.plans.ingest import Step
from tillslip.queries.common import create_temp_lake, combine_aggregates
from tillslip.schemas import CANONICAL_COLUMNS, POSITION
from tillslip.sources import bronze
from tillslip.sources.inputs import Inputs
from tillslip.sources.lake import Lake
from tillslip.sources.scratch import materialize
from tillslip.sources.warehouse import Warehouse

BACKFILL_START = date(2025, 3, 27)
BACKFILL_END = date(2025, 4, 18)
DRILL_STOPS = {
    date(2025, 4, 22): Step.TRANSFORMED,
    date(2025, 4, 23): Step.SILVER_WRITTEN,
}


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the bronze line for each valid fetched record without writing it."""
    valid_df = Inputs(spark, data_dir).vendor_feed.filter(
        strict_json.is_object(F.col("payload"))
    )
    line = bronze.envelope(
        F.col("record_id"), F.col("vendor"), F.col("fetched_at"), F.col("payload")
    )
    return valid_df.select(
        "record_id", "vendor", F.col("run_date").alias("dt"), line.alias("line")
    )


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as JSON lines, and count landed records, quarantined records and fields per fetch."""
    inputs, lake = create_temp_lake(spark, data_dir)
    ingest.land_feed(lake, inputs.vendor_feed)

    def count_type(type_name: str) -> Column:
        return F.sum(
            F.size(F.filter("types", lambda value_type: value_type == type_name))
        )

    parsed_df = records.parse_lines(bronze.scan_lines(spark, lake.bronze_path))
    landed_df = parsed_df.withColumn(
        "types", F.transform(F.map_values("fields"), strict_json.type_name)
    )
    quarantined_df = lake.quarantine.read().withColumnRenamed(
        "fetched_at", "scraped_at"
    )
    fetch_keys = ["vendor", "dt", "scraped_at"]
    field_metrics = {
        "fields": F.sum(F.size("types")),
        "float_fields": count_type("float"),
        "null_fields": count_type("NoneType"),
    }
    counts = combine_aggregates(
        fetch_keys,
        (landed_df, {"landed": F.count("*"), **field_metrics}),
        (quarantined_df, {"quarantined": F.count("*")}),
    )
    return counts.select(*fetch_keys, "landed", "quarantined", *field_metrics)


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines to partitioned bronze files, read them in arrival order, and quarantine corrupt lines."""
    inputs, lake = create_temp_lake(spark, data_dir)
    sort_keys = ["file_name", "line_no"]
    bronze.write_lines(inputs.bronze_lines, lake.bronze_path, sort_keys)
    parsed_df = records.parse_lines(bronze.read_lines(spark, lake.bronze_path))
    lines = materialize(
        parsed_df.select(
            *POSITION,
            "scraped_at",
            F.map_keys("fields").alias("fields"),
            F.col("problem").alias("reason"),
            F.when(F.col("fields").isNull(), F.col("line")).alias("text"),
        )
    )
    ingest.quarantine(lake, lines)
    numbered_df = with_row_number(
        lines.drop("text"), ["vendor", "dt"], sort_keys, "seq"
    )
    status = F.coalesce("reason", F.lit("ok")).alias("status")
    return numbered_df.select("vendor", "dt", "seq", status, "scraped_at", "fields")


def harmonize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map bronze records to the canonical schema and quarantine corrupt lines."""
    inputs, lake = create_temp_lake(spark, data_dir)
    lines = materialize(
        harmonize.transform_lines(inputs.bronze_lines, inputs.field_map).drop("shape")
    )
    is_corrupt = F.col("reason").isin(*records.PROBLEMS).eqNullSafe(True)
    ingest.quarantine(lake, lines.filter(is_corrupt))
    return lines.filter(~is_corrupt).select(
        *POSITION, *CANONICAL_COLUMNS, "extras", "extra_keys", "observed_at"
    )


def normalize_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each mapped raw price into a monetary amount, or report why it cannot be parsed."""
    inputs = Inputs(spark, data_dir)
    return harmonize.price_readings(
        records.bronze_records(inputs.bronze_lines), inputs.field_map
    )


def extras_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values stored in extras because they have no silver column."""
    inputs = Inputs(spark, data_dir)
    return harmonize.extras_fields(
        records.bronze_records(inputs.bronze_lines), inputs.field_map
    )


def _rejected_records(lake: Lake) -> DataFrame:
    """Return quarantined records that parsed successfully but exceed silver's column limits."""
    return lake.quarantine.read().filter(~F.col("reason").isin(*records.PROBLEMS))


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bronze data into the existing history and return table metrics per vendor."""
    inputs, lake = create_temp_lake(
        spark, data_dir, "schema_registry", "product_price", "schema_drift_log"
    )
    ingest.load_lines(lake, inputs.bronze_lines, inputs.field_map)
    is_new = F.col("dt").isNotNull()
    silver_metrics = {
        "appended": F.count_if(is_new),
        "appended_price_sum": money.total(F.when(is_new, F.col("price_rand"))),
        "silver_rows": F.count("*"),
        "distinct_ids": F.count_distinct("id"),
    }
    drift_metrics = {"drift_appended": F.count_if(is_new), "drift_rows": F.count("*")}
    return combine_aggregates(
        ["vendor"],
        (lake.silver.read(), silver_metrics),
        (_rejected_records(lake), {"rejected": F.count("*")}),
        (lake.drift_log.read(), drift_metrics),
        (inputs.bronze_lines, {"lines": F.count("*")}),
    ).select(
        "vendor",
        "appended",
        "rejected",
        "appended_price_sum",
        "silver_rows",
        "distinct_ids",
        *drift_metrics,
    )


def _run_dates(feed: DataFrame) -> list[date]:
    return sorted(feed.agg(F.collect_set("run_date")).first()[0])


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each date in the feed and return the resulting silver table."""
    inputs, lake = create_temp_lake(spark, data_dir, "schema_registry")
    for run_date in _run_dates(inputs.vendor_feed):
        ingest.run_day(lake, inputs.vendor_feed, inputs.field_map, run_date)
    return lake.silver.read().select(
        "record_id", "vendor", *CANONICAL_COLUMNS, "schema_drift_fields", "observed_at"
    )


class DrillStop(Exception):
    """Raised to abort a run, simulating a node failure."""


def fail_after(target_step: Step) -> ingest.Progress:
    """Return a progress callback that raises ``DrillStop`` once ``target_step`` completes."""

    def on_progress(step: Step) -> None:
        if step is target_step:
            raise DrillStop(step)

    return on_progress


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt and retry two daily runs, rerun the last day, and count stored rows."""
    inputs, lake = create_temp_lake(spark, data_dir, "schema_registry")
    run_dates = _run_dates(inputs.vendor_feed)

    def run(run_date: date, progress: ingest.Progress = ingest.log_step) -> None:
        ingest.run_day(
            Lake(spark, lake.root),
            inputs.vendor_feed,
            inputs.field_map,
            run_date,
            progress,
        )

    for run_date in run_dates:
        if run_date in DRILL_STOPS:
            with suppress(DrillStop):
                run(run_date, fail_after(DRILL_STOPS[run_date]))
        run(run_date)
    if run_dates:
        run(run_dates[-1])

    tables = {
        "bronze_records": bronze.scan_lines(spark, lake.bronze_path),
        "silver_rows": lake.silver.read(),
        "quarantined": lake.quarantine.read(),
        "drift_events": lake.drift_log.read(),
    }
    counts = combine_aggregates(
        ["vendor", "dt"], *((df, {name: F.count("*")}) for name, df in tables.items())
    )
    return counts.withColumnRenamed("dt", "run_date")


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Backfill a date range into empty silver twice to show idempotency, and return metrics per vendor and day."""
    inputs, lake = create_temp_lake(spark, data_dir, "schema_registry")
    for _ in range(2):
        ingest.backfill(lake, inputs.field_map, start, end, inputs.bronze_lines)
    silver_metrics = {
        "silver_rows": F.count("*"),
        "priced_rows": F.count("price_rand"),
        "price_sum": money.total("price_rand"),
    }
    return combine_aggregates(
        ["vendor", "observed_at"],
        (lake.silver.read(), silver_metrics),
        (
            _rejected_records(lake).withColumn("observed_at", utc.day_start("dt")),
            {"quarantined": F.count("*")},
        ),
        (
            lake.drift_log.read().withColumn("observed_at", utc.day_start("dt")),
            {"drift_events": F.count("*")},
        ),
    ).select(
        "vendor",
        "observed_at",
        "silver_rows",
        "quarantined",
        "priced_rows",
        "price_sum",
        "drift_events",
    )


def backfill_refresh_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving bronze data into the history and report which days of the price trend change."""
    inputs, lake = create_temp_lake(spark, data_dir, "product_price")

    def refresh(build_no: int) -> DataFrame:
        refresh_trend(lake, marts.stage_prices(lake.silver.read()), build_no)
        return lake.price_trend.read()

    baseline_df = materialize(
        refresh(1).select("trend_key", F.col("build_no").alias("first_build"))
    )
    ingest.load_lines(lake, inputs.bronze_lines, inputs.field_map)
    refresh(2)
    change_type = (
        F.when(F.col("first_build").isNull(), "inserted")
        .when(F.col("build_no") > 1, "replaced")
        .otherwise("kept")
    )
    metric_columns = [
        "observation_count",
        f"avg_{PRICE}",
        f"min_{PRICE}",
        f"max_{PRICE}",
    ]
    return (
        refresh(3)
        .join(baseline_df, "trend_key", "left")
        .select(*TREND_GROUP, *metric_columns, change_type.alias("change"))
    )


def feed_to_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: land the feed, append it to the silver history, and publish the validated price comparison."""
    inputs, lake = create_temp_lake(spark, data_dir, "product_price")
    previous_max_id = lake.silver.last_id
    ingest.land_feed(lake, inputs.vendor_feed)
    ingest.load_lines(
        lake, bronze.scan_lines(spark, lake.bronze_path), inputs.field_map
    )

    def audit(df: DataFrame) -> None:
        quality.assert_tests_pass(
            df, [quality.unique_pair(), quality.premium_non_negative()]
        )

    comparison = gold.build_comparison(
        lake, marts.stage_prices(lake.silver.read()), audit
    )
    is_from_feed = (
        F.lit(True) if previous_max_id is None else F.col("id") > previous_max_id
    )
    return comparison.select(
        *OFFER,
        PRICE,
        "cheapest_price_rand",
        PREMIUM,
        "observed_at",
        is_from_feed.alias("from_feed"),
    )


def publish_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and the drift log to the session's warehouse and return metrics per table and vendor."""
    inputs, lake = create_temp_lake(spark, data_dir)
    warehouse = Warehouse.configured(spark)
    publish.publish(lake, warehouse, inputs.product_price, inputs.schema_drift_log)
    prices, events = (
        warehouse.read(name).withColumn("source", F.lit(name))
        for name in (publish.PRICES, publish.DRIFT_LOG)
    )
    warehouse_metrics = {
        "published": F.count("*"),
        "generated_ids": F.count_distinct("id"),
        "price_sum": money.total("price_rand"),
    }
    return combine_aggregates(
        ["source", "vendor"],
        (prices.unionByName(events, allowMissingColumns=True), warehouse_metrics),
        (lake.rejected_by_warehouse.read(), {"rejected": F.count("*")}),
    ).withColumnRenamed("source", "table_name")

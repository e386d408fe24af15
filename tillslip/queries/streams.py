"""The streaming jobs, each fed a whole table as files in several deliveries and restarted in between."""

from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillslip.operators.drift import BY_LANDING
from tillslip.operators.harmonize import with_extra_keys
from tillslip.plans.ingest import Step
from tillslip.queries.common import create_temp_lake
from tillslip.queries.drift import EVENT_COLUMNS
from tillslip.queries.ingestion import DrillStop
from tillslip.schemas import CANONICAL_COLUMNS, POSITION
from tillslip.streaming import batches, ingest, marts, monitors
from tillslip.streaming.batches import replay

_BY_FETCH = ("fetched_at", "record_id")
_BY_LOAD = ("ingested_at", "id")


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without the records that a retried fetch delivered again."""
    inputs, lake = create_temp_lake(spark, data_dir)
    replay(inputs.vendor_feed, partial(ingest.deduplicate_feed, lake), _BY_FETCH)
    return lake.deduplicated_feed.read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's share of usable rows in sliding windows, which shows a broken format within hours."""
    inputs, lake = create_temp_lake(spark, data_dir)
    replay(
        inputs.vendor_feed,
        partial(monitors.feed_quality, lake, field_map=inputs.field_map),
        _BY_FETCH,
    )
    return lake.feed_quality.read()


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver as harmonized while the bronze lines arrive."""
    inputs, lake = create_temp_lake(spark, data_dir)
    replay(
        inputs.bronze_lines,
        partial(ingest.bronze_to_silver, lake, field_map=inputs.field_map),
        BY_LANDING,
    )
    return with_extra_keys(lake.silver.read()).select(
        *POSITION, *CANONICAL_COLUMNS, "extra_keys", "observed_at"
    )


def stream_ingest_with_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with its drift tags from the one streaming load, which is stopped once before it logs the drift."""
    inputs, lake = create_temp_lake(spark, data_dir, "schema_registry")
    stops = [Step.SILVER_WRITTEN]

    def stop_once(step: Step) -> None:
        if step in stops:
            raise DrillStop(stops.pop())

    def resume_after_stop(writer: DataStreamWriter) -> None:
        try:
            batches.catch_up(writer)
        except StreamingQueryException as error:
            if DrillStop.__name__ not in str(error):
                raise
            batches.catch_up(writer)

    job = partial(
        ingest.load_with_drift, lake, field_map=inputs.field_map, progress=stop_once
    )
    replay(inputs.bronze_lines, job, BY_LANDING, run=resume_after_stop)
    logged = (
        lake.drift_log.read()
        .groupBy(*POSITION)
        .agg(F.count("*").alias("logged_events"))
    )
    counted = (
        lake.silver.read()
        .join(logged, list(POSITION), "left")
        .fillna(0, "logged_events")
    )
    return counted.select(
        *POSITION,
        *CANONICAL_COLUMNS,
        "schema_drift_fields",
        "logged_events",
        "observed_at"
    )


def stream_drift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift events raised while the bronze files arrive, late files of old days coming late."""
    inputs, lake = create_temp_lake(spark, data_dir, "schema_registry")
    replay(inputs.bronze_lines, partial(ingest.drift_events, lake), BY_LANDING)
    return lake.drift_log.read().select(*EVENT_COLUMNS)


def stream_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily trend as kept current from a stream of silver rows."""
    inputs, lake = create_temp_lake(spark, data_dir)
    replay(
        inputs.product_price.drop("extras"), partial(marts.price_trend, lake), _BY_LOAD
    )
    return lake.price_trend.read().drop("build_no")


def stream_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price comparison as kept current from a stream of silver rows."""
    inputs, lake = create_temp_lake(spark, data_dir)
    replay(
        inputs.product_price.drop("extras"),
        partial(marts.price_comparison, lake),
        _BY_LOAD,
    )
    return lake.live_comparison.read().drop("is_discounted", "id")


def stream_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each time that a vendor's feed went more than a day without a load."""
    inputs, lake = create_temp_lake(spark, data_dir)
    replay(
        inputs.product_price.select("vendor", *_BY_LOAD),
        partial(monitors.load_gaps, lake),
        _BY_LOAD,
    )
    return lake.load_gaps.read()


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each time that an offer's current price fell by a fifth or more."""
    inputs, lake = create_temp_lake(spark, data_dir)
    replay(
        inputs.product_price.drop("extras"),
        partial(monitors.price_drop_alerts, lake),
        _BY_LOAD,
    )
    return lake.price_drops.read()

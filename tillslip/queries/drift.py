"""Queries for profiling vendor payload schemas and detecting schema drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.operators import drift, drift_log, profiling
from tillslip.operators.records import bronze_records, record_shapes
from tillslip.plans import ingest
from tillslip.queries.common import create_temp_lake
from tillslip.schemas import POSITION
from tillslip.sources.inputs import Inputs
from tillslip.sources.lake import Lake
from tillslip.sources.scratch import materialize

SECOND_RUN_FROM = date(2025, 4, 11)
EVENT_COLUMNS = (*POSITION, "field", "kind", "old_type", "new_type")


def drift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new fields and type changes to the drift log, and return each event with its record's position."""
    inputs, lake = create_temp_lake(spark, data_dir)
    events = drift.drift_events(
        record_shapes(inputs.bronze_lines), inputs.schema_registry
    )
    ingest.append_drift_log(lake, events)
    return lake.drift_log.read().select(*EVENT_COLUMNS)


def drift_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze record with a list of its fields that are new or have changed type."""
    inputs = Inputs(spark, data_dir)
    shapes = materialize(record_shapes(inputs.bronze_lines))
    return drift.with_drift_fields(
        shapes.drop("shape"), drift.drift_events(shapes, inputs.schema_registry)
    )


def registry_state(
    spark: SparkSession, data_dir: str, second_run_from: date = SECOND_RUN_FROM
) -> DataFrame:
    """Return the schema registry after two runs that share only persisted state."""
    inputs, lake = create_temp_lake(spark, data_dir, "schema_registry")
    in_first_run = F.col("dt") < second_run_from
    for run_filter in (in_first_run, ~in_first_run):
        ingest.register_fields(
            Lake(spark, lake.root), inputs.bronze_lines.filter(run_filter)
        )
    return drift.registry_changes(inputs.schema_registry, lake.registry.read())


def _field_profile(inputs: Inputs) -> DataFrame:
    return profiling.profile_fields(record_shapes(inputs.bronze_lines))


def field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each vendor's raw fields by JSON type, with their frequency and observed date range."""
    return profiling.field_types(_field_profile(Inputs(spark, data_dir)))


def field_rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely renames (common fields last seen the day before others appear) and flag missing mappings."""
    inputs = Inputs(spark, data_dir)
    return profiling.rename_candidates(_field_profile(inputs), inputs.field_map)


def vanished_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered fields that a vendor has stopped sending."""
    inputs = Inputs(spark, data_dir)
    return profiling.vanished_fields(
        _field_profile(inputs), inputs.schema_registry, inputs.field_map
    )


def payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's payload schema versions and their date ranges, which may overlap."""
    return profiling.payload_shapes(record_shapes(Inputs(spark, data_dir).bronze_lines))


def nested_field_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field path and type in the payloads, at any nesting depth."""
    return profiling.nested_field_paths(
        bronze_records(Inputs(spark, data_dir).bronze_lines)
    )


def unmapped_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped fields in silver's extras and how often they occur in rows missing a name or price."""
    return profiling.unmapped_fields(Inputs(spark, data_dir).product_price)


def drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schema drift per field: frequency, recency and type reversals."""
    return drift_log.summarize_field_drift(Inputs(spark, data_dir).schema_drift_log)


def registry_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the schema registry and the drift log, which may indicate lost events."""
    inputs = Inputs(spark, data_dir)
    return drift_log.find_registry_log_mismatches(
        inputs.schema_registry, inputs.schema_drift_log
    )

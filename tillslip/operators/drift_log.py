"""Reports built from the schema drift log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillslip.functions import utc
from tillslip.operators.ordering import with_lag
from tillslip.schemas import DRIFT_KINDS
from tillslip.sources.scratch import materialize

_FIELD_KEYS = ["vendor", "field"]
_EVENT_ORDER = ["detected_at", "id"]


def summarize_field_drift(
    log: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Summarize how often and how recently each field changed, and how often it reverted to its previous type.

    Duplicate events are counted once. ``lookback`` is measured from the latest event in the log.
    """
    kind = F.col("kind")
    events = log.groupBy(*_FIELD_KEYS, kind, "old_type", "new_type", "detected_at").agg(
        F.max("id").alias("id")
    )
    lagged = with_lag(
        materialize(events), _FIELD_KEYS, _EVENT_ORDER, "old_type", "type_left_before"
    )
    with_age = lagged.withColumn(
        "age", utc.elapsed_micros("detected_at", log.agg(F.max("detected_at")).scalar())
    )
    return with_age.groupBy(*_FIELD_KEYS).agg(
        F.count("*").alias("events"),
        F.count_if(kind == "new_field").alias("new_fields"),
        F.count_if(kind == "type_change").alias("type_changes"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"),
        F.max_by("new_type", F.struct(*_EVENT_ORDER)).alias("current_type"),
        F.count_if(
            (kind == "type_change") & (F.col("new_type") == F.col("type_left_before"))
        ).alias("reversals"),
        F.count_if(F.col("age") < utc.to_micros(lookback)).alias("recent_events"),
    )


def find_registry_log_mismatches(registry: DataFrame, log: DataFrame) -> DataFrame:
    """Return fields whose registry type differs from their latest logged type, which suggests lost events."""
    known_type = F.col("known_type")
    logged_type = F.col("logged_type")
    drift_events = log.filter(
        F.col("kind").isin(*DRIFT_KINDS) & F.col("new_type").isNotNull()
    )
    last_logged = drift_events.groupBy(*_FIELD_KEYS).agg(
        F.max_by("new_type", F.struct(*_EVENT_ORDER)).alias("logged_type"),
        F.max("detected_at").alias("detected_at"),
    )
    finding = (
        F.when(logged_type.isNull(), "not_logged")
        .when(known_type.isNull(), "not_registered")
        .otherwise("type_differs")
    )
    return (
        registry.join(last_logged, _FIELD_KEYS, "full")
        .filter(~known_type.eqNullSafe(logged_type))
        .withColumn("finding", finding)
    )

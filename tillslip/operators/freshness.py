"""Freshness checks and load gap detection for the silver table.

Freshness is based on ingestion time, never event time, so a backfill does not appear stale.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions import utc

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)
LATE_AFTER = timedelta(hours=48)


def _freshness_status(age_micros: Column) -> Column:
    """Classify the time since the last load as pass, warn or error. Null (never loaded) is an error."""
    is_fresh = age_micros <= utc.to_micros(WARN_AFTER)
    within_error_limit = age_micros <= utc.to_micros(ERROR_AFTER)
    return F.when(is_fresh, "pass").when(within_error_limit, "warn").otherwise("error")


def source_freshness(silver: DataFrame, check_times: Sequence[datetime]) -> DataFrame:
    """Return the age of the last load and its ``status`` (pass, warn or error) at each check time."""
    last_load = silver.agg(F.max("ingested_at").alias("max_loaded_at"))
    checks = last_load.select(
        F.explode(F.array(*map(utc.instant, check_times))).alias("checked_at"),
        "max_loaded_at",
    )
    age = utc.elapsed_micros("max_loaded_at", "checked_at")
    return checks.withColumns(
        {
            "age_seconds": utc.floor_div(age, utc.MICROS_PER_SECOND),
            "status": _freshness_status(age),
        }
    )


def vendor_load_health(
    silver: DataFrame, connectors: DataFrame, checked_at: datetime
) -> DataFrame:
    """Report freshness and late-arriving rows per vendor, so healthy feeds cannot mask a stale one."""
    lag = utc.elapsed_micros("observed_at", "ingested_at")
    vendor_stats = silver.groupBy("vendor").agg(
        F.count("*").alias("silver_rows"),
        F.count_distinct("ingested_at").alias("loads"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_if(lag > utc.to_micros(LATE_AFTER)).alias("late_rows"),
        (F.max(lag) / utc.MICROS_PER_HOUR).alias("max_lag_hours"),
    )
    all_vendors = vendor_stats.join(
        connectors.select("vendor", F.lit(True).alias("listed")), "vendor", "full"
    )
    filled = all_vendors.fillna(
        {"listed": False, "silver_rows": 0, "loads": 0, "late_rows": 0}
    )
    status = _freshness_status(
        utc.elapsed_micros("last_ingested_at", utc.instant(checked_at))
    ).alias("status")
    return filled.select(
        "vendor",
        "listed",
        "silver_rows",
        "loads",
        "last_ingested_at",
        status,
        "late_rows",
        "max_lag_hours",
    )


def load_gaps(loads: DataFrame, now: Column) -> DataFrame:
    """Return each vendor's load gaps longer than ``WARN_AFTER``. An ongoing gap is measured up to ``now``.

    Loads are bucketed into ``WARN_AFTER`` intervals. No reportable gap fits inside one bucket, so each
    bucket is pre-aggregated to its first and last load, regardless of how many it contains.
    """
    time_bucket = utc.floor_div(F.unix_micros("ingested_at"), utc.to_micros(WARN_AFTER))
    buckets = loads.groupBy("vendor", time_bucket).agg(
        F.min("ingested_at").alias("first_load"),
        F.max("ingested_at").alias("silent_from"),
    )
    resumed_at = F.lead("first_load").over(
        Window.partitionBy("vendor").orderBy("first_load")
    )
    gap_micros = utc.elapsed_micros("silent_from", F.coalesce("resumed_at", now))
    gaps = buckets.select(
        "vendor", "silent_from", resumed_at.alias("resumed_at")
    ).withColumns(
        {
            "silent_seconds": utc.floor_div(gap_micros, utc.MICROS_PER_SECOND),
            "severity": _freshness_status(gap_micros),
        }
    )
    return gaps.filter(F.col("severity") != "pass")


def missing_days(
    silver: DataFrame, connectors: DataFrame, lines: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the date ranges missing from silver per accepted vendor, and how many days bronze could backfill."""
    join_keys, dt = ["vendor", "dt"], F.col("dt")
    expected = connectors.select(
        "vendor", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("dt")
    )
    loaded = (
        silver.select("vendor", utc.day("observed_at").alias("dt"))
        .filter(dt.between(start, end))
        .distinct()
    )
    landed = (
        lines.filter(dt.between(start, end))
        .select(*join_keys)
        .distinct()
        .withColumn("in_bronze", F.lit(True))
    )
    missing = expected.join(loaded, join_keys, "left_anti").join(
        landed, join_keys, "left"
    )
    gap_id = F.unix_date(dt) - F.row_number().over(
        Window.partitionBy("vendor").orderBy(dt)
    )
    gaps = missing.withColumn("run", gap_id).groupBy("vendor", "run")
    return gaps.agg(
        F.min(dt).alias("start_date"),
        F.max(dt).alias("end_date"),
        F.count("*").cast("int").alias("days"),
        F.count("in_bronze").cast("int").alias("days_in_bronze"),
    ).drop("run")

"""Streaming ingestion: deduplicate retried records, load silver and emit schema drift events as files arrive.

State between micro-batches is stored in lake tables rather than Spark's keyed state store,
which would route all rows for one vendor or payload through a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillslip.operators import drift
from tillslip.operators.harmonize import transform_lines
from tillslip.operators.records import record_shapes
from tillslip.operators.skew import lookup_join
from tillslip.parallel import run_in_parallel
from tillslip.plans import ingest
from tillslip.sources.bronze import number_lines
from tillslip.sources.lake import Lake
from tillslip.sources.scratch import materialize
from tillslip.sources.table import Batch
from tillslip.streaming.batches import build_batch_writer

SILVER_STREAM = "bronze_to_silver"
LOAD_STREAM = "load_with_drift"


def deduplicate_feed(lake: Lake, feed: DataFrame) -> DataStreamWriter:
    """Drop rows whose payload text appeared in an earlier fetch for the same vendor and run date.

    Rows must arrive in ``fetched_at`` order. Duplicates within the first fetch are all kept. SHA-256
    payload hashes are retained indefinitely, and each batch reads only those for its own run dates.
    """
    keys = ["vendor", "run_date", "fingerprint"]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        seen_df = lake.first_fetches.read(
            batch_df.agg(F.collect_set("run_date")).first()[0]
        )
        hashed_df = batch_df.withColumn("fingerprint", F.unhex(F.sha2("payload", 256)))
        earliest_df = hashed_df.groupBy(*keys).agg(
            F.min("fetched_at").alias("earliest")
        )
        lookup_df = materialize(earliest_df.join(seen_df, keys, "left"))
        deduped_df = lookup_join(hashed_df, lookup_df, keys).filter(
            F.col("fetched_at") == F.least("earliest", "first_fetched_at")
        )
        new_keys_df = lookup_df.filter(F.col("first_fetched_at").isNull()).withColumn(
            "first_fetched_at", F.col("earliest")
        )
        run_in_parallel(
            lake.spark,
            lambda: lake.deduplicated_feed.append(deduped_df, batch),
            lambda: lake.first_fetches.append(new_keys_df, batch),
        )

    return build_batch_writer(
        lake, "deduplicate_feed", feed.dropna(subset="payload"), process_batch
    )


def load_with_drift(
    lake: Lake,
    lines: DataFrame,
    field_map: DataFrame,
    progress: ingest.Progress = ingest.log_step,
) -> DataStreamWriter:
    """Load drift-tagged silver, keeping the quarantine, drift log and registry in sync. Replaces the daily job."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        ingest.load_batch(lake, batch_df, field_map, batch, progress)

    return build_batch_writer(lake, LOAD_STREAM, lines, process_batch)


def bronze_to_silver(
    lake: Lake, lines: DataFrame, field_map: DataFrame
) -> DataStreamWriter:
    """Harmonize bronze lines in any arrival order, writing each to silver or quarantine exactly once.

    Drift detection depends on row order, so the drift lists of these rows are left empty.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        transformed_df = materialize(
            transform_lines(number_lines(batch_df), field_map).drop(
                "shape", "extra_keys"
            )
        )
        run_in_parallel(
            lake.spark,
            lambda: ingest.append_silver(
                lake, transformed_df.filter(F.col("reason").isNull()), batch
            ),
            lambda: ingest.quarantine(lake, transformed_df, batch),
        )

    return build_batch_writer(lake, SILVER_STREAM, lines, process_batch)


def drift_events(lake: Lake, lines: DataFrame) -> DataStreamWriter:
    """Log schema drift in landing order, using the lake's registry as state between micro-batches."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if lake.registry.has_batch(batch):
            return
        shapes_df = record_shapes(number_lines(batch_df))
        events_df = materialize(
            drift.drift_events(shapes_df, lake.registry.read(), drift.BY_LANDING)
        )
        ingest.append_drift_log(lake, events_df, batch)
        ingest.save_registry(lake, events_df, batch, drift.BY_LANDING)

    return build_batch_writer(lake, "drift_events", lines, process_batch)

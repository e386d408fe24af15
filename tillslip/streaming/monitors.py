"""Streaming monitors for feed quality, load gaps and price drops."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillslip.operators import freshness
from tillslip.operators.harmonize import harmonize
from tillslip.operators.marts import OFFER, PRICE, is_usable, stage_prices
from tillslip.operators.ordering import with_preceding_max
from tillslip.operators.records import parse_feed
from tillslip.sources.keyed import upsert
from tillslip.sources.lake import Lake
from tillslip.sources.scratch import materialize, materialize_with_metrics
from tillslip.sources.table import Batch
from tillslip.streaming.batches import build_batch_writer


def feed_quality(
    lake: Lake,
    feed: DataFrame,
    field_map: DataFrame,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> DataStreamWriter:
    """Count each vendor's unusable rows in sliding windows over fetch time, including all late-arriving rows."""
    is_record = F.col("fields").isNotNull()
    checks = {
        "bad_payloads": ~is_record,
        "no_name": is_record & F.col("product_name").isNull(),
        "no_price": is_record & F.col("price_rand").isNull(),
        "usable": is_usable(),
    }
    flagged_df = (
        harmonize(parse_feed(feed), field_map)
        .withColumns(checks)
        .select("vendor", "fetched_at", *checks)
    )
    counts_df = flagged_df.groupBy("vendor", F.window("fetched_at", length, slide)).agg(
        F.count("*").alias("feed_rows"),
        *(F.count_if(name).alias(name) for name in checks)
    )
    quality_df = counts_df.withColumns(
        {
            "window_start": F.col("window.start"),
            "usable_share": F.col("usable") / F.col("feed_rows"),
        }
    )

    def process_batch(updates_df: DataFrame, batch: Batch) -> None:
        upsert(lake.feed_quality, updates_df, ["vendor", "window_start"])

    return build_batch_writer(lake, "feed_quality", quality_df, process_batch)


def load_gaps(lake: Lake, silver: DataFrame) -> DataStreamWriter:
    """Alert whenever a vendor goes more than a day without a load. Rows must arrive in load order.

    The latest load time across all vendors is used as the current time. An alert is raised while
    the gap is still open and is updated on each batch until the vendor's loads resume.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if lake.last_loads.has_batch(batch):
            return
        combined_df = lake.last_loads.read().union(batch_df).distinct()
        loads_df, metrics = materialize_with_metrics(
            combined_df, now=F.max(F.unix_micros("ingested_at"))
        )
        gaps_df = freshness.load_gaps(
            loads_df, F.timestamp_micros(F.lit(metrics["now"]).cast("bigint"))
        )
        upsert(lake.load_gaps, gaps_df, ["vendor", "silent_from"], batch)
        lake.last_loads.replace(
            loads_df.groupBy("vendor").agg(F.max("ingested_at").alias("ingested_at")),
            batch,
        )

    return build_batch_writer(
        lake, "load_gaps", silver.select("vendor", "ingested_at"), process_batch
    )


def price_drop_alerts(
    lake: Lake, silver: DataFrame, drop: Decimal = Decimal("0.2")
) -> DataStreamWriter:
    """Alert when an offer's current price falls by at least the fraction ``drop``. Rows must arrive in load order.

    Rows observed before the current record are treated as backfill and ignored. The current record
    is therefore a running maximum by event time, then arrival order, which can be computed across
    many tasks even when the data is heavily skewed towards one offer.
    """
    load_order = ["ingested_at", "id"]
    state_columns = ["observed_at", *load_order, PRICE]
    current = F.col("current")

    def get_latest_prices(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*OFFER)
            .agg(F.max(F.struct(*state_columns)).alias("current"))
            .select(*OFFER, "current.*")
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if lake.watched_prices.has_batch(batch):
            return
        latest_df = materialize(get_latest_prices(batch_df))
        state_df = materialize(lake.watched_prices.read_keys(latest_df))
        history_df = with_preceding_max(
            state_df.unionByName(batch_df),
            OFFER,
            load_order,
            F.struct(*state_columns),
            "current",
        )
        is_price_drop = (F.col("observed_at") >= current["observed_at"]) & (
            F.col(PRICE) <= current[PRICE] * (1 - drop)
        )
        alert_columns = {
            "previous_id": current["id"],
            "old_price_rand": current[PRICE],
            "new_price_rand": F.col(PRICE),
        }
        lake.price_drops.append(
            history_df.filter(is_price_drop).withColumns(alert_columns), batch
        )
        lake.watched_prices.append(
            get_latest_prices(state_df.unionByName(latest_df)), batch
        )

    prices_df = (
        stage_prices(silver).filter(F.col(PRICE) > 0).select(*OFFER, *state_columns)
    )
    return build_batch_writer(lake, "price_drop_alerts", prices_df, process_batch)

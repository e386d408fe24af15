"""Gold marts updated incrementally from a stream of silver rows. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillslip.operators import marts
from tillslip.sources.keyed import upsert
from tillslip.sources.lake import Lake
from tillslip.sources.scratch import materialize
from tillslip.sources.table import Batch
from tillslip.streaming.batches import build_batch_writer


def price_trend(lake: Lake, silver: DataFrame) -> DataStreamWriter:
    """Maintain the daily price trend. Spark's state store holds one running aggregate per vendor and day.

    Each batch upserts full aggregates rather than deltas, so retries do not double-count.
    """

    def process_batch(updates_df: DataFrame, batch: Batch) -> None:
        upsert(
            lake.price_trend,
            updates_df.withColumn("build_no", F.lit(batch.number + 1)),
            ["trend_key"],
        )

    return build_batch_writer(
        lake,
        "price_trend",
        marts.price_trend(marts.stage_prices(silver)),
        process_batch,
    )


def price_comparison(lake: Lake, silver: DataFrame) -> DataStreamWriter:
    """Maintain the price comparison, recomputing every vendor's premium when a product gets a new price.

    Each batch writes offers only for the products it contains.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        offers_df = materialize(marts.latest_offers(batch_df))
        existing_df = lake.live_comparison.read_keys(offers_df).select(
            *offers_df.columns
        )
        latest_df = marts.latest_per_key(
            existing_df.union(offers_df), marts.OFFER, marts.PRICE, "is_discounted"
        )
        lake.live_comparison.append(marts.with_premium(latest_df), batch)

    columns = [*marts.OFFER, marts.PRICE, "discounted_price_rand", "observed_at", "id"]
    return build_batch_writer(
        lake,
        "price_comparison",
        marts.stage_prices(silver).select(*columns),
        process_batch,
    )

"""Price comparison views for shoppers and category managers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions import money, pack_size, strict_json, utc
from tillslip.operators.marts import (
    OFFER,
    PREMIUM,
    PRICE,
    TREND_GROUP,
    latest_per_key,
    with_premium,
)
from tillslip.operators.records import may_contain_key, with_extras
from tillslip.operators.skew import lookup_join
from tillslip.sources.scratch import materialize


def price_dashboard(
    comparison: DataFrame, position: DataFrame, trend: DataFrame
) -> DataFrame:
    """Return each product's cheapest vendor, the maximum saving from switching, and that vendor's overall metrics."""
    is_cheapest = F.col(PREMIUM) == 0
    products = comparison.groupBy("product_name").agg(
        F.count("*").alias("vendors"),
        F.min(
            F.struct(PRICE, "vendor", utc.day("observed_at").alias("price_date"))
        ).alias("best"),
        F.count_if(is_cheapest).alias("tied_vendors"),
        F.min(F.when(~is_cheapest, F.col(PRICE))).alias("next_price_rand"),
        F.max(PRICE).alias("dearest_price_rand"),
        F.max(PREMIUM).alias("max_saving_rand"),
    )
    vendor_stats = trend.join(position, "vendor").select(
        *TREND_GROUP, "cheapest_win_share", f"avg_{PRICE}"
    )
    return lookup_join(
        products.select("*", "best.*"), materialize(vendor_stats), TREND_GROUP, "left"
    ).select(
        "product_name",
        "vendors",
        F.col("vendor").alias("cheapest_vendor"),
        "tied_vendors",
        F.col(PRICE).alias("cheapest_price_rand"),
        "next_price_rand",
        "dearest_price_rand",
        "max_saving_rand",
        F.col("cheapest_win_share").alias("vendor_win_share"),
        F.col(f"avg_{PRICE}").alias("vendor_day_avg_rand"),
    )


def vendor_position_history(
    staged: DataFrame,
    start_time: datetime,
    num_snapshots: int,
    interval: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Compute point-in-time vendor rankings at regular intervals, using the rows ingested before each snapshot.

    To avoid copying rows to every snapshot, each row is assigned only to the first snapshot after its
    ingestion. The latest record for each offer is then forward-filled.
    """
    start = utc.to_micros(start_time)
    step = utc.to_micros(interval)
    snapshot = F.col("snapshot")
    first_snapshot = F.greatest(
        utc.floor_div(F.unix_micros("ingested_at") - start, step) + 1, F.lit(0)
    )
    ingested = staged.filter(
        F.col("ingested_at") < utc.instant(start_time + interval * (num_snapshots - 1))
    )
    # Both windows reuse one shuffle by product. A product has one row per vendor and snapshot.
    updates = latest_per_key(
        ingested, [*OFFER, first_snapshot.alias("snapshot")], PRICE
    ).repartition("product_name")
    offer_window = Window.partitionBy(*OFFER).orderBy(snapshot)
    spans = updates.select(
        *OFFER,
        F.max_by(PRICE, F.struct("observed_at", "id")).over(offer_window).alias(PRICE),
        F.sequence(
            snapshot, F.lead(snapshot, default=num_snapshots).over(offer_window) - 1
        ).alias("span"),
    )
    offers = spans.select(*OFFER, PRICE, F.explode("span").alias("snapshot"))
    as_of = F.timestamp_micros(snapshot * step + start).alias("as_of")
    vendors = with_premium(offers, "product_name", "snapshot").groupBy(as_of, "vendor")
    vendor_stats = vendors.agg(
        F.count("*").alias("products_listed"),
        F.count_if(F.col(PREMIUM) == 0).alias("times_as_cheapest"),
        money.exact_mean(PREMIUM, money.DIFFERENCE_TYPE).alias(f"avg_{PREMIUM}"),
    )
    rank_window = Window.partitionBy("as_of").orderBy(F.desc("times_as_cheapest"))
    return vendor_stats.withColumn("vendor_rank", F.rank().over(rank_window))


def unit_prices(offers: DataFrame) -> DataFrame:
    """Compute each offer's price per kilogram, litre or piece, or null if the product name has no positive size."""
    size, quantity = F.col("size"), F.col("quantity")
    with_size = offers.withColumn(
        "size", pack_size.extract_last_size(F.col("product_name"))
    )
    with_quantity = with_size.withColumn(
        "quantity", F.nullif(pack_size.base_quantity(size), F.lit(0.0))
    )
    unit = F.when(quantity.isNotNull(), pack_size.base_unit(size))
    return with_quantity.select(
        *OFFER,
        PRICE,
        unit.alias("unit"),
        quantity,
        (F.col(PRICE) / quantity).alias("unit_price"),
    )


def area_loyalty_prices(staged: DataFrame) -> DataFrame:
    """Compute each product's average price by shop area, before and after the loyalty discount in ``extras``."""
    row_count = F.col("rows")
    total_price = F.col("total")
    discount_pct = F.col("loyalty")
    candidates = staged.filter(may_contain_key(F.col("extras"), "shop_area"))
    preaggregated = candidates.groupBy(*OFFER, "extras").agg(
        F.count("*").alias("rows"), F.sum(PRICE).alias("total")
    )
    raw_pct = F.col("loyalty_discount_pct")
    parsed = with_extras(
        preaggregated, "shop_area", "loyalty_discount_pct"
    ).withColumns(
        {
            "shop_area": strict_json.string_value(F.col("shop_area")),
            "loyalty": F.when(
                strict_json.is_percentage(raw_pct), strict_json.number_value(raw_pct)
            ).otherwise(0.0),
        }
    )
    areas = parsed.dropna(subset="shop_area").groupBy("shop_area", "product_name")
    averages = areas.agg(
        F.sum(row_count).alias("observations"),
        F.count_distinct("vendor").alias("vendors"),
        F.sum(F.when(discount_pct > 0, row_count).otherwise(0)).alias("loyalty_rows"),
        money.precise_divide(F.sum(total_price), F.sum(row_count)).alias(
            "avg_price_rand"
        ),
        (F.sum(total_price * (1 - discount_pct / 100)) / F.sum(row_count)).alias(
            "avg_net_price_rand"
        ),
    )
    rank_window = Window.partitionBy("product_name").orderBy("avg_price_rand")
    ranked = averages.withColumn("area_rank", F.rank().over(rank_window))
    return ranked.withColumn("avg_price_rand", F.col("avg_price_rand").cast("double"))

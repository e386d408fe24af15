"""The staging model and the gold marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions import money, utc
from tillslip.schemas import SILVER_PARTITIONS
from tillslip.sources.scratch import materialize_with_metrics

PRICE = "effective_price_rand"
PREMIUM = "premium_over_cheapest_rand"
OFFER = ("product_name", "vendor")
TREND_GROUP = ("vendor", "price_date")


def is_usable() -> Column:
    """Check that a silver row has the name and price the marts require. Other rows remain in silver only."""
    return F.col("product_name").isNotNull() & F.col("price_rand").isNotNull()


def stage_prices(silver: DataFrame, *extra_cols: str) -> DataFrame:
    """Select observations that have a name and a price, and add the effective price after discounts.

    Silver's partition columns are passed through when present.
    """
    return silver.filter(is_usable()).select(
        "id",
        "vendor",
        "product_name",
        "price_rand",
        "discounted_price_rand",
        "original_price_rand",
        effective_price().alias(PRICE),
        "schema_drift_fields",
        "observed_at",
        "ingested_at",
        *extra_cols,
        *(name for name in SILVER_PARTITIONS if name in silver.columns),
    )


def effective_price() -> Column:
    return F.coalesce("discounted_price_rand", "price_rand")


def is_discounted() -> Column:
    return F.col("discounted_price_rand").isNotNull()


def latest_per_key(
    rows: DataFrame, keys: Sequence[Column | str], *columns: str, **aggregates: Column
) -> DataFrame:
    """Return ``observed_at``, ``id`` and ``columns`` from the latest row per key, plus any ``aggregates``.

    Rows from a scheduled run share an event time, so ties are common and resolve to the last row loaded.
    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    with_recency = rows.withColumn(
        "recency", utc.timestamp_sort_key("observed_at", "id")
    )
    return with_recency.groupBy(*keys).agg(
        F.max("observed_at").alias("observed_at"),
        *(F.max_by(name, "recency").alias(name) for name in ("id", *columns)),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )


def latest_offers(staged: DataFrame) -> DataFrame:
    """Return each vendor's latest price for each product."""
    return latest_per_key(
        staged.withColumn("is_discounted", is_discounted()),
        OFFER,
        PRICE,
        "is_discounted",
    )


def current_prices(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per offer with its latest price, first observation time and observation count."""
    aggregates = {
        "first_observed_at": F.min("first_observed_at"),
        "observations": F.sum("observations"),
    }
    return latest_per_key(summaries, OFFER, PRICE, "is_discounted", **aggregates)


def with_premium(offers: DataFrame, *product_keys: str) -> DataFrame:
    """Add the product's cheapest price and the premium over it. Expects one row per product and vendor."""
    cheapest = F.min(PRICE).over(
        Window.partitionBy(*(product_keys or ["product_name"]))
    )
    with_cheapest = offers.withColumn("cheapest_price_rand", cheapest)
    return with_cheapest.withColumn(
        PREMIUM, F.col(PRICE) - F.col("cheapest_price_rand")
    )


def price_comparison(staged: DataFrame) -> DataFrame:
    """Return each vendor's latest price for each product, with its premium over the cheapest vendor."""
    return with_premium(latest_offers(staged))


def discount_depth(staged: DataFrame) -> DataFrame:
    """Compute the share of each vendor's current products on discount, and the average and maximum discount."""
    discount = F.col("price_rand") - F.col("discounted_price_rand")
    offers = latest_per_key(staged.withColumn("discount", discount), OFFER, "discount")
    return offers.groupBy("vendor").agg(
        F.count("*").alias("products_listed"),
        F.count("discount").alias("products_discounted"),
        money.safe_ratio(F.count("discount"), F.count("*")).alias("discounted_share"),
        money.exact_mean("discount", money.DIFFERENCE_TYPE).alias("avg_discount_rand"),
        F.max("discount").alias("max_discount_rand"),
    )


def vendor_position(comparison: DataFrame) -> DataFrame:
    """Summarize how often each vendor is cheapest, its premium over the cheapest price, and its discounted share.

    A tie counts as a win for every tied vendor, and win shares sum to one.
    """
    wins = F.col("times_as_cheapest")
    listed = F.col("products_listed")
    discounted = F.col("products_discounted")
    aggregated = comparison.groupBy("vendor").agg(
        F.count("*").alias("products_listed"),
        F.count_if(F.col(PREMIUM) == 0).alias("times_as_cheapest"),
        money.exact_mean(PREMIUM, money.DIFFERENCE_TYPE).alias(f"avg_{PREMIUM}"),
        F.max(PREMIUM).alias(f"max_{PREMIUM}"),
        F.count_if("is_discounted").alias("products_discounted"),
    )
    vendor_stats, metrics = materialize_with_metrics(aggregated, wins=F.sum(wins))
    return vendor_stats.select(
        "vendor",
        listed,
        wins,
        money.safe_ratio(wins, F.lit(metrics["wins"]).cast("bigint")).alias(
            "cheapest_win_share"
        ),
        f"avg_{PREMIUM}",
        f"max_{PREMIUM}",
        discounted,
        money.safe_ratio(discounted, listed).alias("discounted_share"),
    )


def with_price_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("price_date", utc.day("observed_at"))


def price_trend(staged: DataFrame) -> DataFrame:
    """Compute each vendor's daily observation count and average, min and max price. Supports streaming input."""
    vendor_days = with_price_date(staged).groupBy("price_date", "vendor")
    daily_stats = vendor_days.agg(
        F.count("*").alias("observation_count"),
        money.exact_mean(PRICE).alias(f"avg_{PRICE}"),
        F.min(PRICE).alias(f"min_{PRICE}"),
        F.max(PRICE).alias(f"max_{PRICE}"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return daily_stats.select(
        F.concat("vendor", F.lit("|"), F.col("price_date").cast("string")).alias(
            "trend_key"
        ),
        "*",
    )


def affected_trend_groups(staged: DataFrame, watermark: Column) -> DataFrame:
    """Return the vendor-days with rows ingested after the watermark, each marked as an insert or a replace."""
    new_rows = F.col("new_rows")
    total_rows = F.col("total_rows")
    vendor_days = with_price_date(staged).groupBy(*TREND_GROUP)
    counts = vendor_days.agg(
        F.count_if(F.col("ingested_at") > watermark).alias("new_rows"),
        F.count("*").alias("total_rows"),
    )
    action = F.when(new_rows == total_rows, "insert").otherwise("replace")
    return counts.filter(new_rows > 0).withColumns(
        {"action": action, "watermark": watermark}
    )


def drift_summary(drift_log: DataFrame) -> DataFrame:
    """Return all logged schema drift events."""
    return drift_log.select(
        "vendor", "field", "kind", "old_type", "new_type", "detected_at"
    )

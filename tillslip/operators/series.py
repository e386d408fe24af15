"""Time series of prices and product assortments.

Observations are first reduced to one row per offer and day, week or month. Downstream window partitions
therefore hold at most one row per calendar period, regardless of how often a product is observed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillslip.functions import money, utc
from tillslip.operators.marts import OFFER, PRICE, is_discounted, latest_per_key

ALL = "ALL"


def daily_closes(staged: DataFrame) -> DataFrame:
    """Return daily closing prices: the latest observation per offer and day."""
    keys = [*OFFER, utc.day("observed_at").alias("price_date")]
    return latest_per_key(
        staged, keys, PRICE, "price_rand", last_ingested_at=F.max("ingested_at")
    )


def _offer_window(period_column: str) -> WindowSpec:
    return Window.partitionBy(*OFFER).orderBy(period_column)


def price_changes(staged: DataFrame) -> DataFrame:
    """Return changes between consecutive closing prices, and whether the shelf price or only the discount changed."""
    old_price = F.col("old_price_rand")
    new_price = F.col("new_price_rand")
    daily_window = _offer_window("price_date")
    lagged_df = daily_closes(staged).select(
        "vendor",
        "product_name",
        "price_date",
        F.lag("price_date").over(daily_window).alias("previous_date"),
        F.lag(PRICE).over(daily_window).alias("old_price_rand"),
        F.col(PRICE).alias("new_price_rand"),
        (F.col("price_rand") != F.lag("price_rand").over(daily_window)).alias(
            "shelf_moved"
        ),
    )
    change_columns = {
        "change_rand": new_price - old_price,
        "ratio": F.when(
            old_price > 0, new_price.cast("double") / old_price.cast("double")
        ),
        "cause": F.when(F.col("shelf_moved"), "shelf").otherwise("discount"),
    }
    return (
        lagged_df.filter(new_price != old_price)
        .withColumns(change_columns)
        .drop("shelf_moved")
    )


def _aggregate_consecutive_runs(
    closes: DataFrame, state_column: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each offer's consecutive closes with the same ``state_column`` value into one row (gaps and islands)."""
    daily_window = _offer_window("price_date")
    flagged_df = closes.withColumn(
        "starts_run",
        ~F.col(state_column).eqNullSafe(F.lag(state_column).over(daily_window)),
    )
    by_run = flagged_df.withColumn(
        "run_no", F.count_if("starts_run").over(daily_window)
    ).groupBy(*OFFER, "run_no", state_column)
    return by_run.agg(
        F.min("price_date").alias("start_date"),
        F.count("*").alias("days_seen"),
        *aggregates,
    )


def price_intervals(
    staged: DataFrame, existing_intervals: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 price intervals per offer. ``valid_to`` is exclusive and equals the next ``valid_from``.

    If given, ``existing_intervals`` are extended. Their dates must all precede the offer's rows in ``staged``.
    """
    closes = daily_closes(staged).withColumns(
        {"days": F.lit(1), "last_seen": F.col("price_date")}
    )
    if existing_intervals is not None:
        renamed_df = existing_intervals.withColumnsRenamed(
            {"valid_from": "price_date", "days_seen": "days"}
        )
        closes = closes.unionByName(renamed_df, allowMissingColumns=True)
    max_aggregates = (
        F.max(name).alias(name) for name in ("last_seen", "last_ingested_at")
    )
    runs = (
        _aggregate_consecutive_runs(
            closes, PRICE, F.sum("days").alias("days"), *max_aggregates
        )
        .withColumn("days_seen", F.col("days"))
        .drop("days")
    )
    intervals = runs.withColumn(
        "valid_to", F.lead("start_date").over(_offer_window("start_date"))
    ).drop("run_no")
    return intervals.withColumn(
        "is_current", F.col("valid_to").isNull()
    ).withColumnRenamed("start_date", "valid_from")


def promotion_episodes(staged: DataFrame) -> DataFrame:
    """Summarize each run of closes below shelf price: duration, max discount, and whether it undercut the prior price."""
    discount = F.col("price_rand") - F.col(PRICE)
    runs = _aggregate_consecutive_runs(
        daily_closes(staged).withColumn("promoted", discount > 0),
        "promoted",
        F.max("price_date").alias("end_date"),
        F.min(PRICE).alias("lowest_price_rand"),
        F.max(discount).alias("max_discount_rand"),
        F.max_by(PRICE, "price_date").alias("closing_price"),
    )
    previous_price = F.lag("closing_price").over(_offer_window("start_date"))
    episodes = runs.select(
        "vendor",
        "product_name",
        "start_date",
        "end_date",
        "days_seen",
        "lowest_price_rand",
        "max_discount_rand",
        previous_price.alias("price_before_rand"),
        (F.col("lowest_price_rand") < previous_price).alias("real_saving"),
        F.lead("start_date")
        .over(_offer_window("start_date"))
        .isNull()
        .alias("ongoing"),
        "promoted",
    )
    return episodes.filter("promoted").drop("promoted")


def _with_continuity(cohorts: DataFrame, period_column: str) -> DataFrame:
    """Add ``continued``: whether a cohort's ``previous`` period is the vendor's most recent prior period with data.

    ``cohorts`` has one row per vendor, period and ``previous`` period in which its products were last seen.
    """
    preceding_window = (
        Window.partitionBy("vendor")
        .orderBy(F.unix_date(period_column))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return cohorts.withColumn(
        "continued", F.col("previous") == F.max(period_column).over(preceding_window)
    )


def _sum_continued(column: str) -> Column:
    return F.sum(F.when(F.col("continued"), F.col(column)).otherwise(0))


def vendor_price_index(staged: DataFrame) -> DataFrame:
    """Compute a weekly chained index per vendor from the geometric mean price ratio of products priced in both weeks."""
    weekly_closes = latest_per_key(
        staged.filter(F.col(PRICE) > 0),
        [*OFFER, utc.week_start("observed_at").alias("week_start")],
        PRICE,
    )
    weekly_window = _offer_window("week_start")
    price = F.col(PRICE).cast("double")
    log_changes = weekly_closes.withColumns(
        {
            "previous": F.lag("week_start").over(weekly_window),
            "growth": F.log(price / F.lag(price).over(weekly_window)),
        }
    )
    cohorts = log_changes.groupBy("vendor", "week_start", "previous").agg(
        F.count("*").alias("products"), F.sum("growth").alias("growth")
    )
    mean_growth = F.coalesce(
        F.try_divide(_sum_continued("growth"), _sum_continued("products")), F.lit(0.0)
    )
    by_vendor_week = _with_continuity(cohorts, "week_start").groupBy(
        "vendor", "week_start"
    )
    weekly_growth = by_vendor_week.agg(
        _sum_continued("products").alias("matched_products"),
        mean_growth.alias("growth"),
    )
    cumulative_growth = F.sum("growth").over(
        Window.partitionBy("vendor").orderBy("week_start")
    )
    return weekly_growth.withColumns(
        {"link": F.exp("growth"), "price_index": 100 * F.exp(cumulative_growth)}
    ).drop("growth")


def assortment_changes(silver: DataFrame) -> DataFrame:
    """Count retained, added, dropped and exclusive products per vendor and month."""
    observations = silver.dropna(subset="product_name").select(
        *OFFER, utc.month("observed_at").alias("month")
    )
    # Repartition by product so both windows share one shuffle. Each product has one row per vendor and month.
    listings = observations.distinct().repartition("product_name")
    listing_history = listings.withColumns(
        {
            "previous": F.lag("month").over(_offer_window("month")),
            "sellers": F.count("*").over(Window.partitionBy("product_name", "month")),
        }
    )
    cohorts = listing_history.groupBy("vendor", "month", "previous").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("sellers") == 1).alias("exclusive"),
    )
    by_vendor_month = _with_continuity(cohorts, "month").groupBy("vendor", "month")
    assortments = by_vendor_month.agg(
        F.sum("products").alias("products"),
        _sum_continued("products").alias("kept"),
        F.sum("exclusive").alias("exclusive"),
    )
    product_count = F.col("products")
    retained_count = F.col("kept")
    previous_count = F.lag(product_count, default=0).over(
        Window.partitionBy("vendor").orderBy("month")
    )
    change_columns = [
        (product_count - retained_count).alias("added"),
        (previous_count - retained_count).alias("dropped"),
    ]
    return assortments.select(
        "vendor", "month", product_count, retained_count, *change_columns, "exclusive"
    )


def trend_rollup(staged: DataFrame, connectors: DataFrame) -> DataFrame:
    """Roll up monthly price statistics by vendor, trade segment and whole market, plus a grand total."""
    monthly_offers = staged.groupBy(
        *OFFER, utc.month("observed_at").alias("month")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_discounted()).alias("discounted"),
        F.sum(PRICE).alias("total"),
        F.min(PRICE).alias("lowest"),
        F.max(PRICE).alias("highest"),
    )
    enriched_df = monthly_offers.join(connectors, "vendor", "left").withColumns(
        {
            "segment": F.coalesce("segment", F.lit("unlisted")),
            "month": F.substring_index(F.col("month").cast("string"), "-", 2),
        }
    )
    level = F.get(
        F.lit(["vendor_month", "segment_month", "month", "total"]),
        F.bit_count(F.grouping_id()),
    )
    metrics = {
        "observation_count": F.sum("rows"),
        "products": F.count_distinct("product_name"),
        "discounted_rows": F.sum("discounted"),
        f"avg_{PRICE}": money.mean_in_cents(F.sum("total"), F.sum("rows")),
        f"min_{PRICE}": F.min("lowest"),
        f"max_{PRICE}": F.max("highest"),
    }
    grouped = enriched_df.rollup("month", "segment", "vendor")
    rollup_df = grouped.agg(
        level.alias("level"), *(metric.alias(name) for name, metric in metrics.items())
    )
    return rollup_df.select("level", "segment", "vendor", "month", *metrics).fillna(ALL)

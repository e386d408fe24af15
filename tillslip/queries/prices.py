"""Price history analytics for shoppers and category managers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillslip.operators import audits, comparisons, marts, price_levels, rivalry, series
from tillslip.sources.inputs import Inputs
from tillslip.sources.scratch import materialize

FIRST_MONDAY = datetime(2025, 1, 6, tzinfo=UTC)


def _load_staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stage_prices(Inputs(spark, data_dir).product_price)


def price_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's cheapest vendor, the savings from switching, and that vendor's overall metrics."""
    staged_df = _load_staged_prices(spark, data_dir)
    comparison_df = materialize(marts.price_comparison(staged_df))
    return comparisons.price_dashboard(
        comparison_df,
        marts.vendor_position(comparison_df),
        marts.price_trend(staged_df),
    )


def switching_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the savings from switching between each pair of vendors, for the products that both sell."""
    return rivalry.switching_savings(
        marts.latest_offers(_load_staged_prices(spark, data_dir))
    )


def vendor_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's overall price level, controlling for differences in assortment."""
    return price_levels.vendor_price_levels(
        marts.latest_offers(_load_staged_prices(spark, data_dir))
    )


def vendor_position_history(
    spark: SparkSession, data_dir: str, first: datetime = FIRST_MONDAY, weeks: int = 14
) -> DataFrame:
    """Return point-in-time vendor rankings as of the start of each week, excluding rows ingested later."""
    return comparisons.vendor_position_history(
        _load_staged_prices(spark, data_dir), first, weeks
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's day-to-day price changes, classified as shelf price or discount-only changes."""
    return series.price_changes(_load_staged_prices(spark, data_dir))


def promotion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promotion's date range and discount depth, and whether it fell below the pre-promotion price."""
    return series.promotion_episodes(_load_staged_prices(spark, data_dir))


def trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly prices by vendor, trade segment (formal or informal) and overall market."""
    return series.trend_rollup(
        _load_staged_prices(spark, data_dir), Inputs(spark, data_dir).vendor_connectors
    )


def vendor_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate a weekly like-for-like price index per vendor that is not distorted by assortment changes."""
    return series.vendor_price_index(_load_staged_prices(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price outliers, such as cents reported as rand, that could distort the cheapest-vendor ranking."""
    return audits.price_outliers(_load_staged_prices(spark, data_dir))


def unit_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's latest price per kilogram, litre or piece, using the size parsed from the product name."""
    return comparisons.unit_prices(
        marts.latest_offers(_load_staged_prices(spark, data_dir))
    )


def area_loyalty_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's price across informal shop areas, before and after loyalty discounts."""
    return comparisons.area_loyalty_prices(
        marts.stage_prices(Inputs(spark, data_dir).product_price, "extras")
    )


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that each vendor adds, retains and drops month over month."""
    return series.assortment_changes(Inputs(spark, data_dir).product_price)

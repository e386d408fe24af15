"""Approximate queries backed by compact, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillslip.operators import marts, sketches
from tillslip.operators.records import bronze_records
from tillslip.queries.common import create_temp_lake
from tillslip.sources.inputs import Inputs


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per vendor and week by rolling up stored sketches without rescanning silver."""
    inputs, lake = create_temp_lake(spark, data_dir)
    lake.product_sketches.replace(
        sketches.weekly_product_sketches(inputs.product_price)
    )
    return sketches.distinct_products(lake.product_sketches.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper price quantiles per vendor and month."""
    return sketches.price_quantiles(
        marts.stage_prices(Inputs(spark, data_dir).product_price)
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters that dominate averages: products with at least 0.5 percent of all observations."""
    return sketches.top_products(Inputs(spark, data_dir).product_price)


def approx_assortment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the assortment overlap for each pair of vendors to identify direct competitors."""
    return sketches.assortment_overlap(Inputs(spark, data_dir).product_price)


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw field."""
    return sketches.field_cardinality(
        bronze_records(Inputs(spark, data_dir).bronze_lines)
    )

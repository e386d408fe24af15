"""Entity resolution queries that match product name variants across vendors."""

from pyspark.sql import DataFrame, SparkSession

from tillslip.operators import identity
from tillslip.plans import matching
from tillslip.queries.common import create_temp_lake
from tillslip.sources.inputs import Inputs


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of product names with a token Jaccard similarity of at least 0.75."""
    return identity.similar_names(Inputs(spark, data_dir).product_price)


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product names into connected components linked by name similarity or shared barcodes."""
    inputs, lake = create_temp_lake(spark, data_dir)
    return matching.build_product_clusters(lake, inputs.product_price)


def matched_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices by matched product cluster instead of exact product name."""
    inputs, lake = create_temp_lake(spark, data_dir)
    return matching.build_matched_comparison(lake, inputs.product_price)

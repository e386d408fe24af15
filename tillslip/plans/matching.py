"""Publish product name clusters and the price comparison across matched names."""

from pyspark.sql import DataFrame

from tillslip.operators import identity, marts
from tillslip.sources.lake import Lake
from tillslip.sources.scratch import scratch_scope


def build_product_clusters(lake: Lake, silver: DataFrame) -> DataFrame:
    """Rebuild the name-to-product mapping and return the published table."""
    with scratch_scope(lake.spark):
        lake.product_clusters.replace(identity.name_clusters(silver))
    return lake.product_clusters.read()


def build_matched_comparison(lake: Lake, silver: DataFrame) -> DataFrame:
    """Recluster product names, rebuild the price comparison by cluster, and return the published table."""
    offers = marts.latest_offers(marts.stage_prices(silver))
    lake.matched_comparison.replace(
        identity.matched_comparison(offers, build_product_clusters(lake, silver))
    )
    return lake.matched_comparison.read()

"""Pairwise vendor price comparisons over shared products.

Results are aggregated by vendor pair. The input has one row per product and vendor, so even the most
observed product contributes to each pair at most once, and pairs are partially aggregated before being shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.functions import money
from tillslip.operators.marts import PRICE


def _aggregate_vendor_pairs(offers: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate shared products for each vendor pair, where ``vendor`` sorts before ``rival`` by name.

    The aggregate expressions can reference ``price`` and ``rival_price``.
    """
    vendor_prices = F.sort_array(F.collect_list(F.struct("vendor", PRICE))).alias(
        "shelf"
    )
    shared_products = (
        offers.groupBy("product_name").agg(vendor_prices).filter(F.size("shelf") > 1)
    )
    exploded_df = shared_products.select(
        "shelf", F.posexplode("shelf").alias("place", "own")
    )
    pairs = exploded_df.select(
        "own.vendor",
        F.col("own")[PRICE].alias("price"),
        F.inline(F.slice("shelf", F.col("place") + 2, F.size("shelf"))).alias(
            "rival", "rival_price"
        ),
    )
    return pairs.groupBy("vendor", "rival").agg(
        F.count("*").alias("shared_products"), *aggregates
    )


def switching_savings(offers: DataFrame) -> DataFrame:
    """Compute the savings from switching between each pair of vendors, assuming one unit of each shared product."""
    saving = F.col("price") - F.col("rival_price")
    pair_totals = _aggregate_vendor_pairs(
        offers,
        F.count_if(saving > 0).alias("cheaper"),
        F.count_if(saving == 0).alias("equal_products"),
        money.total(saving).alias("net"),
        money.total(F.when(saving > 0, saving)).alias("best"),
    )
    cheaper_count = F.col("cheaper")
    net_total = F.col("net")
    best_total = F.col("best")

    def build_savings_struct(
        from_column: str,
        to_column: str,
        cheaper_products: Column,
        net_saving: Column,
        best_saving: Column,
    ) -> Column:
        return F.struct(
            F.col(from_column).alias("from_vendor"),
            F.col(to_column).alias("to_vendor"),
            "shared_products",
            cheaper_products.alias("cheaper_products"),
            "equal_products",
            net_saving.alias("net_saving_rand"),
            best_saving.cast(money.TOTAL_TYPE).alias("best_saving_rand"),
        )

    more_expensive_count = (
        F.col("shared_products") - F.col("equal_products") - cheaper_count
    )
    forward = build_savings_struct(
        "vendor", "rival", cheaper_count, net_total, best_total
    )
    reverse = build_savings_struct(
        "rival", "vendor", more_expensive_count, -net_total, best_total - net_total
    )
    return pair_totals.select(F.inline(F.array(forward, reverse)))

"""Entity resolution for products whose names vary across vendors."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions.text import is_blank, words
from tillslip.operators.components import with_component
from tillslip.operators.marts import PREMIUM, PRICE, latest_per_key, with_premium
from tillslip.operators.records import count_attribute_values
from tillslip.operators.similarity import (
    DEFAULT_THRESHOLD,
    similar_pairs,
    spanning_links,
)
from tillslip.operators.skew import lookup_join
from tillslip.sources.scratch import materialize


def similar_names(
    silver: DataFrame, threshold: Fraction = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return name pairs whose word-set similarity is at least ``threshold``, ignoring case and word order."""
    names = silver.select(F.col("product_name").alias("id")).dropna().distinct()
    pairs = similar_pairs(
        materialize(names.withColumn("words", words(F.col("id")))), threshold
    )
    return pairs.withColumnsRenamed({"id_a": "name_a", "id_b": "name_b"})


def name_clusters(
    silver: DataFrame, threshold: Fraction = DEFAULT_THRESHOLD
) -> DataFrame:
    """Cluster product names into connected components linked by name similarity or shared barcodes.

    Each cluster is labeled with the name that sorts first. Names with no words form singleton clusters.
    """
    name = F.col("product_name")
    barcode = F.col("barcode")
    usable_barcode = F.when((barcode != "") & ~is_blank(name), barcode).alias("barcode")
    name_barcodes = (
        count_attribute_values(silver, "barcode")
        .groupBy(name, usable_barcode)
        .agg(F.min("first_id").alias("id"))
    )
    listings = materialize(name_barcodes.withColumn("words", words(name)))

    def get_min_ids(key: str) -> DataFrame:
        linkable = listings.filter(F.size("words") > 0).dropna(subset=key)
        return materialize(linkable.groupBy(key).agg(F.min("id").alias("id")))

    def build_links(min_ids: DataFrame) -> DataFrame:
        linked = lookup_join(
            listings,
            min_ids.withColumnRenamed("id", "other_id"),
            min_ids.columns[:1],
            stored=True,
        )
        return linked.select("id", "other_id")

    word_sets = get_min_ids("words")
    links = (
        build_links(word_sets)
        .union(build_links(get_min_ids("barcode")))
        .union(spanning_links(word_sets, threshold))
    )
    members = materialize(
        with_component(listings.select("id", name), links)
        .select(name, "component")
        .distinct()
    )
    clusters = members.groupBy("component").agg(
        F.min(name).alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, materialize(clusters), ["component"], stored=True).drop(
        "component"
    )


def matched_comparison(offers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compare prices within each cluster, using each vendor's latest price across all name variants."""
    matched = latest_per_key(
        offers.join(clusters, "product_name"),
        ["cluster_name", "vendor"],
        "product_name",
        PRICE,
    )
    vendor_count = (
        F.count("*").over(Window.partitionBy("cluster_name")).alias("vendors")
    )
    comparison = with_premium(matched, "cluster_name")
    return comparison.select(
        "cluster_name",
        "vendor",
        "product_name",
        PRICE,
        "cheapest_price_rand",
        PREMIUM,
        vendor_count,
    )

"""Estimate vendor price levels by a least-squares fit of log price on vendor and product fixed effects.

Eliminating the product effects leaves one linear equation per vendor. The system is solved with a
matrix-free conjugate gradient method: each iteration is one pass over the offers, vectors are DataFrames
with one row per vendor, and only a few sums reach the driver. When catalogs overlap widely, about a dozen
iterations suffice. Vendors connected only in a chain need one iteration per link.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.operators.components import with_component
from tillslip.operators.marts import PRICE
from tillslip.operators.skew import lookup_join
from tillslip.sources.scratch import materialize, materialize_with_metrics

# Convergence threshold for the linear system's mean squared residual per offer.
_TOLERANCE = 1e-24


def _demean_by_product(value: Column) -> Column:
    """Subtract the per-product mean from ``value``. Expects one row per product and vendor."""
    return value - F.avg(value).over(Window.partitionBy("product_name"))


def _fit_vendor_effects(offers: DataFrame, vendors: DataFrame) -> DataFrame:
    """Solve for each vendor's ``effect`` from its ``residual`` at zero effects, preconditioned by ``products``."""
    effect = F.col("effect")
    residual = F.col("residual")
    product_count = F.col("products")
    direction = F.col("direction")
    response = F.col("response")
    initial_values = {"effect": F.lit(0.0), "direction": residual / product_count}
    state = vendors.select("vendor", product_count, residual).withColumns(
        initial_values
    )
    metric_exprs = {
        "offers": F.sum(product_count),
        "error": F.sum(residual * residual / product_count),
        "curvature": F.sum(direction * response),
        "overlap": F.sum(residual * response / product_count),
        "reach": F.sum(response * response / product_count),
    }
    while True:
        offer_responses = lookup_join(
            offers, state, ["vendor"], stored=True
        ).withColumn("response", _demean_by_product(direction))
        state_aggs = (F.max(name).alias(name) for name in state.columns[1:])
        vendor_responses = offer_responses.groupBy("vendor").agg(
            *state_aggs, F.sum(response).alias("response")
        )
        state, metrics = materialize_with_metrics(vendor_responses, **metric_exprs)
        if not metrics["rows"] or metrics["error"] <= _TOLERANCE * metrics["offers"]:
            return state
        step_size = metrics["error"] / metrics["curvature"]
        error_ratio = (
            1
            + step_size
            * (step_size * metrics["reach"] - 2 * metrics["overlap"])
            / metrics["error"]
        )
        state = state.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * response,
            }
        )
        state = state.withColumn(
            "direction", residual / product_count + max(error_ratio, 0.0) * direction
        ).drop("response")


def vendor_price_levels(offers: DataFrame) -> DataFrame:
    """Estimate each vendor's price level on shared products. Expects the latest offers, including ``id``.

    Vendors linked by shared products form a connected component, within which effects are centered on zero.
    """
    product_window = Window.partitionBy("product_name")
    enriched = offers.filter(F.col(PRICE) > 0).select(
        "product_name",
        "vendor",
        "id",
        _demean_by_product(F.log(PRICE)).alias("gap"),
        F.min("vendor").over(product_window).alias("first_seller"),
        F.count("*").over(product_window).alias("sellers"),
    )
    shared_offers = materialize(enriched.filter(F.col("sellers") > 1))
    aggregates = (
        F.min("id").alias("id"),
        F.count("*").alias("products"),
        F.sum("gap").alias("residual"),
    )
    vendors = materialize(shared_offers.groupBy("vendor").agg(*aggregates))

    vendor_ids = vendors.select("vendor", "id")
    vendor_pairs = (
        shared_offers.select("vendor", "first_seller")
        .distinct()
        .join(vendor_ids, "vendor")
    )
    components = with_component(
        vendor_ids,
        vendor_pairs.join(vendor_ids.toDF("first_seller", "other_id"), "first_seller"),
    )
    effects = materialize(
        _fit_vendor_effects(
            shared_offers.select("product_name", "vendor"), vendors
        ).join(components, "vendor")
    )
    component_stats = effects.groupBy("component").agg(
        F.min("vendor").alias("group_vendor"), F.avg("effect").alias("mean")
    )
    price_level = F.exp(F.col("effect") - F.col("mean")).alias("price_level")
    return effects.join(component_stats, "component").select(
        "vendor", "products", "group_vendor", price_level
    )

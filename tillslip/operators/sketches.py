"""Approximate aggregations using fixed-size, mergeable sketches, each in one pass without shuffling input rows.

Values are hashed before counting because the sketches ignore empty strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.functions import strict_json, utc
from tillslip.operators.marts import PRICE
from tillslip.operators.ordering import with_row_number
from tillslip.operators.records import field_values
from tillslip.operators.series import ALL
from tillslip.operators.skew import frequent_values
from tillslip.sources.scratch import materialize

# With 2^14 entries, the standard error is 0.8% for distinct counts and at most 0.004 for overlap ratios.
_LOG_ENTRIES = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def weekly_product_sketches(silver: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of product names per vendor and week."""
    by_vendor_week = silver.dropna(subset="product_name").groupBy(
        "vendor", utc.week_start("observed_at").alias("week")
    )
    sketch = F.hll_sketch_agg(F.xxhash64("product_name"), _LOG_ENTRIES)
    return by_vendor_week.agg(
        F.count("*").alias("observations"), sketch.alias("sketch")
    )


def distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct product counts per vendor and week, per vendor and overall by merging the weekly sketches."""
    grouped = sketches.withColumn("week", F.col("week").cast("string")).rollup(
        "vendor", "week"
    )
    estimates = grouped.agg(
        F.get(
            F.lit(["vendor_week", "vendor", "total"]), F.bit_count(F.grouping_id())
        ).alias("level"),
        F.sum("observations").alias("observations"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_products"),
    )
    return estimates.select(
        "level", "vendor", "week", "observations", "approx_products"
    ).fillna(ALL)


def price_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate each vendor's monthly 5th, 50th and 95th price percentiles, which are robust to outliers."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    monthly_df = staged.groupBy("vendor", utc.month("observed_at").alias("month")).agg(
        F.count("*").alias("observations"),
        F.percentile_approx(PRICE, list(quantiles.values()), _QUANTILE_ACCURACY).alias(
            "bands"
        ),
    )
    return monthly_df.withColumns(
        {name: F.col("bands")[index] for index, name in enumerate(quantiles)}
    ).drop("bands")


def top_products(
    silver: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return every product with at least ``min_share`` of the observations, and none below ``min_share - max_error``."""
    frequent_products = frequent_values(
        silver.dropna(subset="product_name"),
        F.col("product_name"),
        min_share,
        max_error,
    )
    return frequent_products.toDF(
        "product_name", "approx_observations", "total_observations"
    )


def assortment_overlap(silver: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of product assortments for each vendor pair.

    Each assortment is first reduced to a theta sketch. Vendors are numbered and joined to the sketches of
    all preceding vendors, so the cost is proportional to the output size and no row holds all vendors.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("product_name"), _LOG_ENTRIES).alias(
        "sketch"
    )
    assortments = materialize(
        silver.dropna(subset="product_name")
        .groupBy("vendor")
        .agg(sketch, F.lit(0).alias("market"))
    )
    assortments = materialize(
        with_row_number(assortments, ["market"], ["vendor"], "place").select(
            "vendor", "sketch", "place"
        )
    )
    preceding_index = F.explode(
        F.sequence(F.lit(1), F.col("place") - 1, F.lit(1))
    ).alias("place")
    vendor_pairs = assortments.filter(F.col("place") > 1).select(
        preceding_index, F.col("vendor").alias("vendor_b"), "sketch"
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "sketch_a")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch", "sketch_a", _LOG_ENTRIES + 1)
    )
    overlap = F.least(intersection_size / union_size, F.lit(1.0)).alias(
        "approx_overlap"
    )
    return vendor_pairs.join(
        assortments.toDF("vendor_a", "sketch_a", "place"), "place"
    ).select("vendor_a", "vendor_b", overlap)


def _scalar_hash(value: Column) -> Column:
    """Hash a JSON scalar so that ``20`` equals ``20.0`` but not ``"20"``. Return null for nulls, arrays and objects."""
    number = strict_json.number_value(value)
    large_number_literal = F.when(
        F.abs(number).between(1e15, 1e37), strict_json.number_literal(value)
    )
    numeric_hash = F.xxhash64(number, large_number_literal.try_cast("decimal(38,0)"))
    return F.when(strict_json.is_number(value), numeric_hash).when(
        ~strict_json.is_nested(value), F.xxhash64(value)
    )


def field_cardinality(records: DataFrame) -> DataFrame:
    """Estimate each raw field's cardinality per vendor, to distinguish names and identifiers from codes and flags."""
    hashed_df = field_values(records).select(
        "vendor", "field", _scalar_hash(F.col("value")).alias("scalar")
    )
    return hashed_df.groupBy("vendor", "field").agg(
        F.count("*").alias("occurrences"),
        F.count("scalar").alias("scalar_values"),
        F.hll_sketch_estimate(F.hll_sketch_agg("scalar", _LOG_ENTRIES)).alias(
            "approx_distinct"
        ),
    )

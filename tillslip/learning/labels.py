"""Derive labels for product names from attributes that some vendors provide in extras."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.operators.records import count_attribute_values
from tillslip.sources.scratch import materialize

HOLDOUT_MODULUS = 5


def argmax_label(label: Column | str, score: Column) -> Column:
    """Return an aggregate that selects the highest-scoring label, breaking ties in ascending code point order."""
    return F.min_by(label, F.when(score.isNotNull(), F.struct(-score, label)))


def label_and_split_names(
    silver: DataFrame, key: str, allow_empty: bool = True
) -> DataFrame:
    """Assign each name its most frequent ``key`` value as ``label``, and a ``split``: train, test or unlabelled."""
    label = F.col(key) if allow_empty else F.nullif(key, F.lit(""))
    by_name = count_attribute_values(silver, key).groupBy("product_name")
    most_frequent = argmax_label(label, F.when(label.isNotNull(), F.col("rows")))
    labelled = by_name.agg(most_frequent.alias("label"), F.min("first_id").alias("id"))
    is_holdout = F.col("id") % HOLDOUT_MODULUS == 0
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    return materialize(labelled.select("product_name", "label", split.alias("split")))


def training_names(names: DataFrame) -> DataFrame:
    return names.filter(F.col("split") == "train").select("product_name", "label")

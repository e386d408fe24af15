"""Predict a product's category from its name.

The model is a noisy-OR over words: each word indicates a category with the probability observed in
training, and the category with the highest combined probability is predicted. One discriminative
word therefore outweighs any number of uninformative ones. The model is a DataFrame, fitted by
aggregation and applied with a join, so the vocabulary never has to fit in memory.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions.text import words
from tillslip.learning.labels import argmax_label
from tillslip.operators.skew import lookup_join

# Appended to every name, so names with only out-of-vocabulary words get the most frequent category.
_PRIOR_TOKEN = ""
# Prune categories with less than this share of a word's names, except the word's top category.
_MIN_SHARE = 0.1


def _explode_words(names: DataFrame) -> DataFrame:
    return names.withColumn(
        "word", F.explode(F.array_append(words(F.col("product_name")), _PRIOR_TOKEN))
    )


def fit(train: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each ``word`` for each ``category`` from names with a ``label``."""
    counts = (
        _explode_words(train).groupBy("word", F.col("label").alias("category")).count()
    )
    by_word = Window.partitionBy("word")
    shares = counts.withColumn(
        "share", F.col("count") / (F.sum("count").over(by_word) + 1)
    )
    with_floor = shares.withColumn(
        "floor", F.least(F.max("share").over(by_word), F.lit(_MIN_SHARE))
    )
    weight = -F.log1p(-F.col("share"))
    return with_floor.filter(F.col("share") >= F.col("floor")).select(
        "word", "category", weight.alias("weight")
    )


def predict(names: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` category to distinct names; null only if the model is empty."""
    weights = lookup_join(_explode_words(names.select("product_name")), model, ["word"])
    scores = (
        weights.repartition("product_name")
        .groupBy("product_name", "category")
        .agg(F.sum("weight").alias("score"))
    )
    predictions = scores.groupBy("product_name").agg(
        argmax_label("category", F.round("score", 9)).alias("predicted")
    )
    return names.join(predictions, "product_name", "left")

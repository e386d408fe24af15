"""Machine learning queries that return predictions with labels or actual outcomes for evaluation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.learning import (
    anomalies,
    categories,
    field_mapping,
    forecast,
    product_match,
    segments,
)
from tillslip.learning.labels import label_and_split_names, training_names
from tillslip.operators.marts import stage_prices
from tillslip.operators.records import bronze_records
from tillslip.queries.common import create_temp_lake
from tillslip.sources.inputs import Inputs

FORECAST_FROM = datetime(2025, 3, 25, tzinfo=UTC)


def learn_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on vendor-supplied categories, then predict a category for every product name."""
    inputs, lake = create_temp_lake(spark, data_dir)
    names_df = label_and_split_names(inputs.product_price, "category")
    lake.category_model.replace(categories.fit(training_names(names_df)))
    return categories.predict(names_df, lake.category_model.read())


def learn_product_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict barcodes for unlabelled and held-out product names that match a name in the training set."""
    names_df = label_and_split_names(
        Inputs(spark, data_dir).product_price, "barcode", allow_empty=False
    )
    is_train = F.col("split") == "train"
    matched_df = product_match.match_names(
        training_names(names_df), names_df.filter(~is_train)
    )
    return (
        names_df.filter(is_train)
        .withColumn("predicted", F.col("label"))
        .unionByName(matched_df)
    )


def learn_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical field for each raw field based on the other vendors' mappings."""
    inputs = Inputs(spark, data_dir)
    return field_mapping.suggest_mapping(
        bronze_records(inputs.bronze_lines), inputs.field_map
    )


def learn_price_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_FROM
) -> DataFrame:
    """Return each offer's forecast and actual price for the week starting at ``cutoff``, with its last prior price."""
    return forecast.forecast_prices(
        stage_prices(Inputs(spark, data_dir).product_price), cutoff
    )


def learn_product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into six segments by price level, promotion intensity and vendor coverage."""
    return segments.segment_products(
        stage_prices(Inputs(spark, data_dir).product_price)
    )


def learn_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vendor's daily feed against its baseline volume, malformed line rate, field mix and price level."""
    inputs = Inputs(spark, data_dir)
    return anomalies.detect_feed_anomalies(
        inputs.bronze_lines, inputs.field_map, stage_prices(inputs.product_price)
    )


def screen_later_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming daily feeds for anomalies before loading, using historical and incoming feeds as the baseline."""
    inputs = Inputs(spark, data_dir)
    incoming_df = inputs.later_bronze_lines
    history_df = stage_prices(inputs.product_price)
    scored_df = anomalies.detect_feed_anomalies(
        inputs.bronze_lines.union(incoming_df), inputs.field_map, history_df
    )
    return scored_df.filter(F.col("dt") >= incoming_df.agg(F.min("dt")).scalar())

"""Test model accuracy on held-out data and check for data leakage."""

import json
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, connect
from tests.samples import (
    DAY,
    create_df,
    make_price_row,
    silver,
    collect_sorted_rows,
    wrap_payload,
    write_tables,
)
from tillslip import schemas
from tillslip.functions import utc
from tillslip.learning import anomalies, categories, field_mapping, forecast
from tillslip.operators.marts import stage_prices
from tillslip.operators.records import bronze_records
from tillslip.queries import learning, learning_sql
from tillslip.sources.inputs import Inputs
from tillslip.sources.lake import Lake


@pytest.fixture
def ordinary_dir(data_root):
    return str(data_root / "sf0.01")


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    "query, learned, statement",
    [
        (learning.learn_product_category, ["predicted"], learning_sql.CATEGORY_LABELS),
        (learning.learn_product_match, ["predicted"], learning_sql.BARCODE_LABELS),
        (
            learning.learn_field_mapping,
            ["predicted", "confidence"],
            learning_sql.FIELD_LABELS,
        ),
        (
            learning.learn_price_forecast,
            ["forecast_rand"],
            learning_sql.LAST_AND_ACTUAL_PRICES,
        ),
        (learning.learn_product_segments, ["segment"], learning_sql.PRODUCT_PROFILES),
    ],
    ids=["category", "match", "mapping", "forecast", "segments"],
)
def test_non_prediction_columns_match_reference_sql(
    spark, awkward_dir, empty_dir, query, learned, statement
):
    for data_dir in (awkward_dir, empty_dir):
        result_df = query(spark, data_dir)
        assert_matches_sql(
            spark.createDataFrame(result_df.toArrow()).drop(*learned),
            statement,
            data_dir,
        )


def test_category_accuracy_on_held_out_names(spark, ordinary_dir):
    predictions_pdf = to_pandas(learning.learn_product_category(spark, ordinary_dir))
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert (test_pdf.predicted == test_pdf.label).mean() >= 0.85
    assert predictions_pdf.predicted.isin(
        predictions_pdf[predictions_pdf.split == "train"].label
    ).all()


def test_saved_category_model_scores_new_names(spark, lake):
    train_rows = [
        ("Acme Rice", "dry"),
        ("Best Rice", "dry"),
        ("Acme Oats", "dry"),
        ("Acme Milk", "dairy"),
        ("Milk 2l", "dairy"),
    ]
    lake.category_model.replace(
        categories.fit(
            create_df(spark, train_rows, "product_name string, label string")
        )
    )
    new_names_df = create_df(
        spark, [("",), ("ACME Fresh MILK",), ("Unheard of",)], "product_name string"
    )
    predictions_df = categories.predict(
        new_names_df, Lake(spark, lake.root).category_model.read()
    )
    assert collect_sorted_rows(predictions_df) == [
        ("", "dry"),
        ("ACME Fresh MILK", "dairy"),
        ("Unheard of", "dry"),
    ]


def test_barcode_precision_and_recall_on_held_out_names(spark, ordinary_dir):
    predictions_pdf = to_pandas(learning.learn_product_match(spark, ordinary_dir))
    train_pdf = predictions_pdf[predictions_pdf.split == "train"]
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    is_correct = test_pdf.predicted == test_pdf.label
    assert (train_pdf.predicted == train_pdf.label).all()
    assert is_correct[test_pdf.predicted.notna()].mean() >= 0.9
    assert is_correct[test_pdf.label.isin(train_pdf.label)].mean() >= 0.85


@pytest.mark.parametrize(
    "query", [learning.learn_product_category, learning.learn_product_match]
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, query):
    def make_labelled_row(row_id, name, label):
        return make_price_row(
            row_id, name=name, extras=json.dumps({"category": label, "barcode": label})
        )

    rows = [
        make_labelled_row(1, "Acme Rice 2kg", "seen"),
        make_labelled_row(5, "acme rice 2 kg", "secret"),
        make_labelled_row(10, "ACME RICE 2KG", "secret"),
    ]
    assert {
        row.predicted
        for row in query(spark, write_tables(tmp_path, product_price=rows)).collect()
    } == {"seen"}


def test_field_mappings_are_suggested_from_other_vendors_only(spark, ordinary_dir):
    fields_pdf = to_pandas(learning.learn_field_mapping(spark, ordinary_dir))
    is_correct = fields_pdf.predicted == fields_pdf.label
    assert is_correct[fields_pdf.label == "extras"].mean() >= 0.9
    assert (
        is_correct[fields_pdf.label.notna() & (fields_pdf.label != "extras")].mean()
        >= 0.9
    )
    assert fields_pdf.confidence.between(0, 1).all()

    inputs = Inputs(spark, ordinary_dir)
    vendor = fields_pdf.dropna().vendor.min()
    corrupted_label = F.when(F.col("vendor") == vendor, "nonsense").otherwise(
        F.col("canonical_field")
    )
    suggestions_df = field_mapping.suggest_mapping(
        bronze_records(inputs.bronze_lines),
        inputs.field_map.withColumn("canonical_field", corrupted_label),
    )
    vendor_pdf = fields_pdf[fields_pdf.vendor == vendor].sort_values("field")
    expected = list(
        zip(
            vendor_pdf.field,
            vendor_pdf.predicted,
            map(pytest.approx, vendor_pdf.confidence),
        )
    )
    assert (
        collect_sorted_rows(
            suggestions_df.where(F.col("vendor") == vendor),
            "field",
            "predicted",
            "confidence",
        )
        == expected
    )


def test_renamed_fields_inherit_original_mapping(spark, ordinary_dir):
    with connect(ordinary_dir) as connection:
        renamed_pdf = connection.sql(learning_sql.RENAMED_FIELDS).df()
    renamed_pdf = renamed_pdf.merge(
        to_pandas(learning.learn_field_mapping(spark, ordinary_dir))
    )
    assert len(renamed_pdf) >= 5 and (renamed_pdf.label == renamed_pdf.inherited).all()
    assert (renamed_pdf.predicted == renamed_pdf.label).mean() >= 0.8


def test_forecast_outperforms_last_price_baseline(spark, data_root):
    offers_pdf = to_pandas(
        learning.learn_price_forecast(spark, str(data_root / "sf0.1"))
    )
    assert (offers_pdf.forecast_rand > 0).all()
    log_prices = np.log(
        offers_pdf.dropna()[
            ["forecast_rand", "last_price_rand", "actual_price_rand"]
        ].astype(float)
    )
    log_mae = log_prices.sub(log_prices.actual_price_rand, axis=0).abs().mean()
    assert log_mae.forecast_rand < 0.9 * log_mae.last_price_rand


def test_forecast_has_no_lookahead_leakage(spark, ordinary_dir):
    staged_df = stage_prices(Inputs(spark, ordinary_dir).product_price)
    cutoff = learning.FORECAST_FROM
    with_future_data, without_future_data = (
        collect_sorted_rows(
            forecast.forecast_prices(df, cutoff).drop("actual_price_rand")
        )
        for df in (
            staged_df,
            staged_df.where(F.col("observed_at") < utc.instant(cutoff)),
        )
    )
    assert with_future_data == without_future_data


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, ordinary_dir):
    products_pdf = to_pandas(learning.learn_product_segments(spark, ordinary_dir))
    features = np.column_stack(
        [
            np.log(products_pdf.geo_mean_price),
            products_pdf.discounted_share,
            np.log(products_pdf.vendors),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(products_pdf.segment) == set(range(6))
    centroids = np.array(
        [features[products_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), products_pdf.segment].sum()
        <= 0.3 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == products_pdf.segment).mean() >= 0.98


def test_identical_products_share_one_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        product_price=[
            make_price_row(row_id, name=f"copy {row_id}") for row_id in range(9)
        ],
    )
    assert {
        row.segment
        for row in learning.learn_product_segments(spark, data_dir).collect()
    } == {0}


def test_flags_injected_anomalies_without_false_positives(spark):
    rng, rows = random.Random(4), []
    for day in range(30):
        for line_no in range({5: 20, 20: 0, 29: 0}.get(day, rng.randint(180, 220))):
            price = round(rng.uniform(9.5, 10.5) * (100 if day == 15 else 1), 2)
            line = wrap_payload(
                json.dumps(
                    {
                        "item": "Bread 700g",
                        "price": {10: str(price), 22: "ask in store"}.get(day, price),
                    }
                )
            )
            # Simulate corruption: truncate every line on one day and a third of the lines on another.
            is_truncated = day == 24 or (day == 26 and line_no % 3 == 0)
            rows.append(
                (
                    "corner",
                    DAY + timedelta(days=day),
                    "a.json",
                    line_no,
                    line[:-5] if is_truncated else line,
                )
            )
    rows.append(("chain", DAY + timedelta(days=29), "a.json", 1, wrap_payload("{}")))
    field_map_df = create_df(
        spark,
        [("corner", "item", "product_name"), ("corner", "price", "price_rand")],
        schemas.FIELD_MAP,
    )
    for history_df in (silver(spark, make_price_row(1)), silver(spark)):
        scored_df = anomalies.detect_feed_anomalies(
            create_df(spark, rows, schemas.BRONZE_LINES),
            field_map_df,
            stage_prices(history_df),
        )
        assert {
            (day - DAY).days: reasons
            for day, reasons in collect_sorted_rows(
                scored_df.where("is_anomaly"), "dt", "reasons"
            )
        } == {
            5: ["volume"],
            10: ["field_mix"],
            15: ["price"],
            20: ["no_delivery"],
            22: ["nothing_usable", "unusable", "field_mix"],
            24: ["nothing_usable", "corrupt"],
            26: ["corrupt"],
            29: ["no_delivery"],
        }


def test_flags_broken_later_deliveries_with_low_false_positive_rate(
    spark, ordinary_dir
):
    deliveries_pdf = to_pandas(learning.screen_later_deliveries(spark, ordinary_dir))
    later_lines_df = Inputs(spark, ordinary_dir).later_bronze_lines
    assert set(deliveries_pdf.dt) == {
        day for day, in collect_sorted_rows(later_lines_df.select("dt").distinct())
    }
    high_volume_pdf = deliveries_pdf[deliveries_pdf.usual_lines >= 15]
    is_broken = (
        (high_volume_pdf.lines == 0)
        | (high_volume_pdf.corrupt_share > 0.5)
        | (high_volume_pdf.price_level > 5)
    )
    assert (
        is_broken.any()
        and high_volume_pdf[is_broken].is_anomaly.all()
        and high_volume_pdf[~is_broken].is_anomaly.mean() < 0.15
    )
    assert deliveries_pdf[deliveries_pdf.status == "ok"].price_score.notna().all()


def test_every_delivery_is_scored(spark, awkward_dir, empty_dir):
    for data_dir in (awkward_dir, empty_dir):
        scored_df = spark.createDataFrame(
            learning.learn_feed_anomalies(spark, data_dir).toArrow()
        )
        assert_matches_sql(
            scored_df.select("vendor", "dt", "lines", "records"),
            learning_sql.DELIVERY_SIZES,
            data_dir,
        )

"""Estimates stay within their error bounds, and fitted price levels match a direct solution."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import connect
from tests.samples import make_price_row, collect_sorted_rows, write_tables
from tillslip.operators import sketches
from tillslip.queries import estimates, prices
from tillslip.queries.json_sql import BRONZE_RECORDS, FIELDS
from tillslip.queries.marts_sql import OFFERS, STAGED

NAMED_PRODUCTS_SQL = "(select * from product_price where product_name is not null)"


@pytest.fixture(params=["ordinary", "awkward", "empty"])
def folder(request, data_root, awkward_dir, empty_dir):
    return {
        "ordinary": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def run_reference_query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_counts_close(actual, expected):
    """Assert that the last column (a distinct count) is within tolerance and all other columns match exactly."""
    assert [row[:-1] for row in actual] == sorted(row[:-1] for row in expected)
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in sorted(expected)], rel=0.05, abs=2
    )


def test_distinct_products(strained, folder):
    sql = f"""
        select ['vendor_week', 'vendor', '', 'total'][grouping(vendor, week) + 1], coalesce(vendor, 'ALL'),
            coalesce(week, 'ALL'), count(*), count(distinct product_name)
        from (select *, date_trunc('week', observed_at at time zone 'UTC')::date::varchar as week from {NAMED_PRODUCTS_SQL})
        group by rollup (vendor, week) having count(*) > 0"""
    assert_counts_close(
        collect_sorted_rows(estimates.approx_distinct_products(strained, folder)),
        run_reference_query(folder, sql),
    )


def test_field_cardinality(strained, folder):
    sql = f"""
        with {BRONZE_RECORDS}, {FIELDS},
        scalars as (
            select *, case when value_type in ('int', 'float') then text::double::varchar
                when value_type in ('str', 'bool') then value_type || text end as scalar
            from fields
        )
        select vendor, field, count(*), count(scalar), count(distinct scalar) from scalars group by all"""
    assert_counts_close(
        collect_sorted_rows(estimates.approx_field_cardinality(strained, folder)),
        run_reference_query(folder, sql),
    )


def test_price_quantiles(strained, folder):
    sql = f"""
        with {STAGED}
        select vendor, date_trunc('month', price_date)::date, list(effective_price_rand) from staged group by all"""
    actual = collect_sorted_rows(estimates.approx_price_quantiles(strained, folder))
    for (*key, amounts), (*actual_key, count, p05, p50, p95) in zip(
        sorted(run_reference_query(folder, sql)), actual, strict=True
    ):
        assert (actual_key, count) == (key, len(amounts))
        for quantile, estimate in ((0.05, p05), (0.5, p50), (0.95, p95)):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.01) * count - 1
            )


def test_top_products(strained, folder):
    counts = dict(
        run_reference_query(
            folder,
            f"select product_name, count(*) from {NAMED_PRODUCTS_SQL} group by all",
        )
    )
    total = sum(counts.values())
    actual = collect_sorted_rows(estimates.approx_top_products(strained, folder))
    assert {name for name, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for name, estimate, actual_total in actual:
        assert (
            counts[name] >= 0.004 * total
            and abs(estimate - counts[name]) <= 0.001 * total
            and actual_total == total
        )


def test_assortment_overlap(strained, folder):
    assortments = {
        vendor: set(names)
        for vendor, names in run_reference_query(
            folder,
            f"select vendor, list(product_name) from {NAMED_PRODUCTS_SQL} group by all",
        )
    }
    expected = {
        (a, b): len(assortments[a] & assortments[b])
        / len(assortments[a] | assortments[b])
        for a, b in combinations(sorted(assortments), 2)
    }
    actual = {
        (a, b): overlap
        for a, b, overlap in collect_sorted_rows(
            estimates.approx_assortment_overlap(strained, folder)
        )
    }
    assert actual == pytest.approx(expected, abs=0.01)


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    def create_vendor_df(vendor, start, end):
        names = F.when(F.col("id") % 200 == 0, "hot").otherwise(
            F.col("id").cast("string")
        )
        columns = {
            "vendor": F.lit(vendor),
            "product_name": names,
            "observed_at": F.timestamp_seconds(F.col("id") * 5),
        }
        return spark.range(start, end).withColumns(columns)

    df = create_vendor_df("a", 0, 400_000).union(
        create_vendor_df("b", 200_000, 600_000)
    )
    assert sketches.assortment_overlap(df).first().approx_overlap == pytest.approx(
        1 / 3, abs=0.02
    )
    assert collect_sorted_rows(sketches.top_products(df)) == [
        ("hot", pytest.approx(4000, abs=400), 800_000)
    ]
    total_df = sketches.distinct_products(sketches.weekly_product_sketches(df)).where(
        "level = 'total'"
    )
    assert total_df.first().approx_products == pytest.approx(597_001, rel=0.03)


def test_price_levels_match_dense_least_squares_fit(spark, folder):
    sql = f"""
        with {OFFERS} select vendor, product_name, ln(effective_price_rand) from offers where effective_price_rand > 0
        qualify count(*) over (partition by product_name) > 1"""
    offers_pdf = pd.DataFrame(
        run_reference_query(folder, sql), columns=["vendor", "name", "log_price"]
    )
    vendor_dummies = pd.get_dummies(offers_pdf.vendor, dtype=float)
    design_matrix = np.hstack(
        [vendor_dummies, pd.get_dummies(offers_pdf.name, dtype=float)]
    )
    effects = pd.Series(
        np.linalg.lstsq(design_matrix, offers_pdf.log_price.astype(float))[0][
            : vendor_dummies.shape[1]
        ]
    )

    actual = collect_sorted_rows(prices.vendor_price_levels(spark, folder))
    assert [row[:3] for row in actual] == [
        (name, vendor_dummies[name].sum(), vendor_dummies.columns[0])
        for name in vendor_dummies
    ]
    assert [row[3] for row in actual] == pytest.approx(
        list(np.exp(effects - effects.mean())), rel=1e-9
    )


def test_price_levels_are_normalized_per_connected_component(spark, tmp_path):
    offers = [
        ("a", "x", 1),
        ("b", "x", 2),
        ("b", "y", 50),
        ("c", "y", 100),
        ("d", "z", 1),
        ("e", "z", 9),
        ("f", "own", 5),
    ]
    data_dir = write_tables(
        tmp_path,
        product_price=[
            make_price_row(row_id, *offer) for row_id, offer in enumerate(offers)
        ],
    )
    actual = collect_sorted_rows(prices.vendor_price_levels(spark, data_dir))
    assert [row[:3] for row in actual] == [
        ("a", 1, "a"),
        ("b", 2, "a"),
        ("c", 1, "a"),
        ("d", 1, "d"),
        ("e", 1, "d"),
    ]
    assert [row[3] for row in actual] == pytest.approx([0.5, 1, 2, 1 / 3, 3])


def test_price_levels_scale_to_thousands_of_vendors(spark, tmp_path):
    rng = np.random.default_rng(1)
    levels = rng.integers(50, 200, size=5000)
    offers = [
        (f"shop {vendor_id:04}", f"item {product_id}", int(level * product_id))
        for vendor_id, level in enumerate(levels)
        for product_id in {1, *rng.integers(2, 40, size=3)}
    ]
    data_dir = write_tables(
        tmp_path,
        product_price=[
            make_price_row(row_id, *offer) for row_id, offer in enumerate(offers)
        ],
    )
    actual = collect_sorted_rows(prices.vendor_price_levels(spark, data_dir))
    assert {row[2] for row in actual} == {"shop 0000"}
    assert [row[3] for row in actual] == pytest.approx(
        list(levels / np.exp(np.log(levels).mean())), rel=1e-9
    )


def test_price_levels_converge_on_vendor_chain(spark, tmp_path):
    offers = [
        (f"shop {edge + offset:02}", f"item {edge}", 10 + offset)
        for edge in range(29)
        for offset in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        product_price=[
            make_price_row(row_id, *offer) for row_id, offer in enumerate(offers)
        ],
    )
    levels = [
        row[3]
        for row in collect_sorted_rows(prices.vendor_price_levels(spark, data_dir))
    ]
    assert levels == pytest.approx([1.1 ** (i - 14.5) for i in range(30)], rel=1e-9)

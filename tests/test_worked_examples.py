"""Check reports on small inputs against hand-calculated results. 3, 10 and 24 March 2025 are Mondays."""

from datetime import date
from decimal import Decimal

import pytest

from tests.samples import (
    utc_timestamp,
    make_price_row,
    collect_sorted_rows,
    write_tables,
)
from tillslip.queries import drift, prices, quality


def march_date(day: int) -> date:
    return date(2025, 3, day)


def make_march_observation(
    vendor, name, price, discounted_price=None, day=1, loaded=None, extras="{}"
) -> tuple:
    return (
        vendor,
        name,
        price,
        discounted_price,
        str(march_date(day)),
        str(march_date(loaded or day)),
        extras,
    )


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, *rows, **tables):
        price_rows = [
            make_price_row(row_id, *row) for row_id, row in enumerate(rows, start=1)
        ]
        return collect_sorted_rows(
            query(spark, write_tables(tmp_path, product_price=price_rows, **tables))
        )

    return run_report


def test_price_dashboard(report):
    rows = [
        make_march_observation("b", "Rice", 10),
        make_march_observation("a", "Rice", 12, 10),
        make_march_observation("c", "Rice", 11),
        make_march_observation("d", "Rice", 15),
    ]
    assert report(
        prices.price_dashboard, *rows, make_march_observation("a", "Oats", 5)
    ) == [
        ("Oats", 1, "a", 1, 5, None, 5, 0, Decimal("0.667"), 7.5),
        ("Rice", 4, "a", 2, 10, 11, 15, 5, Decimal("0.667"), 7.5),
    ]


def test_promotion_episodes(report):
    observations = [(10, None, 1), (10, 8, 2), (14, 9, 5), (10, 10, 6), (20, 11, 7)]
    assert report(
        prices.promotion_episodes,
        *(make_march_observation("a", "Rice", *obs) for obs in observations),
    ) == [
        ("a", "Rice", march_date(2), march_date(5), 2, 8, 5, 10, True, False),
        ("a", "Rice", march_date(7), march_date(7), 1, 11, 9, 10, False, True),
    ]


def test_price_changes(report):
    observations = [(0, None, 1), (99, None, 2), (10, None, 2), (12, 10, 3), (12, 8, 9)]
    assert report(
        prices.price_changes,
        *(make_march_observation("a", "Rice", *obs) for obs in observations),
    ) == [
        ("a", "Rice", march_date(2), march_date(1), 0, 10, 10, None, "shelf"),
        ("a", "Rice", march_date(9), march_date(3), 10, 8, -2, 0.8, "discount"),
    ]


def test_vendor_price_index(report):
    rows = [
        ("Rice", 10, 9),
        ("Oats", 1, 3),
        ("Rice", 20, 10),
        ("Oats", 8, 16),
        ("Tea", 900, 10),
        ("Tea", 450, 25),
    ]
    assert report(
        prices.vendor_price_index,
        *(
            make_march_observation("a", name, price, day=day)
            for name, price, day in rows
        ),
    ) == [
        ("a", march_date(3), 0, 1, 100),
        ("a", march_date(10), 2, pytest.approx(4), pytest.approx(400)),
        ("a", march_date(24), 1, pytest.approx(0.5), pytest.approx(200)),
    ]


def test_vendor_position_history(report):
    rows = [
        make_march_observation("a", "Rice", 10),
        make_march_observation("b", "Rice", 12),
        make_march_observation("b", "Rice", 7, day=2, loaded=3),
    ]
    assert report(prices.vendor_position_history, *rows)[:4] == [
        (utc_timestamp("2025-03-03"), "a", 1, 1, 0, 1),
        (utc_timestamp("2025-03-03"), "b", 1, 0, 2, 2),
        (utc_timestamp("2025-03-10"), "a", 1, 0, 3, 2),
        (utc_timestamp("2025-03-10"), "b", 1, 1, 0, 1),
    ]


def test_drift_monitor(report):
    events = [
        ("new_field", None, "int", 1),
        *[("type_change", "int", "str", 3)] * 2,
        ("type_change", "str", "int", 10),
    ]
    drift_log = [
        (event_id, "a", "price", *event[:3], utc_timestamp(str(march_date(event[3]))))
        for event_id, event in enumerate(events)
    ]
    assert report(drift.drift_monitor, schema_drift_log=drift_log) == [
        (
            "a",
            "price",
            3,
            1,
            2,
            utc_timestamp("2025-03-01"),
            utc_timestamp("2025-03-10"),
            "int",
            1,
            1,
        )
    ]


def test_missing_days(report):
    rows = [
        make_march_observation("a", None, None),
        make_march_observation("a", "Rice", 1, day=29),
        make_march_observation("stranger", "Rice", 1),
    ]
    bronze_rows = [
        ("a", march_date(day), "a.json", line_no, "")
        for day in (1, 2, 3)
        for line_no in (1, 2)
    ]
    connectors = [("a", "formal"), ("idle", "formal")]
    assert report(
        quality.missing_days,
        *rows,
        vendor_connectors=connectors,
        bronze_lines=bronze_rows,
    ) == [
        ("a", date(2025, 1, 1), date(2025, 2, 28), 59, 0),
        ("a", march_date(2), march_date(28), 27, 2),
        ("a", march_date(30), march_date(31), 2, 0),
        ("idle", date(2025, 1, 1), march_date(31), 90, 0),
    ]


def test_loyalty_discount_range_check_uses_exact_literals(report):
    in_range = [
        "100",
        "1.000e2",
        "99.99999999999999999999",
        "0",
        "-0.0",
        "-0e9",
        "1e-400",
    ]
    out_of_range = [
        "100.000000000000001",
        "0.10000000000000000000001e3",
        "-1e-400",
        "1e999",
        "-5",
    ]
    rows = [
        make_march_observation(
            "a",
            "Rice",
            10,
            extras=f'{{"shop_area": "{i:02}", "loyalty_discount_pct": {literal}}}',
        )
        for i, literal in enumerate(in_range + out_of_range)
    ]
    violations = report(quality.dq_fraction, *rows)
    assert [row[0] for row in violations] == [8, 9, 10, 11, 12]
    assert [row[3] for row in violations] == pytest.approx(
        [1, 1, 0, float("inf"), -0.05]
    )
    assert [row[6] for row in report(prices.area_loyalty_prices, *rows)] == [0] * 3 + [
        10
    ] * 9

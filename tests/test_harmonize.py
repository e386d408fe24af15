"""All payloads in these tests are synthetic, including the corrupt ones."""

import json

import pytest

from tests.samples import (
    DAY,
    utc_timestamp,
    create_df,
    lines,
    to_decimal,
    collect_sorted_rows,
    wrap_payload,
)
from tillslip import schemas
from tillslip.operators.harmonize import (
    extend_field_map,
    price_readings,
    transform_lines,
)
from tillslip.operators.records import bronze_records

PRICE_PARSING_CASES = {
    '"R18.99"': ("18.99", "ok"),
    "22.5": ("22.50", "ok"),
    '"R1,234.505"': ("1234.51", "ok"),
    "-2.675": ("-2.68", "ok"),
    "1.00499999999999999999": ("1.00", "ok"),
    "0.00499999999999999999999999999999999999999999": ("0.00", "ok"),
    r'"\u00a0R .5\u2003"': ("0.50", "ok"),
    '"+5.e1"': ("50.00", "ok"),
    '"000000000000000000000000000000000000000000012"': ("12.00", "ok"),
    "1e-999999999999": ("0.00", "ok"),
    "0e99": ("0.00", "ok"),
    "true": ("1.00", "ok"),
    "false": ("0.00", "ok"),
    "99999999.994": ("99999999.99", "ok"),
    "99999999.995": (None, "too_wide"),
    "-1e999999999999": (None, "too_wide"),
    "null": (None, "null"),
    **dict.fromkeys(
        [
            '"Rabc"',
            '"r9"',
            '"9d"',
            '"NaN"',
            '"1_000"',
            '"1 000"',
            '"."',
            '""',
            "[1, 2]",
        ],
        (None, "unreadable"),
    ),
}


@pytest.fixture
def field_map(spark):
    rows = [
        ("corner", "item", "product_name"),
        ("corner", "price_text", "price_rand"),
        ("corner", "price", "price_rand"),
        ("corner", "loyalty", "loyalty_discount_pct"),
        ("chain", "title", "product_name"),
        ("chain", "now", "price_rand"),
        ("chain", "price", "original_price_rand"),
    ]
    return create_df(spark, rows, schemas.FIELD_MAP)


@pytest.fixture
def transformed(spark, field_map):
    def transform(*payloads, vendor="corner"):
        return (
            transform_lines(lines(spark, payloads, vendor), field_map)
            .orderBy("line_no")
            .toArrow()
            .to_pylist()
        )

    return transform


def test_raw_prices_parse_to_exact_decimal_or_report_failure_reason(spark, field_map):
    records_df = bronze_records(
        lines(spark, (f'{{"price": {raw}}}' for raw in PRICE_PARSING_CASES))
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            price_readings(records_df, field_map), "line_no", "price", "outcome"
        )
    ]
    assert dict(zip(PRICE_PARSING_CASES, actual)) == {
        raw: (to_decimal(price), outcome)
        for raw, (price, outcome) in PRICE_PARSING_CASES.items()
    }


def test_field_mapping_is_vendor_specific(transformed):
    (corner,) = transformed('{"item": "Rice", "price": 20}')
    (chain,) = transformed('{"title": "Rice", "now": 20, "price": 25}', vendor="chain")
    assert (
        corner["product_name"],
        corner["price_rand"],
        corner["original_price_rand"],
    ) == ("Rice", 20, None)
    assert (
        chain["product_name"],
        chain["price_rand"],
        chain["original_price_rand"],
    ) == ("Rice", 20, 25)


def test_last_conflicting_field_takes_precedence_even_if_null(transformed):
    rows = transformed(
        '{"price_text": "R1", "price": 2}',
        '{"price": 2, "price_text": "R1"}',
        '{"price_text": "R1", "price": null}',
        '{"price": 2, "price_text": "R1", "price": 3}',
    )
    assert [row["price_rand"] for row in rows] == [2, 1, None, 1]


def test_unmapped_fields_preserve_values_and_types(transformed):
    payload = '{"a": 20.0, "b": 20, "c": "20", "d": null, "e": {"f": [1.0, "x"]}}'
    for vendor in ("corner", "unmapped"):
        (row,) = transformed(payload, vendor=vendor)
        assert json.dumps(json.loads(row["extras"])) == payload


def test_canonical_field_without_column_is_added_to_extras_unless_key_exists(
    transformed,
):
    rows = transformed(
        '{"loyalty": 5}',
        '{"loyalty": "none"}',
        '{"loyalty": 5, "loyalty_discount_pct": "kept"}',
        "{}",
    )
    assert [row["extras"] for row in rows] == [
        '{"loyalty_discount_pct": 5.0}',
        '{"loyalty_discount_pct": null}',
        '{"loyalty_discount_pct": "kept"}',
        "{}",
    ]


def test_event_time_is_logical_date(transformed):
    assert {row["observed_at"] for row in transformed("{}", '{"price": 1}')} == {
        utc_timestamp(DAY.isoformat())
    }


def test_rejected_rows_include_raw_text_and_reason(transformed):
    long_name_payload = json.dumps({"item": "🍞" * 201})
    rows = transformed(json.dumps({"item": "🍞" * 200}), long_name_payload, "[]", "{")
    assert [row["reason"] for row in rows] == [
        None,
        "name_too_long",
        "no_payload",
        "bad_json",
    ]
    assert [row["text"] for row in rows] == [
        None,
        wrap_payload(long_name_payload),
        wrap_payload("[]"),
        wrap_payload("{"),
    ]


def test_extend_field_map_preserves_existing_vendor_mappings(field_map):
    extended_df = extend_field_map(
        field_map, {"price": "discounted_price_rand", "label": "product_name"}
    )
    assert collect_sorted_rows(extended_df.exceptAll(field_map)) == [
        ("chain", "label", "product_name"),
        ("corner", "label", "product_name"),
    ]

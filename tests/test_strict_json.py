"""The strict JSON parser matches Python's ``json`` module on validity, keys, types and values."""

import json
import random
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from tests.samples import (
    DAY,
    create_df,
    collect_sorted_rows,
    wrap_payload,
    write_tables,
)
from tillslip.functions import outsized_json, strict_json
from tillslip.operators.records import parse_lines
from tillslip.queries.drift import nested_field_paths
from tillslip.queries.ingestion import harmonize_records
from tillslip.queries.streams import stream_bronze_to_silver

INVALID = object()
SCALARS = (
    *(
        "0",
        "-0",
        "20",
        "20.0",
        "1e3",
        "-1.5E-7",
        "1e999",
        "123456789012345678901234567890",
        "1.00499999999999999999",
    ),
    *(
        "true",
        "false",
        "null",
        '""',
        '" "',
        '"20"',
        '"true"',
        '":"',
        '"1:"',
        '"{}"',
        '"[1"',
        '"!"',
        '"é🍞"',
    ),
    *(r'"a\"b"', r'"\\"', r'"\\\":"', r'"\u00e9\n\/"', r'"\u0000"', '"$1  "'),
)
KEYS = (
    '"a"',
    '"a"',
    '"A"',
    r'"\u0061"',
    '""',
    '"_end"',
    '"pair"',
    '"malformed"',
    '"1"',
    r'"q\":"',
)


class Float(NamedTuple):
    as_written: str


def random_json(rng: random.Random, depth: int = 0) -> str:
    pad = rng.choice(["", "", " ", "\n\t"])
    kind = rng.random()
    if depth and (depth > 2 or kind < 0.7):
        return rng.choice(SCALARS)
    values = [random_json(rng, depth + 1) for _ in range(rng.randrange(5))]
    if kind > 0.9:
        return f"[{pad}{f'{pad},'.join(values)}]"
    return (
        "{"
        + f",{pad}".join(f"{rng.choice(KEYS)}{pad}:{pad}{value}" for value in values)
        + pad
        + "}"
    )


def corrupt_text(rng: random.Random, text: str) -> str:
    """Simulate corruption with a random deletion, insertion, or both."""
    position = rng.randrange(len(text) + 1)
    inserted = rng.choice(
        ["", "", *"\"\\{}[],:0.e-' \t", "NaN", "/**/", ',{"_end":"!"}]}', "\x01"]
    )
    return text[:position] + inserted + text[position + rng.choice([0, 1, 1, 1000]) :]


def parse_with_python(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Float, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def read(spark, texts):
    parsed_df = strict_json.with_object(
        create_df(spark, [(text,) for text in texts], "text string"),
        "fields",
        F.col("text"),
    )
    return parsed_df.select(
        "text",
        strict_json.is_valid(F.col("text")).alias("valid"),
        F.map_keys("fields").alias("keys"),
        F.transform(F.map_values("fields"), strict_json.type_name).alias("types"),
        F.transform(F.map_values("fields"), strict_json.render).alias("rendered"),
    ).collect()


def assert_agrees_with_python(row) -> None:
    expected = parse_with_python(row.text)
    assert row.valid == (expected is not INVALID), row.text
    if not isinstance(expected, dict):
        assert row.keys is None, row.text
        return
    assert row.keys == list(expected), row.text
    assert row.types == [
        type(value).__name__.replace("Float", "float") for value in expected.values()
    ], row.text
    assert repr([parse_with_python(text) for text in row.rendered]) == repr(
        list(expected.values())
    ), row.text


@pytest.mark.parametrize("reader", ["usual", "for outsized texts"])
def test_random_and_corrupted_documents_match_python_parser(spark, monkeypatch, reader):
    if reader != "usual":
        monkeypatch.setitem(strict_json._STRICT_OPTIONS, "maxNestingDepth", "1")
        monkeypatch.setattr(outsized_json, "_SHORTEST", 0)
    rng = random.Random(1)
    valid_docs = [random_json(rng) for _ in range(4000)]
    rows = read(
        spark,
        [*SCALARS, *valid_docs, *(corrupt_text(rng, text) for text in valid_docs * 4)],
    )
    assert 0.2 < sum(row.valid for row in rows) / len(rows) < 0.8
    for row in rows:
        assert_agrees_with_python(row)


def test_envelopes_with_random_payloads_match_python_parser(spark):
    rng = random.Random(2)

    def random_envelope() -> str:
        keys = rng.choices(
            ['"raw_payload"', '"raw_payload"', '"vendor"', '"_end"', '"a"'],
            k=rng.randrange(4),
        )
        return (
            "{"
            + ",".join(
                f"{key}:{random_json(rng, rng.choice([0, 0, 1]))}" for key in keys
            )
            + "}"
        )

    valid_docs = [random_envelope() for _ in range(4000)]
    lines_df = create_df(
        spark,
        zip([*valid_docs, *(corrupt_text(rng, text) for text in valid_docs * 3)]),
        "line string",
    )
    rendered = F.transform(F.map_values("fields"), strict_json.render)
    parsed_df = parse_lines(lines_df).select(
        "line", "problem", F.map_keys("fields"), rendered
    )
    for line, problem, keys, values in parsed_df.collect():
        expected = parse_with_python(line)
        payload = expected.get("raw_payload") if isinstance(expected, dict) else None
        if isinstance(payload, dict):
            assert (problem, keys) == (None, list(payload)), line
            assert repr([parse_with_python(text) for text in values]) == repr(
                list(payload.values())
            ), line
        else:
            assert (problem, keys) == (
                "bad_json" if expected is INVALID else "no_payload",
                None,
            ), line


def test_parses_large_and_deeply_nested_documents_without_truncation(spark):
    texts = [
        json.dumps({"description": 'a "long" text\n' * 100_000, "after": "🍞"}),
        json.dumps({f"key {i}": i for i in range(20_000)}),
        '{"deep": ' + "[" * 300 + "1.0" + "]" * 300 + "}",
        '{"digits": 0.' + "3" * 5000 + "}",
    ]
    for row in read(spark, texts):
        assert row.valid
        assert_agrees_with_python(row)


def test_records_exceeding_parser_limits_are_not_marked_corrupt(spark, tmp_path):
    long_key, depth = "k" * 60_000, 1100
    extras = [
        '{"deep": ' + '[{"a":' * (depth // 2) + "1.0" + "}]" * (depth // 2) + "}",
        '{"%s": [{"%s":"\\"x"},null]}' % (long_key, long_key),
        '{"digits": ' + "7" * 1500 + "}",
    ]
    payloads = [text[:-1] + ', "item": "Oats", "item": "Rice"}' for text in extras]
    # Add two malformed payloads: one with a missing bracket and one with a mismatched bracket.
    payloads += [payloads[0].replace("]", "", 1), payloads[0].replace("}", "]", 1)]
    input_dir = write_tables(
        tmp_path,
        bronze_lines=[
            ("corner", DAY, "a.json", line_no, wrap_payload(payload))
            for line_no, payload in enumerate(payloads, start=1)
        ],
        field_map=[("corner", "item", "product_name")],
    )
    expected_keys = [(1, ["deep"]), (2, [long_key]), (3, ["digits"])]
    harmonized = collect_sorted_rows(
        harmonize_records(spark, input_dir),
        "line_no",
        "extra_keys",
        "product_name",
        "extras",
    )
    assert harmonized == [
        (*row, "Rice", text) for row, text in zip(expected_keys, extras)
    ]
    assert (
        collect_sorted_rows(
            stream_bronze_to_silver(spark, input_dir), "line_no", "extra_keys"
        )
        == expected_keys
    )
    types_by_path = dict(
        collect_sorted_rows(nested_field_paths(spark, input_dir), "path", "value_type")
    )
    assert len(types_by_path) == depth + 1 + 3 + 1 + 1
    leaf_paths = "/deep" + "/*/a" * (depth // 2), f"/{long_key}/*/{long_key}", "/digits"
    assert [types_by_path[path] for path in leaf_paths] == ["float", "str", "int"]

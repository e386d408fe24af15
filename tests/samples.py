"""Sample tables for tests. All vendors, products, URLs and corrupt records are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillslip import schemas

DAY = date(2025, 4, 1)
INPUT_TABLES = (
    "vendor_connectors",
    "field_map",
    "schema_registry",
    "vendor_feed",
    "bronze_lines",
    "product_price",
    "schema_drift_log",
    "crawl_requests",
    "robots_files",
)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_decimal(amount: str | float | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(tables.get(name, ()), getattr(schemas, name.upper())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_price_row(
    row_id: int,
    vendor: str = "corner",
    name: str | None = "Bread 700g",
    price: str | float | None = 10,
    discounted: str | float | None = None,
    observed: str = "2025-03-01",
    ingested: str | None = None,
    extras: str | None = "{}",
) -> tuple:
    """Build a ``product_price`` row."""
    return (
        row_id,
        vendor,
        name,
        to_decimal(price),
        to_decimal(discounted),
        None,
        extras,
        [],
        utc_timestamp(observed),
        utc_timestamp(ingested or observed),
    )


def silver(spark: SparkSession, *observations: tuple) -> DataFrame:
    return create_df(spark, observations, schemas.PRODUCT_PRICE)


def wrap_payload(payload: str) -> str:
    return f'{{"vendor": "whoever", "scraped_at": "2025-04-02T01:00:00+02:00", "raw_payload": {payload}}}'


def lines(
    spark: SparkSession,
    payloads: Iterable[str],
    vendor: str = "corner",
    day: date = DAY,
) -> DataFrame:
    """Create a ``bronze_lines`` DataFrame for a single file, with one line per payload."""
    rows = (
        (vendor, day, "a.json", line_no, wrap_payload(payload))
        for line_no, payload in enumerate(payloads, start=1)
    )
    return create_df(spark, rows, schemas.BRONZE_LINES)


VENDORS = (
    "corner",
    "corner",
    "corner",
    "Corner",
    "a/b=c %41*{x}",
    "007",
    "",
    "mǎrkt 🛒 ",
    "v" * 51,
)
NAMES = (
    "Bread 700g",
    "Bread 700g",
    "bread\N{NO-BREAK SPACE}700G",
    "Fizz 6x250 ML",
    "Fizz 0l",
    "Acme Best Rice 2kg",
    "Acme Rice 2kg",
    "Rice Acme 2kg Promo",
    "1.5l Oil 2 pk",
    "Cr\N{LATIN SMALL LETTER E WITH GRAVE}me 1kg",
    "Cre\N{COMBINING GRAVE ACCENT}me 1kg",
    "\N{HALFWIDTH WHITE CIRCLE}",
    "🍞" * 200,
    "",
    " \N{EM SPACE}",
    None,
)
RAW_PRICES = (
    *(
        "18.99",
        "20",
        "20.0",
        "1e3",
        "2.675",
        "-0.005",
        "99999999.995",
        "true",
        "false",
        "null",
        "[1, 2.5]",
        "{}",
    ),
    *(
        '"R1,234.505"',
        '" R 5. "',
        r'"\u00a0.5\t"',
        '"r9"',
        '"9d"',
        '"NaN"',
        '""',
        '"+1E2"',
        '"20"',
        '"١٢"',
    ),
)
RAW_EXTRAS = (
    *(
        '"aisle": "A1"',
        '"aisle": 7',
        '"aisle": null',
        '"": "nameless"',
        r'"a\"b.c": "x\\y\n"',
        '"größe": true',
    ),
    *(
        '"loyalty_discount_pct": "as sent"',
        '"loyalty": 5',
        '"loyalty": "R7,5"',
        '"loyalty": []',
        '"_end": "!"',
    ),
    *(
        '"shelf_price": 3.5',
        '"long_name": "Renamed"',
        '"note": "true"',
        '"note": "{\\"a\\": 1}"',
        '"note": ":1:"',
    ),
    '"stock": {"a/b": [[], [1, "1", {"~": null}]], "n": 1, "n": {"deep": 2.0}}',
)
INVALID_RECORDS = (
    "",
    " \t\N{IDEOGRAPHIC SPACE}",
    "null",
    "7",
    "[{}]",
    '"{}"',
    '{"a": NaN}',
    '{"a": 1,}',
    '{"a": 1} x',
    '{"a": "cut',
    "{'a': 1}",
)
SILVER_EXTRAS = (
    *(
        "{}",
        None,
        "not json",
        "[1]",
        '{"barcode": "1", "category": "dry"}',
        '{"barcode": "", "category": ""}',
    ),
    *(
        '{"barcode": 2}',
        r'{"b\u0061rcode": "3"}',
        '{"shop_area": "East", "loyalty_discount_pct": 100}',
    ),
    *(
        '{"shop_area": 4, "loyalty_discount_pct": -1}',
        '{"shop_area": "West", "loyalty_discount_pct": "500"}',
    ),
    '{"shop_area": "West", "shop_area": "East", "loyalty_discount_pct": 5, "loyalty_discount_pct": 100.5}',
)
ROBOTS_LINES = (
    *(
        "User-agent: *",
        "user-agent:*",
        "USER-AGENT : Shelf # us",
        "User-agent: other",
        "",
        "",
        " ",
        "# note",
        "junk",
    ),
    *(
        "Disallow: /a",
        "Allow: /a/b",
        "disallow:",
        "Allow:",
        "Disallow: /%7Ex",
        "Disallow: /*$",
        "Disallow: /50%off",
    ),
    *(
        "Disallow: /",
        "Crawl-delay: 9",
        "Sitemap: https://a.example/map",
        "Disallow: /a+b",
        "Allow: ?q",
    ),
)
URL_PATHS = (
    "",
    "/",
    "/a",
    "/a/b?c#d",
    "/A",
    "/~x",
    "/%7ex",
    "/50%off",
    "/a%2Bb",
    "/a%20b",
    "?q=1",
    "/*$",
)
HOSTS = (
    "a.example",
    "a.example",
    "A.example",
    "a.example:8080",
    *(f"h{index}.example" for index in range(12)),
)
TYPE_NAMES = ("str", "int", "float", "NoneType")


def _random_payload(rng: random.Random, use_renamed_field: bool) -> str:
    name = json.dumps(
        rng.choice([*NAMES, "x" * 201, 5]), ensure_ascii=rng.random() < 0.5
    )
    fields = [f'"name": {name}', *rng.choices(RAW_EXTRAS, k=rng.randrange(3))]
    fields += [
        f'"{key}": {rng.choice(RAW_PRICES)}'
        for key in rng.choices(["price", "cost", "promo", "was"], k=3)
    ]
    rng.shuffle(fields)
    fields.append('"new_code": 1' if use_renamed_field else '"old_code": 1')
    return (
        "{}"
        if rng.random() < 0.03
        else "{" + rng.choice([", ", ",", " ,\r\n\t"]).join(fields) + "}"
    )


def _random_bronze_line(rng: random.Random, use_renamed_field: bool) -> str:
    payload = _random_payload(rng, use_renamed_field)
    edge_cases = (
        *INVALID_RECORDS,
        wrap_payload('"{}"'),
        wrap_payload(payload)[:-1],
        f'{{"raw_payload": {payload}, "scraped_at": "2025-04-02T01:00:00"}}',
        f' {{"scraped_at": 5, "raw_payload" : {payload}}} ',
    )
    return rng.choice(edge_cases) if rng.random() < 0.2 else wrap_payload(payload)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate input tables of edge cases: ties, boundary values, Unicode, duplicates and corrupt records."""
    rng = random.Random(seed)
    pick, vendors = rng.choice, sorted(set(VENDORS))
    run_dates = [date(2025, 4, 22) + timedelta(days=offset) for offset in range(3)]
    bronze_days = [
        date(2025, 3, 26),
        date(2025, 3, 27),
        date(2025, 4, 11),
        date(2025, 4, 18),
        date(2025, 4, 19),
    ]
    timestamps = [
        utc_timestamp(text) + timedelta(microseconds=offset)
        for text in (
            "1969-12-31",
            "2025-01-06",
            "2025-03-01",
            "2025-03-02",
            "2025-03-04",
            "2025-03-16",
            "2025-03-27",
        )
        for offset in (-1, 0, 0)
    ]
    amounts = [None, 0, -1, "0.01", 8, 8, 10, 10, 10, "10.01", 50, "99999999.99"]
    field_map = {
        "name": "product_name",
        "price": "price_rand",
        "cost": "price_rand",
        "promo": "discounted_price_rand",
        "was": "original_price_rand",
        "loyalty": "loyalty_discount_pct",
    }
    payloads = [
        *(_random_payload(rng, False) for _ in range(40)),
        *INVALID_RECORDS,
        None,
    ]
    prices = [
        (
            pick(VENDORS),
            pick(NAMES),
            to_decimal(pick(amounts)),
            to_decimal(pick([None, None, pick(amounts)])),
            None,
        )
        + (pick(SILVER_EXTRAS), pick([None, [], ["a"]]), pick(timestamps))
        for _ in range(500)
    ]
    urls = [None, "", "a.example/a", "https:///a", "ftp://a.example/"]
    urls += [
        f"{pick(['http', 'HTTPS'])}://{host}{path}"
        for host in HOSTS
        for path in URL_PATHS
    ]
    return {
        "vendor_connectors": [
            ("corner", "informal"),
            ("007", "formal"),
            ("silent", "formal"),
        ],
        "field_map": [
            (vendor, *mapping)
            for vendor in vendors
            if vendor != "Corner"
            for mapping in field_map.items()
        ]
        + [("007", "shelf_price", "original_price_rand")],
        "schema_registry": [
            (vendor, field, pick(TYPE_NAMES))
            for vendor in ("corner", "007", "retired")
            for field in ("name", "price", "old_code", "never sent")
        ],
        "vendor_feed": [
            (
                record_id,
                pick(VENDORS),
                pick(run_dates),
                pick(timestamps[3:]),
                pick(payloads),
            )
            for record_id in rng.sample(range(-50, 10**6), 300)
        ],
        "bronze_lines": [
            (
                pick(VENDORS),
                day,
                pick(["b.json", "a.json", "B.json"]),
                line_no,
                _random_bronze_line(rng, day.month == 4),
            )
            for day in bronze_days
            for line_no in rng.sample(range(1, 400_000), 120)
        ]
        + [("only blanks", DAY, "a.json", 1, " ")],
        "product_price": [
            (row_id, *pick(prices), pick(timestamps))
            for row_id in [-5, 0, *rng.sample(range(1, 2**55), 700)]
        ],
        "schema_drift_log": [
            (
                row_id,
                pick(VENDORS),
                pick(["price", "Price", "f" * 101]),
                pick([*schemas.DRIFT_KINDS, "removed"]),
            )
            + (
                pick([*TYPE_NAMES[:2], None]),
                pick([*TYPE_NAMES[:2], "", None]),
                pick(timestamps),
            )
            for row_id in range(300)
        ],
        "crawl_requests": [
            (
                request_id,
                pick(run_dates),
                pick(urls),
                utc_timestamp("2025-04-23") + timedelta(seconds=rng.randrange(80) / 2),
            )
            for request_id in range(700)
        ],
        "robots_files": [
            (host, run_date, pick([200] * 12 + [None, 204, 301, 401, 403, 404, 500]))
            + (
                (
                    pick(["\n", "\r\n", "\r"]).join(rng.choices(ROBOTS_LINES, k=25))
                    if rng.random() < 0.95
                    else None
                ),
            )
            for host in sorted(set(HOSTS))
            for run_date in run_dates
            if rng.random() < 0.9
        ],
    }

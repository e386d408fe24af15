import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.samples import (
    DAY,
    utc_timestamp,
    create_df,
    lines,
    collect_sorted_rows,
    wrap_payload,
    write_tables,
)
from tillslip import schemas
from tillslip.queries.ingestion import bronze_envelope, read_bronze
from tillslip.sources.inputs import Inputs

NEXT_DAY = DAY + timedelta(days=1)
# Synthetic records, including one truncated payload and one name that exceeds the length limit.
FEED = [
    (
        7,
        "corner",
        DAY,
        utc_timestamp("2025-04-09T01:02:03.000004"),
        '{"item": "Rice",\n "price": 20.0}',
    ),
    (3, "corner", DAY, utc_timestamp("2025-04-02"), '{"item": "Bread", "price": "R9"}'),
    (4, "corner", DAY, utc_timestamp("2025-04-02"), '{"item": "cut'),
    (
        5,
        "corner",
        DAY,
        utc_timestamp("2025-04-02"),
        json.dumps({"item": "x" * 201, "aisle": 1}),
    ),
    (
        9,
        "corner",
        NEXT_DAY,
        utc_timestamp("2025-04-03"),
        '{"item": "Rice", "price": "R21"}',
    ),
]


@pytest.fixture
def feed(spark):
    return create_df(spark, FEED, schemas.VENDOR_FEED)


@pytest.fixture
def field_map(spark):
    return create_df(
        spark,
        [("corner", "item", "product_name"), ("corner", "price", "price_rand")],
        schemas.FIELD_MAP,
    )


def read_bronze_files(lake):
    return {
        path: path.read_text()
        for path in sorted(Path(lake.bronze_path).glob("vendor=*/dt=*/*.txt"))
        if path.name[0] != "."
    }


def test_envelopes_preserve_raw_payloads(spark, awkward_dir):
    feed_by_id = {
        row[0]: row
        for row in collect_sorted_rows(Inputs(spark, awkward_dir).vendor_feed)
    }
    envelopes = collect_sorted_rows(bronze_envelope(spark, awkward_dir))
    assert len(feed_by_id) / 2 < len(envelopes) < len(feed_by_id)
    for record_id, vendor, day, line in envelopes:
        envelope = json.loads(line)
        assert (
            envelope["record_id"],
            envelope["vendor"],
            day,
            utc_timestamp(envelope["scraped_at"]),
        ) == feed_by_id[record_id][:4]
        assert vendor == envelope["vendor"]
        assert repr(envelope["raw_payload"]) == repr(
            json.loads(feed_by_id[record_id][4])
        )


@pytest.mark.parametrize("partitions", [1, 2, 4])
def test_bom_prefixed_line_is_bad_json_regardless_of_file_boundaries(
    spark, tmp_path, partitions
):
    session = spark.newSession()
    bom_line = "\N{BYTE ORDER MARK}" + wrap_payload("{}")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    data_dir = write_tables(
        tmp_path,
        bronze_lines=[
            ("corner", DAY, "a.json", line_no, bom_line) for line_no in range(1, 13)
        ],
    )
    assert collect_sorted_rows(read_bronze(session, data_dir), "seq", "status") == [
        (line_no, "bad_json") for line_no in range(1, 13)
    ]

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.samples import (
    DAY,
    utc_timestamp,
    make_price_row,
    collect_sorted_rows,
    write_tables,
)
from tillslip.cli import main
from tillslip.sources.warehouse import Warehouse

FEED = [
    (
        record_id,
        "corner",
        DAY,
        utc_timestamp("2025-04-02"),
        f'{{"item": "Rice", "price": {record_id}}}',
    )
    for record_id in (8, 9)
]


@pytest.fixture
def inputs(spark, tmp_path):
    return write_tables(
        tmp_path / "inputs",
        vendor_connectors=[("corner", "informal")],
        field_map=[
            ("corner", "item", "product_name"),
            ("corner", "price", "price_rand"),
        ],
        vendor_feed=FEED,
        product_price=[make_price_row(1, "stranger", "Rice", 5)],
    )


@pytest.fixture
def run(lake):
    return lambda *args: main(["--lake", lake.root, *args])


def test_end_to_end_from_history_and_daily_feed_to_validated_marts(
    lake, inputs, run, capsys
):
    assert run("adopt", "product_price", f"{inputs}/product_price.parquet") == 0
    assert run("fresh") == 1
    assert run("daily", "--inputs", inputs, "--day", str(DAY)) == 0
    with pytest.raises(SystemExit, match="second time"):
        run("stream", "--inputs", inputs)
    assert run("fresh") == 0
    assert run("build", "--inputs", inputs) == 1
    assert run("build", "--inputs", inputs, "--screen") == 0
    assert run("check", "--inputs", inputs) == 1
    assert (
        "stg_product_price: accepted_values(vendor) has 1 failures"
        in capsys.readouterr().out
    )
    assert (
        run(
            "sql",
            "select concat(vendor, ' asks ', effective_price_rand) from price_comparison",
        )
        == 0
    )
    assert "corner asks 9.00" in capsys.readouterr().out
    assert run("compact", "--start", str(DAY), "--end", str(DAY)) == 0
    assert lake.bronze_archive.read().count() == 2


def test_stream_ingests_each_landed_file_exactly_once(lake, inputs, run):
    for _ in range(2):
        assert run("stream", "--inputs", inputs) == 0
    assert collect_sorted_rows(lake.silver.read(), "record_id", "vendor", "dt") == [
        (8, "corner", DAY),
        (9, "corner", DAY),
    ]
    assert collect_sorted_rows(
        lake.silver.read(), "record_id", "schema_drift_fields"
    ) == [(8, ["item", "price"]), (9, [])]
    assert collect_sorted_rows(lake.drift_log.read(), "record_id", "field") == [
        (8, "item"),
        (8, "price"),
    ]
    with pytest.raises(SystemExit, match="second time"):
        run("daily", "--inputs", inputs, "--day", str(DAY))


def test_field_map_correction_propagates_to_price_history(lake, inputs, run, tmp_path):
    unmapped_inputs = write_tables(tmp_path / "earlier", vendor_feed=FEED)
    run("daily", "--inputs", unmapped_inputs, "--day", str(DAY))
    run("history")
    run(
        "remap",
        "--inputs",
        inputs,
        "--old-inputs",
        unmapped_inputs,
        "--start",
        str(DAY),
        "--end",
        str(DAY),
    )
    run("history")
    run("tidy")
    assert collect_sorted_rows(
        lake.price_history.read(), "product_name", "valid_from", "effective_price_rand"
    ) == [("Rice", DAY, 9)]


def test_full_refresh_makes_previous_mart_files_obsolete(lake, inputs, run, capsys):
    run("adopt", "product_price", f"{inputs}/product_price.parquet")
    run("run")
    initial_files = {
        Path(path).name for path in lake.vendor_position.read().inputFiles()
    }
    run("run", "--full-refresh")
    run("obsolete")
    obsolete_files = {
        path.name
        for directory in capsys.readouterr().out.split()
        for path in Path(urlsplit(directory).path).rglob("*")
    }
    assert initial_files and initial_files <= obsolete_files
    assert not obsolete_files & {
        Path(path).name for table in lake.tables() for path in table.read().inputFiles()
    }


@pytest.mark.parametrize("command", [("build", "--screen"), ("onboard", "stranger")])
def test_vendor_trend_is_backfilled_on_onboarding_and_removed_on_delisting(
    lake, inputs, run, tmp_path, command
):
    run("adopt", "product_price", f"{inputs}/product_price.parquet")
    run("daily", "--inputs", inputs, "--day", str(DAY))
    run("build", "--inputs", inputs, "--screen")
    inputs_with_new_vendor = write_tables(
        tmp_path / "wider",
        vendor_connectors=[("corner", "informal"), ("stranger", "formal")],
    )
    assert run(*command, "--inputs", inputs_with_new_vendor) == 0
    assert collect_sorted_rows(lake.price_trend.read(), "vendor", "build_no") == [
        ("corner", 1),
        ("stranger", 2),
    ]
    assert run("build", "--inputs", inputs, "--screen") == 0
    assert (
        collect_sorted_rows(lake.price_trend.read(), "vendor")
        == collect_sorted_rows(lake.price_comparison.read(), "vendor")
        == [("corner",)]
    )
    run("run")
    assert collect_sorted_rows(lake.price_trend.read(), "vendor") == [
        ("corner",),
        ("stranger",),
    ]


def test_publishes_marts_to_catalog_and_syncs_silver_to_warehouse(
    spark, inputs, run, capsys
):
    url = Warehouse.configured(spark).url
    run("adopt", "product_price", f"{inputs}/product_price.parquet")
    run("run")
    run("release", "--schema", "dashboards")
    assert collect_sorted_rows(
        spark.table("dashboards.gold_price_trend"), "trend_key"
    ) == [("stranger|2025-03-01",)]
    run("sync", "--url", url)
    run("warehouse", "--url", url)
    assert "1 rows changed\nproduct_price: 0 changes sent" in capsys.readouterr().out


def test_backfill_requires_start_and_end_dates(inputs, run):
    with pytest.raises(SystemExit):
        run("backfill", "--inputs", inputs, "--start", str(DAY))

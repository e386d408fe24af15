"""Streaming results match batch results despite mid-run crashes and out-of-order rows."""

from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql
from tests.samples import create_df, lines, make_price_row, silver, collect_sorted_rows
from tillslip import schemas
from tillslip.queries import marts_sql, streams, streams_sql
from tillslip.sources.files import FileSystem
from tillslip.sources.inputs import Inputs
from tillslip.streaming import batches, ingest, marts, monitors


@pytest.mark.parametrize(
    "query, statement",
    [
        (streams.stream_dedup_records, streams_sql.FIRST_FETCHES),
        (streams.stream_feed_quality, streams_sql.FEED_QUALITY),
        (streams.stream_bronze_to_silver, streams_sql.SILVER_FROM_BRONZE),
        (streams.stream_ingest_with_drift, streams_sql.TAGGED_SILVER),
        (streams.stream_drift_events, streams_sql.DRIFT_IN_ARRIVAL_ORDER),
        (streams.stream_price_trend, marts_sql.PRICE_TREND),
        (streams.stream_price_comparison, marts_sql.PRICE_COMPARISON),
        (streams.stream_load_gaps, streams_sql.LOAD_GAPS),
        (streams.stream_price_drop_alerts, streams_sql.PRICE_DROPS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_recovers_from_crash_after_table_write(
    spark, awkward_dir, monkeypatch, query, statement
):
    original_move = FileSystem.move
    original_catch_up = batches.catch_up
    move_counts = Counter()
    crashes = []

    def move_and_crash_on_second_change(fs, source, target):
        original_move(fs, source, target)
        move_counts[target] += 1
        if target.endswith("/due") and move_counts[target] == 2:
            crashes.append(target)
            raise RuntimeError("made-up crash")

    def restart_until_done(writer):
        try:
            original_catch_up(writer)
        except StreamingQueryException as error:
            if "made-up crash" not in str(error):
                raise
            restart_until_done(writer)

    monkeypatch.setattr(FileSystem, "move", move_and_crash_on_second_change)
    monkeypatch.setattr(batches, "catch_up", restart_until_done)
    assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)
    assert crashes


def test_streaming_marts_are_independent_of_arrival_order(spark, lake, awkward_dir):
    for job in (marts.price_trend, marts.price_comparison):
        batches.replay(
            Inputs(spark, awkward_dir).product_price,
            partial(job, lake),
            ["price_rand", "id"],
            deliveries=4,
        )
    assert lake.price_trend.version == lake.live_comparison.version == 4
    assert_matches_sql(
        lake.price_trend.read().drop("build_no"), marts_sql.PRICE_TREND, awkward_dir
    )
    assert_matches_sql(
        lake.live_comparison.read().drop("is_discounted", "id"),
        marts_sql.PRICE_COMPARISON,
        awkward_dir,
    )


@pytest.mark.parametrize(
    "job, name, written",
    [
        (marts.price_comparison, "live_comparison", 40),
        (monitors.price_drop_alerts, "watched_prices", 20),
    ],
)
def test_small_batch_upserts_only_affected_keys(
    spark, lake, tmp_path, job, name, written
):
    for start, size in [(0, 10_000), (10_000, 40)]:
        offers = [
            make_price_row(start + n, "ab"[n % 2], f"item {n // 2}")
            for n in range(0, size, 2 if start else 1)
        ]
        silver(spark, *offers).write.parquet(str(tmp_path / "inbox" / str(start)))
        batches.catch_up(
            job(
                lake,
                batches.read_file_stream(
                    spark, str(tmp_path / "inbox"), schemas.PRODUCT_PRICE
                ),
            )
        )
    assert collect_sorted_rows(
        getattr(lake, name).changes().groupBy("change_no").count()
    ) == [(1, 10_000), (2, written)]
    assert getattr(lake, name).read().count() == 10_000


def test_streaming_without_registry_yields_empty_drift_fields(spark, lake):
    job = partial(
        ingest.bronze_to_silver, lake, field_map=create_df(spark, [], schemas.FIELD_MAP)
    )
    batches.replay(lines(spark, ['{"a": 1}']), job, ["line_no"], deliveries=1)
    assert collect_sorted_rows(lake.silver.read(), "schema_drift_fields") == [([],)]

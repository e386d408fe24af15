"""Run lakehouse jobs from a shell or a scheduler. Exits with status 1 if a data test fails or data is stale."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from tillslip.operators import freshness
from tillslip.operators.harmonize import most_common_mappings
from tillslip.operators.marts import stage_prices
from tillslip.operators.pacing import DEFAULT_DELAY
from tillslip.plans import (
    gold,
    incremental,
    ingest,
    maintenance,
    matching,
    onboarding,
    publish,
)
from tillslip.plans.crawl import plan_crawl
from tillslip.plans.release import (
    DEFAULT_SCHEMA,
    list_superseded_releases,
    public_marts,
)
from tillslip.plans.release import publish_release as release_marts
from tillslip.session import build_session
from tillslip.sources import bronze
from tillslip.sources.inputs import Inputs
from tillslip.sources.lake import SOURCES, Lake
from tillslip.sources.table import Batch
from tillslip.sources.warehouse import Warehouse
from tillslip.streaming import ingest as streaming
from tillslip.streaming.batches import catch_up

Command = Callable[[Lake, Namespace], bool | None]


def _reject_streaming_lake(lake: Lake) -> None:
    if any(
        lake.silver.has_batch(Batch(name, 0))
        for name in (streaming.LOAD_STREAM, streaming.SILVER_STREAM)
    ):
        raise SystemExit(
            "this lake is filled by stream, whose files would be loaded a second time"
        )


def adopt(lake: Lake, options: Namespace) -> None:
    """Initialize a silver table from existing Parquet files without copying them."""
    lake.adopt(options.table, options.path)


def daily(lake: Lake, options: Namespace) -> None:
    """Land a logical day's feeds and load them into silver and the drift log."""
    _reject_streaming_lake(lake)
    inputs = Inputs(lake.spark, options.inputs)
    print(
        f"{ingest.run_day(lake, inputs.vendor_feed, inputs.field_map, options.day)} rows added to silver"
    )


def backfill(lake: Lake, options: Namespace) -> None:
    """Load unprocessed bronze files for a date range."""
    _reject_streaming_lake(lake)
    field_map_df = Inputs(lake.spark, options.inputs).field_map
    print(
        f"{ingest.backfill(lake, field_map_df, options.start, options.end)} rows added to silver"
    )


def stream(lake: Lake, options: Namespace) -> None:
    """Land all new records, and stream the new files into silver and the drift log. Use instead of daily."""
    if lake.loaded_files.version:
        raise SystemExit(
            "this lake is filled by daily and backfill, whose files would be loaded a second time"
        )
    inputs = Inputs(lake.spark, options.inputs)
    ingest.land_feed(lake, inputs.vendor_feed)
    if bronze.scan_lines(lake.spark, lake.bronze_path).isEmpty():
        return
    catch_up(
        streaming.load_with_drift(
            lake, bronze.stream_lines(lake.spark, lake.bronze_path), inputs.field_map
        )
    )


def build(lake: Lake, options: Namespace) -> bool:
    """Build and test the gold models, publishing those that pass."""
    connectors_df = Inputs(lake.spark, options.inputs).vendor_connectors
    source_dfs = [lake.silver.read(), lake.drift_log.read()]
    if options.screen:
        source_dfs = gold.quarantine_invalid_rows(lake, *source_dfs, connectors_df)
    results = gold.build_gold(lake, *source_dfs, connectors_df, options.full_refresh)
    for result in results:
        print(f"{result.model}: {result.status}")
    return all(result.status == "pass" for result in results)


def run(lake: Lake, options: Namespace) -> None:
    """Build and publish the gold models without testing them."""
    gold.run_models(
        lake, lake.silver.read(), lake.drift_log.read(), options.full_refresh
    )


def release(lake: Lake, options: Namespace) -> None:
    """Register the published marts as named tables in the session catalog."""
    print(*release_marts(lake, public_marts(lake), options.schema), sep="\n")


def onboard(lake: Lake, options: Namespace) -> None:
    """Recover product names and prices from new vendors' extras, and backfill their history into the marts."""
    inputs = Inputs(lake.spark, options.inputs)
    new_vendors_df = inputs.vendor_connectors.filter(
        F.col("vendor").isin(options.vendors)
    )
    if new_vendors_df.count() < len(set(options.vendors)):
        raise SystemExit(
            "list the vendors in vendor_connectors first, or the next build would drop them again"
        )
    recovered_count = onboarding.onboard(
        lake,
        inputs.vendor_connectors,
        new_vendors_df,
        most_common_mappings(inputs.field_map),
    )
    print(f"{recovered_count} rows recovered")


def check(lake: Lake, options: Namespace) -> bool:
    """Run all data tests on the published gold models."""
    connectors_df = Inputs(lake.spark, options.inputs).vendor_connectors
    failed_tests = (
        gold.check_models(lake, lake.silver.read(), connectors_df)
        .filter(F.col("failures") > 0)
        .collect()
    )
    for row in failed_tests:
        print(f"{row.model}: {row.test}({row.column_name}) has {row.failures} failures")
    return not failed_tests


def fresh(lake: Lake, options: Namespace) -> bool:
    """Check silver freshness: warn after 24 hours without a load, and fail after 48."""
    result = freshness.source_freshness(lake.silver.read(), [datetime.now(UTC)]).first()
    print(f"{result.status}: the last load was at {result.max_loaded_at}")
    return result.status != "error"


def history(lake: Lake, options: Namespace) -> None:
    """Refresh each offer's price history intervals from silver."""
    written_count = incremental.refresh_price_history(
        lake, stage_prices(lake.silver.read()), options.full_refresh
    )
    print(f"{written_count} intervals written")


def match(lake: Lake, options: Namespace) -> None:
    """Match product name variants, and publish the price comparison for the matched products."""
    matching.build_matched_comparison(lake, lake.silver.read())


def compact(lake: Lake, options: Namespace) -> None:
    """Archive bronze data for a date range as Parquet."""
    lines_df = bronze.read_lines(
        lake.spark, lake.bronze_path, start=options.start, end=options.end
    )
    print(f"{maintenance.compact_bronze(lake, lines_df)} lines archived")


def remap(lake: Lake, options: Namespace) -> None:
    """Reprocess silver rows for a date range after a field map correction."""
    old_map_df, new_map_df = (
        Inputs(lake.spark, input_dir).field_map
        for input_dir in (options.old_inputs, options.inputs)
    )
    lines_df = bronze.read_lines(
        lake.spark, lake.bronze_path, start=options.start, end=options.end
    )
    print(
        f"{maintenance.reprocess(lake, lines_df, old_map_df, new_map_df).count()} rows repaired"
    )


def dedupe(lake: Lake, options: Namespace) -> None:
    """Remove duplicate silver rows caused by repeated loads. The next build removes them from the marts."""
    print(f"{maintenance.remove_repeated_loads(lake)} rows removed")


def tidy(lake: Lake, options: Namespace) -> None:
    """Compact keyed tables by dropping superseded rows to speed up reads."""
    for path, row_count in maintenance.compact_keyed_tables(lake).items():
        print(f"{path}: {row_count} rows")


def obsolete(lake: Lake, options: Namespace) -> None:
    """List directories that no table references. They can be deleted while no job or reader is running."""
    obsolete_table_dirs = [
        path for table in lake.tables() for path in table.obsolete_folders()
    ]
    for path in obsolete_table_dirs + list_superseded_releases(lake):
        print(path)


def crawl(lake: Lake, options: Namespace) -> None:
    """Plan the crawl runs: block requests disallowed by robots.txt and rate-limit the rest."""
    inputs = Inputs(lake.spark, options.inputs)
    plan_crawl(
        lake,
        inputs.crawl_requests,
        inputs.robots_files,
        options.agent,
        timedelta(seconds=options.delay),
    )


def warehouse(lake: Lake, options: Namespace) -> None:
    """Publish new, remapped and deleted silver rows and new drift events to a relational database."""
    change_counts = publish.publish(
        lake,
        Warehouse(lake.spark, options.url),
        lake.silver.read(),
        lake.drift_log.read(),
    )
    for table, change_count in change_counts.items():
        print(f"{table}: {change_count} changes sent")


def sync(lake: Lake, options: Namespace) -> None:
    """Reconcile all prices in a relational database against silver, and apply the differences."""
    print(
        f"{publish.sync(lake, Warehouse(lake.spark, options.url), lake.silver.read()).count()} rows changed"
    )


def sql(lake: Lake, options: Namespace) -> None:
    """Show the result of a SQL query over the lake's sources and models."""
    gold.register_views(lake)
    lake.spark.sql(options.statement).show(options.rows, truncate=False)


_OPTIONS = {
    "table": {"choices": SOURCES},
    "path": {"help": "Parquet file or folder"},
    "statement": {},
    "vendors": {"nargs": "+"},
    "--schema": {"default": DEFAULT_SCHEMA, "help": "catalogue schema of the tables"},
    "--inputs": {"required": True, "help": "folder of the input tables"},
    "--old-inputs": {
        "required": True,
        "help": "folder of the field map that silver was loaded with",
    },
    "--day": {"required": True, "type": date.fromisoformat, "help": "the logical day"},
    "--start": {"required": True, "type": date.fromisoformat, "help": "first day"},
    "--end": {"required": True, "type": date.fromisoformat, "help": "last day"},
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the trend instead of updating it",
    },
    "--screen": {
        "action": "store_true",
        "help": "set aside the source rows that would fail the tests",
    },
    "--agent": {"required": True, "help": "our name in robots.txt"},
    "--delay": {
        "type": float,
        "default": DEFAULT_DELAY.total_seconds(),
        "help": "seconds between requests to a host",
    },
    "--url": {"required": True, "help": "JDBC URL"},
    "--rows": {"type": int, "default": 50, "help": "rows to show"},
}
_COMMANDS: dict[Command, tuple[str, ...]] = {
    adopt: ("table", "path"),
    daily: ("--inputs", "--day"),
    backfill: ("--inputs", "--start", "--end"),
    stream: ("--inputs",),
    build: ("--inputs", "--full-refresh", "--screen"),
    run: ("--full-refresh",),
    release: ("--schema",),
    onboard: ("vendors", "--inputs"),
    check: ("--inputs",),
    fresh: (),
    history: ("--full-refresh",),
    match: (),
    compact: ("--start", "--end"),
    remap: ("--inputs", "--old-inputs", "--start", "--end"),
    dedupe: (),
    tidy: (),
    obsolete: (),
    crawl: ("--inputs", "--agent", "--delay"),
    warehouse: ("--url",),
    sync: ("--url",),
    sql: ("statement", "--rows"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillslip", description=__doc__)
    parser.add_argument("--lake", required=True, help="root folder of the lakehouse")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(name, **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillslip").setLevel(logging.INFO)
    passed = options.command(Lake(build_session(), options.lake), options)
    return 1 if passed is False else 0

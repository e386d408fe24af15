"""Catalog of all tables in a lakehouse, accessible by name."""

from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillslip import schemas
from tillslip.functions import utc
from tillslip.operators.marts import OFFER, current_prices
from tillslip.sources.keyed import KeyedTable
from tillslip.sources.scratch import create_temp_dir
from tillslip.sources.silver import SilverTable, SourceTable
from tillslip.sources.table import Partitioning, Table

SOURCES = {
    "product_price": "silver",
    "schema_drift_log": "drift_log",
    "schema_registry": "registry",
}


def _partition_by_month(date_col: Column | str) -> Partitioning:
    return Partitioning("month date", [F.trunc(date_col, "month")])


def _partition_by_run(*sort_columns: str) -> Partitioning:
    return Partitioning("run date", [F.col("run_date")], sort_columns)


class Lake:
    """Provides access to the tables under ``root``. All job state is persisted in storage, not on this object."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake that is deleted on application exit."""
        return cls(spark, create_temp_dir(spark, "lake"))

    def table(
        self, name: str, schema: str, partitioning: Partitioning = Partitioning()
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partitioning)

    def adopt(self, name: str, path: str) -> None:
        """Initialize a table in ``SOURCES`` from existing Parquet files. Only the small schema registry is copied."""
        table = self.source(name)
        if isinstance(table, SourceTable):
            table.adopt(path)
        elif table.version:
            raise ValueError(f"{table.path} already has contents")
        else:
            table.replace(self.spark.read.schema(table.schema).parquet(path))

    def source(self, name: str) -> Table:
        """Look up a silver table by its name in ``SOURCES``."""
        return getattr(self, SOURCES[name])

    def tables(self) -> list[Table]:
        return [
            getattr(self, name)
            for name, member in vars(Lake).items()
            if isinstance(member, cached_property)
        ]

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    @property
    def bronze_path(self) -> str:
        """The landing directory for raw JSON lines, partitioned as ``vendor=<vendor>/dt=<logical date>``."""
        return f"{self.root}/bronze/landed"

    @property
    def releases_path(self) -> str:
        """The root of the release directories that catalog tables point to."""
        return f"{self.root}/releases"

    @cached_property
    def bronze_archive(self) -> Table:
        """Bronze lines compacted into Parquet."""
        daily_partitioning = Partitioning(
            "day date", [F.col("dt")], ["vendor", "file_name", "line_no"], many=True
        )
        return self.table("bronze/archive", schemas.BRONZE_LINES, daily_partitioning)

    @cached_property
    def quarantine(self) -> Table:
        """Payloads and lines that could not be loaded, with their raw text and rejection reason."""
        return self.table(
            "bronze/quarantine", schemas.QUARANTINE, _partition_by_month("dt")
        )

    @cached_property
    def loaded_files(self) -> Table:
        """The bronze files that have been fully loaded."""
        return self.table("load/files", schemas.LOADED_FILES, _partition_by_month("dt"))

    @cached_property
    def staged_lines(self) -> Table:
        """The transformed lines from the latest load."""
        return self.table("load/staged_lines", schemas.STAGED_LINES)

    @cached_property
    def staged_splits(self) -> Table:
        """Per-split offsets that convert staged line numbers to positions within the file and the load."""
        return self.table("load/staged_splits", schemas.STAGED_SPLITS)

    @cached_property
    def staged_events(self) -> Table:
        """The drift events from the latest load."""
        return self.table("load/staged_events", schemas.STAGED_EVENTS)

    @cached_property
    def batch_events(self) -> Table:
        """The drift events from the latest micro-batch."""
        return self.table("load/batch_events", schemas.STAGED_EVENTS)

    @cached_property
    def registry(self) -> Table:
        return self.table("silver/schema_registry", schemas.SCHEMA_REGISTRY)

    @cached_property
    def silver(self) -> SilverTable:
        return SilverTable(self.spark, f"{self.root}/silver/product_price")

    @cached_property
    def drift_log(self) -> SourceTable:
        return SourceTable(
            self.spark, f"{self.root}/silver/schema_drift_log", schemas.DRIFT_LOG
        )

    @cached_property
    def removed_rows(self) -> Table:
        """Rows removed from silver: duplicates of ``kept_id``, or rows that exceed length limits after remapping."""
        return self.table("audit/removed_rows", schemas.REMOVED_ROWS)

    @cached_property
    def rejected_by_gold(self) -> Table:
        """Source rows rejected by the latest gold build."""
        return self.table("audit/rejected_by_gold", schemas.REJECTED_ROWS)

    @cached_property
    def rejected_by_warehouse(self) -> Table:
        """Source rows that violate the warehouse's column constraints."""
        return self.table("audit/rejected_by_warehouse", schemas.REJECTED_ROWS)

    @cached_property
    def price_comparison(self) -> Table:
        return self.table("gold/price_comparison", schemas.PRICE_COMPARISON)

    @cached_property
    def vendor_position(self) -> Table:
        return self.table("gold/vendor_position", schemas.VENDOR_POSITION)

    @cached_property
    def price_trend(self) -> Table:
        return self.table(
            "gold/price_trend", schemas.PRICE_TREND, _partition_by_month("price_date")
        )

    @cached_property
    def drift_summary(self) -> Table:
        return self.table("gold/drift_summary", schemas.DRIFT_SUMMARY)

    @cached_property
    def live_comparison(self) -> KeyedTable:
        """The streaming price comparison. Each change contains all offers for the affected products."""
        return KeyedTable(
            self.spark,
            f"{self.root}/gold/live_comparison",
            schemas.PRICE_COMPARISON,
            ["product_name"],
        )

    @cached_property
    def current_price(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/gold/current_price",
            schemas.CURRENT_PRICE,
            OFFER,
            current_prices,
        )

    @cached_property
    def price_history(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/gold/price_history", schemas.PRICE_HISTORY, OFFER
        )

    @cached_property
    def product_clusters(self) -> Table:
        return self.table("gold/product_clusters", schemas.PRODUCT_CLUSTERS)

    @cached_property
    def matched_comparison(self) -> Table:
        return self.table("gold/matched_comparison", schemas.MATCHED_COMPARISON)

    @cached_property
    def product_sketches(self) -> Table:
        return self.table("gold/product_sketches", schemas.PRODUCT_SKETCHES)

    @cached_property
    def category_model(self) -> Table:
        return self.table("models/product_category", schemas.CATEGORY_MODEL)

    @cached_property
    def crawl_plan(self) -> Table:
        return self.table(
            "crawl/plan", schemas.CRAWL_PLAN, _partition_by_run("host", "slot")
        )

    @cached_property
    def blocked_urls(self) -> Table:
        return self.table("crawl/blocked", schemas.BLOCKED_URLS, _partition_by_run())

    @cached_property
    def deduplicated_feed(self) -> Table:
        """Fetched records, excluding duplicates caused by retries."""
        return self.table("feed/deduplicated", schemas.VENDOR_FEED)

    @cached_property
    def first_fetches(self) -> Table:
        """The first fetch timestamp of each payload in a run."""
        return self.table(
            "feed/first_fetches", schemas.FIRST_FETCHES, _partition_by_run()
        )

    @cached_property
    def feed_quality(self) -> Table:
        return self.table(
            "feed/quality",
            schemas.FEED_QUALITY,
            _partition_by_month(utc.day("window_start")),
        )

    @cached_property
    def last_loads(self) -> Table:
        return self.table("alerts/last_loads", schemas.LAST_LOADS)

    @cached_property
    def load_gaps(self) -> Table:
        return self.table("alerts/load_gaps", schemas.LOAD_GAPS)

    @cached_property
    def watched_prices(self) -> KeyedTable:
        """Each offer's baseline price, compared with its next observation to detect price drops."""
        return KeyedTable(
            self.spark,
            f"{self.root}/alerts/watched_prices",
            schemas.WATCHED_PRICES,
            OFFER,
        )

    @cached_property
    def price_drops(self) -> Table:
        return self.table("alerts/price_drops", schemas.PRICE_DROPS)

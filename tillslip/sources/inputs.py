"""The input tables, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from tillslip import schemas


class Inputs:
    """Reads each table with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    @property
    def vendor_connectors(self) -> DataFrame:
        """The accepted vendors and their market segments."""
        return self._read("vendor_connectors", schemas.VENDOR_CONNECTORS)

    @property
    def field_map(self) -> DataFrame:
        """The mapping from each vendor's raw fields to canonical fields."""
        return self._read("field_map", schemas.FIELD_MAP)

    @property
    def schema_registry(self) -> DataFrame:
        """The last known type of each vendor's fields."""
        return self._read("schema_registry", schemas.SCHEMA_REGISTRY)

    @property
    def vendor_feed(self) -> DataFrame:
        """Raw fetched records, before landing in bronze."""
        return self._read("vendor_feed", schemas.VENDOR_FEED)

    @property
    def bronze_lines(self) -> DataFrame:
        """Raw bronze lines with their source file and line number."""
        return self._read("bronze_lines", schemas.BRONZE_LINES)

    @property
    def later_bronze_lines(self) -> DataFrame:
        """Unvalidated bronze lines for the dates after those in ``bronze_lines``."""
        return self._read("later_bronze_lines", schemas.BRONZE_LINES)

    @property
    def product_price(self) -> DataFrame:
        """The silver history: one row per price observation."""
        return self._read("product_price", schemas.PRODUCT_PRICE)

    @property
    def schema_drift_log(self) -> DataFrame:
        return self._read("schema_drift_log", schemas.SCHEMA_DRIFT_LOG)

    @property
    def crawl_requests(self) -> DataFrame:
        """The URLs requested by vendor connectors."""
        return self._read("crawl_requests", schemas.CRAWL_REQUESTS)

    @property
    def robots_files(self) -> DataFrame:
        """Each host's robots.txt, fetched once per run."""
        return self._read("robots_files", schemas.ROBOTS_FILES)

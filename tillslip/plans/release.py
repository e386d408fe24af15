"""Release the marts as catalog tables for dashboards and other tools that do not use this library.

Each release is written to a new directory before the table location is updated. Running queries
finish against the old files, and a mart whose build fails keeps its previous release.
"""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillslip.parallel import run_in_parallel
from tillslip.sources.files import FileSystem
from tillslip.sources.lake import Lake

DEFAULT_SCHEMA = "gold"


def public_marts(lake: Lake) -> dict[str, DataFrame]:
    """Return the published marts keyed by public table name, without internal build columns."""
    return {
        "gold_price_comparison": lake.price_comparison.read().drop(
            "is_discounted", "id"
        ),
        "gold_vendor_position": lake.vendor_position.read(),
        "gold_price_trend": lake.price_trend.read().drop("build_no"),
        "gold_schema_drift_summary": lake.drift_summary.read(),
    }


def publish_release(
    lake: Lake, marts: Mapping[str, DataFrame], schema: str = DEFAULT_SCHEMA
) -> list[str]:
    """Write each mart as plain Parquet, register it in ``schema``, and return the qualified table names."""
    spark = lake.spark
    release_ts = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%fZ")
    create_schema_sql = (
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER({name}) LOCATION {folder}"
    )
    spark.sql(create_schema_sql, name=schema, folder=lake.releases_path)

    def publish_mart(name: str, df: DataFrame) -> str:
        table = f"{schema}.{name}"
        location = f"{lake.releases_path}/{schema}/{name}/{release_ts}"
        df.write.parquet(location)
        if spark.catalog.tableExists(table):
            spark.sql(
                "ALTER TABLE IDENTIFIER({table}) SET LOCATION {folder}",
                table=table,
                folder=location,
            )
        else:
            spark.catalog.createTable(table, location, "parquet", df.schema)
        return table

    return run_in_parallel(
        spark, *(partial(publish_mart, *mart) for mart in marts.items())
    )


def list_superseded_releases(lake: Lake) -> list[str]:
    """List directories older than each table's latest complete release, for a retention policy to remove."""
    fs = FileSystem(lake.spark, lake.root)
    complete_releases = (
        marker.rsplit("/", 2)
        for marker in fs.matches(f"{lake.releases_path}/*/*/*/_SUCCESS")
    )
    latest_ts = {
        table_dir: release_ts for table_dir, release_ts, _ in complete_releases
    }
    return [
        path
        for table_dir in latest_ts
        for path in fs.matches(f"{table_dir}/*")
        if path < f"{table_dir}/{latest_ts[table_dir]}"
    ]

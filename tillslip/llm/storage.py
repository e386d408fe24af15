"""Helpers for files too large to load as one row: Spark lists them, and tasks read them in chunks."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of non-hidden, non-empty files under a directory or glob without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "length")
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path reported by Spark to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    if path.startswith("/") or scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def repartition_read_tasks(read_tasks: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so Spark does not coalesce small rows that each trigger a large read."""
    return read_tasks.repartition(
        int(read_tasks.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )

"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillslip.sources.files import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master").split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
    )


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is deleted on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).create_temporary_folder(
        checkpoint_dir, f"tillslip-{purpose}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context when the context exits, rather than on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir, "tillslip-job"
    ) as temp_dir:
        token = _scope_dir.set(temp_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def _new_temp_path(spark: SparkSession) -> str:
    return f"{_scope_dir.get() or create_temp_dir(spark, 'rows')}/{uuid4().hex}"


def write_parquet(
    rows: DataFrame, path: str, partition_by: list[str], metrics: dict[str, Column]
) -> dict[str, Any]:
    """Write Parquet to a new directory and return the observed metrics, which always include a ``rows`` count."""
    observation = Observation()
    metric_exprs = [
        expr.alias(name)
        for name, expr in {"rows": F.count(F.lit(1)), **metrics}.items()
    ]
    writer = rows.observe(observation, *metric_exprs).write.options(
        **_NO_SUCCESS_MARKER_OPTIONS
    )
    writer.partitionBy(*partition_by).parquet(path)
    return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to Parquet and reading it back.

    The files survive executor loss and support column pruning. They also provide accurate size
    statistics, so Spark broadcasts the result only when it is small, and otherwise uses a shuffle
    join that is eligible for AQE skew handling.
    """
    path = _new_temp_path(rows.sparkSession)
    rows.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics collected during the write, without an extra scan."""
    path = _new_temp_path(rows.sparkSession)
    observed_metrics = write_parquet(rows, path, [], metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observed_metrics

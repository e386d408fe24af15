"""Append-only tables for observations and drift events, optionally bootstrapped from existing Parquet data."""

import json
from collections.abc import Collection, Iterable
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip import schemas
from tillslip.functions import utc
from tillslip.sources.table import (
    COMMIT_METADATA_FILE,
    Batch,
    CommitMetadata,
    Partitioning,
    Table,
)

_REWRITES = "silver rewrites"


def vendor_partition_value(vendor: Column) -> Column:
    """Return the vendor name if it is a portable directory name, otherwise its SHA-1 hash."""
    return F.when(vendor.rlike(r"\A[a-z0-9_-]{1,39}\z"), vendor).otherwise(
        F.sha1(vendor)
    )


class SourceTable(Table):
    """A table with increasing row ids. Adopted external files are read in place and never modified."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning = Partitioning(),
    ):
        super().__init__(spark, path, schema, partitioning)
        self._metrics["last_id"] = F.max("id")

    @property
    def last_id(self) -> int | None:
        return self._note().get("last_id")

    def adopt(self, path: str) -> None:
        """Bootstrap the table from existing Parquet files."""
        if self.version:
            raise ValueError(f"{self.path} already has contents")
        agg_exprs = (
            metric.alias(name)
            for name, metric in self._metrics.items()
            if name != "partitions"
        )
        metrics = self._adopted(path).agg(*agg_exprs).first()
        with self._files.temporary_folder(self._work, "staged") as staging_dir:
            metadata = self._next_note({"adopted": path}, metrics.asDict(), ())
            self._files.write_text(
                f"{staging_dir}/{COMMIT_METADATA_FILE}", json.dumps(metadata)
            )
            self._files.move(staging_dir, self.path)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, including its partition columns to allow partition pruning."""
        metadata, spec, partitions = (
            self._note(),
            self.partitioning,
            None if partitions is None else list(partitions),
        )
        df = self._scan(self.path, partitions)
        if "adopted" not in metadata:
            return df
        adopted_df = self._adopted(metadata["adopted"]).filter(
            ~spec.is_in(metadata["replaced_in_adopted"])
        )
        if partitions is not None:
            adopted_df = adopted_df.filter(
                spec.is_in([spec.folder(partition) for partition in partitions])
            )
        return df.unionByName(adopted_df)

    def _adopted(self, path: str) -> DataFrame:
        return self._conform(self.spark.read.schema(self.schema).parquet(path))

    def _next_note(
        self,
        metadata: CommitMetadata,
        metrics: dict[str, Any],
        replaced: Collection[str],
    ) -> CommitMetadata:
        last_id = max(
            {metadata.get("last_id"), metrics["last_id"]} - {None}, default=None
        )
        if "adopted" in metadata:
            metadata = metadata | {
                "replaced_in_adopted": sorted(
                    {*metadata.get("replaced_in_adopted", ()), *replaced}
                )
            }
        return super()._next_note(metadata, metrics, replaced) | {"last_id": last_id}


class SilverTable(SourceTable):
    """Price observations partitioned by day and vendor. Tracks each day's latest load and rewrite."""

    def __init__(self, spark: SparkSession, path: str):
        partition_exprs = [
            utc.day("observed_at"),
            vendor_partition_value(F.col("vendor")),
        ]
        spec = Partitioning(
            "observed_date date, vendor_folder string",
            partition_exprs,
            ["id"],
            many=True,
        )
        super().__init__(spark, path, schemas.SILVER, spec)
        self._metrics |= {
            "days": F.collect_set("observed_date"),
            "loaded_at": F.max(F.unix_micros("ingested_at")),
        }

    @property
    def last_loads(self) -> dict[date, int]:
        """An upper bound on ``ingested_at`` for each day, in epoch microseconds."""
        return {
            date.fromisoformat(day): loaded_at
            for day, loaded_at in self._note().get("last_loads", {}).items()
        }

    def rewrites_unseen_by(self, target: Table) -> tuple[list[date], Batch | None]:
        """Return the rewritten days that ``target`` has yet to process, and the batch to commit them under."""
        versions = self._note().get("rewrites", {})
        pending = {
            version
            for version in set(versions.values())
            if not target.has_batch(Batch(_REWRITES, version))
        }
        days = [
            date.fromisoformat(day)
            for day, version in versions.items()
            if version in pending
        ]
        return days, Batch(_REWRITES, max(pending)) if pending else None

    def _next_note(
        self,
        metadata: CommitMetadata,
        metrics: dict[str, Any],
        replaced: Collection[str],
    ) -> CommitMetadata:
        loads, loaded_at = metadata.get("last_loads", {}), metrics["loaded_at"]
        loads = loads | {
            str(day): max(loaded_at, loads.get(str(day), loaded_at))
            for day in metrics["days"]
        }
        metadata = super()._next_note(metadata, metrics, replaced)
        day_folders = {folder.partition("/vendor_folder=")[0] for folder in replaced}
        rewrites = {
            day: metadata["version"]
            for day in loads
            if day_folders & {"", self.partitioning.folder(day)}
        }
        return metadata | {
            "last_loads": loads,
            "rewrites": metadata.get("rewrites", {}) | rewrites,
        }

"""Partitioned Parquet tables with crash-safe commits that neither lose nor duplicate rows.

Spark stages each write next to the table. A single rename to ``due`` makes it a pending commit, and its
files or directories are then moved into place. An interrupted commit is completed on the next access.
Overwritten data is kept until a retention policy removes it. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillslip.sources.files import FileSystem
from tillslip.sources.scratch import write_parquet

Audit = Callable[[DataFrame], None]
CommitMetadata = dict[str, Any]

# Committed with the data. The leading underscore hides it from Parquet readers. It is not a file manifest.
COMMIT_METADATA_FILE = "_note.json"


class Batch(NamedTuple):
    """The idempotency key of a write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int


class Partitioning(NamedTuple):
    """A partition spec. ``columns`` holds the DDL and ``values`` the expressions, whose results must be path-safe.

    Files are sorted by ``order``. Set ``many`` if a write may span many partitions: rows are then
    range-partitioned first, which limits the files per task and splits large partitions across tasks.
    """

    columns: str = ""
    values: Sequence[Column] = ()
    order: Sequence[str] = ()
    many: bool = False

    @property
    def names(self) -> list[str]:
        return self.columns.split()[::2]

    def arrange(self, df: DataFrame) -> DataFrame:
        sort_columns = [*self.names, *self.order]
        return (
            (df.orderBy if self.many else df.sortWithinPartitions)(*sort_columns)
            if sort_columns
            else df
        )

    def folder(self, partition: object) -> str:
        """Return the partition path for a top-level value or a tuple of values."""
        values = partition if isinstance(partition, tuple) else [partition]
        return "".join(f"/{name}={value}" for name, value in zip(self.names, values))

    def is_in(self, folders: Collection[str]) -> Column:
        """Return a predicate matching rows in the given partition paths, which must all have the same depth."""
        levels = list(zip(self.names, self.values))[
            : min(folders, default="").count("/")
        ]
        return F.concat(
            *(F.concat(F.lit(f"/{name}="), value) for name, value in levels)
        ).isin(*sorted(folders))


class Table:
    """A table with a declared schema, empty until its first commit.

    Write methods return the number of rows written. Writing an already committed ``batch`` is a no-op, so
    retries are idempotent. An ``audit`` callback receives the resulting table before commit and raises to abort.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning = Partitioning(),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partitioning = partitioning
        self._stored_schema = ", ".join(filter(None, [schema, partitioning.columns]))
        self._metrics = {"partitions": F.collect_set(F.struct(*partitioning.names))}
        self._work = "/_".join(self.path.rsplit("/", 1))
        self._files = FileSystem(spark, path)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._note().get("version", 0)

    @property
    def touched_partitions(self) -> Column:
        """An aggregate expression that collects the distinct partition values of its input rows."""
        return F.collect_set(F.struct(*self.partitioning.values))

    def has_batch(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self._note().get(
            f"batch of {batch.writer}", -1
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing the others. Valid until they are overwritten."""
        self._finish()
        return self._scan(self.path, partitions).select(*self.schema.names)

    def append(
        self, df: DataFrame, batch: Batch | None = None, clustered: bool = False
    ) -> int:
        """Append rows. Set ``clustered`` to avoid a shuffle if they are already grouped by partition."""
        spec = (
            self.partitioning._replace(many=False) if clustered else self.partitioning
        )
        return self._change(spec.arrange(self._conform(df)), len(spec.names) + 1, batch)

    def replace(
        self, df: DataFrame, batch: Batch | None = None, audit: Audit | None = None
    ) -> int:
        """Overwrite the entire table with ``df``."""
        return self._change(
            self.partitioning.arrange(self._conform(df)), 0, batch, audit
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[object] = (),
        batch: Batch | None = None,
        audit: Audit | None = None,
    ) -> int:
        """Overwrite the partitions present in ``df``, plus any listed in ``partitions`` even if they get no rows."""
        spec = self.partitioning
        return self._change(
            spec.arrange(self._conform(df)), len(spec.names), batch, audit, partitions
        )

    def obsolete_folders(self) -> list[str]:
        """List directories of overwritten data and incomplete writes, for a retention policy to remove."""
        return self._files.matches(f"{self._work}/*-*")

    def _conform(self, df: DataFrame) -> DataFrame:
        partition_columns = dict(zip(self.partitioning.names, self.partitioning.values))
        return (
            df.selectExpr(*self.schema.names)
            .to(self.schema)
            .withColumns(partition_columns)
        )

    def _scan(self, root: str, partitions: Iterable[object] | None = None) -> DataFrame:
        folders = (
            [""]
            if partitions is None
            else sorted(set(map(self.partitioning.folder, partitions)))
        )
        if paths := [
            root + folder for folder in folders if self._files.exists(root + folder)
        ]:
            return (
                self.spark.read.schema(self._stored_schema)
                .option("basePath", root)
                .parquet(*paths)
            )
        return self.spark.createDataFrame([], self._stored_schema).limit(0)

    def _note(self) -> CommitMetadata:
        self._finish()
        path = f"{self.path}/{COMMIT_METADATA_FILE}"
        return (
            json.loads(self._files.read_text(path)) if self._files.exists(path) else {}
        )

    def _next_note(
        self,
        metadata: CommitMetadata,
        metrics: dict[str, Any],
        replaced: Collection[str],
    ) -> CommitMetadata:
        return metadata | {"version": metadata.get("version", 0) + 1}

    def _change(
        self,
        df: DataFrame,
        depth: int,
        batch: Batch | None,
        audit: Audit | None = None,
        partitions: Iterable[object] = (),
    ) -> int:
        """Stage and commit ``df``, overwriting matching paths ``depth`` levels below the table root."""
        if self.has_batch(batch):
            return 0
        spec = self.partitioning
        metadata = self._note() | (
            {f"batch of {batch.writer}": batch.number} if batch else {}
        )
        with self._files.temporary_folder(self._work, "staged") as staging_dir:
            data_dir = f"{staging_dir}/rows-{depth}"
            metrics = write_parquet(df, data_dir, spec.names, self._metrics)
            folders = (
                set(map(spec.folder, [*metrics["partitions"], *partitions]))
                if depth
                else {""}
            )
            replaced = folders if depth <= len(spec.names) else set()
            if audit:
                unchanged_df = self.read().filter(~spec.is_in(replaced))
                audit(
                    unchanged_df.union(
                        self._scan(data_dir).select(*unchanged_df.columns)
                    )
                )
            if folders:
                for folder in folders - set(map(spec.folder, metrics["partitions"])):
                    self._files.make_folder(data_dir + folder)
                self._files.write_text(
                    f"{data_dir}/{COMMIT_METADATA_FILE}",
                    json.dumps(self._next_note(metadata, metrics, replaced)),
                )
                self._files.move(staging_dir, f"{self._work}/due")
        self._finish()
        return metrics["rows"]

    def _finish(self) -> None:
        if self._files.exists(pending_dir := f"{self._work}/due"):
            for data_dir in self._files.matches(f"{pending_dir}/rows-*"):
                self._files.move_over(
                    data_dir,
                    self.path,
                    int(data_dir.rsplit("-", 1)[1]),
                    f"{pending_dir}/replaced",
                )
            self._files.move(pending_dir, f"{self._work}/earlier-{uuid4().hex}")

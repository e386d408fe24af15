"""Upsert strategies: copy-on-write for updates to a few small partitions, and merge-on-read otherwise."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillslip.sources.scratch import materialize_with_metrics, scratch_scope
from tillslip.sources.table import Audit, Batch, Partitioning, Table


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    batch: Batch | None = None,
    audit: Audit | None = None,
) -> int:
    """Upsert rows into a summary table. The key columns must determine each row's partition."""
    if not table.version:
        return table.replace_partitions(df, batch=batch, audit=audit)
    with scratch_scope(table.spark):
        updates_df, metrics = materialize_with_metrics(
            df.select(*table.schema.names), touched=table.touched_partitions
        )
        if metrics["rows"]:
            unchanged_df = table.read(metrics["touched"]).join(
                updates_df.select(*keys), list(keys), "left_anti"
            )
            table.replace_partitions(
                unchanged_df.unionByName(updates_df), batch=batch, audit=audit
            )
    return metrics["rows"]


class KeyedTable(Table):
    """A merge-on-read table keyed by product or offer, where a batch could affect any partition.

    Updates append only the changed rows, versioned by ``change_no``. Reads return each key's rows from its
    latest change, or combine all changes with ``merge_func``. ``compact`` runs separately to persist that result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_func: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(
            spark, path, f"{schema}, change_no int", Partitioning(order=keys)
        )
        self.keys = list(keys)
        self._fold = merge_func or self._newest

    def changes(self) -> DataFrame:
        """Return all stored rows, including superseded versions."""
        return super().read()

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        return self._current(super().read(partitions))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in a materialized DataFrame, filtering by key before merging."""
        return self._current(
            self.changes().join(keys_df.select(*self.keys), self.keys, "left_semi")
        )

    def compact(self) -> int:
        """Rewrite the table with only its current rows and return the row count."""
        return self.replace(self.read()) if self.version else 0

    def _conform(self, df: DataFrame) -> DataFrame:
        return super()._conform(df.withColumn("change_no", F.lit(self.version + 1)))

    def _current(self, changes_df: DataFrame) -> DataFrame:
        return self._fold(changes_df).select(*self.schema.names[:-1])

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        change_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("change_no"))
        )
        return changes_df.withColumn("age", change_rank).filter(F.col("age") == 1)

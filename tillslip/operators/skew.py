"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution (AQE) handles skew only in some plans, and not when an aggregation follows the join.
``salted_join`` does not rely on AQE: it detects hot keys in a materialized DataFrame with a sketch and salts
only those keys across as many tasks as they need. Without hot keys, it falls back to a regular join.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.sources.scratch import materialize

BROADCAST_BYTES_CONF = "spark.tillslip.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.tillslip.hotKeyRows"

_DEFAULTS = {BROADCAST_BYTES_CONF: 16 << 20, HOT_KEY_ROWS_CONF: 50_000}
# Keys with less than this share of the rows are left to AQE.
_MIN_SHARE = 1e-4
_MERGE_GROUPS = 256


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _is_broadcastable(df: DataFrame) -> bool:
    """Check both estimated and measured size, since Spark's file-based estimate understates highly compressed data."""
    max_bytes = _get_int_conf(df, BROADCAST_BYTES_CONF)
    if df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > max_bytes:
        return False
    return (
        df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame is within the size limit, and a sort-merge join otherwise."""
    return df.hint("broadcast" if _is_broadcastable(df) else "merge")


def frequent_values(
    df: DataFrame, value: Column, min_share: float, max_error: float
) -> DataFrame:
    """Return every ``value`` with at least ``min_share`` of the rows, and none below ``min_share - max_error``.

    The estimated count in ``rows`` is off by less than ``max_error`` times the exact ``total``. Partial
    sketches are merged in two stages so that no single task receives them all.
    """
    # A frequent-items sketch that tracks n items has an error below 3.5 / n of the total row count.
    max_items_tracked = F.lit(ceil(7 / max_error))
    top_k = F.lit(ceil(1 / (min_share - max_error)))
    grouped = df.select(value.alias("value")).groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    )
    partial_sketches = grouped.agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("value"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Without a grouping key, an empty partition would emit an empty sketch, which Spark cannot serialize.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("total"),
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    is_frequent = F.col("rows") >= (min_share - max_error / 2) * F.col("total")
    return merged_sketch.select(top_items.alias("value", "rows"), "total").filter(
        is_frequent
    )


class HotKeys(NamedTuple):
    """The join key hash expression and a mapping from each hot key's hash to its number of salt buckets."""

    digest: Column
    shards: dict[int, int]

    @property
    def is_hot(self) -> Column:
        return self.digest.isin(list(self.shards))

    @property
    def shard_count(self) -> Column:
        key_hashes = F.lit(list(self.shards)).cast("array<bigint>")
        shard_counts = F.lit(list(self.shards.values()))
        return F.when(
            self.is_hot, F.map_from_arrays(key_hashes, shard_counts)[self.digest]
        ).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys that would fill more than half a shuffle partition, in one pass without shuffling input rows."""
    min_share = max(
        0.5 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_SHARE
    )
    key_hash = F.xxhash64(*keys)
    min_rows = _get_int_conf(df, HOT_KEY_ROWS_CONF)
    frequent_keys = frequent_values(df, key_hash, min_share, min_share / 2).collect()
    shard_counts = {
        row.value: ceil(row.rows / max(min_rows, row.total * min_share / 2))
        for row in frequent_keys
    }
    return HotKeys(
        key_hash, {value: count for value, count in shard_counts.items() if count > 1}
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    salt_expr: Column | None = None,
) -> DataFrame:
    """Join a materialized, possibly skewed ``df`` to a ``lookup_df`` with few rows per key, salting hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``lookup_df`` is computed only once. A hot
    key's rows are assigned to salt buckets by ``salt_expr``, a number that must be deterministic across task
    retries. It defaults to the partition ID, which preserves the key's existing distribution.
    """
    hot_keys = find_hot_keys(df, join_keys)
    salt_column = f"salt_{uuid4().hex}"
    if not hot_keys.shards:
        return df.join(lookup_df, list(join_keys), how)
    salted_df = df.withColumn(
        salt_column,
        F.pmod(
            F.spark_partition_id() if salt_expr is None else salt_expr,
            hot_keys.shard_count,
        ),
    )
    replicated_df = lookup_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), hot_keys.shard_count - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_column], how).drop(
        salt_column
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    stored: bool = False,
) -> DataFrame:
    """Join to a materialized ``lookup_df``, broadcasting it if small enough and using ``salted_join`` otherwise.

    Salting reads ``df`` twice, so it is materialized first unless ``stored`` indicates that it already is.
    """
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    if stored:
        return salted_join(df, lookup_df.hint("merge"), join_keys, how)
    return salted_join(
        materialize(df),
        lookup_df.hint("merge"),
        join_keys,
        how,
        F.monotonically_increasing_id(),
    )

"""Sort-based exact deduplication. Texts are compared in full, so hash collisions cannot cause false matches.

Rows are range-partitioned using sampled boundaries, Spark's external sort makes equal normalised texts
adjacent, and each text is compared with the previous one. The partition key is just a text prefix, a
checksum and an id. This keeps the sample small regardless of text length, and avoids skew by letting a
common prefix or a large duplicate group span multiple partitions.

A run of duplicates at a batch boundary may continue in the next batch. Each such partial run (``piece``)
retains one copy of its text, which is the key for merging the partial runs afterwards.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.batches import limit_batch_bytes
from tillslip.llm.columns import null_to_empty
from tillslip.operators.skew import salted_join
from tillslip.sources.scratch import materialize

Normaliser = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

_SPLITTER_BYTES = 48
_ID_ORDER = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by lowercasing it, collapsing whitespace and trimming."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _dedup_key(text: Column, normalise: Normaliser | None) -> Column:
    return null_to_empty(normalise(null_to_empty(text)) if normalise else text).cast(
        "binary"
    )


def _sort_by_content(df: DataFrame, content: Column, keep: KeepPolicy) -> DataFrame:
    """Sort duplicates together. ``content`` is recomputed after the shuffle to avoid shuffling each text twice."""
    id_order = _ID_ORDER[keep]("id")
    keyed_df = df.withColumns(
        {
            "opening": F.substring(content, 1, _SPLITTER_BYTES),
            "checksum": F.xxhash64(content),
        }
    )
    partitioned_df = keyed_df.repartitionByRange(
        "opening", "checksum", id_order
    ).withColumn("content", content)
    return partitioned_df.sortWithinPartitions(
        "opening", "checksum", "content", id_order
    )


def _compare_adjacent_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = TaskContext.get().partitionId() << 36
    for batch in filter(len, batches):
        content = batch["content"]
        checksum = batch["checksum"].to_numpy()
        is_run_start = np.r_[
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        ]
        run_starts = np.flatnonzero(is_run_start)
        run_sizes = np.diff(run_starts, append=len(batch))
        first_row_idx = run_starts.repeat(run_sizes)
        is_complete = (checksum != checksum[0]) & (checksum != checksum[-1])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "keep_id": batch["id"].take(first_row_idx),
                "content": content.take(
                    pa.array(first_row_idx, mask=is_complete | ~is_run_start)
                ),
                "group_size": run_sizes.repeat(run_sizes),
                "kept": is_run_start,
                "piece": pa.array(offset + first_row_idx, mask=is_complete),
            }
        )
        offset += len(batch)


def _find_duplicate_runs(sorted_df: DataFrame, row: Column) -> DataFrame:
    """Return each ``row`` with the first id and size of its run. Partial runs are numbered in sort order."""
    limit_batch_bytes(sorted_df.sparkSession)
    input_df = sorted_df.select(row.alias("row"), "id", "content", "checksum")
    schema = input_df.select("row", F.col("id").alias("keep_id")).schema.toNullable()
    schema = (
        schema.add("content", "binary")
        .add("group_size", "long")
        .add("kept", "boolean")
        .add("piece", "long")
    )
    return input_df.mapInArrow(_compare_adjacent_rows, schema)


def _merge_partial_runs(runs_df: DataFrame) -> DataFrame:
    # Range partition boundaries are non-deterministic, so materialize the runs before reusing them.
    runs_df = materialize(runs_df)
    partial_df = materialize(
        runs_df.filter(F.col("content").isNotNull()).select(
            "piece", "content", "keep_id", "group_size"
        )
    )
    groups_df = partial_df.groupBy("content").agg(
        F.min("piece").alias("first_piece"),
        F.min_by("keep_id", "piece").alias("first_id"),
        F.sum("group_size").alias("total"),
    )
    lookup_df = salted_join(
        partial_df.select("piece", "content"), groups_df.hint("merge"), ["content"]
    ).drop("content")
    is_first = F.col("kept") & (F.col("piece") == F.col("first_piece"))
    merged_df = runs_df.join(lookup_df, "piece").select(
        "row", "first_id", "total", is_first
    )
    return (
        runs_df.filter(F.col("piece").isNull())
        .select("row", "keep_id", "group_size", "kept")
        .union(merged_df)
    )


def find_duplicate_groups(
    documents: DataFrame,
    *,
    normalise: Normaliser | None = None,
    keep: KeepPolicy = "smallest",
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` flag and ``text_sha256`` for each input row.

    Texts are duplicates if they are byte-identical after ``normalise``, regardless of length. Null is
    treated as empty. Exactly one row per group is kept, even among identical rows: the one with the smallest
    or largest id according to ``keep``, nulls last. Empty input gives no rows, and other columns are ignored.
    """
    df = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    sorted_df = _sort_by_content(df, _dedup_key(F.col("text"), normalise), keep)
    groups_df = _merge_partial_runs(
        _find_duplicate_runs(
            sorted_df, F.struct("id", F.sha2("content", 256).alias("text_sha256"))
        )
    )
    return groups_df.select(
        F.col("row.id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        "row.text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    normalise: Normaliser | None = None,
    keep: KeepPolicy = "smallest",
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, unchanged.

    Full rows are carried through the sort to avoid joining back to the input.
    """
    df = documents.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    sorted_df = _sort_by_content(df, _dedup_key(F.col("row")[text], normalise), keep)
    return (
        _merge_partial_runs(
            _find_duplicate_runs(sorted_df, F.col("row")).filter("kept")
        )
        .filter("kept")
        .select("row.*")
    )

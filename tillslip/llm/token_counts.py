"""Count the tokens of each document in flat token files that have no index.

Files are split into blocks so that many tasks can read one large file. Each block is scanned independently
for the end-of-document token. A prefix scan over one summary row per block then computes how many
documents ended before each block, and where the document that continues into it started.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillslip.llm.storage import open_file, repartition_read_tasks
from tillslip.sources.scratch import materialize


def _scan(
    separator: int,
    token: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end positions, relative to the file. EOF ends an unterminated document."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        path, file_tokens, start = block.to_pylist()[0].values()
        count = min(block_tokens, file_tokens - start)
        with open_file(path) as file:
            tokens = np.frombuffer(
                file.read_at(count * token.itemsize, start * token.itemsize),
                token,
                count,
            )
        ends = start + np.flatnonzero(tokens == separator)
        if start + count == file_tokens and tokens[-1] != separator:
            ends = np.append(ends, file_tokens)
        if len(ends):
            yield pa.record_batch(
                {
                    **block.to_pydict(),
                    "ended": [len(ends)],
                    "last_end": ends[-1:],
                    "ends": [ends],
                }
            )


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 23
) -> DataFrame:
    """Return one row per document: ``path``, zero-based ``doc_no``, ``first_token``, ``n_tokens`` and ``terminated``.

    ``files`` has ``path`` and ``length`` columns, as returned by ``storage.list_files``. The files contain
    tokens of the NumPy type ``dtype``. Separators are not counted, so two consecutive separators produce an
    empty document. A document may span blocks but not files: tokens after a file's last separator form a
    document with ``terminated`` set to false. A truncated final token is ignored.

    Empty files, rows with nulls and empty input produce no documents. Duplicate paths are read once, and
    other columns are ignored.
    """
    token = np.dtype(dtype)
    if not np.iinfo(token).min <= separator <= np.iinfo(token).max:
        raise ValueError(
            f"tokens of type {dtype} cannot hold the separator {separator}"
        )
    file_sizes = files.groupBy("path").agg(
        F.expr(f"max(length) div {token.itemsize}").alias("file_tokens")
    )
    starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks = file_sizes.filter(
        F.col("path").isNotNull() & (F.col("file_tokens") > 0)
    ).withColumn("block", F.explode(starts))
    schema = "path string, file_tokens long, block long, ended long, last_end long, ends array<long>"
    scan = partial(_scan, separator, token, block_tokens)
    scanned = materialize(
        repartition_read_tasks(blocks, "path", "block").mapInArrow(scan, schema)
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned.select(
        "path",
        "block",
        F.coalesce(F.sum("ended").over(preceding_blocks), F.lit(0)).alias(
            "ended_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    bounds = F.posexplode(F.arrays_zip(previous_ends.alias("previous"), "ends")).alias(
        "place", "bounds"
    )
    documents = scanned.join(block_offsets, ["path", "block"]).select(
        "path", "file_tokens", "ended_before", bounds
    )
    return documents.select(
        "path",
        (F.col("ended_before") + F.col("place")).alias("doc_no"),
        (F.col("bounds.previous") + 1).alias("first_token"),
        (F.col("bounds.ends") - F.col("bounds.previous") - 1).alias("n_tokens"),
        (F.col("bounds.ends") < F.col("file_tokens")).alias("terminated"),
    )

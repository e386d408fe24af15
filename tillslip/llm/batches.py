"""Pass text to Python UDFs in size-limited Arrow batches, and split very long texts into chunks."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillslip.llm.columns import null_to_empty

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
PORTION_BYTES = 1 << 16

_WORD_END = re.compile(rb"\s|\Z")


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless the session already sets a limit.

    Intermediate arrays take many times the memory of the batch itself.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_texts(
    spark: SparkSession,
    text: str,
    compute: Callable[[list[bytes]], object],
    kind: pa.DataType,
) -> Column:
    """Apply ``compute`` as an Arrow UDF to batches of UTF-8 encoded text, treating nulls as empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(compute(texts.to_pylist()), kind)

    limit_batch_bytes(spark)
    return F.arrow_udf(process_batch, from_arrow_type(kind))(
        null_to_empty(text).cast("binary")
    )


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield the text in chunks split at word boundaries, to avoid holding all of its words in memory at once."""
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + PORTION_BYTES).start()
        yield text[start:end]
        start = end

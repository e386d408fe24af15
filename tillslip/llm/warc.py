"""Read unindexed web archives, splitting large files across tasks.

Files are split into byte ranges. Each range is scanned from a guessed record start to the first record past
its end. A payload can look like a record, so a guess is valid only if the previous scan ends at that offset.
One pass over a summary row per range validates the guesses and rescans any range whose guess was wrong.
Records are then read from the confirmed offsets, so the result does not depend on how the file was split.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillslip.llm.batches import BATCH_BYTES
from tillslip.llm.storage import repartition_read_tasks
from tillslip.llm.warc_format import FIELDS, guess_record_start, iter_records
from tillslip.sources.scratch import materialize

SPLIT_BYTES = 128 << 20

_FILE_END = 2**63 - 1
_RANGE_FIELDS = {"path": pa.string(), "start": pa.int64(), "end": pa.int64()}
_SCAN_SCHEMA = pa.schema(
    {**_RANGE_FIELDS, "next_start": pa.int64(), "records": pa.int64()}
)
_SPLIT_SCHEMA = pa.schema({**_RANGE_FIELDS, "first_record_no": pa.int64()})
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        **dict.fromkeys(FIELDS, pa.string()),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)


def _scan_range(path: str, start: int | None, end: int) -> dict:
    """Count the records in ``[start, end)`` and find the next record's offset. A file's last range needs no count."""
    scan = {
        "path": path,
        "start": start,
        "end": end,
        "next_start": _FILE_END,
        "records": 0,
    }
    if start is not None and end != _FILE_END:
        for offset, _ in iter_records(path, start):
            if offset is not None and offset >= end:
                return scan | {"next_start": offset}
            scan["records"] += 1
    return scan


def _scan_candidate_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path, start, end in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        yield pa.RecordBatch.from_pylist(
            [
                _scan_range(
                    path, guess_record_start(path, start, end) if start else 0, end
                )
            ],
            _SCAN_SCHEMA,
        )


def _resolve_splits(walks: pa.Table) -> pa.Table:
    """Chain one file's range scans from offset 0 into splits, skipping ranges in which no record starts."""
    splits, start, record_count = [], 0, 0
    for candidate in walks.sort_by("end").to_pylist():
        path, end = candidate["path"], candidate["end"]
        if start < end:
            splits.append(
                {
                    "path": path,
                    "start": start,
                    "end": end,
                    "first_record_no": record_count,
                }
            )
            scan = (
                candidate
                if candidate["start"] == start
                else _scan_range(path, start, end)
            )
            start = scan["next_start"]
            record_count = record_count + scan["records"]
    return pa.Table.from_pylist(splits, _SPLIT_SCHEMA)


def compute_splits(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Compute independently readable file splits, each covering the records that start in ``[start, end)``."""
    if split_bytes < 1:
        raise ValueError("a split needs at least one byte")
    last_byte = F.greatest(F.max("length").cast("long") - 1, F.lit(0)).alias(
        "last_byte"
    )
    file_bounds = files.where(F.col("path").isNotNull()).groupBy("path").agg(last_byte)
    range_starts = file_bounds.withColumn(
        "start", F.explode(F.sequence(F.lit(0), "last_byte", F.lit(split_bytes)))
    )
    next_start = F.col("start") + split_bytes
    end = F.when(next_start <= F.col("last_byte"), next_start).otherwise(_FILE_END)
    ranges = repartition_read_tasks(
        range_starts.select("path", "start", end.alias("end")), "path", "start"
    )
    scans = ranges.mapInArrow(_scan_candidate_ranges, from_arrow_schema(_SCAN_SCHEMA))
    return materialize(
        repartition_read_tasks(scans, "path")
        .groupBy("path")
        .applyInArrow(_resolve_splits, from_arrow_schema(_SPLIT_SCHEMA))
    )


def _read_split(
    path: str, start: int, end: int, first_record_no: int
) -> Iterator[dict]:
    for record_no, (offset, record) in enumerate(
        iter_records(path, start), first_record_no
    ):
        if offset is not None and offset >= end:
            return
        yield record | {"path": path, "record_no": record_no}


def _parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        for record in _read_split(**split):
            records.append(record)
            buffered_bytes += 1024 + len(record.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return one row per WARC record, including the ``status``, ``headers`` and ``payload`` of HTTP responses.

    ``files`` has ``path`` and ``length`` columns, as returned by ``storage.list_files``. Each task reads about
    ``split_bytes`` of a file that is uncompressed or gzipped per record. A gzip member is never split.

    Payloads are returned as archived, without decoding any transfer or content encoding. Missing or
    unparseable fields are null. A truncated record, a run of invalid data or a corrupt gzip member produces
    one row of type ``damaged``, and reading resumes at the next record. Null paths are ignored, files with a
    null length are not split, duplicate paths are read once, empty input returns no rows, and other columns
    are ignored.
    """
    splits = repartition_read_tasks(compute_splits(files, split_bytes), "path", "start")
    records = splits.mapInArrow(_parse_splits, from_arrow_schema(_RECORD_SCHEMA))
    # Hint a sort-merge join: Spark estimates the records' size from the small splits table and would broadcast them.
    return records.withColumn("warc_date", F.try_to_timestamp("warc_date")).hint(
        "merge"
    )

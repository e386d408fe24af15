"""The shared ``foreachBatch`` sink for streaming jobs, and helpers to replay stored rows through a job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillslip.sources.files import FileSystem
from tillslip.sources.lake import Lake
from tillslip.sources.scratch import create_temp_dir, scratch_scope
from tillslip.sources.table import Batch

Job = Callable[[DataFrame], DataStreamWriter]


def build_batch_writer(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], object],
) -> DataStreamWriter:
    """Build a writer that passes new or updated rows to ``process_batch``. The caller sets a trigger and starts it.

    On restart, Spark retries the incomplete micro-batch with the same batch id. Pass the
    ``Batch`` to each table write to get exactly-once semantics.
    """

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            process_batch(rows, Batch(name, batch_id))

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", lake.checkpoint_path(name)
    )
    return writer.foreachBatch(run_batch)


def read_file_stream(
    spark: SparkSession, inbox: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in ``inbox`` or its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(inbox)
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    rows: DataFrame,
    job: Job,
    order: Sequence[str],
    deliveries: int = 3,
    run: Callable[[DataStreamWriter], None] | None = None,
) -> None:
    """Replay stored rows through a job, range-partitioned by ``order`` into file deliveries of roughly equal size.

    The job stops after each delivery and resumes from its checkpoint, simulating scheduled runs.
    If given, ``run`` is called instead of ``catch_up`` for each delivery.
    """
    spark = rows.sparkSession
    temp_dir = create_temp_dir(spark, "replay")
    files_per_delivery = max(
        spark.sparkContext.defaultParallelism, len(rows.inputFiles()) // deliveries
    )
    partitioned_df = rows.repartitionByRange(deliveries * files_per_delivery, *order)
    deliveries_df = partitioned_df.withColumn(
        "delivery", F.floor(F.spark_partition_id() / files_per_delivery)
    )
    deliveries_df.write.partitionBy("delivery").parquet(f"{temp_dir}/held")

    fs = FileSystem(spark, temp_dir)
    inbox = f"{temp_dir}/inbox"
    for delivery_id in range(deliveries):
        if fs.exists(staging_dir := f"{temp_dir}/held/delivery={delivery_id}"):
            fs.move(staging_dir, f"{inbox}/{delivery_id}")
            (run or catch_up)(job(read_file_stream(spark, inbox, rows.schema)))

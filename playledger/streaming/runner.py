"""Run streaming queries and replay input tables as streams."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.inputs import Inputs, Source
from playledger.sources.scratch import cached, new_scratch_path
from playledger.sources.warehouse import Warehouse

MAX_ROWS_PER_FILE = 200_000
MAX_FILES_PER_BATCH = 1_000


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Pass each micro-batch and its ID to ``process_batch``, resuming from the job's checkpoint.

    Without a trigger ``interval`` such as ``"5 minutes"``, process all available data and return.
    The checkpoint is stored in the warehouse because the batch IDs in its tables depend on it.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.queryName(f"{warehouse.database}_{name}")
        .option("checkpointLocation", warehouse.folder(f"stream_progress/{name}"))
        .foreachBatch(process_cached_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_as_stream(
    spark: SparkSession, folder: str, name: str, batches: int = 3
) -> DataFrame:
    """Replay all rows of an input table, unchanged, in at least ``batches`` micro-batches.

    Batches are capped at ``MAX_FILES_PER_BATCH`` files, so a large table produces more batches.
    A file stream cannot split a file across batches, so a table with too few files is first copied,
    without a shuffle, into files small enough to use every core in each batch.
    """
    inputs = Inputs(folder)
    df = inputs.read(spark, name)
    if len(df.inputFiles()) < batches:
        scratch_dir = new_scratch_path(spark, name)
        rows_per_file = math.ceil(
            df.count() / (batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option(
            "maxRecordsPerFile", min(rows_per_file, MAX_ROWS_PER_FILE)
        ).parquet(scratch_dir)
        inputs = Inputs(folder, {name: [Source(scratch_dir)]})
    num_files = len(inputs.read(spark, name).inputFiles())
    return inputs.stream(
        spark, name, min(math.ceil(num_files / batches), MAX_FILES_PER_BATCH)
    )

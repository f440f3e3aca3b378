"""File stream sources, and a sink that applies each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinfold.session import new_intermediate_path, steps_released
from twinfold.sources.store import Change, TableStore
from twinfold.sources.tables import SCHEMAS


def read_table_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of the given input table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def start_store_stream(
    stream_df: DataFrame,
    store: TableStore,
    job: str,
    build_changes: Callable[[DataFrame], Mapping[str, Change]],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits ``build_changes(batch_df)`` to ``store`` for each micro-batch.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it
    processes the available data and stops. Each commit records its batch id, so a batch replayed
    after a restart is not applied twice. The streaming checkpoint is kept under the store's root.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful batch must be consumed even when it is a replay. Reading it back through the
        # store's session also restores adaptive query execution, which stateful streams disable.
        with steps_released(store.spark):
            staging_path = new_intermediate_path(store.spark)
            batch_df.write.parquet(staging_path)
            last_batch_id = store.progress(job)
            if last_batch_id is None or batch_id > last_batch_id:
                staged_df = store.spark.read.schema(batch_df.schema).parquet(
                    staging_path
                )
                store.commit(build_changes(staged_df), progress={job: batch_id})

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{job}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )

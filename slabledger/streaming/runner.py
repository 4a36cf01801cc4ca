"""Write a stream to the warehouse with exactly-once semantics.

Spark may replay a micro-batch after a restart. Each batch is committed as a warehouse run named
after the stream and the batch id, so a replayed batch is detected and skipped.

No stream uses Spark's state store. State lives in warehouse tables that are committed with each
batch, and a batch reads only the rows for its own keys.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from slabledger.sources.warehouse import Run, Table, Warehouse, series_run_id


def run_stream(
    stream_df: DataFrame,
    stream_name: str,
    warehouse: Warehouse,
    handle_batch: Callable[[DataFrame, str], object],
    output_tables: Iterable[Table],
    trigger_interval: str | None = None,
) -> None:
    """Call `handle_batch(batch_df, run_id)` for each micro-batch, checkpointing in the warehouse.

    Small writes to `output_tables` are compacted as they accumulate. By default this processes the
    available files and returns. With a `trigger_interval`, such as '5 minutes', it polls for new
    files until it is stopped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids are unique only within a checkpoint, and the query id identifies the checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle_batch(batch_df, series_run_id(f"{stream_name}-{query_id[:8]}", batch_id))
        warehouse.merge_small_writes(output_tables)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/_progress/{stream_name}"
        )
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_transactional_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    batch_fn: Callable[[Run, DataFrame], object],
    output_tables: list[Table],
    trigger_interval: str | None = None,
) -> None:
    """Commit `batch_fn(run, batch_df)` per micro-batch. The first output table names the stream."""

    def handle_batch(batch_df: DataFrame, run_id: str) -> None:
        warehouse.run_once(run_id, batch_fn, batch_df)

    run_stream(
        stream_df,
        output_tables[0].name,
        warehouse,
        handle_batch,
        output_tables,
        trigger_interval,
    )

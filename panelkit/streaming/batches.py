"""Exactly-once writes from a stream to a monthly table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from panelkit.runtime import materialize
from panelkit.sources.versions import MonthlyTable


def build_monthly_table_writer(
    stream_df: DataFrame,
    table: MonthlyTable,
    transform: Callable[[DataFrame, int], DataFrame],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that overwrites the months returned by ``transform(batch_df, batch_id)`` for each micro-batch.

    The batch ID is used as the table version, so a batch replayed after a restart is skipped if its version is
    already committed. The stream's checkpoint is therefore stored with the table, and the two must stay together.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, because evaluating the batch is what commits the streaming state.
        batch_df = materialize(batch_df)
        if not table.has_version(batch_id):
            table.replace_months(transform(batch_df, batch_id), version=batch_id)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{table.path}/_stream"
    )
    return writer.foreachBatch(write_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. To run continuously, call ``start()`` on the writer instead."""
    writer.trigger(availableNow=True).start().awaitTermination()

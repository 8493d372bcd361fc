"""Starting a streaming query that writes to a catalog table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarnhouse import storage
from tarnhouse.catalog import Table
from tarnhouse.catalog.table import IDENTITY_PROPERTY
from tarnhouse.errors import UnsafeWrite


def start_stream(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
    source: str = "main",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `stream` and its batch id to `write_batch`.

    With a trigger interval `every`, such as "1 minute", the query runs until stopped; otherwise it
    ends after processing all available data. Checkpoints are stored in the warehouse, per `table`
    and `source`. A restart may replay the last micro-batch with the same id, so `write_batch` must
    be idempotent.
    """
    checkpoint_uri = storage.child_uri(
        table.namespace_location, "_streams", table.name, source
    )
    _require_same_table(table, checkpoint_uri)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(write_batch).trigger(**trigger)
    return writer.start(outputMode=output_mode, checkpointLocation=checkpoint_uri)


def _require_same_table(table: Table, checkpoint_uri: str) -> None:
    """Reject a checkpoint left over from a dropped or rebuilt table.

    Resuming from it would skip rows that were never written to the new table.
    """
    identity_uri = f"{checkpoint_uri}.table"
    identity = table.describe().properties.get(IDENTITY_PROPERTY, "")
    stored_identity = storage.read_text(table.spark, identity_uri)
    if stored_identity == identity:
        return
    if stored_identity is not None and storage.has_content(table.spark, checkpoint_uri):
        raise UnsafeWrite(
            f"{checkpoint_uri} belongs to an earlier {table}, which was dropped or rebuilt; to load it "
            "all again, remove that folder and truncate the table's side tables"
        )
    storage.replace_text(table.spark, identity_uri, identity)

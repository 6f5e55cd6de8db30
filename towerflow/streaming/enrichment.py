"""Enrichment that follows edits of the user table while the stream runs.

A stream-static join plans its static side once, when the query starts: a
Parquet user table keeps the file listing it had then.  Here each micro-batch
instead calls ``read_users()`` and joins against what it returns, so an edit
saved to the user table applies to every event processed after it.  Enriched
rows go to a batch-keyed table, so a replayed micro-batch replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from towerflow.operators.enrich import ENRICHED_COLUMNS, enrich
from towerflow.sinks.tables import BatchKeyedTable


def enrich_each_batch(
    read_users: Callable[[], DataFrame], table: BatchKeyedTable
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: join the batch to freshly read users, write it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(enrich(batch, read_users()).select(*ENRICHED_COLUMNS), batch_id)

    return write


def start_fresh_enrichment(
    events: DataFrame,
    read_users: Callable[[], DataFrame],
    table: BatchKeyedTable,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich a stream of decoded events against the user table as of each micro-batch."""
    writer = (
        events.writeStream.foreachBatch(enrich_each_batch(read_users, table))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()

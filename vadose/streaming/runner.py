"""Start streaming queries that write their micro-batches to stored tables.

For bounded key spaces, such as sensors, Spark's state store holds the result. Keys such as sensor-days are unbounded:
readings can arrive months late and must not be dropped, so no watermark could ever evict their state. For these, each
micro-batch appends only its own rows to a stored table. Spark replays an interrupted batch with the same batch ID, and
table writes are idempotent per load ID, which gives exactly-once semantics.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vadose.storage import read_text


def start_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, str], None],
    root: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process all available data and stop, or keep running if given a trigger ``interval`` such as "1 minute".

    The checkpoint is stored under ``root``, next to the output tables. ``handle_batch`` receives each micro-batch with
    a load ID built from the query ID and batch ID, so it can't collide with a backfill or another query's batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(read_text(f"{root}/progress/metadata"))["id"]
        handle_batch(batch, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", f"{root}/progress")
        .trigger(**trigger)
        .start()
    )

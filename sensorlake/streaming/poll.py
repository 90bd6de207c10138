"""Poll ingest on newly landed poll runs.

Each landed file holds whole runs (all attempts of a run arrive together),
so a micro-batch can pick first usable attempts on its own. The device
catalog is re-read per batch. Readings are added to the readings store that all
reads use, once even if a batch is replayed. Run continuously with a processing-time trigger matching the poll
interval, or on a schedule with ``availableNow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.operators import poll
from sensorlake.sources.storage import append_batch
from sensorlake.sources.tables import read_table
from sensorlake.streaming.rate_limit import file_stream
from sensorlake.streaming.sinks import decided_once, write_batch


def start_stream_poll_ingest(spark: SparkSession, source_dir: str, catalog_location: str,
                             store: str, out_dir: str, checkpoint: str,
                             processing_time: str | None = None,
                             files_per_batch: int | None = None) -> StreamingQuery:
    """Start the poll stream into the readings store at ``store``.

    ``out_dir`` gets the table ``stored``: which response gave which reading.
    """
    stream = file_stream(spark, files_per_batch).schema(schemas.POLL_RESPONSES).parquet(source_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        devices = read_table(spark, catalog_location, "devices")
        readings = decided_once(poll.ingest_poll_responses(batch, devices), batch_id, f"{out_dir}/chosen")
        stored = append_batch(spark, readings, "response_id", store, f"{out_dir}/{batch_id}")
        write_batch(stored.select("response_id", "run_id", "reading_id"), batch_id, f"{out_dir}/stored")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()

"""Continuous push ingest.

Messages landed as files are read as a stream and routed per micro-batch
against the catalog as it is at that moment (the allowlist and devices are
re-read for every batch), with a rate limit that counts over batches. Accepted
readings are added to the readings store that all reads use; rejects go to a
quarantine. A batch is decided once: a replay after a failure follows that
decision and adds only what is missing. No watermark drops a message, however
late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import ingest
from sensorlake.plans.params import MAX_BYTES, RATE_LIMIT
from sensorlake.sources.storage import append_batch
from sensorlake.sources.tables import read_tables
from sensorlake.streaming.rate_limit import counted_earlier, message_stream
from sensorlake.streaming.sinks import decided_once, write_batch


def ingest_batch(batch: DataFrame, batch_id: int, catalog_location: str, store: str, out_dir: str,
                 limit: int = RATE_LIMIT, max_bytes: int = MAX_BYTES) -> None:
    """Decide one micro-batch, add its accepted readings to ``store`` and the rest to the quarantine."""
    spark = batch.sparkSession
    allowlist, devices = read_tables(spark, catalog_location, "allowlist", "devices")
    earlier = counted_earlier(batch, batch_id, f"{out_dir}/rate-counts", max_bytes)
    routed = decided_once(ingest.route(batch, allowlist, devices, limit, max_bytes, earlier), batch_id, f"{out_dir}/outcomes")
    stored = append_batch(spark, ingest.accepted_readings(routed), "message_id", store, f"{out_dir}/{batch_id}")
    write_batch(stored.select("message_id", "reading_id", "ts_defaulted"), batch_id, f"{out_dir}/accepted")
    write_batch(ingest.rejected_messages(routed), batch_id, f"{out_dir}/quarantine")


def start_stream_ingest(spark: SparkSession, source_dir: str, catalog_location: str, store: str,
                        out_dir: str, checkpoint: str, limit: int = RATE_LIMIT,
                        max_bytes: int = MAX_BYTES, available_now: bool = True,
                        processing_time: str | None = None,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Start the ingest stream into the readings store at ``store``.

    ``out_dir`` gets the tables ``accepted`` (which message gave which reading),
    ``quarantine``, ``outcomes`` (every message) and ``rate-counts``.
    """
    writer = (message_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, catalog_location, store, out_dir, limit, max_bytes))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=available_now)
    return writer.start()


def stream_rate_limit_to(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         limit: int = RATE_LIMIT, max_bytes: int = MAX_BYTES,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Run only the limiter: ``message_id, admitted`` in ``<out_dir>/admitted``, per batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        short = batch.select("message_id", "client_ip", "received_at", "content_length")
        earlier = counted_earlier(short, batch_id, f"{out_dir}/rate-counts", max_bytes)
        write_batch(ingest.rate_limit(short, limit, max_bytes, earlier).select("message_id", "admitted"),
                    batch_id, f"{out_dir}/admitted")

    return (message_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

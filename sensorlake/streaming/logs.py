"""Follow landed log files and tag each line as it arrives.

The file source picks up new files (not appends to a file already read);
the Parquet sink's commit log and the checkpoint make the output exactly
once across restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.monitoring import parse_logs
from sensorlake.streaming.rate_limit import file_stream


def start_stream_log_events(spark: SparkSession, source_dir: str, out_dir: str,
                            checkpoint: str, processing_time: str | None = None,
                            files_per_batch: int | None = None
                            ) -> StreamingQuery:
    lines = file_stream(spark, files_per_batch).option("lineSep", "\n").text(source_dir)
    writer = (parse_logs(lines).writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()

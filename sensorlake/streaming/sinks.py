"""Idempotent micro-batch writes.

``foreachBatch`` is at-least-once: after a failure Spark replays the last
micro-batch with the same id. Each batch has a ``batch_id=<n>`` folder of its
own that a write replaces as a whole, so nothing of a first attempt is left,
even if the replay has fewer rows or none. What is added to a shared table is
decided once instead, and a replay follows the first decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorlake.sources.storage import exists


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch as ``<path>/batch_id=<n>``, replacing what a first attempt wrote."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def decided_once(df: DataFrame, batch_id: int, path: str) -> DataFrame:
    """``df`` as the first attempt at this micro-batch computed and wrote it.

    A replay may see another catalog; it still gets the rows of the first attempt.
    """
    folder = f"{path}/batch_id={batch_id}"
    if not exists(df.sparkSession, f"{folder}/_SUCCESS"):
        write_batch(df, batch_id, path)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

"""The readings store: Parquet partitioned by ``version`` and ``reading_date``.

Date partitions let time-bounded queries prune whole folders and let
retention rewrite only the dates it changes. Within a date, files are sized by
adaptive execution and sorted by device and time, so the Parquet statistics
on ``device_id`` and ``ts`` skip row groups.

Nothing stored is ever overwritten or removed. Rewritten dates go to a new
version, and a line for each in the table ``<store>-versions``, written as one file,
makes them count instead of the older versions. A rewrite that is interrupted
before that changes nothing.
"""

from __future__ import annotations

import json
import threading
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.tables import read_store, with_reading_date

STORE_COLUMNS = ["reading_id", "device_id", "ts", "encoded_data", "reading_date"]
VERSIONS = "version int, reading_date date, replaced boolean"
_WRITER = threading.RLock()


def one_at_a_time(job):
    """Let jobs and streams of one application that write to stores take turns."""
    @wraps(job)
    def wait(*args, **kwargs):
        with _WRITER:
            return job(*args, **kwargs)

    return wait


def _laid_out(readings: DataFrame) -> DataFrame:
    rows = readings if "reading_date" in readings.columns else with_reading_date(readings)
    # Rebalancing by date lets adaptive execution split a date that holds a
    # large share of the rows over several tasks (one file each) and coalesce
    # small dates, so neither a hot date nor many cold ones make bad files.
    return (rows.select(*STORE_COLUMNS)
            .hint("rebalance", "reading_date")
            .sortWithinPartitions("reading_date", "device_id", "ts"))


def write_readings_store(readings: DataFrame, path: str) -> None:
    """Create a new store at ``path`` from readings (fails if it already exists)."""
    _laid_out(readings).write.mode("errorifexists").partitionBy("reading_date").parquet(f"{path}/version=0")


@one_at_a_time
def append_to_store(readings: DataFrame, path: str) -> None:
    """Append rows; nothing is deduplicated."""
    version = max(_versions(readings.sparkSession, path)[0].values(), default=0)
    _laid_out(readings).write.mode("append").partitionBy("reading_date").parquet(f"{path}/version={version}")


def _versions(spark: SparkSession, path: str) -> tuple[dict[str, int], set[int]]:
    """The first version that counts for each rewritten date, and versions that were never finished.

    Holds a line for each date and rewrite, so its size follows the calendar, not the readings.
    """
    lines = spark.read.schema(VERSIONS).parquet(f"{path}-versions").collect() if exists(spark, f"{path}-versions") else []
    first = {}
    for line in lines:
        if line.replaced:
            day = str(line.reading_date or "")
            first[day] = max(line.version, first.get(day, 0))
    return first, {line.version for line in lines} - {line.version for line in lines if line.replaced}


def write_version(spark: SparkSession, path: str, rows: DataFrame) -> int:
    """Write ``rows``, laid out as they should be stored, as a new version that doesn't count yet."""
    notes = f"{path}-versions"
    version = 1 + (max_or_zero(spark.read.schema(VERSIONS).parquet(notes), "version") if exists(spark, notes) else 0)
    # Noted first, so that no later rewrite takes the number of one that was interrupted.
    write_table(spark.createDataFrame([(version, None, False)], VERSIONS).coalesce(1), notes, "append")
    rows.write.mode("errorifexists").partitionBy("reading_date").parquet(f"{path}/version={version}")
    return version


def switch_dates(spark: SparkSession, path: str, version: int, dates: list) -> None:
    """From now on, only ``version`` and later ones count for ``dates``; one without rows in them is gone."""
    write_table(spark.createDataFrame([(version, day, True) for day in dates], VERSIONS).coalesce(1), f"{path}-versions", "append")


@one_at_a_time
def replace_dates(spark: SparkSession, path: str, rows: DataFrame, dates: list) -> None:
    """Let ``rows`` take the place of all that the store holds for ``dates``."""
    switch_dates(spark, path, write_version(spark, path, _laid_out(rows)), dates)


def open_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's rows that count, with ``reading_date`` discovered from the folders.

    Which folders count is decided while planning, from their names alone.
    """
    first, unfinished = _versions(spark, path)
    rows = read_store(spark, path)
    if first:
        starts = F.from_json(F.lit(json.dumps(first)), "map<string,int>")
        start = F.try_element_at(starts, F.coalesce(F.col("reading_date").cast("string"), F.lit("")))
        rows = rows.where(F.col("version") >= F.coalesce(start, F.lit(0)))
    if unfinished:
        rows = rows.where(~F.col("version").isin(*unfinished))
    return rows.drop("version")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` in the shared work folder and read it back.

    Cuts the lineage: later steps read the written rows instead of recomputing
    them, and a lost executor costs only the tasks it was running.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def max_or_zero(df: DataFrame, column: str) -> int:
    """The greatest value of a numeric column, 0 for an empty table (one scalar)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def add_missing(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Append to a table the rows whose key it doesn't hold yet, so that a retry adds nothing twice."""
    if exists(spark, path):
        rows = rows.join(spark.read.schema(rows.schema).parquet(path).select(*key), key, "left_anti")
    write_table(rows, path, "append")


@one_at_a_time
def reserve_ids(spark: SparkSession, store: str, batch: str, n: int) -> tuple[int, bool]:
    """The first of ``n`` reading ids for ``batch``, and whether it was tried before.

    Reservations are noted in the table ``<store>-ids``: a retried batch gets its
    ids again, and only the first reservation searches the store for its
    greatest id. All that adds to a store must take its ids here.
    """
    notes, columns = f"{store.rstrip('/')}-ids", "batch string, first_id bigint, next_id bigint"
    free = None
    if exists(spark, notes):
        noted = spark.read.schema(columns).parquet(notes)
        free, mine = noted.agg(F.max("next_id"), F.max(F.when(F.col("batch") == batch, F.col("first_id")))).first()
        if mine is not None:
            return mine, True
    if free is None:
        free = (max_or_zero(open_store(spark, store), "reading_id") if exists(spark, store) else 0) + 1
    write_table(spark.createDataFrame([(batch, free, free + n)], columns).coalesce(1), notes, "append")
    return free, False


def append_once(spark: SparkSession, rows: DataFrame, store: str, first_id: int, retried: bool) -> None:
    """Append a batch's rows; of a retried batch those that an earlier try didn't store.

    Only then is the store read, and of it only ids from ``first_id`` on.
    """
    if retried and exists(spark, store):
        stored = open_store(spark, store).where(F.col("reading_id") >= first_id).select("reading_id")
        rows = rows.join(stored, "reading_id", "left_anti")
    append_to_store(rows, store)


def append_batch(spark: SparkSession, rows: DataFrame, source_id: str, store: str, batch: str) -> DataFrame:
    """Append rows under new reading ids, in the order of ``source_id``; return them with ``reading_id``.

    A retried batch has to bring the same rows, and adds only what is missing.
    """
    low, high = rows.agg(F.min(source_id), F.max(source_id)).first()
    if low is None:
        return rows.withColumn("reading_id", F.lit(None).cast("bigint"))
    first, retried = reserve_ids(spark, store, batch, high - low + 1)
    numbered = rows.withColumn("reading_id", F.col(source_id) - low + first)
    append_once(spark, numbered.select("reading_id", "device_id", "ts", "encoded_data"), store, first, retried)
    return numbered


# Compaction ----------------------------------------------------------------

def files_per_date(spark: SparkSession, path: str) -> DataFrame:
    """``reading_date, readings, files, bytes, largest``: what the store holds of each date. Reads no column."""
    files = (open_store(spark, path).select("reading_date", "_metadata.file_path", "_metadata.file_size")
             .groupBy("reading_date", "file_path").agg(F.count("*").alias("n"), F.first("file_size").alias("size")))
    return files.groupBy("reading_date").agg(F.sum("n").alias("readings"), F.count("*").alias("files"),
                                             F.sum("size").alias("bytes"), F.max("size").alias("largest"))


def _contents(rows: DataFrame) -> list:
    """Per date the number of rows and a sum over their contents, which tell a lost or changed row."""
    digest = F.xxhash64("reading_id", "device_id", "ts", "encoded_data").cast("decimal(38,0)")
    return sorted(rows.groupBy("reading_date").agg(F.count("*").alias("n"), F.sum(digest).alias("digest")).collect(), key=str)


@one_at_a_time
def compact(spark: SparkSession, path: str, target_bytes: int) -> bool:
    """Rewrite dates with more files than their size asks for, or with far too large ones; False if there are none.

    A date that fits in ``target_bytes`` is written by one task, so it always ends in one file; a
    larger one is spread over as many tasks as it gets files. Raises before anything counts if a reading was lost or changed.
    """
    ragged = files_per_date(spark, path).where(
        (F.col("files") > F.ceil(F.col("bytes") / target_bytes)) | (F.col("largest") > 2 * target_bytes)).collect()
    if not ragged:
        return False
    # Small dates share tasks, but all cores get some.
    room = min(target_bytes, sum(date.bytes for date in ragged) // spark.sparkContext.defaultParallelism)
    places, task, filled = [], 0, 0
    for date in sorted(ragged, key=lambda r: str(r.reading_date)):
        parts = -(-date.bytes // target_bytes)
        if filled and (parts > 1 or filled + date.bytes > room):
            task, filled = task + 1, 0
        places.append((date.reading_date, task, parts))
        filled += date.bytes
        if parts > 1:
            task, filled = task + parts, 0
    dates = [date.reading_date for date in ragged]
    place = spark.createDataFrame(places, "_date date, _task int, _parts int")
    old = open_store(spark, path).join(place, F.col("reading_date").eqNullSafe(F.col("_date")))
    spread = F.col("_task") + F.pmod(F.xxhash64("reading_id"), F.col("_parts")).cast("int")
    rows = (old.repartitionById(task + 1, spread).select(*STORE_COLUMNS)
            .sortWithinPartitions("reading_date", "device_id", "ts"))
    version = write_version(spark, path, rows)
    written = read_store(spark, path).where(F.col("version") == version)
    if _contents(written) != _contents(old):
        raise RuntimeError(f"compaction of {path} lost or changed readings; the store is as it was")
    switch_dates(spark, path, version, dates)
    return True

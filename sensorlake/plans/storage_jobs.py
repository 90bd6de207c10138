"""Jobs that write: ingest into the readings store, retention, exports, catalog loads.

Jobs on readings work on the store whose path they are given: ingest writes
only new rows, retention only rewrites dates that change. Scratch files go to
a work folder; logs and quarantines that should last have paths of their own.

Intermediate results that feed several writes are staged once as Parquet in
the work folder, which cuts the lineage: later steps read the staged rows
instead of recomputing them, and no step depends on executor-local state.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.timeutil import as_timestamp
from sensorlake.operators import catalog, daily_summary, ingest, percentiles, poll, quality, retention, timeseries
from sensorlake.plans.params import DEFAULT_AS_OF, MAX_BYTES, RATE_LIMIT
from sensorlake.session import new_work_dir
from sensorlake.sources import storage
from sensorlake.sources.tables import check_stored_schema, read_table, read_tables, with_reading_date


# Scanning ------------------------------------------------------------------

def scan_tables(spark: SparkSession, location: str) -> DataFrame:
    """Read the six stored tables under their declared schemas; return the
    readings with the ``reading_date`` that partitions them.

    A missing table, a missing column, a changed type or a file that can't be read fails
    here, before any job runs on a partial catalog.
    """
    for name in (*schemas.CATALOG_TABLES, "readings"):
        check_stored_schema(spark, location, name)
    for name in schemas.CATALOG_TABLES:
        read_table(spark, location, name).write.format("noop").mode("overwrite").save()
    return with_reading_date(read_table(spark, location, "readings"))


def _id_range(df: DataFrame, column: str) -> tuple[int, int]:
    """The least and greatest id; 0 and -1 for an empty table."""
    return df.agg(F.coalesce(F.min(column), F.lit(0)), F.coalesce(F.max(column), F.lit(-1))).first()


# Push ingest ---------------------------------------------------------------

def ingest_messages_into(spark: SparkSession, store: str, messages: DataFrame,
                         allowlist: DataFrame, devices: DataFrame, work: str,
                         limit: int = RATE_LIMIT, max_bytes: int = MAX_BYTES,
                         quarantine: str | None = None, batch: str | None = None, as_of=None) -> DataFrame:
    """Route messages, append accepted readings to ``store``, quarantine the rest.

    Rejects are appended to ``quarantine``, by default a folder in ``work``.
    Returns the accepted rows (``message_id, device_id, ts, encoded_data,
    ts_defaulted``). Readings without any time are stored with ``as_of``, if
    given. A ``batch`` that failed is run again under its name, with a new
    ``work`` folder, and adds only what is missing. Raises when accepted plus
    quarantined rows differ from the input count.
    """
    routed = storage.staged(spark, ingest.route(messages, allowlist, devices, limit, max_bytes),
                            f"{work}/routed")
    accepted = ingest.accepted_readings(routed)
    rejected = ingest.rejected_messages(routed)
    low, high = _id_range(messages, "message_id")
    first, again = storage.reserve_ids(spark, store, batch or work, high - low + 1)
    ts = F.coalesce("ts", F.lit(as_timestamp(as_of))) if as_of else F.col("ts")
    new_rows = accepted.select((F.col("message_id") - low + first).alias("reading_id"),
                               "device_id", ts.alias("ts"), "encoded_data")
    storage.append_once(spark, new_rows, store, first, again)
    if again:
        storage.add_missing(spark, rejected, quarantine or f"{work}/quarantine", ["message_id"])
    else:
        storage.write_table(rejected, quarantine or f"{work}/quarantine", "append")
    n_in = messages.count()
    n_ok = accepted.count()
    n_bad = rejected.count()
    if n_ok + n_bad != n_in:
        raise RuntimeError(f"ingest lost messages: {n_ok} accepted + {n_bad} rejected != {n_in}")
    return accepted


# Poll ingest ---------------------------------------------------------------

def ingest_poll_into(spark: SparkSession, store: str, poll_responses: DataFrame,
                     devices: DataFrame, work: str, poll_log: str | None = None) -> DataFrame:
    """Append readings of poll runs to ``store``, and polled devices without one to ``poll_log``."""
    attempts = storage.staged(spark, poll.first_usable_attempts(poll_responses), f"{work}/attempts")
    readings = storage.staged(spark, poll.readings_of_attempts(attempts, devices), f"{work}/poll-readings")
    storage.append_batch(spark, readings, "response_id", store, work)
    missed = poll.poll_outcomes(poll_responses, devices, attempts).where(~F.col("stored"))
    storage.write_table(missed, poll_log or f"{work}/poll-log", "append")
    return readings


# Both feeds ----------------------------------------------------------------

def ingest_both_feeds(spark: SparkSession, store: str, messages: DataFrame, poll_responses: DataFrame,
                      allowlist: DataFrame, devices: DataFrame, logs: str, batch: str) -> DataFrame:
    """Store a batch of push messages and poll responses, then return every device's current values.

    Rejected messages go to the table ``quarantine`` in the folder ``logs``,
    polled devices without a reading to ``poll_misses``. A batch that failed
    half-way is run again under the same name and adds only what is missing.
    New reading ids follow the store's greatest: pushed rows by message id,
    then polled rows by response id.
    """
    work = new_work_dir(spark, "feeds")
    routed = storage.staged(spark, ingest.route(messages, allowlist, devices), f"{work}/routed")
    low, high = _id_range(messages, "message_id")
    lowest, highest = _id_range(poll_responses, "response_id")
    first, again = storage.reserve_ids(spark, store, batch, high - low + 1 + highest - lowest + 1)
    pushed = ingest.accepted_readings(routed).select(
        (F.col("message_id") - low + first).alias("reading_id"), "device_id", "ts", "encoded_data", F.lit("push").alias("feed"))
    attempts = storage.staged(spark, poll.first_usable_attempts(poll_responses), f"{work}/attempts")
    polled = poll.readings_of_attempts(attempts, devices).select(
        (F.col("response_id") - lowest + first + high - low + 1).alias("reading_id"), "device_id", "ts", "encoded_data",
        F.lit("poll").alias("feed"))
    new = storage.staged(spark, pushed.unionByName(polled), f"{work}/new")
    storage.append_once(spark, new.drop("feed"), store, first, again)
    name = F.lit(batch).alias("batch")
    storage.add_missing(spark, ingest.rejected_messages(routed).select("*", name), f"{logs}/quarantine", ["batch", "message_id"])
    missed = poll.poll_outcomes(poll_responses, devices, attempts).where(~F.col("stored")).select("*", name)
    storage.add_missing(spark, missed, f"{logs}/poll_misses", ["batch", *poll.POLL_KEY])
    return timeseries.current_values(storage.open_store(spark, store), new, devices)


def replay_quarantine(spark: SparkSession, store: str, quarantine: str, messages: DataFrame, allowlist: DataFrame,
                      devices: DataFrame, aliases: DataFrame, logs: str, batch: str) -> DataFrame:
    """Retry quarantined messages of unrecognised devices under their catalog codes; store those that pass.

    Messages stored leave the quarantine: they are listed in the table
    ``released`` in ``logs``, and :func:`still_quarantined` leaves them out, as
    do later replays. Run a replay that failed again under the same name.
    """
    held = still_quarantined(spark, quarantine, logs)
    retried = storage.staged(spark, ingest.retry_unrecognised(held, messages, allowlist, devices, aliases),
                             f"{new_work_dir(spark, 'replay')}/retried")
    accepted = retried.where("retry_outcome = 'accepted'")
    low, high = _id_range(messages, "message_id")
    first, again = storage.reserve_ids(spark, store, batch, high - low + 1)
    storage.append_once(spark, accepted.select((F.col("message_id") - low + first).alias("reading_id"), "device_id", "ts",
                                               "encoded_data"), store, first, again)
    storage.add_missing(spark, accepted.select("message_id"), f"{logs}/released", ["message_id"])
    return retried


def still_quarantined(spark: SparkSession, quarantine: str, logs: str) -> DataFrame:
    """The quarantine's rows without those that a replay has stored since."""
    held = spark.read.parquet(quarantine)
    if storage.exists(spark, f"{logs}/released"):
        held = held.join(spark.read.schema("message_id bigint").parquet(f"{logs}/released"), "message_id", "left_anti")
    return held


# Retention -----------------------------------------------------------------

@storage.one_at_a_time
def apply_retention_to_store(spark: SparkSession, store: str, as_of, work: str,
                             policy=retention.DEFAULT_POLICY) -> dict[int, int]:
    """Thin the store in place and return the rows each pass removed.

    Only partitions up to the first cutoff's date are read (partition
    pruning). Times and ids alone tell how many rows of each date survive (one
    row per date and pass, so bounded by the calendar, not the data). Payloads are
    read only of weeks in which a date changes, and only those dates are
    rewritten, so a second run with the same ``as_of`` writes nothing.
    """
    first_cutoff = as_timestamp(as_of) - dt.timedelta(days=policy[0].older_than_days)
    history = storage.open_store(spark, store).where(
        F.col("reading_date") <= F.lit(first_cutoff.date()))
    rest, tiered = retention.split_tiered(history, as_of, policy)
    old_per_date = {r.reading_date: r.n for r in tiered.groupBy("reading_date").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    times = tiered.select("reading_id", "device_id", "ts", "reading_date")
    counts = storage.staged(spark, retention.tiered_survivors(times, as_of, policy)
                            .groupBy("reading_date", "removed_by").agg(F.count(F.lit(1)).alias("n")),
                            f"{work}/survivors-per-date").collect()
    kept_per_date = {r.reading_date: r.n for r in counts if r.removed_by is None}
    removed_by_pass = {i: sum(r.n for r in counts if r.removed_by == i) for i in range(len(policy))}
    removed_by_pass[0] = sum(old_per_date.values()) - sum(r.n for r in counts)
    changed = sorted(d for d, n in old_per_date.items() if n > kept_per_date.get(d, 0))
    if not changed:
        return removed_by_pass
    in_changed = F.col("reading_date").isin(*changed)
    # Whether a row survives depends on its device's other rows of the same week at most.
    mondays = {d - dt.timedelta(days=d.weekday()) for d in changed}
    in_weeks = F.col("reading_date").isin(*sorted(d for d in old_per_date if d - dt.timedelta(days=d.weekday()) in mondays))
    kept = retention.tiered_survivors(tiered.where(in_weeks), as_of, policy).where(F.col("removed_by").isNull() & in_changed)
    new_content = rest.where(in_changed).unionByName(kept.select(*storage.STORE_COLUMNS))
    storage.replace_dates(spark, store, new_content, changed)
    return removed_by_pass


def run_nightly_maintenance(spark: SparkSession, store: str, as_of=DEFAULT_AS_OF,
                            log: str | None = None) -> DataFrame:
    """Count and thin the store in place with one ``as_of``; report the counts.

    A line with them is appended to the text files in ``log``, if given.
    """
    work = new_work_dir(spark, "nightly")
    as_of = as_timestamp(as_of)
    before = storage.open_store(spark, store).count()
    removed = apply_retention_to_store(spark, store, as_of, f"{work}/pass")
    after = storage.open_store(spark, store).count()
    hourly, daily, weekly = removed[0], removed[1], removed[2]
    if before - hourly - daily - weekly != after:
        raise RuntimeError("retention counts do not add up")
    row = (as_of, before, hourly, daily, weekly, after)
    report = spark.createDataFrame([row], "as_of timestamp_ntz, total_before bigint, "
                                          "hourly_deleted bigint, daily_deleted bigint, "
                                          "weekly_deleted bigint, total_after bigint")
    line = (f"[{as_of:%Y-%m-%d %H:%M:%S}] Cleanup completed: before={before} "
            f"hourly_deleted={hourly} daily_deleted={daily} weekly_deleted={weekly} after={after}")
    if log:
        spark.createDataFrame([(line,)], "value string").write.mode("append").text(log)
    return report


def catch_up_maintenance(spark: SparkSession, store: str, nights: list, log: str | None = None) -> DataFrame:
    """Run overdue nights in order, each on what the one before left; a row for each night."""
    reports = [run_nightly_maintenance(spark, store, night, log) for night in sorted(map(as_timestamp, nights))]
    return reduce(DataFrame.unionByName, reports)


@storage.one_at_a_time
def compact_store(spark: SparkSession, store: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Give each date of the store few files of about ``target_bytes``; one row per date with its files before and after.

    Compact dates stay as they are, so a second run writes nothing. Rewritten rows can take less room than
    before and so need fewer files still; the job goes on until every date is compact.
    """
    work = new_work_dir(spark, "compact")
    before = storage.staged(spark, storage.files_per_date(spark, store), f"{work}/before")
    while storage.compact(spark, store, target_bytes):
        pass
    after = storage.files_per_date(spark, store).select(F.col("reading_date").alias("_date"), F.col("files").alias("files_after"))
    return (before.join(after, F.col("reading_date").eqNullSafe(F.col("_date")))
            .select("reading_date", "readings", F.col("files").alias("files_before"), "files_after"))


# Catalog -------------------------------------------------------------------

def cascade_delete(spark: SparkSession, location: str, plant_ids=(1,), sensor_ids=(7,)
                   ) -> DataFrame:
    """Delete plants and sensors with their dependants; write the surviving
    tables and return the removed rows as ``table_name, row_key``."""
    work = new_work_dir(spark, "cascade")
    names = (*schemas.CATALOG_TABLES, "readings")
    tables = {name: read_table(spark, location, name) for name in names}
    removed, survivors = quality.cascade_delete(tables, plant_ids, sensor_ids)
    for name, df in survivors.items():
        storage.write_table(df, f"{work}/surviving/{name}.parquet")
    return storage.staged(spark, removed, f"{work}/removed")


def load_catalog(spark: SparkSession, device_rows: DataFrame, zones: DataFrame,
                 out_dir: str | None = None) -> DataFrame:
    """Resolve load rows' zone codes; write the devices table and the rejects.

    ``device_rows`` has ``device_id, code, zone_code, description``.
    """
    work = out_dir or new_work_dir(spark, "load-catalog")
    resolved, rejected = catalog.resolve_zone_codes(device_rows, zones)
    storage.write_table(rejected, f"{work}/rejected-load-rows")
    return storage.staged(spark, resolved, f"{work}/devices.parquet")


# Export --------------------------------------------------------------------

def export_documents(readings: DataFrame, devices: DataFrame, as_of) -> DataFrame:
    """``code, doc``: each device's sampled last-day history as the read API's JSON.

    A device's document holds at most one reading per 4-hour bucket, so the
    collected list is bounded by the time span, not by the data volume.
    """
    sampled = timeseries.sample_4h(readings, devices, as_of)
    entries = F.sort_array(F.collect_list(F.struct(
        F.col("ts").alias("_ts"), F.col("reading_id").alias("_id"),
        F.struct("encoded_data", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
                 .alias("timestamp")).alias("_entry"))), asc=False)
    per_device = sampled.groupBy("code").agg(entries.alias("_entries"))
    readings_json = F.transform("_entries", lambda e: e["_entry"])
    doc = F.to_json(F.struct(F.lit("success").alias("status"), F.col("code").alias("device_code"),
                             F.lit("4h").alias("interval"), F.size("_entries").alias("count"),
                             readings_json.alias("readings")))
    return per_device.select("code", doc.alias("doc"))


def export_json(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write one JSON line per device to a fresh folder and return them read back."""
    work = new_work_dir(spark, "export")
    readings, devices = read_tables(spark, location, "readings", "devices")
    export_documents(readings, devices, as_of).select("doc").write.text(f"{work}/documents")
    docs = spark.read.text(f"{work}/documents")
    return docs.select(F.get_json_object("value", "$.device_code").alias("code"),
                       F.col("value").alias("doc"))


SCAN_TABLES_SQL = """
SELECT reading_id, device_id, ts, encoded_data, ts::DATE AS reading_date FROM readings
"""

NIGHTLY_MAINTENANCE_SQL = retention.passes_sql("TIMESTAMP '2026-03-01 00:00:00'") + """
SELECT TIMESTAMP '2026-03-01 00:00:00' AS as_of,
  (SELECT count(*) FROM readings)::BIGINT AS total_before,
  ((SELECT count(*) FROM readings) - (SELECT count(*) FROM p1))::BIGINT AS hourly_deleted,
  ((SELECT count(*) FROM p1) - (SELECT count(*) FROM p2))::BIGINT AS daily_deleted,
  ((SELECT count(*) FROM p2) - (SELECT count(*) FROM p3))::BIGINT AS weekly_deleted,
  (SELECT count(*) FROM p3)::BIGINT AS total_after
"""

CASCADE_DELETE_SQL = """
WITH gp AS (SELECT plant_id FROM plants WHERE plant_id IN (1)),
gz AS (SELECT zone_id FROM zones WHERE plant_id IN (SELECT plant_id FROM gp)),
gd AS (SELECT device_id FROM devices WHERE zone_id IN (SELECT zone_id FROM gz)),
gs AS (SELECT sensor_id FROM sensors WHERE sensor_id IN (7))
SELECT 'plants' AS table_name, plant_id AS row_key FROM plants WHERE plant_id IN (SELECT plant_id FROM gp)
UNION ALL SELECT 'zones', zone_id FROM zones WHERE zone_id IN (SELECT zone_id FROM gz)
UNION ALL SELECT 'devices', device_id FROM devices WHERE device_id IN (SELECT device_id FROM gd)
UNION ALL SELECT 'sensors', sensor_id FROM sensors WHERE sensor_id IN (SELECT sensor_id FROM gs)
UNION ALL SELECT 'device_sensors', device_sensor_id FROM device_sensors
  WHERE device_id IN (SELECT device_id FROM gd) OR sensor_id IN (SELECT sensor_id FROM gs)
UNION ALL SELECT 'readings', reading_id FROM readings WHERE device_id IN (SELECT device_id FROM gd)
"""


# Summaries -----------------------------------------------------------------

def value_percentiles(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, periods: tuple[int, ...] = (1, 7, 30, 365),
                      summaries: str | None = None) -> DataFrame:
    """Median and 95th percentile of every probe over periods of whole days.

    Stores a summary for each probe and date in the table ``summaries``, by default a new folder in the
    work folder, and answers from that table alone; :func:`percentiles.percentiles` answers other periods from it.
    """
    path = summaries or new_work_dir(spark, "daily-sketches")
    storage.write_table(percentiles.daily_summaries(*read_tables(spark, location, "readings", "devices", "device_sensors", "sensors")), path)
    return percentiles.percentiles(spark.read.schema(percentiles.SUMMARIES).parquet(path), as_of, periods)


@storage.one_at_a_time
def refresh_daily_summary(spark: SparkSession, summary: str, readings: DataFrame, devices: DataFrame, device_sensors: DataFrame,
                          sensors: DataFrame, batch: str) -> None:
    """Add a batch of new readings to the stored daily summary at ``summary``, which the first batch creates.

    Give each batch a name of its own. One that failed is run again under its name with the same readings, and
    adds only what is missing. Nothing stored is rewritten; :func:`stored_daily_summary` reads the summary.
    """
    parts = daily_summary.summary_parts(readings, devices, device_sensors, sensors, batch)
    if storage.exists(spark, summary):
        held = spark.read.schema(daily_summary.PARTS).parquet(summary).where(F.col("batch") == batch)
        parts = parts.join(held.select(*daily_summary.PART_KEY), daily_summary.PART_KEY, "left_anti").select(*parts.columns)
    storage.write_table(parts, summary, "append")


def stored_daily_summary(spark: SparkSession, summary: str, new_batches: list[str]) -> DataFrame:
    """The stored summary, one row for each probe and date; days that ``new_batches`` added to are marked."""
    return daily_summary.daily_summary(spark.read.schema(daily_summary.PARTS).parquet(summary), new_batches)

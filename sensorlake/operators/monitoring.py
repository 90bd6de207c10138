"""Operational reports: service logs and host health.

Log lines are split with regular expressions into time, level, logger and
message, then tagged by kind. Host health samples are graded against
threshold tables that are data, so a new metric is a new row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.timeutil import minus, ts_lit
from sensorlake.operators.common import newest_first, top1
from sensorlake.operators.timeseries import device_activity, reading_counts

# Log line shapes: application log, maintenance log and poller log. (?s) lets
# the trailing text hold any character, including stray carriage returns.
SHAPE_APP = r"(?s)\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}),(\d{3}) \[([^\]]*)\] (.*)\z"
SHAPE_MAINT = r"(?s)\A\[(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\] (.*)\z"
SHAPE_POLL = r"(?s)\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}) - (.*)\z"
LOGGER_PREFIX = r"(?s)\A([A-Za-z0-9_.\-]+): (.*)\z"
POLL_DEVICE = r"\A[^ /]+/([^ /]+) - "

SUCCESS_MARK, ERROR_MARK, RECEIVED_MARK = "✅", "❌", "\U0001f4e8"

# Host health thresholds: (metric, warning above, critical above).
DEFAULT_THRESHOLDS = [("disk", 80.0, 90.0), ("memory", 80.0, 90.0), ("cpu_temp", 70.0, 80.0)]
# Health rules counted as issues: (metric, broken above).
DEFAULT_ISSUE_RULES = [("memory", 80.0), ("swap", 50.0), ("cpu_temp", 75.0), ("disk", 85.0)]

THRESHOLD_SCHEMA = T.StructType([T.StructField("metric", T.StringType()),
                                 T.StructField("warning", T.DoubleType()),
                                 T.StructField("critical", T.DoubleType())])


def _time(text: Column, pattern: str, millis: bool) -> Column:
    parts = [F.regexp_extract(text, pattern, i).cast("int") for i in range(1, 7)]
    millis_part = F.regexp_extract(text, pattern, 7).cast("int") if millis else F.lit(0)
    second = F.when(parts[5] <= 59, parts[5])  # a 60th second is no time, not the next minute
    seconds = ((second * 1000 + millis_part).cast("decimal(10,0)") / 1000).cast("decimal(8,6)")
    return F.try_make_timestamp_ntz(*parts[:5], seconds)


def parse_logs(log_lines: DataFrame) -> DataFrame:
    """``value, ts, level, logger, message, kind, device_code`` for every line."""
    v = F.col("value")
    app, maint, poll = v.rlike(SHAPE_APP), v.rlike(SHAPE_MAINT), v.rlike(SHAPE_POLL)
    ts = (F.when(app, _time(v, SHAPE_APP, True)).when(maint, _time(v, SHAPE_MAINT, False))
          .when(poll, _time(v, SHAPE_POLL, False)))
    rest = (F.when(app, F.regexp_extract(v, SHAPE_APP, 9))
            .when(maint, F.regexp_extract(v, SHAPE_MAINT, 7))
            .when(poll, F.regexp_extract(v, SHAPE_POLL, 7)))
    parsed = log_lines.select(
        "value", ts.alias("ts"), F.when(app, F.regexp_extract(v, SHAPE_APP, 8)).alias("level"),
        rest.alias("_rest"))
    rest_c = F.col("_rest")
    has_logger = F.coalesce(rest_c.rlike(LOGGER_PREFIX), F.lit(False))
    parsed = parsed.select(
        "value", "ts", "level",
        F.when(has_logger, F.regexp_extract(rest_c, LOGGER_PREFIX, 1)).alias("logger"),
        F.when(has_logger, F.regexp_extract(rest_c, LOGGER_PREFIX, 2))
        .otherwise(F.coalesce(rest_c, v)).alias("message"))
    level = F.coalesce(F.col("level"), F.lit(""))
    kind = (F.when(v.contains(SUCCESS_MARK) | v.contains("processed:"), "success")
            .when(v.contains(ERROR_MARK) | level.isin("ERROR", "CRITICAL"), "error")
            .when(v.contains(RECEIVED_MARK), "received")
            .otherwise("other"))
    processed = F.regexp_extract(v, r"processed: ([^ ]*)", 1)
    device = (F.when(v.contains("processed: "), processed)
              .when(F.col("message").rlike(POLL_DEVICE),
                    F.regexp_extract(F.col("message"), POLL_DEVICE, 1)))
    return parsed.select("value", "ts", "level", "logger", "message", kind.alias("kind"),
                         device.alias("device_code"))


def log_outcome_counts(events: DataFrame) -> DataFrame:
    """Success and error lines per calendar date of lines that have a time."""
    return (events.where(F.col("ts").isNotNull())
            .groupBy(F.to_date("ts").alias("day"))
            .agg(F.count_if(F.col("kind") == "success").alias("successes"),
                 F.count_if(F.col("kind") == "error").alias("errors"))
            .orderBy("day"))


def log_device_counts(events: DataFrame) -> DataFrame:
    """Successful ingest lines per date and device code."""
    return (events.where((F.col("kind") == "success") & F.col("ts").isNotNull()
                         & F.col("device_code").isNotNull())
            .groupBy(F.to_date("ts").alias("day"), "device_code")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy("day", "device_code"))


def log_tail(events: DataFrame, k: int = 10,
             kinds=("success", "error", "received")) -> DataFrame:
    """The ``k`` newest tagged lines (ties by greater message), newest first."""
    return (events.where(F.col("ts").isNotNull() & F.col("kind").isin(*kinds))
            .orderBy(F.col("ts").desc(), F.col("message").desc())
            .limit(k)
            .select("ts", "level", "kind", "device_code", "message"))


def thresholds_frame(spark: SparkSession, rows=DEFAULT_THRESHOLDS) -> DataFrame:
    return spark.createDataFrame(rows, THRESHOLD_SCHEMA)


def grade(value: Column, warning: Column, critical: Column) -> Column:
    """critical above ``critical``, warning above ``warning``, else good; null stays null."""
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(critical.isNotNull() & (value > critical), "critical")
            .when(value > warning, "warning")
            .otherwise("good"))


def threshold_status(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each sample of a metric with thresholds, graded with strict comparisons.

    Thresholds are settings, a row for each metric name, so they go to the samples.
    """
    return (metrics.join(F.broadcast(thresholds), "metric")
            .select("entity", "ts", "metric", "value",
                    grade(F.col("value"), F.col("warning"), F.col("critical")).alias("status")))


def grade_measurements(measurements: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Decoded measurements graded like host samples.

    ``measurements`` is the long decoded form (one row per reading and sensor,
    with ``sensor_type`` and ``value``); ``thresholds`` holds ``metric`` rows
    named by sensor type. Sensors without thresholds give no row.
    """
    limits = thresholds.withColumnRenamed("metric", "sensor_type")
    return (measurements.join(F.broadcast(limits), "sensor_type")
            .withColumn("status", grade(F.col("value"), F.col("warning"), F.col("critical")))
            .drop("warning", "critical"))


def issue_counts(metrics: DataFrame, rules=DEFAULT_ISSUE_RULES) -> DataFrame:
    """Rules broken per host snapshot (all rows of one entity and ts).

    One hash aggregate: per rule, whether any row of the snapshot breaks it, so
    a metric counts once however often it repeats; null values break nothing.
    """
    flags = [F.max(F.when((F.col("metric") == m) & (F.col("value") > F.lit(limit)), 1)
                   .otherwise(0)) for m, limit in rules]
    total = reduce(lambda a, b: a + b, flags)
    return (metrics.groupBy("entity", "ts").agg(total.cast("bigint").alias("issues"))
            .orderBy("entity", "ts"))


def _snapshot_values(metrics: DataFrame) -> DataFrame:
    """One row per host snapshot with the greatest value of each metric."""
    def value_of(name: str) -> Column:
        return F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name)
    return metrics.groupBy("entity", "ts").agg(*[value_of(m) for m in
                                                 ("disk", "memory", "swap", "cpu_temp")])


def host_health_report(metrics: DataFrame, thresholds=DEFAULT_THRESHOLDS,
                       rules=DEFAULT_ISSUE_RULES) -> DataFrame:
    """Each host's newest snapshot, graded, with the number of broken rules.

    Samples are first folded into one row per snapshot (a partial aggregate
    keyed by host and time), then the newest snapshot per host is kept with a
    top-1 that limits rows before the shuffle.
    """
    snapshots = _snapshot_values(metrics).withColumn("reading_id", F.lit(0))
    newest = top1(snapshots, newest_first("entity")).drop("reading_id")
    graded = [grade(F.col(m), F.lit(w), F.lit(c)) for m, w, c in thresholds]
    ranks = [F.when(g == "critical", 2).when(g == "warning", 1).when(g == "good", 0)
             for g in graded]
    worst = F.greatest(*ranks)
    status = (F.when(worst == 2, "critical").when(worst == 1, "warning")
              .when(worst == 0, "good"))
    issues = reduce(lambda a, b: a + b, [
        F.when(F.col(m) > F.lit(limit), 1).otherwise(0) for m, limit in rules])
    return newest.select("entity", "ts", "disk", "memory", "swap", "cpu_temp",
                         status.alias("status"), issues.cast("bigint").alias("issues")
                         ).orderBy("entity")


def deployment_check(allowlist: DataFrame, devices: DataFrame, readings: DataFrame,
                     as_of) -> DataFrame:
    """Three post-deployment checks: ``check_name, observed, passed``."""
    registered = devices.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("devices_registered").alias("check_name"), "observed",
        (F.col("observed") > 0).alias("passed"))
    uncovered = (allowlist.select("device_code").distinct()
                 .join(devices.select(F.col("code").alias("device_code")), "device_code",
                       "left_anti")
                 .agg(F.count(F.lit(1)).alias("observed"))
                 .select(F.lit("allowlist_covered").alias("check_name"), "observed",
                         (F.col("observed") == 0).alias("passed")))
    recent = (readings.where(F.col("ts") >= ts_lit(minus(as_of, dt.timedelta(minutes=5))))
              .agg(F.count(F.lit(1)).alias("observed"))
              .select(F.lit("recent_ingest").alias("check_name"), "observed",
                      (F.col("observed") > 0).alias("passed")))
    return registered.unionByName(uncovered).unionByName(recent)


def webhook_monitor_report(readings: DataFrame, devices: DataFrame, events: DataFrame,
                           as_of, tail: int = 10) -> DataFrame:
    """The operator's monitoring report as rows of one JSON-lines document.

    ``section, item, detail``: ingest state, reading counts, per-device
    activity, per-day log outcomes, per-device successes per day and the most
    recent tagged events. Each section is computed by its own distributed
    query; ``detail`` is a JSON object.
    """
    counts = reading_counts(readings, as_of)
    state = counts.select(
        F.lit("service").alias("section"), F.lit("ingest").alias("item"),
        F.to_json(F.struct(F.when(F.col("last_5m") > 0, "receiving").otherwise("idle")
                           .alias("state"), F.lit(str(as_of)).alias("as_of"))).alias("detail"))
    totals = counts.select(F.lit("reading_counts").alias("section"), F.lit("all").alias("item"),
                           F.to_json(F.struct("*")).alias("detail"))
    activity = device_activity(devices, readings, as_of).select(
        F.lit("device_activity").alias("section"), F.col("device").alias("item"),
        F.to_json(F.struct("last_1h", "last_24h", "latest")).alias("detail"))
    outcomes = log_outcome_counts(events).select(
        F.lit("log_outcomes").alias("section"), F.col("day").cast("string").alias("item"),
        F.to_json(F.struct("successes", "errors")).alias("detail"))
    successes = log_device_counts(events).select(
        F.lit("device_successes").alias("section"),
        F.concat_ws(" ", F.col("day").cast("string"), F.col("device_code")).alias("item"),
        F.to_json(F.struct("n")).alias("detail"))
    recent = log_tail(events, tail).select(
        F.lit("recent_events").alias("section"), F.col("ts").cast("string").alias("item"),
        F.to_json(F.struct("level", "kind", "device_code", "message")).alias("detail"))
    return reduce(DataFrame.unionByName, [state, totals, activity, outcomes, successes, recent])



THRESHOLD_STATUS_SQL = """
WITH t(metric, warning, critical) AS (VALUES ('disk', 80.0, 90.0), ('memory', 80.0, 90.0),
                                             ('cpu_temp', 70.0, 80.0))
SELECT m.entity, m.ts, m.metric, m.value,
  CASE WHEN m.value IS NULL THEN NULL WHEN m.value > t.critical THEN 'critical'
       WHEN m.value > t.warning THEN 'warning' ELSE 'good' END AS status
FROM metrics m JOIN t ON t.metric = m.metric
"""

ISSUE_COUNTS_SQL = """
WITH r(metric, lim) AS (VALUES ('memory', 80.0), ('swap', 50.0), ('cpu_temp', 75.0), ('disk', 85.0))
SELECT m.entity, m.ts,
  count(DISTINCT CASE WHEN m.value > r.lim THEN m.metric END)::BIGINT AS issues
FROM metrics m LEFT JOIN r ON r.metric = m.metric
GROUP BY m.entity, m.ts
"""

HOST_HEALTH_REPORT_SQL = """
WITH s AS (
  SELECT entity, ts,
    max(CASE WHEN metric = 'disk' THEN value END) AS disk,
    max(CASE WHEN metric = 'memory' THEN value END) AS memory,
    max(CASE WHEN metric = 'swap' THEN value END) AS swap,
    max(CASE WHEN metric = 'cpu_temp' THEN value END) AS cpu_temp
  FROM metrics GROUP BY entity, ts),
l AS (SELECT * FROM s WHERE ts = (SELECT max(ts) FROM metrics m WHERE m.entity = s.entity)),
g AS (SELECT *,
  CASE WHEN disk > 90 THEN 2 WHEN disk > 80 THEN 1 WHEN disk IS NOT NULL THEN 0 END AS gd,
  CASE WHEN memory > 90 THEN 2 WHEN memory > 80 THEN 1 WHEN memory IS NOT NULL THEN 0 END AS gm,
  CASE WHEN cpu_temp > 80 THEN 2 WHEN cpu_temp > 70 THEN 1 WHEN cpu_temp IS NOT NULL THEN 0 END AS gc
  FROM l)
SELECT entity, ts, disk, memory, swap, cpu_temp,
  CASE greatest(coalesce(gd, -1), coalesce(gm, -1), coalesce(gc, -1))
       WHEN 2 THEN 'critical' WHEN 1 THEN 'warning' WHEN 0 THEN 'good' END AS status,
  ((coalesce(memory > 80, false))::INT + (coalesce(swap > 50, false))::INT
   + (coalesce(cpu_temp > 75, false))::INT + (coalesce(disk > 85, false))::INT)::BIGINT AS issues
FROM g
"""

DEPLOYMENT_CHECK_SQL = """
SELECT 'devices_registered' AS check_name, count(*)::BIGINT AS observed, count(*) > 0 AS passed
FROM devices
UNION ALL
SELECT 'allowlist_covered', count(*)::BIGINT, count(*) = 0 FROM (
  SELECT DISTINCT device_code FROM allowlist
  WHERE device_code NOT IN (SELECT code FROM devices WHERE code IS NOT NULL))
UNION ALL
SELECT 'recent_ingest', count(*)::BIGINT, count(*) > 0 FROM readings
WHERE ts >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 5 MINUTE
"""

PARSE_LOGS_SQL = r"""
WITH s AS (
  SELECT value,
    regexp_full_match(value, '(?s)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \[[^\]]*\] .*') AS is_a,
    regexp_full_match(value, '(?s)\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] .*') AS is_b,
    regexp_full_match(value, '(?s)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} - .*') AS is_c
  FROM log_lines),
p AS (
  SELECT value,
    CASE WHEN is_a THEN try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S')
                        + to_milliseconds(substr(value, 21, 3)::INTEGER)
         WHEN is_b THEN try_strptime(substr(value, 2, 19), '%Y-%m-%d %H:%M:%S')
         WHEN is_c THEN try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN is_a THEN regexp_extract(value, '^[^\[]*\[([^\]]*)\]', 1) END AS level,
    CASE WHEN is_a THEN regexp_extract(value, '(?s)^[^\]]*\] (.*)$', 1)
         WHEN is_b OR is_c THEN substr(value, 23) END AS rest
  FROM s),
q AS (
  SELECT value, ts, level,
    CASE WHEN regexp_full_match(rest, '(?s)[A-Za-z0-9_.\-]+: .*')
         THEN regexp_extract(rest, '^([A-Za-z0-9_.\-]+): ', 1) END AS logger,
    CASE WHEN regexp_full_match(rest, '(?s)[A-Za-z0-9_.\-]+: .*')
         THEN regexp_extract(rest, '(?s)^[A-Za-z0-9_.\-]+: (.*)$', 1)
         ELSE coalesce(rest, value) END AS message
  FROM p)
SELECT value, ts, level, logger, message,
  CASE WHEN contains(value, '✅') OR contains(value, 'processed:') THEN 'success'
       WHEN contains(value, '❌') OR coalesce(level IN ('ERROR', 'CRITICAL'), false) THEN 'error'
       WHEN contains(value, '📨') THEN 'received' ELSE 'other' END AS kind,
  CASE WHEN contains(value, 'processed: ') THEN regexp_extract(value, 'processed: ([^ ]*)', 1)
       WHEN regexp_matches(message, '^[^ /]+/[^ /]+ - ')
       THEN regexp_extract(message, '^[^ /]+/([^ /]+) - ', 1) END AS device_code
FROM q
"""

LOG_OUTCOME_COUNTS_SQL = f"""
SELECT ts::DATE AS day, count_if(kind = 'success')::BIGINT AS successes,
       count_if(kind = 'error')::BIGINT AS errors
FROM ({PARSE_LOGS_SQL}) e WHERE ts IS NOT NULL GROUP BY ts::DATE
"""

LOG_DEVICE_COUNTS_SQL = f"""
SELECT ts::DATE AS day, device_code, count(*)::BIGINT AS n
FROM ({PARSE_LOGS_SQL}) e
WHERE kind = 'success' AND ts IS NOT NULL AND device_code IS NOT NULL
GROUP BY ts::DATE, device_code
"""

LOG_TAIL_SQL = f"""
SELECT ts, level, kind, device_code, message FROM ({PARSE_LOGS_SQL}) e
WHERE ts IS NOT NULL AND kind IN ('success', 'error', 'received')
ORDER BY ts DESC, message DESC LIMIT 10
"""

"""Poll ingest: readings from the responses of scheduled device polls.

Each run polls every configured device with up to three attempts. Per run and
device the first usable attempt (HTTP 200 with a JSON object whose
``m2m:cin.con`` is JSON object text) is used and later attempts are ignored.
Unlike push, the time is the fetch time and the payload is not validated, so
stored payloads can be junk and decoders guard their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.envelopes import CIN_CON, field, is_object, object_text, with_json
from sensorlake.operators.common import computed_once, top1

POLL_KEY = ["run_id", "app_name", "device_code"]


def first_usable_attempts(poll_responses: DataFrame) -> DataFrame:
    """Per run, application and device, the first usable attempt and its data text.

    ``data`` is the inner ``data`` value as text (strings unchanged, numbers and
    booleans as JSON text), null when absent or JSON null. The top-1 is limited
    before the shuffle, and the key includes the run, so no device gathers its
    whole history in one task.
    """
    keep = ["response_id", *POLL_KEY, "attempt", "fetched_at"]
    docs = with_json(poll_responses.where("http_status = 200"), keep, _doc=F.col("body"))
    doc = F.col("_doc")
    # The text itself is kept: a number read back from a parsed value can change its digits.
    texts = computed_once(docs, keep, [object_text(field(F.when(is_object(doc), doc), CIN_CON)).alias("_inner")])
    usable = with_json(texts, [*keep, "_inner"], _object=F.col("_inner")).where(is_object(F.col("_object"))).drop("_object")
    order = Window.partitionBy(*POLL_KEY).orderBy("attempt", "response_id")
    first = top1(usable, order)
    return first.select("response_id", *POLL_KEY, "fetched_at",
                        F.get_json_object("_inner", "$.data").alias("data"))


def ingest_poll_responses(poll_responses: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings ``response_id, run_id, device_id, ts, encoded_data`` of a set of poll runs."""
    return readings_of_attempts(first_usable_attempts(poll_responses), devices)


def readings_of_attempts(attempts: DataFrame, devices: DataFrame) -> DataFrame:
    """The readings in what :func:`first_usable_attempts` chose."""
    catalog = devices.select(F.col("code").alias("device_code"), "device_id")
    return attempts.where(F.col("data").isNotNull()).join(catalog, "device_code").select(
        "response_id", "run_id", "device_id", F.col("fetched_at").alias("ts"),
        F.col("data").alias("encoded_data"))


def poll_outcomes(poll_responses: DataFrame, devices: DataFrame, attempts: DataFrame | None = None) -> DataFrame:
    """Every polled (run, application, device) with ``stored`` and a ``reason`` when not.

    Reasons: no_usable_attempt, no_data, unknown_device. ``attempts`` is what
    :func:`first_usable_attempts` chose, if that is at hand.
    """
    pairs = poll_responses.select(*POLL_KEY).distinct()
    chosen = (attempts or first_usable_attempts(poll_responses)).select(*POLL_KEY, "data").withColumn(
        "_usable", F.lit(True))
    catalog = devices.select(F.col("code").alias("device_code")).withColumn("_known", F.lit(True))
    joined = pairs.join(chosen, POLL_KEY, "left").join(catalog, "device_code", "left")
    reason = (F.when(F.col("_usable").isNull(), "no_usable_attempt")
              .when(F.col("data").isNull(), "no_data")
              .when(F.col("_known").isNull(), "unknown_device"))
    return joined.select(*POLL_KEY, reason.isNull().alias("stored"), reason.alias("reason"))


def poll_run_summary(poll_responses: DataFrame, devices: DataFrame) -> DataFrame:
    """Per run: devices that gave a reading against devices polled."""
    return (poll_outcomes(poll_responses, devices)
            .groupBy("run_id")
            .agg(F.count_if("stored").alias("successful"), F.count(F.lit(1)).alias("total"))
            .orderBy("run_id"))


def merge_feeds(pushed: DataFrame, polled: DataFrame) -> DataFrame:
    """Push and poll readings side by side, tagged by feed; duplicates stay."""
    push = pushed.select(F.lit("push").alias("feed"), F.col("message_id").alias("source_id"),
                         "device_id", "ts", "encoded_data")
    poll = polled.select(F.lit("poll").alias("feed"), F.col("response_id").alias("source_id"),
                         "device_id", "ts", "encoded_data")
    return push.unionByName(poll)


# Oracles: the first usable attempt per run, application and device, in DuckDB's JSON functions.
_FIRST_USABLE_SQL = """
WITH a AS (
  SELECT p.*,
    CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
         THEN json_extract(body, '$."m2m:cin".con') END AS con_json
  FROM poll_responses p),
b AS (SELECT *, CASE WHEN json_type(con_json) = 'VARCHAR' THEN con_json ->> '$' END AS con FROM a),
c AS (SELECT *, CASE WHEN json_valid(con) AND json_type(con) = 'OBJECT' THEN con END AS inner_obj
      FROM b),
u AS (SELECT *, row_number() OVER (PARTITION BY run_id, app_name, device_code
                                   ORDER BY attempt, response_id) AS rn
      FROM c WHERE inner_obj IS NOT NULL),
f AS (SELECT *, json_extract(inner_obj, '$.data') AS data_json FROM u WHERE rn = 1),
g AS (SELECT f.*, d.device_id FROM f JOIN devices d ON d.code = f.device_code
      WHERE data_json IS NOT NULL AND json_type(data_json) <> 'NULL')
"""

INGEST_POLL_RESPONSES_SQL = _FIRST_USABLE_SQL + """
SELECT response_id, run_id, device_id, fetched_at AS ts,
  CASE WHEN json_type(data_json) = 'VARCHAR' THEN data_json ->> '$'
       ELSE data_json::VARCHAR END AS encoded_data
FROM g
"""

POLL_RUN_SUMMARY_SQL = _FIRST_USABLE_SQL + """
SELECT p.run_id, count(DISTINCT g.app_name || chr(0) || g.device_code)::BIGINT AS successful,
       count(DISTINCT p.app_name || chr(0) || p.device_code)::BIGINT AS total
FROM poll_responses p
LEFT JOIN g ON g.run_id = p.run_id AND g.app_name = p.app_name AND g.device_code = p.device_code
GROUP BY p.run_id
"""

POLL_OUTAGES_SQL = _FIRST_USABLE_SQL + """,
runs AS (
  SELECT p.app_name, p.device_code, p.run_id, min(p.fetched_at) AS tried_at, any_value(g.fetched_at) AS stored_at
  FROM poll_responses p LEFT JOIN g
    ON g.run_id = p.run_id AND g.app_name = p.app_name AND g.device_code = p.device_code
  GROUP BY ALL),
next AS (
  SELECT r.*, (SELECT min(s.run_id) FROM runs s WHERE s.app_name = r.app_name AND s.device_code = r.device_code
               AND s.run_id > r.run_id AND s.stored_at IS NOT NULL) AS success
  FROM runs r WHERE r.stored_at IS NULL)
SELECT n.app_name, n.device_code, min(n.run_id) AS first_run_id, max(n.run_id) AS last_run_id,
  count(*) AS failed_runs, min(n.tried_at) AS started_at, any_value(s.stored_at) AS recovered_at
FROM next n LEFT JOIN runs s ON s.app_name = n.app_name AND s.device_code = n.device_code AND s.run_id = n.success
GROUP BY n.app_name, n.device_code, n.success
"""

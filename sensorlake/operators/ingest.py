"""Push ingest: parse, admit, validate and resolve webhook messages.

The whole path is a chain of projections and joins against small catalog
tables. The one shuffle is the per-client, per-minute rate limit, which only
exchanges the first ``limit`` arrivals of each client and minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.envelopes import (
    NOTIFICATION_CON, as_text, field, is_object, object_text, truthy, with_envelope_fields, with_json)
from sensorlake.functions.hexcodec import is_well_formed_hex
from sensorlake.functions.timestamps import parse_event_time
from sensorlake.functions.timeutil import floor_minute
from sensorlake.operators.common import computed_once
from sensorlake.plans.params import MAX_BYTES, MAX_PAYLOAD_CHARS, RATE_LIMIT

OUTCOMES = ("too_large", "rate_limited", "malformed_json", "empty_payload", "unparseable",
            "unknown_device", "invalid_data", "unregistered_device", "too_long", "accepted")


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Device name, hex data and time text from every message shape."""
    return with_envelope_fields(messages, ["message_id"])


def parse_notifications(messages: DataFrame) -> DataFrame:
    """Messages carrying a subscription notification, unwrapped."""
    bodies = with_json(messages, ["message_id"], _doc=F.col("body"))
    inner = with_json(bodies, ["message_id"], _inner=object_text(field(F.col("_doc"), NOTIFICATION_CON)))
    unwrapped = computed_once(inner, ["message_id"], [F.col("_inner")]).where(is_object(F.col("_inner")))
    dn = F.nullif(F.try_variant_get(F.col("_inner"), "$.deviceName", "string"), F.lit(""))
    dev = F.nullif(F.try_variant_get(F.col("_inner"), "$.device", "string"), F.lit(""))
    data = field(F.col("_inner"), "$.data")
    data_text = F.when(F.schema_of_variant(data) == "STRING", as_text(data))
    return unwrapped.select("message_id", F.coalesce(dn, dev).alias("device_code"),
                            F.nullif(data_text, F.lit("")).alias("encoded_data"))


def event_time(ts_text: Column, received_at: Column) -> list[Column]:
    """``ts`` (parsed time, else arrival) and ``ts_defaulted``."""
    parsed = parse_event_time(ts_text)
    return [F.coalesce(parsed, received_at).alias("ts"), parsed.isNull().alias("ts_defaulted")]


def normalize_timestamps(messages: DataFrame) -> DataFrame:
    """UTC event time per message, falling back to its arrival time."""
    env = with_envelope_fields(messages, ["message_id", "received_at"])
    return env.select("message_id", *event_time(F.col("ts_text"), F.col("received_at")))


def validate_payloads(readings: DataFrame) -> DataFrame:
    """``is_valid``: the payload is one or more pairs of hex digits."""
    return readings.select("reading_id", is_well_formed_hex(F.col("encoded_data")).alias("is_valid"))


def oversize(content_length: Column, max_bytes: int = MAX_BYTES) -> Column:
    """Declared size over the cap; an unknown size passes."""
    return F.coalesce(content_length > F.lit(max_bytes), F.lit(False))


def filter_oversize(messages: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Messages whose declared size is unknown or at most ``max_bytes``."""
    return messages.where(~oversize(F.col("content_length"), max_bytes))


def rate_limit(messages: DataFrame, limit: int = RATE_LIMIT,
               max_bytes: int = MAX_BYTES, earlier: DataFrame | None = None) -> DataFrame:
    """Add ``admitted``: within the first ``limit`` arrivals of the client's minute.

    Oversize messages use no quota and get null. Instead of ranking every
    message of a busy client and minute in one task, the plan finds each
    group's ``limit``-th arrival: a partial top-``limit`` runs before the
    shuffle, so at most ``limit`` rows per group and map task are exchanged.
    Messages are then compared with that threshold; groups below the limit
    have none and admit everything. Only bursting groups produce a threshold,
    so that side is small and adaptive execution broadcasts it.

    ``earlier`` (``client_ip, minute, n``) holds messages that earlier batches
    counted; they use quota before those of this batch.
    """
    minute = floor_minute(F.col("received_at"))
    keyed = messages.withColumn("_minute", minute).withColumn(
        "_counted", ~oversize(F.col("content_length"), max_bytes))
    order = Window.partitionBy("client_ip", "_minute").orderBy("received_at", "message_id")
    thresholds = (keyed.where("_counted").select("client_ip", "_minute", "received_at", "message_id")
                  .withColumn("_rank", F.row_number().over(order))
                  .where(F.col("_rank") <= limit))
    keys = ["client_ip", "_minute"]
    if earlier is None:
        keyed = keyed.withColumn("_used", F.lit(0))
        thresholds = thresholds.where(F.col("_rank") == limit)
    else:
        used = earlier.groupBy("client_ip", F.col("minute").alias("_minute")).agg(F.sum("n").alias("_used"))
        keyed = keyed.join(used, keys, "left")
        thresholds = thresholds.join(used, keys, "left").where(
            F.col("_rank") == limit - F.coalesce("_used", F.lit(0)))
    thresholds = (thresholds.select("client_ip", "_minute", F.col("received_at").alias("_t_at"),
                          F.col("message_id").alias("_t_id")))
    joined = keyed.join(thresholds, keys, "left")
    room = F.coalesce("_used", F.lit(0)) < limit
    within = room & (F.col("_t_at").isNull()
              | (F.col("received_at") < F.col("_t_at"))
              | ((F.col("received_at") == F.col("_t_at")) & (F.col("message_id") <= F.col("_t_id"))))
    admitted = F.when(F.col("_counted"), within)
    return joined.withColumn("admitted", admitted).drop("_minute", "_counted", "_used", "_t_at", "_t_id")


def listed_codes(allowlist: DataFrame) -> DataFrame:
    """Distinct allowlisted codes; repeated rows and applications collapse."""
    return allowlist.select(F.col("device_code").alias("_listed_code")).distinct()


def identified(parsed: DataFrame, allowlist: DataFrame, devices: DataFrame) -> DataFrame:
    """Parsed messages with their device's allowlist and catalog entries, null where it has none."""
    catalog = devices.select(F.col("code").alias("_catalog_code"), "device_id")
    return (parsed.join(listed_codes(allowlist), F.col("device_code") == F.col("_listed_code"), "left")
            .join(catalog, F.col("device_code") == F.col("_catalog_code"), "left"))


def reading_outcome() -> Column:
    """The first check on device and data that an identified message fails, or accepted."""
    data = F.col("encoded_data")
    return (F.when(F.col("_listed_code").isNull(), "unknown_device")
            .when((F.col("data_kind") != "string") | ~is_well_formed_hex(data), "invalid_data")
            .when(F.col("_catalog_code").isNull(), "unregistered_device")
            .when(F.length(data) > MAX_PAYLOAD_CHARS, "too_long")
            .otherwise("accepted"))


def retry_unrecognised(quarantined: DataFrame, messages: DataFrame, allowlist: DataFrame, devices: DataFrame,
                       aliases: DataFrame) -> DataFrame:
    """Judge messages again whose device wasn't recognised, under the code that ``aliases`` gives its name.

    ``quarantined`` has ``message_id, outcome``. Size and rate limits aren't
    applied again. ``device_id``, ``ts`` and ``encoded_data`` are null unless
    the message is accepted now.
    """
    held = (quarantined.where(F.col("outcome").isin("unknown_device", "unregistered_device"))
            .select("message_id", F.col("outcome").alias("first_outcome")))
    parsed = with_envelope_fields(messages.join(held.select("message_id"), "message_id", "left_semi"), ["message_id", "received_at"])
    table = aliases.select(F.col("alias").alias("_alias"), F.col("device_code").alias("_target"))
    renamed = (parsed.join(table, F.col("device_code") == F.col("_alias"), "left")
               .withColumn("device_code", F.coalesce("_target", "device_code")))
    judged = identified(renamed, allowlist, devices).withColumn("retry_outcome", reading_outcome())
    accepted = F.col("retry_outcome") == "accepted"
    when = event_time(F.col("ts_text"), F.col("received_at"))[0]
    return judged.join(held, "message_id").select(
        "message_id", "first_outcome", "device_code", "retry_outcome", F.when(accepted, F.col("device_id")).alias("device_id"),
        F.when(accepted, when).alias("ts"), F.when(accepted, F.col("encoded_data")).alias("encoded_data"))


def route(messages: DataFrame, allowlist: DataFrame, devices: DataFrame,
          limit: int = RATE_LIMIT, max_bytes: int = MAX_BYTES,
          earlier: DataFrame | None = None) -> DataFrame:
    """Every message with its parsed fields, ``device_id`` and ``outcome``.

    Bodies are parsed first and stay behind: only their short fields go through
    the shuffles of the rate limit. ``earlier`` is as for :func:`rate_limit`.
    """
    nonempty = F.coalesce(truthy(F.col("_doc")), F.lit(False))
    short = ["message_id", "received_at", "client_ip", "content_length"]
    parsed = with_envelope_fields(messages, short, extra=[
        F.col("_doc").isNull().alias("_malformed"), F.col("_obj").alias("_is_obj"),
        nonempty.alias("_nonempty")])
    parsed = rate_limit(parsed, limit, max_bytes, earlier)
    joined = identified(parsed, allowlist, devices)
    outcome = (F.when(oversize(F.col("content_length"), max_bytes), "too_large")
               .when(F.col("admitted") == F.lit(False), "rate_limited")
               .when(F.col("_malformed"), "malformed_json")
               .when(~F.col("_nonempty"), "empty_payload")
               .when(~F.col("_is_obj") | F.col("device_code").isNull()
                     | (F.col("data_kind") == "missing"), "unparseable")
               .otherwise(reading_outcome()))
    return joined.withColumn("outcome", outcome).select(
        "message_id", "received_at", "client_ip", "device_code", "device_id", "encoded_data",
        "ts_text", "outcome")


def route_messages(messages: DataFrame, allowlist: DataFrame, devices: DataFrame,
                   limit: int = RATE_LIMIT, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``message_id, outcome``: the first check each message fails, or accepted."""
    return route(messages, allowlist, devices, limit, max_bytes).select("message_id", "outcome")


def accepted_readings(routed: DataFrame) -> DataFrame:
    """Reading rows of accepted messages: device, event time and payload unchanged."""
    return (routed.where(F.col("outcome") == "accepted")
            .select("message_id", "device_id",
                    *event_time(F.col("ts_text"), F.col("received_at")), "encoded_data")
            .select("message_id", "device_id", "ts", "encoded_data", "ts_defaulted"))


def rejected_messages(routed: DataFrame) -> DataFrame:
    """Quarantine rows: every message that was not accepted, with its outcome."""
    return (routed.where(F.col("outcome") != "accepted")
            .select("message_id", "received_at", "client_ip", "device_code", "outcome"))


def ingest_messages(messages: DataFrame, allowlist: DataFrame, devices: DataFrame,
                    limit: int = RATE_LIMIT, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Readings from accepted messages (see :func:`route` for the checks)."""
    return accepted_readings(route(messages, allowlist, devices, limit, max_bytes))


def quarantine_report(messages: DataFrame, allowlist: DataFrame, devices: DataFrame,
                      limit: int = RATE_LIMIT, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Messages per arrival date and outcome, with the number of distinct clients."""
    routed = route(messages, allowlist, devices, limit, max_bytes)
    return (routed.groupBy(F.to_date("received_at").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("client_ip").alias("clients"))
            .orderBy("day", "outcome"))


def named(messages: DataFrame) -> DataFrame:
    """``message_id, device_code`` for messages whose envelope names a device."""
    return parse_envelopes(messages).select("message_id", "device_code").where(
        F.col("device_code").isNotNull())


def resolve_device_ids(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Catalog id for each message's device name; unmatched names drop."""
    catalog = devices.select(F.col("code").alias("device_code"), "device_id")
    return named(messages).join(catalog, "device_code").select(
        "message_id", "device_code", "device_id")


def filter_known_devices(messages: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Messages whose device is listed under any application."""
    codes = allowlist.select("device_code")
    return named(messages).join(codes, "device_code", "left_semi").select(
        "message_id", "device_code")


def attach_application(messages: DataFrame, allowlist: DataFrame) -> DataFrame:
    """The first application (smallest ``app_order``) listing each message's device."""
    first_app = allowlist.groupBy("device_code").agg(
        F.min_by("app_name", F.struct("app_order", "app_name")).alias("app_name"))
    return named(messages).join(first_app, "device_code", "left").select(
        "message_id", "device_code", "app_name")


def apply_device_aliases(messages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Upstream names renamed to catalog codes, once, by exact match."""
    table = aliases.select(F.col("alias").alias("original_name"),
                           F.col("device_code").alias("_target"))
    named_msgs = named(messages).withColumnRenamed("device_code", "original_name")
    return (named_msgs.join(table, "original_name", "left")
            .select("message_id", "original_name",
                    F.coalesce("_target", "original_name").alias("device_code")))


def missing_devices(allowlist: DataFrame, devices: DataFrame) -> DataFrame:
    """Allowlisted codes with no catalog row, compared exactly."""
    codes = allowlist.select("device_code").distinct()
    return codes.join(devices.select(F.col("code").alias("device_code")), "device_code",
                      "left_anti")



VALIDATE_PAYLOADS_SQL = """
SELECT reading_id, coalesce(regexp_full_match(encoded_data, '([0-9A-Fa-f]{2})+'), false) AS is_valid
FROM readings
"""

FILTER_OVERSIZE_SQL = """
SELECT * FROM messages WHERE content_length IS NULL OR content_length <= 5242880
"""

RATE_LIMIT_SQL = """
SELECT message_id,
  CASE WHEN content_length > 5242880 THEN NULL
       ELSE row_number() OVER (PARTITION BY client_ip, date_trunc('minute', received_at),
                                            coalesce(content_length, 0) > 5242880
                               ORDER BY received_at, message_id) <= 1000 END AS admitted
FROM messages
"""

MISSING_DEVICES_SQL = """
SELECT DISTINCT device_code FROM allowlist
WHERE device_code NOT IN (SELECT code FROM devices WHERE code IS NOT NULL)
"""

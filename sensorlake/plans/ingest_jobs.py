"""Read-only push and poll ingest queries over the tables in ``location``.

The jobs that also write (store readings, quarantine rejects) are in
:mod:`sensorlake.plans.storage_jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import ingest, poll
from sensorlake.plans.params import MAX_BYTES, RATE_LIMIT
from sensorlake.sources.tables import read_table, read_tables


def parse_envelopes(spark: SparkSession, location: str) -> DataFrame:
    return ingest.parse_envelopes(read_table(spark, location, "messages"))


def parse_notifications(spark: SparkSession, location: str) -> DataFrame:
    return ingest.parse_notifications(read_table(spark, location, "messages"))


def normalize_timestamps(spark: SparkSession, location: str) -> DataFrame:
    return ingest.normalize_timestamps(read_table(spark, location, "messages"))


def validate_payloads(spark: SparkSession, location: str) -> DataFrame:
    return ingest.validate_payloads(read_table(spark, location, "readings"))


def filter_oversize(spark: SparkSession, location: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    return ingest.filter_oversize(read_table(spark, location, "messages"), max_bytes)


def rate_limit(spark: SparkSession, location: str, limit: int = RATE_LIMIT) -> DataFrame:
    messages = read_table(spark, location, "messages")
    return ingest.rate_limit(messages, limit).select("message_id", "admitted")


def route_messages(spark: SparkSession, location: str) -> DataFrame:
    return ingest.route_messages(*read_tables(spark, location, "messages", "allowlist", "devices"))


def quarantine_report(spark: SparkSession, location: str) -> DataFrame:
    return ingest.quarantine_report(*read_tables(spark, location, "messages", "allowlist",
                                                 "devices"))


def resolve_device_ids(spark: SparkSession, location: str) -> DataFrame:
    return ingest.resolve_device_ids(*read_tables(spark, location, "messages", "devices"))


def filter_known_devices(spark: SparkSession, location: str) -> DataFrame:
    return ingest.filter_known_devices(*read_tables(spark, location, "messages", "allowlist"))


def attach_application(spark: SparkSession, location: str) -> DataFrame:
    return ingest.attach_application(*read_tables(spark, location, "messages", "allowlist"))


def apply_device_aliases(spark: SparkSession, location: str) -> DataFrame:
    return ingest.apply_device_aliases(*read_tables(spark, location, "messages", "aliases"))


def missing_devices(spark: SparkSession, location: str) -> DataFrame:
    return ingest.missing_devices(*read_tables(spark, location, "allowlist", "devices"))


def poll_run_summary(spark: SparkSession, location: str) -> DataFrame:
    return poll.poll_run_summary(*read_tables(spark, location, "poll_responses", "devices"))


def merge_feeds(spark: SparkSession, location: str) -> DataFrame:
    messages, allowlist, devices, responses = read_tables(
        spark, location, "messages", "allowlist", "devices", "poll_responses")
    pushed = ingest.ingest_messages(messages, allowlist, devices)
    polled = poll.ingest_poll_responses(responses, devices)
    return poll.merge_feeds(pushed, polled)

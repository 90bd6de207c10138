"""Tiered retention: thin old readings to the earliest row per device and bucket.

The default policy keeps every reading of the last 7 days, the earliest per
hour up to 90 days, the earliest per day up to a year and the earliest per
Monday-based week beyond. The passes run in that order, each on the
survivors of the one before, with one ``as_of`` for all of them.

Because hours nest in days and days in weeks, and every pass keeps the
earliest row, the passes need no sequence of rewrites. The hourly pass is a
top-1 per device and hour. On its survivors, a row in a later tier survives
exactly when the previous survivor of its device in the same week (by ``ts``
then ``reading_id``) lies before the start of the row's bucket in the
coarsest tier it falls in; that previous row also tells which pass removes
it. Rows newer than the first cutoff never enter either step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timeutil import FLOORS, as_timestamp, ts_lit
from sensorlake.operators.common import oldest_first, top1

UNIT_RANK = {"hour": 0, "day": 1, "week": 2}
PASS_NAMES = {"hour": "hourly", "day": "daily", "week": "weekly"}


@dataclass(frozen=True)
class Tier:
    """Rows older than ``older_than_days`` keep the earliest per device and ``unit``."""

    older_than_days: int
    unit: str

    def cutoff(self, as_of) -> dt.datetime:
        return as_timestamp(as_of) - dt.timedelta(days=self.older_than_days)


DEFAULT_POLICY = (Tier(7, "hour"), Tier(90, "day"), Tier(365, "week"))

READING_COLUMNS = ["reading_id", "device_id", "ts", "encoded_data"]


def thin(readings: DataFrame, as_of, tier: Tier) -> DataFrame:
    """One pass: among rows strictly older than the cutoff, keep the earliest
    per device and bucket (ties by smaller ``reading_id``); newer rows and rows
    without a time all stay, untouched by the shuffle."""
    cutoff = ts_lit(tier.cutoff(as_of))
    old = readings.where(F.col("ts") < cutoff)
    rest = readings.where((F.col("ts") >= cutoff) | F.col("ts").isNull())
    bucketed = old.withColumn("_bucket", FLOORS[tier.unit](F.col("ts")))
    kept = top1(bucketed, oldest_first("device_id", "_bucket")).drop("_bucket")
    return rest.unionByName(kept)


def retain_hourly(readings: DataFrame, as_of) -> DataFrame:
    return thin(readings, as_of, Tier(7, "hour"))


def retain_daily(readings: DataFrame, as_of) -> DataFrame:
    return thin(readings, as_of, Tier(90, "day"))


def retain_weekly(readings: DataFrame, as_of) -> DataFrame:
    return thin(readings, as_of, Tier(365, "week"))


def nests(policy) -> bool:
    """True when each tier is older and no finer than the one before it."""
    return all(a.older_than_days <= b.older_than_days and UNIT_RANK[a.unit] <= UNIT_RANK[b.unit]
               for a, b in zip(policy, policy[1:]))


def split_tiered(readings: DataFrame, as_of, policy=DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """``(rest, tiered)``: rows no pass touches (newer than the first cutoff or
    without a time) and rows older than the first cutoff."""
    first_cutoff = ts_lit(policy[0].cutoff(as_of))
    tiered = readings.where(F.col("ts") < first_cutoff)
    rest = readings.where((F.col("ts") >= first_cutoff) | F.col("ts").isNull())
    return rest, tiered


def tiered_survivors(tiered: DataFrame, as_of, policy=DEFAULT_POLICY) -> DataFrame:
    """Survivors of the first pass, with ``removed_by``: the index of the later
    pass that removes the row, or null when it survives them all.

    The first pass is a top-1 per device and finest bucket, which Spark limits
    before the shuffle, so a device holding a third of all rows sends at most
    one row per bucket and map task. Its survivors hold at most one row per
    device and finest bucket, so the window of the later passes, keyed by
    device and coarsest bucket, stays small however busy the device.
    """
    if not policy or not nests(policy):
        raise ValueError("tiered_survivors needs tiers whose buckets nest; use retain_sequential")
    finest = FLOORS[policy[0].unit]
    first = top1(tiered.withColumn("_bucket", finest(F.col("ts"))),
                 oldest_first("device_id", "_bucket")).drop("_bucket")
    removed: Column = F.lit(None).cast("int")
    if len(policy) == 1:
        return first.withColumn("removed_by", removed)
    coarsest = FLOORS[policy[-1].unit]
    window = Window.partitionBy("device_id", coarsest(F.col("ts"))).orderBy("ts", "reading_id")
    flagged = first.withColumn("_prev_ts", F.lag("ts").over(window))
    # The first later pass (in order) whose cutoff the row is older than and
    # whose bucket already holds an earlier row removes it.
    for index in range(len(policy) - 1, 0, -1):
        tier = policy[index]
        hit = ((F.col("ts") < ts_lit(tier.cutoff(as_of)))
               & (F.col("_prev_ts") >= FLOORS[tier.unit](F.col("ts"))))
        removed = F.when(hit, F.lit(index)).otherwise(removed)
    return flagged.withColumn("removed_by", removed).drop("_prev_ts")


def retain_sequential(readings: DataFrame, as_of, policy=DEFAULT_POLICY) -> DataFrame:
    """The passes one after another; works for any policy, nesting or not."""
    out = readings
    for tier in policy:
        out = thin(out, as_of, tier)
    return out


def retain_tiered(readings: DataFrame, as_of, policy=DEFAULT_POLICY) -> DataFrame:
    """Readings that survive the policy's passes, unchanged."""
    if not nests(policy):
        return retain_sequential(readings, as_of, policy)
    rest, tiered = split_tiered(readings.select(*READING_COLUMNS), as_of, policy)
    kept = tiered_survivors(tiered, as_of, policy).where(F.col("removed_by").isNull())
    return rest.unionByName(kept.select(*READING_COLUMNS))


def _one_row(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Fold single-count frames ``(name, df with column n)`` into one row."""
    tagged = [df.select(F.lit(name).alias("_k"), F.col("n")) for name, df in parts]
    union = tagged[0]
    for other in tagged[1:]:
        union = union.unionByName(other)
    return union.agg(*[F.coalesce(F.sum(F.when(F.col("_k") == name, F.col("n"))), F.lit(0))
                       .cast("bigint").alias(name) for name, _ in parts])


def pass_deletions(readings: DataFrame, as_of, policy=DEFAULT_POLICY) -> DataFrame:
    """One row with the rows each pass removes, named ``hourly_deleted`` and so on."""
    _, tiered = split_tiered(readings.select("reading_id", "device_id", "ts"), as_of, policy)
    survivors = tiered_survivors(tiered, as_of, policy)
    names = [f"{PASS_NAMES[t.unit]}_deleted" for t in policy]
    counts = _one_row([("tiered", tiered.agg(F.count(F.lit(1)).alias("n"))),
                       ("first", survivors.agg(F.count(F.lit(1)).alias("n")))]
                      + [(names[i], survivors.agg(F.count_if(F.col("removed_by") == i)
                                                  .alias("n")))
                         for i in range(1, len(policy))])
    return counts.select((F.col("tiered") - F.col("first")).alias(names[0]), *names[1:])


def retention_report(readings: DataFrame, as_of, policy=DEFAULT_POLICY) -> DataFrame:
    """Rows before and after retention and rows deleted."""
    cols = readings.select("reading_id", "device_id", "ts")
    rest, tiered = split_tiered(cols, as_of, policy)
    kept = tiered_survivors(tiered, as_of, policy).where(F.col("removed_by").isNull())
    counts = _one_row([("before", cols.agg(F.count(F.lit(1)).alias("n"))),
                       ("rest", rest.agg(F.count(F.lit(1)).alias("n"))),
                       ("kept", kept.agg(F.count(F.lit(1)).alias("n")))])
    after = F.col("rest") + F.col("kept")
    return counts.select(F.col("before").alias("total_before"), after.alias("total_after"),
                         (F.col("before") - after).alias("deleted"))


def passes_sql(as_of_sql: str) -> str:
    """DuckDB CTEs p1, p2, p3: the survivors of the three passes, one after another."""
    steps = []
    source = "readings"
    for name, days, unit in (("p1", 7, "hour"), ("p2", 90, "day"), ("p3", 365, "week")):
        cutoff = f"({as_of_sql} - INTERVAL {days} DAY)"
        steps.append(f"""{name} AS (
  SELECT reading_id, device_id, ts, encoded_data FROM {source}
  WHERE ts IS NULL OR ts >= {cutoff}
  UNION ALL
  SELECT reading_id, device_id, ts, encoded_data FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, date_trunc('{unit}', ts)
                                 ORDER BY ts, reading_id) AS rn
    FROM {source} WHERE ts < {cutoff}) WHERE rn = 1)""")
        source = name
    return "WITH " + ",\n".join(steps)


# Oracle: the three passes of the default policy run one after another.
RETAIN_TIERED_SQL = passes_sql("TIMESTAMP '2026-03-01 00:00:00'") + "\nSELECT * FROM p3"

RETENTION_REPORT_SQL = (passes_sql("TIMESTAMP '2026-03-01 00:00:00'") + """
SELECT (SELECT count(*) FROM readings)::BIGINT AS total_before,
       (SELECT count(*) FROM p3)::BIGINT AS total_after,
       ((SELECT count(*) FROM readings) - (SELECT count(*) FROM p3))::BIGINT AS deleted""")


def _single_pass_sql(days: int, unit: str) -> str:
    cutoff = f"(TIMESTAMP '2026-03-01 00:00:00' - INTERVAL {days} DAY)"
    return f"""
SELECT reading_id, device_id, ts, encoded_data FROM readings WHERE ts IS NULL OR ts >= {cutoff}
UNION ALL
SELECT reading_id, device_id, ts, encoded_data FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, date_trunc('{unit}', ts)
                               ORDER BY ts, reading_id) AS rn
  FROM readings WHERE ts < {cutoff}) WHERE rn = 1
"""


RETAIN_HOURLY_SQL = _single_pass_sql(7, "hour")
RETAIN_DAILY_SQL = _single_pass_sql(90, "day")
RETAIN_WEEKLY_SQL = _single_pass_sql(365, "week")

"""Small building blocks shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import computed_once
from sensorlake.functions.timeutil import as_timestamp, ts_lit

__all__ = ["computed_once", "since", "before", "newest_first", "oldest_first", "top1",
           "devices_with_code", "readings_of", "partitions_for"]


def since(readings: DataFrame, lower: dt.datetime | str, column: str = "ts") -> DataFrame:
    """Rows with ``column >= lower``: inclusive, no upper bound, null times excluded.

    When the readings come from a store partitioned by ``reading_date``, the same
    bound is also stated on the partition column so that Spark prunes whole
    date folders; Spark does not derive that predicate from the ``ts`` filter.
    """
    lower = as_timestamp(lower)
    out = readings.where(F.col(column) >= ts_lit(lower))
    if "reading_date" in readings.columns:
        out = out.where(F.col("reading_date") >= F.lit(lower.date()))
    return out


def before(readings: DataFrame, upper: dt.datetime | str, column: str = "ts") -> DataFrame:
    """Rows with ``column < upper`` (strict), with the partition bound when available."""
    upper = as_timestamp(upper)
    out = readings.where(F.col(column) < ts_lit(upper))
    if "reading_date" in readings.columns:
        out = out.where(F.col("reading_date") <= F.lit(upper.date()))
    return out


def newest_first(*partition_cols: str | Column) -> Window:
    """Window ordering a device's readings newest first.

    Greatest ``ts`` first with null times last, ties broken by the greater
    ``reading_id``, which makes the order total.
    """
    return Window.partitionBy(*partition_cols).orderBy(
        F.col("ts").desc_nulls_last(), F.col("reading_id").desc())


def oldest_first(*partition_cols: str | Column) -> Window:
    """Least ``ts`` first, ties broken by the smaller ``reading_id``."""
    return Window.partitionBy(*partition_cols).orderBy(
        F.col("ts").asc_nulls_last(), F.col("reading_id").asc())


def top1(df: DataFrame, window: Window) -> DataFrame:
    """Keep the first row of each window partition.

    ``row_number() <= 1`` lets Spark add a partial group limit before the
    shuffle, so each map task sends at most one row per key: a device that holds
    a third of all readings costs no more in the shuffle than any other.
    """
    return df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") <= 1).drop("_rn")


def partitions_for(rows: DataFrame, most: int) -> int:
    """How many partitions hold at most about ``most`` of ``rows`` each; one for each core at least.

    Sorts and groupings keep a partition in memory, so its size shouldn't grow with the table.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // most))


def devices_with_code(devices: DataFrame, code: str | None) -> DataFrame:
    """All devices, or those whose code equals ``code`` exactly."""
    return devices if code is None else devices.where(F.col("code") == F.lit(code))


def readings_of(readings: DataFrame, devices: DataFrame, code: str | None) -> DataFrame:
    """Readings, narrowed to one device's id when a code is given.

    The id is looked up first (codes are unique, so at most a few ids) and
    applied as a literal, which reaches the Parquet scan as a pushed filter:
    files sorted by device skip every row group of other devices, instead of
    a full scan followed by a join.
    """
    if code is None:
        return readings
    ids = [row.device_id for row in devices_with_code(devices, code).select("device_id")
           .distinct().collect()]
    return readings.where(F.col("device_id").isin(ids) if ids else F.lit(False))


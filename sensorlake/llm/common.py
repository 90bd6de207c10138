"""Words, table reads and staging shared by the text operators."""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import new_work_dir

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"
BREAK_CHARS = " \t\n\x0b\x0c\r"


_kept: dict = {}


def kept(key, make: Callable):
    """``make()``, which a Python worker keeps from task to task until :func:`let_go`."""
    if key not in _kept:
        let_go()
        _kept[key] = make()
    return _kept[key]


def let_go() -> None:
    """Free what earlier tasks of this Python worker kept, before a task that needs much memory itself."""
    if _kept:
        _kept.clear()
        gc.collect()


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


# Whether Spark removes a query's shuffle files as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, purpose: str, compression: str = "snappy", free: bool = False) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps read the written rows instead of computing them again, and a
    lost executor costs only the tasks that it was running. ``free`` removes
    what was shuffled for ``df`` once it's written, which spares disk where that is much.
    """
    spark = df.sparkSession
    path, before = new_work_dir(spark, purpose), spark.conf.get(FREE_SHUFFLES)
    if free:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    inner = F.trim(text, F.lit(BREAK_CHARS))
    return F.when(inner != "", F.split(inner, WORD_BREAK)).otherwise(F.array().cast("array<string>"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]

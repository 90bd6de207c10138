"""Reading the stored and landed tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives below ``location``: ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table under its declared schema (file or folder of Parquet).

    ``spark.sql.files.maxPartitionBytes`` and ``spark.sql.files.minPartitionNum``
    say how finely a scan is split; tables of JSON text gain from small splits.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(location, name))


def check_stored_schema(spark: SparkSession, location: str, name: str) -> None:
    """Raise ValueError if a stored table lacks a declared column or holds it with another type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(location, name)).schema}
    for field in schemas.TABLES[name]:
        if stored.get(field.name) != field.dataType:
            raise ValueError(f"table {name}: column {field.name} should be {field.dataType.simpleString()}, "
                             f"found {stored[field.name].simpleString() if field.name in stored else 'none'}")


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read several tables at once, in the order named."""
    return [read_table(spark, location, name) for name in names]


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Add ``reading_date``, the calendar date of ``ts`` that partitions stored readings."""
    return readings.withColumn("reading_date", F.to_date("ts"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All versions in a readings store; :func:`sensorlake.sources.storage.open_store` gives those that count."""
    schema = T.StructType([*schemas.READINGS.fields, T.StructField("version", T.IntegerType()), T.StructField("reading_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)

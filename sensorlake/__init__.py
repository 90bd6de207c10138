"""sensorlake: crop-house sensor telemetry on Spark.

Parses and validates device messages, resolves them against a device catalog,
decodes hex-packed payloads into physical measurements, answers latest-value,
sampled-history and daily-average queries for a whole fleet, thins old data
with tiered retention, and reports on device activity and data quality.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans it and the same code serves batch jobs and
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"

"""Column helpers that shape how Catalyst evaluates expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: list[str], exprs: list[Column]) -> DataFrame:
    """``keep`` columns plus ``exprs``, evaluated once per row.

    The expressions come out of a one-row ``inline`` generator, and Catalyst
    never pushes a filter on generated columns below it, so a later filter on
    an expensive expression (such as a JSON parse) does not evaluate it a
    second time in a pushed-down copy.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))

"""Hex payload expressions.

A payload packs a device's sensors as positional unsigned 16-bit words: word
``k`` is characters ``4k-3`` to ``4k`` read as big-endian hexadecimal. All
expressions are built-in Spark functions, so decoding runs inside whole-stage
codegen and junk payloads give nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more pairs of hex digits and nothing else. \A and \z anchor the whole
# text: "$" would also match before a final newline.
WELL_FORMED_HEX = r"\A(?:[0-9A-Fa-f]{2})+\z"
HEX_WORD = r"\A[0-9A-Fa-f]{4}\z"

# Payload layouts by case-sensitive device-code prefix: (column, word, divisor).
LAYOUTS: dict[str, list[tuple[str, int, int]]] = {
    "CZ": [("ph", 1, 100), ("moisture", 2, 10), ("ec", 3, 100), ("temperature", 4, 10)],
    "MZ": [("ph", 1, 100), ("ec", 2, 100), ("temperature", 3, 10)],
    "SZ": [("ph", 1, 100), ("ec", 2, 100), ("temperature", 3, 10)],
    "GZ": [("temperature", 1, 10), ("humidity", 2, 10), ("light", 3, 1)],
}
WIDE_COLUMNS = ["ph", "moisture", "ec", "temperature", "humidity", "light"]


def is_well_formed_hex(payload: Column) -> Column:
    """True when the payload is one or more pairs of hex digits; null gives false."""
    return F.coalesce(payload.rlike(WELL_FORMED_HEX), F.lit(False))


def word(payload: Column, position: Column | int) -> Column:
    """Word ``position`` (from 1) as an unsigned integer, null when missing or not hex.

    Each word is checked before ``conv``, which would otherwise read junk such as
    ``ZZ`` as 0.
    """
    pos = position if isinstance(position, Column) else F.lit(position)
    text = F.when(pos >= 1, F.substr(payload, pos * 4 - 3, F.lit(4)))
    return F.when(text.rlike(HEX_WORD), F.conv(text, 16, 10).cast("int"))


def decode_wide_columns(code: Column, payload: Column) -> list[Column]:
    """The six measurement columns of a payload, by the device code's prefix."""
    words = {k: word(payload, k) for k in range(1, 5)}
    out = []
    for name in WIDE_COLUMNS:
        expr = None
        for prefix, layout in LAYOUTS.items():
            for column, k, divisor in layout:
                if column != name:
                    continue
                value = words[k] / F.lit(float(divisor))
                cond = code.startswith(prefix)
                expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        out.append((expr if expr is not None else F.lit(None)).cast("double").alias(name))
    return out

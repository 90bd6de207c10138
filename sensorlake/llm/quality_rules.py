"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a new policy, or the effect of leaving a rule
out, is a bitwise operation on the ledger and never reads the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import BREAK_CHARS, read, words

SYMBOLS = "#*$%&|<>"

# Rule name -> SQL condition over the measurements under which a document fails.
# A rule's bit is its place in this table: append new rules, never reorder.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars > 15 * n_words OR word_chars < 2 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules: a document that fails any of them is rejected."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_phrases"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column behind a one-row generator, so that it's computed once however often it's used."""
    return rows.withColumn(name, F.explode(F.array(value)))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and all measurements of each document.

    ``n_repeat_words`` counts words in a three-word window that the text has twice
    or more. Windows are compared by a 64-bit hash; sorted together with their
    positions, equal ones lie side by side, so long texts cost n log n.
    """
    text = F.coalesce("text", F.lit(""))
    solid = F.length(F.translate(text, BREAK_CHARS, ""))
    rows = docs.select("doc_id", F.explode(F.array(F.struct(
        words(text).alias("w"), solid.cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, BREAK_CHARS, "") != "").alias("lines")))).alias("m"))
    rows = _once(rows.select("doc_id", "m.*"), "windows", F.transform(
        F.slice("w", 1, F.greatest(F.size("w") - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2)))).select(
        "doc_id", "word_chars", "n_symbols", "windows", F.size("w").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    # The low bits of each hash make room for the position; the full hashes are compared after sorting.
    low = F.expr("shiftleft(1L, length(bin(size(windows)))) - 1")
    rows = _once(rows, "low", low)
    packed = F.transform("windows", lambda h, i: h.bitwiseAND(F.bitwise_not("low")).bitwiseOR(i))
    rows = _once(rows, "sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(packed))
                 .otherwise(F.array().cast("array<bigint>")))

    def window(k: Column) -> Column:
        return F.get("windows", F.get("sorted", k).bitwiseAND(F.col("low")).cast("int"))

    twice = F.filter("sorted", lambda e, k: (window(k) == window(k - 1)) | (window(k) == window(k + 1)))
    rows = _once(rows, "places", F.sort_array(F.transform(twice, lambda e: e.bitwiseAND(F.col("low")))))
    reach = F.transform("places", lambda x, k: F.least(F.coalesce(F.get("places", k + 1) - x, F.lit(3)), F.lit(3)))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                       F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_repeat_words"))


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its measurements and ``failed``, a bit for each failed rule.

    A null or empty text has no words and fails ``few_words``. Repeated rows
    each get their own row. Other columns of ``docs`` are left out, so their
    names can't clash.
    """
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents failing it, and those only it rejects.

    ``only`` is what dropping the rule would let back in. One pass of bitwise
    sums over the ledger; an empty ledger gives zeros.
    """
    failed = F.col("failed").bitwiseAND(F.lit(policy.mask))
    masks = {rule: 1 << list(RULES).index(rule) for rule in policy.rules}
    sums = rows.agg(*[F.count_if(failed.bitwiseAND(F.lit(m)) != 0).alias(f"{r}_any") for r, m in masks.items()],
                    *[F.count_if(failed == m).alias(f"{r}_only") for r, m in masks.items()])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), F.lit(r).alias("rule"),
                 F.col(f"{r}_any").alias("failing"), F.col(f"{r}_only").alias("only")) for r in masks])))


def judge_documents(spark: SparkSession, location: str) -> DataFrame:
    """Measure every document, and keep those that pass the standard policy."""
    rows = ledger(read(spark, location, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "failed", "n_lines")

"""JSON envelope expressions for push messages.

Bodies are parsed into a VARIANT with :func:`with_json`, which gives null for
text that is not exactly one JSON value and for objects that repeat a key; every field is
then read with variant path expressions. Python-style truthiness decides what
counts as missing: null, ``""``, ``false``, ``0`` and empty containers.

Envelope precedence, first to last:

1. top-level ``deviceName`` (else ``device``), ``data`` and ``timestamp``;
2. only while data is missing, ``m2m:cin.con`` holding JSON object text
   supplies data and fills a missing name, never a time;
3. only while data is missing, an object ``payload`` supplies data and fills
   a missing name and time; any other ``payload``, null included, ends parsing
   and leaves name, data and time missing;
4. only while data is missing, a subscription notification's
   ``m2m:sgn.nev.rep.m2m:cin.con`` acts like step 2.

The steps are written in closed form: every candidate field is extracted
once, and one ``CASE`` per output picks the first candidate the precedence
allows. Chained step-by-step rewrites would nest each step's expression into
the next and grow the plan exponentially once Catalyst inlines aliases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import computed_once

CIN_CON = '$["m2m:cin"].con'
NOTIFICATION_CON = '$["m2m:sgn"].nev.rep["m2m:cin"].con'

# JSON texts of the values Python treats as false.
FALSY_JSON = ("null", '""', "false", "0", "0.0", "-0", "-0.0", "{}", "[]")


def truthy(v: Column) -> Column:
    """Python truthiness of a variant value; an absent value is false."""
    return ~F.coalesce(F.to_json(v).isin(*FALSY_JSON), F.lit(True))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def field(v: Column, path: str) -> Column:
    """The variant at ``path``: SQL null when absent, a variant null for JSON null."""
    return F.variant_get(v, path, "variant")


def as_text(v: Column) -> Column:
    """A variant as text: strings unchanged, other values as their JSON text."""
    return F.try_variant_get(v, "$", "string")


def with_json(df: DataFrame, keep: list[str], **texts: Column) -> DataFrame:
    """``keep`` columns plus a variant for each named text that is exactly one JSON value; null for any other text.

    The parser stops after the first value, so text after it would be accepted.
    Inside brackets such text breaks the array or adds an element; a text that
    closes the bracket itself breaks the object. Each text is parsed in these two
    forms once per row, however often later columns use the result. A filter on the
    result would be pushed below and parse again: put :func:`computed_once` between them.
    """
    parses = []
    for name, text in texts.items():
        parses += [F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias(f"{name}_list"),
                   F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull().alias(f"{name}_whole")]
    listed = {name: F.col(f"{name}_list") for name in texts}
    return df.select(*keep, *parses).select(*keep, *[
        F.when(F.col(f"{name}_whole") & field(v, "$[1]").isNull(), field(v, "$[0]")).alias(name) for name, v in listed.items()])


def object_text(v: Column) -> Column:
    """The text in a variant that may hold a JSON object; null if it holds no text."""
    return F.when(is_string(v), as_text(v))


def with_envelope(messages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc`` (the parsed body), ``_obj`` and the resolved ``_name``, ``_data``, ``_ts``."""
    df = with_json(messages, messages.columns, _doc=F.col(body))
    df = df.withColumn("_obj", is_object(F.col("_doc")))
    d = F.when(F.col("_obj"), F.col("_doc"))
    df = with_json(df, df.columns, _con=object_text(field(d, CIN_CON)), _note=object_text(field(d, NOTIFICATION_CON)))
    df = df.select(
        "*",
        field(d, "$.deviceName").alias("_t_dn"), field(d, "$.device").alias("_t_dev"),
        field(d, "$.data").alias("_t_data"), field(d, "$.timestamp").alias("_t_ts"),
        F.when(is_object(F.col("_con")), F.col("_con")).alias("_c"),
        field(d, "$.payload").alias("_p"),
        F.when(is_object(F.col("_note")), F.col("_note")).alias("_n"))
    c, p, n = F.col("_c"), F.col("_p"), F.col("_n")
    df = df.select(
        "*",
        truthy(F.col("_t_dn")).alias("_ok_dn"), truthy(F.col("_t_dev")).alias("_ok_dev"),
        truthy(F.col("_t_data")).alias("_ok_data"), truthy(F.col("_t_ts")).alias("_ok_ts"),
        field(c, "$.deviceName").alias("_c_dn"), field(c, "$.data").alias("_c_data"),
        is_object(p).alias("_p_obj"),
        field(p, "$.deviceName").alias("_p_dn"), field(p, "$.data").alias("_p_data"),
        field(p, "$.timestamp").alias("_p_ts"),
        field(n, "$.deviceName").alias("_n_dn"), field(n, "$.data").alias("_n_data"))
    df = df.select(
        "*",
        truthy(F.col("_c_dn")).alias("_ok_c_dn"), truthy(F.col("_c_data")).alias("_ok_c_data"),
        truthy(F.col("_p_dn")).alias("_ok_p_dn"), truthy(F.col("_p_data")).alias("_ok_p_data"),
        truthy(F.col("_n_dn")).alias("_ok_n_dn"), truthy(F.col("_n_data")).alias("_ok_n_data"))
    col = F.col
    step2 = ~col("_ok_data") & c.isNotNull()
    data2 = col("_ok_data") | (step2 & col("_ok_c_data"))
    step3 = ~data2 & p.isNotNull()
    data3 = data2 | (step3 & col("_p_obj") & col("_ok_p_data"))
    void = step3 & ~col("_p_obj")
    step4 = ~data3 & ~void & n.isNotNull()
    df = df.select("*", step2.alias("_s2"), step3.alias("_s3"), step4.alias("_s4"),
                   void.alias("_void"))
    s2, s3, s4, vd = col("_s2"), col("_s3"), col("_s4"), col("_void")
    name = (F.when(vd, None)
            .when(col("_ok_dn"), col("_t_dn"))
            .when(col("_ok_dev"), col("_t_dev"))
            .when(s2 & col("_ok_c_dn"), col("_c_dn"))
            .when(s3 & col("_ok_p_dn"), col("_p_dn"))
            .when(s4 & col("_ok_n_dn"), col("_n_dn")))
    data = (F.when(col("_ok_data"), col("_t_data"))
            .when(s2 & col("_ok_c_data"), col("_c_data"))
            .when(s3 & col("_p_obj") & col("_ok_p_data"), col("_p_data"))
            .when(s4 & col("_ok_n_data"), col("_n_data")))
    ts = F.when(vd, None).when(s3 & ~col("_ok_ts"), col("_p_ts")).otherwise(col("_t_ts"))
    helpers = [c for c in df.columns if c.startswith(("_t_", "_ok_", "_c", "_p", "_n", "_s"))
               or c == "_void"]
    return df.select("*", name.alias("_name"), data.alias("_data"), ts.alias("_ts")).drop(*helpers)


def envelope_columns() -> list[Column]:
    """``device_code``, ``encoded_data``, ``data_kind`` and ``ts_text`` from the variants.

    ``_name`` and ``_data`` are only ever set to truthy values, so null means missing.
    """
    name, data, ts = F.col("_name"), F.col("_data"), F.col("_ts")
    data_kind = (F.when(data.isNull(), "missing").when(is_string(data), "string")
                 .otherwise("other"))
    return [
        as_text(name).alias("device_code"),
        F.when(is_string(data), as_text(data)).alias("encoded_data"),
        data_kind.alias("data_kind"),
        F.when(is_string(ts), as_text(ts)).alias("ts_text"),
    ]


def with_envelope_fields(messages: DataFrame, keep: list[str] | None = None,
                         extra: list[Column] | None = None) -> DataFrame:
    """``keep`` columns of the messages plus the envelope columns (and ``extra``).

    The parsed columns come out of a one-row ``inline`` generator. Catalyst
    never pushes a filter on generated columns below the generator, so a
    later filter or join on ``device_code`` runs on the parsed value instead
    of being rewritten into a second, inlined copy of the whole parse.
    """
    env = with_envelope(messages)
    keep = list(messages.columns) if keep is None else keep
    parsed = envelope_columns() + list(extra or [])
    return computed_once(env, keep, parsed)

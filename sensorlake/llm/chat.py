"""Chat formatting: records of many layouts become canonical turns, then one training text per conversation.

A layout is recognised by the fingerprint of its nested field paths, which
selects a declarative mapping. The template marks turns, and texts that
contain its control strings are escaped, so a text can be read back exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from sensorlake.llm.common import let

TURN_START, TURN_END = "### ", "\n</turn>\n"
# A backslash before a run of three or more # or before </turn> takes its meaning as a mark away.
CONTROL = r"(\\*)(#{3,}|</turn>)"
ESCAPED = r"\\(\\*)(#{3,}|</turn>)"

# Field paths of a layout -> its turns as (role, text) SQL pairs. A role in quotes is fixed. For a
# layout with a list of messages the pair is read from each element, and "turn" is its place.
PAIRS = {
    "prompt,response": [("'user'", "prompt"), ("'assistant'", "response")],
    "prompt,completion": [("'user'", "prompt"), ("'assistant'", "completion")],
    "question,answer": [("'user'", "question"), ("'assistant'", "answer")],
    "instruction,output": [("'user'", "instruction"), ("'assistant'", "output")],
    "instruction,input,output": [("'user'", "concat_ws('\n\n', instruction, nullif(input, ''))"),
                                 ("'assistant'", "output")],
    "system,prompt,response": [("'system'", "system"), ("'user'", "prompt"), ("'assistant'", "response")],
}
LISTS = {
    "messages,messages.role,messages.content": ("messages", "role", "content"),
    "messages,messages.role,messages.text": ("messages", "role", "text"),
    "conversations,conversations.from,conversations.value": ("conversations", "from", "value"),
}
ROWS = {"turn,role,text": ("role", "text"), "turn,role,content": ("role", "content")}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, above: str = "") -> list[str]:
    """Every nested field path of a schema; list elements have their list's path."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, above)
    if not isinstance(kind, StructType):
        return []
    return [path for field in kind for path in
            (above + field.name, *field_paths(field.dataType, f"{above}{field.name}."))]


def fingerprint(paths: list[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(paths.split(",")): mapping for table in (PAIRS, LISTS, ROWS) for paths, mapping in table.items()}


def record_fingerprint(record: Column) -> Column:
    """The fingerprint of each JSON record, for tables that mix layouts; null for text that isn't a JSON object.

    Types are cut from the record's schema and its field names joined to paths
    for the two levels that the mappings use. Fields of lists are those of any element.
    """
    parsed = F.try_parse_json(record)
    top = F.json_object_keys(record)
    inner = F.flatten(F.transform(top, lambda key: F.transform(
        F.coalesce(F.json_object_keys(F.get(F.from_json(F.get(F.map_values(F.map_filter(
            F.from_json(record, "map<string,string>"), lambda k, _: k == key)), F.lit(0)), "array<string>"), F.lit(0))),
            F.array().cast("array<string>")),
        lambda name: F.concat(key, F.lit("."), name))))
    paths = F.array_join(F.sort_array(F.concat(top, inner)), "\n")
    return F.when(parsed.isNotNull(), F.substring(F.sha2(paths, 256), 1, 16))


def _role(role: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.coalesce(F.get(F.array(known[role]), F.lit(0)), role, F.lit(""))


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """Turns ``conv_id, turn, role, text`` of records that share one layout.

    ``key`` names the column of the conversation; the fingerprint of the other
    columns selects the mapping, and an unknown layout raises ValueError. Null
    roles and texts become empty, and null message lists give no turns.
    """
    paths = [p for p in field_paths(records.schema) if p != key]
    mapping = MAPPINGS.get(fingerprint(paths))
    if mapping is None:
        raise ValueError(f"no mapping for records with the fields {', '.join(sorted(paths))}")
    conv = F.col(key).alias("conv_id")
    if isinstance(mapping, list):
        turns = F.array(*[F.struct(F.expr(role).alias("role"), F.expr(text).cast("string").alias("text"))
                          for role, text in mapping])
        found = records.select(conv, F.posexplode(turns).alias("turn", "m")).select("conv_id", "turn", "m.role", "m.text")
    elif len(mapping) == 3:
        items, role, text = mapping
        found = (records.select(conv, F.posexplode(items).alias("turn", "m"))
                 .select("conv_id", "turn", F.col(f"m.{role}").alias("role"), F.col(f"m.{text}").alias("text")))
    else:
        found = records.select(conv, "turn", F.col(mapping[0]).alias("role"), F.col(mapping[1]).alias("text"))
    return found.select("conv_id", F.col("turn").cast("long").alias("turn"), _role(F.col("role")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))


def canonical_records(records: DataFrame, key: str, record: str) -> DataFrame:
    """Turns of JSON records in column ``record`` that mix layouts, each mapped by its own fingerprint.

    Text that isn't a JSON object, and records of an unknown layout, give no
    turns; ``record_fingerprint`` finds them.
    """
    def value(of: Column, name: str) -> Column:
        return F.get_json_object(of, f"$.{name}")

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.alias("text"))

    def from_list(items: str, role: str, text: str) -> Column:
        return F.transform(F.from_json(value(whole, items), "array<string>"), lambda m: turn(value(m, role), value(m, text)))

    def from_pairs(paths: str, pairs: list[tuple[str, str]]) -> Column:
        fields = F.from_json(whole, ", ".join(f"`{path}` string" for path in paths.split(",")))
        return let(fields, lambda f: F.array(*[turn(F.lit(role.strip("'")), f[text] if text.isidentifier() else F.concat_ws(
            "\n\n", f["instruction"], F.nullif(f["input"], F.lit("")))) for role, text in pairs]))

    whole = F.col("__record")
    turns = F.when(F.lit(False), F.array().cast("array<struct<role:string,text:string>>"))
    for table, made in ((LISTS, lambda paths, found: from_list(*found)), (PAIRS, from_pairs)):
        for paths, mapping in table.items():
            turns = turns.when(F.col("__print") == fingerprint(paths.split(",")), made(paths, mapping))
    return (records.select(F.col(key).alias("conv_id"), F.col(record).alias("__record"))
            .withColumn("__print", record_fingerprint(F.col("__record")))
            .select("conv_id", F.posexplode(turns).alias("turn", "m"))
            .select("conv_id", F.col("turn").cast("long").alias("turn"), _role(F.col("m.role")).alias("role"),
                    F.coalesce("m.text", F.lit("")).alias("text")))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of (text, loss).

    The segments joined are the training text; those with ``loss`` are what the
    model learns to say: the assistant's texts without their marks. Turns are
    in order of turn, role and text, so ties and repeated rows have a fixed
    place. A conversation becomes one value, as it is one training text.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    segments = F.flatten(F.transform(F.col("turns"), lambda t: F.array(
        F.struct(F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n")).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", segments.alias("segments"))


def formatted(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a training text as an array of (role, text): the inverse of formatting."""
    pieces = F.filter(F.split(text, TURN_END), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        F.url_decode(F.regexp_extract(piece, f"^{TURN_START}([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(piece, f"^{TURN_START}[^\n]*\n", "")).alias("text")))


def summary(chats: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from the training text and its mask."""
    texts = chats.select("conv_id", "segments", F.explode(F.array(formatted(F.col("segments")))).alias("whole"))
    turns = texts.select("conv_id", "segments", F.length("whole").cast("long").alias("formatted_chars"),
                         F.explode(F.array(read_turns(F.col("whole")))).alias("turns"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (turns.withColumn("learned", F.explode(F.array(learned)))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    "formatted_chars"))

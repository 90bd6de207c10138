"""Log lines grouped by their fixed wording, without a list of patterns.

Words with digits vary from line to line, so lines are first counted by their other words alone. What
is left is small, and only that is split into words to find the rare ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.monitoring import PARSE_LOGS_SQL

ANY = "*"


def line_shapes(parsed_logs: DataFrame) -> DataFrame:
    """``id, words, n, errors, first_seen, last_seen`` of parsed log lines whose words without digits are equal.

    Words are what stands between spaces; those with digits are ``*``. Lines without words are left out.
    Store the result before :func:`log_templates` uses it: ids differ from one computation to the next.
    """
    words = F.filter(F.split("message", " "), lambda w: w != "")
    return (parsed_logs.select(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), ANY).otherwise(w)).alias("words"), "kind", "ts")
            .where(F.size("words") > 0).groupBy("words")
            .agg(F.count("*").alias("n"), F.count_if(F.col("kind") == "error").alias("errors"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
            .withColumn("id", F.monotonically_increasing_id()))


def log_templates(shapes: DataFrame, one_in: int = 1000) -> DataFrame:
    """``template, n, errors, first_seen, last_seen``: lines alike but for words that vary.

    A word is fixed if it has no digits and stands at its position in at least one of ``one_in`` lines.
    Others become ``*``, neighbouring ones a single one.
    """
    lines = shapes.agg(F.sum("n")).first()[0] or 0
    words = shapes.select("id", "n", F.posexplode("words").alias("position", "word"))
    fixed = (words.where(F.col("word") != ANY).groupBy("position", "word").agg(F.sum("n").alias("seen"))
             .where(F.col("seen") * one_in >= lines).select("position", "word", F.col("word").alias("fixed")))
    texts = (words.join(fixed, ["position", "word"], "left").groupBy("id")
             .agg(F.array_sort(F.collect_list(F.struct("position", F.coalesce("fixed", F.lit(ANY)).alias("word")))).alias("words"))
             .select("id", F.col("words.word").alias("words")))
    # A placeholder after a placeholder goes: each word is compared with the one before it.
    earlier = F.concat(F.array(F.lit("")), F.slice("words", F.lit(1), F.size("words") - 1))
    kept = F.filter(F.zip_with("words", earlier, lambda w, e: F.when((w != ANY) | (e != ANY), w)), lambda w: w.isNotNull())
    return (texts.select("id", F.array_join(kept, " ").alias("template")).join(shapes.drop("words"), "id")
            .groupBy("template").agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"),
                                     F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))


LOG_TEMPLATES_SQL = f"""
WITH l AS (
  SELECT row_number() OVER () AS id, ts, kind, [w FOR w IN string_split(message, ' ') IF w <> ''] AS words
  FROM ({PARSE_LOGS_SQL})),
w AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM l),
f AS (
  SELECT position, word FROM w WHERE NOT regexp_matches(word, '[0-9]')
  GROUP BY ALL HAVING count(*) * 1000 >= (SELECT count(*) FROM l WHERE len(words) > 0)),
m AS (SELECT w.id, w.position, CASE WHEN f.word IS NULL THEN '*' ELSE w.word END AS word FROM w LEFT JOIN f USING (position, word)),
k AS (SELECT *, lag(word) OVER (PARTITION BY id ORDER BY position) AS earlier FROM m),
t AS (SELECT id, string_agg(word, ' ' ORDER BY position) AS template FROM k WHERE word <> '*' OR earlier IS DISTINCT FROM '*' GROUP BY id)
SELECT template, count(*) AS n, count(*) FILTER (kind = 'error') AS errors, min(ts) AS first_seen, max(ts) AS last_seen
FROM t JOIN l USING (id) GROUP BY template
"""

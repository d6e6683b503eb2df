"""Finding personal data, first by format and then by bootstrapped context.

Formats find the seed entities: mail and network addresses, card and phone numbers, and
secrets in hexadecimal. The words in front of them are lexical patterns. Patterns and the
values they introduce form a graph that is scored in rounds: a pattern is as reliable as the
values it introduces are on average, and a value is as credible as its best pattern. Values that
reliable patterns introduce are identifiers that no format describes; they may make further
patterns reliable, so scoring goes on until no pattern is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.corpus import read_documents
from tickframe.session import materialize

# Each pattern may start only where a longer match could not have started earlier, which keeps
# long runs of one character class linear; possessive groups keep them off the stack.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9])(?=[0-9]*+[a-f])[0-9a-f]{16,}+(?![A-Za-z0-9])"
# Values that a context can reveal: groups of letters and digits, each with a digit, joined by single separators.
VALUE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]++(?:[\x20./-][A-Za-z]*+[0-9][A-Za-z0-9]*+)*+"
OCTET = r"(?:0++|0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?))"
KINDS = ("email", "ip", "card", "phone", "secret", "context")
SHORTEST = 6            # characters of a value that a context can reveal
SUPPORT = 5             # different values a pattern must introduce before it is believed
RELIABLE = 0.8
PATTERN_LENGTH = 100    # characters of the longest pattern
SPANS = "array<struct<start:int,stop:int,value:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether 16 to 19 digits pass the check sum: every second one from the right is doubled."""
    digits = _digits(match)
    doubled = lambda at: F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int") * (1 + at % 2)
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                        lambda total, at: total + F.floor(doubled(at) / 10).cast("int") + doubled(at) % 10)
    return F.length(digits).between(16, 19) & (total % 10 == 0)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """``(kind, nth, gap, value, before)`` of all matches in order.

    ``gap`` counts the characters since the match before; ``before`` is the last word among them
    with what follows it.
    """
    pairs = F.arrays_zip(F.split(text, pattern).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.transform(F.filter(pairs, lambda pair: pair["match"].isNotNull()), lambda pair, nth: F.struct(
        F.lit(kind).alias("kind"), nth.alias("nth"), F.length(pair["between"]).alias("gap"), pair["match"].alias("value"),
        F.lower(F.regexp_extract(F.right(pair["between"], F.lit(PATTERN_LENGTH)), r"([\p{L}_]+[^\p{L}0-9]*)$", 1)).alias("before")))


def _found(docs: DataFrame) -> DataFrame:
    """One row per input row with all matches by format, and the values that a context could reveal."""
    text = F.col("text")
    numeric = text.rlike("[0-9]")
    kinds = [("email", EMAIL, text.contains("@")), ("ip", IP, numeric), ("card", CARD, numeric), ("phone", PHONE, text.contains("+")),
             ("secret", SECRET, numeric), ("context", VALUE, numeric)]
    none = F.filter(_matches(F.lit(""), "", "x"), lambda match: F.lit(False))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", F.concat(
        *(F.when(possible, _matches(text, kind, pattern)).otherwise(none) for kind, pattern, possible in kinds)).alias("found"))


def _spans(rows: DataFrame) -> DataFrame:
    """``(row, kind, start, stop, value, before)`` of the matches that hold.

    Of the values that a context could reveal, those that overlap another match are left out.
    """
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    value, size = F.col("value"), F.length("value")
    placed = rows.select("row", F.inline("found")).withColumn("stop", F.sum(F.col("gap") + size).over(so_far).cast("int"))
    holds = (F.when(F.col("kind") == "ip", value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
              .when(F.col("kind") == "card", _luhn(value))
              .when(F.col("kind") == "phone", F.length(_digits(value)).between(8, 15))
              .when(F.col("kind") == "context", size >= SHORTEST).otherwise(True))
    spans = placed.where(holds).select("row", "kind", (F.col("stop") - size).alias("start"), "stop", "value", "before")
    seed = F.col("kind") != "context"
    line = Window.partitionBy("row").orderBy("start", ~seed, "stop")
    reached = F.max(F.when(seed, F.col("stop"))).over(line.rowsBetween(Window.unboundedPreceding, -1))
    follows = F.min(F.when(seed, F.col("start"))).over(line.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(follows, F.col("stop")) >= F.col("stop"))
    return spans.withColumn("free", free).where(seed | F.col("free")).drop("free")


def _reliable_patterns(spans: DataFrame) -> DataFrame:
    """The patterns that introduce mostly seeds, or values that other reliable patterns introduce."""
    graph = materialize(spans.where("before <> ''").groupBy(F.col("before").alias("pattern"), "value")
                             .agg(F.max((F.col("kind") != "context").cast("double")).alias("seed")))
    credible, known = graph.groupBy("value").agg(F.max("seed").alias("belief")), 0
    while True:
        scored = graph.join(credible, "value").groupBy("pattern").agg(F.avg("belief").alias("score"), F.count(F.lit(1)).alias("support"))
        patterns = materialize(scored.where((F.col("support") >= SUPPORT) & (F.col("score") >= RELIABLE)).select("pattern", "score"))
        # Beliefs only grow, so patterns once reliable stay so.
        if (count := patterns.count()) == known:
            return patterns
        known = count
        credible = materialize(graph.join(patterns, "pattern", "left").groupBy("value").agg(
            F.max(F.greatest("seed", F.coalesce("score", F.lit(0.0)))).alias("belief")))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns one row per input row: ``doc_id`` and an array ``(start, stop, value)`` for each of the
    kinds email, ip, card, phone, secret and context, in text order. Places count characters
    from 0, stop exclusive. A null text counts as an empty one. Spans of the first four kinds
    depend on the text alone; the last kind holds values revealed by their context. The work on a
    text grows with its length and, for sorting, the number of its matches.
    """
    rows = materialize(_found(docs)).withColumn("row", F.monotonically_increasing_id())
    spans = materialize(_spans(rows))
    revealed = spans.where("kind = 'context'").join(_reliable_patterns(spans).select(F.col("pattern").alias("before")), "before")
    kept = spans.where("kind <> 'context'").unionByName(revealed)
    listed = kept.groupBy("row").agg(*(
        F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("start", "stop", "value")))).alias(kind) for kind in KINDS))
    none = F.expr(f"cast(array() as {SPANS})")
    return rows.select("row", "doc_id").join(listed, "row", "left").select(
        "doc_id", *(F.coalesce(kind, none).alias(kind) for kind in KINDS))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, as counts and places."""
    found = personal_data(read_documents(spark, tables_dir))
    places = lambda kind: F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["stop"]))
    listed = lambda kinds: F.array_join(F.concat(*map(places, kinds)), ",")
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]],
                        F.sha2(listed(KINDS[:4]), 256).alias("base_sha256"), listed(KINDS).alias("spans"))

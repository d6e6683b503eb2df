"""How the sources of each language differ in their words, to find sources that stand out.

A first pass counts in how many documents of its language each term stands and keeps the
frequent ones. Small shards of the kept terms get minimal perfect hashes, which are broadcast;
a second pass counts the kept terms of every source in dense arrays, one number per slot. The
smoothed shares of all terms are then compared shard by shard.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.corpus import broadcast_if_small, read_documents
from tickframe.llm.perfect_hash import PerfectHash
from tickframe.llm.terms import terms
from tickframe.session import materialize

MIN_DOCUMENTS = 30      # documents of its language that a kept term stands in
TOP_TERMS = 50          # terms reported per source
SMOOTHING = 5           # added to every count
SHARD_TERMS = 4096      # terms per perfect hash, on average
TABLE_TERMS = 1_000_000     # kept terms broadcast at once; more take further passes
HELD_TERMS = 400_000    # distinct terms that a task holds before it hands on its counts
HELD_SLOTS = 4_000_000  # dense counters that a task holds before it hands them on
FAN_IN = 64             # tasks whose counters are added up at once

BY_SHARD = ["lang", "source", "shard"]


def _counted(frames: Iterator[pd.DataFrame], keys: list[str],
             words: Callable[[bytes | None], object]) -> Iterator[dict[tuple, Counter]]:
    """Terms counted per key, handed on whenever many have gathered."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    for frame in frames:
        for *key, text in zip(*(frame[k] for k in keys), frame["text"]):
            counts[tuple(key)].update(words(text))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield counts
            counts = defaultdict(Counter)
    yield counts


def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, term)`` of the terms in at least ``min_documents`` documents of their language."""

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for counts in _counted(frames, ["lang"], lambda text: set(terms(text))):
            for (lang,), found in counts.items():
                yield pd.DataFrame({"lang": lang, "term": list(found), "docs": list(found.values())})

    found = docs.select("lang", "text").mapInPandas(tally, "lang string, term binary, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_documents).select("lang", "term")


def hash_shards(kept: DataFrame) -> DataFrame:
    """Perfect hashes of the kept terms: ``(lang, shard, shards, size, lang_size, table)``."""
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("lang_size")).withColumn(
        "shards", F.ceil(F.col("lang_size") / SHARD_TERMS).cast("int"))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        table = PerfectHash(sorted(frame["term"]))
        return frame.head(1)[["lang", "shard", "shards", "lang_size"]].assign(
            size=len(frame), table=pickle.dumps(table))

    dealt = kept.join(broadcast_if_small(sizes), "lang").withColumn("shard", (F.crc32("term") % F.col("shards")).cast("int"))
    return dealt.groupBy("lang", "shard").applyInPandas(
        build, "lang string, shard int, shards int, lang_size long, size long, table binary")


def _recount(docs: DataFrame, tables: DataFrame) -> DataFrame:
    """``(lang, source, shard, task, counts)``: dense counts of the tables' terms, once or more per task."""
    rows = tables.select("lang", "shard", "shards", "table").collect()      # TABLE_TERMS terms at most
    shared = docs.sparkSession.sparkContext.broadcast(rows)

    def recount(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, dict[int, PerfectHash]] = defaultdict(dict)
        shards = {}
        for row in shared.value:
            known[row["lang"]][row["shard"]] = pickle.loads(row["table"])
            shards[row["lang"]] = row["shards"]
        slots: dict[tuple[str, str, int], np.ndarray] = {}

        def handed_on() -> pd.DataFrame:
            out = pd.DataFrame(list(slots), columns=BY_SHARD).assign(counts=[c.tobytes() for c in slots.values()])
            slots.clear()
            return out

        for counts in _counted(frames, ["lang", "source"], terms):
            for (lang, source), found in counts.items():
                if lang not in known:
                    continue
                words = np.empty(len(found), object)
                words[:] = list(found)
                times = np.fromiter(found.values(), np.int64, len(found))
                shard = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % shards[lang]
                for number, table in known[lang].items():
                    mine = np.flatnonzero(shard == number)
                    slot = table.find(words[mine])
                    dense = slots.setdefault((lang, source, number), np.zeros(len(table.keys), np.int64))
                    dense[slot[slot >= 0]] += times[mine[slot >= 0]]
                if sum(map(len, slots.values())) > HELD_SLOTS:
                    yield handed_on()
        yield handed_on()

    return docs.select("lang", "source", "text").mapInPandas(
        recount, "lang string, source string, shard int, counts binary").withColumn("task", F.spark_partition_id())


def _added_up(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the dense arrays of equal keys. Arrays of one key have one length."""

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, np.int64) for part in frame["counts"])
        return frame.head(1)[keys].assign(counts=total.tobytes(), total=int(total.sum()))

    fields = [f"{k} {counts.schema[k].dataType.simpleString()}" for k in keys]
    return counts.groupBy(*keys).applyInPandas(add, ", ".join([*fields, "counts binary", "total long"]))


def kept_counts(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """``(lang, source, shard, counts, total)``: how often each source holds each kept term.

    Shards are broadcast in groups of about ``TABLE_TERMS`` terms; each group takes a pass over the texts.
    """
    passes = max(1, -(-(shards.agg(F.sum("size")).first()[0] or 0) // TABLE_TERMS))
    parts = [_recount(docs, shards.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == at))
             for at in range(passes)]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.union(part)
    tasks = docs.rdd.getNumPartitions()
    while tasks > FAN_IN:
        counts = _added_up(counts.withColumn("task", F.floor(F.col("task") / FAN_IN)), [*BY_SHARD, "task"]).drop("total")
        tasks = -(-tasks // FAN_IN)
    return materialize(_added_up(counts, BY_SHARD))


def smoothed_shares(counts: np.ndarray, total: int | np.ndarray, vocabulary: int) -> np.ndarray:
    """``1 + floor(10^9 (count + 5) / (total + 5 vocabulary))`` in 64-bit integers, exact up to 2*10^14 words."""
    whole = np.asarray(total) + SMOOTHING * vocabulary
    high, rest = np.divmod((counts + SMOOTHING) * 32_000, whole)
    return 1 + high * 31_250 + rest * 31_250 // whole


def _compare(groups: pd.DataFrame, tables: pd.DataFrame, top: int) -> pd.DataFrame:
    """Differences inside one shard of a language; ``groups`` has a row for every source."""
    keys = pickle.loads(tables["table"][0]).keys if len(tables) else np.empty(0, object)
    size = int(tables["lang_size"][0]) if len(tables) else 0
    counts = np.stack([np.zeros(len(keys), np.int64) if part is None else np.frombuffer(part, np.int64)
                       for part in groups["counts"]])
    totals, sources = groups["total"].to_numpy(np.int64), groups["source"].to_numpy(object)
    if size:
        shares = smoothed_shares(counts, totals[:, None], size)
        usual = smoothed_shares(counts.sum(axis=0), int(totals.sum()), size)
    else:
        shares, usual = counts, counts.sum(axis=0)
    found = []
    for at, source in enumerate(sources):
        others = np.delete(np.arange(len(sources)), at)
        apart = np.abs(shares - shares[at]).sum(axis=1)
        found.append(pd.DataFrame({"source": source, "part": "pair", "item": sources[others], "value": apart[others]}))
        over = np.flatnonzero((counts[at] > 0) & (shares[at] > usual))
        gaps = pd.DataFrame({"source": source, "part": "term", "item": [k.decode() for k in keys[over]],
                             "value": shares[at][over] - usual[over]})
        found.append(gaps.sort_values(["value", "item"], ascending=[False, True]).head(top))
    out = pd.concat(found)
    return out.assign(lang=groups["lang"][0])[["lang", "source", "part", "item", "value"]]


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of every language. Returns ``(lang, source, part, item, value, rank)``.

    With ``part`` 'pair', ``item`` is another source of the language and ``value`` the sum of
    the differences between both sources' shares of every kept term. With 'term', ``item`` is a
    term that the source uses more than its language does, and ``value`` the difference; only
    the ``top`` largest are returned. Shares are smoothed and in billionths. Ranks start at 1,
    the largest value first, equal values in the items' byte order.

    Null texts, languages and sources count as empty ones. A repeated row counts as often as it
    stands there. A language without kept terms has pairs of value 0 and no terms.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.col("text").cast("binary").alias("text"))
    shards = materialize(hash_shards(materialize(frequent_terms(named, min_documents))))
    counts = kept_counts(named, shards)
    totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("total"))
    groups = (named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                   .join(shards.select("lang", "shard"), "lang", "left")
                   .join(counts.drop("total"), ["lang", "source", "shard"], "left")
                   .fillna({"total": 0, "shard": -1}))
    found = groups.groupBy("lang", "shard").cogroup(shards.groupBy("lang", "shard")).applyInPandas(
        lambda group, tables: _compare(group, tables, top), "lang string, source string, part string, item string, value long")
    whole = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = whole.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of every language in the documents table."""
    return divergence(read_documents(spark, tables_dir))

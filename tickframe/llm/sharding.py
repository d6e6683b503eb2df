"""Dividing documents into shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text and then by id, so equal texts lie side by side
and only a text whose copies outweigh a shard is divided. A sample in which a record's chance
grows with its size gives quantile boundaries, many ranges to a shard. Every range is then
measured exactly, and a range that would overfill its shard is subdivided at the record
where the shard is full. What remains is one cut per shard: placing a record is a
search among the cuts, without any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.corpus import read_documents
from tickframe.session import materialize

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
RECORD_OVERHEAD = 8     # bytes that a stored record takes besides its text
LOWEST = -(1 << 63)


def record_key(doc_id: Column, text: Column) -> Column:
    """The sort key of a record: text hash, then id. A null text counts as an empty one."""
    return F.struct(F.xxhash64(F.coalesce(text, F.lit(""))).alias("content"),
                    F.coalesce(doc_id.cast("long"), F.lit(LOWEST)).alias("id"))


def record_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


def count_reached(key: Column, bounds: list[tuple[int, int]]) -> Column:
    """How many of the sorted ``bounds`` are at or before ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    array = F.expr("array(" + ", ".join(
        f"named_struct('content', {content}L, 'id', {doc_id}L)" for content, doc_id in bounds) + ")")
    steps = F.lit([1 << k for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(array, at + step - 1) <= key), at + step).otherwise(at))


def _splitters(records: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Quantile boundaries of a size-weighted sample; the sample's size does not depend on the data's."""
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total)
    draw = F.pmod(F.xxhash64("key.content", "key.id", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = records.where(draw < chance).agg(F.array_sort(F.collect_list("key")).alias("keys"))
    every = F.filter("keys", lambda _, i: i % SAMPLES_PER_RANGE == SAMPLES_PER_RANGE - 1)
    return sorted({(k["content"], k["id"]) for k in sample.select(every.alias("keys")).first()["keys"]})


def _numbered(records: DataFrame, bounds: list[tuple[int, int]]) -> DataFrame:
    """Add each record's row number and byte position in key order, range by range."""
    ranged = materialize(records.withColumn("range", count_reached(F.col("key"), bounds)))
    # One total for each range, of which there is a fixed number.
    totals = {r["range"]: (r["rows"], r["bytes"]) for r in ranged.groupBy("range").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).collect()}
    rows, sizes = zip(*(totals.get(k, (0, 0)) for k in range(len(bounds) + 1)))
    inside = Window.partitionBy("range").orderBy("key")
    through = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (ranged.withColumn("row", _earlier(rows) + F.row_number().over(inside) - 1)
                  .withColumn("position", _earlier(sizes) + through - F.col("size")))


def _earlier(totals: tuple[int, ...]) -> Column:
    """The sum of the totals of all ranges before the row's own."""
    return F.get(_longs(accumulate(totals, initial=0)), F.col("range"))


def _longs(values: Iterable[int]) -> Column:
    return F.expr("array(" + ", ".join(f"{value}L" for value in values) + ")")


def shard_cuts(numbered: DataFrame, shards: int) -> tuple[list[int], list[tuple[int, int]]]:
    """The shards that hold records, and the key at which each of them begins.

    A cut inside the copies of one text moves to the nearer end of them, unless they outweigh a shard.
    """
    total = numbered.agg(F.sum("size")).first()[0] or 1
    middle = F.col("position") + F.col("size") / 2
    full = F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int")
    firsts = sorted((r["shard"], r["key"]["content"], r["key"]["id"], r["at"]) for r in numbered.groupBy(full.alias("shard")).agg(
        F.min("key").alias("key"), F.min("position").alias("at")).collect())
    copies = {r["content"]: r for r in numbered.where(F.col("key.content").isin([c for _, c, _, _ in firsts])).groupBy(
        "key.content").agg(F.sum("size").alias("weight"), F.min("position").alias("start")).collect()}
    cuts = {}
    for shard, content, doc_id, at in firsts:
        weight, start = copies[content]["weight"], copies[content]["start"]
        if weight > total / shards:
            cuts[content, doc_id] = shard
        else:
            # The next hash is the first that may follow the copies.
            cuts[content + (2 * (at - start) > weight), LOWEST] = shard
    return list(cuts.values()), list(cuts)


def _records(docs: DataFrame) -> DataFrame:
    return docs.select(record_key(F.col("doc_id"), F.col("text")).alias("key"), record_size(F.col("text")).alias("size"))


def _measure(records: DataFrame, shards: int) -> DataFrame:
    total = records.agg(F.sum("size")).first()[0] or 1
    return _numbered(records, _splitters(records, total, shards * RANGES_PER_SHARD))


def shard_of(key: Column, held: list[int], cuts: list[tuple[int, int]]) -> Column:
    """The shard whose range holds ``key``."""
    return F.coalesce(F.get(F.lit(held or [0]), F.greatest(count_reached(key, cuts) - 1, F.lit(0))), F.lit(0))


def add_shard(docs: DataFrame, shards: int, column: str = "shard") -> DataFrame:
    """All rows and columns of ``docs`` plus the shard (0 to ``shards - 1``) of each row.

    Shards get near-equal bytes. Repeated rows stay together; a row without text or id is
    placed like any other. ``column`` replaces a column of that name.
    """
    held, cuts = shard_cuts(_measure(materialize(_records(docs)), shards), shards)
    return docs.withColumn(column, shard_of(record_key(F.col("doc_id"), F.col("text")), held, cuts))


def shard_slots(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus the record overhead, ``slot`` the document's
    place in its shard, counted from 0 without gaps. A null text counts as an empty one.
    """
    records = materialize(docs.select(
        "doc_id", record_key(F.col("doc_id"), F.col("text")).alias("key"), record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")))
    numbered = materialize(_measure(records, shards))
    held, cuts = shard_cuts(numbered, shards)
    placed = numbered.withColumn("shard", shard_of(F.col("key"), held, cuts))
    starts = dict(map(tuple, placed.groupBy("shard").agg(F.min("row")).collect()))
    first_row = F.get(_longs(starts.get(k, 0) for k in range(shards)), F.col("shard"))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("row") - first_row).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_slots(read_documents(spark, tables_dir), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

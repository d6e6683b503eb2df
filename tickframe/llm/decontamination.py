"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

A short item covers a tiny part of a long document, so whole-text signatures say nothing.
Items are therefore partitioned by size, and each partition is searched with windows that are
small against its items. A window is described by its MinHash, the smallest of its shingle
hashes. Items give the MinHashes of all their windows, documents those of every ``stride``-th.
Each changed word breaks five neighbouring shingles, so a document that holds four fifths of
an item holds an unbroken run of ``width + stride - 1`` of its shingles, and with it one of the
item's windows. Candidates are then verified on full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.corpus import broadcast_if_small, read_benchmark, read_documents
from tickframe.session import materialize

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Partitions of the items: smallest number of shingles, window width, stride in documents.
PARTITIONS = ((1, 1, 1), (4, 2, 3), (8, 4, 4))


def _with_shingles(texts: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``shingles``: hashes of the 5-word shingles in order, whatever their case.

    Words are runs of letters and digits. A text of fewer than five words has one shingle, its whole
    word sequence; a text without words, or no text, is left out.
    """
    words = texts.select(*keep, F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "").alias("words"))
    codes = words.select(*keep, F.transform("words", lambda word: F.xxhash64(word)).alias("codes"))
    shingle = F.transform(F.sequence(F.lit(0), F.greatest(F.size("codes") - SHINGLE_WORDS, F.lit(0))), lambda at: F.xxhash64(
        *[F.get("codes", at + k) for k in range(SHINGLE_WORDS)]))
    return codes.where(F.size("codes") > 0).select(*keep, shingle.alias("shingles"))


def _minhashes(width: int, stride: int) -> Column:
    """Distinct MinHashes of the windows of ``width`` shingles that start at every ``stride``-th."""
    last = F.greatest(F.size("shingles") - width + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last, F.lit(stride)),
                                        lambda at: F.array_min(F.slice("shingles", at, width))))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``. Returns
    ``doc_id``, ``item_id`` and ``containment``: the share of the item's distinct shingles that
    the document holds, where it is at least ``containment`` (0.8 or more). An item of
    fewer than five words is found in documents that consist of just these words. Rows without words
    or without id have no pairs. Rows that repeat an id count as one, with their highest containment.
    """
    size = F.size("shingles")
    partition = sum((F.when(size >= least, 1).otherwise(0) for least, _, _ in PARTITIONS[1:]), F.lit(0))
    items = materialize(_with_shingles(benchmark.where("item_id is not null"), "item_id")
                        .withColumn("partition", partition))
    used = sorted(r["partition"] for r in items.select("partition").distinct().collect()) or [0]
    sketches = broadcast_if_small(items.select("item_id", "partition", F.explode(F.element_at(F.array(*[
        _minhashes(width, 1) for _, width, _ in PARTITIONS]), F.col("partition") + 1)).alias("minhash")))
    known = docs.where("doc_id is not null").select("doc_id", "text")
    windows = _with_shingles(known, "doc_id").select("doc_id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("partition"), _minhashes(*PARTITIONS[k][1:]).alias("minhashes")) for k in used])).alias("w"))
    hits = (windows.select("doc_id", "w.partition", F.explode("w.minhashes").alias("minhash"))
                   .join(sketches, ["partition", "minhash"]).select("doc_id", "item_id").distinct())
    candidates = materialize(hits)
    found = broadcast_if_small(candidates.select("doc_id").distinct())
    texts = _with_shingles(known.join(found, "doc_id"), "doc_id")
    wanted = items.select("item_id", F.array_distinct("shingles").alias("wanted"))
    share = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    return (candidates.join(texts, "doc_id").join(wanted, "item_id")
                      .groupBy("doc_id", "item_id").agg(F.max(share).alias("containment"))
                      .where(F.col("containment") >= containment))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_leaks(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir))

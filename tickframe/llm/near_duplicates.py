"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

1. Every text becomes its set of distinct 5-word shingles. Two permutations give all
   signature coordinates: the first places a shingle in a circular universe, the second
   ranks the places, and coordinate ``k`` is the smallest rank after a shift by ``k``.
2. Documents with equal sets form one class, so copies are compared once whatever
   their number.
3. Classes that agree on a whole band of the signature are candidates. Each bucket
   belongs to the member that shares most buckets with others (its hub); all members of
   a hub's buckets form one group, so a pair that meets in many bands is compared once.
4. A group is compared exactly, on full shingle sets, in pairs of bounded blocks. A task
   returns a spanning forest of the links it finds, never all pairs.
5. Connected components of the links give each document its group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.components import component_labels
from tickframe.llm.corpus import broadcast_if_small, read_documents
from tickframe.llm.shingles import WordHashes, shingle_set
from tickframe.session import materialize

UNIVERSE_BITS = 20      # places of the circular universe
BAND_ROWS = 6
MISSED = 5e-5           # probability that a pair just similar enough shares no band
BLOCK = 256             # classes compared with one another in one task


class CirculantMinHash:
    """Signature coordinates from two permutations, the second one shifted circularly."""

    def __init__(self, coordinates: int, seed: int = 7):
        ranks = np.random.default_rng(seed).permutation(1 << UNIVERSE_BITS).astype(np.uint32)
        circle = np.concatenate([ranks, ranks[:coordinates]])
        self.shifted = np.lib.stride_tricks.sliding_window_view(circle, coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        # An odd factor permutes the 64-bit hashes; the top bits are the place on the circle.
        places = (shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - UNIVERSE_BITS)
        best = None
        for start in range(0, len(places), 4096):
            part = self.shifted[places[start:start + 4096]].min(axis=0)
            best = part if best is None else np.minimum(best, part)
        return best


def band_count(percent: int) -> int:
    """Bands needed so that a pair of this similarity is missed with probability ``MISSED`` at most."""
    return math.ceil(math.log(MISSED) / math.log(1 - (min(percent, 99) / 100) ** BAND_ROWS))


def _signer(bands: int) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def signatures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """Size, fingerprint and band keys of each text's shingle set."""
        minhash = CirculantMinHash(bands * BAND_ROWS)
        for batch in texts:
            hashes = WordHashes()
            rows = []
            for text in batch:
                shingles = shingle_set(text, hashes)
                if not len(shingles):
                    rows.append((0, None, None))
                    continue
                signature = minhash.signature(shingles).reshape(bands, BAND_ROWS)
                keys = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) >> 1 for k, band in enumerate(signature)]
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), keys))
            yield pd.DataFrame(rows, columns=["n_shingles", "content", "bands"])
    return signatures


def _hub_members(classes: DataFrame) -> DataFrame:
    """``(hub, member)``: for each candidate bucket, all members under the bucket's hub."""
    entries = classes.select("rep", F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    shared = materialize(entries.join(crowded, "bucket"))
    reach = shared.groupBy("rep").agg(F.sum("crowd").alias("reach"))
    hubs = (shared.join(reach, "rep").groupBy("bucket")
                  .agg(F.max_by("rep", F.struct("reach", "rep")).alias("hub")))
    return materialize(shared.join(hubs, "bucket")
                             .select("hub", F.col("rep").alias("member")).distinct())


def _link_finder(percent: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        """Exact links within one block, or between two, as a spanning forest."""
        hashes = WordHashes()
        sets = [shingle_set(text, hashes) for text in group["text"]]
        ids, sizes = group["member"].to_numpy(), np.array([len(s) for s in sets])
        first, second = group["i"].iloc[0], group["j"].iloc[0]
        asking = np.flatnonzero(group["own"] == first)
        asked = np.flatnonzero(group["own"] == second)
        held = np.concatenate([sets[k] for k in asked]) if len(asked) else np.empty(0, np.uint64)
        order = np.argsort(held, kind="stable")
        held, holder = held[order], np.repeat(asked, sizes[asked])[order]
        root = np.arange(len(sets))
        found = []
        for k in asking:
            # The asked documents that hold each shingle of document k, counted per document.
            low, high = np.searchsorted(held, sets[k]), np.searchsorted(held, sets[k], "right")
            runs = high - low
            at = np.repeat(low - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
            common = np.bincount(holder[at], minlength=len(sets))
            for other in np.flatnonzero(100 * common >= percent * (sizes + sizes[k] - common)):
                if root[other] != root[k]:
                    root[root == root[other]] = root[k]
                    found.append((ids[k], ids[other]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return links


def _with_text(placed: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the text of each member's document; a short id list is broadcast to the scan."""
    wanted = broadcast_if_small(placed.select("member").distinct())
    texts = docs.select(F.col("doc_id").alias("member"), "text").join(wanted, "member")
    return placed.join(texts, "member")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have ``100 * |A & B| >= percent * |A | B|``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable
    through links) and ``kept`` (whether the document is that one). A document without words,
    or without text, links with nothing. A row without doc_id is kept, with a null component.
    Rows that repeat a doc_id with the same text get the same answer.
    """
    signature = F.pandas_udf(_signer(band_count(percent)), "n_shingles long, content binary, bands array<long>")
    signed = materialize(docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"))
    classes = materialize(signed.where("content is not null and doc_id is not null")
                                .groupBy("content")
                                .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")))
    members = _hub_members(classes)
    blocks = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    placed = (members.join(blocks, "hub").withColumn("own", own).withColumn("other", other)
                     .select("hub", "member", "own", F.least("own", "other").alias("i"),
                             F.greatest("own", "other").alias("j")))
    links = (_with_text(placed, docs).groupBy("hub", "i", "j")
             .applyInPandas(_link_finder(percent), "a long, b long"))
    labels = component_labels(links)
    grouped = classes.join(labels, classes["rep"] == labels["node"], "left").select(
        "content", F.coalesce("component", "rep").alias("component_id"))
    return (signed.join(grouped, "content", "left")
                  .withColumn("component_id", F.coalesce("component_id", "doc_id"))
                  .select("doc_id", "n_shingles", "component_id",
                          F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a Jaccard similarity of 0.85."""
    return near_duplicates(read_documents(spark, tables_dir))

"""Removing passages that an earlier document already holds, with suffix arrays in shards.

1. Every 50-byte string is assigned to an anchor, the smallest hash among its 20-byte substrings,
   so equal strings share it wherever they stand. Neighbouring strings mostly share it too: a text
   falls into parts, the stretches whose strings have one anchor.
2. Only hashes of anchors and parts are dealt out, packed by the thousand. A part that an earlier
   document holds as well is a repeat throughout. An anchor with one part can't hide a repeat.
3. What remains are different parts with the same anchor, mostly the ends of repeated passages.
   Their text goes to the anchor's shard, where a suffix array built by induced sorting puts
   equal strings side by side.
4. The stretches found are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.corpus import read_documents
from tickframe.llm.suffix_array import leading_words, repeats_previous, suffix_array
from tickframe.session import materialize

LENGTH = 50             # bytes that make a repeated passage
GRAM = 20               # bytes hashed for an anchor; shorter ones recur by chance
PARTS = 1_000_000       # parts that one task compares by hash
SHARD_BYTES = 2_000_000  # text that one suffix array holds


def anchor_runs(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first, last)``: runs of places at which strings of ``length`` bytes have one anchor."""
    strings = len(data) - length + 1
    if strings < 1:
        return (np.empty(0, np.int64),) * 3
    words, smallest = leading_words(np.frombuffer(data, np.uint8)), np.uint64(GRAM)
    for at in (0, 8, GRAM - 8):
        smallest = (smallest ^ words[at:at + len(data) - GRAM + 1]) * np.uint64(0x9E3779B97F4A7C15)
        smallest ^= smallest >> np.uint64(31)
    width, wanted = 1, length - GRAM + 1        # minimum over ``wanted`` neighbours, by doubling
    while width < wanted:
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    first = np.concatenate([[0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1])
    return smallest[first].view(np.int64), first, np.concatenate([first[1:] - 1, [strings - 1]])


def part_hashes(data: bytes, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the text of each run."""
    ends = zip(first.tolist(), (last + LENGTH).tolist())
    return np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in ends), np.uint64, len(first)).view(np.int64)


def _compare(anchor: np.ndarray, part: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, repeated, contested)`` of distinct entries: whether an earlier document has the
    same part, and whether the anchor has other parts."""
    order = np.lexsort((doc, part, anchor))
    anchor, part, doc = anchor[order], part[order], doc[order]
    new_anchor = np.diff(anchor, prepend=anchor[:1]) != 0
    new_anchor[:1] = True
    new_part = new_anchor | (np.diff(part, prepend=part[:1]) != 0)
    starts = np.flatnonzero(new_part)
    repeated = doc > np.repeat(doc[starts], np.diff(starts, append=len(doc)))
    counts = np.bincount(np.cumsum(new_anchor) - 1, weights=new_part)
    contested = counts[np.cumsum(new_anchor) - 1] > 1
    distinct = new_part | (np.diff(doc, prepend=doc[:1]) != 0)
    return order[distinct], repeated[distinct], contested[distinct]


def _packed(buckets: int, anchor: np.ndarray, part: np.ndarray, doc: np.ndarray) -> pd.DataFrame:
    """One row per bucket with all its entries. Copies found here are settled: they need no
    comparison, so they are spread evenly, and a very common part leaves one open entry."""
    order, repeated, _ = _compare(anchor, part, doc)
    rows = []
    for settled in (False, True):
        at = order[repeated == settled]
        bucket = np.arange(len(at)) % buckets if settled else (anchor[at] % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.lexsort((doc[at], bucket))
        at, bucket = at[by_bucket], bucket[by_bucket]
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        short = (anchor[at] // np.uint64(buckets)).astype(np.uint32)
        rows += [(bucket[a], settled, b"" if settled else short[a:b].tobytes(), part[at[a:b]].tobytes(),
                  doc[at[a:b]].tobytes()) for a, b in zip(starts, [*starts[1:], len(at)])]
    return pd.DataFrame(rows, columns=["bucket", "settled", "anchors", "parts", "docs"])


def _pack_parts(buckets: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:
            for doc_id, data in zip(batch["doc_id"], batch["data"]):
                anchor, first, last = anchor_runs(data)
                held.append((anchor.view(np.uint64), part_hashes(data, first, last), np.full(len(anchor), doc_id, np.int64)))
                count += len(anchor)
                if count >= PARTS:
                    yield _packed(buckets, *map(np.concatenate, zip(*held)))
                    held, count = [], 0
        if count:
            yield _packed(buckets, *map(np.concatenate, zip(*held)))
    return pack


def _judge_parts(group: pd.DataFrame) -> pd.DataFrame:
    """Parts of one bucket that are repeats, and those whose text has to be compared."""
    settled = group["settled"].to_numpy(bool)

    def column(name: str, kind: type, rows: np.ndarray) -> np.ndarray:
        return np.frombuffer(b"".join(group[name][rows]), kind)

    part, doc = column("parts", np.int64, ~settled), column("docs", np.int64, ~settled)
    order, repeated, contested = _compare(column("anchors", np.uint32, ~settled).astype(np.int64), part, doc)
    telling = repeated | contested
    order, repeated = order[telling], repeated[telling]
    known = column("parts", np.int64, settled)
    return pd.DataFrame({"doc_id": np.concatenate([doc[order], column("docs", np.int64, settled)]),
                         "part": np.concatenate([part[order], known]),
                         "repeated": np.concatenate([repeated, np.ones(len(known), bool)])})


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint and not touching."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _stretches(shards: int):
    def stretches(row: pd.Series, data: pd.Series, repeated: pd.Series, compared: pd.Series) -> pd.Series:
        """Repeated stretches of each text, and the parts to compare with their anchor's shard."""
        found = []
        for key, text, copies, others in zip(row, data, repeated, compared):
            if copies is None:
                found.append([])
                continue
            anchor, first, last = anchor_runs(text)
            part, stop = part_hashes(text, first, last), last + LENGTH
            copied, open_ = np.isin(part, copies), np.isin(part, others)
            found.append([{"shard": key % shards, "start": a, "stop": b, "part": None}
                          for a, b in _merge(list(zip(first[copied].tolist(), stop[copied].tolist())))]
                         + [{"shard": k % shards, "start": a, "stop": b, "part": text[a:b]} for k, a, b in
                            zip(anchor[open_].tolist(), first[open_].tolist(), stop[open_].tolist())])
        return pd.Series(found)
    return stretches


def _repeats(group: pd.DataFrame) -> pd.DataFrame:
    """Stretches of one shard's texts that begin with a string of an earlier document."""
    known = group["part"].isna()
    result, group = group.loc[known, ["doc_id", "row", "start", "stop"]], group[~known]
    if group.empty:
        return result
    # A document may hold a part at several places; it is sorted once.
    code, parts = pd.factorize(group["part"])
    holder = group["doc_id"].to_numpy()[np.unique(code, return_index=True)[1]]
    sizes = np.array([len(part) for part in parts])
    text = np.frombuffer(b"".join(parts), np.uint8)
    owner = np.repeat(np.arange(len(parts)), sizes)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = suffix_array(text)
    equal = repeats_previous(text, order, LENGTH)
    whole = (inside + LENGTH <= sizes[owner])[order]       # strings that don't run into the next part
    runs = np.cumsum(~equal)[whole]
    order = order[whole]
    docs = holder[owner[order]]
    starts = np.flatnonzero(np.diff(runs, prepend=-1))
    earliest = np.repeat(np.minimum.reduceat(docs, starts), np.diff(starts, append=len(runs)))
    found = np.sort(order[docs > earliest])
    # Neighbouring places of one part become one stretch.
    new = np.diff(found, prepend=-2) != 1
    new |= np.diff(owner[found], prepend=-1) != 0
    first, last = found[new], found[np.roll(new, -1)]
    spans = pd.DataFrame({"code": owner[first], "skip": inside[first], "end": inside[last] + LENGTH})
    placed = group[["doc_id", "row", "start"]].assign(code=code).merge(spans, on="code")
    placed["stop"] = placed["start"] + placed["end"]
    placed["start"] += placed["skip"]
    return pd.concat([result, placed[["doc_id", "row", "start", "stop"]]])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``(doc_id, row, start, stop)``: bytes covered by 50-byte strings that also start in an earlier document.

    ``docs`` has ``doc_id``, ``row`` (a key of the text) and ``data`` (bytes). Stretches may overlap.
    """
    size = docs.select(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = 2 * size // (LENGTH - GRAM) // PARTS + 1
    packed = docs.where("doc_id is not null").select("doc_id", "data").mapInPandas(
        _pack_parts(buckets), "bucket long, settled boolean, anchors binary, parts binary, docs binary")
    judged = packed.groupBy("bucket").applyInPandas(_judge_parts, "doc_id long, part long, repeated boolean")
    wanted = materialize(judged.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("repeated"), F.col("part"))).alias("repeated"),
        F.collect_list(F.when(~F.col("repeated"), F.col("part"))).alias("compared")))
    volume = (wanted.select(F.sum(F.size("compared"))).first()[0] or 0) * (2 * LENGTH - GRAM)
    stretches = F.pandas_udf(_stretches(volume // SHARD_BYTES + 1),
                             "array<struct<shard:long,start:long,stop:long,part:binary>>")
    placed = docs.join(wanted, "doc_id", "left").select(
        "doc_id", "row", F.inline(stretches("row", "data", "repeated", "compared")))
    return placed.groupBy("shard").applyInPandas(_repeats, "doc_id long, row long, start long, stop long")


def _cut(row: pd.Series, data: pd.Series, found: pd.Series) -> pd.DataFrame:
    """What lies between the stretches found in each text."""
    kept = []
    for key, text, stretches in zip(row, data, found):
        own = [] if stretches is None else [(s["start"], s["stop"]) for s in stretches if s["row"] == key]
        spans = _merge(own)
        ends, starts = [0, *(stop for _, stop in spans)], [*(start for start, _ in spans), len(text)]
        kept.append((sum(stop - start for start, stop in spans), len(spans),
                     b"".join(text[end:start] for end, start in zip(ends, starts))))
    return pd.DataFrame(kept, columns=["n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the passages of 50 bytes or more that an earlier one holds.

    ``docs`` needs ``doc_id`` (its order decides which is earlier) and ``text``, judged as UTF-8
    bytes. Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes). A null text counts as an empty one. A row
    without doc_id is left whole and removes nothing; rows that repeat a doc_id don't affect one another.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    found = repeated_stretches(rows).groupBy("doc_id").agg(
        F.collect_list(F.struct("row", "start", "stop")).alias("found"))
    cut = F.pandas_udf(_cut, "n_removed long, n_spans long, kept binary")
    return (rows.join(found, "doc_id", "left")
                .select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"),
                        cut("row", "data", "found").alias("c"))
                .select("doc_id", "n_bytes", "c.*"))


def document_remains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after removing repeated passages."""
    return without_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

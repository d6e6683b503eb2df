"""Differences between sources against a plain Python version on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tickframe.llm import source_divergence
from tickframe.llm.perfect_hash import PerfectHash

SCHEMA = "text string, lang string, source string, part string, shard int"


def plain_divergence(rows, min_documents, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang in {lang for lang, _ in groups}:
        kept = [w for w, n in docs[lang].items() if n >= min_documents]
        share = lambda c, w, n: 1 + 10**9 * (c[w] + 5) // (n + 5 * len(kept))
        total = lambda c: sum(c[w] for w in kept)
        mine = {s: c for (own, s), c in groups.items() if own == lang}
        everyone = sum(mine.values(), Counter())
        p = {s: {w: share(c, w, total(c)) for w in kept} for s, c in mine.items()}
        q = {w: share(everyone, w, total(everyone)) for w in kept}
        for s, c in mine.items():
            pairs = [(sum(abs(p[s][w] - p[o][w]) for w in kept), o) for o in mine if o != s]
            terms = [(p[s][w] - q[w], w) for w in kept if c[w] and p[s][w] > q[w]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda r: (-r[0], r[1].encode()))
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(found[:last], 1)]
    return sorted(out)


@pytest.fixture
def rows():
    rng = random.Random(2)
    words = ["the", "The", "a-b", "Été", "ß", "x1y", "zeta", "日本", "😀", "rare", " nbsp"]
    made = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "fr", None]), rng.choice(["s", "t", "u", None]))
            for _ in range(120)]
    return [*made, made[0], (None, "en", "s"), ("", None, None), ("alone", "xx", "s"), ("alone too", "xx", "quiet")]


@pytest.mark.parametrize("shard_terms, table_terms", [(4096, 1_000_000), (2, 4)])
def test_divergence_equals_the_plain_version(spark, rows, monkeypatch, shard_terms, table_terms):
    monkeypatch.setattr(source_divergence, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(source_divergence, "TABLE_TERMS", table_terms)
    monkeypatch.setattr(source_divergence, "FAN_IN", shard_terms)
    docs = spark.createDataFrame([(*row, "clash", 3) for row in rows], SCHEMA).repartition(6)
    found = source_divergence.divergence(docs, min_documents=4, top=3).collect()
    assert sorted((r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in found) == plain_divergence(rows, 4, 3)


def test_no_documents(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 5, 3000])
def test_perfect_hash_gives_every_key_its_own_slot(size):
    keys = [f"key {k}".encode() for k in range(size)]
    table = PerfectHash(keys)
    assert sorted(table.find(keys)) == list(range(size))
    assert [table.keys[slot] for slot in table.find(keys)] == keys
    assert set(table.find([b"", b"key", b"key 99999"])) == {-1}


def test_shares_are_exact_for_very_large_counts():
    import numpy as np
    counts = np.array([0, 7, 10**13])
    assert source_divergence.smoothed_shares(counts, 2 * 10**13, 1000).tolist() == [
        1 + 10**9 * (c + 5) // (2 * 10**13 + 5000) for c in counts.tolist()]

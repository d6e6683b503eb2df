"""Text-corpus operators against brute-force versions on small made-up documents.

The mail addresses, numbers and keys below are invented for the tests.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import (decontamination, language, license_scan, mixing, near_duplicates, personal_data, quality,
                           repeated_passages, sharding, token_counts)
from tickframe.llm.suffix_array import repeats_previous, suffix_array

COLUMNS = "doc_id long, text string, lang string, source string, size long, row string, shard int"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 120)
    edited = base[:60] + ["changed"] + base[61:]
    far = base[:40] + prose(2, 80)
    return [" ".join(base), " ".join(edited), " ".join(far), " ".join(base).upper(), None, "", " \n ", "two words",
            "two  words", "x" * 3000, " ".join(prose(3, 5000)), "\n".join(["same line here"] * 9),
            "Ünïcödé 😀 " * 30, " ".join(prose(4, 60) + base[:30])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Rows with nulls, a repeated row and columns named like the operators' own."""
    rows = [(k, t, "en" if k % 2 else None, [None, "a", "b"][k % 3], 1, "r", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], None, None, None, None, None)], COLUMNS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def shingle_reference(text: str | None) -> set[tuple[str, ...]]:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingle_reference(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        if r["doc_id"] is not None:
            assert (r["component_id"], r["n_shingles"]) == (group[r["doc_id"]], len(sets[r["doc_id"]]))
            assert r["kept"] == (r["doc_id"] == group[r["doc_id"]])


def test_near_duplicate_blocks_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = prose(5, 200)
    rows = [(k, " ".join(base[:k] + ["new"] + base[k + 1:])) for k in range(20, 180, 8)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {20}


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(0)
    for size in (*range(12), 50, 300):
        text = rng.integers(97, 99 + size % 3, size).astype(np.uint8)
        order = suffix_array(text)
        data = text.tobytes()
        assert sorted(order.tolist()) == list(range(size))
        heads = [data[k:k + 50] for k in order]
        assert heads == sorted(heads)
        equal = repeats_previous(text, order, 8)
        assert all(equal[k] for k in range(1, size) if len(heads[k]) >= 8 and heads[k][:8] == heads[k - 1][:8])


def test_repeated_passages_match_all_strings(docs, texts):
    seen: set[bytes] = set()
    expected = {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        covered = {k + d for k, s in enumerate(strings) if s in seen for d in range(50)}
        seen.update(strings)
        expected[doc_id] = (len(data), len(covered), sum(k - 1 not in covered for k in covered),
                            bytes(b for k, b in enumerate(data) if k not in covered))
    for r in repeated_passages.without_repeats(docs).collect():
        if r["doc_id"] is not None:
            assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == expected[r["doc_id"]]


def test_repeats_at_several_places_of_one_document(spark, monkeypatch):
    """Texts made up for the test: a late document holds one partly repeated passage three times."""
    monkeypatch.setattr(repeated_passages, "PARTS", 40)
    rng = random.Random(3)
    early, own, *between = ("".join(rng.choices("abcdefgh ", k=70)) for _ in range(6))
    texts = {1: own[:9] + early, 2: "".join(early[5:] + own + gap for gap in between[:3]), 3: between[3] + own + early}
    seen, rows = set(), spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeated_passages.without_repeats(rows).collect()}
    for doc_id, text in sorted(texts.items()):
        strings = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = {k + d for k, string in enumerate(strings) if string in seen for d in range(50)}
        assert found[doc_id] == "".join(c for k, c in enumerate(text) if k not in gone)
        seen |= set(strings)


def test_shards_are_even_and_numbered(spark):
    rows = [(k, "copy " * 40 if k % 3 == 0 else " ".join(prose(k, 40))) for k in range(900)]
    found = sharding.shard_slots(spark.createDataFrame(rows, "doc_id long, text string"), 6).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() < 1.1 * sizes.min()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert found["size"].sum() == sum(len(t) + 8 for _, t in rows)


def test_copies_of_a_text_share_a_shard_unless_they_outweigh_one(spark):
    rows = [(k, " ".join(prose(k, 20))) for k in range(400)] + [(1000 + k, "the same text " * 8) for k in range(60)]
    shards = lambda rows: [r["shard"] for r in sharding.shard_slots(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()
                           if r["doc_id"] >= 1000]
    assert len(set(shards(rows))) == 1
    assert len(set(shards(rows + [(2000 + k, "the same text " * 8) for k in range(900)]))) >= 3


def test_mix_meets_targets(spark):
    rows = [(k, " ".join(prose(k, 20 + k % 50)), "abcd"[k % 4] if k % 40 else "tiny") for k in range(1200)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    taken = (plan["size"] * plan["copies"]).groupby(plan["source"]).sum()
    targets = plan.groupby("source")[["target", "source_size"]].first()
    assert math.isclose(targets["target"].sum(), plan["size"].sum())
    assert (targets["target"] <= 3 * targets["source_size"]).all() and plan["copies"].max() <= 3
    assert ((taken - targets["target"]).abs() <= 70 + 0.03 * targets["target"]).all()


def test_benchmark_leaks_match_exact_containment(spark, docs):
    items = {k: prose(100 + k, size) for k, size in enumerate((5, 7, 12, 40, 200))}
    changed = items[4][:90] + ["other"] + items[4][91:]
    holding = {1000 + k: prose(k, 900) + words + prose(k + 50, 900) for k, words in items.items()}
    holding |= {2000: prose(9, 30) + changed, 2001: ["few", "words!"], 2002: ["few", "words", "more"]}
    more = spark.createDataFrame([(k, " ".join(w).title()) for k, w in holding.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((k, " ".join(w)) for k, w in items.items()), (90, None), (91, "few words"), (None, "x")],
                                      "item_id long, text string")
    found = decontamination.benchmark_leaks(docs.select("doc_id", "text").union(more), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {*((1000 + k, k) for k in items), (2000, 4), (2001, 91)}


def test_quality_measures_and_policies(docs, texts):
    ledger = quality.rule_ledger(docs).cache()
    for r in ledger.collect():
        text = (texts[r["doc_id"]] if r["doc_id"] is not None else texts[0]) or ""
        words = text.encode().split()
        places = defaultdict(set)
        for k in range(len(words) - 2):
            places[tuple(words[k:k + 3])].add(k)
        repeated = {k + d for found in places.values() if len(found) > 1 for k in found for d in range(3)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(repeated))
        assert bool(r["failed"] & 1) == (len(words) < 50)
    kept = quality.apply_policy(ledger, "prose-1").where("kept").count()
    assert all(r["kept_without"] >= kept for r in quality.ablations(ledger, "prose-1").collect())


def test_language_of_unseen_texts(spark):
    alphabets = {"one": "abcdefgh", "two": "efghijkl"}
    rows = [(k, " ".join("".join(random.Random(k * 99 + w).choices(alphabets[name], k=5)) for w in range(30)), name)
            for k in range(200) for name in [("one", "two")[k % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "one"), (901, "12 34", "two")], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs, F.col("doc_id") < 100)
    found = docs.select("doc_id", "lang", language.identify(docs, model).alias("p")).select("doc_id", "lang", "p.*").collect()
    unseen = [r for r in found if 100 <= r["doc_id"] < 900]
    assert sum(r["lang"] == r["lang_pred"] for r in unseen) >= 0.98 * len(unseen)
    assert {r["lang_pred"] for r in found if r["doc_id"] >= 900} == {"und"}


def test_token_counts_match_exhaustive_search():
    pieces = {"▁": -3.0, "a": -4.0, "b": -4.0, "ab": -5.0, "▁a": -5.5, "ba": -6.0, "bab": -6.5, "▁ab": -7.0}
    trie = token_counts.WordTrie(pieces)

    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        options = [(pieces[text[:k]], text[k:]) for k in range(1, len(text) + 1) if text[:k] in pieces]
        options.append((trie.unknown, text[1:]))
        return max((s + best(rest)[0], best(rest)[1] - 1) for s, rest in options)

    for word in ("a", "ab", "abab", "babba", "xa", "aabbab"):
        assert trie[word.encode()] == -best("▁" + word)[1]


def test_stored_probabilities_are_used_and_ranks_replaced():
    stored = {"a": -1.25, "b": -2.0}
    assert token_counts.piece_scores(stored) == stored
    ranked = token_counts.piece_scores({"a": 0.0, "b": -1.0, "c": -2.0})
    assert math.isclose(sum(map(math.exp, ranked.values())), 1) and ranked["a"] > ranked["b"] > ranked["c"]


def test_tokens_of_odd_documents(spark, tmp_path):
    """Null and empty texts have no tokens; a word counts the same wherever it stands."""
    texts = [None, "", "  \n", "hello", "hello world", "world\thello hello", "\u4e16\u754c"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.document_tokens(spark, str(tmp_path)).collect()}
    assert [found[k] for k in range(3)] == [(0, 0)] * 3
    hello, both = found[3][1], found[4][1]
    assert found[5] == (3, both + hello) and found[6][0] == 1 and found[6][1] >= 1


def test_license_phrases_and_changed_notices(spark):
    notice = license_scan.NOTICES["mit"][1].split()
    rows = [(1, "All rights  RESERVED. cc-by CC BY"), (2, " ".join(notice[:9] + ["really"] + notice[9:])), (3, None), (4, "all rights")]
    _, spans = license_scan.license_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["label"], r["exact"], r["start"]) for r in spans.collect()) == [
        ("cc-by", True, 3), ("cc-by", True, 5), ("mit", False, 0), ("reserved", True, 0)]


def test_licences_equal_a_plain_scan(spark, tmp_path):
    """Made-up texts of licence words; also notices with a word put in and a far stray pair of words."""
    import re
    rng = random.Random(3)
    words = "cc by CC-BY general public license General all rights reserved licensed under the x é 2 0".split()
    texts = [None, "", *(" ".join(rng.choices(words, k=rng.randint(1, 50))) for _ in range(200)),
             "Licensed under CC BY-NC version 4.0", "Licensed under the Apache License, Version number 2.0",
             "under the. " * 500 + "licensed under the apache license version 2.0" + " version 2" * 500]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in license_scan.document_licenses(spark, str(tmp_path)).collect()}
    for k, text in enumerate(texts):
        split = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        hits = [(at, label) for label, phrase in (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))
                for at in range(len(split)) if split[at:at + phrase.count(" ") + 1] == phrase.split()]
        places = [at for at, _ in hits]
        r = found[k]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(split), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits})))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert [found[len(texts) - k]["labels"] for k in (3, 2, 1)] == ["cc-by,cc-by-nc", "apache-2.0", "apache-2.0"]


def test_personal_data_by_format_and_context(spark):
    text = "é😀 mail a.b@c.example.org, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (555) 555-0100."
    rows = [(1, text), (2, None), (3, "0" * 50_000)]
    rows += [(10 + k, f"token = {k:016x}a") for k in range(40)] + [(60, "token = zx81Q7")]
    found = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    values = {kind: [s["value"] for s in found[1][kind]] for kind in ("email", "ip", "card", "phone")}
    assert values == {"email": ["a.b@c.example.org"], "ip": ["10.0.0.255"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 555-0100"]}
    start = found[1]["email"][0]["start"]
    assert text[start:start + 17] == "a.b@c.example.org"
    assert [s["value"] for s in found[60]["context"]] == ["zx81Q7"] and not found[2]["email"]


def test_contexts_of_addresses_reveal_other_identifiers(spark):
    rows = [(k, f"For help, contact: {name}@mail.example") for k, name in enumerate(dict.fromkeys(prose(7, 400)), 1000)]
    rows += [(50, "contact: zx81Q7"), (51, "contact: 123-45-6789, room 123456"), (52, "contact: AB12 3456 7890")]
    # Values that a revealed context introduces make the next context reliable.
    rows += [(100 + k, f"contact: id{k}77777 and member id{k}77777") for k in range(20)] + [(60, "member 998877")]
    found = {r["doc_id"]: [s["value"] for s in r["context"]] for r in
             personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k] for k in (50, 51, 52, 60)] == [["zx81Q7"], ["123-45-6789"], ["AB12 3456 7890"], ["998877"]]


def plain_personal_data(text):
    """Spans ``kind:start:stop`` by format, found with Python's own expressions."""
    import re
    text, out = text or "", []
    digits = lambda v: [int(c) for c in v if c.isdigit() and c.isascii()]

    def luhn(v):
        found = digits(v)[::-1]
        return 16 <= len(found) <= 19 and sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(found)) % 10 == 0

    for kind, pattern, holds in (
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15)):
        out += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if holds(m[0])]
    return out


def test_formats_equal_plain_expressions(spark, tmp_path):
    """The stored result of made-up texts, its columns included."""
    import hashlib
    rng = random.Random(8)
    parts = ["a.b@c.example.org", "x@y", "@", "1.2.3.4", "1.2.3.4.5", "999.1.1.1", "00000000255.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-0100",
             "+12", "+", ".", "-", " ", " ", "é", "😀", "word", "12", "deadbeefdeadbeef00", "\n", "%"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in personal_data.document_personal_data(spark, str(tmp_path)).collect():
        spans = plain_personal_data(texts[r["doc_id"]])
        assert [r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
            sum(s.startswith(kind) for s in spans) for kind in ("email", "ip", "card", "phone")]
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert r["spans"].split(",")[:len(spans)] == (spans or [""])[:len(spans)]


def test_empty_tables_give_empty_results(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicates(empty), repeated_passages.without_repeats(empty), mixing.mix(empty),
                   sharding.add_shard(empty, 4), sharding.shard_slots(empty, 4), quality.rule_ledger(empty),
                   decontamination.benchmark_leaks(empty, benchmark), personal_data.personal_data(empty),
                   license_scan.license_spans(empty)[0],
                   empty.select(language.identify(empty, language.fit_language_model(empty, F.lit(True))))):
        assert result.count() == 0


def test_odd_rows_keep_their_columns(docs):
    assert mixing.mix(docs).columns == docs.columns
    sharded = sharding.add_shard(docs, 4)
    assert sharded.columns == docs.columns and sharded.count() == docs.count()
    for result in (sharding.shard_slots(docs, 4), mixing.mix_plan(docs), personal_data.personal_data(docs), license_scan.license_spans(docs)[0]):
        assert result.count() == docs.count()


def test_pairs_just_at_the_threshold_are_found(spark):
    """Two changed words leave 114 of 134 shingles (0.851) in texts of 128 words, 113 of 133 (0.8496) in texts of 127."""
    rows = []
    for k in range(1000):
        words = [f"w{k}x{n}" for n in range(128 if k < 800 else 127)]
        changed = [*words]
        changed[30], changed[80] = "other", "another"
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(changed))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = {r["doc_id"] // 2 for r in found if not r["kept"]}
    assert linked == set(range(800))

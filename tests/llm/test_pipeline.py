"""The corpus pipeline on made-up documents: unlabelled texts, repeated and missing ids, and one whole run."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tickframe.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """120 different texts, some of them again with small changes, with a benchmark item inside, or without a letter."""
    leaked = prose(999, 20)
    texts = [prose(k) for k in range(120)]
    rows = [(k, t, None, "ab"[k % 2], len(t)) for k, t in enumerate(texts)]
    rows += [(200 + k, texts[k] + " more", None, "a", 0) for k in range(10)]
    rows += [(300, f"{prose(300)} {leaked} {prose(301)}", None, "a", 0), (301, "12 34 !", None, "a", 0), (302, None, None, None, None),
             (5, prose(400), None, "b", 0), (None, prose(401), None, "b", 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).coalesce(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_whole_run_keeps_clean_documents(spark, folder):
    stages, docs = dict(corpus_pipeline.STAGES), spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: [r.doc_id for r in df.collect()]
    lettered = stages["language"](spark, docs, folder)
    assert set(ids(docs)) - set(ids(lettered)) == {301, 302}
    single = stages["near_duplicates"](spark, lettered, folder)
    assert set(ids(lettered)) - set(ids(single)) == set(range(200, 210)) and ids(single).count(5) == 2
    clean = stages["decontamination"](spark, single, folder)
    assert set(ids(single)) - set(ids(clean)) == {300} and None in ids(clean)
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard"]
    assert {r.text for r in result.collect()} <= {r.text for r in clean.collect()}


def test_mix_takes_every_row_by_its_own_plan(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").unionByName(
        spark.createDataFrame([(None, prose(500 + k), None, "b", 0) for k in range(40)], SCHEMA))
    wanted = {(r.doc_id, r.row): r.copies for r in mixing.mix_plan(docs).collect()}
    taken = [(r.doc_id, r.row) for r in mixing.mix(docs).select("doc_id", mixing._row_hash(docs).alias("row")).collect()]
    assert {key: taken.count(key) for key in wanted} == wanted
    assert any(times for (doc_id, _), times in wanted.items() if doc_id is None)

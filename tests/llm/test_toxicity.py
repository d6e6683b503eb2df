"""Toxicity scores on made-up texts: held-out accuracy, a learned pair, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import toxicity

WORDS = ["river", "stone", "market", "window", "garden", "letter", "bridge", "summer", "paper", "kitchen"]


def slots_of(word: str) -> set[int]:
    return set(toxicity.term_slots(word.encode()).tolist())


def test_terms_are_words_and_their_beginnings():
    both = slots_of("Snarkling snarky!")
    assert slots_of("snarkling") <= both and slots_of("SNARKY") <= both
    assert slots_of("snarkling") & slots_of("snarky")                # the common stem
    assert slots_of("snark") & slots_of("snarky") == slots_of("snarx") & slots_of("snarky")     # a whole word is no stem
    assert len(toxicity.term_slots(b"")) == len(toxicity.term_slots(None)) == len(toxicity.term_slots(b" 1 2 ")) == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts with an invented insult stem ("snark") are toxic."""
    rng = random.Random(3)
    rows, labels = [], []
    for k in range(600):
        words, toxic = rng.choices(WORDS, k=rng.randint(3, 60)), k % 6 == 0
        if toxic:
            words[rng.randrange(len(words))] = "snark" + rng.choice(["y", "ling", "er", "ish"])
        rows.append((k, " ".join(words), "clash", 0.0))
        labels.append((k, int(toxic), "clash"))
    rows += [rows[0], (None, "no id", None, None), (601, None, None, None), (602, "", None, None), (603, "snarky " + "river " * 50_000, None, None)]
    labels += [labels[0], (601, 0, None), (602, None, None), (None, 1, None), (9999, 1, None)]
    return (spark.createDataFrame(rows, "doc_id long, text string, toxic string, score double"),
            spark.createDataFrame(labels, "doc_id long, toxic int, text string"))


def test_held_out_texts_are_told_apart(labelled):
    docs, labels = labelled
    machine = toxicity.fit_toxicity(docs, labels, F.col("doc_id") % 5 != 0)
    scored = docs.select("doc_id", "text", toxicity.toxicity(docs, machine).alias("p")).collect()
    assert len(scored) == docs.count()
    assert all(0 <= r.p <= 1 and (r.p >= 0.5) == ("snark" in (r.text or "")) for r in scored)


def test_no_labels_give_no_machine(labelled):
    docs, labels = labelled
    assert toxicity.fit_toxicity(docs, labels, F.lit(False)) is None
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0"), F.lit(True)) is None
    assert {r.p for r in docs.select(toxicity.toxicity(docs, None).alias("p")).collect()} == {0.0}


def test_a_pair_counts_where_single_terms_do_not():
    presence = np.array([[0, 0], [1, 0], [0, 1], [1, 1]] * 50, np.float32)
    toxic = np.array([1, 0, 0, 1] * 50, np.float32)      # no linear weights separate these
    rng = np.random.default_rng(1)
    machine = toxicity.FactorizationMachine(np.arange(2), np.zeros(1, np.float32), np.zeros(2, np.float32),
                                            rng.normal(0, 0.1, (2, 4)).astype(np.float32))
    machine.fit(presence, toxic, np.ones(200, np.float32), epochs=600)
    assert ((machine.score(presence) >= 0.5) == (toxic == 1)).all()

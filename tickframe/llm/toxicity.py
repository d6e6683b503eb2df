"""Toxicity scores from a factorization machine over hashed terms.

A text is described by which words and word beginnings it holds, so that inflected and compound
insults are met by their stems. Besides a weight for every term, the machine learns a short
vector for each; the product of two vectors is the weight of a pair, such as an insult next to
the name of a group, which weights of single terms miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.corpus import read_documents
from tickframe.llm.language import held_out
from tickframe.llm.terms import blanked
from tickframe.session import materialize

SLOT_BITS = 18
SHORTEST, LONGEST = 3, 12       # bytes of a word's beginnings that are terms of their own
SAMPLE = 6000           # labelled texts per label that the machine is fitted on, about
FEATURES = 4096         # most telling terms that the machine sees
EVIDENCE = 8.0          # least likelihood ratio statistic of a term
MIN_TEXTS = 3
FACTORS = 8
EPOCHS = 60
TOXIC_WEIGHT = 3.0      # what a toxic text counts for; clean ones count 1
DECAY = 1e-4
BATCH = 256


def term_slots(text: bytes | None) -> np.ndarray:
    """Hash slots of a whole text's words and word beginnings; with repeats."""
    codes = np.frombuffer(blanked(text) + b" ", np.uint8)
    inside = codes != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    mixed, found = np.zeros(len(starts), np.uint32), []
    for n in range(1, LONGEST + 1):
        mixed = (mixed + codes[starts + n - 1] + np.uint32(1)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        whole = lengths == n
        found.append(mixed[whole] * np.uint32(0x85EBCA6B) >> np.uint32(32 - SLOT_BITS))
        starts, lengths, mixed = starts[~whole], lengths[~whole], mixed[~whole]
        if n >= SHORTEST:
            found.append(mixed * np.uint32(0xC2B2AE35) >> np.uint32(32 - SLOT_BITS))
    return np.concatenate(found)


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum of factor products over all pairs`` of the terms present."""

    slots: np.ndarray           # hash slots of the features
    bias: np.ndarray
    weights: np.ndarray         # per feature
    factors: np.ndarray         # features x FACTORS

    def presence(self, slot_sets: list[np.ndarray]) -> np.ndarray:
        column = np.full(1 << SLOT_BITS, len(self.slots), np.int32)
        column[self.slots] = np.arange(len(self.slots))
        matrix = np.zeros((len(slot_sets), len(self.slots) + 1), np.float32)
        for row, slots in zip(matrix, slot_sets):
            row[column[slots]] = 1
        return matrix[:, :-1]

    def score(self, presence: np.ndarray) -> np.ndarray:
        """Probabilities of being toxic."""
        return self._forward(presence)[0]

    def _forward(self, presence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = presence @ self.factors
        pairs = (sums ** 2).sum(axis=1) - presence @ (self.factors ** 2).sum(axis=1)
        margin = self.bias + presence @ self.weights + pairs / 2
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30))), sums

    def fit(self, presence: np.ndarray, toxic: np.ndarray, importance: np.ndarray, epochs: int = EPOCHS,
            rate: float = 0.02) -> None:
        """Minimise the weighted logistic loss by Adam steps over shuffled batches."""
        rng = np.random.default_rng(0)
        values = [self.bias, self.weights, self.factors]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(toxic))
            for at in range(0, len(order), BATCH):
                rows, step = order[at:at + BATCH], step + 1
                here = presence[rows]
                scores, sums = self._forward(here)
                error = ((scores - toxic[rows]) * importance[rows] / len(rows)).astype(np.float32)
                plain = here.T @ error
                slopes = [error.sum(keepdims=True), plain + DECAY * self.weights,
                          here.T @ (error[:, None] * sums) - plain[:, None] * self.factors + DECAY * self.factors]
                for value, slope, mean, square in zip(values, slopes, means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope ** 2 - square)
                    value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: Column, rows: int) -> tuple[DataFrame, dict[int, float]]:
    """``(toxic, text)`` of about ``rows`` texts per label, and how many texts each of them stands for.

    Ids are drawn by their hash before any text is read. A document is toxic if one of its labels says so.
    """
    marked = materialize(labels.where(F.col("toxic").isin(0, 1) & learn).groupBy("doc_id")
                               .agg(F.max("toxic").cast("int").alias("toxic")))
    counts = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    stands = {label: max(1.0, count / rows) for label, count in counts.items()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = marked.where(F.lit(False) if not stands else F.coalesce(
        *(F.when(F.col("toxic") == label, draw < 1 / weight) for label, weight in stands.items())))
    # As many ids as the sample has rows.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), stands


def telling_slots(found: DataFrame, features: int = FEATURES, evidence: float = EVIDENCE) -> list[int]:
    """The hash slots whose presence tells most about the label, by the likelihood ratio statistic."""
    sizes = found.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, clean = float(sizes[0]), float(sizes[1] - sizes[0])
    slots = (found.select("toxic", F.explode("slots").alias("slot")).groupBy("slot")
                  .agg(F.sum("toxic").cast("double").alias("t"), F.count(F.lit(1)).cast("double").alias("n")))
    t, n = F.col("t"), F.col("n")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    share = toxic / (toxic + clean)
    rest = toxic + clean - n
    ratio = 2 * (part(t, n * share) + part(n - t, n * (1 - share))
                 + part(toxic - t, rest * share) + part(clean - n + t, rest * (1 - share)))
    best = slots.where(n >= MIN_TEXTS).select("slot", ratio.alias("ratio")).where(F.col("ratio") >= evidence)
    return [row["slot"] for row in best.orderBy(F.desc("ratio"), "slot").limit(features).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE) -> FactorizationMachine | None:
    """Fit on about ``sample`` labelled texts per label where ``learn`` holds for the label's row.

    The driver receives the presence of at most ``FEATURES`` terms per sampled text. Returns
    None unless there are texts of both labels.
    """
    texts, stands = labelled_sample(docs, labels, learn, sample)
    distinct = F.pandas_udf(lambda texts: texts.map(lambda text: np.unique(term_slots(text)).astype(np.int32)), "array<int>")
    found = materialize(texts.select("toxic", distinct(F.col("text").cast("binary")).alias("slots")))
    if found.agg(F.count_distinct("toxic")).first()[0] < 2:
        return None
    slots = np.array(sorted(telling_slots(found)), np.int64)
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(slots, np.zeros(1, np.float32), np.zeros(len(slots), np.float32),
                                   rng.normal(0, 0.02, (len(slots), FACTORS)).astype(np.float32))
    shared = found.sparkSession.sparkContext.broadcast(set(slots.tolist()))
    present = F.pandas_udf(lambda sets: sets.map(lambda s: [x for x in s if x in shared.value]), "array<int>")
    rows = found.select("toxic", present("slots").alias("slots")).collect()
    rows.sort(key=lambda row: (row["toxic"], row["slots"]))
    toxic = np.array([row["toxic"] for row in rows], np.float32)
    importance = np.array([stands[row["toxic"]] * (TOXIC_WEIGHT if row["toxic"] else 1) for row in rows], np.float32)
    machine.fit(machine.presence([row["slots"] for row in rows]), toxic, importance / importance.mean())
    return machine


def toxicity(docs: DataFrame, machine: FactorizationMachine | None, text: str = "text") -> Column:
    """Score of a text column, 0 to 1, judged on whole texts; a null text is scored as an empty one.

    Without a machine every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        for batch in batches:
            texts = batch.tolist()
            scores = [fitted.score(fitted.presence([term_slots(t) for t in texts[at:at + BATCH]]))
                      for at in range(0, len(texts) if fitted else 0, BATCH)]
            yield pd.Series(np.concatenate(scores).astype(float) if scores else np.zeros(len(texts)))

    return F.pandas_udf(predict, "double")(F.col(text).cast("binary"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of the documents not held out."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    machine = fit_toxicity(docs, labels, ~held_out(F.col("doc_id")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(docs, machine).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

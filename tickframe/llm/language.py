"""Language identification by a string kernel with Nystroem landmarks and kernel ridge regression.

The kernel of two texts is the number of character 1- to 3-grams present in both, normalised
by the texts' own counts. A bounded sample of labelled texts supplies landmarks; a text is
described by its kernel values with them, a ridge regression for each language turns these
into scores, and batches of texts are scored with two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.corpus import broadcast_if_small, read_documents

UNDETERMINED = "und"
GRAM_BITS = 18          # distinct n-grams are told apart by this many hash bits
LANDMARKS = 48          # landmark texts per language
SAMPLE = 400            # labelled texts per language that the regression is fitted on
SPARE = 1.5             # texts drawn for each one wanted, as some have no letter
RIDGE = 1e-3
BATCH = 256


def gram_slots(text: str) -> np.ndarray:
    """Hash slots of the 1- to 3-grams present in a whole text, lower-cased; with repeats."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed, grams = np.zeros(len(codes), np.uint32), []
    for n in range(3):
        if len(codes) <= n:
            break
        mixed = (mixed[:len(codes) - n] + codes[n:] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        grams.append(mixed >> np.uint32(32 - GRAM_BITS))
    return np.concatenate(grams) if grams else np.empty(0, np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Landmark grams and regression weights; its size depends on the sample bounds only."""

    languages: list[str]
    columns: np.ndarray     # hash slot -> feature column, the last column for unseen grams
    landmarks: np.ndarray   # features x landmarks, normalised
    weights: np.ndarray     # landmarks x languages

    def kernel(self, texts: list[str]) -> np.ndarray:
        """Normalised kernel values of the texts with every landmark."""
        present = np.zeros((len(texts), len(self.landmarks) + 1), np.float32)
        for row, text in zip(present, texts):
            row[self.columns[gram_slots(text)]] = 1
        present = present[:, :-1]
        return present @ self.landmarks / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text and its score, 0 to 1."""
        scores = self.kernel(texts) @ self.weights
        return scores.argmax(axis=1), np.clip(scores.max(axis=1), 0, 1)


def labelled_sample(docs: DataFrame, learn: Column, rows: int) -> DataFrame:
    """``(lang, nth, grams)`` of up to ``rows`` texts of each language, drawn by a hash of the id.

    Languages are counted first, so that only texts with a low enough hash are read, and their
    grams rather than the texts are sent on.
    """
    usable = docs.where(learn & F.col("lang").isNotNull())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sizes = broadcast_if_small(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")))
    drawn = (usable.select("doc_id", "lang", "text", draw.alias("draw")).join(sizes, "lang")
                   .where((F.col("draw") * F.col("texts") < SPARE * rows) & F.col("text").rlike(r"\p{L}")))
    grams = F.pandas_udf(_present_grams, "array<int>")
    order = Window.partitionBy("lang").orderBy("draw", "doc_id", "grams")
    return (drawn.select("lang", "draw", "doc_id", grams("text").alias("grams")).withColumn("nth", F.row_number().over(order))
                 .where(F.col("nth") <= rows).select("lang", "nth", "grams"))


def _present_grams(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: np.unique(gram_slots(text)).astype(np.int32))


def fit_language_model(docs: DataFrame, learn: Column, sample: int = SAMPLE,
                       landmarks: int = LANDMARKS) -> LanguageModel | None:
    """Fit on at most ``sample`` texts per language among the rows where ``learn`` holds.

    Only the sampled texts' distinct gram slots reach the driver, at most 2**GRAM_BITS numbers
    each. Returns None if there is no labelled text.
    """
    rows = labelled_sample(docs, learn, sample).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["nth"]))
    languages = sorted({r["lang"] for r in rows})
    chosen = [r["grams"] for r in rows if r["nth"] <= landmarks]
    known = np.unique(np.concatenate(chosen))
    columns = np.full(1 << GRAM_BITS, len(known), np.int32)
    columns[known] = np.arange(len(known))

    def presence(sets: list[list[int]]) -> np.ndarray:
        matrix = np.zeros((len(sets), len(known) + 1), np.float32)
        for row, slots in zip(matrix, sets):
            row[columns[slots]] = 1
        matrix = matrix[:, :-1]
        return matrix / np.sqrt(np.maximum(matrix.sum(axis=1, keepdims=True), 1))

    points = presence(chosen)
    # Nystroem: kernel values with the landmarks, whitened by the landmarks' own kernel.
    values, vectors = np.linalg.eigh((points @ points.T).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = np.concatenate([presence([r["grams"] for r in rows[at:at + BATCH]]) @ points.T
                               for at in range(0, len(rows), BATCH)]) @ whiten
    wanted = np.array([[float(r["lang"] == name) for name in languages] for r in rows])
    ridge = features.T @ features + RIDGE * len(rows) * np.eye(features.shape[1])
    weights = whiten @ np.linalg.solve(ridge, features.T @ wanted)
    return LanguageModel(languages, columns, np.ascontiguousarray(points.T), weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> Column:
    """A struct column ``(lang_pred, score)`` for a text column, judged on whole texts.

    Null texts, texts without a letter, and all texts if there is no model, are undetermined
    with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for batch in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(batch)))
            texts = batch.tolist()
            lettered = [k for k, t in enumerate(texts) if fitted and t and any(map(str.isalpha, t))]
            for at in range(0, len(lettered), BATCH):
                part = lettered[at:at + BATCH]
                best, score = fitted.predict([texts[k] for k in part])
                out.loc[part, "lang_pred"] = [fitted.languages[k] for k in best]
                out.loc[part, "score"] = score.astype(float)
            yield out

    return F.pandas_udf(predict, "lang_pred string, score double")(F.col(text))


def held_out(doc_id: Column) -> Column:
    """One fifth of the ids, never learned from. A null id is never learned from either."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents not held out."""
    docs = read_documents(spark, tables_dir)
    model = fit_language_model(docs, ~held_out(F.col("doc_id")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       identify(docs, model).alias("language")).select("doc_id", "held_out", "language.*")

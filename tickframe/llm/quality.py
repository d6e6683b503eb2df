"""Quality rules as a ledger of failure bits.

Each text is measured once and every rule is evaluated once; the ledger keeps the
measurements and one bit for each failed rule. Policies are named sets of rules applied to
the stored bits, so a new policy, or the effect of leaving a rule out, needs no text.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.corpus import read_documents

SYMBOLS = "#*$%&|<>"
WHITESPACE = " \t\n\x0b\x0c\r"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_alpha_words long")

# Rule name -> condition under which a text fails. The position is the rule's bit: append only.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "words_without_letters": "10 * n_alpha_words < 7 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")
# Policies are never edited: a change gets a new name, so earlier verdicts can be repeated.
POLICIES = {
    "base-1": BASE_RULES,
    "prose-1": tuple(RULES),
}


def repeated_words(words: list[bytes]) -> int:
    """Words covered by 3-word windows that occur twice or more, first occurrences included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    _, pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    repeated = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(repeated)] |= repeated
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one whole text, in the order of ``MEASURES``."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = Counter(line for line in text.split("\n") if line.strip(WHITESPACE))
    # UTF-8 bytes from 0x80 on belong to letters of other scripts, as far as prose goes.
    alpha = sum(1 for w in words if w.isalpha() or any(c > 64 and (c < 91 or 96 < c < 123 or c > 127) for c in w))
    return (len(words), len(text) - sum(map(text.count, WHITESPACE)), sum(map(text.count, SYMBOLS)),
            lines.total() - len(lines), repeated_words(words), lines.total(), alpha)


def _measure_batch(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts],
                        columns=[m.split()[0] for m in MEASURES.split(", ")], dtype="int64")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, all measurements and ``failed``, the bits of the failed rules.

    One row per input row; a null text has no words and no lines. Other columns are ignored.
    """
    measured = docs.select("doc_id", F.pandas_udf(_measure_batch, MEASURES)("text").alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def mask_of(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: whether the document fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(mask_of(POLICIES[policy])) == 0)


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents failing it, and documents kept if it were left out.

    The ledger is first counted by distinct bit patterns, of which there are few.
    """
    mask = mask_of(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).agg(F.count(F.lit(1)).alias("docs"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask_of((rule,))).cast("long").alias("bit"))
                                for rule in POLICIES[policy]]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.withColumn("r", rules).groupBy("r.rule").agg(
        F.sum(F.when(hit, F.col("docs")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed").isin(0) | (F.col("failed") == F.col("r.bit")), F.col("docs")).otherwise(0)).alias("kept_without")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the prose policy."""
    ledger = apply_policy(rule_ledger(read_documents(spark, tables_dir)), "prose-1")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (F.col("failed").bitwiseAND(mask_of(BASE_RULES)) != 0).alias("base_failed"), "kept", "failed")

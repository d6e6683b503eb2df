"""From raw documents to a sharded training mix.

Each stage takes the documents that its predecessor kept and returns those that go on, with
the columns of the documents table; the last one adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import decontamination, language, mixing, near_duplicates, sharding
from tickframe.llm.corpus import broadcast_if_small, read_benchmark, read_documents
from tickframe.session import fresh_dir

SHARDS = 24
SIMILAR = 80            # percent of shared 5-word shingles from which documents are near duplicates


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no text, or no letter in it.

    If no document names its language, there is nothing to learn from, and those with a letter stay.
    """
    model = language.fit_language_model(docs, ~language.held_out(F.col("doc_id")))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identify(docs, model)["lang_pred"] != language.UNDETERMINED)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group, and one of repeated rows."""
    found = near_duplicates.near_duplicates(docs, SIMILAR).where("doc_id is not null")
    states = found.groupBy("doc_id").agg(F.min("kept").alias("all_kept"), F.max("kept").alias("any_kept"),
                                         F.count(F.lit(1)).alias("rows"))
    special = broadcast_if_small(states.where("rows > 1 or not all_kept"))
    single = docs.join(special.select("doc_id"), "doc_id", "left_anti")
    repeated = (docs.join(special.where("rows > 1 and any_kept").select("doc_id"), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id", "text"]))
    return single.union(repeated.select(*single.columns)).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, read_benchmark(spark, sf_dir))
    return docs.join(broadcast_if_small(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix(docs)


def into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document."""
    return sharding.add_shard(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mix", weighted_mix),
    ("shards", into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs, folder = read_documents(spark, sf_dir), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

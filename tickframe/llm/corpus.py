"""Reading the documents table and splitting texts into words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import materialize

# A word is a run of characters other than the space and the controls 0x09-0x0D.
# Python's ``bytes.split()`` cuts UTF-8 text at exactly the same six characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def broadcast_if_small(df: DataFrame, size: Column | None = None, limit: int = 500_000) -> DataFrame:
    """Compute a narrow table once; mark it for broadcasting only if it is counted to be small.

    ``size`` is what a row counts for, one by default; with arrays in the rows, their length.
    """
    df = materialize(df)
    total = df.agg(F.sum(F.lit(1) if size is None else size + 1)).first()[0] or 0
    return F.broadcast(df) if total <= limit else df

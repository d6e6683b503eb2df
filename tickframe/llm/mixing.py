"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected equally often: the source's target divided by its
size. Adding these expectations up along the source and starting from one random offset, a
document is emitted once for every whole number the sum crosses. Documents are lined up
from short to long and back to short, which keeps the words taken near the target whatever
the offset is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.corpus import broadcast_if_small, read_documents, word_count
from tickframe.session import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SLICES = 64             # parts of a run of similar sizes, so that no task numbers a whole source


def source_targets(sized: DataFrame, weights: tuple[float, ...], ceiling: float) -> DataFrame:
    """``(source, source_size, target)``: the words each source should give.

    Sources in code-point order, null last, take the weights in turn. Together they share as
    many words as there are; a target stops at ``ceiling`` times its source's size, and the
    excess goes to the others by weight until none is above. Works on one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.select("source", "source_size", F.get(
        F.lit([float(w) for w in weights]), F.pmod(turn, F.lit(len(weights)))).alias("weight"))
    # Sources reach their ceiling in the order of size to weight. Below, ``level`` is the words
    # per weight unit if all sources before this one stop; it is highest at the first that doesn't.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(0))
    stop = ceiling * F.col("source_size")
    left = F.sum("source_size").over(everyone) - ceiling * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    share = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = weighted.withColumn("level", left / share)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= stop, F.col("level"))).over(everyone)
    return levels.withColumn("open", open_level).select(
        "source", "source_size", F.least(stop.cast("double"), F.coalesce(
            F.col("open") * F.col("weight"), stop.cast("double"))).alias("target"))


def _places(sized: DataFrame, seed: int) -> DataFrame:
    """Number each source's documents along the line, without a window over a whole source."""
    drawn = F.xxhash64("doc_id", "size", F.lit(seed))
    length = F.floor(4 * F.log2(F.col("size") + 1)).cast("int")
    # Half of the documents go up in size, the other half down again.
    blocked = (sized.withColumn("drawn", drawn)
                    .withColumn("step", F.when(F.pmod("drawn", F.lit(2)) == 0, length).otherwise(1000 - length))
                    .withColumn("slice", F.pmod(F.shiftright("drawn", 1), F.lit(SLICES))))
    before = Window.partitionBy("source").orderBy("step", "slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy("source", "step", "slice").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.col("source").alias("s"), F.col("step").alias("t"), F.col("slice").alias("u"),
                              F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("source", "step", "slice").orderBy("drawn", "doc_id")
    return (blocked.withColumn("place", F.row_number().over(inside) - 1)
                   .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("step") == F.col("t"))
                         & (F.col("slice") == F.col("u")))
                   .select("doc_id", "source", "size", "row", (F.col("place") + F.col("rows_before")).alias("place")))


def _crossings(place: Column, rate: Column, source: Column, seed: int) -> Column:
    """Whole numbers crossed by the document at ``place`` when each adds ``rate``."""
    offset = F.pmod(F.xxhash64(source, F.lit(seed), F.lit("offset")), F.lit(1 << 16)) / F.lit(float(1 << 16))
    crossed = F.floor(offset + (place + 1) * rate) - F.floor(offset + place * rate)
    return F.least(crossed, F.ceil(rate)).cast("int")


def _row_hash(docs: DataFrame) -> Column:
    """Names a row by its id, text and source, each of which may be null."""
    columns = [F.col(c) for c in ("doc_id", "text", "source")]
    return F.xxhash64(*columns, *(c.isNull() for c in columns))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, ceiling: float = MOST_REPEATS,
             seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns one row per input row: ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` (words its source should give),
    ``copies``, at most ``ceiling`` rounded up, and ``row``, a hash of the row's id, text and source. The same seed gives the same mix. A null
    source is a source like any other; documents without words are taken 0 times.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _row_hash(docs).alias("row")))
    targets = source_targets(sized, weights, ceiling).withColumnRenamed("source", "s")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.when(F.col("size") > 0, _crossings(F.col("place"), rate, F.col("source"), seed)).otherwise(0)
    return (_places(sized, seed).join(targets, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), "row"))


def mix(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, ceiling: float = MOST_REPEATS,
        seed: int = 11) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as the plan takes it.

    A row without an id is taken like any other, and so is each of several texts under one id. Rows
    equal in id, text and source are each taken as often as they are on average, rounded.
    """
    times = (mix_plan(docs, weights, ceiling, seed).groupBy("row").agg(F.round(F.avg("copies")).cast("int").alias("copies"))
             .where("copies > 0").select("row", F.array_repeat(F.lit(True), F.col("copies")).alias("emitted")))
    return (docs.select(_row_hash(docs).alias("row"), F.struct(*docs.columns).alias("document"))
                .join(broadcast_if_small(times), "row").select("document", F.explode("emitted")).select("document.*"))


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the default mix takes from every document."""
    return mix_plan(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")

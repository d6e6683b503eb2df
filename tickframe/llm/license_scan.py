"""Finding licence notices by diagonal voting.

Texts and notice templates are described by their rolling 2-word hashes. A hash that a text
shares with a template votes for the diagonal on which it lies, the place in the text less
the place in the template. A verbatim copy puts all its votes on one diagonal; words added
or left out move the rest to a neighbouring one, so the votes of neighbours are merged before
the span is verified against the whole template. Votes are bits, one for each place in a template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.corpus import ascii_lower, read_documents
from tickframe.session import materialize

# Phrases that count wherever their words stand side by side.
PHRASES = {
    "cc-by": ["cc by"],
    "gpl": ["general public license"],
    "reserved": ["all rights reserved"],
}
# Notices as their licences recommend them; found also with small changes.
NOTICES = {
    "apache-2.0": ["licensed under the apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"],
    "cc-by": ["this work is licensed under a creative commons attribution 4 0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4 0",
                 "this work is licensed under a creative commons attribution noncommercial 4 0 international license"],
    "cc-by-sa": ["this work is licensed under a creative commons attribution sharealike 4 0 international license"],
    "cc0": ["to the extent possible under law the author has waived all copyright and related or neighboring rights "
            "to this work"],
    "epl-2.0": ["made available under the terms of the eclipse public license 2 0"],
    "gpl": ["this program is free software you can redistribute it and or modify it under the terms of the "
            "gnu general public license as published by the free software foundation",
            "licensed under the gnu general public license version 3"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "lgpl": ["you can redistribute it and or modify it under the terms of the gnu lesser general public license"],
    "mit": ["released under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
}
SLACK = 3               # how far apart from its diagonal a notice's votes may lie, in words
LONGEST = 64            # 2-word windows of a template, a bit each
VERIFIED = 0.8          # share of a notice's 2-word windows that its span must show
FILTER_WORDS = 1024     # 64-bit words of the filter that most hashes of a text fail


def words_of(text: Column) -> Column:
    """Words in order, A-Z lower-cased: runs of ASCII letters and digits and of all other scripts."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _rolling(words: Column) -> Column:
    """``(place, gram)`` of every two neighbouring words."""
    places = F.when(F.size(words) > 1, F.sequence(F.lit(0), F.size(words) - 2)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.struct(
        at.alias("place"), F.xxhash64(F.get(words, at), F.get(words, at + 1)).alias("gram")))


def template_grams(spark: SparkSession, phrases: dict[str, list[str]], notices: dict[str, list[str]]) -> DataFrame:
    """``(template, label, exact, grams, offset, gram)`` for every 2-word window of the templates."""
    rows = [(f"{exact}:{label}:{k}", label, exact, text) for exact, group in ((True, phrases), (False, notices))
            for label, texts in group.items() for k, text in enumerate(texts)]
    templates = spark.createDataFrame(rows, "template string, label string, exact boolean, text string")
    worded = templates.withColumn("words", words_of(F.col("text")))
    return worded.select("template", "label", "exact", (F.size("words") - 1).alias("grams"),
                         F.inline(_rolling(F.col("words")))).withColumnRenamed("place", "offset")


def _may_match(gram: Column, grams: list[int]) -> Column:
    """A bit test that every template hash passes and few others do."""
    bits = [0] * FILTER_WORDS
    for value in grams:
        bits[(value >> 6) % FILTER_WORDS] |= 1 << (value & 63)
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    words = F.expr("array(" + ", ".join(f"{b}L" for b in signed) + ")")
    slot = F.pmod(F.shiftright(gram, 6), F.lit(FILTER_WORDS)).cast("int")
    return F.expr("1L").bitwiseAND(F.call_function(
        "shiftright", F.get(words, slot), gram.bitwiseAND(F.lit(63)).cast("int"))) == 1


def license_spans(docs: DataFrame, phrases: dict[str, list[str]] = PHRASES,
                  notices: dict[str, list[str]] = NOTICES) -> tuple[DataFrame, DataFrame]:
    """Scan whole texts. Returns a row per input row and a row per span found.

    The first has ``row`` (a number of the row), ``doc_id`` and ``n_words``. The second has ``row``,
    ``label``, ``exact``, ``start`` and ``stop`` (word numbers from 0, stop exclusive) and ``share`` of
    the template that the span shows. A null text has no words. Templates need 2 to 65 words.
    """
    templates = materialize(template_grams(docs.sparkSession, phrases, notices))
    if not templates.where(~F.col("grams").between(1, LONGEST)).isEmpty():
        raise ValueError("a template needs 2 to 65 words")
    known = [r["gram"] for r in templates.select("gram").distinct().collect()]
    hits = F.filter(_rolling(F.col("words")), lambda hit: _may_match(hit["gram"], known))
    rows = materialize(docs.select("doc_id", words_of(F.col("text")).alias("words"))
                           .select("doc_id", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))
                       ).withColumn("row", F.monotonically_increasing_id())
    votes = (rows.select("row", F.inline("hits")).join(F.broadcast(templates), "gram")  # as long as the templates
                 .groupBy("row", "template", "label", "exact", "grams", (F.col("place") - F.col("offset")).alias("diagonal"))
                 .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("offset"))).alias("seen"),
                      F.min("place").alias("start"), (F.max("place") + 2).alias("stop")))
    share = F.bit_count("seen") / F.col("grams")
    exact = (votes.where(F.col("exact") & (share == 1))
                  .select("row", "label", "exact", "start", "stop", F.lit(1.0).alias("share")))
    # A notice shows up on every diagonal near its own; the one with the most votes around it stands for them.
    line = Window.partitionBy("row", "template").orderBy("diagonal")
    near = line.rangeBetween(-SLACK, SLACK)
    merged = votes.where(~F.col("exact")).select(
        "row", "template", "label", "exact", "grams", "diagonal", F.bit_or("seen").over(near).alias("seen"),
        F.min("start").over(near).alias("start"), F.max("stop").over(near).alias("stop")
        ).withColumn("share", share).where(F.col("share") >= VERIFIED)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > SLACK, F.lit(True))
    fuzzy = (merged.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(line))
                   .groupBy("row", "template", "label", "exact", "run")
                   .agg(F.max_by(F.struct("start", "stop", "share"), F.struct("share", -F.col("diagonal"))).alias("best"))
                   .select("row", "label", "exact", "best.*"))
    return rows.drop("hits"), exact.union(fuzzy)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    rows, spans = license_spans(read_documents(spark, tables_dir))
    labels = lambda keep: F.concat_ws(",", F.array_sort(F.collect_set(F.when(keep, F.col("label")))))
    phrase = F.when(F.col("exact"), F.col("start").cast("long"))
    found = spans.groupBy("row").agg(
        F.count(phrase).alias("n_base"), F.min(phrase).alias("first_word"), F.max(phrase).alias("last_word"),
        labels(F.col("exact")).alias("base_labels"), labels(F.lit(True)).alias("labels"), F.max("share").alias("score"))
    return rows.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))

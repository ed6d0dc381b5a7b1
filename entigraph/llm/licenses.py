"""Find license phrases and notices by voting on diagonals.

All pairs of neighbouring words of a text are joined to the places where license templates hold
the same pair, by their hashes first and then word for word.  Matches of one passage lie on one diagonal (place in the text minus place in the
template).  Short phrases must fill their diagonal; for notices, diagonals next to each other
are merged, so that a missing or extra word does no harm, and a span counts if it covers enough
of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Phrases that name a license, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences of well-known license notices, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc",
}
#: Diagonals this close belong to one passage; a notice counts if this share of its word pairs is there.
SHIFT, COVER = 3, 0.6


def words_of(text: Column) -> Column:
    """Words of ASCII letters and digits and all non-ASCII characters, in lower case; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _templates(docs: DataFrame) -> DataFrame:
    """(template, label, exact, pairs, at, pair): each neighbouring word pair of each template and its place."""
    rows = [(i, text, label, text in PHRASES) for i, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()])]
    texts = docs.sparkSession.createDataFrame(rows, "template int, text string, label string, exact boolean")
    words = texts.withColumn("words", words_of(F.col("text")))
    return words.select("template", "label", "exact", (F.size("words") - 1).alias("pairs"), F.posexplode(_pairs(F.col("words"))).alias("at", "both")).select("*", "both.*").drop("both")


def _pairs(words: Column) -> Column:
    """All neighbouring word pairs: hash, first and second word."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), following, lambda a, b: F.struct(F.xxhash64(a, b).alias("pair"), a.alias("first"), b.alias("second")))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its ID, n_words, n_base, first_word, last_word, base_labels, labels and score.

    ``n_base`` counts the places of license phrases, ``first_word`` and ``last_word`` are the
    smallest and largest word where one starts (null without any).  ``labels`` adds licenses known by
    their notices; ``score`` is the largest share of a template that was found (0 without any).
    Labels are sorted and comma-joined, empty without any.  Other columns are ignored; rows that
    are listed twice get the same result.
    """
    text = F.col(text_col).cast("string")
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("body"), words_of(text).alias("words"))
    pairs = words.select("id", "body", F.posexplode(_pairs(F.col("words"))).alias("place", "both")).select("id", "body", "place", "both.*")
    # The templates are the constants above, so every task can hold them.
    votes = pairs.join(F.broadcast(_templates(docs)), ["pair", "first", "second"]).groupBy("id", "body", "template", "label", "exact", "pairs", (F.col("place") - F.col("at")).alias("diagonal"))
    diagonals = votes.agg(F.collect_set("at").alias("ats"))

    order = Window.partitionBy("id", "body", "template").orderBy("diagonal")
    apart = F.when(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT), 1).otherwise(0)
    passages = diagonals.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(order))
    spans = passages.groupBy("id", "body", "label", "exact", "pairs", "template", "passage").agg(
        F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("covered")
    )
    share = F.col("covered") / F.col("pairs")
    spans = spans.withColumn("share", share).where(F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= COVER))

    def join(labels: Column) -> Column:
        return F.array_join(F.array_sort(labels), ",")

    base = F.when(F.col("exact"), F.col("start"))
    found = spans.groupBy(F.col("id").alias("found_id"), F.col("body").alias("found_body")).agg(
        F.count(base).alias("n_base"),
        F.min(base).cast("long").alias("first_word"),
        F.max(base).cast("long").alias("last_word"),
        join(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        join(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    counted = words.select("id", "body", F.size("words").cast("long").alias("n_words"))
    return counted.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("body") == F.col("found_body")), "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )

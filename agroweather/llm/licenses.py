"""Finding license notices in texts by diagonal voting over word n-grams."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a license wherever their words stand in a row, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Wording of notices that may be quoted with small changes, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under the creative commons attribution": "cc-by",
    "all rights reserved no part of this publication may be reproduced": "proprietary",
}
#: What stands between words: every ASCII character but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 2
#: A notice counts if this share of its n-grams stands on neighbouring diagonals.
LEAST_COVER = 0.8
#: Diagonals this far apart belong together: so many words were put in or left out.
MOST_SHIFT = 3


def words_of(text: Column | str) -> Column:
    """The words of a text, A-Z lowered; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _template_grams(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per n-gram of every template; as many as the templates have words."""
    rows = []
    for number, (wording, label) in enumerate([*phrases.items(), *notices.items()]):
        words = re.split(r"\s+", wording.strip())
        grams = len(words) - GRAM_WORDS + 1
        if grams < 1:
            raise ValueError(f"a template needs at least {GRAM_WORDS} words: {wording!r}")
        rows += [(number, label, number < len(phrases), grams, at, *words[at:at + GRAM_WORDS]) for at in range(grams)]
    grams = ", ".join(f"g{i} string" for i in range(GRAM_WORDS))
    table = docs.sparkSession.createDataFrame(
        rows, f"template int, label string, exact boolean, grams int, template_at int, {grams}")
    return table.withColumn("template_gram", F.xxhash64(*(f"g{i}" for i in range(GRAM_WORDS))))


def scan_licenses(docs: DataFrame, text_column: str = "text", phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Keeps the other columns of each input row and adds ``n_words`` and ``spans``: an
    array of ``label, exact, first_word, last_word, cover`` in order of place. Columns
    of these names are replaced; the text column is dropped.

    The hashes of all runs of ``GRAM_WORDS`` words are joined to the templates'. A hit
    votes for its template's diagonal: where the template would start in the text. A
    phrase is found where all its n-grams vote for one diagonal. For a notice,
    diagonals that lie within ``MOST_SHIFT`` of each other and follow one another in
    the text are merged, and the span counts if at least ``LEAST_COVER`` of the
    notice's n-grams are in it. Hits are compared word by word, so equal hashes of
    different words don't count.

    Null and empty texts have no words and no spans; repeated rows each keep their own
    result. ``docs`` must read stored tables, since rows are told apart by their place.
    """
    names = ("n_words", "spans")
    kept = [c for c in docs.columns if c not in (*names, text_column)]
    grams = F.broadcast(_template_grams(docs, PHRASES if phrases is None else phrases,
                                        NOTICES if notices is None else notices))
    row = F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(kept)))
    split = docs.select(F.monotonically_increasing_id().alias("row"), row.alias("kept"),
                        words_of(text_column).alias("words"))
    places = F.sequence(F.lit(-1), F.greatest(F.size("words") - GRAM_WORDS, F.lit(-1)))
    word = [F.get("words", F.col("at") + i) for i in range(GRAM_WORDS)]
    rolled = (split.select("row", "kept", "words", F.size("words").cast("long").alias("n_words"),
                           F.explode(places).alias("at"))
              .withColumn("gram", F.when(F.col("at") >= 0, F.xxhash64(*word))))
    same = [F.col("gram") == F.col("template_gram"), *(w == F.col(f"g{i}") for i, w in enumerate(word))]
    hits = (rolled.join(grams, same, "left").where("at < 0 or template is not null")
            .select("row", "n_words", F.when(F.col("at") < 0, F.col("kept")).alias("kept"), "at", "template", "label",
                    "exact", "grams", (F.col("at") - F.col("template_at")).alias("diagonal"), "template_at"))
    diagonals = hits.groupBy("row", "template", "diagonal").agg(
        F.max("n_words").alias("n_words"), F.first("kept", ignorenulls=True).alias("kept"),
        F.first("label").alias("label"), F.first("exact").alias("exact"), F.first("grams").alias("grams"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("template").alias("votes"))
    spans = F.filter(F.array_sort(F.collect_list("span")), lambda s: s["label"].isNotNull())
    return (_merged(diagonals).groupBy("row").agg(F.first("kept", ignorenulls=True).alias("kept"),
                                                  F.max("n_words").alias("n_words"), spans.alias("spans"))
            .select(*(F.col(f"kept.c{i}").alias(c) for i, c in enumerate(kept)), "n_words", "spans"))


def _merged(diagonals: DataFrame) -> DataFrame:
    """Spans from neighbouring diagonals; a diagonal of a phrase stands alone."""
    order = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    apart = (F.col("exact") | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > MOST_SHIFT)
             | (F.col("first") - F.lag("last").over(order) > MOST_SHIFT + GRAM_WORDS))
    runs = diagonals.withColumn("run", F.sum(F.coalesce(apart.cast("int"), F.lit(0))).over(order))
    cover = F.least(F.lit(1.0), F.sum("votes") / F.first("grams"))
    merged = runs.groupBy("row", "template", "run").agg(
        F.first("kept", ignorenulls=True).alias("kept"), F.max("n_words").alias("n_words"),
        F.first("label").alias("label"), F.first("exact").alias("exact"), F.min("first").alias("first_word"),
        (F.max("last") + GRAM_WORDS - 1).alias("last_word"), cover.alias("cover"))
    enough = F.when(F.col("exact"), F.col("cover") == 1).otherwise(F.col("cover") >= LEAST_COVER)
    span = F.struct("first_word", "last_word", "label", "exact", "cover")
    return merged.select("row", "kept", "n_words", F.when(enough, span).alias("span"))

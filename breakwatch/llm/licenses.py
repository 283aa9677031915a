"""License statements in documents, found by diagonal voting.

Every run of three words in a document is hashed and joined with the places where
license templates have the same three words.  A match at word *i* of the
document and word *j* of the template votes for the diagonal *i - j*: an
unbroken copy puts all its votes on one diagonal, a copy with a few words added or
left out puts them on neighbouring ones.  Neighbouring diagonals merge, and the
merged span is verified: it must cover enough of the template, without gaps.  Short phrases and
notices must match completely.  Some licenses differ in one word only, so spans of
several labels may claim the same words: those with the best cover get them.
Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, text_or_empty
from breakwatch.sources.sinks import use_shared_checkpoints

GRAM_WORDS = 3
# Diagonals this many words apart belong to one span.
NEAR_DIAGONALS = 4
# Share of a longer template's word runs that a span must have.
LEAST_COVER = 0.6

#: Phrases that name a license; their words must stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Names of licenses as notices write them; they too must match completely.
NOTICES = {
    "the MIT License": "mit",
    "under MIT License": "mit",
    "MIT License Copyright": "mit",
    "License-Identifier: MIT": "mit",
    "Apache License 2.0": "apache-2",
    "Apache License v2": "apache-2",
    "Apache Software License, Version 2": "apache-2",
    "Apache 2.0 License": "apache-2",
    "under Apache 2.0": "apache-2",
    "License-Identifier: Apache-2.0": "apache-2",
    "the BSD License": "bsd",
    "a BSD License": "bsd",
    "under BSD License": "bsd",
    "New BSD License": "bsd",
    "Modified BSD License": "bsd",
    "Revised BSD License": "bsd",
    "Simplified BSD License": "bsd",
    "BSD 2-Clause": "bsd",
    "BSD 3-Clause": "bsd",
    "2-Clause BSD": "bsd",
    "3-Clause BSD": "bsd",
    "Two-Clause BSD": "bsd",
    "Three-Clause BSD": "bsd",
    "the ISC License": "isc",
    "under ISC License": "isc",
    "ISC License Copyright": "isc",
    "License-Identifier: ISC": "isc",
    "GNU General Public License": "gpl",
    "GNU General Public Licence": "gpl",
    "the General Public License": "gpl",
    "the GNU GPL": "gpl",
    "under GNU GPL": "gpl",
    "under the GPL": "gpl",
    "under the GPLv2": "gpl",
    "under the GPLv3": "gpl",
    "GPL version 2": "gpl",
    "GPL version 3": "gpl",
    "GPL-2.0": "gpl",
    "GPL-3.0": "gpl",
    "Mozilla Public License, version 2": "mpl-2",
    "Mozilla Public License, v. 2": "mpl-2",
    "Mozilla Public License v2": "mpl-2",
    "Mozilla Public License 2.0": "mpl-2",
    "MPL version 2": "mpl-2",
    "MPL 2.0": "mpl-2",
    "Creative Commons Attribution 2": "cc-by",
    "Creative Commons Attribution 3": "cc-by",
    "Creative Commons Attribution 4": "cc-by",
    "Creative Commons Attribution License": "cc-by",
    "CC BY 2": "cc-by",
    "CC BY 3": "cc-by",
    "CC BY 4": "cc-by",
    "CC BY License": "cc-by",
    "GNU Lesser General Public License": "lgpl",
    "GNU Library General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-Non-Commercial": "cc-by-nc",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-Share Alike": "cc-by-sa",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Creative Commons Attribution-NoDerivs": "cc-by-nd",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-Share Alike": "cc-by-nc-sa",
    "Creative Commons Attribution-Non-Commercial-ShareAlike": "cc-by-nc-sa",
    "Creative Commons Attribution-Non-Commercial-Share Alike": "cc-by-nc-sa",
    "CC BY-NC-SA": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    "Creative Commons Attribution-NonCommercial-NoDerivs": "cc-by-nc-nd",
    "Creative Commons Attribution-Non-Commercial-NoDerivs": "cc-by-nc-nd",
    "CC BY-NC-ND": "cc-by-nc-nd",
}

#: Opening or central passages of license texts and notices.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
}


def license_words(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII, with A-Z in lower case."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(words: str) -> Column:
    """The hash of the run of words that starts at each word; the last ones are too short to match."""
    return F.transform(
        words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, GRAM_WORDS)])
    )


def _template_places(
    spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str], templates: Mapping[str, str]
) -> DataFrame:
    kinds = [(phrases, True, True), (notices, False, True), (templates, False, False)]
    rows = [(t, label, exact, whole) for texts, exact, whole in kinds for t, label in texts.items()]
    words = spark.createDataFrame(rows, "template string, label string, exact boolean, whole boolean").withColumn(
        "words", license_words(F.col("template"))
    )
    runs = F.size("words") - (GRAM_WORDS - 1)
    return words.select(
        F.xxhash64("template", "label", "exact", "whole").alias("template"), "label", "exact", "whole", runs.alias("runs"),
        F.posexplode(F.slice(_grams("words"), F.lit(1), runs)).alias("at", "gram"),
    )


def _best_claims(spans: DataFrame) -> DataFrame:
    """Leave out spans that share words with a better one of another label; phrases always stay.

    Better is the higher cover, then the longer match.
    """
    claim = F.struct("cover", "votes")
    on_word = Window.partitionBy("_row", "word")
    best = F.max(F.struct(claim.alias("claim"), "label")).over(on_word)
    return (
        spans.withColumn("word", F.explode(F.sequence("first_word", "last_word")))
        .withColumn("_best", best)
        .withColumn("_lost", ~F.col("exact") & (F.col("_best.label") != F.col("label")) & (F.col("_best.claim") > claim))
        .groupBy("_row", "template", "label", "exact", "first_word", "last_word", "cover")
        .agg(F.bool_or("_lost").alias("_lost"))
        .where("NOT _lost")
        .drop("template", "_lost")
    )


def find_licenses(
    docs: DataFrame,
    *,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    templates: Mapping[str, str] = TEMPLATES,
) -> tuple[DataFrame, DataFrame]:
    """Scan whole texts for license phrases, notices and template passages.

    Returns two tables.  The first has a row for each row of ``docs``: ``_row`` (its key in
    the second), ``doc_id`` and ``n_words``.  The second has a row for each
    verified span: ``_row``, ``label``, ``exact`` (a phrase), ``first_word``, ``last_word``
    (from 0) and ``cover`` (share of the template's word runs).  Words that several labels
    claim go to the best match; a phrase is listed wherever it stands.

    A null text counts as empty.  ``phrases``, ``notices`` and ``templates`` map texts of at
    least three words to labels; they are broadcast, so they should number thousands at most.
    """
    spark = docs.sparkSession
    use_shared_checkpoints(spark)
    places = _template_places(spark, phrases, notices, templates)
    wanted = [row.gram for row in places.select("gram").distinct().collect()]
    # Word runs that no template has are left out before the rows are written.
    scanned = (
        docs.select("doc_id", license_words(text_or_empty()).alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), _grams("words").alias("grams"))
        .select(
            F.monotonically_increasing_id().alias("_row"),
            "doc_id",
            "n_words",
            F.filter(
                F.transform("grams", lambda gram, i: F.when(gram.isin(wanted), F.struct(i.alias("word"), gram.alias("gram")))),
                lambda hit: hit.isNotNull(),
            ).alias("hits"),
        )
        .checkpoint()
    )
    votes = (
        scanned.select("_row", F.inline("hits"))
        .join(F.broadcast(places), "gram")
        .groupBy("_row", "template", "label", "exact", "whole", "runs", (F.col("word") - F.col("at")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"), F.min("word").alias("from"), F.max("word").alias("to"))
    )
    whole_spans = votes.where("whole AND votes = runs").select(
        "_row", "template", "label", "exact", "votes", F.col("from").alias("first_word"),
        (F.col("to") + GRAM_WORDS - 1).alias("last_word"), F.lit(1.0).alias("cover"),
    )
    # Neighbouring diagonals of one template in one document belong together, whatever votes lie far off between them;
    # along such a group, a new span starts where words are apart.
    across = Window.partitionBy("_row", "template").orderBy("diagonal")
    along = Window.partitionBy("_row", "template", "_group").orderBy("from", "diagonal")
    far = F.col("diagonal") - F.lag("diagonal").over(across) > NEAR_DIAGONALS
    apart = F.col("from") - F.max("to").over(along.rowsBetween(Window.unboundedPreceding, -1)) > NEAR_DIAGONALS * GRAM_WORDS
    template_spans = (
        votes.where("NOT whole")
        .withColumn("_far", F.coalesce(far.cast("int"), F.lit(0)))
        .withColumn("_group", F.sum("_far").over(across))
        .withColumn("_new", F.coalesce(apart.cast("int"), F.lit(0)))
        .withColumn("_span", F.sum("_new").over(along))
        .groupBy("_row", "template", "label", "exact", "runs", "_group", "_span")
        .agg(F.sum("votes").alias("votes"), F.min("from").alias("first_word"), F.max("to").alias("to"))
        .withColumn("cover", F.least(F.lit(1.0), F.col("votes") / F.col("runs")))
        .where(F.col("cover") >= LEAST_COVER)
        .select(
            "_row", "template", "label", "exact", "votes", "first_word",
            (F.col("to") + GRAM_WORDS - 1).alias("last_word"), "cover",
        )
    )
    return scanned.select("_row", "doc_id", "n_words"), _best_claims(whole_spans.union(template_spans))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases, notices and passages of every document."""
    rows, spans = find_licenses(read_corpus(spark, tables_dir))

    def labels(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    found = spans.groupBy("_row").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.col("exact")).alias("base_labels"),
        labels(F.lit(True)).alias("labels"),
        F.max("cover").alias("score"),
    )
    return (
        rows.join(found, "_row", "left")
        .drop("_row")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )

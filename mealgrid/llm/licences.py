"""Licence notices in texts, by a trained classifier of paragraphs.

The classifier is a logistic regression on the words and word pairs of a paragraph, learned
from notices of each licence family and from ordinary paragraphs. Only terms of the notices
count, so a paragraph's length doesn't matter. A family must be more likely than nearly all
ordinary paragraphs that the training hasn't seen (the limit for "unknown"), and one of its
notices must be in the paragraph for the most part.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.cluster import stored

UNKNOWN = "unknown"
#: Notices by licence family, as they are commonly written.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "bsd": [
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GPL, version 2 or later.",
        "This library is distributed under the GNU Lesser General Public License.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0 for noncommercial use.",
    ],
    "public-domain": [
        "This work is released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright by the author. All rights reserved. No part of this publication may be reproduced without permission.",
    ],
}
#: Ordinary sentences with the notices' words.
NO_NOTICES = [
    "The software is free and the source is on the web.",
    "You can use this file to copy the documentation.",
    "A general public meeting about the new version of the law was held in the library.",
    "He was granted permission to work under the terms of the agreement.",
    "The driver's license was renewed and the program may be modified later.",
    "Apache helicopters and a study at MIT were the subject of the work.",
    "The foundation published the following conditions for any person with a commercial use.",
    "Rights of the author under international law are part of this work.",
    "All seats are reserved for the public, free of charge.",
]
#: Ordinary paragraphs of the corpus weigh as much as this many at most, however many there are.
BACKGROUND_WEIGHT = 1000
#: Steps that probabilities are counted in to set the limit.
STEPS = 10_000
#: Share of ordinary paragraphs that may be more likely a notice than the limit.
FALSE_ALARMS = 0.001
#: Share of a notice's terms that a paragraph has to have.
COVERED = 0.6


def with_terms(paragraphs: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """``paragraphs`` with ``terms``: distinct words and pairs of neighbouring words of ``content``.

    With a ``vocabulary``, only terms in it.
    """
    words = F.filter(F.split(F.lower("content"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # A column of its own, as the pairs look words up by their places.
    split = paragraphs.withColumn("words", words)
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))),
                       F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    terms = F.concat("words", pairs)
    if vocabulary is not None:
        terms = F.filter(terms, lambda term: term.isin(vocabulary))
    return split.withColumn("terms", F.array_distinct(terms)).drop("words")


def paragraphs_of(documents: DataFrame) -> DataFrame:
    """``doc_id, paragraph, content``: the lines of each text that have a letter, from 0."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", r"\R")).alias("paragraph", "content"))
    return lines.where(F.col("content").rlike(r"\p{L}"))


def _notice_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f, n) for f, notices in NOTICES.items() for n in notices],
                                 "family string, content string")


def ordinary_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """``terms, held_out, n``: how many different paragraphs that don't speak of licences have the terms.

    Every other one is held out from training, to set the limit.
    """
    return (paragraphs.where("ordinary").select("terms", "key").distinct()
            .groupBy("terms", (F.col("key") % 2 != 0).alias("held_out")).agg(F.count("*").alias("n")))


def notice_terms(spark: SparkSession) -> list[str]:
    """All terms of the notices."""
    return sorted(r[0] for r in with_terms(_notice_rows(spark)).select(F.explode("terms")).distinct().collect())


def judged_lines(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id, paragraph, key, ordinary, terms`` of every paragraph, as stored.

    ``key`` is a hash of its text; ``ordinary`` ones don't speak of licences.
    """
    ordinary = ~F.col("content").rlike("(?i)licen[cs]e|copyright|rights|public domain")
    lines = paragraphs_of(documents).withColumns({"key": F.xxhash64("content"), "ordinary": ordinary})
    return stored(with_terms(lines, vocabulary).drop("content"), "paragraphs")


def train(paragraphs: DataFrame, vocabulary: list[str]) -> tuple[PipelineModel, float]:
    """The classifier, and the probability from which on a family is taken for known.

    ``paragraphs`` are those of ``judged_lines``; all ordinary ones are learned from or
    set the limit.
    """
    spark = paragraphs.sparkSession
    background = stored(ordinary_paragraphs(paragraphs), "background")
    seen = background.where("not held_out")
    share = BACKGROUND_WEIGHT / max(BACKGROUND_WEIGHT, seen.agg(F.sum("n")).first()[0] or 0)
    plain = spark.createDataFrame([(UNKNOWN, s) for s in NO_NOTICES], "family string, content string")
    known = with_terms(_notice_rows(spark).unionByName(plain).coalesce(1), vocabulary).select(
        "terms", (F.array_position(F.lit([UNKNOWN, *NOTICES]), F.col("family")) - 1).cast("double").alias("label"),
        F.when(F.col("family") == UNKNOWN, 1.0).otherwise(20.0).alias("weight"))
    labelled = stored(known.unionByName(seen.select(
        "terms", F.lit(0.0).alias("label"), (F.col("n") * share).alias("weight"))), "labelled")
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features")
    model = Pipeline(stages=[counts.setBinary(True), LogisticRegression(
        family="multinomial", regParam=0.001, maxIter=100, weightCol="weight", standardization=False)]).fit(labelled)
    step = F.ceil((1 - F.get(vector_to_array("probability"), 0)) * STEPS).alias("step")
    likely = model.transform(background.where("held_out")).groupBy(step).agg(F.sum("n").alias("n"))
    limit = likely.agg(F.percentile("step", 1 - FALSE_ALARMS, F.col("n"))).first()[0]
    return model, max(0.5, (limit or 0.0) / STEPS)


def find_licences(documents: DataFrame) -> DataFrame:
    """``doc_id, paragraph, family, probability, covered`` of each paragraph with a notice.

    Paragraphs are lines, numbered from 0. ``covered`` is the share of the most similar
    notice's terms that the paragraph has. Null and empty texts have no paragraphs. Repeated
    rows are found each time. Other columns are ignored.
    """
    vocabulary = notice_terms(documents.sparkSession)
    paragraphs = judged_lines(documents, vocabulary)
    model, limit = train(paragraphs, vocabulary)
    notices = (with_terms(_notice_rows(documents.sparkSession))
               .groupBy("family").agg(F.collect_list("terms").alias("notices")))
    families = F.lit([UNKNOWN, *NOTICES])
    judged = model.transform(paragraphs)
    found = (judged.where("prediction != 0")
             .withColumn("probability", 1 - F.get(vector_to_array("probability"), 0))
             .where(F.col("probability") > limit)
             .withColumn("family", F.get(families, F.col("prediction").cast("int"))))
    covered = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("terms"))) / F.size(n)))
    return (found.join(F.broadcast(notices), "family").withColumn("covered", covered)
            .where(F.col("covered") >= COVERED)
            .select("doc_id", "paragraph", "family", "probability", "covered"))

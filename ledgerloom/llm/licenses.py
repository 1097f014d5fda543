"""Licence notices in texts, by a trained paragraph classifier.

A logistic regression over hashed words and word pairs sorts every paragraph into a
licence family or "no notice". It learns from the standard notices below, cut and thinned
out in many ways, and from ordinary paragraphs of the corpus. A prediction counts if its
probability is beyond what ordinary paragraphs reach and if the words of the paragraph and
of the family's notice agree; a paragraph that fails this but speaks of licensing is of an
unknown licence.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 16
SAMPLE = 1000  # documents whose paragraphs teach what is no notice
AGREEMENT = 0.6
UNKNOWN = "unknown"

# The usual short notices of each family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
    ),
    "creative-commons": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 3.0.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GNU Lesser General Public License.",
        "Released under the GPL version 2 or later.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}
FAMILIES = ("none", *NOTICES)

# Words that only a paragraph about licensing holds.
LICENSING = r"(?i)\b(licen[cs]ed?|copyright|copyleft|all rights reserved|spdx)\b"


class Model(NamedTuple):
    """The classifier, and the probability that ordinary paragraphs stay below."""

    classifier: LogisticRegressionModel
    threshold: float


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _featured(df: DataFrame) -> DataFrame:
    """Adds hashed single words and pairs of neighbours of the column ``words``."""
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    terms = df.withColumn("terms", F.concat("words", pairs))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(terms).drop("terms")


def _paragraphs(docs: DataFrame, text_column: str) -> DataFrame:
    """A row (row, position, paragraph, words) for each line with words; one at least for each document."""
    lines = F.filter(F.split(F.coalesce(text_column, F.lit("")), "\n"), lambda x: x.rlike(r"[\p{L}\p{N}]"))
    return docs.select("row", F.posexplode_outer(lines).alias("position", "paragraph")).withColumn("words", _words(F.col("paragraph")))


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(FAMILIES.index(name), text) for name, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "label int, notice string").withColumn("words", _words(F.col("notice")))


def _variants(notices: DataFrame) -> DataFrame:
    """The notices whole, cut to parts of five words or more, and with every k-th word left out."""
    size = F.size("words")
    parts = notices.select("label", "words", F.explode(F.sequence(F.lit(1), F.greatest(size - 4, F.lit(1)), F.lit(2))).alias("i"))
    parts = parts.select("label", F.explode(F.array(*(F.slice("words", F.col("i"), n) for n in (5, 8, 12, 40)))).alias("words"))
    thinned = notices.select("label", "words", F.explode(F.sequence(F.lit(3), F.lit(7))).alias("k"))
    thinned = thinned.select("label", F.filter("words", lambda _, i: (i + 1) % F.col("k") != 0).alias("words"))
    whole = notices.select("label", "words", F.explode(F.array_repeat(F.lit(0), 20))).drop("col")
    return whole.union(parts).union(thinned)


def learn_notices(docs: DataFrame, text_column: str = "text", sample: int = SAMPLE) -> Model:
    """A classifier from the notices and from paragraphs of at most ``sample`` documents.

    The documents are those of smallest hash. Their paragraphs that speak of licensing are
    left out. Half of the others teach; the other half sets the threshold, which one in a
    thousand of them may pass.
    """
    chosen = docs.select(F.col(text_column).alias("row")).dropna().orderBy(F.xxhash64("row")).limit(sample)
    plain = _paragraphs(chosen, "row").where(F.col("paragraph").isNotNull() & ~F.col("paragraph").rlike(LICENSING))
    plain = plain.select(F.lit(0).alias("label"), "words", (F.xxhash64("paragraph") % 2 == 0).alias("teaches"))
    rows = _featured(plain.union(_variants(_notices(docs.sparkSession)).withColumn("teaches", F.lit(True)))).drop("words")
    rows = rows.coalesce(2).cache()  # a bounded sample: many small tasks would only cost time
    classifier = LogisticRegression(regParam=1e-4, maxIter=40, family="multinomial").fit(rows.where("teaches"))
    notice = 1 - vector_to_array("probability")[0]
    reached = classifier.transform(rows.where("not teaches")).agg(F.percentile_approx(notice, 0.999, 10000)).first()[0]
    rows.unpersist()
    return Model(classifier, max(0.5, reached or 0.0))


def find_licenses(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document id with the licence notices found in its text.

    Columns: ``license``, the family of the surest notice, ``unknown``, or ``none``;
    ``probability`` of that prediction; ``agreement`` with the family's nearest notice;
    ``position`` of the paragraph among those with words, from 0; and ``families``, all
    families found, sorted. Without a notice the middle three are null.

    Null and blank texts have no notice. Rows of one id, null ids included, count as one
    document.
    """
    words = {name: F.array(*(F.array(*map(F.lit, sorted(set(_plain_words(t))))) for t in texts)) for name, texts in NOTICES.items()}
    scored = model.classifier.transform(_featured(
        _paragraphs(docs.select(F.col(id_column).alias("row"), text_column), text_column).withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
    ))
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1)
    judged = scored.select(
        "row", "position", "words", family.alias("family"), (1 - vector_to_array("probability")[0]).alias("probability"),
        F.coalesce(F.col("paragraph").rlike(LICENSING), F.lit(False)).alias("licensing"),
    )
    # the share of a notice's words that the paragraph has
    nearest = F.lit(0.0)
    for name, notices in words.items():
        shares = F.transform(notices, lambda n: F.size(F.array_intersect(n, F.col("words"))) / F.size(n))
        nearest = F.when(F.col("family") == name, F.array_max(shares)).otherwise(nearest)
    likely = (F.col("family") != "none") & (F.col("probability") >= model.threshold)
    judged = judged.withColumn("agreement", F.when(likely, nearest).otherwise(0.0))
    sure = likely & (F.col("agreement") >= AGREEMENT)
    found = F.when(sure, F.col("family")).when(F.col("licensing"), UNKNOWN)
    best = F.struct((found != UNKNOWN).cast("int").alias("sure"), "probability", (-F.col("position")).alias("early"), found.alias("license"), "agreement")
    return judged.groupBy("row").agg(
        F.max(F.when(found.isNotNull(), best)).alias("best"), F.sort_array(F.collect_set(found)).alias("families")
    ).select(
        F.col("row").alias(id_column), F.coalesce("best.license", F.lit("none")).alias("license"), "best.probability",
        "best.agreement", (-F.col("best.early")).alias("position"), "families",
    )


def _plain_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()

"""Licence notices in running text: a trained paragraph classifier, confirmed against known notices."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.sources import read_table

#: Usual wordings of licence notices by family.
NOTICES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.", "This program is free software under the GNU AGPL."],
    "apache": ["Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the License."],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Licensed under a Creative Commons Attribution-ShareAlike License."],
    "cc0": ["Released under CC0 1.0.", "The author has dedicated this work to the public domain."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software; you can redistribute it under the terms of the GPL.",
    ],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.", "This library is covered by the GNU LGPL."],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "mpl": ["This file is subject to the terms of the Mozilla Public License, version 2.0."],
    "reserved": ["All rights reserved.", "No part of this publication may be reproduced without permission."],
}
#: Titles and identifiers that name a licence on a line of their own.
TITLES = {
    "agpl": ["GNU Affero General Public License"],
    "apache": ["Apache License", "Apache License, Version 2.0"],
    "bsd": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
    "cc-by": ["License: CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["License: CC BY-NC 4.0"],
    "cc-by-sa": ["License: CC BY-SA 4.0"],
    "cc0": ["License: CC0 1.0"],
    "gpl": ["GNU General Public License"],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": ["MIT License", "The MIT License"],
    "mpl": ["Mozilla Public License", "Mozilla Public License, version 2.0"],
}
IDENTIFIERS = {
    "agpl": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "apache": ["Apache-2.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": ["CC-BY-3.0", "CC-BY-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"],
    "cc-by-sa": ["CC-BY-SA-3.0", "CC-BY-SA-4.0"],
    "cc0": ["CC0-1.0"],
    "gpl": [f"GPL-{version}{more}" for version in ("2.0", "3.0") for more in ("", "-only", "-or-later")],
    "lgpl": [f"LGPL-{version}{more}" for version in ("2.1", "3.0") for more in ("", "-only", "-or-later")],
    "mit": ["MIT"],
    "mpl": ["MPL-2.0"],
}
for _family, _names in IDENTIFIERS.items():
    NOTICES[_family] += TITLES[_family] + [f"{tag}: {name}" for name in _names for tag in ("SPDX-License-Identifier", "License")]
#: Paragraphs of the corpus that the classifier learns the unknown class from, and variants of each notice.
UNKNOWN_ROWS, VARIANTS = 5000, 40
#: Share of a notice's word pairs that a paragraph must hold to be confirmed.
MIN_COVERED = 0.6
#: Notices of so few words are learnt and confirmed whole.
SHORT = 2


def _words(text: Column) -> Column:
    """Lower-case runs of letters, digits, points and hyphens, without a closing point."""
    return F.array_remove(F.split(F.lower(text), r"\.?[^a-z0-9.\-]+|\.$"), "")


def _ngrams(words: Column) -> Column:
    """The distinct words and pairs of neighbours."""
    pairs = F.transform(F.slice(words, 2, F.size(words)), lambda word, i: F.concat_ws(" ", F.get(words, i), word))
    return F.array_distinct(F.concat(words, pairs))


def _with_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that is worked out once per row, however often later filters and columns name it.

    Spark writes a plain column's expression out wherever it is named, here once for each
    word of a line; it does not do so across an explode.
    """
    return df.select("*", F.explode(F.array(column)).alias(name))


def notices(spark: SparkSession) -> DataFrame:
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, notice string").withColumn("words", _words(F.col("notice")))


def _covered() -> Column:
    """The share of `notice` that `grams` hold; of a short one, all or nothing."""
    share = F.size(F.array_intersect("grams", "notice")) / F.size("notice")
    return F.when(F.size("notice") < 2 * SHORT, F.floor(share)).otherwise(share)


def plain_lines(docs: DataFrame) -> DataFrame:
    """Up to UNKNOWN_ROWS distinct longer lines: those with the least hashes in the whole table."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).filter(F.length("line") > 60)
    lines = lines.withColumn("hash", F.xxhash64("line"))
    last = lines.select("hash").distinct().orderBy("hash").limit(UNKNOWN_ROWS).agg(F.max("hash")).first()[0]
    return lines.filter(F.col("hash") <= F.lit(last).cast("bigint")).select("line").distinct()


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, words) for each line that has words: a notice may be worded without any usual term."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    return _with_once(lines, "words", _words(F.col("line"))).filter(F.size("words") > 0).drop("line")


def fit_families(docs: DataFrame) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its classes in order, and the probability below which a paragraph stays unknown.

    It learns each family from its notices with words left out at random, and the unknown
    class from a bounded number of the corpus's own lines and of loose notice words, without
    those that hold a notice.  The
    limit is set on unknown rows kept from training: at most 1 in 100 may pass it.
    """
    known = notices(docs.sparkSession)
    varied = known.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
    drawn = lambda share, salt: F.filter("words", lambda w, i: F.pmod(F.xxhash64(w, i, "turn", "notice", F.lit(salt)), F.lit(100)) < share)
    good = varied.select("family", F.when((F.col("turn") == 0) | (F.size("words") <= SHORT), F.col("words")).otherwise(drawn(85, 1)).alias("words"))
    loose = varied.select(F.lit("unknown").alias("family"), drawn(20, 2).alias("words"))
    plain = plain_lines(docs).select(F.lit("unknown").alias("family"), _words(F.col("line")).alias("words"))
    unknown = _with_once(loose.unionByName(plain), "grams", _ngrams(F.col("words")))
    templates = known.select(_ngrams(F.col("words")).alias("notice"))
    unknown = unknown.join(F.broadcast(templates), _covered() >= MIN_COVERED, "left_anti")  # the fixed list above
    classes = ["unknown", *sorted(NOTICES)]
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1
    rows = good.withColumn("grams", _ngrams(F.col("words"))).unionByName(unknown).select(label.alias("label"), "grams")
    rows = rows.withColumn("kept_back", (F.col("label") == 0) & (F.pmod(F.xxhash64("grams"), F.lit(5)) == 0))
    rows = rows.repartition(2).cache()  # a few thousand rows in all
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True)
    vocabulary = vocabulary.fit(known.select(_ngrams(F.col("words")).alias("grams")))
    regression = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40)
    model = Pipeline(stages=[vocabulary, regression]).fit(rows.filter("not kept_back"))
    best = _best_family(model.transform(rows.filter("kept_back")), classes)
    limit = best.agg(F.percentile_approx("probability", 0.99, 10_000)).first()[0]
    rows.unpersist()
    return model, classes, max(0.5, limit or 0.0)


def _best_family(scored: DataFrame, classes: list[str]) -> DataFrame:
    """Add the likeliest class but the unknown one, and its probability."""
    chances = F.transform(
        vector_to_array("probability"), lambda p, i: F.struct(p.alias("p"), F.get(F.array(*map(F.lit, classes)), i).alias("family"))
    )
    best = F.array_max(F.slice(chances, 2, len(classes)))
    return _with_once(scored, "best", best).withColumns({"family": F.col("best.family"), "probability": F.col("best.p")}).drop("best")


def licence_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, family, probability) for each line of a text that is, or holds, a licence notice.

    A line counts when the classifier is surer of a family than nearly all unrelated text
    makes it, and the line holds most word pairs of one of the family's notices.
    """
    model, classes, limit = fit_families(docs)
    rows = _with_once(paragraphs(docs), "grams", _ngrams(F.col("words")))
    found = _best_family(model.transform(rows), classes).filter(F.col("probability") >= limit)
    known = notices(docs.sparkSession).select(F.col("family").alias("_family"), _ngrams(F.col("words")).alias("notice"))
    found = found.join(F.broadcast(known), F.col("family") == F.col("_family"))  # the fixed list above
    return found.groupBy("doc_id", "paragraph", "family", "probability").agg(F.max(_covered()).alias("covered")).filter(
        F.col("covered") >= MIN_COVERED
    )


def licence_scan(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, its licence families in order, notices found and the surest one's probability.

    Documents without a notice, empty ones and nulls have no families and a null
    probability.  Rows that share a doc_id (or have none) share what is found in any.
    """
    found = licence_notices(docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_set("family")).alias("families"),
        F.count("*").alias("n_notices"),
        F.max("probability").alias("probability"),
    )
    return docs.select("doc_id").join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left").select(
        "doc_id",
        F.coalesce("families", F.array().cast("array<string>")).alias("families"),
        F.coalesce("n_notices", F.lit(0)).cast("bigint").alias("n_notices"),
        "probability",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of the documents table."""
    return licence_scan(read_table(spark, data_dir, "documents"))

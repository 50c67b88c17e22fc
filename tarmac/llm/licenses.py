"""Find licence notices in documents, with DataFrame operations only.

A logistic regression over word pairs, trained on well-known notices, says which
licence family a paragraph belongs to.  Ordinary paragraphs that merely mention
a licence are trained as a class of their own.  A prediction below a probability
calibrated on held-out notices, or one whose paragraph shares too little with
the family's notice, is reported as an unknown licence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices by licence family, as authors put them into their works.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the Apache License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "you can redistribute it and modify it under the terms of the GNU General Public License"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Proprietary", "All rights reserved."),
    ("Proprietary", "Copyright. All rights reserved. No part may be reproduced without permission."),
    ("Apache-2.0", "Apache-2.0"),
    ("CC-BY", "CC-BY 4.0"),
    ("CC-BY-NC", "CC-BY-NC 4.0"),
    ("CC-BY-SA", "CC-BY-SA 4.0"),
    ("GPL", "Distributed under the GPLv3."),
    ("GPL", "Distributed under the GPL, version 2 or later."),
    ("GPL", "GPLv3"),
    ("Public domain", "Released into the public domain (CC0)."),
    ("Public domain", "This work is in the public domain."),
    ("Public domain", "CC0 1.0 Universal"),
    ("Proprietary", "Alle Rechte vorbehalten."),
    ("Proprietary", "Tous droits réservés."),
    ("Proprietary", "Todos los derechos reservados."),
    ("Proprietary", "Todos os direitos reservados."),
    ("Proprietary", "Tutti i diritti riservati."),
)
# Ordinary sentences that share word pairs with notices.
ORDINARY = (
    "This work is about the history of the city.",
    "This work is in the second part of the book.",
    "The book was released under the title of the film.",
    "It was released into the wild and distributed under the trees.",
    "You may not use this door, but you can redistribute the chairs.",
    "The museum is free of charge to any person in the town.",
    "Todos los días son iguales.",
    "Todos os dias são iguais.",
    "Tutti i giorni sono uguali.",
)
# Lines with one of these may be notices, so they do not serve as examples of ordinary ones.
ANCHORS = (
    r"(?i)licen[cs]|lizenz|copyright|rights reserved|permission is hereby|redistribution and use|\bcc[ -]by|\bcc0"
    r"|gpl|apache|public domain|rechte vorbehalten|droits r.serv|derechos reservados|direitos reservados|diritti riservati"
)
OTHER = "other"
UNKNOWN = "unknown"

NEGATIVE_ROWS = 2_000
MIN_OVERLAP = 0.5


@dataclass
class LicenceModel:
    pipeline: PipelineModel
    families: list[str]
    threshold: float


def _pairs(df: DataFrame) -> DataFrame:
    """Lower-case words of ``paragraph``, with ends marked so that one word makes pairs too."""
    words = F.array_remove(F.split(F.lower("paragraph"), r"[^\p{L}\p{N}]+"), "")
    return df.withColumn("words", F.concat(F.array(F.lit("^")), words, F.array(F.lit("$"))))


def _variants(spark: SparkSession) -> DataFrame:
    """Each notice whole and with any one word left out; one variant in four is held out.

    Notices of up to three words say too little without one, so they stay whole.
    """
    notices = spark.createDataFrame(list(NOTICES), "family string, paragraph string")
    words = F.split("paragraph", " ")
    left_out = notices.select("family", words.alias("w"), F.explode(F.sequence(F.lit(0), F.size(words))).alias("i"))
    return left_out.select(
        "family",
        F.array_join(F.filter("w", lambda w, k: (k + 1 != F.col("i")) | (F.size("w") <= 3)), " ").alias("paragraph"),
        (F.pmod("i", F.lit(4)) == 3).alias("held_out"),
    )


def _notice_pairs(spark: SparkSession) -> DataFrame:
    """Word pairs of each notice.  Inside a longer line it has other neighbours at its ends, so those are left out."""
    notices = _pairs(spark.createDataFrame(list(NOTICES), "family string, paragraph string"))
    inner = F.filter("pairs", lambda p: ~p.rlike(r"^\^|\$$"))
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(notices).select(
        "family", F.when(F.size(inner) > 0, inner).otherwise(F.col("pairs")).alias("pairs")  # one word has no others
    )


def fit(docs: DataFrame, text_column: str = "text", negative_rows: int = NEGATIVE_ROWS) -> LicenceModel:
    """Train on the notices and on at most ``negative_rows`` ordinary paragraphs of ``docs``."""
    spark = docs.sparkSession
    lines = F.filter(F.split(text_column, "\n"), lambda x: (x != "") & ~x.rlike(ANCHORS))
    ordinary = docs.select(F.get(lines, F.lit(0)).alias("paragraph")).where("paragraph is not null").limit(negative_rows)
    mention = F.concat_ws(" ", "paragraph", F.lit("license"), "paragraph")
    negatives = ordinary.select(
        F.lit(OTHER).alias("family"), F.explode(F.array(F.col("paragraph"), mention)).alias("paragraph"),
        F.lit(False).alias("held_out"),
    )
    sentences = spark.createDataFrame([(OTHER, x, False, 8.0) for x in ORDINARY], negatives.schema.add("weight", "double"))
    # Ordinary paragraphs weigh as much as all notices, however many there are.
    variants = _variants(spark).withColumn("weight", F.lit(1.0))
    share = variants.count() / max(2 * ordinary.count(), 1)
    rows = _pairs(variants.unionByName(sentences).unionByName(negatives.withColumn("weight", F.lit(share))))
    families = [*sorted({f for f, _ in NOTICES}), OTHER]
    rows = rows.withColumn("label", F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1.0).coalesce(1).cache()
    vocabulary = sorted({p for r in _notice_pairs(spark).collect() for p in r["pairs"]})
    pipeline = Pipeline(
        stages=[
            NGram(n=2, inputCol="words", outputCol="pairs"),
            CountVectorizerModel.from_vocabulary(vocabulary, inputCol="pairs", outputCol="features", binary=True),
            LogisticRegression(family="multinomial", regParam=0.002, maxIter=25, weightCol="weight"),
        ]
    ).fit(rows.where("not held_out"))
    # Nineteen in twenty held-out notices that are classified rightly stay above the threshold.
    right = pipeline.transform(rows.where("held_out")).where("prediction = label")
    threshold = right.agg(F.percentile(F.array_max(vector_to_array("probability")), 0.05)).first()[0]
    rows.unpersist()
    return LicenceModel(pipeline, families, threshold if threshold is not None else 0.5)


def find_licences(
    docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row for each licence paragraph of each whole text.

    Returns doc_id, line (from 0), paragraph, licence (a family, or ``unknown``),
    probability, and overlap: the share of word pairs of the family's closest
    notice that the paragraph has.  A paragraph is a line.  Texts without a
    notice, empty ones and nulls give no rows; repeated rows repeat theirs.
    """
    families = F.array(*map(F.lit, model.families))
    lines = docs.select(
        F.col(id_column).alias("doc_id"), F.posexplode(F.split(text_column, "\n")).alias("line", "paragraph")
    ).where("paragraph != ''")
    scored = model.pipeline.transform(_pairs(lines)).select(
        "doc_id", "line", "paragraph", "pairs",
        F.slice(vector_to_array("probability"), 1, len(model.families) - 1).alias("shares"),
    )
    # A notice of a licence that no family knows spreads over several; together they outweigh the last class.
    scored = scored.where(F.aggregate("shares", F.lit(0.0), lambda a, x: a + x) > 0.5).select(
        "doc_id", "line", "paragraph", "pairs", F.array_max("shares").alias("probability"),
        F.get(families, (F.array_position("shares", F.array_max("shares")) - 1).cast("int")).alias("family"),
    )
    templates = _notice_pairs(docs.sparkSession).groupBy("family").agg(F.collect_list("pairs").alias("templates"))
    overlap = F.array_max(
        F.transform("templates", lambda t: F.size(F.array_intersect(t, F.col("pairs"))) / F.size(F.array_distinct(t)))
    )
    compared = scored.join(F.broadcast(templates), "family", "left").withColumn(
        "overlap", F.coalesce(overlap, F.lit(0.0))
    )
    sure = (F.col("probability") >= model.threshold) & (F.col("overlap") >= MIN_OVERLAP)
    return compared.select(
        "doc_id", "line", "paragraph", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("licence"),
        "probability", "overlap",
    )

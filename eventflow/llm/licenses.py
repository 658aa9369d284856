"""Licence notices in documents, by a paragraph classifier and its templates.

Wrapped lines are joined to paragraphs and cut into statements, each of which names one
licence at most: "under A or B" becomes "under A" and "under B". A sparse logistic
regression on word n-grams names the licence family of a statement or calls it unknown.
A prediction counts once the statement also resembles a template of that family. Only
DataFrame functions and Spark's own models are used.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.staging import checkpointed, constant_table

UNKNOWN = "unknown"
# A paragraph without any of these cannot resemble a template: each template has one.
ANCHOR = r"(?i)licen[sc]|copyright|permission|redistribut|public domain|warrant|(?:released|distributed) under"
# Blank lines, also with comment signs on them, and the signs that begin a line within a paragraph.
BLANK_LINES = r"\n[\s#*/;]*\n"
LINE_START = r"\s*\n[\s#*/;]*"
STATEMENT_END = (r"(?<=[.!?])\s+(?=\W{0,5}[A-Z])"
                 r"|\n(?=\W{0,5}(?:Licen[sc]ed under|Licen[sc]e:|Released under|Distributed under|SPDX|Copyright|This (?:work|file) is))")
# The words that lead to a list of licences, the list, and what stands between its items.
LICENSE_LIST = r"(?i)((?:\S+\s+){0,5}?(?:under(?: the terms of)?|licen[sc]e:|\S*identifier:))\s+(?:either of |either |both )?\(?(.+)"
BETWEEN_LICENSES = (r"(?i),?\s+(?:and/or|or|and)\s+(?!\(?at your option|(?:any )?(?:later|newer))|\s*/\s*"
                    r"|,\s+(?!v|either v|or |and )")
# A licence that is denied, up to the one named instead.
DENIED = (r"(?i)\b(?:not|never|no longer|(?:is|are|was|were)n['’]t)\s+(?:\w+\s+){0,2}?"
          r"(?:licen[sc]ed|released|distributed|available|covered|governed)\b.*?(?=\bbut\b|;|$)")
WORD = r"[a-z0-9]+(?:[.+-][a-z0-9]+)*"

# How works name their licence, by family. {} stands for each of the LEADS.
LEADS = ("Licensed under", "Released under", "This work is licensed under", "This file is distributed under the terms of",
         "License:", "SPDX-License-Identifier:", "available under the terms of", "governed by")
NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "AGPL-3.0-or-later", "the GNU AGPL v3", "AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache-2.0", "the Apache 2.0 license"),
    "BSD": ("the BSD 3-Clause License", "a BSD-style license", "BSD-2-Clause", "BSD-3-Clause", "the BSD license"),
    "BSL-1.0": ("the Boost Software License, Version 1.0", "BSL-1.0"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    "GPL-2.0": ("the GNU General Public License, version 2", "GPL-2.0-only", "the GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GPL-3.0-or-later", "the GNU GPL v3", "GPLv3"),
    "ISC": ("the ISC License", "ISC"),
    "LGPL": ("the GNU Lesser General Public License", "LGPL-2.1-or-later", "the GNU LGPL"),
    "MIT": ("the MIT License", "MIT"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "MPL-2.0", "the MPL 2.0"),
}
GNU_NOTICE = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public License "
              "as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later "
              "version")
# Opening words of licence texts that are often copied whole, and names that stand alone.
NOTICES = {
    "Apache-2.0": ("you may not use this file except in compliance with the License", "Apache licensed"),
    "AGPL-3.0": (GNU_NOTICE.format("program", "Affero General", "3"),),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met", "BSD licensed"),
    "BSL-1.0": ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license",),
    "CC-BY": ("Creative Commons Attribution License 3.0",),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial License 3.0",),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike License 3.0",),
    "GPL-2.0": (GNU_NOTICE.format("program", "General", "2"),),
    "GPL-3.0": (GNU_NOTICE.format("program", "General", "3"),),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted",),
    "LGPL": (GNU_NOTICE.format("library", "Lesser General", "2.1"), GNU_NOTICE.format("program", "Lesser General", "3")),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files", "MIT licensed"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}
# Paragraphs that mention licences without granting a known one.
OTHER = (
    "A valid driving licence is required to rent a car", "The council voted to license street traders",
    "Copyright 2020. All rights reserved", "He lost his fishing licence after the trial", "No part may be copied without permission",
    "The warranty covers parts and labour for two years", "Permission to build was granted by the city",
    "The song is now in the public domain", "The software licence agreement must be signed by the customer",
    "This work was released in the spring", "Version 3 of the general terms applies to this license plate",
    "Licensed under a private agreement", "This file is distributed under the terms of your contract",
    "The commons is open to the public", "An international licence fee of 4.0 per cent", "The license server is down",
    "Redistribution of wealth was the theme of the debate", "She was licensed to practise medicine in 2.0 states",
    "License:", "Released under pressure from the public", "Universal warrants were issued", "By general permission of the owner",
    "Researchers at MIT licensed their patent to a company", "The apache helicopter was licensed for export",
    "The river is governed by a treaty on fishing licences", "Seats are available under the terms of the season licence",
    "The drug that MIT licensed last year is sold abroad", "Licensed under the zlib license", "Released under a custom license",
)


def templates() -> list[dict]:
    """Family and text of every way to name a licence that the anchors let through."""
    lines = [{"family": f, "text": f"{lead} {name}"} for f, names in NAMES.items() for name in names for lead in LEADS]
    lines += [{"family": f, "text": text} for f, texts in NOTICES.items() for text in texts]
    return [line for line in lines if re.search(ANCHOR, line["text"])]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _with_grams(rows: DataFrame) -> DataFrame:
    """Add the distinct single words and word pairs of ``text``."""
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(rows.withColumn("words", words_of(F.col("text")))) \
        .withColumn("grams", F.array_distinct(F.concat("words", "pairs")))


def fit_classifier(spark: SparkSession):
    """The model, its class names and the least probability of a family.

    A third of the other paragraphs is kept from training. The limit is the highest
    probability that the model gives any family there, and at least one half.
    """
    families = [*sorted(NAMES), UNKNOWN]
    rows = [{"label": families.index(t["family"]), "text": t["text"], "held": False} for t in templates()]
    rows += [{"label": len(families) - 1, "text": text, "held": i % 3 == 0} for i, text in enumerate(OTHER)]
    data = checkpointed(_with_grams(constant_table(spark, rows, "label:double,text:string,held:boolean")))
    model = Pipeline(stages=[
        CountVectorizer(inputCol="grams", outputCol="features", binary=True),
        LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=0.001, maxIter=50)]) \
        .fit(data.filter("NOT held"))
    chance = F.array_max(F.slice(vector_to_array("probability"), 1, len(families) - 1))
    highest = model.transform(data.filter("held")).agg(F.max(chance)).first()[0]
    return model, families, max(0.5, highest)


def _statements(paragraph: Column) -> Column:
    """Sentences of a paragraph without what they deny, and one more statement for each licence that a list in them names."""
    sentences = F.filter(F.transform(F.split(paragraph, STATEMENT_END), lambda s: F.regexp_replace(s, LINE_START, " ")),
                         lambda s: s.rlike(ANCHOR))
    sentences = F.transform(sentences, lambda s: F.regexp_replace(s, DENIED, ""))

    def one_by_one(sentence: Column) -> Column:
        names = F.split(F.regexp_extract(sentence, LICENSE_LIST, 2), BETWEEN_LICENSES)
        lead = F.regexp_extract(sentence, LICENSE_LIST, 1)
        each = F.transform(names, lambda name: F.concat(lead, F.lit(" "), name))
        return F.when(F.size(names) > 1, F.concat(F.array(sentence), each)).otherwise(F.array(sentence))

    return F.flatten(F.transform(sentences, one_by_one))


def license_paragraphs(docs: DataFrame, least_overlap: float = 0.7) -> DataFrame:
    """Statements that may concern licences: doc_id, paragraph, text, family, probability and overlap.

    ``paragraph`` is a number that the statements of one paragraph share.

    ``overlap`` is the largest share of word pairs in common with a template of the
    predicted family, of the shorter of the two. The family is unknown below the
    calibrated probability or ``least_overlap``.
    """
    spark = docs.sparkSession
    model, families, least = fit_classifier(spark)
    paragraphs = docs.filter(F.col("text").rlike(ANCHOR)).select("doc_id", F.explode(F.split("text", BLANK_LINES)).alias("whole")) \
        .filter(F.col("whole").rlike(ANCHOR)).withColumn("paragraph", F.monotonically_increasing_id())
    statements = paragraphs.select("doc_id", "paragraph", F.explode(_statements(F.col("whole"))).alias("text"))
    scored = model.transform(_with_grams(statements)).select(
        "doc_id", "paragraph", "text", F.array_distinct("pairs").alias("pairs"),
        F.element_at(F.lit(families), F.col("prediction").cast("int") + 1).alias("guess"),
        F.array_max(vector_to_array("probability")).alias("probability"))
    known = _with_grams(constant_table(spark, templates(), "family:string,text:string")) \
        .groupBy("family").agg(F.collect_set("pairs").alias("templates"))

    def overlap(template: Column) -> Column:
        shorter = F.least(F.size(template), F.size("pairs"))
        return F.when(shorter > 0, F.size(F.array_intersect(template, F.col("pairs"))) / shorter).otherwise(0.0)

    alike = F.coalesce(F.array_max(F.transform("templates", overlap)), F.lit(0.0))
    sure = (F.col("probability") >= least) & (F.col("overlap") >= least_overlap)
    return (scored.join(F.broadcast(known), F.col("guess") == F.col("family"), "left")  # one row per family
            .withColumn("overlap", alike)
            .select("doc_id", "paragraph", "text", F.when(sure, F.col("guess")).otherwise(UNKNOWN).alias("family"), "probability", "overlap"))


def document_licenses(docs: DataFrame) -> DataFrame:
    """Licence families of every document, sorted, and how many other paragraphs mention licences.

    Returns doc_id, licenses and n_unknown. A document without such paragraphs, a null
    text included, has an empty list. Rows that share a doc_id, or have none, share their findings.
    """
    named = F.when(F.col("family") != UNKNOWN, F.col("family"))
    paragraphs = license_paragraphs(docs).groupBy("doc_id", "paragraph").agg(F.collect_set(named).alias("families"))
    found = paragraphs.groupBy(F.col("doc_id").alias("_found_id")).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("families")))).alias("licenses"),
        F.sum((F.size("families") == 0).cast("long")).alias("n_unknown"))
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("_found_id")), "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_unknown", F.lit(0)).cast("long").alias("n_unknown"))

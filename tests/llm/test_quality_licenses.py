import re

from pyspark.sql import functions as F

from eventflow.llm.licenses import ANCHOR, document_licenses, license_paragraphs, templates
from eventflow.llm.queries import document_quality
from eventflow.llm.rule_ensemble import score_quality, tree_rules


def test_paths_become_rules():
    text = """Model: depth=2
  Tree 0 (weight 1.0):
    If (feature 3 <= 0.5)
     Predict: 0.0
    Else (feature 3 > 0.5)
     If (feature 1 <= 2.0E-4)
      Predict: 1.0
     Else (feature 1 > 2.0E-4)
      Predict: 0.0
"""
    assert tree_rules(text) == {((3, "<=", 0.5),), ((3, ">", 0.5),), ((1, "<=", 2e-4), (3, ">", 0.5)), ((1, ">", 2e-4), (3, ">", 0.5))}


def test_held_out_documents_are_told_apart(spark, sf):
    folder = sf.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).join(labels, "doc_id", "left").collect()
    assert len(rows) == 1000 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.quality is not None]
    good, bad = ([r.score for r in held if r.quality == q] for q in (1, 0))
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins / (len(good) * len(bad)) > 0.95


def test_scores_without_usable_labels(spark, documents):
    docs = documents((1, None), (2, ""), (3, "some text"))
    labels = spark.createDataFrame([(1, None), (2, 1), (3, 1), (9, 0)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, labels).collect()} == {1.0}
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_every_template_has_an_anchor():
    assert all(re.search(ANCHOR, t["text"]) for t in templates())


def test_licenses_of_documents(documents):
    rows = [(1, "Prose.\nReleased under the MIT License.\nMore prose."), (2, "Licensed under CC BY-NC 4.0."),
            (3, "This work is licensed under the GNU General Public License, version 3.\nLicensed under the Apache License, Version 2.0."),
            (4, "He renewed his driving licence and bought a dog."), (5, None), (6, ""), (7, "word " * 100_000),
            (8, "long prose " * 500 + "is released under the Mozilla Public License, version 2.0 and " + "so on " * 500)]
    got = {r.doc_id: (r.licenses, r.n_unknown) for r in document_licenses(documents(*rows)).collect()}
    assert got == {1: (["MIT"], 0), 2: (["CC-BY-NC"], 0), 3: (["Apache-2.0", "GPL-3.0"], 0), 4: ([], 1), 5: ([], 0), 6: ([], 0),
                   7: ([], 0), 8: (["MPL-2.0"], 0)}
    assert document_licenses(documents((1, "a")).limit(0)).count() == 0


GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# Some other text."""


def test_wrapped_notices_and_lists_of_licenses(documents):
    rows = {
        GPL.format("", 3): ["GPL-3.0"], GPL.format("", 2): ["GPL-2.0"], GPL.format("Affero ", 3): ["AGPL-3.0"],
        GPL.format("Lesser ", 3): ["LGPL"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not\n"
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "Licensed under MIT or Apache-2.0.": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "Released under the MIT License or the GNU General Public License, version 2.": ["GPL-2.0", "MIT"],
        "License: MIT\nLicense: ISC": ["ISC", "MIT"],
        "The shop was released under pressure from the public and the council.": [],
    }
    got = {r.doc_id: r.licenses for r in document_licenses(documents(*enumerate(rows))).collect()}
    assert [got[i] for i in range(len(rows))] == list(rows.values())


def test_templates_are_recognised(documents):
    texts = [(i, t["text"]) for i, t in enumerate(templates())]
    got = {r.doc_id: r.family for r in license_paragraphs(documents(*texts)).filter(F.col("family") != "unknown").collect()}
    right = sum(got.get(i) == t["family"] for i, t in enumerate(templates()))
    assert right >= 0.95 * len(texts)


# Statements made up for the test; none is a template.
HELD_OUT = {
    "Licensed under the GNU GPL v3.": "GPL-3.0", "MIT licensed.": "MIT", "Use is governed by a BSD-style license.": "BSD",
    "The code is available under the terms of the Apache 2.0 license.": "Apache-2.0",
    "Creative Commons Attribution-ShareAlike License 3.0": "CC-BY-SA",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license to use, reproduce and display it.": "BSL-1.0",
    "All code here is released under the MIT license.": "MIT", "This library is licensed under the GNU LGPL.": "LGPL",
    "The data set is released under CC0 1.0.": "CC0", "Our tools are distributed under the terms of the Mozilla Public License, version 2.0.": "MPL-2.0",
    "The plugin is not licensed under the GPLv2 but under the MIT License.": "MIT",
    "We are not licensed under the MIT License.": None, "It isn't licensed under the Apache License, Version 2.0.": None,
    "The project was never released under the ISC License.": None, "Released under the supervision of the court.": None,
    "The bar was licensed to sell wine.": None, "A team at MIT licensed the design to a start-up.": None,
    "Permission was granted to the person next door.": None, "The warranty is governed by the laws of Norway.": None,
    "Trade licences are available under the terms of the new act.": None,
}


def test_held_out_statements(documents):
    got = {r.doc_id: r.licenses for r in document_licenses(documents(*enumerate(HELD_OUT))).collect()}
    wrong = [(text, got[i]) for i, (text, family) in enumerate(HELD_OUT.items()) if family is None and got[i]]
    found = [got[i] == [family] for i, family in enumerate(HELD_OUT.values()) if family]
    assert len(wrong) <= 1 and sum(found) >= 0.9 * len(found), (wrong, found)
    probed = [0, 1, 2, 3, 4, 5, 11]
    assert [got[i] for i in probed] == [[f] if f else [] for f in (list(HELD_OUT.values())[i] for i in probed)]

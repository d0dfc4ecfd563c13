"""Held-out statements and ordinary text that only sounds like them. All lines are made up."""

import re

import pytest

from strata.llm import licences
from strata.llm.texts import read_table

STATED = {
    "This library is licensed under the Apache License, Version 2.0 (the License).": "Apache-2.0",
    "Copyright 2020 A. Person. Released under the MIT license, see the file.": "MIT",
    "The text is licensed under CC BY-NC 4.0 by its authors.": "CC-BY-NC",
    "The text is licensed under CC BY 4.0 by its authors.": "CC-BY",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
}
PLAIN = [
    "The general public was free to use the source of the river.",
    "His driving license was revoked under the new terms.",
    "MIT and Apache are names of a university and of a people.",
    "Permission to land was granted free of charge.",
    "version 2.0 of the work",
    "",
]


@pytest.fixture(scope="module")
def classifier():
    return licences.train([*PLAIN[:2], "some words about the weather and the work of the public", "notes on version control"] * 5)


def test_held_out_lines(classifier):
    assert {line: next(iter({classifier.classify(w)[0] for w in licences._windows(line)})) for line in STATED} == STATED
    assert {classifier.classify(w)[0] for line in PLAIN for w in licences._windows(line)} == {""}


def test_whole_table(spark, sf01):
    stated = {"Apache License, V": "Apache-2.0", "MIT License": "MIT", "CC BY-NC 4": "CC-BY-NC", "GNU General Public": "GPL"}
    want = {r.doc_id: sorted(f for words, f in stated.items() if re.search(words, r.text or "")) for r in read_table(spark, sf01, "documents").collect()}
    assert {r.doc_id: r.licences for r in licences.document_licences(spark, sf01).collect()} == want
    assert sum(map(bool, want.values())) > 5


def test_odd_texts(spark, documents, odd_texts, classifier):
    long = "word " * 500 + "Released under the MIT License. " + "word " * 500
    rows = licences.find_licences(documents([*odd_texts, long, (None, "x\n\ny")]).withColumn("licences", licences.F.lit(1)), classifier).collect()
    assert [r.licences for r in rows if r.licences] == [["MIT"]]
    assert [r.n_paragraphs for r in rows if r.doc_id is None] == [2]
    assert licences.find_licences(documents([])).count() == 0


@pytest.mark.parametrize(("text", "family"), [
    ("SPDX-License-Identifier: GPL-2.0-only", "GPL"),
    ("# SPDX-License-Identifier: BSD-2-Clause", "BSD"),
    ("SPDX-License-Identifier: LGPL-3.0-or-later", "LGPL"),
    ("MIT License", "MIT"),
    ("License: MIT", "MIT"),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "GPL"),
    ("Released under the\nMIT License", "MIT"),
])
def test_identifiers_titles_and_wrapped_notices(classifier, text, family):
    assert licences.paragraph_families(classifier, text) == {family}

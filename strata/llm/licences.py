"""Licence statements in text, by a classifier of paragraphs trained on notices.

A logistic regression over word pairs and single words tells licence families
apart and has a class for everything else. It learns from the notices below, with
words around them and words missing, and from paragraphs of a bounded sample of
documents. Its confidence is calibrated on examples that it did not learn from.
A find counts only if the paragraph also holds most of a notice of that family.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import groups, read_table

#: How works commonly state their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "under the terms of the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Released under the BSD License", "Use of this source code is governed by a BSD-style license", "Redistribution and use in source and binary forms, with or without modification, are permitted", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation", "Licensed under the GPL", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": ["Licensed under the GNU Lesser General Public License", "Licensed under the LGPL", "SPDX-License-Identifier: LGPL-2.1-only"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "SPDX-License-Identifier: MIT"],
    "MPL": ["subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "public domain": ["This work is dedicated to the public domain", "Licensed under CC0 1.0", "released into the public domain"],
}
#: Titles and short forms, which name a licence without a sentence around it.
TITLES = {
    "Apache-2.0": ["Apache License Version 2.0", "License: Apache-2.0", "License: Apache 2.0"],
    "BSD": ["BSD License", "License: BSD", "BSD 2-Clause License", "BSD 3-Clause License"],
    "GPL": ["GNU General Public License Version 2", "GNU General Public License Version 3", "License: GPL", "License: GPLv2", "License: GPLv3"],
    "LGPL": ["GNU Lesser General Public License Version 2.1", "GNU Lesser General Public License Version 3", "License: LGPL"],
    "MIT": ["MIT License", "License: MIT"],
    "MPL": ["Mozilla Public License Version 2.0", "License: MPL-2.0"],
}
#: SPDX identifiers of each family, in any version.
IDENTIFIERS = {
    "Apache-2.0": ["Apache-2.0"],
    "BSD": ["0BSD", "BSD-1-Clause", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"],
    **{f"CC-{kind}": [f"CC-{kind}-{v}" for v in ("1.0", "2.0", "2.5", "3.0", "4.0")] for kind in ("BY", "BY-NC", "BY-SA")},
    "GPL": [f"GPL-{v}{end}" for v in ("1.0", "2.0", "3.0") for end in ("", "-only", "-or-later")],
    "LGPL": [f"LGPL-{v}{end}" for v in ("2.0", "2.1", "3.0") for end in ("", "-only", "-or-later")],
    "MIT": ["MIT", "MIT-0"],
    "MPL": ["MPL-1.0", "MPL-1.1", "MPL-2.0"],
    "public domain": ["CC0-1.0", "Unlicense"],
}
for _family, _notices in NOTICES.items():
    _notices += TITLES.get(_family, [])
    _notices += [n for i in IDENTIFIERS[_family] if (n := f"SPDX-License-Identifier: {i}") not in _notices]
FAMILIES = ("", *NOTICES)

#: Documents whose paragraphs show the classifier what is no licence, at most.
SAMPLED_DOCUMENTS = 500
SAMPLED_PARAGRAPHS = 3_000
#: Examples made from each notice.
EXAMPLES = 12
#: Longer paragraphs are read in overlapping windows of this many words.
WINDOW = 80
LEAST_PROBABILITY = 0.6
LEAST_OVERLAP = 0.7

_BLANK = re.compile(r"\n\s*\n")
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def _terms(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


def _windows(paragraph: str) -> Iterator[list[str]]:
    words = _WORD.findall(paragraph.lower())
    for start in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2):
        yield words[start : start + WINDOW]


_NOTICE_TERMS = {family: [_terms(_WORD.findall(n.lower())) for n in notices] for family, notices in NOTICES.items()}
#: Every term of a notice is a feature; other terms say nothing about licences.
FEATURES = {term: i for i, term in enumerate(sorted(set().union(*(t for terms in _NOTICE_TERMS.values() for t in terms))))}


def overlap(terms: set[str], family: str) -> float:
    """The largest share of a notice's terms, of those of the family, that a paragraph holds."""
    return max(len(notice & terms) / len(notice) for notice in _NOTICE_TERMS[family])


@dataclass(frozen=True)
class LicenceClassifier:
    """Weights of each term and family, calibrated by one temperature."""

    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float

    def classify(self, words: list[str]) -> tuple[str, float]:
        """The family of a paragraph, empty if it states none, and its probability."""
        terms = _terms(words)
        found = [FEATURES[t] for t in terms if t in FEATURES]
        scores = (self.intercepts + self.weights[found].sum(axis=0)) / self.temperature
        chances = np.exp(scores - scores.max())
        best = int(chances.argmax())
        chance, family = float(chances[best] / chances.sum()), FAMILIES[best]
        if family and (chance < LEAST_PROBABILITY or overlap(terms, family) < LEAST_OVERLAP):
            return "", chance
        return family, chance


def paragraph_families(classifier: LicenceClassifier, paragraph: str) -> set[str]:
    """What a paragraph states, in single lines or across their ends."""
    lines = [line for line in paragraph.split("\n") if _WORD.search(line)]
    parts = lines if len(lines) == 1 else [*lines, paragraph]
    return {classifier.classify(words)[0] for part in parts for words in _windows(part)} - {""}


def _log_loss(scores: np.ndarray, labels: np.ndarray) -> float:
    scores = scores - scores.max(axis=1, keepdims=True)
    return float(np.mean(np.log(np.exp(scores).sum(axis=1)) - scores[np.arange(len(labels)), labels]))


def train(paragraphs: list[str], rounds: int = 400) -> LicenceClassifier:
    """Learn from the notices and from ``paragraphs`` of other text; a fifth is kept for calibration."""
    made = random.Random(0)
    plain = [words for p in paragraphs for words in _windows(p) if max(overlap(_terms(words), f) for f in NOTICES) < LEAST_OVERLAP]
    examples = [(words, 0) for words in plain] + [([], 0)]
    for label, family in enumerate(FAMILIES[1:], 1):
        for words in (_WORD.findall(n.lower()) for n in NOTICES[family]):
            for i in range(EXAMPLES):
                around = made.choice(plain)[: 4 * i] if plain else []
                kept = [w for w in words if i < 4 or made.random() > 0.05]
                examples.append(([*around[::2], *kept, *around[1::2]], label))
            # Half a notice states nothing.
            examples.append((words[: len(words) // 3], 0))
    made.shuffle(examples)
    labels = np.array([label for _, label in examples])
    held = np.zeros((len(examples), len(FEATURES)), np.float32)
    for row, (words, _) in enumerate(examples):
        held[row, [FEATURES[t] for t in _terms(words) if t in FEATURES]] = 1
    cut = len(examples) // 5
    x, y = held[cut:], np.eye(len(FAMILIES), dtype=np.float32)[labels[cut:]]
    balance = (1 / np.maximum(1, y.sum(axis=0)))[labels[cut:], None]
    weights, intercepts = np.zeros((len(FEATURES), len(FAMILIES))), np.zeros(len(FAMILIES))
    for _ in range(rounds):
        scores = x @ weights + intercepts
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (chances / chances.sum(axis=1, keepdims=True) - y) * balance / len(FAMILIES)
        weights -= 2 * (x.T @ error + 1e-4 * weights)
        intercepts -= 2 * error.sum(axis=0)
    scores = held[:cut] @ weights + intercepts
    temperature = min(np.geomspace(0.25, 4, 17), key=lambda t: _log_loss(scores / t, labels[:cut])) if cut else 1.0
    return LicenceClassifier(weights, intercepts, float(temperature))


def sample_paragraphs(docs: DataFrame) -> list[str]:
    """Lines of the ``SAMPLED_DOCUMENTS`` documents that come first by a hash of their text."""
    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("at"))
    lines = [line for row in texts.orderBy("at", "text").limit(SAMPLED_DOCUMENTS).collect() for line in row.text.split("\n")]
    return random.Random(0).sample(lines, min(len(lines), SAMPLED_PARAGRAPHS))


def find_licences(docs: DataFrame, classifier: LicenceClassifier | None = None) -> DataFrame:
    """``doc_id``, ``n_paragraphs``, ``n_licensed`` and ``licences`` (families, sorted) of every document.

    A paragraph is a run of lines that are not blank, with a word in it. Null texts have none; repeated rows and
    null ids stay. Without a classifier, one is trained with paragraphs of ``docs``.
    """
    classifier = classifier or train(sample_paragraphs(docs))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in groups(batches):
            found = []
            for text in texts:
                families = [paragraph_families(classifier, p) for p in _BLANK.split(text) if _WORD.search(p)]
                found.append((len(families), sum(map(bool, families)), sorted(set().union(*families))))
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.list_(pa.string())), strict=True)]
            yield pa.record_batch([rows.column("doc_id"), *columns], names=["doc_id", "n_paragraphs", "n_licensed", "licences"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_paragraphs long, n_licensed long, licences array<string>")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence families that each document states."""
    return find_licences(read_table(spark, source_dir, "documents"))

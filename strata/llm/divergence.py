"""Quality rules: does a document read like the rest of its language?

Each language has a reference made from all its documents: how often characters
of each class occur, and how often each common word does. A document is compared
with the reference of its language by Jensen-Shannon distance, which is 0 for
equal distributions and 1 for distributions without anything in common. Markup,
capitals throughout and lists of terms stand far from running text. Short
documents say too little about their distribution and are not judged by it.

A document without a language is judged by the reference nearest to it, and counts
for the language whose function words it holds. So tables that name no languages
have references too, and none of them mixes languages.

Fixed rules for length and repetition come first.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import groups, read_table, stored

#: A word is common if it makes up this share of its language's words, so a language has at most 1 / share.
COMMON_SHARE = 0.002
#: A word is common only if it occurs this often, as a rarer one's share is mostly chance.
COMMON_TIMES = 20
#: Words that a language needs to be the only reference of its documents.
LEAST_REFERENCE_WORDS = 10_000
#: With this many, it is a reference beside the larger languages: the nearest one judges.
LEAST_SMALL_REFERENCE_WORDS = 1_000
#: Words counted by a task before it hands its counts on.
COUNTED_WORDS = 400_000

#: Words that running text of a language can't do without, by its ISO 639 code.
FUNCTION_WORDS = {
    "cs": "je na se že v by jsem jsou ale jako za pro",
    "da": "og i at det er en til på af ikke jeg blev",
    "de": "der die und in den von zu das mit sich des ist nicht ein eine",
    "en": "the of and to in a is that for it was with as he on",
    "es": "de la que el en y los del se las por un con una su",
    "fi": "ja on ei että se hän oli mutta ovat kun joka myös",
    "fr": "de la le et les des en un du une est que dans qui il",
    "hu": "a az és hogy nem is egy meg volt csak ez már",
    "id": "yang dan di itu dengan untuk tidak ini dari dalam akan pada",
    "it": "di che e la il un per è non una del sono le si con",
    "nl": "de van het een en in is dat op te zijn met voor niet",
    "no": "og i det er på som en til av ikke har ble",
    "pl": "i w na z się nie do to że jest o jak od przez",
    "pt": "de que e o a do da em um para não uma os com no",
    "ro": "și în de la a cu pe nu din care este o să mai",
    "ru": "и в не на что он с как это по но из у за",
    "sv": "och i att det som en på är av för den till inte",
    "tr": "ve bir bu da de için ile çok ne daha gibi olarak",
    "uk": "і в не на що він з як це та але у за до",
    "vi": "và của là có không được trong cho một những người các",
}
#: The share of a text's words that are function words, at least, if it is in the language.
FUNCTION_SHARE = 0.1

SYMBOLS = "#*$%&|<>"
WINDOW = 8
CLASSES = ("lower", "upper", "other letter", "mark", "number", "punctuation", "symbol", "separator", "control")


@dataclass(frozen=True)
class Limits:
    """Documents beyond these are rejected; distances are not judged below the least lengths.

    Chance alone adds to the squared distance in inverse proportion to the number
    of words, so ``chance_words / n_words`` is allowed beside ``word_distance ** 2``.
    """

    least_words: int = 20
    most_repeated_percent: int = 30
    class_distance: float = 0.24
    least_chars: int = 200
    word_distance: float = 0.27
    chance_words: float = 6.5
    least_judged_words: int = 60


@dataclass
class Reference:
    """What a language's documents hold altogether."""

    classes: np.ndarray = field(default_factory=lambda: np.zeros(len(CLASSES)))
    words: dict[bytes, int] = field(default_factory=dict)
    total_words: int = 0


def _class_of(char: str) -> int:
    category = unicodedata.category(char)
    if category in ("Ll", "Lu"):
        return category == "Lu"
    if char in " \t\n\r\v\f":
        return CLASSES.index("separator")
    return {"L": 2, "M": 3, "N": 4, "P": 5, "S": 6, "Z": 7, "C": 8}[category[0]]


_CLASS_TABLE = np.array([_class_of(chr(i)) for i in range(0x10000)], np.uint8)


def class_counts(text: str) -> np.ndarray:
    """Characters of each class; those beyond the basic plane count as symbols."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    found = np.where(codes < 0x10000, _CLASS_TABLE[np.minimum(codes, 0xFFFF)], CLASSES.index("symbol"))
    return np.bincount(found, minlength=len(CLASSES))


_SPOKEN = {lang: frozenset(words.encode().split()) for lang, words in FUNCTION_WORDS.items()}


def spoken_language(words: Counter) -> str | None:
    """The language whose function words make up most of a text, if they are enough of it."""
    shares = {lang: sum(words[w] for w in known) for lang, known in _SPOKEN.items()}
    best = max(shares, key=shares.__getitem__)
    return best if shares[best] > FUNCTION_SHARE * words.total() else None


def _counted(docs: DataFrame) -> DataFrame:
    """``lang``, ``kind``, ``item`` and ``n``: words, character classes and the number of all words."""
    schema = pa.schema([("lang", pa.string()), ("kind", pa.string()), ("item", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        classes: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in words.items():
                found = [("word", w, n) for w, n in counts.items()] + [("words", b"", counts.total())]
                found += [("class", str(i).encode(), int(n)) for i, n in enumerate(classes[lang])]
                columns = [[lang] * len(found), *zip(*found, strict=True)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)
            words.clear()
            classes.clear()

        for batch, texts in groups(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), texts, strict=True):
                counts = Counter(text.encode().split())
                lang = lang if lang is not None else spoken_language(counts)
                if lang is None:
                    continue
                words[lang].update(counts)
                classes[lang] = classes.get(lang, 0) + class_counts(text)
            if sum(map(len, words.values())) > COUNTED_WORDS:
                yield from rows()
        yield from rows()

    counts = docs.select("lang", "text").mapInArrow(count, "lang string, kind string, item binary, n long")
    return counts.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))


def language_references(docs: DataFrame) -> dict[str, Reference]:
    """The reference of every language with ``LEAST_SMALL_REFERENCE_WORDS`` words, counted over all documents.

    The driver gets at most ``1 / COMMON_SHARE`` words a language.
    """
    counts = stored(_counted(docs).where(F.col("n") >= F.when(F.col("kind") == "word", COMMON_TIMES).otherwise(0)), "words")
    totals = counts.where(f"kind = 'words' and n >= {LEAST_SMALL_REFERENCE_WORDS}").select("lang", F.col("n").alias("total"))
    kept = counts.join(totals, "lang").where(f"kind <> 'word' or n >= {COMMON_SHARE} * total")
    found: dict[str, Reference] = defaultdict(Reference)
    for row in kept.collect():
        reference = found[row.lang]
        if row.kind == "word":
            reference.words[bytes(row["item"])] = row.n
        elif row.kind == "class":
            reference.classes[int(row["item"])] = row.n
        else:
            reference.total_words = row.n
    return dict(found)


def js_distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2) of two histograms, each with something in it."""
    a, b = a / a.sum(), b / b.sum()
    middle = (a + b) / 2

    def surprise(p: np.ndarray) -> float:
        return float(np.sum(p[p > 0] * np.log2(p[p > 0] / middle[p > 0])))

    return max(0.0, (surprise(a) + surprise(b)) / 2) ** 0.5


class _Judge:
    """Compares documents with one language's reference."""

    def __init__(self, reference: Reference):
        self.classes = reference.classes
        self.words = reference.words
        rest = reference.total_words - sum(self.words.values())
        self.counts = np.array([*self.words.values(), rest], float)

    def distances(self, classes: np.ndarray, words: Counter, n_words: int) -> tuple[float, float]:
        """Distances of character classes and of common words."""
        found = [words.get(w, 0) for w in self.words]
        return js_distance(classes, self.classes), js_distance(np.array([*found, n_words - sum(found)], float), self.counts)


class _Judges:
    """The references that a document is compared with, by its language."""

    def __init__(self, references: dict[str, Reference]):
        self.every = {lang: _Judge(reference) for lang, reference in references.items()}
        self.large = {lang for lang, reference in references.items() if reference.total_words >= LEAST_REFERENCE_WORDS}

    def of(self, lang: str | None) -> list[_Judge]:
        """A large language's own; a small one's and all large ones; all for no language, and none for one without a reference."""
        if lang is None:
            return list(self.every.values())
        if lang not in self.every:
            return []
        return [self.every[x] for x in ({lang} if lang in self.large else {lang, *self.large})]


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of eight words that occur at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    _, which, times = np.unique(mixed, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(times[which] > 1).tolist()
    if not candidates:
        return 0
    windows = [tuple(words[i : i + WINDOW]) for i in candidates]
    times = Counter(windows)
    inside = np.zeros(len(words) + 1, np.int64)
    for i, window in zip(candidates, windows, strict=True):
        if times[window] > 1:
            inside[i] += 1
            inside[i + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(inside)))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.encode().split(b"\n") if not line.isspace() and line]
    return len(lines) - len(set(lines))


COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


def _measure(text: str, judges: list[_Judge], limits: Limits) -> tuple:
    """The values of ``COLUMNS`` after ``doc_id``; distances are those from the nearest reference, in the worse of the two."""
    words = text.encode().split()
    n = len(words)
    repeated = repeated_words(words)
    failed = n < limits.least_words or 100 * repeated > limits.most_repeated_percent * n
    chars = len(text) - sum(map(text.count, " \t\n\r\v\f"))
    by_class = by_word = None
    if judges and n:
        classes, counts = class_counts(text), Counter(words)
        distances = (judge.distances(classes, counts, n) for judge in judges)
        by_class, by_word = min(distances, key=lambda d: max(d[0] / limits.class_distance, d[1] / limits.word_distance))
        by_class = by_class if chars >= limits.least_chars else None
        by_word = by_word if n >= limits.least_judged_words else None
    far = (by_class or 0) > limits.class_distance
    far |= (by_word or 0) ** 2 > limits.word_distance**2 + limits.chance_words / max(1, n)
    return n, chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated, failed, not failed and not far, by_class, by_word


def judge_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row of measures and the verdict ``kept`` for every row of ``docs``.

    A distance is null, and doesn't count, if the document is shorter than its
    least length or its language too small for a reference. Null texts have no
    words and are rejected; documents without a language are judged by the nearest
    reference of any; repeated rows are judged alike.
    """
    references = language_references(docs)
    names = [part.split()[0] for part in COLUMNS.split(", ")]
    types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judges = _Judges(references)
        for batch, texts in groups(batches):
            langs = batch.column("lang").to_pylist()
            rows = [_measure(text, judges.of(lang), limits) for text, lang in zip(texts, langs, strict=True)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=names)

    return docs.select("doc_id", "text", "lang").mapInArrow(judge, COLUMNS)


def good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, unchanged, with any further columns.

    Null texts are empty and go; repeated rows get the same verdict.
    """
    references = language_references(docs)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judges = _Judges(references)
        kept = [name.split()[0] for name in COLUMNS.split(", ")[1:]].index("kept")
        for batch, texts in groups(batches):
            langs = batch.column("lang").to_pylist()
            yield batch.filter(pa.array([_measure(t, judges.of(lang), limits)[kept] for t, lang in zip(texts, langs, strict=True)]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and the verdict for every document, against references of the same table."""
    return judge_documents(read_table(spark, source_dir, "documents"))

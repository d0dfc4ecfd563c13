"""Personal data in text: fixed formats, and secrets found by weak supervision.

Emails, IP addresses, card and phone numbers follow fixed formats with checks.
Secrets (passwords, tokens, keys) have no format of their own, so several
labelers vote on every string that mixes letters and digits or is named as one: patterns, a
gazetteer of words that name a secret, and the characters around it. How far each
labeler can be trusted is estimated from how they agree over the whole corpus, by
expectation-maximisation; a classifier of single strings learns from the result.

All text work is done by Spark's own functions. The driver only fits numbers to
the counts of vote combinations, of which there are a few thousand at most.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import on_own_columns, read_table

#: Words that name a secret when they stand before it.
GAZETTEER = ("password", "passwd", "pwd", "token", "secret", "key", "apikey", "api_key", "auth", "credential")
#: Such a word, maybe at the end of a longer name, with the sign and quote after it.
NAMED = r"(?i:(?:[A-Za-z0-9]{1,20}[_-]){0,3}(?:" + "|".join(GAZETTEER) + r")[\"']? ?[=:] ?[\"']?)"
#: How issuers start their tokens.
ISSUED = "^([srp]k_(live|test)_|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|eyJ[A-Za-z0-9_-]+[.]eyJ)"

BASE_KINDS = ("email", "ip", "card", "phone")
#: Possessive and anchored forms that match what the plain ones do, without backtracking:
#: a match starts where a run of its first characters does, or right after the match before.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Shorter runs of digits would fail the check; a text can hold very many of them.
    "card": r"[0-9](?:[\x20-]?+[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # A value after a word that names a secret, whatever it looks like, or a token with letters and digits.
    "secret": rf"(?<![A-Za-z0-9@._%+/=~:-])(?:{NAMED}[^\s\"'`,;<>]++"
    r"|(?:[A-Za-z_]++ ?[=:] ?[\"']?)?+(?=[A-Za-z_.+/=~-]*+[0-9])(?=[0-9_.+/=~-]*+[A-Za-z])[A-Za-z0-9_][A-Za-z0-9_.+/=~-]{7,}+(?![@%]))",
}
#: Cheap tests that a text with a match passes.
HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": "\\+[0-9]", "secret": "[0-9]|(?i:" + "|".join(GAZETTEER) + ")"}

#: Voters on a candidate ``c`` (``value``, and ``before``: the word, sign and quote in front of it).
LABELERS = {
    "hexadecimal": "c.value rlike '^[0-9a-f]{12,}$' or c.value rlike '^[0-9A-F]{12,}$'",
    "access key": f"c.value rlike '^[A-Z]{{4}}[0-9A-Z]{{12,}}$' or c.value rlike '{ISSUED}'",
    "named": "lower(c.before) rlike '(^|[_-])(" + "|".join(GAZETTEER) + ")[^a-z0-9_-]'",
    "assigned": "c.before <> ''",
    "mixed": "length(regexp_replace(c.value, '[^0-9]', '')) between 0.15 * length(c.value) and 0.85 * length(c.value)",
}
#: What the final classifier sees of a single candidate.
FEATURES = {
    "long": "length(c.value) >= 16",
    "very long": "length(c.value) >= 32",
    "one case": "c.value = lower(c.value) or c.value = upper(c.value)",
    "many digits": "length(regexp_replace(c.value, '[^0-9]', '')) >= 4",
    "digits apart": "c.value rlike '[0-9][A-Za-z]+[0-9]'",
    "assigned": LABELERS["assigned"],
    "named": LABELERS["named"],
    "issued": LABELERS["access key"],
    "joined": "c.value rlike '[^A-Za-z0-9]'",
}
#: Features of ordinary names such as mp3-player, part_2.txt and report-2024-01 (0), and of issued tokens and
#: named passwords (1); a corpus may hold too few to learn from.
EXAMPLES = (
    ({"joined"}, 0.0),
    ({"joined", "one case"}, 0.0),
    ({"joined", "one case", "long"}, 0.0),
    ({"joined", "one case", "many digits"}, 0.0),
    ({"joined", "one case", "digits apart"}, 0.0),
    ({"joined", "issued", "long"}, 1.0),
    ({"joined", "issued", "long", "very long", "many digits", "digits apart"}, 1.0),
    ({"joined", "named", "assigned"}, 1.0),
    ({"one case", "named", "assigned"}, 1.0),
)


def _matches(text: Column, kind: str) -> Column:
    """Matches of a kind as an array of (value, start, end), in characters, end exclusive."""
    # Control characters mark the matches; no pattern matches one, so a text's own can be replaced.
    own = F.translate(text, "\x01\x02", "\x03\x03")
    parts = F.split(F.regexp_replace(own, PATTERNS[kind], "\x01$0\x02"), "\x01")
    none = F.expr("cast(array() as array<struct<value: string, start: int, end: int>>)")
    first = F.struct(F.length(parts[0]).alias("at"), none.alias("found"))

    def step(state: Column, part: Column) -> Column:
        value = F.substring_index(part, "\x02", 1)
        match = F.struct(value.alias("value"), state["at"].alias("start"), (state["at"] + F.length(value)).alias("end"))
        return F.struct((state["at"] + F.length(part) - 1).alias("at"), F.array_append(state["found"], match).alias("found"))

    found = F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), first, step, lambda state: state["found"])
    return F.when(text.rlike(HINTS[kind]), found).otherwise(none)


def _valid(kind: str) -> str:
    """Whether a match ``m`` of a kind passes its check, in SQL."""
    digits = "regexp_replace(m.value, '[^0-9]', '')"
    luhn = (
        f"aggregate(sequence(1, length({digits})), 0, (total, i) -> total + case when i % 2 = 1 then int(substr(reverse({digits}), i, 1)) "
        f"else 2 * int(substr(reverse({digits}), i, 1)) - 9 * int(int(substr(reverse({digits}), i, 1)) > 4) end) % 10 = 0"
    )
    return {
        "email": "true",
        "ip": "forall(split(m.value, '[.]'), part -> part rlike '^0*([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$')",
        "card": f"case when length({digits}) between 13 and 19 then {luhn} else false end",
        "phone": f"length({digits}) between 9 and 15",
    }[kind]


def _candidates(text: Column) -> Column:
    """Strings that may be secrets: (value, before, start, end)."""
    found = _matches(text, "secret")

    def cut(m: Column) -> Column:
        before = F.regexp_extract(m["value"], rf"^(?:{NAMED}|[A-Za-z_]++ ?[=:] ?[\"']?)(?=[^=])", 0)
        start = m["start"] + F.length(before)
        # Punctuation at the end belongs to the sentence.
        value = F.rtrim(F.substring(m["value"], F.length(before) + 1, F.length(m["value"])), F.lit(".:?)]}"))
        return F.struct(value.alias("value"), before.alias("before"), start.alias("start"), (start + F.length(value)).alias("end"))

    return F.transform(found, cut)


def reliabilities(votes: dict[tuple[bool, ...], int], rounds: int = 100) -> tuple[float, list[tuple[float, float]], dict[tuple[bool, ...], float]]:
    """Expectation-maximisation over the counts of vote combinations.

    Returns the share of true candidates, each labeler's rates of yes on true and on
    false ones, and the probability that candidates of each combination are true.
    Starts from the labelers' mean vote; every rate starts with one vote of each kind.
    """
    belief = {v: 0.05 + 0.9 * sum(v) / len(v) for v in votes}
    total = sum(votes.values())
    share, rates = 0.5, []
    for _ in range(rounds):
        true = sum(n * belief[v] for v, n in votes.items())
        share = (true + 1) / (total + 2)
        rates = [
            tuple((sum(n * b for v, n in votes.items() if v[i] for b in [belief[v] if side else 1 - belief[v]]) + 1) / (size + 2)
                  for side, size in ((1, true), (0, total - true)))
            for i in range(len(next(iter(votes), ())))
        ]
        for v in votes:
            odds = math.log(share / (1 - share))
            odds += sum(math.log(a / b if yes else (1 - a) / (1 - b)) for yes, (a, b) in zip(v, rates, strict=True))
            belief[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return share, rates, belief


def fit_classifier(rows: Sequence[tuple[tuple[bool, ...], float, int]], rounds: int = 300, decay: float = 1e-3) -> list[float]:
    """Logistic regression on (features, probability of true, count); the intercept comes last."""
    size = len(next(iter(rows), ((),))[0])
    weights, total = [0.0] * (size + 1), max(1, sum(n for *_, n in rows))
    for _ in range(rounds):
        slope = [decay * w for w in weights]
        for features, target, n in rows:
            score = weights[-1] + sum(itertools.compress(weights, features))
            error = (1 / (1 + math.exp(-max(-30.0, min(30.0, score)))) - target) * n / total
            for i in itertools.compress(range(size), features):
                slope[i] += error
            slope[-1] += error
        weights = [w - 2 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def secret_classifier(docs: DataFrame) -> list[float]:
    """Weights of ``FEATURES`` and the intercept, learned from the votes on all of the corpus' candidates."""
    tests = [*LABELERS.values(), *FEATURES.values()]
    seen = docs.select(F.explode(_candidates(F.col("text"))).alias("c")).groupBy(F.array(*map(F.expr, tests)).alias("tests")).count()
    rows = [(tuple(r.tests[: len(LABELERS)]), tuple(r.tests[len(LABELERS) :]), r["count"]) for r in seen.collect()]
    votes: dict[tuple[bool, ...], int] = {}
    for vote, _, n in rows:
        votes[vote] = votes.get(vote, 0) + n
    _, _, belief = reliabilities(votes)
    examples = [(tuple(f in shown for f in FEATURES), secret, 1 + sum(votes.values()) // 10) for shown, secret in EXAMPLES if rows]
    return fit_classifier([(features, belief[vote], n) for vote, features, n in sorted(rows)] + examples)


def find_personal_data(docs: DataFrame, weights: list[float] | None = None) -> DataFrame:
    """``docs`` with ``personal``: an array of (kind, start, end), by kind and start.

    Positions count characters; the end is exclusive. Null texts have none. ``weights``
    are those of ``secret_classifier``, by default learned from ``docs``.
    """
    weights = secret_classifier(docs) if weights is None else weights
    score = " + ".join(f"{w!r}D * int({f})" for w, f in zip(weights, FEATURES.values(), strict=False))
    text = F.coalesce("text", F.lit(""))
    found = {f"_{kind}": _matches(text, kind) for kind in BASE_KINDS} | {"_secret": _candidates(text)}

    def spans(kind: str) -> str:
        test = f"filter(_{kind}, m -> {_valid(kind)})" if kind in BASE_KINDS else f"filter(_{kind}, c -> {score} + {weights[-1]!r}D > 0)"
        return f"transform({test}, m -> struct('{kind}' as kind, m.start as start, m.end as end))"

    every = f"concat({', '.join(spans(kind) for kind in (*BASE_KINDS, 'secret'))})"
    return docs.withColumns(found).withColumn("personal", F.expr(every)).drop(*found)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Where finds overlap, the first one's kind stands for all. Null texts stay null,
    repeated rows stay, and further columns are unchanged.
    """
    return on_own_columns(docs, ("doc_id", "text"), _masked)


def _masked(docs: DataFrame) -> DataFrame:
    found = find_personal_data(docs).withColumn("personal", F.expr("array_sort(transform(personal, m -> struct(m.start, m.end, m.kind)))"))
    masked = """
        aggregate(personal, struct(0 as at, cast(array() as array<string>) as parts),
          (state, m) -> case
            when m.start >= state.at then struct(m.end as at,
              array_append(state.parts, concat(substr(text, state.at + 1, m.start - state.at), '<', m.kind, '>')) as parts)
            else struct(greatest(state.at, m.end) as at, state.parts as parts) end,
          state -> concat(array_join(state.parts, ''), substr(text, state.at + 1)))"""
    return found.withColumn("text", F.expr(f"if(size(personal) = 0, text, {masked})")).select(docs.columns)


def personal_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's personal data: counts of the fixed formats, a digest of their places, and all places.

    A place is ``kind:start:end``; ``spans`` lists the secrets after the others.
    """
    found = find_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    place = "array_join(transform({}, m -> concat_ws(':', m.kind, m.start, m.end)), ',')"
    return found.selectExpr(
        "doc_id",
        *(f"cast(size(filter(personal, m -> m.kind = '{kind}')) as long) as n_{kind}" for kind in BASE_KINDS),
        f"sha2({place.format("filter(personal, m -> m.kind <> 'secret')")}, 256) as base_sha256",
        f"{place.format('personal')} as spans",
    )

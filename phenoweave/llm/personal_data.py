"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoweave.llm.expressions import let

#: Characters before and after a span in which context words are looked for.
CONTEXT = 48


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""

    def add(digits: Column) -> Column:
        def term(i: Column) -> Column:
            digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
            return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

        places = F.sequence(F.lit(0), F.length(digits) - 1)
        return F.aggregate(places, F.lit(0), lambda total, i: total + term(i))

    return let(_digits(value), add) % 10 == 0


def _mod97(value: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, its first four characters moved last."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        number = F.when(char >= "A", F.ascii(char) - 55).otherwise(F.ascii(char) - 48)
        return (rest * F.when(char >= "A", 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), add) == 1


def _n_digits(least: int, most: int):
    return lambda value: F.length(_digits(value)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """A kind of span: what proposes it, what confirms it, and how sure that makes us.

    ``score`` rises by 0.3 where ``context`` is found shortly before or after the span. Kinds with a score
    of at least ``THRESHOLD`` need no context. The search goes on after the match, or after
    ``step``, the start of a match, where a false match can hide a true one.
    """

    name: str
    pattern: str
    context: str
    score: float
    confirmed: object = lambda value: F.lit(True)
    step: str = ""

    @property
    def search(self) -> str:
        """The pattern to search for; its groups are the span and the characters after it."""
        after = f"((?s:.{{0,{CONTEXT}}}))"
        return f"(?=({self.pattern}){after}){self.step}" if self.step else f"({self.pattern})(?={after})"


#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    """An account number as long as its country's are; any length where the country has none or that does not fit."""
    known = (f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in IBAN_COUNTRIES.items())
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:(?:{'|'.join(known)})\b|[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+\b)"


THRESHOLD = 0.5

# Each pattern starts only where a run of its characters starts, or where the last match ended,
# and gives nothing back, so that a long run is read once.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"mail|contact|kontakt|correo|courriel",
        0.7,
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\bip\b|address|host|server",
        0.6,
        lambda value: F.rlike(value, F.lit(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")),
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
        r"card|karte|tarjeta|carte|visa|pay",
        0.6,
        _luhn,
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"phone|call|\btel|mobil|fax",
        0.6,
        _n_digits(10, 15),
    ),
    Kind("iban", _iban(), r"iban|account|konto|cuenta|compte", 0.6, _mod97, step="[A-Z]{2}[0-9]{2}"),
    Kind("access_key", r"\bA(?:KI|SI)A[A-Z0-9]{16}\b", r"key|secret|token", 0.6),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"ssn|social|security|national id", 0.3),
)

BASE_KINDS = ("email", "ip", "card", "phone")

_SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string,score:double>>"


def _spans(text: Column, number: int, kind: Kind) -> Column:
    """Confirmed spans of one kind, found by walking over the matches and the gaps between them.

    A match shortly after one with context shares it, so that one label serves a list of any length.
    """
    pattern = F.lit(kind.search)

    def add(found: Column, part: Column) -> Column:
        start = found.at + F.length(part.gap)
        end = start + F.length(part.match)
        before = F.right(F.concat(found.before, part.gap), F.lit(CONTEXT))
        listed = found.near & (F.length(part.gap) < CONTEXT)
        near = listed | F.rlike(F.lower(F.concat_ws("\n", before, part.after)), F.lit(kind.context))
        score = F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)
        span = F.struct(
            start.alias("start"), F.lit(number).alias("kind_no"), end.alias("end"), F.lit(kind.name).alias("kind"),
            score.alias("score"),
        )
        good = kind.confirmed(part.match) & (score >= THRESHOLD)
        spans = F.when(good, F.concat(found.spans, F.array(span))).otherwise(found.spans)
        at, before = start + F.length(part.passed), F.right(F.concat(before, part.passed), F.lit(CONTEXT))
        return F.struct(at.alias("at"), before.alias("before"), near.alias("near"), spans.alias("spans"))

    passed, matches, after = (F.regexp_extract_all(text, pattern, F.lit(group)) for group in range(3))
    gaps = F.slice(F.split(text, kind.search, -1), F.lit(1), F.size(matches))
    parts = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), passed.alias("passed"), after.alias("after"))
    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("near"), none.alias("spans"))
    return F.when(F.rlike(text, pattern), F.aggregate(parts, start, add).spans).otherwise(none)


def found_spans(text: Column) -> Column:
    """All spans of ``text`` by start, then kind; places are in characters, ends exclusive."""
    return F.sort_array(F.concat(*(_spans(text, number, kind) for number, kind in enumerate(KINDS))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(documents: DataFrame) -> DataFrame:
    """What every whole text holds: counts by kind, a digest of the base spans, and all spans.

    Spans are written ``kind:start:end``, joined by commas. A null text counts as empty, a null
    ``doc_id`` is passed on, repeated rows each get a row, and other columns are not read.
    """
    found = documents.select("doc_id", found_spans(F.coalesce("text", F.lit(""))).alias("found"))
    count = lambda name: F.size(F.filter("found", lambda s: s.kind == name)).cast("long").alias(f"n_{name}")
    base = F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s.score)).alias("highest_score"),
    )


def redacted(text: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first counts."""

    def cut(spans: Column) -> Column:
        def add(done: Column, span: Column) -> Column:
            piece = F.concat(F.substring(text, done.at + 1, span.start - done.at), F.lit("["), F.upper(span.kind), F.lit("]"))
            new = F.struct(span.end.alias("at"), F.concat(done.pieces, F.array(piece)).alias("pieces"))
            return F.when(span.start >= done.at, new).otherwise(done)

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
        whole = lambda done: F.concat(F.array_join(done.pieces, ""), F.substring(text, done.at + 1, F.length(text)))
        return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, whole)).otherwise(text)

    return let(found_spans(text), cut)

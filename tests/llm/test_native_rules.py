"""Quality measurements and personal data against plain Python readings of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from phenoweave.llm import personal_data, quality_rules

#: Personal data made up for the tests.
PIECES = [
    "a@b.com", "x.y@b-c.co.uk_z@d.org", "a@b", "@", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "0010.2.3.255",
    "4111 1111 1111 1111", "4111111111111112", "4111-1111-1111-1111", "12 34", "+1 (578) 555-6437", "+12", "+4930 1234567890 12345",
    "the", "cat", "sat,", "é😀", "\n", "\t", " ", "  ", "1", "123", "-", ".",
]


def texts() -> list[str | None]:
    rnd = random.Random(5)
    mixed = ["".join(rnd.choice(PIECES) + rnd.choice(["", " ", " ", "\n"]) for _ in range(rnd.randint(1, 90))) for _ in range(400)]
    return [None, "", " \n ", "1" * 40_000, "a" * 40_000, "a@b" + ".c" * 20_000, "a b c\n" * 9000, *mixed, mixed[0]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i != 4 else None, text, "x") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, failed string").repartition(4)


def base_spans(text: str) -> str:
    found = []

    def add(kind, pattern, good):
        found.extend((m.start(), kind, m.end()) for m in re.finditer(pattern, text) if good(m.group()))

    digits = lambda value: [int(c) for c in value if c in "0123456789"]

    def luhn(value):
        d = digits(value)[::-1]
        total = sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d))
        return 14 <= len(d) <= 19 and total % 10 == 0

    if "@" in text:
        add(0, r"(?<![A-Za-z0-9._%+-]{1000})[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True)
    if "." in text:
        add(1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split(".")))
    add(2, r"[0-9]([\x20-]?[0-9])+", luhn)
    add(3, r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)
    return ",".join(f"{personal_data.BASE_KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found))


def test_base_spans_equal_a_plain_search(documents):
    rows = {r.doc_id: r for r in personal_data.personal_data(documents).collect()}
    assert len(rows) == len(texts())
    for i, text in enumerate(texts()):
        row, expected = rows[i if i != 4 else None], base_spans((text or "")[:50_000])
        assert row.base_sha256 == sha256(expected.encode()).hexdigest(), (text or "")[:200]
        assert row.n_email == expected.count("email:") and row.n_card == expected.count("card:")
        assert set(filter(None, expected.split(","))) <= set(row.spans.split(","))


def test_checksums_and_context_decide_on_added_kinds(spark):
    found = lambda text: [s.kind for s in spark.range(1).select(personal_data.found_spans(F.lit(text)).alias("s")).first().s]
    assert found("pay to GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    assert found("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert found("her SSN is 123-45-6789") == ["national_id"]
    assert found("part 123-45-6789") == []
    assert found("SSN: " + ", ".join(f"123-45-{n}" for n in range(6700, 6720))) == ["national_id"] * 20
    assert found("123-45-6789 (SSN)") == ["national_id"]
    assert found("SSN" + " " * 50 + "123-45-6789" + " " * 50 + "SSN") == []


def test_account_numbers_end_where_their_country_says(spark):
    """The account numbers are made up for the test."""
    number = "GB82 WEST 1234 5698 7654 32"
    for text in ("{} Please pay", "{} BIC NWBKGB2L", "{} 17", "DE44 {}", "REF AB12 {} X", "{}"):
        row = spark.range(1).select(personal_data.redacted(F.lit(text.format(number)))).first()
        assert row[0] == text.format("[IBAN]")


def test_redaction_replaces_spans_and_nothing_else(spark):
    row = spark.createDataFrame([("to é a@b.com, or +1 (578) 555-6437.",), ("clean",), (None,), ("",)], "text string")
    assert [r[0] for r in row.select(personal_data.redacted(F.col("text"))).collect()] == [
        "to é [EMAIL], or [PHONE].", "clean", None, "",
    ]


def measurements(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measurements_equal_a_plain_count(documents):
    rows = {r.doc_id: r for r in quality_rules.judged(documents).collect()}
    for i, text in enumerate(texts()):
        row = rows[i if i != 4 else None]
        expected = measurements(text or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (row.base_failed and row.kept)


def test_ablations_equal_removing_each_rule(documents):
    ledger = quality_rules.ledger(documents).cache()
    rules = quality_rules.POLICIES["v1"]
    kept = lambda policy: ledger.where(~quality_rules.fails(policy)).count()
    for row in quality_rules.ablations(ledger).collect():
        without = tuple(rule for rule in rules if rule != row.rule)
        assert row.n_failed_alone == kept(without) - kept(rules)
        assert row.n_failed == ledger.where(quality_rules.fails((row.rule,))).count()


def test_kept_documents_keep_their_rows(documents):
    kept = quality_rules.kept_documents(documents)
    assert kept.schema == documents.schema
    ids = {r.doc_id for r in quality_rules.judged(documents).where("kept").collect()}
    assert {r.doc_id for r in kept.collect()} == ids
    assert quality_rules.judged(documents.where("false")).count() == 0

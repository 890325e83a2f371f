"""Quality rules for documents, kept as a ledger of measurements and failure bits.

Every rule is judged once and leaves one bit per document. A policy is a named set of rules;
applying another version, or asking what a rule costs, reads the ledger and not the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoweave.llm.expressions import SPACE, let, words

SYMBOLS = r"[#*$%&|<>]"

#: Rules in bit order: a document fails one where the condition holds.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "capitals": "4 * n_capital_pairs > word_chars",
    "long_words": "word_chars > 40 * n_words",
}

BASE_RULES = ("few_words", "repeated_words")

#: Rules that each version of the policy enforces.
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE_RULES, "v1": tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


def _repeat_words(found: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more.

    Windows are sorted by hash, so that equal ones become neighbours; the places of those are
    sorted again, and each adds the words that the one before has not covered.
    """

    def window(word: Column, at: Column, all_words: Column) -> Column:
        hashed = F.xxhash64(word, F.get(all_words, at + 1), F.get(all_words, at + 2))
        return F.struct(hashed.alias("hash"), at.alias("at"))

    def repeated(sorted_windows: Column) -> Column:
        same = lambda x, at: F.coalesce(x.hash == F.get(sorted_windows, at).hash, F.lit(False))
        return F.filter(sorted_windows, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(x - F.get(places, i - 1), F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    windows = let(
        found, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: window(x, i, w))
    )
    places = let(F.sort_array(windows), lambda s: F.transform(repeated(s), lambda x: x.at))
    return let(F.sort_array(places), covered)


def ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements of every whole text, and ``failed``, one bit per rule.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier one), ``n_repeat_words`` (in three-word windows that
    occur more than once) and ``n_capital_pairs``. A null text counts as empty, a null ``doc_id``
    is passed on, repeated rows each get a row, and other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id",
        text.alias("text"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(SPACE.replace("[", "[^")))).alias("lines"),
    )
    measured = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2}")).cast("long").alias("n_capital_pairs"),
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def fails(policy: tuple[str, ...]) -> Column:
    """Whether a row of the ledger fails any rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) != 0


def judged(documents: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the verdict of a version of the policy."""
    return ledger(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails(BASE_RULES).alias("base_failed"),
        (~fails(BASE_RULES + POLICIES[policy])).alias("kept"),
        "failed",
        "n_lines",
        "n_capital_pairs",
    )


def ablations(judged_ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does: documents that fail it, and that fail nothing else.

    The second is how many documents would come back without the rule. The ledger is first
    reduced to one count per combination of failures.
    """
    enforced = F.lit(mask(POLICIES[policy]))
    counts = judged_ledger.groupBy(F.col("failed").bitwiseAND(enforced).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(
        *(F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).alias("bit")) for rule in POLICIES[policy])
    )
    each = counts.select("bits", "n", F.explode(rules).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
    )


def kept_documents(documents: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns.

    Each text is judged in place, so that no join is needed and rows with the same id are
    judged each by their own text.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns))
    kept = judged(documents.select(row.alias("doc_id"), "text"), policy).where("kept")
    return kept.select("doc_id.*")

"""Heuristic quality rules, kept as a ledger of bits, with built-in functions only.

The texts are read once. Each document gets its measurements and one bit per failed rule. A policy is a mask over
those bits, so trying another policy, or asking what a rule costs, reads one long per document instead of the corpus.
Several rules follow Rae et al., "Scaling language models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.binding import let
from crashlake.llm.corpus import select_sanitized_texts

WINDOW_SIZE = 8
_WORD = r"[^\x20\x09-\x0D]+"

# When each rule fails. Its position is its bit in stored ledgers, so new rules go to the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "broken_characters": "100 * n_broken > word_chars",
    "short_lines": "n_words < 3 * n_lines",
    "short_text": "n_words < 50",
    "overlong_text": "n_words > 100000",
}


class Policy(NamedTuple):
    """The rules that a document must pass. A published version never changes; a new one is added instead."""

    version: int
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        """The bits of the policy's rules."""
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def keeps(self) -> Column:
        """Whether a ledger row passes."""
        return F.col("failures").bitwiseAND(self.mask) == 0


BASE = Policy(1, ("too_few_words", "repeated_passages"))
STANDARD = Policy(
    2,
    (
        *BASE.rules,
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "repeated_lines",
        "mostly_capitals",
        "mostly_bullets",
        "many_ellipses",
        "broken_characters",
        "short_lines",
    ),
)
STRICT = Policy(3, (*STANDARD.rules, "short_text", "overlong_text"))
POLICIES = (BASE, STANDARD, STRICT)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements of the whole text and the bits ``failures``, for every row, without a shuffle.

    Words lie between ASCII white space, and only lines with a word count. A null or empty text measures 0 throughout
    and fails just the rules on the number of words. A value exactly at a rule's limit passes. The work per text is
    n log n at any length. Repeated rows and null ids pass through.
    """

    def occurrences(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))

    def measure(words: Column, visible: Column, lines: Column) -> Column:
        def count_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        def trails_off(line: Column) -> Column:
            return let(
                F.rtrim(line, F.lit(" \t\r")),
                lambda end: end.endswith("...") | end.endswith("…"),
            )

        measurements = {
            "n_words": F.size(words),
            "word_chars": F.length(visible),
            "n_symbols": occurrences(visible, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(F.regexp_replace(visible, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": occurrences(visible, r"\p{Lu}"),
            "n_broken": occurrences(visible, r"[\p{Cc}\x{FFFD}]"),
            "n_bullet_lines": count_lines(r"^[ \t]*[-*•] "),
            "n_ellipsis_lines": F.size(F.filter(lines, trails_off)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in measurements.items())
        )

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    measured = let(
        F.regexp_extract_all("text", F.lit(_WORD), 0),
        lambda words: let(
            F.concat_ws("", words),
            lambda visible: let(lines, partial(measure, words, visible)),
        ),
    )
    failures = sum(
        F.shiftleft(F.expr(fails).cast("long"), bit)
        for bit, fails in enumerate(RULES.values())
    )
    return (
        select_sanitized_texts(documents)
        .select("doc_id", F.inline(F.array(measured)))
        .withColumn("failures", failures)
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs more than once.

    In most texts all windows have different hashes, which proves them different. Otherwise the windows are sorted,
    and those that equal a neighbour word for word are the repeated ones.
    """

    def window(start: Column) -> Column:
        return F.slice(words, start, WINDOW_SIZE)

    def repeated_starts(ordered: Column) -> Column:
        def equals(entry: Column, other: Column) -> Column:
            return (entry["hash"] == other["hash"]) & (entry["words"] == other["words"])

        def repeats(entry: Column, rank: Column) -> Column:
            return equals(entry, F.get(ordered, rank - 1)) | equals(
                entry, F.get(ordered, rank + 1)
            )

        return F.sort_array(F.filter(ordered, repeats)["start"])

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, rank: F.least(
                start - F.get(starts, rank - 1), F.lit(WINDOW_SIZE)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    def count(hashes: Column) -> Column:
        def entry(value: Column, index: Column) -> Column:
            return F.struct(
                value.alias("hash"),
                window(index + 1).alias("words"),
                index.alias("start"),
            )

        exact = let(
            let(F.sort_array(F.transform(hashes, entry)), repeated_starts), covered
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            exact
        )

    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW_SIZE - 1)),
        lambda start: F.xxhash64(window(start)),
    )
    return F.when(F.size(words) > WINDOW_SIZE, let(hashes, count)).otherwise(0)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with the policy's verdict ``kept`` and its ``policy_version``."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def ablate_rules(ledger: DataFrame, policies: Sequence[Policy] = POLICIES) -> DataFrame:
    """What each rule does within each policy.

    ``kept`` counts the documents that the policy keeps, ``failing`` those that fail the rule, and ``regained`` and
    ``regained_words`` what dropping this rule alone would bring back. ``always_with`` has the bits of the policy's
    rules that fail whenever this one does. The ledger is first reduced to its distinct bit patterns.
    """
    patterns = ledger.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(policy._replace(rules=[rule]).mask).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failed = F.col("failures").bitwiseAND(F.col("mask"))
    fails_rule = failed.bitwiseAND(F.col("bit")) != 0

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    by_case = patterns.select("*", F.inline(F.array(*cases))).groupBy(
        "policy_version", "rule"
    )
    return by_case.agg(
        total("documents", failed == 0).alias("kept"),
        total("documents", fails_rule).alias("failing"),
        total("documents", failed == F.col("bit")).alias("regained"),
        total("words", failed == F.col("bit")).alias("regained_words"),
        F.bit_and(F.when(fails_rule, failed)).alias("always_with"),
    )

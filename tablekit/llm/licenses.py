"""Licence detection by sentence matching, using built-in Spark functions.

Each text is split into sentences, and those containing a legal keyword are normalised and mapped to
the ids of known licence sentences. Ordered rules then rewrite runs of sentence ids into licences.
A rule consumes the sentences it matches, so BSD-3-Clause is not also reported as BSD-2-Clause
(German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files", 2010).
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.evaluation import pushdown_barrier
from tablekit.llm.frames import unnest_row, sanitize_text
from tablekit.llm.license_rules import (
    CATEGORIES,
    EQUIVALENT_PHRASES,
    KEYWORDS,
    LEGAL_WORDS_PATTERN,
    NEGATION_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN_SENTENCE = "unknown"
# A single line break does not end a sentence, since notices in comments are wrapped.
_SENTENCE_END_PATTERN = r"[.!?](?=\s|$)|\n[\h/*#;-]*+\r?\n"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}.+]+|(?<!\d)[.+]|\.(?!\d)"


def scan_licenses(
    documents: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Scan the full ``text`` of each document and append the detected licence columns.

    ``license_sentences`` lists the ids of the legal sentences in order, with ``unknown`` for any
    that match none of ``patterns``. ``licenses`` lists the distinct SPDX ids matched by ``rules``,
    in order of appearance. ``license_category`` is the most restrictive of their categories,
    ``unknown`` if there are legal sentences but no rule matches, or ``none`` if there are no legal
    sentences, as in null or empty text. Rows of any length are scanned independently, without a
    shuffle. Existing columns with these three names are overwritten.
    """
    lowercased = documents.select(
        F.struct("*").alias("row"), pushdown_barrier(F.lower(sanitize_text()))
    )
    legal_sentences = F.when(
        _has_keyword(F.col("col")),
        F.filter(F.split("col", _SENTENCE_END_PATTERN), _is_legal_sentence),
    )
    normalised = F.transform(legal_sentences, _normalise_sentence)
    sentence_ids = F.transform(
        normalised, lambda sentence: _match_sentence_ids(sentence, patterns)
    )
    sequence = F.coalesce(
        F.array_join(F.array_remove(sentence_ids, ""), " "), F.lit("")
    )
    rewritten = F.when(
        F.col("sequence") != "", _apply_rules(F.col("sequence"), rules)
    ).otherwise("")
    license_ids = F.regexp_extract_all("rewritten", F.lit("<(.*?)>"))
    scanned = (
        lowercased.select("row", pushdown_barrier(sequence).alias("sequence"))
        .withColumn("license_sentences", F.array_remove(F.split("sequence", " "), ""))
        .withColumn("rewritten", pushdown_barrier(rewritten))
        .withColumn("licenses", F.array_distinct(license_ids))
        .withColumn("license_category", _resolve_category(rules))
    )
    return unnest_row(scanned, ["licenses", "license_category", "license_sentences"])


def _has_keyword(text: Column) -> Column:
    """Check for a keyword without a regex; this prefilter lets most texts skip splitting."""
    return reduce(operator.or_, (text.contains(keyword) for keyword in KEYWORDS))


def _is_legal_sentence(sentence: Column) -> Column:
    return _has_keyword(sentence) & sentence.rlike(rf"\b(?:{'|'.join(KEYWORDS)})")


def _normalise_sentence(sentence: Column) -> Column:
    """Strip punctuation and comment markers, keep version numbers, and standardise phrasing."""
    normalised = F.regexp_replace(
        F.regexp_replace(sentence, _NON_WORD_PATTERN, " "), " +", " "
    )
    for pattern, replacement in EQUIVALENT_PHRASES.items():
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return F.trim(normalised)


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the space-separated matching ids; several can match if a full stop is missing."""
    matches = (
        F.when(sentence.rlike(f"(?<!\\S)(?:{pattern})(?!\\S)"), sentence_id)
        for sentence_id, pattern in patterns.items()
    )
    sentence_ids = F.when(
        ~sentence.rlike(NEGATION_PATTERN), F.concat_ws(" ", *matches)
    ).otherwise("")
    fallback = F.when(sentence.rlike(LEGAL_WORDS_PATTERN), UNKNOWN_SENTENCE).otherwise(
        ""
    )
    return F.regexp_replace(sentence_ids, F.lit("^$"), fallback)


def _apply_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order, replacing each matching run of sentence ids with ``<license>``."""
    patterns = F.array(*(F.lit(_rule_to_pattern(rule)) for rule in rules))
    replacements = F.array(*(F.lit(f" <{rule.license}>") for rule in rules))
    return F.aggregate(
        F.arrays_zip(patterns.alias("pattern"), replacements.alias("license")),
        F.concat(F.lit(" "), sequence),
        lambda acc, rule: F.regexp_replace(acc, rule.pattern, rule.license),
    )


def _rule_to_pattern(rule: LicenseRule) -> str:
    groups = (
        f"(?: \\Q{token.removesuffix('?')}\\E(?!\\S)){'?' if token.endswith('?') else ''}"
        for token in rule.sentences.split()
    )
    return "".join(groups)


def _resolve_category(rules: Sequence[LicenseRule]) -> Column:
    category = F.when(F.col("sequence") == "", "none")
    for name in CATEGORIES:
        license_ids = sorted({rule.license for rule in rules if rule.category == name})
        if license_ids:
            category = category.when(
                F.arrays_overlap("licenses", F.lit(license_ids)), name
            )
    return category.otherwise("unknown")

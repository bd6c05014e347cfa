"""Sentence-based licence detection (German, Manabe and Inoue 2010) using only built-in Spark functions.

Text is split into sentences. Each sentence is normalised and mapped to the identifiers of the licence patterns it
matches. Rules are then applied in order to the identifier sequence. Matching therefore ignores line wrapping,
comment markers and case, but is sensitive to missing, reordered or inserted clauses.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.licence_rules import (
    CATEGORIES,
    PREFILTER_KEYWORDS,
    GRANT,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

# Sentence boundary: terminal punctuation (except in initials and abbreviations), or a blank or marker-only line.
_SENTENCE_END = r"[.!?](?<!\b[a-z]\.|\b(?:inc|ltd|co|corp)\.)\s|\n[ \t\r*#/;-]*\n"
# Regex replacements, applied in order to a lowercase sentence.
_NORMALISATION = (
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"(?:(?<=gpl)|\b)v(?=\d)|(?<=gpl)(?=\d)", " v "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
)
# Terminates each sentence in an identifier sequence. An unmatched sentence produces two consecutive separators,
# which no rule can match across.
_SENTENCE_SEPARATOR = "|"


def scan_licences(
    docs: DataFrame,
    rules: Sequence[LicenceRule] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Sequence[str] = PREFILTER_KEYWORDS,
) -> DataFrame:
    """Scan the full text of each row in ``docs`` and add licence detection columns, without a shuffle.

    ``licenses`` lists the SPDX names of the matched rules in text order, and ``license_sentences`` lists the matched
    sentence identifiers. ``license_category`` is the most restrictive category; a reservation of rights applies only
    if no licence is granted. If no rule matches, the category is ``unknown`` when a licence is granted or quoted and
    ``none`` otherwise, including for null or empty text. Duplicate rows are scanned independently, and existing
    columns with these three names are overwritten.
    """
    # Use a separate projection per step so Spark evaluates it once, however often the next step references it.
    sentences_col = col("license_sentences")
    scanned_df = docs.withColumn("license_sentences", lower("text"))
    scanned_df = scanned_df.withColumn(
        "license_sentences",
        when(
            _contains_any(sentences_col, keywords),
            _extract_identifier_sequence(sentences_col, sentence_patterns, keywords),
        ),
    )
    matched_licences = regexp_extract_all(
        reduce(_apply_rule, rules, sentences_col), lit(r"=(\S+)")
    )
    scanned_df = scanned_df.withColumn(
        "licenses", coalesce(array_distinct(matched_licences), array())
    )

    category = when(
        sentences_col.rlike(f" {GRANT} [^{_SENTENCE_SEPARATOR}]*name:|-permission "),
        "unknown",
    ).otherwise("none")
    for category_name in (CATEGORIES[-1], *CATEGORIES[:-1]):
        if category_licences := [
            rule.licence for rule in rules if rule.category == category_name
        ]:
            category = when(
                arrays_overlap("licenses", lit(category_licences)), category_name
            ).otherwise(category)
    sentence_ids = coalesce(
        regexp_extract_all(sentences_col, lit(f"([^ {_SENTENCE_SEPARATOR}]+)")), array()
    )
    return scanned_df.withColumns(
        {"license_category": category, "license_sentences": sentence_ids}
    )


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def _extract_identifier_sequence(
    text: Column, sentence_patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Convert lowercase ``text`` to a string of space-padded identifiers, with a separator after each sentence."""

    def normalise_sentence(sentence: Column) -> Column:
        normalised = concat(lit(" "), sentence, lit(" "))
        for pattern, replacement in _NORMALISATION:
            normalised = regexp_replace(normalised, pattern, replacement)
        return when(_contains_any(sentence, keywords), normalised)

    def extract_identifiers(sentence: Column) -> Column:
        positions = (
            struct(
                regexp_instr(sentence, lit(f" (?:{pattern}) ")).alias("at"),
                lit(name).alias("name"),
            )
            for name, pattern in sentence_patterns.items()
        )
        matches = when(
            sentence.isNotNull(),
            sort_array(
                F.filter(array(*positions), lambda position: position["at"] > 0)
            ),
        )
        return concat_ws(" ", matches["name"], lit(_SENTENCE_SEPARATOR))

    sentences = F.filter(
        split(text, _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}")
    )
    return concat_ws(
        " ",
        lit(""),
        transform(transform(sentences, normalise_sentence), extract_identifiers),
        lit(""),
    )


def _apply_rule(sequence: Column, rule: LicenceRule) -> Column:
    """Replace each span of identifiers that matches ``rule`` with ``=LICENCE``."""
    first, *others = rule.sentences.split()
    if first == GRANT:
        # Match declarations within a single sentence. Keep the grant identifier, as it may apply to other licences.
        pattern = (
            f"( {GRANT} [^{_SENTENCE_SEPARATOR}]*?){re.escape(' '.join(others))}(?= )"
        )
    else:
        subpatterns = (
            f"(?:(?: [{_SENTENCE_SEPARATOR}])? {re.escape(name.rstrip('?'))}){'?' * name.endswith('?')}"
            for name in others
        )
        pattern = f"( ){re.escape(first)}{''.join(subpatterns)}(?= )"
    return regexp_replace(sequence, pattern, f"$1={rule.licence}")

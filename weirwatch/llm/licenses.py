"""Rule-based license detection using only Spark SQL functions, with no shuffle.

Implements German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files": split the text into sentences, normalise them, replace each with the IDs of the
sentence patterns it matches, and match the resulting ID sequence against ordered rules.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import lookup
from weirwatch.llm.batches import sanitize_text, with_struct_fields
from weirwatch.llm.license_rules import (
    CATEGORIES,
    CATEGORY_BY_FAMILY,
    CONTEXT_PATTERNS,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Split on terminal punctuation (except after an abbreviation) or on a blank line, ignoring comment markers.
_SENTENCE_END = r"""[.!?](?<!\b(?:v|ver|inc|ltd|co)\.)["')]*+\s|\n[ \t\r*#/;-]*+\n"""
_LEGAL_WORD = r"\b(?:licens|copyright|warrant)"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Scan the full ``text`` for license notices and add ``sentence_ids``, ``licenses`` and ``category``.

    ``sentence_ids`` lists the matched sentence patterns in order, with ``UNKNOWN`` for unrecognised legal
    text and ``OTHER`` for any prose in between. ``licenses`` holds the sorted SPDX identifiers matched by
    the rules. ``category`` is the category of the most restrictive license, ``unknown`` if there are
    sentence IDs but no rule matches, and ``none`` if there are no sentence IDs (e.g. empty text).
    Mentioning a license by name does not count as a notice.
    """
    lower_text = F.lower(sanitize_text())
    normalised = F.transform(
        F.split(lower_text, _SENTENCE_END), lambda raw: _normalise_sentence(raw, cues)
    )
    matched_ids = F.array_join(
        F.transform(
            normalised, lambda sentence: _match_sentence_ids(sentence, sentences)
        ),
        " ",
    )
    id_sequence = F.regexp_replace(
        F.btrim(matched_ids, F.lit("_ ")), "(?<= )_[_ ]*+", "OTHER "
    )
    ids_or_empty = F.when(_contains_keyword(lower_text, cues), id_sequence).otherwise(
        ""
    )
    matched_df = with_struct_fields(
        docs,
        F.struct(
            F.regexp_extract_all(ids_or_empty, F.lit(r"\S+"), 0).alias("sentence_ids")
        ),
    )

    rewritten = F.array_join("sentence_ids", " ")
    for rule in rules:
        rewritten = F.regexp_replace(
            rewritten, rf"(?<!\S){rule.sequence}(?!\S)", f"<{rule.license}>"
        )
    licenses = F.sort_array(
        F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"<(\S+)>")))
    )
    licenses_df = with_struct_fields(matched_df, F.struct(licenses.alias("licenses")))

    ranks = {
        family: CATEGORIES.index(category)
        for family, category in CATEGORY_BY_FAMILY.items()
    }
    families = F.transform(
        "licenses", lambda name: F.regexp_replace(name, r"-\d.*", "")
    )
    strictest_category = F.get(
        F.lit(list(CATEGORIES)),
        F.array_max(F.transform(families, lambda name: lookup(name, ranks))),
    )
    fallback_category = F.when(F.size("sentence_ids") > 0, "unknown").otherwise("none")
    return licenses_df.withColumn(
        "category", F.coalesce(strictest_category, fallback_category)
    )


def _contains_keyword(text: Column, cues: Sequence[str]) -> Column:
    return F.exists(
        F.array(text),
        lambda value: reduce(or_, (value.contains(keyword) for keyword in cues)),
    )


def _normalise_sentence(sentence: Column, cues: Sequence[str]) -> Column:
    """Normalise a sentence for matching. Return ``_`` if it has no keyword, or null if it has no letters (e.g. "1.")."""
    words = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}©+]+", " "))
    normalised = F.replace(words, F.lit("licenc"), F.lit("licens"))
    return F.when(_contains_keyword(sentence, cues), normalised).when(
        sentence.rlike(r"\p{L}"), "_"
    )


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """Return the IDs of all matching patterns in order. Several can match because unpunctuated lines are merged."""
    matches = []
    for name, pattern in sentences.items():
        sentence_id = F.lit(name)
        if re.compile(pattern).groups:
            version = F.nullif(F.regexp_extract(sentence, pattern, 1), F.lit(""))
            sentence_id = F.concat_ws(
                "-", sentence_id, F.rpad(F.translate(version, " ", "."), 3, ".0")
            )
        position = F.regexp_instr(sentence, F.lit(pattern)).alias("place")
        is_match = sentence.rlike(pattern)
        if name in CONTEXT_PATTERNS:
            is_match &= sentence.rlike(CONTEXT_PATTERNS[name])
        matches.append(F.when(is_match, F.struct(position, sentence_id.alias("name"))))
    matched_ids = F.array_join(F.sort_array(F.array(*matches))["name"], " ")
    fallback_id = F.when(sentence.rlike(_LEGAL_WORD), "UNKNOWN").otherwise("_")
    return F.when(
        sentence != "_", F.regexp_replace(matched_ids, F.lit("^$"), fallback_id)
    ).otherwise(sentence)

"""Licence detection by sentence matching, based on German, Manabe and Inoue (2010).

Each text is split into sentences. Those containing legal keywords are normalised and mapped to
the ids of the sentence patterns they match. Ordered rules then map sequences of consecutive ids
to licences. A licence is therefore detected only where it is granted, not merely mentioned, and
a licence text with an inserted clause is not mistaken for the original.

The scan is a single projection of Spark expressions and requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import licence_terms
from reelrank.llm.corpus import document_id, text_or_empty

UNKNOWN = "unknown"

# Terminal punctuation followed by whitespace (except after an abbreviation), or a blank line.
_SENTENCE_END = r"[.!?](?<!\b(?i:v|ver|inc|ltd|no)\.)[\"')]*\s|\n[ \t\r#*/]*\n"
_SEPARATORS = r"[^a-z0-9.]+|\.(?!\d)|(?<!\d)\."
_NEGATION = r" (?:not|never|no longer|\w+n t) (?:\w+ ){1,2}under "
_LEGAL_CLAUSE = r" (?:licens\w+|copyright|permission|redistributions?|software) "


def scan_licences(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = licence_terms.SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, Sequence[str]]] = licence_terms.RULES,
    legal_words: Sequence[str] = licence_terms.LEGAL_WORDS,
) -> DataFrame:
    """Detect the licences declared anywhere in the text of each row of `documents`.

    Returns `doc_id`, `licences` (SPDX identifiers in order of appearance), the `category` of the
    most restrictive licence, the matched `sentence_ids`, and `n_unknown`, the number of legal
    sentences that match no pattern. The category is `unknown` if there are legal sentences but no
    rule applies, and `none` if there are no legal sentences, as with null or empty text. Null and
    duplicate ids pass through unchanged.
    """
    text = text_or_empty()
    legal_sentences = F.filter(
        F.split(text, _SENTENCE_END),
        lambda sentence: _contains_any(sentence, legal_words),
    )
    ids_per_sentence = F.transform(
        F.transform(legal_sentences, _normalise_sentence),
        lambda sentence: _match_sentence_ids(sentence, sentence_patterns),
    )
    sentence_ids = F.when(
        _contains_any(text, legal_words), F.flatten(ids_per_sentence)
    ).otherwise(F.array())
    return (
        documents.select(document_id(), sentence_ids.alias("sentence_ids"))
        .withColumn("licences", _apply_rules(F.col("sentence_ids"), rules))
        .select(
            "doc_id",
            "licences",
            _categorise_licences(F.col("licences"), F.col("sentence_ids")).alias(
                "category"
            ),
            "sentence_ids",
            F.size(
                F.filter("sentence_ids", lambda sentence_id: sentence_id == UNKNOWN)
            ).alias("n_unknown"),
        )
    )


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    case_variants = [
        variant
        for keyword in keywords
        for variant in (keyword, keyword.title(), keyword.upper())
    ]
    return reduce(or_, (text.contains(variant) for variant in case_variants))


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise to lowercase words and version numbers, separated and padded by single spaces."""
    standardised = F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens"))
    padded = F.concat(
        F.lit(" "), F.regexp_replace(standardised, _SEPARATORS, " "), F.lit(" ")
    )
    return F.regexp_replace(padded, " {2,}", " ")


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the ids of the patterns that match `sentence`, in order of appearance.

    Multiple patterns can match because licence headers often merge several sentences into one.
    """
    match_positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(f" {pattern} ")).alias("place"),
            F.lit(sentence_id).alias("name"),
        )
        for sentence_id, pattern in sentence_patterns.items()
    ]
    matched_ids = F.array_sort(
        F.filter(F.array(*match_positions), lambda match: match["place"] > 0)
    )["name"]
    fallback = F.array_compact(F.array(F.when(sentence.rlike(_LEGAL_CLAUSE), UNKNOWN)))
    non_negated_ids = F.when(~sentence.rlike(_NEGATION), matched_ids)
    return F.when(F.size(non_negated_ids) > 0, matched_ids).otherwise(fallback)


def _apply_rules(
    sentence_ids: Column, rules: Sequence[tuple[str, Sequence[str]]]
) -> Column:
    """Extract distinct licences by replacing `<id>` sequences with `[licence]`, in rule order."""
    replacements = [
        F.array(
            F.lit("".join(f"<{sentence_id}>" for sentence_id in required_ids)),
            F.lit(f"[{licence}]"),
        )
        for licence, required_ids in rules
    ]
    encoded_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    rewritten = F.aggregate(
        F.array(*replacements),
        encoded_ids,
        lambda acc, rule: F.replace(acc, rule[0], rule[1]),
    )
    return F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[(.+?)\]")))


def _categorise_licences(licences: Column, sentence_ids: Column) -> Column:
    def has_matching_licence(pattern: str) -> Column:
        return F.exists(licences, lambda licence: licence.rlike(pattern))

    cases = [
        F.when(has_matching_licence(pattern), category)
        for category, pattern in licence_terms.CATEGORIES.items()
    ]
    return F.coalesce(*cases, F.when(F.size(sentence_ids) > 0, UNKNOWN), F.lit("none"))

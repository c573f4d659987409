"""Sentence-level licence detection using only built-in Spark functions, with no shuffle.

Follows German, Manabe and Inoue (2010). Each text is stripped of comment markers and split into
sentences. Sentences with a legal keyword are normalised and mapped to known licence sentence
identifiers, and the rest get a placeholder. Ordered rules then match the identifier sequence to
licences. A short licence with an added or reordered sentence is therefore classified as unknown,
not as the licence it resembles. A long licence is matched by its heading and main clauses, in
order, ignoring any text between them. A restriction alongside a licence also makes the category
unknown.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.expressions import bind_once, extract_matches
from cuadre.llm.frames import read_table, with_struct_fields
from cuadre.llm.license_rules import UNKNOWN_TERMS, LicenseRules

# Identifiers for unrecognised legal sentences, restrictions and non-legal sentences.
UNKNOWN = "UNKNOWN"
RESTRICTION = "RESTRICTION"
OTHER = "OTHER"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_COMMENT_MARK = r"(?m)^[ \t/*#;%<>!-]++"
_SENTENCE_END = (
    r"[.!?](?<!\b(?i:v|ver|no|inc|ltd|co|corp)\.)\s++|[:\n][ \t\r]*+\n"
    r"|\n(?=[ \t]*+(?:Copyright|SPDX|Licen[sc]e[d:]|Released|Permission is|All rights))"
)
# A bare clause number or letter does not count as a sentence.
_ANY_WORD = r"©|\p{L}{2}"
_REFINEMENTS = (r"\d", "only", "or-later")


def scan_licenses(
    documents: DataFrame, rules: LicenseRules = LicenseRules()
) -> DataFrame:
    """Detect licences in the full ``text`` and add or replace three result columns.

    ``license_sentences`` lists the legal sentence identifiers in order. ``licenses`` lists the
    distinct licences in order, each under the most specific name found in the text. "All rights
    reserved" is reported only if no licence or permission is granted, and unknown terms only
    alongside a licence. ``license_category`` is the category of the most restrictive licence,
    ``proprietary`` for reserved rights, ``unknown`` for other legal text, and ``none`` otherwise,
    including for null or empty text. All rows are preserved, including duplicates, and empty input
    returns an empty result.
    """

    def build_result(identifiers: Column, granted: Column) -> Column:
        has_permission = F.exists(
            identifiers, lambda name: name.endswith("_PERMISSION")
        )
        is_reserved = (
            (F.size(granted) == 0)
            & F.array_contains(identifiers, "RESERVED")
            & ~has_permission
        )
        joined_licenses = F.array_join(granted, " ")
        category = F.coalesce(
            *(
                F.when(joined_licenses.rlike(rf"(?<!\S)(?:{pattern})"), name)
                for name, pattern in rules.categories.items()
            ),
            F.when(is_reserved, "proprietary").when(F.size(identifiers) > 0, "unknown"),
            F.lit("none"),
        )
        return F.struct(
            F.when(is_reserved, F.lit([ALL_RIGHTS_RESERVED]))
            .otherwise(granted)
            .alias("licenses"),
            category.alias("license_category"),
            identifiers.alias("license_sentences"),
        )

    def detect_licenses(identifiers: Column) -> Column:
        legal_ids = F.array_remove(identifiers, OTHER)
        return bind_once(
            _match_licenses(identifiers, rules),
            lambda granted: build_result(legal_ids, granted),
        )

    def classify_sentences(text: Column) -> Column:
        sentences = F.filter(
            F.split(text, _SENTENCE_END), lambda sentence: sentence.rlike(_ANY_WORD)
        )
        identifiers = F.transform(
            sentences, lambda sentence: _classify_sentence(sentence, rules)
        )
        has_legal_keyword = text.rlike(f"(?i){rules.keywords}")
        return F.when(has_legal_keyword, F.flatten(identifiers)).otherwise(F.array())

    stripped_text = F.regexp_replace(F.coalesce("text", F.lit("")), _COMMENT_MARK, "")
    return with_struct_fields(
        documents,
        bind_once(bind_once(stripped_text, classify_sentences), detect_licenses),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences, category and sentence identifiers for each row of ``documents``."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(documents).drop("text")


def _classify_sentence(sentence: Column, rules: LicenseRules) -> Column:
    legal_ids = bind_once(
        _normalise_sentence(sentence, rules),
        lambda normalised: _legal_identifiers(normalised, rules),
    )
    identifiers = F.when(sentence.rlike(f"(?i){rules.keywords}"), legal_ids).otherwise(
        F.lit([OTHER])
    )
    return F.concat(
        _restriction_if(sentence.rlike(f"(?i){rules.restrictions}")), identifiers
    )


def _restriction_if(condition: Column) -> Column:
    return F.when(condition, F.lit([RESTRICTION])).otherwise(F.array())


def _normalise_sentence(sentence: Column, rules: LicenseRules) -> Column:
    def rewrite(text: Column, rule: tuple[str, str]) -> Column:
        return F.regexp_replace(text, *rule)

    lowercased = F.lower(F.regexp_replace(sentence, rules.lookalikes, "with"))
    return F.trim(reduce(rewrite, rules.rewrites, lowercased))


def _legal_identifiers(sentence: Column, rules: LicenseRules) -> Column:
    """Return a grant identifier per licence granted by name, or else the sentence's identifier."""
    after_grant = F.get(F.split(sentence, rules.grant, 2), 1)
    known_matches = (
        F.when(sentence.rlike(pattern), name)
        for name, pattern in rules.sentences.items()
    )
    name_pattern = rf"(?: {rules.filler})*+ {rules.names}"
    is_grant = after_grant.rlike(f"^{name_pattern}") & ~sentence.rlike(
        f"{rules.denial}|{rules.mention}"
    )
    name_list_pattern = (
        rf"^(?:(?: and| or)??(?: under)?{name_pattern})++(?: {rules.filler})*+ ?"
    )
    rider = _restriction_if(
        F.regexp_replace(after_grant, name_list_pattern, "").rlike(rules.rider)
    )
    return (
        F.when(
            is_grant,
            F.concat(_extract_license_names("GRANT", after_grant, rules), rider),
        )
        .when(
            sentence.rlike(rules.title),
            F.slice(_extract_license_names("TITLE", sentence, rules), 1, 1),
        )
        .otherwise(F.array(F.coalesce(*known_matches, F.lit(UNKNOWN))))
    )


def _extract_license_names(prefix: str, text: Column, rules: LicenseRules) -> Column:
    return F.transform(
        extract_matches(text, rules.names),
        lambda name: F.concat(
            F.lit(f"{prefix}:"), F.upper(F.translate(name, " ", "-"))
        ),
    )


def _match_licenses(identifiers: Column, rules: LicenseRules) -> Column:
    sequence = F.array_join(identifiers, " ")
    for name, pattern in rules.rules:
        sequence = F.regexp_replace(
            sequence, rf"(?<!\S)(?:{pattern})(?!\S)", f"<{name}>"
        )
    return bind_once(
        F.regexp_extract_all(sequence, F.lit("<([^>]*)>"), 1), _keep_most_specific
    )


def _keep_most_specific(names: Column) -> Column:
    """Each name once, without ``GPL`` or ``GPL-3.0`` beside ``GPL-3.0-only``."""

    def get_generic_names(name: Column) -> Column:
        return F.array(
            *(F.regexp_extract(name, f"(.*?)-{suffix}", 1) for suffix in _REFINEMENTS)
        )

    specific_names = F.array_except(
        names, F.flatten(F.transform(names, get_generic_names))
    )
    return F.when(
        F.exists(names, lambda name: name != UNKNOWN_TERMS), specific_names
    ).otherwise(F.array())

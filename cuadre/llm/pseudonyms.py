"""Format-preserving pseudonymisation of PII, using only built-in Spark functions.

Candidates are matched by regex and validated against a checksum, the calendar or a numbering plan.
The identifying part of a valid value goes through a keyed Feistel permutation, and check digits are
recomputed. A pseudonym is therefore a valid value of the same type and format, equal values get
equal pseudonyms in every document, and no mapping table is stored or shuffled.

Anyone with the key can reverse the pseudonyms, and a secret derived from it appears in query plans.
Treat query plans and event logs as being as sensitive as the key.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.alphabets import DIGITS, digits_and_letters
from cuadre.llm.expressions import bind_once, extract_matches, replace_matches
from cuadre.llm.feistel import Feistel
from cuadre.llm.frames import read_table, with_struct_fields

SECRET_CONFIG_KEY = "spark.cuadre.pseudonyms.secret"
_PUBLIC_FALLBACK_KEY = "public key for trial runs"

# Code point ranges that characters are permuted within; upper-case letters map via lower case.
_DIGITS = (DIGITS,)
_HEX_AND_LETTERS = (*_DIGITS, range(97, 103), range(103, 123))
_OCTETS = (range(10), range(10, 100), range(100, 256))
# An IPv6 group after the first. Public addresses start with 2 or 3.
_HEXTET = r"(?::\p{XDigit}{1,4})"

# Days and months keep their digit count, and a day above 12 stays above 12. This preserves a date's
# length regardless of padding, and ensures a month-first date is never parsed as day-first.
_MONTH_OFFSET = 100
_YEARS = range(1900, 2100)
_DATE_RANGES = (
    range(1, 10),
    range(10, 13),
    range(13, 32),
    range(101, 110),
    range(110, 113),
    _YEARS,
)
# One step in 30 yields an invalid date; the chance that all of these steps do is 1 in 10**35.
_CYCLE_WALK_STEPS = 24
# Country calling codes: the one- and two-digit codes listed here, otherwise three digits.
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
# Calling codes of large countries with fixed-length national numbers, keyed by that length.
_NATIONAL_DIGITS = {
    8: "45|47|65",
    9: "27|31|33|34|41|48|56|61|351",
    10: "1|7|44|52|57|90|91",
}
_PHONE_DIGIT = r"(?:[ .()-]{0,2}\d)"
# Country codes keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}
_MONTHS = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
_MONTH = "(?:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS) + ")"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
# A space, a no-break space or a narrow no-break space.
_SPACE = r"[ \u00a0\u202f]"
# Thai, kana, Han and Hangul, which can adjoin an email address in another script without a space.
_UNSPACED_SCRIPTS = r"\u0e01-\u0e4e\u3041-\u30ff\u3400-\u9fff\uac00-\ud7af"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]"
_MAILBOX = rf"[\d._%+\-{_LETTER}]"
# Any match of the built-in formats below contains at least one of these.
_PREFILTER_PATTERN = "[0-9@=:]|Bearer"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format: ``pattern`` matches candidates, and ``pseudonym`` replaces the valid ones."""

    kind: str
    pattern: str
    pseudonym: Callable[[Feistel, Column], Column]


def _permute_characters(
    cipher: Feistel, value: Column, *, parts: str, alphabets: Sequence[range] = _DIGITS
) -> Column:
    """Permute the second of the three capture groups in ``parts``, preserving character case."""
    prefix, body, suffix = (
        F.regexp_extract(value, f"(?s)^{parts}$", group) for group in (1, 2, 3)
    )
    char_pattern = r"\d" if alphabets == _DIGITS else r"[\p{L}\d]"

    def apply_cipher(chars: Column) -> Column:
        code_points = F.transform(
            chars, lambda char: F.ascii(_match_case(char, char, F.lower))
        )
        permuted = F.transform(
            cipher.permute_within(code_points, alphabets), _code_point_to_char
        )
        return F.zip_with(
            chars, permuted, lambda before, after: _match_case(before, after, F.upper)
        )

    replacements = bind_once(extract_matches(body, char_pattern), apply_cipher)
    return F.concat(prefix, replace_matches(body, char_pattern, replacements), suffix)


def _match_case(
    original: Column, char: Column, convert_case: Callable[[Column], Column]
) -> Column:
    """Convert ``char`` if ``original`` is upper case and round-trips through lower case."""
    is_upper = (original != F.lower(original)) & (
        original == F.upper(F.lower(original))
    )
    return F.when(is_upper, convert_case(char)).otherwise(char)


def _code_point_to_char(point: Column) -> Column:
    return F.decode(F.unhex(F.format_string("%08x", point)), "UTF-32")


def _pseudonymise_email(cipher: Feistel, value: Column) -> Column:
    return _permute_characters(
        cipher, value, parts=r"()(.*)(\.[^.]+)", alphabets=digits_and_letters()
    )


def _pseudonymise_with_checksum(
    cipher: Feistel, value: Column, *, parts: str, seal: Callable[[Column], Column]
) -> Column:
    """Pseudonymise a value if its checksum is valid; ``seal`` recomputes the check characters."""
    return F.when(
        seal(value) == F.upper(value),
        bind_once(_permute_characters(cipher, value, parts=parts), seal),
    )


def _sum_from_right(
    value: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``term_fn(digit, index)`` over all digits, indexed from the right."""
    terms = F.transform(
        F.reverse(extract_matches(value, r"\d")).cast("array<int>"), term_fn
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def _fix_card_checksum(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, digit)
            .when(digit > 4, 2 * digit - 9)
            .otherwise(2 * digit)
        )

    body = F.left(value, F.length(value) - 1)
    return F.concat(body, F.pmod(-_sum_from_right(body, luhn_term), 10).cast("string"))


def _pseudonymise_cards(cipher: Feistel, value: Column) -> Column:
    """Pseudonymise a card number, or any cards within a longer sequence of four-digit groups.

    Windows of four groups are tried left to right, those with a typical first digit (3-6) first.
    """
    width = F.least(F.length(value), F.lit(len("0000 0000 0000 0000")))
    starts = F.sequence(F.lit(1), F.length(value) - width + 1, F.lit(len("0000 ")))
    preferred_starts = F.filter(
        starts, lambda start: F.substring(value, start, 1).between("3", "6")
    )

    def try_window(state: Column, start: Column) -> Column:
        text, remaining = state[0], state[1]
        window = F.substring(remaining, start, width)
        pseudonym = _pseudonymise_with_checksum(
            cipher, window, parts="(.)(.*)(.)", seal=_fix_card_checksum
        )

        def apply_replacement(replacement: Column) -> Column:
            masked = F.overlay(remaining, F.repeat(F.lit("x"), width), start)
            next_state = F.array(F.overlay(text, replacement, start), masked)
            return F.when(replacement.isNotNull(), next_state).otherwise(state)

        return bind_once(F.when(~window.contains("x"), pseudonym), apply_replacement)

    def extract_result(state: Column) -> Column:
        return F.when(state[1] != value, state[0])

    return F.aggregate(
        F.array_union(preferred_starts, starts),
        F.array(value, value),
        try_window,
        extract_result,
    )


def _fix_run_checksum(value: Column) -> Column:
    body = F.left(value, F.length(value) - 1)
    check_digit = F.pmod(
        -_sum_from_right(body, lambda digit, index: digit * (index % 6 + 2)), 11
    )
    return F.concat(
        body, F.when(check_digit == 10, "K").otherwise(check_digit.cast("string"))
    )


def _fix_iban_checksum(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    rotated = extract_matches(F.concat(account, country, F.lit("00")), r"\w")
    check_digits = 98 - F.aggregate(rotated, F.lit(0), update_remainder)
    return F.concat(country, F.format_string("%02d", check_digits), account)


def _pseudonymise_ip_address(cipher: Feistel, value: Column) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    is_valid = (F.array_max(octets) <= 255) & ~value.rlike(r"\b0\d")
    permuted = cipher.permute_within(octets, _OCTETS).cast("array<string>")
    return F.when(is_valid, F.array_join(permuted, "."))


def _pseudonymise_ssn(cipher: Feistel, value: Column) -> Column:
    """Pseudonymise a valid SSN: area 1-899 except 666, group 1-99 and serial 1-9999."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + F.when(permuted[0] < 665, 1).otherwise(2)
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    digits = F.array(area - F.when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, bind_once(cipher.permute(digits, F.lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymise_numeric_date(cipher: Feistel, value: Column) -> Column:
    def rewrite_date(fields: Column, positions: Column) -> Column:
        month, year, day = (fields[positions[i]].cast("bigint") for i in range(3))
        date_parts = F.array(month + _MONTH_OFFSET, year, day)

        def format_date(permuted: Column) -> Column:
            by_position = F.map_from_arrays(
                positions,
                F.array(permuted[0] - _MONTH_OFFSET, permuted[1], permuted[2]),
            )
            padded = F.transform(
                fields, lambda field, i: F.lpad(by_position[i], F.length(field), "0")
            )
            return replace_matches(value, r"\d+", padded)

        is_valid = year.between(_YEARS[0], _YEARS[-1]) & _is_valid_date(date_parts)
        return F.when(
            is_valid, bind_once(_cycle_walk_date(cipher, date_parts), format_date)
        )

    def parse_and_rewrite(fields: Column) -> Column:
        # Infer the positions of the month, year and day fields.
        positions = (
            F.when(F.length(fields[0]) == 4, F.lit([1, 0, 2]))
            .when(fields[1].cast("int") > 12, F.lit([0, 2, 1]))
            .otherwise(F.lit([1, 2, 0]))
        )
        return bind_once(
            positions, lambda bound_positions: rewrite_date(fields, bound_positions)
        )

    return bind_once(extract_matches(value, r"\d+"), parse_and_rewrite)


def _pseudonymise_textual_date(cipher: Feistel, value: Column) -> Column:
    """Map a date with a full or abbreviated month name to the same date as its numeric form."""
    patterns = r"\d{4}", "[A-Z][a-z]+", rf"\b{_DAY}\b"
    year, month_name, day = (
        F.regexp_extract(value, pattern, 0) for pattern in patterns
    )
    month = F.array_position(
        F.lit([name[:3] for name in _MONTHS]), F.substring(month_name, 1, 3)
    )

    def format_date(permuted: Column) -> Column:
        full_name = F.lit(list(_MONTHS))[permuted[1] - 1]
        day_number = permuted[2].cast("string")
        is_full_name = month_name.isin(*_MONTHS)
        suffix = F.when(
            ~permuted[2].between(11, 13),
            F.get(F.lit(["st", "nd", "rd"]), permuted[2] % 10 - 1),
        )
        ordinal = F.when(day.rlike("[a-z]"), F.coalesce(suffix, F.lit("th")))
        new_day = F.concat_ws("", F.when(day.startswith("0"), "0"), day_number, ordinal)
        new_month_name = F.when(is_full_name, full_name).otherwise(
            F.substring(full_name, 1, 3)
        )
        rewritten = value
        for pattern, replacement in zip(
            patterns, (permuted[0].cast("string"), new_month_name, new_day)
        ):
            rewritten = F.regexp_replace(rewritten, F.lit(pattern), replacement)
        return rewritten

    numeric_date = F.concat_ws("-", year, month, F.regexp_extract(day, r"\d+", 0))
    pseudonym = bind_once(
        numeric_date, lambda date: _pseudonymise_numeric_date(cipher, date)
    )
    return bind_once(F.split(pseudonym, "-").cast("array<int>"), format_date)


def _is_valid_date(parts: Column) -> Column:
    date_string = F.concat_ws("-", parts[1], parts[0] - _MONTH_OFFSET, parts[2])
    return F.try_to_date(date_string).isNotNull()


def _cycle_walk_date(cipher: Feistel, parts: Column) -> Column:
    """Permute month, year and day repeatedly until they form a valid date (cycle walking)."""

    def step(state: Column, iteration: Column) -> Column:
        should_permute = (iteration == 0) | ~_is_valid_date(state)
        return F.when(
            should_permute, cipher.permute_within(state, _DATE_RANGES)
        ).otherwise(state)

    return F.aggregate(F.lit(list(range(_CYCLE_WALK_STEPS))), parts, step)


def _with_number_boundaries(pattern: str) -> str:
    """Wrap a pattern so that it cannot match inside a word or a longer dotted number."""
    return rf"(?<![\p{{L}}\d])(?<!\d\.)(?:{pattern})(?![\p{{L}}\d]|\.\d)"


# If two formats match at the same position, the earlier one takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        rf"(?:(?<!{_MAILBOX}){_MAILBOX}++|(?<![{_UNSPACED_SCRIPTS}])[{_UNSPACED_SCRIPTS}]++)"
        rf"@(?:[\p{{L}}\p{{M}}\d-]{{1,63}}+\.){{1,126}}(?:{_LETTER}{{2,63}}|[{_UNSPACED_SCRIPTS}]{{2,63}})",
        _pseudonymise_email,
    ),
    PiiFormat(
        "secret",
        r"""(?:(?i:token|secret|password|(?:api|access)[_-]?key)["']? *+[=:] *+["']?|Bearer )"""
        r"[\w+/-]{16,}+(?:\.[\w+/-]++)*+",
        partial(
            _permute_characters, parts="([^=: ]*)(.*)()", alphabets=_HEX_AND_LETTERS
        ),
    ),
    PiiFormat(
        "iban",
        _with_number_boundaries(
            r"(?=[A-Z]{2}\d\d)(?:[A-Z\d]{15,34}|"
            + "|".join(
                rf"(?:{countries})\d\d(?:{_SPACE}?[A-Z\d]){{{length - 4}}}"
                for length, countries in _IBAN_COUNTRIES.items()
            )
            + r"|.{4}(?: [A-Z\d]{4}){2}(?: \d{4}){0,5}(?: \d{1,3})?)"
        ),
        partial(
            _pseudonymise_with_checksum, parts="(.{4})(.*)()", seal=_fix_iban_checksum
        ),
    ),
    PiiFormat(
        "card",
        _with_number_boundaries(
            r"\d{13,19}|\d{4}(?:(?:-\d{4}\b){3,}+|(?:\.\d{4}){3}|[ -]\d{6}[ -]\d{4,5}"
            rf"|(?:{_SPACE}\d{{4}}){{3}}(?:{_SPACE}\d{{4}}\b(?![-/.:]\d| \d{{6}}))*+)"
        ),
        _pseudonymise_cards,
    ),
    PiiFormat(
        "phone",
        _with_number_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            + "".join(
                rf"|\+(?:{codes}){_PHONE_DIGIT}{{{length}}}"
                for length, codes in _NATIONAL_DIGITS.items()
            )
            # For other countries, a short group after a long one is not treated as part of the number.
            + rf"|\+[1-9]{_PHONE_DIGIT}{{7}}(?:(?!(?<=\d{{4}}) \d\d?\b){_PHONE_DIGIT}){{0,7}}"
        ),
        partial(
            _permute_characters, parts=rf"({_COUNTRY_CODE}|1(?=(?:\D*\d){{10}})|)(.*)()"
        ),
    ),
    PiiFormat(
        "ip_address",
        _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymise_ip_address,
    ),
    PiiFormat(
        "ip_address",
        _with_number_boundaries(
            rf"[23]\p{{XDigit}}{{3}}(?:{_HEXTET}{{7}}|{_HEXTET}{{1,5}}:{_HEXTET}{{1,5}})(?!:\w)"
        ),
        partial(_permute_characters, parts="(.)(.*)()", alphabets=_HEX_AND_LETTERS),
    ),
    PiiFormat(
        "social_security_number",
        _with_number_boundaries(r"\d{3}-\d\d-\d{4}"),
        _pseudonymise_ssn,
    ),
    PiiFormat(
        "run",
        _with_number_boundaries(r"[1-9]\d?(?:\.\d{3}\.\d{3}|\d{6})-[\dKk]"),
        partial(
            _pseudonymise_with_checksum, parts="(.)(.*)(.)", seal=_fix_run_checksum
        ),
    ),
    PiiFormat(
        "date",
        _with_number_boundaries(
            r"\d{4}(?:-\d\d?-|/\d\d?/)\d\d?|\d\d?(?:-\d\d?-|/\d\d?/|\.\d\d?\.)\d{4}"
        )
        + r"|(?<![\p{L}\d])\d{4}-\d\d-\d\d(?=T\d\d:)",
        _pseudonymise_numeric_date,
    ),
    PiiFormat(
        "date",
        _with_number_boundaries(
            rf"(?:{_DAY} (?:of )?{_MONTH}|{_MONTH} {_DAY}),? \d{{4}}"
        ),
        _pseudonymise_textual_date,
    ),
)


def pseudonymise(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymise PII throughout ``text``, and list the detected types in order in ``pii``.

    All rows are kept, including duplicates; empty input gives empty output, and an existing ``pii``
    column is overwritten. Null or empty text and candidates that fail validation are unchanged.
    Text length is preserved, except for month names. Non-identifying parts are also preserved:
    punctuation, script, a card's first digit, a phone number's country code and an email's
    top-level domain. Dates that end with the year are parsed as day-first where possible.
    """
    return with_struct_fields(documents, _rewrite_pii(key, formats, inverse=False))


def pseudonymised_text(key: str, formats: Sequence[PiiFormat] = FORMATS) -> Column:
    """Return only the rewritten ``text`` column of :func:`pseudonymise`."""
    return _rewrite_pii(key, formats, inverse=False)["text"]


def restore(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymise`, given the same key and formats.

    The round trip is exact, except that a RUN's ``k`` becomes ``K``, and an abbreviated month is
    restored in full if its pseudonym was May. A card next to other four-digit groups is not
    restored if its pseudonym happens to form a valid card number with them.
    """
    return with_struct_fields(documents, _rewrite_pii(key, formats, inverse=True))


def get_session_key(spark: SparkSession) -> str:
    """Read the key from :data:`SECRET_CONFIG_KEY`, or warn and use a publicly known fallback."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        logging.getLogger("cuadre").warning(
            "%s is unset; anyone can undo pseudonyms", SECRET_CONFIG_KEY
        )
    return key or _PUBLIC_FALLBACK_KEY


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ``documents`` with pseudonymised text and the count and types of PII replaced."""
    rewritten = pseudonymise(
        read_table(spark, data_dir, "documents"), get_session_key(spark)
    )
    return rewritten.select(
        "doc_id", "text", F.size("pii").cast("bigint").alias("n_pii"), "pii"
    )


def _rewrite_pii(key: str, formats: Sequence[PiiFormat], inverse: bool) -> Column:
    if not key:
        raise ValueError("the key is empty")
    text = F.col("text")
    candidate_pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)

    def resolve_candidate(value: Column) -> Column:
        branches = []
        for fmt in formats:
            replacement = fmt.pseudonym(Feistel(key, fmt.kind, inverse), value)
            match = F.struct(
                F.lit(fmt.kind).alias("kind"),
                value.alias("old"),
                replacement.alias("new"),
            )
            branches.append(F.when(value.rlike(f"^(?:{fmt.pattern})$"), match))
        return F.coalesce(*branches)

    def build_result(matches: Column) -> Column:
        replacements = F.transform(
            matches, lambda match: F.coalesce(match["new"], match["old"])
        )
        kinds = F.filter(matches, lambda match: match["new"].isNotNull())["kind"]
        new_text = F.when(
            F.size(kinds) > 0, replace_matches(text, candidate_pattern, replacements)
        )
        return F.struct(new_text.otherwise(text).alias("text"), kinds.alias("pii"))

    empty_array = F.array().cast("array<string>")
    prefilter = _PREFILTER_PATTERN if set(formats) <= set(FORMATS) else ""
    candidates = F.when(
        text.rlike(prefilter), extract_matches(text, candidate_pattern)
    ).otherwise(empty_array)
    return bind_once(F.transform(candidates, resolve_candidate), build_result)

"""Tests for PII pseudonymisation. Every address, number, key and secret here is synthetic."""

import re
from datetime import date, timedelta
from hashlib import sha256
from ipaddress import IPv4Address, IPv6Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from cuadre.llm.feistel import Feistel
from cuadre.llm.pseudonyms import (
    PiiFormat,
    pseudonymise,
    pseudonymised_documents,
    restore,
)
from cuadre.sources.scratch import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import rows_of

KEY = "a key for the tests"
VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3400 000000 00009",
    ],
    "date": [
        *(
            "1999-12-31",
            "31/12/1999",
            "31.12.1999",
            "2000-02-29",
            "1900/01/01",
            "31-12-2099",
        ),
        *("3/7/1985", "7/23/1985", "9.11.1989", "1999-12-31T23:59:00Z"),
    ],
    "email": [
        "jo.doe+42@mail.example.com",
        "JO.DOE+42@MAIL.EXAMPLE.COM",
        "zoé.ñu@example.org",
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ip_address": ["192.0.2.17", "203.0.113.255"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+56 9 5550 1234"],
    "run": ["12.345.678-5", "12345678-5", "1.000.005-K"],
    "secret": [
        'token = "0123456789abcdef0123456789abcdef"',
        "API_KEY: Zx9_Qw8-Er7Ty6Ui5Op4",
    ],
    "social_security_number": ["078-05-1120", "667-01-0001"],
}
INVALID_IDENTIFIERS = (
    "4111111111111112, 2023-02-29, 1899-12-31, 256.1.1.1, 1.2.3.4.5, 01.2.3.4, 000-12-3456, "
    "666-12-3456, 12.345.678-9, DE00370400440532013000, version 3.11, 0.4111111111111111, a@b, "
    "@handle, token: short, x4111111111111111, 12 345, 13/13/1999, 0/5/1999, 1/2-1999, 2:30:45, "
    "2001:db8:1, face::bead"
)
ALL_VALUES = [value for values in VALUES.values() for value in values]


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall(r"\d", value)]


def shape(value: str) -> str:
    """Return the value's character-class pattern, treating a RUN's trailing K as a check digit."""
    return "".join(
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else char
        )
        for char in re.sub("-K$", "-0", value)
    )


def is_card(value: str) -> bool:
    rev_digits = digits(value)[::-1]
    return (
        sum(rev_digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in rev_digits[1::2])
    ) % 10 == 0


def is_iban(value: str) -> bool:
    rotated = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1


def is_run(value: str) -> bool:
    total = sum(
        n * weight
        for n, weight in zip(digits(value[:-1])[::-1], [2, 3, 4, 5, 6, 7] * 2)
    )
    return value[-1] == "0123456789K"[-total % 11]


def rewrite_texts(spark, texts, rewrite=pseudonymise, key=KEY) -> list[tuple]:
    df = rewrite(documents(spark, enumerate(texts)), key).select(
        "doc_id", "text", "pii"
    )
    return [row[1:] for row in rows_of(df)]


@pytest.fixture(scope="module")
def found(spark) -> dict[str, tuple]:
    texts = [
        *ALL_VALUES,
        INVALID_IDENTIFIERS,
        f"{INVALID_IDENTIFIERS}; " + " ".join(ALL_VALUES) + ".",
        "12/31/1999",
    ]
    return dict(zip(texts, rewrite_texts(spark, texts)))


def test_feistel_is_an_invertible_permutation(spark):
    domain = [list(row) for row in product(range(7), range(10), range(3))]
    radices = F.lit([7, 10, 3])
    permuted = Feistel(KEY, "test").permute(F.col("digits"), radices)
    restored = Feistel(KEY, "test", inverse=True).permute(permuted, radices)
    df = literal_frame(spark, [(row,) for row in domain], "digits array<bigint>")
    rows = rows_of(df.select("digits", permuted.alias("there"), restored.alias("back")))
    assert sorted(row[1] for row in rows) == [row[2] for row in rows] == domain
    assert sum(row[0] == row[1] for row in rows) < 8


@pytest.mark.parametrize("kind", VALUES)
def test_pseudonym_changes_value_and_preserves_format(found, kind):
    for value in VALUES[kind]:
        pseudonym, kinds = found[value]
        assert (shape(pseudonym), kinds) == (shape(value), [kind])
        assert pseudonym != value


def test_pseudonyms_are_valid_values(found):
    checks = {
        "card": is_card,
        "iban": is_iban,
        "run": is_run,
        "ip_address": IPv4Address,
    }
    assert all(
        check(found[value][0])
        for kind, check in checks.items()
        for value in VALUES[kind]
    )
    assert found["+56 9 5550 1234"][0].startswith("+56 ")
    assert re.fullmatch('token = "[0-9a-f]{32}"', found[VALUES["secret"][0]][0])


def test_pseudonyms_are_consistent_across_formats(found):
    masked = {
        kind: [found[value][0] for value in values] for kind, values in VALUES.items()
    }
    assert digits(masked["card"][0]) == digits(masked["card"][1])
    assert digits(masked["run"][0]) == digits(masked["run"][1])
    assert (
        digits(masked["phone"][0])
        == [1, *digits(masked["phone"][1])]
        == digits(masked["phone"][2])
    )
    assert masked["email"][0].upper() == masked["email"][1]
    day = date.fromisoformat(masked["date"][0])
    assert masked["date"][1:3] == [f"{day:%d/%m/%Y}", f"{day:%d.%m.%Y}"]
    assert found["12/31/1999"][0] == f"{day:%m/%d/%Y}"


def test_ignores_invalid_identifiers_and_replaces_adjacent_values_independently(found):
    assert found[INVALID_IDENTIFIERS] == (INVALID_IDENTIFIERS, [])
    expected = (
        f"{INVALID_IDENTIFIERS}; "
        + " ".join(found[value][0] for value in ALL_VALUES)
        + "."
    )
    assert found[f"{INVALID_IDENTIFIERS}; " + " ".join(ALL_VALUES) + "."][0] == expected


def test_restores_values_only_with_correct_key(spark):
    days = [
        str(date(1900, 1, 1) + timedelta(offset)) for offset in range(0, 73_049, 173)
    ]
    texts = [*ALL_VALUES, " ".join(days)]
    masked = [text for text, _ in rewrite_texts(spark, texts)]
    assert [text for text, _ in rewrite_texts(spark, masked, restore)] == texts
    assert not {
        text for text, _ in rewrite_texts(spark, masked, restore, "another key")
    } & set(texts)


def test_date_mapping_is_one_to_one_and_consistent_across_formats(spark):
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(731)]
    formats = ("{0}", "{0:%m/%d/%Y}", "{0.day}.{0.month}.{0.year}")

    def format_dates(dates: list[date]) -> list[str]:
        month_first = [day for day in dates if day.day > 12]
        pairs = zip(formats, (dates, month_first, dates))
        return [" ".join(map(fmt.format, subset)) for fmt, subset in pairs]

    masked = [text for text, _ in rewrite_texts(spark, format_dates(days))]
    masked_days = [date.fromisoformat(day) for day in masked[0].split()]
    assert len(set(masked_days)) == len(days)
    assert len({day.year for day in masked_days}) > 180
    assert masked == format_dates(masked_days)
    assert list(map(len, masked)) == list(map(len, format_dates(days)))
    assert [text for text, _ in rewrite_texts(spark, masked, restore)] == format_dates(
        days
    )


def test_public_ipv6_pseudonyms_are_valid_and_reversible(spark):
    addresses = ["2001:db8::8a2e:370:7334", "2001:0DB8:85A3:0000:0000:8A2E:0370:7334"]
    masked = rewrite_texts(spark, addresses)
    for original, (pseudonym, kinds) in zip(addresses, masked, strict=True):
        assert IPv6Address(pseudonym) != IPv6Address(original)
        assert (shape(pseudonym), kinds) == (shape(original), ["ip_address"])
    assert [
        text
        for text, _ in rewrite_texts(
            spark, [pseudonym for pseudonym, _ in masked], restore
        )
    ] == addresses


def reference_feistel(
    purpose: str, input_digits: list[int], radices: list[int]
) -> list[int]:
    def digest(*parts: object) -> str:
        return sha256(":".join(map(str, parts)).encode()).hexdigest()

    state = list(input_digits)
    for round_index in range(10):
        seed = digest(
            digest(purpose, KEY), round_index, radices, state[1 - round_index % 2 :: 2]
        )
        for pos in range(round_index % 2, len(state), 2):
            state[pos] = (state[pos] + int(digest(seed, pos)[:15], 16)) % radices[pos]
    return state


def test_pseudonyms_match_reference_feistel(found):
    card = VALUES["card"][1]
    phone = VALUES["phone"][1]
    assert digits(found[card][0])[1:-1] == reference_feistel(
        "card", digits(card)[1:-1], [10] * 14
    )
    assert digits(found[phone][0]) == reference_feistel(
        "phone", digits(phone), [10] * 10
    )
    octets = reference_feistel("ip_address", [92, 0, 2, 7], [156, 10, 10, 90])
    expected = [octet + low for octet, low in zip(octets, [100, 0, 0, 10])]
    assert found["192.0.2.17"][0] == ".".join(map(str, expected))


def test_replaces_unicode_and_alternate_formats_regardless_of_context(spark):
    templates = {
        "Иван.Петров@почта.рф": "пишите {}, пожалуйста",
        "张伟@例子.中国": "邮箱：{}。",
        "jo@example.com": "请联系{}获取",
        "Łukasz.Straße@δοκιμή.example": "<{}>",
        "4111 1111 1111 1111": "order 2024 {} 2025 1",
        "5500.0000.0000.0004": "({})",
        "5500\u00a00000\u00a00000\u00a00004": "{}.",
        "FR14 2004 1010 0505 0001 3M02 606": "{} 2024",
        "+44 20 7946 0958": "{} 12 people",
        "+49 30 2312 5123": "{} 12 people",
        "token: abcdefghij0123456789.payloadpayload.signaturesignature": "{}. Next",
        "12 March 1985": "born on {}, at noon",
        "March 22nd, 1985": "{} 12",
    }
    texts = [
        *templates,
        *(template.format(value) for value, template in templates.items()),
    ]
    *masked, masked_iso_date = [
        text for text, _ in rewrite_texts(spark, [*texts, "1985-03-12"])
    ]
    pseudonyms = dict(zip(templates, masked))
    assert masked[len(pseudonyms) :] == [
        template.format(pseudonyms[value]) for value, template in templates.items()
    ]
    assert [text for text, _ in rewrite_texts(spark, masked, restore)] == texts
    assert all(
        shape(pseudonyms[value]) == shape(value)
        for value in templates
        if "March" not in value
    )
    plaintext_pattern = "Иван|Петров|почта|张伟|例子|jo@|ukasz|δοκιμ|1111|0000|0505|7946|2312|payload|signat|1985"
    assert not re.search(plaintext_pattern, " ".join(masked))
    assert re.fullmatch(r"[\u0400-\u04ff.@]+", pseudonyms["Иван.Петров@почта.рф"])
    assert (
        pseudonyms["12 March 1985"] == f"{date.fromisoformat(masked_iso_date):%d %B %Y}"
    )


def test_custom_format_matches_text_without_digits(spark):
    badge = PiiFormat("badge", "BADGE-[A-Z]+", lambda _, value: F.reverse(value))
    result = pseudonymise(
        documents(spark, [(1, "see BADGE-XY"), (2, None)]), KEY, [badge]
    )
    assert rows_of(result, "text", "pii") == [("see YX-EGDAB", ["badge"]), (None, [])]


def test_replaces_sample_pii_without_python_udfs_or_shuffles(spark, sample_folder):
    result = pseudonymised_documents(spark, sample_folder)
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(result))
    before = rows_of(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id", "text"
    )
    pii_pattern = r"\S+@[\w.]+|\+1 \(\d+\) [\d-]+|\b\d+(?:\.\d+){3}|\b[0-9a-fA-F]{40}\b|\b\d{16}\b"
    for (_, original), (_, masked, count, _) in zip(
        before, rows_of(result), strict=True
    ):
        values = [
            match
            for match in re.findall(pii_pattern, original)
            if not match.isdigit() or is_card(match)
        ]
        assert (count, len(masked), masked == original) == (
            len(values),
            len(original),
            not values,
        )
        assert not any(value in masked for value in values)


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    runs = [unit * 100_000 for unit in ("1", "1.", "+1 ", "a.")]
    pathological_texts = [*runs, f"{runs[-1]}@", f"x@{runs[-1]}"]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(pathological_texts, 30),
        (40, EDGE_CASE_ROWS[8][1] + " 192.0.2.17"),
    ]
    df = with_conflicting_columns(documents(spark, rows), "pii")
    result = pseudonymise(df, KEY)
    assert sorted(result.columns) == sorted(df.columns)
    before = rows_of(df, "doc_id", "text")
    after = rows_of(result, "doc_id", "text", "pii")
    pairs = zip(before, after, strict=True)
    assert [(new[0], new[2]) for old, new in pairs if (*old, []) != new] == [
        (40, ["ip_address"])
    ]
    assert pseudonymise(documents(spark, []), KEY).isEmpty()


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymise(documents(spark, []), "")

"""Code point ranges for all scripts, within which letters can be substituted for one another."""

from functools import cache
from itertools import groupby
from unicodedata import ucd_3_2_0

# Code point ranges for digits and for lowercase ASCII and Latin-1 letters.
DIGITS = range(48, 58)
LATIN = (range(97, 123), range(224, 247), range(248, 255))

_BEYOND_LATIN_1 = range(0x100, 0x30000)


@cache
def digits_and_letters() -> tuple[range, ...]:
    """Return ascending ranges of digits and of lowercase or caseless letters, one script per range.

    A range has step 2 where uppercase and lowercase letters are interleaved. The Unicode version is
    pinned so that the ranges are stable across Python and Java upgrades.
    """
    ranges = []
    letters = [point for point in _BEYOND_LATIN_1 if _classify_letter(point)]
    for (_, has_case), code_points in groupby(letters, _classify_letter):
        first, *rest = code_points
        ranges.append(range(first, first + 1))
        for point in rest:
            step = point - ranges[-1][-1]
            if (
                step == ranges[-1].step
                or has_case
                and step == 2
                and len(ranges[-1]) == 1
            ):
                ranges[-1] = range(ranges[-1].start, point + 1, step)
            else:
                ranges.append(range(point, point + 1))
    return (
        DIGITS,
        *LATIN,
        *(letter_range for letter_range in ranges if len(letter_range) > 1),
    )


def _classify_letter(point: int) -> tuple[str, bool] | None:
    """Return a letter's script and whether it is cased; ``None`` unless case maps one-to-one."""
    letter = chr(point)
    category = ucd_3_2_0.category(letter)
    if category == "Ll":
        uppercase = letter.upper()
        if uppercase.lower() != letter or ucd_3_2_0.category(uppercase) != "Lu":
            return None
    elif category != "Lo" or letter.lower() != letter:
        return None
    return ucd_3_2_0.name(letter, "").partition(" ")[0], category == "Ll"

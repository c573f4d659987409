"""Licence scanner rules: text normalisation, sentence patterns and licence definitions.

All patterns are Java regular expressions. The sentences come from the licences' public texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# A sentence is legal text if it contains one of these. Every known sentence below must contain one.
KEYWORDS = (
    r"licen[sc]|copyright|©|rights\s+reserved|permission|redistribut|warrant|\bliab|public\s+domain"
    r"|advertising|(?:released|distributed|available|published|provided|offered)\s+under"
    r"|provided\W+as\W+is\b"
)

# In a document with any legal text, a sentence matching one of these is tagged RESTRICTION.
RESTRICTIONS = (
    r"\b(?:use|(?:re)?distribution|copying|(?:re)?sale|selling|modification)\b[^.]{0,80}"
    r"\b(?:is|are)\s+(?:strictly\s+)?(?:prohibited|forbidden|not\s+permitted)"
    r"|\b(?:may|shall|must)\s+not\s+(?:sell|be\s+sold|be\s+used\s+(?:for|by))\b"
    r"|\b(?:personal|academic|research|educational|evaluation)\s+(?:use|purposes)\s+only"
    r"|\bnon\W?commercial\s+(?:use|purpose)|\b(?:no|not\s+for)\s+commercial\b"
    r"|\bunder\s+(?:a|the)\s+(?:proprietary|commercial)\b|commons\s+clause|\bnot\s+evil\b"
)

# Matches the German word "mit", which differs from the MIT licence name only in case.
FALSE_POSITIVES = r"\b[Mm]it(?= (?!(?i:li[cz]en|or |and ))\p{L})"

# Normalisation rules, applied in order to a lowercased sentence.
REWRITES = (
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\d.]+|(?<!\d)\.|\.(?!\d)", " "),
    (" +", " "),
    ("licenc", "licens"),
    (r"\baffero (?:gnu )?(?:general public license|gpl)", "agpl"),
    (r"\b(?:lesser|library) (?:gnu )?(?:general public license|gpl)", "lgpl"),
    (r"\bgeneral public license", "gpl"),
    (r"\bfree documentation license", "gfdl"),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bapache (?:software )?license", "apache"),
    (r"\bcreative commons (?:zero|cc0)", "cc0"),
    (r"\b(?:creative commons|cc) attribution", "cc by"),
    (r"(?<=cc by )non ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv(?:ative)?s", "nd"),
    (r"\b([234]) clause bsd", "bsd $1 clause"),
    (r"\b(?:zero clause bsd|bsd zero clause)", "0bsd"),
    (r"\bboost software license", "bsl"),
    (
        r"\bversion (\d(?:\.\d)?) of the (?:gnu )?([al]?gpl|gfdl|[me]pl|apache)\b",
        "$2 $1",
    ),
    (r" as published by the free software foundation(?: either)?", ""),
    (r"(?<=gpl|gfdl|mpl|epl|bsl|apache) ?(?:version |v ?)?(?=\d)", " "),
    (r"(?<=gpl|gfdl|mpl|epl|bsl|apache) (\d)(?![\d.])", " $1.0"),
    (r"\bor (?:at your option )?any later version", "or later"),
)

# A sentence that grants a licence by name is tagged GRANT:<NAME> for each name after the phrase,
# unless it is negated or only mentions another work's licence. Only FILLER may precede the first
# name. A QUALIFIER directly after the names, such as an unknown term in an SPDX expression, is
# tagged RESTRICTION.
GRANT = (
    r"\b(?:(?:licensed|released|distributed|available|published|provided|offered|modify it) under"
    r"|(?:modify this document|licenses this file to you) under"
    r"|subject to the terms of|governed by|license identifier)\b|^license\b"
)
NEGATION = r"\b(?:not|never|no longer|isn t) (?:\w+ )?\w+(?:ed|able) under\b"
MENTION = r"\b(?:(?:with|of) (?:any|other|another) (?:\w+ ){1,3}|(?:previously|formerly) )\w+ed under\b"
NAMES = (
    r"\b(?:(?:[al]?gpl|gfdl|mpl|epl|apache)(?: \d\.\d)?|bsd(?: [234] clause)?|0bsd|bsl 1\.0|mit|isc"
    r"|zlib|cc0|unlicense|cc by(?: nc)?(?: sa| nd)?(?: \d\.\d)?|or later)\b"
)
FILLER = (
    r"(?:the|an?|terms|and conditions|of|either|both|gnu|dual|standard|permissive|open source|new"
    r"|modified|revised|simplified|style|licenses?|international|universal|only|version|v?[\d.]+"
    r"|with (?:the )?\w+ exception)\b"
)
QUALIFIER = (
    r"^(?:with|plus|except|but|subject to|provided|no|non|not)\b"
    r"|^(?:and|or)(?: \w+){1,4} (?:\d\.\d|license|clause|terms|agreement)\b|^(?:and|or) \w+$"
    r"|^(?:and|or) licenseref\b"
)

# The heading of a full licence text is tagged TITLE:<NAME>.
TITLE = (
    r"^(?:gnu )?(?:[al]?gpl|gfdl|mpl|epl|apache) \d\.\d(?:$|(?: \d\d?)? [a-z]+ \d{4}\b)"
)

# Negative lookahead: the rest of the sentence must not restrict the permission it grants.
_UNQUALIFIED = r"(?!.*\b(?:except|excluding|only|unless|not)\b)"

# Any other sentence gets the first of these tags whose pattern matches.
SENTENCES = {
    "MIT_PERMISSION": (
        "permission is hereby granted free of charge to any person obtaining a copy"
        + _UNQUALIFIED
    ),
    "MIT_NOTICE": "copyright notice and this permission notice .{0,40}shall be included in all",
    "BOOST_PERMISSION": "permission is hereby granted free of charge to any person or organization",
    "BOOST_NOTICE": "copyright notices in the software and this entire statement",
    "ZERO_CLAUSE_PERMISSION": "software for any purpose with or without fee is hereby granted$",
    "ISC_PERMISSION": (
        "permission to use copy modify and (?:or )?distribute this software for any"
        + _UNQUALIFIED
    ),
    "BSD_PERMISSION": (
        "redistribution and use in source and binary forms with or without"
        + _UNQUALIFIED
    ),
    "BSD_SOURCE": "redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "ZLIB_PERMISSION": "permission is granted to anyone to use this software for any purpose",
    "APACHE_DEFINITION": "license shall mean the terms and conditions for use reproduction and",
    "APACHE_PERMISSION": "no charge royalty free irrevocable copyright license to reproduce",
    "APACHE_PATENTS": "irrevocable except as stated in this section patent license to make",
    "PSF_PARTIES": "this license agreement is between the python software foundation",
    "PSF_PERMISSION": "psf hereby grants licensee a nonexclusive royalty free",
    "CONTRIBUTOR_PERMISSION": "contributor hereby grants (?:you|recipient) a .{0,40}royalty free",
    "VERBATIM_COPIES": "permitted to copy and distribute verbatim copies of this license document",
    "UNLICENSE": "free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": "(?<!not )(?:dedicated to|released into|placed in|is in) the public domain",
    "AS_IS": "provided .{0,80}as is|on an as is basis|without any warranty",
    "NO_LIABILITY": "in no event (?:shall|will) .{0,120}be (?:held )?liable",
    "POINTER": "(?:obtain|have received|if) a copy of the|see the .{0,40}for (?:more|the specific)",
    "DENIED": NEGATION,
    "MENTIONED": MENTION,
    "RESERVED": "all rights reserved",
    "COPYRIGHT": r"\bcopyright (?:c |copyright )?\d{4}",
}


def _pattern_up_to(end_tag: str, start_tag: str) -> str:
    """Build a pattern matching all tags through ``end_tag``, unless ``start_tag`` recurs first."""
    return rf"(?: (?!{end_tag}|{start_tag})[^<\s]++)*+ {end_tag}"


# GNU licences end with a sample notice, which must not count as a grant.
_GNU_NOTICE = _pattern_up_to(r"GRANT:\1 GRANT:OR-LATER", "VERBATIM_COPIES")
_GNU_TEXT = rf"TITLE:((?:[AL]?GPL|GFDL)\S+)(?: COPYRIGHT| OTHER)*+ VERBATIM_COPIES(?:{_GNU_NOTICE})?"
_APACHE_TEXT = "APACHE_DEFINITION" + "".join(
    _pattern_up_to(tag, "APACHE_DEFINITION")
    for tag in ("APACHE_PERMISSION", "APACHE_PATENTS")
)

# Identifier for terms that match no known licence.
UNKNOWN_TERMS = "LicenseRef-Unknown-Terms"

# Licences defined as tag sequences. Rules apply in order and consume their matches, so an
# "or later" grant is not also matched as a single-version grant. Names follow SPDX.
RULES = (
    ("$1", _GNU_TEXT),
    ("Apache-2.0", _APACHE_TEXT),
    (
        "$1",
        r"TITLE:([ME]PL\S++)"
        + _pattern_up_to("CONTRIBUTOR_PERMISSION", "TITLE:[ME]PL"),
    ),
    ("PSF-2.0", "PSF_PARTIES PSF_PERMISSION"),
    (
        "BSD-4-Clause",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT AS_IS",
    ),
    ("BSD-3-Clause", "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT AS_IS"),
    ("BSD-2-Clause", "BSD_PERMISSION BSD_SOURCE BSD_BINARY AS_IS"),
    ("MIT", "MIT_PERMISSION MIT_NOTICE(?: AS_IS|$)"),
    ("MIT-0", "MIT_PERMISSION AS_IS"),
    ("BSL-1.0", "BOOST_PERMISSION BOOST_NOTICE(?: AS_IS|$)"),
    ("ISC", "ISC_PERMISSION AS_IS"),
    ("0BSD", "ZERO_CLAUSE_PERMISSION AS_IS"),
    ("$1-or-later", r"GRANT:((?:[AL]?GPL|GFDL)-\d\.\d) GRANT:OR-LATER"),
    ("$1-only", r"GRANT:((?:[AL]?GPL|GFDL)-\d\.\d)"),
    ("Apache$1", r"GRANT:APACHE(\S*)"),
    ("BSD-$1-Clause", r"GRANT:BSD-(\d)-CLAUSE"),
    ("CC0-1.0", "GRANT:CC0"),
    ("Zlib", "GRANT:ZLIB|AS_IS (?:NO_LIABILITY )?ZLIB_PERMISSION"),
    ("Unlicense", "(?:GRANT:)?UNLICENSE"),
    ("$1", r"GRANT:(MIT|ISC|0?BSD|BSL-1\.0|[AL]?GPL|GFDL|[ME]PL\S*|CC-BY\S*)"),
    ("LicenseRef-Public-Domain", "PUBLIC_DOMAIN"),
    (UNKNOWN_TERMS, "RESTRICTION"),
)

# Licence categories, from most to least restrictive, matched by licence name prefix.
CATEGORIES = {
    "noncommercial": "CC-BY-NC",
    "no_derivatives": "CC-BY-ND",
    "unknown": UNKNOWN_TERMS,
    "copyleft": "A?GPL|GFDL|CC-BY-SA",
    "weak_copyleft": "LGPL|MPL|EPL",
    "permissive": "MIT|ISC|0?BSD|BSL|PSF|Apache|Zlib|CC-BY",
    "public_domain": "CC0|Unlicense|LicenseRef-Public-Domain",
}


@dataclass(frozen=True)
class LicenseRules:
    """Scanner configuration. Each field defaults to this module's rules and can be overridden."""

    keywords: str = KEYWORDS
    restrictions: str = RESTRICTIONS
    lookalikes: str = FALSE_POSITIVES
    rewrites: Sequence[tuple[str, str]] = REWRITES
    grant: str = GRANT
    denial: str = NEGATION
    mention: str = MENTION
    names: str = NAMES
    filler: str = FILLER
    rider: str = QUALIFIER
    title: str = TITLE
    sentences: Mapping[str, str] = field(default_factory=SENTENCES.copy)
    rules: Sequence[tuple[str, str]] = RULES
    categories: Mapping[str, str] = field(default_factory=CATEGORIES.copy)

"""Sentence patterns and matching rules for licence detection.

Patterns are regular expressions matched against a normalised sentence: lowercased, with the
American spelling "license", no punctuation, and single spaces around words and version numbers.
"""

_GRANT = r"(?:licensed|released|distributed|available|published|provided|covered|modify it|used)"
_UNDER = rf"{_GRANT} (?:\w+ ){{0,3}}under (?:\S+ ){{0,12}}?"
_VERSION = (
    r"(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
)
_CC_BY = r"(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = r"(?:nc|non ?commercial)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w*)"
_SHARE_ALIKE = r"(?:sa|share ?alike)"

# Name pattern and published versions for each GNU licence family.
_GNU = {
    "AGPL": (r"(?:affero general public license|agpl)", ("3.0",)),
    "LGPL": (
        r"(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "GPL": (r"(?:gnu general public license|gpl)", ("2.0", "3.0")),
}

# Name patterns and published versions for the Creative Commons licence variants.
_CC_VARIANTS = {
    "CC-BY": _CC_BY,
    "CC-BY-SA": f"{_CC_BY} {_SHARE_ALIKE}",
    "CC-BY-ND": f"{_CC_BY} {_NO_DERIVATIVES}",
    "CC-BY-NC": f"{_CC_BY} {_NON_COMMERCIAL}",
    "CC-BY-NC-SA": f"{_CC_BY} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "CC-BY-NC-ND": f"{_CC_BY} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _build_versioned_pattern(name_pattern: str, version: str) -> str:
    major, minor = version.split(".")
    version_pattern = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    return f"{name_pattern} ?{_VERSION}{version_pattern}"


# Maps each SPDX identifier to a pattern for the licence name as it appears in notices.
_NAME_PATTERNS = {
    "MIT": r"mit(?= license| $| or | and )",
    "ISC": r"isc(?= license| $| or | and )",
    "Apache-2.0": _build_versioned_pattern(r"apache(?: software)?(?: license)?", "2.0"),
    "MPL-2.0": _build_versioned_pattern(r"(?:mozilla public license|mpl)", "2.0"),
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "CC0-1.0": r"(?:cc0|creative commons zero)",
    "Unlicense": r"unlicense",
    **{
        f"{family}-{version}": _build_versioned_pattern(name_pattern, version)
        for family, (name_pattern, versions) in _GNU.items()
        for version in versions
    },
    **{
        f"{family}-{version}": _build_versioned_pattern(name_pattern, version)
        for family, name_pattern in _CC_VARIANTS.items()
        for version in _CC_VERSIONS
    },
}
_GNU_LICENCES = [
    licence for licence in _NAME_PATTERNS if licence.startswith(tuple(_GNU))
]

# Maps each sentence id to a pattern for an opening or distinctive phrase of a licence text.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights_reserved": r"all rights reserved",
    "public_domain": r"(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "or_later": r"or (?:at your option )?(?:any later version|later)",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"the above copyright notice and this permission notice shall be included",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any",
    "as_is": r"(?:the|this) software is provided (?:by (?:\S+ ){1,12}?)?as is",
    "bsd_permission": r"redistribution and use in source and binary forms with or without",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "mpl_terms": r"subject to the terms of the mozilla public license v 2\.0",
    "unencumbered": r"this is free and unencumbered software",
    **{
        f"under_{licence}": rf"(?:{_UNDER}|spdx license identifier (?:\S+ ){{0,6}}?){name_pattern}"
        for licence, name_pattern in _NAME_PATTERNS.items()
    },
}

# Each rule pairs a licence with the consecutive sentence ids that identify it. Rules apply in
# order and consume the ids they match, so the longer variants of a family must come first.
RULES = (
    (
        "BSD-4-Clause",
        (
            "bsd_permission",
            "bsd_source",
            "bsd_binary",
            "bsd_advertising",
            "bsd_endorsement",
        ),
    ),
    ("BSD-3-Clause", ("bsd_permission", "bsd_source", "bsd_binary", "bsd_endorsement")),
    ("BSD-2-Clause", ("bsd_permission", "bsd_source", "bsd_binary")),
    ("MIT", ("mit_permission", "mit_condition")),
    ("MIT-0", ("mit_permission", "as_is")),
    ("ISC", ("isc_permission", "as_is")),
    ("MPL-2.0", ("mpl_terms",)),
    ("Unlicense", ("unencumbered", "public_domain")),
    *(
        (f"{licence}-or-later", (f"under_{licence}", "or_later"))
        for licence in _GNU_LICENCES
    ),
    *((f"{licence}-only", (f"under_{licence}",)) for licence in _GNU_LICENCES),
    *(
        (licence, (f"under_{licence}",))
        for licence in _NAME_PATTERNS
        if licence not in _GNU_LICENCES
    ),
    ("LicenseRef-Public-Domain", ("public_domain",)),
    ("LicenseRef-All-Rights-Reserved", ("rights_reserved",)),
)

# Substrings used to filter out unrelated sentences. Every known sentence contains at least one.
LEGAL_WORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "permission",
    "redistribution",
    "software",
    "domain",
    "under",
)

# Maps each category to a licence identifier pattern, ordered from most to least restrictive grant.
# `rights_reserved` comes last because any accompanying grant overrides it.
CATEGORIES = {
    "non_commercial": r"-NC-",
    "no_derivatives": r"-ND-",
    "copyleft": r"GPL-|^MPL-|-SA-",
    "permissive": r"^(MIT|ISC|Apache|BSD|CC-BY)",
    "public_domain": r"^(CC0|Unlicense)|Public-Domain",
    "rights_reserved": r"All-Rights-Reserved",
}

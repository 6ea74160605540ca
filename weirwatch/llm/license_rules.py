"""License sentence patterns and the ordered rules that map sentence sequences to licenses.

The patterns are taken from public license texts and their standard notices. They expect normalized
sentences: lowercase, American spelling, and all punctuation replaced by single spaces.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A regex over space-separated sentence identifiers and the license it maps to."""

    sequence: str
    license: str


# Sentences are prefiltered by these keywords, so every phrase in ``SENTENCE_PATTERNS`` must contain one.
LICENSE_KEYWORDS = (
    "licen copyright © reserved warrant permission redistribut domain under advertising"
    " subject governed later gpl unencumbered endorse provided"
).split()

_GRANT = (
    r"(?<!not )(?<!n t )(?<!never )(?<!no longer )"
    r"\b(?:(?:licensed|released|distributed|available|published|provided|shared|it|document) under"
    r"|subject to|governed by|license identifier|^license)"
    r" (?:the terms (?:and conditions )?of )?(?:either )?(?:.{1,60} (?:or|and) )?(?:the |an? )?"
)
_VERSION = (
    r"(?: license)?(?: as published by the free software foundation)?"
    r"(?:(?: either)?(?: version | ?v ?| )(\d(?: \d)?))?"
)
_COMMONS = r"(?:cc|creative commons) (?:by|attribution)"
_NONCOMMERCIAL = r"(?:nc|non ?commercial)"
_SHARE_ALIKE = r"(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w+)"
_NO_MORE_TERMS = rf"(?! (?:{_NONCOMMERCIAL}|{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)"

# Maps each license family's SPDX name to its category and the regex that matches its name in a notice.
FAMILIES = {
    "CC0": ("public-domain", r"(?:cc0|creative commons zero)"),
    "Unlicense": ("public-domain", r"unlicense"),
    "MIT": ("permissive", r"(?:mit|expat)"),
    "ISC": ("permissive", r"isc"),
    "Zlib": ("permissive", r"zlib"),
    "BSL": ("permissive", r"(?:bsl|boost software)"),
    "Apache": ("permissive", r"apache(?: software)?"),
    "BSD-2-Clause": ("permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "BSD-3-Clause": (
        "permissive",
        r"(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    "BSD-4-Clause": ("permissive", r"(?:bsd 4 clause|(?:4 clause|original) bsd)"),
    "BSD": ("permissive", r"bsd(?! \d)"),
    "CC-BY": ("permissive", rf"{_COMMONS}{_NO_MORE_TERMS}"),
    "MPL": ("weak-copyleft", r"(?:mpl|mozilla public)"),
    "EPL": ("weak-copyleft", r"(?:epl|eclipse public)"),
    "LGPL": ("weak-copyleft", r"(?:gnu )?(?:lgpl|(?:lesser|library) general public)"),
    "GPL": ("copyleft", r"(?:gnu )?(?:gpl|general public)"),
    "AGPL": ("copyleft", r"(?:gnu )?(?:agpl|affero general public)"),
    "GFDL": ("copyleft", r"(?:gnu )?(?:g?fdl|free documentation)"),
    "ODbL": ("copyleft", r"(?:odbl|open database)"),
    "CC-BY-SA": ("copyleft", rf"{_COMMONS} {_SHARE_ALIKE}"),
    "CC-BY-ND": ("restricted", rf"{_COMMONS} {_NO_DERIVATIVES}"),
    "CC-BY-NC": ("restricted", rf"{_COMMONS} {_NONCOMMERCIAL}{_NO_MORE_TERMS}"),
    "CC-BY-NC-SA": ("restricted", rf"{_COMMONS} {_NONCOMMERCIAL} {_SHARE_ALIKE}"),
    "CC-BY-NC-ND": ("restricted", rf"{_COMMONS} {_NONCOMMERCIAL} {_NO_DERIVATIVES}"),
}
_UNVERSIONED_FAMILIES = ("Unlicense", "MIT", "ISC", "Zlib", "BSD")
PUBLIC_DOMAIN = "LicenseRef-Public-Domain"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

CATEGORY_BY_FAMILY = {
    family: category for family, (category, _) in FAMILIES.items()
} | {
    PUBLIC_DOMAIN: "public-domain",
    ALL_RIGHTS_RESERVED: "proprietary",
}
# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Patterns keyed by sentence identifier. Any captured group is appended to the identifier as the version.
SENTENCE_PATTERNS = {
    f"NOTICE:{family}": _GRANT
    + name_pattern
    + ("" if family.startswith(_UNVERSIONED_FAMILIES) else _VERSION)
    + r"\b"
    for family, (_, name_pattern) in FAMILIES.items()
} | {
    "OR_LATER": r"\b(?:or (?:at your option )?(?:any )?later|gpl ?v?\d(?: \d)?\+)",
    "COPYRIGHT": r"(?:\bcopyright|©) ?(?:c |© ?)?\d{4}",
    "RIGHTS_RESERVED": r"(?<!not )\ball rights (?:are )?reserved\b",
    "DEDICATION": r"\b(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "UNENCUMBERED": r"this is free and unencumbered software",
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_KEEP_NOTICE": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "BOOST_GRANT": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "ISC_GRANT": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "ZLIB_GRANT": r"permission is granted to anyone to use this software for any purpose including commercial",
    "BSD_GRANT": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": r"redistributions of source code must retain the",
    "BSD_BINARY": r"redistributions in binary form must reproduce the",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software",
    "BSD_NO_ENDORSEMENT": r"be used to endorse or promote products derived from this software",
    "NO_WARRANTY": r"\b(?:provided .{0,60}as is|without (?:any )?warrant(?:y|ies))\b",
}
# Additional patterns a sentence must match, to avoid false positives on phrases such as "sooner or later".
CONTEXT_PATTERNS = {
    "OR_LATER": r"^or |any later|at your option|licens|gpl|fdl|general public|free documentation|under version"
}

# Rules are applied in priority order. Sentences consumed by one rule cannot match later rules.
RULES = (
    LicenseRule(
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING(?: OTHER)? BSD_NO_ENDORSEMENT",
        "BSD-4-Clause",
    ),
    LicenseRule("BSD_GRANT BSD_SOURCE BSD_BINARY BSD_NO_ENDORSEMENT", "BSD-3-Clause"),
    LicenseRule("BSD_GRANT BSD_SOURCE BSD_BINARY", "BSD-2-Clause"),
    LicenseRule("BSD_GRANT", "BSD"),
    LicenseRule("MIT_GRANT MIT_KEEP_NOTICE", "MIT"),
    LicenseRule("MIT_GRANT NO_WARRANTY", "MIT-0"),
    LicenseRule("MIT_GRANT", "MIT"),
    LicenseRule("BOOST_GRANT", "BSL-1.0"),
    LicenseRule("ISC_GRANT", "ISC"),
    LicenseRule("ZLIB_GRANT", "Zlib"),
    LicenseRule("UNENCUMBERED DEDICATION", "Unlicense"),
    LicenseRule("DEDICATION", PUBLIC_DOMAIN),
    LicenseRule(r"NOTICE:((?:[AL]?GPL|GFDL)-\S+) OR_LATER", "$1-or-later"),
    LicenseRule(r"NOTICE:((?:[AL]?GPL|GFDL)-\S+)", "$1-only"),
    LicenseRule(r"NOTICE:(\S+)", "$1"),
    # Boilerplate "All rights reserved" on a copyright line does not override the license that follows it.
    LicenseRule(r"COPYRIGHT RIGHTS_RESERVED <(\S+)>", "$1"),
    LicenseRule("RIGHTS_RESERVED", ALL_RIGHTS_RESERVED),
)

"""Sentence patterns and matching rules for detecting common licences and notices.

Patterns apply to normalised sentences: lowercased, with ``license`` spelled with an s, and with all punctuation
except the dots in version numbers replaced by single spaces.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Identifier for phrases such as "licensed under", which distinguish a licence declaration from a mere mention.
GRANT = "grant"


class LicenceRule(NamedTuple):
    """Detects ``licence`` when the identifiers in ``sentences`` occur consecutively. ``?`` marks an optional one."""

    licence: str
    category: str
    sentences: str


# GNU licences as (identifier, full name pattern, category, versions).
_GNU_LICENCES = (
    ("AGPL", "affero general public license", "copyleft", ("3.0",)),
    (
        "LGPL",
        "(?:lesser|library) general public license",
        "weak_copyleft",
        ("2.0", "2.1", "3.0"),
    ),
    (
        "GPL",
        "(?<!affero |lesser |library )general public license",
        "copyleft",
        ("2.0", "3.0"),
    ),
)
# Creative Commons licences: the category of each combination of terms, each term's full name pattern, and versions.
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}
_CC_TERMS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:ative)?s",
    "SA": "share ?alike",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _cc_name_pattern(terms: str) -> str:
    terms_pattern = " ".join(
        f"(?:{term.lower()}|{_CC_TERMS[term]})" for term in terms.split("-")
    )
    return f"(?:cc|creative commons) {terms_pattern}(?! (?:nc |nd |sa |non ?commercial|no ?deriv|share ?alike))"


# Licences declared by name, mapped to (name pattern, category, versions).
_NAMED_LICENCES = {
    "MIT": ("mit|expat", "permissive", ()),
    "ISC": ("isc", "permissive", ()),
    "Zlib": ("zlib", "permissive", ()),
    "BSD-2-Clause": ("bsd 2 clause|(?:2 clause|simplified) bsd", "permissive", ()),
    "BSD-3-Clause": (
        "bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
        "permissive",
        (),
    ),
    "Apache": ("apache", "permissive", ("1.1", "2.0")),
    "BSL": ("bsl|boost software license", "permissive", ("1.0",)),
    "MPL": ("mpl|mozilla public license", "weak_copyleft", ("1.1", "2.0")),
    "EPL": ("epl|eclipse public license", "weak_copyleft", ("1.0", "2.0")),
    "Unlicense": ("unlicense", "public_domain", ()),
    "CC0-1.0": ("cc0|creative commons zero", "public_domain", ()),
    **{
        name: (f"{name.lower()}|{pattern}", category, versions)
        for name, pattern, category, versions in _GNU_LICENCES
    },
    **{
        f"CC-{terms}": (_cc_name_pattern(terms), category, _CC_VERSIONS)
        for terms, category in _CC_CATEGORIES.items()
    },
}
_VERSIONS = sorted(
    {version for _, _, versions in _NAMED_LICENCES.values() for version in versions}
)


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}\.{minor}" + (
        f"|(?:version|v|[al]?gpl|apache|mpl) {major}" if minor == "0" else ""
    )


# Maps sentence identifiers to regex patterns. The wording comes from the published licence texts.
SENTENCE_PATTERNS = {
    GRANT: "(?<!(?:not|never|n t|no longer)(?: be| been)? )"
    "(?:(?:re)?licensed|released|distributed|published|available|provided|modify it) under"
    "|(?:subject to the terms of|governed by) (?:the|an?)|spdx license identifier|(?<=^ )license",
    "or-later": "or later|any later version",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction",
    "mit-notice": "the above copyright notice and this permission notice (?:including the next paragraph )?shall be "
    "included in all copies or substantial portions of the software",
    "good-not-evil": "the software shall be used for good not evil",
    "as-is": "(?:the|this) software is provided (?:by .{1,120} )?as is",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or "
    "without fee is hereby granted",
    "isc-notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose including commercial "
    "applications and to alter it and redistribute it freely",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "unencumbered": "this is free and unencumbered software",
    "public-domain": "(?<!(?:not|never) )(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "rights-reserved": "all rights reserved",
    **{f"name:{name}": pattern for name, (pattern, _, _) in _NAMED_LICENCES.items()},
    **{f"version:{version}": _version_pattern(version) for version in _VERSIONS},
}

# Every sentence a rule can match contains one of these keywords, so other sentences can skip normalisation.
PREFILTER_KEYWORDS = (
    "licen",
    "under",
    "governed",
    "terms",
    "rights",
    "permission",
    "redistribut",
    "software",
    "domain",
)


def _build_declaration_rules(
    name: str, category: str, versions: tuple[str, ...]
) -> list[LicenceRule]:
    """Build the rules for a licence declared by name, with the most specific first and the unversioned rule last."""
    suffixes = (
        {" or-later": "-or-later", "": "-only"} if name.endswith("GPL") else {"": ""}
    )
    versioned_rules = [
        LicenceRule(
            f"{name}-{version}{suffix}",
            category,
            f"{GRANT} name:{name} version:{version}{qualifier}",
        )
        for version in versions
        for qualifier, suffix in suffixes.items()
    ]
    return [*versioned_rules, LicenceRule(name, category, f"{GRANT} name:{name}")]


# In order of precedence: each rule consumes the sentences it matches, so later rules can't match them again.
RULES = (
    LicenceRule("JSON", "permissive", "mit-permission mit-notice good-not-evil as-is"),
    LicenceRule("MIT", "permissive", "mit-permission mit-notice as-is"),
    LicenceRule("MIT-0", "permissive", "mit-permission as-is"),
    LicenceRule("ISC", "permissive", "isc-permission isc-notice as-is?"),
    LicenceRule("0BSD", "permissive", "isc-permission as-is"),
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement as-is?",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-permission bsd-source bsd-binary bsd-endorsement as-is?",
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", "bsd-permission bsd-source bsd-binary as-is"
    ),
    LicenceRule("Zlib", "permissive", "zlib-permission zlib-origin"),
    LicenceRule("Unlicense", "public_domain", "unencumbered public-domain"),
    *(
        rule
        for name, (_, category, versions) in _NAMED_LICENCES.items()
        for rule in _build_declaration_rules(name, category, versions)
    ),
    LicenceRule("Public-Domain", "public_domain", "public-domain"),
    LicenceRule("All-Rights-Reserved", "reserved", "rights-reserved"),
)

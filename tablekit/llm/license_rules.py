"""Default sentence patterns and rules for licence detection."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """An SPDX id, its category, and the consecutive sentence ids to match (``?`` = optional)."""

    license: str
    category: str
    sentences: str


# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public-domain")

# A lowercased sentence is only matched against the patterns if a word starts with one of these.
KEYWORDS = (
    "licen",
    "unlicense",
    "unencumbered",
    "copyright",
    "reserved",
    "hereby",
    "redistribut",
    "warrant",
    "liable",
    "endorse",
    "commons",
    "domain",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "agpl",
    "lgpl",
)
# An unrecognised sentence is reported as an unknown legal sentence if it matches this pattern.
LEGAL_WORDS_PATTERN = r"\b(?:licens|redistribut|warrant[yi]|[al]?gpl)"

# Substitutions that normalise spelling and phrasing, applied in order after stripping punctuation.
EQUIVALENT_PHRASES = {
    r"\blicenc": "licens",
    r"\b(?:released|distributed|published|provided|available|offered) under\b": "licensed under",
    r"\bspdx license identifier\b": "licensed under",
    r"\bunder (?:the terms (?:and conditions )?of )?(?:the |an? )?": "under ",
    r"\b(?:gnu )?affero general public license\b": "agpl",
    r"\b(?:gnu )?(?:lesser|library) general public license\b": "lgpl",
    r"\b(?:gnu )?general public license\b": "gpl",
    r"\bgnu (?=[al]?gpl)": "",
    r"\bcreative commons\b": "cc",
    r"\bcc attribution\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bno ?deriv(?:ative)?s\b": "nd",
    r"\bshare ?alike\b": "sa",
    r"(?: version |(?: |(?<=gpl))v ?)(?=\d)": " ",
    r"(?<=\d)\.0\b": "",
    r"(?<=\d)\+": " or later",
    r"\b(?:of the license )?or (?:at your option )?any later version\b": "or later",
}

# Negated statements, such as "not licensed under", do not count as grants.
NEGATION_PATTERN = r"\b(?:not|never|no longer) (?:be |been )?licensed under\b"

# Licence families and their versions, in SPDX notation.
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_CC_VERSIONS = ("2.0", "3.0", "4.0")
_CC_CATEGORIES = {
    "CC-BY": "permissive",
    "CC-BY-SA": "copyleft",
    "CC-BY-ND": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC-ND": "restricted",
}
_GNU_LICENSES = [
    (name, version) for name, versions in _GNU_VERSIONS.items() for version in versions
]
_CC_LICENSES = [(name, version) for name in _CC_CATEGORIES for version in _CC_VERSIONS]
_GRANT_PATTERN = "(?:under|license)"
_PUBLISHER_PATTERN = (
    "(?: license)?(?: as published by the free software foundation)?(?: either)?"
)


def _name_to_pattern(name: str) -> str:
    """Convert a licence name or version to a regex that matches it in a normalised sentence."""
    return name.lower().replace("-", " ").removesuffix(".0").replace(".", r"\.")


# Maps each known sentence id to the regex that detects it in a normalised sentence.
SENTENCE_PATTERNS = {
    "all-rights-reserved": "all rights reserved",
    "mit-name": f"{_GRANT_PATTERN} mit|^(?:the )?mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice shall be included in all copies",
    "mit-as-is": "software is provided as is without warranty of any kind",
    "isc-name": f"{_GRANT_PATTERN} isc",
    "isc-grant": "distribute this software for any purpose with or without fee is hereby granted",
    "bsd-2-name": f"{_GRANT_PATTERN} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd-3-name": f"{_GRANT_PATTERN} (?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "used to endorse or promote products derived from this software",
    "bsd-as-is": "as is and any express(?:ed)? or implied warranties",
    "no-liability": "in no event shall .{1,100} be liable",
    "apache-2-name": f"{_GRANT_PATTERN} apache(?: software)?(?: license)? 2",
    "apache-copy": "you may obtain a copy of the license",
    "apache-as-is": "on an as is basis without warranties or conditions of any kind",
    "apache-see": "see the license for the specific language governing permissions",
    "mpl-2-name": f"(?:{_GRANT_PATTERN}|terms of the) (?:mozilla public license|mpl) 2",
    "cc0-name": f"{_GRANT_PATTERN} (?:cc )?(?:cc0|cc zero)|cc0 1",
    "unlicense": f"{_GRANT_PATTERN} unlicense|free and unencumbered software",
    "public-domain": "(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    **{
        f"{name}-{version}".lower(): f"{_GRANT_PATTERN} {_name_to_pattern(name)}{_PUBLISHER_PATTERN} {_name_to_pattern(version)}"
        for name, version in _GNU_LICENSES
    },
    "or-later": r"[\d.]+ or later",
    "gnu-no-warranty": "in the hope that it will be useful but without any warranty",
    "gnu-see": "see the [al]?gpl for more details",
    "gnu-copy": "you should have received a copy of the [al]?gpl",
    **{
        f"{name}-{version}".lower(): f"{_name_to_pattern(name)}(?: license)? {_name_to_pattern(version)}"
        for name, version in _CC_LICENSES
    },
}


def _make_software_rule(license: str, category: str, sentences: str) -> LicenseRule:
    """Build a software licence rule that also consumes a leading "all rights reserved", if any."""
    return LicenseRule(license, category, f"all-rights-reserved? {sentences.lower()}")


# The first matching rule consumes its sentences, so the longer of two related rules comes first.
RULES = (
    _make_software_rule(
        "BSD-3-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-endorse"
    ),
    _make_software_rule(
        "BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary"
    ),
    _make_software_rule("BSD-3-Clause", "permissive", "bsd-3-name"),
    _make_software_rule("BSD-2-Clause", "permissive", "bsd-2-name"),
    _make_software_rule("MIT", "permissive", "mit-grant mit-notice mit-as-is?"),
    _make_software_rule("MIT-0", "permissive", "mit-grant mit-as-is"),
    _make_software_rule("MIT", "permissive", "mit-name"),
    _make_software_rule("ISC", "permissive", "isc-grant"),
    _make_software_rule("ISC", "permissive", "isc-name"),
    _make_software_rule("Apache-2.0", "permissive", "apache-2-name"),
    _make_software_rule("MPL-2.0", "copyleft", "mpl-2-name"),
    *(
        _make_software_rule(
            f"{name}-{version}-{scope}", "copyleft", f"{name}-{version} {suffix}"
        )
        for name, version in _GNU_LICENSES
        for scope, suffix in (("or-later", "or-later"), ("only", ""))
    ),
    *(
        LicenseRule(
            f"{name}-{version}", _CC_CATEGORIES[name], f"{name}-{version}".lower()
        )
        for name, version in _CC_LICENSES
    ),
    LicenseRule("CC0-1.0", "public-domain", "cc0-name public-domain?"),
    LicenseRule("Unlicense", "public-domain", "unlicense public-domain?"),
    LicenseRule("LicenseRef-public-domain", "public-domain", "public-domain"),
    LicenseRule("LicenseRef-all-rights-reserved", "proprietary", "all-rights-reserved"),
)

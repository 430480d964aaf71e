"""Sentence patterns found in licence notices, and the rules that map sentence sequences to licences.

Patterns are matched against normalised text: lower case, American spelling, punctuation replaced by single spaces
(except dots in numbers), and `v2` expanded to `version 2`.
"""

from typing import NamedTuple

# Prefilter: a sentence without any of these keywords is not legal text and skips pattern matching.
LEGAL_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "rights",
        "warrant",
        "liab",
        "permission",
        "redistribut",
        "public domain",
    ),
    *(
        "free software",
        "creative commons",
        "cc by",
        "cc-by",
        "cc0",
        "gpl",
        "advertising",
        "misrepresent",
    ),
    *("rechte", "droits", "derechos"),
)

_CC_BY = r"\b(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = "(?:sa|share ?alike)"
_GPL = r"(?:general public license|\bgpl)"
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v)?"
)
_OR_LATER = r"(?:\.0)?(?: of the license)? or (?:at your option )?(?:any )?later"
_AGPL = r"(?:affero general public license|\bagpl)"
_LGPL = r"(?:(?:lesser|library) general public license|\blgpl)"
_ISC_GRANT = "permission to use copy modify and (?:or )?distribute this software for any purpose with or without"
_LICENCE_NAME_PREFIX = "(?:under(?: the(?: terms of the)?)?|license(?: identifier)?) "

# Maps each sentence identifier to a pattern taken from the licence text or its standard notice.
# The first match is used, so more specific patterns come first.
SENTENCE_PATTERNS = {
    "denial": r"\b(?:not|never|no longer) (?:be |been )?(?:licensed|released|distributed|in the public domain)",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_notice": "the copyright notices in the software and this entire statement",
    "isc_grant": f"{_ISC_GRANT} fee is hereby granted provided that",
    "bsd0_grant": f"{_ISC_GRANT} fee is hereby granted$",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "unlicense": rf"free and unencumbered software released into the public domain|{_LICENCE_NAME_PREFIX}unlicense\b",
    "pointer": "you should have received a copy|you may obtain a copy|license for (?:more details|the specific)",
    "agpl3_later": f"{_AGPL}{_VERSION}3{_OR_LATER}",
    "agpl3": rf"{_AGPL}{_VERSION}3\b",
    "lgpl3_later": f"{_LGPL}{_VERSION}3{_OR_LATER}",
    "lgpl3": rf"{_LGPL}{_VERSION}3\b",
    "lgpl2_later": rf"{_LGPL}{_VERSION}2\.1{_OR_LATER}",
    "lgpl2": rf"{_LGPL}{_VERSION}2\.1\b",
    "other_gnu": r"(?:affero|lesser|library) general public license|\b[al]gpl",
    "gpl3_later": f"{_GPL}{_VERSION}3{_OR_LATER}",
    "gpl3": rf"{_GPL}{_VERSION}3\b",
    "gpl2_later": f"{_GPL}{_VERSION}2{_OR_LATER}",
    "gpl2": rf"{_GPL}{_VERSION}2\b",
    "gpl": rf"{_LICENCE_NAME_PREFIX}(?:gnu )?{_GPL}",
    "apache2": rf"apache (?:software )?license (?:version )?2\b|{_LICENCE_NAME_PREFIX}apache (?:version )?2\b",
    "mpl2": r"(?:mozilla public license|\bmpl) (?:version )?2\b",
    "epl2": r"(?:eclipse public license|\bepl) (?:version )?2\b",
    "gfdl": r"gnu free documentation license|\bgfdl\b",
    "odbl": r"open database license|\bodbl\b",
    "mit": rf"{_LICENCE_NAME_PREFIX}mit\b|^(?:the )?mit license(?: mit)?$|\bmit licensed",
    "isc": rf"{_LICENCE_NAME_PREFIX}isc\b|^(?:the )?isc license$",
    "bsd3": r"\bbsd 3 clause|\b(?:3 clause|new|modified) bsd",
    "bsd2": r"\bbsd 2 clause|\b(?:2 clause|simplified) bsd",
    "cc_by_nc_nd": rf"{_CC_BY} {_NC} {_ND}\b",
    "cc_by_nc_sa": rf"{_CC_BY} {_NC} {_SA}\b",
    "cc_by_nc": rf"{_CC_BY} {_NC}\b",
    "cc_by_nd": rf"{_CC_BY} {_ND}\b",
    "cc_by_sa": rf"{_CC_BY} {_SA}\b",
    "cc_by": rf"{_CC_BY}\b",
    "cc0": r"\bcc0\b|creative commons zero",
    "public_domain": "(?:released into|dedicated to|placed in|is in) the public domain",
    "rights_reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    "no_warranty": r"(?:provided|distributed) .{0,60}\bas is\b|without any warranty",
    "no_liability": "in no event shall .{0,80}be liable",
    "copyright": r"^copyright (?:c |[0-9]{4})",
}

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)


class LicenceRule(NamedTuple):
    """A licence and the ordered identifiers of the `sentences` that grant it.

    A `fallback` rule applies only if no earlier rule has matched.
    """

    licence: str
    category: str
    sentences: tuple[str, ...]
    fallback: bool = False


# Evaluated in order. A match consumes its sentences, so a shorter licence contained in a longer one is not reported.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"),
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary")
    ),
    LicenceRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenceRule("MIT-0", "permissive", ("mit_grant", "no_warranty")),
    LicenceRule("ISC", "permissive", ("isc_grant", "no_warranty")),
    LicenceRule("0BSD", "permissive", ("bsd0_grant", "no_warranty")),
    LicenceRule("BSL-1.0", "permissive", ("boost_grant", "boost_notice")),
    LicenceRule("Zlib", "permissive", ("zlib_grant", "zlib_origin", "zlib_altered")),
    LicenceRule("AGPL-3.0-or-later", "copyleft", ("agpl3_later",)),
    LicenceRule("LGPL-3.0-or-later", "copyleft", ("lgpl3_later",)),
    LicenceRule("LGPL-2.1-or-later", "copyleft", ("lgpl2_later",)),
    LicenceRule("GPL-3.0-or-later", "copyleft", ("gpl3_later",)),
    LicenceRule("GPL-2.0-or-later", "copyleft", ("gpl2_later",)),
    LicenceRule("AGPL-3.0", "copyleft", ("agpl3",)),
    LicenceRule("LGPL-3.0", "copyleft", ("lgpl3",)),
    LicenceRule("LGPL-2.1", "copyleft", ("lgpl2",)),
    LicenceRule("GPL-3.0", "copyleft", ("gpl3",)),
    LicenceRule("GPL-2.0", "copyleft", ("gpl2",)),
    LicenceRule("MPL-2.0", "copyleft", ("mpl2",)),
    LicenceRule("EPL-2.0", "copyleft", ("epl2",)),
    LicenceRule("GFDL", "copyleft", ("gfdl",)),
    LicenceRule("ODbL", "copyleft", ("odbl",)),
    LicenceRule("Apache-2.0", "permissive", ("apache2",)),
    LicenceRule("MIT", "permissive", ("mit",)),
    LicenceRule("ISC", "permissive", ("isc",)),
    LicenceRule("BSD-3-Clause", "permissive", ("bsd3",)),
    LicenceRule("BSD-2-Clause", "permissive", ("bsd2",)),
    LicenceRule("CC-BY-NC-ND", "noncommercial", ("cc_by_nc_nd",)),
    LicenceRule("CC-BY-NC-SA", "noncommercial", ("cc_by_nc_sa",)),
    LicenceRule("CC-BY-NC", "noncommercial", ("cc_by_nc",)),
    LicenceRule("CC-BY-ND", "no_derivatives", ("cc_by_nd",)),
    LicenceRule("CC-BY-SA", "copyleft", ("cc_by_sa",)),
    LicenceRule("CC-BY", "permissive", ("cc_by",)),
    LicenceRule("CC0-1.0", "public_domain", ("cc0",)),
    LicenceRule("Unlicense", "public_domain", ("unlicense",)),
    LicenceRule("GPL", "copyleft", ("gpl",)),
    LicenceRule("Public-Domain", "public_domain", ("public_domain",), fallback=True),
    LicenceRule(
        "All-Rights-Reserved", "proprietary", ("rights_reserved",), fallback=True
    ),
)

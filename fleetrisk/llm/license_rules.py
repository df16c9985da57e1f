"""Licence matching rules: equivalent phrases, known sentences, and the sentence sequences that identify a licence.

Patterns match normalised sentences: lower case, with all punctuation except version dots replaced by single spaces.
"""

# Prefilter substrings: a legal sentence must contain one of these, so texts with none are skipped. The check runs
# before normalisation, so every spelling of a known sentence must contain a hint, and no hint may span two words.
HINTS = (
    "licen copyright reserved distribut released permission warrant liab domain advertis misrepresent "
    "available subject apache gpl gfdl safest copied undump plainly"
).split()

# Marks an unrecognised sentence as legal text, which then interrupts a sequence. Matched before normalisation.
LEGAL_KEYWORD_PATTERN = r"\b(?:licen[sc]|copyright|redistribut|warrant(?:y|ies)|liab(?:le|ility)|permission\W++is)"

# Short names of versioned licence families. GNU licences may also allow later versions.
_GNU_FAMILIES = ("gpl", "lgpl", "agpl", "gfdl")
_OTHER_FAMILIES = {
    name.lower(): name for name in ("Apache", "Artistic", "CDDL", "EPL", "EUPL", "MPL")
}
_FAMILY = "|".join([*_GNU_FAMILIES, *_OTHER_FAMILIES])

# Word replacements for meaningful punctuation, as in "GPL-2.0+" or a field such as "License: MIT".
SYMBOL_REPLACEMENTS = (
    (r"(?<=\d)\+", " or later "),
    (
        rf'\blicen[sc]e"?:(?=[ "]{{0,9}}(?:mit|isc|0?bsd|gnu|cc|zlib|unlicen|{_FAMILY}))',
        "licensed under ",
    ),
)

# Spelling variants and their canonical forms, applied in this order.
EQUIVALENT_PHRASES = (
    (r"licenc", "licens"),
    (r"\b(?:gnu )?affero general public license\b", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) general public license\b", "lgpl"),
    (r"\b(?:gnu )?general public license\b", "gpl"),
    (r"\b(?:gnu )?free documentation license\b", "gfdl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\beuropean union public license\b", "eupl"),
    (r"\bcommon development and distribution license\b", "cddl"),
    (r"\bartistic license\b", "artistic"),
    (r"\bapache (?:software )?license\b", "apache"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"\b(?:version|ver|v) ?(?=\d)", "version "),
    (rf"\b({_FAMILY}) (?=\d\b)", "$1 version "),
    (r"\bversion (\d)(?![.\d])", "version $1.0"),
    (rf"\b(version \d\.\d) of the ({_FAMILY})\b", "$2 $1"),
    (
        r"\b(?:(?:licensed|released|distributed|available) under|spdx license identifier)\b",
        "licensed under",
    ),
    (r"\b(mit|isc|[al]?gpl) licensed\b(?! under)", "licensed under $1"),
    (r"\b(?:(?:is|are|was|were)n t|no longer|never)\b", "not"),
    (r"\bredistribute it and or modify it under\b", "licensed under"),
    (
        r"\bgranted to copy distribute and or modify this document under\b",
        "licensed under",
    ),
    (r"\bsubject to the (?:terms of the )?(?=(?:mpl|cddl)\b)", "licensed under "),
)

_GRANT = r"(?<!not )licensed under .{0,60}?\b"
# If a sentence names several licences, a version and its "or later" apply to the nearest preceding name.
_VERSION = rf"\b(?:(?!\b(?:{_FAMILY})\b).){{0,70}}?\bversion (\d\.\d)"
_OR_LATER = rf"(?:(?!\b(?:{_FAMILY}|only|not?)\b).){{0,45}}\blater\b"
_CC_VERSION = r"(?:license )?(?:version )?(\d\.\d)"
_CC_TERMS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")

# (identifier, pattern) for each known sentence. ``$1`` in an identifier refers to the pattern's capture group.
KNOWN_SENTENCES = (
    ("copyright", r"\bcopyright (?:c )?\d{4}"),
    ("rights-reserved", r"\ball rights reserved\b"),
    ("mit-named", _GRANT + r"mit\b(?! 0\b)"),
    ("mit-0-named", _GRANT + r"mit 0\b"),
    (
        "mit-grant",
        r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    ),
    (
        "mit-notice",
        r"\babove copyright notice and this permission notice shall be included\b",
    ),
    ("isc-named", _GRANT + r"isc\b"),
    (
        "isc-grant",
        r"\bpermission to use copy modify and (?:or )?distribute this software for any purpose with or with",
    ),
    (
        "isc-notice",
        r"\babove copyright notice and this permission notice appear in all copies\b",
    ),
    ("0bsd-named", _GRANT + r"0bsd\b"),
    ("bsd-named/$1", _GRANT + r"bsd ([234]) clause\b"),
    ("bsd-named/$1", _GRANT + r"([234]) clause bsd\b"),
    (
        "bsd-grant",
        r"\bredistribution and use in source and binary forms with or without modification are permitted\b",
    ),
    ("bsd-source", r"\bredistributions of source code must retain\b"),
    ("bsd-binary", r"\bredistributions in binary form must reproduce\b"),
    (
        "bsd-advertising",
        r"\ball advertising materials mentioning features or use of this software\b",
    ),
    (
        "bsd-endorsement",
        r"\bto endorse or promote products derived from this software without .{0,30}permission\b",
    ),
    *[(f"{family}-grant/$1", _GRANT + family + _VERSION) for family in _OTHER_FAMILIES],
    ("apache-title/$1", r"\bapache version (\d\.\d) january 2004\b"),
    (
        "apache-copyright-grant",
        r"\bhereby grants to you a perpetual .{0,70}irrevocable copyright license\b",
    ),
    (
        "apache-patent-grant",
        r"\bhereby grants to you a perpetual .{0,110}patent license\b",
    ),
    *[(f"{family}-named", _GRANT + family + r"\b") for family in _GNU_FAMILIES],
    *[("gnu-version/$1", _GRANT + family + _VERSION) for family in _GNU_FAMILIES],
    *[("or-later", _GRANT + family + _VERSION + _OR_LATER) for family in _GNU_FAMILIES],
    *[
        (
            f"{family}-title/$1",
            rf"\b{family} version (\d\.\d) (?:\d+ )?[a-z]+ \d{{4}}\b",
        )
        for family in _GNU_FAMILIES
    ],
    (
        "gnu-verbatim",
        r"\bpermitted to copy and distribute verbatim copies of this license document\b",
    ),
    ("gnu-how-to-apply", r"\bsafest to attach them to the start of each source file\b"),
    ("gnu-how-to-apply", r"\bto use this license in a document you have written\b"),
    (
        "artistic-intent",
        r"\bstate the conditions under which a package may be copied\b",
    ),
    ("artistic-images", r"\bvia the so called undump or unexec methods\b"),
    (
        "artistic-aggregation",
        r"\baggregation of this package with a commercial distribution is always permitted\b",
    ),
    ("boost-named", _GRANT + r"(?:boost software license|bsl 1\.0)\b"),
    (
        "boost-grant",
        r"\bpermission is hereby granted free of charge to any person or organization obtaining a copy\b",
    ),
    (
        "boost-notice",
        r"\bcopyright notices in the software and this entire statement\b",
    ),
    ("zlib-named", _GRANT + r"zlib\b"),
    (
        "zlib-grant",
        r"\bpermission is granted to anyone to use this software for any purpose including commercial\b",
    ),
    ("zlib-origin", r"\borigin of this software must not be misrepresented\b"),
    ("zlib-alterations", r"\baltered source versions must be plainly marked as such\b"),
    (
        "zlib-notice",
        r"\bthis notice may not be removed or altered from any source distribution\b",
    ),
    (
        "psf-parties",
        r"\bthis license agreement is between the python software foundation\b",
    ),
    (
        "psf-grant",
        r"\bpsf hereby grants licensee a nonexclusive royalty free world wide license\b",
    ),
    *[
        (f"cc-{terms.replace(' ', '-')}/$1", _GRANT + rf"cc {terms} {_CC_VERSION}")
        for terms in _CC_TERMS
    ],
    ("cc0-grant", _GRANT + r"cc0\b"),
    ("unlicense-named", _GRANT + r"unlicense\b"),
    (
        "unlicense-grant",
        r"\bfree and unencumbered software released into the public domain\b",
    ),
    (
        "public-domain",
        r"(?<!not )\b(?:released into|placed in|dedicated to|is in) the public domain\b",
    ),
    (
        "no-warranty",
        r"\b(?:as is (?:basis )?without warrant|as is and .{0,40}warranties|without any warranty)",
    ),
    ("no-liability", r"\bin no event shall .{0,80}\bliable\b"),
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Sentences that grant no rights and make up the body of a long licence.
BODY_SENTENCES = ("unknown", "copyright", "no-warranty", "no-liability")

_GNU_HEAD = "title/* copyright? gnu-verbatim"
# A full GNU licence may mention itself or another GNU licence, and end with a sample notice. Neither is a new grant.
_GNU_BODY = "... agpl-named? lgpl-named? gpl-named? gnu-version/*? ... gnu-how-to-apply ... {}-named gnu-version/* or-later"

# (licence name, sentence sequence) pairs, using SPDX names where available. ``?`` marks an optional sentence, ``*``
# matches a version and ``...`` any number of body sentences. If several rules match at one position, the first is used.
LICENSE_RULES = (
    (
        "BSD-4-Clause",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement no-warranty no-liability?",
    ),
    (
        "BSD-3-Clause",
        "bsd-grant bsd-source bsd-binary bsd-endorsement no-warranty no-liability?",
    ),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary no-warranty no-liability?"),
    ("BSD-$1-Clause", "bsd-named/*"),
    ("MIT", "mit-grant mit-notice no-warranty no-liability?"),
    ("MIT-0", "mit-grant no-warranty no-liability?"),
    ("MIT", "mit-named"),
    ("MIT-0", "mit-0-named"),
    ("ISC", "isc-grant isc-notice no-warranty no-liability?"),
    ("0BSD", "isc-grant no-warranty no-liability?"),
    ("ISC", "isc-named"),
    ("0BSD", "0bsd-named"),
    *[(f"{name}-$1", f"{family}-grant/*") for family, name in _OTHER_FAMILIES.items()],
    ("Apache-$1", "apache-title/* ... apache-copyright-grant ... apache-patent-grant"),
    *[
        (
            f"{family.upper()}-$1-only",
            f"{family}-{_GNU_HEAD} {_GNU_BODY.format(family)}",
        )
        for family in _GNU_FAMILIES
    ],
    *[
        (f"{family.upper()}-$1-only", f"{family}-{_GNU_HEAD}")
        for family in _GNU_FAMILIES
    ],
    *[
        (f"{family.upper()}-$1-or-later", f"{family}-named gnu-version/* or-later")
        for family in _GNU_FAMILIES
    ],
    *[
        (f"{family.upper()}-$1-only", f"{family}-named gnu-version/*")
        for family in _GNU_FAMILIES
    ],
    *[
        (f"LicenseRef-{family.upper()}-Unversioned", f"{family}-named")
        for family in _GNU_FAMILIES
    ],
    (
        "Artistic-1.0-Perl",
        "artistic-intent ... artistic-images ... artistic-aggregation ... bsd-endorsement",
    ),
    (
        "Artistic-1.0-cl8",
        "artistic-intent ... artistic-aggregation ... bsd-endorsement",
    ),
    ("Artistic-1.0", "artistic-intent ... bsd-endorsement"),
    ("BSL-1.0", "boost-grant boost-notice no-warranty no-liability?"),
    ("BSL-1.0", "boost-named"),
    ("Zlib", "zlib-grant zlib-origin zlib-alterations zlib-notice"),
    ("Zlib", "zlib-named"),
    ("PSF-2.0", "psf-parties psf-grant"),
    *[
        (f"CC-{terms.upper().replace(' ', '-')}-$1", f"cc-{terms.replace(' ', '-')}/*")
        for terms in _CC_TERMS
    ],
    ("CC0-1.0", "cc0-grant"),
    ("Unlicense", "unlicense-grant public-domain?"),
    ("Unlicense", "unlicense-named"),
    ("LicenseRef-Public-Domain", "public-domain"),
    (ALL_RIGHTS_RESERVED, "copyright? rights-reserved"),
)

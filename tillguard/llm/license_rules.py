"""Signature rules for detecting licence notices.

A pattern is a regular expression over a text's words, lower-cased and joined by single spaces, so that
punctuation, line breaks and comment markers are ignored. It matches whole words only, and ``_`` is a
wildcard for any single word. Its keyword is a word that every match contains, used as a prefilter.
"""

from collections.abc import Iterator
from typing import NamedTuple

# Priorities, from the weakest evidence to the strongest.
MENTION, NAME, VERSION, WORDING, IDENTIFIER = range(1, 6)


class Signature(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str


# Generic phrases found in most notices of each type.
KEY_PHRASES = (
    Signature("cc-by", MENTION, "cc", "cc by"),
    Signature("gpl", MENTION, "general", "general public license"),
    Signature("reserved", MENTION, "reserved", "all rights reserved"),
)

# Versioned licences: (label, keyword, full-name pattern, abbreviation, versions).
VERSIONED_LICENSES = (
    (
        "gpl",
        "general",
        "(gnu )?general public licen[cs]e",
        "gpl",
        ("1.0", "2.0", "3.0"),
    ),
    (
        "lgpl",
        "general",
        "(gnu )?(lesser|library) general public licen[cs]e",
        "lgpl",
        ("2.0", "2.1", "3.0"),
    ),
    (
        "agpl",
        "affero",
        "(gnu )?affero (general public licen[cs]e|gpl)",
        "agpl",
        ("1.0", "3.0"),
    ),
    (
        "gfdl",
        "documentation",
        "(gnu )?free documentation licen[cs]e",
        "gfdl",
        ("1.1", "1.2", "1.3"),
    ),
    ("apache", "apache", "apache (software )?licen[cs]e", None, ("1.0", "1.1", "2.0")),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "mpl", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", "eclipse public licen[cs]e", "epl", ("1.0", "2.0")),
    (
        "cddl",
        "development",
        "common development and distribution licen[cs]e",
        "cddl",
        ("1.0", "1.1"),
    ),
    ("cpl", "common", "common public licen[cs]e", None, ("1.0",)),
    ("eupl", "european", "european union public licen[cs]e", "eupl", ("1.1", "1.2")),
    (
        "artistic",
        "artistic",
        "(perl|clarified|under the) artistic licen[cs]e",
        None,
        ("1.0", "2.0"),
    ),
    ("afl", "academic", "academic free licen[cs]e", None, ("2.1", "3.0")),
    ("osl", "software", "open software licen[cs]e", None, ("2.1", "3.0")),
    ("ecl", "educational", "educational community licen[cs]e", None, ("1.0", "2.0")),
    ("ofl", "font", "(sil )?open font licen[cs]e", "ofl", ("1.0", "1.1")),
    ("lppl", "latex", "latex project public licen[cs]e", "lppl", ("1.2", "1.3c")),
    ("zpl", "zope", "zope public licen[cs]e", None, ("2.0", "2.1")),
    (
        "cecill",
        "cecill",
        "(licen[cs]e cecill|cecill (free software )?licen[cs]e)",
        "cecill",
        ("2.0", "2.1"),
    ),
    ("bsl", "boost", "boost software licen[cs]e", None, ("1.0",)),
    ("busl", "business", "business source licen[cs]e", "busl", ("1.1",)),
    ("sspl", "server", "server side public licen[cs]e", "sspl", ("1.0",)),
    ("elastic", "elastic", "elastic licen[cs]e", None, ("2.0",)),
    ("apsl", "apple", "apple public source licen[cs]e", "apsl", ("2.0",)),
    ("upl", "permissive", "universal permissive licen[cs]e", None, ("1.0",)),
    (
        "mulanpsl",
        "mulan",
        "mulan (permissive software licen[cs]e|psl)",
        "mulanpsl",
        ("1.0", "2.0"),
    ),
    ("odbl", "database", "open database licen[cs]e", "odbl", ("1.0",)),
    ("ogl-uk", "government", "open government licen[cs]e", None, ("1.0", "2.0", "3.0")),
)

# Creative Commons: the conditions that follow "attribution", keyed by code, and the published versions.
CC_CONDITIONS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(s|atives|ative works)",
}
CC_VARIANTS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Additional licences detected by their SPDX tag.
SPDX_IDS = (
    "mit",
    "mit-0",
    "isc",
    "0bsd",
    "bsd-2-clause",
    "bsd-3-clause",
    "bsd-4-clause",
    "zlib",
    "unlicense",
    "wtfpl",
    "cc0-1.0",
    "ms-pl",
    "ms-rl",
    "ncsa",
    "postgresql",
    "openssl",
    "psf-2.0",
    "x11",
)

# Licence names as they appear in grants: (label, keyword, pattern).
NAME_PATTERNS = (
    ("mit", "mit", "(mit|mit x11|mit expat|mit style) licen[cs]ed?"),
    ("mit", "mit", "licen[cs]e(d under( the)?)? mit"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "expat", "expat licen[cs]e"),
    ("mit-0", "mit", "mit no attribution( licen[cs]e)?"),
    ("x11", "x11", "x11 licen[cs]e"),
    ("isc", "isc", "(isc licen[cs]ed?|licen[cs]e isc)"),
    ("bsd", "bsd", "bsd (style |like )?licen[cs]ed?"),
    (
        "bsd-2-clause",
        "bsd",
        "((2|two) clause bsd|bsd (2|two) clause|simplified bsd)( licen[cs]e)?",
    ),
    ("bsd-2-clause", "freebsd", "freebsd licen[cs]e"),
    (
        "bsd-3-clause",
        "bsd",
        "((3|three) clause bsd|bsd (3|three) clause)( licen[cs]e)?",
    ),
    ("bsd-3-clause", "bsd", "(new|modified|revised) bsd licen[cs]e"),
    (
        "bsd-4-clause",
        "bsd",
        "((4|four) clause bsd|bsd (4|four) clause|original bsd) licen[cs]e",
    ),
    ("0bsd", "bsd", "(zero clause bsd|bsd zero clause)( licen[cs]e)?"),
    ("gpl", "gpl", "(gnu gpl|gpl licen[cs]ed?|under the gpl)"),
    ("lgpl", "lgpl", "(gnu lgpl|lgpl licen[cs]ed?|under the lgpl)"),
    ("agpl", "agpl", "(gnu agpl|agpl licen[cs]ed?|under the agpl)"),
    ("gpl", "publique", "licence publique g[éÉ]n[éÉ]rale( gnu)?"),
    ("gpl", "licencia", "licencia p[úÚ]blica general( de)?( gnu)?"),
    ("zlib", "zlib", "zlib (libpng )?licen[cs]e"),
    ("unlicense", "unlicense", "(the unlicense|unlicense org)"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "ware", "the beer ware licen[cs]e"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    ("ncsa", "ncsa", "(university of illinois )?ncsa open source licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("psf-2.0", "python", "python software foundation licen[cs]e"),
    ("php", "php", "the php licen[cs]e"),
    ("ruby", "ruby", "(under the ruby licen[cs]e|same terms as ruby)"),
    ("vim", "vim", "the vim licen[cs]e"),
    ("w3c", "w3c", "w3c (software|document)( and document)?( notice and)? licen[cs]e"),
    ("unicode", "unicode", "unicode (inc )?licen[cs]e( agreement)?"),
    ("edl-1.0", "eclipse", "eclipse distribution licen[cs]e"),
    ("npl", "netscape", "netscape public licen[cs]e"),
    ("ipl-1.0", "ibm", "ibm public licen[cs]e"),
    ("cpal-1.0", "attribution", "common public attribution licen[cs]e"),
    ("cpol", "project", "code project open licen[cs]e"),
    ("blueoak-1.0.0", "oak", "blue oak model licen[cs]e"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial licen[cs]e"),
    ("commons-clause", "clause", "commons clause licen[cs]e condition"),
    (
        "openrail",
        "openrail",
        "(creativeml |bigscience |bigcode )?openrail( m)? licen[cs]e",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(cdla|community data license agreement) permissive",
    ),
    ("cdla-sharing", "sharing", "(cdla|community data license agreement) sharing"),
    ("odc-by", "commons", "open data commons attribution licen[cs]e"),
    (
        "pddl",
        "dedication",
        "(open data commons )?public domain dedication and licen[cs]e",
    ),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", "(free art licen[cs]e|licence art libre)"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?( public domain dedication)?"),
    (
        "cc0-1.0",
        "zero",
        "(creative commons zero|creativecommons org publicdomain zero)",
    ),
    ("cc-by", "namensnennung", "creative commons (lizenz )?namensnennung"),
    ("cc-by", "reconocimiento", "creative commons reconocimiento"),
    (
        "cc-by-sa",
        "weitergabe",
        "(creative commons (lizenz )?)?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "partage",
        "(creative commons )?attribution partage dans les m[êÊ]mes conditions",
    ),
    (
        "cc-by-sa",
        "compartirigual",
        "(creative commons )?(reconocimiento|atribuci[óÓ]n) compartirigual",
    ),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated|put) (in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (work|file|code|software|image|text) is in the public domain",
    ),
    (
        "public-domain",
        "mark",
        "(public domain mark|creativecommons org publicdomain mark)",
    ),
)

# Sentences from licence texts and their standard headers: (label, keyword, pattern).
WORDING_PATTERNS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "isc",
        "fee",
        "use copy modify and( or)? distribute this software for any purpose with or without fee",
    ),
    (
        "hpnd",
        "fee",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (_ ){1,16}may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    ("artistic", "perl", "under the same terms as perl( 5)? itself"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "apache",
        "(apache v?2( 0)? licen[cs]ed?|(under|under the|license) apache v?2 0)",
    ),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "us-government-work",
        "government",
        "is a work of the (u s|us|united states)( federal)? government",
    ),
    (
        "proprietary",
        "confidential",
        "(proprietary and confidential|confidential and proprietary)",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (copying|reproduction|use) (_ ){0,8}is( strictly)? prohibited",
    ),
    ("proprietary", "reproduced", "no part of this _ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "sold", "software is licensed not sold"),
    (
        "non-commercial",
        "only",
        "for (personal (and )?)?non ?commercial (use|purposes) only",
    ),
    (
        "no-training",
        "train",
        "(may|must|shall) not be used to train (ai|artificial intelligence|machine learning)",
    ),
    (
        "no-training",
        "mining",
        "(rights )?(are )?reserved including (those|rights) for text and data mining",
    ),
)

# Phrases that only hint at terms of use: (label, keyword, pattern).
MENTION_PATTERNS = (
    ("reserved", "reserved", "all (rights are|right) reserved"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[éÉe]serv[éÉe]s"),
    ("reserved", "derechos", "todos los derechos reservados"),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "prawa", "wszelkie prawa zastrze[żŻ]one"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("creative-commons", "commons", "creative commons"),
    ("copyright", "copyright", "copyright (c |© )?(19|20)[0-9][0-9]"),
    ("eula", "agreement", "end user licen[cs]e agreement"),
)


def _label_to_words(label: str) -> str:
    return label.replace("-", " ").replace(".", " ")


def _spdx_signatures(label: str) -> Iterator[Signature]:
    """Yield signatures that match an identifier as the first, second or third operand of an SPDX expression.

    A later operand's match spans the earlier ones, so it needs a lower priority to avoid suppressing them.
    """
    operand = "((?!or |and )_ |or later ){1,8}(or|and) "
    for position in range(3):
        pattern = (
            f"spdx license identifier {operand * position}{_label_to_words(label)}"
        )
        yield Signature(label, IDENTIFIER - position, "spdx", pattern)


def _versioned_signatures() -> Iterator[Signature]:
    publisher = "(as published by the free software foundation )?(either )?"
    for family, keyword, name, abbrev, versions in VERSIONED_LICENSES:
        yield Signature(family, NAME, keyword, name)
        for version in versions:
            label = f"{family}-{version}"
            number = _label_to_words(version.replace(".0", "( 0)?"))
            # A bare digit after the name is more often a clause number than a version.
            versioned_name = f"{name} {publisher}(((_ )?version |v ?){number}|{_label_to_words(version)})"
            yield Signature(label, VERSION, keyword, versioned_name)
            yield Signature(label, VERSION, keyword, f"version {number} of the {name}")
            if abbrev:
                yield Signature(
                    label,
                    VERSION,
                    abbrev,
                    f"(gnu |under the )?{abbrev} (version |v ?)?{number}",
                )
            if family.endswith("gpl"):
                yield Signature(
                    label, VERSION, f"{family}v{version[0]}", f"{family}v{number}"
                )
                or_later = f"{versioned_name} (of the licen[cs]e )?or (at your option )?(any )?later"
                yield Signature(f"{label}-or-later", VERSION, keyword, or_later)
                yield from _spdx_signatures(f"{label}-or-later")
            yield from _spdx_signatures(label)


def _creative_commons_signatures() -> Iterator[Signature]:
    for conditions in CC_VARIANTS:
        family = "-".join(["cc-by", *conditions])
        code = " ".join(["by", *conditions])
        name = " ".join(
            ["attribution", *(CC_CONDITIONS[condition] for condition in conditions)]
        )
        yield Signature(
            family, NAME, "commons", f"creative commons (licen[cs]e )?({name}|{code})"
        )
        if conditions:
            yield Signature(family, NAME, "cc", f"cc {code}")
        for version in CC_VERSIONS:
            label = f"{family}-{version}"
            number = _label_to_words(version)
            yield Signature(label, VERSION, "cc", f"cc {code} {number}")
            yield Signature(
                label,
                VERSION,
                "commons",
                f"creative commons (licen[cs]e )?({name}|{code}) {number}",
            )
            yield Signature(
                label,
                WORDING,
                "creativecommons",
                f"creativecommons org licenses {code} {number}",
            )


SIGNATURES = (
    *KEY_PHRASES,
    *(signature for label in SPDX_IDS for signature in _spdx_signatures(label)),
    *(
        Signature(label, WORDING, keyword, pattern)
        for label, keyword, pattern in WORDING_PATTERNS
    ),
    *_versioned_signatures(),
    *_creative_commons_signatures(),
    *(
        Signature(label, NAME, keyword, pattern)
        for label, keyword, pattern in NAME_PATTERNS
    ),
    *(
        Signature(label, MENTION, keyword, pattern)
        for label, keyword, pattern in MENTION_PATTERNS
    ),
)

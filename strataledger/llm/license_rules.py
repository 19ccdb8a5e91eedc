"""Regex rules that detect licences by name, URL, SPDX identifier or distinctive licence text.

Rules match whole words of normalised text, which is lowercased with each run of punctuation
collapsed to one space: "CC BY-NC 4.0" becomes "cc by nc 4 0". Every match contains one of the
rule's keywords. Patterns have no unbounded quantifiers, so they run in linear time. Labels follow
SPDX identifiers.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Rule precedence by type of evidence. When matches overlap, the higher priority wins."""

    HINT = 1
    FAMILY = 2
    NAME = 3
    WORDING = 4
    ADDRESS = 5
    DENIAL = 6


class Rule(NamedTuple):
    """A pattern and its label. Matches of a ``base`` rule are reported even if suppressed."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: Priority
    base: bool = False


CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.FAMILY: 0.6,
    Priority.NAME: 0.8,
    Priority.WORDING: 0.95,
    Priority.ADDRESS: 1.0,
    Priority.DENIAL: 0.0,
}

_LICENSE_WORD = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = "(?:or later|or at your option any later version|or any later version)"
_GPL = f"(?:gnu )?general public {_LICENSE_WORD}(?: gpl)?"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE_WORD}(?: lgpl)?"
_AGPL = f"(?:gnu )?affero general public {_LICENSE_WORD}(?: agpl)?"
_FSF = "(?: as published by the free software foundation(?: either)?)?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_SITE = "creativecommons org licenses"
_OSI_SITE = "opensource org licenses?"
_SPDX = "spdx license identifier"
_ANY_LICENSE_NAME = f"(?:mit|apache|bsd|isc|(?:gnu )?(?:(?:lesser|affero) )?general public) {_LICENSE_WORD}"

_BASE_RULES = [
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
]

_NEGATION_RULES = [
    (
        None,
        "not",
        f"not (?:licen[cs]ed|released|distributed|available) under (?:the )?{_ANY_LICENSE_NAME}",
    ),
    (None, "not", f"not (?:covered|governed) by (?:the )?{_ANY_LICENSE_NAME}"),
    (
        None,
        "longer",
        f"no longer (?:licen[cs]ed |available )?under (?:the )?{_ANY_LICENSE_NAME}",
    ),
    (
        None,
        "incompatible",
        f"incompatible with (?:the )?(?:{_ANY_LICENSE_NAME}|[al]?gpl)",
    ),
    (None, "apply", f"{_ANY_LICENSE_NAME} does not apply"),
    (None, "domain", "not (?:yet )?in the public domain"),
    (None, "domain", "public domain names?"),
    (None, "gpl", "gpl (?:in)?compatible"),
]

_IDENTIFIER_RULES = [
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", f"{_OSI_SITE} mit"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("mit", "mit", "mit license org"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by (?:nc nd|nd nc)"),
]

# Distinctive phrases from public licence texts and their standard notices.
_LICENSE_TEXT_RULES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "isc",
        "fee",
        "this software for any purpose with or without fee is hereby granted",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "mentioning",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    ("gpl-2.0", "june", f"{_GPL} version 2 june 1991"),
    ("gpl-3.0", "june", f"{_GPL} version 3 29 june 2007"),
    ("lgpl-2.0", "june", f"{_LGPL} version 2 june 1991"),
    ("lgpl-2.1", "february", f"{_LGPL} version 2 1 february 1999"),
    ("lgpl-3.0", "june", f"{_LGPL} version 3 29 june 2007"),
    (
        "agpl-3.0",
        "cooperation",
        "cooperation with the community in the case of network server",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "artistic",
        "semblance",
        "maintains some semblance of artistic control over the development",
    ),
    (
        "openssl",
        "openssl",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    ("php-3.01", "php", "this product includes php software freely available from"),
    (
        "ofl",
        "font",
        "no modified version of the font software may use the reserved font name",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("project-gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "us-government",
        "government",
        "work of the (?:united states|u s) (?:federal )?government",
    ),
    (
        "all-rights-reserved",
        "reproduced",
        "no part of this (?:book|publication) may be reproduced",
    ),
    (
        "all-rights-reserved",
        "rewritten",
        "not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "copying", "unauthori[sz]ed copying of this (?:file|software)"),
    (
        "no-ai-training",
        "train",
        "(?:may|must) not be used to train (?:ai|artificial intelligence)",
    ),
    ("no-ai-training", "mining", "including those for text and data mining"),
]

_NAME_RULES = [
    ("mit-0", "mit", "mit no attribution"),
    (
        "apache-1.0",
        "apache",
        f"apache (?:software )?(?:{_LICENSE_WORD} )?{_VERSION_PREFIX}1 0",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?(?:{_LICENSE_WORD} )?{_VERSION_PREFIX}1 1",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:(?:software )?{_LICENSE_WORD} {_VERSION_PREFIX}2(?: 0)?|{_VERSION_PREFIX}2(?: 0)? {_LICENSE_WORD})",
    ),
    ("gpl-1.0", "general", f"{_GPL}{_FSF} {_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general", f"{_GPL}{_FSF} {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general", f"{_GPL}{_FSF} {_VERSION_PREFIX}3(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "general",
        f"{_GPL}{_FSF} {_VERSION_PREFIX}2(?: 0)?(?: of the {_LICENSE_WORD})? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"{_GPL}{_FSF} {_VERSION_PREFIX}3(?: 0)?(?: of the {_LICENSE_WORD})? {_OR_LATER}",
    ),
    ("gpl-2.0", "general", f"version 2 of the {_GPL}"),
    ("gpl-3.0", "general", f"version 3 of the {_GPL}"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gpl(?: {_VERSION_PREFIX}|v?)2(?: 0)?"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gpl(?: {_VERSION_PREFIX}|v?)3(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "gpl gpl2 gplv2",
        f"gpl(?: {_VERSION_PREFIX}|v?)2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl gpl3 gplv3",
        f"gpl(?: {_VERSION_PREFIX}|v?)3(?: 0)? {_OR_LATER}",
    ),
    ("lgpl", "lesser library", _LGPL),
    (
        "lgpl-2.0",
        "lesser library",
        f"{_LGPL}{_FSF} {_VERSION_PREFIX}2(?: 0)?(?: of the {_LICENSE_WORD})?(?: {_OR_LATER})?",
    ),
    ("lgpl-2.1", "lesser library", f"{_LGPL}{_FSF} {_VERSION_PREFIX}2 1"),
    (
        "lgpl-3.0",
        "lesser library",
        f"{_LGPL}{_FSF} {_VERSION_PREFIX}3(?: 0)?(?: of the {_LICENSE_WORD})?(?: {_OR_LATER})?",
    ),
    ("lgpl-2.1", "lgpl lgplv2", f"lgpl(?: {_VERSION_PREFIX}|v)2 1"),
    ("lgpl-3.0", "lgpl lgplv3", f"lgpl(?: {_VERSION_PREFIX}|v)3(?: 0)?"),
    ("agpl", "affero", _AGPL),
    (
        "agpl-3.0",
        "affero",
        f"{_AGPL}{_FSF} {_VERSION_PREFIX}3(?: 0)?(?: of the {_LICENSE_WORD})?(?: {_OR_LATER})?",
    ),
    ("agpl-3.0", "agpl agplv3", f"agpl(?: {_VERSION_PREFIX}|v)3(?: 0)?"),
    (
        "gfdl-1.2",
        "documentation",
        f"gnu free documentation {_LICENSE_WORD} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"gnu free documentation {_LICENSE_WORD} {_VERSION_PREFIX}1 3",
    ),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("0bsd", "bsd", "(?:bsd zero clause|zero clause bsd)"),
    (
        "bsd-2-clause",
        "bsd",
        "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE_WORD}"),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE_WORD}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE_WORD}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE_WORD})",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE_WORD}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE_WORD}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE_WORD}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE_WORD}|epl) {_VERSION_PREFIX}2 0",
    ),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE_WORD}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE_WORD}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE_WORD} {_VERSION_PREFIX}1(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE_WORD} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE_WORD}|afl) {_VERSION_PREFIX}3 0",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {_LICENSE_WORD}|osl) {_VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE_WORD} {_VERSION_PREFIX}2 0",
    ),
    ("ofl-1.1", "font ofl", f"(?:open font {_LICENSE_WORD}|ofl) {_VERSION_PREFIX}1 1"),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE_WORD}|lppl) (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE_WORD} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "zpl-2.1",
        "zope zpl",
        f"(?:zope public {_LICENSE_WORD}|zpl) {_VERSION_PREFIX}2 1",
    ),
    (
        "php-3.01",
        "php",
        f"(?:php {_LICENSE_WORD} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE_WORD})",
    ),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE_WORD}) {_VERSION_PREFIX}2",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE_WORD} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {_LICENSE_WORD}|busl) {_VERSION_PREFIX}1 1",
    ),
    ("cc0-1.0", "cc0", "cc0 1 0(?: universal)?(?: public domain dedication)?"),
    ("cc-by", "cc commons", f"(?:cc by [1-4] [05]|{_CC})"),
    ("cc-by-sa", "cc commons", f"(?:cc by sa|{_CC} {_SA})"),
    ("cc-by-nc", "cc commons", f"(?:cc by nc|{_CC} {_NC})"),
    ("cc-by-nd", "cc commons", f"(?:cc by nd|{_CC} {_ND})"),
    ("cc-by-nc-sa", "cc commons", f"(?:cc by nc sa|{_CC} {_NC} {_SA})"),
    ("cc-by-nc-nd", "cc commons", f"(?:cc by nc nd|{_CC} {_NC} {_ND})"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "weitergabe",
        "(?:creative commons )?namensnennung weitergabe unter gleichen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{_CC}|attribution) pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "reconocimiento atribución",
        "(?:reconocimiento|atribución) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "reconocimiento atribución",
        "(?:reconocimiento|atribución) no ?comercial",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE_WORD} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE_WORD} agreement|cdla) sharing",
    ),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {_LICENSE_WORD}|ogl) {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("ogl-canada", "canada", f"open government {_LICENSE_WORD} canada"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
]

_FAMILY_RULES = [
    ("mit", "mit", "mit (?:licence|licen[cs]ed|style licen[cs]e)"),
    ("mit", "mit", f"(?:{_LICENSE_WORD}|licen[cs]ed under(?: the)?|licencia) mit"),
    ("mit", "expat", f"expat {_LICENSE_WORD}"),
    ("x11", "x11", f"x11 {_LICENSE_WORD}"),
    (
        "apache",
        "apache",
        f"apache (?:licence|licen[cs]ed|lizenz|(?:software|style) {_LICENSE_WORD})",
    ),
    ("gpl", "licence", "general public licence"),
    ("gpl", "gpl", f"(?:gnu gpl|under the gpl|gpl {_LICENSE_WORD}d?)"),
    ("gpl", "publique", "licence publique générale"),
    ("gpl", "licencia", "licencia pública general"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl documentation", f"(?:gfdl|gnu free documentation {_LICENSE_WORD})"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE_WORD}d?"),
    ("isc", "isc", f"isc {_LICENSE_WORD}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE_WORD}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE_WORD}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE_WORD}"),
    ("npl", "netscape", f"netscape public {_LICENSE_WORD}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE_WORD}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE_WORD}"),
    ("cpl", "common", f"common public {_LICENSE_WORD}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE_WORD}"),
    ("ipl", "ibm", f"ibm public {_LICENSE_WORD}"),
    (
        "cddl",
        "cddl distribution",
        f"(?:cddl|common development and distribution {_LICENSE_WORD})",
    ),
    ("eupl", "eupl european", f"(?:eupl|european union public {_LICENSE_WORD})"),
    (
        "artistic",
        "artistic",
        f"artistic {_LICENSE_WORD} (?:file|or the gnu)|perl artistic {_LICENSE_WORD}",
    ),
    ("artistic", "perl", "same terms as perl(?: 5)? itself"),
    ("afl", "academic", f"academic free {_LICENSE_WORD}"),
    ("osl", "software", f"open software {_LICENSE_WORD}"),
    ("ofl", "font", f"open font {_LICENSE_WORD}"),
    ("lppl", "latex", f"latex project public {_LICENSE_WORD}"),
    ("cecill", "cecill", "cecill"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE_WORD}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE_WORD}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE_WORD}"),
    ("apsl", "apple", f"apple public source {_LICENSE_WORD}"),
    ("spl", "sun", f"sun public {_LICENSE_WORD}"),
    ("qpl", "q", f"q public {_LICENSE_WORD}"),
    ("upl", "permissive", f"universal permissive {_LICENSE_WORD}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE_WORD}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE_WORD}"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE_WORD}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE_WORD}"),
    ("openssl", "openssl", f"openssl {_LICENSE_WORD}"),
    ("openldap", "openldap", f"openldap public {_LICENSE_WORD}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE_WORD}"),
    ("vim", "vim", f"vim {_LICENSE_WORD}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?(?:notice and )?|document )?{_LICENSE_WORD}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE_WORD}"),
    ("blueoak", "oak", f"blue oak model {_LICENSE_WORD}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE_WORD}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE_WORD}"),
    ("sspl", "sspl server", f"(?:sspl|server side public {_LICENSE_WORD})"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform", "polyform", "polyform (?:noncommercial|shield|small business|strict)"),
    ("fsl", "functional", f"functional source {_LICENSE_WORD}"),
    ("openrail", "openrail rail", "(?:openrail|(?:creativeml|bigscience) open rail)"),
    ("llama", "llama", f"llama [2-4](?: [0-9])? community {_LICENSE_WORD}"),
    ("creative-commons", "commons", "creative commons"),
    ("cc-by", "cc", f"(?:under (?:a |the )?cc by|cc by {_LICENSE_WORD})"),
    ("cc0-1.0", "cc0 commons", "(?:cc0|creative commons zero)"),
    ("odbl-1.0", "odbl database", f"(?:odbl|open database {_LICENSE_WORD})"),
    ("odc-by-1.0", "odc commons", "(?:odc by|open data commons attribution)"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE_WORD}"),
    ("ogl", "government", f"open government {_LICENSE_WORD}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("lal", "art", f"(?:free art {_LICENSE_WORD}|licence art libre)"),
    ("opl", "publication", f"open publication {_LICENSE_WORD}"),
    ("project-gutenberg", "gutenberg", f"project gutenberg(?: tm)? {_LICENSE_WORD}"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio público"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    ("proprietary", "eula agreement", f"(?:eula|end user {_LICENSE_WORD} agreement)"),
]

_HINT_RULES = [
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("non-commercial", "commercial noncommercial", f"{_NC} (?:use|purposes) only"),
    ("non-commercial", "commercial", "not for commercial use"),
    ("personal-use", "personal", "for personal use only"),
    ("research-use", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "by-permission",
        "permission",
        "(?:used|reprinted|reproduced) (?:with|by) permission",
    ),
    ("no-redistribution", "redistribute", "(?:do|may|must) not redistribute"),
    ("dual-licensed", "dual", f"dual {_LICENSE_WORD}d?"),
    (
        "see-license-file",
        "file",
        f"see (?:the )?(?:{_LICENSE_WORD}|copying)(?: md| txt)? file",
    ),
]

RULES: tuple[Rule, ...] = tuple(
    Rule(label, tuple(keywords.split()), pattern, priority, base=rules is _BASE_RULES)
    for priority, rules in [
        (Priority.DENIAL, _NEGATION_RULES),
        (Priority.ADDRESS, _IDENTIFIER_RULES),
        (Priority.WORDING, _LICENSE_TEXT_RULES),
        (Priority.NAME, _NAME_RULES),
        (Priority.FAMILY, _BASE_RULES),
        (Priority.FAMILY, _FAMILY_RULES),
        (Priority.HINT, _HINT_RULES),
    ]
    for label, keywords, pattern in rules
)

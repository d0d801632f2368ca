"""Regex signatures for detecting licences and rights statements.

Patterns match normalized text: lowercase words separated by single spaces, with no ASCII
punctuation. For example, "CC BY-SA 4.0" becomes "cc by sa 4 0". A match must span whole words and
contain one of the signature's keywords.
"""

from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """Confidence level of a licence match, also used as its priority when matches overlap."""

    MENTION = 1
    NAME = 2
    WORDING = 3
    IDENTIFIER = 4


class Signature(NamedTuple):
    """A detection rule. A base signature's label is reported even if its match is suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: Evidence
    is_base: bool = False


LICENSE = "licen[sc]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
GPL = f"(?:gnu )?general public {LICENSE}"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE}"
AGPL = f"(?:gnu )?affero general public {LICENSE}"
GFDL = f"(?:gnu )?free documentation {LICENSE}"
FSF = "(?:as published by the free software foundation )?(?:either )?"
OR_LATER = f"(?:of the {LICENSE} )?or (?:at your option )?(?:any )?later(?: version)?"
CC = "creative commons attribution"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
CC_SITE = "creativecommons org licenses"
SPDX = "spdx license identifier"

# Each entry below is (label, keywords, pattern).
BASE_PATTERNS = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit", "mit license"),
)

# SPDX identifiers and licence URLs.
SPDX_PATTERNS = (
    ("mit", "spdx", f"{SPDX} mit"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0"),
    ("gpl-2.0", "spdx", f"{SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{SPDX} lgpl 2 1 or later"),
    ("lgpl-3.0", "spdx", f"{SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{SPDX} lgpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{SPDX} agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx", f"{SPDX} agpl 3 0 or later"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{SPDX} epl 2 0"),
    ("bsl-1.0", "spdx", f"{SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{SPDX} busl 1 1"),
    ("cc0-1.0", "spdx", f"{SPDX} cc0 1 0"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("zlib", "spdx", f"{SPDX} zlib"),
    ("proprietary", "spdx", f"{SPDX} (?:unlicensed|licenseref proprietary)"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc-by", "creativecommons", f"{CC_SITE} by"),
    ("cc-by-3.0", "creativecommons", f"{CC_SITE} by 3 0"),
    ("cc-by-4.0", "creativecommons", f"{CC_SITE} by 4 0"),
    ("cc-by-sa", "creativecommons", f"{CC_SITE} by sa"),
    ("cc-by-sa-3.0", "creativecommons", f"{CC_SITE} by sa 3 0"),
    ("cc-by-sa-4.0", "creativecommons", f"{CC_SITE} by sa 4 0"),
    ("cc-by-nd", "creativecommons", f"{CC_SITE} by nd"),
    ("cc-by-nd-4.0", "creativecommons", f"{CC_SITE} by nd 4 0"),
    ("cc-by-nc", "creativecommons", f"{CC_SITE} by nc"),
    ("cc-by-nc-4.0", "creativecommons", f"{CC_SITE} by nc 4 0"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_SITE} by nc sa"),
    ("cc-by-nc-sa-4.0", "creativecommons", f"{CC_SITE} by nc sa 4 0"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_SITE} by (?:nc nd|nd nc)"),
    ("cc-by-nc-nd-4.0", "creativecommons", f"{CC_SITE} by nc nd 4 0"),
)

# Distinctive phrases from licence texts and their standard notices.
LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose (?:and without fee is hereby granted|is hereby "
        "granted without fee)",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms(?: with or without modification)? "
        "are permitted",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software without specific "
        "prior",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        f"no express or implied {LICENSE}s to any party s patent rights are granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    ("apache-2.0", "apache", f"apache {LICENSE} version 2 0 january 2004"),
    ("gpl-2.0", "1991", f"gnu general public {LICENSE} version 2 june 1991"),
    ("gpl-3.0", "2007", f"gnu general public {LICENSE} version 3 29 june 2007"),
    ("lgpl-2.1", "1999", f"{LGPL} version 2 1 february 1999"),
    ("agpl-3.0", "affero", f"{AGPL} version 3 19 november 2007"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("cddl", "cddl", "cddl header start"),
    (
        "artistic-or-gpl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    (
        "cc0-1.0",
        "neighboring neighbouring",
        "has (?:waived|dedicated) all copyright and related (?:or|and) neighbou?ring rights",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    ("ietf-trust", "ietf", "subject to bcp 78 and the ietf trust s legal provisions"),
    (
        "us-government-work",
        "government",
        "(?:is a )?work of the (?:united states|u s|us) (?:federal )?government",
    ),
    (
        "proprietary",
        "unauthorized unauthorised",
        "unauthori[sz]ed (?:copying|reproduction|distribution)(?: [^ ]+){0,10} is (?:strictly "
        ")?prohibited",
    ),
    (
        "all-rights-reserved",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
    (
        "all-rights-reserved",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-ai-training",
        "train training",
        "(?:may|must|shall) not be used (?:to train|for training)(?: [^ ]+){0,3} "
        "(?:ai|artificial intelligence|machine learning|language models?)",
    ),
    (
        "no-ai-training",
        "mining",
        "including (?:those |rights )?for text and data mining",
    ),
)

# Names that identify a specific licence version or variant.
LICENSE_NAME_PATTERNS = (
    ("gpl-1.0", "general", f"{GPL} {FSF}{VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general", f"{GPL} {FSF}{VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0-or-later", "general", f"{GPL} {FSF}{VERSION_PREFIX}2(?: 0)? {OR_LATER}"),
    ("gpl-3.0", "general", f"{GPL} {FSF}{VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0-or-later", "general", f"{GPL} {FSF}{VERSION_PREFIX}3(?: 0)? {OR_LATER}"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gpl {VERSION_PREFIX}2(?: 0)?|gplv?2"),
    (
        "gpl-2.0-or-later",
        "later",
        f"(?:gpl {VERSION_PREFIX}2(?: 0)?|gplv?2) {OR_LATER}",
    ),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gpl {VERSION_PREFIX}3(?: 0)?|gplv?3"),
    (
        "gpl-3.0-or-later",
        "later",
        f"(?:gpl {VERSION_PREFIX}3(?: 0)?|gplv?3) {OR_LATER}",
    ),
    ("lgpl-2.0", "general", f"{LGPL} {FSF}{VERSION_PREFIX}2(?: 0)?"),
    (
        "lgpl-2.0-or-later",
        "general",
        f"{LGPL} {FSF}{VERSION_PREFIX}2(?: 0)? {OR_LATER}",
    ),
    ("lgpl-2.1", "general", f"{LGPL} {FSF}{VERSION_PREFIX}2 1"),
    ("lgpl-2.1-or-later", "general", f"{LGPL} {FSF}{VERSION_PREFIX}2 1 {OR_LATER}"),
    ("lgpl-3.0", "general", f"{LGPL} {FSF}{VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        "general",
        f"{LGPL} {FSF}{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("lgpl-2.1", "lgpl lgplv2", f"(?:lgpl {VERSION_PREFIX}2|lgplv2) 1"),
    ("lgpl-3.0", "lgpl lgplv3", f"lgpl {VERSION_PREFIX}3(?: 0)?|lgplv3"),
    ("agpl-1.0", "affero", f"{AGPL} {FSF}{VERSION_PREFIX}1(?: 0)?"),
    ("agpl-3.0", "affero", f"{AGPL} {FSF}{VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0-or-later", "affero", f"{AGPL} {FSF}{VERSION_PREFIX}3(?: 0)? {OR_LATER}"),
    (
        "agpl-3.0",
        "agpl agplv3 affero",
        f"(?:agpl|affero gpl) {VERSION_PREFIX}3(?: 0)?|agplv3",
    ),
    ("gfdl-1.1", "documentation gfdl", f"(?:{GFDL}|gfdl) {VERSION_PREFIX}1 1"),
    ("gfdl-1.2", "documentation gfdl", f"(?:{GFDL}|gfdl) {VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{GFDL}|gfdl) {VERSION_PREFIX}1 3"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE}d?|(?:{LICENSE}|under) apache 2 0",
    ),
    (
        "mit",
        "mit",
        "(?:licen[sc]ed|released|distributed|available) under (?:the terms of )?(?:the |an "
        f")?mit(?! 0 | no attribution )(?: {LICENSE})?",
    ),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("0bsd", "0bsd bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd {LICENSE}",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE}",
    ),
    ("isc", "isc", f"isc {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}(?: {VERSION_PREFIX}1 0)?"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    (
        "php-3.01",
        "php",
        f"php {LICENSE} {VERSION_PREFIX}3 01|version 3 01 of the php {LICENSE}",
    ),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("oldap-2.8", "openldap", f"openldap public {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: notice and| and document)? {LICENSE}",
    ),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {LICENSE}) {VERSION_PREFIX}2",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}2 0"),
    ("edl-1.0", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cpl-1.0", "common", f"common public {LICENSE}(?: {VERSION_PREFIX}1 0)?"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.1",
        "union eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "union eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 2",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{LICENSE} )?{VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("artistic-1.0", "artistic", f"artistic {LICENSE} {VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {VERSION_PREFIX}2 0"),
    ("afl-3.0", "academic", f"academic free {LICENSE} (?:afl )?{VERSION_PREFIX}3 0"),
    ("osl-3.0", "software", f"open software {LICENSE} (?:osl )?{VERSION_PREFIX}3 0"),
    ("ecl-2.0", "educational", f"educational community {LICENSE} {VERSION_PREFIX}2 0"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("ofl-1.1", "font", f"(?:sil )?open font {LICENSE} {VERSION_PREFIX}1 1"),
    (
        "sspl-1.0",
        "server sspl",
        f"server side public {LICENSE}|sspl {VERSION_PREFIX}1(?: 0)?",
    ),
    ("busl-1.1", "business busl", f"business source {LICENSE}|busl 1 1"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    (
        "commons-clause",
        "clause",
        f"commons clause {LICENSE} condition|with (?:the )?commons clause",
    ),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    (
        "openrail",
        "openrail rail",
        "openrail(?: m)?|(?:creativeml|bigscience) open rail(?: m)?",
    ),
    ("odbl-1.0", "database odbl", f"open database {LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {LICENSE}|odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:community data {LICENSE} agreement|cdla) sharing"),
    ("ogl-uk-3.0", "government", f"open government {LICENSE} {VERSION_PREFIX}3 0"),
    ("ogl-canada-2.0", "canada", f"open government {LICENSE} (?:– )?canada"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland (?:– )?zero"),
    ("lal", "art", f"free art {LICENSE}|licence art libre"),
    ("cc0-1.0", "cc0 zero", "cc0(?: 1 0)?|(?:cc|creative commons) zero"),
    ("cc-by-2.0", "cc attribution", f"(?:cc by|{CC}) {VERSION_PREFIX}2 0"),
    ("cc-by-2.5", "cc attribution", f"(?:cc by|{CC}) {VERSION_PREFIX}2 5"),
    ("cc-by-3.0", "cc attribution", f"(?:cc by|{CC}) {VERSION_PREFIX}3 0"),
    ("cc-by-4.0", "cc attribution", f"(?:cc by|{CC}) {VERSION_PREFIX}4 0"),
    ("cc-by-sa", "cc attribution", f"cc by sa|{CC} {SA}"),
    ("cc-by-sa-2.0", "cc attribution", f"(?:cc by sa|{CC} {SA}) {VERSION_PREFIX}2 0"),
    ("cc-by-sa-2.5", "cc attribution", f"(?:cc by sa|{CC} {SA}) {VERSION_PREFIX}2 5"),
    ("cc-by-sa-3.0", "cc attribution", f"(?:cc by sa|{CC} {SA}) {VERSION_PREFIX}3 0"),
    ("cc-by-sa-4.0", "cc attribution", f"(?:cc by sa|{CC} {SA}) {VERSION_PREFIX}4 0"),
    ("cc-by-nd", "cc attribution", f"cc by nd|{CC} {ND}"),
    ("cc-by-nd-3.0", "cc attribution", f"(?:cc by nd|{CC} {ND}) {VERSION_PREFIX}3 0"),
    ("cc-by-nd-4.0", "cc attribution", f"(?:cc by nd|{CC} {ND}) {VERSION_PREFIX}4 0"),
    ("cc-by-nc", "cc attribution", f"cc by nc|{CC} {NC}"),
    ("cc-by-nc-3.0", "cc attribution", f"(?:cc by nc|{CC} {NC}) {VERSION_PREFIX}3 0"),
    ("cc-by-nc-4.0", "cc attribution", f"(?:cc by nc|{CC} {NC}) {VERSION_PREFIX}4 0"),
    ("cc-by-nc-sa", "cc attribution", f"cc by nc sa|{CC} {NC} {SA}"),
    (
        "cc-by-nc-sa-3.0",
        "cc attribution",
        f"(?:cc by nc sa|{CC} {NC} {SA}) {VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-sa-4.0",
        "cc attribution",
        f"(?:cc by nc sa|{CC} {NC} {SA}) {VERSION_PREFIX}4 0",
    ),
    ("cc-by-nc-nd", "cc attribution", f"cc by nc nd|{CC} {NC} {ND}"),
    (
        "cc-by-nc-nd-3.0",
        "cc attribution",
        f"(?:cc by nc nd|{CC} {NC} {ND}) {VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-nd-4.0",
        "cc attribution",
        f"(?:cc by nc nd|{CC} {NC} {ND}) {VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung (?:– )?weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung (?:– )?nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", "namensnennung (?:– )?keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "partage",
        "(?:attribution|paternité) (?:– )?partage (?:dans les mêmes conditions|à l identique)",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:attribution|paternité) (?:– )?pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "modification",
        "(?:attribution|paternité) (?:– )?pas de modification",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|dedicated|placed) (?:in|into|to) the public domain|public domain mark",
    ),
    ("not-public-domain", "domain", "(?:is|are) not in the public domain"),
)

# Unversioned licence families and generic rights statements.
MENTION_PATTERNS = (
    ("gpl", "general gpl", f"{GPL}|gnu gpl|gpl {LICENSE}d?|under the gpl"),
    ("lgpl", "general lgpl", f"{LGPL}|lgpl"),
    ("agpl", "affero agpl", f"{AGPL}|agpl"),
    ("gfdl", "documentation gfdl", f"{GFDL}|gfdl"),
    ("apache", "apache", f"apache (?:software |style )?{LICENSE}d?"),
    ("mit", "mit", f"mit (?:style )?{LICENSE}d?|mit lizenz|licenc(?:e|ia) mit"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("eupl", "union eupl", f"(?:european union public|eupl) {LICENSE}|under the eupl"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("cecill", "cecill", f"cecill {LICENSE}|licence cecill"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    (
        "cc-by",
        "commons",
        "creative commons (?:attribution|namensnennung|paternité|atribución|reconocimiento)",
    ),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{LICENSE}|lizenz)|licenc(?:e|ia) creative commons",
    ),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "gemeinfrei|dans le domaine public|(?:de|en el) dominio público",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    (
        "research-only",
        "only",
        "for (?:academic |educational )?research (?:use|purposes) only",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    ("crown-copyright", "crown", "crown copyright"),
    ("copyright-notice", "copyright ©", "(?:copyright (?:c |© )?|© )(?:19|20)[0-9]{2}"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "защищены", "все права защищены"),
)

SIGNATURES = tuple(
    Signature(
        label,
        tuple(keywords.split()),
        pattern,
        priority,
        is_base=entries is BASE_PATTERNS,
    )
    for entries, priority in (
        (SPDX_PATTERNS, Evidence.IDENTIFIER),
        (LICENSE_TEXT_PATTERNS, Evidence.WORDING),
        (LICENSE_NAME_PATTERNS, Evidence.NAME),
        (BASE_PATTERNS, Evidence.MENTION),
        (MENTION_PATTERNS, Evidence.MENTION),
    )
    for label, keywords, pattern in entries
)

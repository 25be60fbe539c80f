"""License detection rules: regex patterns for the names and text of public licenses.

Patterns match whole lower-case words joined by single spaces, so "GPL-2.0+" is normalized to
``gpl 2 0``. A rule's keyword is a word that must appear in every match. Within each evidence level,
more specific rules come first.
"""

from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """Confidence that a match identifies a license. The higher level wins when matches overlap."""

    PHRASE = 1
    NAME = 2
    VERSION = 3
    WORDING = 4
    TAG = 5


class LicenseRule(NamedTuple):
    """A single license detection rule."""

    label: str
    keyword: str
    pattern: str
    evidence: Evidence


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_PUBLIC_LICENSE = f"public {_LICENSE}"
_GPL = f"general {_PUBLIC_LICENSE}"
_OR_LATER = "or (?:at your option )?(?:any )?later(?: version)?"
_BY_FSF = "as published by the free software foundation (?:either )?version"
_OF_THE_LICENSE = f"(?: of the {_LICENSE})?"
_CC_BY = "creative commons attribution"
_CC_VERSION = "(?: [1-4] [05])?"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_PERMISSION_GRANT = "permission is hereby granted free of charge"
_SPDX = "spdx license identifier"

_PHRASE_RULES = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit", "mit license"),
)

_NAME_RULES = (
    # Copyleft
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:{_GPL}|gpl)"),
    ("lgpl", "library", f"(?:gnu )?library {_GPL}"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("gpl", "gnu", f"gnu (?:general )?{_PUBLIC_LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|under (?:the )?gpl|gpl {_LICENSE}d?"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("mpl", "mozilla", f"mozilla {_PUBLIC_LICENSE}"),
    ("npl", "netscape", f"netscape {_PUBLIC_LICENSE}"),
    ("epl", "eclipse", f"eclipse {_PUBLIC_LICENSE}"),
    ("cpl", "common", f"common {_PUBLIC_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union {_PUBLIC_LICENSE}"),
    ("eupl", "eupl", "eupl"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill", "cecill", "cecill"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ipl", "ibm", f"ibm {_PUBLIC_LICENSE}"),
    ("spl", "sun", f"sun {_PUBLIC_LICENSE}"),
    ("sissl", "sun", f"sun industry standards source {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("qpl", "q", f"q {_PUBLIC_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal {_PUBLIC_LICENSE}"),
    ("rpsl", "realnetworks", f"realnetworks public source {_LICENSE}"),
    ("erlpl", "erlang", f"erlang {_PUBLIC_LICENSE}"),
    ("lppl", "latex", f"latex project {_PUBLIC_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("watcom", "watcom", f"open watcom {_PUBLIC_LICENSE}"),
    ("cal", "autonomy", f"cryptographic autonomy {_LICENSE}"),
    ("parity", "parity", f"parity {_PUBLIC_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    # Permissive
    ("apache", "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("mit-0", "mit", "mit no attribution"),
    ("mit", "mit", f"mit (?:style )?{_LICENSE}d?"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("boost", "boost", f"boost software {_LICENSE}"),
    ("artistic", "artistic", f"(?:perl |clarified )?artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("openldap", "openldap", f"openldap {_PUBLIC_LICENSE}"),
    ("zpl", "zope", f"zope {_PUBLIC_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("w3c", "w3c", f"w3c software (?:and document )?(?:notice and )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}(?: agreement)?"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("lucent", "lucent", f"lucent {_PUBLIC_LICENSE}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("cpol", "project", f"code project open {_LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", f"beer ware {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    # Content, data, fonts and hardware
    ("cc-by", "creative", _CC_BY),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative", "creative commons zero"),
    ("public-domain", "domain", "public domain (?:mark|dedication)"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("cdla-permissive", "community", f"community data {_LICENSE} agreement permissive"),
    ("cdla-sharing", "community", f"community data {_LICENSE} agreement sharing"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ipa", "font", f"ipa font {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("solderpad", "solderpad", f"solderpad hardware {_LICENSE}"),
    ("openrail", "openrail", "openrail(?: m)?"),
    # Source-available and proprietary
    ("sspl", "server", f"server side {_PUBLIC_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|small business|perimeter)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

_VERSION_RULES = (
    (
        "agpl-3.0-or-later",
        "affero",
        f"(?:gnu )?affero {_GPL} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("agpl-3.0", "affero", f"(?:gnu )?affero {_GPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"(?:gnu )?lesser {_GPL} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser {_GPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"(?:gnu )?lesser {_GPL} {_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {_GPL} {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library {_GPL} {_VERSION_PREFIX}2(?: 0)?(?: {_OR_LATER})?",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"(?:gnu )?{_GPL} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-3.0", "general", f"(?:gnu )?{_GPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "gpl-2.0-or-later",
        "general",
        f"(?:gnu )?{_GPL} {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "general", f"(?:gnu )?{_GPL} {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-1.0", "general", f"gnu {_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "gfdl-1.3",
        "documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?|apache org licenses license 2 0",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "epl-2.0",
        "eclipse",
        f"eclipse (?:{_PUBLIC_LICENSE}|org legal epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "epl-1.0",
        "eclipse",
        f"eclipse (?:{_PUBLIC_LICENSE} {_VERSION_PREFIX}1 0|org legal epl v10)",
    ),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("osl-3.0", "software", f"open software {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    (
        "lppl-1.3",
        "latex",
        f"latex project {_PUBLIC_LICENSE} (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("ofl-1.1", "font", f"open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd 4 clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd 3 clause|(?:3|three) clause bsd|(?:new|revised) bsd {_LICENSE}",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd 2 clause|(?:2|two) clause bsd|simplified bsd {_LICENSE}",
    ),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-nc-nd", "creative", f"{_CC_BY} {_NC} {_ND}"),
    ("cc-by-nc-sa", "creative", f"{_CC_BY} {_NC} {_SA}"),
    ("cc-by-nc", "creative", f"{_CC_BY} {_NC}"),
    ("cc-by-nd", "creative", f"{_CC_BY} {_ND}"),
    ("cc-by-sa", "creative", f"{_CC_BY} {_SA}"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
)

_WORDING_RULES = (
    (
        "agpl-3.0-or-later",
        "affero",
        f"gnu affero {_GPL} {_BY_FSF} 3{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"gnu lesser {_GPL} {_BY_FSF} 3{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"gnu lesser {_GPL} {_BY_FSF} 2 1{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "foundation",
        f"gnu {_GPL} {_BY_FSF} 3{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "foundation",
        f"gnu {_GPL} {_BY_FSF} 2{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    ("gpl-3.0", "foundation", f"gnu {_GPL} {_BY_FSF} 3"),
    ("gpl-2.0", "foundation", f"gnu {_GPL} {_BY_FSF} 2"),
    ("classpath-exception", "classpath", "(?:with|subject to) the classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    (
        "apache-2.0",
        "apache",
        f"licensed under the apache {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"is subject to the terms of the mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("mit", "hereby", f"{_PERMISSION_GRANT} to any person obtaining a copy"),
    ("boost", "hereby", f"{_PERMISSION_GRANT} to any person or organization"),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("ofl", "font", "with reserved font names?"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed copying(?: [^ ]+){0,8} is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|work) may be reproduced",
    ),
)

_TAG_RULES = (
    ("agpl-3.0-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX} lgpl 3 0 or later"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("boost", "spdx", f"{_SPDX} bsl 1 0"),
    ("busl", "spdx", f"{_SPDX} busl 1 1"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("proprietary", "spdx", f"{_SPDX} (?:unlicensed|licenseref proprietary)"),
)

RULES = tuple(
    LicenseRule(*entry, evidence)
    for evidence, entries in (
        (Evidence.TAG, _TAG_RULES),
        (Evidence.WORDING, _WORDING_RULES),
        (Evidence.VERSION, _VERSION_RULES),
        (Evidence.NAME, _NAME_RULES),
        (Evidence.PHRASE, _PHRASE_RULES),
    )
    for entry in entries
)

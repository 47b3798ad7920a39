"""Signatures of licence notices, matched on lower-case words separated by single blanks.

NOTICES lists, per label, the gate word and the name a licence goes by; every name is
looked for in the phrasings of PHRASINGS. CLAUSES lists sentences that only the licence
itself contains. A rule is only tried on texts that hold its gate word.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    gate: str  # a word that every match contains
    priority: int  # higher wins where detections overlap
    pattern: re.Pattern[bytes]


# Label: gate word, pattern of the name.
NOTICES = {
    "mit": ("mit", r"mit"),
    "mit-0": ("mit", r"mit (?:no attribution|0)"),
    "x11": ("x11", r"x11"),
    "apache-1.1": ("apache", r"apache(?: software)?(?: license)?(?: version| v)? v?1 1"),
    "apache-2": ("apache", r"apache(?: software)?(?: license)?(?: version| v)? v?2(?: 0)?"),
    "bsd-2-clause": ("bsd", r"(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)"),
    "bsd-2-clause-short": ("freebsd", r"freebsd"),
    "bsd-3-clause": ("bsd", r"(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)"),
    "bsd-4-clause": ("bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    "0bsd": ("0bsd", r"0bsd"),
    "isc": ("isc", r"isc"),
    "gpl-1": ("gpl", r"(?:gnu )?gpl(?: version| v)? v?1(?: 0)?(?: only| or later)?"),
    "gpl-1-short": ("gplv1", r"(?:gnu )?gplv1"),
    "gpl-2": ("gpl", r"(?:gnu )?gpl(?: version| v)? v?2(?: 0)?(?: only| or later)?"),
    "gpl-2-short": ("gplv2", r"(?:gnu )?gplv2"),
    "gpl-3": ("gpl", r"(?:gnu )?gpl(?: version| v)? v?3(?: 0)?(?: only| or later)?"),
    "gpl-3-short": ("gplv3", r"(?:gnu )?gplv3"),
    "gpl": ("gnu", r"gnu general public"),
    "lgpl-2.1": ("lgpl", r"(?:gnu )?lgpl(?: version| v)? v?2(?: 1| 0)?(?: only| or later)?"),
    "lgpl-3": ("lgpl", r"(?:gnu )?lgpl(?: version| v)? v?3(?: 0)?(?: only| or later)?"),
    "lgpl-2.1-short": ("lgplv2", r"(?:gnu )?lgplv2(?: 1)?"),
    "lgpl-3-short": ("lgplv3", r"(?:gnu )?lgplv3"),
    "lgpl": ("lesser", r"gnu lesser general public"),
    "agpl-3": ("agpl", r"(?:gnu )?agpl(?: version| v)? v?3(?: 0)?(?: only| or later)?"),
    "agpl-3-short": ("agplv3", r"(?:gnu )?agplv3"),
    "agpl": ("affero", r"gnu affero general public"),
    "gfdl": ("documentation", r"gnu free documentation"),
    "mpl-1.1": ("mozilla", r"mozilla public(?: license)?(?: version| v)? v?1 1"),
    "mpl-2": ("mozilla", r"mozilla public(?: license)?(?: version| v)? v?2(?: 0)?"),
    "mpl": ("mpl", r"mpl(?: 2 0| 1 1)?"),
    "epl-1": ("eclipse", r"eclipse public(?: license)?(?: version| v)? v?1(?: 0)?"),
    "epl-2": ("eclipse", r"eclipse public(?: license)?(?: version| v)? v?2(?: 0)?"),
    "edl": ("eclipse", r"eclipse distribution"),
    "cddl": ("cddl", r"cddl(?: 1 0| 1 1)?"),
    "cddl-long": ("development", r"common development and distribution"),
    "cpl": ("common", r"common public(?: license)?(?: version| v)? v?1 0"),
    "cpal": ("attribution", r"common public attribution"),
    "eupl": ("eupl", r"eupl(?: 1 1| 1 2)?"),
    "eupl-long": ("union", r"european union public"),
    "artistic-1": ("artistic", r"artistic(?: license)?(?: version| v)? v?1 0"),
    "artistic-2": ("artistic", r"artistic(?: license)?(?: version| v)? v?2 0"),
    "artistic": ("artistic", r"artistic"),
    "boost": ("boost", r"boost software"),
    "bsl": ("business", r"business source"),
    "sspl": ("server", r"server side public"),
    "elastic-2": ("elastic", r"elastic(?: license)?(?: version| v)? v?2(?: 0)?"),
    "unlicense": ("unlicense", r"unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "zlib": ("zlib", r"zlib(?: libpng)?"),
    "libpng": ("libpng", r"libpng"),
    "openssl": ("openssl", r"openssl"),
    "php": ("php", r"php(?: license)?(?: version| v)? v?3 01?"),
    "python": ("python", r"python software foundation"),
    "ruby": ("ruby", r"ruby"),
    "postgresql": ("postgresql", r"postgresql"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    "afl-3": ("academic", r"academic free(?: license)?(?: version| v)? v?3 0"),
    "osl-3": ("open", r"open software(?: license)?(?: version| v)? v?3 0"),
    "ofl": ("font", r"(?:sil )?open font"),
    "odbl": ("database", r"open (?:data commons open )?database"),
    "odc-by": ("commons", r"open data commons attribution"),
    "ogl-uk": ("government", r"open government"),
    "cc0": ("cc0", r"cc0(?: 1 0)?"),
    "cc-by": ("cc", r"cc by(?: [1234] [05])?"),
    "cc-by-sa": ("cc", r"cc by sa(?: [1234] [05])?"),
    "cc-by-nd": ("cc", r"cc by nd(?: [1234] [05])?"),
    "cc-by-nc": ("cc", r"cc by nc(?: [1234] [05])?"),
    "cc-by-nc-sa": ("cc", r"cc by nc sa(?: [1234] [05])?"),
    "cc-by-nc-nd": ("cc", r"cc by nc nd(?: [1234] [05])?"),
    "cc-by-long": ("creative", r"creative commons attribution(?: [1234] [05])?"),
    "cc-by-sa-long": ("sharealike", r"creative commons attribution sharealike(?: [1234] [05])?"),
    "cc-by-nc-long": ("noncommercial", r"creative commons attribution noncommercial(?: [1234] [05])?"),
    "openrail": ("openrail", r"(?:creativeml |bigscience )?openrail(?: m)?"),
}

# Priority and phrasing around a licence's name.
PHRASINGS = [
    (4, r"(?:licen[sc]ed|released|distributed|available|published|provided|covered|usable) under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?"),
    (4, r"spdx license identifier {name}"),
    (3, r"under (?:the )?(?:terms of )?(?:the )?{name} licen[sc]e"),
    (3, r"licen[sc]e {name}"),
    (2, r"{name} licen[sc]e(?:d)?"),
]

# Label, gate word and wording of clauses found in the licence text itself.
CLAUSES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "noninfringement", r"fitness for a particular purpose and noninfringement"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    ("apache-2", "compliance", r"you may not use this file except in compliance with the license"),
    ("apache-2", "perpetual", r"perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("gpl", "gnu", r"it under the terms of the gnu general public license"),
    ("lgpl", "lesser", r"it under the terms of the gnu lesser general public license"),
    ("agpl", "affero", r"it under the terms of the gnu affero general public license"),
    ("mpl-2", "mozilla", r"subject to the terms of the mozilla public license"),
    ("epl", "eclipse", r"this program and the accompanying materials are made available under the terms of the eclipse"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", r"altered source versions must be plainly marked as such and must not be misrepresented"),
    ("boost", "executable", r"machine executable object code generated by a source language processor"),
    ("cc0", "waive", r"waive all copyright and related or neighboring rights"),
    ("cc", "creativecommons", r"creativecommons org licenses [a-z]+(?: [a-z]+)*"),
    ("public-domain", "domain", r"(?:in|into|to) the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
]

# Label, gate word and wording of names that, with their version, need no phrasing around them.
VERSIONED_NAMES = [
    ("apache-2", "apache", r"apache licen[sc]e(?: version| v)? v?2(?: 0)?"),
    ("gpl-1", "gpl1", r"(?:gnu )?gpl1"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl(?: version| v)? v?2(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl(?: version| v)? v?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version| v)? v?2(?: 1| 0)?"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl(?: version| v)? v?3(?: 0)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?: version| v)? v?3(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: version| v)? v?1 1"),
    ("mpl-2", "mozilla", r"mozilla public licen[sc]e(?: version| v)? v?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public licen[sc]e(?: version| v)? v?1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public licen[sc]e(?: version| v)? v?2(?: 0)?"),
    ("cc-by", "cc", r"cc by [1234] [05]"),
    ("cc-by-sa", "cc", r"cc by sa [1234] [05]"),
    ("cc-by-nd", "cc", r"cc by nd [1234] [05]"),
    ("cc-by-nc", "cc", r"cc by nc [1234] [05]"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa [1234] [05]"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd [1234] [05]"),
]


def _rule(label: str, gate: str, priority: int, wording: str) -> Rule:
    return Rule(label, gate, priority, re.compile(rf"(?<= ){wording}(?= )".encode()))


RULES = [
    _rule(label.removesuffix("-long").removesuffix("-short"), gate, priority, phrasing.format(name=name))
    for label, (gate, name) in NOTICES.items()
    for priority, phrasing in PHRASINGS
] + [_rule(label, gate, 5, wording) for label, gate, wording in CLAUSES]
RULES += [_rule(label, gate, 3, wording) for label, gate, wording in VERSIONED_NAMES]

# Phrases whose every place is reported: label, gate word and words in sequence.
PHRASES = [
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "cc", "cc by nc"),
]

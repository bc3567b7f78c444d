"""Licence signatures: which wording stands for which licence.

Texts are compared as lower-case words joined by one space, so punctuation is gone: ``CC BY-NC
4.0`` reads ``cc by nc 4 0``. Every pattern begins with plain words, its opening, by which the
scan decides where to try it.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    #: 1: a declaration or a passage of the licence itself; 2: a name with version; 3: a bare name.
    priority: int
    label: str
    opening: str
    pattern: str


#: Label; the names it goes by; its versions, if it has any.
NAMES = """
agpl; gnu affero general public licen[sc]e|affero general public licen[sc]e|gnu agpl|agpl; 1.0 3.0
gpl; gnu general public licen[sc]e|gnu gpl|gpl; 1.0 2.0 3.0
lgpl; gnu lesser general public licen[sc]e|gnu library general public licen[sc]e|gnu lgpl|lgpl; 2.0 2.1 3.0
gfdl; gnu free documentation licen[sc]e|gfdl; 1.1 1.2 1.3
apache; apache licen[sc]e|apache software licen[sc]e|apache public licen[sc]e; 1.0 1.1 2.0
mpl; mozilla public licen[sc]e|mpl; 1.0 1.1 2.0
epl; eclipse public licen[sc]e; 1.0 2.0
edl; eclipse distribution licen[sc]e; 1.0
cddl; common development and distribution licen[sc]e|cddl; 1.0 1.1
cpl; common public licen[sc]e; 1.0
ipl; ibm public licen[sc]e; 1.0
eupl; european union public licen[sc]e|eupl; 1.0 1.1 1.2
osl; open software licen[sc]e; 1.0 2.0 2.1 3.0
afl; academic free licen[sc]e; 1.1 1.2 2.0 2.1 3.0
artistic; artistic licen[sc]e|perl artistic licen[sc]e; 1.0 2.0
bsl; boost software licen[sc]e; 1.0
busl; business source licen[sc]e; 1.1
sspl; server side public licen[sc]e|sspl; 1.0
elastic; elastic licen[sc]e; 2.0
ofl; sil open font licen[sc]e|open font licen[sc]e; 1.0 1.1
lppl; latex project public licen[sc]e|lppl; 1.0 1.1 1.2 1.3
zpl; zope public licen[sc]e; 1.1 2.0 2.1
php; php licen[sc]e; 3.0 3.01
python; python software foundation licen[sc]e|python licen[sc]e|psf licen[sc]e; 2.0
odbl; open database licen[sc]e|odbl; 1.0
odc-by; open data commons attribution licen[sc]e; 1.0
pddl; public domain dedication and licen[sc]e; 1.0
cecill; cecill free software licen[sc]e|cecill licen[sc]e|cecill; 1.0 1.1 2.0 2.1
ms-pl; microsoft public licen[sc]e
ms-rl; microsoft reciprocal licen[sc]e
bsd-2-clause; bsd 2 clause|2 clause bsd|simplified bsd|freebsd licen[sc]e
bsd-3-clause; bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd
bsd-4-clause; bsd 4 clause|4 clause bsd|original bsd
0bsd; bsd zero clause|zero clause bsd|0bsd
bsd; bsd licen[sc]e|bsd style licen[sc]e
mit; mit licen[sc]e|expat licen[sc]e|mit expat licen[sc]e|x11 licen[sc]e
mit-0; mit no attribution|mit 0 licen[sc]e
isc; isc licen[sc]e
zlib; zlib licen[sc]e|zlib libpng licen[sc]e
libpng; libpng licen[sc]e
curl; curl licen[sc]e
ncsa; university of illinois ncsa open source licen[sc]e|ncsa open source licen[sc]e
postgresql; postgresql licen[sc]e
openssl; openssl licen[sc]e
ruby; ruby licen[sc]e
vim; vim licen[sc]e
wtfpl; wtfpl|do what the fuck you want to public licen[sc]e
unlicense; unlicense|the unlicense
beerware; beerware licen[sc]e|beer ware licen[sc]e
upl; universal permissive licen[sc]e; 1.0
unicode; unicode licen[sc]e agreement|unicode licen[sc]e
w3c; w3c software notice and licen[sc]e|w3c licen[sc]e
cc0; cc0|creative commons zero; 1.0
cc-by-nc-nd; cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s; 2.0 2.5 3.0 4.0
cc-by-nc-sa; cc by nc sa|creative commons attribution non ?commercial share ?alike; 2.0 2.5 3.0 4.0
cc-by-nc; cc by nc|creative commons attribution non ?commercial; 2.0 2.5 3.0 4.0
cc-by-nd; cc by nd|creative commons attribution no ?deriv(?:ative)?s; 2.0 2.5 3.0 4.0
cc-by-sa; cc by sa|creative commons attribution share ?alike; 2.0 2.5 3.0 4.0
cc-by; cc by|creative commons attribution; 2.0 2.5 3.0 4.0
openrail; openrail|responsible ai licen[sc]e
llama; llama community licen[sc]e|llama 2 community licen[sc]e|llama 3 community licen[sc]e
gemma; gemma terms of use
"""

#: Passages that only the licence's own text has.
PASSAGES = """
mit; permission is hereby granted free of charge to any person obtaining a copy
isc; permission to use copy modify and or distribute this software for any purpose with or without fee
bsd; redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause; neither the name of .{1,80}? nor the names of its contributors may be used to endorse
bsd-4-clause; all advertising materials mentioning features or use of this software
gpl; everyone is permitted to copy and distribute verbatim copies of this licen[sc]e document
gpl; this program is free software you can redistribute it and or modify it
lgpl; this library is free software you can redistribute it and or modify it
apache; licensed under the apache licen[sc]e version 2 0 the licen[sc]e
apache; unless required by applicable law or agreed to in writing software distributed under the licen[sc]e
mpl; this source code form is subject to the terms of the mozilla public licen[sc]e
zlib; this software is provided as is without any express or implied warranty in no event
bsl; permission is hereby granted free of charge to any person or organization obtaining
unlicense; this is free and unencumbered software released into the public domain
public-domain; released into the public domain
public-domain; dedicated to the public domain
proprietary; all rights reserved no part of this
proprietary; unauthorized copying of this file via any medium is strictly prohibited
epl; this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e
cc-by; this work is licensed under a creative commons attribution
"""

#: Words that introduce a licence's name.
DECLARATIONS = ("licensed under", "licenced under", "released under", "distributed under", "published under", "available under", "covered by", "subject to", "governed by")

#: Every signature has one of these, so a text without them is not searched.
KEYWORDS = ("licen", "gpl", "gfdl", "mpl", "cddl", "eupl", "lppl", "sspl", "odbl", "cecill", "bsd", "wtfpl", "cc0", "cc by", "creative commons", "mit no attribution", "openrail", "gemma terms", "public domain", "permission to use copy", "permission is hereby granted", "redistribution and use", "names of its contributors", "advertising materials", "free software", "warranty", "rights reserved", "unauthorized copying")


def _opening(pattern: str) -> str:
    """The whole plain words at the start of a pattern."""
    plain = re.match("[a-z0-9 ]*", pattern)[0]
    if plain == pattern:
        return plain
    if pattern[len(plain)] == "?":
        plain = plain[:-1]
    return plain.rpartition(" ")[0]


def rules() -> list[Rule]:
    """All signatures in order: earlier ones win over later ones of the same priority and place."""
    out = [Rule(1, label, _opening(text), text) for label, text in (line.split("; ") for line in PASSAGES.strip().splitlines())]
    for line in NAMES.strip().splitlines():
        label, names, *versions = line.split("; ")
        numbers = versions[0].split() if versions else []
        tail = "(?: licen[sc]e)?(?: version| v)?"
        for number in numbers:
            digits = number.removesuffix(".0").replace(".", " ") + ("(?: 0)?" if number.endswith(".0") else "")
            out += [Rule(2, f"{label}-{number}", _opening(n), f"(?:{n}){tail} ?v?{digits}(?: only| or later| or any later version)?") for n in names.split("|")]
        identifier = label.replace("-", " ")
        out.append(Rule(1, label, "spdx license identifier", f"spdx license identifier {identifier}"))
        for verb in DECLARATIONS:
            out.append(Rule(1, label, verb, f"{verb}(?: the)?(?: terms of)?(?: the| a| an)? (?:{names})"))
        out += [Rule(3, label, _opening(n), n) for n in names.split("|")]
    return out

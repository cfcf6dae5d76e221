"""License detection rules, defined as regular expressions over lowercase tokens joined by single spaces.

All ASCII punctuation is treated as a delimiter, so `CC BY-NC 4.0` normalizes to `cc by nc 4 0`. Each table line holds
a label and a pattern. The single uppercase word is the rule's keyword: every match contains it, so the rule is only
evaluated on texts that contain that keyword. Labels follow the SPDX identifiers, in lowercase.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Label for false positives such as "not licensed under ...". These suppress overlapping matches and report no license.
NO_LICENSE = "-"


class Rule(NamedTuple):
    kind: str
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def parse_rules(kind: str, priority: int, confidence: float, table: str) -> list[Rule]:
    """Parse a table of labels and patterns into rules.

    In a pattern, `#2` expands to the notations for version 2 or 2.0, `#2.1` to those for 2.1, and `license` matches
    both the US and UK spellings.
    """

    def expand_version(match: re.Match) -> str:
        return f"(?:version |ver |v ?)?{match[1]}" + (
            f" {match[2]}" if match[2] else "(?: 0|(?! [1-9] ))"
        )

    rules = []
    for line in table.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        [keyword] = re.findall(r"\b[A-Z][A-Z0-9]*\b", pattern)
        pattern = re.sub(r"#(\d)(?:\.(\d))?", expand_version, pattern.lower())
        pattern = re.sub(r"\blicense", "licen[sc]e", pattern)
        rules.append(Rule(kind, label, keyword.lower(), pattern, priority, confidence))
    return rules


_NEGATION_RULES = r"""
-                 NOT (?:licensed|released|distributed|available) under (?:the |an? )?(?:gnu )?\w+(?: \w+){0,3}? license
-                 NOT (?:licensed|released|distributed|available) under (?:the )?(?:gnu )?(?:[al]?gpl\w*|mit|bsd|cc by)
-                 no LONGER (?:licensed|available) under (?:the )?(?:gnu )?\w+(?: \w+){0,3}? license
-                 INCOMPATIBLE with (?:the )?(?:gnu )?(?:[al]?gpl\w*|\w+(?: \w+){0,3}? license)
-                 not (?:yet )?in the public DOMAIN
"""

_SPDX_TAG_RULES = r"""
mit               SPDX license identifier mit
mit-0             SPDX license identifier mit 0
apache-2.0        SPDX license identifier apache 2 0
gpl-2.0           SPDX license identifier gpl 2 0(?: only)?
gpl-2.0-or-later  SPDX license identifier gpl 2 0 or later
gpl-3.0           SPDX license identifier gpl 3 0(?: only)?
gpl-3.0-or-later  SPDX license identifier gpl 3 0 or later
lgpl-2.1          SPDX license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0          SPDX license identifier lgpl 3 0(?: only| or later)?
agpl-3.0          SPDX license identifier agpl 3 0(?: only| or later)?
bsd-2-clause      SPDX license identifier bsd 2 clause
bsd-3-clause      SPDX license identifier bsd 3 clause
0bsd              SPDX license identifier 0bsd
mpl-2.0           SPDX license identifier mpl 2 0
epl-2.0           SPDX license identifier epl 2 0
isc               SPDX license identifier isc
zlib              SPDX license identifier zlib
bsl-1.0           SPDX license identifier bsl 1 0
unlicense         SPDX license identifier unlicense
cc0-1.0           SPDX license identifier cc0 1 0
"""

_LICENSE_TEXT_RULES = r"""
mit               permission is HEREBY granted free of charge to any person obtaining a copy of this software
mit               notice shall be included in all copies or SUBSTANTIAL portions of the software
mit               to use copy modify MERGE publish distribute sublicense and or sell copies of the software
x11               the name of the x CONSORTIUM shall not be used in advertising
isc               permission to use copy modify and (?:or )?distribute this software for any purpose with or without FEE
apache-2.0        licensed to the APACHE software foundation asf under one or more contributor license agreements
apache-2.0        APACHE license #2 the license you may not use this file except in compliance
apache-1.1        this product includes software developed by the APACHE software foundation
bsd               REDISTRIBUTION and use in source and binary forms with or without modification are permitted
bsd-3-clause      neither the name of (?:\w+ ){1,12}?contributors may be used to ENDORSE or promote products
bsd-4-clause      all ADVERTISING materials mentioning features or use of this software must display
gpl-2.0-or-later  gnu general public license as published by the free software FOUNDATION either version 2
gpl-3.0-or-later  gnu general public license as published by the free software FOUNDATION either version 3
gpl-2.0           gnu general public license version 2 as published by the free software FOUNDATION
lgpl-2.1          LESSER general public license as published by the free software foundation either version 2 1
lgpl-3.0          LESSER general public license as published by the free software foundation either version 3
agpl-3.0          AFFERO general public license as published by the free software foundation either version 3
gfdl              with no INVARIANT sections no front cover texts and no back cover texts
mpl-2.0           this source code form is subject to the terms of the MOZILLA public license #2
mpl-1.1           the contents of this file are subject to the MOZILLA public license #1.1
epl               this program and the ACCOMPANYING materials are made available under the terms
zlib              altered source versions must be PLAINLY marked as such
bsl-1.0           granted free of charge to any person or ORGANIZATION obtaining a copy of the software
unlicense         this is free and UNENCUMBERED software released into the public domain
cc0-1.0           has WAIVED all copyright and related or neighbou?ring rights
beerware          you think this stuff is worth it you can buy me a BEER in return
json              the software shall be used for good not EVIL
postgresql        for any purpose without FEE and without a written agreement is hereby granted
fsfap             with or without modification are permitted in any medium without ROYALTY
ofl               neither the FONT software nor any of its individual components
ncsa              to DEAL with the software without restriction
public-domain     the author DISCLAIMS copyright to this source code
proprietary       UNAUTHORIZED copying of this file via any medium is strictly prohibited
proprietary       no part of this (?:publication|book|work|document) may be REPRODUCED
proprietary       may not be (?:copied|reproduced|distributed) (?:\w+ ){0,8}?without (?:\w+ ){0,3}?WRITTEN permission
"""

_URL_RULES = r"""
mit               OPENSOURCE org licenses? mit
bsd-2-clause      OPENSOURCE org licenses? bsd 2 clause
bsd-3-clause      OPENSOURCE org licenses? bsd 3 clause
isc               OPENSOURCE org licenses? isc
apache-2.0        APACHE org licenses license 2 0
gpl               GNU org (?:licenses|copyleft) gpl
gpl-2.0           GNU org licenses (?:old licenses )?gpl 2 0
gpl-3.0           GNU org licenses gpl 3 0
lgpl              GNU org licenses (?:old licenses )?lgpl
agpl-3.0          GNU org licenses agpl
gfdl              GNU org (?:licenses|copyleft) fdl
mpl-2.0           MOZILLA org (?:en us )?mpl 2 0
epl-1.0           ECLIPSE org legal epl v10
epl-2.0           ECLIPSE org legal epl 2 0
bsl-1.0           BOOST org license 1 0 txt
unlicense         UNLICENSE org
ofl               scripts SIL org ofl
cc-by             CREATIVECOMMONS org licenses by \d \d
cc-by-sa          CREATIVECOMMONS org licenses by sa
cc-by-nd          CREATIVECOMMONS org licenses by nd
cc-by-nc          CREATIVECOMMONS org licenses by nc
cc-by-nc-sa       CREATIVECOMMONS org licenses by nc sa
cc-by-nc-nd       CREATIVECOMMONS org licenses by nc nd
cc0-1.0           CREATIVECOMMONS org publicdomain zero
public-domain     CREATIVECOMMONS org publicdomain mark
odbl              OPENDATACOMMONS org licenses odbl
odc-by            OPENDATACOMMONS org licenses by
pddl              OPENDATACOMMONS org licenses pddl
"""

_VERSION_RULES = r"""
apache-1.0        APACHE (?:software )?license #1
apache-1.1        APACHE (?:software )?license #1.1
apache-2.0        APACHE (?:software )?license #2
apache-2.0        APACHE #2 licensed?
apache-2.0        under (?:the )?APACHE #2
gpl-1.0           (?:gnu )?GENERAL public license (?:gpl )?#1
gpl-2.0           (?:gnu )?GENERAL public license (?:gpl )?#2
gpl-3.0           (?:gnu )?GENERAL public license (?:gpl )?#3
gpl-2.0-or-later  (?:gnu )?GENERAL public license #2 or (?:at your option )?(?:any )?later
gpl-3.0-or-later  (?:gnu )?GENERAL public license #3 or (?:at your option )?(?:any )?later
gpl-2.0           GPL #2
gpl-3.0           GPL #3
gpl-2.0-or-later  GPL #2 or (?:any )?later
gpl-3.0-or-later  GPL #3 or (?:any )?later
gpl-2.0           GPLV2
gpl-3.0           GPLV3
lgpl-2.0          (?:gnu )?LIBRARY general public license (?:lgpl )?#2
lgpl-2.0          (?:gnu )?LESSER general public license (?:lgpl )?#2
lgpl-2.1          (?:gnu )?LESSER general public license (?:lgpl )?#2.1
lgpl-3.0          (?:gnu )?LESSER general public license (?:lgpl )?#3(?: or (?:at your option )?(?:any )?later)?
lgpl-2.1          LGPL #2.1
lgpl-3.0          LGPL #3
lgpl-2.1          LGPLV2 1
lgpl-3.0          LGPLV3
agpl-3.0          (?:gnu )?AFFERO general public license (?:agpl )?#3(?: or (?:at your option )?(?:any )?later)?
agpl-3.0          AGPL #3
agpl-3.0          AGPLV3
gfdl-1.2          free DOCUMENTATION license #1.2
gfdl-1.3          free DOCUMENTATION license #1.3
mpl-1.1           MOZILLA public license (?:mpl )?#1.1
mpl-2.0           MOZILLA public license (?:mpl )?#2
mpl-1.1           MPL #1.1
mpl-2.0           MPL #2
epl-1.0           ECLIPSE public license (?:epl )?#1
epl-2.0           ECLIPSE public license (?:epl )?#2
epl-1.0           EPL 1 0
epl-2.0           EPL 2 0
cddl-1.0          CDDL #1
cddl-1.1          CDDL #1.1
eupl-1.1          EUPL #1.1
eupl-1.2          EUPL #1.2
artistic-1.0      ARTISTIC license #1
artistic-2.0      ARTISTIC license #2
afl-3.0           ACADEMIC free license (?:afl )?#3
osl-3.0           open SOFTWARE license (?:osl )?#3
ofl-1.1           open FONT license (?:ofl )?#1.1
bsl-1.0           BOOST software license #1
busl-1.1          BUSINESS source license #1.1
elastic-2.0       ELASTIC license #2
cecill-2.1        CECILL (?:license )?#2.1
bsd-2-clause      BSD (?:2|two) clause
bsd-2-clause      (?:2 clause|two clause|simplified) BSD
bsd-3-clause      BSD (?:3|three) clause
bsd-3-clause      (?:3 clause|three clause|new|modified|revised) BSD
bsd-4-clause      BSD (?:4|four) clause
bsd-4-clause      (?:4 clause|four clause|original) BSD license
0bsd              (?:zero|0) clause BSD
mit-0             mit no ATTRIBUTION
cc-by             CC by \d \d
cc-by-sa          CC by sa(?: \d \d)?
cc-by-nd          CC by nd(?: \d \d)?
cc-by-nc          CC by nc(?: \d \d)?
cc-by-nc-sa       CC by nc sa(?: \d \d)?
cc-by-nc-nd       CC by nc nd(?: \d \d)?
cc-by             creative COMMONS attribution
cc-by-sa          creative COMMONS attribution share ?alike
cc-by-nd          creative COMMONS attribution no ?deriv\w+
cc-by-nc          creative COMMONS attribution non ?commercial
cc-by-nc-sa       creative COMMONS attribution non ?commercial share ?alike
cc-by-nc-nd       creative COMMONS attribution non ?commercial no ?deriv\w+
cc-by             creative commons NAMENSNENNUNG
cc-by-sa          creative commons NAMENSNENNUNG weitergabe unter gleichen bedingungen
cc-by-nc          creative commons NAMENSNENNUNG nicht ?kommerziell
cc-by-nc          creative COMMONS attribution pas d utilisation commerciale
cc-by-sa          creative COMMONS attribution partage dans les mêmes conditions
cc-by             creative COMMONS (?:reconocimiento|atribución)
cc-by-nc          creative COMMONS (?:reconocimiento|atribución) no ?comercial
cc0-1.0           CC0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0           creative COMMONS zero
"""

_NAME_RULES = r"""
mit               (?:licensed|released|distributed|available) under (?:the terms of )?(?:the )?MIT(?: license)?
mit               MIT (?:style )?licensed
mit               license MIT
mit               EXPAT license
mit               MIT lizenz
x11               X11 license
apache            APACHE software license
gpl               under (?:the terms of )?(?:the )?(?:gnu )?GPL
gpl               GNU (?:general )?public license
gpl               licence publique générale GNU
lgpl              (?:gnu )?LESSER (?:general )?public license
lgpl              (?:gnu )?LIBRARY general public license
lgpl              LGPL
agpl              (?:gnu )?AFFERO (?:general public license|gpl)
agpl              AGPL
gfdl              gnu free DOCUMENTATION license
gfdl              GFDL
bsd               BSD (?:style |like )?licensed?
bsd-2-clause      FREEBSD license
isc               ISC licensed?
mpl               MOZILLA public license
npl               NETSCAPE public license
epl               ECLIPSE public license
bsd-3-clause      ECLIPSE distribution license
cpl-1.0           COMMON public license
cpal-1.0          common public ATTRIBUTION license
ipl-1.0           IBM public license
cddl              common development and DISTRIBUTION license
eupl              EUROPEAN union public license
cecill            CECILL
artistic          ARTISTIC license
artistic          same terms as PERL (?:5 )?itself
psf-2.0           PYTHON software foundation license
php               PHP license
ruby              RUBY license
postgresql        POSTGRESQL license
openssl           OPENSSL license
zlib              ZLIB (?:libpng )?license
ncsa              NCSA open source license
ms-pl             MICROSOFT public license
ms-rl             MICROSOFT reciprocal license
apsl              APPLE public source license
lppl              LATEX project public license
zpl               ZOPE public license
upl-1.0           universal PERMISSIVE license
ecl-2.0           EDUCATIONAL community license
blueoak-1.0.0     blue OAK model license
mulanpsl          MULAN (?:permissive software license|psl)
unicode           UNICODE (?:inc )?license
unlicense         the UNLICENSE
wtfpl             WTFPL
ofl               open FONT license
sspl-1.0          SERVER side public license
commons-clause    COMMONS clause
polyform          POLYFORM (?:noncommercial|shield|strict|small business|perimeter)
hippocratic       HIPPOCRATIC license
openrail          OPENRAIL
odbl              open DATABASE license
odbl              ODBL
odc-by            open data COMMONS attribution license
pddl              public domain DEDICATION and license
cdla              COMMUNITY data license agreement
ogl-uk            open GOVERNMENT license
etalab            license OUVERTE
dl-de             DATENLIZENZ deutschland
fal               free ART license
public-domain     (?:released|placed|dedicated|is|are) (?:in|into|to) the public DOMAIN
"""

_HINT_RULES = r"""
creative-commons  creative COMMONS
public-domain     GEMEINFREI
public-domain     dans le DOMAINE public
proprietary       all rights RESERVED
proprietary       alle rechte VORBEHALTEN
proprietary       tous DROITS r(?:é|É|e)serv(?:é|É|e)s
proprietary       todos los derechos RESERVADOS
proprietary       todos os direitos RESERVADOS
proprietary       tutti i diritti RISERVATI
proprietary       alle rechten VOORBEHOUDEN
proprietary       PROPRIETARY and confidential
proprietary       confidential and PROPRIETARY
proprietary       end user license AGREEMENT
non-commercial    for (?:personal (?:and |or )?)?non COMMERCIAL (?:use|purposes) only
non-commercial    for NONCOMMERCIAL (?:use|purposes) only
non-commercial    not for COMMERCIAL use
research-only     for (?:academic |non commercial )?RESEARCH (?:use|purposes) only
no-training       (?:may|must) not be used (?:to train|for training) (?:\w+ ){0,3}?MODELS
"""

# Exact matches for the most common license names. Nearly every other rule is more specific.
BASE_RULES = [
    Rule("base", "mit", "license", "mit license", 20, 0.6),
    Rule("base", "apache", "apache", "apache license", 20, 0.6),
    Rule("base", "gpl", "general", "general public license", 20, 0.6),
]

RULES = (
    *parse_rules("denial", 80, 0.0, _NEGATION_RULES),
    *parse_rules("tag", 70, 1.0, _SPDX_TAG_RULES),
    *parse_rules("wording", 60, 0.95, _LICENSE_TEXT_RULES),
    *parse_rules("address", 50, 0.9, _URL_RULES),
    *parse_rules("version", 40, 0.85, _VERSION_RULES),
    *parse_rules("name", 30, 0.75, _NAME_RULES),
    *BASE_RULES,
    *parse_rules("hint", 10, 0.5, _HINT_RULES),
)

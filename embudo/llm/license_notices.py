"""Recognises the licence that a text names, by its SPDX identifier.

An ``SPDX-License-Identifier`` tag counts as it stands, also with an expression such as
``MIT OR Apache-2.0``. Otherwise every line that speaks of a licence is compared with template notices,
alone and with the lines around it, as notices are often wrapped. The measure is the cosine of
TF-IDF vectors whose weights come from the templates, so a text gets the same licence in any corpus.

Versions and variants have templates of their own. Words that tell licences apart (names, version
numbers, "lesser", "noncommercial", "or later") must agree exactly, however similar the rest is: a
version or variant without a template is not taken for another one.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import lru_cache
from textwrap import wrap

#: What notices call each licence.
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "MIT-0": ["MIT No Attribution License", "MIT No Attribution"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "0BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Revised BSD License", "Modified BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "Original BSD License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0"],
}
#: Licences with versions: the start of the identifier, names, versions.
VERSIONED = [
    ("Apache", ["Apache License", "Apache Software License", "Apache"], ["1.0", "1.1", "2.0"]),
    ("GPL", ["GNU General Public License", "GPL"], ["1.0", "2.0", "3.0"]),
    ("LGPL", ["GNU Lesser General Public License", "LGPL"], ["2.0", "2.1", "3.0"]),
    ("AGPL", ["GNU Affero General Public License", "AGPL"], ["1.0", "3.0"]),
    ("GFDL", ["GNU Free Documentation License", "GFDL"], ["1.1", "1.2", "1.3"]),
    ("MPL", ["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
    ("EPL", ["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    ("EUPL", ["European Union Public Licence", "EUPL"], ["1.0", "1.1", "1.2"]),
    ("CDDL", ["Common Development and Distribution License", "CDDL"], ["1.0", "1.1"]),
    ("CPL", ["Common Public License"], ["1.0"]),
    ("BSL", ["Boost Software License"], ["1.0"]),
    ("OFL", ["SIL Open Font License"], ["1.0", "1.1"]),
    ("Artistic", ["Artistic License"], ["1.0", "2.0"]),
    ("AFL", ["Academic Free License"], ["1.1", "1.2", "2.0", "2.1", "3.0"]),
    ("OSL", ["Open Software License"], ["1.0", "1.1", "2.0", "2.1", "3.0"]),
    *[(f"CC-{kind}", [f"Creative Commons {kind}"], ["1.0", "2.0", "2.5", "3.0 Unported License", "3.0", "4.0 International License", "4.0"])
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")],
]
#: Sentences of licence texts that give no name.
SENTENCES = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
                     "endorse or promote products derived from this software without specific prior written permission"],
    "BSD-4-Clause": ["All advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "HPND": ["Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without fee is hereby "
             "granted, provided that the above copyright notice appear in all copies"],
    "Artistic-1.0": ["The intent of this document is to state the conditions under which a Package may be copied"],
    "Python-2.0": ["Python Software Foundation License Version 2", "PSF License Agreement for Python",
                   "This License Agreement is between the Python Software Foundation and the Individual or Organization"],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"],
}
#: Texts of these licences hold sentences of the licences behind them, which then don't count.
HOLDS = {"MIT-0": {"MIT"}, "0BSD": {"ISC"}, "BSD-3-Clause": {"BSD-2-Clause"}, "BSD-4-Clause": {"BSD-2-Clause", "BSD-3-Clause"},
         "HPND": {"ISC", "0BSD"}, "Artistic-1.0": {"BSD-3-Clause"}, "Artistic-2.0": {"BSD-3-Clause"}, "Python-2.0": {"HPND", "ISC", "0BSD", "BSD-3-Clause"}}

#: Spellings that mean the same, applied in this order to text in lower case.
SPELLINGS = [(re.compile(pattern), plain) for pattern, plain in [
    (r"\b(\d+ )?(january|february|march|april|may|june|july|august|september|october|november|december)( \d+[a-z]*,)? (19|20)\d\d", " "),
    (r"licence", "license"), (r"\bgnu (lesser|library) (general public license|gpl)|\bgnu lgpl", " lgpl "),
    (r"\b(gnu )?affero (general public license|gpl)|\bgnu agpl", " agpl "), (r"\bgnu general public license|\bgnu gpl", " gpl "),
    (r"creative commons|\bcc(?=[- ]by)", " cc "), (r"attribution(?=[- ]+(non|share|no|[1-4]\.))", " by "),
    (r"non[- ]?commercial", " nc "), (r"share[- ]?alike", " sa "), (r"no[- ]?deriv\w*", " nd "),
    (r"(?<=\d)\+", " or later "), (r"(\b|(?<=pl))v\.? ?(?=\d)", " version "),
    (r"\b(two|2)[- ]clause", " 2 clause "), (r"\b(three|3)[- ]clause", " 3 clause "), (r"\b(four|4)[- ]clause", " 4 clause "),
    (r"(?<=\d)\.0(?!\d|\.\d)", " "),
]]
TERM = re.compile(r"cc0|0bsd|\d+(?:\.\d+)*|[a-z]+")
#: Words around names in notices, and words of names that many licences share.
SHARED = set("it under terms of as published by foundation either or at your option any version the and to do what you want "
             "license public general software free open common universal clause international unported".split())
LEADS = ["", "Licensed under the ", "This work is released under the terms of the ", "This Source Code Form is subject to the terms of the ",
         "This work is licensed under a "]
#: Words that turn a licence into another one.
VARIANT = {"nc", "sa", "nd", "later"}
#: The weight of words that no template holds, between that of common words and that of names.
OTHER = 2.0
TAG_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.:+-]*\)*"
TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({TAG_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{TAG_ID})*)", re.IGNORECASE)
#: Also read by Spark, so without Python's own syntax.
SPEAKS = ("(?i)licen[cs]e|creative commons|\\bcc[- ]by|\\bcc0|gpl|\\bmpl|permission (is|to use)|redistribution and use|endorse or promote|"
          "neither the name|advertising materials|state the conditions under which|unencumbered|wtfpl|mit no attribution|all rights reserved")
#: Claims or grants of rights, whatever the licence.
CLAIMS = re.compile(r"all rights reserved|spdx-license-identifier:|\blicen[cs]ed (\w+ ){0,3}under\b|\bunder [^\n]{0,80}\blicen[cs]e\b|"
                    r"permission is (hereby )?granted|permission to use, copy|redistribution and use in", re.IGNORECASE)
#: Characters in a line of a notice.
WIDTH = 120
#: Pointers to a licence file, which leave the licence to that file.
POINTS = re.compile(r"\b(see|in|with|read)\b[^.\n]{0,40}\b(LICEN[CS]E|COPYING)\b|\b(LICEN[CS]E|COPYING|licen[cs]e)(\.\w+)? file\b")


def terms(text: str) -> list[str]:
    text = re.sub(r"[\s*#/]+", " ", text.lower())
    for pattern, plain in SPELLINGS:
        text = pattern.sub(plain, text)
    return TERM.findall(text)


def _templates() -> list[tuple[str, Counter, frozenset]]:
    """(licence, terms, terms that a notice must hold) of every template."""
    named = [(spdx, name) for spdx, names in NAMES.items() for name in names]
    for start, names, versions in VERSIONED:
        for full in versions:
            version = full.split()[0]
            named += [(f"{start}-{version}", f"{name}{word} {full}") for name in names for word in ("", " version")]
            if start in ("GPL", "LGPL", "AGPL", "GFDL"):
                named += [(f"{start}-{version}-or-later", f"{names[-1]} version {version} or later"),
                          (f"{start}-{version}-or-later", f"it under the terms of the {names[0]} as published by the Free Software "
                           f"Foundation, either version {version} of the License, or (at your option) any later version")]
                named.append((f"{start}-{version}", f"under the terms of the {names[0]} version {version} as published by the Free Software Foundation"))
    made = []
    for spdx, name in named:
        must = frozenset(t for t in terms(name) if t not in SHARED)
        made += [(spdx, Counter(terms(lead + name)), must) for lead in LEADS]
    made += [(spdx, Counter(terms(text)), frozenset()) for spdx, texts in SENTENCES.items() for text in texts]
    return made


TEMPLATES = _templates()
_HELD = Counter(term for _, held, _ in TEMPLATES for term in held)
WEIGHTS = {term: math.log((len(TEMPLATES) + 1) / (n + 1)) + 1 for term, n in _HELD.items()}
IDS = {spdx.lower(): spdx for spdx, _, _ in TEMPLATES}


def _length(held: Counter) -> float:
    return math.sqrt(sum((n * WEIGHTS.get(term, OTHER)) ** 2 for term, n in held.items()))


#: (licence, terms, length) of the templates by the terms that a notice must hold.
BY_NAME = defaultdict(list)
for _spdx, _terms, _must in TEMPLATES:
    BY_NAME[_must].append((_spdx, _terms, _length(_terms)))


@lru_cache(20_000)
def matches(passage: str, least: float) -> dict[str, float]:
    """The licences whose templates resemble a passage, with the similarity of the nearest template."""
    held = Counter(terms(passage))
    variant, length, found = VARIANT & held.keys(), _length(held), {}
    for spdx, wanted, own in (template for must, group in BY_NAME.items() if must <= held.keys() for template in group):
        if variant == VARIANT & wanted.keys():
            alike = sum(n * held[term] * WEIGHTS[term] ** 2 for term, n in wanted.items() if term in held) / (length * own)
            if alike >= least:
                found[spdx] = max(found.get(spdx, 0.0), round(alike, 9))
    return found


def recognise(text: str, least: float = 0.6) -> tuple[str | None, float | None]:
    """The licence that a text names and the similarity of its notice; of equally similar ones the first by name."""
    tag = TAG.search(text)
    if tag:
        return re.sub(r"[\w.+-]+", lambda name: IDS.get(name[0].lower(), name[0]), tag[1]), 1.0
    # long lines are wrapped like others, so a licence on one line is found and passages stay short
    lines, found = [part for line in text.split("\n") for part in (wrap(line, WIDTH) if len(line) > WIDTH else [line])], {}
    for at, line in enumerate(lines):
        if re.search(SPEAKS, line):
            for first, last in ((at, at + 1), (at, at + 2), (at, at + 3), (at - 1, at + 1), (at - 1, at + 2)):
                for spdx, alike in matches("\n".join(lines[max(first, 0):last]), least).items():
                    found[spdx] = max(found.get(spdx, 0.0), alike)
    for spdx in HOLDS.keys() & found.keys():
        for part in HOLDS[spdx]:
            found.pop(part, None)
    return min(((spdx, alike) for spdx, alike in found.items()), key=lambda f: (-f[1], f[0]), default=(None, None))


def claims_rights(text: str) -> bool:
    """Whether a text has a notice of its own that doesn't leave the licence to a licence file."""
    return bool(CLAIMS.search(text)) and not POINTS.search(text)

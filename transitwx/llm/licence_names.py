"""Licenses that a text names: "released under the MIT license", titles and SPDX tags.

One-line notices are too short and too varied to compare with a template. A
name counts where the words around it put something under that license, not
where a text only talks about it.
"""

from __future__ import annotations

import re

_L = "licen[sc]e"
#: An optional version after a name; {} is the name of its group.
_VERSION = (
    rf"(?:(?: (?:as published by the free software foundation|either|only|{_L}))*"
    r" ?(?:(?:version|ver\.?|v\.?) ?(?=\d)|(?=\d\.\d|\d(?: or (?:later|newer)|\.?(?: \.|$)|\.(?!\d)| only)))(?P<{}_version>\d(?:\.\d)?))?"
)
#: Licenses with versions, by SPDX prefix; a name without a version stands for the prefix alone.
_VERSIONED = {
    "AGPL": rf"(?:gnu )?affero (?:gnu )?(?:general )?public {_L}|(?:gnu )?agpl",
    "LGPL": rf"(?:gnu )?(?:lesser|library) (?:gnu )?(?:general )?public {_L}|(?:gnu )?lgpl",
    "GPL": rf"gnu (?:general )?public {_L}|general public {_L}|(?:gnu )?gpl",
    "GFDL": rf"(?:gnu )?free documentation {_L}|gfdl",
    "Apache": rf"apache(?: software)? {_L}|apache(?= ?v?[12]\b)",
    "MPL": rf"mozilla public {_L}|mpl",
    "EPL": rf"eclipse public {_L}|epl",
    "EUPL": rf"european union public {_L}|eupl",
    "CDDL": rf"common development and distribution {_L}|cddl",
    "Artistic": rf"artistic(?: {_L}|(?= \d))",
    "BSL": rf"boost software {_L}|bsl",
    "OFL": rf"(?:sil )?open font {_L}|ofl",
}
_PLAIN = {
    "MIT": "mit(?: x11| expat)?|expat|x11",
    "ISC": "isc",
    "Zlib": "zlib(?: libpng)?",
    "WTFPL": f"wtfpl|do what the fuck you want to public {_L}",
    "Unlicense": "unlicense",
    "ODbL": f"(?:odc )?open (?:data commons open )?database {_L}|odbl",
    "PSF": f"(?:python software foundation|psf) {_L}",
}
_CC_PARTS = {"NC": "nc|non ?commercial", "ND": r"nd|no ?deriv(?:ative)?s?(?: works)?", "SA": "sa|share ?alike"}
_CC = (
    rf"(?P<cc>(?:cc|creative ?commons(?:\.org licenses)?) (?:by|attribution)(?P<parts>(?: (?:{'|'.join(_CC_PARTS.values())})\b)*)"
    rf"(?: (?:{_L}|international|unported|generic|version|v\.?))* ?(?P<cc_version>\d\.\d)?)"
)
_ZERO = r"(?P<zero>cc0|cc zero|creative ?commons (?:zero|cc0)|creativecommons\.org publicdomain zero)(?: (?:universal|1\.0))*"
_BSD = rf"(?P<bsd>(?:(?P<before>[0-4]|two|three|four) clause )?(?:(?P<kind>new|modified|revised|simplified|free) )?bsd(?: (?P<after>[0-4]|two|three|four) clause)?)"
_NAME = re.compile(
    rf"\b(?:{_CC}|{_ZERO}|{_BSD}|"
    + "|".join(f"(?P<{n}>{words}){_VERSION.format(n)}" for n, words in _VERSIONED.items())
    + "|"
    + "|".join(f"(?P<{n}>{words})" for n, words in _PLAIN.items())
    + r")(?![a-z0-9])"
)
_CLAUSES = {"two": "2", "three": "3", "four": "4", "new": "3", "modified": "3", "revised": "3", "simplified": "2", "free": "2"}
#: Words between "under" and a name, and between two names.
_BETWEEN = re.compile(
    rf"(?:(?:the|an?|terms?|and|or|conditions|provisions|of|either|both|any|under|dual|{_L}[sd]?|by|to|with|at|your|option|later|newer|"
    r"permissive|free|open|source|style|same|this|that|v\.|international|(?:version|v) ?\d(?:\.\d)?) )*"
)
#: What puts something under the license named next.
_LEAD = re.compile(
    r"\b(?:(?:licen[sc]ed|licensing|released|distribut(?:ed|e|able)|available|published|provided|issued|offered|shared|covered|governed|subject|"
    r"redistribute|modify|used?|placed|contributed)\b(?:[^.]|\.(?=\S)){0,120}?\b(?:under|governed by|covered by|subject to)"
    rf"|(?:governed|covered) by|subject to|{_L}(?: \.)?(?: is| type)?) "
    rf"|\b(?=creativecommons\.org |cc0 1\.0|cc by[a-z ]* \d\.\d|(?:mit|bsd|isc|l?gpl|apache)(?: ?v?\d(?:\.\d)?)? licen[sc]ed\b)"
)
_TITLE_REST = re.compile(rf"(?: ?(?:{_L}|international|public|the|\d(?:\.\d)?|(?:\d\d? )?(?:january|february|march|april|may|june|july|august|september|october|november|december) \d{{4}}|\.))*")
_SPDX_ID = r"(?:\(\s*)*[a-z0-9][a-z0-9.+-]*(?:\s*\))*"
_SPDX = re.compile(rf"spdx-license-identifier:\s*({_SPDX_ID}(?:\s+(?:or|and|with)\s+{_SPDX_ID})*)", re.I)
#: RE2 pattern of lower-cased texts that can name a license at all.
MENTION = r"licen[sc]|gpl|creative ?commons|\bcc0|\bcc[ -]by|apache[ -]v?[12]|\bmpl|\bbsd\b|under (the )?(mit|isc|zlib|epl|eupl|cddl|odbl|wtfpl|ofl|bsl)\b"


def _plain(text: str) -> str:
    """Words parted by single spaces, without comment marks; an empty line becomes a full stop of its own."""
    text = re.sub(r"\n[^\S\n]*(?:[*#/;%-]+[^\S\n]*)?(?=\n)", " \x00 ", text)
    return re.sub(r"[^\w.\x00]+|_+", " ", text).replace("\x00", ".") + " "


def _identifier(name: re.Match) -> str:
    found = name.groupdict()
    if found["cc"]:
        parts = [p for p, words in _CC_PARTS.items() if re.search(rf"\b(?:{words})\b", found["parts"])]
        return "-".join(["CC-BY", *parts, *filter(None, [found["cc_version"]])])
    if found["zero"]:
        return "CC0-1.0"
    if found["bsd"]:
        clauses = found["before"] or found["after"] or found["kind"]
        return f"BSD-{_CLAUSES.get(clauses, clauses)}-Clause" if clauses else "BSD"
    for prefix in _VERSIONED:
        if found[prefix]:
            earlier = re.search(r"\b(?:version|v) ?(\d(?:\.\d)?)(?: or [a-z ]{5,30}| only)? of the $", name.string[max(0, name.start() - 70) : name.start()])
            version = found[f"{prefix}_version"] or (earlier and earlier[1])
            return f"{prefix}-{version if '.' in version else version + '.0'}" if version else prefix
    return next(n for n in _PLAIN if found[n])


def named_licences(text: str, lowered: str) -> set[str]:
    """SPDX identifiers, without "-only" and "-or-later", of the licenses that a text says it or a part of it is under."""
    names = set()
    for tag in _SPDX.finditer(text) if "spdx" in lowered else ():
        for part in re.split(r"(?i)\s+(?:or|and)\s+", tag[1]):
            part = re.sub(r"(?i)-only$|-or-later$|\+$", "", part.strip("() ").split()[0].rstrip(")."))
            known = _NAME.fullmatch(_plain(part.lower()).strip())
            names.add(_identifier(known) if known else part)
    lowered = _SPDX.sub(" ", lowered)
    plain = _plain(lowered)
    for lead in _LEAD.finditer(plain):
        at = _BETWEEN.match(plain, lead.end()).end()
        while name := _NAME.match(plain, at):
            names.add(_identifier(name))
            at = _BETWEEN.match(plain, min(len(plain), name.end() + 1)).end()
    for line in re.finditer(r"(?m)^[^\n]{0,20}\b[^\n]{0,60}licen[sc]e\b[^\n]{0,40}$(?:\n\W*version \d[^\n]{0,30}$)?", lowered):
        title = re.sub(r"^ ?(?:the )?", "", _plain(line[0])).rstrip()
        name = _NAME.match(title)
        if name and _TITLE_REST.fullmatch(title, name.end()):
            names.add(_identifier(name))
    return names

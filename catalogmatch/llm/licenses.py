"""Find licence notices in text by ordered signature rules.

A rule is an expression with a keyword that every match contains; one pass over
a text finds the keywords, and only their rules run. Both read line breaks,
with the comment signs around them, and runs of white space as one space. A
detection inside that of a rule of the same or a higher priority is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from catalogmatch.llm.frames import with_columns
from catalogmatch.llm.words import ALPHANUMERIC, find_words, word_hashes

#: Phrases whose words must stand one after the other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Identifier, how the licence is named in prose, keywords of which every such name has one, and part of its address.
LICENSES = (
    ("Apache-1.1", r"apache (?:software )?licen[sc]e,? (?:version |v)?1\.1", "apache", "apache.org/licenses/license-1.1"),
    ("Apache-2.0", r"apache (?:software )?licen[sc]e(?:,? (?:version |v)?2(?:\.0)?)?", "apache", "apache.org/licenses/license-2.0"),
    ("MIT", r"\bmit licen[sc]e", "mit licen", "opensource.org/licenses/mit"),
    ("X11", r"\bx11 licen[sc]e", "x11 licen", "spdx.org/licenses/x11"),
    ("ISC", r"\bisc licen[sc]e", "isc licen", "opensource.org/licenses/isc"),
    ("0BSD", r"zero[- ]clause bsd|\b0bsd\b", "bsd", "opensource.org/licenses/0bsd"),
    ("BSD-2-Clause", r"simplified bsd|(?:2|two)[- ]clause bsd|bsd[- ]2[- ]clause", "bsd", "opensource.org/licenses/bsd-2-clause"),
    ("BSD-3-Clause", r"(?:new|modified|revised) bsd|(?:3|three)[- ]clause bsd|bsd[- ]3[- ]clause", "bsd", "opensource.org/licenses/bsd-3-clause"),
    ("BSD-4-Clause", r"original bsd|(?:4|four)[- ]clause bsd|bsd[- ]4[- ]clause", "bsd", "spdx.org/licenses/bsd-4-clause"),
    ("GPL-1.0", r"gnu general public licen[sc]e,? (?:version |v)1|\bgpl ?v?1\b", "gpl|gnu general", "gnu.org/licenses/old-licenses/gpl-1.0"),
    ("GPL-2.0", r"gnu general public licen[sc]e,? (?:version |v)2|\bgpl ?v?-?2\b", "gpl|gnu general", "gnu.org/licenses/old-licenses/gpl-2.0"),
    ("GPL-3.0", r"gnu general public licen[sc]e,? (?:version |v)3|\bgpl ?v?-?3\b", "gpl|gnu general", "gnu.org/licenses/gpl-3.0"),
    ("LGPL-2.1", r"lesser general public licen[sc]e,? (?:version |v)2\.1|\blgpl ?v?-?2(?:\.1)?\b", "lgpl|lesser general", "gnu.org/licenses/old-licenses/lgpl-2.1"),
    ("LGPL-3.0", r"lesser general public licen[sc]e(?:,? (?:version |v)3)?", "lesser general", "gnu.org/licenses/lgpl-3.0"),
    ("AGPL-3.0", r"affero general public licen[sc]e(?:,? (?:version |v)3)?", "affero", "gnu.org/licenses/agpl-3.0"),
    ("GFDL-1.3", r"free documentation licen[sc]e", "free documentation", "gnu.org/licenses/fdl-1.3"),
    ("MPL-1.1", r"mozilla public licen[sc]e,? (?:version |v)?1\.1", "mozilla public", "mozilla.org/mpl/1.1"),
    ("MPL-2.0", r"mozilla public licen[sc]e(?:,? (?:version |v)?2\.0)?", "mozilla public", "mozilla.org/mpl/2.0"),
    ("EPL-1.0", r"eclipse public licen[sc]e,?(?: -)? (?:version |v)?1\.0", "eclipse public", "eclipse.org/legal/epl-v10"),
    ("EPL-2.0", r"eclipse public licen[sc]e(?:,?(?: -)? (?:version |v)?2\.0)?", "eclipse public", "eclipse.org/legal/epl-2.0"),
    ("EUPL-1.2", r"european union public licen[sc]e", "european union public", "eupl.eu/1.2"),
    ("CDDL-1.0", r"common development and distribution licen[sc]e", "common development", "opensource.org/licenses/cddl-1.0"),
    ("CPL-1.0", r"common public licen[sc]e", "common public", "opensource.org/licenses/cpl1.0"),
    ("CPAL-1.0", r"common public attribution licen[sc]e", "common public", "opensource.org/licenses/cpal-1.0"),
    ("IPL-1.0", r"ibm public licen[sc]e", "ibm public", "opensource.org/licenses/ipl-1.0"),
    ("SPL-1.0", r"sun public licen[sc]e", "sun public", "opensource.org/licenses/spl-1.0"),
    ("QPL-1.0", r"q public licen[sc]e", "q public", "opensource.org/licenses/qpl-1.0"),
    ("OSL-3.0", r"open software licen[sc]e", "open software", "opensource.org/licenses/osl-3.0"),
    ("AFL-3.0", r"academic free licen[sc]e", "academic free", "opensource.org/licenses/afl-3.0"),
    ("Artistic-1.0", r"artistic licen[sc]e,? (?:version |v)?1\.0", "artistic", "opensource.org/licenses/artistic-1.0"),
    ("Artistic-2.0", r"artistic licen[sc]e(?:,? (?:version |v)?2\.0)?", "artistic", "opensource.org/licenses/artistic-2.0"),
    ("BSL-1.0", r"boost software licen[sc]e", "boost software", "boost.org/license_1_0"),
    ("BUSL-1.1", r"business source licen[sc]e", "business source", "mariadb.com/bsl11"),
    ("SSPL-1.0", r"server side public licen[sc]e", "server side public", "mongodb.com/licensing/server-side-public-license"),
    ("Elastic-2.0", r"elastic licen[sc]e", "elastic licen", "elastic.co/licensing/elastic-license"),
    ("Zlib", r"\bzlib(?:/libpng)? licen[sc]e", "zlib", "opensource.org/licenses/zlib"),
    ("Libpng", r"\blibpng licen[sc]e", "libpng", "libpng.org/pub/png/src/libpng-license"),
    ("PSF-2.0", r"python software foundation licen[sc]e|\bpsf licen[sc]e", "psf|python software", "docs.python.org/3/license"),
    ("PHP-3.01", r"\bphp licen[sc]e", "php licen", "php.net/license"),
    ("Ruby", r"\bruby licen[sc]e", "ruby licen", "ruby-lang.org/en/about/license"),
    ("W3C", r"\bw3c software (?:notice|and document)", "w3c software", "w3.org/consortium/legal"),
    ("Unlicense", r"\bthe unlicense\b|released into the public domain", "unlicense|public domain", "unlicense.org"),
    ("WTFPL", r"do what the fuck you want to public licen[sc]e|\bwtfpl\b", "wtfpl|what the fuck", "wtfpl.net"),
    ("NCSA", r"illinois/ncsa open source", "ncsa", "opensource.org/licenses/ncsa"),
    ("NTP", r"\bntp licen[sc]e", "ntp licen", "opensource.org/licenses/ntp"),
    ("OpenSSL", r"\bopenssl licen[sc]e", "openssl", "openssl.org/source/license"),
    ("PostgreSQL", r"\bpostgresql licen[sc]e", "postgresql", "postgresql.org/about/licence"),
    ("curl", r"\bcurl licen[sc]e", "curl licen", "curl.se/docs/copyright"),
    ("Vim", r"\bvim licen[sc]e", "vim licen", "vimhelp.org/uganda"),
    ("TCL", r"\btcl/tk licen[sc]e", "tcl/tk", "tcl.tk/software/tcltk/license"),
    ("FTL", r"freetype (?:project )?licen[sc]e", "freetype", "freetype.org/license"),
    ("ICU", r"\bicu licen[sc]e", "icu licen", "unicode.org/repos/icu"),
    ("Unicode-DFS-2016", r"unicode(?:,? inc\.?)? licen[sc]e agreement", "unicode", "unicode.org/copyright"),
    ("OFL-1.1", r"sil open font licen[sc]e|\bopen font licen[sc]e", "open font", "scripts.sil.org/ofl"),
    ("MS-PL", r"microsoft public licen[sc]e", "microsoft public", "opensource.org/licenses/ms-pl"),
    ("MS-RL", r"microsoft reciprocal licen[sc]e", "microsoft reciprocal", "opensource.org/licenses/ms-rl"),
    ("APSL-2.0", r"apple public source licen[sc]e", "apple public", "opensource.org/licenses/apsl-2.0"),
    ("Intel", r"intel open source licen[sc]e", "intel open", "opensource.org/licenses/intel-open-source-license"),
    ("NASA-1.3", r"nasa open source agreement", "nasa open", "opensource.org/licenses/nasa1.3"),
    ("UPL-1.0", r"universal permissive licen[sc]e", "universal permissive", "oss.oracle.com/licenses/upl"),
    ("MulanPSL-2.0", r"mulan permissive software licen[sc]e", "mulan", "license.coscl.org.cn/mulanpsl2"),
    ("CeCILL-2.1", r"\bcecill\b", "cecill", "cecill.info/licences"),
    ("LPPL-1.3c", r"latex project public licen[sc]e", "latex project", "latex-project.org/lppl"),
    ("CC0-1.0", r"\bcc0\b|creative commons zero", "cc0|creative commons", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC-BY-3.0", r"creative commons attribution 3\.0|\bcc[- ]by[- ]3\.0", "by 3|by-3|creative commons", "creativecommons.org/licenses/by/3.0"),
    ("CC-BY-4.0", r"creative commons attribution(?: 4\.0)?|\bcc[- ]by[- ]4\.0", "by 4|by-4|creative commons", "creativecommons.org/licenses/by/4.0"),
    ("CC-BY-SA-3.0", r"\bcc[- ]by-sa[- ]3\.0|attribution-?share-?alike 3\.0", "by-sa|alike", "creativecommons.org/licenses/by-sa/3.0"),
    ("CC-BY-SA-4.0", r"\bcc[- ]by-sa(?:[- ]4\.0)?|attribution-?share-?alike(?: 4\.0)?", "by-sa|alike", "creativecommons.org/licenses/by-sa/4.0"),
    ("CC-BY-NC-4.0", r"\bcc[- ]by-nc(?:[- ]4\.0)?|attribution-?non-?commercial(?: 4\.0)?", "by-nc|commercial", "creativecommons.org/licenses/by-nc/4.0"),
    ("CC-BY-ND-4.0", r"\bcc[- ]by-nd(?:[- ]4\.0)?|attribution-?no-?deriv\w*(?: 4\.0)?", "by-nd|deriv", "creativecommons.org/licenses/by-nd/4.0"),
    ("ODbL-1.0", r"open database licen[sc]e|\bodbl\b", "odbl|open database", "opendatacommons.org/licenses/odbl"),
    ("ODC-By-1.0", r"open data commons attribution|\bodc-by\b", "odc-by|open data commons", "opendatacommons.org/licenses/by"),
    ("PDDL-1.0", r"public domain dedication and licen[sc]e", "public domain", "opendatacommons.org/licenses/pddl"),
    ("OGL-UK-3.0", r"open government licen[sc]e", "open government", "nationalarchives.gov.uk/doc/open-government-licence"),
)

#: Label, expression and keywords of notices that name no licence.
NOTICES = (
    ("licence-grant", r"permission is hereby granted,? free of charge", "hereby granted"),
    ("licence-grant", r"redistribution and use in source and binary forms", "source and binary"),
    ("licence-grant", r"licensed under (?:the|a)\b", "licensed under"),
    ("licence-grant", r"released under (?:the|a)\b[^.\n]{0,60}licen[sc]e", "released under"),
    ("no-warranty", r"provided \"?as is\"?,? without warranty", "without warranty"),
    ("no-warranty", r"without any warranty", "without any warranty"),
    ("copyright", r"copyright (?:\(c\)|\u00a9)? ?(?:19|20)[0-9]{2}", "copyright"),
    ("copyright", r"\(c\) (?:19|20)[0-9]{2}", "(c) "),
    ("proprietary", r"proprietary and confidential", "proprietary"),
    ("proprietary", r"unauthori[sz]ed (?:copying|reproduction|distribution)", "unauthori"),
    ("public-domain", r"(?:in|into|to) the public domain", "public domain"),
)


class Rule(NamedTuple):
    label: str
    pattern: str
    keywords: tuple[str, ...]
    #: Rules of a higher priority win where matches lie inside each other.
    priority: int
    score: float


def signature_rules() -> list[Rule]:
    """All rules in order: identifier tags, addresses and names of every licence, then general notices."""
    rules = []
    for name, prose, keywords, address in LICENSES:
        label = name.lower()
        tag = rf"spdx-license-identifier:[ \t]*{re.escape(label)}(?![\w.-]*\w)"
        rules += [
            Rule(label, tag, ("spdx-license-identifier",), 3, 1.0),
            Rule(label, re.escape(address) + r"[\w./-]*", (address,), 2, 0.9),
            Rule(label, prose, tuple(keywords.split("|")), 1, 0.8),
        ]
    return rules + [Rule(label, pattern, (keyword,), 0, 0.5) for label, pattern, keyword in NOTICES]


#: What counts as one space: a line break with the comment signs around it, and any white space but a single space.
GAP = re.compile(r"(?:[^\S\n]+[*#|/]+)?\s*\n[\s*#/;%!>|-]*|\s{2,}|[^\S ]")
#: Score of a text that has only a base phrase.
PHRASE_SCORE = 0.6


@lru_cache(maxsize=1)
def _compiled():
    import ahocorasick

    rules, keywords = signature_rules(), ahocorasick.Automaton()
    for k, rule in enumerate(rules):
        for word in rule.keywords:
            keywords.add_word(word, (keywords.get(word, ()) or ()) + (k,))
    keywords.make_automaton()
    return rules, [re.compile(rule.pattern) for rule in rules], keywords


def _joined(text: str) -> tuple[str, list[int], list[int]]:
    """The text with one space for each gap; where the gaps end in it, and how many characters are missing from there on."""
    parts, ends, missing, at = [], [0], [0], 0
    for gap in GAP.finditer(text):
        parts.append(text[at : gap.start()])
        at = gap.end()
        missing.append(missing[-1] + at - gap.start() - 1)
        ends.append(at - missing[-1])
    return " ".join([*parts, text[at:]]), ends, missing


def detections(text: str) -> list[tuple[str, int, int, float]]:
    """Label, start, end and score of each notice in a lower-case text, by start."""
    rules, expressions, keywords = _compiled()
    text, ends, missing = _joined(text)
    wanted = {k for _, ks in keywords.iter(text) for k in ks}
    found = [(-rules[k].priority, m.start() - m.end(), k, m.start(), m.end()) for k in wanted for m in expressions[k].finditer(text)]
    # By priority, then the longest first: a match is kept unless one kept before contains it. Kept
    # matches never contain each other, so the one that starts last before it reaches furthest.
    kept: list[tuple[int, int, int]] = []
    for _, _, k, start, end in sorted(found):
        at = bisect_right(kept, (start, len(text) + 1, 0))
        if at and kept[at - 1][1] >= end:
            continue
        insort(kept, (start, end, k))
    place = lambda at: at + missing[bisect_right(ends, at) - 1]
    return [(rules[k].label, place(start), place(end - 1) + 1, rules[k].score) for start, end, k in kept]


def _phrase_places(texts: pa.LargeStringArray) -> dict:
    """Number of words, and where the words of ``PHRASES`` stand one after the other."""
    words = find_words(texts, ALPHANUMERIC)
    hashes = word_hashes(words)
    owner = words.owner()
    count = np.zeros(len(texts), np.int64)
    first, last = np.full(len(texts), np.iinfo(np.int64).max), np.full(len(texts), -1)
    labels: list[set] = [set() for _ in range(len(texts))]
    for phrase, label in PHRASES.items():
        parts = word_hashes(find_words(pa.array([phrase], pa.large_string()), ALPHANUMERIC))
        size = max(0, len(hashes) - len(parts) + 1)
        places = np.flatnonzero(np.logical_and.reduce([hashes[k : k + size] == part for k, part in enumerate(parts)]))
        places = places[owner[places] == owner[places + len(parts) - 1]]
        of = owner[places]
        np.add.at(count, of, 1)
        np.minimum.at(first, of, places - words.bounds[of])
        np.maximum.at(last, of, places - words.bounds[of])
        for i in set(of.tolist()):
            labels[i].add(label)
    none = count == 0
    return {
        "n_words": np.diff(words.bounds), "n_phrases": count, "phrase_labels": [sorted(x) for x in labels],
        "first_word": pa.array(first, mask=none), "last_word": pa.array(last, mask=none),
    }


def _scan(texts: pa.LargeStringArray) -> dict:
    out = _phrase_places(texts)
    found = [detections(t.encode().lower().decode()) if t else [] for t in texts.to_pylist()]
    phrases = out["phrase_labels"]
    out["notices"] = pa.array(
        [[{"label": label, "start": a, "end": b} for label, a, b, _ in x] for x in found],
        pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
    )
    out["score"] = [max([PHRASE_SCORE if p else 0.0, *(s for *_, s in x)]) for p, x in zip(phrases, found, strict=True)]
    out["phrase_labels"] = pa.array(phrases, pa.list_(pa.string()))
    return out


def license_notices(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the licence notices of each text.

    New columns: ``n_words``; ``n_phrases``, ``first_word``, ``last_word`` and
    ``phrase_labels`` for the phrases of ``PHRASES`` (words counted from 0,
    null without any); ``notices`` with label, start and end in code points;
    ``score``, that of the surest notice or 0. A null or empty text has no
    words and no notices. ``keep`` names the columns to return beside them, all
    by default; a column named like a new one is replaced.
    """
    schema = (
        "n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
        "notices array<struct<label:string,start:int,end:int>>, score double"
    )
    return with_columns(documents, text, schema, _scan, keep)

"""License scan: ordered signature rules over whole texts.

Every rule is a regular expression with a word that any match contains. One
pass of a keyword automaton picks the rules worth trying on a text. Where
detections overlap, priority and length decide: a detection inside another one
of the same or a better priority is suppressed, so "GNU General Public License,
version 3" is reported as gpl-3.0 and not also as plain gpl.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weir.llm.texts import map_texts

#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_GAP = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_EDGE = rb"[0-9a-z\x80-\xFF]"

#: Phrases whose places are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Signatures of single licenses, most telling first: label, keyword, pattern of words.
#: In a pattern a blank stands for anything between words, and \\V for an optional "version".
SIGNATURES = [
    ("agpl-3.0", "affero", r"(gnu )?affero general public licen[sc]e \V3( 0)?"),
    ("agpl-1.0", "affero", r"affero general public licen[sc]e \V1( 0)?"),
    ("agpl", "affero", r"(gnu )?affero (general public licen[sc]e|gpl)"),
    ("lgpl-3.0", "lesser", r"(gnu )?lesser general public licen[sc]e \V3( 0)?"),
    ("lgpl-2.1", "lesser", r"(gnu )?lesser general public licen[sc]e \V2 1"),
    ("lgpl", "lesser", r"(gnu )?lesser general public licen[sc]e"),
    ("lgpl-2.0", "library", r"(gnu )?library general public licen[sc]e( \V2( 0)?)?"),
    ("gpl-3.0", "general", r"(gnu )?general public licen[sc]e \V3( 0)?"),
    ("gpl-2.0", "general", r"(gnu )?general public licen[sc]e \V2( 0)?"),
    ("gpl-1.0", "general", r"(gnu )?general public licen[sc]e \V1( 0)?"),
    ("gpl-3.0", "gpl", r"(gnu )?gpl ?v?3( 0)?"),
    ("gpl-2.0", "gpl", r"(gnu )?gpl ?v?2( 0)?"),
    ("gpl", "gpl", r"(gnu|under( the)?) gpl"),
    ("gpl", "gpl", r"gpl licen[sc]e(d)?"),
    # The usual notice in source files: "... as published by the Free Software Foundation; either version 2 ..."
    *((f"{kind}gpl-{number}", "published", rf"(gnu )?{name}general public licen[sc]e as published by the free software "
       rf"foundation( either)? \V{words}")
      for kind, name, number, words in [
          ("a", "affero ", "3.0", "3( 0)?"), ("l", "lesser ", "3.0", "3( 0)?"), ("l", "lesser ", "2.1", "2 1"),
          ("l", "library ", "2.0", "2( 0)?"), ("", "", "3.0", "3( 0)?"), ("", "", "2.0", "2( 0)?"), ("", "", "1.0", "1( 0)?")]),
    ("gfdl-1.3", "documentation", r"(gnu )?free documentation licen[sc]e \V1 3"),
    ("gfdl-1.2", "documentation", r"(gnu )?free documentation licen[sc]e \V1 2"),
    ("gfdl", "documentation", r"(gnu )?free documentation licen[sc]e"),
    ("apache-2.0", "apache", r"apache( software)? licen[sc]e \V2( 0)?"),
    ("apache-1.1", "apache", r"apache( software)? licen[sc]e \V1 1"),
    ("apache-1.0", "apache", r"apache( software)? licen[sc]e \V1 0"),
    ("apache", "apache", r"apache( software)? licen[sc]e"),
    ("mit", "mit", r"(the )?(mit|mit x11|x11 mit) licen[sc]e"),
    ("mit", "expat", r"(the )?expat licen[sc]e"),
    ("mit", "mit", r"(licen[sc]ed|released|distributed|published|available) under (the )?mit"),
    ("mit", "mit", r"licen[sc]e(d)? mit"),
    ("mit", "hereby",
     r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-0", "attribution", r"mit no attribution"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-4-clause", "bsd", r"(bsd 4 clause|4 clause bsd|original bsd)( licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)( licen[sc]e)?"),
    ("0bsd", "bsd", r"(zero clause bsd|bsd zero clause|0bsd)( licen[sc]e)?"),
    ("bsd", "bsd", r"bsd( style)? licen[sc]e"),
    ("bsd", "redistribution",
     r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e \V2( 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e \V1 1"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e \V2( 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e \V1( 0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("eupl", "european", r"european union public licen[sc]e( \V1 [012])?"),
    ("cddl", "development", r"common development and distribution licen[sc]e( \V1 [01])?"),
    ("cpl-1.0", "common", r"common public licen[sc]e( \V1 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e \V2( 0)?"),
    ("artistic", "artistic", r"artistic licen[sc]e"),
    ("unlicense", "unlicense", r"(the )?unlicense"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib( libpng)? licen[sc]e"),
    ("boost-1.0", "boost", r"boost software licen[sc]e( \V1 0)?"),
    ("python-2.0", "python", r"python software foundation licen[sc]e( agreement)?( \V2)?"),
    ("python-2.0", "psf", r"psf licen[sc]e( agreement)?( \V2)?"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("php-3.0", "php", r"php licen[sc]e( \V3( 0| 01)?)?"),
    ("ofl-1.1", "font", r"(sil )?open font licen[sc]e( \V1 1)?"),
    ("odbl-1.0", "database", r"open database licen[sc]e( \V1( 0)?)?"),
    ("odc-by-1.0", "commons", r"open data commons attribution licen[sc]e( \V1 0)?"),
    ("pddl-1.0", "dedication", r"(open data commons )?public domain dedication( and)? licen[sc]e( \V1 0)?"),
    ("ogl", "government", r"open government licen[sc]e( \V[123]( 0)?)?"),
    ("bsl-1.1", "business", r"business source licen[sc]e( \V1 1)?"),
    ("sspl-1.0", "server", r"server side public licen[sc]e( \V1)?"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e( \V2( 0)?)?"),
    ("commons-clause", "clause", r"commons clause( licen[sc]e)?( condition)?"),
    ("openrail", "rail", r"(openrail( m)?|open rail( m)? licen[sc]e)"),
    ("openrail", "responsible", r"responsible ai licen[sc]e( m)?"),
    ("llama", "llama", r"llama [23]( [0-9])? community licen[sc]e"),
    ("cc0-1.0", "cc0", r"cc0( 1 0)?( universal)?"),
    ("public-domain", "domain", r"(dedicated to|released into|in|into) the public domain"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
    ("proprietary", "permission", r"(may|must) not be (copied|reproduced|distributed)( in any form)? without permission"),
    ("proprietary", "written", r"without( the)? prior written (permission|consent) of"),
    # Short names, as in "released under LGPL-2.1". A further number makes it a program's version.
    ("agpl-3.0", "agpl", r"(gnu )?agpl ?\V3(\.0)?(?!\.[0-9])"),
    ("agpl-1.0", "agpl", r"agpl ?\V1(\.0)?(?!\.[0-9])"),
    ("agpl", "agpl", r"(gnu )?agpl"),
    ("lgpl-3.0", "lgpl", r"(gnu )?lgpl ?\V3(\.0)?(?!\.[0-9])"),
    ("lgpl-2.1", "lgpl", r"(gnu )?lgpl ?\V2\.1(?!\.[0-9])"),
    ("lgpl-2.0", "lgpl", r"(gnu )?lgpl ?\V2(\.0)?(?!\.[0-9])"),
    ("lgpl", "lgpl", r"(gnu )?lgpl"),
    ("gpl-1.0", "gpl", r"(gnu )?gpl ?\V1(\.0)?(?!\.[0-9])"),
    ("gfdl-1.3", "gfdl", r"(gnu )?gfdl ?\V1\.3"),
    ("gfdl-1.2", "gfdl", r"(gnu )?gfdl ?\V1\.2"),
    ("gfdl", "gfdl", r"(gnu )?gfdl"),
    ("apache-2.0", "apache", r"apache ?\V2\.0(?!\.[0-9])"),
    ("apache-2.0", "asl", r"asl ?\V2\.0(?!\.[0-9])"),
    ("apache-1.1", "apache", r"apache ?\V1\.1(?!\.[0-9])"),
    ("apache-1.0", "apache", r"apache ?\V1\.0(?!\.[0-9])"),
    ("mit-0", "mit", r"mit-0"),
    ("mpl-2.0", "mpl", r"mpl ?\V2(\.0)?(?!\.[0-9])"),
    ("mpl-1.1", "mpl", r"mpl ?\V1\.1(?!\.[0-9])"),
    ("epl-2.0", "epl", r"epl ?\V2\.0(?!\.[0-9])"),
    ("epl-1.0", "epl", r"epl ?\V1\.0(?!\.[0-9])"),
    ("eupl", "eupl", r"eupl( ?\V1\.[012])?"),
    ("cddl", "cddl", r"cddl( ?\V1\.[01])?"),
    ("cpl-1.0", "cpl", r"cpl ?\V1\.0(?!\.[0-9])"),
    ("artistic-2.0", "artistic", r"artistic ?\V2\.0(?!\.[0-9])"),
    ("boost-1.0", "bsl", r"bsl ?\V1\.0(?!\.[0-9])"),
    ("bsl-1.1", "busl", r"busl ?\V1\.1(?!\.[0-9])"),
    ("python-2.0", "psf", r"psf ?\V2\.0(?!\.[0-9])"),
    ("php-3.0", "php", r"php-3\.0(1)?(?!\.[0-9])"),
    ("ofl-1.1", "ofl", r"(sil )?ofl ?\V1\.1(?!\.[0-9])"),
    ("odbl-1.0", "odbl", r"odbl( ?\V1\.0)?"),
    ("odc-by-1.0", "odc", r"odc by( ?\V1\.0)?"),
    ("pddl-1.0", "pddl", r"pddl ?\V1\.0"),
    ("sspl-1.0", "sspl", r"sspl( ?\V1(\.0)?)?"),
]

#: The elements that Creative Commons licenses combine, and their versions.
CC_KINDS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(ative)?s",
            "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
            "by-nc-nd": "attribution non ?commercial no ?deriv(ative)?s"}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


@dataclass(frozen=True)
class Rule:
    """A signature: the lower its priority, the more it counts; ``weight`` is its confidence."""

    label: str
    keyword: str
    pattern: re.Pattern
    priority: int
    weight: float
    phrase: bool = False
    member: bool = False  # matches only after the first license of an SPDX expression


#: An SPDX tag with several licenses; the group holds those after the first.
_EXPRESSION = re.compile(rb"spdx[^\w\n]+license[^\w\n]+identifier[^\w\n]+[\w.+-]+\)*"
                         rb"((?:[ \t]+(?:or|and|with)[ \t]+\(*[\w.+-]+\)*)+)")


def _compile(words: str) -> re.Pattern:
    gap = _GAP.decode()
    pattern = words.replace(r"\V", "(?:v(?:ersion)? ?)?").replace(" ?", f"(?:{gap})?").replace(" ", gap)
    return re.compile(f"(?<!{_EDGE.decode()})(?:{pattern})(?!{_EDGE.decode()})".encode())


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All signature rules in order: tags, license names with versions, names, phrases."""
    made = []
    for label in dict.fromkeys(label for label, _, _ in SIGNATURES):
        words = " ".join(re.findall("[0-9a-z]+", label))
        made.append(Rule(label, "spdx", _compile(f"spdx license identifier {words}"), 0, 1.0))
        made.append(Rule(label, max(words.split(), key=len), _compile(words), 0, 1.0, member=True))
    for kind, name in CC_KINDS.items():
        short = kind.replace("-", " ")
        for version in CC_VERSIONS:
            number = version.replace(".", " ")
            label = f"cc-{kind}-{version}"
            made.append(Rule(label, "spdx", _compile(f"spdx license identifier cc {short} {number}"), 0, 1.0))
            made.append(Rule(label, "creativecommons", _compile(f"creativecommons org licenses {short} {number}"), 1, 1.0))
            made.append(Rule(label, "creative", _compile(f"creative commons {name}( licen[sc]e)? {number}"), 1, 0.95))
            made.append(Rule(label, "cc", _compile(f"cc {short} {number}"), 1, 0.9))
        made.append(Rule(f"cc-{kind}", "creative", _compile(f"creative commons {name}"), 2, 0.8))
        if kind != "by":
            made.append(Rule(f"cc-{kind}", "cc", _compile(f"cc {short}"), 2, 0.7))
    for label, keyword, words in SIGNATURES:
        exact = bool(re.search(r"\d", label))
        made.append(Rule(label, keyword, _compile(words), 1 if exact else 2, 0.95 if exact else 0.8))
    for phrase, label in PHRASES.items():
        made.append(Rule(label, max(phrase.split(), key=len), _compile(phrase), 3, 0.5, phrase=True))
    return tuple(made)


def _suppress(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop detections that lie inside one of the same or a better priority.

    Whatever contains a detection sorts before it, so one pass with the furthest
    end of each priority finds all of them, however many a text has.
    """
    kept: list[tuple[int, int, Rule]] = []
    reach: dict[int, int] = {}
    for begin, end, rule in sorted(found, key=lambda f: (f[0], -f[1], f[2].priority)):
        if all(end > reach.get(p, -1) for p in range(rule.priority + 1)):
            kept.append((begin, end, rule))
            reach[rule.priority] = max(reach.get(rule.priority, -1), end)
    return kept


class Scanner:
    """Finds the license detections of a text, given as lower-cased UTF-8 bytes."""

    def __init__(self) -> None:
        self.by_keyword: dict[str, list[Rule]] = {}
        for rule in rules():
            self.by_keyword.setdefault(rule.keyword, []).append(rule)
        self.automaton = ahocorasick.Automaton()
        for word in self.by_keyword:
            self.automaton.add_word(word, word)
        self.automaton.make_automaton()

    def hits(self, text: bytes) -> list[tuple[int, int, Rule]]:
        """All matches of all rules whose keyword the text contains, unsuppressed."""
        # latin-1 keeps one character per byte.
        words = {word for _, word in self.automaton.iter(text.decode("latin-1"))}
        members = [m.span(1) for m in _EXPRESSION.finditer(text)] if "spdx" in words else []
        return [(*m.span(), rule) for word in sorted(words) for rule in self.by_keyword[word]
                for begin, end in (members if rule.member else [(0, len(text))])
                for m in rule.pattern.finditer(text, begin, end)]


def word_starts(text: bytes) -> np.ndarray:
    """Byte positions at which the words of a lower-cased text start."""
    word = _WORD_BYTES[np.frombuffer(text, np.uint8)]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    return np.flatnonzero(starts)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License detections of every whole text: one row per document.

    Returns the id, ``n_words``, ``phrases`` (places of the fixed PHRASES, never
    suppressed), ``detections`` (what the rules leave after suppression) and
    ``score``, the chance that at least one detection is right. Both lists hold
    (label, word, n_words): the first word, counted from 0, and the length. Empty
    and null texts have no words, empty lists and score 0; repeated rows repeat.
    """
    span = "array<struct<label: string, word: long, n_words: long>>"

    def work():
        scanner = Scanner()
        span_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int64())]))

        def scan(texts: pa.Array) -> list:
            n_words, phrases, detections, scores = [], [], [], []
            for text in texts.cast(pa.binary()).to_pylist():
                text = text.lower()  # bytes: A-Z only
                starts = word_starts(text)
                hits = scanner.hits(text)

                def spans(found):
                    return [{"label": r.label, "word": int(np.searchsorted(starts, b)),
                             "n_words": int(np.searchsorted(starts, e) - np.searchsorted(starts, b))}
                            for b, e, r in sorted(found, key=lambda f: (f[0], f[1], f[2].label))]

                kept = _suppress(hits)
                n_words.append(len(starts))
                phrases.append(spans(h for h in hits if h[2].phrase))
                detections.append(spans(kept))
                scores.append(1 - float(np.prod([1 - r.weight for _, _, r in kept])))
            return [n_words, pa.array(phrases, span_type), pa.array(detections, span_type), scores]

        return scan

    return map_texts(docs, f"n_words long, phrases {span}, detections {span}, score double", work, id_col, text_col)

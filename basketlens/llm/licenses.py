"""License statements in texts, by ordered signature rules.

Texts are reduced to lower-case words with single spaces. Every license has
the names it goes by, and every name gives one rule for each way of stating a
license, from an SPDX tag down to a bare version; notices and phrases from the
license texts are rules of their own. Names that are ordinary words count only
where the license itself is named as such. A rule is tried only on texts that
hold its keyword. Where rules overlap, a match inside a match of equal or
higher priority is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import read_documents, whole_text

#: Phrases that always count, wherever their words stand in a row.
BASE_PHRASES = (("mit", b"under the mit license"), ("apache-2", b"apache license version 2"),
                ("cc-by-nc", b"cc by nc"))

_VERSION = r"(?: version| ?v)?"
#: Label, keyword and names of each license, as patterns over lower-case words.
LICENSES = (
    ("mit", "mit", ("mit", "mit x11")), ("expat", "expat", ("expat",)),
    ("apache-1.1", "apache", (rf"apache(?: software)?{_VERSION} ?1 1",)),
    ("apache-2", "apache", (rf"apache(?: software)?(?: license)?{_VERSION} ?2(?: 0)?",)),
    ("bsd-2-clause", "bsd", ("bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd")),
    ("bsd-3-clause", "bsd", ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd")),
    ("bsd-4-clause", "bsd", ("bsd 4 clause", "4 clause bsd", "original bsd")),
    ("bsd", "bsd", ("bsd", "bsd style")), ("0bsd", "0bsd", ("0bsd",)), ("isc", "isc", ("isc",)),
    ("gpl-2", "gpl", (rf"(?:gnu )?gpl{_VERSION} ?2(?: 0)?",)),
    ("gpl-2", "general public", (rf"gnu general public license{_VERSION} ?2(?: 0)?",)),
    ("gpl-3", "gpl", (rf"(?:gnu )?gpl{_VERSION} ?3(?: 0)?",)),
    ("gpl-3", "general public", (rf"gnu general public license{_VERSION} ?3(?: 0)?",)),
    ("gpl", "general public", ("gnu general public",)), ("gpl", "gpl", ("gnu gpl", "gpl")),
    ("lgpl-2.1", "lgpl", (rf"(?:gnu )?lgpl{_VERSION} ?2 1",)),
    ("lgpl-3", "lgpl", (rf"(?:gnu )?lgpl{_VERSION} ?3(?: 0)?",)),
    ("lgpl", "lesser general", ("gnu lesser general public",)), ("lgpl", "lgpl", ("gnu lgpl", "lgpl")),
    ("agpl-3", "agpl", (rf"(?:gnu )?agpl{_VERSION} ?3(?: 0)?",)),
    ("agpl", "affero", ("gnu affero general public", "affero general public")),
    ("mpl-1.1", "mozilla", (rf"mozilla public(?: license)?{_VERSION} ?1 1",)),
    ("mpl-2", "mozilla", (rf"mozilla public(?: license)?{_VERSION} ?2(?: 0)?",)),
    ("mpl-2", "mpl", (rf"mpl{_VERSION} ?2(?: 0)?",)),
    ("epl-1", "eclipse", (rf"eclipse public(?: license)?{_VERSION} ?1(?: 0)?",)),
    ("epl-2", "eclipse", (rf"eclipse public(?: license)?{_VERSION} ?2(?: 0)?",)),
    ("cddl", "cddl", ("cddl", "cddl 1 0")), ("eupl", "eupl", ("eupl", "eupl 1 2")),
    ("boost", "boost", ("boost software",)), ("boost", "bsl", ("bsl 1 0",)), ("zlib", "zlib", ("zlib", "zlib libpng")),
    ("artistic-2", "artistic", (rf"artistic(?: license)?{_VERSION} ?2(?: 0)?",)),
    ("artistic", "artistic", ("artistic", "perl artistic")), ("wtfpl", "wtfpl", ("wtfpl",)),
    ("unlicense", "unlicense", ("unlicense",)), ("postgresql", "postgresql", ("postgresql",)),
    ("python", "python", ("python software foundation",)), ("python", "psf", ("psf",)),
    ("ofl", "open font", ("sil open font",)),
    ("odbl", "open database", ("open database", "open data commons open database")),
    ("openrail", "openrail", ("openrail", "creativeml openrail m", "bigscience openrail m")),
    ("cc0", "cc0", ("cc0", "cc0 1 0")), ("cc0", "creative commons", ("creative commons zero",)),
    ("cc-by-nc-nd", "cc", ("cc by nc nd",)), ("cc-by-nc-sa", "cc", ("cc by nc sa",)),
    ("cc-by-nc", "cc", ("cc by nc",)), ("cc-by-nd", "cc", ("cc by nd",)),
    ("cc-by-sa", "cc", ("cc by sa",)), ("cc-by", "cc", ("cc by",)),
    ("cc-by-nc", "creative commons", ("creative commons attribution non ?commercial",)),
    ("cc-by-sa", "creative commons", ("creative commons attribution share ?alike",)),
    ("cc-by", "creative commons", ("creative commons attribution",)),
)
#: Names that are ordinary words, for which the last two ways of stating a license say nothing.
ORDINARY_WORDS = frozenset(("artistic", "expat", "open database", "boost software"))
#: Priority, confidence and pattern of each way of stating a license.
STATEMENTS = (
    (5, 1.0, r"spdx license identifier {name}(?: only| or later)?"),
    (4, 0.95, r"(?:released|licensed|distributed|available|published|provided|covered|offered)"
              r"(?: only)? under (?:the )?(?:terms of )?(?:the |an? )?{name}(?: public)?(?: licen[sc]e)?"),
    (4, 0.95, r"subject to (?:the )?(?:terms of )?(?:the )?{name}(?: public)?(?: licen[sc]e)?"),
    (3, 0.8, r"{name}(?: public)? licen[sc]e(?:d(?! (?:an?|his|her|it|its|that|the|their|them|this|to) ))?"),
    (2, 0.7, r"licen[sc]e (?:is |type )?{name}"),
)
#: Label, keyword and pattern of versions that name a license without any other word.
VERSIONS = (
    ("gpl-2", "gpl", r"gpl(?: version| ?v) ?2(?: 0)?"), ("gpl-3", "gpl", r"gpl(?: version| ?v) ?3(?: 0)?"),
    ("gpl-2", "gpl", r"gpl 2(?: 0)?(?: only| or (?:any )?later)"),
    ("gpl-3", "gpl", r"gpl 3(?: 0)?(?: only| or (?:any )?later)"),
    ("lgpl-2.1", "lgpl", r"lgpl(?: version| ?v)? ?2 1"), ("lgpl-3", "lgpl", r"lgpl(?: version| ?v) ?3(?: 0)?"),
    ("apache-2", "apache", r"apache licen[sc]e(?: version| ?v)? ?2(?: 0)?"),
    ("agpl-3", "agpl", r"agpl(?: version| ?v) ?3(?: 0)?"), ("mpl-2", "mpl", r"mpl(?: version| ?v)? ?2 0"),
    ("epl-1", "epl", r"epl(?: version| ?v)? ?1 0"), ("epl-2", "epl", r"epl(?: version| ?v)? ?2 0"),
    ("eupl", "eupl", r"eupl(?: version| ?v)? ?1 [12]"), ("cddl", "cddl", r"cddl(?: version| ?v)? ?1 [01]"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd)"), ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd)"),
    ("cc-by-sa", "cc", r"cc by sa [1-4] [05]"), ("cc-by", "cc", r"cc by [1-4] [05]"), ("cc0", "cc0", r"cc0 1 0"),
)
#: Label, keyword and wording of notices and of phrases that stand in the license texts.
WORDINGS = (
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "permission notice", "the above copyright notice and this permission notice shall be included in all copies"),
    ("isc", "distribute this", "permission to use copy modify and or distribute this software for any purpose"),
    ("postgresql", "without fee", "permission to use copy modify and distribute this software and its documentation "
                                  "for any purpose without fee"),
    ("apache-2", "this file except", "you may not use this file except in compliance with the license"),
    ("apache-2", "apache org", "apache org licenses license 2 0"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software"),
    ("gpl", "general public", "under the terms of the gnu general public license"),
    ("gpl-2", "general public", "gnu general public license as published by the free software foundation "
                                "(?:either )?version 2"),
    ("gpl-3", "general public", "gnu general public license as published by the free software foundation "
                                "(?:either )?version 3"),
    ("gpl-2", "general public", "under version 2 of the gnu general public license"),
    ("gpl-3", "general public", "under version 3 of the gnu general public license"),
    ("lgpl", "lesser general", "under the terms of the gnu lesser general public license"),
    ("lgpl-2.1", "lesser general", "gnu lesser general public license as published by the free software foundation "
                                   "(?:either )?version 2 1"),
    ("lgpl-3", "lesser general", "gnu lesser general public license as published by the free software foundation "
                                 "(?:either )?version 3"),
    ("lgpl-2", "library general", "gnu library general public license"),
    ("agpl-3", "affero", "gnu affero general public license as published by the free software foundation "
                         "(?:either )?version 3"),
    ("mpl-2", "source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "contents of this file", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl", "eclipse", "accompanying materials are made available under the terms of the eclipse public license"),
    ("cddl", "common development", "common development and distribution license"),
    ("eupl", "european union public", "european union public licen[sc]e"),
    ("boost", "boost", "boost software license version 1 0"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "as is", "this software is provided as is without any express or implied warranty"),
    ("zlib", "altered source", "altered source versions must be plainly marked as such"),
    ("ofl", "font software", "this font software is licensed under the sil open font license"),
    ("artistic", "artistic", "under the terms of the (?:perl )?artistic license"),
    ("python", "psf", "psf license agreement"), ("perl", "as perl", "under the same terms as perl itself"),
    ("odbl", "open database", "open database license"),
    ("cc0", "waived all", "waived all copyright and related or neighboring rights"),
    ("wtfpl", "do what", "do what the fuck you want to public license"),
    ("public-domain", "public domain", "(?:dedicated to|released into|placed in|(?:is|are) in) the public domain"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
)
#: Maps ASCII capitals to small letters and other ASCII but digits to spaces.
_TO_WORDS = bytes(ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20
                  for b in range(128)) + bytes(range(128, 256))


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    confidence: float
    keyword: bytes
    search: re.Pattern[bytes]


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All rules in order of priority, compiled once in each Python worker."""
    def rule(label: str, priority: int, confidence: float, keyword: str, pattern: str) -> Rule:
        return Rule(label, priority, confidence, keyword.encode(), re.compile(rf"(?<= ){pattern}(?= )".encode()))

    stated = [rule(label, priority, confidence, keyword, form.format(name=f"(?:{name})"))
              for priority, confidence, form in STATEMENTS
              for label, keyword, names in LICENSES for name in names
              if priority > 3 or name not in ORDINARY_WORDS]
    stated += [rule(label, 1, 0.6, keyword, version) for label, keyword, version in VERSIONS]
    worded = [rule(label, 5, 0.9, keyword, wording) for label, keyword, wording in WORDINGS]
    return tuple(sorted(stated + worded, key=lambda r: -r.priority))


def _outermost(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop matches that lie within another of higher, or of equal, priority."""
    kept, starts, ends = [], [], []
    for priority in sorted({rule.priority for _, _, rule in found}, reverse=True):
        level = sorted((m for m in found if m[2].priority == priority), key=lambda m: (m[0], -m[1]))
        reach, last = -1, (-1, -1)
        for start, end, rule in level:
            above = bisect_right(starts, start)
            inside = end <= reach and (start, end) != last
            if not inside and not (above and ends[above - 1] >= end):
                kept.append((start, end, rule))
            if end > reach:
                reach, last = end, (start, end)
        # Of all matches so far, the furthest end for each start.
        merged = sorted([*zip(starts, ends, strict=True), *((s, e) for s, e, _ in level)])
        starts, ends, reach = [], [], -1
        for start, end in merged:
            reach = max(reach, end)
            starts.append(start)
            ends.append(reach)
    return kept


def license_statements(text: str) -> dict:
    """Licenses of one text; see ``scan_licenses`` for the fields."""
    words = text.encode().translate(_TO_WORDS)
    split = words.split()
    result = {"n_words": len(split), "n_base": 0, "first_word": None, "last_word": None,
              "base_labels": [], "labels": [], "score": 0.0, "statements": []}
    line = b" " + b" ".join(split) + b" "
    places = []
    for label, phrase in BASE_PHRASES:
        at = line.find(b" " + phrase + b" ")
        while at >= 0:
            places.append((at, label))
            at = line.find(b" " + phrase + b" ", at + 1)
    held = {keyword for keyword in {rule.keyword for rule in rules()} if keyword in line}
    matches = [(m.start(), m.end(), rule) for rule in rules() if rule.keyword in held
               for m in rule.search.finditer(line)]
    kept = _outermost(matches)
    if not places and not kept:
        return result

    def word_numbers(offsets: set[int]) -> dict[int, int]:
        """The number of the word after each space at these offsets."""
        numbers, at, count = {}, 0, 0
        for offset in sorted(offsets):
            count += line.count(b" ", at, offset)
            at = offset
            numbers[offset] = count
        return numbers

    number = word_numbers({at for at, _ in places} | {s - 1 for s, _, _ in kept} | {e for _, e, _ in kept})
    starts = [number[at] for at, _ in places]
    base = {label for _, label in places}
    result.update(
        n_base=len(places), first_word=min(starts, default=None), last_word=max(starts, default=None),
        base_labels=sorted(base), labels=sorted(base | {rule.label for _, _, rule in kept}),
        score=max([0.9 * bool(places), *(rule.confidence for _, _, rule in kept)]),
        statements=[{"label": rule.label, "first": number[s - 1], "last": number[e] - 1}
                    for s, e, rule in sorted(kept, key=lambda m: m[:2])])
    return result


RESULT_TYPE = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
               "labels array<string>, score double, statements array<struct<label:string,first:long,last:long>>")


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``licenses`` (replaced if there is one).

    Its fields: ``n_words``; ``n_base``, how often a base phrase occurs, with
    the first and last word it starts at (counted from 0, else null);
    ``base_labels`` and ``labels``, sorted; ``score``, the confidence of the
    surest rule, 0 without a license; and ``statements``, the label and the
    first and last word of each match. Missing texts count as empty.
    """
    @F.pandas_udf(RESULT_TYPE)
    def licenses(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = list(license_statements(""))
        for texts in batches:
            yield pd.DataFrame([license_statements(text) for text in texts], columns=columns).astype(
                {"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("licenses", licenses(whole_text(text_col)))


def licenses_at(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    found = scan_licenses(read_documents(spark, folder).select("doc_id", "text"))
    return found.select(
        "doc_id", *[F.col(f"licenses.{name}") for name in ("n_words", "n_base", "first_word", "last_word")],
        *[F.array_join(f"licenses.{name}", ",").alias(name) for name in ("base_labels", "labels")],
        "licenses.score")

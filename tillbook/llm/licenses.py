"""Licence notices in texts.

Rules are regular expressions over the lower-case words of a text. A rule runs only if its
keyword stands in the text. Where detections overlap, one that lies inside another of the same
or a higher priority is dropped.
"""

from __future__ import annotations

import bisect
import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Phrases whose every occurrence is reported, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label: the licence's name as a pattern over words, and a word that every match contains.
NAMES = {
    "0bsd": ("(?:0bsd|zero clause bsd)", None),
    "afl-3.0": ("academic free license(?: version)?(?: v?3(?: 0)?)?", "academic"),
    "agpl-3.0": ("(?:gnu )?affero general public license(?: version| v)?(?: ?3(?: 0)?)?", "affero"),
    "apache-1.1": ("apache(?: software)? license(?: version)? 1 1", "apache"),
    "apache-2.0": ("apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?", "apache"),
    "artistic-2.0": ("artistic license(?: version)?(?: 2(?: 0)?)?", "artistic"),
    "bsd-2-clause": ("(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)(?: license)?", None),
    "bsd-3-clause": ("(?:modified bsd|new bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?", "bsd"),
    "bsd-4-clause": ("(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?", "bsd"),
    "bsl-1.0": ("boost software license(?: version)?(?: 1 0)?", "boost"),
    "busl-1.1": ("business source license(?: version)?(?: 1 1)?", "business"),
    "cc-by-3.0": ("(?:cc by|creative commons attribution) 3 0", None),
    "cc-by-4.0": ("(?:cc by|creative commons attribution) 4 0", None),
    "cc-by-nc-4.0": ("(?:cc by nc|creative commons attribution non ?commercial) 4 0", None),
    "cc-by-nc-nd-4.0": ("(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv\\w+) 4 0", None),
    "cc-by-nc-sa-4.0": ("(?:cc by nc sa|creative commons attribution non ?commercial share ?alike) 4 0", None),
    "cc-by-nd-4.0": ("(?:cc by nd|creative commons attribution no ?deriv\\w+) 4 0", None),
    "cc-by-sa-3.0": ("(?:cc by sa|creative commons attribution share ?alike) 3 0", None),
    "cc-by-sa-4.0": ("(?:cc by sa|creative commons attribution share ?alike) 4 0", None),
    "cc0-1.0": ("(?:cc0|creative commons zero)(?: 1 0)?", None),
    "cddl-1.0": ("common development and distribution license(?: version)?(?: 1 0)?", "development"),
    "cecill-2.1": ("cecill(?: 2 1)?", "cecill"),
    "cpl-1.0": ("common public license(?: version)?(?: 1 0)?", "common"),
    "ecl-2.0": ("educational community license(?: version)?(?: 2 0)?", "educational"),
    "epl-1.0": ("eclipse public license(?: version)?(?: v)? ?1 0", "eclipse"),
    "epl-2.0": ("eclipse public license(?: version)?(?: v)? ?2 0", "eclipse"),
    "eupl-1.2": ("european union public licen[cs]e(?: version)?(?: 1 2)?", "european"),
    "fdl-1.3": ("free documentation license(?: version)?(?: 1 3)?", "documentation"),
    "gpl-2.0": ("(?:gnu )?general public license(?: version| v)? ?2(?: 0)?", "general"),
    "gpl-3.0": ("(?:gnu )?general public license(?: version| v)? ?3(?: 0)?", "general"),
    "hpnd": ("historical permission notice and disclaimer", "historical"),
    "isc": ("isc license", "isc"),
    "lgpl-2.1": ("(?:gnu )?lesser general public license(?: version| v)? ?2 1", "lesser"),
    "lgpl-3.0": ("(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?", "lesser"),
    "libpng": ("libpng license", "libpng"),
    "lppl-1.3": ("latex project public license(?: version)?(?: 1 3c?)?", "latex"),
    "mit": ("(?:mit|expat) license", None),
    "mit-0": ("mit no attribution(?: license)?", "mit"),
    "mpl-1.1": ("mozilla public license(?: version| v)? ?1 1", "mozilla"),
    "mpl-2.0": ("mozilla public license(?: version| v)? ?2(?: 0)?", "mozilla"),
    "ms-pl": ("microsoft public license", "microsoft"),
    "ms-rl": ("microsoft reciprocal license", "microsoft"),
    "mulan-2.0": ("mulan permissive software license(?: version| v)?(?: ?2)?", "mulan"),
    "ncsa": ("university of illinois ncsa open source license", "ncsa"),
    "odbl-1.0": ("open database license(?: 1 0)?", "database"),
    "ofl-1.1": ("(?:sil )?open font license(?: version)?(?: 1 1)?", "font"),
    "openssl": ("openssl license", "openssl"),
    "osl-3.0": ("open software license(?: version| v)?(?: ?3(?: 0)?)?", "open"),
    "php-3.01": ("php license(?: version)?(?: 3 01)?", "php"),
    "postgresql": ("postgresql license", "postgresql"),
    "psf-2.0": ("python software foundation license(?: version)?(?: 2)?", "python"),
    "ruby": ("ruby license", "ruby"),
    "sspl-1.0": ("server side public license(?: version)?(?: 1)?", "server"),
    "unlicense": ("(?:the )?unlicense", "unlicense"),
    "upl-1.0": ("universal permissive license(?: version| v)?(?: 1 0)?", "universal"),
    "vim": ("vim license", "vim"),
    "w3c": ("w3c software notice and license", "w3c"),
    "wtfpl": ("do what the \\w+ you want to public license", "want"),
    "zlib": ("zlib(?: libpng)? license", "zlib"),
    "zpl-2.1": ("zope public license(?: version)?(?: 2 1)?", "zope"),
}

# Abbreviations and unversioned names that stand for a licence wherever they occur, and the words one of which each match contains.
_v = "(?: version)? ?v?"
ABBREVIATIONS = {
    "agpl": ("(?:gnu )?agpl", "agpl"),
    "agpl-3.0": (f"(?:gnu )?agpl{_v} ?3(?: 0)?", "agpl agplv3 agpl3"),
    "apache-2.0": (f"(?:apache|asl|al){_v} ?2 0|apachev2|apache2", "apache asl al apachev2 apache2"),
    "cc-by-nc": ("(?:cc by|creative commons attribution) (?:nc|non ?commercial)", "cc creative"),
    "cc-by-nc-nd": ("(?:cc by|creative commons attribution) (?:nc|non ?commercial) (?:nd|no ?deriv\\w+)", "cc creative"),
    "cc-by-nc-sa": ("(?:cc by|creative commons attribution) (?:nc|non ?commercial) (?:sa|share ?alike)", "cc creative"),
    "cc-by-nd": ("(?:cc by|creative commons attribution) (?:nd|no ?deriv\\w+)", "cc creative"),
    "cc-by-sa": ("(?:cc by|creative commons attribution) (?:sa|share ?alike)", "cc creative"),
    "cc-by": ("creative commons attribution", "creative"),
    "cddl-1.0": (f"cddl(?:{_v} ?1 0)?", "cddl cddlv1"),
    "epl-1.0": (f"epl{_v} ?1 0", "epl eplv1"),
    "epl-2.0": (f"epl{_v} ?2(?: 0)?", "epl eplv2"),
    "eupl-1.2": (f"eupl(?:{_v} ?1 2)?", "eupl euplv1"),
    "fdl-1.3": (f"(?:gfdl|gnu fdl)(?:{_v} ?1 3)?", "gfdl fdl gfdlv1"),
    "gpl": ("(?:gnu )?gpl|gnu general public license", "gpl general"),
    "gpl-2.0": (f"(?:gnu )?gpl{_v} ?2(?: 0)?|version 2(?: 0)? of the (?:gnu )?(?:gpl|general public license)", "gpl gplv2 gpl2 general"),
    "gpl-3.0": (f"(?:gnu )?gpl{_v} ?3(?: 0)?|version 3(?: 0)? of the (?:gnu )?(?:gpl|general public license)", "gpl gplv3 gpl3 general"),
    "lgpl": ("(?:gnu )?(?:lgpl|(?:lesser|library) general public license)", "lgpl lesser library"),
    "lgpl-2.0": (f"(?:gnu )?(?:lgpl{_v} ?2(?: 0)?|library general public license{_v} ?2(?: 0)?)", "lgpl lgplv2 lgpl2 library"),
    "lgpl-2.1": (f"(?:gnu )?lgpl{_v} ?2 1|version 2 1 of the (?:gnu )?(?:lgpl|lesser general public license)", "lgpl lgplv2 lgpl2 lesser"),
    "lgpl-3.0": (f"(?:gnu )?lgpl{_v} ?3(?: 0)?|version 3(?: 0)? of the (?:gnu )?(?:lgpl|lesser general public license)", "lgpl lgplv3 lgpl3 lesser"),
    "mpl-1.1": (f"mpl{_v} ?1 1", "mpl mplv1"),
    "mpl-2.0": (f"mpl{_v} ?2(?: 0)?", "mpl mplv2 mpl2"),
    "ofl-1.1": (f"(?:sil )?ofl(?:{_v} ?1 1)?", "ofl"),
    "public-domain": ("(?:released|placed|dedicated) (?:in|into|to) the public domain|public domain dedication", "domain"),
    "sspl-1.0": (f"sspl(?:{_v} ?1(?: 0)?)?", "sspl ssplv1"),
}

# Words that stand for a licence only where a licence is stated.
SHORT_NAMES = {
    "afl-3.0": "afl(?: 3 0)?", "apache": "apache", "artistic-2.0": "(?:perl )?artistic(?: 2 0)?", "bsd": "bsd", "bsd-2-clause": "bsd 2(?: clause)?",
    "bsd-3-clause": "bsd 3(?: clause)?", "bsl-1.0": "boost|bsl(?: 1 0)?", "cc-by": "cc by(?: \\d \\d)?", "cc0-1.0": "cc0", "cecill-2.1": "cecill", "epl": "epl|eclipse(?: public)?",
    "isc": "isc", "mit": "(?:mit|expat|x11|mit x11)", "mpl": "mpl|mozilla(?: public)?", "ms-pl": "ms pl", "ncsa": "(?:uiuc )?ncsa", "php-3.01": "php",
    "postgresql": "postgresql", "psf-2.0": "psf|python", "ruby": "ruby", "unlicense": "unlicense", "wtfpl": "wtfpl", "zlib": "zlib", "zpl-2.1": "zpl(?: 2 1)?",
}
SHORT_STATEMENTS = {
    "short notice": ("(?:licensed|released|distributed|published|available|provided) under (?:the |an? )?(?:terms of (?:the )?)?{name}", 50, 0.8),
    "short license": ("{name}(?: style| type)? licensed?", 35, 0.7),
    "short field": ("license(?: is| type)? {name}", 30, 0.6),
}

# Ways of stating a licence: pattern around its name, priority, confidence.
STATEMENTS = {
    "notice": ("(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?{name}", 80, 0.95),
    "grant": ("(?:subject to|governed by|under the terms of|covered by|permitted by) (?:the )?{name}", 70, 0.9),
    "pointer": ("(?:see|read|copy of) the {name}", 60, 0.8),
    "name": ("{name}", 40, 0.7),
}

# Sentences of licence texts themselves.
CLAUSES = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy", "hereby"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee", "fee"),
    "bsd-3-clause": ("neither the name of .{1,80}? nor the names of its contributors may be used to endorse", "endorse"),
    "gpl": ("this program is free software you can redistribute it and or modify it", "redistribute"),
    "gpl-2.0": ("(?<!lesser )(?<!library )(?<!affero )(?:gnu )?general public license as published by the free software foundation either version 2", "foundation"),
    "gpl-3.0": ("(?<!lesser )(?<!library )(?<!affero )(?:gnu )?general public license as published by the free software foundation either version 3", "foundation"),
    "apache-2.0": ("you may not use this file except in compliance with the license", "compliance"),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license", "mozilla"),
    "unlicense": ("this is free and unencumbered software released into the public domain", "unencumbered"),
    "proprietary": ("all rights reserved", "reserved"),
}


@dataclass(frozen=True)
class Rule:
    name: str
    label: str
    pattern: re.Pattern
    keywords: frozenset[str]  # each match contains one of them
    priority: int
    confidence: float


GENERAL_KEYWORDS = frozenset({"license", "licence", "licensed", "spdx", "cc", "cc0", "creative", "0bsd", "bsd", "freebsd", "released", "distributed", "licenced", "published", "available", "provided"})


@functools.cache
def rules() -> tuple[Rule, ...]:
    """Each licence's identifier tag and statements, and the clauses: some five hundred rules."""

    def rule(kind: str, label: str, pattern: str, keyword: str | None, priority: int, confidence: float) -> Rule:
        pattern = pattern.replace("license", "licen[cs]e")
        return Rule(f"{label}:{kind}", label, re.compile(f"(?<= ){pattern}(?= )"), frozenset(keyword.split()) if keyword else GENERAL_KEYWORDS, priority, confidence)

    found = []
    for label, (name, keyword) in NAMES.items():
        tag = re.sub(r"[-.]", " ", label)
        found.append(rule("tag", label, f"spdx license identifier {tag}(?: only| or later)?", "spdx", 100, 1.0))
        found += [rule(kind, label, form.format(name=name), keyword, *rank) for kind, (form, *rank) in STATEMENTS.items()]
    for label, (name, words) in ABBREVIATIONS.items():
        found += [rule(f"short {kind}", label, form.format(name=f"(?:{name})"), words, *rank) for kind, (form, *rank) in STATEMENTS.items()]
    for label, name in SHORT_NAMES.items():
        found += [rule(kind, label, form.format(name=f"(?:{name})"), None, *rank) for kind, (form, *rank) in SHORT_STATEMENTS.items()]
    found += [rule("clause", label, clause, keyword, 90, 0.9) for label, (clause, keyword) in CLAUSES.items()]
    return tuple(found)


@functools.cache
def keywords() -> frozenset[bytes]:
    """Without one of these words, no rule and no base phrase can match."""
    return frozenset(w.encode() for w in GENERAL_KEYWORDS | frozenset().union(*(r.keywords for r in rules())))


# Every ASCII byte that is no digit or letter separates words; A-Z are folded.
_FOLDED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII digits, letters and any characters beyond ASCII, with A-Z folded, in UTF-8."""
    return text.encode().translate(_FOLDED).split()


def base_detections(words: list[str]) -> list[tuple]:
    found = []
    for phrase, label in BASE_PHRASES.items():
        parts = phrase.split()
        found += [(label, "phrase", i, i + len(parts), 1.0) for i, w in enumerate(words) if w == parts[0] and words[i : i + len(parts)] == parts]
    return sorted(found, key=lambda d: d[2:])


def rule_detections(words: list[str]) -> list[tuple]:
    """(label, rule, first word, word after the last, confidence) of what the rules find."""
    present = set(words)
    joined = f" {' '.join(words)} "
    starts = list(accumulate((len(w) + 1 for w in words), initial=1))  # where each word stands in ``joined``
    found = []
    for r in rules():
        if not r.keywords.isdisjoint(present):
            for m in r.pattern.finditer(joined):
                first = bisect.bisect_left(starts, m.start())
                found.append((r.priority, first, first + m[0].count(" ") + 1, r))
    found.sort(key=lambda d: (-d[0], d[1] - d[2], d[1], d[3].name))
    kept, widest = [], []  # ``widest``: kept spans that no other one contains, so both ends ascend
    for _, first, end, r in found:
        at = bisect.bisect_right(widest, first, key=lambda span: span[0])
        if at and end <= widest[at - 1][1]:
            continue
        kept.append((r.label, r.name, first, end, r.confidence))
        at = last = bisect.bisect_left(widest, first, key=lambda span: span[0])
        while last < len(widest) and widest[last][1] <= end:
            last += 1
        widest[at:last] = [(first, end)]
    return sorted(kept)


DETECTION = T.StructType().add("label", "string").add("rule", "string").add("first", "integer").add("end", "integer").add("confidence", "double")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_words``, ``phrases`` and ``notices`` of each row, from its whole text.

    ``phrases`` are all places of the base phrases; ``notices`` what the rules find after
    suppression; both give label, rule, word span and confidence. A null text counts as empty:
    no words, no detections. Repeated rows are scanned alike; other columns are ignored. An empty table
    gives an empty result.
    """
    spans = T.ArrayType(DETECTION)
    schema = T.StructType([docs.schema[id_col], T.StructField("n_words", T.LongType()), T.StructField("phrases", spans), T.StructField("notices", spans)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("rule", pa.string()), ("first", pa.int32()), ("end", pa.int32()), ("confidence", pa.float64())]))
        named = lambda found: [dict(zip(("label", "rule", "first", "end", "confidence"), d, strict=True)) for d in found]
        for batch in batches:
            n, phrases, notices = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py() or "")
                n.append(len(words))
                if keywords().isdisjoint(words):
                    phrases.append([])
                    notices.append([])
                else:
                    plain = b" ".join(words).decode().split(" ")
                    phrases.append(named(base_detections(plain)))
                    notices.append(named(rule_detections(plain)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(phrases, kind), pa.array(notices, kind)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(scan, schema)

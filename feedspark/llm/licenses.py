"""Licences that a text names, found by ordered signature rules.

A text is reduced to its lower-case words, and rules look for the ways in
which licences are named there: a grant ("licensed under ..."), an SPDX line,
a title or a web address.  A rule's expression only runs where its keyword
occurs.  Of detections that overlap, one that lies inside another is dropped
unless it has a higher priority.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedspark.llm.tables import read_corpus

#: Phrases that count wherever their words stand side by side.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label; keyword; title; SPDX name; web address.  Expressions over words: dots and dashes are spaces.
FAMILIES = r"""
apache-1.1 ; apache ; apache (?:software )?license(?: version)? 1 1 ; apache 1 1 ; apache org licenses license 1 1
apache-2.0 ; apache ; apache (?:software )?license(?: version| v)? ?2(?: 0)? ; apache 2 0 ; apache org licenses license 2 0
mit ; t license ; (?:mit|expat) license ; mit ; opensource org licenses? mit
mit-0 ; mit no ; mit no attribution(?: license)? ; mit 0 ; opensource org licenses? mit 0
isc ; isc license ; isc license ; isc ; opensource org licenses? isc
bsd-2-clause ; bsd ; (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) license ; bsd 2 clause ; opensource org licenses? bsd 2 clause
bsd-3-clause ; bsd ; (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd) license ; bsd 3 clause ; opensource org licenses? bsd 3 clause
bsd-4-clause ; bsd ; (?:original bsd|bsd 4 clause|4 clause bsd) license ; bsd 4 clause ; spdx org licenses bsd 4 clause
0bsd ; bsd ; (?:zero clause bsd|bsd zero clause|0 clause bsd) license ; 0bsd ; opensource org licenses? 0bsd
gpl-1.0 ; general public ; gnu general public license(?: version| v)? ?1(?: 0)? ; gpl 1 0(?: only| or later)? ; gnu org licenses (?:old licenses )?gpl 1 0
gpl-2.0 ; general public ; gnu general public license(?: version| v)? ?2(?: 0)? ; gpl 2 0(?: only| or later)? ; gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 ; general public ; gnu general public license(?: version| v)? ?3(?: 0)? ; gpl 3 0(?: only| or later)? ; gnu org licenses gpl 3 0
lgpl-2.0 ; gnu ; gnu library general public license(?: version| v)? ?2(?: 0)? ; lgpl 2 0(?: only| or later)? ; gnu org licenses (?:old licenses )?lgpl 2 0
lgpl-2.1 ; gnu ; gnu lesser general public license(?: version| v)? ?2 1 ; lgpl 2 1(?: only| or later)? ; gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0 ; gnu ; gnu lesser general public license(?: version| v)? ?3(?: 0)? ; lgpl 3 0(?: only| or later)? ; gnu org licenses lgpl 3 0
agpl-3.0 ; gnu ; gnu affero general public license(?:(?: version| v)? ?3(?: 0)?)? ; agpl 3 0(?: only| or later)? ; gnu org licenses agpl(?: 3 0)?
gfdl ; gnu ; gnu free documentation license(?:(?: version| v)? ?1 [123])? ; gfdl 1 [123](?: only| or later)? ; gnu org licenses fdl(?: 1 [123])?
mpl-1.1 ; mozilla ; mozilla public license(?: version| v)? ?1 1 ; mpl 1 1 ; mozilla org mpl 1 1
mpl-2.0 ; mozilla ; mozilla public license(?: version| v)? ?2(?: 0)? ; mpl 2 0 ; mozilla org mpl 2 0
epl-1.0 ; eclipse ; eclipse public license(?: version| v)? ?1(?: 0)? ; epl 1 0 ; eclipse org legal epl v10
epl-2.0 ; eclipse ; eclipse public license(?: version| v)? ?2(?: 0)? ; epl 2 0 ; eclipse org legal epl 2 0
cddl-1.0 ; common development ; common development and distribution license(?:(?: version| v)? ?1(?: 0)?)? ; cddl 1 0 ; opensource org licenses? cddl 1 0
cpl-1.0 ; common public ; common public license(?:(?: version| v)? ?1(?: 0)?)? ; cpl 1 0 ; opensource org licenses? cpl1 0
eupl-1.2 ; european ; european union public licen[cs]e(?:(?: version| v)? ?1 2)? ; eupl 1 2 ; joinup ec europa eu (?:\S+ ){0,4}eupl
artistic-1.0 ; artistic ; artistic license(?: version| v)? ?1(?: 0)? ; artistic 1 0 ; opensource org licenses? artistic license 1 0
artistic-2.0 ; artistic ; artistic license(?: version| v)? ?2(?: 0)? ; artistic 2 0 ; opensource org licenses? artistic license 2 0
boost ; boost software ; boost software license(?:(?: version| v)? ?1(?: 0)?)? ; bsl 1 0 ; boost org license 1 0
zlib ; zlib ; zlib(?: libpng)? license ; zlib ; opensource org licenses? zlib
unlicense ; unlicense ; the unlicense ; unlicense ; unlicense org
wtfpl ; want to public ; do what the \S+ you want to public license ; wtfpl ; wtfpl net
postgresql ; postgresql ; postgresql licen[cs]e ; postgresql ; opensource org licenses? postgresql
python ; python software ; python software foundation license(?:(?: version| v)? ?2(?: 0)?)? ; (?:psf|python) 2 0 ; docs python org 3 license
ofl-1.1 ; sil open ; sil open font license(?:(?: version| v)? ?1 1)? ; ofl 1 1 ; scripts sil org ofl
odbl ; database ; open (?:data commons open )?database license(?:(?: version| v)? ?1(?: 0)?)? ; odbl 1 0 ; opendatacommons org licenses odbl
odc-by ; attribution ; open data commons attribution license(?:(?: version| v)? ?1(?: 0)?)? ; odc by 1 0 ; opendatacommons org licenses by
pddl ; domain dedication ; (?:open data commons )?public domain dedication and license(?:(?: version| v)? ?1(?: 0)?)? ; pddl 1 0 ; opendatacommons org licenses pddl
ms-pl ; microsoft ; microsoft public license ; ms pl ; opensource org licenses? ms pl
ms-rl ; microsoft ; microsoft reciprocal license ; ms rl ; opensource org licenses? ms rl
ogl-3.0 ; government ; open government licen[cs]e(?:(?: version| v)? ?3(?: 0)?)? ; ogl uk 3 0 ; nationalarchives gov uk doc open government licence
cc0 ; cc0 ; cc0(?: 1 0)?(?: universal)? ; cc0 1 0 ; creativecommons org publicdomain zero
cc-by-2.0 ; cc by ; cc by 2 0 ; cc by 2 0 ; creativecommons org licenses by 2 0
cc-by-2.5 ; cc by ; cc by 2 5 ; cc by 2 5 ; creativecommons org licenses by 2 5
cc-by-3.0 ; cc by ; cc by 3 0 ; cc by 3 0 ; creativecommons org licenses by 3 0
cc-by-4.0 ; cc by ; cc by 4 0 ; cc by 4 0 ; creativecommons org licenses by 4 0
cc-by-sa ; cc by ; cc by sa(?: [234] [05])? ; cc by sa [234] [05] ; creativecommons org licenses by sa
cc-by-nd ; cc by ; cc by nd(?: [234] [05])? ; cc by nd [234] [05] ; creativecommons org licenses by nd
cc-by-nc ; cc by ; cc by nc(?: [234] [05])? ; cc by nc [234] [05] ; creativecommons org licenses by nc
cc-by-nc-sa ; cc by ; cc by nc sa(?: [234] [05])? ; cc by nc sa [234] [05] ; creativecommons org licenses by nc sa
cc-by-nc-nd ; cc by ; cc by nc nd(?: [234] [05])? ; cc by nc nd [234] [05] ; creativecommons org licenses by nc nd
cc-by ; creative commons ; creative commons attribution(?: [234] [05])?(?: international| unported| generic)?(?: license)? ; cc by ; creativecommons org licenses by
cc-by-sa ; creative commons ; creative commons attribution share ?alike(?: [234] [05])?(?: international| unported| generic)?(?: license)? ; cc by sa ; creativecommons org licenses by sa
cc-by-nc ; creative commons ; creative commons attribution non ?commercial(?: [234] [05])?(?: international| unported| generic)?(?: license)? ; cc by nc ; creativecommons org licenses by nc
"""

#: Label; keyword; a sentence that only texts or notices of this licence hold.
SENTENCES = r"""
mit ; obtaining a copy ; permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
boost ; obtaining a copy ; permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
isc ; with or without fee ; permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
bsd ; source and binary forms ; redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause ; endorse or promote ; neither the names? of (?:\S+ ){1,12}may be used to endorse or promote products derived from this software
bsd-4-clause ; advertising materials ; all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2.0 ; in compliance with ; you may not use this file except in compliance with the license
gpl-2.0 ; general public ; under the terms of the gnu general public license as published by the free software foundation either version 2 of the license
gpl-3.0 ; general public ; under the terms of the gnu general public license as published by the free software foundation either version 3 of the license
lgpl-2.1 ; general public ; under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license
lgpl-3.0 ; general public ; under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license
agpl-3.0 ; general public ; under the terms of the gnu affero general public license as published by the free software foundation
gfdl ; documentation ; permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-1.1 ; mozilla ; the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0 ; mozilla ; this source code form is subject to the terms of the mozilla public license v 2 0
epl-2.0 ; eclipse ; are made available under the terms of the eclipse public license(?: v| version)? 2 0
cddl-1.0 ; common development ; the contents of this file are subject to the terms of the common development and distribution license
zlib ; held liable ; in no event will the authors be held liable for any damages arising from the use of this software
unlicense ; unencumbered ; this is free and unencumbered software released into the public domain
wtfpl ; name is changed ; copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
ofl-1.1 ; font software ; this font software is licensed under the sil open font license
cc0 ; dedicated the work ; has dedicated the work to the public domain by waiving all of his or her rights to the work
"""

#: How a family is named, with the keyword and the priority of each way.  An address begins with its keyword.
WAYS = (
    ("spdx", 4, r"spdx license identifier {spdx}"),
    ("{keyword}", 3, r"(?:licensed|released|distributed|published|available|covered|provided|used|redistributed) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{title}"),
    ("{site}", 2, r"{address}"),
    ("{keyword}", 1, r"{title}"),
)


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: bytes
    priority: int
    pattern: re.Pattern


@dataclass(frozen=True)
class Detection:
    """A licence named by the words ``start`` to ``end - 1``."""

    start: int
    end: int
    priority: int
    label: str


def signatures() -> list[Signature]:
    """All rules, the most certain first."""
    made = []
    for row in filter(None, FAMILIES.splitlines()):
        label, keyword, title, spdx, address = (x.strip() for x in row.split(" ; "))
        for gate, priority, way in WAYS:
            gate = gate.format(keyword=keyword, site=" ".join(address.split(" ")[:2]))
            pattern = way.format(title=f"(?:{title})", spdx=f"(?:{spdx})", address=f"(?:{address})")
            made.append(Signature(label, gate.encode(), priority, re.compile(rf"(?<= ){pattern}(?= )".encode())))
    for row in filter(None, SENTENCES.splitlines()):
        label, keyword, sentence = (x.strip() for x in row.split(" ; "))
        made.append(Signature(label, keyword.encode(), 3, re.compile(rf"(?<= ){sentence}(?= )".encode())))
    return sorted(made, key=lambda s: -s.priority)


#: Byte by byte: letters in lower case, other ASCII but digits to a space.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters beyond ASCII, A to Z in lower case."""
    return (text or "").encode().translate(FOLD).split()


def numbered(line: bytes, places: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """First and last word, plus one, of ascending ``places`` in ``line``, which has a space before and behind each word."""
    at = first = 0
    for start, end in places:
        first += line.count(b" ", at, start)
        at = start
        yield first - 1, first + line.count(b" ", start, end)


def base_places(line: bytes) -> list[Detection]:
    """Every place of a base phrase."""
    found = []
    for phrase, label in PHRASES.items():
        places = re.finditer(f"(?<= ){phrase}(?= )".encode(), line)
        found.extend(Detection(first, end, 0, label) for first, end in numbered(line, (m.span() for m in places)))
    return found


def detect(line: bytes, rules: list[Signature]) -> list[Detection]:
    """What the rules find, without detections that lie inside one of at least their priority."""
    found: list[Detection] = []
    present = {k for k in {r.keyword for r in rules} if k in line}
    for rule in rules:
        if rule.keyword in present:
            places = numbered(line, (m.span() for m in rule.pattern.finditer(line)))
            found.extend(Detection(first, end, rule.priority, rule.label) for first, end in places)
    found.sort(key=lambda d: (d.start, -d.end, -d.priority))
    kept: list[Detection] = []
    reach: dict[int, int] = {}  # how far detections of each priority go that began before
    for d in found:
        if not any(end >= d.end and priority >= d.priority for priority, end in reach.items()):
            kept.append(d)
            reach[d.priority] = max(reach.get(d.priority, 0), d.end)
    return kept


@functools.lru_cache(maxsize=1)
def compiled() -> list[Signature]:
    return signatures()


SCHEMA = "key {key}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, detections array<struct<start:bigint,end:bigint,priority:int,label:string>>"


def scan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``df``: its licences and where they are named.

    ``n_words`` counts the words; ``n_base``, ``first_word``, ``last_word``
    and ``base_labels`` describe the places of the base phrases;
    ``detections`` are those of the rules, and ``labels`` has the labels of
    both.  ``score`` tells how certain the best one is: 0 for none, 0.4 for a
    phrase, up to 1 for an SPDX line.  A null text has no words.  Other columns
    are dropped; repeated rows and null ids stay.
    """
    key = df.schema[id_col].dataType
    schema = T.StructType.fromDDL(SCHEMA.format(key=key.simpleString()))

    def row(text: str | None) -> tuple:
        words = words_of(text)
        line = b" " + b" ".join(words) + b" "
        base = base_places(line)
        found = detect(line, compiled())
        labels = sorted({d.label for d in base})
        best = max((d.priority for d in found), default=0)
        return (len(words), len(base), min((d.start for d in base), default=None), max((d.start for d in base), default=None),
                ",".join(labels), ",".join(sorted({*labels, *(d.label for d in found)})),
                0.4 + 0.15 * best if found or base else 0.0, [vars(d) for d in found])

    def run(batches):
        place = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("priority", pa.int32()), ("label", pa.string())])
        types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64(), pa.list_(place)]
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                columns = zip(*map(row, part.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], schema.names)

    return df.select(df[id_col].alias("key"), df[text_col].alias("text")).mapInArrow(run, schema).withColumnRenamed("key", id_col)


def licensed_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """The licences that each of all ``documents`` names."""
    return scan(read_corpus(spark, base, "documents")).drop("detections")
